"""Stored tables: Parquet directories replaced whole on every write."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """Where jobs store tables and extracts unless told otherwise: the session's warehouse.

    A cluster points ``spark.sql.warehouse.dir`` at shared storage, so outputs written here
    outlive any single executor.
    """
    return spark.conf.get("spark.sql.warehouse.dir")


def run_dir(spark: SparkSession, source_dir: str, label: str = "panelmart") -> str:
    """A stable output folder per input directory, so runs on different inputs never mix."""
    src = os.path.abspath(source_dir.rstrip("/"))
    tag = hashlib.sha1(src.encode()).hexdigest()[:10]
    base = os.path.basename(src) or "input"
    return join(output_root(spark), label, f"{base}-{tag}")


def join(root: str, *parts: str) -> str:
    """Join path parts, also for URIs such as ``file:/x`` or ``s3a://b/x``."""
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def file_status(spark: SparkSession, path: str):
    """What the path's own file system says about it (``isDirectory``, ``getLen``,
    ``getModificationTime``), or None if nothing is there. Works for any URI Spark can read."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(at) if files.exists(at) else None


def files_below(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Path, modification time and length of every data file of a table: one file or a folder of them."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(at, True)
    out = set()
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            out.add((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return out


def complete_parts(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers ``n`` of the folders ``<name>=n`` under ``root`` that a finished write left, ascending."""
    if file_status(spark, root) is None:
        return []
    at = spark._jvm.org.apache.hadoop.fs.Path(root)
    folders = [status.getPath().getName() for status in at.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(at)]
    numbers = sorted(int(f.partition("=")[2]) for f in folders if f.startswith(f"{name}="))
    return [n for n in numbers if file_status(spark, join(root, f"{name}={n}", "_SUCCESS")) is not None]


def materialize(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet, replacing the previous version whole, and scan it back.

    Rewriting rather than appending matters: the publisher revises history, and a rerun
    after a stop must leave one copy of the data. Reading back cuts the lineage, so later
    stages start from the stored files instead of recomputing the plan. Zstandard packs columns
    of prices and ratios smaller than Spark's default does.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` under ``path`` and register it as table ``name``, replacing both.

    The path is given, so a session with a fresh catalog can take over files that an earlier
    one wrote.
    """
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
