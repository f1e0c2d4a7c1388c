"""Intermediate tables that several steps read, kept where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and scan it back.

    Later steps start from these files, so a lost executor costs no recomputation of what came
    before. The folder is the one the session names for checkpoints, or else the warehouse,
    which is shared too. Shuffle files of the finished step are released as soon as it ends.
    The table stays for the cluster's retention policy, as checkpoints do.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{root.rstrip('/')}/stored-{uuid.uuid4().hex}"
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, None)
    spark.conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before) if before is not None else spark.conf.unset(cleanup)
    return spark.read.schema(df.schema).parquet(path)
