"""Continuous ingest: the long zip panel built from wide region rows as they arrive.

Rows may arrive in any number of files and batches, and the query may be stopped at any
point. Progress (files read, region ids seen) lives in the checkpoint, and the Parquet sink
commits each batch through its own log, so a restart resumes where it stopped without losing
or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelmart.functions.periods import ID_COLUMNS, month_columns
from panelmart.operators.reshape import zip_panel
from panelmart.sources.tables import file_status, files_below


def _stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A streaming read of a Parquet table given as a directory or as one file in a directory."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    status = file_status(spark, path)
    if status is not None and not status.isDirectory():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


_FILE_LOG = "release int, path string, modified long, length long"


def release_of_files(spark: SparkSession, source_path: str, log_path: str) -> int:
    """Number the release that the source's files belong to, and note the new files in a log.

    As long as every file of the last release is still there unchanged, new ones add to it. A
    file that went away or changed means that the table was replaced, so a new release begins.
    """
    now = files_below(spark, source_path)
    seen: dict[int, set] = {}
    if file_status(spark, log_path) is not None:
        for row in spark.read.schema(_FILE_LOG).parquet(log_path).collect():
            seen.setdefault(row["release"], set()).add(tuple(row)[1:])
    release = max(seen, default=0)
    if seen and not seen[release] <= now:
        release += 1
    new = sorted(now - seen.get(release, set()))
    if new:
        rows = spark.createDataFrame([(release, *f) for f in new], _FILE_LOG)
        rows.coalesce(1).write.mode("append").parquet(log_path)
    return release


def panel_stream(wide_rows: DataFrame) -> DataFrame:
    """The streaming plan: drop region copies seen in any batch, then unpivot.

    Deduplication keeps one state entry per region id (no row data), so state grows with the
    number of regions, not with the number of rows or batches.
    """
    months = month_columns(wide_rows.columns, ID_COLUMNS, "zip stream")
    slim = wide_rows.selectExpr(
        "region_id", "region_name", "state", "metro", "county_name", *[f"`{n}`" for n, _ in months]
    )
    return zip_panel(slim.dropDuplicates(["region_id"]), dedupe=False)


def start_panel_stream(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending long rows to ``sink_path``; ``available_now`` stops once input is drained."""
    rows = _stream_source(spark, source_path, max_files_per_trigger)
    writer = (
        panel_stream(rows)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_path)


def run_panel_stream(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain everything available into the sink, then return the sink as a batch table."""
    query = start_panel_stream(spark, source_path, sink_path, checkpoint_path, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(sink_path)
