"""Fetch attempts, successes and failures per hour of fetch time and page kind, continuously.

Copies are removed by capture_id in the state store before counting, and the hourly
windows are updated whenever a row arrives, however late, because no watermark drops late
rows. Each micro-batch emits the windows it changed with their running counts; a window's
current counts are those of the newest batch that touched it.

The removal of copies keeps every capture_id ever seen. When copies are known to arrive
within a bounded time of each other, ``copy_horizon`` bounds that state with a watermark on
arrival time instead, without affecting how late a fetch time may be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklens.streaming.source import batch_writer, job_dirs, merge_batches, read_batches, run_available, use_rocksdb_state


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("kind", T.StringType()),
    T.StructField("n_attempts", T.LongType()), T.StructField("n_ok", T.LongType()),
    T.StructField("n_failed", T.LongType()),
])


def hourly_updates(captures: DataFrame, copy_horizon: str | None = None) -> DataFrame:
    rows = captures.select("capture_id", "kind", "status", "fetched_at", "ingested_at")
    if copy_horizon:
        rows = rows.withWatermark("ingested_at", copy_horizon).dropDuplicatesWithinWatermark(["capture_id"])
    else:
        rows = rows.dropDuplicates(["capture_id"])
    window_start = F.window("fetched_at", "1 hour").getField("start").alias("window_start")
    return rows.groupBy(window_start, "kind").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
        F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("n_failed"))


def newest_counts(batches: DataFrame) -> DataFrame:
    newest = batches.groupBy("window_start", "kind").agg(
        F.max_by(F.struct("n_attempts", "n_ok", "n_failed"), "batch_id").alias("c"))
    return newest.select("window_start", "kind", F.col("c.n_attempts").alias("n_attempts"),
                         F.col("c.n_ok").alias("n_ok"), F.col("c.n_failed").alias("n_failed"))


def read_hourly_table(spark: SparkSession, table: str) -> DataFrame:
    """Current counts per (window_start, kind). Columns: window_start, kind, n_attempts, n_ok, n_failed."""
    batches = read_batches(spark, table)
    if batches is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return newest_counts(batches)


def refresh_hourly_health(spark: SparkSession, stream: DataFrame, state_dir: str | None = None,
                          copy_horizon: str | None = None, source: str = "") -> str:
    """Apply everything that has arrived to the hourly fetch-health table; returns its folder."""
    use_rocksdb_state(spark)
    checkpoint, table = job_dirs(spark, "hourly_fetch_health", state_dir, source)
    updates = hourly_updates(stream, copy_horizon)
    run_available(updates.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint)
    merge_batches(spark, table, newest_counts)
    return table
