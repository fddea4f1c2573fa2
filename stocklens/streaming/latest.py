"""Keeping the newest capture per page kind and key current over the capture stream.

The stream is aggregated by (kind, key) with a maximum over (fetched_at, capture_id), kept in
the state store; in update mode each micro-batch emits only the keys whose newest capture
changed, and those rows are upserted by writing them to a new folder of the batch; reading
takes the maximum over all written versions. A maximum is idempotent and order-independent,
so repeated deliveries, late rows and replayed batches leave the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklens.streaming.source import batch_writer, job_dirs, merge_batches, read_batches, run_available, use_rocksdb_state



LATEST_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("capture_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("status", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("last_ok_capture_id", T.LongType()), T.StructField("last_ok_at", T.TimestampType()),
])


def _newest():
    return F.struct("fetched_at", "capture_id", "run_id", "status")


def _newest_ok():
    return F.struct("fetched_at", "capture_id")


def newest_per_key_updates(captures: DataFrame) -> DataFrame:
    """Streaming aggregate: per (kind, key) the newest capture and newest successful one."""
    return captures.groupBy("kind", "key").agg(
        F.max(_newest()).alias("n"),
        F.max(F.when(F.col("status") == 200, _newest_ok())).alias("o"))


def newest_versions(batches: DataFrame) -> DataFrame:
    return batches.groupBy("kind", "key").agg(F.max("n").alias("n"), F.max("o").alias("o"))


def read_latest_table(spark: SparkSession, table: str) -> DataFrame:
    """The current table: for each key, the maximum over all upserted versions.

    Columns: kind, key, capture_id, run_id, status, fetched_at, last_ok_capture_id, last_ok_at.
    """
    batches = read_batches(spark, table)
    if batches is None:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return newest_versions(batches).select(
        "kind", "key", F.col("n.capture_id").alias("capture_id"), F.col("n.run_id").alias("run_id"),
        F.col("n.status").alias("status"), F.col("n.fetched_at").alias("fetched_at"),
        F.col("o.capture_id").alias("last_ok_capture_id"), F.col("o.fetched_at").alias("last_ok_at"))


def refresh_latest_captures(spark: SparkSession, stream: DataFrame, state_dir: str | None = None,
                            source: str = "") -> str:
    """Apply everything that has arrived on ``stream`` to the latest-captures table.

    Returns the table folder. Calling it again later resumes where the last call stopped.
    """
    use_rocksdb_state(spark)
    checkpoint, table = job_dirs(spark, "latest_captures", state_dir, source)
    updates = newest_per_key_updates(stream.select("kind", "key", "fetched_at", "capture_id", "run_id", "status"))
    run_available(updates.writeStream.outputMode("update").foreachBatch(batch_writer(table)), checkpoint)
    merge_batches(spark, table, newest_versions)
    return table
