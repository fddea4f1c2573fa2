"""The capture stream, and the batch-keyed tables that streaming jobs keep current.

Captures arrive as Parquet files in a landing folder. A streaming job writes each
micro-batch's output under ``<table>/batch_id=<n>``, replacing that folder if the batch is run
again after a failure, so a restart neither loses nor re-applies a batch. Readers combine the
batch folders with an order-independent reduction (a maximum per key, or the newest batch per
key), which is why the result does not depend on arrival order or replays.

Once some batches have come, their reduction is written as a snapshot, in the form of a batch. Readers then take the
newest snapshot and the batches after it, so that reading doesn't slow down as batches add up. A snapshot or report
version counts once the log beside its table names it, which happens after it was written whole.
"""

from __future__ import annotations

import hashlib
import uuid
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.schemas import CAPTURES
from stocklens.session import state_path


def capture_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures read incrementally from the Parquet files in ``folder``.

    ``file_glob`` picks the capture files when the folder holds other tables too.
    """
    reader = spark.readStream.schema(CAPTURES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB on local disk instead of executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


# Version of the streaming jobs' state and table layout. A change of layout takes a new
# version, so a job never resumes from state written in another layout.
STATE_LAYOUT = "s4"
MERGE_EVERY = 16  # batches


def job_dirs(spark: SparkSession, job: str, state_dir: str | None, source: str = "") -> tuple[str, str]:
    """The (checkpoint, table) folders of a streaming job.

    They lie below ``state_dir`` if given, else below the session's checkpoint root in a
    folder named for the job and its source, so two sources never share a checkpoint.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    root = state_dir or state_path(spark, "streams", f"{job}-{STATE_LAYOUT}-{tag}")
    return os.path.join(root, "checkpoint"), os.path.join(root, "table")


def attempt_folder(table: str, batch_id: int) -> str:
    """A new folder for one write of a micro-batch: ``batch_id=<n>/write_id=<id>``.

    Nothing is ever overwritten or removed: a replayed batch (after a restart) writes a new
    folder, and readers treat the writes of one batch as copies of each other.
    """
    return os.path.join(table, f"batch_id={batch_id}", f"write_id={uuid.uuid4().hex}")


def batch_writer(table: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function writing each batch to a new folder of its own batch id."""

    def write(df: DataFrame, batch_id: int) -> None:
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt_folder(table, batch_id))

    return write


def logged(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The log beside a table: what was written to it whole. Empty before the first entry."""
    try:
        return spark.read.schema(schema).parquet(f"{table}-log")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def log(entries: DataFrame, table: str) -> None:
    entries.write.mode("append").parquet(f"{table}-log")


SNAPSHOTS = "upto long, path string"


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest snapshot of a streaming table and the batches after it, with ``batch_id`` and ``write_id`` columns.

    None when the stream has not written a batch yet (its source had no files).
    """
    try:
        batches = spark.read.option("basePath", table).parquet(os.path.join(table, "batch_id=*"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = logged(spark, table, SNAPSHOTS).orderBy(F.desc("upto")).first()
    if newest is None:
        return batches
    snapshot = spark.read.parquet(newest.path)
    return batches.where(F.col("batch_id") > newest.upto).unionByName(snapshot, allowMissingColumns=True)


def merge_batches(spark: SparkSession, table: str, reduced: Callable[[DataFrame], DataFrame]) -> None:
    """Write a snapshot if ``MERGE_EVERY`` batches have come since the last one.

    To be called between runs of the stream, when no batch up to the newest can be written again.
    ``reduced`` turns batches into one with the same meaning.
    """
    batches = read_batches(spark, table)
    if batches is None:
        return
    count, upto = batches.where("write_id is not null").agg(F.count_distinct("batch_id"), F.max("batch_id")).first()
    if count < MERGE_EVERY:
        return
    path = os.path.join(f"{table}-snapshots", uuid.uuid4().hex)
    reduced(batches).withColumn("batch_id", F.lit(upto)).write.parquet(path)
    log(spark.createDataFrame([(upto, path)], SNAPSHOTS), table)


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; a later call resumes from the checkpoint."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
