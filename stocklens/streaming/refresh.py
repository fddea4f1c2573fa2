"""Keeping the product report current as captures arrive.

Each micro-batch is parsed once, on arrival, into a store of capture facts (attempt
metadata and the extracted fields of product, search and component pages), written to the
batch's own folder and partitioned by run. The report is then rebuilt for the runs that the
batch touched, from the store, and written as a new version of those runs.
A component page that arrives late therefore updates its bundles, and a late or repeated
capture is treated by the same rules as in the batch report: copies collapse by capture_id
and attempts are chosen by attempt number and fetch time, not arrival. Replaying a batch
writes new folders and deletes nothing; readers treat a batch's writes as copies and
take each run's newest whole report version, so a stop and restart gives the same report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklens.operators.codes import code_sheet_intake
from stocklens.operators.pages import pages_of_kind, parsed_captures
from stocklens.operators.report import product_report
from stocklens.profile import DEFAULT_PROFILE, SiteProfile
from stocklens.schemas import CAPTURES
from stocklens.session import ensure_checkpoint_dir
from stocklens.streaming.source import attempt_folder, job_dirs, log, logged, run_available


# Up to so many runs are named in the filter itself, which spares reading the other runs' files.
NAMED_RUNS = 1000


def read_store(spark: SparkSession, store: str, schema: T.StructType, runs: DataFrame) -> DataFrame:
    """The stored facts of the runs in ``runs`` (column run_id).

    Their ids become a filter on the partition column, so only their folders are read; a batch
    that touches very many runs is joined instead. The schema is given, so a store of empty
    batches reads fine.
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType()),
                         T.StructField("write_id", T.StringType())])
    rows = spark.read.schema(full).option("basePath", store).parquet(os.path.join(store, "batch_id=*"))
    ids = [row.run_id for row in runs.limit(NAMED_RUNS + 1).collect()]
    rows = rows.where(F.col("run_id").isin(ids)) if len(ids) <= NAMED_RUNS else rows.join(runs, "run_id", "left_semi")
    # A capture delivered twice can land in two batches (or two writes of one); its copies
    # are identical.
    return rows.drop("batch_id", "write_id").dropDuplicates(["capture_id"])


def report_refresher(spark: SparkSession, intake: DataFrame, store: str, report_table: str,
                     profile: SiteProfile = DEFAULT_PROFILE):
    """The ``foreachBatch`` function: store the batch's facts, then rebuild the touched runs.

    The batch is read once: one pass parses every page kind and writes the facts, partitioned
    by run, to the batch's own folder. The touched runs are read back from those partition
    folders, so no page body is held or read twice, and nothing passes through the driver.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        facts = parsed_captures(batch, profile)
        folder = attempt_folder(store, batch_id)
        facts.write.partitionBy("run_id").parquet(folder)
        # The runs the batch touched, read back from its own partition folders.
        touched = spark.read.schema(facts.schema).parquet(folder).select("run_id").distinct()
        if touched.isEmpty():
            return
        stored = read_store(spark, store, facts.schema, touched)
        report = product_report(intake, stored, pages_of_kind(stored, "detail"), pages_of_kind(stored, "search"),
                                pages_of_kind(stored, "component", successful_only=False), profile=profile)
        # A new version of the touched runs. Readers take each run's newest one in the log.
        version = f"{batch_id:012d}-{os.path.basename(folder).split('=', 1)[1]}"
        report.write.partitionBy("run_id").parquet(os.path.join(report_table, f"version={version}"))
        log(touched.select("run_id", F.lit(version).alias("version")), report_table)

    return apply


def refresh_report(spark: SparkSession, stream: DataFrame, code_sheet: DataFrame,
                   state_dir: str | None = None, profile: SiteProfile = DEFAULT_PROFILE,
                   source: str = "") -> str:
    """Apply everything that has arrived on ``stream`` to the report table; returns its folder."""
    checkpoint, root = job_dirs(spark, "product_report", state_dir, source)
    store, report_table = os.path.join(root, "store"), os.path.join(root, "report")
    # The input codes are numbered once per refresh, not once per micro-batch.
    ensure_checkpoint_dir(spark)
    intake = code_sheet_intake(code_sheet).checkpoint(eager=True)
    writer = stream.writeStream.foreachBatch(report_refresher(spark, intake, store, report_table, profile))
    run_available(writer, checkpoint)
    return report_table


def report_schema(spark: SparkSession, profile: SiteProfile = DEFAULT_PROFILE) -> T.StructType:
    """The report table's schema, from analysing the report plan over empty inputs."""
    facts = parsed_captures(spark.createDataFrame([], CAPTURES), profile)
    intake = spark.createDataFrame([], "input_pos bigint, source_file string, row_no int, stock_code string")
    report = product_report(intake, facts, pages_of_kind(facts, "detail"), pages_of_kind(facts, "search"),
                            pages_of_kind(facts, "component", successful_only=False), profile=profile)
    return report.schema


def read_report(spark: SparkSession, report_table: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The current report: each run's rows from the newest version that rebuilt the run.

    Empty, with the report's columns, before the first micro-batch.
    """
    versions = logged(spark, report_table, "run_id long, version string")
    newest = versions.groupBy("run_id").agg(F.max("version").alias("version"))
    if newest.isEmpty():
        return spark.createDataFrame([], report_schema(spark, profile))
    schema = T.StructType([*report_schema(spark, profile).fields, T.StructField("version", T.StringType())])
    rows = spark.read.schema(schema).option("basePath", report_table).parquet(report_table)
    current = [f"{row.version}/{row.run_id}" for row in newest.limit(NAMED_RUNS + 1).collect()]
    if len(current) <= NAMED_RUNS:  # only these folders are read
        rows = rows.where(F.concat_ws("/", "version", "run_id").isin(current))
    else:
        rows = rows.join(newest, ["run_id", "version"], "left_semi")
    return rows.drop("version")
