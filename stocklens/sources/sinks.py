"""Writing results: the code sheet for the next run, the dated report files, and checked
tables split into clean and quarantined rows."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.report import COMPAT_COLUMNS
from stocklens.sources.files import is_file, listed
from stocklens.sources.workbook import write_workbooks

CODE_HEADER = "stockCode"
REPORT_NAME_SUFFIX = " supplier stock report"


def write_code_sheet(exported: DataFrame, folder: str, name: str) -> str | None:
    """Write exported SKUs (columns page, position, sku) as the one-column workbook ``name``.

    The sheet has the single header ``stockCode`` and keeps page order. Each export writes a
    new folder ``<folder>/<export id>`` (ids sort by time) and never touches earlier ones;
    the newest folder holding a sheet of that name is the current sheet, see
    :func:`current_file`. When there is no SKU nothing is written, so the earlier sheet stays
    current. Returns the new folder, or None when nothing was written.
    """
    if exported.isEmpty():
        return None
    target = os.path.join(folder, new_batch_id())
    rows = exported.select(F.lit(name).alias("_file"), "page", "position", F.col("sku").alias(CODE_HEADER))
    write_workbooks(rows, target, "_file", ["page", "position"], [CODE_HEADER])
    return target


def current_file(folder: str, file_name: str) -> str | None:
    """The current copy of a workbook written by an export into ``folder``: the one in the
    newest export folder that holds ``file_name``, or None."""
    for export in reversed(listed(folder)):
        candidate = os.path.join(folder, export, file_name)
        if is_file(candidate):
            return candidate
    return None


def export_report(compat: DataFrame, runs: DataFrame, folder: str) -> str:
    """Write each run's compatible report as a dated file set; returns the export's id.

    Nothing earlier is removed. The rows go to ``<folder>/parquet/export=<id>/run_date=<date>``
    (every task writes its own file per date, so a large date is spread over many writers),
    and a workbook ``YYYY_MM_DD supplier stock report.xlsx`` per date to
    ``<folder>/workbooks/<id>``, made from the stored rows so the report is computed once.
    A date exported again is thereby replaced for readers, and only that date: see
    :func:`read_report_export`, which takes each date from the newest export holding it.
    """
    export_id = new_batch_id()
    dated = compat.join(runs.select("run_id", "run_date"), "run_id")
    parquet = os.path.join(folder, "parquet")
    (dated.sortWithinPartitions("run_date", "run_id", "input_pos")
     .write.partitionBy("run_date").parquet(os.path.join(parquet, f"export={export_id}")))
    stored = compat.sparkSession.read.parquet(os.path.join(parquet, f"export={export_id}"))
    stamped = stored.withColumn("_file", F.concat(F.date_format("run_date", "yyyy_MM_dd"), F.lit(REPORT_NAME_SUFFIX)))
    write_workbooks(stamped, os.path.join(folder, "workbooks", export_id), "_file", ["run_id", "input_pos"],
                    list(COMPAT_COLUMNS))
    return export_id


def read_report_export(spark, folder: str) -> DataFrame:
    """The current exported report: for each run_date, the rows of the newest export of it."""
    rows = spark.read.parquet(os.path.join(folder, "parquet"))
    newest = rows.groupBy("run_date").agg(F.max("export").alias("export"))
    return rows.join(newest, ["run_date", "export"], "left_semi").drop("export")


CLEAN = "clean"
QUARANTINE = "quarantine"


def new_batch_id() -> str:
    """A unique, time-ordered id for one write of a checked table."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_checked(checked: DataFrame, table: str, reason_col: str = "reason",
                  batch_id: str | None = None) -> str:
    """Append ``checked`` to the table at ``table``, split into clean and quarantined rows.

    Rows whose ``reason_col`` is null go to partition ``quality=clean``, the others to
    ``quality=quarantine``, below ``batch=<batch_id>``; one pass writes both, each task
    writing at most one file per partition, and earlier batches are never touched. Returns the
    batch id.
    """
    batch = batch_id or new_batch_id()
    quality = F.when(F.col(reason_col).isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    (checked.withColumn("batch", F.lit(batch)).withColumn("quality", quality)
     .write.mode("append").partitionBy("batch", "quality").parquet(table))
    return batch
