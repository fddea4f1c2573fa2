"""Report runs: per-run summaries and the outbox of notices about each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions import clean_text
from stocklens.operators.captures import distinct_captures
from stocklens.operators.joins import broadcast_if_small

# Wording of the notices, and the attachment name; {n} is the product count.
SUBJECT = "Supplier stock report"
STARTED_BODY = "Report run started: {n} products to look up."
FINISHED_BODY = "Report run complete: {n} products looked up."
REPORT_BODY = "Attached: prices and stock of all products in this run."
FAILED_BODY = "Report run stopped before its end. Reason: "
ATTACHMENT_SUFFIX = " supplier stock report.xlsx"

_MICROS_PER_CENTIMINUTE = 600_000  # 60 s * 1e6 us / 100


def elapsed_minutes(start: str, end: str) -> F.Column:
    """Minutes between two timestamps, rounded half up to two decimals, computed exactly.

    Integer microseconds are rounded once to hundredths of a minute, so no binary floating
    point or intermediate decimal rounding is involved.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    half = F.lit(_MICROS_PER_CENTIMINUTE // 2)
    centi = F.signum(micros).cast("bigint") * F.floor((F.abs(micros) + half) / F.lit(_MICROS_PER_CENTIMINUTE))
    return (centi.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def run_summary(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Per report run: products read, elapsed minutes, product pages fetched or failed, and
    the first and last fetch time.

    Columns: run_id, run_date, n_products, elapsed_minutes, n_captures, n_detail_ok,
    n_detail_failed, first_fetch, last_fetch.
    """
    rows = distinct_captures(captures, ["capture_id", "run_id", "kind", "key", "status", "fetched_at"])
    per_key = rows.groupBy("run_id", "kind", "key").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.bool_or(F.col("status") == 200), F.lit(False)).alias("any_ok"),
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    detail = F.col("kind") == "detail"
    per_run = per_key.groupBy("run_id").agg(
        F.sum("n").alias("n_captures"),
        F.count_if(detail & F.col("any_ok")).alias("n_detail_ok"),
        F.count_if(detail & ~F.col("any_ok")).alias("n_detail_failed"),
        F.min("first").alias("first_fetch"), F.max("last").alias("last_fetch"))
    joined = runs.join(per_run, "run_id", "left")
    return joined.select(
        "run_id", "run_date", "n_products",
        F.when(F.col("finished_at").isNotNull(), elapsed_minutes("started_at", "finished_at")).alias("elapsed_minutes"),
        F.coalesce("n_captures", F.lit(0)).cast("bigint").alias("n_captures"),
        F.coalesce("n_detail_ok", F.lit(0)).cast("bigint").alias("n_detail_ok"),
        F.coalesce("n_detail_failed", F.lit(0)).cast("bigint").alias("n_detail_failed"),
        "first_fetch", "last_fetch")


def run_events(runs: DataFrame) -> DataFrame:
    """The events of each run: ``started``; then ``finished`` and ``report``, or ``failed``.

    Columns: run_id, run_date, n_products, error, event.
    """
    events = F.when(F.col("error").isNull(), F.array(F.lit("started"), F.lit("finished"), F.lit("report"))) \
        .otherwise(F.array(F.lit("started"), F.lit("failed")))
    return runs.select("run_id", "run_date", "n_products", "error", F.explode(events).alias("event"))


def run_notices(runs: DataFrame, recipients: DataFrame) -> DataFrame:
    """The outbox: one message per run, event and recipient. Nothing is sent.

    Addresses are trimmed and lower-cased, and one listed twice for an event gets one
    message. The report mail names an attachment stamped with the run date as YYYY_MM_DD.
    The recipient list is configuration, a handful of rows, so the join broadcasts it once
    its size is checked.
    Columns: run_id, event, recipient, subject, body, attachment.
    """
    people = recipients.select("event", F.lower(clean_text("recipient")).alias("recipient")).distinct()
    joined = run_events(runs).join(broadcast_if_small(people), "event")
    n = F.col("n_products").cast("string")

    def fill(template: str) -> F.Column:
        before, _, after = template.partition("{n}")
        return F.concat(F.lit(before), n, F.lit(after))

    body = (F.when(F.col("event") == "started", fill(STARTED_BODY))
            .when(F.col("event") == "finished", fill(FINISHED_BODY))
            .when(F.col("event") == "report", F.lit(REPORT_BODY))
            .otherwise(F.concat(F.lit(FAILED_BODY), F.coalesce(F.col("error"), F.lit("")))))
    attachment = F.when(F.col("event") == "report",
                        F.concat(F.date_format("run_date", "yyyy_MM_dd"), F.lit(ATTACHMENT_SUFFIX)))
    return joined.select("run_id", "event", "recipient", F.lit(SUBJECT).alias("subject"),
                         body.alias("body"), attachment.alias("attachment"))
