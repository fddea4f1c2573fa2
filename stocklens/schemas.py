"""Declared schemas of the stored tables the jobs read."""

from pyspark.sql import types as T

CATALOG_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("total_count", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CODE_SHEET = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("stock_code", T.StringType()),
])

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REPORT_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("n_products", T.LongType()),
    T.StructField("error", T.StringType()),
])

RECIPIENTS = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("recipient", T.StringType()),
])

TABLES = {
    "catalog_pages": CATALOG_PAGES,
    "code_sheet": CODE_SHEET,
    "captures": CAPTURES,
    "report_runs": REPORT_RUNS,
    "recipients": RECIPIENTS,
}

