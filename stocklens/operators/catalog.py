"""The shop catalog API: page plans, SKUs per response, counts, failures and the code export.

Response bodies are parsed into Spark's VARIANT type, which keeps JSON value types, so an
absent ``sku`` key, a JSON null and a string are told apart without any Python.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions import parse_header_count
from stocklens.operators.captures import newest_per

PAGE_SIZE = 100
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def items_of(body: str | Column = "body") -> Column:
    """The elements of a JSON array body as ``array<variant>``; null when not an array.

    Spark's parser stops at the end of the first value. The body is therefore read as the only
    element of another array, so text after it makes it invalid.
    """
    whole = F.concat(F.lit("["), body if isinstance(body, Column) else F.col(body), F.lit("]"))
    only = F.from_json(whole, "array<array<variant>>")
    return F.when(F.size(only) == 1, F.get(only, 0))


def has_key(item: Column, key: str) -> Column:
    """True when the element is an object holding ``key``, whatever its value."""
    return F.variant_get(item, f"$.{key}", "variant").isNotNull()


def text_value(item: Column, key: str) -> Column:
    """The value of ``key`` as text; null when absent or JSON null."""
    return F.try_variant_get(item, f"$.{key}", "string")


def is_json_string(item: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(item, f"$.{key}", "variant")) == F.lit("STRING")


def is_json_number(item: Column, key: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(item, f"$.{key}", "variant"))
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def is_json_integer(item: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(item, f"$.{key}", "variant")) == F.lit("BIGINT")


def page_count(total: Column, page_size: int = PAGE_SIZE) -> Column:
    """``ceil(n / page_size)`` for a positive count, else 0."""
    return F.when(total > 0, F.ceil(total / F.lit(page_size))).otherwise(F.lit(0)).cast("int")


def page_plan(catalog_pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """How many pages each catalog scan has, from its first page's item-count header.

    A failed first page, or a missing, non-integer or non-positive count, plans no pages.
    Columns: response_id, brand_id, fetched_at, n_pages.
    """
    first = catalog_pages.filter(F.col("page") == 1)
    n = F.when(F.col("status") == 200, parse_header_count("total_count"))
    return first.select("response_id", "brand_id", "fetched_at",
                        F.coalesce(page_count(n, page_size), F.lit(0)).alias("n_pages"))


def catalog_skus(catalog_pages: DataFrame) -> DataFrame:
    """Every item with a ``sku`` key in successful responses, one row per item (a bag).

    ``position`` is the item's index in the response array; ``sku`` keeps spaces and dots and
    is null for a JSON null. Columns: response_id, brand_id, page, position, sku.
    """
    ok = catalog_pages.filter(F.col("status") == 200)
    items = ok.select("response_id", "brand_id", "page", F.posexplode(items_of("body")).alias("position", "item"))
    return items.filter(has_key(F.col("item"), "sku")).select(
        "response_id", "brand_id", "page", F.col("position").cast("int").alias("position"),
        text_value(F.col("item"), "sku").alias("sku"))


def catalog_codes(catalog_pages: DataFrame) -> DataFrame:
    """String SKUs of catalog items in successful responses. Columns: code."""
    ok = catalog_pages.filter(F.col("status") == 200)
    items = ok.select(F.explode(items_of("body")).alias("item"))
    return items.filter(is_json_string(F.col("item"), "sku")).select(
        text_value(F.col("item"), "sku").alias("code"))


def catalog_counts(catalog_pages: DataFrame) -> DataFrame:
    """SKU-bearing items per (brand, page), per brand and overall, in one rollup.

    Items are counted inside each response with an array expression, so the rollup's
    exchange carries one number per response. The grand total is there for an empty catalog too.
    Columns: brand_id, page, n_skus.
    """
    ok = catalog_pages.filter(F.col("status") == 200)
    per_response = ok.select(
        "brand_id", "page",
        F.coalesce(F.size(F.filter(items_of("body"), lambda e: has_key(e, "sku"))), F.lit(0)).alias("n"))
    # One row of no brand, which only the grand total keeps.
    none = ok.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("brand_id"), F.lit(None).cast("int").alias("page"), F.lit(0).alias("n"))
    counts = per_response.unionByName(none).rollup("brand_id", "page").agg(
        F.sum("n").cast("bigint").alias("n_skus"), F.grouping_id().alias("level"))
    return counts.filter(F.col("brand_id").isNotNull() | (F.col("level") == 3)).drop("level")


def catalog_failed_pages(catalog_pages: DataFrame) -> DataFrame:
    """Failed page requests, and whether a later successful response recovered the page.

    A request without a response has a null status and failed too.

    Columns: response_id, brand_id, page, status, fetched_at, recovered.
    """
    last_ok = catalog_pages.filter(F.col("status") == 200).groupBy("brand_id", "page").agg(
        F.max("fetched_at").alias("last_ok_at"))
    failed = catalog_pages.filter(~F.col("status").eqNullSafe(200)).select(
        "response_id", "brand_id", "page", "status", "fetched_at")
    joined = failed.join(last_ok, ["brand_id", "page"], "left")
    return joined.select("response_id", "brand_id", "page", "status", "fetched_at",
                         F.coalesce(F.col("last_ok_at") > F.col("fetched_at"), F.lit(False)).alias("recovered"))


def kept_pages(catalog_pages: DataFrame, payload: list[str]) -> DataFrame:
    """Per (brand_id, page) the successful response with the latest fetched_at.

    Ties go to the highest response_id. Columns: brand_id, page, fetched_at, response_id,
    and ``payload``.
    """
    ok = catalog_pages.filter(F.col("status") == 200)
    return newest_per(ok, ["brand_id", "page"], ["fetched_at", "response_id"], payload)


def catalog_count_mismatch(catalog_pages: DataFrame) -> DataFrame:
    """Per brand, the declared catalog size against the items received in the kept pages.

    Columns: brand_id, declared, items, matches.
    """
    sized = catalog_pages.withColumn("n_items", F.coalesce(F.size(items_of("body")), F.lit(0)))
    kept = kept_pages(sized, ["total_count", "n_items"])
    per_brand = kept.groupBy("brand_id").agg(
        F.max(F.when(F.col("page") == 1, parse_header_count("total_count"))).alias("declared"),
        F.sum("n_items").cast("bigint").alias("items"))
    return per_brand.select("brand_id", "declared", "items",
                            F.coalesce(F.col("declared") == F.col("items"), F.lit(False)).alias("matches"))


def scan_outcome(scanned: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """What became of each page of a catalog scan: its response, and how many SKUs it listed.

    ``scanned`` is a scan's table. A page that got no response, as after a transport error, has
    neither id nor status. A brand whose first page plans no pages has that one row, without SKUs.
    Columns: brand_id, page, response_id, status, n_skus.
    """
    ok = F.col("status").eqNullSafe(200)
    planned = (F.col("page") > 1) | (page_count(parse_header_count("total_count"), page_size) > 0)
    n_skus = F.size(F.filter(items_of("body"), lambda e: has_key(e, "sku")))
    return scanned.select(
        "brand_id", "page", F.when(F.col("status").isNotNull(), F.col("response_id")).alias("response_id"), "status",
        F.when(ok & planned & (n_skus > 0), n_skus).otherwise(0).cast("bigint").alias("n_skus"))


def for_brand(catalog_pages: DataFrame, brand_id) -> DataFrame:
    """The responses of one brand; on stored tables the filter reaches the Parquet scan."""
    return catalog_pages.filter(F.col("brand_id") == brand_id)


def combine_catalogs(*scans: DataFrame) -> DataFrame:
    """The bag union of several scans' responses: repeated pages and items all stay."""
    return functools.reduce(lambda a, b: a.unionByName(b), scans)


def catalog_export(catalog_pages: DataFrame, brand_id: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every SKU the catalog lists for one brand, in page order, for the next code sheet.

    The page count comes from the kept first page's item-count header; pages beyond it, and
    pages without a successful response, contribute nothing. SKUs are kept as given.
    Columns: page, position, sku.
    """
    # Bodies are reduced to their SKUs first, so that the choice of responses shuffles those only.
    listed = F.transform(items_of("body"), lambda e, i: F.struct(i.alias("position"), has_key(e, "sku").alias("has_sku"), text_value(e, "sku").alias("sku")))
    pages = for_brand(catalog_pages, brand_id).withColumn("items", F.filter(listed, lambda e: e["has_sku"]))
    kept = kept_pages(pages, ["total_count", "items"])
    n_pages = kept.groupBy("brand_id").agg(F.max(F.when(
        F.col("page") == 1, page_count(parse_header_count("total_count"), page_size))).alias("n_pages"))
    planned = kept.join(n_pages, "brand_id").filter(F.col("page") <= F.col("n_pages"))
    return planned.select("page", F.explode("items").alias("item")).select("page", "item.position", "item.sku")
