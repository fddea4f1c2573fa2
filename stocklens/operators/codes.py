"""The code sheet: intake order, request keys, requests, refresh due dates and audits."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions import clean_text, normalize_sku
from stocklens.operators.ordering import with_positions
from stocklens.profile import DEFAULT_PROFILE, SiteProfile

INPUT_ORDER = ["source_file", "row_no", "row_id"]
_DOTTED_CODE = r"^[0-9]{3}\.[0-9]{2}\.[0-9]{3}$"


def code_sheet_intake(code_sheet: DataFrame) -> DataFrame:
    """The ordered input codes of a report run.

    Rows with a null code are dropped; every other code is kept exactly as typed (blank,
    padded and repeated codes included). ``input_pos`` numbers the kept rows from 1 in input
    order: workbook name, then sheet row, then row id.
    Columns: input_pos, source_file, row_no, stock_code.
    """
    kept = code_sheet.filter(F.col("stock_code").isNotNull()).select(*INPUT_ORDER, "stock_code")
    positioned = with_positions(kept, INPUT_ORDER, "input_pos")
    return positioned.select("input_pos", "source_file", "row_no", "stock_code")


def code_keys(code_sheet: DataFrame) -> DataFrame:
    """The supplier SKU of each code: the code with every ASCII full stop removed.

    Columns: row_id, stock_code, sku.
    """
    return code_sheet.filter(F.col("stock_code").isNotNull()).select(
        "row_id", "stock_code", normalize_sku("stock_code").alias("sku"))


def distinct_codes(code_sheet: DataFrame) -> DataFrame:
    """Distinct non-null codes as given, with their SKU. Columns: stock_code, sku."""
    return code_sheet.filter(F.col("stock_code").isNotNull()).select("stock_code").distinct().select(
        "stock_code", normalize_sku("stock_code").alias("sku"))


def fetch_requests(code_sheet: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                   base: str | None = None) -> DataFrame:
    """The distinct product and search page requests needed for all input codes.

    Product pages are keyed by SKU and search pages by the code as given; nothing is trimmed
    or URL-encoded. Each (kind, key) is requested once however often the code repeats.
    Columns: kind, key, url.
    """
    root = profile.base_url if base is None else base
    codes = code_sheet.filter(F.col("stock_code").isNotNull()).select("stock_code").distinct()
    detail = codes.select(F.lit("detail").alias("kind"), normalize_sku("stock_code").alias("key"))
    detail = detail.withColumn("url", F.concat(F.lit(root + profile.detail_path), "key",
                                               F.lit(profile.detail_suffix)))
    search = codes.select(F.lit("search").alias("kind"), F.col("stock_code").alias("key"))
    search = search.withColumn("url", F.concat(F.lit(root + profile.search_path), "key"))
    # The URL follows from (kind, key), so repeated codes collapse with a plain distinct.
    return detail.unionByName(search).distinct()


def component_requests(edges: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                       base: str | None = None) -> DataFrame:
    """The component page requests of each run: one per component that the run's bundles list.

    ``edges`` is the output of :func:`stocklens.operators.extract.bom_edges` for bundle pages.
    A component that many bundles share is requested once and serves them all.
    Columns: run_id, kind, key, url, n_bundles.
    """
    root = profile.base_url if base is None else base
    keys = edges.groupBy("run_id", F.col("component_sku").alias("key")).agg(
        F.count_distinct("parent_sku").alias("n_bundles"))
    return keys.select("run_id", F.lit("component").alias("kind"), "key",
                       F.concat(F.lit(root + profile.detail_path), "key",
                                F.lit(profile.component_suffix)).alias("url"), "n_bundles")


def resume_requests(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """The ``requests`` (kind, key, url) that an interrupted run still needs.

    ``captures`` are the run's own. A request is done once any attempt at it got status 200;
    ``n_attempts`` counts the failed attempts at the others, 0 for pages never tried.
    Columns: kind, key, url, n_attempts.
    """
    tried = captures.groupBy("kind", "key").agg(
        F.count_distinct("capture_id").alias("n"), F.max(F.col("status").eqNullSafe(200)).alias("done"))
    left = requests.join(tried, ["kind", "key"], "left").filter(~F.coalesce("done", F.lit(False)))
    return left.select("kind", "key", "url", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_attempts"))


def due_for_refresh(code_sheet: DataFrame, captures: DataFrame, as_of: datetime,
                    ttl: timedelta, margin: timedelta) -> DataFrame:
    """Codes whose product page was never captured successfully, or not recently enough.

    A code is due when it has no status-200 product capture fetched at or before ``as_of``,
    or when its newest one is at least ``ttl - margin`` old.
    Columns: stock_code, last_ok.
    """
    good = captures.filter((F.col("kind") == "detail") & (F.col("status") == 200)
                           & (F.col("fetched_at") <= F.lit(as_of)))
    last_ok = good.groupBy(F.col("key").alias("sku")).agg(F.max("fetched_at").alias("last_ok"))
    codes = distinct_codes(code_sheet)
    joined = codes.join(last_ok, "sku", "left")
    stale_before = F.lit(as_of) - F.lit(ttl - margin)
    due = F.col("last_ok").isNull() | (F.col("last_ok") <= stale_before)
    return joined.filter(due).select("stock_code", "last_ok")


def sheet_duplicates(code_sheet: DataFrame) -> DataFrame:
    """Codes listed more than once, exactly as typed, with their row and workbook counts.

    Columns: stock_code, n_rows, n_files, first_row_id.
    """
    rows = code_sheet.filter(F.col("stock_code").isNotNull())
    grouped = rows.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.min(F.struct(*INPUT_ORDER)).getField("row_id").alias("first_row_id"))
    return grouped.filter(F.col("n_rows") >= 2)


def checked_codes(code_sheet: DataFrame) -> DataFrame:
    """Every sheet row with the first format rule its code breaks, null when it is well formed.

    Reasons in order: ``null`` (no code), ``blank`` (only white space), ``bad_format`` (not
    three digits, dot, two digits, dot, three digits after trimming). A row-wise projection,
    so nothing is shuffled. Columns: row_id, source_file, row_no, stock_code, reason.
    """
    t = clean_text("stock_code")
    reason = (F.when(F.col("stock_code").isNull(), F.lit("null"))
              .when(t == "", F.lit("blank"))
              .when(~t.rlike(_DOTTED_CODE), F.lit("bad_format")))
    return code_sheet.select("row_id", "source_file", "row_no", "stock_code", reason.alias("reason"))


def code_format_audit(code_sheet: DataFrame) -> DataFrame:
    """Sheet rows whose code is missing, blank or not a dotted 3.2.3 digit code.

    Columns: row_id, source_file, row_no, stock_code, reason.
    """
    return checked_codes(code_sheet).filter(F.col("reason").isNotNull())


def sheet_catalog_reconciliation(code_sheet: DataFrame, catalog_codes: DataFrame) -> DataFrame:
    """Codes that are in exactly one of the code sheet and the shop catalog.

    ``catalog_codes`` has one column ``code`` (string SKUs from catalog items). Both sides are
    trimmed of Unicode white space and empty codes are dropped. One tagged union and one
    grouped aggregate replace a full outer join, so duplicates collapse before the shuffle.
    Columns: code, in_sheet, in_catalog.
    """
    sheet = code_sheet.select(clean_text("stock_code").alias("code"),
                              F.lit(True).alias("s"), F.lit(False).alias("c"))
    shop = catalog_codes.select(clean_text("code").alias("code"),
                                F.lit(False).alias("s"), F.lit(True).alias("c"))
    both = sheet.unionByName(shop).filter(F.col("code").isNotNull() & (F.col("code") != ""))
    grouped = both.groupBy("code").agg(F.bool_or("s").alias("in_sheet"), F.bool_or("c").alias("in_catalog"))
    return grouped.filter(F.col("in_sheet") != F.col("in_catalog"))


def repaired_codes(code_sheet: DataFrame) -> DataFrame:
    """Every code in the dotted form that the supplier's search expects, if it can be brought into it.

    Full-width digits and dots become plain ones and white space goes. Eight digits, plain or dotted 3.2.3, with or
    without the ``.0`` that spreadsheets leave, then make a code. ``result`` is ``kept``, ``repaired`` or ``rejected``,
    with a null code. Repairing a repaired code changes nothing.
    Columns: row_id, source_file, row_no, stock_code, code, result.
    """
    plain = F.regexp_replace(F.translate("stock_code", "０１２３４５６７８９．", "0123456789."), r"(?U)\s", "")
    form = r"^([0-9]{3})(\.?)([0-9]{2})\2([0-9]{3})(\.0)?$"
    code = F.when(plain.rlike(form), F.regexp_replace(plain, form, r"$1.$3.$4"))
    rows = code_sheet.filter(F.col("stock_code").isNotNull()).withColumn("code", code)
    result = F.when(F.col("code").isNull(), "rejected").when(F.col("code") == F.col("stock_code"), "kept").otherwise("repaired")
    return rows.select("row_id", "source_file", "row_no", "stock_code", "code", result.alias("result"))
