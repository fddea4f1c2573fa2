"""The product report: for each input code of a run, prices, stock, minimum order and outcome.

The pipeline is decorrelated: each captured page is reduced once to its facts (keyed by
capture_id), the attempt that counts is chosen per (run, kind, key), and input codes are
joined to those by key. There is no per-code loop and no nested request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions import clean_text, normalize_sku, parse_price, parse_signed_int, price_text
from stocklens.operators.captures import chosen_attempts
from stocklens.operators.extract import search_existence, search_min_qty
from stocklens.operators.stock import bundle_stock, stock_columns
from stocklens.profile import DEFAULT_PROFILE, SiteProfile

OUTCOMES = ("ok", "fetch_failed", "search_failed", "not_found", "bad_price", "bad_min_qty")
NOT_FETCHED = "not_fetched"

# Column names of the original eight-column report, in its order.
COMPAT_COLUMNS = (
    "stock_code",
    "kdv_haric_tavsiye_edilen_perakende_fiyat",
    "kdv_haric_net_fiyat",
    "kdv_haric_satis_fiyati",
    "stok_durumu",
    "stock_amount",
    "minimum_alis_fiyati",
    "minimum_alis_carpi_kdv_haric_satis",
)


def detail_facts(details: DataFrame, components: DataFrame,
                 profile: SiteProfile = DEFAULT_PROFILE, buckets: int = 8,
                 id_name: str = "capture_id") -> DataFrame:
    """Per product capture: price texts and values, bundle flag, resolved stock.

    Bundles take status and amount from their components; their own stock rows are ignored.
    Columns: ``id_name`` (the capture_id), net_text, sale_text, retail_text, net_price,
    sale_price, retail_price, is_bundle, n_unknown, stock_status, stock_amount.
    """
    spans = F.col("page.prices")
    tok = profile.currency_token
    facts = details.select(
        "capture_id",
        price_text(F.get(spans, 0), tok).alias("net_text"),
        price_text(F.get(spans, 1), tok).alias("sale_text"),
        price_text(F.get(spans, 2), tok).alias("retail_text"),
        parse_price(F.get(spans, 0), tok).alias("net_price"),
        parse_price(F.get(spans, 1), tok).alias("sale_price"),
        parse_price(F.get(spans, 2), tok).alias("retail_price"),
        parse_price(F.get(spans, 1), tok, as_double=True).alias("sale_double"),
        F.coalesce(F.col("page.is_bundle"), F.lit(False)).alias("is_bundle"),
        *stock_columns(profile))
    bundles = bundle_stock(details, components, profile, buckets).select(
        "capture_id", F.col("stock").alias("bundle_stock"), "n_unknown")
    facts = facts.join(bundles, "capture_id", "left")
    return facts.select(
        F.col("capture_id").alias(id_name), "net_text", "sale_text", "retail_text", "net_price", "sale_price",
        "retail_price", "sale_double", "is_bundle",
        F.when(F.col("is_bundle"), F.col("n_unknown")).alias("n_unknown"),
        F.when(F.col("is_bundle"), F.lit(profile.bundle_status)).otherwise(F.col("stock_status"))
         .alias("stock_status"),
        F.when(F.col("is_bundle"), F.col("bundle_stock")).otherwise(F.col("stock_amount"))
         .alias("stock_amount"))


def _facts(facts: DataFrame | None, details: DataFrame, components: DataFrame,
           profile: SiteProfile, buckets: int) -> DataFrame:
    """Detail facts keyed by ``detail_capture_id``: the given ones, else computed."""
    if facts is None:
        return detail_facts(details, components, profile, buckets, id_name="detail_capture_id")
    return facts.select(F.col("capture_id").alias("detail_capture_id"),
                        *[c for c in facts.columns if c != "capture_id"])


def search_facts(searches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                 id_name: str = "capture_id") -> DataFrame:
    """Per search capture: minimum quantity text and value, and whether the code exists.

    Columns: ``id_name`` (the capture_id), min_qty_text, min_qty, exists.
    """
    qty_text = clean_text(F.col("page.min_qty"))
    phrase = F.concat(F.col("key"), F.lit(profile.not_found_suffix))
    missing = F.coalesce(F.col("page.headline").contains(phrase), F.lit(False))
    return searches.select(F.col("capture_id").alias(id_name), qty_text.alias("min_qty_text"),
                           parse_signed_int(qty_text).alias("min_qty"),
                           (~missing).alias("exists"))


def counting_attempts(captures: DataFrame, max_attempts: int = 3,
                      chosen: DataFrame | None = None) -> DataFrame:
    """The attempts that count: ``chosen`` when the caller already holds them (the output of
    :func:`stocklens.operators.captures.chosen_attempts` with fetch times), else computed."""
    return chosen if chosen is not None else chosen_attempts(captures, max_attempts, with_fetched_at=True)


def _chosen(chosen: DataFrame, kind: str, prefix: str, run_id: int | None) -> DataFrame:
    chosen = chosen.filter(F.col("kind") == kind)
    if run_id is not None:
        chosen = chosen.filter(F.col("run_id") == run_id)
    return chosen.select(
        F.col("run_id").alias(f"{prefix}_run_id"), F.col("key").alias(f"{prefix}_key"),
        F.col("capture_id").alias(f"{prefix}_capture_id"), F.col("ok").alias(f"{prefix}_ok"),
        F.col("fetched_at").alias(f"{prefix}_fetched_at"))


def code_pages(intake: DataFrame, captures: DataFrame, run_id: int | None = None,
               max_attempts: int = 3, chosen: DataFrame | None = None) -> DataFrame:
    """Every input row with the product and search page that count for it in a run.

    With ``run_id`` every input row is kept, with nulls where the run has no capture. Without
    it, each run contributes the input rows whose product page it requested (the codes that
    run read), so the result covers all runs without pairing every code with every run.
    Columns: run_id, input_pos, stock_code, detail_capture_id, detail_ok, search_capture_id,
    search_ok, detail_fetched_at, search_fetched_at.
    """
    chosen = counting_attempts(captures, max_attempts, chosen)
    detail = _chosen(chosen, "detail", "d", run_id)
    search = _chosen(chosen, "search", "s", run_id)
    rows = intake.select("input_pos", "stock_code", normalize_sku("stock_code").alias("sku"))
    how = "left" if run_id is not None else "inner"
    rows = rows.join(detail, rows["sku"] == detail["d_key"], how)
    run = F.lit(run_id).cast("bigint") if run_id is not None else F.col("d_run_id")
    rows = rows.withColumn("run_id", run)
    rows = rows.join(search, (rows["run_id"] == search["s_run_id"]) & (rows["stock_code"] == search["s_key"]),
                     "left")
    return rows.select(
        "run_id", "input_pos", "stock_code",
        F.col("d_capture_id").alias("detail_capture_id"), F.col("d_ok").alias("detail_ok"),
        F.col("s_capture_id").alias("search_capture_id"), F.col("s_ok").alias("search_ok"),
        F.col("d_fetched_at").alias("detail_fetched_at"), F.col("s_fetched_at").alias("search_fetched_at"))


def code_listing(code_sheet: DataFrame, captures: DataFrame, searches: DataFrame,
                 profile: SiteProfile = DEFAULT_PROFILE, max_attempts: int = 3,
                 chosen: DataFrame | None = None) -> DataFrame:
    """Per run, the distinct codes the supplier lists (true) or does not carry (false).

    Codes without a successful chosen search in the run appear in neither set.
    Columns: run_id, stock_code, listed, search_fetched_at.
    """
    codes = code_sheet.filter(F.col("stock_code").isNotNull()).select("stock_code").distinct()
    chosen = _chosen(counting_attempts(captures, max_attempts, chosen), "search", "s", None).filter("s_ok")
    exists = search_existence(searches, profile).select(F.col("capture_id").alias("s_capture_id"), "exists")
    rows = codes.join(chosen, codes["stock_code"] == chosen["s_key"]).join(exists, "s_capture_id")
    return rows.select(F.col("s_run_id").alias("run_id"), "stock_code",
                       F.col("exists").alias("listed"), F.col("s_fetched_at").alias("search_fetched_at"))


def unlisted_latest(listing: DataFrame) -> DataFrame:
    """Codes the supplier did not carry at the latest run that searched them successfully.

    Columns: stock_code, run_id.
    """
    latest = listing.groupBy("stock_code").agg(
        F.max(F.struct("search_fetched_at", "run_id", "listed")).alias("l"))
    return latest.filter(~F.col("l.listed")).select("stock_code", F.col("l.run_id").alias("run_id"))


def min_order_values(code_sheet: DataFrame, captures: DataFrame, details: DataFrame,
                     searches: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                     max_attempts: int = 3, chosen: DataFrame | None = None) -> DataFrame:
    """Per run and distinct code with both pages fetched: sale price times minimum quantity.

    The product is exact and unrounded, and null when either factor is unknown.
    Columns: run_id, stock_code, sale_price, min_qty, min_order_value, fetched_at (the
    counting product page's fetch time, which orders a code's runs).
    """
    codes = code_sheet.filter(F.col("stock_code").isNotNull()).select("stock_code").distinct().select(
        "stock_code", normalize_sku("stock_code").alias("sku"))
    chosen = counting_attempts(captures, max_attempts, chosen)
    detail = _chosen(chosen, "detail", "d", None).filter("d_ok")
    search = _chosen(chosen, "search", "s", None).filter("s_ok")
    prices = details.select(F.col("capture_id").alias("d_capture_id"),
                            parse_price(F.get(F.col("page.prices"), 1), profile.currency_token).alias("sale_price"))
    qty = search_min_qty(searches).select(F.col("capture_id").alias("s_capture_id"), "min_qty")
    rows = codes.join(detail, codes["sku"] == detail["d_key"])
    rows = rows.join(search, (rows["d_run_id"] == search["s_run_id"]) & (rows["stock_code"] == search["s_key"]))
    rows = rows.join(prices, "d_capture_id", "left").join(qty, "s_capture_id", "left")
    return rows.select(F.col("d_run_id").alias("run_id"), "stock_code", "sale_price", "min_qty",
                       F.try_multiply(F.col("sale_price"), F.col("min_qty")).alias("min_order_value"),
                       F.col("d_fetched_at").alias("fetched_at"))


def min_order_value_changes(values: DataFrame) -> DataFrame:
    """Changes of a code's minimum order value between consecutive runs that priced it.

    ``values`` is the output of :func:`min_order_values`; rows with an unknown value are
    skipped, and a code's runs are ordered by fetch time, then run id. Each change says
    whether the sale price, the minimum quantity or both moved. The window holds one code's
    runs, so its size is bounded by the number of runs.
    Columns: stock_code, run_id, old_value, new_value, price_changed, qty_changed.
    """
    priced = values.filter(F.col("min_order_value").isNotNull())
    w = Window.partitionBy("stock_code").orderBy("fetched_at", "run_id")
    prev = priced.select("*", F.lag(F.struct("sale_price", "min_qty", "min_order_value")).over(w).alias("p"))
    changed = prev.filter(F.col("p").isNotNull() & (F.col("p.min_order_value") != F.col("min_order_value")))
    return changed.select(
        "stock_code", "run_id", F.col("p.min_order_value").alias("old_value"),
        F.col("min_order_value").alias("new_value"),
        (F.col("p.sale_price") != F.col("sale_price")).alias("price_changed"),
        (F.col("p.min_qty") != F.col("min_qty")).alias("qty_changed"))


def product_report(intake: DataFrame, captures: DataFrame, details: DataFrame,
                   searches: DataFrame, components: DataFrame, run_id: int | None = None,
                   profile: SiteProfile = DEFAULT_PROFILE, max_attempts: int = 3,
                   buckets: int = 8, chosen: DataFrame | None = None,
                   facts: DataFrame | None = None) -> DataFrame:
    """The typed product report: one row per input code of a run, with its outcome.

    Outcomes, in order of precedence: ``fetch_failed`` (no product page within the attempt
    limit), ``search_failed`` (no search page), ``not_found`` (the supplier does not carry
    the code), ``bad_price`` (sale price missing or unparseable), ``bad_min_qty`` (minimum
    quantity missing or not an integer), else ``ok``. With ``run_id``, codes that run never
    requested are reported as ``not_fetched``. Prices and stock are kept for ``bad_price`` and
    ``bad_min_qty`` rows; a ``not_found`` row carries the not-on-site status text.

    Columns: run_id, input_pos, stock_code, retail_price, net_price, sale_price, stock_status,
    stock_amount, min_qty, min_order_value, outcome, is_bundle, unknown_components,
    detail_capture_id, search_capture_id, plus the text forms used by the compatible report.
    ``chosen`` and ``facts`` (the output of :func:`detail_facts`) may be passed when the
    caller already holds them.
    """
    pages = code_pages(intake, captures, run_id, max_attempts, chosen)
    dfacts = _facts(facts, details, components, profile, buckets)
    sfacts = search_facts(searches, profile, id_name="search_capture_id")
    rows = pages.join(dfacts, "detail_capture_id", "left").join(sfacts, "search_capture_id", "left")
    outcome = (F.when(F.col("detail_ok").isNull(), F.lit(NOT_FETCHED))
               .when(~F.col("detail_ok"), F.lit("fetch_failed"))
               .when(~F.coalesce(F.col("search_ok"), F.lit(False)), F.lit("search_failed"))
               .when(~F.col("exists"), F.lit("not_found"))
               .when(F.col("sale_price").isNull(), F.lit("bad_price"))
               .when(F.col("min_qty").isNull(), F.lit("bad_min_qty"))
               .otherwise(F.lit("ok")))
    rows = rows.withColumn("outcome", outcome)
    usable = F.col("outcome").isin("ok", "bad_price", "bad_min_qty")

    def keep(c):
        return F.when(usable, F.col(c))

    status = (F.when(usable, F.col("stock_status"))
              .when(F.col("outcome") == "not_found", F.lit(profile.not_on_site_text)))
    return rows.select(
        "run_id", "input_pos", "stock_code",
        keep("retail_price").alias("retail_price"), keep("net_price").alias("net_price"),
        keep("sale_price").alias("sale_price"), status.alias("stock_status"),
        keep("stock_amount").alias("stock_amount"), keep("min_qty").alias("min_qty"),
        F.when(usable, F.try_multiply(F.col("sale_price"), F.col("min_qty"))).alias("min_order_value"),
        "outcome", keep("is_bundle").alias("is_bundle"),
        keep("n_unknown").cast("bigint").alias("unknown_components"),
        "detail_capture_id", "search_capture_id",
        keep("retail_text").alias("retail_text"), keep("net_text").alias("net_text"),
        keep("sale_text").alias("sale_text"), keep("min_qty_text").alias("min_qty_text"),
        keep("sale_double").alias("sale_double"))


def product_report_compat(report: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The report in its original eight-column form, led by run_id and input_pos.

    Prices stay texts (currency removed, separators kept), the order value is a double, and
    every row whose outcome is not ``ok`` collapses to the error marker with all else null.
    """
    ok = F.col("outcome") == "ok"

    def keep(c):
        return F.when(ok, F.col(c))

    value = F.try_multiply(F.col("sale_double"), parse_signed_int(F.col("min_qty_text")).cast("double"))
    return report.select(
        "run_id", "input_pos",
        F.col("stock_code").alias(COMPAT_COLUMNS[0]),
        keep("retail_text").alias(COMPAT_COLUMNS[1]),
        keep("net_text").alias(COMPAT_COLUMNS[2]),
        keep("sale_text").alias(COMPAT_COLUMNS[3]),
        F.when(ok, F.col("stock_status")).otherwise(F.lit(profile.error_marker)).alias(COMPAT_COLUMNS[4]),
        keep("stock_amount").alias(COMPAT_COLUMNS[5]),
        keep("min_qty_text").alias(COMPAT_COLUMNS[6]),
        F.when(ok, value).alias(COMPAT_COLUMNS[7]))


def product_outcomes(report: DataFrame) -> DataFrame:
    """Each input code of a run with its outcome. Columns: run_id, input_pos, stock_code, outcome."""
    return report.select("run_id", "input_pos", "stock_code", "outcome")


def outcome_counts(report: DataFrame) -> DataFrame:
    """Report rows per run and outcome. Columns: run_id, outcome, n_rows."""
    return report.groupBy("run_id", "outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def single_product_lookup(codes: DataFrame, captures: DataFrame, details: DataFrame,
                          searches: DataFrame, components: DataFrame,
                          profile: SiteProfile = DEFAULT_PROFILE, max_attempts: int = 3,
                          buckets: int = 8, chosen: DataFrame | None = None,
                          facts: DataFrame | None = None) -> DataFrame:
    """Look codes up at the newest run that requested them, showing the raw fetch outcome.

    ``codes`` has a column ``stock_code``; a one-row frame looks up one code. Unlike the
    report, a code the supplier does not carry shows the not-on-site text in its status,
    and the HTTP status of the chosen product and search attempts is shown.
    Columns: stock_code, run_id, detail_status, search_status, exists, stock_status,
    stock_amount, net_price, sale_price, retail_price, min_qty_text, outcome.
    """
    chosen = counting_attempts(captures, max_attempts, chosen)
    detail = chosen.filter(F.col("kind") == "detail").select(
        F.col("key").alias("sku"), "run_id", F.col("capture_id").alias("detail_capture_id"),
        F.col("status").alias("detail_status"), F.col("ok").alias("detail_ok"), "fetched_at")
    wanted = codes.select("stock_code").distinct().withColumn("sku", normalize_sku("stock_code"))
    newest = wanted.join(detail, "sku").groupBy("stock_code").agg(
        F.max(F.struct("fetched_at", "run_id", "detail_capture_id", "detail_status", "detail_ok")).alias("d"))
    newest = newest.select("stock_code", "d.run_id", "d.detail_capture_id", "d.detail_status", "d.detail_ok")
    search = chosen.filter(F.col("kind") == "search").select(
        F.col("key").alias("stock_code"), "run_id", F.col("capture_id").alias("search_capture_id"),
        F.col("status").alias("search_status"), F.col("ok").alias("search_ok"))
    rows = newest.join(search, ["stock_code", "run_id"], "left")
    dfacts = _facts(facts, details, components, profile, buckets)
    sfacts = search_facts(searches, profile, id_name="search_capture_id")
    rows = rows.join(dfacts, "detail_capture_id", "left").join(sfacts, "search_capture_id", "left")
    outcome = (F.when(~F.col("detail_ok"), F.lit("fetch_failed"))
               .when(~F.coalesce(F.col("search_ok"), F.lit(False)), F.lit("search_failed"))
               .when(~F.col("exists"), F.lit("not_found"))
               .otherwise(F.lit("found")))
    status = F.when(~F.col("exists"), F.lit(profile.not_on_site_text)).otherwise(F.col("stock_status"))
    return rows.select(
        "stock_code", "run_id", "detail_status", "search_status", "exists",
        status.alias("stock_status"), "stock_amount", "net_price", "sale_price", "retail_price",
        "min_qty_text", outcome.alias("outcome"))
