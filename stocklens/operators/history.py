"""Price and stock history across runs, and the shop's own prices against the supplier's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions import clean_text, normalize_sku
from stocklens.operators.captures import newest_per
from stocklens.operators.catalog import is_json_integer, is_json_number, is_json_string, items_of, text_value


def price_history(prices: DataFrame) -> DataFrame:
    """Each SKU's prices in every run that captured its product page.

    ``prices`` is the output of :func:`stocklens.operators.extract.detail_prices`. When a run
    captured a SKU more than once, its newest capture counts.
    Columns: sku, run_id, fetched_at, net_price, sale_price, retail_price.
    """
    newest = newest_per(prices, ["sku", "run_id"], ["fetched_at", "capture_id"],
                        ["net_price", "sale_price", "retail_price"])
    return newest.select("sku", "run_id", "fetched_at", "net_price", "sale_price", "retail_price")


def price_changes(history: DataFrame) -> DataFrame:
    """Every change of a SKU's sale price between consecutive runs that saw a price.

    The window holds one SKU's runs, so its size is bounded by the number of runs.
    Columns: sku, run_id, fetched_at, old_sale_price, new_sale_price.
    """
    priced = history.filter(F.col("sale_price").isNotNull())
    w = Window.partitionBy("sku").orderBy("fetched_at", "run_id")
    with_prev = priced.withColumn("old_sale_price", F.lag("sale_price").over(w))
    changed = with_prev.filter(F.col("old_sale_price").isNotNull()
                               & (F.col("old_sale_price") != F.col("sale_price")))
    return changed.select("sku", "run_id", "fetched_at", "old_sale_price",
                          F.col("sale_price").alias("new_sale_price"))


def stock_steps(resolved: DataFrame) -> DataFrame:
    """Each SKU's stock amount per run beside the amount of its previous run.

    ``resolved`` is the output of :func:`stocklens.operators.stock.resolved_stock`. A run that
    captured a SKU more than once counts its newest capture; runs are ordered by fetch time,
    then run id. The window holds one SKU's runs, so its size is bounded by the run count.
    Columns: sku, run_id, fetched_at, stock_amount, previous_amount.
    """
    per_run = newest_per(resolved, ["sku", "run_id"], ["fetched_at", "capture_id"], ["stock_amount"])
    w = Window.partitionBy("sku").orderBy("fetched_at", "run_id")
    return per_run.withColumn("previous_amount", F.lag("stock_amount").over(w))


def stock_runout(resolved: DataFrame) -> DataFrame:
    """In how many days each product's stock will run out, from how fast it fell between runs.

    ``resolved`` is the output of :func:`stocklens.operators.stock.resolved_stock` with bundle
    flags; bundles and unknown amounts are left out. Only falls count as use, since a rise is a
    restock. Products without a fall, or seen at one moment only, give no row.
    Columns: sku, fetched_at, stock_amount, daily_use, days_left.
    """
    per_run = newest_per(resolved, ["sku", "run_id"], ["fetched_at", "capture_id"], ["stock_amount", "is_bundle"])
    known = per_run.filter(F.col("stock_amount").isNotNull() & ~F.col("is_bundle"))
    previous = F.lag("stock_amount").over(Window.partitionBy("sku").orderBy("fetched_at", "run_id"))
    steps = known.withColumn("fall", F.greatest(previous - F.col("stock_amount"), F.lit(0)))
    per_sku = steps.groupBy("sku").agg(
        F.sum("fall").alias("outflow"), F.max(F.struct("fetched_at", "run_id", "stock_amount")).alias("last"),
        ((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / F.lit(86_400e6)).alias("days"))
    used = per_sku.filter((F.col("outflow") > 0) & (F.col("days") > 0))
    used = used.withColumn("daily_use", F.col("outflow") / F.col("days"))
    return used.select("sku", "last.fetched_at", "last.stock_amount", "daily_use",
                       (F.col("last.stock_amount") / F.col("daily_use")).alias("days_left"))


def component_stock_history(component_stock: DataFrame, bottlenecks: DataFrame) -> DataFrame:
    """Each bundle component's stock in every run that fetched it, and how many bundles it limited.

    A run's newest capture of a component counts; its stock is null if that fetch failed or
    the amount is unknown. Columns: sku, run_id, fetched_at, stock, n_limited.
    """
    newest = newest_per(component_stock, ["sku", "run_id"], ["fetched_at", "capture_id"], ["stock"])
    limited = bottlenecks.groupBy(F.col("component_sku").alias("sku"), "run_id").agg(
        F.count_distinct(bottlenecks["sku"]).alias("n"))
    return newest.join(limited, ["sku", "run_id"], "left").select(
        "sku", "run_id", "fetched_at", "stock", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_limited"))


def stockouts(resolved: DataFrame) -> DataFrame:
    """SKUs whose stock fell from a positive amount to zero between consecutive runs.

    Unknown amounts match neither side. Columns: sku, run_id, fetched_at, previous_amount.
    """
    fell = stock_steps(resolved).filter((F.col("stock_amount") == 0) & (F.col("previous_amount") > 0))
    return fell.select("sku", "run_id", "fetched_at", "previous_amount")


def restocks(resolved: DataFrame) -> DataFrame:
    """SKUs whose stock came back from zero to a positive amount between consecutive runs.

    The counterpart of :func:`stockouts`: the run where an out-of-stock product can be
    ordered again. Unknown amounts match neither side.
    Columns: sku, run_id, fetched_at, stock_amount.
    """
    back = stock_steps(resolved).filter((F.col("previous_amount") == 0) & (F.col("stock_amount") > 0))
    return back.select("sku", "run_id", "fetched_at", "stock_amount")


def price_order_anomalies(prices: DataFrame) -> DataFrame:
    """Product pages whose prices break the usual order net <= sale <= retail.

    Columns: capture_id, sku, net_price, sale_price, retail_price.
    """
    known = prices.filter(F.col("net_price").isNotNull() & F.col("sale_price").isNotNull()
                          & F.col("retail_price").isNotNull())
    odd = known.filter((F.col("net_price") > F.col("sale_price")) | (F.col("sale_price") > F.col("retail_price")))
    return odd.select("capture_id", "sku", "net_price", "sale_price", "retail_price")


def shop_prices(catalog_pages: DataFrame) -> DataFrame:
    """The shop's own price per code, from its newest catalog response.

    Items need a string ``sku`` (trimmed, non-empty) and a numeric ``price1``. Ties go to the
    larger response_id, then the earlier array position.
    Columns: code, shop_price.
    """
    ok = catalog_pages.filter(F.col("status") == 200)
    items = ok.select("response_id", "fetched_at", F.posexplode(items_of("body")).alias("position", "item"))
    item = F.col("item")
    priced = items.filter(is_json_string(item, "sku") & is_json_number(item, "price1")).select(
        clean_text(text_value(item, "sku")).alias("code"), "fetched_at", "response_id",
        (-F.col("position")).alias("neg_position"),
        F.try_variant_get(item, "$.price1", "double").alias("shop_price"))
    priced = priced.filter(F.col("code") != "")
    newest = newest_per(priced, ["code"], ["fetched_at", "response_id", "neg_position"], ["shop_price"])
    return newest.select("code", "shop_price")


def shop_supplier_price_gap(catalog_pages: DataFrame, prices: DataFrame) -> DataFrame:
    """Each shop code's catalog price against the supplier's newest sale price.

    Columns: code, shop_price, sale_price, gap.
    """
    shop = shop_prices(catalog_pages).withColumn("sku", normalize_sku("code"))
    supplier = newest_per(prices, ["sku"], ["fetched_at", "capture_id"], ["sale_price"])
    joined = shop.join(supplier.filter(F.col("sale_price").isNotNull()), "sku")
    return joined.select("code", "shop_price", "sale_price",
                         (F.col("shop_price") - F.col("sale_price").cast("double")).alias("gap"))


def brand_stock_summary(catalog_pages: DataFrame, current: DataFrame) -> DataFrame:
    """Per shop brand, how many of its listed codes the supplier has in stock right now.

    Codes are the string ``sku`` values of items in successful catalog responses, trimmed,
    non-empty and counted once per brand. ``current`` is the output of
    :func:`stocklens.operators.stock.current_stock`; a code matches the SKU equal to it with
    every ``.`` removed. A code is in stock with a positive amount, out of stock with zero,
    and unknown when the supplier's page was never captured or its amount is unknown.
    Brands are skewed, so codes are de-duplicated and counted with partial aggregation.
    Columns: brand_id, n_codes, n_in_stock, n_out_of_stock, n_unknown.
    """
    ok = catalog_pages.filter(F.col("status") == 200)
    items = ok.select("brand_id", F.explode(items_of("body")).alias("item"))
    codes = items.filter(is_json_string(F.col("item"), "sku")).select(
        "brand_id", clean_text(text_value(F.col("item"), "sku")).alias("code"))
    codes = codes.filter(F.col("code") != "").distinct().withColumn("sku", normalize_sku("code"))
    amounts = current.select("sku", "stock_amount")
    joined = codes.join(amounts, "sku", "left")
    amount = F.col("stock_amount")
    return joined.groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.count_if(amount > 0).alias("n_in_stock"),
        F.count_if(amount == 0).alias("n_out_of_stock"),
        F.count_if(amount.isNull()).alias("n_unknown"))


def shop_product_history(catalog_pages: DataFrame) -> DataFrame:
    """Every version of each shop product, with the time from which and until which it was valid.

    Products are sighted in successful catalog responses, known by an integer ``id``. Of several sightings
    at one moment the last response's first one counts. Sightings without a change extend a version; a product
    that returns to earlier values gets a new one, and the last version stays open. A value
    that is missing or of another JSON type is null. The window holds one product's sightings, one for each scan.
    Columns: product_id, valid_from, valid_to, sku, name, price, stock, status.
    """
    items = catalog_pages.filter(F.col("status") == 200).select(
        "response_id", "fetched_at", F.posexplode(items_of("body")).alias("position", "item"))
    item = F.col("item")

    def number(key: str, kind: str) -> Column:
        return F.when(is_json_number(item, key), F.try_variant_get(item, f"$.{key}", kind))

    seen = items.filter(is_json_integer(item, "id")).select(
        F.try_variant_get(item, "$.id", "bigint").alias("product_id"), "fetched_at",
        F.struct("response_id", -F.col("position")).alias("order"),
        F.struct(
            F.when(is_json_string(item, "sku"), text_value(item, "sku")).alias("sku"),
            F.when(is_json_string(item, "name"), text_value(item, "name")).alias("name"),
            number("price1", "double").alias("price"), number("stockAmount", "double").alias("stock"),
            F.when(is_json_integer(item, "status"), F.try_variant_get(item, "$.status", "bigint")).alias("status")).alias("values"))
    seen = seen.groupBy("product_id", "fetched_at").agg(F.max_by("values", "order").alias("values"))
    in_time = Window.partitionBy("product_id").orderBy("fetched_at")
    versions = seen.withColumn("changed", ~F.col("values").eqNullSafe(F.lag("values").over(in_time))).filter("changed")
    return versions.select("product_id", F.col("fetched_at").alias("valid_from"),
                           F.lead("fetched_at").over(in_time).alias("valid_to"), "values.*")


DIFF_FIELDS = ["outcome", "stock_status", "stock_amount", "net_price", "sale_price", "retail_price", "min_order_value"]


def report_run_diff(report: DataFrame, fetched: DataFrame) -> DataFrame:
    """What changed in each input code's report row since the run before that reported it, one row per field.

    ``report`` is a product report; codes listed several times count once. ``fetched`` (capture_id, fetched_at)
    tells when a product page was fetched, which orders a code's runs. Rows without a usable page have their
    outcome only. Nulls equal each other, and values are given as text.
    Columns: stock_code, run_id, field, previous_run_id, old_value, new_value.
    """
    usable = F.col("outcome").isin("ok", "bad_price", "bad_min_qty")
    values = [F.when(usable | F.lit(name == "outcome"), F.col(name)).cast("string") for name in DIFF_FIELDS]
    rows = report.select("stock_code", "run_id", "detail_capture_id", F.array(*values).alias("values")).distinct()
    rows = rows.join(fetched, F.col("detail_capture_id") == F.col("capture_id"))
    before = F.lag(F.struct("run_id", "values")).over(Window.partitionBy("stock_code").orderBy("fetched_at", "run_id"))
    pairs = rows.withColumn("before", before).filter("before is not null")
    names = F.array(*map(F.lit, DIFF_FIELDS))
    fields = pairs.select("stock_code", "run_id", F.col("before.run_id").alias("previous_run_id"),
                          F.explode(F.arrays_zip(names.alias("field"), F.col("before.values").alias("old"), F.col("values").alias("new"))).alias("f"))
    return fields.filter(~F.col("f.old").eqNullSafe(F.col("f.new"))).select(
        "stock_code", "run_id", F.col("f.field").alias("field"), "previous_run_id",
        F.col("f.old").alias("old_value"), F.col("f.new").alias("new_value"))
