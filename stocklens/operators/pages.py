"""Parsing captured pages once, into the fields the operators need.

Each page kind (product detail, search, bundle component) has one field set.
:func:`parsed_captures` parses a table of mixed kinds in one Python pass, each body with its
own kind's fields, so the bodies are read once; :func:`pages_of_kind` then gives one kind's
pages. :func:`parsed_pages` parses a single kind. Parsing happens before copies are
removed, so the exchange that removes the copies carries the extracted fields and never the
page body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.html import Field, extract_fields, kind_extractor
from stocklens.profile import DEFAULT_PROFILE, SiteProfile


def detail_fields(profile: SiteProfile = DEFAULT_PROFILE) -> tuple[Field, ...]:
    """Fields of a product page: price spans, stock rows, banner, bundle marker and BOM cells."""
    return (
        Field("prices", "texts", profile.price_selector),
        Field("stock_rows", "rows", profile.stock_row_selector, fields=(
            Field("qty", "text", profile.row_qty_selector),
            Field("flag", "text", profile.row_flag_selector),
        )),
        Field("banner", "text", profile.banner_selector),
        Field("is_bundle", "exists", profile.bundle_marker_selector),
        Field("bom_cells", "rows", profile.bom_cell_selector, fields=(
            Field("link", "text", profile.bom_link_selector),
            Field("text", "text", ""),
        )),
    )


def search_fields(profile: SiteProfile = DEFAULT_PROFILE) -> tuple[Field, ...]:
    """Fields of a search page: the minimum-quantity input and the first headline."""
    return (
        Field("min_qty", "attr", profile.min_qty_selector, attr=profile.min_qty_attribute),
        Field("headline", "text", profile.headline_selector),
    )


def component_fields(profile: SiteProfile = DEFAULT_PROFILE) -> tuple[Field, ...]:
    """Fields of a bundle component page: the green availability flag and the first quantity."""
    return (
        Field("green_flag", "text", profile.green_flag_selector),
        Field("qty", "text", profile.any_qty_selector),
    )


_FIELDS = {"detail": detail_fields, "search": search_fields, "component": component_fields}


def spread_for_parsing(rows: DataFrame) -> DataFrame:
    """Give the Python parse at least one task per core.

    Parsing is CPU-bound, so a scan with fewer splits than cores (a small table stored as
    one file) is spread round-robin first. A large table already has far more splits than
    cores, and then nothing is shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        return rows.repartition(cores)
    return rows


def parsed_pages(captures: DataFrame, kind: str, profile: SiteProfile = DEFAULT_PROFILE,
                 successful_only: bool = True) -> DataFrame:
    """Captures of one kind with their page fields in a struct column ``page``.

    Columns: capture_id, run_id, key, status, fetched_at, page. With ``successful_only`` only
    status-200 captures are kept; otherwise every capture is kept and only status-200 bodies
    are parsed. Repeated deliveries of one capture appear once.
    """
    rows = captures.filter(F.col("kind") == kind)
    if successful_only:
        rows = rows.filter(F.col("status") == 200)
    rows = rows.select(
        "capture_id", "run_id", "key", "status", "fetched_at",
        F.when(F.col("status") == 200, F.col("body")).alias("body"))
    parsed = extract_fields(spread_for_parsing(rows), _FIELDS[kind](profile), out_col="page")
    return parsed.dropDuplicates(["capture_id"])


PAGE_META = ["capture_id", "run_id", "kind", "key", "attempt", "status", "fetched_at"]


def parsed_captures(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every capture of a known page kind with its page fields, each body parsed once.

    One scan and one Python pass serve all page kinds: a status-200 body is parsed with its
    own kind's field set into struct column ``pages`` (fields ``detail``, ``search`` and
    ``component``, only the row's own kind filled); other rows carry no body into the pass.
    Repeated deliveries are removed after parsing, so only extracted fields are shuffled.
    Columns: capture_id, run_id, kind, key, attempt, status, fetched_at, pages. The attempt
    metadata is kept, so the same rows also serve to choose the attempt that counts.
    """
    field_sets = tuple((kind, make(profile)) for kind, make in _FIELDS.items())
    rows = captures.filter(F.col("kind").isin(*_FIELDS)).select(
        *PAGE_META, F.when(F.col("status") == 200, F.col("body")).alias("body"))
    udf = kind_extractor(field_sets)
    parsed = spread_for_parsing(rows).select(*PAGE_META, udf(F.col("kind"), F.col("body")).alias("pages"))
    return parsed.dropDuplicates(["capture_id"])


def pages_of_kind(parsed: DataFrame, kind: str, successful_only: bool = True) -> DataFrame:
    """The captures of one kind from :func:`parsed_captures`, shaped like :func:`parsed_pages`.

    Columns: capture_id, run_id, key, status, fetched_at, page.
    """
    rows = parsed.filter(F.col("kind") == kind)
    if successful_only:
        rows = rows.filter(F.col("status") == 200)
    return rows.select("capture_id", "run_id", "key", "status", "fetched_at",
                       F.col("pages").getField(kind).alias("page"))
