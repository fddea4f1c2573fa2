"""The catalog scan against a made-up product API: sizing, page plan, failed pages kept."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from stocklens.operators.catalog import catalog_counts, catalog_failed_pages, catalog_skus, combine_catalogs, for_brand, page_plan, scan_outcome
from stocklens.schemas import CATALOG_PAGES
from stocklens.sources.catalog_api import ApiResponse, Scan, combined_catalog, read_catalog, scan_catalog, stored_scan

# A made-up API: brand 1 lists 250 items (3 pages, page 2 answers 429), brand 2 fails its
# sizing request, brand 3 raises a transport error on page 2, brand 4 has a header that is
# not a number.
TOTALS = {1: "250", 3: "105", 4: "n/a"}


def fake_api():
    return answer


def answer(brand_id, page, page_size):
    if brand_id == 3 and page == 2:
        raise ConnectionError("made up for the test")
    if brand_id == 2:
        return ApiResponse(500, None, '{"error": "made up"}')
    if brand_id == 1 and page == 2:
        return ApiResponse(429, None, '{"error": "slow down"}')
    total = TOTALS[brand_id]
    n = int(total) if total.isdigit() else 0
    first = (page - 1) * page_size
    items = [{"id": i, "sku": f"{brand_id}{i:05d}"} for i in range(first, min(n, first + page_size))]
    return ApiResponse(200, total, json.dumps(items))


def fixed_clock():
    return datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_scan_sizes_plans_and_keeps_failed_pages(spark, tmp_path):
    scanned = scan_catalog(spark, Scan(fake_api, (1, 2, 3, 4), pages_per_task=2, clock=fixed_clock), str(tmp_path))
    rows = sorted(((r.brand_id, r.page, r.status) for r in scanned.collect()), key=repr)
    # Page 1 of each brand sizes it and is requested once. Then brand 1 has pages 2 (failed) and
    # 3, brand 3 page 2 (transport error, status null); brand 2 and 4 have no more pages.
    assert rows == sorted([(1, 1, 200), (2, 1, 500), (3, 1, 200), (4, 1, 200),
                           (1, 2, 429), (1, 3, 200), (3, 2, None)], key=repr)
    assert {(r.brand_id, r.page) for r in catalog_failed_pages(scanned).collect()} == {(1, 2), (2, 1), (3, 2)}
    assert scanned.select("response_id").distinct().count() == len(rows)
    plan = {(r.brand_id, r.n_pages) for r in page_plan(scanned.filter("status = 200")).collect()}
    assert plan == {(1, 3), (3, 2), (4, 0)}
    # Items of brand 1: pages 1 and 3 (page 2 is lost).
    skus = catalog_skus(for_brand(scanned, 1)).groupBy("page").agg(F.count(F.lit(1)).alias("n"))
    assert {(r.page, r.n) for r in skus.collect()} == {(1, 100), (3, 50)}


def test_combined_scans_keep_every_response(spark, tmp_path):
    first = scan_catalog(spark, Scan(fake_api, (3,), clock=fixed_clock), str(tmp_path))
    second = scan_catalog(spark, Scan(fake_api, (1,), clock=fixed_clock), str(tmp_path))
    assert combine_catalogs(first, second).count() == first.count() + second.count()
    catalog = combined_catalog(spark, str(tmp_path)).groupBy("brand_id").count()
    assert {tuple(row) for row in catalog.collect()} == {(1, 150), (3, 100)}


def test_a_filter_on_brands_reaches_the_requests(spark, tmp_path):
    """Every request leaves a file, so that requests of all tasks can be told."""
    asked = tmp_path / "asked"
    asked.mkdir()

    def noted_api():
        def noted(brand_id, page, page_size):
            (asked / f"{brand_id}-{page}").touch(exist_ok=False)
            return answer(brand_id, page, page_size)

        return noted

    everything = read_catalog(spark, Scan(noted_api, (1, 2, 3, 4), pages_per_task=1, clock=fixed_clock))
    stored_scan(for_brand(everything, 3), str(tmp_path / "one"))
    assert {path.name for path in asked.iterdir()} == {"3-1", "3-2"}
    rest = stored_scan(everything.where("brand_id in (1, 4) and page < 3"), str(tmp_path / "two"))
    assert {path.name for path in asked.iterdir()} == {"3-1", "3-2", "1-1", "1-2", "1-3", "4-1"}
    assert {(row.brand_id, row.page) for row in rest.collect()} == {(1, 1), (1, 2), (4, 1)}


def test_scan_outcome_keeps_failed_and_missing_pages(spark):
    pages = [(1, 1, 1, 200, "150", '[{"sku": null}, {"id": 2}, {"sku": "a"}]', None), (2, 1, 2, None, None, "{}", None),
             (3, 2, 1, 200, "n/a", '[{"sku": "b"}]', None), (4, 3, 1, 500, None, "{}", None), (5, 1, 3, 200, "150", "[] x", None)]
    found = scan_outcome(spark.createDataFrame(pages, CATALOG_PAGES)).collect()
    assert {tuple(row) for row in found} == {(1, 1, 1, 200, 2), (1, 2, None, None, 0), (2, 1, 3, 200, 0), (3, 1, 4, 500, 0), (1, 3, 5, 200, 0)}


def test_only_whole_arrays_list_products(spark):
    bodies = ['[{"sku": "a"}] x', '[{"sku": "b"}][1]', '[{"sku": "c"}], []', ' [{"sku": "d"}]\n', '{"sku": "e"}', '[{"sku": "f", "sku": "g"}]', "", None]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pages = spark.createDataFrame([(i, 1, i, 200, "1", body, None) for i, body in enumerate(bodies)], CATALOG_PAGES)
    assert sorted(row.sku for row in catalog_skus(pages).collect()) == ["d", "g"]


def test_an_empty_catalog_has_its_grand_total(spark):
    failed = spark.createDataFrame([(1, 1, 1, 500, None, "{}", None)], CATALOG_PAGES)
    assert [tuple(row) for row in catalog_counts(failed).collect()] == [(None, None, 0)]
