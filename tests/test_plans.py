"""Plan shape: pages are parsed by one Python evaluation, and no exchange carries a page body."""

from __future__ import annotations

import os
import re

from stocklens.operators.pages import parsed_captures
from stocklens.plans import jobs
from stocklens.sources.tables import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_with_body(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange" in line and re.search(r"\bbody#", line)]


def test_all_page_kinds_share_one_python_pass(spark, data_dir):
    captures = read_table(spark, os.path.join(data_dir, "sf0.001"), "captures")
    plan = physical(parsed_captures(captures))
    assert plan.count("ArrowEvalPython") == 1
    # Bodies reach the Python pass through a spreading exchange only when the scan has fewer
    # splits than cores; the de-duplicating exchange after it never carries them.
    dedupe = [line for line in plan.splitlines() if "Exchange hashpartitioning(capture_id" in line]
    assert dedupe and not any(re.search(r"\bbody#", line) for line in dedupe)


def test_report_jobs_read_parsed_pages_without_python_or_bodies(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.product_report, jobs.product_report_compat, jobs.current_stock, jobs.min_order_values,
                jobs.single_product_lookup, jobs.bundle_stock):
        plan = physical(job(spark, folder))
        assert "ArrowEvalPython" not in plan, job.__name__
        assert not exchanges_with_body(plan), job.__name__


def test_detail_jobs_scan_only_detail_pages_and_needed_fields(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = jobs.detail_prices(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "kind#" in plan and "= detail" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("stock_rows" not in line and "bom_cells" not in line for line in scan)


def test_shared_tables_follow_new_capture_files(spark, data_dir, tmp_path):
    import shutil

    import pyarrow.parquet as pq

    source = os.path.join(data_dir, "sf0.001")
    folder = tmp_path / "tables"
    (folder / "captures.parquet").mkdir(parents=True)
    for name in ("code_sheet", "catalog_pages", "report_runs", "recipients"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet")
    rows = pq.read_table(os.path.join(source, "captures.parquet"))
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), folder / "captures.parquet" / "part-0.parquet")
    first = jobs.detail_prices(spark, str(folder)).count()
    pq.write_table(rows.slice(half), folder / "captures.parquet" / "part-1.parquet")
    second = jobs.detail_prices(spark, str(folder)).count()
    assert 0 < first < second == jobs.detail_prices(spark, source).count()
