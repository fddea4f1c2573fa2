"""Fetching with a scripted transport: attempts, back-off order, search failures, components."""

from __future__ import annotations

from stocklens.schemas import CODE_SHEET
from stocklens.sources.fetch import Response, fetch_and_store, fetch_products
from tests.builders import GREEN, component_page, detail_page, search_page, stock_row

# Scripted answers per (kind, key): one entry per request in order; an exception string
# stands for a transport failure. All pages are made up for the test.
SCRIPT = {
    ("detail", "10000001"): [503, 200],
    ("search", "100.00.001"): [200],
    ("detail", "10000002"): [200, 200],
    ("search", "100.00.002"): ["ReadTimeout", 200],
    ("detail", "10000003"): [200],
    ("search", "100.00.003"): [500],
    ("detail", "10000004"): [503, 503, 503, 200],
    ("detail", "10000005"): [200],
    ("search", "100.00.005"): [200],
    ("component", "20000001"): [200],
}


def scripted_transport():
    seen: dict = {}

    def transport(kind, url, row):
        key = url.split("SKU=")[-1].split("&")[0] if kind != "search" else url.split("SearchTerm=")[-1]
        n = seen.get((kind, key), 0)
        seen[(kind, key)] = n + 1
        answer = SCRIPT[(kind, key)][n]
        if isinstance(answer, str):
            raise TimeoutError(answer)
        if answer != 200:
            return Response(answer, "<html>error</html>")
        if kind == "detail":
            parts = ["200.00.001", "200.00.001"] if key == "10000005" else None
            return Response(200, detail_page(rows=[stock_row(4, "Stokta mevcut", GREEN)], components=parts))
        if kind == "search":
            return Response(200, search_page(" 2 "))
        return Response(200, component_page([stock_row(9, "Stokta mevcut", GREEN)]))

    return transport


def test_fetch_products_follows_attempt_rules(spark):
    codes = spark.createDataFrame([(i, "stock_codes_1.xlsx", i + 1, f"100.00.00{i}") for i in range(1, 6)], CODE_SHEET)
    caps = fetch_products(codes, scripted_transport, run_id=7, partitions=1, sleep=lambda s: None).collect()
    got = sorted((r.key, r.kind, r.attempt, r.status, r.error is not None) for r in caps)
    assert got == sorted([
        ("10000001", "detail", 1, 503, False), ("10000001", "detail", 2, 200, False), ("100.00.001", "search", 2, 200, False),
        ("10000002", "detail", 1, 200, False), ("100.00.002", "search", 1, None, True),
        ("10000002", "detail", 2, 200, False), ("100.00.002", "search", 2, 200, False),
        ("10000003", "detail", 1, 200, False), ("100.00.003", "search", 1, 500, False),
        ("10000004", "detail", 1, 503, False), ("10000004", "detail", 2, 503, False), ("10000004", "detail", 3, 503, False),
        ("10000005", "detail", 1, 200, False), ("100.00.005", "search", 1, 200, False),
        ("20000001", "component", 1, 200, False),
    ])
    assert len({r.capture_id for r in caps}) == len(caps)
    assert all(r.run_id == 7 and r.ingested_at >= r.fetched_at for r in caps)


def test_stored_fetch_requests_each_page_once(spark, tmp_path):
    log = tmp_path / "requests.log"

    def logging_transport():
        inner = scripted_transport()

        def transport(kind, url, row):
            with open(log, "a") as fh:
                fh.write(url + "\n")
            return inner(kind, url, row)

        return transport

    codes = spark.createDataFrame([(i, "stock_codes_1.xlsx", i + 1, f"100.00.00{i}") for i in range(1, 6)], CODE_SHEET)
    table = str(tmp_path / "captures")
    stored = fetch_and_store(codes, logging_transport, 7, table, partitions=1, sleep=lambda s: None)
    first, second = stored.count(), stored.filter("kind = 'detail'").count()
    assert first == 15 and second == 9
    assert len(log.read_text().splitlines()) == first
    assert {r.run_id for r in spark.read.parquet(table).select("run_id").distinct().collect()} == {7}
