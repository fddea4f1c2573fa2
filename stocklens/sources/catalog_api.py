"""The shop's paged product API as a Spark data source.

Planning a scan asks for page 1 of every brand, whose ``total_count`` header sizes the brand, and cuts the other pages into
ranges, one for each task. A filter on ``brand_id`` takes part in the planning, so brands that it leaves out are never
requested. Each response becomes one ``catalog_pages`` row: a failed page stays visible with its status (or status null
after a transport error) and never fails the scan, and a brand whose first request fails has no other rows.

Requests are a side effect, and a data source runs anew for each action. :func:`scan_catalog` therefore stores the
responses and returns the stored table.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from stocklens.operators.catalog import PAGE_SIZE, catalog_skus
from stocklens.schemas import CATALOG_PAGES


@dataclass(frozen=True)
class ApiResponse:
    """``response_id`` is the API's own id of the response, if it has one."""

    status: int
    total_count: str | None
    body: str
    response_id: int | None = None


# transport(brand_id, page, page_size) -> ApiResponse; raises on a transport failure.
CatalogTransport = Callable[[int, int, int], ApiResponse]


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Scan:
    """What to scan. ``open_transport`` is called once in every task, and once for each sizing request."""

    open_transport: Callable[[], CatalogTransport]
    brands: tuple[int, ...]
    page_size: int = PAGE_SIZE
    pages_per_task: int = 50
    sizing_requests: int = 8
    clock: Callable[[], datetime] = _now


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to ``last`` of a brand, and the row of page 1 where its range begins with it."""

    brand_id: int
    first: int
    last: int
    sizing: tuple | None = None


def planned_pages(row: tuple, page_size: int) -> int:
    """How many pages a brand has by the row of its page 1; only that page if its header counts no items."""
    status, total = row[3], (row[4] or "").strip()
    digits = total.removeprefix("+")
    return -(-int(digits) // page_size) if status == 200 and digits.isascii() and digits.isdigit() and int(digits) else 1


class CatalogReader(DataSourceReader):
    def __init__(self, scan: Scan):
        self.scan, self.brands, self.scan_id = scan, list(scan.brands), uuid.uuid4().hex

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute == ("brand_id",):
                wanted = condition.value if isinstance(condition, In) else (condition.value,)
                self.brands = [brand for brand in self.brands if brand in wanted]
            else:
                yield condition

    def partitions(self) -> list[PageRange]:
        step = self.scan.pages_per_task
        with ThreadPoolExecutor(self.scan.sizing_requests) as pool:
            sized = list(pool.map(lambda brand: self._row(self.scan.open_transport(), brand, 1), self.brands))
        ranges = []
        for brand, row in zip(self.brands, sized, strict=True):
            last = planned_pages(row, self.scan.page_size)
            ranges += [PageRange(brand, at, min(last, at + step - 1), row if at == 1 else None) for at in range(1, last + 1, step)]
        return ranges

    def read(self, partition: PageRange) -> Iterator[tuple]:
        transport, first = self.scan.open_transport(), partition.first
        if partition.sizing:
            yield partition.sizing
            first += 1
        for page in range(first, partition.last + 1):
            yield self._row(transport, partition.brand_id, page)

    def _row(self, transport: CatalogTransport, brand_id: int, page: int) -> tuple:
        try:
            response = transport(brand_id, page, self.scan.page_size)
        except Exception as exc:  # a failed request is recorded as a row, never raised
            response = ApiResponse(None, None, f'{{"error": "{type(exc).__name__}"}}')
        own_id = xxhash.xxh64(f"{self.scan_id}|{brand_id}|{page}".encode()).intdigest() >> 1
        total = response.total_count if response.status == 200 else None
        return (own_id if response.response_id is None else response.response_id, brand_id, page, response.status, total, response.body, self.scan.clock())


class CatalogDataSource(DataSource):
    """``spark.read.format("stocklens_catalog")``; see :func:`read_catalog`."""

    @classmethod
    def name(cls) -> str:
        return "stocklens_catalog"

    def schema(self):
        return CATALOG_PAGES

    def reader(self, schema) -> CatalogReader:
        return CatalogReader(cloudpickle.loads(base64.b64decode(self.options["scan"])))


def read_catalog(spark: SparkSession, scan: Scan) -> DataFrame:
    """The catalog as the API gives it now, as ``catalog_pages`` rows. Every action on the result makes the requests again."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(CatalogDataSource)
    return spark.read.format("stocklens_catalog").option("scan", base64.b64encode(cloudpickle.dumps(scan)).decode()).load()


def stored_scan(responses: DataFrame, folder: str) -> DataFrame:
    """Make the requests of ``responses`` once, keep the rows in a new folder below ``folder`` and read them from there."""
    path = os.path.join(folder, f"scan-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    responses.write.parquet(path)
    return responses.sparkSession.read.schema(CATALOG_PAGES).parquet(path)


def scan_catalog(spark: SparkSession, scan: Scan, folder: str) -> DataFrame:
    """Scan all brands and return the stored responses.

    The SKUs of all brands, repeats kept, are written beside them as one catalog, which :func:`combined_catalog` reads.
    """
    scanned = stored_scan(read_catalog(spark, scan), os.path.join(folder, "pages"))
    catalog_skus(scanned).write.mode("append").parquet(os.path.join(folder, "catalog", f"scan={uuid.uuid4().hex}"))
    return scanned


def combined_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The SKUs of every scan below ``folder``: scan, response_id, brand_id, page, position, sku."""
    return spark.read.parquet(os.path.join(folder, "catalog"))
