"""Fetching supplier pages into capture rows, one row per attempt.

Fetching is the only side effect of the pipeline, so it is kept apart from all computing:
``fetch_products`` turns a table of codes into capture rows, which the caller writes to the
captures table before anything reads them (a retried task or a second action would
otherwise request the pages again). The work is spread over ``partitions`` tasks; each task
opens one transport (one session and its credentials) and issues requests one at a time with
at least ``min_interval`` seconds between them, so the total request rate is bounded by the
partition count.

Per code, an attempt requests the product page and, after a 200, the search page. A
transport error of either starts the next attempt after a back-off of 1, 2, 4 ... seconds; a
search page answered with an HTTP error ends the code's fetch. After the product page of a
bundle succeeds, each listed component page is requested once, without retry; a component
listed by several bundles in the same task is requested only once.

``fetch_in_rounds`` fetches a whole run instead and asks for each page once in all tasks together.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stocklens.functions import normalize_sku
from stocklens.operators.codes import component_requests, fetch_requests
from stocklens.operators.extract import bom_edges
from stocklens.operators.html import extract_values
from stocklens.operators.pages import detail_fields, parsed_pages
from stocklens.profile import DEFAULT_PROFILE, SiteProfile
from stocklens.schemas import CAPTURES



ROWS_HELD = 100  # capture rows, with their bodies, that a task keeps before it hands them on


@dataclass(frozen=True)
class Response:
    """``capture_id`` is set when the response was captured before, as in a replay; so are a null status and its ``error``."""

    status: int | None
    body: str | None
    capture_id: int | None = None
    error: str | None = None


Transport = Callable[[str, str, dict], Response]


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _capture_id(*parts) -> int:
    return xxhash.xxh64("|".join(map(str, parts)).encode("utf-8")).intdigest() & ((1 << 63) - 1)


class _Fetcher:
    def __init__(self, transport: Transport, run_id: int, profile: SiteProfile, max_attempts: int,
                 min_interval: float, sleep: Callable[[float], None], clock: Callable[[], datetime]):
        self.transport, self.run_id, self.profile = transport, run_id, profile
        self.max_attempts, self.min_interval = max_attempts, min_interval
        self.sleep, self.clock = sleep, clock
        self.rows: list[tuple] = []
        self.components: dict[str, tuple] = {}
        self.last_request: float | None = None
        self.seq = 0

    def request(self, kind: str, key: str, url: str, attempt: int, context: dict, fetch_no: int):
        if self.last_request is not None and self.min_interval > 0:
            wait = self.min_interval - (time.monotonic() - self.last_request)
            if wait > 0:
                self.sleep(wait)
        self.last_request = time.monotonic()
        try:
            response = self.transport(kind, url, context)
        except Exception as exc:  # a failed request is recorded, never raised
            response = Response(None, None, error=f"{type(exc).__name__}: {exc}")
        at = self.clock()
        self.seq += 1
        capture_id = response.capture_id
        if capture_id is None:
            capture_id = _capture_id(self.run_id, kind, key, fetch_no, attempt, self.seq)
        row = (capture_id, self.run_id, kind, key, url, attempt, response.status, response.error, response.body, at, at)
        self.rows.append(row)
        return row

    def taken(self) -> pd.DataFrame:
        """The capture rows since the last call."""
        rows, self.rows = self.rows, []
        out = pd.DataFrame(rows, columns=CAPTURES.fieldNames())
        return out.astype({"capture_id": "int64", "run_id": "int64", "attempt": "int32", "status": "Int32"})

    def fetch_code(self, code: str, context: dict, fetch_no: int) -> None:
        p = self.profile
        sku = code.replace(".", "")
        detail_url = f"{p.base_url}{p.detail_path}{sku}{p.detail_suffix}"
        search_url = f"{p.base_url}{p.search_path}{code}"
        for attempt in range(1, self.max_attempts + 1):
            detail = self.request("detail", sku, detail_url, attempt, context, fetch_no)
            if detail[6] == 200:
                search = self.request("search", code, search_url, attempt, context, fetch_no)
                if search[6] == 200:
                    self.fetch_components(detail[8], context, fetch_no)
                    return
                if search[6] is not None:
                    return  # an HTTP error on the search page ends this code's fetch
            if attempt < self.max_attempts:
                self.sleep(float(2 ** (attempt - 1)))

    def fetch_components(self, body: str | None, context: dict, fetch_no: int) -> None:
        page = extract_values(body, detail_fields(self.profile))
        if not page["is_bundle"]:
            return
        p = self.profile
        for cell in page["bom_cells"] or []:
            if cell["link"] is None:
                continue
            key = cell["link"].strip().replace(".", "")
            if key in self.components:
                continue
            url = f"{p.base_url}{p.detail_path}{key}{p.component_suffix}"
            self.components[key] = self.request("component", key, url, 1, context, fetch_no)


def fetch_products(codes: DataFrame, transport_factory: Callable[[], Transport], run_id: int,
                   profile: SiteProfile = DEFAULT_PROFILE, partitions: int = 8, max_attempts: int = 3,
                   min_interval: float = 0.0, sleep: Callable[[float], None] = time.sleep,
                   clock: Callable[[], datetime] = _now) -> DataFrame:
    """Fetch the pages of every code in ``codes`` (column ``stock_code``) as capture rows.

    ``transport_factory`` is called once per task and returns ``transport(kind, url, row)``,
    which answers a request with a :class:`Response` or raises on a transport failure; ``row``
    is the code's input row, so extra columns can carry what a transport needs. ``sleep``
    and ``clock`` are injectable so that tests run without waiting.
    """
    columns = codes.columns

    def run(batches):
        fetcher = _Fetcher(transport_factory(), run_id, profile, max_attempts, min_interval, sleep, clock)
        for batch in batches:
            for n, values in enumerate(batch.itertuples(index=False)):
                context = dict(zip(columns, values))
                if context.get("stock_code") is not None:
                    fetcher.fetch_code(context["stock_code"], context, context.get("row_id", n))
            yield fetcher.taken()

    return codes.repartition(partitions).mapInPandas(run, CAPTURES).select(
        *[F.col(f.name).cast(f.dataType) for f in CAPTURES.fields])


def fetch_and_store(codes: DataFrame, transport_factory: Callable[[], Transport], run_id: int,
                    table: str, **options) -> DataFrame:
    """Fetch like :func:`fetch_products`, append the rows to the captures table ``table``
    (partitioned by run) and return this run's stored rows.

    The requests are made once, by the write; everything downstream reads the stored rows,
    so a second action or a retried downstream task never requests a page again.
    """
    fetched = fetch_products(codes, transport_factory, run_id, **options)
    fetched.write.mode("append").partitionBy("run_id").parquet(table)
    stored = codes.sparkSession.read.schema(CAPTURES).parquet(table)
    return stored.filter(F.col("run_id") == run_id)


def fetch_pages(requests: DataFrame, transport_factory: Callable[[], Transport], run_id: int,
                profile: SiteProfile = DEFAULT_PROFILE, partitions: int = 8, max_attempts: int = 1,
                min_interval: float = 0.0, sleep: Callable[[float], None] = time.sleep,
                clock: Callable[[], datetime] = _now) -> DataFrame:
    """Answer every row of ``requests`` (kind, key, url, and columns for the transport) as capture rows.

    A page is requested until it comes with status 200, at most ``max_attempts`` times. Tasks hand
    rows on as they go, so none holds many page bodies.
    """
    columns = requests.columns

    def run(batches):
        fetcher = _Fetcher(transport_factory(), run_id, profile, max_attempts, min_interval, sleep, clock)
        for batch in batches:
            for values in batch.itertuples(index=False):
                request = dict(zip(columns, values))
                for attempt in range(1, max_attempts + 1):
                    if attempt > 1:
                        sleep(float(2 ** (attempt - 2)))
                    if fetcher.request(request["kind"], request["key"], request["url"], attempt, request, 0)[6] == 200:
                        break
                if len(fetcher.rows) >= ROWS_HELD:
                    yield fetcher.taken()
            yield fetcher.taken()

    return requests.repartition(partitions, "kind", "key").mapInPandas(run, CAPTURES)


def fetch_in_rounds(code_sheet: DataFrame, fetch: Callable[[DataFrame, int], DataFrame], table: str,
                    profile: SiteProfile = DEFAULT_PROFILE, max_attempts: int = 3) -> DataFrame:
    """Fetch a whole run, each page of it once: products and searches first, then the components of their bundles.

    ``fetch(requests, max_attempts)`` makes requests, as :func:`fetch_pages` does. Between the rounds the bundle pages are
    read for their components, and each different component joins the queue once, however many bundles share it.
    Searches are made for codes whose product page came. Every attempt becomes a row of the captures table ``table``,
    written before anything reads it; failed pages stay there and stop nothing. Returns the table, with ``round``.
    """
    spark = code_sheet.sparkSession

    def answered(requests: DataFrame, number: int, attempts: int = 1) -> DataFrame:
        path = os.path.join(table, f"round={number}", f"fetch={uuid.uuid4().hex}")
        fetch(requests.select("kind", "key", "url"), attempts).write.parquet(path)
        return spark.read.schema(CAPTURES).parquet(path).filter(F.col("status") == 200)

    requests = fetch_requests(code_sheet, profile)
    details = answered(requests.filter(F.col("kind") == "detail"), 1, max_attempts)
    came = details.select(F.col("key").alias("sku")).distinct()
    answered(requests.filter(F.col("kind") == "search").join(came, normalize_sku("key") == F.col("sku"), "left_semi"), 1)
    bundles = parsed_pages(details, "detail", profile).filter("page.is_bundle")
    answered(component_requests(bom_edges(bundles), profile), 2)
    rounds = StructType([*CAPTURES.fields, StructField("round", IntegerType()), StructField("fetch", StringType())])
    return spark.read.schema(rounds).option("basePath", table).parquet(table).drop("fetch")


def page_outcomes(fetched: DataFrame) -> DataFrame:
    """Each page that a run requested, with its number of attempts and the capture and status of the last one.

    Columns: kind, key, round, attempts, capture_id, status, error.
    """
    last = F.max_by(F.struct("capture_id", "status", "error"), "attempt").alias("last")
    pages = fetched.groupBy("kind", "key", "round").agg(F.count("*").cast("int").alias("attempts"), last)
    return pages.select("kind", "key", "round", "attempts", "last.*")
