"""The inputs of one job: stored tables and the parsed pages derived from them.

Parsed pages feed several branches of one plan (prices, stock rows, bundle edges), and each
branch keeps different fields, so without help Spark would parse every page once per
branch. All page kinds are therefore parsed in one pass over the captures (the page bodies,
the bulk of the data, are read once) and the result is written once, as Parquet partitioned
by page kind, below the shared checkpoint folder, which cuts its lineage. Every branch then
scans the written rows (only its kind's files and only the fields it uses), a lost executor
costs no re-parse, and the plans built on top stay small. The ordered input codes are
checkpointed, so their positions are computed once. Jobs that run in the same application
over the same folder share these tables.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators.captures import chosen_attempts
from stocklens.operators.codes import code_sheet_intake
from stocklens.operators.pages import pages_of_kind, parsed_captures
from stocklens.operators.report import detail_facts
from stocklens.profile import DEFAULT_PROFILE, SiteProfile
from stocklens.session import ensure_checkpoint_dir, state_path
from stocklens.sources.tables import read_table, table_path

_SHARED: dict[tuple, DataFrame] = {}
# Jobs of one application may be started from several threads; a shared table is built once.
_SHARED_LOCK = threading.RLock()


def shared_table(spark: SparkSession, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``build()`` computes, checkpointed once per application and ``key``.

    The rows are written to the shared checkpoint folder (reliable, not executor-local), so
    later jobs read them instead of recomputing them, and their plans start from a plain scan.
    """
    full = (spark.sparkContext.applicationId, *key)
    with _SHARED_LOCK:
        if full not in _SHARED:
            ensure_checkpoint_dir(spark)
            _SHARED[full] = build().checkpoint(eager=True)
        return _SHARED[full]


def shared_parquet(spark: SparkSession, key: tuple, build: Callable[[], DataFrame],
                   partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The table ``build()`` computes, written once per application and ``key`` as Parquet.

    The table lies below the shared checkpoint folder, in a folder of this application, and
    is read back with its schema. Unlike a checkpoint, later scans of it prune columns
    (nested fields included) and, through ``partition_by``, whole partitions.
    """
    app = spark.sparkContext.applicationId
    full = (app, *key)
    with _SHARED_LOCK:
        if full not in _SHARED:
            tag = hashlib.sha1(repr(key).encode("utf-8")).hexdigest()[:16]
            path = state_path(spark, "shared", app, f"{tag}-{uuid.uuid4().hex[:8]}")
            table = build()
            table.write.partitionBy(*partition_by).parquet(path)
            _SHARED[full] = spark.read.schema(table.schema).parquet(path)
        return _SHARED[full]


class Inputs:
    def __init__(self, spark: SparkSession, folder: str, profile: SiteProfile = DEFAULT_PROFILE):
        self.spark = spark
        self.folder = folder
        self.profile = profile
        self._files: dict[str, str] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def files_of(self, name: str) -> str:
        """A fingerprint of the files of a table (path, size and time of change), so that shared tables
        derived from it are rebuilt when files are added or replaced. Files are listed once per job, not read."""
        if name not in self._files:
            files = self.spark.read.format("binaryFile").load(table_path(self.folder, name))
            file = F.xxhash64("path", "length", "modificationTime")
            self._files[name] = str(tuple(files.select(file.alias("file")).agg(F.count("*"), F.bit_xor("file")).first()))
        return self._files[name]

    @cached_property
    def captures(self) -> DataFrame:
        return self.table("captures")

    @cached_property
    def code_sheet(self) -> DataFrame:
        return self.table("code_sheet")

    @cached_property
    def catalog_pages(self) -> DataFrame:
        # An item that repeats a JSON key keeps its last value, rather than making its page unreadable.
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        return self.table("catalog_pages")

    @cached_property
    def report_runs(self) -> DataFrame:
        return self.table("report_runs")

    @cached_property
    def recipients(self) -> DataFrame:
        return self.table("recipients")

    @cached_property
    def parsed(self) -> DataFrame:
        """Every capture with its page fields: all page kinds parsed in one pass, copies removed."""
        return shared_parquet(self.spark, (self.folder, self.files_of("captures"), "parsed", self.profile),
                              lambda: parsed_captures(self.captures, self.profile), partition_by=("kind",))

    @cached_property
    def details(self) -> DataFrame:
        """Successful product pages, parsed once, copies removed."""
        return pages_of_kind(self.parsed, "detail")

    @cached_property
    def searches(self) -> DataFrame:
        """Successful search pages, parsed once, copies removed."""
        return pages_of_kind(self.parsed, "search")

    @cached_property
    def components(self) -> DataFrame:
        """All component captures, failures included; successful bodies parsed once."""
        return pages_of_kind(self.parsed, "component", successful_only=False)

    @cached_property
    def chosen(self) -> DataFrame:
        """The attempt that counts per (run, kind, key), with at most three attempts, written once.

        Reports, listings and lookups all start from it, so its two aggregations run once
        per application instead of once per job.
        """
        return shared_parquet(self.spark, (self.folder, self.files_of("captures"), "chosen", 3),
                              lambda: chosen_attempts(self.captures, 3, with_fetched_at=True),
                              partition_by=("kind",))

    @cached_property
    def detail_facts(self) -> DataFrame:
        """Per successful product page: price texts and values, bundle flag and resolved stock
        (bundles from their components), written once.

        The bundle-component lookup behind it is the widest join of the reports; sharing its
        result runs it once per application instead of once per report job.
        """
        return shared_parquet(self.spark, (self.folder, self.files_of("captures"), "detail_facts", self.profile),
                              lambda: detail_facts(self.details, self.components, self.profile))

    @cached_property
    def intake(self) -> DataFrame:
        """The ordered input codes, numbered once."""
        return shared_table(self.spark, (self.folder, self.files_of("code_sheet"), "intake"),
                            lambda: code_sheet_intake(self.code_sheet))

    def latest_run_id(self):
        """The run that made the newest capture, as a scalar subquery column."""
        newest = self.captures.select(F.max_by("run_id", F.struct("fetched_at", "capture_id")))
        return newest.scalar()
