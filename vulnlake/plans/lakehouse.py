"""Where the stored tables live, and building each one once per state of its inputs.

A :class:`Lakehouse` ties a folder of raw inputs to a folder of derived tables (silver,
gold, marts, reports, models, stream state). Each derived table is written once and
read back, so later steps start from a short lineage over stored Parquet instead of
recomputing the feeds, and a lost executor only costs the step in flight.

A table's folder is named for the state of the raw inputs that it is made from. So a later
session finds it again, and input files that were added, removed or replaced lead to a new
folder. Older folders stay; delete them when no running job reads them.

The work folder comes from the session: ``spark.vulnlake.work.dir`` if set, else the
cluster's shared ``spark.checkpoint.dir``, else the SQL warehouse folder.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators import gold, marts, retrieval, silver, summaries
from vulnlake.sources.readers import path_exists, read_input, read_table, table_path
from vulnlake.sources.writers import write_table

WORK_DIR_KEY = "spark.vulnlake.work.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for derived tables, read from the session's settings."""
    for key in (WORK_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    try:
        checkpoint = spark.sparkContext.getCheckpointDir()
    except Exception:
        checkpoint = None
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _input_key(data_dir: str) -> str:
    normalized = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(normalized.rstrip("/").encode("utf-8")).hexdigest()[:16]


# Stored tables, their column order and their partition columns.
SILVER_TABLES = {
    "silver_nvd": (silver.SILVER_NVD_COLUMNS, silver.SILVER_NVD_PARTITIONS),
    "silver_kev": (silver.SILVER_KEV_COLUMNS, silver.SILVER_KEV_PARTITIONS),
    "silver_epss": (silver.SILVER_EPSS_COLUMNS, silver.SILVER_EPSS_PARTITIONS),
}
GOLD_TABLES = {
    "vulnerability_priority": (gold.VULNERABILITY_PRIORITY_COLUMNS, gold.VULNERABILITY_PRIORITY_PARTITIONS),
    "vendor_risk_summary": (summaries.VENDOR_RISK_SUMMARY_COLUMNS, None),
    "monthly_vulnerability_trends": (summaries.MONTHLY_VULNERABILITY_TRENDS_COLUMNS, None),
    "cwe_risk_summary": (summaries.CWE_RISK_SUMMARY_COLUMNS, None),
}
MART_TABLES = [
    "mart_vulnerability_priority",
    "mart_vendor_risk_summary",
    "mart_monthly_vulnerability_trends",
    "mart_cwe_risk_summary",
]

# Raw inputs of the stored tables that aren't made from all three feeds and nothing else.
FEEDS = ["nvd_pages", "kev_entries", "epss_scores"]
TABLE_INPUTS = {
    "silver_nvd": ["nvd_pages"],
    "silver_kev": ["kev_entries"],
    "silver_epss": ["epss_scores"],
    "guidance_tfidf_index": ["guidance_docs"],
    "remediation_plans": [*FEEDS, "plan_requests", "guidance_docs"],
}

# Column types of the stored tables, used to restore order and types on read-back
# (partition columns come back last and with inferred types).
_STORED_TYPES = {
    "published_year": "int", "published_month": "int", "date_added_year": "int",
    "date_added_month": "int", "epss_year": "int", "epss_month": "int",
}


class Lakehouse:
    """Raw inputs in ``data_dir``; derived tables under ``root``."""

    _registry: dict[tuple[str, str], "Lakehouse"] = {}
    _registry_lock = threading.Lock()

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.root = root.rstrip("/")
        self._stale: set[str] = set()
        self._named: dict[str, str] = {}
        self._lock = threading.RLock()

    # ------------------------------------------------------------------ construction

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str, root: str | None = None) -> "Lakehouse":
        """The lakehouse of ``data_dir`` in this session, created on first use."""
        base = root or f"{work_root(spark)}/vulnlake/{_input_key(data_dir)}"
        app = spark.sparkContext.applicationId
        with cls._registry_lock:
            key = (app, base)
            if key not in cls._registry:
                cls._registry[key] = cls(spark, data_dir, base)
            return cls._registry[key]

    # ------------------------------------------------------------------ paths and inputs

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table_path(self, name: str) -> str:
        """Where a table made from the inputs as they are now is, or would be, stored."""
        return self.path("tables", name, self.input_state(TABLE_INPUTS.get(name, FEEDS)))

    def input_state(self, names: list[str]) -> str:
        """A digest of the number, size and time of raw input files; a missing input counts as empty."""
        states = []
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(self.data_dir, name))
            fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if fs.exists(path):
                held = fs.getContentSummary(path)
                states.append((name, held.getFileCount(), held.getLength(), fs.getFileStatus(path).getModificationTime()))
        return hashlib.sha1(repr(states).encode("utf-8")).hexdigest()[:16]

    def report_path(self, name: str) -> str:
        return self.path("reports", name)

    def input(self, name: str) -> DataFrame:
        """A raw input table, scanned with its declared schema."""
        return read_input(self.spark, self.data_dir, name)

    # ------------------------------------------------------------------ build-once tables

    def stored(self, name: str, build: Callable[[], DataFrame], partitions: list[str] | None = None) -> DataFrame:
        """The stored table ``name``, written first if it doesn't exist for the present inputs."""
        with self._lock:
            path = self.table_path(name)
            if not self.is_built(name):
                write_table(build(), path, partitions)
                self._stale.discard(name)
        return read_table(self.spark, path)

    def _materialize(self, name: str, build: Callable[[], DataFrame], columns: list[str],
                     partitions: list[str] | None) -> DataFrame:
        df = self.stored(name, build, partitions)
        return df.select(
            *[F.col(c).cast(_STORED_TYPES[c]).alias(c) if c in _STORED_TYPES else F.col(c) for c in columns]
        )

    def mark_stale(self, *names: str) -> None:
        """Have the next access write tables anew, although their inputs haven't changed."""
        with self._lock:
            self._stale.update(names)

    def is_built(self, name: str) -> bool:
        """Whether a table was written in full for the present inputs, in this session or before."""
        return name not in self._stale and path_exists(self.spark, f"{self.table_path(name)}/_SUCCESS")

    def silver_nvd(self) -> DataFrame:
        cols, parts = SILVER_TABLES["silver_nvd"]
        return self._materialize("silver_nvd", lambda: silver.silver_nvd(self.input("nvd_pages")), cols, parts)

    def silver_kev(self) -> DataFrame:
        cols, parts = SILVER_TABLES["silver_kev"]
        return self._materialize("silver_kev", lambda: silver.silver_kev(self.input("kev_entries")), cols, parts)

    def silver_epss(self) -> DataFrame:
        cols, parts = SILVER_TABLES["silver_epss"]
        return self._materialize("silver_epss", lambda: silver.silver_epss(self.input("epss_scores")), cols, parts)

    def latest_epss(self) -> DataFrame:
        return gold.latest_epss(self.silver_epss())

    def vulnerability_priority(self) -> DataFrame:
        cols, parts = GOLD_TABLES["vulnerability_priority"]

        def build() -> DataFrame:
            return gold.vulnerability_priority(self.silver_nvd(), self.silver_kev(), self.latest_epss())

        return self._materialize("vulnerability_priority", build, cols, parts)

    def vendor_risk_summary(self) -> DataFrame:
        cols, _ = GOLD_TABLES["vendor_risk_summary"]
        return self._materialize(
            "vendor_risk_summary", lambda: summaries.vendor_risk_summary(self.vulnerability_priority()), cols, None
        )

    def monthly_vulnerability_trends(self) -> DataFrame:
        cols, _ = GOLD_TABLES["monthly_vulnerability_trends"]
        return self._materialize(
            "monthly_vulnerability_trends",
            lambda: summaries.monthly_vulnerability_trends(self.vulnerability_priority()),
            cols,
            None,
        )

    def cwe_risk_summary(self) -> DataFrame:
        cols, _ = GOLD_TABLES["cwe_risk_summary"]
        return self._materialize(
            "cwe_risk_summary", lambda: summaries.cwe_risk_summary(self.vulnerability_priority()), cols, None
        )

    # ------------------------------------------------------------------ staging views and marts

    def stg_vulnerability_priority(self) -> DataFrame:
        return marts.stg_vulnerability_priority(self.vulnerability_priority())

    def stg_vendor_risk_summary(self) -> DataFrame:
        return marts.stg_vendor_risk_summary(self.vendor_risk_summary())

    def stg_monthly_vulnerability_trends(self) -> DataFrame:
        return marts.stg_monthly_vulnerability_trends(self.monthly_vulnerability_trends())

    def stg_cwe_risk_summary(self) -> DataFrame:
        return marts.stg_cwe_risk_summary(self.cwe_risk_summary())

    def _mart(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        df = self.stored(name, build)
        with self._lock:
            if self._named.get(name) != self.table_path(name):
                self.register(name)
                self._named[name] = self.table_path(name)
        return df

    def register(self, name: str, database: str | None = None) -> None:
        """Name a stored table in the catalog, in place of an older one.

        The table is external: its files stay where the mart was written, so that a later
        session, whose catalog may not know the table, can name it again.
        """
        qualified = f"{database}.{name}" if database else name
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.catalog.createTable(qualified, path=self.table_path(name), source="parquet")

    def mart_vulnerability_priority(self) -> DataFrame:
        return self._mart(
            "mart_vulnerability_priority",
            lambda: marts.mart_vulnerability_priority(self.stg_vulnerability_priority()),
        )

    def mart_vendor_risk_summary(self) -> DataFrame:
        return self._mart(
            "mart_vendor_risk_summary", lambda: marts.mart_vendor_risk_summary(self.stg_vendor_risk_summary())
        )

    def mart_monthly_vulnerability_trends(self) -> DataFrame:
        df = self._mart(
            "mart_monthly_vulnerability_trends",
            lambda: marts.mart_monthly_vulnerability_trends(self.stg_monthly_vulnerability_trends()),
        )
        return df.orderBy("published_year", "published_month")

    def mart_cwe_risk_summary(self) -> DataFrame:
        return self._mart(
            "mart_cwe_risk_summary", lambda: marts.mart_cwe_risk_summary(self.stg_cwe_risk_summary())
        )

    # ------------------------------------------------------------------ guidance index

    def guidance_docs(self) -> DataFrame:
        return self.input("guidance_docs")

    def guidance_index(self) -> DataFrame:
        """The term-weight index over the guides, built once and stored for every retrieval."""
        return self._materialize(
            "guidance_tfidf_index",
            lambda: retrieval.tfidf_index(self.guidance_docs()),
            ["file_name", "term", "tf", "df", "weight"],
            None,
        )
