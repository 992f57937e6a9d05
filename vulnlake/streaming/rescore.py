"""Streaming rescoring: keep risk scores current as descriptions, score rows and catalog entries arrive.

Descriptions that are new or changed since the last run are scored first, with the score and
catalog data known by then.
Then the score stream and the catalog stream each maintain a current table (newest
score per CVE; newest catalog row per CVE) and, for every micro-batch, rescore only
the CVEs that batch changed, joining them to the silver description table and both
current tables, and upsert those rows into a versioned gold table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.operators import gold, silver
from vulnlake.plans.versioned import VersionedTable
from vulnlake.streaming.epss_latest import run_latest_score_stream

RESCORED_COLUMNS = ["cve_id", "epss_percentile", "is_known_exploited", "risk_score", "priority_level"]


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


class RescoringJob:
    """State folders of one rescoring job under ``root``; ``silver_nvd`` is the current description table."""

    def __init__(self, spark: SparkSession, silver_nvd: DataFrame, root: str):
        self.spark = spark
        self.silver_nvd = silver_nvd
        self.root = root.rstrip("/")
        self.gold = VersionedTable(spark, f"{self.root}/gold")
        self.described = VersionedTable(spark, f"{self.root}/described")
        self.epss = VersionedTable(spark, f"{self.root}/current_epss")
        self.kev = VersionedTable(spark, f"{self.root}/current_kev")

    def _current_epss(self) -> DataFrame:
        return self.epss.latest() or _empty(self.spark, "cve_id string, epss_date date, epss_score double, "
                                                        "epss_percentile double")

    def _current_kev(self) -> DataFrame:
        return self.kev.latest() or _empty(self.spark, ", ".join(
            f"{c} {t}" for c, t in zip(silver.SILVER_KEV_COLUMNS, ["string"] * 4 + ["date", "date"] + ["string"] * 5
                                       + ["int", "int"])))

    def load_descriptions(self) -> None:
        """Score the descriptions that are new or changed; their digests are kept once that is done."""
        changed = self.silver_nvd.select("cve_id", F.xxhash64(*self.silver_nvd.columns).alias("digest"))
        known = self.described.latest()
        if known is not None:
            changed = changed.join(known, ["cve_id", "digest"], "left_anti")
            if changed.isEmpty():
                return
        self.rescore(changed)
        self.described.upsert(changed, ["cve_id"])

    def rescore(self, changed_ids: DataFrame) -> None:
        rows = self.silver_nvd.join(changed_ids.select("cve_id").distinct(), "cve_id", "left_semi")
        self.gold.upsert(gold.vulnerability_priority(rows, self._current_kev(), self._current_epss()), ["cve_id"])

    def run_scores(self, score_stream: DataFrame) -> None:
        run_latest_score_stream(score_stream, f"{self.root}/checkpoints/epss", f"{self.root}/current_epss", self.rescore)

    def run_catalog(self, entry_stream: DataFrame) -> None:
        current = silver.keep_greatest(
            silver.clean_kev(entry_stream), ["cve_id"],
            ["date_added", "snapshot_at", *silver.SILVER_KEV_COLUMNS], silver.SILVER_KEV_COLUMNS,
        )

        def upsert(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            self.kev.upsert(batch, ["cve_id"])
            self.rescore(batch)
            batch.unpersist()

        current.writeStream.outputMode("update").option("checkpointLocation", f"{self.root}/checkpoints/kev").foreachBatch(
            upsert).trigger(availableNow=True).start().awaitTermination()

    def result(self) -> DataFrame:
        return self.gold.latest().select(*RESCORED_COLUMNS)
