"""Streaming current exploitation scores: each CVE's newest score as rows arrive.

One streaming aggregate keeps ``max(struct(date, score, percentile))`` per CVE: the
newest date wins, and for that date the highest score then percentile, which is the
silver same-date rule followed by the latest-row rule. ``max`` ignores arrival order, so
late rows are handled whatever their delay. Changed CVEs are upserted into a versioned
current-score table per micro-batch; the state lives in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.silver import clean_epss
from vulnlake.plans.versioned import VersionedTable

LATEST_COLUMNS = ["cve_id", "epss_date", "epss_score", "epss_percentile"]


def latest_scores(score_stream: DataFrame) -> DataFrame:
    """Per-CVE latest score over a stream of raw score rows (update mode)."""
    best = clean_epss(score_stream).groupBy("cve_id").agg(
        F.max(F.struct("epss_date", "epss_score", "epss_percentile")).alias("_latest")
    )
    return best.select(
        "cve_id", F.col("_latest.epss_date").alias("epss_date"),
        F.col("_latest.epss_score").alias("epss_score"), F.col("_latest.epss_percentile").alias("epss_percentile"),
    )


def run_latest_score_stream(score_stream: DataFrame, checkpoint_dir: str, table_dir: str,
                            on_batch: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Process all score rows that have arrived; return the current-score table.

    ``on_batch`` gets the changed ``cve_id`` of each micro-batch once the table holds them. A batch
    that is repeated after a stop writes the same rows again.
    """
    table = VersionedTable(score_stream.sparkSession, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LATEST_COLUMNS).persist()
        table.upsert(batch, ["cve_id"])
        if on_batch is not None:
            on_batch(batch.select("cve_id"))
        batch.unpersist()

    latest_scores(score_stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        upsert).trigger(availableNow=True).start().awaitTermination()
    latest = table.latest()
    if latest is None:
        return score_stream.sparkSession.createDataFrame(
            [], "cve_id string, epss_date date, epss_score double, epss_percentile double")
    return latest.select(*LATEST_COLUMNS)
