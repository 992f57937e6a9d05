"""Incremental upkeep of the silver description and score tables from daily downloads.

Both merges keep, per key, the greatest row under a total order (newest modification
for descriptions; highest score, then percentile, for scores). Such a merge is
associative, commutative and idempotent, so applying pending daily batches together in
one commit gives the same table as applying them one by one in day order, and applying
a batch again changes nothing. Each commit records a digest of every day that it holds: a
rerun skips those days, while a day that is new or has got more rows since is merged,
however old it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vulnlake.functions.parsing import utc_date
from vulnlake.operators import silver
from vulnlake.plans.lakehouse import Lakehouse
from vulnlake.plans.versioned import VersionedTable

INITIAL_LOAD_BEFORE = dt.date(2025, 1, 1)

NVD_ORDER = ["last_modified_datetime", "fetched_at", "request_id", "position"]
NVD_STORED_COLUMNS = silver.SILVER_NVD_COLUMNS + ["fetched_at", "request_id", "position"]


def _download_day() -> Column:
    """The UTC day of download as text; rows without one form a batch of their own."""
    return F.coalesce(utc_date("fetched_at").cast("string"), F.lit("undated"))


def _pending_days(table: VersionedTable, feed: DataFrame, content: list[Column | str]) -> list[Row]:
    """``batch, digest`` of the days whose ``content`` isn't in the table yet: one small row per day."""
    days = feed.groupBy(_download_day().alias("batch")).agg(F.concat_ws(
        ":", F.count("*").cast("string"), F.sum(F.xxhash64(*content).cast("decimal(38,0)")).cast("string")).alias("digest"))
    return days.join(table.applied(), ["batch", "digest"], "left_anti").orderBy("batch").collect()


def _nvd_rows(pages: DataFrame) -> DataFrame:
    flat = silver.flatten_nvd_record(silver.nvd_records(pages)).where(F.col("cve_id").isNotNull())
    return silver.keep_greatest(flat, ["cve_id"], NVD_ORDER, NVD_STORED_COLUMNS)


def merge_pages(table: VersionedTable, pages: DataFrame, initial_before: dt.date = INITIAL_LOAD_BEFORE) -> DataFrame:
    """Merge what is new in ``pages`` by ``cve_id``; returns the table's 26 silver columns.

    Pages fetched before ``initial_before`` are committed first, as the initial load. A fetched
    page doesn't change, so its identity and number of records stand for its content.
    """
    pending = _pending_days(table, pages, ["request_id", "fetched_at", "start_index", F.size("vulnerabilities")])
    initial = [r for r in pending if r.batch < initial_before.isoformat()]
    for days in (initial, [r for r in pending if r not in initial]):
        if days:
            batch = pages.where(_download_day().isin([r.batch for r in days]))
            table.upsert(_nvd_rows(batch), ["cve_id"], NVD_ORDER, table.spark.createDataFrame(days, "batch string, digest string"))
    current = table.latest()
    return (_nvd_rows(pages) if current is None else current).select(*silver.SILVER_NVD_COLUMNS)


def merge_scores(table: VersionedTable, scores: DataFrame) -> DataFrame:
    """Merge what is new in ``scores`` by ``(cve_id, epss_date)``: a row replaces the stored one
    only with a higher score, or an equal score and higher percentile."""
    pending = _pending_days(table, scores, scores.columns)
    if pending:
        batch = silver.silver_epss(scores.where(_download_day().isin([r.batch for r in pending])))
        table.upsert(batch, ["cve_id", "epss_date"], ["epss_score", "epss_percentile"],
                     table.spark.createDataFrame(pending, "batch string, digest string"))
    current = table.latest()
    return (silver.silver_epss(scores) if current is None else current).select(*silver.SILVER_EPSS_COLUMNS)


def nvd_incremental_upsert(lh: Lakehouse) -> DataFrame:
    """Bring the stored description table up to date with the fetched pages."""
    return merge_pages(VersionedTable(lh.spark, lh.path("incremental", "silver_nvd")), lh.input("nvd_pages"))


def epss_incremental_merge(lh: Lakehouse) -> DataFrame:
    """Bring the stored score table up to date with the downloads."""
    return merge_scores(VersionedTable(lh.spark, lh.path("incremental", "silver_epss")), lh.input("epss_scores"))
