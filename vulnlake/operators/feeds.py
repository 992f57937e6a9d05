"""Feed-level selections: page unpacking, the publication window and top scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.common import ranked_top
from vulnlake.operators.silver import nvd_records

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def nvd_page_records(pages: DataFrame) -> DataFrame:
    """One row per element of every page's record list, repeats kept, fields as sent."""
    return nvd_records(pages).select(
        "request_id",
        "fetched_at",
        "position",
        F.col("cve.id").alias("cve_id"),
        F.col("cve.lastModified").alias("last_modified"),
        F.col("cve.vulnStatus").alias("vuln_status"),
    )


def nvd_publication_window(silver_nvd: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days_back: int = 30) -> DataFrame:
    """Non-rejected vulnerabilities published in ``[as_of - days_back days, as_of]``.

    The bounds are literal instants, so the filter reaches the Parquet scan as a pushed
    predicate; a null status is kept, a null publication time is not.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    upper = F.lit(as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
    lower = upper - F.make_dt_interval(days=F.lit(days_back))
    rows = silver_nvd.where(
        F.col("published_datetime").between(lower, upper)
        & ~F.col("vulnerability_status").eqNullSafe(F.lit("Rejected"))
    )
    return rows.select("cve_id", "published_datetime", "vulnerability_status")


def epss_top_scores(latest: DataFrame, limit: int = 5000) -> DataFrame:
    """The ``limit`` highest current scores, ties by id, ranked from 1."""
    rows = latest.select("cve_id", "epss_score", "epss_percentile", "epss_date")
    return ranked_top(rows, limit, [F.desc("epss_score"), F.asc("cve_id")])


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

NVD_PAGE_RECORDS_SQL = r"""
SELECT request_id, fetched_at, i::INTEGER AS position, vulnerabilities[i + 1].cve.id AS cve_id,
  vulnerabilities[i + 1].cve.lastModified AS last_modified, vulnerabilities[i + 1].cve.vulnStatus AS vuln_status
FROM (SELECT *, unnest(range(len(vulnerabilities))) AS i FROM nvd_pages)
"""

# Over a relation silver_nvd.
NVD_PUBLICATION_WINDOW_SQL = r"""
SELECT cve_id, published_datetime, vulnerability_status FROM silver_nvd
WHERE published_datetime BETWEEN TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2025-07-01 00:00:00'
  AND vulnerability_status IS DISTINCT FROM 'Rejected'
"""

# Over a relation latest_epss.
EPSS_TOP_SCORES_SQL = r"""
SELECT (row_number() OVER (ORDER BY epss_score DESC, cve_id))::INTEGER AS rank,
  cve_id, epss_score, epss_percentile, epss_date
FROM latest_epss ORDER BY rank LIMIT 5000
"""
