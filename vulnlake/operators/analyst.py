"""Analyst queries behind the service endpoints, the dashboard and the inspection report.

Rankings use ``orderBy().limit()`` with a total order (ties broken by key), which Spark
runs as a per-task top-k; distributions are grouped counts whose result size is the
number of distinct labels, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions.scoring import level_rank
from vulnlake.operators.common import check_limit, ranked_top

UNKNOWN = "Unknown"

TOP_VULNERABILITY_COLUMNS = [
    "cve_id", "vendor", "product_name", "cwe_id", "published_date", "cvss_base_score",
    "cvss_base_severity", "epss_score", "is_known_exploited", "attack_vector", "risk_score", "priority_level",
]

FILLED_COLUMNS = [
    "cve_id", "priority_level", "vendor", "product_name", "attack_vector", "attack_vector_display",
    "risk_score", "is_known_exploited", "cvss_base_severity",
]



def top_vulnerabilities(mart: DataFrame, limit: int = 20, priority_level: str | None = None) -> DataFrame:
    """Highest risk first, then CVSS (nulls last), then id; optionally one exact level."""
    check_limit(limit)
    rows = mart if priority_level is None else mart.where(F.col("priority_level") == F.lit(priority_level))
    order = [F.desc("risk_score"), F.desc_nulls_last("cvss_base_score"), F.asc("cve_id")]
    return ranked_top(rows.select(*TOP_VULNERABILITY_COLUMNS), limit, order)


def lookup_vulnerabilities(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Case-insensitive lookup of each requested id; ``found`` flags the matches.

    Ids are compared upper-cased and untrimmed; null and empty ids never match. The
    mart is first cut down to the requested ids, which Spark can broadcast while they are few.
    """
    req = requests.select(
        "request_id",
        F.col("cve_id").alias("requested_id"),
        F.when(F.col("cve_id") != F.lit(""), F.upper("cve_id")).alias("_key"),
    )
    rows = mart.select(
        F.upper("cve_id").alias("_key"),
        "cve_id", "vendor", "product_name", "risk_score", "priority_level", "is_known_exploited",
    )
    asked = rows.join(req.select("_key").where("_key is not null").distinct(), "_key")
    matched = req.join(asked, "_key", "left")
    return matched.select(
        "request_id",
        "requested_id",
        F.col("cve_id").isNotNull().alias("found"),
        "cve_id", "vendor", "product_name", "risk_score", "priority_level", "is_known_exploited",
    )


def top_vendors(mart: DataFrame, limit: int = 20, has_known_exploited: bool | None = None) -> DataFrame:
    """Vendor and product pairs by exploited count, then worst risk, then names."""
    check_limit(limit)
    rows = mart
    if has_known_exploited is True:
        rows = rows.where(F.col("known_exploited_count") > 0)
    elif has_known_exploited is False:
        rows = rows.where(F.col("known_exploited_count") == 0)
    order = [
        F.desc("known_exploited_count"), F.desc("maximum_risk_score"),
        F.asc("vendor"), F.asc_nulls_first("product_name"),
    ]
    return ranked_top(rows, limit, order)


def top_cwes(mart: DataFrame, limit: int = 20) -> DataFrame:
    """Weakness categories by exploited count, then worst risk, then id."""
    check_limit(limit)
    order = [F.desc("known_exploited_count"), F.desc("maximum_risk_score"), F.asc("cwe_id")]
    return ranked_top(mart, limit, order)


def monthly_trend_series(mart: DataFrame) -> DataFrame:
    """The whole monthly series in calendar order, with labels."""
    return mart.select(
        "published_year", "published_month", "month_label", "total_cve_count", "known_exploited_count",
        "critical_or_high_count", "average_cvss_score", "average_epss_score", "network_attack_vector_count",
    ).orderBy("published_year", "published_month")


def fill_unknown_dimensions(priority: DataFrame) -> DataFrame:
    """Display-ready rows: null level, vendor and product read 'Unknown'; the raw vector is kept
    beside an ``attack_vector_display`` that is filled the same way."""
    return priority.select(
        "cve_id",
        F.coalesce("priority_level", F.lit(UNKNOWN)).alias("priority_level"),
        F.coalesce("vendor", F.lit(UNKNOWN)).alias("vendor"),
        F.coalesce("product_name", F.lit(UNKNOWN)).alias("product_name"),
        "attack_vector",
        F.coalesce("attack_vector", F.lit(UNKNOWN)).alias("attack_vector_display"),
        "risk_score",
        "is_known_exploited",
        "cvss_base_severity",
    )


def facet_values(filled: DataFrame) -> DataFrame:
    """Filter choices: levels in severity order, then others; vectors in code-point order."""
    levels = filled.select(F.lit("priority_level").alias("facet"), F.col("priority_level").alias("value")).distinct()
    vectors = filled.select(F.lit("attack_vector").alias("facet"), F.col("attack_vector_display").alias("value")).distinct()
    facets = levels.unionByName(vectors)
    rank_key = F.when(F.col("facet") == F.lit("priority_level"), level_rank("value")).otherwise(F.lit(0))
    w = Window.partitionBy("facet").orderBy(rank_key, F.col("value"))
    return facets.select("facet", F.row_number().over(w).cast("int").alias("position"), "value")


def filter_vulnerabilities(
    filled: DataFrame,
    levels: Sequence[str] = (),
    vectors: Sequence[str] = (),
    vendor_pattern: str | None = None,
    exploited_only: bool = False,
    min_risk: float | None = None,
) -> DataFrame:
    """AND of the dashboard's five filters over display-ready rows.

    An empty list, a blank pattern, ``False`` or ``None`` disables that filter. The
    trimmed vendor pattern is a case-insensitive regular expression found anywhere in
    the (filled) vendor.
    """
    cond = F.lit(True)
    if levels:
        cond = cond & F.col("priority_level").isin(list(levels))
    if vectors:
        cond = cond & F.col("attack_vector_display").isin(list(vectors))
    pattern = (vendor_pattern or "").strip()
    if pattern:
        cond = cond & F.col("vendor").rlike("(?i)" + pattern)
    if exploited_only:
        cond = cond & (F.coalesce("is_known_exploited", F.lit(0)) == 1)
    if min_risk is not None:
        cond = cond & (F.coalesce("risk_score", F.lit(0.0)) >= F.lit(float(min_risk)))
    return filled.where(F.coalesce(cond, F.lit(False)))


def executive_kpis(filtered: DataFrame) -> DataFrame:
    """Headline counts and the unrounded mean risk; empty input gives zeros and a null mean."""
    return filtered.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_cves"),
        F.count_if(F.col("priority_level") == F.lit("Critical")).cast("bigint").alias("critical_count"),
        F.count_if(F.col("priority_level") == F.lit("High")).cast("bigint").alias("high_count"),
        F.coalesce(F.sum(F.coalesce("is_known_exploited", F.lit(0))), F.lit(0)).cast("bigint").alias(
            "known_exploited_count"
        ),
        F.avg("risk_score").alias("average_risk_score"),
    )


def priority_distribution(filled: DataFrame) -> DataFrame:
    """Rows per level, positioned Critical, High, Medium, Low, then others by code point."""
    counts = filled.groupBy("priority_level").agg(F.count(F.lit(1)).cast("bigint").alias("vulnerability_count"))
    w = Window.orderBy(level_rank("priority_level"), F.col("priority_level"))
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "priority_level", "vulnerability_count")


def severity_distribution(filtered: DataFrame) -> DataFrame:
    """Rows per reported severity (null as 'Unknown'), largest first, then by label."""
    counts = filtered.groupBy(F.coalesce("cvss_base_severity", F.lit(UNKNOWN)).alias("severity")).agg(
        F.count(F.lit(1)).cast("bigint").alias("vulnerability_count")
    )
    w = Window.orderBy(F.desc("vulnerability_count"), F.asc("severity"))
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "severity", "vulnerability_count")


def vendor_product_ranking(summary: DataFrame, n: int = 10) -> DataFrame:
    """Top pairs by worst risk, with a short ``vendor - product`` chart label."""
    rows = summary.where(F.col("vendor").isNotNull() & F.col("maximum_risk_score").isNotNull()).select(
        "vendor",
        "product_name",
        F.concat(
            F.substring("vendor", 1, 22), F.lit(" - "),
            F.substring(F.coalesce("product_name", F.lit(UNKNOWN)), 1, 28),
        ).alias("label"),
        "maximum_risk_score",
        "total_vulnerabilities",
    )
    order = [F.desc("maximum_risk_score"), F.asc("vendor"), F.asc_nulls_first("product_name")]
    return ranked_top(rows, n, order)


def cwe_ranking(summary: DataFrame, n: int = 15) -> DataFrame:
    """Top weakness categories by worst risk, then size, then id."""
    rows = summary.where(F.col("cwe_id").isNotNull()).select(
        "cwe_id", "maximum_risk_score", "total_vulnerabilities", "known_exploited_count"
    )
    order = [F.desc("maximum_risk_score"), F.desc("total_vulnerabilities"), F.asc("cwe_id")]
    return ranked_top(rows, n, order)


def top_priority_table(filtered: DataFrame, priority: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest-risk filtered rows, completed from the fact table.

    The top ``n`` are chosen first, so only ``n`` rows meet the fact table in the join.
    """
    order = [F.desc("risk_score"), F.asc("cve_id")]
    top = ranked_top(
        filtered.select("cve_id", "vendor", "product_name", "risk_score", "priority_level",
                        "attack_vector", "is_known_exploited", "cvss_base_severity"),
        n, order,
    )
    extra = priority.select("cve_id", "cvss_base_score", "epss_score", "published_date")
    joined = top.join(extra.join(F.broadcast(top.select("cve_id")), "cve_id"), "cve_id", "left")
    return joined.select(
        "rank", "cve_id", "vendor", "product_name", "cvss_base_score", "cvss_base_severity", "epss_score",
        "is_known_exploited", "risk_score", "priority_level", "attack_vector", "published_date",
    ).orderBy("rank")


def inspection_top_priorities(priority: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-risk rows of the unfilled fact table, for the inspection report."""
    rows = priority.select(
        "cve_id", "cvss_base_score", "epss_score", "is_known_exploited", "risk_score", "priority_level",
        "vendor", "product_name",
    )
    return ranked_top(rows, n, [F.desc("risk_score"), F.asc("cve_id")])


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

TOP_VULNERABILITIES_SQL = r"""
SELECT (row_number() OVER (ORDER BY risk_score DESC, cvss_base_score DESC NULLS LAST, cve_id))::INTEGER AS rank,
  cve_id, vendor, product_name, cwe_id, published_date, cvss_base_score, cvss_base_severity, epss_score,
  is_known_exploited, attack_vector, risk_score, priority_level
FROM mart_vulnerability_priority
ORDER BY rank LIMIT 20
"""

LOOKUP_VULNERABILITIES_SQL = r"""
SELECT r.request_id, r.cve_id AS requested_id, m.cve_id IS NOT NULL AS found, m.cve_id, m.vendor,
  m.product_name, m.risk_score, m.priority_level, m.is_known_exploited
FROM plan_requests r
LEFT JOIN mart_vulnerability_priority m ON r.cve_id <> '' AND upper(r.cve_id) = upper(m.cve_id)
"""

TOP_VENDORS_SQL = r"""
SELECT (row_number() OVER (ORDER BY known_exploited_count DESC, maximum_risk_score DESC, vendor,
                           product_name NULLS FIRST))::INTEGER AS rank, *
FROM mart_vendor_risk_summary ORDER BY rank LIMIT 20
"""

TOP_CWES_SQL = r"""
SELECT (row_number() OVER (ORDER BY known_exploited_count DESC, maximum_risk_score DESC, cwe_id))::INTEGER AS rank, *
FROM mart_cwe_risk_summary ORDER BY rank LIMIT 20
"""

MONTHLY_TREND_SERIES_SQL = r"""
SELECT published_year, published_month, month_label, total_cve_count, known_exploited_count,
  critical_or_high_count, average_cvss_score, average_epss_score, network_attack_vector_count
FROM mart_monthly_vulnerability_trends ORDER BY published_year, published_month
"""

FILL_UNKNOWN_DIMENSIONS_SQL = r"""
SELECT cve_id, coalesce(priority_level, 'Unknown') AS priority_level, coalesce(vendor, 'Unknown') AS vendor,
  coalesce(product_name, 'Unknown') AS product_name, attack_vector,
  coalesce(attack_vector, 'Unknown') AS attack_vector_display, risk_score, is_known_exploited, cvss_base_severity
FROM vulnerability_priority
"""

FACET_VALUES_SQL = r"""
WITH facets AS (
  SELECT DISTINCT 'priority_level' AS facet, priority_level AS value,
    CASE priority_level WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END AS k
  FROM fill_unknown_dimensions
  UNION ALL
  SELECT DISTINCT 'attack_vector', attack_vector_display, 0 FROM fill_unknown_dimensions
)
SELECT facet, (row_number() OVER (PARTITION BY facet ORDER BY k, value))::INTEGER AS position, value
FROM facets
"""

FILTER_VULNERABILITIES_SQL = r"""
SELECT * FROM fill_unknown_dimensions
WHERE priority_level IN ('Critical', 'High', 'Medium')
  AND attack_vector_display IN ('NETWORK', 'Unknown')
  AND regexp_matches(vendor, 'North|^quar', 'i')
  AND coalesce(risk_score, 0) >= 5.5
"""

EXECUTIVE_KPIS_SQL = r"""
SELECT count(*)::BIGINT AS total_cves,
  count(*) FILTER (WHERE priority_level = 'Critical')::BIGINT AS critical_count,
  count(*) FILTER (WHERE priority_level = 'High')::BIGINT AS high_count,
  coalesce(sum(coalesce(is_known_exploited, 0)), 0)::BIGINT AS known_exploited_count,
  avg(risk_score) AS average_risk_score
FROM filter_vulnerabilities
"""

PRIORITY_DISTRIBUTION_SQL = r"""
SELECT (row_number() OVER (ORDER BY CASE priority_level WHEN 'Critical' THEN 0 WHEN 'High' THEN 1
          WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END, priority_level))::INTEGER AS position,
  priority_level, count(*)::BIGINT AS vulnerability_count
FROM fill_unknown_dimensions GROUP BY priority_level
"""

SEVERITY_DISTRIBUTION_SQL = r"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, coalesce(cvss_base_severity, 'Unknown')))::INTEGER AS position,
  coalesce(cvss_base_severity, 'Unknown') AS severity, count(*)::BIGINT AS vulnerability_count
FROM filter_vulnerabilities GROUP BY coalesce(cvss_base_severity, 'Unknown')
"""

VENDOR_PRODUCT_RANKING_SQL = r"""
SELECT (row_number() OVER (ORDER BY maximum_risk_score DESC, vendor, product_name NULLS FIRST))::INTEGER AS rank,
  vendor, product_name, substring(vendor, 1, 22) || ' - ' || substring(coalesce(product_name, 'Unknown'), 1, 28) AS label,
  maximum_risk_score, total_vulnerabilities
FROM vendor_risk_summary WHERE vendor IS NOT NULL AND maximum_risk_score IS NOT NULL
ORDER BY rank LIMIT 10
"""

CWE_RANKING_SQL = r"""
SELECT (row_number() OVER (ORDER BY maximum_risk_score DESC, total_vulnerabilities DESC, cwe_id))::INTEGER AS rank,
  cwe_id, maximum_risk_score, total_vulnerabilities, known_exploited_count
FROM cwe_risk_summary WHERE cwe_id IS NOT NULL ORDER BY rank LIMIT 15
"""

TOP_PRIORITY_TABLE_SQL = r"""
SELECT (row_number() OVER (ORDER BY f.risk_score DESC, f.cve_id))::INTEGER AS rank,
  f.cve_id, f.vendor, f.product_name, p.cvss_base_score, f.cvss_base_severity, p.epss_score,
  f.is_known_exploited, f.risk_score, f.priority_level, f.attack_vector, p.published_date
FROM filter_vulnerabilities f JOIN vulnerability_priority p ON f.cve_id = p.cve_id
ORDER BY rank LIMIT 50
"""

INSPECTION_TOP_PRIORITIES_SQL = r"""
SELECT (row_number() OVER (ORDER BY risk_score DESC, cve_id))::INTEGER AS rank,
  cve_id, cvss_base_score, epss_score, is_known_exploited, risk_score, priority_level, vendor, product_name
FROM vulnerability_priority ORDER BY rank LIMIT 20
"""
