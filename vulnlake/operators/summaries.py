"""Gold summaries of the fact table: per vendor and product, per month and per weakness.

Every summary is one grouped aggregate, so Spark computes partial aggregates in each
map task and shuffles at most one row per group and task. Means are exact decimal
means rounded once, so they do not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.parsing import exact_mean, round_half_up
from vulnlake.operators.common import exact_mean_sql

VENDOR_RISK_SUMMARY_COLUMNS = [
    "vendor", "product_name", "total_vulnerabilities", "known_exploited_count", "average_risk_score",
    "maximum_risk_score", "average_epss_score", "critical_count", "high_count",
]
MONTHLY_VULNERABILITY_TRENDS_COLUMNS = [
    "published_year", "published_month", "total_cve_count", "known_exploited_count",
    "average_cvss_score", "average_epss_score", "critical_count", "high_count",
    "network_attack_vector_count",
]
CWE_RISK_SUMMARY_COLUMNS = [
    "cwe_id", "total_vulnerabilities", "known_exploited_count", "average_risk_score",
    "maximum_risk_score", "average_cvss_score", "average_epss_score",
]


def _level_count(level: str):
    return F.count_if(F.col("priority_level") == F.lit(level)).cast("bigint")


def _distinct_cves(unique_ids: bool):
    # The fact table holds one row per cve_id, so a plain count is exact and avoids the
    # second shuffle that a distinct count plans; pass unique_ids=False for other inputs.
    if unique_ids:
        return F.count("cve_id").cast("bigint")
    return F.count_distinct("cve_id").cast("bigint")


def vendor_risk_summary(priority: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Per non-null vendor and (possibly null) product: counts, exploitation and risk."""
    return (
        priority.where(F.col("vendor").isNotNull())
        .groupBy("vendor", "product_name")
        .agg(
            _distinct_cves(unique_ids).alias("total_vulnerabilities"),
            F.coalesce(F.sum("is_known_exploited"), F.lit(0)).cast("bigint").alias("known_exploited_count"),
            exact_mean("risk_score", 2).alias("average_risk_score"),
            round_half_up(F.max("risk_score"), 2).alias("maximum_risk_score"),
            exact_mean("epss_score", 4).alias("average_epss_score"),
            _level_count("Critical").alias("critical_count"),
            _level_count("High").alias("high_count"),
        )
        .select(*VENDOR_RISK_SUMMARY_COLUMNS)
    )


def monthly_vulnerability_trends(priority: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Per publication year and month: counts, exploitation, severity and network exposure."""
    return (
        priority.where(F.col("published_year").isNotNull() & F.col("published_month").isNotNull())
        .groupBy("published_year", "published_month")
        .agg(
            _distinct_cves(unique_ids).alias("total_cve_count"),
            F.coalesce(F.sum("is_known_exploited"), F.lit(0)).cast("bigint").alias("known_exploited_count"),
            exact_mean("cvss_base_score", 2).alias("average_cvss_score"),
            exact_mean("epss_score", 4).alias("average_epss_score"),
            _level_count("Critical").alias("critical_count"),
            _level_count("High").alias("high_count"),
            F.count_if(F.col("attack_vector") == F.lit("NETWORK")).cast("bigint").alias(
                "network_attack_vector_count"
            ),
        )
        .select(*MONTHLY_VULNERABILITY_TRENDS_COLUMNS)
    )


def cwe_risk_summary(priority: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Per weakness id exactly as stored: counts, exploitation, risk, CVSS and EPSS means."""
    return (
        priority.where(F.col("cwe_id").isNotNull())
        .groupBy("cwe_id")
        .agg(
            _distinct_cves(unique_ids).alias("total_vulnerabilities"),
            F.coalesce(F.sum("is_known_exploited"), F.lit(0)).cast("bigint").alias("known_exploited_count"),
            exact_mean("risk_score", 2).alias("average_risk_score"),
            round_half_up(F.max("risk_score"), 2).alias("maximum_risk_score"),
            exact_mean("cvss_base_score", 2).alias("average_cvss_score"),
            exact_mean("epss_score", 4).alias("average_epss_score"),
        )
        .select(*CWE_RISK_SUMMARY_COLUMNS)
    )


def approx_vendor_cve_counts(priority: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per vendor: an approximate distinct CVE count (HyperLogLog++) and the exact exploited count.

    The sketch merges across map tasks, so the cost stays one small state per vendor
    and task however many CVEs a vendor has.
    """
    return (
        priority.where(F.col("vendor").isNotNull())
        .groupBy("vendor")
        .agg(
            F.approx_count_distinct("cve_id", relative_sd).cast("bigint").alias("approx_cves"),
            F.count_if(F.col("is_known_exploited") == F.lit(1)).cast("bigint").alias("exploited_cves"),
        )
    )


# ---------------------------------------------------------------------------- reference SQL (DuckDB)


# Over a fact relation named vulnerability_priority.
VENDOR_RISK_SUMMARY_SQL = f"""
SELECT vendor, product_name,
  count(DISTINCT cve_id)::BIGINT AS total_vulnerabilities,
  coalesce(sum(is_known_exploited), 0)::BIGINT AS known_exploited_count,
  {exact_mean_sql('risk_score', 2)} AS average_risk_score,
  round(max(risk_score)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS maximum_risk_score,
  {exact_mean_sql('epss_score', 4)} AS average_epss_score,
  count(*) FILTER (WHERE priority_level = 'Critical')::BIGINT AS critical_count,
  count(*) FILTER (WHERE priority_level = 'High')::BIGINT AS high_count
FROM vulnerability_priority WHERE vendor IS NOT NULL
GROUP BY vendor, product_name
"""

MONTHLY_VULNERABILITY_TRENDS_SQL = f"""
SELECT published_year, published_month,
  count(DISTINCT cve_id)::BIGINT AS total_cve_count,
  coalesce(sum(is_known_exploited), 0)::BIGINT AS known_exploited_count,
  {exact_mean_sql('cvss_base_score', 2)} AS average_cvss_score,
  {exact_mean_sql('epss_score', 4)} AS average_epss_score,
  count(*) FILTER (WHERE priority_level = 'Critical')::BIGINT AS critical_count,
  count(*) FILTER (WHERE priority_level = 'High')::BIGINT AS high_count,
  count(*) FILTER (WHERE attack_vector = 'NETWORK')::BIGINT AS network_attack_vector_count
FROM vulnerability_priority
WHERE published_year IS NOT NULL AND published_month IS NOT NULL
GROUP BY published_year, published_month
"""

CWE_RISK_SUMMARY_SQL = f"""
SELECT cwe_id,
  count(DISTINCT cve_id)::BIGINT AS total_vulnerabilities,
  coalesce(sum(is_known_exploited), 0)::BIGINT AS known_exploited_count,
  {exact_mean_sql('risk_score', 2)} AS average_risk_score,
  round(max(risk_score)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS maximum_risk_score,
  {exact_mean_sql('cvss_base_score', 2)} AS average_cvss_score,
  {exact_mean_sql('epss_score', 4)} AS average_epss_score
FROM vulnerability_priority WHERE cwe_id IS NOT NULL
GROUP BY cwe_id
"""
