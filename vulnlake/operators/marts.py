"""Typed staging views and presentation marts over the gold tables.

These are narrow projections with casts and a few derived labels; they add no shuffle,
except the calendar ordering of the monthly mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STG_VULNERABILITY_PRIORITY_SCHEMA = [
    ("cve_id", "string"), ("vendor", "string"), ("product_name", "string"), ("cwe_id", "string"),
    ("published_date", "date"), ("published_year", "int"), ("published_month", "int"),
    ("cvss_base_score", "double"), ("cvss_base_severity", "string"), ("epss_score", "double"),
    ("epss_percentile", "double"), ("is_known_exploited", "int"), ("attack_vector", "string"),
    ("attack_complexity", "string"), ("privileges_required", "string"), ("user_interaction", "string"),
    ("reference_count", "int"), ("affected_entry_count", "int"), ("risk_score", "double"),
    ("priority_level", "string"), ("last_modified_date", "date"), ("vulnerability_status", "string"),
    ("description", "string"), ("cvss_version", "string"),
]

STG_VENDOR_RISK_SUMMARY_SCHEMA = [
    ("vendor", "string"), ("product_name", "string"), ("total_vulnerabilities", "int"),
    ("known_exploited_count", "int"), ("average_risk_score", "double"), ("maximum_risk_score", "double"),
    ("average_epss_score", "double"), ("critical_count", "int"), ("high_count", "int"),
]

STG_CWE_RISK_SUMMARY_SCHEMA = [
    ("cwe_id", "string"), ("total_vulnerabilities", "int"), ("known_exploited_count", "int"),
    ("average_risk_score", "double"), ("maximum_risk_score", "double"), ("average_cvss_score", "double"),
    ("average_epss_score", "double"),
]

STG_MONTHLY_COUNT_COLUMNS = [
    "total_cve_count", "known_exploited_count", "critical_count", "high_count", "network_attack_vector_count",
]

HAS_EXPLOITED_LABEL = "Has Known Exploited CVEs"
NO_EXPLOITED_LABEL = "No Known Exploited CVEs"


def _typed(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in schema])


def stg_vulnerability_priority(priority: DataFrame) -> DataFrame:
    """The 24 typed columns of the fact table that the marts and services read."""
    return _typed(priority, STG_VULNERABILITY_PRIORITY_SCHEMA)


def stg_vendor_risk_summary(summary: DataFrame) -> DataFrame:
    """The vendor summary with 32-bit counts."""
    return _typed(summary, STG_VENDOR_RISK_SUMMARY_SCHEMA)


def month_label(year: str = "published_year", month: str = "published_month"):
    """``YYYY-MM`` with the month padded to two digits."""
    return F.concat(F.col(year).cast("string"), F.lit("-"), F.lpad(F.col(month).cast("string"), 2, "0"))


def stg_monthly_vulnerability_trends(trends: DataFrame) -> DataFrame:
    """The monthly trend table with 32-bit counts and a ``month_label`` in third place."""
    return trends.select(
        F.col("published_year").cast("int").alias("published_year"),
        F.col("published_month").cast("int").alias("published_month"),
        month_label().alias("month_label"),
        F.col("total_cve_count").cast("int").alias("total_cve_count"),
        F.col("known_exploited_count").cast("int").alias("known_exploited_count"),
        F.col("average_cvss_score").cast("double").alias("average_cvss_score"),
        F.col("average_epss_score").cast("double").alias("average_epss_score"),
        F.col("critical_count").cast("int").alias("critical_count"),
        F.col("high_count").cast("int").alias("high_count"),
        F.col("network_attack_vector_count").cast("int").alias("network_attack_vector_count"),
    )


def stg_cwe_risk_summary(summary: DataFrame) -> DataFrame:
    """The weakness summary with 32-bit counts."""
    return _typed(summary, STG_CWE_RISK_SUMMARY_SCHEMA)


def _exploitation_label(count_column: str):
    return F.when(F.col(count_column) > 0, F.lit(HAS_EXPLOITED_LABEL)).otherwise(F.lit(NO_EXPLOITED_LABEL))


def mart_vulnerability_priority(stg: DataFrame) -> DataFrame:
    """First 20 staging columns plus exploitation status and two 0/1 flags."""
    first20 = [name for name, _ in STG_VULNERABILITY_PRIORITY_SCHEMA[:20]]
    return stg.select(
        *first20,
        F.when(F.col("is_known_exploited") == 1, F.lit("Known Exploited"))
        .otherwise(F.lit("Not Known Exploited"))
        .alias("exploitation_status"),
        F.when(F.col("attack_vector") == F.lit("NETWORK"), 1).otherwise(0).alias("is_network_exploitable"),
        F.when(F.col("priority_level").isin("Critical", "High"), 1).otherwise(0).alias("is_high_priority"),
    )


def mart_vendor_risk_summary(stg: DataFrame) -> DataFrame:
    """Vendor staging columns plus the combined severe count and an exploitation label."""
    return stg.select(
        "*",
        (F.col("critical_count") + F.col("high_count")).alias("critical_or_high_count"),
        _exploitation_label("known_exploited_count").alias("vendor_exploitation_status"),
    )


def mart_monthly_vulnerability_trends(stg: DataFrame) -> DataFrame:
    """Monthly staging columns with the combined severe count after ``high_count``, in calendar order."""
    return stg.select(
        "published_year", "published_month", "month_label", "total_cve_count", "known_exploited_count",
        "average_cvss_score", "average_epss_score", "critical_count", "high_count",
        (F.col("critical_count") + F.col("high_count")).alias("critical_or_high_count"),
        "network_attack_vector_count",
    ).orderBy("published_year", "published_month")


def mart_cwe_risk_summary(stg: DataFrame) -> DataFrame:
    """Weakness staging columns plus an exploitation label."""
    return stg.select("*", _exploitation_label("known_exploited_count").alias("cwe_exploitation_status"))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

# Each over the relation its name implies (vulnerability_priority, vendor_risk_summary, ...).
STG_VULNERABILITY_PRIORITY_SQL = r"""
SELECT cve_id, vendor, product_name, cwe_id, published_date, published_year::INTEGER AS published_year,
  published_month::INTEGER AS published_month, cvss_base_score, cvss_base_severity, epss_score, epss_percentile,
  is_known_exploited::INTEGER AS is_known_exploited, attack_vector, attack_complexity, privileges_required,
  user_interaction, reference_count::INTEGER AS reference_count, affected_entry_count::INTEGER AS affected_entry_count,
  risk_score, priority_level, last_modified_date, vulnerability_status, description, cvss_version
FROM vulnerability_priority
"""

MART_VULNERABILITY_PRIORITY_SQL = r"""
SELECT cve_id, vendor, product_name, cwe_id, published_date, published_year, published_month,
  cvss_base_score, cvss_base_severity, epss_score, epss_percentile, is_known_exploited, attack_vector,
  attack_complexity, privileges_required, user_interaction, reference_count, affected_entry_count,
  risk_score, priority_level,
  CASE WHEN is_known_exploited = 1 THEN 'Known Exploited' ELSE 'Not Known Exploited' END AS exploitation_status,
  CASE WHEN attack_vector = 'NETWORK' THEN 1 ELSE 0 END AS is_network_exploitable,
  CASE WHEN priority_level IN ('Critical', 'High') THEN 1 ELSE 0 END AS is_high_priority
FROM stg_vulnerability_priority
"""

STG_VENDOR_RISK_SUMMARY_SQL = r"""
SELECT vendor, product_name, total_vulnerabilities::INTEGER AS total_vulnerabilities,
  known_exploited_count::INTEGER AS known_exploited_count, average_risk_score, maximum_risk_score,
  average_epss_score, critical_count::INTEGER AS critical_count, high_count::INTEGER AS high_count
FROM vendor_risk_summary
"""

MART_VENDOR_RISK_SUMMARY_SQL = r"""
SELECT *, (critical_count + high_count)::INTEGER AS critical_or_high_count,
  CASE WHEN known_exploited_count > 0 THEN 'Has Known Exploited CVEs' ELSE 'No Known Exploited CVEs' END
    AS vendor_exploitation_status
FROM stg_vendor_risk_summary
"""

STG_MONTHLY_VULNERABILITY_TRENDS_SQL = r"""
SELECT published_year::INTEGER AS published_year, published_month::INTEGER AS published_month,
  published_year::VARCHAR || '-' || lpad(published_month::VARCHAR, 2, '0') AS month_label,
  total_cve_count::INTEGER AS total_cve_count, known_exploited_count::INTEGER AS known_exploited_count,
  average_cvss_score, average_epss_score, critical_count::INTEGER AS critical_count,
  high_count::INTEGER AS high_count, network_attack_vector_count::INTEGER AS network_attack_vector_count
FROM monthly_vulnerability_trends
"""

MART_MONTHLY_VULNERABILITY_TRENDS_SQL = r"""
SELECT published_year, published_month, month_label, total_cve_count, known_exploited_count,
  average_cvss_score, average_epss_score, critical_count, high_count,
  (critical_count + high_count)::INTEGER AS critical_or_high_count, network_attack_vector_count
FROM stg_monthly_vulnerability_trends ORDER BY published_year, published_month
"""

STG_CWE_RISK_SUMMARY_SQL = r"""
SELECT cwe_id, total_vulnerabilities::INTEGER AS total_vulnerabilities,
  known_exploited_count::INTEGER AS known_exploited_count, average_risk_score, maximum_risk_score,
  average_cvss_score, average_epss_score
FROM cwe_risk_summary
"""

MART_CWE_RISK_SUMMARY_SQL = r"""
SELECT *, CASE WHEN known_exploited_count > 0 THEN 'Has Known Exploited CVEs' ELSE 'No Known Exploited CVEs' END
  AS cwe_exploitation_status
FROM stg_cwe_risk_summary
"""
