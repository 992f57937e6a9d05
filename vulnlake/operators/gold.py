"""Gold fact table: the three silver feeds joined and scored for remediation priority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.scoring import DEFAULT_WEIGHTS, RiskWeights, priority_level, risk_score

VULNERABILITY_PRIORITY_COLUMNS = [
    "cve_id", "published_date", "published_year", "published_month", "last_modified_date",
    "vulnerability_status", "description", "cwe_id", "vendor", "product_name", "cvss_version",
    "cvss_base_score", "cvss_base_severity", "cvss_vector_string", "attack_vector",
    "attack_complexity", "privileges_required", "user_interaction", "confidentiality_impact",
    "integrity_impact", "availability_impact", "epss_date", "epss_score", "epss_percentile",
    "is_known_exploited", "known_ransomware_campaign_use", "date_added", "due_date",
    "required_action", "risk_score", "priority_level", "reference_count", "affected_entry_count",
]

VULNERABILITY_PRIORITY_PARTITIONS = ["published_year", "published_month"]



def latest_epss(silver_epss: DataFrame) -> DataFrame:
    """Each CVE's newest score row; a null-dated row wins only when no dated row exists.

    A grouped ``max`` over ``(date, score, percentile)`` keeps one row per CVE with a
    map-side partial aggregate, so a CVE with a huge score history costs no more than
    one row per map task in the shuffle.
    """
    best = silver_epss.groupBy("cve_id").agg(
        F.max(F.struct("epss_date", "epss_score", "epss_percentile")).alias("_latest")
    )
    return best.select(
        "cve_id",
        F.col("_latest.epss_date").alias("epss_date"),
        F.col("_latest.epss_score").alias("epss_score"),
        F.col("_latest.epss_percentile").alias("epss_percentile"),
    )


def enrich_with_epss(nvd: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join on the exact id; the description feed drives, score-only CVEs drop out."""
    return nvd.join(latest, "cve_id", "left")


def enrich_with_kev(df: DataFrame, kev: DataFrame, broadcast_kev: bool = False) -> DataFrame:
    """Left join to the catalog; ``is_known_exploited`` is 1 on a match, else 0."""
    catalog = kev.select(
        "cve_id",
        F.col("vendor_project").alias("_kev_vendor"),
        F.col("product").alias("_kev_product"),
        "known_ransomware_campaign_use",
        "date_added",
        "due_date",
        "required_action",
        F.lit(1).alias("_kev_match"),
    )
    if broadcast_kev:
        catalog = F.broadcast(catalog)
    return df.join(catalog, "cve_id", "left").withColumn(
        "is_known_exploited", F.coalesce(F.col("_kev_match"), F.lit(0))
    )


def resolve_vendor_product(df: DataFrame) -> DataFrame:
    """Catalog vendor and product take precedence over the description feed's, each on its own."""
    return df.withColumn("vendor", F.coalesce("_kev_vendor", "affected_vendor")).withColumn(
        "product_name", F.coalesce("_kev_product", "affected_product")
    )


def score(df: DataFrame, weights: RiskWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``risk_score`` and ``priority_level``."""
    scored = df.withColumn("risk_score", risk_score(weights=weights))
    return scored.withColumn("priority_level", priority_level("risk_score", weights))


def vulnerability_priority(
    silver_nvd: DataFrame,
    silver_kev: DataFrame,
    latest: DataFrame,
    weights: RiskWeights = DEFAULT_WEIGHTS,
    broadcast_kev: bool = False,
) -> DataFrame:
    """The 33-column gold fact table: one scored row per described vulnerability.

    ``latest`` is the output of :func:`latest_epss`. Set ``broadcast_kev`` only after
    checking the catalog's size; otherwise the
    planner and adaptive execution choose the join strategy from table statistics.
    """
    joined = enrich_with_kev(enrich_with_epss(silver_nvd, latest), silver_kev, broadcast_kev)
    return score(resolve_vendor_product(joined), weights).select(*VULNERABILITY_PRIORITY_COLUMNS)


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

# Newest score row per CVE over a silver score relation named silver_epss.
LATEST_EPSS_SQL = r"""
SELECT cve_id, epss_date, epss_score, epss_percentile FROM (
  SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY epss_date DESC NULLS LAST) AS rn
  FROM silver_epss) WHERE rn = 1
"""

# Scored fact table over relations silver_nvd, silver_kev and latest_epss.
VULNERABILITY_PRIORITY_SQL = r"""
WITH joined AS (
  SELECT n.*, e.epss_date, e.epss_score, e.epss_percentile,
         k.vendor_project AS kev_vendor, k.product AS kev_product,
         k.known_ransomware_campaign_use, k.date_added, k.due_date, k.required_action,
         CASE WHEN k.cve_id IS NOT NULL THEN 1 ELSE 0 END AS is_known_exploited
  FROM silver_nvd n
  LEFT JOIN latest_epss e ON n.cve_id = e.cve_id
  LEFT JOIN silver_kev k ON n.cve_id = k.cve_id
), scored AS (
  SELECT *, round(((coalesce(cvss_base_score, 0.0) * 0.45
      + coalesce(epss_percentile, 0.0) * 10.0 * 0.25
      + is_known_exploited * 2.0
      + CASE WHEN attack_vector = 'NETWORK' THEN 0.5 ELSE 0.0 END
      + CASE WHEN user_interaction = 'NONE' THEN 0.4 ELSE 0.0 END
      + CASE WHEN privileges_required IN ('NONE', 'LOW') THEN 0.3 ELSE 0.0 END)::VARCHAR)::DECIMAL(38, 20), 2)::DOUBLE AS risk_score
  FROM joined
)
SELECT cve_id, published_date, published_year, published_month, last_modified_date,
  vulnerability_status, description, cwe_id,
  coalesce(kev_vendor, affected_vendor) AS vendor, coalesce(kev_product, affected_product) AS product_name,
  cvss_version, cvss_base_score, cvss_base_severity, cvss_vector_string, attack_vector,
  attack_complexity, privileges_required, user_interaction, confidentiality_impact,
  integrity_impact, availability_impact, epss_date, epss_score, epss_percentile,
  is_known_exploited::INTEGER AS is_known_exploited, known_ransomware_campaign_use, date_added, due_date,
  required_action, risk_score,
  CASE WHEN risk_score >= 8 THEN 'Critical' WHEN risk_score >= 6 THEN 'High'
       WHEN risk_score >= 4 THEN 'Medium' ELSE 'Low' END AS priority_level,
  reference_count, affected_entry_count
FROM scored
"""


def undescribed_vulnerabilities(nvd: DataFrame, kev: DataFrame, latest: DataFrame) -> DataFrame:
    """Ids of the catalog or the current scores that have no description, with what those feeds say.

    Ids compare exactly as sent. Columns of a feed that lacks the id are null.
    """
    listed = kev.join(nvd, "cve_id", "left_anti").select(
        "cve_id", F.lit(1).alias("is_known_exploited"), F.col("vendor_project").alias("vendor"), F.col("product").alias("product_name"),
        "date_added", "due_date", "required_action")
    scored = latest.join(nvd, "cve_id", "left_anti").select("cve_id", "epss_date", "epss_score", "epss_percentile")
    return listed.join(scored, "cve_id", "full").withColumn("is_known_exploited", F.coalesce("is_known_exploited", F.lit(0)))
