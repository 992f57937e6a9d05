"""Silver builds: one clean, typed row per vulnerability (or per score date) from raw feeds.

Deduplication keeps the newest version of each record with ``max(struct(order..., row))``
grouped by key. That is a hash-partitioned aggregate with a map-side partial step, so a
key that holds a large share of all rows (a hot CVE in the score feed) is reduced inside
each map task before the shuffle instead of landing whole in one task, as a
``row_number`` window would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.nested import (
    cvss_attributes,
    cvss_version,
    english_text,
    first_affected,
    list_size,
    primary_cwe,
)
from vulnlake.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_feed_timestamp,
    utc_date,
)

SILVER_NVD_COLUMNS = [
    "cve_id", "source_identifier", "published_datetime", "last_modified_datetime",
    "vulnerability_status", "description", "cwe_id", "affected_vendor", "affected_product",
    "affected_entry_count", "reference_count", "cvss_version", "cvss_base_score",
    "cvss_base_severity", "cvss_vector_string", "attack_vector", "attack_complexity",
    "privileges_required", "user_interaction", "confidentiality_impact", "integrity_impact",
    "availability_impact", "published_date", "last_modified_date", "published_year", "published_month",
]

SILVER_KEV_COLUMNS = [
    "cve_id", "vendor_project", "product", "vulnerability_name", "date_added", "due_date",
    "known_ransomware_campaign_use", "required_action", "short_description", "notes", "cwe_list",
    "date_added_year", "date_added_month",
]

SILVER_EPSS_COLUMNS = ["cve_id", "epss_score", "epss_percentile", "epss_date", "epss_year", "epss_month"]

SILVER_NVD_PARTITIONS = ["published_year", "published_month"]
SILVER_KEV_PARTITIONS = ["date_added_year", "date_added_month"]
SILVER_EPSS_PARTITIONS = ["epss_year", "epss_month"]


def keep_greatest(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, nulls lowest.

    ``columns`` are the output columns; ties on ``order`` are broken by the output
    columns themselves, compared left to right, so the choice never depends on row
    order or partitioning.
    """
    payload = [c for c in columns if c not in keys]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*payload).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, "_best._row.*").select(*columns)


# ---------------------------------------------------------------------------- description feed


def nvd_records(pages: DataFrame) -> DataFrame:
    """One row per element of every page's ``vulnerabilities`` list, repeats kept.

    Columns: ``request_id``, ``fetched_at``, ``position`` (0-based index in the page) and
    the ``cve`` struct. A null or empty list gives no rows.
    """
    return pages.select(
        "request_id",
        "fetched_at",
        F.posexplode("vulnerabilities").alias("position", "record"),
    ).select("request_id", "fetched_at", F.col("position").cast("int"), F.col("record.cve").alias("cve"))


def flatten_nvd_record(records: DataFrame) -> DataFrame:
    """Flatten nested records (from :func:`nvd_records`) to the 26 silver columns plus lineage."""
    cve = F.col("cve")
    metrics = cve["metrics"]
    flat = records.select(
        cve["id"].alias("cve_id"),
        cve["sourceIdentifier"].alias("source_identifier"),
        parse_feed_timestamp(cve["published"]).alias("published_datetime"),
        parse_feed_timestamp(cve["lastModified"]).alias("last_modified_datetime"),
        cve["vulnStatus"].alias("vulnerability_status"),
        english_text(cve["descriptions"]).alias("description"),
        primary_cwe(cve["weaknesses"]).alias("cwe_id"),
        first_affected(cve["affected"], "vendor").alias("affected_vendor"),
        first_affected(cve["affected"], "product").alias("affected_product"),
        list_size(cve["affected"]).alias("affected_entry_count"),
        list_size(cve["references"]).alias("reference_count"),
        cvss_version(metrics).alias("cvss_version"),
        *cvss_attributes(metrics),
        "fetched_at",
        "request_id",
        "position",
    )
    return flat.select(
        "*",
        utc_date("published_datetime").alias("published_date"),
        utc_date("last_modified_datetime").alias("last_modified_date"),
    ).select(
        "*",
        F.year("published_date").alias("published_year"),
        F.month("published_date").alias("published_month"),
    )


def silver_nvd(pages: DataFrame) -> DataFrame:
    """The silver description table: one row per CVE id, its newest version.

    Records with a null id are dropped. Per id the record with the latest parsed
    ``lastModified`` wins (null oldest), then the later page fetch, then the higher
    request id, then the later position in the page.
    """
    flat = flatten_nvd_record(nvd_records(pages)).where(F.col("cve_id").isNotNull())
    return keep_greatest(
        flat,
        keys=["cve_id"],
        order=["last_modified_datetime", "fetched_at", "request_id", "position"],
        columns=SILVER_NVD_COLUMNS,
    )


# ---------------------------------------------------------------------------- known-exploited catalog


def clean_kev(entries: DataFrame) -> DataFrame:
    """Typed catalog rows with ``snapshot_at`` kept for ordering; null ids dropped."""
    date_added = parse_date("dateAdded")
    return entries.where(F.col("cveID").isNotNull()).select(
        F.col("cveID").alias("cve_id"),
        F.col("vendorProject").alias("vendor_project"),
        F.col("product"),
        F.col("vulnerabilityName").alias("vulnerability_name"),
        date_added.alias("date_added"),
        parse_date("dueDate").alias("due_date"),
        F.col("knownRansomwareCampaignUse").alias("known_ransomware_campaign_use"),
        F.col("requiredAction").alias("required_action"),
        F.col("shortDescription").alias("short_description"),
        F.col("notes"),
        F.concat_ws(", ", F.col("cwes")).alias("cwe_list"),
        F.year(date_added).alias("date_added_year"),
        F.month(date_added).alias("date_added_month"),
        F.col("snapshot_at"),
    )


def silver_kev(entries: DataFrame) -> DataFrame:
    """The silver catalog table: one row per CVE id.

    Keeps the latest parsed ``dateAdded`` (unparseable or null oldest), then the later
    snapshot, then the greatest values column by column; exact repeats count once.
    """
    return keep_greatest(
        clean_kev(entries),
        keys=["cve_id"],
        order=["date_added", "snapshot_at", *SILVER_KEV_COLUMNS],
        columns=SILVER_KEV_COLUMNS,
    )


# ---------------------------------------------------------------------------- exploitation scores


def clean_epss(scores: DataFrame) -> DataFrame:
    """Parsed score rows; rows without an id or with an unparseable score are dropped."""
    return (
        scores.where(F.col("cve").isNotNull())
        .select(
            F.col("cve").alias("cve_id"),
            parse_decimal("epss").alias("epss_score"),
            parse_decimal("percentile").alias("epss_percentile"),
            parse_date("date").alias("epss_date"),
        )
        .where(F.col("epss_score").isNotNull())
    )


def dedup_epss(clean: DataFrame) -> DataFrame:
    """One row per (cve_id, epss_date): highest score, then highest percentile (null lowest)."""
    best = clean.groupBy("cve_id", "epss_date").agg(
        F.max(F.struct("epss_score", "epss_percentile")).alias("_best")
    )
    return best.select(
        "cve_id",
        F.col("_best.epss_score").alias("epss_score"),
        F.col("_best.epss_percentile").alias("epss_percentile"),
        "epss_date",
        F.year("epss_date").alias("epss_year"),
        F.month("epss_date").alias("epss_month"),
    )


def silver_epss(scores: DataFrame) -> DataFrame:
    """The silver score table: one row per (cve_id, epss_date); null dates form one group."""
    return dedup_epss(clean_epss(scores))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

# Parsing rules written out for DuckDB over the raw tables; used to test the builds.
SILVER_NVD_SQL = r"""
WITH records AS (
  SELECT request_id, fetched_at, i AS position, vulnerabilities[i + 1].cve AS cve
  FROM (SELECT *, unnest(range(len(vulnerabilities))) AS i FROM nvd_pages)
), flat AS (
  SELECT
    cve.id AS cve_id,
    cve.sourceIdentifier AS source_identifier,
    CASE WHEN regexp_matches(cve.published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$')
         THEN try_strptime(cve.published, '%Y-%m-%dT%H:%M:%S.%g') END AS published_datetime,
    CASE WHEN regexp_matches(cve.lastModified, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$')
         THEN try_strptime(cve.lastModified, '%Y-%m-%dT%H:%M:%S.%g') END AS last_modified_datetime,
    cve.vulnStatus AS vulnerability_status,
    list_filter(cve.descriptions, lambda x: x.lang = 'en')[1].value AS description,
    list_filter(cve.weaknesses[1].description, lambda x: x.lang = 'en')[1].value AS cwe_id,
    cve.affected[1].affectedData[1].vendor AS affected_vendor,
    cve.affected[1].affectedData[1].product AS affected_product,
    coalesce(len(cve.affected), 0)::INTEGER AS affected_entry_count,
    coalesce(len(cve."references"), 0)::INTEGER AS reference_count,
    cve.metrics.cvssMetricV40[1].cvssData AS v40,
    cve.metrics.cvssMetricV31[1].cvssData AS v31,
    cve.metrics.cvssMetricV30[1].cvssData AS v30,
    cve.metrics.cvssMetricV2[1].cvssData AS v2,
    cve.metrics.cvssMetricV2[1].baseSeverity AS v2_severity,
    fetched_at, request_id, position
  FROM records
  WHERE cve.id IS NOT NULL
), scored AS (
  SELECT *,
    CASE WHEN regexp_matches(v40.baseScore, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(v40.baseScore AS DOUBLE) END AS s40,
    CASE WHEN regexp_matches(v31.baseScore, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(v31.baseScore AS DOUBLE) END AS s31,
    CASE WHEN regexp_matches(v30.baseScore, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(v30.baseScore AS DOUBLE) END AS s30,
    CASE WHEN regexp_matches(v2.baseScore, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(v2.baseScore AS DOUBLE) END AS s2
  FROM flat
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY last_modified_datetime DESC NULLS LAST,
                               fetched_at DESC, request_id DESC, position DESC) AS rn
  FROM scored
)
SELECT
  cve_id, source_identifier, published_datetime, last_modified_datetime, vulnerability_status,
  description, cwe_id, affected_vendor, affected_product, affected_entry_count, reference_count,
  CASE WHEN s40 IS NOT NULL THEN '4.0' WHEN s31 IS NOT NULL THEN '3.1'
       WHEN s30 IS NOT NULL THEN '3.0' WHEN s2 IS NOT NULL THEN '2.0' END AS cvss_version,
  coalesce(s40, s31, s30, s2) AS cvss_base_score,
  coalesce(v40.baseSeverity, v31.baseSeverity, v30.baseSeverity, v2_severity) AS cvss_base_severity,
  coalesce(v40.vectorString, v31.vectorString, v30.vectorString, v2.vectorString) AS cvss_vector_string,
  coalesce(v40.attackVector, v31.attackVector, v30.attackVector, v2.accessVector) AS attack_vector,
  coalesce(v40.attackComplexity, v31.attackComplexity, v30.attackComplexity, v2.accessComplexity) AS attack_complexity,
  coalesce(v40.privilegesRequired, v31.privilegesRequired, v30.privilegesRequired) AS privileges_required,
  coalesce(v40.userInteraction, v31.userInteraction, v30.userInteraction) AS user_interaction,
  coalesce(v40.vulnConfidentialityImpact, v31.confidentialityImpact, v30.confidentialityImpact, v2.confidentialityImpact) AS confidentiality_impact,
  coalesce(v40.vulnIntegrityImpact, v31.integrityImpact, v30.integrityImpact, v2.integrityImpact) AS integrity_impact,
  coalesce(v40.vulnAvailabilityImpact, v31.availabilityImpact, v30.availabilityImpact, v2.availabilityImpact) AS availability_impact,
  published_datetime::DATE AS published_date,
  last_modified_datetime::DATE AS last_modified_date,
  year(published_datetime)::INTEGER AS published_year,
  month(published_datetime)::INTEGER AS published_month
FROM ranked WHERE rn = 1
"""

SILVER_KEV_SQL = r"""
WITH typed AS (
  SELECT
    cveID AS cve_id, vendorProject AS vendor_project, product, vulnerabilityName AS vulnerability_name,
    CASE WHEN regexp_matches(dateAdded, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(dateAdded, '%Y-%m-%d')::DATE END AS date_added,
    CASE WHEN regexp_matches(dueDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(dueDate, '%Y-%m-%d')::DATE END AS due_date,
    knownRansomwareCampaignUse AS known_ransomware_campaign_use, requiredAction AS required_action,
    shortDescription AS short_description, notes,
    coalesce(array_to_string(list_filter(cwes, lambda x: x IS NOT NULL), ', '), '') AS cwe_list,
    snapshot_at
  FROM kev_entries WHERE cveID IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY
    date_added DESC NULLS LAST, snapshot_at DESC NULLS LAST,
    vendor_project DESC NULLS LAST, product DESC NULLS LAST, vulnerability_name DESC NULLS LAST,
    date_added DESC NULLS LAST, due_date DESC NULLS LAST, known_ransomware_campaign_use DESC NULLS LAST,
    required_action DESC NULLS LAST, short_description DESC NULLS LAST, notes DESC NULLS LAST,
    cwe_list DESC NULLS LAST) AS rn
  FROM typed
)
SELECT cve_id, vendor_project, product, vulnerability_name, date_added, due_date,
       known_ransomware_campaign_use, required_action, short_description, notes, cwe_list,
       year(date_added)::INTEGER AS date_added_year, month(date_added)::INTEGER AS date_added_month
FROM ranked WHERE rn = 1
"""

SILVER_EPSS_SQL = r"""
WITH typed AS (
  SELECT cve AS cve_id,
    CASE WHEN regexp_matches(epss, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(epss AS DOUBLE) END AS epss_score,
    CASE WHEN regexp_matches(percentile, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(percentile AS DOUBLE) END AS epss_percentile,
    CASE WHEN regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime("date", '%Y-%m-%d')::DATE END AS epss_date
  FROM epss_scores WHERE cve IS NOT NULL
), kept AS (
  SELECT * FROM typed WHERE epss_score IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cve_id, epss_date
                               ORDER BY epss_score DESC, epss_percentile DESC NULLS LAST) AS rn
  FROM kept
)
SELECT cve_id, epss_score, epss_percentile, epss_date,
       year(epss_date)::INTEGER AS epss_year, month(epss_date)::INTEGER AS epss_month
FROM ranked WHERE rn = 1
"""
