"""Declared schemas of every input, so no scan ever infers a schema.

Fields that the jobs parse (scores, dates, times) are declared as text, so a bad
value spoils only its own field.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_CVSS3_DATA = (
    "baseScore string, baseSeverity string, vectorString string, attackVector string, "
    "attackComplexity string, privilegesRequired string, userInteraction string, "
    "confidentialityImpact string, integrityImpact string, availabilityImpact string"
)
_CVSS4_DATA = (
    "baseScore string, baseSeverity string, vectorString string, attackVector string, "
    "attackComplexity string, privilegesRequired string, userInteraction string, "
    "vulnConfidentialityImpact string, vulnIntegrityImpact string, vulnAvailabilityImpact string"
)
_CVSS2_DATA = (
    "baseScore string, vectorString string, accessVector string, accessComplexity string, "
    "confidentialityImpact string, integrityImpact string, availabilityImpact string"
)

# One vulnerability record of the description feed.
CVE_RECORD_DDL = (
    "cve struct<"
    "id: string, sourceIdentifier: string, published: string, lastModified: string, vulnStatus: string, "
    "descriptions: array<struct<lang: string, value: string>>, "
    "weaknesses: array<struct<description: array<struct<lang: string, value: string>>>>, "
    "affected: array<struct<affectedData: array<struct<vendor: string, product: string>>>>, "
    "references: array<struct<url: string>>, "
    "metrics: struct<"
    f"cvssMetricV40: array<struct<cvssData: struct<{_CVSS4_DATA}>>>, "
    f"cvssMetricV31: array<struct<cvssData: struct<{_CVSS3_DATA}>>>, "
    f"cvssMetricV30: array<struct<cvssData: struct<{_CVSS3_DATA}>>>, "
    f"cvssMetricV2: array<struct<baseSeverity: string, cvssData: struct<{_CVSS2_DATA}>>>"
    ">>"
)

# A fetched result page of the description feed.
NVD_PAGES_DDL = (
    "request_id bigint, fetched_at timestamp, mod_start_date string, mod_end_date string, "
    "start_index int, results_per_page int, total_results int, "
    f"vulnerabilities array<struct<{CVE_RECORD_DDL.replace('cve struct<', 'cve: struct<', 1)}>>"
)

# One record of a known-exploited catalog download.
KEV_RECORD_DDL = (
    "cveID string, vendorProject string, product string, vulnerabilityName string, dateAdded string, "
    "dueDate string, knownRansomwareCampaignUse string, requiredAction string, shortDescription string, "
    "notes string, cwes array<string>"
)
KEV_ENTRIES_DDL = KEV_RECORD_DDL + ", catalogVersion string, snapshot_at timestamp"

# One daily exploitation-probability record.
EPSS_RECORD_DDL = "cve string, epss string, percentile string, date string"
EPSS_SCORES_DDL = EPSS_RECORD_DDL + ", model_version string, fetched_at timestamp"

# The service access log, six columns.
API_REQUESTS_DDL = (
    "timestamp_utc string, method string, path string, status_code int, "
    "response_time_ms double, client_host string"
)

PLAN_REQUESTS_DDL = "request_id bigint, cve_id string, requested_by string, requested_at timestamp"

# Inputs of the priority classifier, in model order.
PREDICTION_INPUT_DDL = (
    "cvss_base_score double, epss_score double, epss_percentile double, is_known_exploited int, "
    "reference_count int, affected_entry_count int, published_month int, cvss_base_severity string, "
    "attack_vector string, attack_complexity string, privileges_required string, "
    "user_interaction string, cwe_id string"
)
PREDICTION_REQUESTS_DDL = "request_id bigint, requested_at timestamp, " + PREDICTION_INPUT_DDL

GUIDANCE_DOCS_DDL = (
    "file_name string, content string, requires_exploited boolean, requires_emergency boolean"
)

INPUT_SCHEMAS: dict[str, str] = {
    "nvd_pages": NVD_PAGES_DDL,
    "kev_entries": KEV_ENTRIES_DDL,
    "epss_scores": EPSS_SCORES_DDL,
    "api_requests": API_REQUESTS_DDL,
    "plan_requests": PLAN_REQUESTS_DDL,
    "prediction_requests": PREDICTION_REQUESTS_DDL,
    "guidance_docs": GUIDANCE_DOCS_DDL,
}


def schema_of(name: str) -> StructType:
    """The declared schema of an input table."""
    return StructType.fromDDL(INPUT_SCHEMAS[name])
