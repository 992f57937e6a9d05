"""Whole-query reference SQL for DuckDB, composed from the per-step SQL beside each operator.

Each step's SQL reads the relations named after earlier steps; :func:`full_sql` stacks the
steps a query needs as common table expressions over the raw tables (registered under
their own names), giving one statement per query. The test suite runs these statements
in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from vulnlake.functions import ids
from vulnlake.operators import analyst, feeds, gold, marts, monitoring, remediation, retrieval, silver, summaries
from vulnlake.plans import archive

# Step name -> (SQL, steps it reads). Raw tables are not listed.
STEPS: dict[str, tuple[str, list[str]]] = {
    "nvd_page_records": (feeds.NVD_PAGE_RECORDS_SQL, []),
    "silver_nvd": (silver.SILVER_NVD_SQL, []),
    "silver_kev": (silver.SILVER_KEV_SQL, []),
    "silver_epss": (silver.SILVER_EPSS_SQL, []),
    "silver_nvd_build": ("SELECT * FROM silver_nvd", ["silver_nvd"]),
    "silver_kev_build": ("SELECT * FROM silver_kev", ["silver_kev"]),
    "silver_epss_build": ("SELECT * FROM silver_epss", ["silver_epss"]),
    "latest_epss": (gold.LATEST_EPSS_SQL, ["silver_epss"]),
    "nvd_publication_window": (feeds.NVD_PUBLICATION_WINDOW_SQL, ["silver_nvd"]),
    "epss_top_scores": (feeds.EPSS_TOP_SCORES_SQL, ["latest_epss"]),
    "vulnerability_priority": (gold.VULNERABILITY_PRIORITY_SQL, ["silver_nvd", "silver_kev", "latest_epss"]),
    "vendor_risk_summary": (summaries.VENDOR_RISK_SUMMARY_SQL, ["vulnerability_priority"]),
    "monthly_vulnerability_trends": (summaries.MONTHLY_VULNERABILITY_TRENDS_SQL, ["vulnerability_priority"]),
    "cwe_risk_summary": (summaries.CWE_RISK_SUMMARY_SQL, ["vulnerability_priority"]),
    "stg_vulnerability_priority": (marts.STG_VULNERABILITY_PRIORITY_SQL, ["vulnerability_priority"]),
    "stg_vendor_risk_summary": (marts.STG_VENDOR_RISK_SUMMARY_SQL, ["vendor_risk_summary"]),
    "stg_monthly_vulnerability_trends": (marts.STG_MONTHLY_VULNERABILITY_TRENDS_SQL, ["monthly_vulnerability_trends"]),
    "stg_cwe_risk_summary": (marts.STG_CWE_RISK_SUMMARY_SQL, ["cwe_risk_summary"]),
    "mart_vulnerability_priority": (marts.MART_VULNERABILITY_PRIORITY_SQL, ["stg_vulnerability_priority"]),
    "mart_vendor_risk_summary": (marts.MART_VENDOR_RISK_SUMMARY_SQL, ["stg_vendor_risk_summary"]),
    "mart_monthly_vulnerability_trends": (marts.MART_MONTHLY_VULNERABILITY_TRENDS_SQL, ["stg_monthly_vulnerability_trends"]),
    "mart_cwe_risk_summary": (marts.MART_CWE_RISK_SUMMARY_SQL, ["stg_cwe_risk_summary"]),
    "top_vulnerabilities": (analyst.TOP_VULNERABILITIES_SQL, ["mart_vulnerability_priority"]),
    "lookup_vulnerabilities": (analyst.LOOKUP_VULNERABILITIES_SQL, ["mart_vulnerability_priority"]),
    "top_vendors": (analyst.TOP_VENDORS_SQL, ["mart_vendor_risk_summary"]),
    "top_cwes": (analyst.TOP_CWES_SQL, ["mart_cwe_risk_summary"]),
    "monthly_trend_series": (analyst.MONTHLY_TREND_SERIES_SQL, ["mart_monthly_vulnerability_trends"]),
    "fill_unknown_dimensions": (analyst.FILL_UNKNOWN_DIMENSIONS_SQL, ["vulnerability_priority"]),
    "facet_values": (analyst.FACET_VALUES_SQL, ["fill_unknown_dimensions"]),
    "filter_vulnerabilities": (analyst.FILTER_VULNERABILITIES_SQL, ["fill_unknown_dimensions"]),
    "executive_kpis": (analyst.EXECUTIVE_KPIS_SQL, ["filter_vulnerabilities"]),
    "priority_distribution": (analyst.PRIORITY_DISTRIBUTION_SQL, ["fill_unknown_dimensions"]),
    "severity_distribution": (analyst.SEVERITY_DISTRIBUTION_SQL, ["filter_vulnerabilities"]),
    "vendor_product_ranking": (analyst.VENDOR_PRODUCT_RANKING_SQL, ["vendor_risk_summary"]),
    "cwe_ranking": (analyst.CWE_RANKING_SQL, ["cwe_risk_summary"]),
    "top_priority_table": (analyst.TOP_PRIORITY_TABLE_SQL, ["filter_vulnerabilities", "vulnerability_priority"]),
    "inspection_top_priorities": (analyst.INSPECTION_TOP_PRIORITIES_SQL, ["vulnerability_priority"]),
    "endpoint_summary": (monitoring.ENDPOINT_SUMMARY_SQL, []),
    "monitoring_summary": (monitoring.MONITORING_SUMMARY_SQL, []),
    "requests_by_path": (monitoring.REQUESTS_BY_PATH_SQL, []),
    "requests_by_status": (monitoring.REQUESTS_BY_STATUS_SQL, []),
    "request_traffic_windows": (monitoring.REQUEST_TRAFFIC_WINDOWS_SQL, []),
    "request_log_ingest": (monitoring.REQUEST_LOG_INGEST_SQL, []),
    "feed_quarantine": (archive.FEED_QUARANTINE_SQL, []),
    "cve_id_validation": (ids.CVE_ID_VALIDATION_SQL, []),
    "response_urgency": (remediation.RESPONSE_URGENCY_SQL, ["mart_vulnerability_priority"]),
    "retrieval_queries": (retrieval.RETRIEVAL_QUERIES_SQL, ["mart_vulnerability_priority"]),
    "feed_snapshot_archive": (archive.FEED_SNAPSHOT_ARCHIVE_SQL, []),
}


def register(name: str, sql: str, reads: list[str]) -> None:
    """Add a step (used by modules whose SQL is defined after this one is imported)."""
    STEPS[name] = (sql, reads)


def _ordered_steps(name: str) -> list[str]:
    order: list[str] = []

    def visit(step: str) -> None:
        for dep in STEPS[step][1]:
            visit(dep)
        if step not in order:
            order.append(step)

    visit(name)
    return order


def full_sql(name: str) -> str:
    """One DuckDB statement computing step ``name`` from the raw tables."""
    steps = _ordered_steps(name)
    deps = steps[:-1]
    final = STEPS[name][0].strip()
    if not deps:
        return final
    ctes = ",\n".join(f"{dep} AS (\n{STEPS[dep][0].strip()}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{final}\n) AS result"
