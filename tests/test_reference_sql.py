"""Jobs against the DuckDB reference SQL of the same queries, over the smallest data set."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from vulnlake import jobs
from vulnlake.reference_sql import full_sql

RAW_TABLES = ["nvd_pages", "kev_entries", "epss_scores", "api_requests", "plan_requests",
              "prediction_requests", "guidance_docs"]

QUERIES = [
    "nvd_page_records", "silver_nvd_build", "silver_kev_build", "silver_epss_build", "latest_epss",
    "nvd_publication_window", "epss_top_scores", "vulnerability_priority", "vendor_risk_summary",
    "monthly_vulnerability_trends", "cwe_risk_summary", "stg_vulnerability_priority", "stg_vendor_risk_summary",
    "stg_monthly_vulnerability_trends", "stg_cwe_risk_summary", "mart_vulnerability_priority",
    "mart_vendor_risk_summary", "mart_monthly_vulnerability_trends", "mart_cwe_risk_summary",
    "top_vulnerabilities", "lookup_vulnerabilities", "top_vendors", "top_cwes", "monthly_trend_series",
    "fill_unknown_dimensions", "facet_values", "filter_vulnerabilities", "executive_kpis",
    "priority_distribution", "severity_distribution", "vendor_product_ranking", "cwe_ranking",
    "top_priority_table", "inspection_top_priorities", "endpoint_summary", "monitoring_summary",
    "requests_by_path", "requests_by_status", "request_traffic_windows", "request_log_ingest",
    "feed_quarantine", "feed_snapshot_archive", "cve_id_validation", "response_urgency", "retrieval_queries",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in df.collect())
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in duck.execute(full_sql(name)).fetchall())
    assert got == want
