"""Hand-made rows for the scoring, parsing, nested-record, plan and metric rules."""

import datetime as dt

import pytest

from vulnlake.functions.ids import normalized_cve_id, valid_cve_id
from vulnlake.functions.parsing import parse_date, parse_decimal, parse_iso_timestamp
from vulnlake.functions.scoring import priority_level, risk_score
from vulnlake.operators import gold, monitoring, silver
from vulnlake.sources.schemas import schema_of

SCORE_CASES = [
    # cvss, percentile, exploited, vector, interaction, privileges, score, level
    (None, None, 0, None, None, None, 0.0, "Low"),
    (10.0, 1.0, 1, "NETWORK", "NONE", "NONE", 10.2, "Critical"),
    (10.0, None, 1, "NETWORK", "NONE", "NONE", 7.7, "High"),
    (10.0, 0.92, 0, "NETWORK", "NONE", "LOW", 8.0, "Critical"),
    (8.0, None, 1, "LOCAL", "NONE", "HIGH", 6.0, "High"),
    (8.0, 0.1584, 0, "LOCAL", "REQUIRED", "HIGH", 4.0, "Medium"),
    (8.0, 0.156, 0, "LOCAL", "REQUIRED", "HIGH", 3.99, "Low"),
]


def test_risk_score_and_level(spark):
    df = spark.createDataFrame(
        SCORE_CASES,
        "cvss_base_score double, epss_percentile double, is_known_exploited int, attack_vector string, "
        "user_interaction string, privileges_required string, want_score double, want_level string",
    )
    rows = df.select(risk_score().alias("s"), "want_score", "want_level").select(
        "s", "want_score", priority_level("s").alias("lv"), "want_level").collect()
    for r in rows:
        assert r["s"] == r["want_score"]
        assert r["lv"] == r["want_level"]


def test_parsers_give_null_not_errors(spark):
    df = spark.createDataFrame(
        [("2025-02-30", "n/a", "2025-06-31T25:61:00+00:00"), ("TBD", "1.0e-4", "2025-01-01T08:14:34Z"),
         ("2025-01-05", "", "2025-01-01T08:14:34.5"), (None, None, "")],
        "d string, n string, t string",
    )
    rows = df.select(parse_date("d").alias("d"), parse_decimal("n").alias("n"),
                     parse_iso_timestamp("t").alias("t")).collect()
    assert [r["d"] for r in rows] == [None, None, dt.date(2025, 1, 5), None]
    assert [r["n"] for r in rows] == [None, 1.0e-4, None, None]
    assert rows[0]["t"] is None and rows[3]["t"] is None
    assert rows[1]["t"] == dt.datetime(2025, 1, 1, 8, 14, 34)
    assert rows[2]["t"] == dt.datetime(2025, 1, 1, 8, 14, 34, 500000)


def test_cve_id_validation(spark):
    # Made-up ids, including a non-ASCII hyphen and padding.
    ids = ["  cve-2024-1234 ", "CVE-24-1", "CVE‑2024-1", "", None, "CVE-2024-12345x", "GHSA-2024-1"]
    df = spark.createDataFrame([(i,) for i in ids], "cve_id string")
    rows = df.select(valid_cve_id("cve_id").alias("v"), normalized_cve_id("cve_id").alias("n")).collect()
    assert [r["v"] for r in rows] == [True, False, False, False, False, False, False]
    assert rows[0]["n"] == "CVE-2024-1234"


def _page(spark, records):
    rows = [(1, dt.datetime(2025, 1, 1), "2025-01-01", "2025-01-02", 0, 10, len(records), records)]
    return spark.createDataFrame(rows, schema_of("nvd_pages"))


def _cve(cid, modified="2025-01-01T00:00:00.000", metrics=None, weaknesses=None, descriptions=None):
    return {"cve": {"id": cid, "sourceIdentifier": "src", "published": "2024-12-31T23:59:59.999",
                    "lastModified": modified, "vulnStatus": "Analyzed", "descriptions": descriptions,
                    "weaknesses": weaknesses, "affected": None, "references": None, "metrics": metrics}}


def test_nested_drift_and_version_mixing(spark):
    v40 = [{"cvssData": {"baseScore": "9.1", "baseSeverity": "CRITICAL", "vectorString": None}}]
    v31 = [{"cvssData": {"baseScore": "7.5", "baseSeverity": "HIGH", "vectorString": "CVSS:3.1/AV:N",
                         "attackVector": "NETWORK"}}]
    v2 = [{"baseSeverity": "HIGH", "cvssData": {"baseScore": "7.2", "accessVector": "LOCAL"}}]
    weak = [{"description": [{"lang": "es", "value": "CWE-1"}]}, {"description": [{"lang": "en", "value": "CWE-2"}]}]
    records = [
        _cve("CVE-2025-0001", metrics={"cvssMetricV40": v40, "cvssMetricV31": v31}, weaknesses=weak),
        _cve("CVE-2025-0002", metrics={"cvssMetricV2": v2}, descriptions=[{"lang": "en", "value": "text"}]),
        _cve("CVE-2025-0003"),
        _cve("CVE-2025-0003", modified=None),
        _cve(None),
    ]
    out = {r["cve_id"]: r for r in silver.silver_nvd(_page(spark, records)).collect()}
    assert set(out) == {"CVE-2025-0001", "CVE-2025-0002", "CVE-2025-0003"}
    a = out["CVE-2025-0001"]
    assert (a["cvss_version"], a["cvss_base_score"], a["cvss_vector_string"]) == ("4.0", 9.1, "CVSS:3.1/AV:N")
    assert a["cwe_id"] is None and a["reference_count"] == 0 and a["affected_entry_count"] == 0
    b = out["CVE-2025-0002"]
    assert (b["cvss_version"], b["cvss_base_severity"], b["attack_vector"], b["privileges_required"]) == \
        ("2.0", "HIGH", "LOCAL", None)
    assert out["CVE-2025-0003"]["last_modified_datetime"] == dt.datetime(2025, 1, 1)
    assert a["published_date"] == dt.date(2024, 12, 31) and a["published_month"] == 12


def test_epss_dedup_ignores_partitioning(spark):
    rows = [("CVE-1", "0.5", "0.7", "2025-01-01"), ("CVE-1", "0.5", None, "2025-01-01"),
            ("CVE-1", "0.4", "0.9", "2025-01-01"), ("CVE-1", "n/a", "0.9", "2025-01-02"),
            ("CVE-1", "0.1", "0.2", "bad"), (None, "0.3", "0.3", "2025-01-01")]
    raw = spark.createDataFrame([(*r, "v1", dt.datetime(2025, 1, 3)) for r in rows], schema_of("epss_scores"))
    one = sorted(silver.silver_epss(raw.coalesce(1)).collect())
    many = sorted(silver.silver_epss(raw.repartition(5)).collect())
    assert one == many
    assert [(r["epss_date"], r["epss_score"], r["epss_percentile"]) for r in one] == \
        [(None, 0.1, 0.2), (dt.date(2025, 1, 1), 0.5, 0.7)]


def test_published_log_golden(spark):
    latencies = [18.806, 0.589, 1.53, 14.977, 22.087, 18.615, 18.968, 22.954]
    rows = [("2025-01-01T00:00:0%d+00:00" % i, "GET", f"/p{i}", 200, v, None) for i, v in enumerate(latencies)]
    rows += [("2025-01-01T00:01:00+00:00", "GET", "/metrics", 200, 19.729, None),
             ("2025-01-01T00:02:00+00:00", "GET", "/metrics", 200, 32.807, None)]
    log = spark.createDataFrame(rows, schema_of("api_requests"))
    s = monitoring.monitoring_summary(log).first()
    assert (s["total_requests"], s["error_count"], s["unique_paths"]) == (10, 0, 9)
    assert (s["average_response_time_ms"], s["p95_response_time_ms"]) == (17.106, 28.373)
    empty = monitoring.monitoring_summary(log.limit(0)).first()
    assert empty["total_requests"] == 0 and empty["error_rate"] == 0.0 and empty["first_request_utc"] is None


def test_ids_without_a_description_are_listed(spark):
    nvd = spark.createDataFrame([("CVE-1",), ("CVE-2",)], "cve_id string")
    kev = spark.createDataFrame(
        [("CVE-1", "v", "p", "act"), ("cve-2", "w", "q", "patch"), ("CVE-3", "x", None, None)],
        "cve_id string, vendor_project string, product string, required_action string",
    ).selectExpr("*", "date'2025-01-02' AS date_added", "CAST(NULL AS date) AS due_date")
    latest = spark.createDataFrame([("CVE-2", 0.1), ("CVE-3", 0.3), ("CVE-4", None)], "cve_id string, epss_score double").selectExpr(
        "*", "0.5D AS epss_percentile", "date'2025-02-03' AS epss_date")
    rows = gold.undescribed_vulnerabilities(nvd, kev, latest).collect()
    got = {r.cve_id: (r.is_known_exploited, r.vendor, r.required_action, r.epss_score, r.epss_percentile) for r in rows}
    assert len(rows) == 3 and got == {"cve-2": (1, "w", "patch", None, None), "CVE-3": (1, "x", None, 0.3, 0.5), "CVE-4": (0, None, None, None, 0.5)}
