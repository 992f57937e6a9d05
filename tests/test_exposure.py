"""Vendors, surges, revisions and plan coverage, held against plain versions. All rows are made up for the tests."""

import datetime as dt
import random
import re
from collections import defaultdict

from vulnlake import jobs
from vulnlake.operators import exposure
from vulnlake.sources.readers import read_input
from vulnlake.sources.schemas import API_REQUESTS_DDL, EPSS_SCORES_DDL, PLAN_REQUESTS_DDL

FACT = "cve_id string, vendor string, product_name string, is_known_exploited int, risk_score double, epss_score double, priority_level string"


def plain_vendors(nvd, kev):
    """Each name's group, by merging sets of names until nothing changes."""
    words = lambda name: re.findall(r"[^\W_]+", (name or "").lower())
    names = {n for _, n in nvd + kev if words(n)}
    links = [(a, b) for i, a in nvd for j, b in kev if i == j and a in names and b in names
             and (words(a)[:len(words(b))] == words(b) or words(b)[:len(words(a))] == words(a))]
    links += [(a, b) for a in names for b in names if "".join(words(a)) == "".join(words(b))]
    group = {n: {n} for n in names}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return group


def test_vendors_are_grouped_as_by_merging_sets(spark):
    rng = random.Random(4)
    stems = ["Acme", "acme labs", "ACME-Labs", "Acme Labs Inc", "AcmeLabs", "Zeta", "Zeta \u00c9tude", "zeta. \u00e9tude 9", "Borealis", "Bor Ealis", "--", "", None, "Nord"]
    nvd = [(f"C{k}", rng.choice(stems)) for k in range(60)]
    kev = [(f"C{k}", rng.choice(stems)) for k in range(0, 70, 4)]
    listed = dict(kev)
    fact = [(c, v if listed.get(c) is None else listed[c], f"p{k % 3}", int(c in listed), k / 7, None, rng.choice(["Critical", "High", "Low"]))
            for k, (c, v) in enumerate(nvd)]
    got = exposure.vendor_exposure(spark.createDataFrame(fact, FACT), spark.createDataFrame(nvd, "cve_id string, affected_vendor string"),
                                   spark.createDataFrame(kev, "cve_id string, vendor_project string")).collect()
    group, rows = plain_vendors(nvd, kev), defaultdict(list)
    for row in fact:
        if row[1] in group:
            rows[tuple(sorted(group[row[1]]))].append(row)
    assert {tuple(r.names) for r in got} == set(rows) and len(got) == len(rows)
    for r in got:
        mine = rows[tuple(r.names)]
        assert r.vendor == r.names[0] and r.total_vulnerabilities == len(mine) and r.known_exploited_count == sum(m[3] for m in mine)
        assert r.critical_count == sum(m[6] == "Critical" for m in mine) and abs(r.maximum_risk_score - max(m[4] for m in mine)) <= 0.005


def test_largest_rise_equals_comparing_all_days(spark):
    rng = random.Random(6)
    start = dt.date(2025, 1, 1)
    rows = [(f"C{rng.randrange(8)}", str(rng.choice([0.1, 0.2, 0.3, 0.25, "x", None, round(rng.random(), 5)])), None,
             str(start + dt.timedelta(days=rng.randrange(90))), rng.choice(["v3", "v4"]), None) for _ in range(250)]
    rows += [rows[0], (None, "0.9", None, "2025-01-05", "v3", None), ("C1", "0.9", None, "2025-02-30", "v3", None), ("down", "0.5", None, "2025-01-01", "v3", None),
             ("down", "0.4", None, "2025-01-02", "v3", None), ("far", "0.1", None, "2025-01-01", "v3", None), ("far", "0.4", None, "2025-02-01", "v3", None)]
    got = {r.cve_id: tuple(r)[1:] for r in exposure.exploitation_surges(
        spark.createDataFrame(rows, EPSS_SCORES_DDL), spark.createDataFrame([("C1",), ("C1",)], "cve_id string")).collect()}
    best, want = {}, {}
    for cve, score, _, day, model, _ in rows:
        if cve and score not in ("x", "None") and day != "2025-02-30":
            key = (cve, model, dt.date.fromisoformat(day))
            best[key] = max(best.get(key, 0.0), float(score))
    for (cve, model, day), score in best.items():
        for back in range(1, 31):
            then = day - dt.timedelta(days=back)
            rise = round(score - best.get((cve, model, then), 9.0), 9)
            if rise > 0:
                want[cve] = max(want.get(cve, (0,)), (rise, day, then, score, best[cve, model, then]))
    assert got == {c: (r, then, low, day, high, int(c == "C1")) for c, (r, day, then, high, low) in want.items()}
    assert "down" not in got and "far" not in got


def test_revisions_name_what_changed(spark, small_dir):
    nvd = read_input(spark, small_dir, "nvd_pages")
    cve = lambda i, at, status, score: {"cve": {"id": i, "lastModified": at, "vulnStatus": status, "metrics": {
        "cvssMetricV31": [{"cvssData": {"baseScore": score, "baseSeverity": "HIGH" if score > 7 else "LOW"}}]}}}
    day = lambda k: f"2025-01-0{k}T00:00:00.000"
    page = lambda k, *records: {"request_id": k, "fetched_at": dt.datetime(2025, 2, k), "vulnerabilities": list(records)}
    pages = [page(1, cve("A", day(3), "new", 9.0), cve("A", day(1), "new", 3.0), cve("A", day(3), "new", 9.0), cve(None, day(1), "x", 1.0)),
             page(2, cve("A", day(4), "new", 9.0), cve("A", day(5), "done", 9.0), cve("B", day(1), "new", 1.0), cve("B", "never", "x", 1.0)),
             page(3, cve("B", day(1), "done", 2.0))]
    got = exposure.vulnerability_revisions(spark.createDataFrame(pages, nvd.schema)).orderBy("revised_at").collect()
    assert [(r.cve_id, r.revised_at.day, r.changed_columns, r.old_score, r.new_score, r.old_severity, r.new_severity) for r in got] == [
        ("A", 3, ["cvss_base_score", "cvss_base_severity"], 3.0, 9.0, "LOW", "HIGH"), ("A", 5, ["vulnerability_status"], 9.0, 9.0, "HIGH", "HIGH")]


def test_plan_coverage_counts_both_tables(spark):
    mart = spark.createDataFrame([("CVE-2025-1", 1, None, "Low", 1.0, 0), ("cve-2025-2", 0, "LOW", "High", 7.0, 1), ("CVE-2025-3", 0, "LOW", "Low", 1.0, 0),
                                  ("CVE-2025-4", 0, "CRITICAL", "Low", 5.0, 0)],
                                 "cve_id string, is_known_exploited int, cvss_base_severity string, priority_level string, risk_score double, is_high_priority int")
    at = lambda d: dt.datetime(2025, 3, d)
    asked = spark.createDataFrame([(1, " cve-2025-1 ", "red", at(5)), (2, "CVE-2025-1", "blue", at(4)), (3, "CVE-2025-1", "red", None), (4, "bad", "red", at(1)),
                                   (5, "CVE-2025-3", "red", at(1))], PLAN_REQUESTS_DDL)
    log = [("2025-03-02T00:00:00+00:00", "GET", "/remediation/cve-2025-1", 200), ("soon", "GET", "/remediation/CVE-2025-2", 200), ("soon", "GET", "/remediation/CVE-2025-2", 200),
           ("2025-03-01T00:00:00+00:00", "GET", "/Remediation/CVE-2025-1", 200), ("2025-03-01T00:00:00+00:00", "GET", "/remediation/CVE-2025-1", 404),
           ("2025-03-01T00:00:00+00:00", "POST", "/remediation/CVE-2025-1", 200), ("2025-03-01T00:00:00+00:00", "GET", "/remediation/CVE-2025-1/", 200)]
    got = exposure.urgent_plan_coverage(mart, asked, spark.createDataFrame([(*r, 1.0, "h") for r in log], API_REQUESTS_DDL)).orderBy("risk_score").collect()
    assert [(r.cve_id, r.urgency, r.request_count, r.teams, r.served_count, r.first_requested_at) for r in got] == [
        ("CVE-2025-1", "Emergency", 3, ["blue", "red"], 1, at(2)), ("CVE-2025-4", "Emergency", 0, [], 0, None), ("cve-2025-2", "High", 0, [], 2, None)]


def test_jobs_keep_their_totals(spark, small_dir):
    exposed = jobs.vendor_exposure(spark, small_dir).collect()
    names = [n for r in exposed for n in r.names]
    named = jobs.vulnerability_priority(spark, small_dir).where(r"vendor rlike '[\\p{L}\\p{Nd}]'").count()
    assert len(names) == len(set(names)) and sum(r.total_vulnerabilities for r in exposed) == named
    for job in (jobs.exploitation_surges, jobs.vulnerability_revisions, jobs.urgent_plan_coverage):
        rows = job(spark, small_dir)
        keys = ["cve_id", "revised_at"] if "revised_at" in rows.columns else ["cve_id"]
        assert rows.count() == rows.select(*keys).distinct().count() > 0
