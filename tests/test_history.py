"""Priority over time, held against a plain day-by-day version. All vulnerabilities are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from vulnlake import jobs
from vulnlake.operators import history

START = dt.date(2024, 1, 20)
DAYS = [START + dt.timedelta(days=k) for k in range(130)]


@pytest.fixture(scope="module")
def world():
    """Vulnerabilities with their publication, score dates and catalog entries, odd ones included."""
    rng = random.Random(9)
    nvd, epss, kev = [], [], []
    for k in range(70):
        cve = f"CVE-2024-{k:04}"
        nvd.append((cve, rng.choice([None, *DAYS[:90]]) if k % 9 == 0 else rng.choice(DAYS[:90]), rng.choice([None, 3.0, 6.1, 9.8]),
                    rng.choice(["NETWORK", "LOCAL", None]), rng.choice(["NONE", "REQUIRED"]), rng.choice(["NONE", "LOW", "HIGH"])))
        for day in {rng.choice([*DAYS, None]) for _ in range(rng.choice((0, 0, 1, 5, 20)))}:
            epss.append((cve, rng.random(), rng.choice([None, round(rng.random(), 3)]), day))
        for _ in range(rng.choice((0, 0, 1, 2))):
            kev.append((cve, rng.choice(["TBD", "2025-02-30", None, *[str(d) for d in DAYS]])))
    return nvd, epss, kev + [("CVE-1999-0001", "1999-05-05"), (None, "2024-03-03")], {}


@pytest.fixture()
def tables(spark, world):
    nvd, epss, kev, _ = world
    return (spark.createDataFrame(nvd, "cve_id string, published_date date, cvss_base_score double, attack_vector string, user_interaction string, privileges_required string"),
            spark.createDataFrame(epss, "cve_id string, epss_score double, epss_percentile double, epss_date date"),
            spark.createDataFrame(kev, "cveID string, dateAdded string"))


def risk(row, percentile, exploited):
    _, _, base, vector, interaction, privileges = row
    total = (base or 0.0) * 0.45 + (percentile or 0.0) * 10.0 * 0.25 + exploited * 2.0
    total = total + 0.5 * (vector == "NETWORK") + 0.4 * (interaction == "NONE") + 0.3 * (privileges in ("NONE", "LOW"))
    value = float(Decimal(repr(total)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return value, next(level for level, least in (("Critical", 8), ("High", 6), ("Medium", 4), ("Low", -1)) if value >= least)


def listed_on(kev, cve):
    """Whether a vulnerability is in the catalog, and its first valid day."""
    days = [d for c, d in kev if c == cve]
    return bool(days), min((dt.date.fromisoformat(d) for d in days if d and d[:4] == "2024"), default=None)


def test_history_equals_each_day(spark, world, tables):
    nvd, epss, kev, _ = world
    want = set()
    for row in nvd:
        cve, published = row[:2]
        if published is None:
            continue
        dated = sorted((d, p) for c, _, p, d in epss if c == cve and d)
        undated = next((p for c, _, p, d in epss if c == cve and d is None), None)
        listed, first = listed_on(kev, cve)
        runs = []
        for day in (d for d in DAYS if d >= published):
            newest = next((p for d, p in reversed(dated) if d <= day), None) if dated else undated
            value, level = risk(row, newest, int(listed and (first is None or first <= day)))
            if not runs or runs[-1][1] != level:
                runs.append([day, level, value])
            runs[-1][2] = max(runs[-1][2], value)
        for run, after in zip(runs, [*runs[1:], None]):
            want.add((cve, run[0], after and after[0] - dt.timedelta(days=1), run[1], run[2]))
    got = history.priority_history(*tables).collect()
    assert Counter(map(tuple, got)) == Counter(want) and len(want) > 100


def test_backtest_equals_a_count_per_month(spark, world, tables):
    nvd, epss, kev, _ = world
    firsts = {c: listed_on(kev, c) for c in {r[0] for r in nvd} | {c for c, _ in kev if c}}
    firsts["CVE-1999-0001"] = True, dt.date(1999, 5, 5)
    want = {}
    for month in {d.replace(day=1) for _, d in firsts.values() if d}:
        for row in nvd:
            cve, published = row[:2]
            listed, first = firsts[cve]
            if published is None or published >= month or (listed and (first is None or first < month)):
                continue
            newest = max(((d, p) for c, _, p, d in epss if c == cve and d and d < month), key=lambda s: s[0], default=(None, None))[1]
            count = want.setdefault((month, risk(row, newest, 0)[1]), [0, 0])
            count[0] += 1
            count[1] += first is not None and first.replace(day=1) == month
    got = history.priority_backtest(*tables).collect()
    assert len(got) == len(want) > 8
    assert {(r.month_start, r.priority_level): [r.vulnerabilities, r.newly_exploited] for r in got} == want
    assert all(r.exploited_share == r.newly_exploited / r.vulnerabilities for r in got)


def test_last_level_is_the_current_one(spark, small_dir):
    last = jobs.priority_history(spark, small_dir).where("valid_to is null").select("cve_id", "priority_level")
    current = jobs.vulnerability_priority(spark, small_dir).where("published_date is not null").select("cve_id", "priority_level")
    assert sorted(last.collect()) == sorted(current.collect())


def test_without_rows(spark, tables):
    empty = [table.limit(0) for table in tables]
    assert history.priority_history(*empty).count() == history.priority_backtest(*empty).count() == 0
