"""What jobs over large tables send between tasks. All rows are made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from vulnlake.operators import history, retrieval
from vulnlake.plans import feed_files

KINDS = {"cvss_base_score": "double", "epss_score": "double", "epss_percentile": "double", "risk_score": "double", "is_known_exploited": "int",
         "reference_count": "int", "affected_entry_count": "int", "published_date": "date", "is_network_exploitable": "int", "is_high_priority": "int"}


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def guides(spark):
    docs = spark.createDataFrame([("a.md", "patch validation", False, False), ("b.md", "emergency response isolation", True, False)],
                                 "file_name string, content string, requires_exploited boolean, requires_emergency boolean")
    return retrieval.tfidf_index(docs), docs


def test_history_deals_scores_out_to_more_tasks(spark, monkeypatch):
    day = datetime.date(2030, 1, 1)
    described = spark.createDataFrame([(f"CVE-2030-{i}", day, 9.0, "NETWORK", "NONE", "NONE") for i in range(5)],
                                      "cve_id string, published_date date, cvss_base_score double, attack_vector string, user_interaction string, privileges_required string")
    scores = spark.range(100).select(F.concat(F.lit("CVE-2030-"), F.col("id") % 5).alias("cve_id"), F.date_add(F.lit(day), (F.col("id") / 5).cast("int")).alias("epss_date"),
                                     (F.col("id") / 100).alias("epss_score"), (F.col("id") / 100).alias("epss_percentile"))
    listed = spark.createDataFrame([("CVE-2030-1", "2030-01-05")], "cveID string, dateAdded string")
    few = history.priority_history(described, scores, listed)
    monkeypatch.setattr(history, "SCORES_PER_TASK", 5)
    many = history.priority_history(described, scores, listed)
    assert "RepartitionByExpression [cve_id" in plan(many) and ", 20" in plan(many) and ", 20" not in plan(few)
    assert {*few.collect()} == {*many.collect()}


def test_digests_tell_records_apart(spark):
    rows = spark.sql("""select * from values ('a', null, timestamp'2030-01-01 00:00:00.000001'), (null, 'a', timestamp'2030-01-01 00:00:00.000001'),
                        ('a', null, timestamp'2030-01-01 00:00:00.000002'), ('a', '', timestamp'2030-01-01 00:00:00.000001') as t(x, y, at)""")
    digests = [bytes(r.digest) for r in feed_files.record_digests(rows.union(rows)).collect()]
    assert len(digests) == 8 and len(set(digests)) == 4 and {len(d) for d in digests} == {32}
