"""Publishing to the catalog, splitting examples and a missing log."""

import tempfile

import pytest
from pyspark.sql import functions as F

from vulnlake import jobs
from vulnlake.operators import quality
from vulnlake.plans.refresh import enforce_quality_gate


def test_publishing_again_replaces_and_keeps_files(spark, small_dir):
    first = {r.name: r.row_count for r in jobs.publish_analytics_tables(spark, small_dir).collect()}
    spark.sql("DROP TABLE mart_cwe_risk_summary")  # as in a new session, the catalog forgets while files stay
    again = {r.name: r.row_count for r in jobs.publish_analytics_tables(spark, small_dir).collect()}
    assert first == again and len(again) == 12
    assert spark.table("mart_cwe_risk_summary").count() == first["mart_cwe_risk_summary"] > 0


def test_missing_log_is_empty(spark):
    checks = jobs.request_log_ingest(spark, tempfile.mkdtemp(prefix="vulnlake-no-log-")).collect()
    assert len(checks) == 1 and not any(checks[0])


def test_failed_gate_reaches_the_caller(spark, small_dir, monkeypatch):
    report = jobs.gold_quality_report(spark, small_dir)
    enforce_quality_gate(quality.quality_gate(report.withColumn("status", F.lit("WARN"))))  # warnings don't stop it
    failed = report.withColumn("status", F.when(F.col("check_order") == 3, "FAIL").otherwise("PASS"))
    monkeypatch.setattr(jobs, "gold_quality_report", lambda *_: failed)
    with pytest.warns(RuntimeWarning, match="quality gate"):
        verdict = jobs.quality_gate(spark, small_dir).first()
    assert (verdict.pass_count, verdict.warn_count, verdict.fail_count, verdict.passed) == (17, 0, 1, False)
    with pytest.raises(quality.QualityGateFailed):
        enforce_quality_gate(quality.quality_gate(failed))
