"""Stored tables and models across sessions. New rows are copies of given ones, made up for the test."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from vulnlake import jobs
from vulnlake.plans.lakehouse import Lakehouse


@pytest.fixture()
def raw(small_dir, scratch):
    """A copy of the raw inputs as folders, to which files can be added."""
    for name in ("nvd_pages", "kev_entries", "epss_scores"):
        os.makedirs(f"{scratch}/raw/{name}.parquet")
        shutil.copy(f"{small_dir}/{name}.parquet", f"{scratch}/raw/{name}.parquet/first.parquet")
    return f"{scratch}/raw"


def new_session():
    """Forget what this process knows about stored tables, as a new one would."""
    Lakehouse._registry.clear()


def test_tables_follow_their_inputs(spark, raw):
    names = ["silver_nvd", "silver_kev", "silver_epss", "vulnerability_priority", "vendor_risk_summary", "monthly_vulnerability_trends", "cwe_risk_summary"]
    assert {tuple(r) for r in jobs.profile_tables(spark, raw).collect()} == {(name, False, None, None) for name in names}
    before = jobs.vulnerability_priority(spark, raw)
    rows = before.count()
    found = {r.table_name: (r.found, r.row_count, r.column_count) for r in jobs.profile_tables(spark, raw).collect()}
    assert found["vulnerability_priority"] == (True, rows, 33) and found["silver_nvd"][2] == 26 and found["cwe_risk_summary"] == (False, None, None)
    written = os.stat(before.inputFiles()[0].removeprefix("file://")).st_mtime_ns
    new_session()
    assert os.stat(jobs.vulnerability_priority(spark, raw).inputFiles()[0].removeprefix("file://")).st_mtime_ns == written

    pages = spark.read.parquet(f"{raw}/nvd_pages.parquet").where("size(vulnerabilities) > 0").limit(1)
    renamed = F.transform(F.slice("vulnerabilities", 1, 1), lambda record: record.withField("cve.id", F.lit("CVE-2031-0001")))
    pages.withColumn("vulnerabilities", renamed).write.mode("append").parquet(f"{raw}/nvd_pages.parquet")
    assert jobs.vulnerability_priority(spark, raw).where("cve_id = 'CVE-2031-0001'").count() == 1
    assert jobs.mart_vulnerability_priority(spark, raw).count() == rows + 1 and before.count() == rows
