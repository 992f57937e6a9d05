"""Merges and streams that are brought up to date again after more rows have arrived."""

import datetime as dt

from pyspark.sql import functions as F

from vulnlake.operators import gold, silver
from vulnlake.plans.incremental import merge_pages, merge_scores
from vulnlake.plans.versioned import VersionedTable
from vulnlake.sources.readers import read_input, stream_input
from vulnlake.sources.schemas import EPSS_SCORES_DDL
from vulnlake.streaming.rescore import RescoringJob
from vulnlake.streaming.traffic import run_traffic_stream


def rows_of(df):
    return sorted(map(repr, df.collect()))


def score(cve, value, day, fetched):
    """A made-up score row."""
    return (cve, value, value, day, "v1", dt.datetime.fromisoformat(fetched + "T06:00:00+00:00"))


def test_scores_of_a_known_or_older_day_are_merged(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/scores")
    first = [score("CVE-2024-0001", "0.2", "2025-03-02", "2025-03-02")]
    again = first + [score("CVE-2024-0001", "0.5", "2025-03-02", "2025-03-02")]
    older = again + [score("CVE-2024-0002", "0.1", "2025-02-01", "2025-02-01")]
    for rows in (first, again, again, older):
        scores = spark.createDataFrame(rows, EPSS_SCORES_DDL)
        assert rows_of(merge_scores(table, scores)) == rows_of(silver.silver_epss(scores).select(*silver.SILVER_EPSS_COLUMNS))
    assert table.committed_versions() == [0, 1, 2]  # the repeated run had nothing to do


def test_a_stopped_commit_is_done_again(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/scores")
    scores = spark.createDataFrame([score("CVE-2024-0001", "0.2", "2025-03-02", "2025-03-02")], EPSS_SCORES_DDL)
    # What a job leaves that stops just before its marker: the rows and the log of days.
    scores.write.parquet(f"{scratch}/scores/v=000000000000")
    spark.createDataFrame([("2025-03-02", "1:1")], "batch string, digest string").write.json(f"{scratch}/scores/_applied/version=0")
    assert merge_scores(table, scores).count() == 1
    assert table.committed_versions() == [1]


def test_pages_that_arrive_later_are_merged(spark, small_dir, scratch):
    table, pages = VersionedTable(spark, f"{scratch}/nvd"), read_input(spark, small_dir, "nvd_pages")
    merge_pages(table, pages.where("request_id % 3 <> 0"))
    columns = ["cve_id", "last_modified_datetime"]
    assert rows_of(merge_pages(table, pages).select(*columns)) == rows_of(silver.silver_nvd(pages).select(*columns))


def test_traffic_resumes_and_marks_final_windows(spark, scratch):
    def log(name, *rows):
        """Made-up requests."""
        spark.createDataFrame([(t, "GET", "/", 200, ms, "host") for t, ms in rows],
                              "timestamp_utc string, method string, path string, status_code int, response_time_ms double, client_host string"
                              ).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    def run():
        stream = stream_input(spark, scratch, "api_requests", files_per_batch=1)
        return {r.window_start.strftime("%H:%M"): (r.request_count, r.average_response_time_ms, r.is_final)
                for r in run_traffic_stream(stream, f"{scratch}/checkpoint", f"{scratch}/windows").collect()}

    log("api_requests", ("2025-03-02T10:01:00+00:00", 10.0), ("2025-03-02T10:04:59+00:00", 30.0))
    assert run() == {"10:00": (2, 20.0, False)}
    log("api_requests", ("2025-03-02T11:00:00+00:00", 5.0), ("2025-03-02T10:02:00+00:00", 50.0))
    assert run() == {"10:00": (3, 30.0, False), "11:00": (1, 5.0, False)}
    log("api_requests", ("2025-03-02T13:10:00+00:00", None))
    assert run() == {"10:00": (3, 30.0, True), "11:00": (1, 5.0, False), "13:10": (1, None, False)}


def test_scores_after_the_catalog_still_count(spark, small_dir, scratch):
    nvd = silver.silver_nvd(read_input(spark, small_dir, "nvd_pages")).cache()
    scores, entries = read_input(spark, small_dir, "epss_scores"), read_input(spark, small_dir, "kev_entries")
    late = F.pmod(F.hash("cve"), F.lit(2)) == 0
    entries.write.parquet(f"{scratch}/kev_entries.parquet")
    scores.where(~late).write.parquet(f"{scratch}/epss_scores.parquet")
    job = RescoringJob(spark, nvd, f"{scratch}/state")
    job.load_descriptions()
    job.run_scores(stream_input(spark, scratch, "epss_scores"))
    job.run_catalog(stream_input(spark, scratch, "kev_entries"))
    scores.where(late).write.mode("append").parquet(f"{scratch}/epss_scores.parquet")
    job.run_scores(stream_input(spark, scratch, "epss_scores"))
    want = gold.vulnerability_priority(nvd, silver.silver_kev(entries), gold.latest_epss(silver.silver_epss(scores)))
    assert rows_of(job.result()) == rows_of(want.select(*job.result().columns))


def test_new_and_changed_descriptions_are_scored(spark, small_dir, scratch):
    nvd = silver.silver_nvd(read_input(spark, small_dir, "nvd_pages")).cache()
    scores, entries = read_input(spark, small_dir, "epss_scores"), read_input(spark, small_dir, "kev_entries")
    scores.write.parquet(f"{scratch}/epss_scores.parquet")
    entries.write.parquet(f"{scratch}/kev_entries.parquet")
    part = F.pmod(F.hash("cve_id"), F.lit(3))
    first = nvd.where(part > 0).withColumn("cvss_base_score", F.when(part == 1, F.lit(1.0)).otherwise(F.col("cvss_base_score")))
    for described in (first, nvd, nvd):
        job = RescoringJob(spark, described, f"{scratch}/state")
        job.load_descriptions()
        job.run_scores(stream_input(spark, scratch, "epss_scores"))
        job.run_catalog(stream_input(spark, scratch, "kev_entries"))
    want = gold.vulnerability_priority(nvd, silver.silver_kev(entries), gold.latest_epss(silver.silver_epss(scores)))
    assert rows_of(job.result()) == rows_of(want.select(*job.result().columns))
