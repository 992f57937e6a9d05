"""Feeds that arrive as files. All records are made up for the tests."""

import csv
import json
import os

import pytest

from vulnlake import jobs
from vulnlake.plans.feed_files import import_feed_files, import_report

ODD = ['a "quoted", comma', " outer spaces ", "two\nlines", "carriage\r\nreturn", "Grüße 漢字   😀", "back\\slash \\\" ", "''", "\ttab"]


def write_files(folder, ending):
    os.makedirs(f"{folder}/guides")
    cve = [{"cve": {"id": f"CVE-2024-{k:04}", "lastModified": "2024-05-01T00:00:00.000", "descriptions": [{"lang": "en", "value": text}, None],
                    "metrics": {"cvssMetricV31": [{"cvssData": {"baseScore": "7.5"}}]}, "unknown": 1}} for k, text in enumerate(ODD)]
    kev = [{"cveID": "CVE-2024-0001", "product": text, "cwes": [], "snapshot_at": "2025-01-02T03:04:05.678901Z"} for text in ODD]
    epss = [{"cve": "CVE-2024-0001", "epss": "1.0e-4", "date": "2025-01-01"}] * 2 + [{"cve": ""}, {}]
    for name, rows in (("nvd", cve), ("kev", kev), ("epss", epss)):
        with open(f"{folder}/{name}.jsonl", "w", encoding="utf-8") as file:
            file.writelines(json.dumps(row, ensure_ascii=False) + "\n" for row in rows)
    with open(f"{folder}/api_requests.csv", "w", newline="", encoding="utf-8") as file:
        log = csv.writer(file, lineterminator=ending)
        log.writerow(["timestamp_utc", "method", "path", "status_code", "response_time_ms", "client_host"])
        log.writerows(["", "GET", text, 200, 1.25, text] for text in ODD)
    for name, text in (("one guide.md", "# Äpfel\r\n\n"), ("empty.md", ""), ("notes.txt", "no guide")):
        with open(f"{folder}/guides/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_files_come_back_as_written(spark, scratch, ending):
    write_files(f"{scratch}/files", ending)
    import_feed_files(spark, f"{scratch}/files", f"{scratch}/raw")
    report = {r.source: tuple(r)[1:] for r in import_report(spark, f"{scratch}/raw").collect()}
    assert report == {"nvd": (8, 8, None), "kev": (8, 1, None), "epss": (4, 1, None), "requests": (8, 8, None), "guides": (2, 2, None)}
    read = {name: spark.read.parquet(f"{scratch}/raw/{name}.parquet") for name in ("kev_entries", "api_requests", "guidance_docs")}
    assert {r.product for r in read["kev_entries"].collect()} == set(ODD)
    assert read["kev_entries"].where("snapshot_at = timestamp'2025-01-02 03:04:05.678901Z'").count() == 8
    assert {(r.timestamp_utc, r.path, r.status_code, r.response_time_ms, r.client_host) for r in read["api_requests"].collect()} == {
        (None, text, 200, 1.25, text) for text in (t.replace(ending, "\n") for t in ODD)}
    assert {(r.file_name, r.content) for r in read["guidance_docs"].collect()} == {("one guide.md", "# Äpfel\r\n\n"), ("empty.md", "")}
    silver = jobs.silver_nvd_build(spark, f"{scratch}/raw").collect()  # other jobs read the imported tables
    assert {(r.cve_id, r.description, r.cvss_base_score) for r in silver} == {(f"CVE-2024-{k:04}", text, 7.5) for k, text in enumerate(ODD)}


def test_altered_and_missing_records_are_counted(spark, scratch):
    write_files(f"{scratch}/files", "\n")
    import_feed_files(spark, f"{scratch}/files", f"{scratch}/sent")
    with open(f"{scratch}/files/epss.jsonl", "w") as file:
        file.write('{"cve": "CVE-2024-0001", "epss": "1.0e-4", "date": "2025-01-01"}\n{"cve": " "}\n')
    os.rename(f"{scratch}/files/api_requests.csv", f"{scratch}/files/old.csv")
    import_feed_files(spark, f"{scratch}/files", f"{scratch}/raw")
    changed = {r.source: r.changed_records for r in import_report(spark, f"{scratch}/raw", f"{scratch}/sent").collect()}
    assert changed == {"nvd": 0, "kev": 0, "epss": 3, "requests": 8, "guides": 0}


def test_a_folder_without_guides_is_an_error(spark, scratch):
    write_files(f"{scratch}/files", "\n")
    for name in ("one guide.md", "empty.md"):
        os.rename(f"{scratch}/files/guides/{name}", f"{scratch}/files/guides/{name}.old")
    with pytest.raises(FileNotFoundError):
        import_feed_files(spark, f"{scratch}/files", f"{scratch}/raw")
