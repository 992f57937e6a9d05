"""Importing feeds that arrive as files into the raw tables that all other jobs read.

A feed folder holds ``nvd.jsonl``, ``kev.jsonl`` and ``epss.jsonl`` (one JSON object per line),
the access log ``api_requests.csv`` and a folder ``guides`` of Markdown files. Each of the first
four may also be a folder of such files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.sources.readers import read_bronze, read_knowledge_base, read_request_log, table_path
from vulnlake.sources.schemas import schema_of

# Each source's raw table and what identifies its records.
SOURCES = {
    "nvd": ("nvd_pages", "cve.id"),
    "kev": ("kev_entries", "cveID"),
    "epss": ("epss_scores", "cve"),
    "requests": ("api_requests", "path"),
    "guides": ("guidance_docs", "file_name"),
}


def read_feed_file(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """The records of one source of a feed folder, typed but otherwise as sent."""
    if source == "requests":
        return read_request_log(spark, f"{folder}/api_requests.csv")
    if source == "guides":
        return read_knowledge_base(spark, f"{folder}/guides")
    return read_bronze(spark, f"{folder}/{source}.jsonl", source)


def as_pages(records: DataFrame) -> DataFrame:
    """Description records as result pages of one record each, as the jobs expect them.

    Pages count in file order, and the file's time stands for the fetch, so that of two equally
    new versions of a record the one delivered last is kept.
    """
    return records.select(
        F.monotonically_increasing_id().alias("request_id"), F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(0).alias("start_index"), F.lit(1).alias("results_per_page"), F.lit(1).alias("total_results"),
        F.array(F.struct("cve")).alias("vulnerabilities"),
    ).select(*[F.col(f.name) if f.name not in ("mod_start_date", "mod_end_date") else F.lit(None).cast("string").alias(f.name)
               for f in schema_of("nvd_pages")])


def import_feed_files(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Store the files of a feed folder as the raw tables of ``data_dir``, replacing older ones.

    A missing log gives an empty table; a missing feed or a folder without guides is an error.
    """
    folder = folder.rstrip("/")
    for source, (table, _) in SOURCES.items():
        records = read_feed_file(spark, folder, source)
        (as_pages(records) if source == "nvd" else records).write.mode("overwrite").parquet(table_path(data_dir, table))


def stored_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """The records of one source from its raw table, without what isn't part of its file."""
    rows = spark.read.schema(schema_of(SOURCES[source][0])).parquet(table_path(data_dir, SOURCES[source][0]))
    if source == "nvd":
        return rows.select(F.inline("vulnerabilities"))
    if source == "guides":
        return rows.select("file_name", "content")
    if source == "requests":
        return rows.select(*[F.when(F.col(name) != "", F.col(name)).alias(name) if kind == "string" else name for name, kind in rows.dtypes])
    return rows


def record_digests(records: DataFrame) -> DataFrame:
    """A SHA-256 digest of each record's values, nulls and microseconds included."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return records.select(F.unhex(F.sha2(F.to_json(F.struct("*"), options), 256)).alias("digest"))


def import_report(spark: SparkSession, data_dir: str, sent_dir: str | None = None) -> DataFrame:
    """One row per imported source: ``source, record_count, distinct_ids, changed_records``.

    ``changed_records`` counts the records of the raw tables in ``sent_dir`` that the import lacks
    or has altered, repeats counted each time; it is null without ``sent_dir``. In the log, null
    and empty text are the same. Empty ids don't count as ids.
    """
    parts = []
    for source, (_, key) in SOURCES.items():
        records = stored_records(spark, data_dir, source)
        counts = records.agg(F.count("*").alias("record_count"), F.count_distinct(F.when(F.col(key) != "", F.col(key))).alias("distinct_ids"))
        if sent_dir is None:
            changed = spark.range(1).select(F.lit(None).cast("long").alias("changed_records"))
        else:
            changed = record_digests(stored_records(spark, sent_dir, source)).exceptAll(record_digests(records)).agg(F.count("*").alias("changed_records"))
        parts.append(counts.join(changed).select(F.lit(source).alias("source"), "record_count", "distinct_ids", "changed_records"))
    report = parts[0]
    for part in parts[1:]:
        report = report.union(part)
    return report
