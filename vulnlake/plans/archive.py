"""Raw-feed bookkeeping: quarantine of rejected records and dated snapshot archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.parsing import parse_date, parse_decimal, parse_feed_timestamp, utc_date
from vulnlake.operators.silver import nvd_records
from vulnlake.plans.lakehouse import Lakehouse


def _tagged(lh: Lakehouse) -> DataFrame:
    """Every raw record of the three feeds with its feed, id, reason (or null) and raw JSON."""
    nvd = nvd_records(lh.input("nvd_pages")).select(
        F.lit("nvd").alias("feed"),
        F.col("cve.id").alias("record_id"),
        F.when(F.col("cve.id").isNull(), "null_id")
        .when(parse_feed_timestamp(F.col("cve.published")).isNull(), "bad_date").alias("reason"),
        F.to_json(F.struct("request_id", "fetched_at", "position", "cve")).alias("raw_record"),
    )
    kev_raw = lh.input("kev_entries")
    kev = kev_raw.select(
        F.lit("kev").alias("feed"),
        F.col("cveID").alias("record_id"),
        F.when(F.col("cveID").isNull(), "null_id").when(parse_date("dateAdded").isNull(), "bad_date").alias("reason"),
        F.to_json(F.struct(*kev_raw.columns)).alias("raw_record"),
    )
    epss_raw = lh.input("epss_scores")
    epss = epss_raw.select(
        F.lit("epss").alias("feed"),
        F.col("cve").alias("record_id"),
        F.when(F.col("cve").isNull(), "null_id")
        .when(parse_decimal("epss").isNull(), "bad_score")
        .when(parse_date("date").isNull(), "bad_date").alias("reason"),
        F.to_json(F.struct(*epss_raw.columns)).alias("raw_record"),
    )
    return nvd.unionByName(kev).unionByName(epss)


def feed_quarantine(lh: Lakehouse) -> DataFrame:
    """Counts per (feed, reason) of rejected (null_id, bad_score) and flagged (bad_date) raw
    records; rejected records are written, with feed and reason, to a quarantine folder."""
    tagged = _tagged(lh).where(F.col("reason").isNotNull())
    (tagged.where(F.col("reason").isin("null_id", "bad_score"))
     .select("feed", "reason", "raw_record")
     .write.mode("overwrite").partitionBy("feed", "reason").json(lh.path("quarantine", "feeds")))
    return tagged.groupBy("feed", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))


def feed_snapshot_archive(lh: Lakehouse) -> DataFrame:
    """Archive raw records by feed and UTC download day, refresh each feed's current copy with
    its latest snapshot, and report records, distinct ids and currency per snapshot."""
    nvd = nvd_records(lh.input("nvd_pages")).select(
        F.lit("nvd").alias("feed"), utc_date("fetched_at").alias("snapshot_date"),
        F.col("cve.id").alias("record_id"),
        F.to_json(F.struct("request_id", "fetched_at", "position", "cve")).alias("raw_record"),
    )
    kev_raw = lh.input("kev_entries")
    kev = kev_raw.select(
        F.lit("kev").alias("feed"), utc_date("snapshot_at").alias("snapshot_date"), F.col("cveID").alias("record_id"),
        F.to_json(F.struct(*kev_raw.columns)).alias("raw_record"),
    )
    epss_raw = lh.input("epss_scores")
    epss = epss_raw.select(
        F.lit("epss").alias("feed"), utc_date("fetched_at").alias("snapshot_date"), F.col("cve").alias("record_id"),
        F.to_json(F.struct(*epss_raw.columns)).alias("raw_record"),
    )
    records = nvd.unionByName(kev).unionByName(epss)
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "snapshot_date").json(lh.path("archive", "snapshots")))
    archived = lh.spark.read.schema(
        "record_id string, raw_record string, feed string, snapshot_date date"
    ).json(lh.path("archive", "snapshots"))
    summary = archived.groupBy("feed", "snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        F.count_distinct("record_id").cast("bigint").alias("distinct_ids"),
    )
    latest = summary.groupBy("feed").agg(F.max("snapshot_date").alias("_latest"))
    report = summary.join(F.broadcast(latest), "feed").withColumn(
        "is_current", F.col("snapshot_date") == F.col("_latest")
    ).drop("_latest")
    current = archived.join(F.broadcast(latest), (archived["feed"] == latest["feed"])
                            & (archived["snapshot_date"] == latest["_latest"]), "left_semi")
    current.write.mode("overwrite").partitionBy("feed").json(lh.path("archive", "current"))
    return report.select("feed", "snapshot_date", "record_count", "distinct_ids", "is_current")


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

FEED_QUARANTINE_SQL = r"""
WITH nvd AS (
  SELECT vulnerabilities[i + 1].cve AS cve FROM (SELECT *, unnest(range(len(vulnerabilities))) AS i FROM nvd_pages)
), tagged AS (
  SELECT 'nvd' AS feed, CASE WHEN cve.id IS NULL THEN 'null_id'
    WHEN NOT coalesce(regexp_matches(cve.published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$'), false)
      OR try_strptime(cve.published, '%Y-%m-%dT%H:%M:%S.%g') IS NULL THEN 'bad_date' END AS reason FROM nvd
  UNION ALL
  SELECT 'kev', CASE WHEN cveID IS NULL THEN 'null_id'
    WHEN NOT coalesce(regexp_matches(dateAdded, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), false)
      OR try_strptime(dateAdded, '%Y-%m-%d') IS NULL THEN 'bad_date' END FROM kev_entries
  UNION ALL
  SELECT 'epss', CASE WHEN cve IS NULL THEN 'null_id'
    WHEN NOT coalesce(regexp_matches(epss, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false)
      OR try_cast(epss AS DOUBLE) IS NULL THEN 'bad_score'
    WHEN NOT coalesce(regexp_matches("date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), false)
      OR try_strptime("date", '%Y-%m-%d') IS NULL THEN 'bad_date' END FROM epss_scores
)
SELECT feed, reason, count(*)::BIGINT AS record_count FROM tagged WHERE reason IS NOT NULL GROUP BY feed, reason
"""

FEED_SNAPSHOT_ARCHIVE_SQL = r"""
WITH records AS (
  SELECT 'nvd' AS feed, timezone('UTC', fetched_at)::DATE AS snapshot_date, vulnerabilities[i + 1].cve.id AS record_id
  FROM (SELECT *, unnest(range(len(vulnerabilities))) AS i FROM nvd_pages)
  UNION ALL SELECT 'kev', timezone('UTC', snapshot_at)::DATE, cveID FROM kev_entries
  UNION ALL SELECT 'epss', timezone('UTC', fetched_at)::DATE, cve FROM epss_scores
), summary AS (
  SELECT feed, snapshot_date, count(*)::BIGINT AS record_count, count(DISTINCT record_id)::BIGINT AS distinct_ids
  FROM records GROUP BY feed, snapshot_date
)
SELECT feed, snapshot_date, record_count, distinct_ids,
  snapshot_date = max(snapshot_date) OVER (PARTITION BY feed) AS is_current
FROM summary
"""
