"""Access-log analytics: per-endpoint health, overall health, traffic windows and ingest checks.

An error is a status of 400 or more. The 95th percentile is exact, interpolated between the
closest ranks; only the range of latencies that holds these ranks is sorted, so neither a hot
path's rows nor its distinct latencies meet in one task. :func:`approx_endpoint_latency` reads
the log once instead of twice, with a quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.parsing import exact_mean, parse_iso_timestamp, round_half_up
from vulnlake.operators.common import exact_mean_sql
from vulnlake.operators.distribution import exact_percentile

LOG_COLUMNS = ["timestamp_utc", "method", "path", "status_code", "response_time_ms", "client_host"]
TRAFFIC_WINDOW = "5 minutes"


def _is_error():
    return F.col("status_code") >= F.lit(400)


def with_request_time(log: DataFrame) -> DataFrame:
    """Add ``request_time``, the parsed instant of ``timestamp_utc`` (null when unusable)."""
    return log.withColumn("request_time", parse_iso_timestamp("timestamp_utc"))


def endpoint_summary(log: DataFrame) -> DataFrame:
    """Per literal path: requests, errors, mean and p95 latency (3 places)."""
    counts = log.groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("request_count"),
        F.count_if(_is_error()).cast("bigint").alias("error_count"),
        exact_mean("response_time_ms", 3).alias("average_response_time_ms"),
    )
    high = exact_percentile(log, ["path"], "response_time_ms", 0.95).withColumnRenamed("path", "_path")
    return counts.join(high, F.col("path").eqNullSafe(F.col("_path")), "left").select(
        *counts.columns, round_half_up("percentile", 3).alias("p95_response_time_ms"))


def monitoring_summary(log: DataFrame) -> DataFrame:
    """One row of overall health; an empty log gives zeros and null times."""
    parsed = with_request_time(log)
    agg = parsed.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_requests"),
        F.count_if(_is_error()).cast("bigint").alias("error_count"),
        exact_mean("response_time_ms", 3).alias("_avg"),
        F.count_distinct("path").cast("bigint").alias("unique_paths"),
        F.min("request_time").alias("first_request_utc"),
        F.max("request_time").alias("last_request_utc"),
    )
    high = exact_percentile(log, [], "response_time_ms", 0.95).select(round_half_up("percentile", 3).alias("_p95"))
    empty = F.col("total_requests") == 0
    return agg.join(high).select(
        "total_requests",
        "error_count",
        F.when(empty, F.lit(0.0))
        .otherwise(round_half_up(F.col("error_count") / F.col("total_requests"), 4))
        .alias("error_rate"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_avg")).alias("average_response_time_ms"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_p95")).alias("p95_response_time_ms"),
        "unique_paths",
        "first_request_utc",
        "last_request_utc",
    )


def requests_by_path(log: DataFrame) -> DataFrame:
    """Requests per literal path."""
    return log.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))


def requests_by_status(log: DataFrame) -> DataFrame:
    """Requests per status code, in code order."""
    return (
        log.groupBy("status_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
        .orderBy("status_code")
    )


def request_traffic_windows(log: DataFrame, window: str = TRAFFIC_WINDOW) -> DataFrame:
    """Request count and mean latency per epoch-aligned tumbling window; unusable times left out."""
    timed = with_request_time(log).where(F.col("request_time").isNotNull())
    return (
        timed.groupBy(F.window("request_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("request_count"),
            F.avg("response_time_ms").alias("average_response_time_ms"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "request_count",
            "average_response_time_ms",
        )
    )


def request_log_checks(log: DataFrame) -> DataFrame:
    """One row of ingest counts: rows, bad times, null latencies, errors, repeats, paths."""
    parsed = with_request_time(log)
    return parsed.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.count_if(F.col("request_time").isNull()).cast("bigint").alias("bad_timestamp_rows"),
        F.count_if(F.col("response_time_ms").isNull()).cast("bigint").alias("null_latency_rows"),
        F.count_if(_is_error()).cast("bigint").alias("error_rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*LOG_COLUMNS))).cast("bigint").alias("duplicate_rows"),
        F.count_distinct("path").cast("bigint").alias("distinct_paths"),
    )


def unusable_log_rows(log: DataFrame) -> DataFrame:
    """Rows whose time is missing or does not parse, to be set aside for review."""
    return with_request_time(log).where(F.col("request_time").isNull()).drop("request_time")


def approx_endpoint_latency(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per path: exact request and error counts and a sketch-based 95th percentile latency.

    ``percentile_approx`` keeps a bounded summary per group and task and returns an
    observed value whose rank error is at most ``1 / accuracy`` of the group's size.
    """
    return log.groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(_is_error()).cast("bigint").alias("error_requests"),
        F.percentile_approx("response_time_ms", 0.95, accuracy).alias("p95_latency_ms"),
    )


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

# Parsed request time for DuckDB: the same ISO 8601 rule, zone-less as UTC.
_REQUEST_TIME_SQL = r"""CASE WHEN regexp_matches(timestamp_utc,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
  THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(timestamp_utc, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                     THEN timestamp_utc ELSE timestamp_utc || 'Z' END AS TIMESTAMPTZ)) END"""

ENDPOINT_SUMMARY_SQL = f"""
SELECT path, count(*)::BIGINT AS request_count,
  count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
  {exact_mean_sql('response_time_ms', 3)} AS average_response_time_ms,
  round(quantile_cont(response_time_ms, 0.95)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS p95_response_time_ms
FROM api_requests GROUP BY path
"""

MONITORING_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_requests,
  count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round((count(*) FILTER (WHERE status_code >= 400) / count(*))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE END AS error_rate,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE {exact_mean_sql('response_time_ms', 3)} END AS average_response_time_ms,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE round(quantile_cont(response_time_ms, 0.95)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE END AS p95_response_time_ms,
  count(DISTINCT path)::BIGINT AS unique_paths,
  min({_REQUEST_TIME_SQL}) AS first_request_utc,
  max({_REQUEST_TIME_SQL}) AS last_request_utc
FROM api_requests
"""

REQUESTS_BY_PATH_SQL = r"""
SELECT path, count(*)::BIGINT AS requests FROM api_requests GROUP BY path
"""

REQUESTS_BY_STATUS_SQL = r"""
SELECT status_code, count(*)::BIGINT AS requests FROM api_requests GROUP BY status_code ORDER BY status_code
"""

REQUEST_TRAFFIC_WINDOWS_SQL = f"""
WITH timed AS (SELECT *, {_REQUEST_TIME_SQL} AS request_time FROM api_requests)
SELECT make_timestamp((epoch_us(request_time) // 300000000) * 300000000) AS window_start,
  make_timestamp((epoch_us(request_time) // 300000000) * 300000000 + 300000000) AS window_end,
  count(*)::BIGINT AS request_count, avg(response_time_ms) AS average_response_time_ms
FROM timed WHERE request_time IS NOT NULL
GROUP BY 1, 2
"""

REQUEST_LOG_INGEST_SQL = f"""
SELECT count(*)::BIGINT AS rows_read,
  count(*) FILTER (WHERE ({_REQUEST_TIME_SQL}) IS NULL)::BIGINT AS bad_timestamp_rows,
  count(*) FILTER (WHERE response_time_ms IS NULL)::BIGINT AS null_latency_rows,
  count(*) FILTER (WHERE status_code >= 400)::BIGINT AS error_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_requests)))::BIGINT AS duplicate_rows,
  count(DISTINCT path)::BIGINT AS distinct_paths
FROM api_requests
"""
