"""Streaming traffic windows: request count and mean latency per five-minute window.

Rows are placed in epoch-aligned tumbling windows by their parsed time. The watermark
trails the newest time seen by the allowed lateness, so late rows within it are still
counted and the state of older windows is dropped. Each micro-batch upserts the windows
it changed into a versioned result table; a batch repeated after a restart writes the same
totals again, so that no row is lost or counted twice. ``is_final`` marks the windows that
can no longer change, which is what a consumer that must not take back a figure reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators.monitoring import TRAFFIC_WINDOW, with_request_time
from vulnlake.plans.versioned import VersionedTable

ALLOWED_LATENESS = "3 hours"


def traffic_windows(log_stream: DataFrame, window: str = TRAFFIC_WINDOW,
                    lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """The windowed aggregate over a streaming access log (update mode)."""
    timed = with_request_time(log_stream).where(F.col("request_time").isNotNull())
    return (
        timed.withWatermark("request_time", lateness)
        .groupBy(F.window("request_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("request_count"),
            F.avg("response_time_ms").alias("average_response_time_ms"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "request_count", "average_response_time_ms")
    )


def run_traffic_stream(log_stream: DataFrame, checkpoint_dir: str, result_dir: str,
                       lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Process every log row that has arrived and return the window table with ``is_final``.

    A window is final once it ends ``lateness`` before the newest window, as no row that old is
    counted any more.
    """
    table = VersionedTable(log_stream.sparkSession, result_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["window_start"])

    traffic_windows(log_stream, lateness=lateness).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir).foreachBatch(upsert).trigger(availableNow=True).start().awaitTermination()
    windows = table.latest()
    if windows is None:
        return log_stream.sparkSession.createDataFrame([], "window_start timestamp, window_end timestamp, "
                                                       "request_count bigint, average_response_time_ms double, is_final boolean")
    settled = windows.agg((F.max("window_start") - F.expr(f"interval {lateness}")).alias("settled"))
    return windows.join(F.broadcast(settled)).select(  # one row
        "window_start", "window_end", "request_count", "average_response_time_ms",
        (F.col("window_end") <= F.col("settled")).alias("is_final"))
