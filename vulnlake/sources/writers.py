"""Sinks: stored tables, feed snapshots and delimited or JSON reports.

Writes replace earlier output through Spark's commit protocol, so a job stopped
mid-write leaves no committed partial table, and a rerun produces the same files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_columns: Sequence[str] | None = None) -> None:
    """Overwrite a Parquet table, optionally partitioned (for example by year and month).

    Rows are rebalanced on the partition columns first, so each partition folder gets
    few files, while adaptive execution still splits any oversized partition.
    """
    writer_df = df
    if partition_columns:
        writer_df = df.hint("rebalance", *partition_columns)
    writer = writer_df.write.mode("overwrite")
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.parquet(path)


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a result as delimited text with a header.

    ``single_file`` merges small reports into one part file; leave it off for
    results whose size grows with the data.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_json_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a result as JSON Lines, keeping null fields so every record has every key."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", False).json(path)
