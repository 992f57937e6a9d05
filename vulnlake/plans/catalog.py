"""Publishing the gold tables, staging views and marts to SQL users under stable names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.plans.lakehouse import Lakehouse

GOLD_NAMES = [
    "vulnerability_priority", "vendor_risk_summary", "monthly_vulnerability_trends", "cwe_risk_summary",
]


def publish_analytics_tables(lh: Lakehouse, database: str | None = None) -> DataFrame:
    """Register ``raw_*`` and ``stg_*`` views and ``mart_*`` catalog tables.

    All of them point at stored tables, so they cost nothing to publish, and replace any
    older version, in this session as in later ones. Returns
    one ``(name, kind, row_count)`` row per published name.
    """
    spark = lh.spark
    prefix = f"{database}." if database else ""
    published: list[tuple[str, str]] = []
    for gold_name in GOLD_NAMES:
        getattr(lh, gold_name)().createOrReplaceTempView(f"raw_{gold_name}")
        published.append((f"raw_{gold_name}", "raw"))
    for gold_name in GOLD_NAMES:
        getattr(lh, f"stg_{gold_name}")().createOrReplaceTempView(f"stg_{gold_name}")
        published.append((f"stg_{gold_name}", "view"))
    for gold_name in GOLD_NAMES:
        getattr(lh, f"mart_{gold_name}")()
        lh.register(f"mart_{gold_name}", database)
        published.append((f"mart_{gold_name}", "table"))
    return published_counts(spark, published, prefix)


def published_counts(spark: SparkSession, published: list[tuple[str, str]], prefix: str = "") -> DataFrame:
    """Row counts of published names, as one DataFrame of single-row aggregates."""
    parts = []
    for name, kind in published:
        qualified = name if kind != "table" else f"{prefix}{name}"
        parts.append(
            spark.table(qualified).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def published_tables(lh: Lakehouse, database: str | None = None) -> dict[str, DataFrame]:
    """The twelve published relations by name (publishing first if needed)."""
    publish_analytics_tables(lh, database)
    prefix = f"{database}." if database else ""
    names = [f"raw_{g}" for g in GOLD_NAMES] + [f"stg_{g}" for g in GOLD_NAMES]
    out = {name: lh.spark.table(name) for name in names}
    for g in GOLD_NAMES:
        out[f"mart_{g}"] = lh.spark.table(f"{prefix}mart_{g}")
    return out
