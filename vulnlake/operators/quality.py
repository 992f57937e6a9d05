"""Data-quality checks over the gold tables, the quality gate and the declared column tests.

Each table is checked with a single aggregate, so all of its checks share one scan; the
per-check rows are then produced by ``inline`` on that one-row result, never by
collecting anything to the driver. Every check row is ``(status, check_name,
violation_count, message)`` with a status of PASS, WARN or FAIL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRIORITY_LEVELS = ["Critical", "High", "Medium", "Low"]

REPORT_SCHEMA = "check_order int, status string, check_name string, violation_count bigint, message string"

# Required columns of each gold table.
REQUIRED_COLUMNS = {
    "vulnerability_priority": [
        "cve_id", "vendor", "product_name", "cvss_base_score", "cvss_base_severity", "epss_score",
        "is_known_exploited", "risk_score", "priority_level", "published_date",
    ],
    "vendor_risk_summary": [
        "vendor", "product_name", "total_vulnerabilities", "known_exploited_count", "average_risk_score",
        "maximum_risk_score", "critical_count", "high_count",
    ],
    "monthly_vulnerability_trends": [
        "published_year", "published_month", "total_cve_count", "known_exploited_count",
        "average_cvss_score", "critical_count", "high_count", "network_attack_vector_count",
    ],
    "cwe_risk_summary": [
        "cwe_id", "total_vulnerabilities", "known_exploited_count", "average_risk_score",
        "maximum_risk_score", "average_cvss_score", "average_epss_score",
    ],
}


@dataclass(frozen=True)
class Check:
    """One column check: ``kind`` is not_null, duplicates, range, accepted or positive."""

    kind: str
    column: str
    severity: str = "FAIL"
    low: float | None = None
    high: float | None = None
    values: Sequence[object] = field(default_factory=tuple)


# The suite per gold table, in report order (after the non-empty and required-column checks).
GOLD_SUITE: dict[str, list[Check]] = {
    "vulnerability_priority": [
        Check("not_null", "cve_id", "FAIL"),
        Check("duplicates", "cve_id", "WARN"),
        Check("range", "cvss_base_score", low=0, high=10),
        Check("range", "epss_score", low=0, high=1),
        Check("range", "risk_score", low=0, high=12),
        Check("accepted", "priority_level", values=tuple(PRIORITY_LEVELS)),
        Check("accepted", "is_known_exploited", values=(0, 1)),
    ],
    "vendor_risk_summary": [Check("positive", "total_vulnerabilities")],
    "monthly_vulnerability_trends": [Check("range", "published_month", low=1, high=12)],
    "cwe_risk_summary": [Check("not_null", "cwe_id", "WARN")],
}


def _row(order: int, status: Column, name: str, violations: Column, message: Column) -> Column:
    return F.struct(
        F.lit(order).cast("int").alias("check_order"),
        status.alias("status"),
        F.lit(name).alias("check_name"),
        violations.cast("bigint").alias("violation_count"),
        message.alias("message"),
    )


def _status(violations: Column, severity: str) -> Column:
    return F.when(violations > 0, F.lit(severity)).otherwise(F.lit("PASS"))


def _column_check(df: DataFrame, check: Check, order: int, table: str) -> tuple[list[Column], Column]:
    """Aggregates a check needs, and the row built from them (aggregates referenced by alias)."""
    c = F.col(check.column)
    key = f"_v{order}"
    name = f"{table}.{check.column} {check.kind}"
    if check.column not in df.columns:
        row = _row(order, F.lit("WARN"), name, F.lit(0), F.lit(f"skipped: column {check.column} is missing"))
        return [], row
    if check.kind == "not_null":
        aggs = [F.count_if(c.isNull()).alias(key)]
        msg = F.concat(F.lit("null values: "), F.col(key).cast("string"))
    elif check.kind == "duplicates":
        distinct_values = F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
        aggs = [(F.count(F.lit(1)) - F.coalesce(distinct_values, F.lit(0))).alias(key)]
        msg = F.concat(F.lit("surplus rows over distinct values: "), F.col(key).cast("string"))
    elif check.kind == "range":
        outside = c.isNotNull() & ~F.isnan(c.cast("double")) & ~c.between(F.lit(check.low), F.lit(check.high))
        aggs = [F.count_if(outside).alias(key)]
        msg = F.concat(F.lit(f"values outside [{check.low}, {check.high}]: "), F.col(key).cast("string"))
    elif check.kind == "accepted":
        allowed = [F.lit(v) for v in check.values]
        bad = c.isNotNull() & ~c.isin(*allowed)
        aggs = [
            F.count_if(bad).alias(key),
            F.sort_array(F.collect_set(F.when(bad, c.cast("string")))).alias(key + "_values"),
        ]
        msg = F.concat(F.lit("values not allowed: ["), F.array_join(F.col(key + "_values"), ", "), F.lit("]"))
    elif check.kind == "positive":
        aggs = [F.count_if(F.coalesce(c, F.lit(0)) <= 0).alias(key)]
        msg = F.concat(F.lit("null, zero or negative values: "), F.col(key).cast("string"))
    else:
        raise ValueError(f"unknown check kind {check.kind}")
    return aggs, _row(order, _status(F.col(key), check.severity), name, F.col(key), msg)


def table_checks(spark: SparkSession, table: str, df: DataFrame | None, first_order: int,
                 required: Sequence[str], suite: Sequence[Check]) -> DataFrame:
    """Rows of the non-empty, required-column and column checks of one table, one scan."""
    n_checks = 2 + len(suite)
    if df is None:
        rows = [
            (first_order + i, "FAIL", f"{table} check {i + 1}", None, f"table {table} is missing")
            for i in range(n_checks)
        ]
        return spark.createDataFrame(rows, REPORT_SCHEMA)
    missing = [c for c in required if c not in df.columns]
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    rows: list[Column] = [
        _row(first_order, F.when(F.col("_rows") == 0, F.lit("FAIL")).otherwise(F.lit("PASS")),
             f"{table} not empty", F.lit(0), F.concat(F.lit("rows: "), F.col("_rows").cast("string"))),
        _row(first_order + 1, F.lit("FAIL" if missing else "PASS"), f"{table} required columns",
             F.lit(len(missing)), F.lit("missing: " + ", ".join(missing) if missing else "all present")),
    ]
    for i, check in enumerate(suite):
        check_aggs, row = _column_check(df, check, first_order + 2 + i, table)
        aggs.extend(check_aggs)
        rows.append(row)
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def quality_report(spark: SparkSession, gold_tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """The 18-check suite over the four gold tables, one row per check, in order."""
    parts = []
    order = 1
    for table, suite in GOLD_SUITE.items():
        parts.append(table_checks(spark, table, gold_tables.get(table), order, REQUIRED_COLUMNS[table], suite))
        order += 2 + len(suite)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("check_order", "status", "check_name", "violation_count", "message").orderBy("check_order")


def quality_gate(report: DataFrame) -> DataFrame:
    """Totals by status and whether the refresh may go on (no FAIL; WARN never stops it)."""
    return report.agg(
        F.count_if(F.col("status") == "PASS").cast("bigint").alias("pass_count"),
        F.count_if(F.col("status") == "WARN").cast("bigint").alias("warn_count"),
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("fail_count"),
    ).withColumn("passed", F.col("fail_count") == 0)


class QualityGateFailed(RuntimeError):
    """Raised when the quality gate stops a refresh."""


# ---------------------------------------------------------------------------- declared column tests

# (table, column, kind) for the published raw tables and marts.
CONSTRAINT_TESTS: list[tuple[str, str, str]] = [
    ("raw_vulnerability_priority", "cve_id", "not_null"),
    ("raw_vulnerability_priority", "cve_id", "unique"),
    ("raw_vulnerability_priority", "risk_score", "not_null"),
    ("raw_vulnerability_priority", "priority_level", "not_null"),
    ("raw_vulnerability_priority", "priority_level", "accepted_values"),
    ("raw_vendor_risk_summary", "vendor", "not_null"),
    ("raw_vendor_risk_summary", "product_name", "not_null"),
    ("raw_vendor_risk_summary", "total_vulnerabilities", "not_null"),
    ("raw_monthly_vulnerability_trends", "published_year", "not_null"),
    ("raw_monthly_vulnerability_trends", "published_month", "not_null"),
    ("raw_monthly_vulnerability_trends", "total_cve_count", "not_null"),
    ("raw_cwe_risk_summary", "cwe_id", "not_null"),
    ("raw_cwe_risk_summary", "total_vulnerabilities", "not_null"),
    ("mart_vulnerability_priority", "cve_id", "not_null"),
    ("mart_vulnerability_priority", "cve_id", "unique"),
    ("mart_vulnerability_priority", "risk_score", "not_null"),
    ("mart_vulnerability_priority", "priority_level", "not_null"),
    ("mart_vulnerability_priority", "priority_level", "accepted_values"),
    ("mart_vendor_risk_summary", "vendor", "not_null"),
    ("mart_vendor_risk_summary", "product_name", "not_null"),
    ("mart_vendor_risk_summary", "total_vulnerabilities", "not_null"),
    ("mart_monthly_vulnerability_trends", "month_label", "not_null"),
    ("mart_monthly_vulnerability_trends", "total_cve_count", "not_null"),
    ("mart_cwe_risk_summary", "cwe_id", "not_null"),
    ("mart_cwe_risk_summary", "total_vulnerabilities", "not_null"),
]


def _test_row(table: str, column: str, kind: str, failures: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(kind).alias("test_kind"),
        failures.cast("bigint").alias("failures"),
    ]


def constraint_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 25 declared tests, one row each with its failure count and PASS or FAIL.

    not_null counts nulls; accepted_values counts non-null rows outside the four levels;
    unique counts distinct non-null values that occur more than once (a grouped count).
    Null-count and accepted-value tests on one table share one scan.
    """
    parts: list[DataFrame] = []
    for table in dict.fromkeys(t for t, _, _ in CONSTRAINT_TESTS):
        df = tables[table]
        tests = [(c, k) for t, c, k in CONSTRAINT_TESTS if t == table]
        scan_tests = [(c, k) for c, k in tests if k != "unique"]
        aggs = []
        for i, (column, kind) in enumerate(scan_tests):
            col = F.col(column)
            if kind == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"_t{i}"))
            else:
                aggs.append(F.count_if(col.isNotNull() & ~col.isin(*PRIORITY_LEVELS)).alias(f"_t{i}"))
        if aggs:
            one = df.agg(*aggs)
            rows = [F.struct(*_test_row(table, c, k, F.col(f"_t{i}"))) for i, (c, k) in enumerate(scan_tests)]
            parts.append(one.select(F.inline(F.array(*rows))))
        for column, kind in tests:
            if kind == "unique":
                repeated = (
                    df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
                    .agg(F.count(F.lit(1)).alias("_n"))
                )
                parts.append(repeated.select(*_test_row(table, column, kind, F.col("_n"))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") > 0, "FAIL").otherwise("PASS"))


# ---------------------------------------------------------------------------- table profiles


def profile_table(spark: SparkSession, name: str, df: DataFrame | None) -> DataFrame:
    """Existence, row count and top-level column count of one stored table."""
    schema = "table_name string, found boolean, row_count bigint, column_count int"
    if df is None:
        return spark.createDataFrame([(name, False, None, None)], schema)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        F.lit(True).alias("found"),
        F.col("row_count").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One profile row per named table; missing tables are reported, not raised."""
    parts = [profile_table(spark, name, df) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
