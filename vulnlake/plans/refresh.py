"""The full refresh: raw feeds to silver, gold, summaries, quality gate and marts.

Each step overwrites complete tables, and each finished step leaves a marker under the
run's folder. Rerunning with the same ``run_id`` after a stop skips finished steps and
redoes the one in flight from scratch, so no table is ever left partial or duplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.operators import quality
from vulnlake.plans.catalog import published_tables
from vulnlake.plans.lakehouse import Lakehouse
from vulnlake.sources.readers import path_exists
from vulnlake.sources.writers import write_csv_report

SILVER_STEPS = ["silver_nvd", "silver_kev", "silver_epss"]
GOLD_STEPS = ["vulnerability_priority", "vendor_risk_summary", "monthly_vulnerability_trends", "cwe_risk_summary"]
MART_STEPS = [
    "mart_vulnerability_priority", "mart_vendor_risk_summary",
    "mart_monthly_vulnerability_trends", "mart_cwe_risk_summary",
]


def gold_quality_report(lh: Lakehouse, write: bool = True) -> DataFrame:
    """Run the 18 checks over the stored gold tables; write them as CSV with a header."""
    tables = {name: getattr(lh, name)() for name in GOLD_STEPS}
    report = quality.quality_report(lh.spark, tables)
    if write:
        write_csv_report(report, lh.report_path("data_quality_report"))
        report = lh.spark.read.schema(quality.REPORT_SCHEMA).option("header", True).csv(
            lh.report_path("data_quality_report")
        ).orderBy("check_order")
    return report


def enforce_quality_gate(gate: DataFrame) -> None:
    """Raise :class:`~vulnlake.operators.quality.QualityGateFailed` unless the gate passed."""
    row = gate.first()
    if row is None or not row["passed"]:
        raise quality.QualityGateFailed(f"quality gate stopped the refresh: {row}")


class RefreshRun:
    """One refresh, resumable by ``run_id``."""

    def __init__(self, lh: Lakehouse, run_id: str | None = None):
        self.lh = lh
        self.run_id = run_id or uuid.uuid4().hex
        self.fresh = run_id is None

    def _marker(self, step: str) -> str:
        return self.lh.path("runs", self.run_id, f"{step}.done")

    def _done(self, step: str) -> bool:
        return not self.fresh and path_exists(self.lh.spark, self._marker(step))

    def _finish(self, step: str) -> None:
        self.lh.spark.range(1).write.mode("overwrite").json(self._marker(step))

    def _step(self, step: str) -> None:
        if self._done(step):
            return
        if self.fresh:
            self.lh.mark_stale(step)
        getattr(self.lh, step)()
        self._finish(step)

    def run(self) -> DataFrame:
        """Run all steps in order; returns ``(table_name, row_count)`` per table written."""
        for step in SILVER_STEPS + GOLD_STEPS:
            self._step(step)
        report = gold_quality_report(self.lh)
        gate = quality.quality_gate(report)
        written = SILVER_STEPS + GOLD_STEPS
        passed = bool(gate.first()["passed"])
        if passed:
            for step in MART_STEPS:
                self._step(step)
            written = written + MART_STEPS
            tests = quality.constraint_tests(published_tables(self.lh))
            tests.write.mode("overwrite").option("header", True).csv(self.lh.report_path("constraint_tests"))
        return self.table_counts(written)

    def table_counts(self, names: list[str]) -> DataFrame:
        parts = []
        for name in names:
            df = self.lh.spark.read.parquet(self.lh.table_path(name))
            parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
