"""Small helpers shared by the operators: ranked top-k and limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column in front.

    ``orderBy().limit()`` plans a per-partition top-k with a final merge of at most
    ``n`` rows per task, so no full sort happens; the rank is then numbered over those
    ``n`` rows only. ``order`` must be a total order so ties never depend on partitioning.
    """
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_name, *[c for c in df.columns]).orderBy(rank_name)


def check_limit(limit: int, low: int = 1, high: int = 100) -> int:
    """Validate a top-k size the way the service did: an integer from 1 to 100."""
    if not isinstance(limit, int) or isinstance(limit, bool) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}, got {limit!r}")
    return limit


def exact_mean_sql(column: str, places: int) -> str:
    """DuckDB text for an exact mean rounded half up: integer arithmetic on micro-units."""
    scale = 10 ** 12
    step = 10 ** places
    total = f"sum(({column}::VARCHAR::DECIMAL(38, 12) * {scale})::HUGEINT)"
    n = f"count({column})"
    return (f"CASE WHEN {n} > 0 THEN (({total} * {2 * step} + {n} * {scale}) // (2 * {n} * {scale}))::DOUBLE"
            f" / {step} END")
