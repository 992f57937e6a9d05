"""Exact statistics over sorted values without sorting them in one task.

Values are first counted per range. Running sums over the few ranges tell how many values lie
below each, so the values themselves only have to be sorted within a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per doubling of the value, each about 0.07% wide.
RANGES_PER_OCTAVE = 1024


def value_range(value: Column | str) -> Column:
    """The number of the range that holds a number; a larger number never has a smaller one."""
    v = F.col(value) if isinstance(value, str) else value
    # Doubles have exponents from -1074 on, so the shift keeps ranges of positive numbers positive.
    size = F.floor(F.log2(F.abs(v)) * RANGES_PER_OCTAVE) + 1100 * RANGES_PER_OCTAVE
    return F.when(v == 0, F.lit(0)).when(v > 0, size).otherwise(-size).cast("long")


def exact_percentile(df: DataFrame, by: list[str], value: str, share: float) -> DataFrame:
    """The percentile of ``value`` in each group, interpolated between the closest ranks.

    Returns the columns of ``by`` and ``percentile``. Null values don't count; groups without others
    are absent, but without ``by`` there is always one row. Equals Spark's ``percentile``, which keeps all distinct values of a group in one task.
    """
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_value"), value_range(F.col(value).cast("double")).alias("_range"))
    groups = Window.partitionBy(*by)
    counted = rows.groupBy(*by, "_range").agg(F.count("*").alias("_n"))
    ranges = counted.select(*by, "_range", (F.sum("_n").over(groups.orderBy("_range")) - F.col("_n")).alias("_before"), "_n",
                            ((F.sum("_n").over(groups) - 1) * F.lit(share)).alias("_place"))

    def holds(rank: Column) -> Column:
        return (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_n"))

    wanted = ranges.where(holds(F.floor("_place")) | holds(F.ceil("_place"))).select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("_range").alias("_wanted"), "_before", "_place")
    same = F.col("_range") == F.col("_wanted")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    values = rows.join(wanted, same).groupBy(*by, "_range", "_value").agg(F.count("*").alias("_n"), F.first("_before").alias("_before"), F.first("_place").alias("_place"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_range").orderBy("_value"))
    place = F.first("_place")
    low, high = (F.min(F.when(F.col("_upto") > rank, F.col("_value"))) for rank in (F.floor("_place"), F.ceil("_place")))
    between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
    return values.withColumn("_upto", upto).groupBy(*by).agg(F.when(low == high, low).otherwise(between).alias("percentile"))
