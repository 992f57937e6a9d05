"""Exact statistics from value ranges, held against plain calculations. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from vulnlake.operators import distribution


def test_ranges_keep_the_order(spark):
    rng = random.Random(1)
    values = sorted({0.0, 5e-324, 1.7e308, 1.0, -1.0, 2.0, -5e-324, *[rng.gauss(0, 10 ** (k % 30 - 15)) for k in range(3000)]})
    rows = spark.createDataFrame([(v,) for v in values], "value double").select("value", distribution.value_range("value").alias("range")).collect()
    ranges = [r.range for r in sorted(rows)]
    assert ranges == sorted(ranges) and len(set(ranges)) > 2000


def test_percentiles_equal_sparks_own(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice([None, 0.0, -3.5, 7.25, rng.lognormvariate(3, 2), 1e9])) for g in ("a", "b", None) for _ in range(400)]
    rows += [("one", 4.0), ("none", None)]
    df = spark.createDataFrame(rows, "path string, ms double")
    for share in (0.0, 0.5, 0.95, 1.0):
        want = df.where("ms is not null").groupBy("path").agg(F.percentile("ms", share)).collect()
        assert sorted(map(repr, map(tuple, distribution.exact_percentile(df, ["path"], "ms", share).collect()))) == sorted(map(repr, map(tuple, want)))
        assert distribution.exact_percentile(df, [], "ms", share).first()[0] == df.agg(F.percentile("ms", share)).first()[0]


def plain_drift(trained, asked, number):
    """Drift and unfamiliar requests of one input."""
    values = set(trained) | set(asked)
    if number:
        gap = max(abs(sum(t <= v for t in trained) / len(trained) - sum(a <= v for a in asked) / len(asked)) for v in values)
        return gap, sum(not min(trained) <= a <= max(trained) for a in asked)
    return sum(abs(trained.count(v) / len(trained) - asked.count(v) / len(asked)) for v in values) / 2, sum(a not in trained for a in asked)
