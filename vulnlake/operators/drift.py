"""Drift of the classifier's inputs: requests held against the rows that it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.operators.distribution import value_range
from vulnlake.operators.ml import CATEGORICAL_FEATURES, NUMERIC_FEATURES, UNKNOWN_CATEGORY


def _counts(training: DataFrame, requests: DataFrame, features: list[str], kind: str, default: object) -> DataFrame:
    """How often each value of each feature occurs on both sides: ``feature, value, trained, asked``."""
    sides = []
    for rows, trained in ((training, 1), (requests, 0)):
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast(kind), F.lit(default)).alias("value")) for c in features])
        sides.append(rows.select(F.inline(pairs)).withColumn("trained", F.lit(trained)))
    return sides[0].union(sides[1]).groupBy("feature", "value").agg(
        F.sum("trained").alias("trained"), F.sum(1 - F.col("trained")).alias("asked"))


def _number_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Drift of the numeric inputs. Rows are counted per range of values, which gives the gap at each range's end.

    Within a range the gap is bounded by the counts before it and its own. Only ranges that may
    hold a larger gap than any range's end have their values counted and sorted.
    """
    sides = []
    for rows, trained in ((training, 1), (requests, 0)):
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for c in NUMERIC_FEATURES])
        sides.append(rows.select(F.inline(pairs)).select("feature", "value", value_range("value").alias("range"), F.lit(trained).alias("trained")))
    values = sides[0].union(sides[1])
    feature = Window.partitionBy("feature")
    in_order = feature.orderBy("range")
    ranges = values.groupBy("feature", "range").agg(
        F.sum("trained").alias("trained"), F.sum(1 - F.col("trained")).alias("asked"),
        F.min(F.when(F.col("trained") > 0, F.col("value"))).alias("low"), F.max(F.when(F.col("trained") > 0, F.col("value"))).alias("high")).select(
        "feature", "range", (F.sum("trained").over(in_order) - F.col("trained")).alias("trained_before"), F.sum("trained").over(in_order).alias("trained_upto"),
        (F.sum("asked").over(in_order) - F.col("asked")).alias("asked_before"), F.sum("asked").over(in_order).alias("asked_upto"),
        F.sum("trained").over(feature).alias("all_trained"), F.sum("asked").over(feature).alias("all_asked"),
        F.min("low").over(feature).alias("low"), F.max("high").over(feature).alias("high"))

    def gap(trained, asked):
        return F.abs(F.col(trained) / F.col("all_trained") - F.try_divide(F.col(asked), F.col("all_asked")))

    ranges = ranges.withColumn("at_ends", F.max(gap("trained_upto", "asked_upto")).over(feature))
    features = ranges.groupBy("feature").agg(F.first("at_ends").alias("at_ends"), F.first("low").alias("low"), F.first("high").alias("high"))
    undecided = ranges.where(F.greatest(gap("trained_upto", "asked_before"), gap("trained_before", "asked_upto")) > F.col("at_ends")).select(
        "feature", "range", "trained_before", "asked_before", "all_trained", "all_asked")
    counted = values.join(F.broadcast(undecided), ["feature", "range"]).groupBy(*undecided.columns, "value").agg(
        F.sum("trained").alias("trained"), F.sum(1 - F.col("trained")).alias("asked"))
    within = Window.partitionBy("feature", "range").orderBy("value")
    running = counted.withColumns({"trained_upto": F.col("trained_before") + F.sum("trained").over(within),
                                   "asked_upto": F.col("asked_before") + F.sum("asked").over(within)})
    inside = running.groupBy("feature").agg(F.max(gap("trained_upto", "asked_upto")).alias("inside"))
    outside = sides[1].join(F.broadcast(features), "feature").where(~F.col("value").between(F.col("low"), F.col("high"))).groupBy("feature").agg(
        F.count("*").alias("outside"))
    return features.join(inside, "feature", "left").join(outside, "feature", "left").select(
        "feature", F.greatest("at_ends", "inside").alias("drift"), F.coalesce("outside", F.lit(0)).alias("unfamiliar_requests"))


def input_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per model input: ``feature, drift, unfamiliar_requests``.

    ``drift`` is between 0 and 1. For numbers it is the largest difference, at any value, between
    the shares of rows up to that value; for categories half the sum of differences between shares.
    ``unfamiliar_requests`` counts requests beyond the range of the training rows, or with a category
    that they lack. Nulls count as 0 and ``UNKNOWN``. Without requests the drift is null.
    """
    gap = F.abs(F.col("trained") / F.col("all_trained") - F.try_divide(F.col("asked"), F.col("all_asked")))

    categories = _counts(training, requests, CATEGORICAL_FEATURES, "string", UNKNOWN_CATEGORY)
    shares = categories.groupBy("feature").agg(F.sum("trained").alias("all_trained"), F.sum("asked").alias("all_asked"))
    of_categories = categories.join(shares, "feature").groupBy("feature").agg(
        (F.sum(gap) / 2).alias("drift"), F.sum(F.when(F.col("trained") == 0, F.col("asked")).otherwise(0)).alias("unfamiliar_requests"))

    return _number_drift(training, requests).union(of_categories)
