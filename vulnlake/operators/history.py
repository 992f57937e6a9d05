"""Priority over time: how levels changed as scores and catalog listings arrived, and how well they warned.

Nothing here makes a row per day or per month and vulnerability. A vulnerability's level can only
change on the day of a score or of its listing, so all sweeps go over these days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions.parsing import parse_date
from vulnlake.operators.gold import score
from vulnlake.functions.scoring import DEFAULT_WEIGHTS, RiskWeights

# The silver description columns that the risk score reads.
SCORED_COLUMNS = ["cvss_base_score", "attack_vector", "user_interaction", "privileges_required"]

# Scores that one task sweeps; it holds several sorted copies of them.
SCORES_PER_TASK = 500_000


def listing_days(kev_entries: DataFrame) -> DataFrame:
    """Each catalog id with the earliest day on which it was added, null if no entry has a valid one."""
    return kev_entries.where("cveID is not null").groupBy(F.col("cveID").alias("cve_id")).agg(F.min(parse_date("dateAdded")).alias("listed_on"))


def priority_history(silver_nvd: DataFrame, silver_epss: DataFrame, kev_entries: DataFrame, weights: RiskWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """One row per vulnerability and unbroken run of days with the same level, from publication on.

    Columns: ``cve_id, valid_from, valid_to`` (null for the last run), ``priority_level`` and
    ``peak_risk_score``, the run's highest. A day counts the newest score dated that day or before,
    and a vulnerability as exploited from its listing day. Undated scores count throughout if there
    are no others, and so does a listing without a valid day. Unpublished vulnerabilities are left out.
    """
    published = silver_nvd.where("published_date is not null").select("cve_id", "published_date", *SCORED_COLUMNS)
    # Everything below goes by vulnerability, so tasks stay small if the scores are dealt out to enough of them.
    tasks = max(int(silver_nvd.sparkSession.conf.get("spark.sql.shuffle.partitions")), silver_epss.count() // SCORES_PER_TASK)
    dealt = silver_epss.select("cve_id", "epss_date", "epss_score", "epss_percentile").repartition(tasks, "cve_id")
    best = dealt.groupBy("cve_id", "epss_date").agg(F.max(F.struct("epss_score", "epss_percentile"))["epss_percentile"].alias("percentile"))
    scores = best.join(published.select("cve_id", "published_date"), "cve_id")
    # Scores from before the publication matter only by the newest of them.
    day = F.greatest("epss_date", "published_date")
    changes = scores.groupBy("cve_id", F.when(F.col("epss_date").isNotNull(), day).alias("day")).agg(
        F.max(F.struct("epss_date", "percentile"))["percentile"].alias("percentile"))
    undated = changes.where("day is null").select("cve_id", F.col("percentile").alias("undated"))
    listed = listing_days(kev_entries).select("cve_id", "listed_on", F.lit(True).alias("listed"))

    base = published.join(listed, "cve_id", "left").join(undated, "cve_id", "left")
    listed_from = F.when(F.col("listed"), F.greatest(F.coalesce("listed_on", "published_date"), "published_date"))
    base = base.withColumn("listed_from", listed_from).drop("listed", "listed_on")
    # A row per day on which something may change; `scored` says whether the day brings a percentile.
    own_days = base.select("cve_id", F.explode(F.array_distinct(F.array_compact(F.array("published_date", "listed_from")))).alias("day"),
                           F.lit(None).cast("double").alias("percentile"), F.lit(False).alias("scored"))
    days = own_days.union(changes.where("day is not null").select("cve_id", "day", "percentile", F.lit(True))).repartition(tasks, "cve_id").groupBy("cve_id", "day").agg(
        F.max("percentile").alias("percentile"), F.max("scored").alias("scored"))

    in_order = Window.partitionBy("cve_id").orderBy("day")
    newest = F.last(F.when(F.col("scored"), F.struct("percentile")), ignorenulls=True).over(in_order)
    seen = days.select("cve_id", "day", newest.alias("newest"), F.max("scored").over(Window.partitionBy("cve_id")).alias("dated"))
    scored = score(seen.join(base, "cve_id").withColumns({
        "epss_percentile": F.when(F.col("dated"), F.col("newest.percentile")).otherwise(F.col("undated")),
        "is_known_exploited": F.coalesce(F.col("day") >= F.col("listed_from"), F.lit(False)).cast("int")}), weights)

    starts = (~F.col("priority_level").eqNullSafe(F.lag("priority_level").over(in_order))).cast("int")
    numbered = scored.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    runs = numbered.groupBy("cve_id", "run").agg(F.min("day").alias("valid_from"), F.first("priority_level").alias("priority_level"),
                                                  F.max("risk_score").alias("peak_risk_score"))
    following = F.lead("valid_from").over(Window.partitionBy("cve_id").orderBy("valid_from"))
    return runs.select("cve_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "priority_level", "peak_risk_score")


def priority_backtest(silver_nvd: DataFrame, silver_epss: DataFrame, kev_entries: DataFrame, weights: RiskWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """How many vulnerabilities of each level became known as exploited in the month that followed.

    One row per month with a listing and level: ``month_start, priority_level, vulnerabilities``
    (published before the month and not listed by then, at the level that the scores up to then
    gave them), ``newly_exploited`` (listed within the month) and ``exploited_share``.

    A vulnerability counts at a level for intervals of months. Only their starts and ends are
    counted, and running sums over the months give the population.
    """
    listed = listing_days(kev_entries)
    months = listed.where("listed_on is not null").select(F.trunc("listed_on", "month").alias("month_start")).distinct()
    population = silver_nvd.where("published_date is not null").select("cve_id", "published_date", *SCORED_COLUMNS).join(
        listed.withColumn("listed", F.lit(True)), "cve_id", "left").where("listed is null or listed_on is not null")

    def month_after(day):
        return F.add_months(F.trunc(day, "month"), 1)

    # From the month after its publication up to the month of its listing, the last one that counts it.
    population = population.select("cve_id", *SCORED_COLUMNS, month_after("published_date").alias("enters"), month_after("listed_on").alias("leaves")).where(
        "leaves is null or enters < leaves")
    scores = silver_epss.where("epss_date is not null").groupBy("cve_id", month_after("epss_date").alias("month")).agg(
        F.max(F.struct("epss_date", "epss_score", "epss_percentile"))["epss_percentile"].alias("percentile"))
    # What counts on entering is the newest score from before; later ones each start an interval.
    entered = scores.join(population.select("cve_id", "enters", "leaves"), "cve_id").where("leaves is null or month < leaves").groupBy(
        "cve_id", F.greatest("month", "enters").alias("month")).agg(F.max(F.struct("month", "percentile"))["percentile"].alias("percentile"), F.lit(1).alias("rank"))
    begins = entered.union(population.select("cve_id", "enters", F.lit(None).cast("double"), F.lit(0))).groupBy("cve_id", "month").agg(
        F.max(F.struct("rank", "percentile"))["percentile"].alias("epss_percentile"))
    until = F.lead("month").over(Window.partitionBy("cve_id").orderBy("month"))
    levels = score(begins.withColumn("until", until).join(population, "cve_id").withColumn("is_known_exploited", F.lit(0)), weights)
    intervals = levels.select("priority_level", "month", F.coalesce("until", "leaves").alias("until"), F.add_months("leaves", -1).alias("listed_month"))

    steps = intervals.groupBy("priority_level", F.col("month").alias("month_start")).agg(F.count("*").alias("step")).union(
        intervals.where("until is not null").groupBy("priority_level", "until").agg(-F.count("*")))
    hits = intervals.where("listed_month >= month and (until is null or listed_month < until)").groupBy(
        "priority_level", F.col("listed_month").alias("month_start")).agg(F.count("*").alias("newly_exploited"))
    # From here on there is at most a row per month and level.
    every = months.join(steps.select("priority_level").distinct()).select("priority_level", "month_start", F.lit(0).cast("long").alias("step"), F.lit(True).alias("wanted"))
    running = every.union(steps.select("*", F.lit(False))).groupBy("priority_level", "month_start").agg(F.sum("step").alias("step"), F.max("wanted").alias("wanted"))
    held = running.withColumn("vulnerabilities", F.sum("step").over(Window.partitionBy("priority_level").orderBy("month_start")))
    return held.where("wanted and vulnerabilities > 0").join(hits, ["priority_level", "month_start"], "left").select(
        "month_start", "priority_level", "vulnerabilities", F.coalesce("newly_exploited", F.lit(0)).cast("long").alias("newly_exploited"),
        (F.coalesce("newly_exploited", F.lit(0)) / F.col("vulnerabilities")).alias("exploited_share"))
