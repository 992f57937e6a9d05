"""Questions across the feeds: real vendors behind their spellings, sudden rises in exploitation
probability, what a description's revisions changed, and urgent vulnerabilities without a plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions.ids import normalized_cve_id
from vulnlake.functions.parsing import parse_date, parse_decimal, parse_iso_timestamp, round_half_up
from vulnlake.operators import silver
from vulnlake.operators.groups import connected_groups
from vulnlake.operators.remediation import response_urgency
from vulnlake.operators.summaries import vendor_risk_summary

#: Days within which a rise in exploitation probability counts as a surge.
SURGE_DAYS = 30
#: Path of the service under which it serves a vulnerability's remediation plan.
PLAN_PATH = "/remediation/"
_DATES_OF_REVISION = ("last_modified_datetime", "last_modified_date")


def name_words(name: Column) -> Column:
    """A name's runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(name, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def _name_key(name: Column) -> Column:
    return F.array_join(name_words(name), "")


def vendor_groups(silver_nvd: DataFrame, silver_kev: DataFrame) -> DataFrame:
    """``key, root``: the vendor that each name belongs to, for names that have others beside them.

    A key is a name's words without gaps. Both feeds name the vendor of a vulnerability; where one
    name continues the other ("Acme Labs", "Acme"), they mean the same vendor. Names are only
    compared where the feeds put them side by side, never all with all.
    """
    described = silver_nvd.where("affected_vendor is not null").select("cve_id", F.col("affected_vendor").alias("one"))
    listed = silver_kev.where("vendor_project is not null").select("cve_id", F.col("vendor_project").alias("other"))
    pairs = described.join(listed, "cve_id").select("one", "other").distinct().select(
        name_words(F.col("one")).alias("a"), name_words(F.col("other")).alias("b")).where("size(a) > 0 and size(b) > 0")
    shared = F.least(F.size("a"), F.size("b"))
    same = pairs.where(F.slice("a", 1, shared) == F.slice("b", 1, shared))
    return connected_groups(same.select(F.array_join("a", "").alias("a"), F.array_join("b", "").alias("b"))).select(
        F.col("node").alias("key"), "root")


def vendor_exposure(priority: DataFrame, silver_nvd: DataFrame, silver_kev: DataFrame) -> DataFrame:
    """Risk per real vendor, whatever spellings the feeds use: ``vendor`` is the first of its ``names``."""
    groups = vendor_groups(silver_nvd, silver_kev).checkpoint()

    def grouped(rows: DataFrame, name: str) -> DataFrame:
        keyed = rows.withColumn("key", _name_key(F.col(name))).where("key <> ''")
        return keyed.join(groups, "key", "left").withColumn("group", F.coalesce("root", "key"))

    sent = silver_nvd.select(F.col("affected_vendor").alias("name")).union(silver_kev.select("vendor_project")).distinct()
    names = grouped(sent, "name").groupBy("group").agg(F.sort_array(F.collect_set("name")).alias("names"))
    risk = vendor_risk_summary(grouped(priority, "vendor").withColumn("vendor", F.col("group")).withColumn(
        "product_name", F.lit(None).cast("string")))
    return risk.withColumnRenamed("vendor", "group").join(names, "group").select(
        F.get("names", F.lit(0)).alias("vendor"), "names", "total_vulnerabilities", "known_exploited_count", "average_risk_score",
        "maximum_risk_score", "critical_count", "high_count")


def exploitation_surges(scores: DataFrame, silver_kev: DataFrame, days: int = SURGE_DAYS) -> DataFrame:
    """Each vulnerability's largest rise in exploitation probability within ``days`` days.

    Only scores of one model version are compared, since a new model shifts them all. Each score
    looks back at no more than one score a day, so its list stays short however long the history is.
    """
    daily = (scores.where("cve is not null")
             .select(F.col("cve").alias("cve_id"), "model_version", parse_date("date").alias("date"), parse_decimal("epss").alias("score"))
             .where("date is not null and score is not null")
             .groupBy("cve_id", "model_version", "date").agg(F.max("score").alias("score")))
    lately = Window.partitionBy("cve_id", "model_version").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    rises = daily.withColumn("earlier", F.collect_list(F.struct("date", "score")).over(lately)).select(
        "cve_id", F.array_max(F.transform("earlier", lambda e: F.struct(
            round_half_up(F.col("score") - e["score"], 9).alias("rise"), F.col("date").alias("to_date"), e["date"].alias("from_date"),
            F.col("score").alias("to_score"), e["score"].alias("from_score")))).alias("r"))
    largest = rises.where("r.rise > 0").groupBy("cve_id").agg(F.max("r").alias("r"))
    exploited = silver_kev.select("cve_id").distinct().withColumn("listed", F.lit(1))
    return largest.join(exploited, "cve_id", "left").select(
        "cve_id", "r.rise", "r.from_date", "r.from_score", "r.to_date", "r.to_score", F.coalesce("listed", F.lit(0)).alias("is_known_exploited"))


def vulnerability_revisions(pages: DataFrame) -> DataFrame:
    """One row per later version of a description that changed something, with the columns it changed.

    Versions are told apart and ordered by their time of modification, not by their arrival.
    """
    records = silver.flatten_nvd_record(silver.nvd_records(pages)).where("cve_id is not null and last_modified_datetime is not null")
    versions = silver.keep_greatest(records, ["cve_id", "last_modified_datetime"], ["fetched_at", "request_id"], silver.SILVER_NVD_COLUMNS)
    compared = sorted(c for c in silver.SILVER_NVD_COLUMNS if c not in ("cve_id", *_DATES_OF_REVISION))
    before = F.lag(F.struct(*compared)).over(Window.partitionBy("cve_id").orderBy("last_modified_datetime"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in compared]))
    return versions.withColumn("before", before).where("before is not null").withColumn("changed_columns", changed).where(
        "size(changed_columns) > 0").select(
        "cve_id", F.col("last_modified_datetime").alias("revised_at"), "changed_columns",
        F.col("before.cvss_base_score").alias("old_score"), F.col("cvss_base_score").alias("new_score"),
        F.col("before.cvss_base_severity").alias("old_severity"), F.col("cvss_base_severity").alias("new_severity"))


def urgent_plan_coverage(mart: DataFrame, requests: DataFrame, log: DataFrame) -> DataFrame:
    """Every urgent vulnerability, with the teams that asked for its plan and how often it was served.

    Requests and log are counted per id before they are joined, so a much requested one is a single row.
    """
    urgent = mart.withColumn("urgency", response_urgency()).where("urgency = 'Emergency' or is_high_priority = 1").select(
        "cve_id", "urgency", "priority_level", "risk_score", F.upper("cve_id").alias("id"))
    asked = requests.select(normalized_cve_id("cve_id").alias("id"), "requested_by", "requested_at").where("id is not null").groupBy("id").agg(
        F.count("*").alias("asked"), F.sort_array(F.collect_set("requested_by")).alias("teams"), F.min("requested_at").alias("first_asked"))
    served = log.where((F.col("method") == "GET") & (F.col("status_code") == 200) & F.col("path").startswith(PLAN_PATH)).groupBy(
        F.upper(F.substr("path", F.lit(len(PLAN_PATH) + 1))).alias("id")).agg(
        F.count("*").alias("served"), F.min(parse_iso_timestamp("timestamp_utc")).alias("first_served"))
    return urgent.join(asked, "id", "left").join(served, "id", "left").select(
        "cve_id", "urgency", "priority_level", "risk_score", F.coalesce("asked", F.lit(0)).cast("bigint").alias("request_count"),
        F.coalesce("teams", F.array().cast("array<string>")).alias("teams"), F.coalesce("served", F.lit(0)).cast("bigint").alias("served_count"),
        F.least("first_asked", "first_served").alias("first_requested_at"))
