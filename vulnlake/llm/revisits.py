"""Not-modified revisits of a web crawl, resolved to the page they stand for.

A crawler that asks for a known page gets "304 Not Modified" and stores a revisit record
without a body. Each revisit is joined to the latest earlier full response with the same
canonical URL. If the validators agree, it takes over the body and the merged headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Query parameters that only track where a visitor came from.
TRACKING = r"(?:utm_\w+|gclid|fbclid|msclkid|ref|sessionid)"
#: Headers of a not-modified answer that don't replace the stored ones, since they describe
#: the missing body or a single connection.
NOT_MERGED = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding", "connection", "keep-alive",
              "proxy-authenticate", "proxy-authorization", "te", "trailer", "upgrade")


def canonical_url(url: Column) -> Column:
    """One form for the ways to write an address: without scheme, ``www.``, default port, fragment,
    tracking parameters and closing slash, with a lower-case host and sorted parameters."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[a-zA-Z][\w+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    asked = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"(?i)^{TRACKING}(=|$)")))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """A header map with lower-case names; of names that differ in case only, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(named, lambda e, k: ~F.exists(F.slice(named, k + 2, F.size(named)), lambda later: later["key"] == e["key"])))


def _agree(name: str) -> Column:
    """Null if either side lacks a validator, else whether they are equal."""
    plain = lambda side: F.regexp_replace(F.trim(side[name]), "^W/", "")
    return plain(F.col("asked")) == plain(F.col("held"))


def resolve_revisits(records: DataFrame, block: str = "hour") -> DataFrame:
    """Resolve the revisits among the records of a crawl.

    ``records`` has ``record_id, record_type`` (``response`` or ``revisit``), ``url, fetched_at, status,
    headers`` (map) and ``body``. Returns one row per revisit: ``record_id, url, fetched_at``,
    ``response_id`` (the full response found, or null), ``outcome``, and for resolved ones the
    merged ``headers`` and the ``body``. ``outcome`` is ``resolved``, ``changed`` (the entity tag, or without
    one the modification time, differs), ``unverified`` (no validator in common) or ``missing`` (no
    earlier response). Only responses with status 200 and a body count. A revisit without a URL or time
    is ``missing``. A response that is stored twice counts once. Of responses at one instant, the highest ``record_id`` counts. Other columns are ignored.

    A popular URL is split into blocks of time: its records are ordered within each block, and
    only each block's last response is carried to later ones. Bodies join by id at the end.
    """
    brief = records.select(
        "record_id", "record_type", "url", "fetched_at", canonical_url(F.col("url")).alias("page"), F.date_trunc(block, "fetched_at").alias("block"),
        F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"), _lower_keys(F.col("headers")).alias("own"),
        ((F.col("record_type") == "response") & (F.col("status") == 200) & F.col("body").isNotNull()).alias("full"))
    asked = brief.where("record_type = 'revisit'")
    placed = brief.where("page is not null and at is not null and (full or record_type = 'revisit')").withColumn(
        "response", F.when(F.col("full"), F.struct("at", "record_id")))
    before = Window.partitionBy("page", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = placed.withColumn("near", F.max("response").over(before)).where("record_type = 'revisit'")
    earlier = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("page", "block").agg(F.max("response").alias("last")).withColumn("carried", F.max("last").over(earlier))
    found = near.join(carried, ["page", "block"]).select("record_id", F.coalesce("near", "carried")["record_id"].alias("response_id"))
    responses = records.where("record_type = 'response' and status = 200 and body is not null").select(
        F.col("record_id").alias("response_id"), _lower_keys(F.col("headers")).alias("held"), "body")
    order = F.struct("body", F.array_sort(F.map_entries("held")))
    responses = responses.groupBy("response_id").agg(F.max_by(F.struct("held", "body"), order).alias("kept")).select("response_id", "kept.*")
    joined = (asked.select("record_id", "url", "fetched_at", F.col("own").alias("asked"))
              .join(found.where("response_id is not null").distinct(), "record_id", "left").join(responses, "response_id", "left"))
    same = F.coalesce(_agree("etag"), _agree("last-modified"))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    fresh = F.map_filter("asked", lambda k, _: ~k.isin(*NOT_MERGED))
    merged = F.map_concat(F.map_filter("held", lambda k, _: ~F.array_contains(F.map_keys(fresh), k)), fresh)
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "response_id", "outcome", F.when(F.col("outcome") == "resolved", merged).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("body")).alias("body"))
