"""Exact deduplication through an extendible-hash index on shared files.

Texts count as equal when the same bytes are left after white space is deleted. One entry
per distinct text goes into an index whose directory doubles until no bucket is overfull;
each bucket is a folder that one owner task writes. Texts whose hashes collide stay apart,
as a chain of entries, since entries are formed by comparing the texts' bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.common import WHITE_SPACE, new_shared_path, read_table, stored

#: Entries that a bucket may hold before its part of the directory doubles.
BUCKET_ENTRIES = 1 << 17
#: Hash bits that the directory uses at most: 4,096 buckets.
MAX_DEPTH = 12


def _bare(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE + "+", "")


def _keyed(docs: DataFrame) -> DataFrame:
    bare = docs.select("doc_id", F.char_length(F.coalesce(F.col("text"), F.lit(""))).alias("length"), _bare(F.col("text")).alias("bare"))
    return bare.withColumn("key", F.xxhash64("bare"))


def index_entries(docs: DataFrame) -> DataFrame:
    """One entry per distinct text: ``key, text_sha256, keep_id, group_size``.

    Rows are grouped by hash and bytes. Copies combine in the tasks that read them, so a
    text that fills a third of the table reaches its owner as one row per task. The copy
    with the most characters stays, then the one with the smallest ``doc_id``.
    """
    first = F.max(F.struct("length", F.bitwise_not("doc_id").alias("order")))
    return (_keyed(docs).groupBy("key", "bare").agg(F.count("*").alias("group_size"), first.alias("best"))
            .select("key", F.sha2("bare", 256).alias("text_sha256"), F.bitwise_not("best.order").alias("keep_id"), "group_size"))


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """The index directory: ``slot, bucket`` for each of the hash prefixes in use.

    A bucket is named by its depth and prefix. It is the shortest prefix whose entries fit,
    as if the directory had doubled until then; at ``max_depth`` a bucket may hold more.
    """
    slots = entries.groupBy(_slot(max_depth)).agg(F.count("*").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {max_depth} - depth)"))
    fits = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("held")).where(
        (F.col("held") <= bucket_entries) | (F.col("depth") == max_depth))
    return levels.join(fits, ["depth", "prefix"]).groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("b")).select(
        "slot", F.format_string("%02d_%05d", "b.depth", "b.prefix").alias("bucket"))


def _slot(max_depth: int):
    return F.shiftrightunsigned("key", 64 - max_depth).cast("int").alias("slot")


def write_index(docs: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Write the index of a table to shared files, a folder per bucket, and return its entries."""
    spark = docs.sparkSession
    index_entries(docs).write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    slots = directory(entries, bucket_entries, max_depth)
    (entries.withColumn("slot", _slot(max_depth)).join(slots, "slot").drop("slot")
     .repartition("bucket").sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(f"{path}/buckets"))
    schema = "key long, text_sha256 string, keep_id long, group_size long, bucket string"
    return spark.read.schema(schema).parquet(f"{path}/buckets")


def exact_duplicates(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """For each row of ``docs`` (``doc_id, text``), the copy that stays in its place.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A null text counts as empty
    and all empty texts are copies of each other. Other columns are ignored. An empty table
    gives an empty result. Rows that share a ``doc_id`` and text get the same answer.
    """
    entries = write_index(docs.select("doc_id", "text"), new_shared_path(docs.sparkSession, "hash-index"), bucket_entries, max_depth)
    rows = _keyed(docs).select("doc_id", "key", F.sha2("bare", 256).alias("text_sha256"))
    return rows.join(entries, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one.

    Of rows that repeat both ``doc_id`` and text, one stays. An empty table stays empty.
    """
    kept = stored(exact_duplicates(docs).where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("copies")), "kept-rows")
    digest = F.sha2(_bare(docs["text"]), 256)

    def among(some: DataFrame) -> DataFrame:
        return docs.join(some, docs["doc_id"].eqNullSafe(some["doc_id"]) & (digest == some["text_sha256"]), "left_semi")

    repeated = kept.where("copies > 1")
    if repeated.isEmpty():  # else only those rows are compared once more
        return among(kept)
    one_each = among(repeated).select(F.struct("*").alias("row"), "doc_id", digest.alias("digest")).dropDuplicates(["doc_id", "digest"])
    return among(kept.where("copies = 1")).unionByName(one_each.select("row.*"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies in the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
