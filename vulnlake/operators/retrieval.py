"""TF-IDF retrieval of remediation guides, done as joins and grouped sums.

The index is a ``(file_name, term, tf, df, weight)`` table. A query's score against a
guide is the sum over shared terms of query weight times guide weight, computed by
joining query terms to the index on ``term`` and summing per (query, guide). Only guides
sharing a term meet in that join; guides with score 0 are filled in from a short,
fixed list of the ``k`` first guide names, so no query is ever paired with the whole
corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Default stop words removed from guides and queries.
DEFAULT_STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
    "that", "the", "to", "with",
]

# Parts of the search text composed for every vulnerability.
BASE_QUERY = "vulnerability remediation prioritisation patch validation"
WEAKNESS_QUERIES = {
    "CWE-434": "unrestricted file upload dangerous file type remediation",
    "CWE-22": "path traversal file path validation remediation",
    "CWE-89": "sql injection parameterised queries remediation",
    "CWE-79": "cross site scripting output encoding remediation",
}
EXPLOITED_QUERY = "CISA KEV known exploited urgent remediation"
NOT_EXPLOITED_QUERY = "standard vulnerability management scheduled remediation"
EMERGENCY_QUERY = "emergency response isolation monitoring"
ROUTINE_QUERY = "CVSS based prioritisation scheduled patching"
FALLBACK_QUERY_SUFFIX = " CWE remediation CVSS prioritisation vulnerability management"

SCORE_PLACES = 9



def tokens(text: Column, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> Column:
    """Lower-cased tokens of a text, stop words removed, in order (repeats kept)."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(found, lambda t: ~F.array_contains(stops, t))


def _idf(n_docs: Column, df_col: Column) -> Column:
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df_col)) + F.lit(1.0)


def tfidf_index(docs: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Term weights per guide: ``tf * (ln((1 + N) / (1 + df)) + 1)``, L2-normalised per guide."""
    n_docs = docs.count()
    terms = docs.select("file_name", F.explode(tokens(F.col("content"), stop_words)).alias("term"))
    tf = terms.groupBy("file_name", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).cast("int").alias("df"))
    raw = tf.join(df, "term").withColumn("_raw", F.col("tf") * _idf(F.lit(float(n_docs)), F.col("df")))
    norms = raw.groupBy("file_name").agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return raw.join(norms, "file_name").select(
        "file_name", "term", "tf", "df", (F.col("_raw") / F.col("_norm")).alias("weight")
    )


def contextual_query() -> Column:
    """The search text of a vulnerability, from weakness, severity, level, vector and flags."""
    exploited = F.col("is_known_exploited") == 1
    emergency = exploited | (F.col("cvss_base_severity") == F.lit("CRITICAL"))
    weakness = None
    for cwe, text in WEAKNESS_QUERIES.items():
        weakness = (F.when(F.col("cwe_id") == F.lit(cwe), F.lit(text)) if weakness is None
                    else weakness.when(F.col("cwe_id") == F.lit(cwe), F.lit(text)))
    return F.concat_ws(
        " ",
        F.coalesce("cwe_id", F.lit("")),
        F.coalesce("cvss_base_severity", F.lit("")),
        F.coalesce("priority_level", F.lit("")),
        F.coalesce("attack_vector", F.lit("")),
        F.lit(BASE_QUERY),
        weakness,
        F.when(exploited, F.lit(EXPLOITED_QUERY)).otherwise(F.lit(NOT_EXPLOITED_QUERY)),
        F.when(F.coalesce(emergency, F.lit(False)), F.lit(EMERGENCY_QUERY)).otherwise(F.lit(ROUTINE_QUERY)),
    )


def retrieval_query(mart: DataFrame) -> DataFrame:
    """The search text of every vulnerability."""
    return mart.select("cve_id", contextual_query().alias("query_text"))


def fallback_query(mart: DataFrame) -> Column:
    """The generic search text used when no contextual guide survives."""
    return F.concat(
        F.coalesce("cwe_id", F.lit("")), F.lit(" "), F.coalesce("cvss_base_severity", F.lit("")),
        F.lit(FALLBACK_QUERY_SUFFIX),
    )


def retrieve(queries: DataFrame, index: DataFrame, docs: DataFrame, top_k: int = 5,
             stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Top ``top_k`` guides per distinct ``query_text`` by cosine similarity, zero scores included.

    Query terms absent from the index are dropped before the query vector is normalised.
    Ties in the score rounded to 9 places are broken by file name.
    """
    n_docs = docs.count()
    distinct_q = queries.select("query_text").distinct()
    q_terms = distinct_q.select("query_text", F.explode(tokens(F.col("query_text"), stop_words)).alias("term"))
    q_tf = q_terms.groupBy("query_text", "term").agg(F.count(F.lit(1)).alias("_count"))
    vocab = index.select("term", "df").distinct()
    q_raw = q_tf.join(vocab, "term").withColumn(
        "_qraw", F.col("_count") * _idf(F.lit(float(n_docs)), F.col("df"))
    )
    q_norm = q_raw.groupBy("query_text").agg(F.sqrt(F.sum(F.col("_qraw") * F.col("_qraw"))).alias("_qnorm"))
    q_weights = q_raw.join(q_norm, "query_text").select(
        "query_text", "term", (F.col("_qraw") / F.col("_qnorm")).alias("_qw")
    )
    scored = (
        q_weights.join(index.select("file_name", "term", "weight"), "term")
        .groupBy("query_text", "file_name")
        .agg(F.sum(F.col("_qw") * F.col("weight")).alias("score"))
    )
    # Guides that a query may rank with score 0: the first top_k names suffice.
    pad_names = [r["file_name"] for r in docs.select("file_name").orderBy("file_name").limit(top_k).collect()]
    padding = distinct_q.select(
        "query_text",
        F.explode(F.array(*[F.lit(n) for n in pad_names]) if pad_names else F.array().cast("array<string>"))
        .alias("file_name"),
        F.lit(0.0).alias("score"),
    )
    candidates = scored.unionByName(padding).groupBy("query_text", "file_name").agg(F.max("score").alias("score"))
    w = Window.partitionBy("query_text").orderBy(F.desc(F.round("score", SCORE_PLACES)), F.asc("file_name"))
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_k)
        .select("query_text", "rank", "file_name", "score")
    )


def hits_by_query(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Each query's ranked hits as one array of at most ``top_k`` structs, with gating flags."""
    flags = docs.select("file_name", "requires_exploited", "requires_emergency")
    gated = hits.join(flags, "file_name", "left")
    return gated.groupBy("query_text").agg(
        F.sort_array(F.collect_list(F.struct(
            "rank", "file_name", "score",
            F.coalesce("requires_exploited", F.lit(False)).alias("requires_exploited"),
            F.coalesce("requires_emergency", F.lit(False)).alias("requires_emergency"),
        ))).alias("hits")
    )


def keep_fitting(hits: Column, exploited: Column, emergency: Column, keep: int = 3) -> Column:
    """Drop guides gated to exploited or emergency cases that do not apply; keep the first ``keep``."""
    fitting = F.filter(
        hits,
        lambda h: (~h["requires_exploited"] | exploited) & (~h["requires_emergency"] | emergency),
    )
    return F.slice(fitting, 1, keep)


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

# Over a relation mart_vulnerability_priority.
RETRIEVAL_QUERIES_SQL = r"""
SELECT cve_id, concat_ws(' ', coalesce(cwe_id, ''), coalesce(cvss_base_severity, ''), coalesce(priority_level, ''),
  coalesce(attack_vector, ''), 'vulnerability remediation prioritisation patch validation',
  CASE cwe_id WHEN 'CWE-434' THEN 'unrestricted file upload dangerous file type remediation'
    WHEN 'CWE-22' THEN 'path traversal file path validation remediation'
    WHEN 'CWE-89' THEN 'sql injection parameterised queries remediation'
    WHEN 'CWE-79' THEN 'cross site scripting output encoding remediation' END,
  CASE WHEN is_known_exploited = 1 THEN 'CISA KEV known exploited urgent remediation'
    ELSE 'standard vulnerability management scheduled remediation' END,
  CASE WHEN is_known_exploited = 1 OR cvss_base_severity = 'CRITICAL' THEN 'emergency response isolation monitoring'
    ELSE 'CVSS based prioritisation scheduled patching' END) AS query_text
FROM mart_vulnerability_priority
"""
