"""Scans of the raw inputs, the stored tables and the guidance corpus.

Every scan declares its schema; nothing is inferred, so a scan costs one pass and
a batch that lacks a nested field still reads, with nulls in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vulnlake.sources.schemas import (
    API_REQUESTS_DDL,
    EPSS_SCORES_DDL,
    KEV_ENTRIES_DDL,
    CVE_RECORD_DDL,
    GUIDANCE_DOCS_DDL,
    schema_of,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw input table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Read one raw input table as a stream: a folder to which files are added, or a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    reader = spark.readStream.schema(schema_of(name)).option("maxFilesPerTrigger", files_per_batch)
    if status.isDirectory():
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored Parquet table with partition discovery; a missing table is an error."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table not found: {path}")
    return spark.read.parquet(path)


# Bronze feeds as JSON Lines: declared record schemas, one per feed. Fields that a file lacks are null.
BRONZE_SCHEMAS = {
    "kev": KEV_ENTRIES_DDL,
    "epss": EPSS_SCORES_DDL,
    "nvd": CVE_RECORD_DDL,
}


def read_bronze(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Scan nested JSON Lines records of one feed (kev, epss or nvd) with a declared schema."""
    return spark.read.schema(StructType.fromDDL(BRONZE_SCHEMAS[feed])).json(path)


def feed_records(snapshots: DataFrame, field: str) -> DataFrame:
    """One row per element of a response document's record array.

    ``snapshots`` holds one row per downloaded response (for example a multi-line
    JSON scan); ``field`` names its array (``vulnerabilities`` for the catalog,
    ``data`` for scores). A missing or null array gives no rows.
    """
    return snapshots.select(F.inline(F.col(field)))


def read_feed_snapshot(spark: SparkSession, path: str, field: str, record_ddl: str) -> DataFrame:
    """Scan whole JSON response documents and unpack the record array ``field``."""
    schema = StructType.fromDDL(f"{field} array<struct<{record_ddl}>>")
    docs = spark.read.schema(schema).option("multiLine", True).json(path)
    return feed_records(docs, field)


def read_request_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan the six-column CSV access log with a header; a missing log gives no rows.

    Values may hold quotes (doubled), commas, line breaks and outer spaces. Such a file can't be
    cut between tasks, so a large log should come as a folder of files. Empty text is null. Where lines end in
    ``\\r\\n``, line breaks inside values become ``\\n``.
    """
    schema = StructType.fromDDL(API_REQUESTS_DDL)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).options(header=True, multiLine=True, quote='"', escape='"').csv(path)
    return log.select(*[F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == StringType() else f.name for f in schema])


def read_knowledge_base(spark: SparkSession, directory: str) -> DataFrame:
    """One ``(file_name, content, requires_exploited, requires_emergency)`` row per ``*.md`` file.

    Plain Markdown files carry no gating flags, so both are false. No files is an error.
    """
    docs = spark.read.format("binaryFile").option("pathGlobFilter", "*.md").load(directory).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.decode("content", "UTF-8").alias("content"),
    )
    # Spark's scans leave out files without content, so these come from the folder's listing.
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(directory, "*.md")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    empty = [(file.getPath().getName(), "") for file in files or [] if file.getLen() == 0]
    docs = docs.union(spark.createDataFrame(empty, docs.schema)).select(
        "*", F.lit(False).alias("requires_exploited"), F.lit(False).alias("requires_emergency"))
    if docs.isEmpty():
        raise FileNotFoundError(f"no Markdown guides in {directory}")
    return docs.to(StructType.fromDDL(GUIDANCE_DOCS_DDL))
