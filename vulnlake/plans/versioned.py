"""Keyed tables kept current by upserts, one immutable version folder per commit.

A commit writes ``<root>/v=<version>`` in full and then a ``<root>/_commits/<version>``
marker; readers take the newest version that has a marker, so a job stopped mid-commit
leaves the previous version in force. Versions rise by one, and a folder that exists is
never written again, whether it was committed or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.sources.readers import path_exists


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


class VersionedTable:
    """A table under ``root`` whose current content is its newest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}"

    def committed_versions(self) -> list[int]:
        return sorted(int(n) for n in _list_names(self.spark, f"{self.root}/_commits") if n.isdigit())

    def latest(self) -> DataFrame | None:
        versions = self.committed_versions()
        if not versions:
            return None
        return self.spark.read.parquet(self._version_path(versions[-1]))

    def applied(self) -> DataFrame:
        """``batch, digest`` of each input batch that a committed version holds."""
        log, versions = f"{self.root}/_applied", self.committed_versions()
        if not path_exists(self.spark, log):
            return self.spark.createDataFrame([], "batch string, digest string")
        rows = self.spark.read.schema("batch string, digest string, version int").json(log)
        return rows.where(F.col("version").isin(versions)).select("batch", "digest")

    def commit(self, df: DataFrame, applied: DataFrame | None = None) -> None:
        """Write ``df`` as the next version and mark it committed.

        ``applied`` (``batch, digest``) names the input batches that are new in it. It is written
        before the marker, so that a version and its batches come into force together.
        """
        used = [int(n[2:]) for n in _list_names(self.spark, self.root) if n.startswith("v=")]
        version = max(used, default=-1) + 1
        df.write.parquet(self._version_path(version))
        if applied is not None:
            applied.coalesce(1).write.json(f"{self.root}/_applied/version={version}")
        self.spark.range(1).write.json(self._marker(version))

    def upsert(self, updates: DataFrame, keys: Sequence[str], prefer: Sequence[str] | None = None,
               applied: DataFrame | None = None) -> None:
        """Replace rows of ``keys`` found in ``updates`` and add new keys, as the next version.

        With ``prefer`` (ordering columns), a stored row is replaced only when the update
        is greater on them (nulls lowest); otherwise updates always win. Either way, the same
        updates can be applied again without effect.
        """
        current = self.latest()
        if current is None:
            merged = updates
        elif prefer:
            cols = current.columns
            both = current.select(*cols).unionByName(updates.select(*cols))
            ranked = F.struct(*[F.col(c) for c in prefer], F.struct(*[c for c in cols if c not in keys]).alias("_row"))
            merged = both.groupBy(*keys).agg(F.max(ranked).alias("_best")).select(*keys, "_best._row.*").select(*cols)
        else:
            cols = current.columns
            kept = current.join(updates.select(*keys), list(keys), "left_anti")
            merged = kept.select(*cols).unionByName(updates.select(*cols))
        self.commit(merged, applied)
