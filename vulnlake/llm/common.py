"""What the corpus operators share: table reads, shared scratch folders, linked groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vulnlake.operators.groups import connected_groups, shared_dir

__all__ = ["WHITE_SPACE", "Known", "connected_groups", "new_shared_path", "read_table", "shared_dir", "stored"]

#: What ASCII text tools treat as white space, as a regular expression class.
WHITE_SPACE = r"[\x20\x09-\x0D]"


class Known(dict):
    """Remembers a result for each word; starts afresh when it holds a million."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, word: str):
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = made = self.make(word)
        return made


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder once and read them back, which cuts their lineage."""
    path = new_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
