"""Keyed tables that accept replacements: each write is one version, reads keep the latest.

Plain Parquet has no row-level MERGE. A table here is a folder of versions,
``<table>/_version=<n>``. Writing version ``n`` overwrites only that folder,
so a retried write (a replayed stream batch, a rerun job) replaces its own
output and never doubles it. Reading resolves each key to the rows of its
highest version: an upsert applied on read, like a merge-on-read table.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_COL = "_version"


def next_version() -> int:
    """A version number that grows with wall-clock time (microseconds)."""
    return time.time_ns() // 1000


def write_version(df: DataFrame, table: str, version: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as version ``version`` of ``table``, replacing that version if present."""
    path = os.path.join(table, f"{VERSION_COL}={int(version)}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_latest(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose version is the highest written for their key.

    A key may own several rows within one version (for example the stops of a
    route); all of them are kept together.
    """
    versions = spark.read.option("basePath", table).parquet(table)
    w = Window.partitionBy(*keys)
    latest = versions.withColumn("_top", F.max(VERSION_COL).over(w))
    return latest.filter(F.col(VERSION_COL) == F.col("_top")).drop("_top")


def read_latest_by_agg(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Like :func:`read_latest`, with the latest version per key found by a partial aggregate.

    Suited to tables where a key owns many rows: the per-key maximum is
    combined map-side, then joined back, instead of windowing whole keys.
    """
    versions = spark.read.option("basePath", table).parquet(table)
    top = versions.groupBy(*keys).agg(F.max(VERSION_COL).alias(VERSION_COL))
    return versions.join(top, [*keys, VERSION_COL], "left_semi")
