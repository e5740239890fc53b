"""Stored map releases: each export replaces the one before, with a report of what differs.

A table is a folder of whole releases and a log. A release is written to a folder of its own and
then named in the log, so a reader sees the old one or the new one, never a mixture, and a load that
fails half-way leaves the stored features as they were. Earlier releases stay readable.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geotime.plans.versioned import next_version

STORED_COLUMNS = ["line_id", "layer", "osm_id", "name", "type", "geo_kind", "longitude", "latitude", "vertex_count", "geometry"]


def store_release(features: DataFrame, table: str) -> None:
    """Make ``features`` the current release of ``table``, one folder per layer."""
    name = f"release-{uuid.uuid4().hex}"
    features.select(*STORED_COLUMNS).write.partitionBy("layer").parquet(os.path.join(table, name))
    schema = features.select(*STORED_COLUMNS).schema.json()
    entry = features.sparkSession.range(1).select(F.lit(next_version()).alias("version"), F.lit(name).alias("name"), F.lit(schema).alias("columns"))
    entry.write.mode("append").parquet(os.path.join(table, "log"))


def read_release(spark: SparkSession, table: str) -> DataFrame:
    """All features of the current release of ``table``."""
    current = spark.read.parquet(os.path.join(table, "log")).orderBy(F.desc("version")).first()
    # The schema is given, as a release without features leaves no file to infer it from.
    schema = StructType.fromJson(json.loads(current["columns"]))
    return spark.read.schema(schema).parquet(os.path.join(table, current["name"])).select(*STORED_COLUMNS)


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each feature that was added, removed or changed between two releases.

    A feature is known by layer and osm_id; of several rows in a release the greatest line_id
    counts, and rows without an osm_id are not compared. It has changed if its name, type or
    geometry differs. Invalid geometries are equal to each other; valid ones are equal if kind and positions agree.
    """
    row = F.struct("line_id", F.struct("name", "type", "geometry").alias("content"))
    sides = [df.where("osm_id is not null").select("layer", "osm_id", "line_id", row.alias(side)) for side, df in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    latest = both.groupBy("layer", "osm_id").agg(*[F.max_by(side, F.when(F.col(side).isNotNull(), F.col("line_id"))).alias(side) for side in ("old", "new")])
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.content").eqNullSafe(F.col("new.content")), "changed"))
    return latest.select("layer", "osm_id", change.alias("change"), F.col("old.line_id").alias("old_line_id"),
                         F.col("new.line_id").alias("new_line_id")).where("change is not null")


def sync_release(features: DataFrame, table: str) -> DataFrame:
    """Bring ``table`` up to the release ``features``; what changed since the stored one.

    Syncing the same release again reports nothing and leaves the same rows.
    """
    spark = features.sparkSession
    before = read_release(spark, table)
    store_release(features, table)
    return release_changes(before, read_release(spark, table))
