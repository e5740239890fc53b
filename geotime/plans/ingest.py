"""Whole load of staged map exports into raw, curated and quarantine tables.

One scan of the staged lines feeds every output: lines are parsed once, then
split into raw objects (per layer, with the parsed VARIANT), curated features
(partitioned by layer) and quarantined lines (blank or unparsable, with file
path and line number). Each output is overwritten as a whole, so a rerun
replaces the previous load rather than appending to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.functions.geojson import id_property, parse_line, string_property, with_geometry
from geotime.operators.features import CURATED_COLUMNS, curate_features
from geotime.sources.staged import MAP_LAYERS, is_ndjson, layer_of, read_ndjson_lines

SUMMARY_COLUMNS = ["layer", "files", "lines", "raw_rows", "rejected_lines", "curated_rows", "null_geometry_rows"]


def ingest_map_features(lines: DataFrame, target: str, layers=MAP_LAYERS) -> DataFrame:
    """Load staged lines into ``target`` and return the per-layer summary.

    Writes ``target/raw`` (layer, line id, file path, line number, parsed value),
    ``target/features`` (curated rows partitioned by layer) and
    ``target/quarantine`` (lines that are not one JSON object). The summary is
    computed from what was written, so it describes the stored tables.
    """
    staged = (lines.filter(is_ndjson(F.col("file_path")))
              .withColumn("layer", layer_of(F.col("file_path")))
              .filter(F.col("layer").isin(list(layers)))
              .withColumn("v", parse_line(F.col("value"))))
    staged = staged.persist()
    try:
        raw = staged.filter(F.col("v").isNotNull()).select("layer", "line_id", "file_path", "line_number", "v")
        raw.write.mode("overwrite").partitionBy("layer").parquet(os.path.join(target, "raw"))
        bad = staged.filter(F.col("v").isNull()).select("layer", "line_id", "file_path", "line_number", "value")
        bad.write.mode("overwrite").partitionBy("layer").parquet(os.path.join(target, "quarantine"))
    finally:
        staged.unpersist()
    spark = lines.sparkSession
    # The schema is given, as a load without one valid line leaves no file to infer it from.
    stored_raw = spark.read.schema(raw.schema).parquet(os.path.join(target, "raw"))
    typed = stored_raw.select(
        "line_id", "layer", "file_path", "line_number", "v",
        id_property(F.col("v")).alias("osm_id"),
        string_property(F.col("v"), "name").alias("name"),
        string_property(F.col("v"), "type").alias("type"))
    curated = with_geometry(typed, "v").select(*CURATED_COLUMNS, "file_path", "line_number", "geometry")
    curated.write.mode("overwrite").partitionBy("layer").parquet(os.path.join(target, "features"))
    return load_summary(spark, target, lines, layers)


def load_summary(spark, target: str, lines: DataFrame, layers=MAP_LAYERS) -> DataFrame:
    """Per layer: files, lines, raw rows, rejected lines, curated rows and NULL geometries."""
    nd = (lines.filter(is_ndjson(F.col("file_path"))).withColumn("layer", layer_of(F.col("file_path")))
          .filter(F.col("layer").isin(list(layers))))
    staged = nd.groupBy("layer").agg(F.countDistinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines"))
    raw = spark.read.schema("layer string").parquet(os.path.join(target, "raw")).groupBy("layer").agg(
        F.count(F.lit(1)).alias("raw_rows"))
    feats = spark.read.schema("geo_kind string, layer string").parquet(os.path.join(target, "features")).groupBy("layer").agg(
        F.count(F.lit(1)).alias("curated_rows"),
        F.count_if(F.col("geo_kind").isNull()).alias("null_geometry_rows"))
    out = staged.join(raw, "layer", "left").join(feats, "layer", "left")
    out = out.fillna(0, ["raw_rows", "curated_rows", "null_geometry_rows"])
    return out.select(
        "layer", F.col("files").cast("bigint"), F.col("lines").cast("bigint"),
        F.col("raw_rows").cast("bigint"), (F.col("lines") - F.col("raw_rows")).cast("bigint").alias("rejected_lines"),
        F.col("curated_rows").cast("bigint"), F.col("null_geometry_rows").cast("bigint"))


def load_ndjson_files(spark, folder: str, target: str, layers=MAP_LAYERS) -> DataFrame:
    """Load the features of all ``*.ndjson`` files under ``folder`` into ``target``, one table folder per layer.

    A file's layer is the name of the folder that holds it. Lines that are not one JSON
    object give no row. A rerun replaces the tables.
    """
    columns = ["file_path", *[c for c in CURATED_COLUMNS if c != "line_id"]]
    features = curate_features(read_ndjson_lines(spark, folder), layers, segment=-2).select(*columns)
    features.write.mode("overwrite").partitionBy("layer").parquet(target)
    return spark.read.schema(features.schema).parquet(target).select(*columns)
