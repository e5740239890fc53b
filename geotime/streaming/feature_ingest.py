"""Streaming load of staged feature lines, resumable after a stop.

Each micro-batch of staged lines is curated exactly as the batch load does;
curated rows go to ``<target>/features`` (partitioned by layer) and lines that
are not one JSON object to ``<target>/quarantine``. After the stream has
consumed everything, :func:`read_features` returns each line once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from geotime.functions.geojson import with_geometry
from geotime.operators.features import CURATED_COLUMNS, typed_objects
from geotime.plans.versioned import write_version
from geotime.sources.staged import MAP_LAYERS, label_raw_lines
from geotime.streaming.common import file_stream, run_batches

STAGED_LINE_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("file_path", StringType()),
    StructField("line_number", IntegerType()), StructField("value", StringType())])


def _handler(target: str, layers):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both tables read the parsed lines.
        lines = label_raw_lines(batch, only=layers, keep_variant=True).persist()
        try:
            curated = with_geometry(typed_objects(lines), "v").select(*CURATED_COLUMNS)
            write_version(curated, os.path.join(target, "features"), batch_id, partition_by=["layer"])
            write_version(lines.filter(~F.col("is_object")).drop("v"), os.path.join(target, "quarantine"), batch_id)
        finally:
            lines.unpersist()
    return handle


def start_feature_ingest(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True, layers=MAP_LAYERS) -> StreamingQuery:
    """Stream staged-line Parquet files under ``source`` into curated feature tables."""
    lines = file_stream(spark, source, STAGED_LINE_SCHEMA, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return run_batches(lines, _handler(target, layers), checkpoint, available_now=available_now)


def read_features(spark: SparkSession, target: str) -> DataFrame:
    """All curated rows the stream has written, one per staged line."""
    path = os.path.join(target, "features")
    return spark.read.option("basePath", path).parquet(path).select(*CURATED_COLUMNS)
