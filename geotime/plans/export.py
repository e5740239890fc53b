"""Export of map features as GeoJSON files of bounded size."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.operators.geometry import collection_pages, feature_texts


def export_geojson_pages(features: DataFrame, target: str, page_size: int = 4096) -> DataFrame:
    """Write every feature with a valid geometry under ``target`` and return the pages.

    ``target/pages`` is a table with one row per page. ``target/geojson`` has one file
    per page, in folders by layer, type (``type-<type>``, or ``untyped``) and page.
    A rerun replaces both.
    """
    spark, stored = features.sparkSession, os.path.join(target, "features")
    texts = feature_texts(features)
    texts.write.mode("overwrite").parquet(stored)
    pages = collection_pages(spark.read.schema(texts.schema).parquet(stored), page_size)
    pages.write.mode("overwrite").parquet(os.path.join(target, "pages"))
    written = spark.read.schema(pages.schema).parquet(os.path.join(target, "pages"))
    named = written.select("layer", F.coalesce(F.concat(F.lit("type-"), "type"), F.lit("untyped")).alias("kind"), "page", "collection")
    named.write.mode("overwrite").partitionBy("layer", "kind", "page").text(os.path.join(target, "geojson"))
    return written
