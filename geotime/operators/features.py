"""Curated map features and the selections, counts and searches over them.

A curated feature row is ``line_id, layer, osm_id, name, type, geo_kind,
longitude, latitude, vertex_count`` plus the ``geometry`` struct of
:mod:`geotime.functions.geojson`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotime.functions.geojson import DIMENSION, all_vertices, id_property, string_property, with_geometry
from geotime.sources.staged import LAYER_SEGMENT, MAP_LAYERS, label_raw_lines

CURATED_COLUMNS = ["line_id", "layer", "osm_id", "name", "type", "geo_kind",
                   "longitude", "latitude", "vertex_count"]
LOCATION_COLUMNS = ["line_id", "osm_id", "name", "type", "longitude", "latitude"]
MAJOR_PLACE_TYPES = ("city", "island", "country", "airport")
CITY_TYPES = ("city", "town")


def typed_features(lines: DataFrame, layers: Iterable[str] = MAP_LAYERS, segment: int = LAYER_SEGMENT) -> DataFrame:
    """Staged lines that hold one JSON object, with id, name and type; the geometry stays unread in ``v``."""
    return typed_objects(label_raw_lines(lines, only=layers, segment=segment, keep_variant=True))


def typed_objects(labelled: DataFrame) -> DataFrame:
    """Id, name and type of the labelled lines that hold one JSON object."""
    return labelled.filter("is_object").select(
        "line_id", "layer", "file_path", "line_number", "v",
        id_property(F.col("v")).alias("osm_id"),
        string_property(F.col("v"), "name").alias("name"),
        string_property(F.col("v"), "type").alias("type"),
    )


def curate_features(lines: DataFrame, layers: Iterable[str] = MAP_LAYERS, segment: int = LAYER_SEGMENT) -> DataFrame:
    """Typed feature rows with their checked geometry.

    Keeps the ``geometry`` struct and ``file_path``/``line_number`` beside the
    curated columns; select :data:`CURATED_COLUMNS` for the published shape.
    ``segment`` is the part of the file path that names the layer, negative from its end.
    """
    return with_geometry(typed_features(lines, layers, segment), "v").drop("v")


def feature_locations(features: DataFrame, layer: str, include: Iterable[str],
                      exclude: Iterable[str] = (), drop_null: bool = False) -> DataFrame:
    """Features of one layer whose type is in ``include`` (exact text), with point position.

    Longitude and latitude are NULL unless the geometry is a valid point; with
    ``drop_null`` such rows are left out.
    """
    out = features.filter((F.col("layer") == layer) & F.col("type").isin(list(include)))
    excluded = list(exclude)
    if excluded:
        out = out.filter(~F.col("type").isin(excluded))
    if drop_null:
        out = out.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return out


def major_places(features: DataFrame) -> DataFrame:
    """Cities, islands, countries and airports (invalid geometry kept, position NULL)."""
    return feature_locations(features, "places", MAJOR_PLACE_TYPES)


def station_locations(features: DataFrame, drop_null: bool = False) -> DataFrame:
    """Points of type 'station'; ``drop_null`` leaves out those without a valid point."""
    return feature_locations(features, "points", ["station"], drop_null=drop_null)


def city_locations(features: DataFrame) -> DataFrame:
    """Cities and towns with a valid point."""
    return feature_locations(features, "places", CITY_TYPES, drop_null=True)


def located_places(features: DataFrame) -> DataFrame:
    """Places of any type with a valid point."""
    return features.filter((F.col("layer") == "places") & F.col("longitude").isNotNull()
                           & F.col("latitude").isNotNull())


def layer_counts(features: DataFrame) -> DataFrame:
    """Home-page counts: major places, stations and all railway features."""
    label = (F.when((F.col("layer") == "places") & F.col("type").isin(list(MAJOR_PLACE_TYPES)), "places")
             .when((F.col("layer") == "points") & (F.col("type") == "station"), "stations")
             .when(F.col("layer") == "railways", "railways"))
    counted = features.select(label.alias("layer")).filter(F.col("layer").isNotNull()) \
        .groupBy("layer").agg(F.count(F.lit(1)).alias("row_count"))
    spark = features.sparkSession
    labels = spark.createDataFrame([("places",), ("stations",), ("railways",)], "layer string")
    return labels.join(F.broadcast(counted), "layer", "left").select(
        "layer", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def type_distribution(features: DataFrame) -> DataFrame:
    """Feature count per layer and non-NULL type, most common first."""
    return (features.filter(F.col("type").isNotNull()).groupBy("layer", "type")
            .agg(F.count(F.lit(1)).alias("feature_count"))
            .orderBy("layer", F.desc("feature_count"), "type"))


def top_types(distribution: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most common types per layer; ties by type in binary order."""
    w = Window.partitionBy("layer").orderBy(F.desc("feature_count"), F.asc("type"))
    return (distribution.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("layer", F.col("rank").cast("int"), "type", "feature_count"))


def layer_extent(features: DataFrame) -> DataFrame:
    """Bounding box of each layer over every position of its valid geometries."""
    valid = features.filter(F.col("geometry").isNotNull())
    verts = all_vertices(F.col("geometry"))
    # Points carry their position in plain fields; skip the array path for them.
    boxed = valid.select(
        "layer",
        F.when(F.col("geo_kind") == "Point", F.col("longitude")).alias("p_lon"),
        F.when(F.col("geo_kind") == "Point", F.col("latitude")).alias("p_lat"),
        F.when(F.col("geo_kind") != "Point", verts).alias("verts"),
    ).select(
        "layer",
        F.coalesce("p_lon", F.array_min(F.transform("verts", lambda v: v["lon"]))).alias("lo_lon"),
        F.coalesce("p_lon", F.array_max(F.transform("verts", lambda v: v["lon"]))).alias("hi_lon"),
        F.coalesce("p_lat", F.array_min(F.transform("verts", lambda v: v["lat"]))).alias("lo_lat"),
        F.coalesce("p_lat", F.array_max(F.transform("verts", lambda v: v["lat"]))).alias("hi_lat"),
    )
    return boxed.groupBy("layer").agg(
        F.min("lo_lon").alias("min_longitude"), F.max("hi_lon").alias("max_longitude"),
        F.min("lo_lat").alias("min_latitude"), F.max("hi_lat").alias("max_latitude"))


def shape_info(features: DataFrame) -> DataFrame:
    """Topological dimension and SRID (4326) per curated row, NULL for invalid geometry."""
    dim = F.lit(None).cast("int")
    for kind, d in DIMENSION.items():
        dim = F.when(F.col("geo_kind") == kind, F.lit(d)).otherwise(dim)
    return features.select(
        "line_id", "layer", dim.alias("dimension"),
        F.when(F.col("geo_kind").isNotNull(), F.lit(4326)).alias("srid"))


def lookup_by_id(requests: DataFrame, places: DataFrame) -> DataFrame:
    """At most one place per request: exact-text id match, smallest ``line_id`` wins.

    Places are first reduced to one row per id with a partial aggregate, so a
    popular id never forms one large group; the join is then on a unique key.
    """
    one_per_id = places.filter(F.col("osm_id").isNotNull()).groupBy("osm_id").agg(
        F.min_by(F.struct("line_id", "name", "type", "longitude", "latitude"), F.col("line_id")).alias("p"))
    return requests.join(one_per_id, "osm_id", "inner").select(
        "request_id", "osm_id", F.col("p.name").alias("name"), F.col("p.type").alias("type"),
        F.col("p.longitude").alias("longitude"), F.col("p.latitude").alias("latitude"))
