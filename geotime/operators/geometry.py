"""Per-feature geometry jobs: centroids, endpoints, GeoJSON export, WKT points.

Each adds columns to a whole table with native expressions; lines are walked
with Spark's higher-order array functions, points use plain fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotime.functions.geojson import geojson_text
from geotime.functions.geohash import geohash
from geotime.functions.spherical import distance_columns

#: Line ids whose features one task numbers.
NUMBERED_LINES = 65_536

_UV = ("named_struct('x', cos(radians({v}.lat)) * cos(radians({v}.lon)),"
       " 'y', cos(radians({v}.lat)) * sin(radians({v}.lon)), 'z', sin(radians({v}.lat)))")

# Sum over segments a->b (unit vectors) of (a + b) * tan(theta / 2), where
# tan(theta / 2) = |a x b| / (1 + a . b). The sum points at the length-weighted
# centre of the line on the sphere.
_LINE_SUM = """
aggregate(
  flatten(transform(
    transform(transform(geometry.parts, q_ -> q_[0]), l_ -> transform(l_, v_ -> {uv})),
    u_ -> IF(size(u_) >= 2,
      transform(sequence(2, size(u_)), i_ -> named_struct('a', element_at(u_, i_ - 1), 'b', element_at(u_, i_))),
      array()))),
  named_struct('x', 0D, 'y', 0D, 'z', 0D),
  (acc_, s_) -> named_struct(
    'x', acc_.x + (s_.a.x + s_.b.x) * t_(s_),
    'y', acc_.y + (s_.a.y + s_.b.y) * t_(s_),
    'z', acc_.z + (s_.a.z + s_.b.z) * t_(s_)))
""".format(uv=_UV.format(v="v_"))

_T = ("coalesce(try_divide(sqrt(pow(s_.a.y * s_.b.z - s_.a.z * s_.b.y, 2)"
      " + pow(s_.a.z * s_.b.x - s_.a.x * s_.b.z, 2) + pow(s_.a.x * s_.b.y - s_.a.y * s_.b.x, 2)),"
      " 1 + s_.a.x * s_.b.x + s_.a.y * s_.b.y + s_.a.z * s_.b.z), 0D)")


def line_centroid_sum() -> Column:
    """Length-weighted vector sum of a line geometry's segments (unit sphere)."""
    return F.expr(_LINE_SUM.replace("t_(s_)", f"({_T})"))


def feature_centroids(features: DataFrame) -> DataFrame:
    """Centroid of every valid Point, LineString and MultiLineString feature."""
    kinds = ("Point", "LineString", "MultiLineString")
    df = features.filter(F.col("geo_kind").isin(*kinds))
    df = df.withColumn("_s", F.when(F.col("geo_kind") != "Point", line_centroid_sum()))
    x, y, z = F.col("_s.x"), F.col("_s.y"), F.col("_s.z")
    first = F.element_at(F.flatten(F.flatten(F.col("geometry.parts"))), 1)
    zero = (x * x + y * y + z * z) == 0
    lon = (F.when(F.col("geo_kind") == "Point", F.col("longitude"))
           .when(zero, first["lon"]).otherwise(F.degrees(F.atan2(y, x))))
    lat = (F.when(F.col("geo_kind") == "Point", F.col("latitude"))
           .when(zero, first["lat"]).otherwise(F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))))
    return df.select("line_id", "layer", "geo_kind", lon.alias("longitude"), lat.alias("latitude"))


def geohash_points(features: DataFrame, precision: int = 20) -> DataFrame:
    """Geohash of every valid point feature."""
    pts = features.filter(F.col("geo_kind") == "Point")
    return pts.select("line_id", "osm_id", geohash("longitude", "latitude", precision).alias("geohash"))


def line_endpoints(features: DataFrame) -> DataFrame:
    """'start' and 'end' vertex of each valid LineString or MultiLineString.

    For a multi-line: the first vertex of the first non-empty part and the
    last vertex of the last non-empty part. No de-duplication.
    """
    lines = features.filter(F.col("geo_kind").isin("LineString", "MultiLineString"))
    nonempty = F.filter(F.transform("geometry.parts", lambda q: q[0]), lambda l: F.size(l) > 0)
    lines = lines.withColumn("_l", nonempty)
    start = F.element_at(F.element_at("_l", 1), 1)
    end = F.element_at(F.element_at("_l", -1), -1)
    ends = F.array(
        F.struct(F.lit("start").alias("end"), start["lon"].alias("longitude"), start["lat"].alias("latitude")),
        F.struct(F.lit("end").alias("end"), end["lon"].alias("longitude"), end["lat"].alias("latitude")))
    return lines.select("line_id", "osm_id", F.inline(ends))


def export_geojson(features: DataFrame) -> DataFrame:
    """Attributes plus the geometry as GeoJSON text (NULL when invalid)."""
    return features.select("line_id", "osm_id", "name", "type",
                           geojson_text(F.col("geometry")).alias("geojson"))


def _feature_text(geojson: Column) -> Column:
    """One GeoJSON Feature with its id, name and type."""
    props = F.to_json(F.struct("osm_id", "name", "type"), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"type":"Feature","geometry":'), geojson, F.lit(',"properties":'), props, F.lit("}"))


def feature_collections(exported: DataFrame, by: str = "type", chunk_rows: int = 4096) -> DataFrame:
    """One GeoJSON FeatureCollection per value of ``by`` (NULL its own group).

    Features are ordered by ``line_id``. Text is assembled in two steps: first
    per ``(by, line_id chunk)`` in parallel, then the ordered chunk texts are
    joined per group, so no single task sorts a whole large group.
    """
    rows = exported.filter(F.col("geojson").isNotNull()).select(
        F.col(by).alias("_g"), "line_id", _feature_text(F.col("geojson")).alias("_f"),
        F.floor(F.col("line_id") / chunk_rows).alias("_chunk"))
    chunks = rows.groupBy("_g", "_chunk").agg(
        F.array_sort(F.collect_list(F.struct("line_id", "_f"))).alias("_fs"),
        F.count(F.lit(1)).alias("_n"))
    chunks = chunks.select("_g", "_chunk", "_n",
                           F.array_join(F.transform("_fs", lambda s: s["_f"]), ",").alias("_text"))
    grouped = chunks.groupBy("_g").agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "_text"))).alias("_parts"),
        F.sum("_n").alias("feature_count"))
    collection = F.concat(F.lit('{"type":"FeatureCollection","features":['),
                          F.array_join(F.transform("_parts", lambda s: s["_text"]), ","), F.lit("]}"))
    return grouped.select(F.col("_g").alias(by), F.col("feature_count").cast("bigint"),
                          collection.alias("collection"))


def feature_texts(features: DataFrame) -> DataFrame:
    """layer, type, line_id and GeoJSON Feature text of every feature with a valid geometry."""
    return features.where("geometry is not null").select(
        "layer", "type", "line_id", _feature_text(geojson_text(F.col("geometry"))).alias("feature"))


def collection_pages(texts: DataFrame, page_size: int = 4096) -> DataFrame:
    """FeatureCollections of at most ``page_size`` features per layer and type, in order of line_id.

    Features are numbered in blocks of line ids; the number of features in earlier
    blocks is added to the number within the block. So no task sorts a whole type.
    """
    rows = texts.withColumns({"_group": F.to_json(F.struct("layer", "type")),
                              "_block": F.floor(F.col("line_id") / NUMBERED_LINES)})
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_group", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_group", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_group", "_block").orderBy("line_id"))
    paged = rows.join(before, ["_group", "_block"]).withColumn("page", F.floor((F.col("_before") + within - 1) / page_size) + 1)
    ordered = F.array_sort(F.collect_list(F.struct("line_id", "feature")))
    pages = paged.groupBy("layer", "type", "page").agg(
        F.count(F.lit(1)).alias("feature_count"), F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
        ordered["feature"].alias("_features"))
    return pages.select("layer", "type", "page", "feature_count", "first_line_id", "last_line_id", F.concat(
        F.lit('{"type":"FeatureCollection","features":['), F.array_join("_features", ","), F.lit("]}")).alias("collection"))


def compare_distances(df: DataFrame, origin_lon: float, origin_lat: float) -> DataFrame:
    """Add rounded distances from a fixed origin on both Earth spheres and their gap."""
    cols = distance_columns(lon1=F.lit(origin_lon), lat1=F.lit(origin_lat), lon2="longitude", lat2="latitude")
    return df.withColumns(cols)


_WKT_POINT = r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"


def parse_wkt_points(df: DataFrame, col: str, strict: bool = False) -> DataFrame:
    """Parse ``POINT(lon lat)`` text into ``longitude`` and ``latitude`` doubles.

    Keywords are case-insensitive. A position is usable when both numbers parse
    and lie within [-180, 180] and [-90, 90]. Unusable text gives NULLs, or with
    ``strict`` fails the job with the offending text in the error.
    """
    text = F.upper(F.col(col))
    lon = F.regexp_extract(text, _WKT_POINT, 1).try_cast("double")
    lat = F.regexp_extract(text, _WKT_POINT, 2).try_cast("double")
    ok = (lon.between(-180, 180) & lat.between(-90, 90)) & ~F.isnan(lon) & ~F.isnan(lat)
    ok = F.coalesce(ok, F.lit(False))
    if strict:
        checked = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("not a usable WKT point: "), F.coalesce(F.col(col), F.lit("NULL")))))
        return df.withColumns({"longitude": F.when(checked, lon), "latitude": F.when(checked, lat)})
    return df.withColumns({"longitude": F.when(ok, lon), "latitude": F.when(ok, lat)})
