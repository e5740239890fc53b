"""GeoJSON text to a checked geometry, entirely as native Spark expressions.

A staged line is parsed once into a VARIANT. Properties and geometry are then
read by path, so no per-row Python runs. The geometry becomes a plain struct
that Parquet can store and Catalyst can prune:

    geometry STRUCT<
      kind  STRING,                      -- GeoJSON type
      lon   DOUBLE, lat DOUBLE,          -- Point only
      parts ARRAY<ARRAY<ARRAY<STRUCT<lon DOUBLE, lat DOUBLE>>>>   -- part > ring > vertex
    >

Points, the bulk of the data, keep only ``lon``/``lat`` and skip the nested
arrays. The struct is NULL when the geometry is absent or fails the checks in
:func:`geometry_columns`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A coordinates value must be nested arrays of JSON numbers only; any string,
# boolean or object inside makes Spark's inferred variant schema say so.
_NUMERIC_SCHEMA = r"^(ARRAY<)+(BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))>+$"

_DEPTH = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
_CAST = {1: "array<double>", 2: "array<array<double>>", 3: "array<array<array<double>>>",
         4: "array<array<array<array<double>>>>"}

DIMENSION = {"Point": 0, "MultiPoint": 0, "LineString": 1, "MultiLineString": 1,
             "Polygon": 2, "MultiPolygon": 2}


def _pos_ok(p: str) -> str:
    return (f"({p} is not null and size({p}) >= 2 and forall({p}, x_ -> x_ is not null)"
            f" and try_element_at({p}, 1) between -180 and 180"
            f" and try_element_at({p}, 2) between -90 and 90)")


def _line_ok(line: str, p: str) -> str:
    return f"(size({line}) >= 2 and forall({line}, {p} -> {_pos_ok(p)}))"


def _ring_ok(ring: str, p: str) -> str:
    return (f"(size({ring}) >= 4 and forall({ring}, {p} -> {_pos_ok(p)})"
            f" and try_element_at({ring}, 1) = try_element_at({ring}, -1))")


def _polygon_ok(poly: str, ring: str, p: str) -> str:
    return f"(size({poly}) >= 1 and forall({poly}, {ring} -> {_ring_ok(ring, p)}))"


def _vertex(p: str) -> str:
    return f"named_struct('lon', try_element_at({p}, 1), 'lat', try_element_at({p}, 2))"


def materialize(df, cols: dict[str, Column]):
    """Add ``cols`` through a one-row generator so later filters cannot inline them.

    Catalyst pushes a filter below a projection by substituting the
    projection's expressions into the predicate. For the JSON parse and the
    geometry checks that would copy large expressions into every pushed-down
    predicate. A ``Generate`` is a barrier: predicates on its outputs stay above
    it, so each expression is evaluated once per row and referenced as a column.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def parse_line(value: Column) -> Column:
    """VARIANT of a line that holds exactly one JSON object, else NULL.

    The text is wrapped in ``[...]`` before parsing, so trailing text after the
    object (which a bare parse would ignore) makes the parse fail, and a second
    value shows up as a second element.
    """
    w = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    first = F.try_variant_get(w, "$[0]", "variant")
    second = F.try_variant_get(w, "$[1]", "variant")
    is_obj = value.rlike(r"^\s*\{") & first.isNotNull() & second.isNull()
    return F.when(is_obj, first)


def string_property(v: Column, name: str) -> Column:
    """A string property as text (escapes decoded), NULL for other JSON types."""
    path = f"$.properties.{name}"
    return F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING",
                  F.try_variant_get(v, path, "string"))


def id_property(v: Column, name: str = "osm_id") -> Column:
    """An id property as text: integers as plain digits, strings unchanged."""
    return F.try_variant_get(v, f"$.properties.{name}", "string")


def count_property(v: Column, name: str) -> Column:
    """A whole, non-negative JSON number as DECIMAL(38,0); NULL for anything else, such as a text of digits."""
    path = f"$.properties.{name}"
    text = F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"),
                  F.try_variant_get(v, path, "string"))
    number = text.try_cast("double")
    return F.when((number >= 0) & (number == F.rint(number)), text.try_cast("decimal(38,0)"))


def geometry_columns(v: Column) -> dict[str, Column]:
    """Checked geometry of a GeoJSON Feature VARIANT.

    A geometry is valid when its coordinates are JSON numbers, every position
    has longitude in [-180, 180] and latitude in [-90, 90], and the shape rule
    of its kind holds: a Point has two numbers, a LineString at least two
    positions, a MultiLineString only empty parts or parts of at least two
    positions and at least one non-empty part, a Polygon closed rings of at
    least four positions, MultiPoint and MultiPolygon at least one valid member.

    Returns ``geo_kind``, ``longitude``, ``latitude``, ``vertex_count`` and the
    ``geometry`` struct; all NULL when invalid.
    """
    g = F.try_variant_get(v, "$.geometry", "variant")
    kind_raw = F.when(F.schema_of_variant(F.try_variant_get(g, "$.type", "variant")) == "STRING",
                      F.try_variant_get(g, "$.type", "string"))
    coords = F.try_variant_get(g, "$.coordinates", "variant")
    numeric = F.coalesce(F.schema_of_variant(coords).rlike(_NUMERIC_SCHEMA), F.lit(False))

    def cast(depth: int) -> Column:
        return F.try_variant_get(coords, "$", _CAST[depth])

    c1, c2, c3, c4 = (cast(d) for d in (1, 2, 3, 4))
    ok = {
        "Point": F.expr(f"size(c1_) = 2 and {_pos_ok('c1_')}"),
        "MultiPoint": F.expr(f"size(c2_) >= 1 and forall(c2_, p_ -> {_pos_ok('p_')})"),
        "LineString": F.expr(_line_ok("c2_", "p_")),
        "MultiLineString": F.expr(
            f"forall(c3_, l_ -> size(l_) = 0 or {_line_ok('l_', 'p_')})"
            " and exists(c3_, l_ -> size(l_) > 0)"),
        "Polygon": F.expr(_polygon_ok("c3_", "r_", "p_")),
        "MultiPolygon": F.expr(
            f"size(c4_) >= 1 and forall(c4_, q_ -> {_polygon_ok('q_', 'r_', 'p_')})"),
    }
    parts = {
        "MultiPoint": F.expr(f"transform(c2_, p_ -> array(array({_vertex('p_')})))"),
        "LineString": F.expr(f"array(array(transform(c2_, p_ -> {_vertex('p_')})))"),
        "MultiLineString": F.expr(f"transform(c3_, l_ -> array(transform(l_, p_ -> {_vertex('p_')})))"),
        "Polygon": F.expr(f"array(transform(c3_, r_ -> transform(r_, p_ -> {_vertex('p_')})))"),
        "MultiPolygon": F.expr(
            f"transform(c4_, q_ -> transform(q_, r_ -> transform(r_, p_ -> {_vertex('p_')})))"),
    }
    counts = {
        "Point": F.lit(1),
        "MultiPoint": F.expr("size(c2_)"),
        "LineString": F.expr("size(c2_)"),
        "MultiLineString": F.expr("aggregate(c3_, 0, (a_, l_) -> a_ + size(l_))"),
        "Polygon": F.expr("aggregate(c3_, 0, (a_, r_) -> a_ + size(r_))"),
        "MultiPolygon": F.expr(
            "aggregate(c4_, 0, (a_, q_) -> a_ + aggregate(q_, 0, (b_, r_) -> b_ + size(r_)))"),
    }
    return {
        "_kind_raw": kind_raw, "_numeric": numeric,
        "c1_": F.when(kind_raw == "Point", c1),
        "c2_": F.when(kind_raw.isin("MultiPoint", "LineString"), c2),
        "c3_": F.when(kind_raw.isin("MultiLineString", "Polygon"), c3),
        "c4_": F.when(kind_raw == "MultiPolygon", c4),
        "_ok": ok, "_parts": parts, "_counts": counts,
    }


def with_geometry(df, value_col: str = "v"):
    """Add ``geo_kind, longitude, latitude, vertex_count, geometry`` from a Feature VARIANT."""
    cols = geometry_columns(F.col(value_col))
    staged = df.withColumns({k: cols[k] for k in ("_kind_raw", "_numeric", "c1_", "c2_", "c3_", "c4_")})
    valid = F.lit(False)
    for kind, cond in cols["_ok"].items():
        valid = F.when(F.col("_kind_raw") == kind, F.coalesce(cond, F.lit(False))).otherwise(valid)
    valid = valid & F.col("_numeric")
    staged = staged.withColumn("_valid", valid)
    kind = F.when(F.col("_valid"), F.col("_kind_raw"))
    lon = F.when(F.col("_valid") & (F.col("_kind_raw") == "Point"), F.try_element_at("c1_", F.lit(1)))
    lat = F.when(F.col("_valid") & (F.col("_kind_raw") == "Point"), F.try_element_at("c1_", F.lit(2)))
    count = F.lit(None).cast("int")
    parts = F.lit(None).cast("array<array<array<struct<lon:double,lat:double>>>>")
    for k in _DEPTH:
        count = F.when(F.col("_kind_raw") == k, cols["_counts"][k]).otherwise(count)
        if k in cols["_parts"]:
            parts = F.when(F.col("_kind_raw") == k, cols["_parts"][k]).otherwise(parts)
    out = materialize(staged, {
        "geo_kind": kind,
        "longitude": lon,
        "latitude": lat,
        "vertex_count": F.when(F.col("_valid"), count.cast("int")),
        "geometry": F.when(F.col("_valid"), F.struct(
            F.col("_kind_raw").alias("kind"), lon.alias("lon"), lat.alias("lat"), parts.alias("parts"))),
    })
    return out.drop("_kind_raw", "_numeric", "c1_", "c2_", "c3_", "c4_", "_valid")


def geojson_text(geometry: Column) -> Column:
    """``{"type": kind, "coordinates": ...}`` text of a geometry struct, NULL if NULL."""
    kind = geometry.getField("kind")

    def doc(coords: str) -> Column:
        return F.to_json(F.expr(f"named_struct('type', geometry.kind, 'coordinates', {coords})"))

    xy = "array(v_.lon, v_.lat)"
    branches = {
        "Point": doc("array(geometry.lon, geometry.lat)"),
        "MultiPoint": doc(f"transform(geometry.parts, q_ -> transform(q_[0], v_ -> {xy})[0])"),
        "LineString": doc(f"transform(geometry.parts[0][0], v_ -> {xy})"),
        "MultiLineString": doc(f"transform(geometry.parts, q_ -> transform(q_[0], v_ -> {xy}))"),
        "Polygon": doc(f"transform(geometry.parts[0], r_ -> transform(r_, v_ -> {xy}))"),
        "MultiPolygon": doc(
            f"transform(geometry.parts, q_ -> transform(q_, r_ -> transform(r_, v_ -> {xy})))"),
    }
    out = F.lit(None).cast("string")
    for k, text in branches.items():
        out = F.when(kind == k, text).otherwise(out)
    return out


def all_vertices(geometry: Column) -> Column:
    """Every vertex of a geometry as one array of ``struct<lon, lat>``."""
    return F.when(
        geometry.getField("kind") == "Point",
        F.array(F.struct(geometry.getField("lon").alias("lon"), geometry.getField("lat").alias("lat"))),
    ).otherwise(F.flatten(F.flatten(geometry.getField("parts"))))
