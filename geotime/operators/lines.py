"""The line nearest to each point, and the place along it, without a distance limit.

Lines are cut into the great-circle arcs between their vertices. Arcs and points lie in
Earth-centred cubes of several sizes. From the largest cubes down, a point keeps only those that
may hold its nearest arc: an occupied cube bounds the distance from above by its far corner, and cubes
whose near corner lies beyond the least such bound are dropped. So each point meets
the arcs of a few small cubes, wherever it is; poles and the antimeridian are ordinary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotime.functions.spherical import ST_RADIUS_M, unit_vector
from geotime.session import shared_dir

#: Side in metres of the smallest cubes, and greatest distance between two marks on an arc.
CUBE_M = 512

#: Cubes grow by a factor of 4; at this level eight of them hold the Earth.
TOP_LEVEL = 7

Vector = tuple[Column, Column, Column]


def _vector(name: str) -> Vector:
    return F.col(f"{name}x"), F.col(f"{name}y"), F.col(f"{name}z")


def _dot(a: Vector, b: Vector) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _cross(a: Vector, b: Vector) -> Vector:
    return a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0]


def _less(a: Vector, b: Vector) -> Vector:
    return a[0] - b[0], a[1] - b[1], a[2] - b[2]


def _size(a: Vector) -> Column:
    return F.sqrt(_dot(a, a))


def _named(name: str, vector: Vector) -> dict[str, Column]:
    return {f"{name}{axis}": part for axis, part in zip("xyz", vector, strict=True)}


def line_arcs(lines: DataFrame) -> DataFrame:
    """The arcs of every LineString and MultiLineString, in order.

    Returns line_id, both ends as unit vectors (ax..az, bx..bz), angle in radians,
    ``before``, the length in metres of the line's earlier arcs, and ``line_m``, that of the
    whole line. Gaps between parts are no arcs.
    """
    parts = lines.where(F.col("geo_kind").isin("LineString", "MultiLineString")).select(
        "line_id", F.posexplode(F.transform("geometry.parts", lambda p: p[0])).alias("part", "vertices")).where(F.size("vertices") > 1)
    pairs = F.arrays_zip(F.slice("vertices", F.lit(1), F.size("vertices") - 1).alias("a"), F.slice("vertices", F.lit(2), F.size("vertices") - 1).alias("b"))
    arcs = parts.select("line_id", "part", F.posexplode(pairs).alias("number", "ends")).select("line_id", "part", "number", "ends.a", "ends.b")
    arcs = arcs.select("line_id", "part", "number", *[c.alias(n) for end in "ab" for n, c in _named(end, unit_vector(f"{end}.lon", f"{end}.lat")).items()])
    a, b = _vector("a"), _vector("b")
    arcs = arcs.withColumn("angle", 2 * F.asin(F.least(_size(_less(b, a)) / 2, F.lit(1.0))))
    whole = Window.partitionBy("line_id")
    earlier = whole.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return arcs.withColumns({"before": F.coalesce(F.sum("angle").over(earlier), F.lit(0.0)) * ST_RADIUS_M,
                             "line_m": F.sum("angle").over(whole) * ST_RADIUS_M}).drop("part", "number")


def with_arc_distance(pairs: DataFrame) -> DataFrame:
    """Add ``distance_m`` from the point (px, py, pz) to the arc, and ``along_m`` from the arc's start to the nearest place."""
    p, a, b = _vector("p"), _vector("a"), _vector("b")
    pairs = pairs.withColumns(_named("_n", _cross(a, b)))
    pairs = pairs.withColumn("_size", _size(_vector("_n")))
    n = tuple(F.when(F.col("_size") > 0, part / F.col("_size")).otherwise(0.0) for part in _vector("_n"))
    pairs = pairs.withColumns(_named("_n", n))
    n = _vector("_n")
    # Measured from a, the height over the arc's plane keeps its digits for short arcs.
    height = _dot(n, _less(p, a))
    pairs = pairs.withColumns({"_height": height, "_ahead": _dot(_cross(n, a), p), "_back": _dot(_cross(b, n), p)})
    foot = tuple(part - F.col("_height") * own for part, own in zip(p, n, strict=True))
    to_start, to_end = (2 * F.asin(F.least(_size(_less(p, end)) / 2, F.lit(1.0))) for end in (a, b))
    inside = (F.col("_size") > 0) & (F.col("_ahead") >= 0) & (F.col("_back") >= 0)
    along = F.when(inside, F.least(F.atan2(F.col("_ahead"), _dot(a, p)), F.col("angle"))).when(to_end < to_start, F.col("angle")).otherwise(0.0)
    return pairs.withColumns({
        "distance_m": F.when(inside, F.atan2(F.abs("_height"), _size(foot))).otherwise(F.least(to_start, to_end)) * ST_RADIUS_M,
        "along_m": along * ST_RADIUS_M}).drop("_nx", "_ny", "_nz", "_size", "_height", "_ahead", "_back")


def _in_cubes(arcs: DataFrame) -> DataFrame:
    """Each arc once for every mark on it, with the smallest cube (cx, cy, cz) of the mark."""
    pieces = F.greatest(F.ceil(F.col("angle") * ST_RADIUS_M / CUBE_M), F.lit(1)).cast("int")
    marked = arcs.withColumn("_pieces", pieces).withColumn("_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    part = (F.col("_piece") + 0.5) / F.col("_pieces")
    # The mark's direction: a weighted sum of the ends, brought back to the sphere.
    weights = F.when(F.col("_pieces") == 1, 1.0).otherwise(F.sin((1 - part) * F.col("angle"))), F.when(F.col("_pieces") == 1, 1.0).otherwise(F.sin(part * F.col("angle")))
    marked = marked.withColumns(_named("_m", tuple(u * weights[0] + v * weights[1] for u, v in zip(_vector("a"), _vector("b"), strict=True))))
    marked = marked.withColumn("_long", F.greatest(_size(_vector("_m")), F.lit(1e-300)))
    cube = tuple(F.floor(m / F.col("_long") * ST_RADIUS_M / CUBE_M).cast("int") for m in _vector("_m"))
    return marked.withColumns(_named("c", cube)).drop("_pieces", "_piece", "_mx", "_my", "_mz", "_long")


def near_cubes(points: DataFrame, leaves: DataFrame) -> DataFrame:
    """``points`` (point_id, px, py, pz) with each of the smallest cubes ``leaves`` (cx, cy, cz) that may hold its nearest arc or point."""
    axes = ("cx", "cy", "cz")
    near = points.withColumn("_top", F.explode(F.array(*[F.struct(*[F.lit((i >> k & 1) - 1).alias(f"_{c}") for k, c in enumerate(axes)]) for i in range(8)])))
    near = near.select(*points.columns, "_top.*")
    for level in range(TOP_LEVEL - 1, -1, -1):
        side = float(CUBE_M * 4**level)
        cubes = leaves.select(*[F.shiftright(c, 2 * level).alias(c) for c in axes]).distinct() if level else leaves
        near = near.join(cubes.withColumns({f"_{c}": F.shiftright(c, 2) for c in axes}), [f"_{c}" for c in axes]).drop(*[f"_{c}" for c in axes])
        away = _size(tuple(F.col(f"p{axis}") * ST_RADIUS_M - (F.col(f"c{axis}") + 0.5) * side for axis in "xyz"))
        corner = side * 3**0.5 / 2
        near = near.withColumn("_away", away).withColumn("_least", F.min("_away").over(Window.partitionBy("point_id")))
        # An arc reaches half the distance between its marks beyond its cubes.
        near = near.where(F.col("_away") <= F.col("_least") + 2 * corner + CUBE_M / 2).drop("_away", "_least")
        near = near.select(*points.columns, *[F.col(c).alias(f"_{c}" if level else c) for c in axes])
    return near


def nearest_lines(points: DataFrame, lines: DataFrame) -> DataFrame:
    """The nearest of ``lines`` for every row of ``points`` (longitude, latitude), any distance away.

    Adds ``nearest_line_id``, ``distance_m`` to the nearest place on the line, ``position_m``, the length of
    the line up to that place, and ``length_m``, that of the whole line; all rounded to 3 decimals
    and NULL if there is no line. The least rounded distance wins, then the smallest
    line_id, then the smallest position.
    """
    shared_dir(points.sparkSession)
    arcs = _in_cubes(line_arcs(lines)).checkpoint()
    places = points.where("longitude is not null and latitude is not null").select("longitude", "latitude").distinct().select(
        F.struct("longitude", "latitude").alias("point_id"), *[c.alias(n) for n, c in _named("p", unit_vector("longitude", "latitude")).items()]).checkpoint()
    near = near_cubes(places, arcs.select("cx", "cy", "cz").distinct())
    scored = with_arc_distance(near.join(arcs, ["cx", "cy", "cz"]))
    best = scored.groupBy("point_id").agg(F.min(F.struct(
        F.round("distance_m", 3).alias("distance_m"), F.col("line_id").alias("nearest_line_id"), F.round("distance_m", 6).alias("exact"),
        F.round(F.col("before") + F.col("along_m"), 3).alias("position_m"), F.round("line_m", 3).alias("length_m"))).alias("best"))
    best = best.select("point_id.*", "best.nearest_line_id", "best.distance_m", "best.position_m", "best.length_m")
    return points.join(best, ["longitude", "latitude"], "left")


def station_links(stations: DataFrame, railways: DataFrame) -> DataFrame:
    """Each station with the railway nearest to it: its id, name and type, the distance, and the place along it."""
    near = nearest_lines(stations.select(F.col("line_id").alias("station_line_id"), F.col("osm_id").alias("station_osm_id"), "longitude", "latitude"), railways)
    named = railways.select(F.col("line_id").alias("nearest_line_id"), F.col("osm_id").alias("railway_osm_id"), F.col("name").alias("railway_name"), F.col("type").alias("railway_type"))
    return near.join(named, "nearest_line_id", "left").withColumnRenamed("nearest_line_id", "railway_line_id")


def station_sequence(links: DataFrame, max_distance_m: float = 1000.0) -> DataFrame:
    """The stations within ``max_distance_m`` of their railway, in order along it, with the gap to the next."""
    order = Window.partitionBy("railway_line_id").orderBy("position_m", "station_line_id")
    return links.where(F.col("distance_m") <= max_distance_m).select(
        "railway_line_id", F.row_number().over(order).alias("sequence"), "station_line_id", "station_osm_id", "position_m",
        F.round(F.lead("position_m").over(order) - F.col("position_m"), 3).alias("next_gap_m"), F.col("length_m").alias("railway_length_m"))
