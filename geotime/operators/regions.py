"""Regions on the sphere: area, centre, what lies inside, and how much of their land is near a station.

A region is a polygon or several, with holes; its edges are great-circle arcs, and every ring
encloses its smaller side. Everything is read off meridians: going south from the north pole,
each edge crossed leads into the region or out of it. So a point is inside if the signs of the edges
north of it add up to one, counting one from the start if the pole itself is inside. This
holds across the antimeridian and around the poles.

Edges are dealt over columns a sixteenth of a degree wide. A point meets only the edges in its own
column, of the regions that reach its latitude there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotime.functions.spherical import ST_RADIUS_KM, unit_vector
from geotime.operators.areas import counted_points
from geotime.session import shared_dir

#: Columns per degree, and in all.
PER_DEGREE = 16
COLUMNS = 360 * PER_DEGREE

#: Lines of longitude across the radius on which the land near a station is measured.
LINES_PER_RADIUS = 20


def _turn(degrees: Column) -> Column:
    """An angle brought to [-180, 180)."""
    return F.pmod(degrees + 180, F.lit(360.0)) - 180


def ring_edges(regions: DataFrame) -> DataFrame:
    """The edges of every ring of ``regions`` (region_id, parts): ends (lon, lat) and the step east in degrees.

    ``parts`` is an array of polygons, each an array of rings, the outer one first. A ring may
    repeat its first vertex at the end.
    """
    rings = regions.select("region_id", F.posexplode("parts").alias("part", "rings")).select("region_id", "part", F.posexplode("rings").alias("ring", "ring_vertices"))
    n = F.size("ring_vertices")
    following = F.concat(F.slice("ring_vertices", F.lit(2), n - 1), F.slice("ring_vertices", 1, 1))
    edges = rings.where(n > 0).select("region_id", "part", "ring", F.inline(F.arrays_zip(F.col("ring_vertices").alias("a"), following.alias("b"))))
    return edges.withColumn("east", _turn(F.col("b.lon") - F.col("a.lon"))).where("a.lon <> b.lon or a.lat <> b.lat")


def _measured(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(region_id, area_km2, centre, north, south) of each region, and its edges with their sign.

    ``north`` and ``south`` are 1 if the pole is inside. The sign is what crossing the edge
    southwards adds: 1 into the region, -1 out of it.
    """
    east = F.radians("east")
    half = [F.tan(F.radians(f"{end}.lat") / 2) for end in "ab"]
    # The area between the edge and the equator.
    below = 2 * F.atan(F.tan(east / 2) * (half[0] + half[1]) / (1 + half[0] * half[1]))
    a, b = unit_vector("a.lon", "a.lat"), unit_vector("b.lon", "b.lat")
    normal = (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])
    length = F.sqrt(sum((part * part for part in normal[1:]), normal[0] * normal[0]))
    angle = F.atan2(length, a[0] * b[0] + a[1] * b[1] + a[2] * b[2])
    # Integrated over a region, the position vector is half the sum of its edges' normals, each times the edge's angle.
    moments = [F.sum(F.when(length > 0, part / length * angle / 2).otherwise(0.0)).alias(f"m{axis}") for axis, part in zip("xyz", normal, strict=True)]
    rings = edges.groupBy("region_id", "part", "ring").agg(F.sum(-below - east).alias("_left"), F.round(F.sum("east") / 360).alias("_around"), *moments)
    sphere = 4 * math.pi
    left = F.pmod(F.col("_left"), F.lit(sphere))
    # The side to the left of the ring's direction is its inside if it is the smaller one. Holes count against.
    rings = rings.withColumns({"_area": left, "_north": F.round((left - F.col("_left")) / sphere), "_smaller": F.when(left <= sphere / 2, 1).otherwise(-1),
                               "_weight": F.when(F.col("ring") == 0, 1).otherwise(-1)})
    rings = rings.withColumns({"_area": F.when(F.col("_smaller") == 1, F.col("_area")).otherwise(sphere - F.col("_area")),
                               "_north": F.when(F.col("_smaller") == 1, F.col("_north")).otherwise(1 - F.col("_north")),
                               "_sign": F.col("_smaller") * F.col("_weight")})
    total = {"area": F.sum(F.col("_area") * F.col("_weight")), "north": F.sum(F.col("_north") * F.col("_weight")),
             "south": F.sum(F.col("_north") * F.col("_weight") - F.col("_around") * F.col("_sign")), **{f"m{x}": F.sum(F.col(f"m{x}") * F.col("_sign")) for x in "xyz"}}
    whole = rings.groupBy("region_id").agg(*[c.alias(n) for n, c in total.items()]).select(
        "region_id", (F.col("area") * ST_RADIUS_KM**2).alias("area_km2"), F.degrees(F.atan2("my", "mx")).alias("centre_longitude"),
        F.degrees(F.atan2(F.col("mz"), F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2))).alias("centre_latitude"),
        F.col("north").cast("int").alias("north"), F.col("south").cast("int").alias("south"))
    signed = edges.join(rings.select("region_id", "part", "ring", "_sign"), ["region_id", "part", "ring"]).where("east <> 0")
    return whole, signed.withColumn("sign", F.when(F.col("east") > 0, -F.col("_sign")).otherwise(F.col("_sign"))).select("region_id", "a", "b", "east", "sign")


def _crossing(edge: Column, longitude: Column) -> Column:
    """Latitude in radians at which the edge meets a line of longitude in degrees."""
    at = F.radians(_turn(longitude - edge["lon"]))
    east = F.radians(edge["east"])
    return F.atan((F.tan(F.radians(edge["lat"])) * F.sin(east - at) + F.tan(F.radians(edge["end"])) * F.sin(at)) / F.sin(east))


def _spans(edge: Column, longitude: Column) -> Column:
    """The edge meets the line of longitude; one that begins or ends on it counts on its eastern side only."""
    at = _turn(longitude - edge["lon"])
    return F.when(edge["east"] > 0, (at >= 0) & (at < edge["east"])).otherwise((at < 0) & (at >= edge["east"]))


def _tiles(whole: DataFrame, signed: DataFrame) -> DataFrame:
    """(region_id, column, band, north, low, high, edges): the column's edges of every region, for each degree of latitude that it reaches there.

    The region reaches from ``low`` to ``high`` in the column.
    """
    west = F.when(F.col("east") > 0, F.col("a.lon")).otherwise(F.col("a.lon") + F.col("east"))
    first, last = F.floor((west + 180) * PER_DEGREE), F.floor((west + F.abs("east") + 180) * PER_DEGREE)
    edge = F.struct(F.col("a.lon").alias("lon"), F.col("a.lat").alias("lat"), F.col("b.lat").alias("end"), "east", "sign")
    dealt = signed.select("region_id", edge.alias("edge"), west.alias("_west"), F.explode(F.sequence(first, last)).alias("_column"))
    # Where the edge enters and leaves the column; between them it bends by less than a hundred-thousandth of a degree.
    sides = [F.least(F.greatest(F.col("_column") / PER_DEGREE - 180 + side, F.col("_west")), F.col("_west") + F.abs("edge.east")) for side in (0, 1 / PER_DEGREE)]
    ends = [F.degrees(_crossing(F.col("edge"), side)) for side in sides]
    # At an end of the edge itself its own latitude is exact.
    reach = [F.col("edge.lat"), F.col("edge.end")]
    inner = F.abs("edge.east") <= 1 / PER_DEGREE
    low = F.when(inner, F.least(*reach)).otherwise(F.least(*ends)) - 1e-5
    high = F.when(inner, F.greatest(*reach)).otherwise(F.greatest(*ends)) + 1e-5
    columns = dealt.select("region_id", F.pmod("_column", F.lit(COLUMNS)).cast("int").alias("column"), "edge", low.alias("low"), high.alias("high"))
    polar = whole.where("north = 1").select("region_id", F.explode(F.sequence(F.lit(0), F.lit(COLUMNS - 1))).alias("column"))
    columns = columns.unionByName(polar, allowMissingColumns=True).groupBy("region_id", "column").agg(
        F.collect_list("edge").alias("edges"), F.min("low").alias("low"), F.max("high").alias("high"))
    columns = columns.join(whole.select("region_id", "north", "south"), "region_id")
    low = F.when((F.col("south") == 1) | F.col("low").isNull(), -90.0).otherwise(F.greatest("low", F.lit(-90.0)))
    high = F.when(F.col("north") == 1, 90.0).otherwise(F.least("high", F.lit(90.0)))
    return columns.select("region_id", "column", "north", "edges", low.alias("low"), high.alias("high"), F.explode(F.sequence(F.floor(low), F.least(F.floor(high), F.lit(89)))).alias("band"))


def _column(longitude: Column) -> Column:
    return F.floor(F.pmod(longitude + 180, F.lit(360.0)) * PER_DEGREE).cast("int")


def _inside() -> Column:
    """The row's point (longitude, latitude) is inside the region of its tile."""
    return F.aggregate("edges", F.col("north"), lambda n, e: n + F.when(
        _spans(e, F.col("longitude")) & (_crossing(e, F.col("longitude")) > F.radians("latitude")), e["sign"]).otherwise(0)) == 1


def points_inside(tiles: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (longitude, latitude, ...) with each region that holds them."""
    placed = points.withColumns({"column": _column(F.col("longitude")), "band": F.least(F.floor("latitude"), F.lit(89))})
    return placed.join(tiles, ["column", "band"]).where(_inside()).drop("column", "band", "north", "low", "high", "edges")


def region_squares(regions: DataFrame, finer: int = 32) -> DataFrame:
    """(region_id, cell_x, cell_y): the squares whose centre lies in each region (region_id, parts).

    A degree has ``PER_DEGREE * finer`` squares each way; the default ones are some 200 m high.
    A region smaller than a square may have none.
    """
    squares = PER_DEGREE * finer
    tiles = _tiles(*_measured(ring_edges(regions)))
    low, high = F.greatest(F.col("low"), F.col("band")), F.least(F.col("high"), F.col("band") + 1)
    rows = F.sequence(F.floor(low * squares), F.least(F.floor(high * squares), (F.col("band") + 1) * squares - 1))
    cells = tiles.withColumn("cell_y", F.explode(rows)).withColumn("_x", F.explode(F.sequence(F.lit(0), F.lit(finer - 1))))
    cells = cells.withColumn("cell_x", F.col("column") * finer + F.col("_x") - 180 * squares)
    centres = cells.withColumns({"longitude": (F.col("cell_x") + 0.5) / squares, "latitude": (F.col("cell_y") + 0.5) / squares})
    return centres.where(_inside()).select("region_id", F.col("cell_x").cast("int").alias("cell_x"), F.col("cell_y").cast("int").alias("cell_y"))


def _near_stretches(stations: DataFrame, radius_km: float) -> tuple[DataFrame, int]:
    """Stretches (line, low, high) of evenly spaced lines of longitude within the radius of a station, and the lines' number.

    Overlapping stretches are merged, so land near several stations counts once. ``low`` and ``high`` are latitudes in radians.
    """
    reach = radius_km / ST_RADIUS_KM
    lines = COLUMNS * math.ceil(2 * math.pi / COLUMNS / (reach / LINES_PER_RADIUS))
    lat, lon = F.radians("latitude"), F.col("longitude")
    wide = F.when(F.abs(lat) + reach < math.pi / 2, F.degrees(F.asin(F.least(F.lit(math.sin(reach)) / F.cos(lat), F.lit(1.0))))).otherwise(180.0)
    first, last = F.floor((lon - wide + 180) / 360 * lines), F.floor((lon + wide + 180) / 360 * lines)
    discs = stations.select("longitude", "latitude").distinct().withColumn("_line", F.explode(F.sequence(first, F.least(last, first + lines - 1))))
    away = F.radians((F.col("_line") + 0.5) / lines * 360 - 180 - lon)
    across, up = F.cos(lat) * F.cos(away), F.sin(lat)
    share = F.cos(F.lit(reach)) / F.sqrt(across * across + up * up)
    middle, half = F.atan2(up, across), F.acos(F.least(share, F.lit(1.0)))
    pole = math.pi / 2
    cut = discs.where(share < 1).select(F.pmod("_line", F.lit(lines)).alias("line"), F.greatest(middle - half, F.lit(-pole)).alias("low"), F.least(middle + half, F.lit(pole)).alias("high"))
    by_line = Window.partitionBy("line").orderBy("low", "high")
    cut = cut.where("low < high").withColumn("_reached", F.max("high").over(by_line.rowsBetween(Window.unboundedPreceding, -1)))
    cut = cut.withColumn("_group", F.sum(F.when(F.col("low") <= F.col("_reached"), 0).otherwise(1)).over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
    return cut.groupBy("line", "_group").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_group"), lines


def near_area(tiles: DataFrame, stations: DataFrame, radius_km: float) -> DataFrame:
    """(region_id, covered_km2): the land of each region at most ``radius_km`` from any station."""
    stretches, lines = _near_stretches(stations, radius_km)
    bands = stretches.withColumn("band", F.explode(F.sequence(F.floor(F.degrees("low")), F.least(F.floor(F.degrees("high")), F.lit(89)))))
    pieces = bands.select(
        F.floor(F.col("line") / (lines // COLUMNS)).cast("int").alias("column"), "band", ((F.col("line") + 0.5) / lines * 360 - 180).alias("_at"),
        F.sin(F.greatest("low", F.radians("band"))).alias("_low"), F.sin(F.least(F.col("high"), F.radians(F.col("band") + 1))).alias("_high"))
    # Each edge changes what lies south of it, so the length inside is a sum over the edges.
    inside = F.aggregate("edges", F.col("north") * (F.col("_high") - F.col("_low")), lambda n, e: n + F.when(
        _spans(e, F.col("_at")), e["sign"] * F.greatest(F.least(F.sin(_crossing(e, F.col("_at"))), F.col("_high")) - F.col("_low"), F.lit(0.0))).otherwise(0.0))
    return pieces.join(tiles, ["column", "band"]).groupBy("region_id").agg((F.sum(inside) * (2 * math.pi / lines * ST_RADIUS_KM**2)).alias("covered_km2"))


def region_report(regions: DataFrame, features: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Size, centre, places, towns, stations and served land of every region (region_id, parts).

    The centre is the direction of the mean position over the region. ``covered_km2`` is measured on
    lines of longitude and is right to a hundredth or better.
    """
    shared_dir(regions.sparkSession)
    whole, signed = _measured(ring_edges(regions))
    whole = whole.checkpoint()
    tiles = _tiles(whole, signed).checkpoint()
    # Copies of a place are counted before the join, so that none of them is searched twice.
    points = counted_points(features).groupBy("longitude", "latitude").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in ("place", "city", "station")])
    inside = points_inside(tiles, points).groupBy("region_id").agg(*[F.sum(f"_{n}").alias(f"{n}_count") for n in ("place", "city", "station")])
    near = near_area(tiles, points.where("_station > 0"), radius_km)
    return whole.join(inside, "region_id", "left").join(near, "region_id", "left").select(
        "region_id", "area_km2", "centre_longitude", "centre_latitude",
        *[F.coalesce(f"{n}_count", F.lit(0)).cast("long").alias(f"{n}_count") for n in ("place", "city", "station")],
        F.coalesce("covered_km2", F.lit(0.0)).alias("covered_km2"))
