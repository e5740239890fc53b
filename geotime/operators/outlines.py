"""Areas that stations serve: map squares within reach of a station, joined where they share an edge, with outlines.

Squares are cut along degrees, ``SQUARES`` to each. Only corners of an outline are kept: the places where one
or three of the four squares around belong to the area, or two that face each other.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotime.functions.spherical import ST_RADIUS_KM, central_angle
from geotime.operators.components import connected_components
from geotime.session import written

#: Squares per degree.
SQUARES = 64
_ROWS, _COLUMNS = 180 * SQUARES, 360 * SQUARES

#: Direction (east, north) in which an outline, the area on its left, leaves a corner; by the squares around it
#: that belong to the area: 1 north-east, 2 north-west, 4 south-west, 8 south-east.
_EAST, _NORTH, _WEST, _SOUTH = (1, 0), (0, 1), (-1, 0), (0, -1)
_LEAVES = {1: _EAST, 2: _NORTH, 4: _WEST, 8: _SOUTH, 14: _NORTH, 13: _WEST, 11: _SOUTH, 7: _EAST}


def touched_squares(stations: DataFrame, radius_km: float) -> DataFrame:
    """(cell_x, cell_y) of every square of which some point lies at most ``radius_km`` from a station (longitude, latitude)."""
    reach = radius_km / ST_RADIUS_KM
    lat, lon = F.radians("latitude"), F.col("longitude")
    wide = F.when(F.abs(lat) + reach < math.pi / 2, F.degrees(F.asin(F.least(F.lit(math.sin(reach)) / F.cos(lat), F.lit(1.0))))).otherwise(180.0)
    first, last = F.floor((lon - wide) * SQUARES) - 1, F.floor((lon + wide) * SQUARES) + 1
    low, high = (F.floor((F.col("latitude") + side) * SQUARES) for side in (-math.degrees(reach), math.degrees(reach)))
    near = (stations.select("longitude", "latitude").distinct()
            .withColumn("_x", F.explode(F.sequence(first, F.least(last, first + _COLUMNS - 1))))
            .withColumn("_y", F.explode(F.sequence(F.greatest(low - 1, F.lit(-_ROWS // 2)), F.least(high + 1, F.lit(_ROWS // 2 - 1))))))
    # The nearest place has the nearest longitude; on that meridian, the latitude closest to where the distance is least.
    at = F.greatest(F.least(lon, (F.col("_x") + 1) / SQUARES), F.col("_x") / SQUARES)
    best = F.degrees(F.atan2(F.sin(lat), F.cos(lat) * F.cos(F.radians(at - lon))))
    up = F.greatest(F.least(best, (F.col("_y") + 1) / SQUARES), F.col("_y") / SQUARES)
    near = near.where(central_angle(lon1="longitude", lat1="latitude", lon2=at, lat2=up) <= reach)
    x = F.pmod(F.col("_x") + _COLUMNS // 2, F.lit(_COLUMNS)) - _COLUMNS // 2
    return near.select(x.cast("int").alias("cell_x"), F.col("_y").cast("int").alias("cell_y")).distinct()


def with_area(squares: DataFrame) -> DataFrame:
    """``squares`` with ``area``, equal for squares that are linked by shared edges. Longitude 180 separates."""
    row = Window.partitionBy("cell_y").orderBy("cell_x")
    begins = F.when(F.col("cell_x") - F.lag("cell_x").over(row) == 1, F.lit(None)).otherwise(F.col("cell_x"))
    number = (F.col("cell_y") + _ROWS // 2).cast("long") * _COLUMNS + F.last(F.col("_begins"), True).over(row) + _COLUMNS // 2
    # Neighbours in a row are one node, so that long areas have few.
    runs = written(squares.withColumn("_begins", begins).withColumn("run", number).drop("_begins"), "squares")
    above = runs.select("cell_x", (F.col("cell_y") - 1).alias("cell_y"), F.col("run").alias("b"))
    areas = connected_components(runs.join(above, ["cell_x", "cell_y"]).select(F.col("run").alias("a"), "b"))
    return runs.join(areas.withColumnRenamed("node", "run"), "run", "left").select("cell_x", "cell_y", F.coalesce("component", "run").alias("area"))


def rings(corners: list[tuple[int, int, int]]) -> list[list[tuple[int, int]]]:
    """The closed outlines through ``corners`` (x, y, squares around): the outer one first and anticlockwise, holes clockwise."""
    around = {(x, y): squares for x, y, squares in corners}
    lines: dict = defaultdict(list)
    for x, y in sorted(around):
        lines["x", x].append((x, y))
        lines["y", y].append((x, y))
    following = {}
    for (axis, _), places in lines.items():
        ahead, back = (_NORTH, _SOUTH) if axis == "x" else (_EAST, _WEST)
        for a, b in zip(places, places[1:], strict=False):
            following[a, ahead], following[b, back] = b, a
    # Where two squares meet at a corner only, two outlines pass, each keeping to its side.
    todo = {(place, way) for place, squares in around.items()
            for way in ([_LEAVES[squares]] if squares in _LEAVES else [_EAST, _WEST] if squares == 5 else [_NORTH, _SOUTH])}
    found = []
    while todo:
        place, way = start = min(todo)
        ring = []
        while (place, way) in todo:
            todo.remove((place, way))
            ring.append(place)
            place = following[place, way]
            way = _LEAVES.get(around[place], (way[1], -way[0]))
        ring.append(start[0])
        found.append(ring)
    return sorted(found, key=lambda r: -sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(r, r[1:], strict=False)))


def _outline(corners: pd.Series) -> pd.Series:
    """GeoJSON Polygon of each area's corners, in degrees."""
    return pd.Series([json.dumps({"type": "Polygon", "coordinates": [[[x / SQUARES, y / SQUARES] for x, y in ring] for ring in rings(
        [(c["x"], c["y"], c["squares"]) for c in own])]}) for own in corners])


def served_areas(stations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Every connected area within ``radius_km`` of a station (longitude, latitude), with its outline.

    Returns cell_x and cell_y of its square with the smallest numbers, square_count,
    station_count (rows of ``stations`` in its squares) and outline, a GeoJSON Polygon. An
    outline's corners meet in one task, as they are one value of the result.
    """
    squares = written(with_area(touched_squares(stations, radius_km)), "areas")
    lon = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    held = stations.where("longitude is not null and latitude is not null").groupBy(
        F.floor(lon * SQUARES).cast("int").alias("cell_x"),
        F.least(F.floor(F.col("latitude") * SQUARES), F.lit(_ROWS // 2 - 1)).cast("int").alias("cell_y")).agg(F.count(F.lit(1)).alias("n"))
    counts = squares.join(held, ["cell_x", "cell_y"], "left").groupBy("area").agg(
        F.min(F.struct("cell_x", "cell_y")).alias("first"), F.count(F.lit(1)).alias("square_count"), F.coalesce(F.sum("n"), F.lit(0)).alias("station_count"))
    corner = F.explode(F.array(*[F.struct((F.col("cell_x") + dx).alias("x"), (F.col("cell_y") + dy).alias("y"), F.lit(side).alias("side"))
                                 for dx, dy, side in ((0, 0, 1), (1, 0, 2), (1, 1, 4), (0, 1, 8))]))
    corners = (squares.select("area", corner.alias("c")).groupBy("area", "c.x", "c.y").agg(F.sum("c.side").cast("int").alias("squares"))
               .where(~F.col("squares").isin(3, 6, 9, 12, 15)))
    outline = F.pandas_udf(_outline, "string")
    drawn = corners.groupBy("area").agg(F.collect_list(F.struct("x", "y", "squares")).alias("corners")).select("area", outline("corners").alias("outline"))
    return counts.join(drawn, "area").select("first.cell_x", "first.cell_y", "square_count", "station_count", "outline")
