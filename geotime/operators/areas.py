"""Area analysis: places, density and station coverage per square of a degree grid or per equal-area cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotime.operators.features import CITY_TYPES, located_places, station_locations
from geotime.operators.proximity import within_distance_pairs

#: Squares per degree.
SQUARES = 8
REPORT_RADII_KM = (0.5, 1.0, 2.0, 5.0)


def counted_points(features: DataFrame) -> DataFrame:
    """Position of every place and station, with a 1 for what it counts as: place, city, station."""
    city = F.coalesce(F.col("type").isin(list(CITY_TYPES)), F.lit(False)).cast("int")
    places = located_places(features).select("longitude", "latitude", F.lit(1).alias("_place"), city.alias("_city"), F.lit(0).alias("_station"))
    return places.unionByName(station_locations(features, drop_null=True).select(
        "longitude", "latitude", F.lit(0).alias("_place"), F.lit(0).alias("_city"), F.lit(1).alias("_station")))


def density_class(count: Column, most: Column, low_pct: float = 20, high_pct: float = 50) -> Column:
    """High, Medium or Low by the share of the greatest count; NULL for a count of 0."""
    return (F.when(count == 0, F.lit(None)).when(count >= most * (high_pct / 100.0), "High")
            .when(count >= most * (low_pct / 100.0), "Medium").otherwise("Low"))


def area_service_map(features: DataFrame, radii_km: Sequence[float] = REPORT_RADII_KM,
                     low_pct: float = 20, high_pct: float = 50) -> DataFrame:
    """One row per square that holds a place or a station.

    ``density_category`` compares a square's cities and towns with the busiest
    square. ``covered_km`` is the smallest of ``radii_km`` within which a station,
    of any square, lies from the square's centre.
    """
    points = counted_points(features)
    lon = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    squares = points.groupBy(
        F.floor(lon * SQUARES).cast("int").alias("cell_x"),
        F.least(F.floor(F.col("latitude") * SQUARES), F.lit(90 * SQUARES - 1)).cast("int").alias("cell_y")).agg(
        F.sum("_place").alias("place_count"), F.sum("_city").alias("city_count"), F.sum("_station").alias("station_count"))

    centres = squares.select("cell_x", "cell_y", ((F.col("cell_x") + 0.5) / SQUARES).alias("_lon"), ((F.col("cell_y") + 0.5) / SQUARES).alias("_lat"))
    # Coverage only asks whether a station is near: equal positions count once.
    positions = points.where("_station = 1").select("longitude", "latitude").distinct()
    nearest = within_distance_pairs(positions, centres, max(radii_km) * 1000, right_lon="_lon", right_lat="_lat").groupBy(
        "cell_x", "cell_y").agg(F.min("distance_m").alias("_nearest"))
    covered = F.array_min(F.array(*[F.when(F.col("_nearest") <= r * 1000, float(r)) for r in radii_km]))

    busiest = squares.agg(F.max("city_count").cast("double").alias("_most"))  # one row
    category = density_class(F.col("city_count"), F.col("_most"), low_pct, high_pct)
    return (squares.join(nearest, ["cell_x", "cell_y"], "left").crossJoin(F.broadcast(busiest))
            .select("cell_x", "cell_y", "place_count", "city_count", "station_count",
                    category.alias("density_category"), covered.alias("covered_km")))


def density_by_level(features: DataFrame, min_level: int = 7, max_level: int = 14) -> DataFrame:
    """Places, towns and stations per equal-area cell at every level, with the cell's density class there.

    Level n has 2^(n+1) columns of equal longitude and 2^n rows of equal height along the
    axis, which cut a sphere into equal areas. Halving a cell's numbers gives the cell that holds
    it one level up. So the points are counted once, in the smallest cells.
    """
    lon = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    row = F.floor((F.sin(F.radians("latitude")) + 1) / 2 * 2**max_level)
    smallest = counted_points(features).groupBy(
        F.least(F.floor((lon + 180) / 360 * 2**(max_level + 1)), F.lit(2**(max_level + 1) - 1)).cast("int").alias("x"),
        F.least(row, F.lit(2**max_level - 1)).cast("int").alias("y")).agg(
        F.sum("_place").alias("place_count"), F.sum("_city").alias("city_count"), F.sum("_station").alias("station_count"))
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright("x", max_level - n).alias("cell_x"), F.shiftright("y", max_level - n).alias("cell_y"))
                                 for n in range(min_level, max_level + 1)]))
    counts = [F.sum(c).alias(c) for c in ("place_count", "city_count", "station_count")]
    cells = smallest.withColumn("_cell", levels).groupBy("_cell.level", "_cell.cell_x", "_cell.cell_y").agg(*counts)
    busiest = cells.groupBy("level").agg(F.max("city_count").cast("double").alias("_most"))  # one row a level
    return cells.join(F.broadcast(busiest), "level").select(
        "level", "cell_x", "cell_y", "place_count", "city_count", "station_count",
        density_class(F.col("city_count"), F.col("_most")).alias("density_category"))
