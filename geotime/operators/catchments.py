"""Whom each station serves: the places nearer to it than to any other station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.functions.spherical import ST_RADIUS_M, st_distance_m, unit_vector
from geotime.operators.lines import CUBE_M, near_cubes
from geotime.session import written


def once_per_object(features: DataFrame) -> DataFrame:
    """Rows with one non-NULL osm_id are one object, kept as the row of the smallest line_id."""
    row = F.struct(*features.columns)
    known = features.where("osm_id is not null").groupBy("osm_id").agg(F.min_by(row, "line_id").alias("row")).select("row.*")
    return known.unionByName(features.where("osm_id is null"))


def nearest_targets(places: DataFrame, targets: DataFrame) -> DataFrame:
    """The nearest target of every distinct position of ``places``, any distance away.

    Both sides have longitude and latitude, ``targets`` also line_id. Returns longitude, latitude,
    ``distance_m`` rounded to 3 decimals and ``line_id``; the smallest one wins among equal distances.
    """
    position = ["longitude", "latitude"]
    spots = targets.groupBy(*position).agg(F.min("line_id").alias("line_id")).select(
        F.col("longitude").alias("t_lon"), F.col("latitude").alias("t_lat"), "line_id",
        *[F.floor(part * ST_RADIUS_M / CUBE_M).cast("int").alias(f"c{axis}") for axis, part in zip("xyz", unit_vector(*position), strict=True)])
    spots = written(spots, "targets")
    points = places.select(*position).distinct().select(
        F.struct(*position).alias("point_id"), *[part.alias(f"p{axis}") for axis, part in zip("xyz", unit_vector(*position), strict=True)])
    near = near_cubes(points, spots.select("cx", "cy", "cz").distinct()).join(spots, ["cx", "cy", "cz"])
    away = F.round(st_distance_m(lon1="point_id.longitude", lat1="point_id.latitude", lon2="t_lon", lat2="t_lat"), 3)
    best = near.groupBy("point_id").agg(F.min(F.struct(away.alias("distance_m"), "line_id")).alias("best"))
    return best.select("point_id.*", "best.*")


def station_catchments(stations: DataFrame, places: DataFrame) -> DataFrame:
    """Per station: number of places nearest to it, their population, and their mean and greatest distance.

    Both sides have line_id, osm_id, longitude and latitude; stations also name, places also
    population. Rows without a position are left out, and repeated exports of an object count once.
    Stations without places stay, with zero places.
    """
    located = "longitude is not null and latitude is not null"
    stations = written(once_per_object(stations.where(located).select("line_id", "osm_id", "name", "longitude", "latitude")), "stations")
    places = once_per_object(places.where(located).select("line_id", "osm_id", "population", "longitude", "latitude"))
    # Places at one position share their station, so only their sums are joined.
    towns = written(places.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("places"), F.sum("population").alias("people")), "towns")
    served = towns.join(nearest_targets(towns, stations), ["longitude", "latitude"]).groupBy("line_id").agg(
        F.sum("places").alias("place_count"), F.sum("people").alias("population"),
        (F.sum(F.col("places") * F.col("distance_m")) / F.sum("places")).alias("mean_distance_m"), F.max("distance_m").alias("max_distance_m"))
    return stations.join(served, "line_id", "left").select(
        F.col("line_id").alias("station_line_id"), F.col("osm_id").alias("station_osm_id"), F.col("name").alias("station_name"),
        F.coalesce("place_count", F.lit(0)).cast("long").alias("place_count"),
        F.coalesce("population", F.lit(0)).cast("decimal(38,0)").alias("population"), "mean_distance_m", "max_distance_m")
