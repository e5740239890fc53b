"""Whole routing job: raw picks to a stored visiting order per trip.

Trips with 2 to 8 distinct valid stops get the exact shortest open route,
larger trips the nearest-neighbour order, and trips below two stops are
reported without a route. Routes are written as a new version of a keyed
table (see :mod:`geotime.plans.versioned`), so a rerun replaces the earlier
routes of the same trips and leaves other trips' routes in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.operators import routes
from geotime.plans.versioned import next_version, read_latest_by_agg, write_version
from geotime.session import written


def plan_trip_routes(picks: DataFrame, target: str, version: int | None = None) -> DataFrame:
    """Route every trip of ``picks`` into ``target/routes``; return one summary row per trip.

    Summary: ``trip_id, stops`` (distinct valid stops), ``method`` ('exact',
    'greedy' or NULL below two stops), ``total_km`` and ``rejected_picks``
    (picks dropped for unusable coordinates). A trip without a route has one row
    without stops in ``target/routes``.
    """
    spark = picks.sparkSession
    version = next_version() if version is None else version
    clean = routes.clean_pick_coordinates(picks)
    stops = written(routes.select_trip_stops(clean, cap=None), "stops")
    counts = stops.groupBy("trip_id").agg(F.count(F.lit(1)).cast("int").alias("stops"))
    exact = routes.best_routes(stops).withColumn("method", F.lit("exact"))
    greedy = routes.greedy_routes(stops).withColumn("method", F.lit("greedy"))
    # A trip without a route is stored too, so that it replaces the route of an earlier run.
    unrouted = picks.select("trip_id").distinct().join(counts.filter("stops >= 2"), "trip_id", "left_anti")
    routed = exact.unionByName(greedy).unionByName(unrouted, allowMissingColumns=True)
    write_version(routed, os.path.join(target, "routes"), version)
    stored = read_latest_by_agg(spark, os.path.join(target, "routes"), ["trip_id"])
    stored = stored.filter(F.col("_version") == version)
    per_route = stored.groupBy("trip_id").agg(F.first("method").alias("method"), F.first("total_km").alias("total_km"))
    trips = picks.select("trip_id").distinct()
    rejected = picks.join(clean.select("pick_id"), "pick_id", "left_anti").groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("rejected_picks"))
    return (trips.join(counts, "trip_id", "left").join(per_route, "trip_id", "left")
               .join(rejected, "trip_id", "left")
               .select("trip_id", F.coalesce("stops", F.lit(0)).cast("int").alias("stops"),
                       F.when(F.coalesce("stops", F.lit(0)) >= 2, F.col("method")).alias("method"),
                       F.when(F.coalesce("stops", F.lit(0)) >= 2, F.col("total_km")).alias("total_km"),
                       F.coalesce("rejected_picks", F.lit(0)).cast("bigint").alias("rejected_picks")))
