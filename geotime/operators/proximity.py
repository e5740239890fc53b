"""Radius and nearest-neighbour joins between point tables, without all-pairs work.

Points become Earth-centred coordinates in metres and fall into cubes whose
side is the search radius. A chord is never longer than its arc, so two points
within the radius along the sphere lie in the same or adjacent cubes. One side
is replicated to its 27 neighbouring cubes, the sides are equi-joined on the
cube, and the exact great-circle distance filters the candidates. Poles and
the antimeridian need no special case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotime.functions.spherical import ST_RADIUS_M, distance_columns, st_distance_m
from geotime.operators.ranking import top_k_per_group
from geotime.session import shared_dir

MIN_CUBE_M = 1.0
HALF_GLOBE_M = math.pi * ST_RADIUS_M

#: Side in degrees of the squares that far probes search first.
FAR_SQUARE = 2.0

#: Sides of the squares within them that are searched next. Each side divides the one before.
FINER_SQUARES = (0.25, 0.03125)


def _offsets():
    """The 27 cube offsets (-1..1 on each axis) as an array column."""
    return F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dz"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])


def _cubes(df: DataFrame, lon: str, lat: str, side: float) -> DataFrame:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    x = F.cos(phi) * F.cos(lam) * ST_RADIUS_M
    y = F.cos(phi) * F.sin(lam) * ST_RADIUS_M
    z = F.sin(phi) * ST_RADIUS_M
    return df.withColumns({"_cx": F.floor(x / side), "_cy": F.floor(y / side), "_cz": F.floor(z / side)})


def within_distance_pairs(left: DataFrame, right: DataFrame, radius_m: float, *,
                          left_lon: str = "longitude", left_lat: str = "latitude",
                          right_lon: str = "longitude", right_lat: str = "latitude",
                          distance_col: str = "distance_m") -> DataFrame:
    """Every (left, right) pair no farther apart than ``radius_m`` on the 6,371,010 m sphere.

    Column names of the two sides must not overlap (prefix them first). Rows
    with a NULL coordinate never pair. ``right`` is the side replicated to
    neighbouring cubes, so pass the smaller table there.
    """
    side = max(float(radius_m), MIN_CUBE_M)
    lpts = left.filter(F.col(left_lon).isNotNull() & F.col(left_lat).isNotNull())
    rpts = right.filter(F.col(right_lon).isNotNull() & F.col(right_lat).isNotNull())
    lc = _cubes(lpts, left_lon, left_lat, side)
    rc = _cubes(rpts, right_lon, right_lat, side).withColumn("_o", F.explode(_offsets())).withColumns({
        "_cx": F.col("_cx") + F.col("_o.dx"), "_cy": F.col("_cy") + F.col("_o.dy"),
        "_cz": F.col("_cz") + F.col("_o.dz")}).drop("_o")
    pairs = lc.join(rc, ["_cx", "_cy", "_cz"], "inner").drop("_cx", "_cy", "_cz")
    dist = st_distance_m(lon1=F.col(left_lon), lat1=F.col(left_lat), lon2=F.col(right_lon), lat2=F.col(right_lat))
    return pairs.withColumn(distance_col, dist).filter(F.col(distance_col) <= F.lit(float(radius_m)))


def within_distance_join(left: DataFrame, right: DataFrame, radius_m: float, how: str = "inner", *,
                         left_key: str = "line_id", **kw) -> DataFrame:
    """Radius join: ``inner`` gives pairs; ``left_semi``/``left_anti`` keep or drop left rows."""
    if how == "inner":
        return within_distance_pairs(left, right, radius_m, **kw)
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hits = within_distance_pairs(left, right, radius_m, **kw).select(left_key).distinct()
    return left.join(hits, left_key, how)


def nearest_to_point(targets: DataFrame, lon: float, lat: float, top_n: int = 5) -> DataFrame:
    """The ``top_n`` targets nearest to one point, both distances side by side.

    Ordered by the rounded ``st_distance_km``, then ``osm_id`` (NULL last), then
    ``line_id``; ``rank`` starts at 1. A top-k report, so the limit is the feature.
    """
    scored = targets.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).withColumns(
        distance_columns(lon1=F.lit(lon), lat1=F.lit(lat), lon2="longitude", lat2="latitude"))
    order = [F.col("st_distance_km").asc(), F.col("osm_id").asc_nulls_last(), F.col("line_id").asc()]
    top = scored.orderBy(*order).limit(top_n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def _square(side: float) -> Column:
    """Number of the longitude-latitude square of ``side`` degrees that holds a target."""
    return (F.floor((F.col("longitude") + 180) / side) * 100_000 + F.floor((F.col("latitude") + 90) / side)).cast("long")


def first_search_radius(targets: DataFrame, k: int, per_disc: int = 4) -> float:
    """A radius whose disc holds about ``per_disc * k`` targets at their mean density where they occur.

    Density is taken over the quarter-degree squares that hold a target, so a
    remote target adds one square and not the space between. One aggregate row
    reaches the driver.
    """
    side_m = math.radians(0.25) * ST_RADIUS_M
    squares = targets.groupBy(_square(0.25).alias("_square")).agg(
        F.count(F.lit(1)).alias("n"), (F.cos(F.radians(F.min("latitude"))) * side_m ** 2).alias("area"))
    total = squares.agg(F.sum("n").alias("n"), F.sum("area").alias("area")).first()
    if not total["n"]:
        return HALF_GLOBE_M
    return min(max(math.sqrt(per_disc * k * total["area"] / (math.pi * total["n"])), 1000.0), HALF_GLOBE_M)


def _square_middle(square: Column, side: float) -> tuple[Column, Column]:
    """Longitude and latitude of the middle of a square numbered by :func:`_square`."""
    return (F.floor(square / 100_000) + 0.5) * side - 180, (square % 100_000 + 0.5) * side - 90


def _square_slack(side: float) -> float:
    """How much farther than a bound the middle of a needed square can lie.

    No target is farther from the middle of its square than one side; two metres cover rounded distances.
    """
    return 2 * math.radians(side) * ST_RADIUS_M + 2


def _narrowed(near: DataFrame, targets: DataFrame, k: int, side: float, finer: float) -> DataFrame:
    """``near``, probes with the squares they search, for the squares of side ``finer`` within those.

    Only those remain that can hold one of the ``k`` nearest targets of the probe.
    """
    counted = targets.groupBy(_square(side).alias("_square"), _square(finer).alias("_finer")).agg(F.count(F.lit(1)).alias("_n"))
    lon, lat = _square_middle(F.col("_finer"), finer)
    # Every probe has many squares: a merge join, as these are too many rows to broadcast.
    pairs = near.hint("merge").join(counted, "_square").withColumn("_far", st_distance_m(lon1=F.col("p_lon"), lat1=F.col("p_lat"), lon2=lon, lat2=lat))
    found = pairs.withColumn("_found", F.sum("_n").over(Window.partitionBy("_probe").orderBy("_far", "_finer")))
    bound = F.min(F.when(F.col("_found") >= k, F.col("_far"))).over(Window.partitionBy("_probe"))
    kept = found.withColumn("_bound", bound).where(F.col("_bound").isNull() | (F.col("_far") <= F.col("_bound") + _square_slack(finer)))
    return kept.withColumn("_square", F.col("_finer")).drop("_finer", "_n", "_far", "_found", "_bound")


def _candidates_by_square(probes: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Pairs that hold the ``k`` nearest targets of each probe, however far away they are.

    Targets are counted per square of ``FAR_SQUARE`` degrees: 16,471 squares at
    most, whatever the number of targets. The nearest squares with ``k`` targets
    bound a probe's distance to its k-th target, and only the squares within that
    bound are searched. Smaller squares within them narrow the bound before any
    target is joined, so that a remote probe does not meet all targets of a region.
    """
    squares = targets.groupBy(_square(FAR_SQUARE).alias("square")).agg(F.count(F.lit(1)).alias("n"))
    lon, lat = _square_middle(F.col("square"), FAR_SQUARE)
    counted = squares.agg(F.collect_list(F.struct("square", "n", lon.alias("lon"), lat.alias("lat"))))
    by_distance = F.array_sort(F.transform("_counted", lambda c: F.struct(
        st_distance_m(lon1=F.col("p_lon"), lat1=F.col("p_lat"), lon2=c["lon"], lat2=c["lat"]).alias("far"),
        c["square"].alias("square"), c["n"].alias("n"))))
    ranked = probes.withColumn("_counted", counted.scalar()).withColumn("_squares", by_distance).drop("_counted")
    enough = F.aggregate("_squares", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("far")), lambda found, c: F.when(
        found["n"] >= k, found).otherwise(F.struct((found["n"] + c["n"]).alias("n"), c["far"].alias("far"))))
    near = (ranked.withColumn("_bound", enough["far"] + _square_slack(FAR_SQUARE))
            .withColumn("_near", F.explode(F.filter("_squares", lambda c: c["far"] <= F.col("_bound"))))
            .withColumn("_square", F.col("_near.square")).drop("_squares", "_bound", "_near"))
    side = FAR_SQUARE
    for finer in FINER_SQUARES:
        near, side = _narrowed(near, targets, k, side, finer), finer
    return near.hint("merge").join(targets.withColumn("_square", _square(side)), "_square").drop("_square", "_probe")


def nearest_join(probes: DataFrame, targets: DataFrame, k: int = 5, *, probe_key: str = "request_id") -> DataFrame:
    """The ``k`` nearest targets of every probe, with both distance measures.

    First, probes are joined to the targets within a radius, which doubles twice, up to
    one that holds about four times ``k`` of them at their mean density. A probe is
    finished if its k-th candidate is more than 1 m inside the radius (the metre covers
    the rounded sort key), so those in crowded places meet few targets. The others take
    their candidates from the nearest squares that hold enough targets. No step compares a probe with all targets.

    ``probes`` have ``probe_key, p_lon, p_lat``; ``targets`` have ``line_id,
    osm_id, name, longitude, latitude``. Ties follow :func:`nearest_to_point`.
    """
    shared_dir(probes.sparkSession)
    order = [F.col("st_distance_km").asc(), F.col("osm_id").asc_nulls_last(), F.col("line_id").asc()]
    # Both steps read both sides: compute them once.
    targets = targets.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).checkpoint()
    probes = probes.filter(F.col("p_lon").isNotNull() & F.col("p_lat").isNotNull()).withColumn("_probe", F.monotonically_increasing_id()).checkpoint()

    def ranked(pairs: DataFrame) -> DataFrame:
        scored = pairs.withColumns(distance_columns(lon1="p_lon", lat1="p_lat", lon2="longitude", lat2="latitude"))
        return top_k_per_group(scored, [probe_key], order, k, split_on="line_id")

    widest, left, out = first_search_radius(targets, k), probes, None
    for radius in (widest / 4, widest / 2, widest):
        # A merge join, as the targets' copies in neighbouring cubes are too many rows to broadcast.
        close = ranked(within_distance_pairs(left.drop("_probe"), targets.hint("merge"), radius, left_lon="p_lon", left_lat="p_lat")).checkpoint()
        done = (close.groupBy(probe_key).agg(F.count(F.lit(1)).alias("_n"), F.max("distance_m").alias("_far"))
                .filter((F.col("_n") >= k) & (F.col("_far") <= radius - 1.0)).select(probe_key))
        found = close.drop("distance_m").join(done, probe_key, "left_semi")
        out = out.unionByName(found) if out else found
        left = left.join(done, probe_key, "left_anti").checkpoint()
    out = out.unionByName(ranked(_candidates_by_square(left, targets, k)))
    return out.withColumn("rank", F.col("rank").cast("int"))
