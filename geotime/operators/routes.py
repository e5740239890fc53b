"""Route planning for many trips at once: clean picks, choose stops, order them.

Trips are independent, so every step partitions by ``trip_id``. Exact routes
(2 to 8 stops) score all visiting orders of a trip in NumPy inside an
Arrow-batched ``mapInPandas``; one permutation table per stop count is built
once per Python worker. Larger trips get a nearest-neighbour order.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotime.functions.spherical import ST_RADIUS_KM, st_distance_km

MAX_EXACT_STOPS = 8
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trimmed(c):
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def parse_coordinate(c):
    """Decimal text (point as mark, optional sign and exponent) to a finite double, else NULL."""
    t = _trimmed(c)
    d = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < float("inf")), d)


def clean_pick_coordinates(picks: DataFrame) -> DataFrame:
    """Picks with usable positions: both coordinates parse and lie on the globe."""
    lon, lat = parse_coordinate("longitude"), parse_coordinate("latitude")
    out = picks.withColumns({"longitude": lon, "latitude": lat})
    out = out.filter(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))
    return out.select("pick_id", "trip_id", "pick_order", "osm_id", "name", "type", "longitude", "latitude")


def normalize_pick_records(picks: DataFrame) -> DataFrame:
    """Display records of plain strings: '' for missing text, six-decimal coordinates."""
    def coord(c):
        d = parse_coordinate(c)
        # format_string writes a NULL argument as the text 'null', so test for it first.
        return F.when(d.isNotNull(), F.format_string("%.6f", d)).otherwise(F.lit(""))

    return picks.select(
        "pick_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("osm_id", "name", "type")],
        coord("longitude").alias("longitude"), coord("latitude").alias("latitude"))


#: Names that map layers give to each field of a clicked object; the first one present counts.
CLICK_KEYS = {"osm_id": ("OSM_ID", "osm_id"), "name": ("NAME", "name"), "type": ("TYPE", "type"),
              "longitude": ("LONGITUDE", "longitude", "lon"), "latitude": ("LATITUDE", "latitude", "lat")}


def normalize_click_records(clicks: DataFrame) -> DataFrame:
    """Clicked map objects (``pick_id``, JSON text ``record``) as uniform records of plain strings.

    Missing and null values are ''. Coordinates that are numbers get six decimals;
    those that are text stay as they are.
    """
    rows = clicks.withColumns({"_v": F.try_parse_json("record"), "_keys": F.json_object_keys("record")})

    def value(field: str, key: str):
        text = F.try_variant_get("_v", f"$.{key}", "string")
        if field not in ("longitude", "latitude"):
            return text
        kind = F.schema_of_variant(F.try_variant_get("_v", f"$.{key}", "variant"))
        number = F.format_string("%.6f", F.try_variant_get("_v", f"$.{key}", "double"))
        return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), number).otherwise(text)

    def first_present(field: str):
        keys = [(F.array_contains("_keys", key), value(field, key)) for key in CLICK_KEYS[field]]
        found = F.when(*keys[0])
        for present, text in keys[1:]:
            found = found.when(present, text)
        return F.coalesce(found, F.lit("")).alias(field)

    return rows.select("pick_id", *map(first_present, CLICK_KEYS))


def select_trip_stops(clean: DataFrame, cap: int | None = MAX_EXACT_STOPS) -> DataFrame:
    """First pick of each place per trip, in click order, at most ``cap`` (None: all).

    Repeats collapse with a partial aggregate per (trip, place); the per-trip
    ranking uses a group limit that Spark applies before and after its shuffle.
    """
    first = clean.groupBy("trip_id", "osm_id").agg(
        F.min_by(F.struct("pick_order", "pick_id", "name", "longitude", "latitude"), F.col("pick_order")).alias("p"))
    w = Window.partitionBy("trip_id").orderBy(F.col("p.pick_order"))
    ranked = first.withColumn("_r", F.row_number().over(w))
    if cap is not None:
        ranked = ranked.filter(F.col("_r") <= cap)
    return ranked.select("trip_id", (F.col("_r") - 1).cast("int").alias("stop_index"), F.col("p.pick_id"),
                         "osm_id", F.col("p.name"), F.col("p.longitude"), F.col("p.latitude"))


def trip_distance_matrix(stops: DataFrame) -> DataFrame:
    """All ordered stop pairs (i, j) per trip with great-circle km; 0 on the diagonal.

    Each pair's distance is computed from the lower to the higher index, so
    (i, j) and (j, i) are bit-for-bit equal. The pair count per trip is the
    squared stop count, bounded by the stop cap.
    """
    a = stops.select("trip_id", F.col("stop_index").alias("i"), F.col("longitude").alias("lon_i"),
                     F.col("latitude").alias("lat_i"))
    b = stops.select("trip_id", F.col("stop_index").alias("j"), F.col("longitude").alias("lon_j"),
                     F.col("latitude").alias("lat_j"))
    pairs = a.join(b, "trip_id")
    lo = F.col("i") <= F.col("j")
    d = st_distance_km(lon1=F.when(lo, F.col("lon_i")).otherwise(F.col("lon_j")),
                       lat1=F.when(lo, F.col("lat_i")).otherwise(F.col("lat_j")),
                       lon2=F.when(lo, F.col("lon_j")).otherwise(F.col("lon_i")),
                       lat2=F.when(lo, F.col("lat_j")).otherwise(F.col("lat_i")))
    return pairs.select("trip_id", "i", "j", F.when(F.col("i") == F.col("j"), F.lit(0.0)).otherwise(d)
                        .alias("distance_km"))


_PERMUTATIONS: dict[int, np.ndarray] = {}


def _permutations(n: int) -> np.ndarray:
    """All orders of ``range(n)`` in lexicographic order, shape (n!, n), built once per worker."""
    if n not in _PERMUTATIONS:
        _PERMUTATIONS[n] = np.array(list(itertools.permutations(range(n))), dtype=np.int8)
    return _PERMUTATIONS[n]


def best_order(dist_mm: np.ndarray) -> tuple[np.ndarray, int]:
    """Shortest open path through all stops: (order, length in mm).

    Ties go to the lexicographically smallest order: permutations are scored in
    lexicographic order and ``argmin`` keeps the first minimum.
    """
    n = dist_mm.shape[0]
    perms = _permutations(n)
    cost = np.zeros(perms.shape[0], dtype=np.int64)
    for k in range(n - 1):
        cost += dist_mm[perms[:, k], perms[:, k + 1]]
    best = int(np.argmin(cost))
    return perms[best].astype(np.int64), int(cost[best])


def _score_trips(batches):
    for pdf in batches:
        rows = []
        for trip_id, osm_ids, flat in zip(pdf["trip_id"], pdf["osm_ids"], pdf["dist"]):
            km = np.asarray(flat, dtype=float).reshape(len(osm_ids), -1)
            mm = np.floor(km * 1e6 + 0.5).astype(np.int64)
            order, length = best_order(mm)
            for seq, stop in enumerate(order, start=1):
                rows.append((trip_id, seq, int(stop), osm_ids[stop], length / 1e6))
        yield pd.DataFrame(rows, columns=["trip_id", "seq", "stop_index", "osm_id", "total_km"]).astype(
            {"trip_id": "int64", "seq": "int32", "stop_index": "int32", "total_km": "float64"})


def best_routes(stops: DataFrame) -> DataFrame:
    """Exact shortest open route of every trip with 2 to 8 stops.

    Leg lengths are ``distance_km`` rounded to whole millimetres; ``total_km``
    is their sum. One row per trip and visit (``seq`` from 1). Trips are grouped
    once; a trip with more stops is known by its ninth, so no group is larger.
    """
    trips = stops.where(F.col("stop_index") <= MAX_EXACT_STOPS).groupBy("trip_id").agg(
        F.array_sort(F.collect_list(F.struct("stop_index", "longitude", "latitude", "osm_id"))).alias("s"))

    def km(a, b):
        # From the lower to the higher index, so that both directions are bit-for-bit equal.
        first = a["stop_index"] < b["stop_index"]
        ends = {f"{name}{k}": F.when(first, x[column]).otherwise(y[column])
                for k, x, y in ((1, a, b), (2, b, a)) for name, column in (("lon", "longitude"), ("lat", "latitude"))}
        return F.when(a["stop_index"] == b["stop_index"], 0.0).otherwise(st_distance_km(**ends))

    matrix = F.flatten(F.transform("s", lambda a: F.transform("s", lambda b: km(a, b))))
    sized = trips.where(F.size("s").between(2, MAX_EXACT_STOPS)).select("trip_id", F.col("s.osm_id").alias("osm_ids"), matrix.alias("dist"))
    return sized.mapInPandas(_score_trips, "trip_id long, seq int, stop_index int, osm_id string, total_km double")


def _haversine_np(lon1, lat1, lon2, lat2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dlat, dlon = p2 - p1, np.radians(lon2) - np.radians(lon1)
    a = np.sin(dlat / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlon / 2) ** 2
    return 2 * np.arcsin(np.sqrt(np.minimum(a, 1.0))) * ST_RADIUS_KM


def greedy_order(lon: np.ndarray, lat: np.ndarray) -> tuple[list[int], float]:
    """Nearest-neighbour order from stop 0 (ties to the lower index) and its length in km."""
    n = lon.shape[0]
    visited = np.zeros(n, dtype=bool)
    order, total, cur = [0], 0.0, 0
    visited[0] = True
    for _ in range(n - 1):
        d = _haversine_np(lon[cur], lat[cur], lon, lat)
        d[visited] = np.inf
        nxt = int(np.argmin(d))
        total += float(d[nxt])
        visited[nxt] = True
        order.append(nxt)
        cur = nxt
    return order, total


def _greedy_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("stop_index")
    order, total = greedy_order(pdf["longitude"].to_numpy(float), pdf["latitude"].to_numpy(float))
    idx = pdf["stop_index"].to_numpy()[order]
    osm = pdf["osm_id"].to_numpy()[order]
    return pd.DataFrame({"trip_id": pdf["trip_id"].iloc[0], "seq": np.arange(1, len(order) + 1, dtype=np.int32),
                         "stop_index": idx.astype(np.int32), "osm_id": osm, "total_km": total})


def greedy_routes(stops_all: DataFrame, min_stops: int = MAX_EXACT_STOPS + 1) -> DataFrame:
    """Nearest-neighbour visiting order of every trip with at least ``min_stops`` stops."""
    sizes = stops_all.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_stops)
    big = stops_all.join(sizes.select("trip_id"), "trip_id", "left_semi").select(
        "trip_id", "stop_index", "osm_id", "longitude", "latitude")
    return big.groupBy("trip_id").applyInPandas(
        _greedy_group, "trip_id long, seq int, stop_index int, osm_id string, total_km double")


def route_legs(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Consecutive legs of each route with both ends' positions and great-circle km."""
    pos = stops.select("trip_id", "stop_index", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    r = routes.join(pos, ["trip_id", "stop_index"])
    w = Window.partitionBy("trip_id").orderBy("seq")
    legs = r.withColumns({"to_seq": F.lead("seq").over(w), "to_osm_id": F.lead("osm_id").over(w),
                          "to_lon": F.lead("lon").over(w), "to_lat": F.lead("lat").over(w)})
    legs = legs.filter(F.col("to_seq").isNotNull())
    return legs.select(
        "trip_id", F.col("seq").cast("int").alias("leg"), F.col("osm_id").alias("from_osm_id"), "to_osm_id",
        F.col("lon").alias("from_longitude"), F.col("lat").alias("from_latitude"),
        F.col("to_lon").alias("to_longitude"), F.col("to_lat").alias("to_latitude"),
        st_distance_km(lon1="lon", lat1="lat", lon2="to_lon", lat2="to_lat").alias("leg_km"))
