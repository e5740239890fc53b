"""Distances, geohash, centroids, endpoints and GeoJSON export."""

from __future__ import annotations

import json
import math

import numpy as np

from geotime.functions.geohash import encode_arrays
from geotime.functions.spherical import haversine_km, st_distance_km
from geotime.operators import geometry as geom
from geotime.operators.features import curate_features
from tests.test_curation import SCHEMA

CITIES = [  # name, longitude, latitude, km from Rome on both spheres, 9-character geohash
    ("Roma", 12.482917, 41.893382, 0.000, 0.000, "sr2yk43y9"),
    ("Milano", 9.19, 45.4642, 477.165, 477.164, "u0nd9hebn"),
    ("Napoli", 14.2681, 40.8518, 188.682, 188.682, "sr60ksvdy"),
    ("Torino", 7.6869, 45.0703, 523.776, 523.775, "u0j2quv3t"),
    ("Firenze", 11.2558, 43.7696, 231.376, 231.375, "srb100h0r"),
    ("Venezia", 12.3155, 45.4408, 394.685, 394.684, "u20f80pzg"),
]


def test_recorded_distances(spark):
    df = spark.createDataFrame([(-121.8212, 36.8252, 13.4814, 52.5015)], "a double, b double, c double, d double")
    row = df.select(st_distance_km(lon1="a", lat1="b", lon2="c", lat2="d").alias("st"),
                    haversine_km(lon1="a", lat1="b", lon2="c", lat2="d").alias("hv")).first()
    assert abs(row.st - 9182.410992278) < 1e-8
    assert abs(row.hv - 9182.396579476) < 1e-8


def test_city_distances_and_geohash(spark):
    df = spark.createDataFrame([c[:3] for c in CITIES], "name string, longitude double, latitude double")
    out = geom.compare_distances(df, 12.482917, 41.893382).withColumn(
        "gh", geom.geohash("longitude", "latitude", 9)).collect()
    for row, city in zip(sorted(out, key=lambda r: r.name), sorted(CITIES)):
        assert (row.st_distance_km, row.haversine_km) == (city[3], city[4])
        assert row.gh == city[5]


def _bisect_geohash(lon, lat, n):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits = []
    for b in range(5 * n):
        axis = b % 2
        mid = (lo[axis] + hi[axis]) / 2
        v = lon if axis == 0 else lat
        if v >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    return "".join(alphabet[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def test_geohash_matches_scalar_bisection():
    rng = np.random.default_rng(7)
    lon = np.concatenate([rng.uniform(-180, 180, 500), [-180.0, 180.0, 0.0]])
    lat = np.concatenate([rng.uniform(-90, 90, 500), [-90.0, 90.0, 0.0]])
    codes = encode_arrays(lon, lat, 20)
    for i in range(len(lon)):
        assert bytes(codes[i]).decode() == _bisect_geohash(lon[i], lat[i], 20)


def _line_centroid(coords_list):
    sx = sy = sz = 0.0
    for coords in coords_list:
        uv = [(math.cos(math.radians(b)) * math.cos(math.radians(a)),
               math.cos(math.radians(b)) * math.sin(math.radians(a)), math.sin(math.radians(b))) for a, b in coords]
        for p, q in zip(uv, uv[1:]):
            cx, cy, cz = p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0]
            t = math.sqrt(cx * cx + cy * cy + cz * cz) / (1 + sum(x * y for x, y in zip(p, q)))
            sx, sy, sz = sx + (p[0] + q[0]) * t, sy + (p[1] + q[1]) * t, sz + (p[2] + q[2]) * t
    return math.degrees(math.atan2(sy, sx)), math.degrees(math.atan2(sz, math.hypot(sx, sy)))


def test_centroids_endpoints_and_geojson(spark):
    path = "stage://geo-landing/exports/2025-11-13/map/railways/part-000-00000.ndjson"
    line = [[10.0, 45.0], [11.0, 45.5], [12.0, 45.0]]
    multi = [[], [[179.5, 0.0], [-179.5, 0.0]], [[-179.0, 1.0], [-178.0, 1.0]], []]
    closed = [[1.0, 1.0], [2.0, 1.0], [1.0, 1.0]]
    rows = [(1, path, 1, json.dumps({"type": "Feature", "properties": {"osm_id": 1, "type": "rail"},
                                     "geometry": {"type": "LineString", "coordinates": line}})),
            (2, path, 2, json.dumps({"type": "Feature", "properties": {"osm_id": 2, "type": "rail"},
                                     "geometry": {"type": "MultiLineString", "coordinates": multi}})),
            (3, path, 3, json.dumps({"type": "Feature", "properties": {"osm_id": 3},
                                     "geometry": {"type": "LineString", "coordinates": closed}})),
            (4, path, 4, json.dumps({"type": "Feature", "properties": {"osm_id": 4},
                                     "geometry": {"type": "LineString", "coordinates": [[1, 2]]}}))]
    feats = curate_features(spark.createDataFrame(rows, SCHEMA))
    cents = {r.line_id: (r.longitude, r.latitude) for r in geom.feature_centroids(feats).collect()}
    for lid, coords in ((1, [line]), (2, [p for p in multi if p])):
        exp = _line_centroid(coords)
        assert abs(cents[lid][0] - exp[0]) < 1e-9 and abs(cents[lid][1] - exp[1]) < 1e-9
    assert abs(abs(cents[2][0]) - 180) < 1.5  # across the antimeridian, not near 0
    ends = {(r.line_id, r.end): (r.longitude, r.latitude) for r in geom.line_endpoints(feats).collect()}
    assert ends[(2, "start")] == (179.5, 0.0) and ends[(2, "end")] == (-178.0, 1.0)
    assert ends[(3, "start")] == ends[(3, "end")]
    assert (4, "start") not in ends
    exported = {r.line_id: r.geojson for r in geom.export_geojson(feats).collect()}
    assert json.loads(exported[2]) == {"type": "MultiLineString", "coordinates": multi}
    assert exported[4] is None
    coll = geom.feature_collections(geom.export_geojson(feats)).collect()
    by_type = {r.type: r for r in coll}
    assert by_type["rail"].feature_count == 2 and by_type[None].feature_count == 1
    doc = json.loads(by_type["rail"].collection)
    assert [f["properties"]["osm_id"] for f in doc["features"]] == ["1", "2"]


def test_wkt_points(spark):
    df = spark.createDataFrame([("POINT(12.5 41.9)",), ("point ( -1e1  2 )",), ("POINT(200 1)",),
                                ("POINT(1,5 2)",), ("LINESTRING(1 2, 3 4)",), (None,)], "w string")
    got = [(r.longitude, r.latitude) for r in geom.parse_wkt_points(df, "w").collect()]
    assert got == [(12.5, 41.9), (-10.0, 2.0), (None, None), (None, None), (None, None), (None, None)]
    strict = geom.parse_wkt_points(spark.createDataFrame([("POINT(12.5 41.9)",)], "w string"), "w",
                                  strict=True).collect()
    assert strict[0].longitude == 12.5
    bad = geom.parse_wkt_points(spark.createDataFrame([("POINT(x y)",)], "w string"), "w", strict=True)
    try:
        bad.collect()
        raised = False
    except Exception as exc:  # the strict parse must fail the job
        raised = "not a usable WKT point" in str(exc)
    assert raised
