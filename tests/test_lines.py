"""Nearest lines, their stations' order, and equal-area density, against brute force."""

from __future__ import annotations

import math
import random

import numpy as np

from geotime.operators.areas import density_by_level
from geotime.operators.lines import nearest_lines, station_links, station_sequence

RADIUS = 6_371_010.0
LINES = ("line_id long, osm_id string, name string, type string, geo_kind string, "
         "geometry struct<parts: array<array<array<struct<lon: double, lat: double>>>>>")
FEATURES = "layer string, type string, name string, osm_id string, longitude double, latitude double"


def _unit(lon, lat):
    lon, lat = math.radians(lon), math.radians(lat)
    return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])


def _walk(parts, steps=4000):
    """Points along the arcs with their distance from the line's start, and the line's length."""
    places, at = [], 0.0
    for part in parts:
        for (lon1, lat1), (lon2, lat2) in zip(part, part[1:], strict=False):
            a, b = _unit(lon1, lat1), _unit(lon2, lat2)
            angle = 2 * math.asin(min(1.0, np.linalg.norm(b - a) / 2))
            for t in np.linspace(0, 1, steps):
                m = a if not angle else (a * math.sin((1 - t) * angle) + b * math.sin(t * angle)) / math.sin(angle)
                places.append((m, at + t * angle * RADIUS))
            at += angle * RADIUS
    return places, at


def _table(spark, lines):
    rows = [(i, str(i), "n", "rail", "LineString" if len(parts) == 1 else "MultiLineString",
             ([[[{"lon": x, "lat": y} for x, y in part]] for part in parts],)) for i, parts in lines]
    return spark.createDataFrame(rows, LINES)


def test_nearest_lines_equal_sampled_arcs(spark):
    rng = random.Random(4)
    lines = [(1, [[(179.9, 10.0), (-179.8, 10.3), (-179.7, 10.0)]]), (2, [[(0.0, 89.9), (170.0, 89.95)]]),
             (3, [[(9.0, 45.0), (9.02, 45.01), (9.02, 45.01), (9.05, 45.0)], [], [(9.1, 45.0), (9.2, 45.1)]]), (4, [[(9.0, 45.0), (9.02, 45.01), (9.05, 45.0)]]),
             (5, [[(-70.0, -50.0), (-20.0, -48.0)]])]
    points = [(9.01, 45.004), (9.01, 45.004), (9.12, 45.03), (180.0, 10.1), (-180.0, 9.0), (20.0, 90.0), (-45.0, -55.0), (100.0, -89.9), (-171.0, -45.0), (9.03, 45.02)]
    points += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(6)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(99, None, 1.0)], "n long, longitude double, latitude double")
    got = {r.n: r for r in nearest_lines(table, _table(spark, lines)).collect()}
    assert len(got) == len(points) + 1 and got[99].distance_m is None
    walks = {i: _walk(parts) for i, parts in lines}
    for n, p in enumerate(points):
        best = {i: min((2 * math.asin(min(1.0, np.linalg.norm(m - _unit(*p)) / 2)) * RADIUS, at) for m, at in places) for i, (places, _) in walks.items()}
        least = min(d for d, _ in best.values())
        r = got[n]
        # Sampled distances are a little too long: by half a step at most, far less from afar.
        step = max(length for _, length in walks.values()) / 4000
        assert r.distance_m <= least + 0.001 and least - r.distance_m < step
        assert best[r.nearest_line_id][0] - r.distance_m < step and r.nearest_line_id != 4
        assert abs(r.length_m - walks[r.nearest_line_id][1]) < 0.01 and -0.001 <= r.position_m <= r.length_m + 0.001
    assert nearest_lines(table, _table(spark, [])).where("nearest_line_id is null and distance_m is null").count() == len(points) + 1


def test_stations_in_travel_order(spark):
    line = [(9.0, 45.0), (9.1, 45.0), (9.1, 45.1)]
    stations = spark.createDataFrame([(1, "a", 9.1, 45.05), (2, "b", 9.02, 45.001), (3, "c", 9.08, 44.999), (4, "c", 9.08, 44.999), (5, "far", 10.0, 45.0)],
                                     "line_id long, osm_id string, longitude double, latitude double")

    def run(parts):
        return sorted(station_sequence(station_links(stations, _table(spark, [(7, parts)]))).collect(), key=lambda r: r.sequence)

    there, back = run([line]), run([line[::-1]])
    assert [r.station_line_id for r in there] == [2, 3, 4, 1] and [r.station_line_id for r in back] == [1, 3, 4, 2]
    assert there[1].next_gap_m == 0 and there[3].next_gap_m is None
    assert all(abs(r.next_gap_m - (s.position_m - r.position_m)) < 0.0011 for r, s in zip(there, there[1:], strict=False))
    reverse = {r.station_line_id: r for r in back}
    assert all(abs(r.position_m + reverse[r.station_line_id].position_m - r.railway_length_m) < 0.01 for r in there)
    # A gap between two parts adds nothing.
    gap = run([line[:2], [(9.1, 45.02), (9.1, 45.1)]])
    assert abs(there[0].railway_length_m - gap[0].railway_length_m - math.radians(0.02) * RADIUS) < 0.01


def test_density_levels_equal_counts_by_cell(spark):
    rng = random.Random(3)
    points = [("places", rng.choice(["city", "town", "hamlet", None]), rng.uniform(5, 15), rng.uniform(40, 48)) for _ in range(200)]
    points += [("points", "station", 9.0, 45.0), ("places", "city", 180.0, 90.0), ("places", "city", -180.0, 89.9999), ("points", "station", 0.0, -90.0), ("points", "halt", 1.0, 1.0)]
    features = spark.createDataFrame([(layer, kind, "n", "1", x, y) for layer, kind, x, y in points], FEATURES)
    got = {(r.level, r.cell_x, r.cell_y): tuple(r)[3:] for r in density_by_level(features, 3, 9).collect()}
    want: dict = {}
    for layer, kind, x, y in points:
        if layer == "places" or kind == "station":
            for n in range(3, 10):
                cell = (n, math.floor(((-180 if x == 180 else x) + 180) / 360 * 2**(n + 1)), min(2**n - 1, math.floor((math.sin(math.radians(y)) + 1) / 2 * 2**n)))
                counts = want.setdefault(cell, [0, 0, 0])
                counts[0] += layer == "places"
                counts[1] += layer == "places" and kind in ("city", "town")
                counts[2] += kind == "station"
    most = {n: max(c[1] for (level, *_), c in want.items() if level == n) for n in range(3, 10)}
    assert got == {cell: (*c, None if not c[1] else "High" if c[1] >= most[cell[0]] / 2 else "Medium" if c[1] >= most[cell[0]] / 5 else "Low")
                   for cell, c in want.items()}
