"""Regions on the sphere against random points: area, centre, what is inside, and land near a station."""

from __future__ import annotations

import math

import numpy as np

from geotime.operators.regions import region_report, region_squares

R = 6371.01
FEATURES = "layer string, type string, name string, osm_id string, longitude double, latitude double"
REGIONS = "region_id long, parts array<array<array<struct<lon: double, lat: double>>>>"

#: Outer ring and holes. Rings run either way, cross the antimeridian, hold a pole or touch one.
SHAPES = {
    1: [[(9, 44), (12, 44.5), (11, 47), (9, 46)], [(10, 45), (10.5, 45), (10.5, 45.6)]],
    2: [[(9, 46), (11, 47), (12, 44.5), (9, 44), (9, 46)]],
    3: [[(178, -3), (-177, -2), (-178, 4), (179, 3)], [(179.5, 0), (-179.5, 0), (-179.6, 1), (179.6, 1)]],
    4: [[(0, 80), (90, 78), (180, 82), (-90, 79)]],
    5: [[(-90, -79), (180, -82), (90, -78), (0, -80)], [(0, -88), (120, -88), (-120, -88)]],
    6: [[(20, 90), (40, 85), (60, 85)]],
}


def _unit(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1)


def _within(ring, points):
    """Winding angle of the ring around each point, seen from the point: a full turn if it is inside, for rings below half a sphere."""
    corners = _unit(*np.array(ring, float).T)
    turn = np.zeros(len(points))
    for a, b in zip(corners, np.roll(corners, -1, 0), strict=True):
        u, v = (c - points * (points @ c)[:, None] for c in (a, b))
        turn += np.arctan2((np.cross(u, v) * points).sum(1), (u * v).sum(1))
    # The far side sees the ring the other way round; it lies beyond a quarter of the globe from the middle.
    return (np.abs(turn) > math.pi) & (points @ corners.sum(0) > 0)


def _inside(rings, points):
    held = _within(rings[0], points)
    for hole in rings[1:]:
        held &= ~_within(hole, points)
    return held


def test_reports_equal_random_points(spark):
    rng = np.random.default_rng(5)
    regions = [(i, [[[{"lon": float(x), "lat": float(y)} for x, y in ring] for ring in rings]]) for i, rings in SHAPES.items()]
    regions.append((7, [regions[0][1][0], regions[2][1][0]]))  # two polygons
    near = np.concatenate([np.array(ring, float)[rng.integers(0, len(ring), 150)] for rings in SHAPES.values() for ring in rings])
    near += rng.normal(0, 1.5, near.shape)
    near[:, 0] = (near[:, 0] + 180) % 360 - 180
    near = near[np.abs(near[:, 1]) <= 90]
    towns = [("places", ("city", "hamlet")[i % 2], "n", "1", float(x), float(y)) for i, (x, y) in enumerate(near)]
    stations = [(10.2, 45.3), (8.9, 45.0), (180.0, 2.0), (-179.9, 2.1), (0.0, 89.9), (50.0, -85.0), (30.0, 86.0), (0.0, 0.0), (11.0, 45.5), (11.0, 45.5)]
    rows = towns + [("points", "station", "s", "2", x, y) for x, y in stations]
    got = {r.region_id: r for r in region_report(spark.createDataFrame(regions, REGIONS), spark.createDataFrame(rows, FEATURES), 40.0).collect()}
    sets = {i: _inside(SHAPES[i], _unit(*near.T)) for i in SHAPES}
    at_station = {i: _inside(SHAPES[i], _unit(*np.array(stations).T)) for i in SHAPES}
    for i, rings in SHAPES.items():
        r = got[i]
        # Random points over a cap around the outer ring.
        middle = _unit(*np.array(rings[0], float).T).sum(0)
        middle /= np.linalg.norm(middle)
        low = min(_unit(*np.array(rings[0], float).T) @ middle) - 1e-4
        n = 400_000
        z, turn = rng.uniform(low, 1, n), rng.uniform(0, 2 * math.pi, n)
        side = np.cross(middle, [1, 0, 0] if abs(middle[0]) < 0.9 else [0, 1, 0])
        side /= np.linalg.norm(side)
        cap = z[:, None] * middle + np.sqrt(1 - z * z)[:, None] * (np.cos(turn)[:, None] * side + np.sin(turn)[:, None] * np.cross(middle, side))
        held, whole = _inside(rings, cap), 2 * math.pi * (1 - low) * R * R
        assert abs(r.area_km2 - held.mean() * whole) < 0.01 * whole * 0.6, i
        centre = cap[held].mean(0)
        assert _unit(r.centre_longitude, r.centre_latitude) @ centre / np.linalg.norm(centre) > math.cos(0.01 * math.acos(low)), i
        covered = held & ((cap @ _unit(*np.array(stations).T).T).max(1) >= math.cos(40 / R))
        assert abs(r.covered_km2 - covered.mean() * whole) < 5 * whole * math.sqrt(max(covered.mean(), 1 / n) / n) + 0.01 * r.covered_km2, i
        assert (r.place_count, r.city_count, r.station_count) == (sets[i].sum(), sets[i][::2].sum(), at_station[i].sum()), i
    both = [got[1][k] + got[3][k] for k in ("area_km2", "place_count", "covered_km2")]
    assert np.allclose([got[7][k] for k in ("area_km2", "place_count", "covered_km2")], both)
    assert abs(got[2].area_km2 - got[1].area_km2) > 100  # the hole


def test_squares_fill_regions(spark):
    regions = [(i, [[[{"lon": float(x), "lat": float(y)} for x, y in ring] for ring in SHAPES[i]]]) for i in (1, 3, 6)]
    got: dict = {i: set() for i in (1, 3, 6)}
    for r in region_squares(spark.createDataFrame(regions, REGIONS), 1).collect():
        got[r.region_id].add((r.cell_x, r.cell_y))
    x, y = np.meshgrid(np.arange(-180 * 16, 180 * 16), np.arange(-4 * 16, 90 * 16))
    for i, rings in [(i, SHAPES[i]) for i in got]:
        near = (y >= 43 * 16) & (y < 48 * 16) & (x > 8 * 16) & (x < 13 * 16) if i == 1 else (y < 5 * 16) & (abs(x) > 176 * 16) if i == 3 else y >= 84 * 16
        cells = np.stack([x[near], y[near]], 1)
        inside = _inside(rings, _unit(*((cells + 0.5) / 16).T))
        assert got[i] == set(map(tuple, cells[inside].tolist())) and len(got[i]) > 1000
    assert region_squares(spark.createDataFrame([], REGIONS)).count() == 0


def test_an_octant_is_an_eighth_of_the_globe(spark):
    octant = [(1, [[[{"lon": 0.0, "lat": 0.0}, {"lon": 90.0, "lat": 0.0}, {"lon": 0.0, "lat": 90.0}]]])]
    r = region_report(spark.createDataFrame(octant, REGIONS), spark.createDataFrame([], FEATURES)).first()
    assert abs(r.area_km2 - math.pi / 2 * R * R) < 1e-3 and abs(r.centre_longitude - 45) < 1e-9
    assert abs(r.centre_latitude - math.degrees(math.asin(3**-0.5))) < 1e-9 and (r.place_count, r.covered_km2) == (0, 0)
