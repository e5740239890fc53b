"""Selections, lookups and prompts compared with values read from the staged lines by plain Python."""

from __future__ import annotations

import json
import math

import pytest

from geotime import jobs
from geotime.session import read_table


def _point(geometry):
    """The position of a valid GeoJSON point, else None."""
    if not isinstance(geometry, dict) or geometry.get("type") != "Point":
        return None
    at = geometry.get("coordinates")
    if not isinstance(at, list) or len(at) != 2 or not all(isinstance(c, int | float) and not isinstance(c, bool) for c in at):
        return None
    return (float(at[0]), float(at[1])) if abs(at[0]) <= 180 and abs(at[1]) <= 90 else None


@pytest.fixture(scope="module")
def features(spark, sf001):
    """line_id to (layer, osm_id, name, type, geometry) of the lines that hold one JSON object."""
    found = {}
    for r in read_table(spark, sf001, "feature_lines").collect():
        layer = r.file_path.split("/")[6]
        if not r.file_path.endswith(".ndjson") or layer not in ("places", "points", "railways", "roads", "waterways"):
            continue
        try:
            line = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(line, dict):
            p = line.get("properties") or {}
            osm_id = p.get("osm_id")
            found[r.line_id] = (layer, None if osm_id is None else str(osm_id), p.get("name"), p.get("type"), line.get("geometry"))
    return found


def _locations(features, layer, kinds, only_valid):
    want = {}
    for i, (own, osm_id, name, kind, geometry) in features.items():
        at = _point(geometry)
        if own == layer and kind in kinds and (at or not only_valid):
            want[i] = (osm_id, name, kind, *(at or (None, None)))
    return want


def test_stations_and_cities(spark, sf001, features):
    for job, args in ((jobs.station_locations(spark, sf001), ("points", ["station"], False)),
                      (jobs.station_locations(spark, sf001, drop_null=True), ("points", ["station"], True)),
                      (jobs.city_locations(spark, sf001), ("places", ["city", "town"], True)),
                      (jobs.major_places(spark, sf001), ("places", ["city", "island", "country", "airport"], False))):
        want = _locations(features, *args)
        assert {r.line_id: tuple(r)[1:] for r in job.collect()} == want and len(want) > 20


def test_shape_info(spark, sf001, features):
    rows = {r.line_id: r for r in jobs.shape_info(spark, sf001).collect()}
    assert set(rows) == set(features)
    for i, r in rows.items():
        geometry = features[i][4]
        kind = geometry.get("type") if isinstance(geometry, dict) else None
        if r.dimension is None:
            assert r.srid is None and not _point(geometry)
        else:
            assert r.srid == 4326 and r.dimension == {"Point": 0, "MultiPoint": 0, "LineString": 1, "MultiLineString": 1, "Polygon": 2, "MultiPolygon": 2}[kind]
    assert {r.dimension for r in rows.values()} == {None, 0, 1, 2}


def _km(lon1, lat1, lon2, lat2, radius):
    p, q = math.radians(lat1), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * math.asin(math.sqrt(h)) * radius


def test_stations_nearest_to_milan(spark, sf001, features):
    stations = _locations(features, "points", ["station"], True)
    ranked = sorted((round(_km(*jobs.MILAN, *s[3:], 6371.01), 3), s[0] is None, s[0] or "", i) for i, s in stations.items())[:5]
    got = jobs.nearest_stations_to_point(spark, sf001).orderBy("rank").collect()
    assert [(r.line_id, r.st_distance_km) for r in got] == [(i, d) for d, _, _, i in ranked]
    assert all(r.haversine_km == pytest.approx(_km(*jobs.MILAN, r.longitude, r.latitude, 6371.0), abs=6e-4) for r in got)


def test_legs_follow_the_best_route(spark, sf001):
    stops = {(r.trip_id, r.stop_index): r for r in jobs.select_trip_stops(spark, sf001).collect()}
    routes: dict = {}
    for r in jobs.best_routes(spark, sf001).orderBy("trip_id", "seq").collect():
        routes.setdefault(r.trip_id, []).append(stops[r.trip_id, r.stop_index])
        assert r.osm_id == stops[r.trip_id, r.stop_index].osm_id
    legs: dict = {}
    for r in jobs.route_legs(spark, sf001).collect():
        legs.setdefault(r.trip_id, []).append(tuple(r))
    assert set(legs) == set(routes) and len(routes) > 10
    for trip, order in routes.items():
        ends = [(a.longitude, a.latitude, b.longitude, b.latitude) for a, b in zip(order, order[1:], strict=False)]
        assert len(legs[trip]) == len(ends)
        assert all(set(e) <= set(leg) for e, leg in zip(ends, sorted(legs[trip], key=lambda leg: leg[1]), strict=True))


def test_prompts_name_their_place(spark, sf001, features):
    first: dict = {}
    for i in sorted(features):
        layer, osm_id, name, kind, _ = features[i]
        if layer == "places" and osm_id is not None:
            first.setdefault(osm_id, (name, kind))
    requests = {r.request_id: r for r in read_table(spark, sf001, "map_requests").where("page = 'guide'").collect()}
    rows = jobs.guide_prompts(spark, sf001).collect()
    assert {r.request_id for r in rows} == set(requests)
    known = 0
    for r in rows:
        name, _ = first.get(requests[r.request_id].osm_id, (None, None))
        if name and name.strip():
            assert r.place_name.strip() == name.strip() and name.strip() in r.prompt
            known += 1
        else:
            assert r.place_name == "Unknown"
    assert known > 20
