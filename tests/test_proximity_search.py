"""Radius and nearest joins against brute force; name search against a plain rule."""

from __future__ import annotations

import math
import re

import pytest

from geotime import jobs
from geotime.operators import features as feat
from geotime.operators.proximity import _candidates_by_square, nearest_join, within_distance_pairs
from geotime.operators.search import search_by_name
from geotime.session import read_table


def _dist_m(lon1, lat1, lon2, lat2, r=6371010.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 2 * math.asin(math.sqrt(min(a, 1.0))) * r


@pytest.mark.parametrize("radius", [1000.0, 5000.0, 50_000.0])
def test_radius_pairs_equal_brute_force(spark, sf001, radius):
    got = {(r.place_line_id, r.station_line_id)
           for r in jobs.station_place_pairs_within_radius(spark, sf001, radius).collect()}
    cur = jobs.curated(spark, sf001)
    places = feat.located_places(cur).select("line_id", "longitude", "latitude").collect()
    stations = feat.station_locations(cur, drop_null=True).select("line_id", "longitude", "latitude").collect()
    want = {(p.line_id, s.line_id) for p in places for s in stations
            if _dist_m(p.longitude, p.latitude, s.longitude, s.latitude) <= radius}
    # Brute force uses Python's trig; allow pairs within a micrometre of the radius to differ.
    edge = {(p.line_id, s.line_id) for p in places for s in stations
            if abs(_dist_m(p.longitude, p.latitude, s.longitude, s.latitude) - radius) < 1e-6}
    assert got - edge == want - edge


def test_places_split_into_near_and_far(spark, sf001):
    near = {r.line_id for r in jobs.places_near_any_station(spark, sf001).collect()}
    far = {r.line_id for r in jobs.places_without_station_nearby(spark, sf001).collect()}
    located = {r.line_id for r in feat.located_places(jobs.curated(spark, sf001)).collect()}
    assert near.isdisjoint(far) and near | far == located


def test_antimeridian_and_zero_radius(spark):
    left = spark.createDataFrame([(1, 179.999, 0.0), (2, 0.0, 89.9999)], "a bigint, alon double, alat double")
    right = spark.createDataFrame([(10, -179.999, 0.0), (11, 180.0, 89.9999), (12, 0.0, 89.9999)],
                                  "b bigint, blon double, blat double")
    pairs = within_distance_pairs(left, right, 500.0, left_lon="alon", left_lat="alat",
                                  right_lon="blon", right_lat="blat").collect()
    got = {(r.a, r.b): r.distance_m for r in pairs}
    assert abs(got[(1, 10)] - 222.39) < 0.01
    assert (2, 11) in got and (2, 12) in got
    zero = within_distance_pairs(left, right, 0.0, left_lon="alon", left_lat="alat",
                                 right_lon="blon", right_lat="blat").collect()
    assert {(r.a, r.b) for r in zero} == {(2, 12)}


def test_nearest_per_request_equals_brute_force(spark, sf001):
    got = {}
    for r in jobs.nearest_stations_per_request(spark, sf001).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.line_id))
    reqs = read_table(spark, sf001, "map_requests").filter(
        "page = 'nearest' and longitude is not null and latitude is not null").collect()
    stations = feat.station_locations(jobs.curated(spark, sf001), drop_null=True).collect()
    for q in reqs:
        scored = sorted(((round(_dist_m(q.longitude, q.latitude, s.longitude, s.latitude, 6371010.0) / 1000, 3),
                          s.osm_id is None, s.osm_id or "", s.line_id) for s in stations))
        want = [(i + 1, t[3]) for i, t in enumerate(scored[:5])]
        assert sorted(got[q.request_id]) == want, q.request_id


def test_nearest_join_from_far_and_crowded_places(spark):
    """Far probes, a crowded town, one remote target, both sides of the antimeridian and the poles."""
    places = [(10.0 + i % 20 / 500, 45.0 + i // 20 / 500) for i in range(200)]
    places += [(-179.9, 10.0), (179.5, 11.0), (180.0, 90.0), (-70.0, -55.0)]
    targets = [(i, str(i), None, lon, lat) for i, (lon, lat) in enumerate(places)]
    probes = [(1, 0.0, -89.0), (2, 179.9, 10.0), (3, 10.01, 45.01), (4, 0.0, 90.0), (5, -180.0, 0.0), (6, -170.0, -45.0)]
    out = nearest_join(spark.createDataFrame(probes, "request_id bigint, p_lon double, p_lat double"),
                       spark.createDataFrame(targets, "line_id bigint, osm_id string, name string, longitude double, latitude double"), 5)
    got = {(r.request_id, r.rank): r.line_id for r in out.collect()}
    want = {(p, rank): t[3] for p, lon, lat in probes for rank, t in enumerate(sorted(
        (round(_dist_m(lon, lat, x, y) / 1000, 3), o, n, i) for i, o, n, x, y in
        ((i, o, n or "", x, y) for i, o, n, x, y in targets))[:5], 1)}
    assert got == want


def test_nearest_join_with_few_or_no_targets(spark):
    probes = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 5.0)], "request_id bigint, p_lon double, p_lat double")
    schema = "line_id bigint, osm_id string, name string, longitude double, latitude double"
    two = spark.createDataFrame([(1, "a", None, 90.0, 0.0), (2, "b", None, -80.0, 0.0), (3, "c", None, None, 0.0)], schema)
    assert [(r.rank, r.line_id) for r in nearest_join(probes, two, 5).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert nearest_join(probes, two.limit(0), 5).count() == 0


def test_counts_leave_the_geometry_unread(spark, sf0001):
    for job in (jobs.layer_counts, jobs.type_distribution, jobs.top_types):
        assert "coordinates" not in job(spark, sf0001)._jdf.queryExecution().toString()


def _like_contains(name: str, term: str) -> bool:
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term)
    return re.fullmatch(f".*{rx}.*", name, flags=re.S) is not None


def _like_prefix(name: str, term: str) -> bool:
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term)
    return re.fullmatch(f"{rx}.*", name, flags=re.S) is not None


def test_search_matches_plain_rule(spark):
    # made-up names and terms for the test, including wildcards, quotes and a backslash
    names = ["Roma", "Romano", "Civita Romana", "Milano", "L'Aquila", "a\\b", "R_ma", "", "ROMA"]
    places = spark.createDataFrame([(i, str(i), n, "city", None, None) for i, n in enumerate(names)],
                                   "line_id bigint, osm_id string, name string, type string, "
                                   "longitude double, latitude double")
    terms = ["roma", "l'aq", "\\", "r_m", "%ano", "", "zzz", "a\\b", "R"]
    reqs = spark.createDataFrame([(i, t) for i, t in enumerate(terms)], "request_id bigint, term string")
    got = {}
    for r in search_by_name(reqs, places).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.name, r.match_priority))
    for i, t in enumerate(terms):
        lt = t.lower()
        hits = []
        for j, n in enumerate(names):
            ln = n.lower()
            if _like_contains(ln, lt):
                pr = 1 if ln == lt else 2 if _like_prefix(ln, lt) else 3
                hits.append((pr, n, j))
        hits.sort(key=lambda h: (h[0], h[1].encode(), h[2]))
        want = [(k + 1, h[1], h[0]) for k, h in enumerate(hits[:10])]
        assert got.get(i, []) == want, t
    assert [x[1] for x in got[0][:3]] == ["ROMA", "Roma", "Romano"]


PLACE = "line_id long, osm_id string, name string, type string, longitude double, latitude double"


def _grams_of_terms_are_merged(spark, folder, literal: bool) -> None:
    places = spark.createDataFrame([(i, str(i), f"Borgo {n}", "city", 1.0, 2.0) for i, n in enumerate(["Alto", "Basso", "Alto"])], PLACE)
    # Read from a file, as Spark takes a table with a small file for a small one.
    spark.createDataFrame([(1, "borgo a"), (2, "go basso"), (3, "borgo x")], "request_id long, term string").write.parquet(str(folder / "requests"))
    requests = spark.read.parquet(str(folder / "requests"))
    found = search_by_name(requests, places, literal=literal)
    assert sorted((r.request_id, r.rank, r.line_id) for r in found.collect()) == [(1, 1, 0), (1, 2, 2), (2, 1, 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [_key" in plan and "BroadcastHashJoin [_key" not in plan


def test_search_terms_are_not_broadcast(spark, tmp_path):
    _grams_of_terms_are_merged(spark, tmp_path, literal=False)


def test_literal_search_terms_are_not_broadcast(spark, tmp_path):
    _grams_of_terms_are_merged(spark, tmp_path, literal=True)


def test_remote_probes_meet_few_targets(spark):
    spots = [(10 + i / 20, 44 + j / 20) for i in range(40) for j in range(40)]
    targets = spark.createDataFrame([(n, *spot) for n, spot in enumerate(spots)], "line_id long, longitude double, latitude double")
    probes = spark.createDataFrame([(1, 0, 0.0, 45.0), (2, 1, 30.0, 40.0)], "request_id long, _probe long, p_lon double, p_lat double")
    met = {1: set(), 2: set()}
    for r in _candidates_by_square(probes, targets, 5).collect():
        met[r.request_id].add(r.line_id)

    def cosine(lon: float, lat: float, spot: tuple) -> float:
        a, b = math.radians(lat), math.radians(spot[1])
        return math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(math.radians(lon - spot[0]))

    for request, lon, lat in ((1, 0.0, 45.0), (2, 30.0, 40.0)):
        nearest = sorted(range(len(spots)), key=lambda n: -cosine(lon, lat, spots[n]))[:5]
        assert met[request] >= set(nearest) and len(met[request]) < 200


@pytest.mark.parametrize("literal", [False, True])
def test_search_broadcasts_neither_places_nor_requests(spark, tmp_path, literal):
    spark.createDataFrame([(i, str(i), n, "city", 1.0, 2.0) for i, n in enumerate(["Alto", "Basso", "Alto"])], PLACE).write.parquet(str(tmp_path / "places"))
    spark.createDataFrame([(1, "alto"), (2, "s"), (3, "alto")], "request_id long, term string").write.parquet(str(tmp_path / "requests"))
    found = search_by_name(spark.read.parquet(str(tmp_path / "requests")), spark.read.parquet(str(tmp_path / "places")), literal=literal)
    assert sorted((r.request_id, r.rank, r.line_id) for r in found.collect()) == [(1, 1, 0), (1, 2, 2), (2, 1, 1), (3, 1, 0), (3, 2, 2)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("literal", [False, True])
def test_search_tests_candidates_without_joining_places_again(spark, literal):
    places = spark.createDataFrame([(7, "a", "Alto", "city", 1.0, 2.0), (7, "b", "Altona", "town", 3.0, 4.0), (8, "c", "Rialto", "city", 5.0, 6.0)], PLACE)
    requests = spark.createDataFrame([(1, "alto"), (2, "TON")], "request_id long, term string")
    found = search_by_name(requests, places, literal=literal)
    assert sorted((r.request_id, r.rank, r.osm_id, r.longitude) for r in found.collect()) == [
        (1, 1, "a", 1.0), (1, 2, "b", 3.0), (1, 3, "c", 5.0), (2, 1, "b", 3.0)]
    assert "Join [line_id" not in found._jdf.queryExecution().sparkPlan().toString()
