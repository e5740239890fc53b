"""Station catchments against brute force, map releases, and values that hold until a greater one arrives."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal

from geotime import jobs
from geotime.operators.catchments import station_catchments
from geotime.plans.releases import STORED_COLUMNS, read_release, release_changes, store_release, sync_release

POINTS = "line_id long, osm_id string, name string, population decimal(38,0), longitude double, latitude double"


def _metres(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * math.asin(min(1.0, math.sqrt(h))) * 6_371_010, 3)


def _once(rows):
    """The row of the smallest line_id of each osm_id, and all rows without one."""
    first = {}
    for r in sorted(r for r in rows if r[4] is not None):
        first.setdefault(r[1] if r[1] is not None else r[0], r)
    return list(first.values())


def test_catchments_equal_brute_force(spark):
    rng = random.Random(3)

    def rows(start, count, spots):
        made = [(start + i, rng.choice([None, f"{start}-{i % 50}"]), f"n{i}", Decimal(rng.randrange(1000)) if i % 3 else None,
                 *(rng.choice(spots) if i % 4 == 0 else (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))))) for i in range(count)]
        return [*made, (start + count, None, None, None, None, None)]

    spots = [(180.0, 10.0), (-180.0, 10.0), (0.0, 90.0), (77.0, 90.0), (0.0, -90.0), (9.19, 45.46), (9.1901, 45.46)]
    stations, places = rows(0, 60, spots), rows(1000, 300, spots)
    expected = {s[0]: [s[1], s[2], 0, Decimal(0), []] for s in _once(stations)}
    for p in _once(places):
        away, nearest = min((_metres(p[4:], s[4:]), s[0]) for s in _once(stations))
        found = expected[nearest]
        found[2], found[3] = found[2] + 1, found[3] + (p[3] or 0)
        found[4].append(away)
    got = {r[0]: r for r in station_catchments(spark.createDataFrame(stations, POINTS), spark.createDataFrame(places, POINTS)).collect()}
    assert got.keys() == expected.keys()
    for key, (osm_id, name, count, people, distances) in expected.items():
        assert tuple(got[key])[1:5] == (osm_id, name, count, people)
        assert got[key]["max_distance_m"] == (max(distances) if distances else None)
        assert (got[key]["mean_distance_m"] is None) if not distances else math.isclose(got[key]["mean_distance_m"], sum(distances) / count, rel_tol=1e-12)


def test_catchments_cover_all_places_of_the_tables(spark, sf001):
    total = sum(r["place_count"] for r in jobs.station_catchments(spark, sf001).collect())
    places = jobs.curated(spark, sf001).where("layer = 'places' and longitude is not null").select("line_id", "osm_id").collect()
    assert total == len({p["osm_id"] or p["line_id"] for p in places})


def test_population_counts_whole_numbers_only(spark, tmp_path):
    values = ["12", "3.5", "-4", '"7"', "null", "1e3", "20.0", "[1]"]
    path = "stage://s/exports/d/map/{}/a.ndjson"
    at = '"geometry":{"type":"Point","coordinates":[9.0,45.0]}'
    rows = [(i, path.format("places"), i, f'{{"type":"Feature","properties":{{"population":{v}}},{at}}}') for i, v in enumerate(values)]
    rows.append((99, path.format("points"), 1, f'{{"type":"Feature","properties":{{"type":"station"}},{at}}}'))
    spark.createDataFrame(rows, "line_id long, file_path string, line_number int, value string").write.parquet(str(tmp_path / "feature_lines.parquet"))
    (found,) = jobs.station_catchments(spark, str(tmp_path)).collect()
    assert (found["place_count"], found["population"], found["max_distance_m"]) == (len(values), Decimal(1032), 0.0)


def _features(spark, rows):
    """Point features from (line_id, osm_id, name, longitude); no longitude means no valid geometry."""
    return spark.createDataFrame(
        [(i, "places", osm_id, name, "town", None if lon is None else "Point", lon, None if lon is None else 1.0, None if lon is None else 1,
          None if lon is None else ("Point", lon, 1.0, None)) for i, osm_id, name, lon in rows],
        "line_id long, layer string, osm_id string, name string, type string, geo_kind string, longitude double, latitude double, "
        "vertex_count int, geometry struct<kind: string, lon: double, lat: double, parts: array<array<array<struct<lon: double, lat: double>>>>>")


def test_release_changes_and_rerun(spark, tmp_path):
    old = _features(spark, [(1, "a", "A", 1.0), (2, "b", "B", 1.0), (3, "b", "B2", 1.0), (4, "c", None, None), (5, None, "x", 1.0), (6, "e", "E", 0.0), (7, "f", "F", 1.0)])
    new = _features(spark, [(11, "a", "A", 1.0), (12, "b", "B2", 2.0), (13, "c", None, None), (14, None, "y", 1.0), (15, "d", "D", 1.0), (16, "e", "E", -0.0), (17, "f", None, 1.0)])
    table = str(tmp_path / "map")
    store_release(old, table)
    changes = {tuple(r) for r in sync_release(new, table).collect()}
    assert changes == {("places", "b", "changed", 3, 12), ("places", "d", "added", None, 15), ("places", "f", "changed", 7, 17)}
    stored = read_release(spark, table)
    assert Counter(map(str, stored.collect())) == Counter(map(str, new.select(*STORED_COLUMNS).collect()))
    assert sync_release(new, table).count() == 0
    assert read_release(spark, table).count() == 7
    assert {r["change"] for r in sync_release(new.limit(0), table).collect()} == {"removed"}
    assert read_release(spark, table).count() == 0
    assert release_changes(new, new).count() == 0
