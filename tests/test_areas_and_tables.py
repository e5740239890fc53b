"""Area analysis, quote activity, and the promises of jobs that write tables or read streams."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

from geotime import jobs
from geotime.operators.areas import area_service_map
from geotime.plans.ingest import ingest_map_features
from geotime.plans.routing import plan_trip_routes
from geotime.plans.versioned import read_latest_by_agg
from tests.compare import spark_rows

FEATURES = "layer string, type string, name string, osm_id string, longitude double, latitude double"


def _km(lon1, lat1, lon2, lat2):
    p, q = math.radians(lat1), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * math.asin(min(1, math.sqrt(h))) * 6371.01


def test_area_map_equals_brute_force_across_the_antimeridian(spark):
    points = [("places", "city", 179.99, 0.06), ("places", "town", -180.0, 0.06), ("places", "hamlet", 180.0, 0.06),
              ("points", "station", -179.95, 0.06), ("places", "city", 9.06, 45.06), ("places", "city", 9.07, 45.07),
              ("places", "town", 9.1, 45.1), ("points", "station", 9.0625, 45.0625), ("points", "station", 9.0625, 45.0625),
              ("places", "city", 10.0, 90.0), ("points", "halt", 1.0, 1.0), ("places", None, 2.0, 2.0)]
    rows = [(layer, kind, "n", "1", lon, lat) for layer, kind, lon, lat in points]
    got = {(r.cell_x, r.cell_y): r for r in area_service_map(spark.createDataFrame(rows, FEATURES), (1.0, 5.0, 20.0)).collect()}
    cells: dict = {}
    stations = [(lon, lat) for layer, kind, lon, lat in points if kind == "station"]
    for layer, kind, lon, lat in points:
        if layer == "places" or kind == "station":
            cell = (math.floor((-180 if lon == 180 else lon) * 8), min(719, math.floor(lat * 8)))
            n = cells.setdefault(cell, [0, 0, 0])
            n[0] += layer == "places"
            n[1] += layer == "places" and kind in ("city", "town")
            n[2] += kind == "station"
    assert set(got) == set(cells)
    most = max(n[1] for n in cells.values())
    for (x, y), n in cells.items():
        r = got[x, y]
        near = min(_km((x + .5) / 8, (y + .5) / 8, *s) for s in stations)
        label = None if not n[1] else "High" if n[1] >= most / 2 else "Medium" if n[1] >= most / 5 else "Low"
        assert [r.place_count, r.city_count, r.station_count] == n and r.density_category == label
        assert r.covered_km == next((k for k in (1.0, 5.0, 20.0) if near <= k), None)


def test_quote_activity_equals_sql(spark, sf0001):
    got = [tuple(r) for r in jobs.quote_activity_before_trade(spark, sf0001).drop("mean_mid").collect()]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(f"""
        SELECT t.id, t.ticker, t.datetime, t.price, t.volume, count(q.id), min(q.bid), max(q.ask)
        FROM (SELECT *, row_number() OVER () AS n FROM '{sf0001}/trades.parquet') t
        LEFT JOIN '{sf0001}/quotes.parquet' q
          ON q.ticker = t.ticker AND q.datetime BETWEEN t.datetime - INTERVAL 300 SECOND AND t.datetime
        GROUP BY t.n, t.id, t.ticker, t.datetime, t.price, t.volume""").fetchall()
    assert len(got) == len(want) and sum(r[5] for r in want) > 0
    assert sorted((r[0], r[5], r[6] or 0, r[7] or 0) for r in got) == sorted((r[0], r[5], r[6] or 0, r[7] or 0) for r in want)


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    for name in ("feature_lines", "payments", "fx_rates", "trades", "quotes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    root = str(tmp_path)
    cols = ["line_id", "layer", "osm_id", "name", "type"]
    assert spark_rows(jobs.incremental_feature_ingest(spark, root).select(*cols)) == spark_rows(jobs.curate_features(spark, sf0001).select(*cols))
    batch = jobs.convert_payments_usd(spark, sf0001).dropDuplicates(["transaction_id"])
    assert spark_rows(jobs.stream_convert_payments(spark, root).select(*batch.columns)) == spark_rows(batch)
    asof = jobs.trade_quote_asof(spark, sf0001)
    assert spark_rows(jobs.stream_trade_quote_asof(spark, root).select(*asof.columns)) == spark_rows(asof)


def test_a_load_of_broken_lines_replaces_the_earlier_one(spark, tmp_path):
    path = "stage://x/a/b/map/places/part-1.ndjson"
    good = json.dumps({"type": "Feature", "properties": {"osm_id": 1, "name": "A", "type": "city"},
                       "geometry": {"type": "Point", "coordinates": [1.0, 2.0]}})
    schema = "line_id long, file_path string, line_number int, value string"
    first = ingest_map_features(spark.createDataFrame([(1, path, 1, good)], schema), str(tmp_path)).collect()
    again = ingest_map_features(spark.createDataFrame([(1, path, 1, "{broken"), (2, path, 2, "")], schema), str(tmp_path)).collect()
    assert [tuple(r)[1:6] for r in first] == [(1, 1, 1, 0, 1)]
    assert [tuple(r)[1:6] for r in again] == [(1, 2, 0, 2, 0)]


def test_a_trip_that_loses_its_stops_loses_its_stored_route(spark, tmp_path):
    schema = "pick_id long, trip_id long, pick_order int, osm_id string, name string, type string, longitude string, latitude string"
    picks = [(1, 7, 1, "a", "A", "city", "1.0", "1.0"), (2, 7, 2, "b", "B", "city", "2.0", "2.0")]
    assert plan_trip_routes(spark.createDataFrame(picks, schema), str(tmp_path)).first().method == "exact"
    assert plan_trip_routes(spark.createDataFrame(picks[:1], schema), str(tmp_path)).first().method is None
    stored = read_latest_by_agg(spark, os.path.join(str(tmp_path), "routes"), ["trip_id"]).collect()
    assert [r.method for r in stored] == [None]
