"""Feature summaries, routes and streaming jobs against plain-Python brute force and their batch forms."""

from __future__ import annotations

import itertools
import json
import math
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotime import jobs
from tests.compare import spark_rows
from tests.reference_geojson import check_geometry, curate_rows, parse_object

MAJOR = {"city", "island", "country", "airport"}


@pytest.fixture(scope="module")
def brute(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "feature_lines.parquet"))
    rows = [tuple(r) for r in df.select("line_id", "file_path", "line_number", "value").collect()]
    return rows, curate_rows(rows)


def test_layer_counts_and_types(spark, sf001, brute):
    _, cur = brute
    want = {"places": sum(1 for r in cur if r[1] == "places" and r[4] in MAJOR),
            "stations": sum(1 for r in cur if r[1] == "points" and r[4] == "station"),
            "railways": sum(1 for r in cur if r[1] == "railways")}
    assert {r.layer: r.row_count for r in jobs.layer_counts(spark, sf001).collect()} == want
    dist = Counter((r[1], r[4]) for r in cur if r[4] is not None)
    got = {(r.layer, r.type): r.feature_count for r in jobs.type_distribution(spark, sf001).collect()}
    assert got == dict(dist)
    top = {(r.layer, r.rank): (r.type, r.feature_count) for r in jobs.top_types(spark, sf001).collect()}
    for layer in {k[0] for k in dist}:
        ranked = sorted(((t, n) for (lay, t), n in dist.items() if lay == layer), key=lambda x: (-x[1], x[0]))[:3]
        assert [top[(layer, i + 1)] for i in range(len(ranked))] == ranked
        assert (layer, len(ranked) + 1) not in top


def _positions(c):
    if isinstance(c, list) and len(c) == 2 and all(isinstance(x, (int, float)) for x in c):
        yield float(c[0]), float(c[1])
    elif isinstance(c, list):
        for x in c:
            yield from _positions(x)


def test_layer_extent(spark, sf001, brute):
    rows, cur = brute
    valid = {r[0] for r in cur if r[5] is not None}
    box: dict[str, list[float]] = {}
    for line_id, path, _, value in rows:
        if line_id not in valid:
            continue
        v = parse_object(value)
        assert check_geometry(v["geometry"])[0] is not None
        layer = path.split("/")[6]
        for lon, lat in _positions(v["geometry"]["coordinates"]):
            b = box.setdefault(layer, [lon, lon, lat, lat])
            b[:] = [min(b[0], lon), max(b[1], lon), min(b[2], lat), max(b[3], lat)]
    got = {r.layer: [r.min_longitude, r.max_longitude, r.min_latitude, r.max_latitude]
           for r in jobs.layer_extent(spark, sf001).collect()}
    assert got == box


def test_id_lookup_and_major_places(spark, sf001, brute):
    _, cur = brute
    places = [r for r in cur if r[1] == "places"]
    first: dict[str, tuple] = {}
    for r in sorted(places, key=lambda r: r[0]):
        if r[2] is not None:
            first.setdefault(r[2], r)
    req = spark.read.parquet(os.path.join(sf001, "map_requests.parquet")).filter(
        (F.col("page") == "lookup") & F.col("osm_id").isNotNull()).collect()
    want = {q.request_id: (q.osm_id, first[q.osm_id][3], first[q.osm_id][4], first[q.osm_id][6], first[q.osm_id][7])
            for q in req if q.osm_id in first}
    got = {r.request_id: (r.osm_id, r.name, r.type, r.longitude, r.latitude)
           for r in jobs.feature_id_lookup(spark, sf001).collect()}
    assert got == want
    major = Counter((r[0], r[2], r[3], r[4], r[6], r[7]) for r in places if r[4] in MAJOR)
    assert spark_rows(jobs.major_places(spark, sf001)) == major


def _km(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[0]) - math.radians(a[0])) / 2) ** 2)
    return 2 * math.asin(math.sqrt(min(h, 1.0))) * 6371.01


def test_routes_equal_brute_force(spark, sf001):
    stops = jobs.select_trip_stops(spark, sf001, cap=None).collect()
    by_trip: dict[int, list] = {}
    for s in stops:
        by_trip.setdefault(s.trip_id, []).append(s)
    best = {}
    for r in jobs.best_routes(spark, sf001).collect():
        best.setdefault(r.trip_id, []).append(r)
    greedy = {}
    for r in jobs.greedy_routes(spark, sf001).collect():
        greedy.setdefault(r.trip_id, []).append(r)
    matrix = {(r.trip_id, r.i, r.j): r.distance_km for r in jobs.trip_distance_matrix(spark, sf001).collect()}
    for trip, ss in by_trip.items():
        ss.sort(key=lambda s: s.stop_index)
        pos = [(s.longitude, s.latitude) for s in ss]
        n = len(ss)
        if n <= 8:
            for i in range(n):
                assert matrix[(trip, i, i)] == 0.0
                for j in range(n):
                    assert matrix[(trip, i, j)] == matrix[(trip, j, i)]
                    assert matrix[(trip, i, j)] == pytest.approx(_km(pos[i], pos[j]), abs=1e-9)
        if 2 <= n <= 8:
            mm = [[math.floor(matrix[(trip, i, j)] * 1e6 + 0.5) for j in range(n)] for i in range(n)]
            want = min(itertools.permutations(range(n)),
                       key=lambda p: (sum(mm[p[k]][p[k + 1]] for k in range(n - 1)), p))
            got = sorted(best[trip], key=lambda r: r.seq)
            assert tuple(r.stop_index for r in got) == want
            assert got[0].total_km == sum(mm[want[k]][want[k + 1]] for k in range(n - 1)) / 1e6
        elif n > 8:
            order, cur_, total = [0], 0, 0.0
            left = set(range(1, n))
            while left:
                nxt = min(left, key=lambda j: (_km(pos[cur_], pos[j]), j))
                total += _km(pos[cur_], pos[nxt])
                order.append(nxt)
                left.remove(nxt)
                cur_ = nxt
            got = sorted(greedy[trip], key=lambda r: r.seq)
            assert [r.stop_index for r in got] == order
            assert got[0].total_km == pytest.approx(total, rel=1e-12)
        else:
            assert trip not in best and trip not in greedy
    legs = Counter(r.trip_id for r in jobs.route_legs(spark, sf001).collect())
    assert legs == Counter({t: len(rs) - 1 for t, rs in best.items() if len(rs) > 1})


def _six(text):
    if text is None:
        return ""
    t = text.strip(" \t\n\r\f\v")
    try:
        d = Decimal(t)
    except ArithmeticError:
        return ""
    if not d.is_finite() or any(c in t for c in "nN,iI") or t in ("", "+", "-"):
        return ""
    return f"{Decimal(repr(float(t))).quantize(Decimal('0.000001'), rounding=ROUND_HALF_UP):f}"


def test_normalized_pick_records(spark, sf001):
    picks = spark.read.parquet(os.path.join(sf001, "stop_picks.parquet")).collect()
    got = {r.pick_id: r for r in jobs.normalize_pick_records(spark, sf001).collect()}
    assert set(got) == {p.pick_id for p in picks}
    for p in picks:
        g = got[p.pick_id]
        assert (g.osm_id, g.name, g.type) == tuple("" if v is None else v for v in (p.osm_id, p.name, p.type))
        for field in ("longitude", "latitude"):
            assert getattr(g, field) == _six(getattr(p, field))


def test_guide_prompts_one_per_request(spark, sf001):
    req = spark.read.parquet(os.path.join(sf001, "map_requests.parquet")).filter(F.col("page") == "guide").count()
    prompts = jobs.guide_prompts(spark, sf001).collect()
    assert len(prompts) == req == len({p.request_id for p in prompts})
    for p in prompts:
        assert p.place_name in p.prompt and p.language in p.prompt and p.length_rule in p.prompt


def test_streams_end_as_their_batch_forms(spark, sf0001):
    cols = ["line_id", "layer", "osm_id", "name", "type", "geo_kind", "longitude", "latitude", "vertex_count"]
    assert spark_rows(jobs.incremental_feature_ingest(spark, sf0001).select(*cols)) == \
        spark_rows(jobs.curate_features(spark, sf0001).select(*cols))
    ledger = jobs.stream_convert_payments(spark, sf0001)
    batch = jobs.convert_payments_usd(spark, sf0001).dropDuplicates(["transaction_id"])
    assert spark_rows(ledger.select(*batch.columns)) == spark_rows(batch)
    streamed = jobs.stream_trade_quote_asof(spark, sf0001)
    asof = jobs.trade_quote_asof(spark, sf0001)
    assert spark_rows(streamed.select(*asof.columns)) == spark_rows(asof)


def test_ingest_summary_is_stable(spark, sf0001, brute):
    first = sorted(tuple(r) for r in jobs.ingest_map_features(spark, sf0001).collect())
    again = sorted(tuple(r) for r in jobs.ingest_map_features(spark, sf0001).collect())
    assert first == again
    for r in first:
        assert r[4] == r[2] - r[3] and r[5] == r[3]
    assert json.dumps(first)
