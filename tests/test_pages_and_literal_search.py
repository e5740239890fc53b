"""GeoJSON pages hold every feature once and in order; literal search matches a plain rule."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from geotime import jobs
from geotime.operators.search import search_by_name
from geotime.plans.export import export_geojson_pages


def test_pages_hold_every_feature_in_order(spark, sf0001, tmp_path):
    features = jobs.curated(spark, sf0001)
    valid = features.where("geometry is not null").select("layer", "type", "line_id", "osm_id", "name", "geo_kind").collect()
    expected = defaultdict(list)
    for r in sorted(valid, key=lambda r: r["line_id"]):
        expected[r["layer"], r["type"]].append(r)
    for size in (50, 7):  # the second run replaces the first
        pages = export_geojson_pages(features, str(tmp_path), size).collect()
        assert len(pages) == sum(-(-len(rows) // size) for rows in expected.values())
        for p in pages:
            own = expected[p["layer"], p["type"]][(p["page"] - 1) * size:p["page"] * size]
            found = json.loads(p["collection"])["features"]
            assert [(f["properties"]["osm_id"], f["properties"]["name"], f["properties"]["type"], f["geometry"]["type"]) for f in found] == [
                (r["osm_id"], r["name"], r["type"], r["geo_kind"]) for r in own]
            assert (p["feature_count"], p["first_line_id"], p["last_line_id"]) == (len(own), own[0]["line_id"], own[-1]["line_id"])
        files = [f for _, _, names in os.walk(tmp_path / "geojson") for f in names if f.endswith(".txt")]
        assert len(files) == len(pages)


def test_literal_search_matches_plain_rule(spark):
    names = ["100% Caffe", "100 Caffe", "a_b", "aXb", "A_B", "back\\slash", "", None, "ROMA", "roma nord", "Aroma"]
    terms = ["%", "_", "A_b", "\\", "roma", "", "100%", "none such", None]
    places = spark.createDataFrame([(i, str(i), n, "city", 1.0, 2.0) for i, n in enumerate(names)],
                                   "line_id long, osm_id string, name string, type string, longitude double, latitude double")
    requests = spark.createDataFrame(list(enumerate(terms)), "request_id long, term string")
    found = defaultdict(list)
    for r in sorted(search_by_name(requests, places, literal=True).collect(), key=lambda r: (r["request_id"], r["rank"])):
        found[r["request_id"]].append(r["line_id"])
    for i, term in enumerate(terms):
        hits = [] if term is None else [
            (1 if n.lower() == term.lower() else 2 if n.lower().startswith(term.lower()) else 3, n, k)
            for k, n in enumerate(names) if n is not None and term.lower() in n.lower()]
        assert found[i] == [k for _, _, k in sorted(hits)[:10]], term
