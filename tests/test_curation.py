"""Feature curation against the brute-force rules, on built odd rows and the given tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from geotime.operators.features import CURATED_COLUMNS, curate_features
from geotime.sources.staged import label_raw_lines, list_staged_files
from tests.reference_geojson import curate_rows

P = "stage://geo-landing/exports/2025-11-13/map/{}/part-000-00000.ndjson"
ODD_LINES = [
    (1, P.format("places"), 1, '{"type":"Feature","properties":{"osm_id":1,"name":"Roma","type":"city"},'
                               '"geometry":{"type":"Point","coordinates":[12.482917,41.893382]}}'),
    (2, P.format("places"), 2, '{"type":"Feature","properties":{"osm_id":"007","name":"Caf\\u00e9 \'x\'","type":null},'
                               '"geometry":{"type":"Point","coordinates":[12, "41.8"]}}'),
    (3, P.format("places"), 3, '{"type":"Feature","properties":{"osm_id":null,"name":5},"geometry":{"type":"Point",'
                               '"coordinates":[10.0, 95.0]}}'),
    (4, P.format("railways"), 1, '{"type":"Feature","properties":{},"geometry":{"type":"LineString",'
                                 '"coordinates":[[1.0, 2.0]]}}'),
    (5, P.format("railways"), 2, '{"type":"Feature","properties":{},"geometry":{"type":"MultiLineString",'
                                 '"coordinates":[[], [[1,2],[3,4]], [[5,6],[7,8]], []]}}'),
    (6, P.format("waterways"), 1, '{"type":"Feature","properties":{},"geometry":{"type":"Polygon",'
                                  '"coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}}'),
    (7, P.format("waterways"), 2, '{"type":"Feature","properties":{},"geometry":{"type":"Polygon",'
                                  '"coordinates":[[[0,0],[1,0],[1,1],[0,1]]]}}'),
    (8, P.format("roads"), 1, ""),
    (9, P.format("roads"), 2, '{"type":"Feature","properties":{"name":"cut'),
    (10, P.format("roads"), 3, '{"type":"Feature"} trailing'),
    (11, P.format("roads"), 4, '  {"type":"Feature","properties":{"osm_id":3},"geometry":null}  '),
    (12, P.format("buildings"), 1, '{"type":"Feature","properties":{},"geometry":null}'),
    (13, P.format("points") + ".tmp", 1, '{"type":"Feature","properties":{},"geometry":null}'),
    (14, P.format("points"), 1, '{"type":"Feature","properties":{"osm_id":2},"geometry":{"type":"Point",'
                                '"coordinates":[]}}'),
    (15, P.format("points"), 2, '[1, 2]'),
    (16, P.format("points"), 3, '{"a":1} {"b":2}'),
]
SCHEMA = "line_id bigint, file_path string, line_number int, value string"


def _curated(df):
    return Counter(tuple(r) for r in curate_features(df).select(*CURATED_COLUMNS).collect())


def test_odd_rows_follow_the_rules(spark):
    df = spark.createDataFrame(ODD_LINES, SCHEMA)
    got = _curated(df)
    assert got == Counter(curate_rows(ODD_LINES))
    by_id = {r[0]: r for r in got}
    assert by_id[1][5:8] == ("Point", 12.482917, 41.893382)
    assert by_id[2][2:6] == ("007", "Café 'x'", None, None)  # string coordinate
    assert by_id[3][3] is None and by_id[3][5] is None  # name not a string; latitude 95
    assert by_id[4][5] is None  # one-vertex line
    assert by_id[5][5] == "MultiLineString" and by_id[5][8] == 4
    assert by_id[6][5] == "Polygon" and by_id[7][5] is None  # closed and open ring
    assert set(by_id) == {1, 2, 3, 4, 5, 6, 7, 11, 14}


def test_raw_line_labels(spark):
    df = spark.createDataFrame(ODD_LINES, SCHEMA)
    flags = {r.line_id: r.is_object for r in label_raw_lines(df).collect()}
    assert 13 not in flags  # .ndjson.tmp never matches
    assert not flags[8] and not flags[9] and not flags[10] and not flags[15] and not flags[16]
    assert flags[11] and flags[12]
    files = list_staged_files(df).collect()
    assert sum(r.line_count for r in files) == len(ODD_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables_match_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "feature_lines.parquet")
    df = spark.read.parquet(path)
    rows = [tuple(r) for r in df.select("line_id", "file_path", "line_number", "value").collect()]
    assert _curated(df) == Counter(curate_rows(rows))
