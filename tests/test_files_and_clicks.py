"""Map features from NDJSON files, and clicked objects with varying keys."""

from __future__ import annotations

from geotime.operators.routes import normalize_click_records
from geotime.plans.ingest import load_ndjson_files

FEATURE = '{"type":"Feature","properties":{"osm_id":%d,"name":"x","type":"city"},"geometry":{"type":"Point","coordinates":[9.5,45.5]}}'


def test_files_load_by_folder_and_suffix(spark, tmp_path):
    files = {"a/places/one.ndjson": [FEATURE % 1, "", "{broken", f"  {FEATURE % 2} "], "a/places/two.ndjson.tmp": [FEATURE % 3],
             "a/buildings/three.ndjson": [FEATURE % 4], "b/points/four.ndjson": [FEATURE % 5], "b/roads/five.ndjson": ["{broken"], "b/points/my \u00e9 %file+ part%20.ndjson": [FEATURE % 6]}
    for name, lines in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))

    def load():
        rows = load_ndjson_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        return sorted((r["layer"], r["osm_id"], r["file_path"].rsplit("/", 1)[1], r["longitude"]) for r in rows)

    first = [("places", "1", "one.ndjson", 9.5), ("places", "2", "one.ndjson", 9.5), ("points", "5", "four.ndjson", 9.5),
             ("points", "6", "my \u00e9 %file+ part%20.ndjson", 9.5)]
    assert load() == first
    (tmp_path / "in/b/points/four.ndjson").write_text("")
    assert load() == [*first[:2], first[3]]


def test_first_key_present_counts(spark):
    clicks = spark.createDataFrame([
        (1, '{"OSM_ID":"7","osm_id":"8","NAME":" A ","type":"city","lon":9.1234565,"lat":45}'),
        (2, '{"osm_id":null,"LONGITUDE":null,"lon":1.5,"latitude":"n/a","Name":"no"}'),
        (3, "{}"), (4, None), (5, "{broken")], "pick_id long, record string")
    found = {r["pick_id"]: tuple(r)[1:] for r in normalize_click_records(clicks).collect()}
    assert found == {1: ("7", " A ", "city", "9.123457", "45.000000"), 2: ("", "", "", "", "n/a"),
                     3: ("",) * 5, 4: ("",) * 5, 5: ("",) * 5}
