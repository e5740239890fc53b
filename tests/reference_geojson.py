"""Plain-Python statement of the staged-line curation rules, used as a brute-force check."""

from __future__ import annotations

import json
import re

MAP_LAYERS = ("places", "points", "railways", "roads", "waterways")


def _no_dup_object_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_object(text: str):
    if not re.match(r"^\s*\{", text):
        return None
    try:
        v = json.loads(text, object_pairs_hook=_no_dup_object_pairs)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _pos(p) -> bool:
    return (isinstance(p, list) and len(p) >= 2 and all(_num(x) for x in p)
            and -180 <= p[0] <= 180 and -90 <= p[1] <= 90)


def _line(line) -> bool:
    return isinstance(line, list) and len(line) >= 2 and all(_pos(p) for p in line)


def _ring(r) -> bool:
    return isinstance(r, list) and len(r) >= 4 and all(_pos(p) for p in r) and r[0] == r[-1]


def _polygon(poly) -> bool:
    return isinstance(poly, list) and len(poly) >= 1 and all(_ring(r) for r in poly)


def check_geometry(g):
    """(kind, lon, lat, vertex_count) for a valid geometry, else (None, None, None, None)."""
    none = (None, None, None, None)
    if not isinstance(g, dict) or not isinstance(g.get("type"), str):
        return none
    kind, c = g["type"], g.get("coordinates")
    if kind == "Point" and isinstance(c, list) and len(c) == 2 and _pos(c):
        return kind, float(c[0]), float(c[1]), 1
    if kind == "LineString" and _line(c):
        return kind, None, None, len(c)
    if kind == "MultiPoint" and isinstance(c, list) and len(c) >= 1 and all(_pos(p) for p in c):
        return kind, None, None, len(c)
    if (kind == "MultiLineString" and isinstance(c, list) and all(isinstance(x, list) for x in c)
            and all(len(x) == 0 or _line(x) for x in c) and any(len(x) > 0 for x in c)):
        return kind, None, None, sum(len(x) for x in c)
    if kind == "Polygon" and _polygon(c):
        return kind, None, None, sum(len(r) for r in c)
    if kind == "MultiPolygon" and isinstance(c, list) and len(c) >= 1 and all(_polygon(q) for q in c):
        return kind, None, None, sum(len(r) for q in c for r in q)
    return none


def _text_id(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, str):
        return v
    return None


def curate_rows(rows):
    """Curated tuples for ``(line_id, file_path, line_number, value)`` rows."""
    out = []
    for line_id, path, _, value in rows:
        if not path.endswith(".ndjson"):
            continue
        parts = path.split("/")
        layer = parts[6] if len(parts) > 6 else ""
        if layer not in MAP_LAYERS:
            continue
        v = parse_object(value)
        if v is None:
            continue
        props = v.get("properties") if isinstance(v.get("properties"), dict) else {}
        name = props.get("name") if isinstance(props.get("name"), str) else None
        typ = props.get("type") if isinstance(props.get("type"), str) else None
        kind, lon, lat, n = check_geometry(v.get("geometry"))
        out.append((line_id, layer, _text_id(props.get("osm_id")), name, typ, kind, lon, lat, n))
    return out
