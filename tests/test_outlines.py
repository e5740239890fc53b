"""Served areas against a square-by-square search, and outlines against the squares they hold."""

from __future__ import annotations

import json
import math
import random

from geotime.operators.outlines import rings, served_areas, touched_squares

R = 6371.01


def _km(lon1, lat1, lon2, lat2):
    p, q = math.radians(lat1), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * math.asin(min(1, math.sqrt(h))) * R


def _filled(outlines):
    """The squares inside closed rings, by crossing their vertical edges."""
    found, edges = set(), [(a[0], *sorted((a[1], b[1]))) for ring in outlines for a, b in zip(ring, ring[1:], strict=False) if a[0] == b[0]]
    if not edges:
        return found
    for y in range(min(e[1] for e in edges), max(e[2] for e in edges)):
        xs = sorted(x for x, low, high in edges if low <= y < high)
        found |= {(x, y) for a, b in zip(xs[::2], xs[1::2], strict=True) for x in range(a, b)}
    return found


def _areas(squares):
    left, found = set(squares), []
    while left:
        todo, own = [min(left)], set()
        while todo:
            x, y = square = todo.pop()
            if square in left:
                left.remove(square)
                own.add(square)
                todo += [(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)]
        found.append(own)
    return found


def _corners(squares):
    around: dict = {}
    for x, y in squares:
        for dx, dy, side in ((0, 0, 1), (1, 0, 2), (1, 1, 4), (0, 1, 8)):
            around[x + dx, y + dy] = around.get((x + dx, y + dy), 0) + side
    return [(x, y, s) for (x, y), s in around.items() if s not in (3, 6, 9, 12, 15)]


def _check_rings(found, squares):
    assert _filled(found) == squares
    for i, ring in enumerate(found):
        area = sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(ring, ring[1:], strict=False))
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 and (area > 0) == (i == 0)
        steps = [(a[0] == b[0], a[1] == b[1]) for a, b in zip(ring, ring[1:], strict=False)]
        assert all(s != t and sum(s) == 1 for s, t in zip(steps, steps[1:] + steps[:1], strict=True))


def test_rings_of_random_areas():
    rng = random.Random(6)
    for _ in range(300):
        size = rng.randint(1, 9)
        for own in _areas({(rng.randrange(size), rng.randrange(size)) for _ in range(rng.randint(1, 70))}):
            _check_rings(rings(_corners(own)), own)


def test_touched_squares_equal_sampled_edges(spark):
    stations = [(9.0, 45.0), (9.0078, 45.0078), (180.0, 10.0), (-179.999, 60.0), (12.3, 89.99), (77.0, -89.5)]
    got = {(r.cell_x, r.cell_y) for r in touched_squares(spark.createDataFrame(stations, "longitude double, latitude double"), 2.0).collect()}
    unsure = set()
    for lon, lat in stations:
        y0 = math.floor(lat * 64)
        xs = range(-11520, 11520) if abs(lat) > 89.9 else [(math.floor(lon * 64) + k + 11520) % 23040 - 11520 for k in range(-60 if lat > 80 else -9, 61 if abs(lat) > 80 else 10)]
        for x in (xs[::97] if len(xs) > 1000 else xs):
            for y in range(max(-5760, y0 - 3), min(5759, y0 + 3) + 1):
                inside = x <= lon * 64 <= x + 1 and y <= lat * 64 <= y + 1
                least = 0 if inside else min(_km(lon, lat, (x + a) / 64, (y + b) / 64) for k in range(101) for a, b in ((k / 100, 0), (k / 100, 1), (0, k / 100), (1, k / 100)))
                if abs(least - 2) < 0.001:
                    unsure.add((x, y))
                elif least < 2:
                    assert (x, y) in got, (lon, lat, x, y)
                elif all(_km(*s, (x + .5) / 64, (y + .5) / 64) > 5 for s in stations if s != (lon, lat)):
                    assert (x, y) not in got, (lon, lat, x, y)


def test_served_areas(spark):
    rng = random.Random(2)
    stations = [(9 + rng.random() / 3, 45 + rng.random() / 3) for _ in range(60)] + [(179.999, 5.0), (180.0, 5.0), (180.0, 5.0), (0.0, 90.0), (None, 1.0)]
    table = spark.createDataFrame(stations, "longitude double, latitude double")
    squares = {(r.cell_x, r.cell_y) for r in touched_squares(table, 1.0).collect()}
    rows = {(r.cell_x, r.cell_y): r for r in served_areas(table).collect()}
    areas = {min(own): own for own in _areas(squares)}
    assert set(rows) == set(areas) and len(areas) > 5 and sum(r.station_count for r in rows.values()) == len(stations) - 1
    for first, own in areas.items():
        outline = [[(int(x * 64), int(y * 64)) for x, y in ring] for ring in json.loads(rows[first].outline)["coordinates"]]
        assert rows[first].square_count == len(own)
        _check_rings(outline, own)
    assert served_areas(table.limit(0)).count() == 0
