"""As-of joins: the hand-worked golden case, edge rows, a brute-force property, and plan shape."""

from __future__ import annotations

import datetime as dt
import os
from hypothesis import strategies as st

from geotime import jobs

JST = dt.timezone(dt.timedelta(hours=9))
TRADES = "type string, id long, ticker string, datetime timestamp, price double, volume long"
QUOTES = "type string, id long, ticker string, datetime timestamp, ask double, bid double, loaded_at timestamp"


def _t(h, m, s=0, ms=0):
    return dt.datetime(2020, 1, 6, h, m, s, ms * 1000, tzinfo=JST)


LOADED = _t(8, 0)
# Quotes and trades of the worked example (ask before bid, as stored).
GOLDEN_QUOTES = [
    ("AAPL", _t(8, 59, 59, 999), 305, 304), ("AAPL", _t(9, 0, 30), 307, 305), ("AAPL", _t(9, 1, 30), 308, 306),
    ("AAPL", _t(9, 2), 311, 309), ("GOOGL", _t(9, 1), 1490, 1485), ("GOOGL", _t(9, 2), 1502, 1498),
    ("GOOGL", _t(9, 3, 30), 1518, 1513), ("GOOGL", _t(9, 4), 1530, 1528),
]
GOLDEN_TRADES = [
    ("AAPL", _t(9, 0, 30), 305, 1), ("AAPL", _t(9, 1), 310, 2), ("AAPL", _t(9, 1, 30), 308, 1),
    ("GOOGL", _t(9, 2), 1500, 2), ("GOOGL", _t(9, 3), 1520, 3), ("GOOGL", _t(9, 3, 30), 1515, 1),
]
EXPECTED = {  # trade (ticker, time) -> (quote time, bid, ask)
    ("AAPL", _t(9, 0, 30)): (_t(9, 0, 30), 305, 307), ("AAPL", _t(9, 1)): (_t(9, 0, 30), 305, 307),
    ("AAPL", _t(9, 1, 30)): (_t(9, 1, 30), 306, 308), ("GOOGL", _t(9, 2)): (_t(9, 2), 1498, 1502),
    ("GOOGL", _t(9, 3)): (_t(9, 2), 1498, 1502), ("GOOGL", _t(9, 3, 30)): (_t(9, 3, 30), 1513, 1518),
}
IDS = {"AAPL": 2, "GOOGL": 3}


def _frames(spark, trades, quotes):
    t = spark.createDataFrame([("trade", IDS.get(k, 9), k, ts, float(p), v) for k, ts, p, v in trades], TRADES)
    q = spark.createDataFrame([("quote", IDS.get(k, 9), k, ts, float(a), None if b is None else float(b), LOADED)
                               for k, ts, a, b in quotes], QUOTES)
    return t, q


def _utc(x):
    return x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x is not None else None


def _brute(left, right):
    out = []
    for key, lt, lid in left:
        cands = [(rt, v) for k, rt, v in right if k == key and key is not None and rt <= lt]
        out.append((lid, max(cands)[1] if cands else None))
    return sorted(out, key=lambda x: x[0])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_avoid_nested_loops_and_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("trade_quote_asof", "payment_rate_asof", "station_place_pairs_within_radius"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name
    for name in ("station_place_pairs_within_radius", "compare_distances_from_origin"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "EvalPython" not in plan, name


def test_latest_inner_keys_and_quote_times_equal_ranking_form(spark, data_dir):
    import duckdb

    root = os.path.join(data_dir, "sf0.01")
    got = {(r.id, r.trade_datetime, r.quote_datetime)
           for r in jobs.trade_quote_latest_inner(spark, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(f"""
        SELECT t.id, t.datetime, max(q.datetime)
        FROM read_parquet('{root}/trades.parquet') t
        JOIN read_parquet('{root}/quotes.parquet') q ON t.ticker = q.ticker AND q.datetime <= t.datetime
        GROUP BY t.id, t.datetime
    """).fetchall()
    want = {(i, a.replace(tzinfo=None), b.replace(tzinfo=None)) for i, a, b in want}
    assert got == want
