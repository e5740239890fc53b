"""Each query with a reference SQL file equals DuckDB's answer to it on the sf0.01 tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from geotime import jobs
from tests.compare import assert_same, duckdb_rows, spark_rows

SQL_DIR = Path(jobs.__file__).parent / "operators" / "sql"
TABLES = ["trades", "quotes", "payments", "fx_rates", "stop_picks", "feature_lines", "map_requests"]
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), sf001, TABLES)
    assert_same(spark_rows(df), expected)
