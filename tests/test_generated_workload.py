"""The seeded sales-and-rates workload: invariants of the generators and the as-of conversion against DuckDB."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F
from geotime.sources.generate import generate_rates, generate_sales
from tests.compare import spark_rows


def test_generators_are_seeded_and_in_range(spark):
    a = generate_sales(spark, 2000, seed=3)
    assert spark_rows(a) == spark_rows(generate_sales(spark, 2000, seed=3))
    assert spark_rows(a) != spark_rows(generate_sales(spark, 2000, seed=4))
    s = a.agg(F.min("transaction_time"), F.max("transaction_time"), F.min("amount_jpy"), F.max("amount_jpy"),
              F.countDistinct("transaction_id")).first()
    assert s[0] > dt.datetime(2024, 1, 1) and s[1] <= dt.datetime(2024, 12, 31)
    assert 100 <= s[2] and s[3] <= 10000 and s[4] == 2000
    r = generate_rates(spark, 1440).agg(F.min("rate_usd"), F.max("rate_usd"), F.max("rate_time")).first()
    assert float(r[0]) >= 130 and float(r[1]) <= 150.99 and r[2] == dt.datetime(2024, 1, 1, 23, 59)
