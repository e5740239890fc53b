"""Streams stopped half-way and restarted on the same checkpoint end with exactly the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from geotime import jobs
from geotime.streaming import feature_ingest, payment_ledger
from tests.compare import spark_rows


def _stage(df, folder: str, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet folders split on ``key``; return their paths in arrival order."""
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p}")
        df.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == p).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(spark, staged: str, source: str) -> None:
    spark.read.parquet(staged).coalesce(1).write.mode("append").parquet(source)


def test_feature_stream_resumes_without_loss_or_copies(spark, sf001):
    work = tempfile.mkdtemp(prefix="geotime-restart-")
    lines = spark.read.parquet(os.path.join(sf001, "feature_lines.parquet"))
    staged = _stage(lines, os.path.join(work, "staged"), 4, "line_id")
    source, target, ck = (os.path.join(work, d) for d in ("source", "tables", "checkpoint"))
    for path in staged[:2]:
        _move_in(spark, path, source)
    feature_ingest.start_feature_ingest(spark, source, target, ck, max_files_per_trigger=1).awaitTermination()
    half = feature_ingest.read_features(spark, target).count()
    for path in staged[2:]:
        _move_in(spark, path, source)
    feature_ingest.start_feature_ingest(spark, source, target, ck, max_files_per_trigger=1).awaitTermination()
    done = feature_ingest.read_features(spark, target)
    want = jobs.curate_features(spark, sf001)
    assert 0 < half < want.count()
    assert spark_rows(done) == spark_rows(want.select(*done.columns))


def test_ledger_upserts_redelivered_payments_across_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="geotime-ledger-")
    payments = spark.read.parquet(os.path.join(sf001, "payments.parquet"))
    rates = spark.read.parquet(os.path.join(sf001, "fx_rates.parquet"))
    staged = _stage(payments, os.path.join(work, "staged"), 3, "transaction_time")
    source, target, ck = (os.path.join(work, d) for d in ("source", "ledger", "checkpoint"))
    _move_in(spark, staged[0], source)
    payment_ledger.start_payment_ledger(spark, source, rates, target, ck).awaitTermination()
    for path in staged[1:] + staged[:1]:  # the first file arrives again: every payment in it is redelivered
        _move_in(spark, path, source)
    payment_ledger.start_payment_ledger(spark, source, rates, target, ck).awaitTermination()
    ledger = payment_ledger.read_ledger(spark, target)
    want = jobs.convert_payments_usd(spark, sf001).dropDuplicates(["transaction_id"])
    assert ledger.count() == ledger.select("transaction_id").distinct().count()
    assert spark_rows(ledger) == spark_rows(want.select(*ledger.columns))
