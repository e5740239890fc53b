"""Typed tick tables: append trade and quote batches under a declared schema."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

# Declared columns of the two tick tables; instants keep microsecond precision.
TRADE_SCHEMA = StructType([
    StructField("type", StringType(), False), StructField("id", LongType(), False),
    StructField("ticker", StringType(), True), StructField("datetime", TimestampType(), False),
    StructField("price", DoubleType(), True), StructField("volume", LongType(), True)])
QUOTE_SCHEMA = StructType([
    StructField("type", StringType(), False), StructField("id", LongType(), False),
    StructField("ticker", StringType(), True), StructField("datetime", TimestampType(), False),
    StructField("ask", DoubleType(), True), StructField("bid", DoubleType(), True)])
REQUIRED = ("type", "id", "datetime")


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty typed Parquet table at ``path`` unless one exists."""
    try:
        spark.read.parquet(path).limit(0).collect()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def typed_batch(batch: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(rows that fit the schema, rejected rows): required fields must be present and castable."""
    cast = batch.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    flagged = cast.withColumn("_ok", ok)
    return flagged.filter("_ok").drop("_ok"), flagged.filter(~F.col("_ok")).drop("_ok")


def append_ticks(batch: DataFrame, path: str, schema: StructType, source: str) -> DataFrame:
    """Append one batch to the tick table at ``path``; return this run's counts.

    Rows are appended as they come (no de-duplication), so appending the same
    batch twice doubles the table. Rejected rows are written beside the table
    under ``_rejected`` for inspection.
    """
    spark = batch.sparkSession
    create_if_absent(spark, path, schema)
    good, bad = typed_batch(batch, schema)
    good = good.persist()
    try:
        written = good.count()
        good.write.mode("append").parquet(path)
    finally:
        good.unpersist()
    bad.write.mode("append").parquet(os.path.join(os.path.dirname(path.rstrip("/")), "_rejected", source))
    rows_in = batch.count()
    return spark.createDataFrame(
        [(source, rows_in, written, rows_in - written)],
        "source string, rows_in bigint, rows_written bigint, rows_rejected bigint")


def load_ticks(trades: DataFrame, quotes: DataFrame, target: str) -> DataFrame:
    """Append trades to ``target/trade`` and quotes to ``target/quotes``; one count row per source."""
    t = append_ticks(trades, os.path.join(target, "trade"), TRADE_SCHEMA, "trades")
    q = append_ticks(quotes, os.path.join(target, "quotes"), QUOTE_SCHEMA, "quotes")
    return t.unionByName(q)
