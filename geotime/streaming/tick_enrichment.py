"""Streaming as-of enrichment of trades with quotes, late quotes included.

Trades and quotes arrive as two file streams (in arrival order) and are read
by one query. Each micro-batch:

1. gives every new trade a row id (``<batch>-<n>``) and appends the new trades
   and quotes to logs, as version ``batch_id`` so a replay overwrites itself;
2. picks the trades whose answer may change: the new trades, and earlier
   trades of a ticker that received a quote at or before their time;
3. recomputes the as-of match of just those trades against all quotes of
   their tickers and writes the answers as version ``batch_id``.

Reading keeps each trade row's latest answer, so once both streams are
consumed the result equals the batch as-of join, one row per trade row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from geotime.operators.asof import asof_join
from geotime.operators.markets import QUOTE_TIE_BREAK, TRADE_QUOTE_COLUMNS
from geotime.plans.versioned import VERSION_COL, read_latest, write_version
from geotime.streaming.common import file_stream, run_batches

TRADE_SCHEMA = StructType([
    StructField("type", StringType()), StructField("id", LongType()), StructField("ticker", StringType()),
    StructField("datetime", TimestampType()), StructField("price", DoubleType()),
    StructField("volume", LongType()), StructField("loaded_at", TimestampType())])
QUOTE_SCHEMA = StructType([
    StructField("type", StringType()), StructField("id", LongType()), StructField("ticker", StringType()),
    StructField("datetime", TimestampType()), StructField("ask", DoubleType()),
    StructField("bid", DoubleType()), StructField("loaded_at", TimestampType())])
_TICK_COLUMNS = ["type", "id", "ticker", "datetime", "price", "volume", "ask", "bid", "loaded_at"]


def _as_ticks(df: DataFrame, source: str) -> DataFrame:
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("double" if c != "volume" else "long").alias(c)
            for c in _TICK_COLUMNS]
    return df.select(*cols, F.lit(source).alias("_source"))


def _handler(spark: SparkSession, target: str, bucket_seconds: int):
    trades_log = os.path.join(target, "trades_log")
    quotes_log = os.path.join(target, "quotes_log")
    answers = os.path.join(target, "answers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_trades = batch.filter(F.col("_source") == "trade").select(
            F.concat_ws("-", F.lit(str(batch_id)), F.monotonically_increasing_id().cast("string")).alias("trade_row"),
            "type", "id", "ticker", "datetime", "price", "volume", "loaded_at")
        new_quotes = batch.filter(F.col("_source") == "quote").select(
            "type", "id", "ticker", "datetime", "ask", "bid", "loaded_at")
        write_version(new_trades, trades_log, batch_id)
        write_version(new_quotes, quotes_log, batch_id)

        trades = spark.read.option("basePath", trades_log).parquet(trades_log).filter(
            F.col(VERSION_COL) <= batch_id)
        quotes = spark.read.option("basePath", quotes_log).parquet(quotes_log).filter(
            F.col(VERSION_COL) <= batch_id).drop(VERSION_COL)
        fresh_quotes = spark.read.parquet(os.path.join(quotes_log, f"{VERSION_COL}={batch_id}"))
        earliest_new = fresh_quotes.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
            F.min("datetime").alias("_first_new"))
        this_batch = trades.filter(F.col(VERSION_COL) == batch_id)
        reopened = (trades.filter(F.col(VERSION_COL) < batch_id).join(earliest_new, "ticker")
                    .filter(F.col("datetime") >= F.col("_first_new")).drop("_first_new"))
        affected = this_batch.unionByName(reopened).select(
            "trade_row", "type", "id", "ticker", "datetime", "price", "volume")
        tickers = affected.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
        relevant = quotes.join(tickers, "ticker", "left_semi").select("ticker", "datetime", "loaded_at", "bid", "ask")
        matched = asof_join(affected, relevant, left_time="datetime", right_time="datetime", by=["ticker"],
                            right_cols=["bid", "ask"], tie_break=QUOTE_TIE_BREAK, bucket_seconds=bucket_seconds,
                            matched_time="quote_datetime")
        write_version(matched.select(
            "trade_row", "type", "id", "ticker", F.col("datetime").alias("trade_datetime"),
            F.col("price").alias("trade_price"), F.col("volume").alias("trade_volume"),
            "quote_datetime", "bid", "ask"), answers, batch_id)

    return handle


def start_tick_enrichment(spark: SparkSession, trades_source: str, quotes_source: str, target: str,
                          checkpoint: str, *, trades_glob: str | None = None, quotes_glob: str | None = None,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          bucket_seconds: int = 3600) -> StreamingQuery:
    """Stream trade and quote files (folders, optionally filtered by name) into as-of answers."""
    trades = _as_ticks(file_stream(spark, trades_source, TRADE_SCHEMA, glob=trades_glob,
                                   max_files_per_trigger=max_files_per_trigger), "trade")
    quotes = _as_ticks(file_stream(spark, quotes_source, QUOTE_SCHEMA, glob=quotes_glob,
                                   max_files_per_trigger=max_files_per_trigger), "quote")
    return run_batches(trades.unionByName(quotes), _handler(spark, target, bucket_seconds), checkpoint,
                       available_now=available_now)


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    """Latest answer of every trade row: the streaming equivalent of the batch as-of join."""
    latest = read_latest(spark, os.path.join(target, "answers"), ["trade_row"])
    return latest.select(*TRADE_QUOTE_COLUMNS)
