"""Streaming dollar ledger of arriving yen payments, keyed by transaction id.

Each micro-batch of payments is converted at its as-of USD rate (a static
rate table) and upserted into the ledger: the batch is one version of the
ledger table and a read keeps, per transaction id, the row of its latest
version. A redelivered payment therefore replaces its row instead of adding
another, across batches, stops and restarts.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from geotime.operators.markets import convert_payments_usd
from geotime.plans.versioned import read_latest, write_version
from geotime.streaming.common import file_stream, run_batches

PAYMENT_SCHEMA = StructType([
    StructField("transaction_id", StringType()), StructField("transaction_time", TimestampNTZType()),
    StructField("amount_jpy", LongType())])
LEDGER_COLUMNS = ["transaction_id", "transaction_time", "rate_timestamp", "rate_usd", "amount_jpy", "amount_usd"]


def start_payment_ledger(spark: SparkSession, source: str, fx_rates: DataFrame, target: str, checkpoint: str, *,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Stream payment files under ``source`` into the ledger at ``target``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(["transaction_id"])
        write_version(convert_payments_usd(once, fx_rates).select(*LEDGER_COLUMNS), target, batch_id)

    payments = file_stream(spark, source, PAYMENT_SCHEMA, glob=glob, max_files_per_trigger=max_files_per_trigger)
    return run_batches(payments, handle, checkpoint, available_now=available_now)


def read_ledger(spark: SparkSession, target: str) -> DataFrame:
    """The ledger: one row per transaction id, from its most recent batch."""
    return read_latest(spark, target, ["transaction_id"]).select(*LEDGER_COLUMNS)


