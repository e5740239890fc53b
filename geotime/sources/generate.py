"""Seeded synthetic sales and exchange rates for sizing the currency as-of join.

The sizing workload for the currency as-of join is a million yen sales at
random times over a year, matched against one USD rate per minute. These
generators build those shapes with ``spark.range``, so they scale to any row
count across the cluster and give identical rows for a seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

YEAR_SECONDS = 31_536_000
START = "2024-01-01 00:00:00"


def _draw(seed: int, salt: str, idx) -> F.Column:
    """A non-negative 63-bit hash of (seed, salt, row index)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(salt), idx) % F.lit(1 << 62))


def generate_sales(spark: SparkSession, n: int = 1_000_000, seed: int = 0) -> DataFrame:
    """``transaction_id, transaction_time, amount_jpy``: UUID-shaped ids, times 1 to 31,536,000 s
    after 2024-01-01 (zone-free), amounts 100 to 10,000 yen."""
    idx = F.col("id")
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), idx.cast("string")))
    uuid = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
    offset = F.lit(1) + _draw(seed, "time", idx) % F.lit(YEAR_SECONDS)
    when = F.timestamp_add("SECOND", offset, F.lit(START).cast("timestamp_ntz"))
    amount = F.lit(100) + _draw(seed, "amount", idx) % F.lit(9901)
    return spark.range(n).select(uuid.alias("transaction_id"), when.alias("transaction_time"),
                                 amount.cast("bigint").alias("amount_jpy"))


def generate_rates(spark: SparkSession, n: int = 525_600, seed: int = 0) -> DataFrame:
    """``rate_time, currency, rate_usd``: one USD rate per minute from 2024-01-01 (zone-free),
    130 to 150 yen plus 0 to 99 sen."""
    idx = F.col("id")
    when = F.timestamp_add("MINUTE", idx, F.lit(START).cast("timestamp_ntz"))
    whole = F.lit(130) + _draw(seed, "yen", idx) % F.lit(21)
    cents = _draw(seed, "sen", idx) % F.lit(100)
    rate = (whole * 100 + cents).cast("decimal(12,0)") / F.lit(100)
    return spark.range(n).select(when.alias("rate_time"), F.lit("USD").alias("currency"),
                                 rate.cast("decimal(10,2)").alias("rate_usd"))
