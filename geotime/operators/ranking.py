"""Top-k rows per group without gathering a large group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPLITS = 64


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, *,
                    split_on: str, rank_col: str = "rank", splits: int = DEFAULT_SPLITS) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k in ``rank_col``.

    Rows are first ranked within (group, hash of ``split_on`` mod ``splits``),
    keeping ``k`` per piece, so a group holding a third of all rows is cut into
    ``splits`` tasks; the final ranking then sees at most ``k * splits`` rows
    per group. ``order`` must be a total order for the result to be unique.
    """
    piece = F.pmod(F.xxhash64(F.col(split_on)), F.lit(splits))
    first = Window.partitionBy(*keys, piece).orderBy(*order)
    pre = df.withColumn("_piece_rank", F.row_number().over(first)).filter(F.col("_piece_rank") <= k)
    final = Window.partitionBy(*keys).orderBy(*order)
    return (pre.drop("_piece_rank").withColumn(rank_col, F.row_number().over(final))
            .filter(F.col(rank_col) <= k))
