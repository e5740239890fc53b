"""Two-stage top-k equals a plain ranking, including a group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from geotime.operators.ranking import top_k_per_group


def test_top_k_matches_single_window(spark):
    rows = [(0, i % 97, i) for i in range(20000)]          # one hot group with many ties
    rows += [(g, (g * 7 + i) % 5, 100000 + g * 10 + i) for g in range(1, 50) for i in range(g % 9)]
    df = spark.createDataFrame(rows, "g int, score int, id long")
    order = [F.col("score").desc(), F.col("id")]
    got = {tuple(r) for r in top_k_per_group(df, ["g"], order, 7, split_on="id").select("g", "id", "rank").collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {tuple(r) for r in df.withColumn("rank", F.row_number().over(w)).filter("rank <= 7")
            .select("g", "id", "rank").collect()}
    assert got == want
