"""Benchmark items inside documents: containment search by MinHash, DataFrame functions only.

An item and a document are compared as sets of five-word shingles. A document is
contaminated by an item when it holds at least ``threshold`` of the item's
shingles. Short items in long documents have a Jaccard similarity near zero, so
the sketches lie on the item's side: items are partitioned by size, and each
size class keeps as many of its items' smallest shingle hashes (a bottom-k
MinHash) as make one of them certain to occur in every document that holds the
threshold share. Documents that hit a sketch are candidates; their share is
then counted exactly over all shingles.

Words are runs of letters and digits in lower case. Null texts are empty. An item of
one to four words has one shingle, all its words, which is looked up among the
documents' shingles of that length. An item without words matches nothing. Rows with
one doc_id count as one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from geotime.session import written


SHINGLE_WORDS = 5
THRESHOLD = 0.8

#: Sketch rows broadcast at a time (12 MB); a larger set of items is searched in blocks.
BLOCK_ROWS = 500_000


def _with_words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_words``, the words of the text."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    # The generator keeps the optimizer from copying the split into every use of its result.
    return rows.select("*", F.explode_outer(F.array(words)).alias("_words"))


def _shingles(*lengths: int) -> Column:
    """One hash for each run of ``_words`` that has one of ``lengths``."""
    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("_words") - (n - 1))
        return F.when(F.size("_words") >= n, F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, n)))).otherwise(
            F.array().cast("array<long>"))

    return F.concat(*[of_length(n) for n in lengths])


def contaminated_pairs(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every (document, item) pair whose document holds ``threshold`` of the item's shingles.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns doc_id,
    item_id, shared (the item's shingles found), item_shingles and containment.
    """
    own = F.when(F.size("_words") < SHINGLE_WORDS, F.array(F.xxhash64("_words"))).otherwise(_shingles(SHINGLE_WORDS))
    sized = (_with_words(items.select("item_id", "text").distinct().withColumn("_item", F.xxhash64("item_id", "text")))
             .where(F.size("_words") > 0)
             .select("item_id", "_item", F.least(F.size("_words"), F.lit(SHINGLE_WORDS)).alias("_length"),
                     F.array_sort(F.array_distinct(own)).alias("_shingles"))
             .withColumn("item_shingles", F.size("_shingles")))
    sized = written(sized, "benchmark-items")
    lengths = sorted({SHINGLE_WORDS, *(r["_length"] for r in sized.select("_length").distinct().collect())})
    largest_of_class = F.pow(F.lit(2), F.floor(F.log2("item_shingles")) + 1) - 1
    sketch_size = F.floor(largest_of_class * (1 - threshold) + 1e-9) + 1
    sketches = written(sized.select("_item", sketch_size.alias("_k"), F.posexplode("_shingles").alias("_rank", "_hash"))
                       .where("_rank < _k").select("_hash", "_item"), "benchmark-sketches")

    doc_hashes = _with_words(docs.select("doc_id", "text")).select("doc_id", F.explode_outer(_shingles(*lengths)).alias("_hash"))
    blocks = max(1, math.ceil(sketches.count() / BLOCK_ROWS))
    candidates = None
    for block in range(blocks):
        part = sketches.where(F.pmod("_hash", F.lit(blocks)) == block)
        hits = doc_hashes.join(F.broadcast(part), "_hash").select("doc_id", "_item").distinct()
        candidates = hits if candidates is None else candidates.union(hits).distinct()
    candidates = written(candidates, "contamination-candidates")

    ids = candidates.select(F.col("doc_id").alias("_id")).distinct()
    suspects = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    wanted = sized.select("_item", F.explode("_shingles").alias("_hash"))
    found = (_with_words(suspects)
             .select("doc_id", F.explode_outer(F.array_distinct(_shingles(*lengths))).alias("_hash"))
             .join(wanted, "_hash").groupBy("doc_id", "_item").agg(F.count_distinct("_hash").alias("shared")))
    share = F.col("shared") / F.col("item_shingles")
    return (found.join(sized.select("_item", "item_id", "item_shingles"), "_item")
            .where(share >= threshold)
            .select("doc_id", "item_id", "shared", "item_shingles", share.alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns kept."""
    bad = contaminated_pairs(docs, items, threshold).select(F.col("doc_id").alias("_bad")).distinct()
    bad = written(bad, "contaminated-ids")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    return rows.join(bad, F.col("_id").eqNullSafe(F.col("_bad")), "left_anti").select("_row.*")
