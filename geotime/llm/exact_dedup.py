"""Exact duplicate texts, found by two-pass Bloom filtering with DataFrame functions only.

Pass one reads every text's digest and counts hits per bit of a bounded bit
array. The bits hit at least twice form a Bloom filter of digests that may
repeat. Pass two probes it with every row: a miss proves that a text is unique,
and its row passes straight through; only the hits are shuffled and grouped.
False hits cost a little shuffling and never change a result.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotime.llm.common import with_group_totals

#: Bits of one block, the size of Spark's bitmap functions (4 KB).
BLOCK_BITS = 32_768

#: The filter has a block for so many texts, and so many blocks at most: 256 MB, which
#: bounds the broadcast and suits some 160 million texts. Beyond that more unique texts are
#: shuffled, at last all of them; a second pass over all digests would cost more.
TEXTS_PER_BLOCK = 2_500
MOST_BLOCKS = 65_536

#: White-space runs that differ from one plain space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white-space runs made even, as lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256)


def filter_blocks(texts: int) -> int:
    """Blocks of the filter for a number of texts."""
    return min(max(-(-texts // TEXTS_PER_BLOCK), 1), MOST_BLOCKS)


def _bits(digest: str, blocks: int) -> tuple[Column, list[Column]]:
    """Block of a digest and its two bits there."""
    h = F.xxhash64(F.col(digest))
    return (F.pmod(F.xxhash64(h), F.lit(blocks)).cast("int"),
            [F.pmod(F.shiftright(h, n), F.lit(BLOCK_BITS)).cast("int") for n in (16, 40)])


def repeated_filter(digests: DataFrame, digest: str, blocks: int) -> DataFrame:
    """Bloom filter of the digests that may occur in several rows: (block, bits)."""
    block, bits = _bits(digest, blocks)
    return (digests.select(block.alias("_block"), F.explode(F.array(*bits)).alias("_bit"))
            .groupBy("_block", "_bit").count().where("count > 1")
            .groupBy("_block").agg(F.bitmap_construct_agg(F.col("_bit").cast("long")).alias("_bitmap")))


def mark_possible_repeats(rows: DataFrame, digest: str, bloom: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``_maybe``: false only where the digest is certainly unique."""
    block, bits = _bits(digest, blocks)

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("_bitmap"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), bit % 8) == 1

    hit = is_set(bits[0]) & is_set(bits[1])
    return (rows.withColumn("_block", block).join(F.broadcast(bloom), "_block", "left")
            .withColumn("_maybe", F.coalesce(hit, F.lit(False))).drop("_block", "_bitmap"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns doc_id, keep_id (smallest doc_id with an equal text), group_size,
    kept and text_sha256 of the evened text. A null doc_id is larger than any
    other. Rows that repeat a document's id and text are all marked as kept.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")).checkpoint()
    blocks = filter_blocks(digests.count())
    marked = mark_possible_repeats(digests, "text_sha256", repeated_filter(digests, "text_sha256", blocks), blocks)
    single = marked.where(~F.col("_maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    grouped = with_group_totals(
        marked.where("_maybe").drop("_maybe"), "text_sha256", F.col("doc_id"),
        {"keep_id": (F.min("doc_id"), F.min("keep_id")), "group_size": (F.count(F.lit(1)), F.sum("group_size"))})
    return (single.unionByName(grouped)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: that of the smallest doc_id, all columns kept.

    Unique texts are never shuffled. Of rows that repeat a document's id and
    text, one stays.
    """
    digest = text_digest(F.col("text")).alias("_digest")
    blocks = filter_blocks(docs.count())
    bloom = repeated_filter(docs.select(digest), "_digest", blocks)
    rows = mark_possible_repeats(docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), digest), "_digest", bloom, blocks)
    single = rows.where(~F.col("_maybe")).select("_row.*")
    maybe = rows.where("_maybe")
    # Joined on digest and id together, a huge group of copies spreads over all tasks.
    first = maybe.groupBy("_digest").agg(F.min("_id").alias("_keep"))
    stay = (maybe.join(first.withColumnRenamed("_digest", "_same"),
                       (F.col("_digest") == F.col("_same")) & F.col("_id").eqNullSafe(F.col("_keep")), "left_semi")
            .groupBy("_digest").agg(F.first("_row").alias("_row")).select("_row.*"))
    return single.unionByName(stay)
