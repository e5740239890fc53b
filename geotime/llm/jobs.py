"""One function per corpus job: ``(spark, root) -> DataFrame`` over the tables ``<root>/<table>.parquet``."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotime.llm import (
    decontamination,
    exact_dedup,
    language_id,
    ngram_join,
    packing,
    personal_data,
    quality_rules,
    repeated_text,
    shard_ring,
    token_files,
    warc,
)
from geotime.session import read_table


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return decontamination.contaminated_pairs(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archive_pages(read_table(spark, root, "pages"))


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one holds, with a digest of what is left."""
    left = repeated_text.remove_repeats(read_table(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return (left.withColumn("n_removed", n_removed)
            .select("doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def join_similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document under five-word Jaccard similarity."""
    return ngram_join.similar_texts(read_table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(read_table(spark, root, "documents"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of all documents in the training sequences, with a checksum of its ids."""
    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(part.values.to_numpy().astype("<u4").tobytes()) for part in ids], pa.int64())

    packed = packing.pack_documents(read_table(spark, root, "documents"))
    return packed.select("doc_id", "start", "length", checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids written to compact files and read back, as lengths and checksums."""
    read = token_files.tokenize_to_files(read_table(spark, root, "documents"))
    return read.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def group_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stands for each text."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality_rules.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def deal_over_shards(spark: SparkSession, root: str, shards: int = 40, overhead: int = 16) -> DataFrame:
    """The shard of every document and its number there; the shards' row counts differ by one at most.

    A document's size is the UTF-8 bytes of its text and the ``overhead`` bytes of its record.
    """
    dealt = shard_ring.assign_shards(read_table(spark, root, "documents"), shards)
    return dealt.select("doc_id", (F.col("size") + overhead).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
