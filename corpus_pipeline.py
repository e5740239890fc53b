"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and works on all that the one before kept. Its
result is written as Parquet and read again for the next. ``root`` holds the table
of benchmark items.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from geotime.llm import decontamination, exact_dedup, language_id, ngram_join, packing
from geotime.session import new_work_dir, read_table


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text has a language."""
    return language_id.drop_unidentified(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def keep_first_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near copies."""
    return ngram_join.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of all documents in pieces, with their place in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("identify languages", keep_identified),
    ("drop exact copies", keep_first_copies),
    ("drop near copies", keep_first_similar),
    ("drop contaminated documents", keep_uncontaminated),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; the packed pieces."""
    docs, folder = read_table(spark, root, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
