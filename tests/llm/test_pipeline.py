"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def _corpus(spark, data_dir, folder, rows=None):
    """Documents without a language label and with column names that the stages use themselves; one item each way."""
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    docs = docs.withColumns({"score": F.lit("s"), "_row": F.lit(1), "_id": F.lit(2), "keep_id": F.lit(3)})
    docs = docs if rows is None else docs.limit(rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_no_clean_document_is_lost_without_labels(spark, data_dir, tmp_path):
    docs = _corpus(spark, data_dir, tmp_path)
    kept, counts = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept = kept.checkpoint()
        counts.append(kept.count())
    assert counts == sorted(counts, reverse=True) and counts[1] >= 0.95 * counts[0] and counts[-1] > 0.6 * counts[0]
    texts = [" ".join(r.text.split()) for r in kept.select("text").collect()]
    assert len(set(texts)) == len(texts)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "length", F.size("ids").alias("n")).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in kept.select("doc_id").collect()} and all(r.n == r.length for r in pieces)


@pytest.mark.parametrize("rows", [0, 1])
def test_hardly_any_documents(spark, data_dir, tmp_path, rows):
    _corpus(spark, data_dir, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == rows
