"""Runs of words, sharding and whitening against brute force, on made-up texts and vectors."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from geotime.llm import jobs
from geotime.llm.periodic_runs import collapse, collapse_runs, word_runs
from geotime.llm.shard_ring import assign_shards
from geotime.llm.whitening import Spectrum, fit, usable, whitened

DOCS = "doc_id long, text string, shard string, runs int, place string"


def _runs(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(12, 2 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_word_runs_equal_brute_force():
    rng, total = random.Random(1), 0
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 6)):
            letters, n = rng.choice([1, 2, 2, 3, 5, 50]), rng.randint(0, 150)
            words = [rng.randrange(letters) for _ in range(n)]
            if n and rng.random() < 0.5:
                a = rng.randrange(n)
                p = 1 + (n - a) // rng.randint(2, 9)
                words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
            texts.append(words)
        want = [_runs(t) for t in texts]
        assert word_runs(texts) == want
        total += sum(map(len, want))
    assert total > 100


def test_long_runs_take_few_steps():
    assert word_runs([["a"] * 400_000, ["a", "b"] * 100_000]) == [[(0, 400_000, 1)], [(0, 200_000, 2)]]


def test_collapsed_documents(spark):
    line = "one two three four five six"
    texts = [None, "", " \t", f"head {line}\n{line}\v{line} tail", "é " * 30, " x " * 12, "a b c"]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(3, texts[3], None, None, None), (None, "b a", None, None, None)], DOCS)
    got = sorted((str(r.doc_id), [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    want = []
    for i, t in [*enumerate(texts), (3, texts[3]), (None, "b a")]:
        words = (t or "").encode().split()
        want.append((str(i), _runs(words), b" ".join(collapse(words, _runs(words))).decode()))
    assert got == sorted(want) and ("3", [(1, 18, 6)], f"head {line} tail") in got
    assert collapse_runs(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_their_rows(spark):
    rng = random.Random(2)
    # A third of all rows have one text.
    rows = [(i, "same" if i % 3 == 0 else None if i == 1 else "" if i == 2 else f"text {rng.randrange(2000)}", "x", 1, "y") for i in range(3000)]
    rows += [(5, "twice", "x", 1, "y")] * 2 + [(None, "é", "x", 1, "y")]
    docs = spark.createDataFrame(rows, DOCS)
    got = assign_shards(docs, 7).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted((str(i), len(b := (t or "").encode()), zlib.crc32(b)) for i, t, *_ in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    texts: dict = {}
    for r in got:
        texts.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(s) > 1 for s in texts.values()) < 15
    again = {(r.doc_id, r.text_crc32): r.shard for r in assign_shards(docs, 8).collect()}
    moved = [r for r in got if again[r.doc_id, r.text_crc32] not in (r.shard, 7)]
    assert len(moved) < 0.15 * len(rows)
    assert assign_shards(docs.limit(0), 7).count() == 0 and len(assign_shards(docs.limit(3), 7).collect()) == 3


def test_dealt_sizes_count_the_record(spark, tmp_path):
    texts = {1: "plain", 2: "é\U0001f600", 3: "", 4: None}
    spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts.items()], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.deal_over_shards(spark, str(tmp_path))
    assert dict(got.dtypes)["size"] == "bigint"
    assert {r.doc_id: (r.size, r.text_crc32) for r in got.collect()} == {
        i: (len(b := (t or "").encode()) + 16, zlib.crc32(b)) for i, t in texts.items()}


@pytest.mark.filterwarnings("error")
def test_rank_one_updates_equal_the_scatter_matrix():
    rng = np.random.default_rng(0)
    for trial in range(200):
        size, n = rng.integers(1, 9), rng.integers(0, 30)
        rows = rng.normal(size=(n, size)) * rng.choice([1, 0, 1e-3, 100], size=size)
        if trial % 3 == 0:
            rows = np.round(rows)  # equal eigenvalues and untouched directions
        if trial % 5 == 0 and n:
            rows[:] = rows[0]
        spectrum = Spectrum(size)
        for row in rows:
            spectrum.add(row)
        want = rows.T @ rows
        assert np.abs((spectrum.vectors * spectrum.values) @ spectrum.vectors.T - want).max() <= 1e-11 * max(1e-9, np.abs(want).max(initial=0))
        assert np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(len(spectrum.values))).max(initial=0) < 1e-11


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e6
    rows[:, 5] = 7.0  # no variance
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist() + odd)], "vec_id long, vector array<double>")
    kept = usable(table, "vector").repartition(5)
    assert kept.count() == 200
    found = fit(kept, 6)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(found.variances[:5], values[:0:-1], rtol=1e-9) and found.identity_error < 1e-9 and found.count == 200
    got = {r.vec_id: r.w for r in kept.select("vec_id", whitened(found)("vector").alias("w")).collect()}
    want = np.abs((rows - rows.mean(0)) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1]))
    assert all(np.allclose(np.abs(got[i][:5]), want[i], atol=1e-7) and got[i][5] is None for i in range(200))
    assert fit(table.limit(0)) is None and usable(table.limit(0), "vector").count() == 0
    alone = fit(table.limit(1))
    assert alone.variances.tolist() == [0.0] * 6 and alone.identity_error == 0
