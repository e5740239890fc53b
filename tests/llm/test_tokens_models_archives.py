"""Round trips of files and archives, packing, personal data, and held-out accuracy of the models."""

from __future__ import annotations

import io
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotime.llm import jobs, language_id, packing, personal_data, quality_rules, token_files, warc
from geotime.llm.common import open_folder, tokenizer_file
from geotime.llm.tokens import TextEncoder

TEXTS = [None, "", " ", "a  b\n\n c\t d  \n", "it's DON'T ...'s", "x y z", "é́ café Ü", "1,234.5 ((x)) <|endoftext|>",
         "\r\n\r\nq", "w" * 5000, "word " * 3000, "same", "same"]


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")


def _ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_those_of_whole_texts(name):
    plain, choose = Tokenizer.from_file(tokenizer_file(name)), random.Random(3)
    encoder = TextEncoder(tokenizer_file(name))
    signs = ["a", "B", "é", "\u0130", "\u03a3", "\u0301", " ", "  ", "\n", "\t", "'s", "\u2019", "12", ".", "!?", ",", "\x07", "\x00", "\x7f", "\x85",
             "<|endoftext|>", "<|EndOfText|>", "<|startoftext|>", "<|"]
    for _ in range(3_000):
        text = "".join(choose.choices(signs, k=choose.randint(1, 12)))
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text
    spelt = TextEncoder(tokenizer_file(name), special_strings=False).encode("a <|endoftext|> b")
    assert len(spelt) > len(encoder.encode("a <|endoftext|> b")) and plain.token_to_id("<|endoftext|>") not in spelt


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.array([7]), rng.integers(0, 50_000, 1024), np.full(100, 9), np.append(rng.integers(0, 30, 900), 2**32 - 1)):
        assert token_files.decode_block(token_files.encode_block(ids.astype("<u4"))).tolist() == ids.tolist()


def test_token_files_hold_every_document(spark, tmp_path):
    _docs(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in token_files.tokenize_to_files(_docs(spark)).withColumn("list", token_files.id_array("ids")).collect()}
    listed = {r.doc_id: tuple(r)[1:] for r in jobs.write_token_ids(spark, str(tmp_path)).collect()}
    whole: list = []
    for i, text in enumerate(TEXTS):
        ids = np.array([*_ids("byte_bpe_50k.json", text), 0], "<u4")
        assert got[i].list == ids.tolist() and listed[i] == (got[i].start, len(ids), zlib.crc32(ids.tobytes())) and got[i].start == len(whole)
        whole += ids.tolist()
    folder = str(tmp_path / "files")
    files = token_files.write_token_files(_docs(spark), folder)
    assert len(files) > 1
    for first, end in ((0, 1), (5, 5), (100, 2500), (1020, 1030), (0, len(whole)), (len(whole) - 3, len(whole) + 9), (len(whole), len(whole) + 1)):
        rows = token_files.read_token_range(spark, folder, files, first, end).orderBy("start").collect()
        assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == whole[first:end]
        assert not rows or rows[0].start == first
    assert token_files.tokenize_to_files(_docs(spark, [])).count() == 0


def test_packed_sequences_hold_every_id_once(spark):
    rows = packing.pack_documents(_docs(spark)).collect()
    sequences: dict = {}
    for i, text in enumerate(TEXTS):
        ids, at = np.array([*_ids("word_bpe_49k.json", text), 1], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and len(r.ids) == r.length and r.ids == ids[at:at + r.length].tolist()
            at += r.length
        assert at == len(ids)
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)]).tolist()]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048


def test_packing_job_lists_checksums_of_the_ids(spark, tmp_path):
    _docs(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in jobs.pack_sequences(spark, str(tmp_path)).collect()}
    want = {}
    for i, text in enumerate(TEXTS):
        ids = np.array([*_ids("word_bpe_49k.json", text), 1], "<u4")
        want |= {(i, at): (len(part := ids[at:at + 2048]), zlib.crc32(part.tobytes())) for at in range(0, len(ids), 2048)}
    assert got == want


def test_a_window_is_filled_as_well_as_any_subset():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        taken = packing.fill_window({n: lengths.count(n) for n in lengths}, 50)
        rest, sums = sorted(lengths)[:-1], {max(lengths)}
        for n in rest:
            sums |= {s + n for s in sums if s + n <= 50}
        assert sum(n * k for n, k in taken.items()) == max(sums) and all(k <= lengths.count(n) for n, k in taken.items())


def test_archives_round_trip_at_any_cut(spark):
    big = "<p>" + "éx" * 700
    pages = [(1, "http://a.test/ \n", big), (2, None, big), (9, "u", big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", "n")]
    table = spark.createDataFrame([(*p, "") for p in pages], "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in warc.archive_pages(table).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None),
        None: ("response", None)}
    assert all(got[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)
    data = b"".join(warc.record(i, "u", random.Random(i).randbytes(3000), "0", None, False, "d") for i in range(9))
    source = pa.PythonFile(io.BytesIO(data), mode="r")
    whole = list(warc.read_records(source, 0, len(data)))
    assert len(whole) == 9
    for size in (1, 997, 3100):
        if size > 1:
            assert [r for s in range(0, len(data), size) for r in warc.read_records(source, s, min(s + size, len(data)))] == whole


def test_patterns_equal_plain_expressions():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices("a1@.+- ()b%", k=30))
        assert list(personal_data.emails(text)) == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    # Numbers made up for this test; the card number is a well-known test value.
    text = "mail x.y@ex.test, from 10.0.0.255 and 10.0.0.256, card 4111 1111 1111 1111, phone +1 (555) 010-9999."
    found = personal_data.pattern_spans(text)
    assert {k: [text[s:e] for s, e in v] for k, v in found.items()} == {
        "email": ["x.y@ex.test"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}
    assert personal_data.pattern_spans("0" * 9000 + ".1.1.1 " + "@" * 9000)["email"] == []


def test_personal_data_of_odd_rows(spark, data_dir):
    rows = {r.doc_id: r for r in personal_data.find_personal_data(_docs(spark)).collect()}
    assert len(rows) == len(TEXTS) and rows[0].spans == "" and rows[0].n_email == 0
    found = personal_data.find_personal_data(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    total = found.agg(F.sum(F.expr("n_email + n_ip + n_card + n_phone")), F.sum("n_added")).first()
    assert total[0] > 50 and 0 < total[1] < total[0]


def test_long_texts_without_spaces_are_searched_in_one_pass():
    field = personal_data.SkipChainField({}, np.zeros((5, 5)), 1.0)
    for text in ("\u4e2d" * 1_000_000, "a1" * 500_000, "1." * 500_000):
        began = time.perf_counter()
        personal_data.find_spans(text, field)
        assert time.perf_counter() - began < 20


def test_folders_are_found_however_spark_writes_them(tmp_path):
    for written in (f"file:{tmp_path}/a b", f"file://{tmp_path}/a b", f"{tmp_path}/a b"):
        assert open_folder(written)[1] == f"{tmp_path}/a b"


def test_languages_of_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = language_id.identify_languages(docs).join(docs, "doc_id").where("held_out")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language_id.identify_languages(_docs(spark, [None, "", "12 !", "a"]).withColumn("lang", F.lit("en"))).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd.values())


def test_documents_without_language_labels_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    lettered = docs.where(F.col("text").rlike(r"\p{L}")).count()
    assert language_id.drop_unidentified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == lettered
    half = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "und").otherwise(F.col("lang")))
    # Columns named like those that the filter makes for itself.
    half = half.withColumns({"score": F.lit("s"), "lang_pred": F.lit(1), "_row": F.lit(2), "_lettered": F.lit(3), "_guess": F.lit(4)})
    kept = language_id.drop_unidentified(half)
    assert kept.columns == half.columns and kept.count() >= 0.995 * lettered
    assert language_id.drop_unidentified(docs.limit(0)).count() == 0


def test_texts_in_no_known_language_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    unseen = docs.where(language_id.held_out(5, 0))
    net = language_id.train(docs.where(~language_id.held_out(5, 0)))
    assert language_id.predict(unseen, net).where(F.col("score") < language_id.SCORE_FLOOR).count() <= 0.005 * unseen.count()
    every = sorted(r.score for r in language_id.predict(docs, net).select("score").collect())
    floor = every[len(every) // 10]
    kept = language_id.drop_unidentified(docs, floor).count()
    assert 0.8 * docs.count() < kept < docs.count()


def test_texts_that_mix_known_languages_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    languages = [r["lang"] for r in docs.where("lang is not null").select("lang").distinct().collect()]
    parts = [docs.where((F.col("lang") == lang) & (F.length("text") > 1500)).orderBy("doc_id").first()["text"][:1500] for lang in languages]
    mixed = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(" ".join(parts))})
    net = language_id.train(docs)
    found = language_id.predict(mixed, net).first()
    assert found["score"] < 0.5 < found["certainty"]
    assert language_id.drop_unidentified(docs.unionByName(mixed)).where("doc_id = -1").count() == 1


def test_quality_of_unseen_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scores = quality_rules.quality_scores(docs, labels)
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").count() == 0
    unseen = scores.join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (unseen[unseen.quality == q].score.to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    assert quality_rules.quality_scores(_docs(spark), labels.limit(0)).count() == len(TEXTS)
