"""Exact copies, near copies, benchmark items and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from geotime.llm import decontamination, exact_dedup, jobs, ngram_join, repeated_text
from geotime.llm.shingles import shingle_sets
from geotime.llm.suffix_array import maximal_repeats

DOCS = "doc_id long, text string, _row string, _id int, _digest string"


def _texts(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Made-up word salad with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    long = [" ".join(rng.choices(words, k=n)) for n in (60, 90, 120, 200, 35, 700)]
    rows: list[tuple[int | None, str | None]] = [(i, t) for i, t in enumerate(long)]
    for i in range(40):
        base = rng.choice(long[:4]).split()
        for _ in range(rng.randint(0, 5)):
            base[rng.randrange(len(base))] = rng.choice(words)
        rows.append((100 + i, " ".join(base)))
    rows += [(200, long[0].replace(" ", "\n\t ")), (201, long[0]), (201, long[0]), (202, None), (203, ""), (204, "   "), (205, "one two"),
             (206, "One, two!"), (207, " ".join(rng.choices(words, k=50)) + " " + long[4]), (None, long[1]), (208, "é" * 80), (209, "xé" * 80)]
    return rows


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], DOCS)


def test_exact_groups(spark):
    rows = _texts()
    groups: dict = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = sorted((str(i), str(min((k for k in own if k is not None), default=None)), len(own), hashlib.sha256(t.encode()).hexdigest())
                  for t, own in groups.items() for i in own)
    got = exact_dedup.exact_groups(_docs(spark, rows)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    kept = exact_dedup.drop_exact_copies(_docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "_row", "_id", "_digest"] and kept.count() == len(groups)
    assert exact_dedup.exact_groups(_docs(spark, [])).count() == 0


def test_similar_texts_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 7)  # several blocks for each crowded node
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 900)
    rows = [(i, t) for i, t in dict(r for r in _texts() if r[0] is not None).items()]
    sets = [set(s.tolist()) for s in shingle_sets([t for _, t in rows])]
    links = {i: {j for (j, _), b in zip(rows, sets, strict=True) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)}
             for (i, _), a in zip(rows, sets, strict=True)}
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_texts(_docs(spark, rows)).collect()}
    assert got == {i: (root[i], len(links[i])) for i in links} and sum(map(len, links.values())) > 50
    assert ngram_join.drop_near_copies(_docs(spark, rows)).count() == len(set(root.values()))
    assert ngram_join.similar_texts(_docs(spark, [])).count() == 0


def test_shingles_of_words():
    a, b, c, d = shingle_sets(["A b, c d e f", "a B c-d e f!", "a b c d e", "b"])
    assert a.tolist() == b.tolist() and len(a) == 2 and len(c) == 1 and c[0] in a and len(d) == 1
    assert [len(s) for s in shingle_sets([None, "", "..."])] == [0, 0, 0]


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate((6, 9, 20, 40, 59, 4))] + [(9, None), (10, ""), (11, words[0]), (12, f"{words[1]}, {words[2].upper()}!")]
    docs = [(1, None), (2, ""), (3, " ".join(words))]
    for i, (_, text) in enumerate(items[:6] * 4):
        part = text.upper().split()
        if i >= 12:
            part[len(part) // 2] = "changed"
        docs.append((10 + i, " ".join([*rng.choices(words, k=rng.choice((5, 300, 5000))), *part, "end"])))

    def grams(text, n):
        w = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}

    want = set()
    for i, q in items:
        if n := min(5, len(re.findall(r"[a-z0-9]+", (q or "").lower()))):
            want |= {(d, i) for d, t in docs if len(grams(q, n) & grams(t, n)) >= 0.8 * len(grams(q, n))}
    assert {(3, 11), (3, 12), (15, 5)} <= want
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated_pairs(_docs(spark, docs), table).collect()}
    assert got == want and len(want) > 10
    assert decontamination.drop_contaminated(_docs(spark, docs), table).count() == len(docs) - len({d for d, _ in want})


@pytest.mark.parametrize("shard_bytes", [repeated_text.SHARD_BYTES, 700])
def test_removed_repeats_equal_brute_force(spark, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard_bytes)
    rows = _texts()
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            key = data[at:at + 50]
            first[key] = min(first.get(key, 1 << 62), 1 << 62 if i is None else i)
    want, left = [], []
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < (1 << 62 if i is None else i):
                gone |= set(range(at, at + 50))
        kept = bytes(c for at, c in enumerate(data) if at not in gone)
        want.append((str(i), len(data), len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(kept).hexdigest()))
        starts, ends = (sorted(at for at in gone if at + step not in gone) for step in (-1, 1))
        left.append((str(i), [(b, e + 1) for b, e in zip(starts, ends, strict=True)], kept))
    got = repeated_text.remove_repeats(_docs(spark, rows)).collect()
    assert sorted((str(r.doc_id), [tuple(s) for s in r.removed], bytes(r.kept)) for r in got) == sorted(left)
    _docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.remove_repeated_text(spark, str(tmp_path)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)


def test_maximal_repeats_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        strings = list({"".join(rng.choices("abc", k=rng.randint(0, 25))).encode() for _ in range(5)})
        found, places, want = maximal_repeats(strings, 3), {}, set()
        for o, s in enumerate(strings):
            for i in range(len(s)):
                for j in range(i + 3, len(s) + 1):
                    places.setdefault(s[i:j], set()).add((o, i))
        for text, at in places.items():
            after = {strings[o][i + len(text):i + len(text) + 1] or (o, i) for o, i in at}
            before = {strings[o][i - 1:i] if i else (o, i) for o, i in at}
            if len(at) > 1 and len(after) > 1 and len(before) > 1:
                want.add((len(text), frozenset(at)))
        got = {(int(n), frozenset((int(found.owner[i]), int(found.offset[i])) for i in range(a, b + 1)))
               for n, a, b in zip(found.length, found.first, found.last, strict=True)}
        assert got == want
