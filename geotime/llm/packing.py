"""Packing of tokenised documents into training sequences by minimum bin slack.

A document's ids are cut into pieces of the sequence length and one shorter
rest. Full pieces are sequences of their own. The rests are packed window by
window: of the lengths that remain, a dynamic program over subset sums, held as
the bits of one integer, picks the multiset that fills the window closest to
its capacity; back-tracking gives how often it takes each length. The choice is
repeated while the lengths last. Windows are chosen from the lengths alone, in groups
of bounded size, each large enough to leave almost no padding; the ids of the rests
then join their places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.llm.common import tokenizer_file
from geotime.llm.tokens import text_encoder
from geotime.session import written

CAPACITY = 2_048

#: Id that ends every document.
END_ID = 1

#: Rests packed together by one task, on average.
GROUP_ROWS = 20_000

#: Ids held at a time before their pieces are sent on, unless one document has more.
_CHUNK = 1 << 20

#: Sequences of one full piece are numbered from here, all others below.
_FULL = 1 << 62

_PIECES = "doc_id long, start long, length long, ids array<int>, doc_tokens long"


def _cut(doc_ids: list[int | None], ids: list[np.ndarray], capacity: int) -> pa.RecordBatch:
    sizes = np.array([len(i) for i in ids])
    starts = [np.arange(0, n, capacity) for n in sizes]
    owner = np.repeat(np.arange(len(ids)), [len(s) for s in starts])
    start = np.concatenate(starts)
    length = np.minimum(capacity, sizes[owner] - start)
    parts = pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), np.concatenate(ids).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()).take(pa.array(owner)), pa.array(start), pa.array(length), parts, pa.array(sizes[owner])],
        names=["doc_id", "start", "length", "ids", "doc_tokens"])


def pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids cut at multiples of ``capacity``: doc_id, start, length, ids, doc_tokens."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            doc_ids, held, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                held.append(np.append(encoder.encode(text.as_py()), np.uint32(END_ID)))
                size += len(held[-1])
                if size >= _CHUNK:
                    yield _cut(doc_ids, held, capacity)
                    doc_ids, held, size = [], [], 0
            if held:
                yield _cut(doc_ids, held, capacity)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, with how often each is taken, whose sum comes closest to ``capacity``.

    The longest remaining length is always taken, so that no length is left to
    the end. ``counts`` has the remaining number of each length.
    """
    order = sorted((n for n in counts if counts[n]), reverse=True)
    room = capacity - order[0]
    steps, sums = [], 1  # bit s of sums: the lengths so far can add up to s
    for length in order:
        left, take = counts[length] - (length == order[0]), 1
        while left > 0 and take * length <= room and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << take * length & (1 << room + 1) - 1
            left, take = left - take, 2 * take
        if sums >> room & 1:
            break
    at, taken = sums.bit_length() - 1, defaultdict(int, {order[0]: 1})
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= take * length
            taken[length] += take
    return dict(taken)


def minimum_slack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset for each of ``lengths``, all from 1 to ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    values, first, number = np.unique(lengths[order], return_index=True, return_counts=True)
    rows = {int(v): order[f:f + n] for v, f, n in zip(values, first, number, strict=True)}
    counts = {v: len(r) for v, r in rows.items()}
    windows = 0
    while counts:
        taken = fill_window(counts, capacity)
        times = min(counts[length] // n for length, n in taken.items())
        at = 0
        for length, n in taken.items():
            left = counts[length] - n * times
            chosen = rows[length][left:left + n * times].reshape(times, n)
            window[chosen] = windows + np.arange(times)[:, None]
            offset[chosen] = at + length * np.arange(n)
            at += length * n
            counts[length] = left
            if not left:
                del counts[length]
        windows += times
    return window, offset


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``parts`` with the sequence_id and offset of each piece.

    Pieces in a sequence follow one another from offset 0 without gaps and add up
    to ``capacity`` at most.
    """
    parts = written(parts.withColumn("_piece", F.monotonically_increasing_id()), "token-pieces")
    rests = parts.where(F.col("length") < capacity)
    groups = max(1, rests.count() // GROUP_ROWS)
    dealt = rests.select("_piece", "length", F.pmod(F.xxhash64("_piece"), F.lit(groups)).alias("_group"))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_piece")
        window, offset = minimum_slack(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"_piece": rows["_piece"].to_numpy(), "sequence_id": (int(key[0]) << 32) + window, "offset": offset})

    placed = dealt.groupBy("_group").applyInPandas(place, "_piece long, sequence_id long, offset long")
    full = parts.where(F.col("length") == capacity).select("*", (F.col("_piece") + _FULL).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return rests.join(placed, "_piece").unionByName(full).drop("_piece")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 ids, one row per piece with its ids.

    A null text is empty: its document is the end id alone.
    """
    return pack(pieces(docs, tokenizer))
