"""Passages that repeat themselves back to back, found on a Re-Pair grammar of the words.

A run is a stretch of words with a smallest period q (words q apart are equal) that holds
at least two periods and ``LEAST`` words, and that no neighbouring word extends.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new symbol until no
pair repeats. Here each round replaces every pair that is more frequent than the pairs it
overlaps, in all documents of a batch at once. What is left of a document is joined by a
balanced tree. Every run then lies across the middle of some symbol that holds all of it. So
each symbol is searched once, around its middle only; what is found is copied to all places
that the symbol derives, and stretches inside a longer one of the same period are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a run has at least.
LEAST = 12

#: Words whose grammars are built at a time; a longer document is a batch of its own.
_BATCH_WORDS = 200_000

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _equal_words(words: np.ndarray, at: int, period: int, step: int, end: int) -> int:
    """How many places from ``at`` on, in direction ``step`` and before ``end``, equal the word a period later."""
    done, size = 0, 32
    while (room := min(size, (end - at) * step - done)) > 0:
        low = at + done if step > 0 else at - done - room + 1
        differs = (words[low:low + room] != words[low + period:low + period + room])[::step]
        first = int(differs.argmax())
        if differs[first]:
            return done + first
        done, size = done + room, size * 4
    return done


def _middle_runs(words: np.ndarray, low: np.ndarray, mid: np.ndarray, high: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(symbol, start, end, period) of the runs inside each symbol's words ``low`` to ``high`` that cross ``mid``.

    A run of period q across the middle has a full period on one side of it. So the word
    before the middle occurs again q words later, or the word after it q words earlier.
    """
    found = []
    wide = np.flatnonzero(high - low >= LEAST)
    low, mid, high = low[wide], mid[wide], high[wide]
    for after in (True, False):
        periods = np.minimum(high - mid if after else mid - low, (high - low) // 2)
        symbol = np.repeat(np.arange(len(low), dtype=np.int32), periods)
        period = np.arange(1, len(symbol) + 1, dtype=np.int32) - np.repeat((np.cumsum(periods) - periods).astype(np.int32), periods)
        fixed = np.repeat(words[mid - 1] if after else words[mid], periods)
        other = np.repeat(mid - 1, periods) + period if after else np.repeat(mid, periods) - period
        equal = np.flatnonzero(words[other] == fixed)
        symbol, period = symbol[equal], period[equal].astype(np.int64)
        at = mid[symbol] - 1 if after else mid[symbol] - period
        # The equal words reach at least this far to one side: a few places there rule most periods out.
        reach = np.maximum(period, LEAST - period) // 2
        alive = np.zeros(len(at), bool)
        for step in (-1, 1):
            far = at + step * reach
            left = np.flatnonzero((far >= low[symbol]) & (far + period < high[symbol]))
            for part in (8, 4, 2, 6, 1, 7, 3, 5):
                place = at[left] + step * (reach[left] * part // 8)
                left = left[words[place] == words[place + period[left]]]
            alive[left] = True
        last = (-1, 0, 0, 1)
        for s, q, i in zip(symbol[alive].tolist(), period[alive].tolist(), at[alive].tolist(), strict=True):
            if last[0] == s and q % last[3] == 0 and last[1] <= i and i + q < last[2]:
                continue  # a multiple of a period just found, over the same words
            start = i + 1 - _equal_words(words, i, q, -1, int(low[s]) - 1)
            end = i + q + _equal_words(words, i, q, 1, int(high[s]) - q)
            if end - start >= max(LEAST, 2 * q):
                last = (s, start, end, q)
                found.append((int(wide[s]), start, end, q))
    return found


def _grammar_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """(start, end, period) of the runs in each symbol of the grammar, at all its places; with parts of longer ones.

    ``owner`` is the document of each word. Documents share no word number.
    """
    runs = [np.empty((0, 3), np.int64)]
    symbols, place, doc = words.astype(np.int64), np.arange(len(words)), owner
    after, fresh = place + 1, int(words.max(initial=0)) + 1
    rest = []
    while len(symbols):
        # Pairs across two documents occur once, as their words differ.
        pair = symbols[:-1] << 32 | symbols[1:]
        order = np.argsort(pair)
        new = np.append(True, pair[order][1:] != pair[order][:-1])[:len(pair)]
        group = np.empty(len(pair), np.int64)
        group[order] = np.cumsum(new) - 1
        count = np.bincount(group)
        rank = np.where(count[group] > 1, count[group] << 32 | group, 0)
        beside = np.concatenate([[0], rank, [0]])
        streak = np.arange(len(rank)) - np.maximum.accumulate(np.where(rank != beside[:-2], np.arange(len(rank)), 0))
        chosen = np.flatnonzero((rank > 0) & (rank >= beside[:-2]) & (rank >= beside[2:]) & (streak % 2 == 0))
        busy = np.zeros(int(doc[-1]) + 1, bool)
        busy[doc[chosen]] = True
        # All places of each new symbol, and its words at the first of them.
        chosen = chosen[np.argsort(group[chosen], kind="stable")]
        own = group[chosen]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
        size = np.diff(np.append(first, len(own)))
        shown = chosen[first]
        for s, start, end, q in _middle_runs(words, place[shown], place[shown + 1], after[shown + 1]):
            shift = place[chosen[first[s]:first[s] + size[s]]] - place[shown[s]]
            runs.append(np.stack([start + shift, end + shift, np.full(len(shift), q)], 1))
        symbols = symbols.copy()
        symbols[chosen] = fresh + np.repeat(np.arange(len(first)), size)
        after = after.copy()
        after[chosen] = after[chosen + 1]
        fresh += len(first)
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        done = left & ~busy[doc]
        rest.append((place[done], after[done], doc[done]))
        left &= busy[doc]
        symbols, place, after, doc = symbols[left], place[left], after[left], doc[left]

    place, after, doc = (np.concatenate(c) for c in zip(*rest, strict=True)) if rest else (place, after, doc)
    order = np.argsort(place)
    place, after, doc = place[order], after[order], doc[order]
    while len(doc) and (doc[1:] == doc[:-1]).any():
        begins = np.maximum.accumulate(np.where(np.append(True, doc[1:] != doc[:-1]), np.arange(len(doc)), 0))
        left = (np.arange(len(doc)) - begins) % 2 == 0
        joined = np.flatnonzero(left[:-1] & (doc[1:] == doc[:-1]))
        runs += [np.array([r[1:]]) for r in _middle_runs(words, place[joined], place[joined + 1], after[joined + 1])]
        after = after.copy()
        after[joined] = after[joined + 1]
        place, after, doc = place[left], after[left], doc[left]
    return np.concatenate(runs)


def word_runs(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each list of words, by start and period."""
    numbers, begin, base = [], [0], 0
    for words in texts:
        own = {w: i for i, w in enumerate(dict.fromkeys(words), base)}
        numbers.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
        base += len(own)
        begin.append(begin[-1] + len(words))
    owner = np.repeat(np.arange(len(texts)), np.diff(begin))
    found = _grammar_runs(np.concatenate([np.empty(0, np.int64), *numbers]), owner)
    runs: list[dict] = [{} for _ in texts]
    reached = (-1, -1, -1)
    for doc, q, start, end in sorted(zip(owner[found[:, 0]].tolist(), found[:, 2].tolist(), found[:, 0].tolist(), (-found[:, 1]).tolist(), strict=True)):
        if reached[:2] != (doc, q) or -end > reached[2]:
            reached = (doc, q, -end)
            # The same words also have the multiples of their period, which come later.
            runs[doc].setdefault((start, -end), q)
    return [sorted((s - b, e - s, q) for (s, e), q in own.items()) for own, b in zip(runs, begin, strict=False)]


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of each run, except where another run's first period holds fewer."""
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period:start + length] = True
    return [w for w, drop in zip(words, gone.tolist(), strict=True) if not drop]


def _batches(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        # Without an argument, bytes split at space, tab, line feed, vertical tab, form feed and return.
        words = (text or b"").split()
        if held and size + len(words) > _BATCH_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed of every document.

    ``runs`` lists start, length and period in words, numbered from 0, by start and period.
    ``collapsed`` is the text with every word dropped that a run holds after its first
    period; the others are joined by one space. A null text is empty; it has no run.
    """
    def search(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            runs, kept = [], []
            for batch in _batches(table["text"].to_pylist()):
                for words, own in zip(batch, word_runs(batch), strict=True):
                    runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
                    kept.append(b" ".join(collapse(words, own) if own else words))
            yield pa.RecordBatch.from_arrays([table["doc_id"], pa.array(runs, _RUNS), pa.array(kept, pa.binary())], ["doc_id", "runs", "kept"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = rows.mapInArrow(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, kept binary")
    return found.select("doc_id", "runs", F.col("kept").cast("string").alias("collapsed"))
