"""Passages that an earlier document holds as well, found with suffix arrays and removed.

A byte goes if some 50-byte string over it also starts in a document with a smaller
doc_id. Sorting the suffixes of all texts would multiply the input, so texts are
first cut by content: of the 16-byte strings in each 50-byte window, the one of the
smallest hash is the window's anchor. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a text becomes a few segments, each with
the windows of one anchor.

1. Every shard of documents lists its anchors, four bytes each; the tasks of a hash
   range report to each shard those that occur in several documents.
2. Only the segments of such anchors are sent on, dealt by anchor. Each task builds an
   enhanced suffix array of its distinct segments and reads the maximal repeats off it.
3. The repeats that a smaller document holds return to their shard and are cut out.

The input's size sets the number of shards, and there are a few hash ranges to each, so that no
task holds more than one of either however large the input is. A shard reports only to the ranges
in which it has anchors: at most one row for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.llm.common import shuffle_partitions
from geotime.llm.shingles import mix
from geotime.llm.suffix_array import maximal_repeats

LENGTH = 50
ANCHOR = 16
_CHUNK = 1 << 20

#: Text in a shard on average, unless ``shuffle.partitions`` asks for smaller ones.
SHARD_BYTES = 64 << 20

#: Suffix-array tasks for each shard.
_RANGES = 4

_KEPT = "doc_id long, removed array<struct<start: long, end: long>>, kept binary"


def _segments(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text that has a window: its index, and first window, number of windows and anchor hash of each segment."""
    held, size = [], 0
    for i, text in enumerate(texts):
        if len(text) >= LENGTH:
            held.append(i)
            size += len(text)
        if held and (size >= _CHUNK or i == len(texts) - 1):
            yield from _chunk_segments(held, [texts[k] for k in held])
            held, size = [], 0
    if held:
        yield from _chunk_segments(held, [texts[k] for k in held])


def _chunk_segments(numbers: list[int], texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    raw = b"".join(texts)
    n = len(raw) - ANCHOR + 1
    words = np.empty((len(raw) - 7 + 7) // 8 * 8, np.uint64)
    for i in range(8):
        part = np.frombuffer(raw, "<u8", (len(raw) - i) // 8, i)
        words[i::8][:len(part)] = part
    hashes = mix(words[:n] * np.uint64(0x9E3779B97F4A7C15) + mix(words[8:8 + n]))
    place_bits = np.uint64(max(24, len(raw).bit_length()))
    low = hashes >> place_bits << place_bits | np.arange(n, dtype=np.uint64)
    width, least = LENGTH - ANCHOR + 1, low
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:len(least) - (width - step)], least[width - step:])
    anchor = (least & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    begin = 0
    for number, text in zip(numbers, texts, strict=True):
        own = anchor[begin:begin + len(text) - LENGTH + 1]
        first = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
        yield number, first, np.diff(np.append(first, len(own))), hashes[own[first]]
        begin += len(text)


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _by_range(ranges: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(ranges, kind="stable")
    cuts = np.flatnonzero(np.diff(ranges[order])) + 1
    for rows in np.split(order, cuts):
        if len(rows):
            yield int(ranges[rows[0]]), rows


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document: doc_id, removed, kept.

    ``removed`` lists the byte ranges cut out of the UTF-8 text, in order and apart from
    each other; ``kept`` has the other bytes. A range can begin or end inside a character.
    A null text is empty. Rows with one doc_id do not count as earlier than each
    other; a null doc_id is later than all others.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(shuffle_partitions(docs.sparkSession), -(-size // SHARD_BYTES))
    ranges = shards * _RANGES
    last_id = np.iinfo(np.int64).max
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    texts = rows.withColumn("shard", F.pmod("row", F.lit(shards)).cast("int"))

    def list_anchors(table: pa.Table) -> pa.Table:
        found = [np.unique(h) for _, _, _, h in _segments(table["text"].to_pylist())]
        values, count = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
        # An anchor of several documents of the shard is listed twice, which marks it as repeated.
        values = np.repeat(values, np.minimum(count, 2))
        parts = [(r, _binary(values[k].astype("<u4"))) for r, k in _by_range((values >> np.uint64(32)) % np.uint64(ranges))]
        return pa.table({"range": pa.array([r for r, _ in parts], pa.int32()), "anchors": pa.array([b for _, b in parts], pa.binary()),
                         "shard": pa.array([table["shard"][0].as_py()] * len(parts), pa.int32())})

    def find_repeated(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(b, "<u4") for b in table["anchors"].to_pylist()]
        values, count = np.unique(np.concatenate(lists), return_counts=True)
        repeated = values[count > 1]
        return pa.table({"shard": table["shard"], "range": table["range"],
                         "anchors": pa.array([_binary(np.unique(v[np.isin(v, repeated)])) for v in lists], pa.binary())})

    def send_segments(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table) or not len(replies):
            return _segment_table([])
        repeated = np.sort(np.concatenate([
            np.frombuffer(b, "<u4").astype(np.uint64) | np.uint64(r) << np.uint64(32)
            for r, b in zip(replies["range"].to_pylist(), replies["anchors"].to_pylist(), strict=True)]))
        data, keys, ids = table["text"].to_pylist(), table["row"].to_pylist(), table["doc_id"].to_pylist()
        sent: dict[int, list] = {}
        for number, first, count, hashes in _segments(data):
            in_range = (hashes >> np.uint64(32)) % np.uint64(ranges)
            wanted = hashes & np.uint64(0xFFFFFFFF) | in_range << np.uint64(32)
            at = np.minimum(np.searchsorted(repeated, wanted), max(0, len(repeated) - 1))
            chosen = np.flatnonzero(repeated[at] == wanted) if len(repeated) else []
            text, doc_id = data[number], last_id if ids[number] is None else ids[number]
            for r, f, c in zip(in_range[chosen].tolist(), first[chosen].tolist(), count[chosen].tolist(), strict=True):
                sent.setdefault(r, []).append((text[f:f + c + LENGTH - 1], f, doc_id, keys[number]))
        shard = table["shard"][0].as_py()
        return _segment_table([(r, shard, b"".join(s), _binary(np.array([len(x) for x in s], "<i8")), *(_binary(np.array(c, "<i8")) for c in rest))
                               for r, (s, *rest) in ((r, list(zip(*v, strict=True))) for r, v in sent.items())])

    def find_spans(table: pa.Table) -> pa.Table:
        strings, unit, start, doc, row, shard = {}, [], [], [], [], []
        for part in table.to_pylist():
            at = 0
            for size in np.frombuffer(part["sizes"], "<i8").tolist():
                unit.append(strings.setdefault(part["segments"][at:at + size], len(strings)))
                at += size
            for column, name in ((start, "starts"), (doc, "doc_ids"), (row, "rows")):
                column.append(np.frombuffer(part[name], "<i8"))
            shard.append(np.full(len(start[-1]), part["shard"]))
        unit = np.array(unit)
        start, doc, row, shard = (np.concatenate(c) for c in (start, doc, row, shard))
        earliest = np.full(len(strings), last_id)
        np.minimum.at(earliest, unit, doc)
        repeats = maximal_repeats(list(strings), LENGTH)
        # Per occurrence in a distinct segment: where, how long, and the smallest document of its group.
        count = repeats.last - repeats.first + 1
        member = np.repeat(repeats.first - np.cumsum(count) + count, count) + np.arange(count.sum())
        group_doc = np.minimum.reduceat(earliest[repeats.owner[member]], np.cumsum(count) - count) if len(count) else count
        sizes = np.array([len(s) for s in strings])
        owner = np.concatenate([np.arange(len(strings)), repeats.owner[member]])
        offset = np.concatenate([np.zeros(len(strings), np.int64), repeats.offset[member]])
        length = np.concatenate([sizes, np.repeat(repeats.length, count)])
        smallest = np.concatenate([earliest, np.repeat(group_doc, count)])
        order = np.argsort(owner, kind="stable")
        offset, length, smallest = offset[order], length[order], smallest[order]
        held = np.bincount(owner, minlength=len(strings))
        first = np.cumsum(held) - held
        # Every segment sent takes the repeats of its string that a smaller document holds.
        each = np.repeat(np.arange(len(unit)), held[unit])
        which = np.repeat(first[unit] - np.cumsum(held[unit]) + held[unit], held[unit]) + np.arange(len(each))
        gone = smallest[which] < doc[each]
        each, which = each[gone], which[gone]
        begin = start[each] + offset[which]
        parts = [(s, _binary(row[each[k]]), _binary(begin[k]), _binary((begin + length[which])[k])) for s, k in _by_range(shard[each])]
        return pa.table({n: pa.array(c, t) for n, t, c in zip(
            ("shard", "rows", "starts", "ends"), (pa.int32(), *[pa.binary()] * 3), zip(*parts, strict=True) if parts else [[]] * 4, strict=True)})

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        row, begin, end = (np.concatenate([np.empty(0, "<i8"), *(np.frombuffer(b, "<i8") for b in spans[c].to_pylist())])
                           for c in ("rows", "starts", "ends"))
        order = np.lexsort([begin, row])
        row, begin, end = row[order], begin[order], end[order]
        removed, kept = [], []
        for text, key in zip(table["text"].to_pylist(), table["row"].to_pylist(), strict=True):
            low, high = np.searchsorted(row, key), np.searchsorted(row, key, "right")
            runs, parts, at = [], [], 0
            for b, e in zip(begin[low:high].tolist(), end[low:high].tolist(), strict=True):
                if b > at or not runs:
                    parts.append(text[at:b])
                    runs.append({"start": b, "end": e})
                    at = e
                elif e > at:
                    runs[-1]["end"] = at = e
            removed.append(runs)
            kept.append(b"".join([*parts, text[at:]]))
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": table["doc_id"], "removed": pa.array(removed, spans_type), "kept": pa.array(kept, pa.binary())})

    replies = (texts.groupBy("shard").applyInArrow(list_anchors, "range int, anchors binary, shard int")
               .groupBy("range").applyInArrow(find_repeated, "shard int, range int, anchors binary"))
    segments = texts.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(send_segments, _SEGMENTS)
    spans = segments.groupBy("range").applyInArrow(find_spans, "shard int, rows binary, starts binary, ends binary")
    return texts.groupBy("shard").cogroup(spans.groupBy("shard")).applyInArrow(cut, _KEPT)


_SEGMENTS = "range int, shard int, segments binary, sizes binary, starts binary, doc_ids binary, rows binary"


def _segment_table(rows: list[tuple]) -> pa.Table:
    names = [c.split()[0] for c in _SEGMENTS.split(", ")]
    kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 5)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table({n: pa.array(c, t) for n, t, c in zip(names, kinds, columns, strict=True)})
