"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of whole documents in ascending order of doc_id:

    magic "PFOR1", then blocks, then the index, then its offset (8 bytes)

A block holds ``BLOCK`` ids (the last one fewer). The smallest id is subtracted
and the rest is packed at the width that suits a percentile of the block's values;
the few wider values are outliers, whose place and high bits stand in an exception
list. The index holds the start of every block, so that any range of ids can be
read alone, and the id and length of every document. All numbers are
little-endian.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotime.llm.common import open_folder, shuffle_partitions, tokenizer_file
from geotime.llm.tokens import text_encoder
from geotime.session import new_work_dir

MAGIC = b"PFOR1"
BLOCK = 1_024

#: Share of a block's values that the packed width must hold.
PERCENTILE = 95

#: Id that ends every document.
END_ID = 0

_FILES = "path string, position int, first_id long, documents long, ids long"
_DOCUMENTS = "doc_id long, start long, ids binary"

#: Ids sent to Spark at a time.
_BATCH_IDS = 1_000_000


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each of ``values``, one after the other."""
    if not width:
        return b""
    octets = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(octets, axis=1, count=width, bitorder="little"), bitorder="little").tobytes()


def _unpack_bits(data: bytes, count: int, width: int) -> np.ndarray:
    values = np.zeros((count, 4), np.uint8)
    if width:
        bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little")
        octets = np.packbits(bits.reshape(count, width), axis=1, bitorder="little")
        values[:, :octets.shape[1]] = octets
    return values.view("<u4").reshape(-1)


def encode_block(ids: np.ndarray) -> bytes:
    """One block: count, minimum, width, number of exceptions; packed values; exceptions."""
    low = ids.min()
    values = ids - low
    width = int(np.partition(values, k := (len(values) - 1) * PERCENTILE // 100)[k]).bit_length()
    high = values.astype(np.uint64) >> np.uint64(width)
    wide = np.flatnonzero(high)
    head = np.array([len(ids), low, width, len(wide)], "<u4").tobytes()
    return head + _pack_bits(values, width) + wide.astype("<u2").tobytes() + high[wide].astype("<u4").tobytes()


def decode_block(data: bytes) -> np.ndarray:
    count, low, width, wide = (int(n) for n in np.frombuffer(data, "<u4", 4))
    end = 16 + (count * width + 7) // 8
    values = _unpack_bits(data[16:end], count, width)
    place = np.frombuffer(data, "<u2", wide, end)
    values[place] |= np.frombuffer(data, "<u4", wide, end + 2 * wide) << np.uint32(width)
    return values + np.uint32(low)


class TokenFileWriter:
    """Writes documents' ids to an open binary file, block by block."""

    def __init__(self, out):
        self.out, self.held, self.size = out, [], 0
        self.blocks, self.doc_ids, self.lengths = [], [], []
        self.at = self.out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= 64 * BLOCK:
            self._flush(self.size // BLOCK * BLOCK)

    def _flush(self, upto: int) -> None:
        ids = np.concatenate([*self.held, np.empty(0, "<u4")])
        for start in range(0, upto, BLOCK):
            self.blocks.append(self.at)
            self.at += self.out.write(encode_block(ids[start:min(start + BLOCK, upto)]))
        self.held, self.size = [ids[upto:]], len(ids) - upto

    def close(self) -> None:
        self._flush(self.size)
        known = np.array([i is not None for i in self.doc_ids], np.uint8)
        self.out.write(np.array([len(self.blocks), len(self.doc_ids)], "<u8").tobytes()
                       + np.array([*self.blocks, self.at], "<u8").tobytes() + np.array([i or 0 for i in self.doc_ids], "<i8").tobytes()
                       + known.tobytes() + np.array(self.lengths, "<u8").tobytes() + np.array([self.at], "<u8").tobytes())


@dataclass(frozen=True)
class TokenFileIndex:
    """Where every block of a file starts (and the last one ends), and its documents' ids and lengths."""

    blocks: np.ndarray
    doc_ids: list[int | None]
    lengths: np.ndarray


def read_index(source) -> TokenFileIndex:
    size = source.size()
    source.seek(size - 8)
    index = int(np.frombuffer(source.read(8), "<u8")[0])
    source.seek(index)
    data = source.read(size - 8 - index)
    n_blocks, n_docs = (int(n) for n in np.frombuffer(data, "<u8", 2))
    at = 16 + 8 * (n_blocks + 1)
    doc_ids, known = np.frombuffer(data, "<i8", n_docs, at).tolist(), np.frombuffer(data, np.uint8, n_docs, at + 8 * n_docs).tolist()
    return TokenFileIndex(np.frombuffer(data, "<u8", n_blocks + 1, 16), [i if k else None for i, k in zip(doc_ids, known, strict=True)],
                          np.frombuffer(data, "<u8", n_docs, at + 9 * n_docs).astype(np.int64))


def _read_blocks(source, index: TokenFileIndex, first: int, end: int) -> list[np.ndarray]:
    """The ids of blocks ``first`` to ``end``, from one read."""
    source.seek(int(index.blocks[first]))
    data, at = source.read(int(index.blocks[end] - index.blocks[first])), (index.blocks[first:end + 1] - index.blocks[first]).tolist()
    return [decode_block(data[a:b]) for a, b in zip(at, at[1:], strict=False)]


def read_documents(source) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, ids before it in the file, ids) of each document, reading a few blocks at a time."""
    index = read_index(source)
    held, block, start = np.empty(0, "<u4"), 0, 0
    for doc_id, length in zip(index.doc_ids, index.lengths.tolist(), strict=True):
        parts, have = [held], len(held)
        while have < length:
            upto = min(len(index.blocks) - 1, block + 64)
            parts += _read_blocks(source, index, block, upto)
            have += sum(map(len, parts[-(upto - block):]))
            block = upto
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield doc_id, start, held[:length]
        held, start = held[length:], start + length


def read_range(source, first: int, end: int) -> np.ndarray:
    """The file's ids from number ``first`` to before ``end``; only their blocks are read."""
    index = read_index(source)
    first, end = max(first, 0), min(end, int(index.lengths.sum()))
    if first >= end:
        return np.empty(0, "<u4")
    block = first // BLOCK
    return np.concatenate(_read_blocks(source, index, block, -(-end // BLOCK)))[first - block * BLOCK:end - block * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> list[tuple[str, int]]:
    """Write the ids of ``docs`` under ``folder``; (path, ids in the files before it), in order.

    Documents are ranged by doc_id over the files, nulls first. Each attempt of a
    task writes its own file, and only those of finished tasks are listed.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(path), TaskContext.get()
        fs, root = open_folder(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.pfor"
        writer = None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if writer is None:
                    writer = TokenFileWriter(fs.open_output_stream(posixpath.join(root, name), compression=None))
                writer.add(doc_id, np.append(encoder.encode(text.as_py()), np.uint32(END_ID)))
        if writer is not None:
            writer.close()
            writer.out.close()
            yield pa.RecordBatch.from_pydict({
                "path": [name], "position": pa.array([task.partitionId()], pa.int32()),
                "first_id": pa.array([writer.doc_ids[0]], pa.int64()), "documents": [len(writer.lengths)],
                "ids": [sum(writer.lengths)]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranged = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    files, before = [], 0
    for row in sorted(ranged.mapInArrow(write, _FILES).collect(), key=lambda r: r["position"]):
        files.append((row["path"], before))
        before += row["ids"]
    return files


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it) and ids, one task a file.

    ``ids`` is binary, four little-endian bytes for each id; :func:`id_array` turns it into an array.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in batches:
            for name, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                with fs.open_input_file(posixpath.join(root, name)) as source:
                    rows, size = [], 0
                    for doc_id, start, ids in read_documents(source):
                        rows.append((doc_id, before + start, ids.tobytes()))
                        size += len(ids)
                        if size > _BATCH_IDS:
                            yield _documents(rows)
                            rows, size = [], 0
                if rows:
                    yield _documents(rows)

    if not files:
        return spark.createDataFrame([], _DOCUMENTS)
    listed = spark.createDataFrame(files, "path string, before long").repartition(len(files))
    return listed.mapInArrow(read, _DOCUMENTS)


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])


def read_token_range(spark: SparkSession, folder: str, files: list[tuple[str, int]], first: int, end: int) -> DataFrame:
    """The corpus's ids from number ``first`` to before ``end``: start and ids (as in :func:`read_token_files`), a row for each file touched.

    Each file's index leads to the blocks needed; no others are read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in batches:
            for name, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                with fs.open_input_file(posixpath.join(root, name)) as source:
                    ids = read_range(source, first - before, end - before)
                if len(ids):
                    yield pa.RecordBatch.from_arrays([pa.array([max(first, before)], pa.int64()), pa.array([ids.tobytes()], pa.binary())], names=["start", "ids"])

    following = [before for _, before in files[1:]] + [end]
    touched = [f for f, after in zip(files, following, strict=True) if f[1] < end and after >= first]
    if not touched:
        return spark.createDataFrame([], "start long, ids binary")
    return spark.createDataFrame(touched, "path string, before long").repartition(len(touched)).mapInArrow(read, "start long, ids binary")


def id_array(ids: Column | str) -> Column:
    """An array of whole numbers from the binary ``ids`` of a token file."""
    @F.arrow_udf("array<long>")
    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(p, "<u4").astype(np.int64) for p in packed.to_pylist()], pa.list_(pa.int64()))

    return unpack(ids)


def tokenize_to_files(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids to token files and return the documents as read back from them.

    A null text is empty: its document is the end id alone.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-files")
    return read_token_files(spark, folder, write_token_files(docs, folder, tokenizer))
