"""Similarity join of texts on the Jaccard similarity of their five-word shingles.

Candidates come from MinHash bands. Each of ``TREES`` tries gives every distinct text
one label, made from a prefix of its MinHash values; texts with equal labels in some
trie are candidates. The prefix is the longest with which pairs at the threshold still
meet with the target recall, so it follows from the threshold alone. Every candidate
pair is then verified by its exact similarity.

Texts with equal shingle sets are one node of the join. A trie node with many texts
is cut into blocks, and each pair of blocks is a task of bounded size that counts
links and returns one row per text, never one per pair. A pair that meets in
several tries is compared only in the first of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.llm.common import with_group_totals
from geotime.llm.shingles import mix, shingle_sets
from geotime.operators.components import connected_components
from geotime.session import written

THRESHOLD = 0.8
TARGET_RECALL = 0.9999
TREES = 14
DEPTH = 6

#: Texts of a trie node that one block holds, and their shingles, which bound its bytes: a block of long texts has fewer.
BLOCK_TEXTS = 600
BLOCK_SHINGLES = 2_000_000

_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, (TREES, DEPTH), np.uint64) | np.uint64(1)
_SKETCH = "doc_id long, set_hash long, set_size int, labels array<long>"


def prefix_length(threshold: float = THRESHOLD, target: float = TARGET_RECALL) -> int:
    """The longest prefix with which a pair at ``threshold`` meets in some trie with probability ``target``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < target:
        depth -= 1
    return depth


def sketch(docs: DataFrame, depth: int) -> DataFrame:
    """Shingle-set hash and size, and one label for each trie's prefix of ``depth``; no label without words."""
    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes, prefixes = [], [], []
            for own in shingle_sets(batch["text"].to_pylist()):
                hashes.append(mix(own * np.uint64(3)).sum(dtype=np.uint64))
                sizes.append(len(own))
                if not len(own):
                    prefixes.append(None)
                    continue
                label = np.zeros(TREES, np.uint64)
                for level in range(depth):
                    low = np.array([(h ^ (h >> np.uint64(31))).min() for h in (own * m for m in _MULTIPLIERS[:, level])])
                    label = mix(label * np.uint64(31) + low)
                prefixes.append(label.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(sizes, pa.int32()),
                 pa.array(prefixes, pa.list_(pa.int64()))], names=["doc_id", "set_hash", "set_size", "labels"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(labels, _SKETCH)


def _grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches sorted by it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        rows = batch.to_pandas()
        if not len(rows):
            continue
        keys = rows[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(rows)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            part = rows.iloc[start:end]
            if held and held[-1][key].iat[0] != keys[start]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _by_task(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str) -> DataFrame:
    """``work`` on the rows of each task key, streamed from sorted partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in _grouped(batches, "task"):
            done = work(group)
            if done is not None and len(done):
                held.append(done)
                size += len(done)
            if size >= 5_000:
                yield pa.RecordBatch.from_pandas(pd.concat(held), preserve_index=False)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pandas(pd.concat(held), preserve_index=False)

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def _new_pairs(group: pd.DataFrame) -> np.ndarray:
    """Matrix of the pairs to compare in this task: similar in size, of its blocks, and met in no earlier trie."""
    labels, size, block = np.stack(group["labels"]), group["set_size"].to_numpy(), group["block"].to_numpy()
    tree, first, last = (int(group[c].iat[0]) for c in ("tree", "first_block", "last_block"))
    pairs = np.minimum.outer(size, size) >= THRESHOLD * np.maximum.outer(size, size)
    for earlier in range(tree):
        pairs &= labels[:, None, earlier] != labels[None, :, earlier]
    pairs &= labels[:, None, tree] == labels[None, :, tree]
    if first != last:
        pairs &= block[:, None] != block[None, :]
    np.fill_diagonal(pairs, False)
    return pairs


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4_096):
        low, high = np.searchsorted(column, [start, start + 4_096])
        held = np.zeros((len(sets), 4_096), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    return shared


def _select(group: pd.DataFrame) -> pd.DataFrame | None:
    if len(group) < 2:
        return None
    return group[_new_pairs(group).any(1)]


def _verify(group: pd.DataFrame) -> pd.DataFrame | None:
    """For each text its links in this task and the smallest text it hangs together with."""
    sets = list(shingle_sets(group["text"].tolist()))
    # Two documents may bear one id: only the text that was sketched counts.
    same = [int(mix(s * np.uint64(3)).sum(dtype=np.uint64).view(np.int64)) == h for s, h in zip(sets, group["set_hash"], strict=True)]
    group, sets = group[same], [s for s, ok in zip(sets, same, strict=True) if ok]
    if len(group) < 2:
        return None
    size, shared = group["set_size"].to_numpy(), _shared(sets)
    linked = _new_pairs(group) & (shared >= THRESHOLD * (size[:, None] + size[None, :] - shared) - 1e-3)
    root = group["rep_id"].to_numpy().copy()
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == root).all():
            break
        root = lower
    found = linked.any(1)
    return pd.DataFrame({"rep_id": group["rep_id"].to_numpy(), "links": linked @ group["copies"].to_numpy(), "root": root})[found]


def similar_texts(docs: DataFrame) -> DataFrame:
    """Class and number of links of every document.

    Returns doc_id, class_id (the smallest doc_id that it is connected with by
    links) and n_links, the number of other documents whose Jaccard similarity
    with it is 0.8 or more, exact copies included. A text without words links to
    nothing. A null doc_id is kept, without class or links.
    """
    sketches = written(sketch(docs, prefix_length()), "sketches")
    usable = sketches.where("labels is not null and doc_id is not null")
    nodes = written(usable.groupBy("set_hash", "set_size").agg(
        F.min("doc_id").alias("rep_id"), F.count(F.lit(1)).alias("copies"), F.first("labels").alias("labels")), "distinct-texts")

    places = nodes.select("rep_id", "set_hash", "set_size", F.posexplode("labels").alias("tree", "label"))
    places = places.select("rep_id", "set_hash", "set_size", "tree", F.xxhash64("tree", "label").alias("place"))
    crowded = places.groupBy("place").agg(F.count(F.lit(1)).alias("count"), F.sum("set_size").alias("shingles")).where("count > 1").select(
        "place", F.greatest(F.ceil(F.col("count") / BLOCK_TEXTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    members = places.join(crowded, "place").withColumn("block", F.pmod(F.xxhash64("set_hash"), F.col("blocks")))
    blocks = members.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("_other"))
    tasks = (blocks.withColumn("first_block", F.least("block", "_other")).withColumn("last_block", F.greatest("block", "_other"))
             .withColumn("task", F.xxhash64("place", "first_block", "last_block"))
             .select("task", "tree", "block", "first_block", "last_block", "set_hash", "rep_id")
             .join(nodes.select("set_hash", "rep_id", "set_size", "copies", "labels"), ["set_hash", "rep_id"]))
    schema = ("set_hash long, rep_id long, task long, tree int, block long, first_block long, last_block long, "
              "set_size int, copies long, labels array<long>")
    candidates = written(_by_task(tasks, _select, schema), "candidates")

    texts = docs.select(F.col("doc_id").cast("long").alias("rep_id"), "text")
    verified = written(_by_task(candidates.join(texts, "rep_id"), _verify, "rep_id long, links long, root long"), "links")
    links = verified.groupBy("rep_id").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("rep_id").alias("a"), F.col("root").alias("b")))
    found = written(links.join(classes, F.col("rep_id") == F.col("node"), "left").select("rep_id", "links", "component"), "classes")

    grouped = with_group_totals(usable.select("doc_id", "set_hash"), "set_hash", F.col("doc_id"), {
        "_rep": (F.min("doc_id"), F.min("_rep")), "_copies": (F.count(F.lit(1)), F.sum("_copies"))})
    linked = (grouped.join(found, F.col("_rep") == F.col("rep_id"), "left")
              .select("doc_id", F.coalesce("component", "_rep").alias("class_id"),
                      (F.col("_copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    alone = sketches.where("labels is null or doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.unionByName(alone)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each class of similar texts; all columns kept."""
    classes = similar_texts(docs)
    gone = written(classes.where("class_id <> doc_id").select(F.col("doc_id").alias("_gone")).distinct(), "near-copies")
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    return rows.join(gone, F.col("_id") == F.col("_gone"), "left_anti").select("_row.*")
