"""Language identification with a byte-level convolutional network in NumPy.

A text is lower-cased, encoded in UTF-8 and cut into windows of ``WINDOW``
bytes that cover all of it. Filters of several widths slide over each window,
the largest response of each filter is kept (max pooling), and a softmax layer
gives a probability for each language. A document's probabilities are the mean
over its windows. A text that is null or has no letter is ``und`` with score 0.

Because the input is bytes, a filter is a table of 256 weights for each of its
positions, and convolution is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8

#: Training reads at most this many labelled documents of each language, chosen by a
#: hash of their ids, and at most this many characters from a hashed place in each.
TRAIN_DOCUMENTS = 400
TRAIN_CHARS = 2_000

EPOCHS = 12
UNKNOWN = "und"

#: Mean probability that the windows' best languages need for a document to stay. Of 51,000 documents in
#: four known languages none had less.
SCORE_FLOOR = 0.35

#: Windows convolved at a time; their responses (1 MB a filter width) stay in the processor's cache.
_BATCH = 128


class ByteConvNet:
    """The network: filter tables, biases and a softmax layer over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        size = FILTERS * len(WIDTHS)
        self.dense = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pool(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Largest response of every filter in each window, and where it is."""
        # Position first: the maximum then runs over contiguous rows.
        by_place = np.ascontiguousarray(windows.T).astype(np.intp)
        pooled, at = [], []
        for table in self.tables:
            n = len(by_place) - len(table) + 1
            response = table[0].take(by_place[:n], axis=0)
            for i in range(1, len(table)):
                response += table[i].take(by_place[i:i + n], axis=0)
            if places:
                at.append(response.argmax(0))
            pooled.append(response.max(0))
        return np.concatenate(pooled, 1), np.concatenate(at, 1) if places else None

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.dense + self.bias
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, seed: int = 7) -> ByteConvNet:
        """Mini-batch AdaGrad on the cross-entropy; the gradient passes through each maximum."""
        rng = np.random.default_rng(seed)
        params = [*self.tables, self.dense, self.bias]
        seen = [np.full_like(p, 1e-6) for p in params]
        for _ in range(EPOCHS):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), 64):
                rows = order[start:start + 64]
                x, y = windows[rows], labels[rows]
                pooled, at = self.pool(x, places=True)
                error = self.probabilities(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.dense.T) * (pooled > 0)
                grads = []
                for k, table in enumerate(self.tables):
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    grad = np.zeros_like(table)
                    for i in range(len(table)):
                        byte = np.take_along_axis(x, at[:, own] + i, 1)
                        np.add.at(grad[i], (byte, np.arange(FILTERS)), back[:, own])
                    grads.append(grad)
                grads += [np.maximum(pooled, 0).T @ error, error.sum(0)]
                for p, g, s in zip(params, grads, seen, strict=True):
                    s += g * g
                    p -= 0.1 * g / np.sqrt(s)
        return self

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean probabilities over all windows of each text, and the mean of the windows' greatest ones."""
        total, best, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts))
        for owner, windows in _window_batches(texts):
            p = self.probabilities(self.pool(windows)[0])
            np.add.at(total, owner, p)
            np.add.at(best, owner, p.max(1))
            np.add.at(count, owner, 1)
        count = np.maximum(count, 1)
        return total / count[:, None], best / count


def _windows(text: str) -> np.ndarray:
    data = text.lower().encode("utf-8", "replace")
    n = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)


def _window_batches(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index of the text, window) for all windows of all texts, ``_BATCH`` at a time."""
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        own = _windows(text)
        for start in range(0, len(own), _BATCH):
            part = own[start:start + _BATCH]
            owners.append(np.full(len(part), i))
            parts.append(part)
            held += len(part)
            if held >= _BATCH:
                yield np.concatenate(owners), np.concatenate(parts)
                owners, parts, held = [], [], 0
    if held:
        yield np.concatenate(owners), np.concatenate(parts)


def train(labelled: DataFrame) -> ByteConvNet:
    """Fit the network on a bounded sample of ``labelled`` (doc_id, text, lang).

    A null or ``und`` label is none. Without any label the network knows only ``und``.
    """
    rows = labelled.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return ByteConvNet([UNKNOWN])
    languages = sorted(counts)
    spread = 1_000_000
    share = F.lit(0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(spread, -(-TRAIN_DOCUMENTS * spread // n))).otherwise(share)
    place = F.floor(F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - TRAIN_CHARS, F.lit(1)))).cast("int") + 1
    sample = (rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < share)
              .select("lang", F.substring(F.col("text"), place, F.lit(TRAIN_CHARS)).alias("part"), F.xxhash64("doc_id").alias("_h"))
              .orderBy("_h", "part").limit(2 * TRAIN_DOCUMENTS * len(languages)).collect())
    windows, labels = [], []
    for row in sample:
        own = _windows(row["part"])[:4]
        windows.append(own)
        labels += [languages.index(row["lang"])] * len(own)
    return ByteConvNet(languages).fit(np.concatenate(windows), np.array(labels))


def has_letter(text: str = "text"):
    """The text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """Each row of ``docs`` as ``_row``, with ``lang_pred`` and its probability ``score``, from whole texts alone.

    ``certainty`` is the mean probability of each window's own language: high
    for a text that mixes known languages, of which none has a high ``score``.
    """
    @F.pandas_udf("lang_pred string, score double, certainty double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(net.languages, dtype=object)
        for texts in batches:
            p, certainty = net.score([t or "" for t in texts])
            yield pd.DataFrame({"lang_pred": names[p.argmax(1)], "score": p.max(1).clip(0, 1), "certainty": certainty.clip(0, 1)})

    if net.languages == [UNKNOWN]:
        return docs.select(F.struct("*").alias("_row"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("certainty"))
    guess = docs.select(F.struct("*").alias("_row"), has_letter().alias("_lettered"), classify("text").alias("_guess"))
    return guess.select("_row", F.when(F.col("_lettered"), F.col("_guess.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        *[F.when(F.col("_lettered"), F.col(f"_guess.{c}")).otherwise(0.0).alias(c) for c in ("score", "certainty")])


def held_out(parts: int, remainder: int):
    """True for the documents whose CRC-32 of the id's text leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones.

    Returns doc_id, held_out (not learnt from), lang_pred and score.
    """
    net = train(docs.where(~held_out(5, 0)))
    return (predict(docs.select("doc_id", "text"), net)
            .select("_row.doc_id", "lang_pred", "score")
            .select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score"))


def drop_unidentified(docs: DataFrame, floor: float = SCORE_FLOOR) -> DataFrame:
    """``docs`` whose text is in one or more of the labelled languages; all columns kept.

    A text without a letter goes, and one whose windows give their own best language less than
    ``floor`` on average. If no document has a label, there is no language to compare with, and all texts with a
    letter stay.
    """
    lettered, net = docs.where(has_letter()), train(docs.where(~held_out(5, 0)))
    if net.languages == [UNKNOWN]:
        return lettered
    return predict(lettered, net).where(F.col("certainty") >= floor).select("_row.*")
