"""Personal data in texts: patterns, widened by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They miss values written in another way, such as a phone number repeated without
its country code. The random field labels every token that could be part of
such a value. Its chain links neighbouring tokens; its skip edges link tokens of one
document that are equal or share their last digits, however far apart. Loopy belief
propagation over both makes the labels of one value agree across the document. The
field is trained on the patterns' own matches; its weights are learnt once from a
bounded sample.

Offsets are in code points, the end exclusive. A null text is empty.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotime.llm.common import hashed_share

KINDS = ("email", "ip", "card", "phone")

#: Documents that the field is trained on at most, chosen by a hash of their ids, and the characters
#: read of each, from a hashed place. About four times as many are looked at for a digit or @.
TRAIN_DOCUMENTS = 1_500
TRAIN_CHARS = 4_000

#: Belief from which an unmatched token becomes a span.
CONFIDENCE = 0.95

ROUNDS = 6

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
# A number is tried from its first digit only: from a later one it would fail in the same way.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Tried at the start of a token only, and read without going back: long tokens take linear time.
_CANDIDATE = re.compile(r"(?<![^\s|\"])[^\s|\"0-9@]*+[0-9@][^\s|\"]*+")
_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """The check sum of card numbers holds."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, each found from its @ so that long runs are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_BACKWARDS.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind that the patterns find."""
    found = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(emails(text))
    if "." in text:
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15]
    return found


def _features(token: str, before: str) -> list[str]:
    digits = _DIGITS.sub("", token)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", token))[:12]
    return ["bias", f"digits={min(len(digits), 20)}", f"shape={shape}", f"at={'@' in token}", f"dots={min(token.count('.'), 4)}",
            f"luhn={13 <= len(digits) <= 19 and luhn(digits)}", f"plus={'+' in token}", f"before={before[-1:] in '=\"'}"]


class SkipChainField:
    """Label potentials of tokens (label 0 is none), of neighbours, and of linked tokens."""

    def __init__(self, weights: dict[str, np.ndarray], chain: np.ndarray, skip: float):
        self.weights, self.chain, self.skip = weights, chain, skip

    def beliefs(self, features: list[list[str]], links: list[list[int]], fixed: list[int]) -> np.ndarray:
        """Marginal label probabilities after ``ROUNDS`` of loopy message passing.

        ``links`` are the groups of tokens that name one value; each group shares one
        potential through a hub, so a value repeated n times costs n messages.
        ``fixed`` has the label a pattern gave to a token, else 0.
        """
        zero = np.zeros(len(KINDS) + 1)
        own = np.array([sum((self.weights.get(f, zero) for f in token), zero) for token in features])
        for i, label in enumerate(fixed):
            if label:
                own[i, label] += 8
        agree = np.exp(self.skip * np.eye(len(zero)))
        chain = np.exp(self.chain)
        unary = np.exp(own - own.max(1, keepdims=True))
        left, right, hub = (np.ones_like(unary) for _ in range(3))
        for _ in range(ROUNDS if len(unary) > 1 else 0):
            forward, backward = unary * hub * left, unary * hub * right
            left[1:] = _normal(forward[:-1] @ chain)
            right[:-1] = _normal(backward[1:] @ chain.T)
            for group in links:
                sent = np.log(_normal((unary * left * right)[group] @ agree) + 1e-12)
                hub[group] = _normal(np.exp((rest := sent.sum(0) - sent) - rest.max(1, keepdims=True)) @ agree)
        return _normal(unary * left * right * hub)


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def tokens_of(text: str, spans: dict[str, list[tuple[int, int]]]) -> tuple[list, list, list]:
    """Tokens with a digit or @: (start, end), features and the patterns' labels."""
    starts = sorted((s, e, k + 1) for k, kind in enumerate(KINDS) for s, e in spans[kind])
    places, features, labels, at = [], [], [], 0
    for m in _CANDIDATE.finditer(text):
        while at < len(starts) and starts[at][1] <= m.start():
            at += 1
        label = starts[at][2] if at < len(starts) and starts[at][0] < m.end() else 0
        places.append(m.span())
        features.append(_features(m[0], text[max(0, m.start() - 2):m.start()]))
        labels.append(label)
    return places, features, labels


def skip_links(text: str, places: list[tuple[int, int]]) -> list[list[int]]:
    """Groups of tokens that are equal or end in the same seven or more digits."""
    groups = defaultdict(list)
    for i, (start, end) in enumerate(places):
        digits = _DIGITS.sub("", text[start:end])
        groups[digits[-7:] if len(digits) >= 7 else text[start:end].lower()].append(i)
    return [g for g in groups.values() if len(g) > 1]


def train(docs: DataFrame) -> SkipChainField:
    """Learn the potentials from the patterns' matches in a bounded sample."""
    place = F.floor(F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - TRAIN_CHARS, F.lit(1)))).cast("int") + 1
    rows = docs.count()
    sample = (docs.where(hashed_share(F.col("doc_id"), 4 * TRAIN_DOCUMENTS / max(rows, 1))).where(F.col("text").rlike("[0-9@]"))
              .select(F.substring(F.col("text"), place, F.lit(TRAIN_CHARS)).alias("part"), F.xxhash64("doc_id").alias("_h"))
              .orderBy("_h", "part").limit(TRAIN_DOCUMENTS).collect())
    size = len(KINDS) + 1
    seen, pairs, same, linked = defaultdict(lambda: np.full(size, 0.1)), np.full((size, size), 1.0), 1.0, 2.0
    for row in sample:
        _, features, labels = (found := tokens_of(row["part"], pattern_spans(row["part"])))
        for token, label in zip(features, labels, strict=True):
            for f in token:
                seen[f][label] += 1
        for a, b in zip(labels, labels[1:], strict=False):
            pairs[a, b] += 1
        for group in skip_links(row["part"], found[0]):
            linked += len(group) - 1
            same += sum(labels[i] == labels[group[0]] for i in group[1:])
    # Each potential is the log of how much more often a label comes with it than by itself.
    prior = np.log(_normal(seen["bias"]))
    weights = {f: (np.log(_normal(n)) - prior) * 0.7 for f, n in seen.items()}
    weights["bias"] = prior
    chain = np.log(_normal(pairs)) - np.log(_normal(pairs.sum(0)))
    odds = min(same / linked, 0.98)
    return SkipChainField(weights, chain * 0.5, float(np.log(odds / (1 - odds) * (size - 1))))


def find_spans(text: str, field: SkipChainField) -> tuple[dict, dict]:
    """Spans by kind from the patterns, and those that the field adds outside them."""
    base, added = pattern_spans(text), {kind: [] for kind in KINDS}
    places, features, labels = tokens_of(text, base)
    if places and not all(labels):
        beliefs = field.beliefs(features, skip_links(text, places), labels)
        for (start, end), label, belief in zip(places, labels, beliefs, strict=True):
            best = int(belief.argmax())
            if not label and best and belief[best] >= CONFIDENCE:
                own = added[KINDS[best - 1]]
                # Parts of one value, with only marks and spaces between them, are one span.
                if own and not any(c.isalnum() for c in text[own[-1][1]:start]) and start - own[-1][1] < 5:
                    own[-1] = (own[-1][0], end)
                else:
                    own.append((start, end))
    return base, added


def _listed(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{kind}:{s}:{e}" for kind in KINDS for s, e in sorted(spans[kind]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    Returns doc_id, the number of pattern matches of each kind (n_email, n_ip,
    n_card, n_phone), base_sha256 of their list, ``spans``, the list of all spans as
    kind:start:end, and n_added, how many of them the random field added.
    """
    field = train(docs)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base, added = find_spans(text or "", field)
                rows.append((*(len(base[k]) for k in KINDS), hashlib.sha256(_listed(base).encode()).hexdigest(),
                             _listed({k: base[k] + added[k] for k in KINDS}), sum(map(len, added.values()))))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    return docs.select("doc_id", search("text").alias("_found")).select("doc_id", "_found.*")
