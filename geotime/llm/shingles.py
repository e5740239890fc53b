"""Hashed word shingles of many texts at once, in NumPy.

Words are runs of ASCII letters and digits and of all other characters beyond
ASCII, in lower case. A text of one to four words has one shingle, made of all of
them; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5

#: Bytes hashed together; one longer text is hashed by itself.
_CHUNK = 1 << 20

_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_PLACE = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all of them."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; ``data`` begins and ends with a space."""
    edges = np.flatnonzero(np.diff(_IS_WORD[data])) + 1
    start, end = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=total[1:])
    # Words are compared as if each began at the first byte.
    back = powers(pow(_BASE, -1, 1 << 64), len(data))[start]
    return start, mix((total[end] - total[start]) * back + (end - start).astype(np.uint64))


def _chunk_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    start, words = _word_hashes(data)
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.searchsorted(start, np.concatenate([[0], ends]) + 1)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    rows = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        rows += words[i:i + n] * _PLACE[i]
    rows = mix(rows)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= SHINGLE_WORDS:
            own = np.sort(rows[first:last - SHINGLE_WORDS + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = words[first:last]
            yield mix((own * _PLACE[:len(own)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(own))) if len(own) else own


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").lower().encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= _CHUNK:
            yield from _chunk_sets(held)
            held, size = [], 0
    if held:
        yield from _chunk_sets(held)
