"""Maximal repeats of a set of byte strings, from an enhanced suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from geotime.llm.shingles import mix


@dataclass(frozen=True)
class Repeats:
    """Groups of equal substrings that no longer group covers with the same occurrences.

    Group g has ``length[g]`` bytes and occurs at the places ``first[g]`` to
    ``last[g]`` of the suffix array, whose rows are (``owner``, ``offset``).
    """

    length: np.ndarray
    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray
    offset: np.ndarray


def _eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one number that sorts like them."""
    words = np.empty(len(data) // 8 * 8, np.uint64)
    for i in range(8):
        part = np.frombuffer(data, ">u8", (len(data) - i) // 8, i)
        words[i::8][:len(part)] = part
    return words


def _leading(words: np.ndarray, room: np.ndarray | int) -> np.ndarray:
    """The first ``room`` bytes of each word, the others zero."""
    left = np.clip(room, 0, 8).astype(np.uint64) if isinstance(room, np.ndarray) else np.uint64(min(max(room, 0), 8))
    # Two steps, as a shift by all 64 bits is undefined.
    cut = (np.uint64(8) - left) * np.uint64(4)
    return words >> cut >> cut << cut << cut


def maximal_repeats(strings: list[bytes], least: int) -> Repeats:
    """All maximal repeats of at least ``least`` bytes among distinct ``strings``.

    The suffixes are sorted and the common prefix of neighbours is taken; a stack
    over these lengths walks the tree of common-prefix intervals. An interval
    is kept if its suffixes are preceded by different bytes, or by none: else the
    repeat could be extended to the left. Every occurrence is in its group.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    longest = int(sizes.max(initial=0))
    raw = b"".join(strings) + b"\0" * (longest + 24)
    data, eight = np.frombuffer(raw, np.uint8), _eight_bytes(raw)
    counts = np.maximum(sizes - least + 1, 0)
    owner = np.repeat(np.arange(len(strings)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[owner] + offset

    def first_words(at: np.ndarray) -> list[np.ndarray]:
        return [_leading(eight[at + w], least - w) for w in range(0, least, 8)]

    # A suffix whose first bytes occur once is in no repeat: only the others are sorted.
    hashes = np.zeros(len(at), np.uint64)
    for word in first_words(at):
        hashes = mix(hashes * np.uint64(31) + word)
    by_hash = np.argsort(hashes)
    equal = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
    several = by_hash[np.append(equal, False) | np.append(False, equal)] if len(at) else by_hash
    owner, offset, at = owner[several], offset[several], at[several]
    room = sizes[owner] - offset
    words = [_leading(eight[at + w], room - w) for w in range(0, longest, 8)]
    order = np.lexsort([room, *reversed(words)]) if len(at) else several
    owner, offset, at, room = owner[order], offset[order], at[order], room[order]
    differs = np.zeros(max(0, len(at) - 1), bool)
    for word in first_words(at):
        differs |= word[1:] != word[:-1]
    run = np.cumsum(np.append(True, differs)) if len(at) else order

    prefix = np.zeros(len(at), np.int64)  # common prefix with the row before
    same = np.flatnonzero(run[1:] == run[:-1]) + 1
    most = np.minimum(room[same], room[same - 1])
    length, alive = np.full(len(same), least), np.arange(len(same))
    while len(alive):
        now = same[alive]
        more = (length[alive] < most[alive]) & (data[at[now] + length[alive]] == data[at[now - 1] + length[alive]])
        alive = alive[more]
        length[alive] += 1
    prefix[same] = length

    before = np.where(offset > 0, data[at - (offset > 0)].astype(np.int64), -1 - np.arange(len(at)))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]) if len(at) else before
    found: list[tuple[int, int, int]] = []
    starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])) if len(run) else run
    ends = np.append(starts[1:], len(run))
    diverse = changes[ends - 1] > changes[starts] if len(starts) else np.empty(0, bool)
    lengths = prefix.tolist()
    for start, end in zip(starts[diverse].tolist(), ends[diverse].tolist(), strict=True):
        stack: list[tuple[int, int]] = []  # (common prefix, first row) of the open intervals
        for row in range(start + 1, end + 1):
            now, first = lengths[row] if row < end else 0, row - 1
            while stack and stack[-1][0] > now:
                size, first = stack.pop()
                found.append((size, first, row - 1))
            if now and (not stack or stack[-1][0] < now):
                stack.append((now, first))
    size, first, last = np.array(found, np.int64).reshape(-1, 3).T
    kept = changes[last] > changes[first] if len(first) else np.empty(0, bool)
    return Repeats(size[kept], first[kept], last[kept], owner, offset)
