"""Token ids of whole texts by a public tokenizer, with a cache of text pieces.

Byte-pair tokenizers first split a text into words, so a text's ids are those
of its pieces one after the other, wherever it is cut between two of their words.
Encoding each distinct piece once gives the same ids as encoding the whole text,
many times faster.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer

#: Distinct pieces that one worker process keeps (about 120 MB). The frequent ones come first;
#: later ones are encoded each time.
CACHED_PIECES = 600_000

#: White space that tokenizers and Python classify differently, and control characters, which some
#: tokenizers drop between two marks; such texts are encoded whole.
_UNUSUAL_SPACE = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")

#: Letters that turn into a letter and a mark when a tokenizer normalises them, such as a dotted capital I.
_MARKED = "".join(c for c in map(chr, range(0x80, 0x30000)) if c.isalnum() and not normalize("NFC", c.lower()).isalnum())

#: Signs that may join the marks or letters next to them: apostrophes, marks beyond ASCII and marked letters.
_JOINING = re.compile(rf"'|[^\x00-\x7f\w]|[{_MARKED}]")

#: A word with the space before it, or a run of white space short of the space that belongs to the next word.
_COARSE = re.compile(r" ?\S+|\s+(?!\S)|\s+")

#: The same, with words and ASCII marks apart.
_FINE = re.compile(r" ?[^\s!-/:-@\[-`{-~]+| ?[!-/:-@\[-`{-~]+|\s+(?!\S)|\s+")

#: Letters that no tokenizer changes or splits, other than by case.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + "".join(map(chr, (*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

#: A longer piece is not kept.
_LONG_PIECE = 60


class _Pieces(dict):
    """Ids of each piece, found by ``encode`` when first asked for and kept while there is room."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) < CACHED_PIECES and len(piece) <= _LONG_PIECE:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``.

    A string such as <|endoftext|> inside a text becomes the id of that special token, as in the
    tokenizers library. With ``special_strings`` false it is ordinary text, so that a document cannot
    end a training sequence by naming the token.
    """

    def __init__(self, path: str, special_strings: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_strings
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if special_strings else []
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.IGNORECASE)
        self.pieces = _Pieces(self._encode_piece)
        # How the tokenizer writes each letter, and a space before a word, for its model.
        self.model, self.spelling = self.tokenizer.model, {ord(c): self._spelt(c) for c in _LETTERS}
        self.spelling[ord(" ")] = self._spelt(" a").removesuffix(self._spelt("a"))

    def _spelt(self, text: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _encode_piece(self, piece: str) -> bytes:
        """A plain word goes straight to the model, any other piece through all steps."""
        if _PLAIN_WORD.fullmatch(piece):
            return array("I", [t.id for t in self.model.tokenize(piece.translate(self.spelling))]).tobytes()
        return self._encode_whole(piece)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as little-endian 32-bit integers; none for a null text."""
        if not text:
            return np.empty(0, "<u4")
        if _UNUSUAL_SPACE.search(text) or self.special.search(text):
            return np.frombuffer(self._encode_whole(text), "<u4")
        parts = (_COARSE if _JOINING.search(text) else _FINE).findall(text)
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, parts)), "<u4")


@cache
def text_encoder(path: str) -> TextEncoder:
    """The worker process's own encoder for ``path``."""
    return TextEncoder(path)
