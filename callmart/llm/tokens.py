"""Token ids of whole texts from a tokenizer file, one distinct word at a time.

The tokenizers library encodes about a megabyte of text a second, most of it on
words it has seen before.  Both supported kinds of file treat what stands
between single spaces independently, so each distinct piece is encoded once
per Python worker and its ids are reused.  Texts, pieces or files for which
that does not hold go through the library whole.
"""

from __future__ import annotations

import gc
import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from tokenizers import Tokenizer

KEPT_PIECES = 400_000  # distinct pieces remembered by a worker, at most (about 80 MB)

# letters whose lower case and composition depend on no neighbour, and ASCII marks after them but for the apostrophe
_WORD_AND_MARKS = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_path(name: str) -> str:
    """``name`` as given if it holds a folder, else inside the folder that TOKENIZER_DIR names."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def pack(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Python's search for reference cycles, off: it would scan the growing piece table again and again."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


class Pieces(dict):
    """Packed ids by piece, filled on demand.

    Half of ``KEPT_PIECES`` fill up while the half before is still at hand, so
    pieces that come again within that time are never forgotten.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.earlier.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(self) >= KEPT_PIECES // 2:
            self.earlier = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts as the tokenizers library does, without added special tokens."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.marks = [t["content"] for t in config["added_tokens"]]
        self.letters = byte_letters()
        before = config["pre_tokenizer"] or {}
        self.spaced = (before.get("type") == "ByteLevel" and before["use_regex"]
                       and not before["add_prefix_space"] and not config["normalizer"])
        names = [x["type"] for x in before.get("pretokenizers", [])]
        self.apart = names == ["Split", "ByteLevel"] and before["pretokenizers"][0]["behavior"] == "Removed"
        self.pieces = Pieces(self._after_space if self.spaced else self._word)

    def whole(self, text: str) -> bytes:
        return pack(self.library.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The text's ids, packed as unsigned 32-bit integers."""
        if not text:
            return b""
        if self.apart:
            return b"".join(map(self.pieces.__getitem__, text.replace("\n", " ").split(" ")))
        if not self.spaced:
            return self.whole(text)
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.pieces.__getitem__, rest)) if first and not first[-1].isspace() \
                else self.whole(text)
        except ValueError:  # white space beside a space: the split depends on both
            return self.whole(text)

    def _tokens(self, word: str) -> list[int]:
        return [t.id for t in self.library.model.tokenize(word)]

    def _after_space(self, piece: str) -> bytes:
        """Ids of a space and the piece after it."""
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise ValueError("white space beside a space")
        stem, end = (piece, "") if piece[-1] not in ".,;:!?" else (piece[:-1], piece[-1])
        if not stem.isalpha():
            return self.whole(" " + piece)
        word = (" " + stem).encode().decode("latin-1").translate(self.letters)
        return pack(self._tokens(word) + (self._tokens(end) if end else []))

    def _word(self, piece: str) -> bytes:
        """Ids of a piece in a vocabulary that drops white space and lower-cases."""
        found = _WORD_AND_MARKS.fullmatch(piece)
        if not found:
            return self.whole(piece)
        word, marks = found.groups()
        if marks:
            return self.pieces[word] + self.pieces[marks]
        return pack(self._tokens(word.lower().encode().decode("latin-1").translate(self.letters)))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; its pieces serve all later tasks."""
    return TextEncoder(path)
