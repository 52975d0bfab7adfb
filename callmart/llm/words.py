"""Vectorised word splitting and hashing over Arrow text columns.

Words are maximal runs of characters other than space and the control
characters tab to carriage return.  Those separators are single bytes in UTF-8
and never part of a longer character, so splitting works on raw bytes: whole
batches of texts are handled with a few NumPy passes instead of a Python loop
over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20  # text bytes handled at once; bounds the temporary arrays (about 50 bytes per text byte)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_KEY = np.random.default_rng(20240101).integers(1, 2**63, 256, np.uint64)
_LOWER_KEY = BYTE_KEY.copy()
_LOWER_KEY[ord("A"):ord("Z") + 1] = BYTE_KEY[ord("a"):ord("z") + 1]
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the table of each base is kept and grown as needed."""
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 2), base, np.uint64)
        table[0] = 1
        _POWERS[base] = table = np.multiply.accumulate(table, dtype=np.uint64)
    return table[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a text column; a NULL text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]] if len(at) else raw, at - at[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` for runs of texts of at most ``limit`` bytes, or of one longer text."""
    if not len(column):
        return
    raw, at = utf8(column)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, bounds)``: byte spans of all words, and where each text's words begin among them.

    A word never runs over the end of its text.
    """
    inside = ~_SEPARATOR[raw]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    edges = at[(at < len(raw))]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    ends_at = at[1:][at[1:] > 0] - 1
    after[ends_at] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def range_hashes(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range ``keys[start:end]``, equal for equal contents anywhere."""
    total = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * powers(BASE, len(keys)), out=total[1:])
    shift = powers(BASE_INVERSE, len(keys) + 1)[starts]
    return mix((total[ends] - total[starts]) * shift + (ends - starts).astype(np.uint64))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; with ``lower``, A-Z count as a-z."""
    return range_hashes((_LOWER_KEY if lower else BYTE_KEY)[raw], starts, ends)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive word hashes (at each position where one fits)."""
    size = max(0, len(words) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(BASE) + words[k:k + size])
    return out


def shingle_sets(raw: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, bounds)``: the distinct ``n``-word shingles of each lower-cased text, ascending.

    A text of fewer than ``n`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    starts, ends, first = word_spans(raw, at)
    words = span_hashes(raw, starts, ends, lower=True)
    grams = gram_hashes(words, n)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), np.maximum(count - n + 1, 0))
    inside = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(count - n + 1, 0)) - np.maximum(count - n + 1, 0),
                                              np.maximum(count - n + 1, 0))
    values = grams[first[text] + inside] if len(text) else np.zeros(0, np.uint64)
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        values = np.concatenate([values, np.array([gram_hashes(words[first[i]:first[i + 1]], int(count[i]))[0]
                                                   for i in short], np.uint64)])
        text = np.concatenate([text, short])
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[keep], np.searchsorted(text[keep], np.arange(len(count) + 1))
