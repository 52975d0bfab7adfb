"""Byte-level BPE encoding with an index of pair occurrences, and decoding.

All distinct words of a part of the corpus are laid side by side, with an
index of where mergeable pairs occur and their ranks.  Ranks are applied in
ascending order: every word merges its lowest pair at all of that pair's
positions, which changes the index at the neighbours only, until no pair is
left.  Words do not touch each other, so all of them advance together.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.tokens import byte_letters, no_cycle_search, pack, tokenizer_path

# The split of byte-level vocabularies: English contractions, then letters, digits or other signs with the space
# before them, then white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = 1 << 40
KEPT_PIECES = 500_000  # pieces remembered by a worker before it starts afresh
BATCH_CHARS = 5_000_000  # text whose new words are encoded together


class PairIndexBpe:
    """Encoder and decoder for a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in letters.items()}
        vocabulary = config["model"]["vocab"]
        self.byte_ids = np.array([vocabulary[letters[b]] for b in range(256)])
        self.token = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items() if all(c in byte_of for c in t)}
        self.marks = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.token |= {i: t.encode() for t, i in self.marks.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in config["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.words = regex.compile(WORD_PATTERN)
        self.mark = regex.compile("(" + "|".join(map(regex.escape, sorted(self.marks, key=len, reverse=True))) + ")") \
            if self.marks else None
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or ``NO_RANK``."""
        key = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == key, self.pair_ranks[place], NO_RANK)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1  # each word ends with a mark that pairs with nothing
        raw = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        ends = np.cumsum(sizes)
        symbol = self.byte_ids[raw]
        symbol[ends - 1] = -1
        word = np.repeat(np.arange(len(words)), sizes)
        after, before = np.arange(1, len(raw) + 1), np.arange(-1, len(raw) - 1)
        rank = np.full(len(raw), NO_RANK)  # the index: the pair that begins at each position
        rank[:-1] = self.ranks(symbol[:-1], symbol[1:])
        listed = rank < NO_RANK
        active = np.flatnonzero(listed)  # positions with a pair, by word
        while len(active):
            first = np.flatnonzero(np.diff(word[active], prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank[active], first), np.diff(first, append=len(active)))
            at = active[rank[active] == lowest]  # every position of the word's lowest pair
            # where a pair overlaps itself, as in a run of one letter, every other position counts
            chained = np.zeros(len(at), bool)
            chained[1:] = after[at[:-1]] == at[1:]
            if chained.any():
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
            gone = after[at]
            symbol[at] = self.merged[rank[at]]
            symbol[gone] = -2
            rank[gone] = NO_RANK
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            touched = np.concatenate([at, left[left >= 0]])  # only neighbours of a merge change
            rank[touched] = self.ranks(symbol[touched], symbol[after[touched]])
            fresh = np.unique(touched[~listed[touched]])
            fresh = fresh[rank[fresh] < NO_RANK]
            stay = rank[active] < NO_RANK
            listed[active[~stay]] = False
            listed[fresh] = True
            active = np.sort(np.concatenate([active[stay], fresh])) if len(fresh) else active[stay]
        left = symbol >= 0
        ids = symbol[left].astype("<u4").tobytes()
        bounds = (4 * np.concatenate([[0], np.cumsum(left)])[np.concatenate([[0], ends])]).tolist()
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def split(self, piece: str) -> list[str]:
        """The words of a text, and special tokens as they are."""
        if self.mark is None or not self.mark.search(piece):
            return self.words.findall(piece)
        return [w for part in self.mark.split(piece) if part
                for w in ([part] if part in self.marks else self.words.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as unsigned 32-bit integers.

        Text is taken apart at single spaces, where words always begin, so
        that what follows a space is split and encoded once; a text with other
        white space beside a space is split whole.
        """
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        pieces = [text.split(" ") for text in texts]
        new = set().union(*(parts[1:] for parts in pieces)) - self.known.keys()
        unsafe = {p for p in new if not p or p[0].isspace() or p[-1].isspace()}
        split = {p: self._split_piece(p) for p in new - unsafe}
        whole = {i: self.split(text) for i, text in enumerate(texts)
                 if not pieces[i][0] or pieces[i][0][-1].isspace() or not unsafe.isdisjoint(pieces[i][1:])}
        first = {p[0]: self.split(p[0]) for i, p in enumerate(pieces) if i not in whole}
        words = list({w for part in (split, whole, first) for ws in part.values() for w in ws} - self.marks.keys())
        ids = dict(zip(words, self.merge_words([w.encode() for w in words]), strict=True))
        ids |= {m: pack([i]) for m, i in self.marks.items()}
        self.known.update((p, b"".join(map(ids.__getitem__, ws))) for p, ws in split.items())
        return [b"".join(map(ids.__getitem__, whole[i])) if i in whole else
                b"".join(map(ids.__getitem__, first[parts[0]])) + b"".join(map(self.known.__getitem__, parts[1:]))
                for i, parts in enumerate(pieces)]

    def _split_piece(self, piece: str) -> list[str]:
        """The words of a space and the piece after it."""
        if piece.isalpha():
            return [" " + piece]
        if piece[-1] in ".,;:!?" and piece[:-1].isalpha():
            return [" " + piece[:-1], piece[-1]]
        return self.split(" " + piece)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def pair_index_bpe(path: str) -> PairIndexBpe:
    return PairIndexBpe(path)


def _coded(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pair_index_bpe(path)
        for batch in batches:
            texts, first, size = [], 0, 0
            for i, text in enumerate(batch["_text"]):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH_CHARS or i == len(batch) - 1:
                    with no_cycle_search():
                        ids = coder.encode(texts)
                        back = [coder.decode(x) for x in ids]
                    rest = [c[first:i + 1] for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "_text"]
                    yield pa.RecordBatch.from_arrays(
                        [*rest, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                         pa.array(back, pa.string())],
                        [n for n in batch.schema.names if n != "_text"] + ["n_tokens", "ids", "decoded"])
                    texts, first, size = [], i + 1, 0
    return run


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` are little-endian unsigned 32-bit integers and ``decoded`` is the
    text they stand for.  A NULL text is empty.
    """
    rows = docs.withColumn("_text", F.col(text_col)).drop(text_col, "n_tokens", "ids", "decoded")
    schema = rows.drop("_text").schema
    for name, kind in (("n_tokens", "long"), ("ids", "binary"), ("decoded", "string")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(_coded(tokenizer_path(tokenizer)), schema)


def encoded_documents(spark, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
