"""Packing of tokenised documents into fixed training windows by minimum bin slack.

Documents longer than a window first give off whole windows.  The rest are
pieces shorter than one.  For each window a subset-sum over the lengths still
at hand finds the multiset that comes closest to filling it, as a bitset of
reachable sums with the counts read back from it; a multiset is used again for
as long as there are pieces for it.  Should no multiset fill a window, one
piece is cut to close the gap.  So only the last window of a pool is padded.

Each task packs its own documents, in pools of bounded size: nothing is
shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.tokens import no_cycle_search, pack, text_encoder, tokenizer_path

WINDOW = 2048
POOL_TOKENS = 4_000_000  # ids held by a task at once

Piece = tuple[int, int, int]  # document's place in the pool, start, length


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room`` without passing it."""
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        before = reach
        for k in range(1, min(counts[length], room // length) + 1):
            reach |= before << (k * length)
        reach &= mask
        steps.append((length, before))
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        k = 0
        while not before >> (total - k * length) & 1:
            k += 1
        if k:
            used[length] = k
            total -= k * length
    return used


def fill_windows(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """All pieces, each of at most ``window`` ids, in windows of which only the last may have room left."""
    by_length: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        by_length[piece[2]].append(piece)
    for piece in by_length.pop(window, []):
        yield [piece]
    counts = {n: len(p) for n, p in by_length.items()}
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        used = closest_fill(counts, window - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        gap = window - sum(n * k for n, k in used.items())
        times = min(counts[n] // k for n, k in used.items()) if not gap else 1
        for _ in range(times):
            filled = [by_length[n].pop() for n, k in used.items() for _ in range(k)]
            for n, k in used.items():
                counts[n] -= k
            if gap and (left := max((n for n, c in counts.items() if c), default=0)):
                doc, start, length = by_length[left].pop()
                counts[left] -= 1
                filled.append((doc, start, gap))
                by_length[length - gap].append((doc, start + gap, length - gap))
                counts[length - gap] = counts.get(length - gap, 0) + 1
            yield filled
        counts = {n: c for n, c in counts.items() if c}


def _packed(tokenizer: str, end_id: int, window: int, pool_tokens: int):
    end = pack([end_id])

    def flush(names: list, ids: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        pieces = [(d, s, min(window, len(x) // 4 - s)) for d, x in enumerate(ids) for s in range(0, len(x) // 4, window)]
        out: list[tuple] = []
        for k, filled in enumerate(fill_windows(pieces, window)):
            offset = 0
            for d, start, length in filled:
                out.append((names[d], start, length, ids[d][4 * start:4 * (start + length)], len(ids[d]) // 4, first + k, offset))
                offset += length
        columns = list(zip(*out, strict=True))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        windows = TaskContext.get().partitionId() << 32
        names, ids, size = [], [], 0
        for batch in batches:
            for name, text in zip(batch["_doc"].to_pylist(), batch["_text"], strict=True):
                with no_cycle_search():
                    names.append(name)
                    ids.append(encoder.encode(text.as_py() or "") + end)
                size += len(ids[-1]) // 4
                if size >= pool_tokens:
                    for made in flush(names, ids, windows):
                        windows = made["sequence_id"][-1].as_py() + 1
                        yield made
                    names, ids, size = [], [], 0
        if ids:
            yield from flush(names, ids, windows)
    return run


_NAMES = ["_doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text", pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row per piece: its document, ``start`` and ``length`` there, ``ids``, and its window and ``offset``.

    ``tokenizer`` is a tokenizers file; each document ends with ``end_id``.
    ``ids`` are little-endian unsigned 32-bit integers.  An empty or NULL text
    is the end id alone.  Ids of documents are carried along as they are, so
    NULL or repeated ones do no harm.  Window numbers are unique, not dense.
    """
    path = tokenizer_path(tokenizer)
    return (docs.select(F.col(id_col).cast("long").alias("_doc"), F.col(text_col).alias("_text"))
            .mapInArrow(_packed(path, end_id, window, pool_tokens),
                        "_doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("_doc", id_col))


def packed_documents(spark, folder: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """All documents in training windows of 2048 ids, with a checksum of each piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, tokenizer, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
