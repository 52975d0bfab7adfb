"""Removal of long passages that already occurred, by distributed prefix doubling.

A byte is removed when a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

Sorting every position of the corpus by ever longer prefixes is the textbook
way, but nearly all positions turn out unique.  So the first rank, over
prefixes of half the length, is taken only at positions that every longer
string must contain: the smallest prefix hash among the starts inside it.  Two
equal strings choose the same one.  Spark sorts these ranks, and positions
whose rank is unique drop out.  Every start left is ranked again over the
doubled length: by the pair of its own half-length rank and the one half the
length further on.  In the order of a second sort, all but the first start of
each rank are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart.llm.storage import keeping_columns, stored, with_row_id
from callmart.llm.words import BASE, BASE_INVERSE, BYTE_KEY, chunks, mix, powers, range_hashes, utf8

LENGTH = 100
CLASS_ROWS = 1_000  # places sharing a half-length string whose starts may be sorted by one task; larger classes are split
_SPAN_BITS = 10  # a place is (first start << 10) | number of starts


def _prefix_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position where so many are left."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_KEY[raw] * powers(BASE, len(raw)), out=total[1:])
    return mix((total[size:] - total[:-size]) * powers(BASE_INVERSE, len(raw) - size + 1))


def _sampled_places(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(text, first start, starts, prefix hash, context hash)`` for each sampled position.

    Each start of a ``length``-byte string belongs to the sampled position it
    contains, and neighbouring starts with the same one form one row.
    """
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    if len(raw) < length:
        return none
    half = length // 2
    hashes = _prefix_hashes(raw, half)
    low = np.uint64(max(1, int(len(raw)).bit_length()))
    key = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)  # smallest hash, leftmost first
    window, width = length - half + 1, 1
    while width * 2 <= window:
        key = np.minimum(key[:-width], key[width:])
        width *= 2
    if width < window:
        key = np.minimum(key[:len(key) - (window - width)], key[window - width:])
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(key)]
    inside = np.arange(len(key)) + length <= at[1:][text]
    change = np.ones(len(key) + 1, bool)
    change[1:-1] = (key[1:] != key[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:]
    keep = inside[first]
    first, last = first[keep], last[keep]
    anchor = (key[first] & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    context = range_hashes(BYTE_KEY[raw], first, last - 1 + length)
    return text[first], first - at[text[first]], last - first, hashes[anchor], context


def _places(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["_id"].to_numpy(zero_copy_only=False)
            for first, last, raw, at in chunks(batch["_text"]):
                text, start, starts, prefix, context = _sampled_places(raw, at, length)
                place = (start << _SPAN_BITS) | starts
                own = ids[first:last][text] if len(text) else np.zeros(0, np.int64)
                # a place equal to an earlier one of this chunk is settled here: only the first goes on
                order = np.lexsort((place, own))
                seen = prefix[order] ^ mix(context[order].astype(np.uint64))
                _, where = np.unique(seen, return_index=True)
                settled = np.ones(len(order), bool)
                settled[order[where]] = False
                rank = np.where(settled, mix(own.astype(np.uint64) ^ mix(place.astype(np.uint64))), prefix)
                yield pa.record_batch([
                    pa.array(rank.astype(np.uint64).view(np.int64)), pa.array(context.astype(np.uint64).view(np.int64)),
                    pa.array(own), pa.array(np.where(settled, -place, place)),
                ], ["rank", "context", "_id", "place"])
    return run


def _flat(lists: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """The entries of all lists, and where each list begins among them; a NULL list is empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.concatenate([[0], np.cumsum(sizes)])


def _doubled_ranks(length: int):
    """A row for each start in an open place, ranked by the pair of half-length ranks that make up its string."""
    half = length - length // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["_id"].to_numpy(zero_copy_only=False)
            for first, last, raw, at in chunks(batch["_text"]):
                places, bounds = _flat(batch["places"][first:last])
                place, members = (places.field(c).to_numpy(zero_copy_only=False) for c in ("place", "members"))
                text = np.repeat(np.arange(last - first), np.diff(bounds))
                starts = place & ((1 << _SPAN_BITS) - 1)
                row = np.repeat(np.arange(len(place)), starts)
                start = (place >> _SPAN_BITS)[row] + np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
                ranks = _prefix_hashes(raw, half)
                begin = at[text[row]] + start
                own, parts = ids[first:last][text], -(-members // CLASS_ROWS)
                yield pa.record_batch([
                    pa.array(mix(ranks[begin] * np.uint64(BASE) + ranks[begin + length - half]).view(np.int64)),
                    pa.array(np.where(parts > 1, own % parts, -1)[row]), pa.array(own[row]), pa.array(start),
                ], ["rank", "part", "_id", "start"])
    return run


def _cut(length: int, as_text: bool):
    """Texts without the bytes covered by repeated strings; ``as_text`` drops pieces of characters that were cut through."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch["_text"])
            removed, spans, kept = [], [], []
            runs, bounds = _flat(batch["_runs"])
            first, starts = (runs.field(c).to_numpy(zero_copy_only=False) for c in ("start", "starts"))
            for i in range(len(batch)):
                text, mine = raw[at[i]:at[i + 1]], slice(bounds[i], bounds[i + 1])
                if bounds[i + 1] > bounds[i]:
                    edge = np.zeros(len(text) + 1, np.int64)
                    np.add.at(edge, first[mine], 1)
                    np.subtract.at(edge, first[mine] + starts[mine] - 1 + length, 1)
                    gone = np.cumsum(edge[:-1]) > 0
                    removed.append(int(gone.sum()))
                    spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
                    kept.append(text[~gone].tobytes())
                else:
                    removed.append(0)
                    spans.append(0)
                    kept.append(text.tobytes())
            out = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            rest = [batch[c] for c in batch.schema.names if c not in ("_text", "_runs")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(np.diff(at)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 out],
                [c for c in batch.schema.names if c not in ("_text", "_runs")]
                + ["n_bytes", "n_removed", "n_spans", "kept"])
    return run


def repeated_runs(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(_id, start, starts)``: runs of starts of ``length``-byte strings that began earlier.

    ``rows`` holds unique ``_id`` and ``_text``.  Runs may overlap.
    """
    places = rows.mapInArrow(_places(length), "rank long, context long, _id long, place long")
    same = Window.partitionBy("rank", "context").orderBy("_id", "place")
    ranked = (places.repartition("rank")
              .withColumn("repeat", F.lag("_id").over(same).isNotNull())
              .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("rank")))
              .withColumn("others", F.min("context").over(Window.partitionBy("rank"))
                          != F.max("context").over(Window.partitionBy("rank")))
              .where((F.col("place") < 0) | F.col("repeat") | F.col("others"))
              .select("rank", "_id", F.abs("place").alias("place"), "members",
                      ((F.col("place") < 0) | F.col("repeat")).alias("settled")))
    ranked = stored(ranked, "repeated-places")
    open_places = (ranked.where(~F.col("settled")).groupBy("_id")
                   .agg(F.collect_list(F.struct("place", "members")).alias("places")))
    doubled = (rows.select("_id", "_text").join(open_places, "_id")
               .mapInArrow(_doubled_ranks(length), "rank long, part long, _id long, start long"))
    later = F.lag("_id").over(Window.partitionBy("rank", "part").orderBy("_id", "start")).isNotNull()
    found = stored(doubled.withColumn("repeat", later).where(F.col("repeat") | (F.col("part") >= 0)), "repeated-starts")
    # strings of split classes: the first of each part, ranked over all parts
    later = F.lag("_id").over(Window.partitionBy("rank").orderBy("_id", "start")).isNotNull()
    across = found.where(~F.col("repeat")).withColumn("repeat", later).where("repeat")
    whole = ranked.where("settled").select(
        "_id", F.shiftright("place", _SPAN_BITS).alias("start"),
        F.col("place").bitwiseAND((1 << _SPAN_BITS) - 1).alias("starts"))
    return whole.unionByName(found.where("repeat").unionByName(across).select("_id", "start", F.lit(1).cast("long").alias("starts")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   as_text: bool = False) -> DataFrame:
    """All columns of ``docs`` but the text, with ``n_bytes, n_removed, n_spans`` and ``kept`` (binary).

    ``kept`` is the text in UTF-8 without the removed bytes, so it may begin
    or end inside a character; with ``as_text`` it is a string without such
    pieces.  NULL texts are empty.  Rows whose id is NULL
    or repeated count as separate documents in the order of their contents,
    so of two equal rows the second loses what the first has.
    """
    rows = with_row_id(docs.drop("n_bytes", "n_removed", "n_spans", "kept"), id_col)
    slim = rows.select("_id", F.col(text_col).alias("_text"))
    runs = (repeated_runs(slim, length).groupBy("_id")
            .agg(F.collect_list(F.struct("start", "starts")).alias("_runs")))
    joined = (rows.withColumn("_text", F.col(text_col)).drop(text_col).join(runs, "_id", "left").drop("_id"))
    schema = joined.drop("_text", "_runs").schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "string" if as_text else "binary")):
        schema = schema.add(name, kind)
    return joined.mapInArrow(_cut(length, as_text), schema)


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all rows and columns, with repeated passages taken out of the text."""
    def change(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return remove_repeats(rows, length, id_col, text_col, as_text=True).withColumnRenamed("kept", text_col)

    return keeping_columns(docs, change, id_col, text_col)


def repeated_passages(spark, folder: str) -> DataFrame:
    """How much of each document repeats an earlier passage of 100 bytes or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
