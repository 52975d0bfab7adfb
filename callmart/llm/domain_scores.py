"""Cross-entropy difference: how much more a document reads like a target domain than like the corpus.

Two bigram models with one vocabulary and the same smoothing are counted, one
over the target documents and one over all documents, the latter scaled to the
size of the former.  A document's score is the mean over its words of the log
probability under the target model less that under the background model.  The
end of a text counts among what can follow a word, but is not scored.  Its
own counts are left out of both models, so target documents gain nothing from
having been counted.

Every word seen more than once has its own place in the models; one seen once
tells nothing about other documents and counts as unknown.  Vocabulary and
counts grow with the corpus and stay in Spark: each block of documents numbers
its own words and sends the short keys of its words and pairs, in order, to be
summed; back come just the counts, in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.storage import stored, with_row_id
from callmart.llm.words import BASE, chunks, mix, span_hashes, word_spans

PRIOR = 50.0  # weight, in words, of the single-word model in the pair model
BLOCK_WORDS = 1_000_000
PART_WORDS = 1_000_000  # of the corpus, for each part that its counts are summed in
MIN_PARTS = 1024
SPARE_BITS = 20  # a key is so much longer than the corpus needs that one in a million pairs shares its key with another

UNKNOWN, START, ANY, FIRST_WORD = 0, 1, 2, 3


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for about ``BLOCK_WORDS`` words of documents, named by its first document.

    ``vocabulary`` holds the hashes of its distinct words, the most frequent
    first, and ``words`` their places there, compressed.
    """
    ids, sizes, words = [], [], []

    def row() -> pa.RecordBatch:
        vocabulary, place, count = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return pa.record_batch([
            pa.array([ids[0]]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
            pa.array([vocabulary[order].tobytes()], pa.binary()),
            pa.array([_packed(rank[place])], pa.binary()),
        ], ["block", "ids", "sizes", "vocabulary", "words"])

    for batch in batches:
        for first, last, raw, at in chunks(batch["_text"]):
            starts, ends, bounds = word_spans(raw, at)
            ids += batch["_id"][first:last].to_pylist()
            sizes += np.diff(bounds).tolist()
            words.append(span_hashes(raw, starts, ends, lower=True))
            if sum(map(len, words)) >= BLOCK_WORDS:
                yield row()
                ids, sizes, words = [], [], []
    if ids:
        yield row()


def _numbers(row: dict) -> np.ndarray:
    return _unpacked(row["words"]).astype(np.int64) + FIRST_WORD


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            vocabulary = np.frombuffer(row["vocabulary"], np.int64)
            yield pa.record_batch([
                pa.array(np.full(len(vocabulary), row["block"])), pa.array(vocabulary),
                pa.array(np.bincount(_numbers(row) - FIRST_WORD, minlength=len(vocabulary)).astype(np.int64)),
            ], ["block", "word", "all"])


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers, compressed byte by byte: first all lowest bytes, at the end all highest."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


class Block:
    """The words of a block as places among its ``keys``, the ascending keys of all counts that it needs.

    ``pair`` and ``word`` hold, for each word of the block, the places of the
    counts of the pair that it ends and of the word alone; ``before`` that of
    the word before it, or of the start of a text.
    """

    def __init__(self, row: dict, marks: pa.Table, bits: int):
        """``marks``: in ``once`` the words that occur only here, in ``chosen`` the target documents; ``bits``: length of a key."""
        vocabulary = np.frombuffer(row["vocabulary"], np.int64)
        names = np.concatenate([np.arange(FIRST_WORD, dtype=np.uint64), vocabulary.view(np.uint64)])
        number = np.arange(len(names))
        number[FIRST_WORD:][np.isin(vocabulary, marks["once"].drop_null().to_numpy())] = UNKNOWN
        word = number[_numbers(row)]
        self.sizes = np.array(row["sizes"], np.int64)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.target = np.isin(np.array(row["ids"], np.int64), marks["chosen"].drop_null().to_numpy())
        first = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]
        before = np.empty_like(word)
        before[1:] = word[:-1]
        before[first] = START
        pair, at = np.unique((before << 32) | word, return_inverse=True)
        keys = np.concatenate([_keys(names[pair >> 32], names[pair & 0xFFFFFFFF], bits),
                               _keys(np.full_like(names, ANY), names[number], bits)])
        self.keys, place = np.unique(keys, return_inverse=True)
        alone = place[len(pair):]
        self.pair, self.word, self.before, self.first = place[:len(pair)][at], alone[word], alone[before], first

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs, in all documents and in those of the target."""
        place = np.concatenate([self.pair, self.word, self.before[self.first]])
        wanted = self.target[np.concatenate([self.doc, self.doc, self.doc[self.first]])]
        return np.bincount(place, minlength=len(self.keys)), np.bincount(place[wanted], minlength=len(self.keys))


def _keys(before: np.ndarray, word: np.ndarray, bits: int) -> np.ndarray:
    """The key of each pair's count, or with ``ANY`` before it, of the word's own count."""
    return mix(mix(before + np.uint64(1)) * np.uint64(BASE) + word) >> np.uint64(64 - bits)


def _counts(bits: int, n_parts: int):
    """The keys and counts of a block in ``n_parts`` ranges of keys."""
    width = 2**bits // n_parts + 1

    def run(blocks: pa.Table, marks: pa.Table) -> pa.Table:
        out = {"block": [], "part": [], "keys": [], "all": [], "target": []}
        for row in blocks.to_pylist():
            block = Block(row, marks, bits)
            every, target = block.counts()
            part, first = np.unique(block.keys // np.uint64(width), return_index=True)
            for p, a, b in zip(part.tolist(), first.tolist(), np.append(first[1:], len(block.keys)).tolist(), strict=True):
                steps = np.diff(block.keys[a:b], prepend=np.uint64(p * width))
                for name, value in zip(out, (row["block"], p, _packed(steps), _packed(every[a:b]), _packed(target[a:b])),
                                       strict=True):
                    out[name].append(value)
        return pa.table(out, pa.schema([("block", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()),
                                        ("all", pa.binary()), ("target", pa.binary())]))
    return run


def _summed(part: pa.Table) -> pa.Table:
    """The counts of a range of keys over all blocks, for each block in the order of its own keys."""
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in part["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    out = part.select(["block", "part"])
    for name in ("all", "target"):
        found = np.concatenate([_unpacked(c) for c in part[name].to_pylist()])
        total = np.bincount(place, found, len(distinct)).astype(np.int64)[place]
        out = out.append_column(name, pa.array([_packed(c) for c in np.split(total, ends)], pa.binary()))
    return out


def _own(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each position, how often its key occurs in its document."""
    order = np.lexsort((keys, doc))
    k, d = keys[order], doc[order]
    new = np.ones(len(k), bool)
    new[1:] = (k[1:] != k[:-1]) | (d[1:] != d[:-1])
    run = np.cumsum(new) - 1
    out = np.empty(len(k), np.float64)
    out[order] = np.bincount(run)[run] if len(k) else 0
    return out


def _score(totals: tuple[int, int], n_known: int, bits: int):
    """``totals``: words in (all, target) documents; ``n_known``: distinct words of the models."""
    # each word counts as seen once more, or less where all of these would outweigh the target's own words
    extra = min(1.0, max(totals[1], 1) / n_known)

    def run(counts: pa.Table, blocks: pa.Table) -> pa.Table:
        """``counts``: those of the block's keys by part, and its marks."""
        parts = counts.filter(pc.is_valid(counts["part"])).sort_by("part")
        held = [np.concatenate([np.zeros(0, np.uint64), *map(_unpacked, parts[c].to_pylist())]).astype(np.float64)
                for c in ("all", "target")]
        out = []
        for row in blocks.to_pylist():
            block = Block(row, counts, bits)
            doc, n = block.doc, block.sizes.astype(np.float64)
            own_pair, own_word = _own(block.pair, doc), _own(block.word, doc)
            own_before = np.roll(own_word, 1)
            own_before[block.first] = 1
            loss = []
            for side in (0, 1):
                left_out = np.ones(len(doc)) if side == 0 else block.target[doc].astype(np.float64)
                scale = totals[1] / max(totals[0], 1) if side == 0 else 1.0
                total = (totals[side] - left_out * n[doc]) * scale
                alone, both, context = ((held[side][place] - left_out * own) * scale for place, own in (
                    (block.word, own_word), (block.pair, own_pair), (block.before, own_before)))
                single = (alone + extra) / (total + extra * n_known)
                loss.append(-np.log((both + PRIOR * single) / (context + PRIOR)))
            score = np.bincount(doc, loss[0] - loss[1], len(n)) / np.maximum(n, 1)
            out.append(pa.table({"_id": pa.array(row["ids"], pa.int64()), "n_words": block.sizes,
                                 "score": pa.array(score, mask=n == 0)}))
        return pa.concat_tables(out)
    return run


def domain_scores(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words`` and ``score``; higher is closer to the target.

    ``target`` holds the ids of the target documents.  The score is NULL for
    a text without words, and 0 for all if no document is a target.  Of rows
    that share an id all are targets; each is scored by itself.
    """
    rows = with_row_id(docs.drop("n_words", "score"), id_col)
    blocks = stored(rows.select("_id", F.col(text_col).alias("_text"))
                    .mapInArrow(_blocks, "block long, ids array<long>, sizes array<long>, vocabulary binary, words binary"),
                    "word-blocks")
    # only ids are joined with the target, so that its size never makes the texts move
    wanted = rows.select("_id", id_col).join(target.select(F.col(target.columns[0]).alias(id_col)).distinct(), id_col).select("_id")
    chosen = stored(blocks.select("block", F.inline(F.arrays_zip("ids", "sizes"))).withColumnRenamed("ids", "_id")
                    .join(wanted, "_id").select("block", F.col("_id").alias("chosen"), "sizes"), "target-documents")
    words = stored(blocks.mapInArrow(_word_counts, "block long, word long, all long").groupBy("word")
                   .agg(F.sum("all").alias("all"), F.min("block").alias("block")), "word-counts")
    n_all, n_known = words.agg(F.sum("all"), F.count_if(F.col("all") > 1)).first()
    n_target = chosen.agg(F.sum("sizes")).first()[0]
    marks = (words.where("all = 1").select("block", F.col("word").alias("once"))
             .unionByName(chosen.drop("sizes"), allowMissingColumns=True))
    bits = min(64, (n_all or 0).bit_length() + SPARE_BITS)
    counts = (blocks.groupBy("block").cogroup(marks.groupBy("block"))
              .applyInArrow(_counts(bits, max(MIN_PARTS, (n_all or 0) // PART_WORDS)),
                            "block long, part long, keys binary, all binary, target binary")
              .groupBy("part").applyInArrow(_summed, "block long, part long, all binary, target binary"))
    scored = (counts.unionByName(marks, allowMissingColumns=True).groupBy("block").cogroup(blocks.groupBy("block"))
              .applyInArrow(_score((n_all or 0, n_target or 0), n_known + 1, bits),  # with the unknown word
                            "_id long, n_words long, score double"))
    return rows.drop(text_col).join(scored, "_id").drop("_id")


def quality_domain_scores(spark, folder: str) -> DataFrame:
    """Every document's closeness to the documents labelled as good quality."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    return domain_scores(docs, good)
