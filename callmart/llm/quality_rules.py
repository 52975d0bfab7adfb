"""Quality rules for web text: repetition inside a text and boilerplate lines across documents.

A line that many documents of one host carry is boilerplate: menus, licence
notes, cookie banners.  Such lines are removed, and a document left with
little text of its own is rejected.  Copies of a document share their lines
too, so all documents with the same words count as one here; removing copies
is another operator's work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.storage import keeping_columns, stored, with_row_id
from callmart.llm.words import chunks, gram_hashes, mix, range_hashes, span_hashes, utf8, word_spans

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LINE_DOCUMENTS = 20  # a line in more different documents of a host, and ...
LINE_SHARE = 0.002  # ... in more than this share of them, is boilerplate
MAX_REMOVED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _lines(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, texts)`` of all lines, the last of each text included."""
    breaks = np.flatnonzero(raw == 10)
    owner = np.searchsorted(at, breaks, "right") - 1
    starts = np.concatenate([at[:-1], breaks + 1])
    texts = np.concatenate([np.arange(len(at) - 1), owner])
    ends = np.concatenate([breaks, at[1:]])
    order = np.lexsort((starts, texts))
    return starts[order], ends[np.lexsort((ends, np.concatenate([owner, np.arange(len(at) - 1)])))], texts[order]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are not the first of their value."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, later


def _measure(raw: np.ndarray, at: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, tuple[np.ndarray, ...]]:
    starts, ends, first = word_spans(raw, at)
    words = span_hashes(raw, starts, ends)
    lower = span_hashes(raw, starts, ends, lower=True)
    text = np.repeat(np.arange(len(at) - 1), np.diff(first))
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])

    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        inside = text[:-2] == text[2:]
        grams = mix(gram_hashes(words, 3) ^ mix(text[:-2].astype(np.uint64)))
        again = np.zeros(len(grams), bool)
        again[inside] = _repeats(grams[inside])[0]
        for k in range(3):
            covered[k:len(covered) - 2 + k] |= again

    line_start, line_end, owner = _lines(raw, at)
    low, high = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    full = high > low
    line_start, line_end, owner, low, high = (x[full] for x in (line_start, line_end, owner, low, high))
    exact = mix(span_hashes(raw, line_start, line_end) ^ mix(owner.astype(np.uint64)))
    later = _repeats(exact)[1]
    bounds = np.searchsorted(owner, np.arange(len(at)))
    measures = [np.diff(first), _per_text(points[ends] - points[starts], first), _per_text(_SYMBOL[raw], at),
                _per_text(later, bounds), _per_text(covered, first)]

    # normalised lines and texts: lower-cased words
    return ([m.astype(np.int64) for m in measures], range_hashes(lower, first[:-1], first[1:]),
            (range_hashes(lower, low, high), high - low, bounds))


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, raw, at in chunks(batch["_text"]):
            measures, content, (line, size, bounds) = _measure(raw, at)
            lines = pa.StructArray.from_arrays([pa.array(line.view(np.int64)), pa.array(size.astype(np.int64))], ["line", "words"])
            yield pa.RecordBatch.from_arrays(
                [batch["_id"][first:last], batch["_host"][first:last], pa.array(content.view(np.int64)), *map(pa.array, measures),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), lines)],
                ["_id", "_host", "_content", *MEASURES, "lines"])


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their boilerplate lines."""
    for batch in batches:
        raw, at = utf8(batch["_text"])
        out = []
        for i, gone in enumerate(batch["_gone"].to_pylist()):
            text = raw[at[i]:at[i + 1]]
            if gone:
                ends = np.array([0, len(text)])
                starts, stops, _ = word_spans(text, ends)
                low_hash = span_hashes(text, starts, stops, lower=True)
                begin, end, _ = _lines(text, ends)
                low, high = np.searchsorted(starts, begin), np.searchsorted(starts, end)
                drop = np.isin(range_hashes(low_hash, low, high).view(np.int64), gone) & (high > low)
                out.append(b"\n".join(text[b:e].tobytes() for b, e, d in zip(begin, end, drop, strict=True) if not d))
            else:
                out.append(text.tobytes())
        yield pa.record_batch([batch["_id"], pa.array(out, pa.binary()).cast(pa.string())], ["_id", "_text"])


def _judge(rows: DataFrame, text_col: str, host_col: str) -> tuple[DataFrame, DataFrame]:
    """``(verdicts, boilerplate)``: a row per ``_id``, and the ``(_id, line)`` to remove."""
    slim = rows.select("_id", F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("_host"),
                       F.col(text_col).alias("_text"))
    kinds = ", ".join(f"{m} long" for m in MEASURES)
    texts = stored(slim.mapInArrow(
        _measured, f"_id long, _host string, _content long, {kinds}, lines array<struct<line: long, words: long>>"), "text-measures")
    lines = texts.select("_id", "_host", "_content", F.explode("lines").alias("l")).select("_id", "_host", "_content", "l.*")
    hosts = texts.select("_host", "_content").distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("documents"))
    # a line counts once a document: its copies inside one are that document's own repetition
    once = lines.groupBy("_id", "_host", "line").agg(F.min("_content").alias("_content"), F.sum("words").alias("words"))
    limit = F.greatest(F.lit(LINE_DOCUMENTS), F.col("documents") * F.lit(LINE_SHARE))
    common = stored(once.select("_host", "line", "_content").distinct()
                    .groupBy("_host", "line").agg(F.count(F.lit(1)).alias("uses"))
                    .where(F.col("uses") > LINE_DOCUMENTS).join(hosts, "_host")
                    .where(F.col("uses") > limit).select("_host", "line"), "common-lines")
    removed = once.join(common, ["_host", "line"])
    lost = removed.groupBy("_id").agg(F.sum("words").alias("n_removed_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = 100 * F.col("n_removed_words") > MAX_REMOVED_PERCENT * F.col("n_words")
    verdicts = (texts.drop("lines", "_host", "_content").join(lost, "_id", "left").fillna(0, ["n_removed_words"])
                .withColumn("base_failed", failed).withColumn("kept", ~(failed | depleted)))
    return verdicts, removed.select("_id", "line")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` without the text, with its measures, ``n_removed_words``, ``base_failed`` and ``kept``.

    ``n_removed_words`` stand in boilerplate lines.  A NULL text has no words
    and fails; NULL hosts count as one host.  Repeated rows are judged each
    by itself; texts with the same words count once in what makes a line boilerplate.
    """
    made = [*MEASURES, "n_removed_words", "base_failed", "kept"]
    rows = with_row_id(docs.drop(*made), id_col)
    verdicts, _ = _judge(rows, text_col, host_col)
    return rows.drop(text_col).join(verdicts, "_id").drop("_id")


def clean_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The kept rows of ``docs``, all columns, with boilerplate lines taken out of the text."""
    def change(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
        rows = with_row_id(docs, id_col)
        verdicts, removed = _judge(rows, text_col, host_col)
        gone = removed.groupBy("_id").agg(F.collect_list("line").alias("_gone"))
        kept = rows.join(verdicts.where("kept").select("_id"), "_id").join(gone, "_id", "left")
        touched = (kept.where(F.col("_gone").isNotNull()).select("_id", F.col(text_col).alias("_text"), "_gone")
                   .mapInArrow(_without, "_id long, _text string"))
        return kept.join(touched, "_id", "left").withColumn(text_col, F.coalesce("_text", F.col(text_col)))

    return keeping_columns(docs, change, id_col, text_col, host_col)


def text_quality(spark, folder: str) -> DataFrame:
    """Each document's measures, whether it fails the basic rules, and whether it stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return judge_texts(docs).select("doc_id", *MEASURES, "base_failed", "kept", "n_removed_words")
