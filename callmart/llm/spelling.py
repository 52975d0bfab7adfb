"""Spelling variants: words of a corpus that are one edit from a much more frequent word.

The vocabulary is sorted and cut into blocks of neighbours.  Equal beginnings
stand side by side, so one row of the edit matrix, banded to one edit, serves
every word of a range that shares a beginning; the lengths of the common
beginnings of adjacent words tell where such ranges start and end.  A range
whose beginning is already more than one edit away is skipped whole.

One edit leaves the first or the second half of a word as it is.  So a word
looks for partners only in the range that starts with its first half, and, in a
second list sorted by the reversed words, in the range that ends with its
second half.  No task sees more than two blocks at once.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.storage import stored

RUN = r"[A-Za-zÀ-ÿ]"
MIN_CHARS = 6
MIN_COUNT = 5
RATIO = 5
BLOCK = 4096
QUERIES = 1024  # words of a block that walk through another at once
HELD_WORDS = 300_000  # distinct words that a task counts before it passes them on
LAST = "\U0010ffff"


def _counted(min_chars: int):
    words = re.compile(f"{RUN}{{{min_chars},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in batch["_text"]:
                if text.is_valid:
                    # bytes.lower() changes A-Z only
                    held.update(words.findall(text.as_buffer().to_pybytes().lower().decode()))
                    if len(held) > HELD_WORDS:
                        yield rows()
        yield rows()
    return run


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(word, n)``: how often each run of letters of at least ``min_chars`` occurs, A-Z in lower case.  NULL texts have none."""
    return (docs.select(F.col(text_col).cast("string").alias("_text")).mapInArrow(_counted(min_chars), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in blocks of one side, with their first key."""
    keys: list[str] = []
    counts: list[int] = []
    side = None

    def block() -> pa.RecordBatch:
        return pa.record_batch([pa.array([side], pa.int32()), pa.array([keys[0]]), pa.array([keys], pa.list_(pa.string())),
                                pa.array([counts], pa.list_(pa.int64()))], ["side", "first", "keys", "counts"])

    for batch in batches:
        for s, key, n in zip(batch["side"].to_pylist(), batch["key"].to_pylist(), batch["n"].to_pylist(), strict=True):
            if keys and (s != side or len(keys) == BLOCK):
                yield block()
                keys, counts = [], []
            side = s
            keys.append(key)
            counts.append(n)
    if keys:
        yield block()


def _fixed_part(key: str, side: int) -> int:
    """How many characters at the start of a key must be equal: half of the word, seen from either end."""
    return len(key) // 2 if side == 0 else len(key) - len(key) // 2


def _asking(firsts: dict[int, list[str]]):
    """The words of each block, sent to every block that may hold partners of theirs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = firsts[row["side"]]
                sent: dict[int, list[str]] = {}
                for key in row["keys"]:
                    start = key[:_fixed_part(key, row["side"])]
                    for b in range(max(0, bisect.bisect_right(bounds, start) - 1), bisect.bisect_left(bounds, start + LAST)):
                        sent.setdefault(b, []).append(key)
                yield pa.record_batch([pa.array([row["side"]] * len(sent), pa.int32()), pa.array([bounds[b] for b in sent], pa.string()),
                                       pa.array(list(sent.values()), pa.list_(pa.string()))], ["side", "first", "asking"])
    return run


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(code points, starts, lengths)``; two zeros follow the last word."""
    length = np.array([len(w) for w in words], np.int64)
    flat = np.frombuffer("".join(words).encode("utf-32-le") + b"\0" * 8, np.uint32)
    return flat, np.cumsum(length) - length, length


def _common_beginnings(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Characters that each word shares with the one before; -1 for the first."""
    out = np.zeros(len(start), np.int64)
    out[0] = -1
    live, depth = np.arange(1, len(start)), 0
    while len(live):
        live = live[(length[live] > depth) & (length[live - 1] > depth)]
        live = live[flat[start[live] + depth] == flat[start[live - 1] + depth]]
        depth += 1
        out[live] = depth
    return out


def one_edit_pairs(asking: list[str], words: list[str], fixed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes ``(asking, word)`` of all pairs one edit apart that share the first ``fixed`` characters of the asking word.

    ``words`` is sorted.  All asking words go down the sorted list together,
    character by character.  A state is a range of words with a common
    beginning, and the edit-matrix row of that beginning against the asking
    word: three cells, for one character less, as many, and one more.
    """
    found_q, found_w = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if not words or not asking:
        return found_q[0], found_w[0]
    flat, start, length = _letters(words)
    shared = _common_beginnings(flat, start, length)
    q_flat, q_start, q_length = _letters(asking)
    low = np.array([bisect.bisect_left(words, q[:k]) for q, k in zip(asking, fixed, strict=True)], np.int64)
    high = np.array([bisect.bisect_left(words, q[:k] + LAST) for q, k in zip(asking, fixed, strict=True)], np.int64)
    entry = np.array(fixed, np.int64)
    waiting = np.argsort(entry, kind="stable")
    waiting = waiting[(low < high)[waiting]]
    depth = int(entry[waiting[0]]) if len(waiting) else 0
    q = a = b = np.zeros(0, np.int64)
    row = np.zeros((3, 0), np.int8)
    while len(waiting) or len(q):
        enter = waiting[:np.searchsorted(entry[waiting], depth, "right")]
        waiting = waiting[len(enter):]
        # a word as long as the fixed part itself ends here, one deletion at the end of an asking word away
        ends = enter[(length[low[enter]] == depth) & (q_length[enter] == depth + 1)]
        found_q.append(ends)
        found_w.append(low[ends])
        q, a, b = np.concatenate([q, enter]), np.concatenate([a, low[enter]]), np.concatenate([b, high[enter]])
        row = np.concatenate([row, np.repeat(np.array([[1], [0], [1]], np.int8), len(enter), 1)], 1)

        # one range for each next character: it starts where adjacent words share no more than ``depth``
        starts = np.flatnonzero((shared <= depth) & (length > depth))
        one, end = np.searchsorted(starts, a), np.searchsorted(starts, b)
        kids = end - one
        state = np.repeat(np.arange(len(q)), kids)
        at = np.arange(len(state)) - np.repeat(np.cumsum(kids) - kids, kids) + one[state]
        q, first, (less, same, more) = q[state], starts[at], row[:, state]
        stop = np.append(np.flatnonzero(shared <= depth), len(words))
        last = np.minimum(stop[np.searchsorted(stop, first, "right")], b[state])
        letter = flat[start[first] + depth]

        def differs(k: int) -> np.ndarray:
            """1 where character ``k`` of the asking word is another one, or there is none."""
            inside = (q_length[q] > k) & (k >= 0)
            return 1 - (inside & (q_flat[np.where(inside, q_start[q] + k, 0)] == letter)).astype(np.int8)

        down = np.minimum(less + differs(depth - 1), same + 1)
        along = np.minimum(np.minimum(same + differs(depth), more + 1), down + 1)
        ahead = np.minimum(more + differs(depth + 1), along + 1)
        depth += 1
        lead = q_length[q] - depth
        cells = np.where(lead == -1, down, np.where(lead == 0, along, np.where(lead == 1, ahead, 2)))
        hit = (length[first] == depth) & (cells == 1)
        found_q.append(q[hit])
        found_w.append(first[hit])
        alive = (np.minimum(np.minimum(down, along), ahead) <= 1) & (lead >= -1)
        q, a, b, row = q[alive], first[alive], last[alive], np.stack([down, along, ahead])[:, alive]
        if not len(q) and len(waiting):
            depth = max(depth, int(entry[waiting[0]]))
    return np.concatenate(found_q), np.concatenate(found_w)


def _near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per asking word: how many words of the block are near, and the most frequent of them."""
    for batch in batches:
        for row in batch.to_pylist():
            side, words, counts = row["side"], row["keys"], np.array(row["counts"], np.int64)
            own = words if side == 0 else [w[::-1] for w in words]
            place = np.empty(len(own), np.int64)
            place[sorted(range(len(own)), key=own.__getitem__)] = np.arange(len(own))
            for k in range(0, len(row["asking"]), QUERIES):
                asking = row["asking"][k:k + QUERIES]
                q, w = one_edit_pairs(asking, words, [_fixed_part(key, side) for key in asking])
                if side == 1:  # pairs with an equal first half were found on the other side
                    other = [asking[i][::-1][:len(asking[i]) // 2] != own[j][:len(asking[i]) // 2] for i, j in zip(q.tolist(), w.tolist(), strict=True)]
                    q, w = q[np.array(other, bool)], w[np.array(other, bool)]
                order = np.lexsort((place[w], -counts[w], q))
                q, w = q[order], w[order]
                each, first, n = np.unique(q, return_index=True, return_counts=True)
                yield pa.record_batch([
                    pa.array([asking[i] if side == 0 else asking[i][::-1] for i in each], pa.string()), pa.array(n.astype(np.int64)),
                    pa.array([own[j] for j in w[first]], pa.string()), pa.array(counts[w[first]])], ["word", "n_near", "form", "form_n"])


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words are one edit away, and the most frequent, ties to the smallest."""
    sides = vocabulary.select("n", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("word").alias("key")),
        F.struct(F.lit(1).alias("side"), F.reverse("word").alias("key")))).alias("s")).select("s.*", "n")
    blocks = stored(sides.repartitionByRange("side", "key").sortWithinPartitions("side", "key").mapInArrow(
        _blocks, "side int, first string, keys array<string>, counts array<long>"), "word-blocks")
    # one short word for every 4096 of the vocabulary: where each block starts
    firsts: dict[int, list[str]] = {0: [], 1: []}
    for r in blocks.select("side", "first").collect():
        firsts[r["side"]].append(r["first"])
    firsts = {side: sorted(keys) for side, keys in firsts.items()}
    tasks = max(1, len(firsts[0]) + len(firsts[1]))  # the work lies in the words, not in their few bytes
    asked = blocks.select("side", "keys").mapInArrow(_asking(firsts), "side int, first string, asking array<string>")
    met = asked.repartition(tasks, "side", "first").join(blocks.repartition(tasks, "side", "first"), ["side", "first"])
    found = met.select("side", "asking", "keys", "counts").mapInArrow(_near, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form: the last word on the way from form to form.

    Every round doubles the way each word has gone.  A form is ``RATIO`` times
    as frequent as its word, so ways are short and have no rings.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")), "word-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Every word of at least ``min_chars`` letters and ``min_count`` occurrences, with its likely right spelling.

    Returns ``word, n, n_near, form, form_n, root``.  Words are near if one
    inserted, deleted or replaced character makes them equal; ``n_near`` counts
    them.  ``form`` is the most frequent near word (ties: the smallest) if it
    is at least ``ratio`` times as frequent, else NULL; ``root`` follows forms
    to the last one, and is the word itself without a form.  NULL texts have no
    words, repeated rows count each; without words there are no rows.
    """
    if min_chars < 2 or ratio < 2:
        raise ValueError("words need two characters, and forms must be more frequent than their variants")
    vocabulary = stored(word_counts(docs, text_col, min_chars).where(F.col("n") >= min_count), "vocabulary")
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    judged = stored(vocabulary.join(_near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.minus_n")).alias("form_n")), "near-words")
    return (judged.join(_roots(judged.where(F.col("form").isNotNull())), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
