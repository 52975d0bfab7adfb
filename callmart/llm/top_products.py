"""Exact top-k search by inner product over norm buckets.

Vectors are sorted by length and cut into buckets of neighbours.  The longest
vectors give each query a first score to beat.  Against a bucket, that score
becomes a cosine that a vector must reach.  If the bucket's longest vector
cannot reach it, the query skips the bucket.  At a low cosine only lengths are
compared; at a high one each candidate is also bounded from the query's
heaviest coordinates and the length left in the others.  What passes is
verified by its full product, in integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart.llm.storage import stored

BUCKET = 4096
QUERIES = 512
FOCUS = 8  # heaviest coordinates of a query that bound a product
HIGH_COSINE = 0.6
SCALE = 256


def _blocks(size: int):
    """Rows of ``size`` vectors of one dimension, in the order given."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def row(dim: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(dim), strict=True)
            matrix = np.array(vectors, np.int64)
            length = np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1))
            return pa.record_batch([pa.array([dim]), pa.array([float(length.max())]), pa.array([np.array(ids, np.int64).tobytes()]),
                                    pa.array([matrix.tobytes()])], ["dim", "longest", "ids", "vectors"])

        for batch in batches:
            for i, v in zip(batch["_id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == size:
                    yield row(len(v))
        for dim in list(held):
            yield row(dim)
    return run


def _matrix(ids: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    matrix = np.frombuffer(vectors, np.int64).reshape(-1, dim)
    return np.frombuffer(ids, np.int64), matrix, np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products, through floating point where its 53 bits suffice."""
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), np.int64)
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _search(k: int):
    """The k best of a bucket for each query of a block, as far as they reach the query's score to beat."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, queries, query_length = _matrix(row["q_ids"], row["q_vectors"], row["dim"])
                ids, vectors, length = _matrix(row["ids"], row["vectors"], row["dim"])
                beat = np.frombuffer(row["beat"], np.float64) if row["beat"] else np.full(len(asked), -np.inf)
                slack = 1 + 1e-9
                need = np.where(query_length > 0, beat / np.maximum(query_length, 1e-300), np.where(beat > 0, np.inf, -np.inf))
                live = np.flatnonzero(need <= length.max() * slack)
                cosine = need[live] / max(length.max(), 1e-300)
                out: list[tuple[int, int, int]] = []
                for group, by_coordinates in ((live[cosine < HIGH_COSINE], False), (live[cosine >= HIGH_COSINE], True)):
                    if not len(group):
                        continue
                    near = np.flatnonzero(length * slack >= need[group].min())
                    if by_coordinates and row["dim"] > FOCUS:
                        focus = np.argsort(-np.abs(queries[group]).sum(axis=0))[:FOCUS]
                        rest = lambda m: np.sqrt(np.maximum((m.astype(np.float64) ** 2).sum(1) - (m[:, focus].astype(np.float64) ** 2).sum(1), 0))
                        bound = queries[group][:, focus].astype(np.float64) @ vectors[near][:, focus].astype(np.float64).T \
                            + np.outer(rest(queries[group]), rest(vectors[near]))
                        near = near[(bound + np.abs(bound) * 1e-9 + 1e-6 >= beat[group][:, None]).any(axis=0)]
                    scores = _products(queries[group], vectors[near])
                    for q, s in zip(group, scores, strict=True):
                        fit = np.flatnonzero((s >= beat[q]) & (ids[near] != asked[q]))
                        if len(fit) > k:  # keep all that tie with the k-th
                            fit = fit[s[fit] >= np.partition(s[fit], len(fit) - k)[len(fit) - k]]
                        best = fit[np.lexsort((ids[near][fit], -s[fit]))][:k]
                        out += [(int(asked[q]), int(ids[near[b]]), int(s[b])) for b in best]
                columns = list(zip(*out, strict=True)) or [(), (), ()]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return run


def _with_beat(k: int):
    """Query blocks with each query's k-th best score among the longest vectors."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, queries, length = _matrix(row["q_ids"], row["q_vectors"], row["dim"])
                beat = np.full(len(asked), -np.inf)
                if row["ids"]:
                    ids, vectors, _ = _matrix(row["ids"], row["vectors"], row["dim"])
                    scores = _products(queries, vectors).astype(np.float64)
                    scores[asked[:, None] == ids[None, :]] = -np.inf
                    if len(ids) >= k:
                        beat = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
                reach = np.where(length > 0, beat / np.maximum(length, 1e-300), -np.inf)
                yield pa.record_batch([pa.array([row["dim"]]), pa.array([row["q_ids"]]), pa.array([row["q_vectors"]]),
                                       pa.array([beat.tobytes()]), pa.array([float(reach.min()) if len(reach) else 0.0])],
                                      ["dim", "q_ids", "q_vectors", "beat", "reach"])
    return run


def top_products(vectors: DataFrame, queries, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` other rows with the largest inner products per query row.

    ``queries`` is the condition that chooses the query rows.  Components
    become ``floor(scale * x)``.  Ties go to the smaller id.  Vectors that are
    NULL or empty, or hold a NULL, infinite or undefined component, or come
    without an id, take no part; vectors of different dimension do not meet.
    A repeated id and vector counts once.
    """
    each = F.col(vector_col)
    sound = F.forall(each, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    usable = (vectors.where(F.col(id_col).isNotNull() & each.isNotNull() & (F.size(each) > 0)).where(sound)
              .select(F.col(id_col).cast("long").alias("_id"), F.transform(each, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                      queries.alias("asks")).distinct())
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    usable = stored(usable.withColumn("length", length), "whole-vectors")
    buckets = stored(usable.repartitionByRange(F.desc("length"), "_id").sortWithinPartitions(F.desc("length"), "_id")
                     .mapInArrow(_blocks(BUCKET), "dim long, longest double, ids binary, vectors binary"), "norm-buckets")
    asked = (usable.where("asks").repartitionByRange(F.desc("length"), "_id").sortWithinPartitions(F.desc("length"), "_id")
             .mapInArrow(_blocks(QUERIES), "dim long, longest double, ids binary, vectors binary")
             .select("dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")))
    # one bucket a dimension: the longest vectors
    top = buckets.groupBy("dim").agg(F.max_by(F.struct("ids", "vectors"), "longest").alias("top")).select("dim", "top.*")
    asked = stored(asked.join(top, "dim", "left").mapInArrow(
        _with_beat(k), "dim long, q_ids binary, q_vectors binary, beat binary, reach double"), "query-blocks")
    # a block of queries meets a bucket only if one of them may find something there
    met = asked.join(buckets, (asked["dim"] == buckets["dim"]) & (buckets["longest"] * (1 + 1e-9) >= asked["reach"])).drop(buckets["dim"])
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, F.col("vec_id") % 50 == 0, k=5)
