"""Exact search for the vectors with the largest inner product.

For whole numbers, the inner product follows from the distance and the two
lengths.  Means and deviations of a few segments of each vector give a lower
bound of the distance, and so an upper bound of the product.  Bounds from few
long segments are tried first, then from more short ones; only what both leave
is computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.tables import read_table
from tallyspark.session import materialize

NEIGHBOURS, QUERY_EVERY, SCALE = 5, 50, 256
#: Queries sent to the executors at once, and candidates that a worker compares at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 2048
#: Segments of the coarse and the fine bound.
RESOLUTIONS = (4, 16)
_LONG = (1 << 63) - 1


def whole_vectors(column: pa.Array, ids: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix floor(SCALE * x) of the usable vectors, by number of components."""
    found: dict[int, tuple[list, list]] = {}
    for vector, key in zip(column, ids):
        if vector.is_valid and len(vector) and not vector.values.null_count:
            row = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(row).all():
                keys, rows = found.setdefault(len(row), ([], []))
                keys.append(key.as_py())
                rows.append(np.floor(SCALE * row))
    return {size: (np.array(keys), np.array(rows)) for size, (keys, rows) in found.items()}


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Features whose inner product is at least that of the vectors: scaled segment means and deviations."""
    length = math.ceil(vectors.shape[1] / segments)
    padded = np.zeros((len(vectors), segments * length))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, length)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * math.sqrt(length)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held within the range of a long."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in queries]
    others = [[int(x) for x in row] for row in vectors]
    return np.array([[max(-_LONG - 1, min(_LONG, sum(map(int.__mul__, q, x)))) for x in others] for q in whole], dtype=np.int64)


class Neighbours:
    """The best candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.features = [segment_features(vectors, n) for n in RESOLUTIONS]
        self.worst = np.full(len(ids), -np.inf)
        self.found: list[list[tuple[int, int]]] = [[] for _ in ids]  # (-score, id), best first

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        queries, others = np.arange(len(self.ids)), np.arange(len(ids))
        alive = np.ones((len(queries), len(others)), dtype=bool)
        for features, segments in zip(self.features, RESOLUTIONS):
            bound = features[queries] @ segment_features(vectors[others], segments).T
            bound += 1e-9 * np.abs(bound) + 1e-3  # rounding must not lose a candidate
            alive &= bound >= self.worst[queries, None]
            rows, columns = alive.any(axis=1), alive.any(axis=0)
            queries, others, alive = queries[rows], others[columns], alive[rows][:, columns]
            if not alive.size:
                return
        scores = products(self.vectors[queries], vectors[others])
        alive &= (scores >= self.worst[queries, None]) & (ids[others] != self.ids[queries, None])
        for row in np.flatnonzero(alive.any(axis=1)):
            query, hits = queries[row], np.flatnonzero(alive[row])
            best = np.lexsort((ids[others[hits]], -scores[row, hits]))[: self.k]
            merged = self.found[query] + [(-int(scores[row, h]), int(ids[others[h]])) for h in hits[best]]
            self.found[query] = sorted(merged)[: self.k]
            if len(self.found[query]) == self.k:
                self.worst[query] = -self.found[query][-1][0]


def _search(vectors: DataFrame, queries: list, k: int) -> DataFrame:
    """The k best candidates per query and partition, for one bounded block of queries."""
    block = vectors.sparkSession.sparkContext.broadcast([(r[0], r[1]) for r in queries])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = zip(*block.value)
        wanted = whole_vectors(pa.array(rows, pa.list_(pa.float64())), pa.array(ids, pa.int64()))
        states = {size: Neighbours(*found, k) for size, found in wanted.items()}
        for batch in batches:
            for at in range(0, len(batch), CANDIDATE_BLOCK):
                part = batch.slice(at, CANDIDATE_BLOCK)
                for size, found in whole_vectors(part.column("embedding"), part.column("vec_id")).items():
                    if size in states:
                        states[size].offer(*found)
        for state in states.values():
            rows = [(int(q), i, -s) for q, found in zip(state.ids, state.found) for s, i in found]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each query (vec_id, embedding), the k vectors with the largest inner product: query_id, rank, vec_id, score.

    Components become floor(256 * x).  Ties go to the smaller vec_id.  Null and
    empty vectors, and those with null or non-finite components, take no part;
    vectors are compared with those of their own length only, and never with
    rows of the same vec_id.  Of repeated query rows one counts; repeated
    candidates each take a rank.  Queries are taken in blocks of bounded size,
    each against all vectors.
    """
    asked = materialize(queries.where("embedding is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "search-queries")
    blocks = math.ceil(asked.count() / QUERY_BLOCK)
    found = None
    for block in range(max(blocks, 1)):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))) == block).collect()
        part = _search(vectors, rows, k) if rows else None
        if part is not None:
            part = materialize(part, "search-block") if blocks > 1 else part
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
