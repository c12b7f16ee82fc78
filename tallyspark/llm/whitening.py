"""Whitening of embeddings: uncorrelated coordinates of unit variance along the leading principal components.

Sums and the covariance of the distinct vectors are added up on the executors;
what reaches the driver has the size of one covariance matrix, however many
vectors there are.  Its leading eigenvalues come from a tridiagonal form by
bisection, their vectors by inverse iteration, and every vector is projected
on these components where it is stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.tables import read_table
from tallyspark.session import materialize

COMPONENTS, SCALE = 4, 256
#: Entries are held within this range, so that differences of two fit in 64 bits.
_LIMIT = 1 << 61
#: Eigenvalues closer than this share of the largest count as one cluster, whose vectors are made orthogonal.
_CLUSTER = 1e-3


# Eigenvalues and eigenvectors of one symmetric matrix


def tridiagonal_form(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, next diagonal, and the unit Householder vectors that lead to them."""
    a, reflections = np.array(matrix, dtype=np.float64), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each point, by signs of the Sturm sequence."""
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    squares = np.append(0.0, beside**2)
    q, count = np.ones_like(points), np.zeros(len(points), dtype=np.int64)
    for d, square in zip(diagonal, squares):
        q = d - points - square / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling, each halved down to double precision."""
    reach = np.append(np.abs(beside), 0.0) + np.append(0.0, np.abs(beside))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high = high + np.spacing(np.abs(high).max(initial=1.0)) * len(diagonal)
    wanted = len(diagonal) - np.arange(k)  # the i-th largest has fewer than this many eigenvalues below it
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve_shifted(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """x with (T - value) x = right, by elimination with row exchanges; vanishing pivots become `least`."""
    n = len(diagonal)
    main, upper, far = diagonal - value, np.append(beside, 0.0), np.zeros(n)
    x = right.copy()
    for i in range(n - 1):
        below, after = beside[i], upper[i + 1]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], upper[i], far[i], main[i + 1], upper[i + 1] = below, main[i + 1], after, upper[i] - factor * main[i + 1], -factor * after
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main[i] = main[i] or least
            factor = below / main[i]
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    main[-1] = main[-1] if abs(main[-1]) > least else least
    for i in range(n - 1, -1, -1):
        known = upper[i] * x[i + 1] if i + 1 < n else 0.0
        known += far[i] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - known) / main[i]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, beside, reflections = tridiagonal_form(matrix)
    values = leading_eigenvalues(diagonal, beside, k)
    size = max(np.abs(diagonal).max(initial=0.0), np.abs(beside).max(initial=0.0))
    least, rng = np.finfo(np.float64).eps * (size or 1.0), np.random.default_rng(0)
    found: list[np.ndarray] = []
    for i, value in enumerate(values):
        cluster = [found[j] for j in range(i) if values[j] - value <= _CLUSTER * size]
        x = rng.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve_shifted(diagonal, beside, value, x / np.linalg.norm(x), least)
            for _ in range(2):
                for other in cluster:
                    x -= (other @ x) * other
                x /= np.linalg.norm(x)
        found.append(x)
    vectors = np.array(found).T.reshape(len(diagonal), k)
    for at in range(len(reflections) - 1, -1, -1):
        v = reflections[at]
        vectors[at + 1 :] -= 2 * np.outer(v, v @ vectors[at + 1 :])
    return values, vectors / np.linalg.norm(vectors, axis=0)


# Whole-number vectors, and sums over their distinct values


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector of `size` entries, and floor(SCALE * entry) of each."""
    rows = np.flatnonzero(pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == size)
    entries = pc.cast(column.take(pa.array(rows)).flatten(), pa.float64()).fill_null(math.nan)
    entries = entries.to_numpy(zero_copy_only=False).reshape(len(rows), size)
    usable = np.isfinite(entries).all(axis=1)
    whole = np.clip(np.floor(SCALE * entries[usable]), -_LIMIT, _LIMIT)
    return rows[usable], whole.astype(np.int64)


def _packed(whole: np.ndarray) -> set[bytes]:
    """The distinct vectors as bytes, each with entries as narrow as its largest allows."""
    largest = np.maximum(whole.max(axis=1), -1 - whole.min(axis=1))
    widths = np.select([largest < 1 << 7, largest < 1 << 15, largest < 1 << 31], [1, 2, 4], 8)
    return {row.tobytes() for width in (1, 2, 4, 8) for row in whole[widths == width].astype(f"<i{width}")}


def distinct_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Each distinct whole-number vector once, as one column of bytes; copies go before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_vectors(batch.column("embedding"), size)[1]
            if len(whole):
                yield pa.RecordBatch.from_arrays([pa.array(list(_packed(whole)), pa.binary())], ["x"])

    return vectors.select("embedding").mapInArrow(run, "x binary").distinct()


def _unpack(column: pa.Array, size: int) -> np.ndarray:
    by_width: dict[int, list[bytes]] = {}
    for value in column.to_pylist():
        by_width.setdefault(len(value) // size, []).append(value)
    parts = [np.frombuffer(b"".join(rows), dtype=f"<i{width}").reshape(-1, size).astype(np.int64) for width, rows in by_width.items()]
    return np.concatenate(parts) if parts else np.zeros((0, size), dtype=np.int64)


def _sums(distinct: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of every entry; halves of 32 bits are added apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for batch in batches:
            whole = _unpack(batch.column("x"), size)
            n, high, low = n + len(whole), high + (whole >> 32).sum(axis=0), low + (whole & 0xFFFFFFFF).sum(axis=0)
        columns = [np.arange(size, dtype=np.int32), np.full(size, n), high, low]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "n", "high", "low"])

    parts = distinct.mapInArrow(run, "entry int, n long, high long, low long")
    total = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]
    rows = parts.groupBy("entry").agg(*total).orderBy("entry").collect()
    return int(rows[0].n) if rows else 0, [(int(r.high) << 32) + int(r.low) for r in rows]


@dataclass
class Centre:
    """The mean of the fitted vectors, kept as whole numbers and remainders so that centring loses nothing."""

    n: int
    sums: list[int]

    def centred(self, whole: np.ndarray) -> np.ndarray:
        floors, rests = zip(*(divmod(s, self.n) for s in self.sums))
        return (whole - np.array(floors, dtype=np.int64)).astype(np.float64) - np.array([r / self.n for r in rests])

    def deviations(self, whole: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sum)^2 over the entries; None where it passes the range of a long."""
        rough = ((self.centred(whole) * self.n) ** 2).sum(axis=1)
        apart = whole.astype(np.uint64) * np.uint64(self.n) - np.array([s % (1 << 64) for s in self.sums], dtype=np.uint64)
        exact = (apart.view(np.int64) ** 2).sum(axis=1)  # right wherever the total fits in 64 bits
        found: list[int | None] = [int(x) for x in exact]
        for row in np.flatnonzero(rough > 9e18):
            value = sum((self.n * int(x) - s) ** 2 for x, s in zip(whole[row], self.sums)) if rough[row] < 9.5e18 else 1 << 64
            found[row] = value if value < 1 << 63 else None
        return found


def _second_moments(distinct: DataFrame, size: int, place: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Mean of the products of every two coordinates that `place` gives to the distinct vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((width, width))
        for batch in batches:
            at = place(_unpack(batch.column("x"), size))
            n, total = n + len(at), total + at.T @ at
        if n:
            i, j = np.triu_indices(width)
            columns = [i.astype(np.int32), j.astype(np.int32), total[i, j], np.full(len(i), n)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "total", "n"])

    parts = distinct.mapInArrow(run, "i int, j int, total double, n long").groupBy("i", "j")
    found = parts.agg((F.sum("total") / F.sum("n")).alias("value")).toArrow()
    matrix = np.zeros((width, width))
    i, j = found.column("i").to_numpy(), found.column("j").to_numpy()
    matrix[i, j] = matrix[j, i] = found.column("value").to_numpy()
    return matrix


# The operator


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector (vec_id, embedding), one row per component.

    Entries become floor(256 * entry).  Mean and covariance are those of the
    distinct vectors, so copies add no weight.  Columns: vec_id, component
    (from 1, by falling variance), n distinct vectors, deviation (exact squared
    distance from the mean, times n squared; null beyond 64 bits), whitened,
    explained (the component's share of the whole variance) and identity_error
    (how far the covariance of the whitened vectors is from the identity).

    Null and empty vectors, those with null or non-finite entries, and those of
    another length than the most common one (of equals, the longest) take no
    part.  Components without variance have no rows: fewer than two distinct
    vectors give an empty result.  Repeated rows each keep their place.
    """
    schema = T.StructType.fromDDL("component int, n long, deviation long, whitened double, explained double, identity_error double")
    schema = T.StructType([vectors.schema["vec_id"], *schema.fields])
    length = F.size("embedding").alias("size")
    sizes = vectors.where("embedding is not null and size(embedding) > 0").groupBy(length).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = common["size"]
    distinct = materialize(distinct_vectors(vectors, size), "whitening-distinct")
    centre = Centre(*_sums(distinct, size))
    if centre.n < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    covariance = _second_moments(distinct, size, centre.centred, size)
    values, axes = leading_components(covariance, min(components, size))
    full = values > len(values) * size * np.finfo(np.float64).eps * np.trace(covariance)
    values, axes = values[full], axes[:, full]
    k, explained, scaled = len(values), values / np.trace(covariance), axes / np.sqrt(values)

    def place(whole: np.ndarray) -> np.ndarray:
        return centre.centred(whole) @ scaled

    error = float(np.abs(_second_moments(distinct, size, place, k) - np.eye(k)).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch.column("embedding"), size)
            each = np.repeat(np.arange(len(rows)), k)
            columns = [
                batch.column("vec_id").take(pa.array(rows[each])),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), centre.n)),
                pa.array(centre.deviations(whole), pa.int64()).take(pa.array(each)),
                pa.array(place(whole).reshape(-1)),
                pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.select("vec_id", "embedding").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings along their four leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
