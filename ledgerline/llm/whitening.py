"""Whitening of embeddings: uncorrelated components of variance one, the strongest first.

The covariance is never formed.  Tasks reduce their centred rows to a
triangular matrix each, and these to one.  That is brought to two diagonals by
reflections; the dqds recurrence finds its singular values, and for each of
them a factorisation twisted at the right row yields the direction.  Beyond the
rows themselves everything has the size of the vectors, whatever their number.

Vectors are whole numbers (see :func:`fixed_point`), so that means and
distances are exact and do not depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.common import settle

#: Numbers that are reduced at once, and triangles that are reduced to one at once.
BLOCK = 1 << 21
TRIANGLES = 32
EPS = float(np.finfo(float).eps)
LARGEST_LONG = float(2**63)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & F.coalesce(whole, F.lit(False))


def fixed_point(vector: Column, steps: int, offset: int) -> Column:
    """The entries in whole ``steps`` a unit, rounded down, moved by ``offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))


# ---------------------------------------------------------------- a small dense matrix
def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both diagonals of an upper bidiagonal matrix B, and W, where matrix = U B W' with U and W orthogonal."""
    a, w = matrix.copy(), np.eye(len(matrix))

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(len(a)):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < len(a):
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def squared_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """The squared singular values of a bidiagonal matrix whose squared diagonals are ``q`` and ``e``.

    Each dqds step keeps all values less a shift.  A shift beyond the least
    value shows as a negative entry and is tried again smaller, so values near
    zero keep their relative accuracy.
    """
    found, parts = [], [(q.tolist(), e.tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while q:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (moved + min(q[i], q[i + 1]))), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
            if len(q) == 1:
                found.append(moved + q[0])
                break
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            # The lesser value of the last two rows, a guess at the least of all.
            total, product = q[-2] + q[-1] + e[-1], q[-2] * q[-1]
            shift = 2 * product / (total + max(total**2 - 4 * product, 0.0) ** 0.5) if product else 0.0
            while (step := _dqds(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * (moved + q[-1]) else 0.0
            (q, e), moved = step, moved + shift
    return found


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step of the recurrence; None if ``shift`` exceeds the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def twisted_vectors(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray]:
    """Solutions z of (B'B - value) z = g e_k for every row k, as columns, with the sizes of their remainders.

    B has the diagonals ``a`` and ``b``.  The factorisations from the top and from
    the bottom meet in row k; where the remainder is least, z is the eigenvector.
    """
    n, tiny = len(a), EPS**2 * max(value, float(np.max(a**2)), 1e-300)
    d, low = a**2, b / a[:-1]
    top, bottom = np.empty(n), np.empty(n)
    down, up = np.empty(n - 1), np.empty(n - 1)
    top[0] = -value
    for i in range(n - 1):
        pivot = top[i] + d[i] or tiny
        down[i] = d[i] * low[i] / pivot
        top[i + 1] = down[i] * low[i] * top[i] - value
    bottom[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + bottom[i + 1] or tiny
        up[i] = low[i] * d[i] / pivot
        bottom[i] = bottom[i + 1] * d[i] / pivot - value
    z = np.eye(n)
    for i in range(n - 1):
        z[i + 1, : i + 1] = -up[i] * z[i, : i + 1]
    for i in range(n - 2, -1, -1):
        z[i, i + 1 :] = -down[i] * z[i + 1, i + 1 :]
    size = np.linalg.norm(z, axis=0)
    return z / size, np.abs(top + bottom + value) / size


def principal_directions(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of a square matrix, falling, and its right singular vectors as columns.

    Values that are zero but for rounding are left out.
    """
    n, scale = len(triangle), float(np.abs(triangle).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((n, 0))
    a, b, w = bidiagonal(triangle / scale)
    least = EPS * max(np.abs(a).max(), np.abs(b).max(initial=0))
    a = np.where(np.abs(a) < least, least, a)
    found: list[tuple[float, np.ndarray]] = []
    edges = [0, *(np.flatnonzero(np.abs(b) <= least) + 1), n]
    for start, end in zip(edges, edges[1:]):
        part, off = a[start:end], b[start : end - 1]
        near: list[tuple[float, np.ndarray]] = []
        for value in sorted(squared_values(part**2, off**2), reverse=True):
            z, remainder = twisted_vectors(part, off, value)
            # Vectors of almost equal values are told apart by twisting elsewhere.
            twins = [v for other, v in near if other - value <= 1e-6 * other]
            for k in np.argsort(remainder):
                v = z[:, k]
                for _ in range(2):
                    for twin in twins:
                        v = v - twin * (twin @ v)
                if np.linalg.norm(v) > 0.1:
                    break
            v = v / np.linalg.norm(v)
            near.append((value, v))
            found.append((value, w[:, start:end] @ v))
    found.sort(key=lambda x: -x[0])
    values = np.sqrt([value for value, _ in found])
    kept = values > n * EPS * values[0]
    return scale * values[kept], np.column_stack([v for _, v in found])[:, kept]


# ---------------------------------------------------------------- many rows
def _rows(vectors: pa.Array, size: int) -> np.ndarray:
    """A block of equally long vectors as a matrix of whole numbers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


@dataclass
class Whitening:
    """What whitens vectors: their number and sums, and a column of weights for each component."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    #: Share of the whole variance that each component explains.
    explained: list[float]

    def distances(self, block: np.ndarray) -> np.ndarray:
        """``n`` times what each entry lies above the mean, exactly."""
        return self.n * block - self.sums

    def whiten(self, block: np.ndarray) -> np.ndarray:
        return self.distances(block) / self.n @ self.weights


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many of the vectors have the most common length (the longest of equals), and their sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths[lengths > 0]).tolist():
                block = _rows(batch.column(0).filter(pa.array(lengths == size)), size)
                columns = [np.full(size, size), np.arange(size), np.full(size, len(block)), block.sum(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["size", "at", "n", "total"])

    sums = vectors.mapInArrow(add, "size long, at long, n long, total long")
    found = sums.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    if not len(found):
        return 0, np.zeros(0, np.int64)
    n, size = max(zip(found["n"], found["size"]))
    return int(n), found[found["size"] == size].sort_values("at")["total"].to_numpy(np.int64)


def triangle_of(vectors: DataFrame, centre: Whitening) -> np.ndarray:
    """The triangular factor of all centred vectors; its square is n times their covariance."""
    size = len(centre.sums)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r, step = np.zeros((0, size)), max(1, BLOCK // size)
        for batch in batches:
            rows = _rows(batch.column(0), size)
            for at in range(0, len(rows), step):
                r = np.linalg.qr(np.vstack([r, centre.distances(rows[at : at + step]) / centre.n]), "r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()])], names=["r"])

    def join(group: pa.Table) -> pa.Table:
        stacked = np.vstack([np.frombuffer(r.as_py()).reshape(-1, size) for r in group["r"]])
        return pa.table({"part": [group["part"][0].as_py() // TRIANGLES], "r": [np.linalg.qr(stacked, "r").tobytes()]})

    parts = settle(vectors.mapInArrow(reduce, "r binary").withColumn("part", F.spark_partition_id().cast("long")), "triangles")
    last = parts.agg(F.max("part")).first()[0]
    while True:
        parts = parts.groupBy(F.floor(F.col("part") / TRIANGLES)).applyInArrow(join, "part long, r binary")
        last //= TRIANGLES
        if not last:
            break
        parts = settle(parts, "triangles")
    r = np.frombuffer(parts.first()["r"]).reshape(-1, size)
    return np.vstack([r, np.zeros((size - len(r), size))])


def learn_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Learns at most ``components`` components from the only column of ``vectors``, arrays of whole numbers.

    Only vectors of the most common length count.  Equal vectors, or fewer than
    there are entries, have fewer components.
    """
    n, sums = column_sums(vectors)
    centre = Whitening(n, sums, np.zeros((len(sums), 0)), [])
    if not n:
        return centre
    r = triangle_of(vectors.where(F.size(vectors.columns[0]) == len(sums)), centre)
    values, directions = principal_directions(r)
    values, directions = values[:components], directions[:, :components]
    explained = values**2 / float((r**2).sum()) if len(values) else values
    return Whitening(n, sums, directions * (n**0.5 / values), explained.tolist())


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far any entry of the whitened vectors' covariance lies from the identity's, at most."""
    size, k = whitening.weights.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            found = whitening.whiten(_rows(batch.column(0), size))
            total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["at", "total"])

    if not k:
        return 0.0
    products = vectors.where(F.size(vectors.columns[0]) == size).mapInArrow(multiply, "at long, total double")
    summed = products.groupBy("at").agg(F.sum("total").alias("total")).toPandas().sort_values("at")
    return float(np.abs(summed["total"].to_numpy().reshape(k, k) / whitening.n - np.eye(k)).max())


def whitened(vector: Column, whitening: Whitening) -> Column:
    """A struct of the components (``whitened``) and ``deviation``, the squared distance from the mean times n².

    NULL for vectors of another length; ``deviation`` is NULL where it exceeds a long.
    """
    size = len(whitening.sums)

    @arrow_udf("struct<deviation: long, whitened: array<double>>")
    def apply(vectors: pa.Array) -> pa.Array:
        fits = vectors.value_lengths().fill_null(-1).to_numpy() == size
        rows = _rows(vectors.filter(pa.array(fits)), size)
        at = np.where(fits, np.cumsum(fits) - 1, -1)
        far = whitening.distances(rows)
        fitting = (far.astype(float) ** 2).sum(1) < LARGEST_LONG
        deviation = pa.array((far * far).sum(1), mask=~fitting)
        found = whitening.whiten(rows)
        ends = np.arange(len(rows) + 1, dtype=np.int32) * found.shape[1]
        parts = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
        where = pa.array(at, mask=~fits)
        return pa.StructArray.from_arrays(
            [deviation.take(where), parts.take(where)], names=["deviation", "whitened"], mask=pa.array(~fits)
        )

    return apply(vector)
