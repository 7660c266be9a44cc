"""Whiten embeddings: project them on the leading components of their covariance
and scale every component to variance one.

1. Spark adds up the sums and the covariance of all distinct vectors.
2. The leading eigenvalues are fenced in: counts of eigenvalues above a grid of
   shifts (by inertia) give intervals with a few each and free room at the ends.
3. Every interval is a task of its own.  An integral along a contour around it,
   as a quadrature of complex shifted solves, keeps only the directions whose
   eigenvalues lie inside; Rayleigh-Ritz takes the components from these.  The
   task ends only when it has as many as the inertia counts say.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

CROWDED = 8  # eigenvalues that one interval may hold
NODES = 16


class Whitening(NamedTuple):
    """What `whiten` needs: ``n`` vectors, their ``sums`` per dimension, the
    variance (eigenvalue) and unit axis of each component, and all variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray  # one row per component
    total: float


def on_grid(vector: Column, steps: int, origin: int) -> Column:
    """``floor(steps * entry) + origin`` for every entry.  Entries beyond
    2**30 steps, of whose squares no sum would fit a long, count as that."""
    most = F.lit(2.0**30)
    return F.transform(
        vector, lambda c: (F.floor(F.greatest(-most, F.least(most, c.cast("double") * steps))) + origin).cast("int")
    )


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries, and as many as most vectors have."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(column).isNotNull() & F.coalesce(finite, F.lit(False)))
    sizes = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(column) == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists are equally long, as one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total_of(rows: DataFrame, column: str, part: str) -> np.ndarray:
    """Sum of the arrays that ``rows`` has, one per task, entry by entry."""
    sums = rows.select(F.posexplode(column).alias("at", part)).groupBy("at").agg(F.sum(part).alias(part))
    return np.array([row[part] for row in sorted(sums.collect())])  # one row per entry of the array


def sums_of(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sums per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.append(matrix(b.column(0)).sum(0, dtype=np.int64), b.num_rows) for b in batches if b.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, 0)], pa.list_(pa.int64()))], ["sums"])

    found = total_of(vectors.select(column).mapInArrow(add, "sums array<bigint>"), "sums", "part")
    return (int(found[-1]), found[:-1]) if len(found) else (0, found)


def centred(column: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; the difference is exact before the one division."""
    return (n * matrix(column).astype(np.int64) - sums) / n


def covariance(vectors: DataFrame, column: str, n: int, sums: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor ``n``) of all vectors, or of their projections on ``axes``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = centred(batch.column(0), n, sums)
            rows = rows if axes is None else rows @ axes.T
            total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])

    found = total_of(vectors.select(column).mapInArrow(products, "products array<double>"), "products", "part") / n
    size = int(len(found) ** 0.5)
    return found.reshape(size, size)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (length := np.linalg.norm(v)) > 0:
            v /= length
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def counts_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above each shift: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivots = diagonal[0] - shifts
    above = (pivots > 0).astype(int)
    for d, e in zip(diagonal[1:], beside, strict=True):
        pivots = np.where(np.abs(pivots) < tiny, -tiny, pivots)
        pivots = d - shifts - e * e / pivots
        above += pivots > 0
    return above


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside), from the top until ``wanted`` are covered.

    A crowded stretch is looked at on a grid of four cells per eigenvalue, cut
    in the middle of its widest run of empty cells, and cut again, down to
    eigenvalues that are equal but for rounding.  Variances that are zero but
    for rounding are left out.
    """
    diagonal, beside = tridiagonal(matrix)
    top = np.abs(matrix).sum(1).max() * (1 + 1e-9)
    least = top * len(matrix) * np.finfo(float).eps * 8
    found, waiting = [], [(least, top, int(counts_above(diagonal, beside, np.array([least]))[0]))]
    while waiting and sum(part[2] for part in found) < wanted:
        low, high, inside = waiting.pop()
        if inside <= CROWDED or high - low < 1e-9 * top:
            found += [(float(low), float(high), inside)] if inside else []
            continue
        edges = np.linspace(high, low, 4 * inside + 1)
        above = counts_above(diagonal, beside, edges)
        counts, first, run = np.unique(above, return_index=True, return_counts=True)
        if run[0] > 1:
            high = edges[run[0] - 2 : run[0]].mean()
        if run[-1] > 1:
            low = edges[first[-1] : first[-1] + 2].mean()
        between = run[1:-1]
        if between.max(initial=1) == 1:  # no empty cell inside: look closer
            waiting.append((low, high, inside))
            continue
        k = int(between.argmax()) + 1
        cut, upper = edges[first[k] : first[k] + run[k]].mean(), int(counts[k] - counts[0])
        waiting += [(low, cut, inside - upper), (cut, high, upper)]
    return found


def eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    at, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (1 + at))
    radius, middle = (high - low) / 2, (high + low) / 2
    inverses = [np.linalg.inv((middle + radius * t) * np.eye(size) - matrix) * (radius * t * w / 2) for t, w in zip(turn, weights, strict=True)]
    width = min(size, 2 * count + 4)
    while True:
        space = np.random.default_rng(width).standard_normal((size, width))
        best = np.inf
        while True:
            if width < size:
                space = sum((inverse @ space).real for inverse in inverses)
            space = np.linalg.qr(space)[0]
            values, turned = np.linalg.eigh(space.T @ matrix @ space)
            space = space @ turned
            inside = (values > low) & (values < high)
            error = np.abs(matrix @ space - space * values)[:, inside].max(initial=0) / scale
            if error >= best / 2 or error == 0:
                break
            best = error
        if width == size or inside.sum() == count and error < 1e-12:
            chosen = np.flatnonzero(inside)[::-1][:count]
            return values[chosen], space[:, chosen]
        width = min(size, 2 * width)


def leading_components(rows: DataFrame, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest eigenvalues and their eigenvectors (as rows), each interval solved in a task."""
    spark, parts = rows.sparkSession, intervals(matrix, wanted) if matrix.any() else []
    if not parts:
        return np.zeros(0), np.zeros((0, len(matrix)))
    sent = spark.sparkContext.broadcast(matrix)  # dimensions squared

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in frame.itertuples(index=False):
                values, vectors = eigenpairs(sent.value, part.low, part.high, part.inside)
                yield pd.DataFrame({"variance": values, "axis": list(vectors.T)})

    table = spark.createDataFrame(parts, "low double, high double, inside int").repartition(len(parts), "low")
    found = table.mapInPandas(solve, "variance double, axis array<double>").collect()
    found.sort(key=lambda row: -row.variance)
    return np.array([row.variance for row in found[:wanted]]), np.array([row.axis for row in found[:wanted]])


def fit_whitening(vectors: DataFrame, column: str, components: int) -> tuple[Whitening, float]:
    """Fit on every distinct vector of whole numbers once.

    Also returns the largest entry by which the covariance of the whitened
    vectors, measured over all of them, differs from the identity.
    """
    distinct = stored(vectors.select(column).distinct(), "distinct-vectors")
    n, sums = sums_of(distinct, column)
    if not len(sums):
        return Whitening(n, sums, np.zeros(0), np.zeros((0, 0)), 0.0), 0.0
    whole = covariance(distinct, column, n, sums)
    variances, axes = leading_components(vectors, (whole + whole.T) / 2, components)
    model = Whitening(n, sums, variances, axes, float(np.trace(whole)))
    if not len(variances):
        return model, 0.0
    whitened = covariance(distinct, column, n, sums, axes / np.sqrt(variances)[:, None])
    return model, float(np.abs(whitened - np.eye(len(variances))).max())


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Replace ``column`` by ``name``, its whitened coordinates, largest component first.

    Components without variance can't be scaled and are left out; vectors that
    are all alike, or no vectors, have none.
    """
    rest = [c for c in vectors.columns if c != column]
    sent = vectors.sparkSession.sparkContext.broadcast(tuple(model))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Whitening(*sent.value)
        for batch in batches:
            if batch.num_rows:
                found = np.zeros((batch.num_rows, 0))
                if len(own.variances):
                    found = centred(batch.columns[-1], own.n, own.sums) @ own.axes.T / np.sqrt(own.variances)
                lists = pa.array(list(found), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*rest, name])

    types = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in rest)
    return vectors.select(*rest, column).mapInArrow(project, f"{types}, `{name}` array<double>")
