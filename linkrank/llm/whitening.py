"""Whiten embedding vectors: uncorrelated components of unit variance.

The statistics cover each distinct vector once, so that copies don't weigh
more than other texts.  Tasks add up their share of the centred scatter
matrix; only that matrix, whose size depends on the number of dimensions
alone, reaches Spark's driver.  There it is factored by a pivoted Cholesky
decomposition, and one-sided Jacobi rotations make the columns of the factor
orthogonal.  Their norms then give the eigenvalues and their directions the
components, small ones as exactly as large ones (Demmel and Veselic, "Jacobi's
method is more accurate than QR", 1992).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import stored

# Vectors are rounded down to multiples of 1 / SCALE.
SCALE = 256
# The least width in bytes that holds a vector's numbers is used for all of them.
WIDTHS = (2, 4, 8)
LONG = 1 << 63


def whole_numbers(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, numbers)`` of the usable vectors, one pair for each length among them.

    Left out are vectors that are null, empty, or hold a null or non-finite
    entry.  Numbers beyond the range of a long stop at its ends.
    """
    size = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    begin = np.cumsum(size) - size
    for length in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == length)
        data = values[begin[rows, None] + np.arange(length)]
        fine = np.isfinite(data).all(axis=1)
        if fine.any():
            data = np.clip(np.floor(SCALE * data[fine]), -float(LONG), float(LONG - 1024))
            yield rows[fine], data.astype(np.int64)


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """``length, width, body``: each distinct vector of whole numbers once, packed in bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data in whole_numbers(batch.column(0)):
                need = np.maximum(data.max(axis=1), -1 - data.min(axis=1))
                for width in WIDTHS:
                    least = 0 if width == WIDTHS[0] else 1 << 4 * width - 1
                    take = data[(need >= least) & (need < 1 << 8 * width - 1)] if width < 8 else data[need >= least]
                    if len(take):
                        body = np.ascontiguousarray(take.astype(f"<i{width}")).view(f"V{width * data.shape[1]}").ravel()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(take), n, np.int32)) for n in (data.shape[1], width)] + [pa.array(body.tolist(), pa.binary())],
                            ["length", "width", "body"],
                        )

    return rows.mapInArrow(run, "length int, width int, body binary").distinct()


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The vectors in ``width, body`` rows of one length."""
    for width in WIDTHS:
        bodies = batch.column("body").filter(pc.equal(batch.column("width"), width))
        if len(bodies):
            yield np.frombuffer(b"".join(bodies.to_pylist()), f"<i{width}").reshape(len(bodies), -1).astype(np.int64)


def _summed(vectors: DataFrame, share: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum over all vectors of the matrix that ``share`` gives for some of them.

    Each task adds up its own vectors first; then each row of the matrix is
    added up by one task.
    """
    arrow = pa.from_numpy_dtype(np.dtype(kind))
    schema = f"row int, part array<{'long' if kind is np.int64 else 'double'}>"

    def emit(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        parts = pa.array([p.tolist() for p in total.values()], pa.list_(arrow))
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), parts], ["row", "part"])

    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in _unpacked(batch):
                part = share(data)
                total = part if total is None else total + part
        if total is not None:
            yield emit(dict(enumerate(total)))

    def across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = part.values.to_numpy()
                total[row] = total[row] + part if row in total else part
        if total:
            yield emit(total)

    rows = vectors.select("width", "body").mapInArrow(local, schema).repartition("row").mapInArrow(across, schema).collect()
    return np.array([r.part for r in sorted(rows, key=lambda r: r.row)], kind)


def _limbs(data: np.ndarray) -> np.ndarray:
    """Sums of the upper, middle and lower 22 bits of the numbers, which don't overflow."""
    low = (1 << 22) - 1
    return np.stack([(data >> 44).sum(axis=0), (data >> 22 & low).sum(axis=0), (data & low).sum(axis=0)])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``F`` with ``F @ F.T == matrix``, triangular but for the order of its rows.

    It has as many columns as the matrix has rank.
    """
    left = matrix.diagonal().copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0)
    factor = np.zeros(matrix.shape)
    for k in range(len(left)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0
        factor[:, k] = column
        left -= column**2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` rotated from the right until its columns are orthogonal, the longest first.

    All columns meet in pairs during a sweep, half of them at a time.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    circle, half = np.arange(len(columns)), len(columns) // 2
    for _ in range(sweeps):
        turned = False
        for _ in range(len(circle) - 1):
            a, b = circle[:half], circle[half:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            skew = np.abs(xy) > 4 * np.finfo(float).eps * np.sqrt(xx * yy)
            if skew.any():
                turned = True
                zeta = (yy[skew] - xx[skew]) / (2 * xy[skew])
                t = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta))
                c = (1 / np.hypot(1, t))[:, None]
                s = c * t[:, None]
                columns[a[skew]], columns[b[skew]] = c * x[skew] - s * y[skew], s * x[skew] + c * y[skew]
            circle = np.concatenate([circle[:1], circle[-1:], circle[1:-1]])
        if not turned:
            break
    norms = np.linalg.norm(columns, axis=1)
    order = np.argsort(-norms, kind="stable")[: factor.shape[1]]
    return columns[order].T


@dataclass
class Whitening:
    """What the distinct vectors say: their number, exact sums, and the components in falling order."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0

    def project(self, data: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (data - mean) @ self.axes / np.sqrt(self.variances)

    def deviation(self, data: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(n * x - sum)^2``; none where it exceeds a long."""
        most = self.n * max(int(data.max()), -int(data.min())) + max(map(abs, self.sums))
        kind = np.int64 if most**2 * data.shape[1] < LONG else object
        found = ((data.astype(kind) * self.n - np.array(self.sums, kind)) ** 2).sum(axis=1).tolist()
        return [d if d < LONG else None for d in found]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of the one-column frame ``vectors``; none if it has no usable vector.

    Vectors of another length than the commonest (of equals, the greatest)
    are left out.
    """
    table = stored(distinct_vectors(vectors), "distinct-vectors")
    lengths = table.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    table, n = table.where(F.col("length") == lengths["length"]), lengths["count"]
    sums = [(a << 44) + (b << 22) + c for a, b, c in zip(*_summed(table, _limbs, np.int64).tolist())]
    mean = np.array([s / n for s in sums])
    scatter = _summed(table, lambda data: (data - mean).T @ (data - mean), np.float64)
    columns = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    norms = np.linalg.norm(columns, axis=0)
    model = Whitening(n, sums, columns / norms, norms**2 / n, float(np.trace(scatter)) / n)
    if len(norms):
        # Measured on the whitened vectors themselves, whose mean is 0.
        spread = _summed(table, lambda data: model.project(data).T @ model.project(data), np.float64) / n
        model.error = float(np.abs(spread - np.eye(len(norms))).max())
    return model


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for each usable vector and component.

    Vectors count as whole numbers of 1/256, rounded down.  ``n`` distinct
    ones are the basis of all statistics; ``deviation`` is ``n^2`` times the
    squared distance from their mean, null where it exceeds a long.
    ``explained`` is a component's share of the variance and
    ``identity_error`` the largest departure of the whitened covariance from
    the identity.  Vectors that are null, empty, of an uncommon length or hold
    a null or non-finite entry give no rows, and neither do components
    without variance: a single distinct vector has none.  Repeated rows each
    give their own; a null id stays null.
    """
    model = fit(rows.select(vector_column), components)
    kind = rows.schema[id_column].dataType.simpleString()
    schema = f"{id_column} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data in whole_numbers(batch.column(1)):
                count = len(model.variances)
                if data.shape[1] != len(model.sums) or not count:
                    continue
                repeated = np.repeat(np.arange(len(at)), count)
                size = len(repeated)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at[repeated])),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                        pa.array(np.full(size, model.n)),
                        pa.array(model.deviation(data), pa.int64()).take(pa.array(repeated)),
                        pa.array(model.project(data).ravel()),
                        pa.array(np.tile(model.variances / model.total, len(at))),
                        pa.array(np.full(size, model.error)),
                    ],
                    names,
                )

    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.select(id_column, vector_column).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding on the four components of greatest variance."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
