"""Whiten embeddings along their strongest principal components, by shifted CholeskyQR.

The centred vectors are a tall matrix A.  Each pass over the table sums the
Gram matrix of its current rows, takes the Cholesky factor R of that sum, and
the next pass solves each row against it, which makes the columns more and more
orthogonal.  A small shift keeps the first factor from breaking down, later
passes take its effect out again, and the product of the factors is the R of
``A = QR`` to full precision, even if A is nearly singular.  The singular value
decomposition of R, a matrix as wide as one vector, gives the components.

Only sums and matrices of the vectors' width reach the driver or the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Passes of orthogonalisation; three reach working precision for any matrix.
PASSES = 3
#: Vectors are taken in whole steps of 1 / STEPS, counted from -OFFSET, so that sums and deviations are exact.
STEPS = 1024
OFFSET = 100_000
#: Rows that one multiplication works on.
BLOCK_ROWS = 1 << 14
_UNIT = float(np.finfo(np.float64).eps) / 2


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the fitted vectors, and what turns a centred vector into whitened values."""

    n: int
    sums: np.ndarray
    #: One column per component: unit eigenvector over the square root of its eigenvalue.
    project: np.ndarray
    #: Share of the total variance per component.
    explained: np.ndarray


def usable(vector: str, width: int | None = None):
    """Rows whose vector has entries, all finite, and ``width`` of them if given."""
    sound = F.size(vector) > 0 if width is None else F.size(vector) == width
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(sound & finite, F.lit(False))


def _steps(column: pa.Array) -> np.ndarray:
    """One row of whole steps per vector."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * values).astype(np.int64).reshape(len(column), -1) + OFFSET


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Centred rows: the difference is taken in whole numbers, so nothing cancels."""
    mean = sums // n
    return (x - mean) - (sums - mean * n) / n


def _sum_over(rows: DataFrame, matrix: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum of ``matrix(x)`` over blocks of rows, added up by Spark entry by entry."""

    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK_ROWS):
                total += matrix(_steps(batch.column(0).slice(k, BLOCK_ROWS)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    out = np.zeros(shape)
    for row in rows.mapInArrow(partial_sums, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        out.flat[row["at"]] = row["value"]
    return out


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The rows times the inverse of each upper triangular factor in turn."""
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit on all usable vectors of the most frequent width (of the widest, on a tie); None if there is none.

    Components are numbered by falling variance.  Directions in which the
    vectors do not vary can't be whitened and are left out, so there may be
    fewer than ``components``, or none if all vectors are equal.
    """
    widths = df.where(usable(vector)).groupBy(F.size(vector).alias("width")).agg(F.count("*").alias("n"))
    most = widths.agg(F.max(F.struct("n", "width")).alias("m")).first()["m"]
    if most is None:
        return None
    n, width = most["n"], most["width"]
    rows = df.where(usable(vector, width)).select(F.col(vector).alias("v"))
    step = F.floor(F.col("c").cast("double") * STEPS) + OFFSET
    sums = np.zeros(width, dtype=np.int64)
    for row in rows.select(F.posexplode("v").alias("at", "c")).groupBy("at").agg(F.sum(step).alias("s")).collect():
        sums[row["at"]] = row["s"]

    factors: list[np.ndarray] = []
    variance = 0.0
    for k in range(PASSES):

        def gram(x: np.ndarray, factors: list[np.ndarray] = list(factors)) -> np.ndarray:
            q = _solved(_deviations(x, n, sums), factors)
            return q.T @ q

        g = _sum_over(rows, gram, (width, width))
        size = float(np.trace(g))
        if k == 0:
            variance = size / n
            if not variance:
                return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0))
        # the first shift outweighs all rounding in the sum; later ones only keep directions without variance apart
        shift = (11 * (n * width + width * (width + 1)) if k == 0 else 11 * width) * _UNIT * size
        factors.append(np.linalg.cholesky(g + min(shift, size / width) * np.eye(width)).T)
    r = np.eye(width)
    for factor in factors:
        r = factor @ r
    _, singular, directions = np.linalg.svd(r)
    kept = min(components, int((singular > singular[0] * 1e-7).sum()))
    eigenvalues, directions = singular[:kept] ** 2 / n, directions[:kept].T
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(kept)])
    return Whitening(n, sums, directions * signs / np.sqrt(eigenvalues), eigenvalues / variance)


def identity_error(df: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    k = model.project.shape[1]
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        w = _deviations(x, model.n, model.sums) @ model.project
        return w.T @ w

    rows = df.where(usable(vector, len(model.sums))).select(F.col(vector).alias("v"))
    return float(np.abs(_sum_over(rows, products, (k, k)) / model.n - np.eye(k)).max())


def _squares(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Exact sum of ``(n * x - sums) ** 2`` per row."""
    if float(np.abs(x - sums / n).max(initial=0) * n + 1) ** 2 * len(sums) < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    return [sum((n * int(a) - s) ** 2 for a, s in zip(row, sums.tolist())) for row in x]


def _whiten(batches: Iterable[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    k = model.project.shape[1]
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            x = _steps(part.column(1))
            whitened = _deviations(x, model.n, model.sums) @ model.project
            each = np.repeat(np.arange(len(x)), k)
            text = pa.array([str(d) for d in _squares(x, model.n, model.sums)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    text.take(pa.array(each)),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                ],
                ["row", "component", "deviation", "whitened", "explained"],
            )


def whiten(df: DataFrame, model: Whitening | None, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, component, deviation, whitened, explained``: one row per vector and component.

    ``deviation`` is the squared distance from the mean in whole steps, times
    the square of the number of fitted vectors; it is exact, as a decimal.
    Vectors that are null, empty, hold a null or a value that is not finite, or
    have another width than the fitted ones give no row.  Repeated rows give
    repeated results, ids may be null, and other columns are ignored.  Without
    a model there are no rows.
    """
    source = df.select(F.col(id).alias("row"), F.col(vector).alias("vector"))
    kind = dict(source.dtypes)["row"]
    rows = source.where(F.lit(False) if model is None else usable("vector", len(model.sums)))
    if model is None:
        model = Whitening(1, np.zeros(1, dtype=np.int64), np.zeros((1, 0)), np.zeros(0))
    out = rows.mapInArrow(partial(_whiten, model=model), f"row {kind}, component int, deviation string, whitened double, explained double")
    return out.select(F.col("row").alias(id), "component", F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", "explained")
