"""Whitens embeddings: projections on their main directions, each with variance 1.

The directions are found by Golub-Kahan-Lanczos bidiagonalisation of the matrix ``X``
whose rows are the distinct vectors, centred. It alternates two products: ``X v`` gives
the next left vector ``u``, and the transpose of ``X`` with ``u`` the next right vector
``v``. Both are made orthogonal to all earlier ones. The singular values and vectors of
the small bidiagonal matrix that results are those of ``X``.

Only the right vectors, as long as one embedding, reach the driver. A left vector has an entry for each
row of ``X``, so it's kept as the combination of columns that gives it, and each task works out
its own entries. That lets one pass over the rows serve both products of a step: ``u`` is
``X v`` less its parts along earlier left vectors, and the products of those are known.

Vectors hold whole numbers, so counts, sums and deviations are exact and don't depend on
the order of addition; see :func:`on_grid` for embeddings in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import storage
from ..sources.layers import new_run_dir

BLOCK_ROWS = 4096
# Steps end when the wanted directions change by less than this share of the greatest singular value.
TOLERANCE = 1e-15
# Directions with a smaller share of the greatest deviation hold rounding errors only.
FLAT = 1e-7


@dataclass
class Whitening:
    """Fitted directions: the columns of ``directions``, by falling ``variances``.

    ``rows`` and ``sums`` describe the distinct vectors that were fitted. ``explained`` is each
    direction's share of all variance, ``identity_error`` the greatest difference between the
    covariance of the whitened distinct vectors and the identity matrix.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def on_grid(embedding: str, steps: int, shift: int = 0):
    """An embedding's entries in whole steps of ``1 / steps``, rounded down, plus ``shift``.

    Null for a null embedding and for one with a null, NaN or infinite entry.
    """

    def finite(c):
        return F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False))

    entries = F.transform(embedding, lambda c: F.floor(c.cast("double") * steps) + F.lit(shift).cast("long"))
    return F.when(F.forall(embedding, finite), entries)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in blocks of bytes, each with its sums."""
    for batch in batches:
        x = _matrix(batch.column(0))
        for start in range(0, len(x), BLOCK_ROWS):
            block = x[start : start + BLOCK_ROWS]
            small = np.abs(block).max(initial=0) < 2**31
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([len(block)], pa.int64()),
                    pa.array([block.astype("<i4" if small else "<i8").tobytes()]),
                    pa.array([block.sum(axis=0).tolist()], pa.list_(pa.int64())),
                ],
                ["rows", "block", "sums"],
            )


def _centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; the difference is taken on whole numbers."""
    return (x * rows - sums) / rows


def _summed(blocks: DataFrame, rows: int, sums: np.ndarray, partial) -> np.ndarray:
    """The sum over all blocks of ``partial(centred rows)``, an array of a fixed size."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                width = len(block) // (n * len(sums))
                x = np.frombuffer(block, f"<i{width}").astype(np.int64).reshape(n, -1)
                part = partial(_centred(x, rows, sums))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = blocks.select("rows", "block").mapInArrow(task, "place long, value double")
    totals = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()  # as many as partial() returns
    out = np.empty(len(totals))
    for r in totals:
        out[r.place] = r.value
    return out


def _orthogonal(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        x = x - basis @ (basis.T @ x)
    return x


def bidiagonalise(multiply, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of ``X`` and its right singular vectors (as columns), the ``wanted`` greatest at least.

    ``multiply(v, left)`` returns the products of ``X v`` with ``X``, with each of the left vectors
    ``X left`` and with itself, one after another.
    """
    random = np.random.default_rng(0)
    right = np.empty((size, 0))  # v
    left = np.empty((size, 0))  # the combinations of columns that give u
    products = np.empty((size, 0))  # of u with X
    diagonal, above = [], []
    v = random.standard_normal(size)
    v /= np.linalg.norm(v)
    while True:
        out = multiply(v, left)
        xv, along, square = out[:size], out[size:-1], out[-1]
        above.append(along[-1] if len(along) else 0.0)
        alpha = np.sqrt(max(square - along @ along, 0.0))
        scale = max([alpha, *diagonal])
        right = np.column_stack([right, v])
        if alpha > FLAT * scale:
            u, product = (v - left @ along) / alpha, (xv - products @ along) / alpha
        else:  # X v holds nothing new
            alpha, u, product = 0.0, np.zeros(size), np.zeros(size)
        diagonal.append(alpha)
        left, products = np.column_stack([left, u]), np.column_stack([products, product])
        small = np.diag(diagonal) + np.diag(above[1:], 1)
        p, values, q = np.linalg.svd(small)
        if len(diagonal) == size:
            break
        v = _orthogonal(product, right)
        beta = np.linalg.norm(v)
        if beta > FLAT * scale:
            if len(values) >= wanted and (beta * np.abs(p[-1, :wanted]) <= TOLERANCE * values[0]).all():
                break
        else:  # all directions that this start can reach are found: go on from another one
            v = _orthogonal(random.standard_normal(size), right)
            beta = np.linalg.norm(v)
        v /= beta
    return values, right @ q.T


def fit(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """The ``components`` main directions of the distinct vectors; fewer where these span fewer.

    Vectors are arrays of whole numbers, all of one length, without nulls. None for an empty table.
    """
    folder = storage.join(new_run_dir(vectors.sparkSession, "whitening"), "distinct")
    vectors.select(vector).distinct().mapInArrow(_pack, "rows long, block binary, sums array<long>").write.parquet(folder)
    blocks = vectors.sparkSession.read.parquet(folder)
    rows = blocks.agg(F.sum("rows")).first()[0]
    if not rows:
        return None
    by_place = blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    sums = np.array([r.value for r in by_place.orderBy("place").collect()], np.int64)
    size = len(sums)
    wanted = min(components, size)

    def multiply(v: np.ndarray, left: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            xv = x @ v
            return np.concatenate([xv @ x, xv @ (x @ left), [xv @ xv]])

        return _summed(blocks, rows, sums, partial)

    values, directions = bidiagonalise(multiply, size, wanted)
    wanted = int((values[:wanted] > FLAT * values[0]).sum())
    directions, variances = directions[:, :wanted], values[:wanted] ** 2 / rows

    def moments(x: np.ndarray) -> np.ndarray:
        white = x @ directions / np.sqrt(variances)
        return np.concatenate([[np.square(x).sum()], white.sum(axis=0), (white.T @ white).ravel()])

    found = _summed(blocks, rows, sums, moments)
    mean, square = found[1 : wanted + 1] / rows, found[wanted + 1 :].reshape(wanted, wanted) / rows
    error = np.abs(square - np.outer(mean, mean) - np.eye(wanted)).max(initial=0.0)
    return Whitening(rows, sums, directions, variances, variances / (found[0] / rows) if wanted else variances, float(error))


def _deviation(x: np.ndarray, model: Whitening) -> list[int]:
    """Each row's exact squared distance from the mean, times the square of the number of rows fitted."""
    apart = x * model.rows - model.sums
    if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] >= 2**62:
        apart = apart.astype(object)  # whole numbers of any size
    return np.square(apart).sum(axis=1).tolist()


def whiten(vectors: DataFrame, key: str, vector: str, model: Whitening) -> DataFrame:
    """``key``, ``deviation`` and the array ``whitened`` for each row."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            white = _centred(x, model.rows, model.sums) @ model.directions / np.sqrt(model.variances)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_deviation(x, model), pa.int64()), pa.array(white.tolist(), pa.list_(pa.float64()))],
                [key, "deviation", "whitened"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, vector).mapInArrow(apply, f"`{key}` {kind}, deviation long, whitened array<double>")


def whiten_embeddings(
    embeddings: DataFrame, key: str = "vec_id", embedding: str = "embedding", components: int = 16,
    steps: int = 64, shift: int = 1_000_000,
) -> DataFrame:
    """A row for each embedding and main direction: ``key``, ``component`` from 1, ``n``, ``deviation``,
    ``whitened``, ``explained``, ``identity_error``.

    Entries are put on a grid of ``1 / steps`` first, so that equal vectors are recognised; each
    distinct vector counts once in the fit. Left out are embeddings that are null, empty or hold a
    null, NaN or infinite entry, and those of another length than most. Repeated rows are whitened each;
    other columns are ignored. Vectors that are all equal have no direction, so the result is empty.
    """
    grid = embeddings.select(F.col(key), on_grid(embedding, steps, shift).alias("_grid")).where("size(_grid) > 0")
    common = grid.groupBy(F.size("_grid").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    grid = grid.where(F.size("_grid") == (common.length if common else 0))
    model = fit(grid, "_grid", components)
    if model is None:
        model = Whitening(0, np.empty(0, np.int64), np.empty((0, 0)), np.empty(0), np.empty(0))
    white = whiten(grid, key, "_grid", model)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return white.select(key, "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        key,
        (F.col("_place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("_place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
