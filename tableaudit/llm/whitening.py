"""Whitening of embeddings by their leading components, found without a covariance matrix.

Jacobi-Davidson needs only products of the covariance with a few directions at a time. Each
product is one Spark job over the centred vectors; the driver holds a few columns of numbers,
as many as the vectors have dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tableaudit.functions.session import durable

#: Vector entries are held in units of 1 / STEPS, so that sums of any size are exact.
STEPS = 256
#: Products in each solution of a correction equation.
INNER_STEPS = 4
#: The search space is cut back to its best directions when it grows beyond this width.
MOST_DIRECTIONS = 48
#: A residual below this share of the largest eigenvalue is rounding of double precision.
PRECISION = 64 * np.finfo(float).eps


def _usable(vector: str) -> Column:
    """Whether every entry of a vector is a finite number."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(fit: DataFrame, dims: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of `of_rows`, which turns a block of vectors into a small matrix.

    Each task adds up its own blocks; Spark adds up the tasks' matrices entry by entry.
    """
    width = of_rows(np.zeros((1, dims), dtype=np.int64)).shape[1]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_rows(_matrix(batch.column(0), dims)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.astype(float))],
                                             ["at", *(f"c{i}" for i in range(width))])

    names = [f"c{i}" for i in range(width)]
    found = (fit.select("x").mapInArrow(task, ", ".join(["at long", *(f"{c} double" for c in names)]))
             .groupBy("at").agg(*[F.sum(c).alias(c) for c in names]).orderBy("at").collect())
    return np.array([row[1:] for row in found])


def _exact_sums(fit: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum in each dimension."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0), dims)
                # Upper and lower halves of the entries, so that no sum leaves 64 bits.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(dims)), pa.array(np.full(dims, len(x))), pa.array((x >> 32).sum(0)),
                     pa.array((x & 0xFFFFFFFF).sum(0))], ["at", "n", "high", "low"])

    total = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    found = (fit.select("x").mapInArrow(task, "at long, n long, high long, low long")
             .groupBy("at").agg(total("n"), total("high"), total("low")).orderBy("at").collect())
    return int(found[0]["n"]), [(int(r["high"]) << 32) + int(r["low"]) for r in found]


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions of `new` that `basis` does not span yet, of length one and at right angles."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        sizes = np.linalg.norm(new, axis=0)
        new = new[:, sizes > 1e-12 * max(sizes.max(initial=0.0), 1e-300)]
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10 * sizes.max(initial=0.0)]
    return new[:, :basis.shape[0] - basis.shape[1]]


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of product(x) = right, for each column on its own.

    Minimal residual over the Krylov space of `steps` products, built by Lanczos steps; all
    columns share each product.
    """
    size = np.linalg.norm(right, axis=0)
    basis, small = [right / size], np.zeros((right.shape[1], steps + 1, steps))
    for j in range(steps):
        new = product(basis[-1])
        for i, old in enumerate(basis):
            part = (new * old).sum(0)
            new = new - part * old
            if i >= j - 1:  # the others are rounding
                small[:, i, j] = part
        small[:, j + 1, j] = length = np.linalg.norm(new, axis=0)
        basis.append(new / np.where(length > 0, length, 1))
    first = np.eye(steps + 1)[0]
    weights = np.array([np.linalg.lstsq(t, s * first, rcond=None)[0] for t, s in zip(small, size)])
    return sum(basis[j] * weights[:, j] for j in range(steps))


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a symmetric positive operator, and their unit eigenvectors.

    `product` applies the operator to the columns of a matrix. Jacobi-Davidson: solve the small
    eigenproblem in a search space, then widen the space by approximate solutions of each
    pair's correction equation. A pair whose residual is down to rounding is locked: it is
    projected out of the equations of the others. As many pairs again as are wanted are kept
    in work, which tells close eigenvalues apart sooner.
    """
    rng = np.random.default_rng(0)
    space = np.linalg.qr(rng.standard_normal((dims, min(dims, 4 * wanted))))[0]
    image = product(space)
    while True:
        small = space.T @ image
        values, mix = np.linalg.eigh((small + small.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        pairs, around = space @ mix, image @ mix
        residual = around - pairs * values
        open_pairs = np.linalg.norm(residual, axis=0) > PRECISION * max(values[0], 0)
        if space.shape[1] == dims or not open_pairs[:wanted].any():
            return values[:wanted], pairs[:, :wanted]
        work = np.flatnonzero(open_pairs[:2 * wanted])
        locked = pairs[:, [i for i in range(wanted) if not open_pairs[i]]]
        u, value = pairs[:, work], values[work]
        apart = lambda v: (v := v - locked @ (locked.T @ v)) - u * (u * v).sum(0)
        inner = lambda v: apart(product(apart(v)) - value * apart(v))
        steps = _minres(inner, -apart(residual[:, work]), INNER_STEPS)
        if space.shape[1] + len(work) > max(MOST_DIRECTIONS, 6 * wanted):
            space, image = pairs[:, :3 * wanted], around[:, :3 * wanted]
        new = _orthonormal(steps, space)
        if not new.shape[1]:
            return values[:wanted], pairs[:, :wanted]
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the leading components, each scaled to unit variance.

    Entries are taken in whole steps of 1/256. Components are those of the distinct vectors, so
    copies do not pull them. One row per vector and component, numbered from 1 by falling variance: id,
    `component`, `n` (distinct vectors), `deviation` (n^2 times the squared distance from their
    mean in steps, exact; null beyond 64 bits), `whitened`, `explained` (share of the whole
    variance) and `identity_error` (how far the whitened vectors' covariance is from the identity).

    Left out are vectors that are null, empty, of another length than most, or hold null, NaN or
    infinite entries. Components without variance are left out too: a table of equal vectors
    gives no rows, like an empty one.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    whole = vectors.filter(_usable(vector_col)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    length = whole.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dims = length["d"] if length else 1
    whole = whole.filter(F.size("x") == dims)
    fit = durable(whole.select("x").distinct())
    n, sums = _exact_sums(fit, dims) if length else (0, [0])
    mean = np.array([s / n for s in sums]) if n else np.zeros(1)
    wanted, pairs = np.zeros(0), np.zeros((dims, 0))
    spread = float(_summed(fit, dims, lambda x: np.square(x - mean).sum(keepdims=True))[0, 0]) / n if n else 0.0
    if spread > 0:
        product = lambda v: _summed(fit, dims, lambda x: (c := x - mean).T @ (c @ v)) / n
        wanted, pairs = leading_eigenpairs(product, dims, min(components, dims))
        real = wanted > dims * np.finfo(float).eps * wanted[0]
        wanted, pairs = wanted[real], pairs[:, real]
    scaled = pairs / np.sqrt(wanted)
    error = 0.0
    if len(wanted):
        error = float(np.abs(_summed(fit, dims, lambda x: (w := (x - mean) @ scaled).T @ w) / n - np.eye(len(wanted))).max())
    wrapped = np.array([s % 2**64 for s in sums], dtype=np.uint64)

    def project(x: pa.Array) -> pa.Array:
        x = _matrix(x, dims)
        # Sums modulo 2^64 are exact wherever the true one fits 64 bits.
        off = x.astype(np.uint64) * np.uint64(n % 2**64) - wrapped
        exact = np.square(off).sum(1).astype(np.int64)
        centred = x - mean
        fits = np.square(centred * n).sum(1) < 2.0**63
        scores = (centred @ scaled).ravel()
        return pa.StructArray.from_arrays(
            [pa.array(exact, mask=~fits), pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(wanted), pa.array(scores))],
            ["deviation", "scores"])

    projected = whole.select("id", F.arrow_udf(project, "deviation long, scores array<double>")("x").alias("p"))
    explained = F.lit((wanted / spread).tolist() if spread > 0 else [0.0])
    return (projected.select("id", "p.deviation", F.posexplode("p.scores").alias("at", "whitened"))
            .select(F.col("id").cast(kind).alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
