"""Whitening of embeddings along their leading principal components.

Entries are put on a grid of whole numbers first, so that means and distances are
exact. The components are eigenvectors of the covariance of the distinct vectors.
The covariance itself is never formed: the Jacobi-Davidson method only needs its
products with a few vectors at a time, and each product is one pass of Spark over
the vectors. The search space, a few columns as long as a vector, stays on the
driver.

A vector that is null, or has a null or non-finite entry, is left out. Shorter vectors
count as zero in the dimensions that they lack, and entries beyond the range of BIGINT
as its nearest end. A component needs variance: equal vectors have none, and then the
result is empty, as it is for an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstream.llm.sides import stored
from haulstream.llm.text import numbered, pieces

Product = Callable[[np.ndarray], np.ndarray]

# Pairs that are corrected beyond the wanted ones, so that none of these is missed.
GUARDS = 12
# Steps of the inner solver for each correction.
INNER_STEPS = 3
# Residual, as a share of the largest eigenvalue, at which a pair is locked.
PRECISION = 64 * np.finfo(float).eps


def _solve(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for every column of ``right`` at once, from zero."""
    beta = np.linalg.norm(right, axis=0)
    found = np.zeros_like(right)
    before, now = np.zeros_like(right), right / np.where(beta > 0, beta, 1)
    way_before, way = np.zeros_like(right), np.zeros_like(right)
    rest, beta = beta, np.zeros_like(beta)
    cos_before, cos = np.ones_like(beta), np.ones_like(beta)
    sin_before, sin = np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        image = apply(now)
        alpha = (now * image).sum(0)
        after = image - alpha * now - beta * before
        beta_after = np.linalg.norm(after, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        size = np.hypot(delta, beta_after)
        safe = np.where(size > 0, size, np.inf)
        way_before, way = way, (now - (sin * alpha + cos_before * cos * beta) * way - sin_before * beta * way_before) / safe
        cos_before, cos, sin_before, sin = cos, delta / safe, sin, beta_after / safe
        found += cos * rest * way
        rest = -sin * rest
        before, now, beta = now, after / np.where(beta_after > 0, beta_after, 1), beta_after
    return found


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator that has none below zero, and their unit eigenvectors as columns.

    Rayleigh-Ritz picks the best pairs of the search space. Those that are not exact yet
    each add the solution of their correction equation to it, and exact ones are locked:
    they stay in the space and need no more products. Eigenvalues at the level of
    rounding are left out.
    """
    wanted = min(wanted, size)
    held = min(size, wanted + GUARDS)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, 2 * held))))[0]
    images = product(basis) if size else basis
    best = np.inf
    while size:
        values, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residuals = images[:, :held] - basis[:, :held] * values[:held]
        lengths = np.linalg.norm(residuals, axis=0)
        exact = lengths <= PRECISION * abs(values[0])
        worst = lengths[:wanted].max()
        # Near the end rounding alone may keep a residual from falling further.
        if exact[:wanted].all() or basis.shape[1] == size or best / 2 < worst < 100 * PRECISION * values[0]:
            break
        best = min(best, worst)
        if basis.shape[1] > 4 * held:
            basis, images = basis[:, : 2 * held], images[:, : 2 * held]
        near, shifts = basis[:, :held], values[:held][~exact]

        def project(x: np.ndarray) -> np.ndarray:
            return x - near @ (near.T @ x)

        added = _solve(lambda x: project(product(x) - shifts * x), -project(residuals[:, ~exact]), INNER_STEPS)
        lengths = np.linalg.norm(added, axis=0)
        added = added[:, lengths > 0] / lengths[lengths > 0]
        for _ in range(2):
            added = added - basis @ (basis.T @ added)
            added = np.linalg.qr(added)[0]
        added = added[:, : size - basis.shape[1]]
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    if not size:
        return np.zeros(0), np.zeros((0, 0))
    real = values[:wanted] > PRECISION * max(values[0], 0)
    return values[:wanted][real], basis[:, :wanted][:, real]


def on_grid(vector: Column, scale: int) -> Column:
    """Whole numbers ``floor(scale * entry)``, null for a vector with a null or non-finite entry."""
    doubles = vector.cast("array<double>")
    usable = F.forall(doubles, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(doubles, lambda c: F.floor(c * scale).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of whole numbers as rows, filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(len(column), size)
    rows = np.zeros((len(column), size), np.int64)
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


@dataclass
class VectorList:
    """Distinct vectors, stored as blocks of rows, with their number and their sums by dimension."""

    blocks: DataFrame
    size: int
    n: int
    sums: list[int]

    def add_up(self, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of a matrix that ``compute`` makes from each block of centred vectors."""
        size, mean = self.size, np.array([s / self.n for s in self.sums])
        # A block of no vectors tells how wide the matrix is.
        width = compute(np.zeros((0, size))).shape[1]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for kind, rows in zip(batch["kind"].to_pylist(), batch["rows"].to_pylist()):
                    total = total + compute(np.frombuffer(rows, kind).reshape(-1, size) - mean)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["at", *[f"v{k}" for k in range(width)]]
                )

        schema = ", ".join(["at long", *[f"v{k} double" for k in range(width)]])
        added = self.blocks.mapInArrow(run, schema).groupBy("at").agg(*[F.sum(f"v{k}") for k in range(width)])
        return np.array([row[1:] for row in sorted(added.collect())])

    def covariance_product(self, vectors: np.ndarray) -> np.ndarray:
        return self.add_up(lambda rows: rows.T @ (rows @ vectors)) / self.n


def distinct_vectors(grid: DataFrame) -> VectorList:
    """Each vector of the only column, arrays of whole numbers, once."""
    grid = grid.toDF("x")
    size = grid.agg(F.max(F.size("x"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = _matrix(batch.column(0), size)
            kind = np.result_type(*map(np.min_scalar_type, (rows.min(initial=0), rows.max(initial=0), -1)))
            # Sums of both halves of a number stay within 64 bits.
            halves = [half.sum(0).tolist() for half in (rows >> 32, rows & 0xFFFFFFFF)]
            yield pa.RecordBatch.from_pydict(
                {"kind": [kind.str], "rows": [rows.astype(kind).tobytes()], "n": [len(rows)], "high": [halves[0]], "low": [halves[1]]}
            )

    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x")))
    packed = grid.select(filled.alias("x")).distinct().mapInArrow(pack, "kind string, rows binary, n long, high array<long>, low array<long>")
    blocks = stored(packed, "vectors")
    n = blocks.agg(F.sum("n")).first()[0] or 0
    halves = blocks.select(F.posexplode(F.arrays_zip("high", "low")).alias("at", "half"))
    sums = halves.groupBy("at").agg(*[F.sum(F.col(f"half.{name}").cast("decimal(38,0)")) for name in ("high", "low")]).collect()
    return VectorList(blocks.select("kind", "rows"), size, n, [(int(high) << 32) + int(low) for _, high, low in sorted(sums)])


def _deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums over the dimensions of (n * x - sum)^2, null beyond BIGINT."""
    most = n * max(abs(int(rows.min(initial=0))), int(rows.max(initial=0))) + max(map(abs, sums), default=0)
    whole = rows if most * most * len(sums) < 1 << 63 else rows.astype(object)
    found = ((whole * n - np.array(sums, whole.dtype)) ** 2).sum(1).tolist()
    return [d if d < 1 << 63 else None for d in found]


def whiten(table: DataFrame, column: str = "embedding", keep: list[str] | None = None, components: int = 4, scale: int = 256) -> DataFrame:
    """One row for each usable vector and component: its place along it, in units of the spread there.

    ``keep`` names the columns to return, all by default. Added are ``component`` (from
    1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance from
    the mean times n^2, null beyond BIGINT), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity).
    """
    names = table.columns
    kept = [names.index(name) for name in (names if keep is None else keep)]
    table = numbered(table)
    grid = table.select(*[f"c{k}" for k in kept], on_grid(F.col(f"c{names.index(column)}"), scale).alias("x")).where("x is not null")
    fitted = distinct_vectors(grid.select("x"))
    size, n, sums = fitted.size, fitted.n, fitted.sums
    mean = np.array([s / n for s in sums])
    values, vectors = leading_eigenpairs(fitted.covariance_product, size, components) if n > 1 else (np.zeros(0), np.zeros((size, 0)))
    count = len(values)
    turn = vectors / np.sqrt(values)
    explained, error = np.zeros(0), 0.0
    if count:
        explained = values / (fitted.add_up(lambda rows: (rows**2).sum(keepdims=True)).item() / n)
        # The last row and column hold the sums, to centre what rounding left.
        moments = fitted.add_up(lambda rows: np.c_[rows @ turn, np.ones(len(rows))].T @ np.c_[rows @ turn, np.ones(len(rows))]) / n
        error = float(abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(count)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = _matrix(batch.column(len(kept)), size)
            deviations = np.array(_deviations(rows, n, sums), object)
            again = pa.array(np.repeat(np.arange(len(rows)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).take(again) for k in range(len(kept))]
                + [
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(again), n, np.int64)),
                    pa.array(deviations.repeat(count), pa.int64()),
                    pa.array(((rows - mean) @ turn).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(again), error)),
                ],
                schema.names,
            )

    added = StructType.fromDDL("component int, n long, deviation long, whitened double, explained double, identity_error double")
    schema = StructType(grid.schema.fields[: len(kept)])
    for k, field in enumerate(added):
        schema = schema.add(f"n{k}", field.dataType)
    return grid.mapInArrow(place, schema).toDF(*[names[k] for k in kept], *added.names)
