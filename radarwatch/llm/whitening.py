"""Whitening of embeddings along their principal components.

Components of all vectors become whole numbers, so sums and covariances over the distinct vectors are
exact however Spark deals the rows. The covariance matrix, as large as the vectors are long, is split on
the driver: the polar factor of the shifted matrix tells the eigenvectors above the shift from those
below, and each of the two subspaces is split again until single components are left. The resulting
projection is small and goes to all tasks, which whiten every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.llm.common import keep, read_table

SCALE, OFFSET = 64, 1_000_000
LARGEST = 2.0 ** 52  # whole numbers up to here are exact as doubles
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors with eigenvalues 1 and -1.

    Halley steps with weights that follow the lowest possible singular value, each by one QR
    decomposition. Some eight steps suffice for any matrix that isn't singular.
    """
    x, low, unit = a / np.linalg.norm(a), EPS, np.eye(len(a))
    while True:
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        wa = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack([np.sqrt(wc) * x, unit]))[0]
        step = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        low = min(1.0, low * (wa + wb * low ** 2) / (1 + wc * low ** 2))
        change, x = np.linalg.norm(step - x), (step + step.T) / 2
        if low > 1 - 10 * EPS and change < np.cbrt(EPS):
            return x


def split_spectrum(a: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces: higher eigenvalues in the first, lower in the second.

    A shift that falls on an eigenvalue doesn't separate the two; then the next one is tried.
    """
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    start = np.random.default_rng(0).standard_normal((size, size))
    best = None
    for shift in (np.median(np.diag(a)), mean, *(mean + spread * f for f in (0.31, -0.31, 0.11, -0.11, 0.73, -0.73, 0.017, -0.017))):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        upper = np.linalg.qr(projector @ start[:, :rank])[0]
        basis = np.linalg.qr(projector @ upper, mode="complete")[0]
        left = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
        if best is None or left < best[0]:
            best = left, basis[:, :rank], basis[:, rank:]
        if left <= tolerance:
            break
    if best is None or best[0] > 1e3 * tolerance:
        raise ArithmeticError("no shift separates the spectrum")
    return best[1], best[2]


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that agree up to rounding share a subspace, of which any basis serves.
    """
    tolerance = 8 * len(covariance) * EPS * np.linalg.norm(covariance)
    values, vectors, missing = [], [], count
    todo = [np.eye(len(covariance))]
    while todo and missing > 0:
        basis = todo.pop()
        part = basis.T @ covariance @ basis
        part = (part + part.T) / 2
        mean = np.trace(part) / len(part)
        if len(part) == 1 or np.linalg.norm(part - mean * np.eye(len(part))) <= tolerance:
            values += list(np.diag(part))
            vectors.append(basis)
            missing -= len(part)
        else:
            upper, lower = split_spectrum(part, tolerance)
            todo += [basis @ lower, basis @ upper]
    found = np.array(values)
    order = np.argsort(-found, kind="stable")[:count]
    return found[order], np.hstack(vectors)[:, order]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _products(fit: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], width: int, size: int) -> np.ndarray:
    """The sum of outer products of `rows_of` each vector with itself, a matrix of `size` rows.

    Each task adds up its own rows, then the tasks' matrices are added entry by entry.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(_matrix(batch["x"], width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "entries": pa.array(list(total), pa.list_(pa.float64()))})

    entries = fit.mapInArrow(add_up, "i int, entries array<double>").select("i", F.posexplode("entries").alias("j", "entry"))
    out = np.zeros((size, size))
    for i, j, value in entries.groupBy("i", "j").agg(F.sum("entry")).collect():
        out[i, j] = value
    return out


def whiten(vectors: DataFrame, count: int = 16) -> DataFrame:
    """Every vector's whitened value along each of the first `count` principal components.

    `vectors` has `vec_id` and `embedding`. A component c becomes floor(64 * c) + 1000000. The
    components are those of the covariance over distinct vectors. One row per vector and component:
    vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (squared distance
    from the mean times n, exact; null beyond the range of long), whitened, explained (share of the
    whole variance) and identity_error (how far the covariance of all whitened values is from the
    identity). Vectors that are null or hold null, infinite or undefined components are left out.
    Shorter vectors count as filled up with zeros. Repeated ids are separate rows. Directions without
    any variance can't be whitened, so fewer distinct vectors than components give fewer rows.
    """
    sound = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))
    usable = vectors.where(F.forall("embedding", sound)).select("vec_id", "embedding")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * SCALE))) + OFFSET
    filled = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(width) - F.size("embedding")))
    usable = usable.select("vec_id", filled.alias("x"))
    result = "vec_id long, deviation long, whitened array<double>"

    fit = keep(usable.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    sums = [0] * width
    for i, total in fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(20,0)"))).collect():
        sums[i] = int(total)
    # Vectors are centred on the nearest whole numbers; what is left of the mean is below 1.
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    left = np.array([s - n * int(c) for s, c in zip(sums, centre)], np.int64)
    rest = left / max(n, 1)
    covariance = _products(fit, lambda x: (x - centre).astype(float), width, width) / max(n, 1) - np.outer(rest, rest)
    values, components = principal_components(covariance, count) if width else (np.empty(0), np.empty((0, 0)))
    varies = values > 8 * width * EPS * np.linalg.norm(covariance)
    values, components = values[varies], components[:, varies]
    shared = vectors.sparkSession.sparkContext.broadcast((centre, left, rest, components / np.sqrt(values)))

    def project(x: np.ndarray) -> np.ndarray:
        centre, _, rest, projection = shared.value
        return (x - centre - rest) @ projection

    size = len(values) + 1
    moments = _products(fit, lambda x: np.column_stack([np.ones(len(x)), project(x)]), width, size) / max(n, 1)
    error = np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(size - 1)).max(initial=0)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            centre, left, rest, _ = shared.value
            # Integers wrap around, so a sum that fits a long is exact.
            exact = ((n * (x - centre) - left) ** 2).sum(axis=1)
            too_large = ((n * (x - centre - rest)) ** 2).sum(axis=1) >= 2.0 ** 63
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "deviation": pa.array(exact, pa.int64(), mask=too_large),
                                              "whitened": pa.array(list(project(x)), pa.list_(pa.float64()))})

    total = float(np.trace(covariance)) or 1.0
    explained = F.array(*[F.lit(float(v) / total) for v in values]).cast("array<double>")
    return usable.mapInArrow(whitened, result).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along the 16 components that explain most."""
    return whiten(read_table(spark, root, "embeddings"))
