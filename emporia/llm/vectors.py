"""What the vector operators share: usable vectors, one row for equal ones, and a rotation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROTATION_SAMPLE = 4096


def finite(vector: str) -> Column:
    """True for vectors with at least one component and only finite ones."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(ok, F.lit(False))


def common_size(vectors: DataFrame, column: str) -> int:
    """The number of components that most vectors have; 0 for an empty table."""
    sizes = vectors.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes.n if sizes else 0


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    flat = pc.list_flatten(column)
    return flat.to_numpy().astype(np.float64).reshape(-1, size)


def rotation(vectors: DataFrame, column: str, size: int) -> np.ndarray:
    """Right singular vectors, strongest first, of a sample of at most ROTATION_SAMPLE vectors.

    Any rotation keeps inner products, so the sample changes speed and never results."""
    rows = vectors.orderBy(F.xxhash64(column)).limit(ROTATION_SAMPLE).select(column).collect()
    x = np.array([r[0] for r in rows], dtype=np.float64).reshape(-1, size)
    x /= np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
    return np.linalg.eigh(x.T @ x)[1][:, ::-1].copy()
