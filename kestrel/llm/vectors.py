"""Vectors held as array columns: which rows count, and numpy matrices of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def one_row_per_id(vectors: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``embedding`` and other columns: of rows that share an id, the greatest; none without id."""
    row = F.max(F.struct("embedding", *others)).alias("row")
    return vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*")


def matrix_of(column: pa.Array) -> np.ndarray:
    """Matrix of vectors without nulls, one to a row; the short ones end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    full = np.zeros((len(sizes), int(sizes.max(initial=0))))
    full[np.arange(full.shape[1]) < sizes[:, None]] = values
    return full
