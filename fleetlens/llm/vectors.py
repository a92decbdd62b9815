"""What the vector operators share: which vectors count, and their way into numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the table's length, no null or non-finite component, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def main_dimensions(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of a vector, 0 if there is none; of equally frequent ones the greatest."""
    sizes = vectors.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("n")).count()
    first = sizes.orderBy(F.col("count").desc(), F.col("n").desc()).first()
    return first["n"] if first else 0


def matrix(column: pd.Series, dimensions: int) -> np.ndarray:
    return np.concatenate(column.to_numpy()).astype(np.float64).reshape(-1, dimensions) if len(column) else np.zeros((0, dimensions))
