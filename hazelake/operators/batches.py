"""Split a recorded feed into batches for loading or replay."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_range(df: DataFrame, split_col: Column, n_batches: int) -> list[DataFrame]:
    """Split `df` into equal-width ranges of `split_col`, which must be a non-null integer column.

    Each row belongs to exactly one batch.
    """
    if n_batches < 1:
        raise ValueError(f"there must be at least one part, not {n_batches}")
    min_value, max_value = df.agg(F.min(split_col), F.max(split_col)).first()
    if min_value is None:
        return [df]
    bounds = [
        min_value + (max_value + 1 - min_value) * i // n_batches
        for i in range(n_batches + 1)
    ]
    return [
        df.filter(split_col.between(start, end - 1)) for start, end in pairwise(bounds)
    ]
