"""Top-N selection per key or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit before the shuffle too, so a hot key sends at most `n` rows from
    each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key. Null keys are treated as equal."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def top_n_rows(
    df: DataFrame,
    order: SortOrder,
    n: int,
    rank_col: str,
    display_order: SortOrder = (),
) -> DataFrame:
    """Return the first `n` rows by `order`, numbered from 1 by `display_order` (default `order`).

    Each partition keeps its local top `n`, and only the final `n` rows are numbered.
    """
    row_number = F.row_number().over(Window.orderBy(*(display_order or order)))
    return df.orderBy(*order).limit(n).withColumn(rank_col, row_number)
