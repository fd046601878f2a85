"""Row numbers, running totals and exact quantiles within groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows into slices of about equal size, so a large group spans many slices. A segment is the
part of a group within one slice. Segments are processed in parallel, and only one summary row
per segment goes through a window to compute its offset within the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from hazelake.operators.joins import null_safe_join
from hazelake.operators.ranking import SortOrder
from hazelake.sources.scratch import materialize

SLICE_COL = "_slice"
POSITION_COL = "_position"
RANK_COL = "value_rank"
GROUP_SIZE_COL = "group_size"


def assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition `df` into slices of about equal size and add their id as `SLICE_COL`.

    Range bounds are sampled, so materialize the result before using it more than once.
    """
    return df.repartitionByRange(*order).withColumn(SLICE_COL, spark_partition_id())


def sort_into_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort and materialize `df`, adding `SLICE_COL` and a `POSITION_COL` consecutive per slice."""
    sorted_df = assign_range_slices(df, order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumn(POSITION_COL, monotonically_increasing_id())
    )


def cumulative_sum(amount: Column, keys: Sequence[str], order: SortOrder) -> Column:
    """Sum `amount` up to and including the current row. Use only for groups known to be small."""
    frame = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(frame)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. Without `keys` the whole table is one group."""
    return _number_sliced_rows(
        sort_into_slices(df, [*keys, *order]), keys, output_col
    ).drop(GROUP_SIZE_COL)


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Number rows from 1 in the order of their presorted source files, without sorting again."""
    file_split = struct("_metadata.file_name", "_metadata.file_block_start")
    sliced = df.withColumns(
        {SLICE_COL: file_split, POSITION_COL: monotonically_increasing_id()}
    )
    return _number_sliced_rows(materialize(sliced), [], output_col).drop(GROUP_SIZE_COL)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of `amount_col` within each group; null counts as 0."""
    sliced = sort_into_slices(df, [*keys, *order])
    segment_keys = [*keys, SLICE_COL]
    value = zeroifnull(amount_col)
    offsets = (
        sliced.groupBy(*segment_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *segment_keys, _exclusive_prefix_sum(col("_sum"), keys).alias("_offset")
        )
    )
    local_totals = sliced.withColumn(
        output_col, cumulative_sum(value, segment_keys, [POSITION_COL])
    )
    total = col(output_col) + col("_offset")
    return null_safe_join(local_totals, offsets, segment_keys).select(
        *df.columns, total.alias(output_col)
    )


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank the rows of each group for the `quantile` aggregate, dropping null values.

    Ties are broken by a hash of the whole row, so even a very frequent value is spread across
    slices as long as its rows differ in some other column.
    """
    non_null = df.filter(col(value_col).isNotNull())
    return _number_sliced_rows(
        sort_into_slices(non_null, [*keys, value_col, F.hash(*df.columns)]),
        keys,
        RANK_COL,
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate ranked rows into an exact quantile, using linear interpolation."""
    position = (col(GROUP_SIZE_COL) - 1) * probability
    lower = _value_at_rank(value_col, floor(position) + 1)
    upper = _value_at_rank(value_col, ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - floor(position))


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.max(when(col(RANK_COL) == rank, col(value_col)))


def _number_sliced_rows(
    sliced: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    columns = sliced.drop(SLICE_COL, POSITION_COL).columns
    segment_keys = [*keys, SLICE_COL]
    offsets = (
        sliced.groupBy(*segment_keys)
        .agg(count("*").alias("_rows"), F.min(POSITION_COL).alias("_first"))
        .select(
            *segment_keys,
            (_exclusive_prefix_sum(col("_rows"), keys) - col("_first") + 1).alias(
                "_offset"
            ),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias(GROUP_SIZE_COL),
        )
    )
    row_number = col(POSITION_COL) + col("_offset")
    return null_safe_join(sliced, offsets, segment_keys).select(
        *columns, row_number.alias(output_col), GROUP_SIZE_COL
    )


def _exclusive_prefix_sum(amount: Column, keys: Sequence[str]) -> Column:
    return cumulative_sum(amount, keys, [SLICE_COL]) - amount
