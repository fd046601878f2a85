"""Runs of consecutive rows in a time series (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from hazelake.operators.joins import null_safe_join
from hazelake.operators.ordered import SLICE_COL, assign_range_slices, cumulative_sum
from hazelake.sources.scratch import materialize

# Takes the previous and current rows as structs; true if the current row starts a new run.
BreakCondition = Callable[[Column, Column], Column]


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    compare_cols: Sequence[str],
    is_break: BreakCondition,
) -> DataFrame:
    """Add `run_no`, numbering each key's runs from 1. `is_break` gets `time_col` and `compare_cols`.

    A single task processes all rows of a key. That suits series with at most one row per day or
    window, whose length is bounded by the date range. For raw readings use `summarise_runs`.
    """
    current = struct(time_col, *compare_cols)
    previous = lag(current).over(Window.partitionBy(*keys).orderBy(time_col))
    is_run_start = isnull("_previous") | is_break(col("_previous"), current)
    return (
        df.withColumn("_previous", previous)
        .withColumn(
            "run_no", cumulative_sum(is_run_start.cast("int"), keys, [time_col])
        )
        .drop("_previous")
    )


def summarise_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    compare_cols: Sequence[str],
    is_break: BreakCondition,
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per run of at least `min_rows`: `run_no`, `rows`, its `first` and `last` row.

    `time_col` must be unique within a key, and keys may be arbitrarily skewed. Runs are detected
    within each sorted slice, and those that cross slice boundaries are then merged.
    """
    segment_keys = [key, SLICE_COL]
    sliced = assign_range_slices(
        df.select(key, time_col, *compare_cols), [key, time_col]
    )
    at_boundary = col("_at_edge")
    is_long_enough = col("rows") >= min_rows
    partial_runs = _summarise_partial_runs(
        sliced, segment_keys, time_col, compare_cols, is_break
    )
    candidates = materialize(partial_runs.filter(at_boundary | is_long_enough))
    offsets = _run_offsets(candidates.filter(at_boundary), key, is_break)
    numbered = null_safe_join(candidates, offsets, segment_keys).withColumn(
        "run_no", expr("run_no + _offset")
    )
    merged = (
        numbered.filter(at_boundary)
        .groupBy(key, "run_no")
        .agg(*_run_boundary_aggregates(), F.sum("rows").alias("rows"))
    )
    return merged.filter(is_long_enough).unionByName(
        numbered.filter(~at_boundary).select(merged.columns)
    )


def _summarise_partial_runs(
    sliced: DataFrame,
    segment_keys: Sequence[str],
    time_col: str,
    compare_cols: Sequence[str],
    is_break: BreakCondition,
) -> DataFrame:
    """Summarise the runs within each segment (one key's rows in one slice).

    A segment's first and last runs are flagged `_at_edge` and may continue in adjacent slices.
    Window functions put each run's summary on its last row. Most runs are a single row, so a
    `groupBy` would keep an entry in memory for nearly every row.
    """
    window = Window.partitionBy(*segment_keys).orderBy(time_col)
    running_frame = window.rowsBetween(Window.unboundedPreceding, 0)
    run_no = col("run_no")
    next_run_no = lead("run_no").over(window)
    marker_cols = {
        "last": struct(time_col, *compare_cols),
        "_row_no": count("*").over(running_frame),
        "_starts": ~run_no.eqNullSafe(lag(run_no).over(window)),
        "_ends": ~run_no.eqNullSafe(next_run_no),
        "_at_edge": (run_no == 1) | isnull(next_run_no),
    }

    def value_at_run_start(col_name: str) -> Column:
        return last(when(col("_starts"), col(col_name)), ignorenulls=True).over(
            running_frame
        )

    run_length = col("_row_no") - value_at_run_start("_row_no") + 1
    return (
        number_runs(sliced, segment_keys, time_col, compare_cols, is_break)
        .withColumns(marker_cols)
        .withColumns({"first": value_at_run_start("last"), "rows": run_length})
        .filter("_ends")
        .select(*segment_keys, "run_no", "first", "last", "rows", "_at_edge")
    )


def _run_offsets(
    partial_runs: DataFrame, key: str, is_break: BreakCondition
) -> DataFrame:
    """Compute the offset that converts each segment's local run numbers to per-key run numbers."""
    segments = partial_runs.groupBy(key, SLICE_COL).agg(
        *_run_boundary_aggregates(), F.max("run_no").alias("_runs")
    )
    previous_row = lag("last").over(Window.partitionBy(key).orderBy(SLICE_COL))
    continues_run = isnotnull("_before") & ~is_break(col("_before"), col("first"))
    new_runs = col("_runs") - continues_run.cast("int")
    offset = cumulative_sum(new_runs, [key], [SLICE_COL]) - col("_runs")
    return segments.withColumn("_before", previous_row).select(
        key, SLICE_COL, offset.alias("_offset")
    )


def _run_boundary_aggregates() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]
