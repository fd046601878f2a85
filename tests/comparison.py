"""Comparing a query's result with what its SQL statement gives on DuckDB."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def open_dataset(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view for each table that the dataset has."""
    database = duckdb.connect(config={"threads": 4})
    database.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        database.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return database


def assert_matches_sql(
    result: DataFrame, database: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """The same columns, types and rows in any order. Doubles may differ by summation order."""
    actual = _normalize_schema(result.toArrow())
    expected = _normalize_schema(database.sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Without the time zones and nullability marks in which the two engines differ."""
    naive = pa.timestamp("us")
    kinds = [
        naive if pa.types.is_timestamp(kind) else kind for kind in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, kinds)))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    in_order = table.sort_by([(field.name, "ascending") for field in exact_first])
    return in_order.to_pandas(integer_object_nulls=True)
