"""Read and write UTF-8 CSV exports with headers.

An export is a folder of part files, each with a header row. Reading the parts in filename
order preserves the sort order, so exports never need to be coalesced to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    btrim,
    col,
    concat,
    concat_ws,
    date_format,
    explode,
    get,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from hazelake.functions.parsing import evaluate_once
from hazelake.schemas import STRING, build_schema
from hazelake.session import configure
from hazelake.sources import files
from hazelake.sources.scratch import materialize

ROWS_PER_PART = 250_000
WHOLE_FILE_BYTES = 32 * 2**20

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_BYTE_ORDER_MARK = "﻿"


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at `path` and return a DataFrame that reads it back.

    Timestamps are written like `2025-08-31 14:15:00+00:00` and nulls as empty fields. Empty input
    produces one header-only file. An existing export is overwritten only after all new rows are
    computed, so it is preserved if that computation fails.
    """
    spark = df.sparkSession
    timestamp_columns = {
        name: _format_timestamp(name)
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    formatted_df = df.withColumns(timestamp_columns).select("*")
    try:
        if files.exists(spark, path):
            formatted_df.persist().count()
        writer = formatted_df.write.option("maxRecordsPerFile", ROWS_PER_PART)
        writer.csv(path, mode="overwrite", **_CSV_OPTIONS)
    finally:
        formatted_df.unpersist()
    raw_df = spark.read.csv(
        path, build_schema(**dict.fromkeys(df.columns, STRING)), **_CSV_OPTIONS
    )
    return raw_df.select(
        [col(f.name).try_cast(f.dataType).alias(f.name) for f in df.schema]
    )


def read_csv(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    required: Sequence[str] = (),
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV files of any column layout and size, resolving columns by each file's header.

    Header matching ignores case and surrounding whitespace. Missing columns and values that cannot
    be cast become null. Empty lines and repeated headers are skipped. If a file lacks a `required`
    column (default: the first schema column), the job fails with an error naming that file.

    Files up to `whole_file_bytes` are read once, by a single task. Larger files are split across
    tasks and yield the same rows, but their first split is read again to get the header.
    """
    indices = _column_indices(schema.names, required or schema.names[:1])
    is_small_file = col("_metadata.file_size") <= whole_file_bytes
    small_df = _records_from_whole_files(
        configure(spark).read.text(paths, wholetext=True).filter(is_small_file), indices
    )
    large_df = _records_from_lines(
        spark.read.text(paths, lineSep="\n").filter(~is_small_file), indices
    )
    parsed_df = small_df.unionByName(large_df).select(
        "places", evaluate_once(_parse_fields(col("line"))).alias("cells")
    )
    raw_values = [
        nullif(get("cells", col("places")[i]), lit("")) for i in range(len(schema))
    ]
    return parsed_df.select(
        [
            value.try_cast(f.dataType).alias(f.name)
            for value, f in zip(raw_values, schema)
        ]
    )


def _column_indices(columns: Sequence[str], required: Sequence[str]) -> Column:
    """Return each column's index in the header `names`, or -1. Missing `required` columns fail."""
    missing_columns = array_except(lit(list(required)), "names")
    error_message = concat_ws(
        " ", "file_path", lit("lacks the column"), missing_columns
    )
    indices = array(
        *[array_position("names", name).cast("int") - 1 for name in columns]
    )
    return when(size(missing_columns) > 0, raise_error(error_message)).otherwise(
        indices
    )


def _records_from_whole_files(files_df: DataFrame, indices: Column) -> DataFrame:
    """Extract each record's `line` and column indices (`places`) from one row per file."""
    lines = array_remove(split("value", r"\r?\n"), "")
    header = get("lines", 0)
    return (
        files_df.select("_metadata.file_path", evaluate_once(lines).alias("lines"))
        .withColumn("names", evaluate_once(_parse_header(header)))
        .withColumn("places", evaluate_once(indices))
        .select("places", explode(array_remove("lines", header)).alias("line"))
    )


def _records_from_lines(text_df: DataFrame, indices: Column) -> DataFrame:
    """Extract each record's `line` and column indices (`places`) from one row per line.

    Headers are materialized so that Spark can use their size to decide whether to broadcast them.
    """
    line = rtrim("value", lit("\r")).alias("line")
    lines_df = text_df.select("_metadata.file_path", "_metadata.file_block_start", line)
    sort_key = struct(col("line") == "", monotonically_increasing_id())
    headers_df = (
        lines_df.filter("file_block_start = 0")
        .withColumn("order", sort_key)
        .groupBy("file_path")
        .agg(min_by("line", "order").alias("header"))
        .withColumn("names", evaluate_once(_parse_header(col("header"))))
        .select("file_path", "header", indices.alias("places"))
    )
    joined_df = lines_df.join(materialize(headers_df), "file_path")
    return joined_df.filter("line NOT IN ('', header)").select("places", "line")


def _parse_header(header: Column) -> Column:
    trim_chars = lit(f" \t{_BYTE_ORDER_MARK}")
    return transform(_parse_fields(header), lambda name: lower(btrim(name, trim_chars)))


def _parse_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    split_fields = split(line, ",")
    return when(line.contains('"'), transform(regex_fields, unquote)).otherwise(
        split_fields
    )


def _format_timestamp(column: str) -> Column:
    is_whole_second = unix_micros(column) % 1_000_000 == 0
    return when(
        is_whole_second, date_format(column, "yyyy-MM-dd HH:mm:ssxxx")
    ).otherwise(date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"))
