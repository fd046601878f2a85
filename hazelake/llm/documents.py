"""Corpus table schemas and the document column expressions shared by all operators.

Operators select the columns they need by name and ignore the rest, so extra input columns never
collide with their own. Null text is treated as empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from hazelake.session import configure
from hazelake.sources.dataset import input_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Matches the nullability of a materialized key, so joins need no cast and preserve partitioning.
DOCUMENT_KEY_TYPE = "struct<doc_id long, version long>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset directory with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(input_path(data_dir, name))
    )


def doc_id() -> Column:
    """Return the document id as a long; it may be null or duplicated."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id.

    It sorts by `doc_id`, nulls first. Rows with the same id and text share a key.
    """
    return (
        struct(doc_id(), xxhash64(text_or_empty()))
        .cast(DOCUMENT_KEY_TYPE)
        .alias("identity")
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions; select `row.*` to unpack."""
    return struct("*").alias("row")
