"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each pass splits every group by the next bytes of its texts (the
radix digit). A document is resolved once it is the only one in its group, or once all texts in the
group have ended, which proves them equal byte for byte without relying on hashes. Only unresolved
documents enter the next pass, and only with the bytes not yet compared. The digit width grows
geometrically, so the number of passes is logarithmic in the longest common prefix.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    substr,
    substring,
    when,
)

from hazelake.llm.documents import doc_id, text_or_empty
from hazelake.llm.groups import (
    SALT_COLUMN,
    join_group_summaries,
    aggregate_salted_groups,
    with_salt,
)
from hazelake.llm.tasks import map_texts
from hazelake.sources.scratch import materialize

FIRST_DIGIT_BYTES = 128
DIGIT_GROWTH = 16


def fold_ascii_case(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, lowercasing only the ASCII letters A to Z."""
    texts = docs.select(doc_id(), text_or_empty())
    return map_texts(texts, lambda chunk: [pc.ascii_lower(chunk)], "text string")


def flag_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[Column] = (),
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
    digit_growth: int = DIGIT_GROWTH,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` expressions for every row.

    Among rows with identical text, the one with the largest id is kept; null ids rank lowest. Null
    and empty texts are equal, and texts of any length are compared in full. Exactly one row per
    group is kept, even if that row is duplicated. An empty input returns no rows.
    """
    if first_digit_bytes < 1 or digit_growth < 1:
        raise ValueError("first_digit_bytes and digit_growth must be positive")
    df = docs.select(
        doc_id(),
        struct(lit(True).alias("_present"), *carry).alias("carried"),
        lit(0).cast("long").alias("node"),
        text_or_empty().cast("binary").alias("rest"),
    )
    passes = _iter_resolved_by_pass(
        with_salt(df, "doc_id"), first_digit_bytes, digit_growth
    )
    resolved = reduce(DataFrame.unionByName, passes)
    dedup_window = Window.partitionBy("depth", "node", "doc_id").orderBy(lit(0))
    is_first = col("node").isNull() | (row_number().over(dedup_window) == 1)
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & is_first
    result = resolved.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "carried.*"
    )
    return result.drop("_present")


def _iter_resolved_by_pass(
    pending: DataFrame, digit_bytes: int, digit_growth: int
) -> Iterator[DataFrame]:
    """Yield each pass's resolved rows, materialized so that executor loss costs at most one pass."""
    depth = 0
    while True:
        pass_df = materialize(_split_by_next_digit(pending, digit_bytes))
        depth += digit_bytes
        yield pass_df.filter("settled").drop("rest").withColumn(
            "depth", lit(depth).cast("long")
        )
        pending = pass_df.filter("NOT settled")
        if pending.isEmpty():
            return
        digit_bytes = min(digit_bytes * digit_growth, 2**30)


def _split_by_next_digit(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Assign each row to the child `node` for its next digit; singleton groups get a null node."""
    digits = df.select(
        "doc_id",
        "carried",
        SALT_COLUMN,
        "node",
        substring("rest", 1, digit_bytes).alias("digit"),
        substr("rest", lit(digit_bytes + 1)).alias("rest"),
    )
    keys = ["node", "digit"]
    summaries = aggregate_salted_groups(
        digits, keys, count("*").alias("size"), F.max("doc_id").alias("last")
    )
    child_nodes = summaries.filter("size > 1").withColumn(
        "child", monotonically_increasing_id()
    )
    is_resolved = col("child").isNull() | (length("digit") < digit_bytes)
    return join_group_summaries(digits, materialize(child_nodes), keys, "left").select(
        "doc_id",
        "carried",
        SALT_COLUMN,
        col("child").alias("node"),
        coalesce("last", "doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        is_resolved.alias("settled"),
        when(~is_resolved, col("rest")).alias("rest"),
    )
