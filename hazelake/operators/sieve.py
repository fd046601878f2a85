"""Semi and anti joins that avoid shuffling a large table when keys may be too many to broadcast.

The keys are hashed into a Bloom filter of bounded size, which is broadcast. Only possible matches
go on to an exact join, so more keys raise the false positive rate but never change the result.
Rows are matched on all columns of the keys, with null-safe equality.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from hazelake.operators.joins import null_safe_join

# Filter size in 64-bit words. Storage is sparse: only words with a bit set take up space.
FILTER_WORDS = 2**20


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in `keys_df`, equivalent to a left semi join."""
    return _settled(_probe_bloom_filter(rows, keys_df), keys_df, "left_semi").select(
        rows.columns
    )


def bloom_anti_join(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched rows as (unshuffled definite misses, shuffled false positives)."""
    probed = _probe_bloom_filter(rows, keys_df)
    false_positives = _settled(probed, keys_df, "left_anti")
    return probed.filter("NOT _possible").select(rows.columns), false_positives.select(
        rows.columns
    )


def _probe_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add `_possible`, which flags possible matches, and `_word`, the filter word's index."""
    bloom_filter = (
        _hash_bloom_keys(keys_df, rows)
        .groupBy("_word")
        .agg(bit_or("_mask").alias("_bits"))
    )
    hashed = _with_bloom_position(rows, keys_df.columns, "_wanted")
    joined = hashed.join(
        broadcast(bloom_filter), col("_wanted") == col("_word"), "left"
    )
    might_match = expr("(_bits & _mask) <=> _mask")
    return joined.select(*rows.columns, "_word", might_match.alias("_possible"))


def _settled(probed: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Run the exact join on the possible matches.

    Including `_word` in the join key keeps Spark from pushing this join below the Bloom filter.
    """
    join_keys = [*keys_df.columns, "_word"]
    return null_safe_join(
        probed.filter("_possible"),
        _hash_bloom_keys(keys_df, probed).select(join_keys),
        join_keys,
        how,
    )


def _hash_bloom_keys(keys_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Hash the keys after casting them to the types in `rows`, since hashes depend on the type."""
    dtypes = dict(rows.dtypes)
    cast_keys = keys_df.select(
        *[col(name).cast(dtypes[name]) for name in keys_df.columns]
    )
    return _with_bloom_position(cast_keys, keys_df.columns, "_word")


def _with_bloom_position(rows: DataFrame, key: list[str], word_col: str) -> DataFrame:
    """Add the key's word index in the filter as `word_col`, and the `_mask` of its three bits."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    bits = [
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    ]
    word_index = f"pmod({hash_sql}, {FILTER_WORDS:d})"
    return rows.withColumns(
        {word_col: expr(word_index), "_mask": expr(" | ".join(bits))}
    )
