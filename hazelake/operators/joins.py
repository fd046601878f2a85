"""Joins for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from hazelake.operators.sizing import scan_tasks

MATCHES_PER_CHUNK = 256


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Inner or left join with null-safe key equality; `where` is an additional join condition.

    Null-safe keys also give each side its own shuffle. Adaptive query execution (AQE) needs that
    to split a hot key, and cannot do so when `right` was just aggregated by the plain join keys.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    base_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two stored tables on their unique key, with null-safe equality.

    The partition count follows the table sizes, regardless of when or with which settings the
    result is computed. Each task holds only its partition of `lookup_df` in memory; `base_df` is
    streamed without a sort.
    """
    cores = base_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(scan_tasks(base_df) + scan_tasks(lookup_df), cores)
    left, right = (
        df.withColumn("_key", struct(*keys))
        .drop(*keys)
        .repartition(num_partitions, "_key")
        for df in (base_df, lookup_df)
    )
    return (
        left.join(right.hint("shuffle_hash"), "_key", "left")
        .select("_key.*", "*")
        .drop("_key")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    partners_per_chunk: int = MATCHES_PER_CHUNK,
) -> DataFrame:
    """Salt a many-to-many inner or semi join to spread a hot key's output across tasks.

    AQE sees only the size of a join's input, not its fan-out. The rows of `right` are hashed
    into as many chunks as their key needs, and each row of `left` is replicated to every chunk.
    A semi join therefore returns a row once for every chunk with a match.
    """
    chunk_counts = right.groupBy(*keys).agg(
        ceil(count("*") / partners_per_chunk).alias("_chunks")
    )
    salt = pmod(xxhash64(*right.columns), col("_chunks"))
    all_salts = explode(sequence(lit(0), col("_chunks") - 1))
    salted = (
        null_safe_join(right, chunk_counts, keys)
        .withColumn("_chunk", salt)
        .drop("_chunks")
    )
    replicated = (
        null_safe_join(left, chunk_counts, keys)
        .withColumn("_chunk", all_salts)
        .drop("_chunks")
    )
    return null_safe_join(replicated, salted, [*keys, "_chunk"], how, where).drop(
        "_chunk"
    )


def hot_key_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Salt an inner or left join to spread the `left` rows of known hot keys across tasks.

    `hot_keys` has one row per hot key with the number of `tasks` it needs. The salt comes from
    the source partition id, so even exact duplicates are spread.
    """
    num_salts = coalesce("tasks", lit(1))
    salt = pmod(spark_partition_id(), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = (
        null_safe_join(left, hot_keys, keys, "left")
        .withColumn("_share", salt)
        .drop("tasks")
    )
    replicated = (
        null_safe_join(right, hot_keys, keys, "left")
        .withColumn("_share", all_salts)
        .drop("tasks")
    )
    return null_safe_join(salted, replicated, [*keys, "_share"], how).drop("_share")
