"""Join group aggregates back to their rows, using salting to handle data skew.

A window function or a plain join would send a whole group to one task. Instead, every row is
salted. Each group is aggregated once, with map-side partial aggregation, and collects the salts of
its rows. Its summary is replicated only for those salts, so the join for a large group is spread
across all tasks and a small group needs at most one copy per row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod

from hazelake.llm.tasks import get_shuffle_parallelism

SALT_COLUMN = "_salt"


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a salt with one value per shuffle task. The hashed `columns` should vary within a group."""
    return df.withColumn(
        SALT_COLUMN,
        pmod(F.hash(*columns), lit(get_shuffle_parallelism(df.sparkSession))),
    )


def aggregate_salted_groups(
    salted: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group, to be filtered or extended and passed to `join_group_summaries`."""
    return salted.groupBy(*keys).agg(
        *aggregates, collect_set(SALT_COLUMN).alias(SALT_COLUMN)
    )


def join_group_summaries(
    salted: DataFrame, summaries: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to the summaries of their groups. The join keys must not be null."""
    return salted.join(
        summaries.withColumn(SALT_COLUMN, explode(SALT_COLUMN)),
        [*keys, SALT_COLUMN],
        how,
    )
