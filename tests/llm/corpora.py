"""Helpers for building and checking small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "identity row _salt node rest kept fingerprint component_id copy toxic grade leaks spans "
    "digest license lines n_tokens origin block epoch size start a.b"
).split()


def make_corpus(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns with conflicting names."""
    docs = spark.createDataFrame(list(rows), schema).coalesce(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bdfklmnraeiou", k=6)) for _ in range(n_words))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_extra_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    """Assert that `result` has the dtypes of `docs` and its first row keeps the extra values."""
    assert result.dtypes == docs.dtypes
    assert list(result.first()[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS
