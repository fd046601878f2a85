"""Primary-key checks for tables that cannot enforce one themselves."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    assert_true,
    col,
    concat,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

_KEY_VIOLATION_PREFIX = "broken key: "


class IntegrityError(Exception):
    """Raised when rows violate a constraint that must hold before they are written."""


@contextmanager
def key_checked(
    rows: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield `rows` with inline key validation, so the block computes and checks them in one pass.

    Raises `IntegrityError` if `key` has duplicates or a `key` or `required` column is null.
    """
    has_null = array_contains(
        array(*[isnull(name) for name in (*key, *required)]), True
    )
    is_duplicate = row_number().over(Window.partitionBy(*key).orderBy(*key)) > 1
    violation = when(col("_null"), "null in a required column").when(
        is_duplicate, "duplicate key"
    )
    message = concat(
        lit(_KEY_VIOLATION_PREFIX), "_problem", lit(" at "), to_json(struct(*key))
    )
    assertion = isnull(assert_true(isnull("_problem"), message))
    # Flag nulls before the window, so a standalone check shuffles little more than the key.
    flagged = rows.withColumn("_null", has_null).withColumn("_problem", violation)
    try:
        yield flagged.filter(assertion).drop("_null", "_problem")
    except SparkRuntimeException as error:
        if match := re.search(f"{_KEY_VIOLATION_PREFIX}(.*}})", str(error)):
            raise IntegrityError(match[1]) from error
        raise


def check_key(
    rows: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> None:
    """Run the `key_checked` validation eagerly."""
    with key_checked(rows, key, required) as checked:
        checked.count()
