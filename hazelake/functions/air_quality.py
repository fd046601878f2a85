"""Pollutant codes, health limits and air-quality categories."""

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession, WindowSpec
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

PM25 = 2

# Daily mean PM2.5 limits in µg/m³. Only values strictly above a limit count as exceedances.
DAILY_LIMITS = {"WHO": 15.0, "EPA": 35.0}

# Exclusive PM2.5 upper bound of each air-quality category, in µg/m³.
CATEGORY_CEILINGS = {
    "Good": 12.0,
    "Moderate": 35.5,
    "USG": 55.5,
    "Unhealthy": 150.5,
    "Very Unhealthy": 250.5,
}
WORST_CATEGORY = "Hazardous"


def is_pm25() -> Column:
    """Return whether a reading measures PM2.5, or null if `parameter_id` is null."""
    return col("parameter_id") == PM25


def pm25_value() -> Column:
    """Return `value` for PM2.5 readings and null otherwise."""
    return when(is_pm25(), col("value"))


def classify_pm25(column: str) -> Column:
    """Map the PM2.5 level in `column` to its air-quality category, preserving nulls."""
    return expr(_category_sql(column))


def exceeds(column: str, threshold: str) -> Column:
    """Return whether the level in `column` is above the given limit (`WHO` or `EPA`)."""
    return col(column) > get_daily_limit(threshold)


def explode_thresholds(thresholds: Iterable[str] = DAILY_LIMITS) -> Column:
    """Return a generator expression that emits one row per `threshold`, with its `limit`."""
    limits = [
        struct(lit(name).alias("threshold"), lit(get_daily_limit(name)).alias("limit"))
        for name in thresholds
    ]
    return inline(array(*limits))


def get_daily_limit(threshold: str) -> float:
    """Look up the daily PM2.5 limit by threshold name."""
    if threshold not in DAILY_LIMITS:
        raise ValueError(
            f"threshold must be one of {list(DAILY_LIMITS)}, not {threshold!r}"
        )
    return DAILY_LIMITS[threshold]


def exceed_days_column(threshold: str) -> str:
    """Return the name of the column that counts exceedance days for a threshold."""
    get_daily_limit(threshold)
    return f"{threshold.lower()}_exceed_days"


def exceed_day_aggs(over: WindowSpec | None = None) -> list[Column]:
    """Count `who_exceed_days` and `epa_exceed_days` over a group or window of daily means."""
    counts = {name: count_if(exceeds("pm25_daily_avg", name)) for name in DAILY_LIMITS}
    return [
        (count.over(over) if over else count).alias(exceed_days_column(threshold))
        for threshold, count in counts.items()
    ]


def register_sql_functions(spark: SparkSession) -> None:
    """Register `aqi_category(pm25)` as a temporary SQL function in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION aqi_category(pm25 DOUBLE) RETURNS STRING "
        f"RETURN {_category_sql('pm25')}"
    )


def _category_sql(column: str) -> str:
    when_clauses = " ".join(
        f"WHEN `{column}` < {ceiling}D THEN '{name}'"
        for name, ceiling in CATEGORY_CEILINGS.items()
    )
    return f"CASE {when_clauses} WHEN `{column}` < double('NaN') THEN '{WORST_CATEGORY}' END"
