"""Null and range checks on bronze, and quarantine for records excluded from silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    isnull,
    struct,
    to_date,
    when,
)

from hazelake.lake.silver import (
    READING_KEY,
    VALUE_RANGE,
    VERSION_COLUMNS,
    is_valid_reading,
)
from hazelake.operators.joins import hot_key_join
from hazelake.operators.keys import IntegrityError
from hazelake.schemas import LONG, MEASUREMENTS_SCHEMA, STRING, build_schema
from hazelake.sources.scratch import materialize

QUARANTINE_SCHEMA = build_schema(
    MEASUREMENTS_SCHEMA, reason=STRING, superseded_by=LONG, copies=LONG
)

_VERSIONS_PER_TASK = 100_000


def get_failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each bronze quality rule, keyed by rule name."""
    return {
        "ts_invalid": isnull("ts_ts"),
        "ingested_at_invalid": isnull("ingested_at_ts"),
        "location_missing": isnull("location_id"),
        "sensor_missing": isnull("sensor_id"),
        "parameter_missing": isnull("parameter_id"),
        "value_missing": isnull("value"),
        "coordinates_missing": isnull("lat") | isnull("lon"),
        "coordinates_zero": (col("lat") == 0) | (col("lon") == 0),
        "value_out_of_range": ~col("value").between(*VALUE_RANGE),
    }


def build_rule_report(bronze: DataFrame) -> DataFrame:
    """Count failed rows by rule and ingest date, evaluating all rules in a single pass."""
    rules = get_failure_conditions()
    counts = bronze.groupBy(to_date("ingested_at_ts").alias("ingest_date")).agg(
        count("*").alias("checked"),
        *[count_if(condition).alias(rule) for rule, condition in rules.items()],
    )
    failure_rate = (col("failed") / col("checked")).alias("failure_rate")
    report = counts.unpivot(["ingest_date", "checked"], list(rules), "rule", "failed")
    return report.select("ingest_date", "rule", "checked", "failed", failure_rate)


def write_rule_report(bronze: DataFrame, path: str) -> DataFrame:
    """Overwrite the report table at `path` and return its rows."""
    report = build_rule_report(bronze)
    report.write.parquet(path, mode="overwrite")
    return bronze.sparkSession.read.schema(report.schema).parquet(path)


def quarantine_rejects(bronze: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the messages excluded from silver and return the written rows.

    Raises `IntegrityError` unless accepted and rejected counts sum to bronze's distinct messages.
    """
    latest_valid_id = F.max(when(is_valid_reading(), struct(*VERSION_COLUMNS)))[
        "message_id"
    ].alias("winner")
    latest_by_key = materialize(
        bronze.groupBy(*READING_KEY).agg(latest_valid_id, count("*").alias("versions"))
    )
    _find_rejects(bronze, latest_by_key).write.parquet(
        path, mode="overwrite", partitionBy="reason"
    )
    rejects = (
        bronze.sparkSession.read.schema(QUARANTINE_SCHEMA)
        .parquet(path)
        .select(QUARANTINE_SCHEMA.names)
    )
    accepted_count = latest_by_key.filter("winner IS NOT NULL").count()
    rejected_count = rejects.count()
    message_count = bronze.select("message_id").distinct().count()
    if accepted_count + rejected_count != message_count:
        raise IntegrityError(
            f"{accepted_count} winners and {rejected_count} rejects, but {message_count} messages"
        )
    return rejects


def _find_rejects(bronze: DataFrame, latest_by_key: DataFrame) -> DataFrame:
    failure_conditions = get_failure_conditions()
    reason = (
        when(failure_conditions["ts_invalid"], "bad_time")
        .when(failure_conditions["coordinates_missing"], "no_coordinates")
        .when(failure_conditions["value_missing"], "no_value")
        .when(failure_conditions["value_out_of_range"], "out_of_range")
        .when(col("message_id") != col("winner"), "superseded")
    )
    superseded_by = when(col("reason") == "superseded", col("winner"))
    task_count = ceil(col("versions") / _VERSIONS_PER_TASK).alias("tasks")
    hot_keys = materialize(
        latest_by_key.select(*READING_KEY, task_count).filter("tasks > 1")
    )
    return (
        hot_key_join(bronze, latest_by_key, READING_KEY, hot_keys, "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .groupBy(
            *MEASUREMENTS_SCHEMA.names, "reason", superseded_by.alias("superseded_by")
        )
        .agg(count("*").alias("copies"))
    )
