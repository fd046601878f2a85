"""Profiling of raw topic payloads to detect drift that the declared schema would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    isnotnull,
    isnull,
    to_date,
    when,
)

from hazelake.functions.parsing import json_type, with_parsed_json
from hazelake.schemas import READING_SCHEMA, VARIANT


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per day by top-level key and JSON type.

    Payloads that are not JSON objects are counted as `unreadable` under a null key.
    """
    parsed = with_parsed_json(messages, "content", "payload", VARIANT)
    objects = parsed.withColumn(
        "members", col("content").try_cast("map<string, variant>")
    )
    fields = objects.select(
        to_date("appended_at").alias("append_date"),
        "message_id",
        isnull("members").alias("unreadable"),
        explode_outer("members").alias("field", "content"),
    )
    field_type = when(col("unreadable"), "unreadable").otherwise(
        json_type(col("content"))
    )
    is_declared = isnotnull("field") & col("field").isin(READING_SCHEMA.names)
    return (
        fields.filter("unreadable OR field IS NOT NULL")
        .groupBy("append_date", "field", field_type.alias("json_type"))
        .agg(
            is_declared.alias("declared"),
            count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
        )
    )
