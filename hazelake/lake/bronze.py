"""Bronze layer: raw, unfiltered messages with typed columns and an event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit, to_date

from hazelake.functions.parsing import finite_or_null, evaluate_once, with_parsed_json
from hazelake.functions.time import parse_iso_timestamp
from hazelake.schemas import (
    DATE,
    INT,
    MEASUREMENTS_SCHEMA,
    READING_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from hazelake.sources.table import Table

DATED_READING_SCHEMA = build_schema(
    MEASUREMENTS_SCHEMA, ts_ts=TIMESTAMP, ingested_at_ts=TIMESTAMP, event_date=DATE
)

# A message's topic partition and append time. Both are null for rows loaded from an archive.
TOPIC_POSITION_SCHEMA = build_schema(topic_partition=INT, appended_at=TIMESTAMP)

BRONZE_SCHEMA = build_schema(DATED_READING_SCHEMA, TOPIC_POSITION_SCHEMA)


def bronze_table(spark: SparkSession, path: str) -> Table:
    """Return the bronze table at `path`, partitioned by `event_date`."""
    return Table(spark, path, BRONZE_SCHEMA)


def conform_to_bronze(readings: DataFrame) -> DataFrame:
    """Add any missing bronze schema columns to `readings`.

    `ts_ts` and `ingested_at_ts` are kept where present and otherwise parsed from the timestamp
    strings, so raw archives and stored layers can be processed the same way.
    """
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in BRONZE_SCHEMA
        if field.name not in readings.columns
    }
    return (
        readings.withColumns(missing_cols)
        .withColumn(
            "ts_ts", evaluate_once(coalesce("ts_ts", parse_iso_timestamp("ts")))
        )
        .withColumns(
            {
                "ingested_at_ts": coalesce(
                    "ingested_at_ts", parse_iso_timestamp("ingested_at")
                ),
                "event_date": to_date("ts_ts"),
            }
        )
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each topic message into a bronze row. Supports batch and streaming input.

    The extra `readable` column indicates whether the payload was a well-formed JSON object. If
    not, all nine payload fields are null.
    """
    parsed = with_parsed_json(messages, "reading", "payload", READING_SCHEMA)
    readable = isnotnull("reading").alias("readable")
    flattened = parsed.select(
        "message_id", "reading.*", *TOPIC_POSITION_SCHEMA.names, readable
    )
    return conform_to_bronze(
        flattened.withColumns(
            {name: finite_or_null(name) for name in ("value", "lat", "lon")}
        )
    )
