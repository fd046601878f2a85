"""Input schemas. Output table schemas are defined alongside the jobs that write them."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def build_schema(*parents: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `parents`, followed by `fields` as nullable columns."""
    inherited = [field for parent in parents for field in parent]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


COORDINATES_SCHEMA = build_schema(latitude=DOUBLE, longitude=DOUBLE)

# The nine fields of a measurement message, as published by the collectors.
READING_SCHEMA = build_schema(
    source=STRING,
    parameter_id=INT,
    sensor_id=LONG,
    location_id=LONG,
    value=DOUBLE,
    lat=DOUBLE,
    lon=DOUBLE,
    ts=STRING,
    ingested_at=STRING,
)

MEASUREMENTS_SCHEMA = build_schema(build_schema(message_id=LONG), READING_SCHEMA)

TOPIC_MESSAGES_SCHEMA = build_schema(
    message_id=LONG, topic_partition=INT, appended_at=TIMESTAMP, payload=STRING
)

LATEST_PAGES_SCHEMA = build_schema(
    page_id=LONG,
    parameter_id=INT,
    page_no=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

HISTORY_PAGES_SCHEMA = build_schema(
    page_id=LONG,
    sensor_id=LONG,
    page_cursor=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

API_LOCATIONS_SCHEMA = build_schema(
    id=LONG,
    name=STRING,
    country=STRING,
    parameter_ids=ArrayType(INT),
    coordinates=COORDINATES_SCHEMA,
)

API_SENSORS_SCHEMA = build_schema(
    id=LONG,
    parent_location_id=LONG,
    parameter_id=INT,
    locations_id=LONG,
    location_id=LONG,
    coordinates=COORDINATES_SCHEMA,
)

WATCHLISTS_SCHEMA = build_schema(list_id=LONG, location_id=LONG)
