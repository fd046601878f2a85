"""A dataset is a folder with one `<name>.parquet` file or folder for each input table."""

from pyspark.sql import DataFrame, SparkSession

from hazelake import schemas
from hazelake.session import configure

TABLE_SCHEMAS = {
    "measurements": schemas.MEASUREMENTS_SCHEMA,
    "topic_messages": schemas.TOPIC_MESSAGES_SCHEMA,
    "latest_pages": schemas.LATEST_PAGES_SCHEMA,
    "history_pages": schemas.HISTORY_PAGES_SCHEMA,
    "api_locations": schemas.API_LOCATIONS_SCHEMA,
    "api_sensors": schemas.API_SENSORS_SCHEMA,
    "watchlists": schemas.WATCHLISTS_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(input_path(data_dir, name))
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the same order."""
    return [read_input(spark, data_dir, name) for name in names]
