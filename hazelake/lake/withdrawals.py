"""Exclusion list of sensors withdrawn from a silver table.

Their readings remain in bronze and keep arriving from the feeds, so the list is stored with the
table and applied on merges and rebuilds. To reinstate the sensors, build silver in a new directory.
"""

from pyspark.sql import DataFrame

from hazelake.schemas import LONG, build_schema
from hazelake.sources import files
from hazelake.sources.scratch import materialize
from hazelake.sources.table import Table, empty_dataframe

_WITHDRAWN_SENSORS_SCHEMA = build_schema(sensor_id=LONG)


def read_withdrawn_sensors(silver: Table) -> DataFrame:
    """Read the withdrawn sensor IDs, materialized so that they survive a table rebuild."""
    if not files.exists(silver.spark, _withdrawn_sensors_path(silver)):
        return empty_dataframe(silver.spark, _WITHDRAWN_SENSORS_SCHEMA)
    return materialize(
        silver.spark.read.schema(_WITHDRAWN_SENSORS_SCHEMA).parquet(
            _withdrawn_sensors_path(silver)
        )
    )


def record_withdrawn_sensors(silver: Table, sensors: DataFrame) -> None:
    """Append `sensor_id` values to the exclusion list, skipping nulls and existing entries."""
    new_sensors = (
        sensors.to(_WITHDRAWN_SENSORS_SCHEMA)
        .dropna()
        .subtract(read_withdrawn_sensors(silver))
    )
    if not new_sensors.isEmpty():
        new_sensors.write.parquet(_withdrawn_sensors_path(silver), mode="append")


def exclude_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Drop readings from the given sensors. Rows with a null `sensor_id` are kept."""
    return readings.join(sensors, "sensor_id", "left_anti").select(readings.columns)


def _withdrawn_sensors_path(silver: Table) -> str:
    return f"{silver.path}/_withdrawn/sensors"
