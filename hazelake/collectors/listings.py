"""Filter the location and sensor listings and select backfill targets."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    when,
)

from hazelake.functions.air_quality import PM25
from hazelake.operators.ranking import top_n_per_key, top_n_rows

UNKNOWN_COUNTRY = "unknown"

# Caps that keep a single backfill within the API's rate limit.
MAX_LOCATIONS = 250
MAX_SENSORS_PER_LOCATION = 20


class BoundingBox(NamedTuple):
    """Inclusive bounds in degrees. If `west` > `east`, the box crosses the antimeridian."""

    west: float
    south: float
    east: float
    north: float


@dataclass(frozen=True)
class Selection:
    """Location and sensor filters. The caps keep the lowest ids; `None` means no restriction."""

    parameter_id: int = PM25
    country: str | None = None
    box: BoundingBox | None = None
    max_locations: int | None = None
    max_sensors_per_location: int | None = None


def extract_location_positions(locations: DataFrame) -> DataFrame:
    """Rename `id` to `location_id` and extract `lat` and `lon` from `coordinates`."""
    position_cols = {
        "lat": col("coordinates.latitude"),
        "lon": col("coordinates.longitude"),
    }
    return locations.withColumnRenamed("id", "location_id").withColumns(position_cols)


def with_country(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add `country` from the location listing, defaulting to `unknown`."""
    countries = locations.select(col("id").alias("location_id"), "country")
    return df.join(countries, "location_id", "left").fillna(
        {"country": UNKNOWN_COUNTRY}
    )


def select_locations(locations: DataFrame, selection: Selection) -> DataFrame:
    """Return the locations matching `selection`, numbered by `location_no` if capped."""
    has_parameter = array_contains("parameter_ids", selection.parameter_id)
    selected = extract_location_positions(locations).filter(has_parameter)
    if selection.country is not None:
        selected = selected.filter(col("country") == selection.country)
    if box := selection.box:
        lon = col("lon")
        in_wrapped_range = lon.between(box.west, 180) | lon.between(-180, box.east)
        in_lon_range = (
            in_wrapped_range if box.west > box.east else lon.between(box.west, box.east)
        )
        selected = selected.filter(
            in_lon_range & col("lat").between(box.south, box.north)
        )
    if selection.max_locations is not None:
        selected = top_n_rows(
            selected, ["location_id"], selection.max_locations, "location_no"
        )
    return selected


def select_sensors(
    sensors: DataFrame, locations: DataFrame, selection: Selection
) -> DataFrame:
    """Return the matching sensors at the selected locations, numbered by `sensor_no` if capped.

    `location_id` is the sensor's parent in the listing, while `stated_location_id` comes from the
    sensor record. `lat` and `lon` fall back to the parent's coordinates only if both are null.
    """
    parent_locations = select_locations(locations, selection).select(
        col("location_id").alias("parent_location_id"),
        col("coordinates").alias("inherited"),
    )
    has_coordinates = isnotnull("coordinates.latitude") | isnotnull(
        "coordinates.longitude"
    )
    position = when(has_coordinates, col("coordinates")).otherwise(col("inherited"))
    selected = (
        sensors.filter(col("parameter_id") == selection.parameter_id)
        .join(parent_locations, "parent_location_id")
        .select(
            col("id").alias("sensor_id"),
            coalesce(nullifzero("locations_id"), "location_id").alias(
                "stated_location_id"
            ),
            col("parent_location_id").alias("location_id"),
            position["latitude"].alias("lat"),
            position["longitude"].alias("lon"),
        )
    )
    if (max_sensors := selection.max_sensors_per_location) is not None:
        selected = top_n_per_key(
            selected, ["location_id"], ["sensor_id"], max_sensors, "sensor_no"
        )
    return selected


def locations_with_sensor_counts(
    sensors: DataFrame, locations: DataFrame, selection: Selection
) -> DataFrame:
    """Return the selected locations with counts of all `sensors` and of `matching_sensors`."""
    sensor_counts = sensors.groupBy(col("parent_location_id").alias("location_id")).agg(
        count("*").alias("sensors"),
        count_if(col("parameter_id") == selection.parameter_id).alias(
            "matching_sensors"
        ),
    )
    joined = select_locations(locations, selection).join(
        sensor_counts, "location_id", "left"
    )
    return joined.fillna(0, ["sensors", "matching_sensors"])


def build_backfill_plan(
    sensors: DataFrame,
    locations: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """List the sensors to fetch in a rate-limited backfill, with a skipped count per location.

    Caps not set in `selection` default to what the rate limit allows. A selected location with
    no matching sensor yields one row with the location's coordinates.
    """
    capped_selection = replace(
        selection,
        max_locations=selection.max_locations or MAX_LOCATIONS,
        max_sensors_per_location=selection.max_sensors_per_location
        or MAX_SENSORS_PER_LOCATION,
    )
    skipped_count = greatest(
        col("matching_sensors") - capped_selection.max_sensors_per_location, lit(0)
    )
    selected_locations = locations_with_sensor_counts(
        sensors, locations, capped_selection
    ).select(
        "location_id",
        "location_no",
        "coordinates",
        skipped_count.alias("skipped_sensors"),
    )
    has_no_sensor = isnull("sensor_id")
    return selected_locations.join(
        select_sensors(sensors, locations, capped_selection), "location_id", "left"
    ).select(
        "location_id",
        "sensor_id",
        "location_no",
        "sensor_no",
        when(has_no_sensor, col("coordinates.latitude"))
        .otherwise(col("lat"))
        .alias("lat"),
        when(has_no_sensor, col("coordinates.longitude"))
        .otherwise(col("lon"))
        .alias("lon"),
        "skipped_sensors",
    )
