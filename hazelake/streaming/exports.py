"""Export dashboard files from tables maintained by a running stream."""

from pyspark.sql import DataFrame, SparkSession

from hazelake.dashboard.exports import export_dashboard
from hazelake.dashboard.positions import position_rows
from hazelake.streaming.readings import LiveGold, LiveSilver


def export_live_dashboard(
    spark: SparkSession, folder: str, export_folder: str
) -> dict[str, DataFrame]:
    """Export the four dashboard files from the committed batches of the `LiveGold` job in `folder`.

    The job can keep running. Gold is snapshotted first, so every location with a PM2.5 value also
    has a position.
    """
    gold = LiveGold.layout.open_existing(spark, folder).snapshot()
    positions = LiveSilver.layout.open_existing(spark, folder).snapshot(position_rows)
    return export_dashboard(gold, positions, export_folder)
