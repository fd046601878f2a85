"""The tables and directory layout of one deployment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazelake.dashboard.positions import positions_table
from hazelake.functions.air_quality import register_sql_functions
from hazelake.lake.bronze import bronze_table
from hazelake.lake.gold import gold_table
from hazelake.lake.silver import silver_table
from hazelake.serving.views import ServingViews, open_serving_views
from hazelake.serving.windows import open_serving_table
from hazelake.sources.table import LOCATION_BUCKETS, Table
from hazelake.sources.topic import Topic
from hazelake.streaming.appends import BronzeIngestJob


@dataclass(frozen=True)
class Lakehouse:
    """A deployment's tables and files, all stored under one `root` directory.

    Tables with one row per location have `buckets` partitions. Changing that requires a rebuild.
    """

    spark: SparkSession
    root: str
    buckets: int = LOCATION_BUCKETS

    def path(self, name: str) -> str:
        """Return the path of a table or directory under `root`."""
        return f"{self.root}/{name}"

    @property
    def bronze(self) -> Table:
        """The raw messages loaded from an archive."""
        return bronze_table(self.spark, self.path("bronze"))

    @property
    def streamed_bronze(self) -> Table:
        """The raw messages ingested from the topic. A streaming sink needs its own directory."""
        return bronze_table(self.spark, self.path("bronze_stream"))

    @property
    def silver(self) -> Table:
        """The cleaned readings."""
        return silver_table(self.spark, self.path("silver"))

    @property
    def gold(self) -> Table:
        """The windowed PM2.5 aggregates."""
        return gold_table(self.spark, self.path("gold"))

    @property
    def serving(self) -> Table:
        """The windowed aggregates, stored by primary key."""
        return open_serving_table(self.spark, self.path("serving"))

    @property
    def positions(self) -> Table:
        """The latest position of each location."""
        return positions_table(self.spark, self.path("positions"), self.buckets)

    @property
    def views(self) -> ServingViews:
        """The serving views."""
        return open_serving_views(self.spark, self.path("views"), self.buckets)

    def ingest(self, topic: Topic) -> BronzeIngestJob:
        """Create the job that ingests `topic` into `streamed_bronze`."""
        return BronzeIngestJob(
            topic, self.streamed_bronze.path, self.path("checkpoints/bronze")
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current layers and views as DataFrames by name, from upstream to downstream."""
        return {
            "bronze": self.bronze.read().unionByName(self.streamed_bronze.read()),
            "silver": self.silver.read(),
            "gold": self.gold.read(),
            "serving": self.serving.read(),
            **{
                f"{name}_view": view.read()
                for name, view in self.views._asdict().items()
            },
        }

    def register_sql(self) -> None:
        """Register the `aqi_category` SQL function and a temp view for each of the `tables`."""
        register_sql_functions(self.spark)
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
