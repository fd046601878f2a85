"""Read and write relational database tables over JDBC."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hazelake.operators.keys import check_key
from hazelake.session import configure
from hazelake.sources.scratch import materialize


@dataclass(frozen=True)
class JdbcTable:
    """A database table. `properties` holds the JDBC connection options, including credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_connections: int = 16

    def read(self) -> DataFrame:
        """Read the table. Set Spark's partitioning options in `properties` for a parallel read."""
        return configure(self.spark).read.jdbc(
            self.url, self.name, properties=self.properties
        )

    def replace(self, df: DataFrame) -> None:
        """Truncate and reload the table, preserving its definition, indexes and dependent views.

        The rows are materialized and validated before truncation. Each task writes its partition
        in its own transaction, so rerun a failed load to recover from a partial write.
        """
        staged_df = materialize(df)
        if self.key:
            check_key(staged_df, self.key, self.required)
        writer = staged_df.write.options(
            truncate=True, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, self.name, mode="overwrite", properties=self.properties)
