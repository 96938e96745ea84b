"""Layout of the lake: the cleaned and presentation layers and their catalog entries.

Tables are written by path, so partition overwrites honour per-write options,
and registered as external tables of a database whose location is the layer's
folder, so they are reachable both by path and by qualified name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PROCESSED = "processed"
PRESENTATION = "presentation"
QUARANTINE = "quarantine"
DELIVERIES = "deliveries"


RACE_FOLDER = "race_folder"

#: Races that share a folder in lakes that hold a long history. One folder per race
#: would mean hundreds of thousands of tiny files, each opened, written and moved alone.
RACES_PER_FOLDER = 1024


@dataclass
class Lake:
    """Folders of one lake.

    ``race_folder_width`` sets how many consecutive race ids share a folder in
    race-partitioned tables. 1 (the default) gives one folder per race, so
    replacing a race never touches another race's files. A larger width such as
    ``RACES_PER_FOLDER``, for tables whose races are many and small, stores ``race_folder`` (the first
    race id of the range) as the partition column and replaces races inside a
    folder by rewriting that folder.
    """

    root: str
    processed_db: str = "f1_processed"
    presentation_db: str = "f1_presentation"
    race_folder_width: int = 1

    def layer(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.layer(layer)}/{table}"

    def processed(self, table: str) -> str:
        return self.path(PROCESSED, table)

    def presentation(self, table: str) -> str:
        return self.path(PRESENTATION, table)

    def quarantine(self, table: str) -> str:
        return self.path(QUARANTINE, table)

    def deliveries(self, table: str) -> str:
        """Which races each drop held rows of, one folder per drop."""
        return self.path(DELIVERIES, table)

    def versions(self, table: str) -> str:
        """Every version of a dimension's entities."""
        return self.path("versions", table)

    @property
    def withdrawn(self) -> str:
        """Dates of deliveries that were taken back."""
        return self.path(DELIVERIES, "withdrawn")

    def database(self, layer: str) -> str:
        return self.processed_db if layer == PROCESSED else self.presentation_db

    def race_partition(self) -> str:
        """The partition column of race-partitioned tables."""
        return "race_id" if self.race_folder_width <= 1 else RACE_FOLDER

    def with_race_partition(self, df: DataFrame) -> DataFrame:
        """Add the folder column when races are grouped into ranges."""
        if self.race_folder_width <= 1:
            return df
        from pyspark.sql import functions as F

        width = F.lit(self.race_folder_width).cast("bigint")
        return df.withColumn(RACE_FOLDER, F.col("race_id") - F.pmod(F.col("race_id"), width))


def create_databases(spark: SparkSession, lake: Lake) -> None:
    """Create both derived databases at their layer folders unless present."""
    for layer in (PROCESSED, PRESENTATION):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database(layer)} LOCATION '{lake.layer(layer)}'")


def drop_databases(spark: SparkSession, lake: Lake) -> None:
    """Drop both derived databases and their table entries (external files stay)."""
    for layer in (PROCESSED, PRESENTATION):
        spark.sql(f"DROP DATABASE IF EXISTS {lake.database(layer)} CASCADE")


def register_table(spark: SparkSession, lake: Lake, layer: str, table: str,
                   schema: StructType, partition_by: str | None = None) -> str:
    """(Re)register a table written by path with its declared columns; returns its qualified name."""
    name = f"{lake.database(layer)}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database(layer)} LOCATION '{lake.layer(layer)}'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{lake.path(layer, table)}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    return name
