"""Load jobs: raw drops into the cleaned layer, in full, replace or upsert mode.

* full: every table overwritten from one delivery; nothing removed.
* replace: dimensions overwritten; in each fact table the races a drop holds
  are replaced (a dynamic overwrite of their ``race_id`` folders).
* upsert: dimensions overwritten; facts validated (NULL keys and conflicting
  duplicates go to a quarantine table) and merged by key, never deleting.

Drops are applied oldest first and all datasets of a load use one drop date.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..datasets import DATASETS, DIMENSIONS, FACTS
from ..lake import PROCESSED, Lake, register_table
from ..operators.keyed import mark_keyed_batch
from ..plans.cleaning import clean, cleaned_schema
from ..plans.stored_sql import STORED_TABLES_SQL as _STORED
from ..session import side_by_side
from ..sinks.tables import (overwrite_races, overwrite_table, read_table, release_staging,
                            replace_races, staging_path, table_exists, upsert_races)

MODES = ("full", "replace", "upsert")


def cleaned_batch(spark: SparkSession, source, name: str, file_date: str, data_source: str,
                  clock: _dt.datetime | str | None = None) -> DataFrame:
    """One drop of one dataset, read with its declared schema and cleaned."""
    return clean(source.read(name, file_date), name, data_source, file_date, clock)


def ingest_dimension(spark: SparkSession, lake: Lake, source, name: str, file_date: str,
                     data_source: str, clock=None, register: bool = False) -> str:
    """Overwrite a dimension's cleaned table with one drop's snapshot; returns its path."""
    ds = DATASETS[name]
    path = lake.processed(ds.table)
    overwrite_table(cleaned_batch(spark, source, name, file_date, data_source, clock), path,
                    ds.partition_by)
    if register:
        register_table(spark, lake, PROCESSED, ds.table, cleaned_schema(spark, ds), ds.partition_by)
    return path


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, str]:
    """Write a batch once so later steps read Parquet, not the raw text, and lineage is cut."""
    staged = staging_path(path)
    df.write.mode("overwrite").parquet(staged)
    return spark.read.schema(df.schema).parquet(staged), staged


def ingest_fact(spark: SparkSession, lake: Lake, source, name: str, file_date: str,
                data_source: str, mode: str = "upsert", clock=None) -> dict:
    """Load one drop of a fact table; returns the stored table's path."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    ds = DATASETS[name]
    path = lake.processed(ds.table)
    batch = cleaned_batch(spark, source, name, file_date, data_source, clock)
    if mode == "full":
        overwrite_races(lake, batch, path)
        # The stored ids, as the batch would parse the raw text again.
        record_delivery(lake, name, file_date, read_table(spark, path, batch.schema))
        return {"path": path}
    if mode == "replace":
        staged, staged_path = _materialize(spark, batch, path)
        rejected = staged.where(F.col("race_id").isNull()).withColumn("reason", F.lit("null_key"))
        accepted = staged.where(F.col("race_id").isNotNull())
        side_by_side(spark, [partial(replace_races, spark, lake, accepted, path),
                             partial(write_quarantine, lake, name, file_date, rejected),
                             partial(record_delivery, lake, name, file_date, accepted)])
        release_staging(spark, staged_path, batch.schema)
        return {"path": path}
    marked, marked_path = merge_batch(spark, lake, name, file_date, batch)
    record_delivery(lake, name, file_date, marked)
    release_staging(spark, marked_path, marked.schema)
    return {"path": path}


def merge_batch(spark: SparkSession, lake: Lake, name: str, file_date: str,
                batch: DataFrame) -> tuple[DataFrame, str]:
    """Validate one drop's cleaned facts, merge the accepted ones by key and quarantine the others.

    Returns all these rows, each with the ``reason`` it was rejected for (NULL if
    accepted), and the folder that they are staged in, for the caller to release.
    """
    ds = DATASETS[name]
    path = lake.processed(ds.table)
    marked, marked_path = _materialize(
        spark, mark_keyed_batch(batch, ds.required, ds.merge_key, ds.pair_key), path)
    accepted = marked.where(F.col("reason").isNull()).drop("reason")
    side_by_side(spark, [
        partial(upsert_races, spark, lake, accepted, path, list(ds.merge_key)),
        partial(write_quarantine, lake, name, file_date, marked.where(F.col("reason").isNotNull()))])
    return marked, marked_path


def write_quarantine(lake: Lake, name: str, file_date: str, rejected: DataFrame) -> None:
    """Keep rejected rows in a side table, one folder per drop.

    A replay replaces its drop's folder even if it rejects nothing, so rows that
    were corrected since do not linger.
    """
    rows = rejected.withColumn("table_name", F.lit(name)).drop("file_date")
    overwrite_table(rows, f"{lake.quarantine(DATASETS[name].table)}/file_date={file_date}")


def record_delivery(lake: Lake, name: str, file_date: str, batch: DataFrame) -> None:
    """Keep the ids of the races that a drop held, so later steps open only their folders."""
    races = batch.where(F.col("race_id").isNotNull()).select("race_id").distinct()
    overwrite_table(races, f"{lake.deliveries(DATASETS[name].table)}/file_date={file_date}")


def delivered_races(spark: SparkSession, lake: Lake, name: str, file_date: str) -> DataFrame:
    """The races that one drop held rows of; one small row each."""
    path = lake.deliveries(DATASETS[name].table)
    return read_table(spark, path, "race_id BIGINT, file_date STRING").where(
        F.col("file_date") == F.lit(file_date)).select("race_id")


def drops_of(spark: SparkSession, lake: Lake, name: str, races: DataFrame) -> list[str]:
    """Dates of the drops that held any of ``races``, oldest first."""
    held = read_table(spark, lake.deliveries(DATASETS[name].table), "race_id BIGINT, file_date STRING")
    return sorted(r[0] for r in held.join(races, "race_id", "left_semi").select("file_date").distinct().collect())


def remaining_dates(spark: SparkSession, lake: Lake, file_dates: list[str]) -> list[str]:
    """The given drops without those that were withdrawn from the lake, oldest first."""
    try:
        taken = {r[0] for r in read_table(spark, lake.withdrawn, "file_date STRING").collect()}
    except AnalysisException:
        taken = set()  # nothing was ever withdrawn
    return sorted(set(file_dates) - taken)


def load_drop(spark: SparkSession, lake: Lake, source, file_date: str, data_source: str,
              mode: str = "upsert", clock=None, facts: tuple[str, ...] = FACTS) -> dict:
    """Load one drop's dimensions and its facts, all of them by default, each into its own table at the same time."""
    steps = {name: partial(ingest_fact, spark, lake, source, name, file_date, data_source, mode, clock) for name in facts}
    steps |= {name: partial(ingest_dimension, spark, lake, source, name, file_date, data_source, clock)
              for name in DIMENSIONS}
    return dict(zip(steps, side_by_side(spark, list(steps.values()))))


def register_cleaned(spark: SparkSession, lake: Lake) -> None:
    """Make every cleaned table readable by name, with the partitions it has now."""
    for ds in DATASETS.values():
        rows = spark.createDataFrame([], cleaned_schema(spark, ds))
        if ds.is_fact:
            rows = lake.with_race_partition(rows)
        register_table(spark, lake, PROCESSED, ds.table, rows.schema,
                       lake.race_partition() if ds.is_fact else ds.partition_by)


def load_full(spark: SparkSession, lake: Lake, source, file_date: str, data_source: str,
              clock=None) -> DataFrame:
    """Load and register every dataset of one delivery from scratch; counts of the cleaned tables."""
    load_drop(spark, lake, source, file_date, data_source, "full", clock)
    register_cleaned(spark, lake)
    return stored_counts(spark, lake)


def load_all(spark: SparkSession, lake: Lake, source, data_source: str, mode: str,
             clock=None, file_dates: list[str] | None = None) -> DataFrame:
    """Apply every drop oldest first in ``replace`` or ``upsert`` mode and register the tables; counts afterwards."""
    for file_date in remaining_dates(spark, lake, file_dates or source.dates("results")):
        load_drop(spark, lake, source, file_date, data_source, mode, clock)
    register_cleaned(spark, lake)
    counts = stored_counts(spark, lake)
    if mode == "upsert":
        return counts.join(rejected_counts(spark, lake), "table_name", "left").select(
            "table_name", "row_count", F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows")
        )
    return counts


def stored_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count of each of the eight cleaned tables, read from storage."""
    parts = [
        read_table(spark, lake.processed(DATASETS[n].table), cleaned_schema(spark, n))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(DATASETS[n].table).alias("table_name"), "row_count")
        for n in (*DIMENSIONS, *FACTS)
    ]
    return reduce(DataFrame.unionByName, parts)


def rejected_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Distinct quarantined rows per cleaned table, summed over drops."""
    parts = []
    for n in FACTS:
        path = lake.quarantine(DATASETS[n].table)
        if table_exists(spark, path):
            parts.append(
                read_table(spark, path).agg(F.count(F.lit(1)).alias("rejected_rows"))
                .select(F.lit(DATASETS[n].table).alias("table_name"), "rejected_rows")
            )
    if not parts:
        return spark.createDataFrame([], "table_name STRING, rejected_rows BIGINT")
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, raw tables under their own names) for the tables'
# row counts after a load over the given drops, used by the tests.
def _replace_count(table: str, cleaned: str) -> str:
    return (
        f"SELECT '{cleaned}', count(*) FROM {table} WHERE raceId IS NOT NULL "
        f"QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)"
    )


LOAD_FULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{cleaned}' AS table_name, count(*) AS row_count FROM {raw} WHERE file_date = '2021-03-21'"
    for raw, cleaned in (("circuits", "circuits_cleaned"), ("races", "races_cleaned"),
                         ("constructors", "constructors_cleaned"), ("drivers", "drivers_cleaned"),
                         ("results", "results_cleaned"), ("pit_stops", "pitstops_cleaned"),
                         ("lap_times", "lap_times_cleaned"), ("qualifying", "qualifying_cleaned"))
)

LOAD_REPLACE_SQL = _STORED + """
SELECT table_name, row_count FROM newest_raw_counts
UNION ALL SELECT table_name, sum(n)::BIGINT FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{cleaned}' AS table_name, count(*) AS n FROM (SELECT * FROM {raw} WHERE raceId IS NOT NULL "
    f"QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId))"
    for raw, cleaned in (("results", "results_cleaned"), ("pit_stops", "pitstops_cleaned"),
                         ("lap_times", "lap_times_cleaned"), ("qualifying", "qualifying_cleaned"))
) + "\n) GROUP BY table_name"

LOAD_UPSERT_SQL = _STORED + """
SELECT u.table_name, u.row_count, coalesce(r.rejected_rows, 0) AS rejected_rows
FROM upsert_counts u LEFT JOIN rejected_counts r ON u.table_name = r.table_name
"""
