"""Stateful jobs run against the drop archive: ``(spark, archive_dir)`` each.

These write real tables: into a fresh folder under the session's checkpoint
folder (``spark.checkpoint.dir``), which a cluster shares between executors.
Each applies the archived drops oldest first through the same sinks a
scheduled run uses, then returns the stored table read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .datasets import DATASETS, DIMENSIONS
from .jobs import presentation as pres
from .jobs.loads import ingest_dimension, load_drop
from .jobs.versions import add_snapshot, stored_versions
from .jobs.weekly import rebuild, refresh_presentation_for_drop
from .jobs.weekly import refresh_presentation as _refresh_presentation
from .jobs.withdraw import withdraw_drop as withdraw
from .lake import PROCESSED, RACES_PER_FOLDER, Lake, register_table
from .plans import analyses, marts
from .plans.cleaning import cleaned_schema, partition_column_last
from .plans.history import DropHistory
from .session import new_run_folder
from .sinks import tables as sinks
from .sinks.tables import clustered, read_table, replace_races, staging_path, write_parquet_path
from .sources.archive import drop_dates, read_archive
from .sources.drops import ArchiveDrops

RESULTS_COLUMNS = DATASETS["results"].cleaned_columns + ["data_source", "file_date", "ingestion_date"]


def _lake(spark: SparkSession, label: str) -> Lake:
    tag = uuid.uuid4().hex[:8]
    return Lake(new_run_folder(spark, label), f"f1_processed_{tag}", f"f1_presentation_{tag}", RACES_PER_FOLDER)


def _dates(spark: SparkSession, archive_dir: str) -> list[str]:
    return drop_dates(read_archive(spark, archive_dir, "results"))


def _drop_inputs(h: DropHistory, file_date: str):
    batch = h.accepted("results").where(F.col("file_date") == F.lit(file_date))
    return (batch, h.drop_snapshot("races", file_date), h.drop_snapshot("circuits", file_date),
            h.drop_snapshot("drivers", file_date), h.drop_snapshot("constructors", file_date))


def race_results_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge each drop's wide rows into the stored race results on (race_id, driver_id)."""
    lake, h = _lake(spark, "history"), DropHistory(spark, archive_dir)
    for d in _dates(spark, archive_dir):
        pres.merge_race_results(spark, lake, *_drop_inputs(h, d))
    return read_table(spark, lake.presentation(pres.RACE_RESULTS), marts.RACE_RESULTS_SCHEMA,
                      marts.RACE_RESULTS_COLUMNS)


def race_results_replace_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Replace whole races with each drop's joined rows (no dedupe, repeats kept)."""
    lake, h = _lake(spark, "replace-history"), DropHistory(spark, archive_dir)
    batches = h.replace_batches("results")
    for d in _dates(spark, archive_dir):
        _, races, circuits, drivers, constructors = _drop_inputs(h, d)
        batch = batches.where(F.col("file_date") == F.lit(d))
        pres.replace_race_results(spark, lake, batch, races, circuits, drivers, constructors)
    return read_table(spark, lake.presentation(pres.RACE_RESULTS), marts.RACE_RESULTS_SCHEMA,
                      marts.RACE_RESULTS_COLUMNS)


def _standings_run(spark: SparkSession, archive_dir: str) -> Lake:
    lake, h = _lake(spark, "standings"), DropHistory(spark, archive_dir)
    for d in _dates(spark, archive_dir):
        rows = pres.merge_race_results(spark, lake, *_drop_inputs(h, d))
        pres.refresh_standings(spark, lake, rows)
    return lake


STANDINGS_COLUMNS = ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rankings"]


def refresh_standings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stored driver standings after recomputing, drop by drop, the seasons each touched."""
    lake = _standings_run(spark, archive_dir)
    return read_table(spark, lake.presentation(pres.DRIVER_STANDINGS), marts.STANDINGS_SCHEMA,
                        STANDINGS_COLUMNS)


def season_slice(spark: SparkSession, archive_dir: str, race_year: int = 2020) -> DataFrame:
    """One season of the stored driver standings; the filter prunes to that season's folder."""
    lake = _standings_run(spark, archive_dir)
    stored = read_table(spark, lake.presentation(pres.DRIVER_STANDINGS), marts.STANDINGS_SCHEMA,
                        STANDINGS_COLUMNS)
    return analyses.season_slice(stored, race_year)


def race_classification(spark: SparkSession, archive_dir: str, race_year: int = 2020,
                        race_name: str | None = None) -> DataFrame:
    """One named race of one season from the stored race results, most points first.

    By default the season's last race: the name that the rows with its highest race
    id have, by the latest drop among them.
    """
    stored = race_results_history(spark, archive_dir)
    if race_name is None:
        last = stored.where(F.col("race_year") == race_year).agg(
            F.max(F.struct("race_id", "file_date", "race_name")).alias("last")).first().last
        race_name = last.race_name if last else None
    return analyses.race_classification(stored, race_year, race_name)


def scored_results_table(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Store the scored results (overwriting any earlier table) and read them back."""
    lake = _lake(spark, "scored")
    scored = DropHistory(spark, archive_dir).scored_results()
    return pres.store_scored_results(spark, scored, lake.presentation("scored_results"))


def refresh_scored_results(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Merge each drop's top-ten finishes into the typed scored table."""
    lake, h = _lake(spark, "scored-merge"), DropHistory(spark, archive_dir)
    for d in _dates(spark, archive_dir):
        batch, races, _, drivers, constructors = _drop_inputs(h, d)
        pres.refresh_scored_results(spark, lake, batch, drivers, constructors, races)
    return read_table(spark, lake.presentation(pres.SCORED_RESULTS), pres.SCORED_TABLE_SCHEMA,
                      pres.SCORED_COLUMNS)


def refresh_presentation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load every archived drop in upsert mode and refresh the presentation layer after each."""
    lake = _lake(spark, "presentation")
    return _refresh_presentation(spark, lake, ArchiveDrops(spark, archive_dir), "archive")


def rebuild_layers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recreate both derived layers and replay every archived drop through loads and marts."""
    lake = _lake(spark, "rebuild")
    _, counts = rebuild(spark, lake, ArchiveDrops(spark, archive_dir), "archive")
    return counts


def dimension_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every version of circuits, races, teams and drivers, from snapshots added one after the other."""
    lake, source = _lake(spark, "versions"), ArchiveDrops(spark, archive_dir)
    for name in DIMENSIONS:
        for d in source.dates(name):
            add_snapshot(spark, lake, source, name, d)
    return stored_versions(spark, lake)


def restate_marts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stored wide results of all drops, restated with the newest names, seasons and places."""
    lake, source = _lake(spark, "restate"), ArchiveDrops(spark, archive_dir)
    for d in source.dates("results"):
        load_drop(spark, lake, source, d, "archive", facts=("results",))
        refresh_presentation_for_drop(spark, lake, d)
    pres.restate_results(spark, lake, *(read_table(spark, lake.processed(DATASETS[n].table), cleaned_schema(spark, n))
                                        for n in ("races", "circuits", "drivers", "constructors")))
    return read_table(spark, lake.presentation(pres.RACE_RESULTS), marts.RACE_RESULTS_SCHEMA,
                      marts.RACE_RESULTS_COLUMNS)


def withdraw_drop(spark: SparkSession, archive_dir: str, file_date: str = "2021-03-28") -> DataFrame:
    """Stored driver standings after all drops were loaded and one of them was taken back."""
    lake, source = _lake(spark, "withdraw"), ArchiveDrops(spark, archive_dir)
    rebuild(spark, lake, source, "archive")
    withdraw(spark, lake, source, file_date, "archive")
    return read_table(spark, lake.presentation(pres.DRIVER_STANDINGS), marts.STANDINGS_SCHEMA, STANDINGS_COLUMNS)


def create_table_as(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Create the scored results as a new named table in a fresh database; read it back."""
    lake = _lake(spark, "ctas")
    db = lake.presentation_db
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{lake.layer('presentation')}'")
    name = f"{db}.calculated_race_results"
    sinks.create_table_as(spark, DropHistory(spark, archive_dir).scored_results(), name)
    return spark.table(name)


def partition_column_last_batch(spark: SparkSession, archive_dir: str, file_date: str = "2021-03-28",
                                partition_column: str = "race_id") -> DataFrame:
    """A drop's prepared results batch with the partition column moved last."""
    batch = DropHistory(spark, archive_dir).accepted("results").where(F.col("file_date") == F.lit(file_date))
    return partition_column_last(batch.select(*RESULTS_COLUMNS), partition_column)


def drop_partitions_append(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Replace races by dropping the partitions that hold incoming races, then appending the batch.

    Uses a managed catalog table partitioned by ranges of race ids: dropping a
    partition of a managed table removes its folder. The other races of these
    partitions are set aside before and appended with the batch.
    """
    lake = _lake(spark, "drop-append")
    db = lake.processed_db
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{lake.layer(PROCESSED)}'")
    table, part = f"{db}.results_cleaned", lake.race_partition()
    batches = DropHistory(spark, archive_dir).replace_batches("results").select(*RESULTS_COLUMNS)
    for d in _dates(spark, archive_dir):
        batch = partition_column_last(lake.with_race_partition(batches.where(F.col("file_date") == F.lit(d))), part)
        if not spark.catalog.tableExists(table):
            clustered(batch, part).write.format("parquet").partitionBy(part).saveAsTable(table)
            continue
        touched = [r[0] for r in batch.select(part).distinct().collect()]
        if not touched:
            continue
        others = spark.table(table).where(F.col(part).isin(touched)).join(
            batch.select("race_id").distinct(), "race_id", "left_anti")
        staged = staging_path(f"{lake.root}/results_cleaned")
        others.select(*batch.columns).unionAll(batch).write.parquet(staged)
        specs = ", ".join(f"PARTITION ({part} = {int(r)})" for r in touched)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
        rows = read_table(spark, staged, batch.schema)
        clustered(rows, part).write.mode("append").insertInto(table)
    return spark.table(table).select(*RESULTS_COLUMNS)


def write_parquet_path_run(spark: SparkSession, archive_dir: str, first: str = "2021-03-21",
                           second: str = "2021-04-18") -> DataFrame:
    """Write two drops' cleaned races to one path by overwrite; only the second survives."""
    lake = _lake(spark, "path-write")
    source = ArchiveDrops(spark, archive_dir)
    path = lake.processed("races_by_path")
    from .jobs.loads import cleaned_batch

    for d in (first, second):
        write_parquet_path(cleaned_batch(spark, source, "races", d, "archive"), path, "race_year")
    return spark.read.parquet(path).withColumn("race_year", F.col("race_year").cast("int"))


def catalog_table_read(spark: SparkSession, archive_dir: str, file_date: str = "2021-04-18") -> DataFrame:
    """Store the cleaned drivers, register them by name, and read them back by name.

    The table is read by bare name with its database made current (the
    previous current database is restored afterwards); the rows equal a read
    of the table's folder.
    """
    from .sources.files import catalog_table_scan

    lake = _lake(spark, "catalog")
    ingest_dimension(spark, lake, ArchiveDrops(spark, archive_dir), "drivers", file_date,
                     "archive", register=True)
    previous = spark.catalog.currentDatabase()
    try:
        df = catalog_table_scan(spark, lake.processed_db, "drivers_cleaned", make_current=True)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return df


def replace_results(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stored results after replacing, drop by drop, every race each drop contains."""
    lake = _lake(spark, "replace")
    batches = DropHistory(spark, archive_dir).replace_batches("results").select(*RESULTS_COLUMNS)
    path = lake.processed("results_cleaned")
    for d in _dates(spark, archive_dir):
        replace_races(spark, lake, batches.where(F.col("file_date") == F.lit(d)), path)
    return read_table(spark, path, cleaned_schema(spark, "results"), RESULTS_COLUMNS)
