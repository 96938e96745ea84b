"""Presentation jobs: keep the wide results, standings and scored results current.

After each drop is loaded: merge its wide rows into the stored race results,
recompute in full only the seasons the drop touched (replacing those season
folders of the standings), and merge its top-ten finishes into the scored
table. Untouched seasons and races keep their files.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import load_time
from ..lake import PRESENTATION, Lake
from ..plans import marts
from ..session import side_by_side
from ..sinks.tables import (create_typed_table, empty_partitions, finish_merge, merge_in, merge_selected,
                            overwrite_table, read_table, replace_partitions, replace_races, table_exists, upsert_races)

log = logging.getLogger(__name__)

RACE_RESULTS = "race_results"
DRIVER_STANDINGS = "driver_standings"
CONSTRUCTOR_STANDINGS = "constructor_standings"
DRIVER_TEAM_STANDINGS = "driver_team_standings"
SCORED_RESULTS = "calculated_race_results"
STANDINGS = {DRIVER_STANDINGS: marts.driver_standings, DRIVER_TEAM_STANDINGS: marts.driver_team_standings,
             CONSTRUCTOR_STANDINGS: marts.constructor_standings}

RACE_SEASONS = "race_seasons"
RACE_SEASONS_SCHEMA = "race_id BIGINT, race_year INT"

# Declared types of the merged scored table; points are stored as whole numbers.
SCORED_TABLE_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP"
)
SCORED_COLUMNS = [c.strip().split(" ")[0] for c in SCORED_TABLE_SCHEMA.split(",")]


def merge_race_results(spark: SparkSession, lake: Lake, batch: DataFrame, races: DataFrame,
                       circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
                       clock: _dt.datetime | str | None = None) -> DataFrame:
    """Merge one drop's wide rows on (race_id, driver_id); returns the drop's wide rows."""
    rows = marts.race_results(batch, races, circuits, drivers, constructors, clock=clock, with_team_id=True)
    path = lake.presentation(RACE_RESULTS)
    return _stored_once(spark, rows, path, lambda batch: upsert_races(spark, lake, batch, path, ["race_id", "driver_id"]))


def replace_race_results(spark: SparkSession, lake: Lake, batch: DataFrame, races: DataFrame,
                         circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
                         clock: _dt.datetime | str | None = None, table: str = RACE_RESULTS) -> DataFrame:
    """Replace whole races with one drop's wide rows (replace mode)."""
    rows = marts.race_results(batch, races, circuits, drivers, constructors, clock=clock, with_team_id=True)
    path = lake.presentation(table)
    return _stored_once(spark, rows, path, lambda batch: replace_races(spark, lake, batch, path))


def _stored_once(spark: SparkSession, rows: DataFrame, path: str, store: Callable[[DataFrame], None]) -> DataFrame:
    """Store a drop's rows and give them back; the first drop, often a long history, is not staged but is the table."""
    finish_merge(spark, path)
    if table_exists(spark, path):
        rows = _stage(spark, rows, path)
        store(rows)
        return rows
    store(rows)
    return read_table(spark, path, rows.schema, rows.columns)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a drop's rows beside their table; the next drop's rows take their place."""
    staged = f"{path}__staging/drop"
    df.write.mode("overwrite").parquet(staged)
    return spark.read.schema(df.schema).parquet(staged)


def touched_seasons(spark: SparkSession, lake: Lake, drop_rows: DataFrame, races: DataFrame,
                    history: DataFrame) -> tuple[list, DataFrame]:
    """Seasons that hold or ever held one of ``races``, and the ids of all races of those seasons.

    A small table notes under which season each race was stored. So a season that
    loses a race to another one counts as touched too, and its races are found
    without opening every race's folder.
    """
    path = lake.presentation(RACE_SEASONS)
    pairs = (drop_rows if table_exists(spark, path) else history).select("race_id", "race_year").distinct()
    pairs.write.mode("append").parquet(path)
    known = read_table(spark, path, RACE_SEASONS_SCHEMA)
    seasons = known.join(races.select("race_id").distinct(), "race_id", "left_semi").select("race_year").distinct()
    years = [r[0] for r in seasons.collect()]  # bounded by the calendar
    return years, known.where(in_seasons(years)).select("race_id").distinct()


def in_seasons(years: list) -> Column:
    """Rows of these seasons; None stands for rows without one."""
    listed = F.coalesce(F.col("race_year").isin([y for y in years if y is not None]), F.lit(False))
    return listed | F.col("race_year").isNull() if None in years else listed


def refresh_standings(spark: SparkSession, lake: Lake, drop_rows: DataFrame, races: DataFrame | None = None) -> list:
    """Recompute all stored standings of the seasons whose races ``drop_rows`` hold.

    ``races`` names the races if some of them have no rows any more.
    Each touched season is recomputed from all its stored wide rows and replaces
    its folder; one left without rows loses its standings. Other seasons are not
    read or written. Returns the touched seasons.
    """
    history = read_table(spark, lake.presentation(RACE_RESULTS), marts.RACE_RESULTS_SCHEMA,
                         marts.RACE_RESULTS_COLUMNS)
    years, races = touched_seasons(spark, lake, drop_rows, drop_rows if races is None else races, history)
    store_standings(spark, lake, history.join(races, "race_id", "left_semi"), years)
    return years


def store_standings(spark: SparkSession, lake: Lake, history: DataFrame, years: list) -> None:
    """Store every kind of standings of the given seasons, computed from their wide rows."""
    rows = history.where(in_seasons(years))
    left = {r[0] for r in rows.select("race_year").distinct().collect()}

    def store(table: str) -> None:
        found, path = STANDINGS[table](rows), lake.presentation(table)
        replace_partitions(found, path, "race_year")
        empty_partitions(spark, found, path, "race_year", [y for y in years if y not in left])

    side_by_side(spark, [partial(store, table) for table in STANDINGS])


def refresh_scored_results(spark: SparkSession, lake: Lake, batch: DataFrame, drivers: DataFrame,
                           constructors: DataFrame, races: DataFrame,
                           clock: _dt.datetime | str | None = None) -> dict:
    """Merge one drop's top-ten finishes on (driver_id, race_id).

    Matches update position, points (truncated to a whole number) and score
    and set ``updated_date``; new finishes are inserted with ``created_date``.
    Returns the source and stored row counts.
    """
    source = marts.scored_results(batch, drivers, constructors, races, with_ids=True)
    source = source.withColumn("points", F.col("points").cast("int"))
    path = lake.presentation(SCORED_RESULTS)
    name = f"{lake.presentation_db}.{SCORED_RESULTS}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.presentation_db} LOCATION '{lake.layer(PRESENTATION)}'")
    create_typed_table(spark, name, SCORED_TABLE_SCHEMA, path, partition_by="race_year")
    staged = _stage(spark, source, path)
    merge_selected(spark, staged, path, ["driver_id", "race_id"],
                   ["position", "points", "calculated_points"], "race_year", clock,
                   SCORED_TABLE_SCHEMA)
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    counts = {"batch_rows": staged.count(), "stored_rows": spark.table(name).count()}
    log.info("scored results: %(batch_rows)d rows merged, %(stored_rows)d stored", counts)
    return counts


def replace_scored_results(spark: SparkSession, lake: Lake, results: DataFrame, drivers: DataFrame,
                           constructors: DataFrame, races: DataFrame,
                           clock: _dt.datetime | str | None = None) -> None:
    """Store the top-ten finishes of all cleaned results anew; results stored twice count twice."""
    scored = marts.scored_results(results, drivers, constructors, races, with_ids=True)
    types = StructType.fromDDL(SCORED_TABLE_SCHEMA)
    dated = scored.withColumns({"created_date": load_time(clock), "updated_date": F.lit(None)})
    overwrite_table(dated.select(*(F.col(f.name).cast(f.dataType) for f in types)), lake.presentation(SCORED_RESULTS),
                    "race_year")


def restate_results(spark: SparkSession, lake: Lake, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                    constructors: DataFrame) -> None:
    """Carry the dimensions' present values into the stored wide results, standings and scored results.

    Only races with a changed row, and the seasons that they are or were in, are
    rewritten. A second run changes nothing.
    """
    path, part = lake.presentation(RACE_RESULTS), lake.race_partition()
    wide = read_table(spark, path, marts.STORED_RACE_RESULTS_SCHEMA)
    restated = lake.with_race_partition(marts.restated_results(wide, races, circuits, drivers, constructors))
    columns = dict.fromkeys(["race_id", "race_year", part])
    changed = _stage(spark, restated.where("changed").select(*columns).distinct(), path)
    if changed.isEmpty():
        return
    rows = restated.drop("changed").join(changed.select(part).distinct(), part, "left_semi")
    merge_in(spark, rows, path, part)
    refresh_standings(spark, lake, changed)
    if table_exists(spark, lake.presentation(SCORED_RESULTS)):
        names = read_table(spark, path, marts.RACE_RESULTS_SCHEMA).join(
            changed.select("race_id").distinct(), "race_id", "left_semi").select(
            "race_id", "driver_id", F.struct("race_year", "team", "driver_name").alias("_now"))
        scored = read_table(spark, lake.presentation(SCORED_RESULTS), SCORED_TABLE_SCHEMA)
        known = F.col("_now").isNotNull()
        rows = scored.join(changed.select("race_id").distinct(), "race_id", "left_semi").join(
            names, ["race_id", "driver_id"], "left").withColumns({
                "race_year": F.when(known, F.col("_now.race_year")).otherwise(F.col("race_year")),
                "team_name": F.when(known, F.col("_now.team")).otherwise(F.col("team_name")),
                "driver_name": F.when(known, F.col("_now.driver_name")).otherwise(F.col("driver_name"))})
        replace_scored_races(spark, lake, rows.select(*SCORED_COLUMNS), changed)


def replace_scored_races(spark: SparkSession, lake: Lake, rows: DataFrame, races: DataFrame) -> None:
    """Make ``rows`` all stored scored results of ``races``, whichever seasons these are or were in."""
    path = lake.presentation(SCORED_RESULTS)
    rows = _stage(spark, rows, path)
    races = races.select("race_id").distinct()
    scored = read_table(spark, path, SCORED_TABLE_SCHEMA, SCORED_COLUMNS)
    seasons = scored.join(races, "race_id", "left_semi").select("race_year").union(rows.select("race_year")).distinct()
    years = [r[0] for r in seasons.collect()]
    kept = scored.where(in_seasons(years)).join(races, "race_id", "left_anti")
    left = {r[0] for r in kept.select("race_year").union(rows.select("race_year")).distinct().collect()}
    merge_in(spark, kept.unionByName(rows), path, "race_year")
    empty_partitions(spark, rows, path, "race_year", [y for y in years if y not in left])


def store_scored_results(spark: SparkSession, scored: DataFrame, path: str) -> DataFrame:
    """Store the scored results by path, overwriting any earlier version; returns the stored rows."""
    scored.write.mode("overwrite").parquet(path)
    return read_table(spark, path, scored.schema)
