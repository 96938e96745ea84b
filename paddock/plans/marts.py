"""Presentation marts: wide race results, standings and scored results.

Pure ``DataFrame -> DataFrame`` functions. Joins name their keys and leave the
strategy to Spark: adaptive execution broadcasts a dimension only after
measuring it, and otherwise sort-merges with skew splitting for hot ids.
When inputs span several drops (a ``file_date`` column on both sides), pass
``by_drop=True`` and every join also matches the drop, so each drop's facts see
that drop's dimension snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_win, load_time, position_score
from ..operators.ranking import rank_within_group
from .stored_sql import STORED_TABLES_SQL

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
    "driver_name", "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
    "race_time", "points", "position", "file_date", "created_date",
]

RACE_RESULTS_SCHEMA = (
    "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
    "driver_id BIGINT, driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, "
    "grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, file_date STRING, "
    "created_date TIMESTAMP"
)
# The stored table also keeps each row's team id, by which names can be restated.
STORED_RACE_RESULTS_SCHEMA = RACE_RESULTS_SCHEMA + ", constructor_id BIGINT"
STANDINGS_SCHEMA = (
    "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, wins BIGINT, "
    "rankings INT"
)
DRIVER_TEAM_STANDINGS_SCHEMA = STANDINGS_SCHEMA.replace("total_points", "team STRING, total_points")
CONSTRUCTOR_STANDINGS_SCHEMA = "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rankings INT"


def standings_order() -> list:
    """Points then wins, both descending; a NULL total sorts after every number."""
    return [F.col("total_points").desc_nulls_last(), F.col("wins").desc()]


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame, by_drop: bool = False,
                 clock: _dt.datetime | str | None = None, with_team_id: bool = False) -> DataFrame:
    """One wide row per result whose race, circuit, driver and team all exist.

    Inputs are cleaned tables; results are a drop's accepted batch (or several
    drops' with ``by_drop``). Unmatched results are dropped by the inner joins.
    Dimension rows of one id and drop are copies, so distinct rows are unique
    by id; no aggregate then stands between shuffle and join, which lets Spark
    split the partition of a driver who is in almost every race.
    """
    d = ["file_date"] if by_drop else []
    facts = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    r = races.select(
        *d, "race_id", "race_year", "race_name", F.col("race_timestamp").alias("race_date"), "circuit_id"
    ).distinct()
    c = circuits.select(
        *d, "circuit_id", F.col("location").alias("circuit_location")
    ).distinct()
    dr = drivers.select(
        *d, "driver_id", F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
    ).distinct()
    t = constructors.select(
        *d, "constructor_id", F.col("name").alias("team")
    ).distinct()
    joined = (
        facts.join(r, [*d, "race_id"])
        .join(c, [*d, "circuit_id"])
        .join(dr, [*d, "driver_id"])
        .join(t, [*d, "constructor_id"])
    )
    team_id = ["constructor_id"] if with_team_id else []
    return joined.withColumn("created_date", load_time(clock)).select(*RACE_RESULTS_COLUMNS, *team_id)


def restated_results(wide: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Stored wide rows with the values their race, circuit, driver and team have now, and ``changed``.

    Rows find them by id, never by name. A value that is NULL now replaces the stored
    one; where the id itself is missing, the stored values stay. The circuit is the
    one that the race has now.
    """
    race = races.select("race_id", F.struct("race_year", "race_name", "race_timestamp", "circuit_id").alias("_race"))
    circuit = circuits.select(F.col("circuit_id").alias("_circuit_id"), F.struct("location").alias("_circuit"))
    driver = drivers.select("driver_id", F.struct("name", "number", "nationality").alias("_driver"))
    team = constructors.select("constructor_id", F.struct("name").alias("_team"))
    joined = wide.join(race.distinct(), "race_id", "left").join(
        circuit.distinct(), F.col("_race.circuit_id") == F.col("_circuit_id"), "left").join(
        driver.distinct(), "driver_id", "left").join(team.distinct(), "constructor_id", "left")
    sources = {"race_year": "_race.race_year", "race_name": "_race.race_name", "race_date": "_race.race_timestamp",
               "circuit_location": "_circuit.location", "driver_name": "_driver.name",
               "driver_number": "_driver.number", "driver_nationality": "_driver.nationality", "team": "_team.name"}
    now = {c: F.when(F.col(source.split(".")[0]).isNotNull(), F.col(source)).otherwise(F.col(c))
           for c, source in sources.items()}
    same = F.struct(*sources).eqNullSafe(F.struct(*(value.alias(c) for c, value in now.items())))
    return joined.select(*(now[c].alias(c) if c in now else c for c in wide.columns), (~same).alias("changed"))


def standings_by(history: DataFrame, grain: list[str], rank_by: list[str]) -> DataFrame:
    """Points, wins and rank of each group of ``grain`` among those that share ``rank_by``."""
    agg = history.groupBy(*grain).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count(is_win("position")).alias("wins"),
    )
    ranked = rank_within_group(agg, rank_by, standings_order(), "rankings")
    return ranked.withColumn("rankings", F.col("rankings").cast("int"))


def driver_standings(history: DataFrame) -> DataFrame:
    """Per season, driver name and nationality: points, wins and rank in the season."""
    return standings_by(history, ["race_year", "driver_name", "driver_nationality"], ["race_year"])


def driver_team_standings(history: DataFrame) -> DataFrame:
    """Driver standings with the team in the grain; ranked across all teams of the season."""
    return standings_by(history, ["race_year", "driver_name", "driver_nationality", "team"], ["race_year"])


def constructor_standings(history: DataFrame) -> DataFrame:
    """Per season and team name: points and wins of every car, rank in the season."""
    return standings_by(history, ["race_year", "team"], ["race_year"])


def presentation_order(standings: DataFrame) -> DataFrame:
    """Season, points and wins, all descending: for display only, ranks do not need it."""
    return standings.orderBy(F.col("race_year").desc(), *standings_order())


def scored_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                   races: DataFrame, with_ids: bool = False, by_drop: bool = False) -> DataFrame:
    """Top-ten finishes with season, team and driver names and ``11 - position``.

    NULL positions fall out of the ``<= 10`` filter. With ``with_ids`` the
    driver and race ids are kept (the merge key of the stored scored table).
    """
    d = ["file_date"] if by_drop else []
    facts = results.where(F.col("position") <= 10).select(
        *d, "race_id", "driver_id", "constructor_id", "position", "points"
    )
    r = races.select(*d, "race_id", "race_year").distinct()
    dr = drivers.select(*d, "driver_id", F.col("name").alias("driver_name")).distinct()
    t = constructors.select(
        *d, "constructor_id", F.col("name").alias("team_name")
    ).distinct()
    joined = facts.join(dr, [*d, "driver_id"]).join(t, [*d, "constructor_id"]).join(r, [*d, "race_id"])
    score = position_score("position").alias("calculated_points")
    if with_ids:
        return joined.select(
            *d, "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", score
        )
    return joined.select("race_year", "team_name", "driver_name", "position", "points", score)


# Reference SQL (DuckDB) over the raw tables, via the shared stored-table expressions.
def _sql(body: str) -> str:
    return STORED_TABLES_SQL + body


SCORED_RESULTS_SQL = _sql("SELECT * FROM scored")

_STANDINGS_BODY = """
SELECT {grain}, sum(points)::DOUBLE AS total_points, count(*) FILTER (WHERE position = 1) AS wins,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                    count(*) FILTER (WHERE position = 1) DESC)::INT AS rankings
FROM race_results_history GROUP BY {grain}
"""
DRIVER_STANDINGS_SQL = _sql(_STANDINGS_BODY.format(grain="race_year, driver_name, driver_nationality"))
DRIVER_TEAM_STANDINGS_SQL = _sql(
    _STANDINGS_BODY.format(grain="race_year, driver_name, driver_nationality, team")
)
CONSTRUCTOR_STANDINGS_SQL = _sql(_STANDINGS_BODY.format(grain="race_year, team"))

# The wide rows of drop 2021-04-18 without their run time (created_date).
RACE_RESULTS_DROP_SQL = _sql("""
SELECT b.race_id, b.race_year, b.race_name,
       try_strptime(strftime(r.race_day, '%Y-%m-%d') || ' ' || rt.time, '%Y-%m-%d %H:%M:%S') AS race_date,
       b.circuit_location, b.driver_id, b.driver_name, b.driver_number, b.driver_nationality, b.team,
       b.grid, b.fastest_lap, b.race_time, b.points, b.position, b.file_date
FROM race_results_by_drop b
JOIN drop_races r ON b.file_date = r.file_date AND b.race_id = r.race_id
JOIN (SELECT DISTINCT ON (file_date, raceId) file_date, raceId, time FROM races) rt
  ON b.file_date = rt.file_date AND b.race_id = rt.raceId
WHERE b.file_date = '2021-04-18'
""")
