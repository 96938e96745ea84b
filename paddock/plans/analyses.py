"""Dominance analyses over scored results, and slices of the stored marts.

Dominance groups top-ten finishes by name and compares average scores, so
drivers and teams of different points eras compare fairly. ``total_races``
counts top-ten finishes (scored rows), not starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import rank_global, top_k_with_ties
from ..session import checkpoint_root
from .stored_sql import STORED_TABLES_SQL

DEFAULT_TEAM_ERAS = ((2011, 2020), (2001, 2010), (2001, 2020))


def _dominance(scored: DataFrame, keys: list[str], min_races: int) -> DataFrame:
    return (
        scored.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("bigint").alias("total_points"),
        )
        .where(F.col("total_races") >= min_races)
        .withColumn("avg_points", F.col("total_points") / F.col("total_races"))
    )


def dominant_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    """Drivers (by name) with at least ``min_races`` top-ten finishes, best average first."""
    return _dominance(scored, ["driver_name"], min_races).orderBy(F.col("avg_points").desc())


def dominant_drivers_era(scored: DataFrame, first_year: int = 2005, last_year: int = 2020,
                         min_races: int = 50) -> DataFrame:
    """``dominant_drivers`` over seasons ``first_year..last_year``; the threshold applies inside."""
    in_era = scored.where(F.col("race_year").between(first_year, last_year))
    return dominant_drivers(in_era, min_races)


def dominant_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    """Teams (by name) with at least ``min_races`` top-ten finishes of any car."""
    return _dominance(scored, ["team_name"], min_races).orderBy(F.col("avg_points").desc())


def tag_eras(df: DataFrame, eras, year_column: str = "race_year") -> DataFrame:
    """One copy of each row per era (start, end, both included) containing its year.

    Done as a projection: a literal array of eras is filtered by the row's year
    and exploded, so one scan serves every era and no join is planned.
    """
    era_array = F.array(*[
        F.struct(F.lit(int(s)).alias("era_start"), F.lit(int(e)).alias("era_end")) for s, e in eras
    ])
    matching = F.filter(era_array, lambda e: F.col(year_column).between(e["era_start"], e["era_end"]))
    return (
        df.withColumn("_era", F.explode(matching))
        .withColumn("era_start", F.col("_era.era_start"))
        .withColumn("era_end", F.col("_era.era_end"))
        .drop("_era")
    )


def dominant_teams_era(scored: DataFrame, eras=DEFAULT_TEAM_ERAS, min_races: int = 100) -> DataFrame:
    """``dominant_teams`` inside each season range separately; a team can appear in several."""
    tagged = tag_eras(scored, eras)
    return (
        _dominance(tagged, ["era_start", "era_end", "team_name"], min_races)
        .orderBy("era_start", "era_end", F.col("avg_points").desc())
    )


def ranked_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    """Dominant drivers with ``driver_ranking`` by average; ties share a rank and leave a gap."""
    kept = _dominance(scored, ["driver_name"], min_races)
    ranked = rank_global(kept, [F.col("avg_points").desc()], "driver_ranking")
    return ranked.select("driver_name", "total_races", "total_points", "avg_points",
                         "driver_ranking").orderBy(F.col("avg_points").desc())


def ranked_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    """Dominant teams with ``team_ranking`` by average among teams passing the threshold."""
    kept = _dominance(scored, ["team_name"], min_races)
    ranked = rank_global(kept, [F.col("avg_points").desc()], "team_ranking")
    return ranked.select("team_name", "total_races", "total_points", "avg_points",
                         "team_ranking").orderBy(F.col("avg_points").desc())


def _leaders_by_year(scored: DataFrame, name_column: str, min_races: int, k: int) -> DataFrame:
    """Yearly totals of the names ranked ``k`` or better over all years.

    The scored rows are read once: their totals by year and name are
    checkpointed, and both the all-time rank and the yearly rows come from them.
    """
    checkpoint_root(scored.sparkSession)
    yearly = (
        scored.groupBy("race_year", name_column)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculated_points").cast("bigint").alias("total_points"),
        )
        .checkpoint(eager=True)
    )
    all_time = (
        yearly.groupBy(name_column)
        .agg(F.sum("total_races").alias("races"), F.sum("total_points").alias("points"))
        .where(F.col("races") >= min_races)
        .withColumn("average", F.col("points") / F.col("races"))
    )
    leaders = top_k_with_ties(rank_global(all_time, [F.col("average").desc()], "ranking"), "ranking", k)
    return (
        yearly.join(leaders, name_column, "left_semi")
        .select("race_year", name_column, "total_races", "total_points",
                (F.col("total_points") / F.col("total_races")).alias("avg_points"))
        .orderBy(F.col("avg_points").desc())
    )


def top_drivers_by_year(scored: DataFrame, min_races: int = 50, k: int = 10) -> DataFrame:
    """Yearly finishes and scores of drivers ranked ``k`` or better all time (ties kept)."""
    return _leaders_by_year(scored, "driver_name", min_races, k)


def top_teams_by_year(scored: DataFrame, min_races: int = 100, k: int = 5) -> DataFrame:
    """Yearly finishes and scores of teams ranked ``k`` or better all time (ties kept)."""
    return _leaders_by_year(scored, "team_name", min_races, k)


def race_classification(race_results: DataFrame, race_year: int, race_name: str) -> DataFrame:
    """Every stored row of the named race(s) of one season, most points first."""
    return (
        race_results.where((F.col("race_year") == race_year) & (F.col("race_name") == race_name))
        .orderBy(F.col("points").desc_nulls_last())
    )


def season_slice(mart: DataFrame, race_year: int = 2020) -> DataFrame:
    """One season of a mart partitioned by ``race_year``; the filter prunes to its folder."""
    return mart.where(F.col("race_year") == race_year)


# Reference SQL (DuckDB) for the default parameters, over the raw tables; the
# scored rows come from the shared stored-table expressions.
def _sql(body: str) -> str:
    return STORED_TABLES_SQL + body


DOMINANT_DRIVERS_SQL = _sql("""
SELECT driver_name, count(*) AS total_races, sum(calculated_points)::BIGINT AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM scored GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC
""")

DOMINANT_DRIVERS_ERA_SQL = _sql("""
SELECT driver_name, count(*) AS total_races, sum(calculated_points)::BIGINT AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM scored WHERE race_year BETWEEN 2005 AND 2020
GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC
""")

DOMINANT_TEAMS_SQL = _sql("""
SELECT team_name, count(*) AS total_races, sum(calculated_points)::BIGINT AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM scored GROUP BY team_name HAVING count(*) >= 100 ORDER BY avg_points DESC
""")

DOMINANT_TEAMS_ERA_SQL = _sql("""
, eras AS (SELECT * FROM (VALUES (2011, 2020), (2001, 2010), (2001, 2020)) AS e(era_start, era_end))
SELECT era_start, era_end, team_name, count(*) AS total_races,
       sum(calculated_points)::BIGINT AS total_points, sum(calculated_points) / count(*) AS avg_points
FROM scored JOIN eras ON race_year BETWEEN era_start AND era_end
GROUP BY era_start, era_end, team_name HAVING count(*) >= 100
ORDER BY era_start, era_end, avg_points DESC
""")

RANKED_DRIVERS_SQL = _sql("""
SELECT driver_name, count(*) AS total_races, sum(calculated_points)::BIGINT AS total_points,
       sum(calculated_points) / count(*) AS avg_points,
       rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC)::INT AS driver_ranking
FROM scored GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC
""")

RANKED_TEAMS_SQL = _sql("""
SELECT team_name, count(*) AS total_races, sum(calculated_points)::BIGINT AS total_points,
       sum(calculated_points) / count(*) AS avg_points,
       rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC)::INT AS team_ranking
FROM scored GROUP BY team_name HAVING count(*) >= 100 ORDER BY avg_points DESC
""")

TOP_DRIVERS_BY_YEAR_SQL = _sql("""
, ranked AS (
  SELECT driver_name, rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC) AS r
  FROM scored GROUP BY driver_name HAVING count(*) >= 50
)
SELECT race_year, driver_name, count(*) AS total_races,
       sum(calculated_points)::BIGINT AS total_points, sum(calculated_points) / count(*) AS avg_points
FROM scored WHERE driver_name IN (SELECT driver_name FROM ranked WHERE r <= 10)
GROUP BY race_year, driver_name ORDER BY avg_points DESC
""")

TOP_TEAMS_BY_YEAR_SQL = _sql("""
, ranked AS (
  SELECT team_name, rank() OVER (ORDER BY sum(calculated_points) / count(*) DESC) AS r
  FROM scored GROUP BY team_name HAVING count(*) >= 100
)
SELECT race_year, team_name, count(*) AS total_races,
       sum(calculated_points)::BIGINT AS total_points, sum(calculated_points) / count(*) AS avg_points
FROM scored WHERE team_name IN (SELECT team_name FROM ranked WHERE r <= 5)
GROUP BY race_year, team_name ORDER BY avg_points DESC
""")

SEASON_SLICE_SQL = _sql("""
SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                    count(*) FILTER (WHERE position = 1) DESC)::INT AS rankings
FROM race_results_history GROUP BY race_year, driver_name, driver_nationality
QUALIFY race_year = 2020
""")
