"""Race-weekend insights from the stored fact tables and marts.

Aggregations rely on partial (map-side) aggregation, so a hot driver id costs
no more than any other key. Top-k per group filters on a rank, which Spark
plans as a group limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_win
from ..operators.ranking import rank_within_group
from .stored_sql import STORED_TABLES_SQL

# Relative accuracy parameter of the percentile sketch: 1 / 10000 of the rows.
QUANTILE_ACCURACY = 10000
# Target relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race entry: stops, total and longest stop time."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.sum("milliseconds").cast("bigint").alias("total_stop_ms"),
        F.max("milliseconds").alias("longest_stop_ms"),
    )


def fastest_pit_stops_by_season(pit_stops: DataFrame, races: DataFrame, k: int = 3) -> DataFrame:
    """The k fastest stops of each season; ties at k are kept."""
    seasons = races.select("race_id", "race_year")
    timed = pit_stops.where(F.col("milliseconds").isNotNull()).join(seasons, "race_id")
    ranked = rank_within_group(timed, ["race_year"], [F.col("milliseconds").asc()], "stop_rank")
    return ranked.where(F.col("stop_rank") <= k).select(
        "race_year", "race_id", "driver_id", "stop", "milliseconds",
        F.col("stop_rank").cast("int").alias("stop_rank"),
    )


def fastest_laps_by_race(lap_times: DataFrame) -> DataFrame:
    """Every lap equal to its race's fastest timed lap."""
    timed = lap_times.where(F.col("milliseconds").isNotNull())
    ranked = rank_within_group(timed, ["race_id"], [F.col("milliseconds").asc()], "_r")
    return ranked.where("_r = 1").select("race_id", "driver_id", "lap", "milliseconds", "time")


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps completed in first place per race and driver."""
    return (
        lap_times.where(F.col("position") == 1)
        .groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("laps_led"))
    )


def lap_time_consistency(lap_times: DataFrame) -> DataFrame:
    """Per race entry: timed laps, mean, sample stddev and best lap time."""
    return lap_times.groupBy("race_id", "driver_id").agg(
        F.count("milliseconds").alias("timed_laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.min("milliseconds").alias("best_ms"),
    )


def qualifying_vs_result(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying place beside finishing place for entries present in both."""
    quali = qualifying.groupBy("race_id", "driver_id").agg(
        F.min("position").alias("qualifying_position")
    )
    first_result = results.groupBy("race_id", "driver_id").agg(
        F.min_by(F.struct("result_id", "position"), F.col("result_id")).alias("_r")
    )
    return quali.join(first_result, ["race_id", "driver_id"]).select(
        "race_id", "driver_id",
        F.col("_r.result_id").alias("result_id"),
        "qualifying_position",
        F.col("_r.position").alias("finish_position"),
        (F.col("qualifying_position") - F.col("_r.position")).alias("places_gained"),
    )


def driver_career_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Career totals per driver id over results whose race is known."""
    seasons = races.select("race_id", "race_year")
    rows = results.join(seasons, "race_id")
    return rows.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(is_win("position")).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), F.lit(1))).alias("podiums"),
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_year").alias("seasons"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )


def circuit_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Wins per driver at each circuit, ranked among that circuit's winners."""
    venues = races.select("race_id", "circuit_id")
    wins = (
        results.where(F.col("position") == 1).join(venues, "race_id")
        .groupBy("circuit_id", "driver_id").agg(F.count(F.lit(1)).alias("wins"))
    )
    ranked = rank_within_group(wins, ["circuit_id"], [F.col("wins").desc()], "win_rank")
    return ranked.withColumn("win_rank", F.col("win_rank").cast("int"))


def grid_win_rate(results: DataFrame) -> DataFrame:
    """Starts, wins and win rate per starting grid slot (0 is the pit lane)."""
    return (
        results.where(F.col("grid").isNotNull())
        .groupBy("grid")
        .agg(F.count(F.lit(1)).alias("starts"), F.count(is_win("position")).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("starts"))
    )


def retirement_rate_by_team(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and constructor id: entries, classified finishes, share not classified."""
    seasons = races.select("race_id", "race_year")
    return (
        results.join(seasons, "race_id")
        .groupBy("race_year", "constructor_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.count("position").alias("classified"))
        .withColumn("retirement_rate", (F.col("entries") - F.col("classified")) / F.col("entries"))
    )


def nationality_points_by_season(history: DataFrame) -> DataFrame:
    """Points and distinct drivers per nationality and season, ranked in the season."""
    agg = history.groupBy("race_year", "driver_nationality").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("driver_id").alias("drivers"),
    )
    ranked = rank_within_group(agg, ["race_year"], [F.col("total_points").desc_nulls_last()],
                               "nationality_rank")
    return ranked.withColumn("nationality_rank", F.col("nationality_rank").cast("int"))


def season_champions(driver_standings: DataFrame) -> DataFrame:
    """Each season's top of the driver standings; a tie gives several rows."""
    return driver_standings.where(F.col("rankings") == 1).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins"
    )


def constructor_champions(constructor_standings: DataFrame) -> DataFrame:
    """Each season's top of the constructor standings; a tie gives several rows."""
    return constructor_standings.where(F.col("rankings") == 1).select(
        "race_year", "team", "total_points", "wins"
    )


def teammate_head_to_head(history: DataFrame) -> DataFrame:
    """Per season and team, how often each driver finished ahead of each teammate.

    Teammates share a race and an exact team name. The ordered pairs are the
    output itself, so a (race, team) group of n cars yields n * (n - 1) rows
    however it is computed; the self join on (race, team) forms exactly those
    and sums them per season, with no pair that is not part of the result.
    """
    cars = history.where(F.col("team").isNotNull()).select(
        "race_id", "race_year", "team", "driver_id", "position"
    )
    mate = cars.select(
        "race_id", "team", F.col("driver_id").alias("teammate_id"),
        F.col("position").alias("mate_position"),
    )
    pairs = cars.join(mate, ["race_id", "team"]).where(F.col("driver_id") != F.col("teammate_id"))
    ahead = F.col("position").isNotNull() & (
        F.col("mate_position").isNull() | (F.col("mate_position") > F.col("position"))
    )
    return pairs.groupBy("race_year", "team", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count(F.when(ahead, F.lit(1))).alias("ahead"),
    )


def pole_positions(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Qualifying first places per driver and season."""
    seasons = races.select("race_id", "race_year")
    return (
        qualifying.where(F.col("position") == 1).join(seasons, "race_id")
        .groupBy("race_year", "driver_id").agg(F.count(F.lit(1)).alias("poles"))
    )


def season_points_progression(history: DataFrame, races: DataFrame) -> DataFrame:
    """Running points of each driver through a season, race by race.

    One row per stored wide result, with the race's round (from ``races``), the
    driver's points in it and the season total so far; races are ordered by
    round, then id. Each window holds one driver's season: a few dozen rows.
    """
    rounds = races.select("race_id", "round")
    order = Window.partitionBy("race_year", "driver_id").orderBy(
        F.col("round").asc_nulls_last(), F.col("race_id").asc()
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return history.join(rounds, "race_id", "left").select(
        "race_year", "driver_id", "driver_name", "race_id", "round", "points",
        F.coalesce(F.sum("points").over(running), F.lit(0.0)).cast("double").alias("season_points"),
        F.row_number().over(order).alias("race_number"),
    )


def lap_time_quantiles(lap_times: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile lap time per race, from a mergeable sketch."""
    timed = lap_times.where(F.col("milliseconds").isNotNull())
    return timed.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("timed_laps"),
        F.percentile_approx("milliseconds", 0.5, accuracy).cast("int").alias("median_ms"),
        F.percentile_approx("milliseconds", 0.9, accuracy).cast("int").alias("p90_ms"),
    )


def distinct_drivers_per_season_approx(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct drivers per season (a HyperLogLog sketch) and exact row count."""
    return history.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).alias("approx_drivers"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


# Reference SQL (DuckDB) over the raw tables, via the shared stored-table expressions.
def _sql(body: str) -> str:
    return STORED_TABLES_SQL + body


PIT_STOP_SUMMARY_SQL = _sql("""
SELECT race_id, driver_id, count(*) AS stop_count, sum(milliseconds)::BIGINT AS total_stop_ms,
       max(milliseconds) AS longest_stop_ms
FROM stored_pit_stops GROUP BY race_id, driver_id
""")

FASTEST_PIT_STOPS_BY_SEASON_SQL = _sql("""
SELECT * FROM (
  SELECT r.race_year, p.race_id, p.driver_id, p.stop, p.milliseconds,
         rank() OVER (PARTITION BY r.race_year ORDER BY p.milliseconds)::INT AS stop_rank
  FROM stored_pit_stops p JOIN newest_races r ON p.race_id = r.race_id
  WHERE p.milliseconds IS NOT NULL)
WHERE stop_rank <= 3
""")

FASTEST_LAPS_BY_RACE_SQL = _sql("""
SELECT race_id, driver_id, lap, milliseconds, time FROM stored_lap_times
WHERE milliseconds IS NOT NULL
QUALIFY rank() OVER (PARTITION BY race_id ORDER BY milliseconds) = 1
""")

LAPS_LED_SQL = _sql("""
SELECT race_id, driver_id, count(*) AS laps_led FROM stored_lap_times WHERE position = 1
GROUP BY race_id, driver_id
""")

LAP_TIME_CONSISTENCY_SQL = _sql("""
SELECT race_id, driver_id, count(milliseconds) AS timed_laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms, min(milliseconds) AS best_ms
FROM stored_lap_times GROUP BY race_id, driver_id
""")

QUALIFYING_VS_RESULT_SQL = _sql("""
, q AS (SELECT race_id, driver_id, min(position) AS qualifying_position
        FROM stored_qualifying GROUP BY race_id, driver_id),
  f AS (SELECT race_id, driver_id, result_id, position FROM stored_results
        QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1)
SELECT q.race_id, q.driver_id, f.result_id, q.qualifying_position, f.position AS finish_position,
       q.qualifying_position - f.position AS places_gained
FROM q JOIN f ON q.race_id = f.race_id AND q.driver_id = f.driver_id
""")

DRIVER_CAREER_SUMMARY_SQL = _sql("""
SELECT s.driver_id, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points)::DOUBLE AS total_points, count(DISTINCT race_year) AS seasons,
       min(race_year) AS first_year, max(race_year) AS last_year
FROM stored_results s JOIN newest_races r ON s.race_id = r.race_id
GROUP BY s.driver_id
""")

CIRCUIT_WINNERS_SQL = _sql("""
SELECT circuit_id, driver_id, count(*) AS wins,
       rank() OVER (PARTITION BY circuit_id ORDER BY count(*) DESC)::INT AS win_rank
FROM stored_results s JOIN newest_races r ON s.race_id = r.race_id
WHERE s.position = 1 GROUP BY circuit_id, driver_id
""")

GRID_WIN_RATE_SQL = _sql("""
SELECT grid, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position = 1) / count(*) AS win_rate
FROM stored_results WHERE grid IS NOT NULL GROUP BY grid
""")

RETIREMENT_RATE_BY_TEAM_SQL = _sql("""
SELECT race_year, constructor_id, count(*) AS entries, count(position) AS classified,
       (count(*) - count(position)) / count(*) AS retirement_rate
FROM stored_results s JOIN newest_races r ON s.race_id = r.race_id
GROUP BY race_year, constructor_id
""")

NATIONALITY_POINTS_BY_SEASON_SQL = _sql("""
SELECT race_year, driver_nationality, sum(points)::DOUBLE AS total_points,
       count(DISTINCT driver_id) AS drivers,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST)::INT AS nationality_rank
FROM race_results_history GROUP BY race_year, driver_nationality
""")

SEASON_CHAMPIONS_SQL = _sql("""
SELECT race_year, driver_name, driver_nationality, total_points, wins FROM (
  SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins,
         rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                      count(*) FILTER (WHERE position = 1) DESC) AS rankings
  FROM race_results_history GROUP BY race_year, driver_name, driver_nationality)
WHERE rankings = 1
""")

CONSTRUCTOR_CHAMPIONS_SQL = _sql("""
SELECT race_year, team, total_points, wins FROM (
  SELECT race_year, team, sum(points)::DOUBLE AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins,
         rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                      count(*) FILTER (WHERE position = 1) DESC) AS rankings
  FROM race_results_history GROUP BY race_year, team)
WHERE rankings = 1
""")

TEAMMATE_HEAD_TO_HEAD_SQL = _sql("""
SELECT a.race_year, a.team, a.driver_id, b.driver_id AS teammate_id, count(*) AS races_together,
       count(*) FILTER (WHERE a.position IS NOT NULL
                        AND (b.position IS NULL OR b.position > a.position)) AS ahead
FROM race_results_history a
JOIN race_results_history b ON a.race_id = b.race_id AND a.team = b.team AND a.driver_id <> b.driver_id
GROUP BY a.race_year, a.team, a.driver_id, b.driver_id
""")

SEASON_POINTS_PROGRESSION_SQL = _sql("""
SELECT h.race_year, h.driver_id, h.driver_name, h.race_id, r.round, h.points,
       coalesce(sum(h.points) OVER running, 0)::DOUBLE AS season_points,
       row_number() OVER (PARTITION BY h.race_year, h.driver_id
                          ORDER BY r.round NULLS LAST, h.race_id) AS race_number
FROM race_results_history h LEFT JOIN newest_races r ON h.race_id = r.race_id
WINDOW running AS (PARTITION BY h.race_year, h.driver_id ORDER BY r.round NULLS LAST, h.race_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

POLE_POSITIONS_SQL = _sql("""
SELECT race_year, q.driver_id, count(*) AS poles
FROM stored_qualifying q JOIN newest_races r ON q.race_id = r.race_id
WHERE q.position = 1 GROUP BY race_year, q.driver_id
""")
