"""How races unfolded: elapsed times and gaps after every lap, and the pace of stints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored_sql import STORED_TABLES_SQL


def race_gaps_by_lap(lap_times: DataFrame) -> DataFrame:
    """Each driver's elapsed time, order and gap to the leader after every lap.

    Time adds up only while all laps since the first are stored and timed; after a
    hole in the feed it stays NULL, and so do order and gap. One shuffle by race
    serves both windows.
    """
    entry = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    laps = lap_times.where(F.col("lap") >= 1).select("race_id", "driver_id", "lap", "milliseconds").repartition("race_id")
    timed = laps.select("race_id", "driver_id", "lap", F.when(
        F.count("milliseconds").over(entry) == F.col("lap"), F.sum("milliseconds").over(entry)).alias("elapsed_ms"))
    field = Window.partitionBy("race_id", "lap")
    order = F.rank().over(field.orderBy(F.col("elapsed_ms").asc_nulls_last()))
    return timed.select("*", (F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_ms"),
                        F.when(F.col("elapsed_ms").isNotNull(), order).cast("int").alias("running_order"))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race entry and stint: its laps, and its pace without the laps into and out of the pits.

    A stop ends the stint with the lap it names, whether or not that lap is stored.
    Races without any stop are left out.
    """
    stops = pit_stops.where(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap", F.lit(True).alias("stop")).distinct()
    laps = lap_times.select("race_id", "driver_id", "lap", "milliseconds", F.lit(True).alias("stored"))
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    events = laps.join(stops, ["race_id", "driver_id", "lap"], "full_outer").select(
        "*", (F.count("stop").over(before) + 1).cast("int").alias("stint"),
        F.max(F.when(F.col("stop"), F.col("lap"))).over(before).alias("_last_stop"))
    to_or_from_pits = F.col("stop").isNotNull() | F.coalesce(F.col("_last_stop") == F.col("lap") - 1, F.lit(False))
    clean = F.when(~to_or_from_pits, F.col("milliseconds"))
    return events.where("stored").join(stops.select("race_id").distinct(), "race_id", "left_semi").groupBy(
        "race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.count(clean).alias("clean_laps"), F.avg(clean).alias("mean_ms"), F.min(clean).alias("best_ms"))


# Reference SQL (DuckDB) over the raw tables, via the shared stored-table expressions.
RACE_GAPS_BY_LAP_SQL = STORED_TABLES_SQL + """
, timed AS (
  SELECT a.race_id, a.driver_id, a.lap,
         CASE WHEN count(b.milliseconds) = a.lap THEN sum(b.milliseconds)::BIGINT END AS elapsed_ms
  FROM stored_lap_times a JOIN stored_lap_times b
    ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap BETWEEN 1 AND a.lap
  GROUP BY a.race_id, a.driver_id, a.lap
)
SELECT t.*, t.elapsed_ms - min(o.elapsed_ms) AS gap_ms,
       CASE WHEN t.elapsed_ms IS NOT NULL
            THEN 1 + count(*) FILTER (WHERE o.elapsed_ms < t.elapsed_ms) END::INT AS running_order
FROM timed t JOIN timed o ON t.race_id = o.race_id AND t.lap = o.lap
GROUP BY t.race_id, t.driver_id, t.lap, t.elapsed_ms
"""

STINT_PACE_SQL = STORED_TABLES_SQL + """
, stops AS (SELECT DISTINCT race_id, driver_id, lap FROM stored_pit_stops WHERE lap IS NOT NULL),
laps AS (
  SELECT l.*, 1 + (SELECT count(*) FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
                   AND s.lap < l.lap) AS stint,
         NOT EXISTS (SELECT 1 FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id
                     AND s.lap IN (l.lap, l.lap - 1)) AS clean
  FROM stored_lap_times l WHERE l.race_id IN (SELECT race_id FROM stops)
)
SELECT race_id, driver_id, stint::INT AS stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       count(milliseconds) FILTER (WHERE clean) AS clean_laps, avg(milliseconds) FILTER (WHERE clean) AS mean_ms,
       min(milliseconds) FILTER (WHERE clean) AS best_ms
FROM laps GROUP BY race_id, driver_id, stint
"""
