"""Reference SQL for the stored tables that the keyed loads leave behind.

DuckDB dialect, over the raw tables registered under their own names. Tests
use it to check the Spark plans of :mod:`paddock.plans.history`.
"""

# Each common table expression is named for the table it computes.
_RESULTS_VALUES = (
    "resultId AS result_id, raceId AS race_id, driverId AS driver_id, "
    "constructorId AS constructor_id, number, grid, position, positionText AS position_text, "
    "positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, "
    "rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, file_date"
)


def _keyed_fact_sql(name: str, values: str, required: str, key: str) -> str:
    return f"""
null_{name} AS (
  SELECT DISTINCT {values} FROM {name} WHERE NOT ({required})
),
keyed_{name} AS (
  SELECT DISTINCT {values} FROM {name} WHERE {required}
),
conflict_{name} AS (
  SELECT * FROM keyed_{name}
  QUALIFY count(*) OVER (PARTITION BY file_date, {key}) > 1
),
accepted_{name} AS (
  SELECT * FROM keyed_{name}
  QUALIFY count(*) OVER (PARTITION BY file_date, {key}) = 1
),
stored_{name} AS (
  SELECT * FROM accepted_{name}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_date DESC) = 1
),"""


STORED_TABLES_SQL = (
    "WITH\n"
    f"""null_results AS (
  SELECT DISTINCT {_RESULTS_VALUES} FROM results
  WHERE resultId IS NULL OR raceId IS NULL OR driverId IS NULL
),
keyed_results AS (
  SELECT DISTINCT {_RESULTS_VALUES} FROM results
  WHERE resultId IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL
),
marked_results AS (
  SELECT *, min(result_id) OVER (PARTITION BY file_date, race_id, driver_id) AS min_id
  FROM keyed_results
),
pair_winners AS (
  SELECT * EXCLUDE (min_id, at_min) FROM (
    SELECT *, count(*) FILTER (WHERE result_id = min_id)
                OVER (PARTITION BY file_date, race_id, driver_id) AS at_min
    FROM marked_results)
  WHERE at_min = 1 AND result_id = min_id
),
accepted_results AS (
  SELECT * FROM pair_winners
  QUALIFY count(*) OVER (PARTITION BY file_date, result_id, race_id) = 1
),
conflict_results AS (
  SELECT * EXCLUDE (min_id, at_min) FROM (
    SELECT *, count(*) FILTER (WHERE result_id = min_id)
                OVER (PARTITION BY file_date, race_id, driver_id) AS at_min
    FROM marked_results)
  WHERE at_min > 1
  UNION ALL
  SELECT * FROM pair_winners
  QUALIFY count(*) OVER (PARTITION BY file_date, result_id, race_id) > 1
),
stored_results AS (
  SELECT * FROM accepted_results
  QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1
),"""
    + _keyed_fact_sql(
        "pit_stops",
        "raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date",
        "raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL",
        "race_id, driver_id, stop",
    )
    + _keyed_fact_sql(
        "lap_times",
        "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date",
        "raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL",
        "race_id, driver_id, lap",
    )
    + _keyed_fact_sql(
        "qualifying",
        "qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, "
        "constructorId AS constructor_id, number, position, q1, q2, q3, file_date",
        "qualifyId IS NOT NULL AND raceId IS NOT NULL",
        "qualify_id, race_id",
    )
    + """
drop_races AS (
  SELECT DISTINCT ON (file_date, raceId) file_date, raceId AS race_id, year AS race_year,
         round, name AS race_name, circuitId AS circuit_id, date AS race_day
  FROM races
),
drop_circuits AS (
  SELECT DISTINCT ON (file_date, circuitId) file_date, circuitId AS circuit_id,
         location AS circuit_location
  FROM circuits
),
drop_drivers AS (
  SELECT DISTINCT ON (file_date, driverId) file_date, driverId AS driver_id,
         name.forename || ' ' || name.surname AS driver_name, number AS driver_number,
         nationality AS driver_nationality
  FROM drivers
),
drop_constructors AS (
  SELECT DISTINCT ON (file_date, constructorId) file_date, constructorId AS constructor_id,
         name AS team
  FROM constructors
),
newest_races AS (SELECT * FROM drop_races WHERE file_date = (SELECT max(file_date) FROM races)),
newest_drivers AS (SELECT * FROM drop_drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
newest_constructors AS (
  SELECT * FROM drop_constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
),
scored AS (
  SELECT r.race_year, c.team AS team_name, d.driver_name, s.position, s.points,
         11 - s.position AS calculated_points
  FROM stored_results s
  JOIN newest_drivers d ON s.driver_id = d.driver_id
  JOIN newest_constructors c ON s.constructor_id = c.constructor_id
  JOIN newest_races r ON s.race_id = r.race_id
  WHERE s.position <= 10
),
race_results_by_drop AS (
  SELECT a.race_id, r.race_year, r.race_name, ci.circuit_location, a.driver_id, d.driver_name,
         d.driver_number, d.driver_nationality, c.team, a.grid, a.fastest_lap,
         a.time AS race_time, a.points, a.position, a.file_date
  FROM accepted_results a
  JOIN drop_races r ON a.file_date = r.file_date AND a.race_id = r.race_id
  JOIN drop_circuits ci ON r.file_date = ci.file_date AND r.circuit_id = ci.circuit_id
  JOIN drop_drivers d ON a.file_date = d.file_date AND a.driver_id = d.driver_id
  JOIN drop_constructors c ON a.file_date = c.file_date AND a.constructor_id = c.constructor_id
),
race_results_history AS (
  SELECT * FROM race_results_by_drop
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1
),
scored_sources AS (
  SELECT DISTINCT a.driver_id, a.race_id
  FROM accepted_results a
  JOIN drop_drivers d ON a.file_date = d.file_date AND a.driver_id = d.driver_id
  JOIN drop_constructors c ON a.file_date = c.file_date AND a.constructor_id = c.constructor_id
  JOIN drop_races r ON a.file_date = r.file_date AND a.race_id = r.race_id
  WHERE a.position <= 10
),
newest_raw_counts AS (
  SELECT 'circuits_cleaned' AS table_name, count(*) AS row_count FROM circuits
  WHERE file_date = (SELECT max(file_date) FROM results)
  UNION ALL SELECT 'races_cleaned', count(*) FROM races
  WHERE file_date = (SELECT max(file_date) FROM results)
  UNION ALL SELECT 'constructors_cleaned', count(*) FROM constructors
  WHERE file_date = (SELECT max(file_date) FROM results)
  UNION ALL SELECT 'drivers_cleaned', count(*) FROM drivers
  WHERE file_date = (SELECT max(file_date) FROM results)
),
upsert_counts AS (
  SELECT table_name, row_count FROM newest_raw_counts
  UNION ALL SELECT 'results_cleaned', count(*) FROM stored_results
  UNION ALL SELECT 'pitstops_cleaned', count(*) FROM stored_pit_stops
  UNION ALL SELECT 'lap_times_cleaned', count(*) FROM stored_lap_times
  UNION ALL SELECT 'qualifying_cleaned', count(*) FROM stored_qualifying
),
rejected_counts AS (
  SELECT 'results_cleaned' AS table_name,
         (SELECT count(*) FROM null_results) + (SELECT count(*) FROM conflict_results) AS rejected_rows
  UNION ALL SELECT 'pitstops_cleaned',
         (SELECT count(*) FROM null_pit_stops) + (SELECT count(*) FROM conflict_pit_stops)
  UNION ALL SELECT 'lap_times_cleaned',
         (SELECT count(*) FROM null_lap_times) + (SELECT count(*) FROM conflict_lap_times)
  UNION ALL SELECT 'qualifying_cleaned',
         (SELECT count(*) FROM null_qualifying) + (SELECT count(*) FROM conflict_qualifying)
)
"""
)
