"""Report jobs over an archive folder: one function per report, ``(spark, archive_dir)``.

``archive_dir`` holds the raw datasets as Parquet tables with ``file_date``
(see :mod:`paddock.sources.archive`). Each function returns a lazy DataFrame
over the whole archive; nothing is collected. Stored-table inputs ("results
after the last drop") come from :class:`paddock.plans.history.DropHistory`,
which computes the same rows the keyed loads store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .datasets import DATASETS, FACTS
from .plans import analyses, checks, comparisons, insights, marts, race_course, strength
from .plans.history import DropHistory


def _h(spark: SparkSession, archive_dir: str) -> DropHistory:
    return DropHistory(spark, archive_dir)


# dominance analyses ------------------------------------------------------
def dominant_drivers(spark, archive_dir, min_races: int = 50) -> DataFrame:
    return analyses.dominant_drivers(_h(spark, archive_dir).scored_results(), min_races)


def dominant_drivers_era(spark, archive_dir, first_year: int = 2005, last_year: int = 2020,
                         min_races: int = 50) -> DataFrame:
    scored = _h(spark, archive_dir).scored_results()
    return analyses.dominant_drivers_era(scored, first_year, last_year, min_races)


def dominant_teams(spark, archive_dir, min_races: int = 100) -> DataFrame:
    return analyses.dominant_teams(_h(spark, archive_dir).scored_results(), min_races)


def dominant_teams_era(spark, archive_dir, eras=analyses.DEFAULT_TEAM_ERAS,
                       min_races: int = 100) -> DataFrame:
    return analyses.dominant_teams_era(_h(spark, archive_dir).scored_results(), eras, min_races)


def ranked_drivers(spark, archive_dir, min_races: int = 50) -> DataFrame:
    return analyses.ranked_drivers(_h(spark, archive_dir).scored_results(), min_races)


def ranked_teams(spark, archive_dir, min_races: int = 100) -> DataFrame:
    return analyses.ranked_teams(_h(spark, archive_dir).scored_results(), min_races)


def top_drivers_by_year(spark, archive_dir, min_races: int = 50, k: int = 10) -> DataFrame:
    return analyses.top_drivers_by_year(_h(spark, archive_dir).scored_results(), min_races, k)


def top_teams_by_year(spark, archive_dir, min_races: int = 100, k: int = 5) -> DataFrame:
    return analyses.top_teams_by_year(_h(spark, archive_dir).scored_results(), min_races, k)


# marts -------------------------------------------------------------------
def race_results(spark, archive_dir, file_date: str = "2021-04-18") -> DataFrame:
    """Wide rows of one drop: its accepted results with its own dimension snapshots."""
    h = _h(spark, archive_dir)
    batch = h.accepted("results").where(F.col("file_date") == F.lit(file_date))
    return marts.race_results(
        batch, h.drop_snapshot("races", file_date), h.drop_snapshot("circuits", file_date),
        h.drop_snapshot("drivers", file_date), h.drop_snapshot("constructors", file_date),
    )


def driver_standings(spark, archive_dir) -> DataFrame:
    history = _h(spark, archive_dir).race_results_history()
    return marts.presentation_order(marts.driver_standings(history))


def driver_team_standings(spark, archive_dir) -> DataFrame:
    return marts.driver_team_standings(_h(spark, archive_dir).race_results_history())


def constructor_standings(spark, archive_dir) -> DataFrame:
    history = _h(spark, archive_dir).race_results_history()
    return marts.presentation_order(marts.constructor_standings(history))


def scored_results(spark, archive_dir) -> DataFrame:
    return _h(spark, archive_dir).scored_results()


# checks ------------------------------------------------------------------
def partition_counts(spark, archive_dir) -> DataFrame:
    """Rows per race in the cleaned results as the keyed loads leave them."""
    return checks.partition_counts(_h(spark, archive_dir).stored_upsert("results"), "race_id")


def duplicate_keys(spark, archive_dir) -> DataFrame:
    return checks.duplicate_result_keys(_h(spark, archive_dir).raw("results"))


def duplicate_rows(spark, archive_dir) -> DataFrame:
    return checks.duplicate_result_rows(_h(spark, archive_dir).raw("results"))


def batch_reconciliation(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return checks.batch_reconciliation(h.raw("results"), h.accepted("results"),
                                       DATASETS["results"].merge_key)


def orphan_results(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return checks.orphan_results(
        h.stored_upsert("results"), h.newest_snapshot("drivers"),
        h.newest_snapshot("constructors"), h.newest_snapshot("races"),
    )


def lap_count_reconciliation(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return checks.lap_count_reconciliation(h.stored_upsert("results"), h.stored_upsert("lap_times"))


def describe_columns(spark, archive_dir, columns=("lap", "position", "milliseconds")) -> DataFrame:
    return checks.describe_columns(_h(spark, archive_dir).raw("lap_times"), columns)


def first_n(spark, archive_dir, n: int = 10) -> DataFrame:
    stored = _h(spark, archive_dir).stored_upsert("results")
    return checks.first_n(stored, ["race_id", "result_id"], n)


def namesake_drivers(spark, archive_dir, file_date: str = "2021-04-18") -> DataFrame:
    return checks.namesake_drivers(_h(spark, archive_dir).drop_snapshot("drivers", file_date))


def dimension_changes(spark, archive_dir, old_date: str = "2021-03-21",
                      new_date: str = "2021-04-18") -> DataFrame:
    h = _h(spark, archive_dir)
    return checks.dimension_changes(h.drop_snapshot("drivers", old_date),
                                    h.drop_snapshot("drivers", new_date))


def late_results(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    races = h.raw("races")
    newest = races.where(F.col("file_date") == races.select(F.max("file_date")).scalar())
    return checks.late_results(h.raw("results"), newest)


def quarantined_rows(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    parts = [checks.quarantine_summary(h.rejected(name), name) for name in FACTS]
    return reduce(DataFrame.unionByName, parts)


# insights ----------------------------------------------------------------
def pit_stop_summary(spark, archive_dir) -> DataFrame:
    return insights.pit_stop_summary(_h(spark, archive_dir).stored_upsert("pit_stops"))


def fastest_pit_stops_by_season(spark, archive_dir, k: int = 3) -> DataFrame:
    h = _h(spark, archive_dir)
    return insights.fastest_pit_stops_by_season(h.stored_upsert("pit_stops"), h.newest_snapshot("races"), k)


def fastest_laps_by_race(spark, archive_dir) -> DataFrame:
    return insights.fastest_laps_by_race(_h(spark, archive_dir).stored_upsert("lap_times"))


def laps_led(spark, archive_dir) -> DataFrame:
    return insights.laps_led(_h(spark, archive_dir).stored_upsert("lap_times"))


def lap_time_consistency(spark, archive_dir) -> DataFrame:
    return insights.lap_time_consistency(_h(spark, archive_dir).stored_upsert("lap_times"))


def qualifying_vs_result(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return insights.qualifying_vs_result(h.stored_upsert("qualifying"), h.stored_upsert("results"))


def driver_career_summary(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return insights.driver_career_summary(h.stored_upsert("results"), h.newest_snapshot("races"))


def circuit_winners(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return insights.circuit_winners(h.stored_upsert("results"), h.newest_snapshot("races"))


def grid_win_rate(spark, archive_dir) -> DataFrame:
    return insights.grid_win_rate(_h(spark, archive_dir).stored_upsert("results"))


def retirement_rate_by_team(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return insights.retirement_rate_by_team(h.stored_upsert("results"), h.newest_snapshot("races"))


def nationality_points_by_season(spark, archive_dir) -> DataFrame:
    return insights.nationality_points_by_season(_h(spark, archive_dir).race_results_history())


def season_champions(spark, archive_dir) -> DataFrame:
    history = _h(spark, archive_dir).race_results_history()
    return insights.season_champions(marts.driver_standings(history))


def constructor_champions(spark, archive_dir) -> DataFrame:
    history = _h(spark, archive_dir).race_results_history()
    return insights.constructor_champions(marts.constructor_standings(history))


def teammate_head_to_head(spark, archive_dir) -> DataFrame:
    return insights.teammate_head_to_head(_h(spark, archive_dir).race_results_history())


def driver_strength_by_teammates(spark, archive_dir) -> DataFrame:
    """Drivers of all eras rated apart from their cars."""
    return strength.driver_strength(teammate_head_to_head(spark, archive_dir))


def pole_positions(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return insights.pole_positions(h.stored_upsert("qualifying"), h.newest_snapshot("races"))


def season_points_progression(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return insights.season_points_progression(h.race_results_history(), h.newest_snapshot("races"))


def lap_time_quantiles(spark, archive_dir) -> DataFrame:
    return insights.lap_time_quantiles(_h(spark, archive_dir).stored_upsert("lap_times"))


def distinct_drivers_per_season_approx(spark, archive_dir) -> DataFrame:
    return insights.distinct_drivers_per_season_approx(_h(spark, archive_dir).race_results_history())


# the course of races, and comparisons of table states --------------------------
def race_gaps_by_lap(spark, archive_dir) -> DataFrame:
    return race_course.race_gaps_by_lap(_h(spark, archive_dir).stored_upsert("lap_times"))


def stint_pace(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return race_course.stint_pace(h.stored_upsert("lap_times"), h.stored_upsert("pit_stops"))


def standings_changes_by_drop(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    first = h.raw("results").select(F.min("file_date")).scalar()
    return comparisons.standings_changes_by_drop(h.race_results_by_drop(), first)


def load_mode_differences(spark, archive_dir) -> DataFrame:
    h = _h(spark, archive_dir)
    return comparisons.load_mode_differences(
        {DATASETS[n].table: (h.stored_replace(n), h.stored_upsert(n)) for n in FACTS})
