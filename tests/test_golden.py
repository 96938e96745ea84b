"""The golden two-drop example: upsert and replace semantics end to end."""

from __future__ import annotations

import pytest

from paddock import reports, runs
from paddock.plans import analyses, marts
from paddock.plans.history import DropHistory

from golden import D1, write_archive


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_archive(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def archive_drop1(spark, tmp_path_factory):
    return write_archive(spark, str(tmp_path_factory.mktemp("golden1")), drops=(D1,))


def _standings(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaned_counts(spark, archive, archive_drop1):
    assert DropHistory(spark, archive_drop1).stored_upsert("results").count() == 8
    assert DropHistory(spark, archive).stored_upsert("results").count() == 9
    replaced = DropHistory(spark, archive).stored_replace("results")
    assert replaced.count() == 6
    assert [r.result_id for r in replaced.where("race_id = 2").collect()] == [7]


def test_wide_and_scored_counts(spark, archive, archive_drop1):
    assert DropHistory(spark, archive_drop1).race_results_history().count() == 7
    assert DropHistory(spark, archive).race_results_history().count() == 8
    assert DropHistory(spark, archive).race_results_replace_history().count() == 6
    assert reports.scored_results(spark, archive_drop1).count() == 5
    assert reports.scored_results(spark, archive).count() == 6


def test_driver_standings_upsert(spark, archive, archive_drop1):
    cols = ["race_year", "driver_name", "total_points", "wins", "rankings"]
    one = _standings(marts.driver_standings(DropHistory(spark, archive_drop1).race_results_history()), cols)
    assert one == sorted([
        (2020, "Ada Test", 43.0, 1, 1), (2020, "Bo Test", 43.0, 1, 1),
        (2020, "Cy Test", 1.5, 0, 3), (2020, "Di Test", 0.0, 0, 4),
    ])
    both = _standings(marts.driver_standings(DropHistory(spark, archive).race_results_history()), cols)
    assert both == sorted([
        (2020, "Ada Test", 43.0, 1, 1), (2020, "Bo Test", 43.0, 1, 1),
        (2020, "Cy Test", 2.0, 0, 3), (2020, "Di Test", 0.0, 0, 4), (2021, "Ada Test", 25.0, 1, 1),
    ])


def test_team_standings(spark, archive):
    cols = ["race_year", "team", "total_points", "wins", "rankings"]
    got = _standings(marts.constructor_standings(DropHistory(spark, archive).race_results_history()), cols)
    assert got == sorted([(2020, "Red", 45.0, 1, 1), (2020, "Blue", 43.0, 1, 2), (2021, "Red", 25.0, 1, 1)])


def test_replace_mode_driver_team_standings(spark, archive):
    cols = ["race_year", "driver_name", "team", "total_points", "wins", "rankings"]
    history = DropHistory(spark, archive).race_results_replace_history()
    got = _standings(marts.driver_team_standings(history).where("race_year = 2020"), cols)
    assert got == sorted([
        (2020, "Ada Test", "Red", 25.0, 1, 1), (2020, "Bo Test", "Blue", 18.0, 0, 2),
        (2020, "Cy Test", "Red", 2.0, 0, 3), (2020, "Cy Test", "Blue", 0.0, 0, 4),
        (2020, "Di Test", "Red", 0.0, 0, 4),
    ])


def test_dominance_threshold_one(spark, archive):
    got = _standings(analyses.dominant_drivers(reports.scored_results(spark, archive), 1),
                     ["driver_name", "total_races", "total_points"])
    assert got == sorted([("Ada Test", 3, 29), ("Bo Test", 2, 19), ("Cy Test", 1, 2)])


def test_stateful_history_equals_replay(spark, archive):
    cols = [c for c in marts.RACE_RESULTS_COLUMNS if c != "created_date"]
    stored = runs.race_results_history(spark, archive).select(*cols).collect()
    replay = DropHistory(spark, archive).race_results_history().select(*cols).collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, replay))


def test_incremental_standings_equal_full_recompute(spark, archive):
    stored = runs.refresh_standings(spark, archive).collect()
    full = marts.driver_standings(DropHistory(spark, archive).race_results_history())
    assert sorted(map(tuple, stored)) == sorted(map(tuple, full.select(*runs.STANDINGS_COLUMNS).collect()))


def test_scored_merge_updates_only_known_rows(spark, archive):
    rows = {(r.driver_id, r.race_id): r for r in runs.refresh_scored_results(spark, archive).collect()}
    assert len(rows) == 6
    cy = rows[(3, 2)]
    assert (cy.position, cy.points, cy.calculated_points) == (9, 2, 2)
    assert [k for k, r in rows.items() if r.updated_date is not None] == [(3, 2)]


def test_scored_merge_truncates_half_points(spark, archive_drop1):
    rows = {(r.driver_id, r.race_id): r for r in runs.refresh_scored_results(spark, archive_drop1).collect()}
    assert rows[(3, 2)].points == 1


def test_scored_merge_equals_replay(spark, archive):
    cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
            "calculated_points"]
    stored = runs.refresh_scored_results(spark, archive)
    got = sorted(tuple(r[c] for c in cols) + (r.updated_date is not None,) for r in stored.collect())
    replay = DropHistory(spark, archive).scored_table().collect()
    assert got == sorted(tuple(r[c] for c in cols) + (r.updated,) for r in replay)


def test_catalog_read_equals_path_read(spark, archive):
    df = runs.catalog_table_read(spark, archive, "2021-03-28")
    assert df.count() == 4 and "name" in df.columns
    assert spark.catalog.currentDatabase() == "default"
