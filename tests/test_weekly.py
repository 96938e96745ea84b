"""The weekly run: seasons that lose races, empty deliveries and reported counts."""

from __future__ import annotations

import logging

import pytest

from paddock import runs
from paddock.datasets import DATASETS
from paddock.jobs import loads, presentation
from paddock.lake import Lake
from paddock.sources.drops import ArchiveDrops

from golden import D1, write_archive


def rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("mode", ["full", "replace", "upsert"])
def test_a_delivery_without_qualifying_loads(spark, scratch, mode):
    archive = write_archive(spark, f"{scratch}/archive", drops=(D1,))
    spark.createDataFrame([], f"{DATASETS['qualifying'].raw_schema}, file_date STRING").write.mode("overwrite").parquet(
        f"{archive}/qualifying.parquet")
    lake, source = Lake(f"{scratch}/lake"), ArchiveDrops(spark, archive)
    counts = loads.load_full(spark, lake, source, D1, "test") if mode == "full" else loads.load_all(
        spark, lake, source, "test", mode)
    found = {r.table_name: r.row_count for r in counts.collect()}
    assert found["qualifying_cleaned"] == 0 and found["circuits_cleaned"] == 1
    assert spark.table(f"{lake.processed_db}.qualifying_cleaned").isEmpty()


def test_counts_of_merged_scores_are_reported(spark, scratch, caplog):
    archive = write_archive(spark, f"{scratch}/archive")
    with caplog.at_level(logging.INFO, "paddock"):
        runs.refresh_scored_results(spark, archive)
    assert [r.getMessage() for r in caplog.records] == [
        "scored results: 5 rows merged, 5 stored", "scored results: 2 rows merged, 6 stored"]


def test_default_classification_is_the_last_race_of_its_season(spark, scratch):
    archive = write_archive(spark, f"{scratch}/archive")
    assert [(r.race_id, r.driver_id) for r in runs.race_classification(spark, archive).collect()] == [
        (2, 2), (2, 1), (2, 3)]
    assert runs.race_classification(spark, archive, 1999).isEmpty()
