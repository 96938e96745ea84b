"""Load jobs against the golden archive: modes, replays and quarantine."""

from __future__ import annotations

import glob
import os
import threading

import pytest

from paddock import runs
from paddock.datasets import DATASETS
from paddock.jobs import loads, presentation
from paddock.lake import Lake
from paddock.plans.cleaning import cleaned_schema
from paddock.plans.history import DropHistory
from paddock.session import side_by_side
from paddock.sinks.tables import read_table
from paddock.sources.drops import ArchiveDrops

from golden import D1, D2, write_archive

COLS = [c for c in DATASETS["results"].cleaned_columns] + ["file_date"]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_archive(spark, str(tmp_path_factory.mktemp("golden-loads")))


def _stored(spark, lake, name="results"):
    return read_table(spark, lake.processed(DATASETS[name].table), cleaned_schema(spark, name))


def _rows(df, cols=COLS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_load_equals_replay_and_replay_changes_only_load_time(spark, archive, scratch):
    lake, source = Lake(scratch), ArchiveDrops(spark, archive)
    loads.load_all(spark, lake, source, "test", "upsert", clock="2024-01-01 00:00:00")
    first = _stored(spark, lake).collect()
    assert _rows(_stored(spark, lake)) == _rows(DropHistory(spark, archive).stored_upsert("results"))
    loads.ingest_fact(spark, lake, source, "results", D2, "test", "upsert", clock="2024-02-01 00:00:00")
    again = _stored(spark, lake)
    assert _rows(again) == sorted(tuple(r[c] for c in COLS) for r in first)
    changed = again.where("ingestion_date = '2024-02-01 00:00:00'").select("result_id").collect()
    assert sorted(r.result_id for r in changed) == [7, 10]


def test_upsert_rejects_null_keys_on_first_load(spark, scratch, tmp_path):
    folder = str(tmp_path / "nullkeys")
    os.makedirs(folder)
    # Made-up pit stops of one drop: a NULL stop, a conflicting key, an identical repeat.
    rows = [(1, 1, None, 1, "t", "1.0", 1000, D1), (1, 1, "1", 2, "t", "1.0", 1000, D1),
            (1, 1, "1", 3, "t", "1.0", 1000, D1), (1, 2, "1", 4, "t", "1.0", 1000, D1),
            (1, 2, "1", 4, "t", "1.0", 1000, D1)]
    spark.createDataFrame(rows, DATASETS["pit_stops"].raw_schema + ", file_date STRING") \
        .write.parquet(f"{folder}/pit_stops.parquet")
    lake = Lake(scratch)
    loads.ingest_fact(spark, lake, ArchiveDrops(spark, folder), "pit_stops", D1, "test", "upsert")
    stored = _stored(spark, lake, "pit_stops")
    assert [(r.driver_id, r.lap) for r in stored.collect()] == [(2, 4)]
    rejected = read_table(spark, lake.quarantine("pitstops_cleaned"))
    assert sorted(r.reason for r in rejected.collect()) == ["conflict", "conflict", "null_key"]


def test_replace_load_keeps_untouched_race_files(spark, archive, scratch):
    lake, source = Lake(scratch), ArchiveDrops(spark, archive)
    loads.ingest_fact(spark, lake, source, "results", D1, "test", "replace")
    race1 = sorted(glob.glob(f"{lake.processed('results_cleaned')}/race_id=1/*.parquet"))
    loads.ingest_fact(spark, lake, source, "results", D2, "test", "replace")
    assert sorted(glob.glob(f"{lake.processed('results_cleaned')}/race_id=1/*.parquet")) == race1
    assert _rows(_stored(spark, lake)) == _rows(DropHistory(spark, archive).stored_replace("results"))


def test_loaded_tables_read_the_same_by_name_and_path(spark, archive, scratch):
    lake = Lake(scratch)
    loads.load_all(spark, lake, ArchiveDrops(spark, archive), "test", "replace")
    for ds in DATASETS.values():
        named, stored = spark.table(f"{lake.processed_db}.{ds.table}"), read_table(spark, lake.processed(ds.table))
        assert named.count() == stored.count() > 0
        assert named.exceptAll(stored.select(*named.columns)).isEmpty()


def test_full_load_keeps_every_row(spark, archive, scratch):
    lake = Lake(scratch)
    counts = {r.table_name: r.row_count
              for r in loads.load_full(spark, lake, ArchiveDrops(spark, archive), D1, "test").collect()}
    assert counts["results_cleaned"] == 9 and counts["drivers_cleaned"] == 4
    assert set(_stored(spark, lake).select("file_date").distinct().collect()[0]) == {D1}


@pytest.mark.parametrize("mode", ["upsert", "replace"])
def test_grouped_race_folders_give_the_same_rows(spark, archive, scratch, mode):
    lake, source = Lake(scratch, race_folder_width=2), ArchiveDrops(spark, archive)
    loads.load_all(spark, lake, source, "test", mode)
    h = DropHistory(spark, archive)
    expected = h.stored_upsert("results") if mode == "upsert" else h.stored_replace("results")
    assert _rows(_stored(spark, lake)) == _rows(expected)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{lake.processed('results_cleaned')}/race_folder=*"))
    assert folders == ["race_folder=0", "race_folder=2"]


@pytest.mark.parametrize("query", [
    runs.race_results_history, runs.race_results_replace_history, runs.drop_partitions_append, runs.restate_marts])
def test_runs_store_many_races_in_few_folders(spark, archive, query):
    stored = query(spark, archive)
    assert stored.select("race_id").distinct().count() > 1
    assert len({os.path.dirname(path) for path in stored.inputFiles()}) == 1


def test_steps_run_side_by_side(spark):
    """Each step waits for the others, so one after the other they would never end."""
    together = threading.Barrier(3, timeout=20)
    assert side_by_side(spark, [lambda i=i: (together.wait(), i)[1] for i in range(3)]) == [0, 1, 2]


def test_full_load_notes_delivered_races_without_parsing_the_delivery_again(spark, archive, scratch, monkeypatch):
    lake, read_from = Lake(scratch), []
    monkeypatch.setattr(loads, "record_delivery", lambda lake, name, date, batch: read_from.extend(batch.inputFiles()))
    loads.ingest_fact(spark, lake, ArchiveDrops(spark, archive), "results", D1, "test", "full")
    assert read_from and all(lake.processed("results_cleaned") in f for f in read_from)
