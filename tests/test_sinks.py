"""Sinks on plain Parquet: partition replacement, keyed merges and table creation."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from paddock.sinks import tables as T

SCHEMA = "k BIGINT, race_id BIGINT, v STRING"


def _rows(df):
    return sorted(tuple(r) for r in df.select("k", "race_id", "v").collect())


def _files(path, race):
    return sorted(glob.glob(os.path.join(path, f"race_id={race}", "*.parquet")))


def test_replace_partitions_keeps_other_races_and_their_files(spark, scratch):
    path = f"{scratch}/t"
    T.replace_partitions(spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], SCHEMA), path, "race_id")
    before = _files(path, 2)
    T.replace_partitions(spark.createDataFrame([(3, 1, "c")], SCHEMA), path, "race_id")
    assert _rows(T.read_table(spark, path, SCHEMA)) == [(2, 2, "b"), (3, 1, "c")]
    assert _files(path, 2) == before


def test_empty_batch_changes_nothing(spark, scratch):
    path = f"{scratch}/t"
    T.replace_partitions(spark.createDataFrame([(1, 1, "a")], SCHEMA), path, "race_id")
    T.replace_partitions(spark.createDataFrame([], SCHEMA), path, "race_id")
    T.upsert(spark, spark.createDataFrame([], SCHEMA), path, ["k", "race_id"], "race_id")
    assert _rows(T.read_table(spark, path, SCHEMA)) == [(1, 1, "a")]


def test_upsert_replaces_matches_inserts_rest_never_deletes(spark, scratch):
    path = f"{scratch}/t"
    T.upsert(spark, spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], SCHEMA), path,
             ["k", "race_id"], "race_id")
    untouched = _files(path, 2)
    T.upsert(spark, spark.createDataFrame([(2, 1, "B"), (4, 1, "d")], SCHEMA), path, ["k", "race_id"], "race_id")
    assert _rows(T.read_table(spark, path, SCHEMA)) == [(1, 1, "a"), (2, 1, "B"), (3, 2, "c"), (4, 1, "d")]
    assert _files(path, 2) == untouched


def test_new_rows_leave_the_files_of_their_partition_alone(spark, scratch):
    """Only a row that takes the place of a stored one has its partition rewritten."""
    path = f"{scratch}/t"
    add = {"key": lambda rows: T.upsert(spark, rows, path, ["k", "race_id"], "race_id"),
           "group": lambda rows: T.replace_groups_within_partitions(spark, rows, path, "k", "race_id")}
    add["key"](spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], SCHEMA))
    first, second = _files(path, 1), _files(path, 2)
    add["key"](spark.createDataFrame([(3, 1, "c"), (2, 2, "B")], SCHEMA))
    add["group"](spark.createDataFrame([(4, 1, "d"), (4, 1, "d")], SCHEMA))
    assert set(first) < set(_files(path, 1)) and not set(second) & set(_files(path, 2))
    assert _rows(T.read_table(spark, path, SCHEMA)) == [(1, 1, "a"), (2, 2, "B"), (3, 1, "c"), (4, 1, "d"), (4, 1, "d")]


def test_rows_without_a_partition_take_the_place_of_stored_ones(spark, scratch):
    path = f"{scratch}/t"
    for value in ("a", "b"):
        T.replace_groups_within_partitions(
            spark, spark.createDataFrame([(1, None, value), (2, 2, value)], SCHEMA), path, "k", "race_id")
    assert {tuple(r) for r in T.read_table(spark, path, SCHEMA, ["k", "race_id", "v"]).collect()} == {
        (1, None, "b"), (2, 2, "b")}


def test_upsert_is_idempotent_on_replay(spark, scratch):
    path = f"{scratch}/t"
    batch = spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], SCHEMA)
    T.upsert(spark, batch, path, ["k", "race_id"], "race_id")
    T.upsert(spark, batch, path, ["k", "race_id"], "race_id")
    assert _rows(T.read_table(spark, path, SCHEMA)) == [(1, 1, "a"), (2, 2, "b")]


def test_upsert_requires_partition_in_key(spark, scratch):
    with pytest.raises(ValueError):
        T.upsert(spark, spark.createDataFrame([(1, 1, "a")], SCHEMA), f"{scratch}/t", ["k"], "race_id")


def test_merge_selected_stores_update_to_null(spark, scratch):
    path = f"{scratch}/s"
    schema = "k BIGINT, race_year INT, name STRING, v INT"
    T.merge_selected(spark, spark.createDataFrame([(1, 2020, "first", 5)], schema), path, ["k"], ["v"],
                     "race_year", clock="2024-01-01 00:00:00")
    T.merge_selected(spark, spark.createDataFrame([(1, 2020, "second", None), (2, 2021, "new", 7)], schema),
                     path, ["k"], ["v"], "race_year", clock="2024-01-02 00:00:00")
    rows = {r.k: r for r in spark.read.parquet(path).collect()}
    assert rows[1].name == "first" and rows[1].v is None
    assert str(rows[1].created_date) == "2024-01-01 00:00:00"
    assert str(rows[1].updated_date) == "2024-01-02 00:00:00"
    assert rows[2].updated_date is None


def test_create_table_as_refuses_existing_table(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sink_test LOCATION '{scratch}/db'")
    df = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    T.create_table_as(spark, df, "sink_test.ctas")
    with pytest.raises(AnalysisException):
        T.create_table_as(spark, spark.createDataFrame([(9, 9, "z")], SCHEMA), "sink_test.ctas")
    assert _rows(spark.table("sink_test.ctas")) == [(1, 1, "a")]
    spark.sql("DROP DATABASE sink_test CASCADE")


def test_typed_table_created_once(spark, scratch):
    T.create_typed_table(spark, "typed_test", "k BIGINT, v INT", f"{scratch}/typed")
    T.create_typed_table(spark, "typed_test", "k BIGINT, v INT", f"{scratch}/typed")
    assert spark.table("typed_test").dtypes == [("k", "bigint"), ("v", "int")]
    spark.sql("DROP TABLE typed_test")


def test_replace_equals_drop_then_append(spark, scratch, tmp_path):
    from golden import write_archive

    from paddock import runs
    archive = write_archive(spark, str(tmp_path / "a"))
    cols = [c for c in runs.RESULTS_COLUMNS if c != "ingestion_date"]
    a = runs.replace_results(spark, archive).select(*cols).collect()
    b = runs.drop_partitions_append(spark, archive).select(*cols).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_a_merge_broken_after_deleting_partitions_is_completed_later(spark, scratch, monkeypatch):
    """The next merge first restores what the broken one had staged."""
    path, key = f"{scratch}/t", ["k", "race_id"]
    T.upsert(spark, spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], SCHEMA), path, key, "race_id")
    second = spark.createDataFrame([(2, 1, "B"), (4, 1, "d")], SCHEMA)

    def stop_midway(rows, target, partition_by):
        for file in _files(target, 1):
            os.remove(file)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(T, "replace_partitions", stop_midway)
        with pytest.raises(RuntimeError):
            T.upsert(spark, second, path, key, "race_id")
    assert _rows(T.read_table(spark, path, SCHEMA)) == [(3, 2, "c")]
    T.upsert(spark, second, path, key, "race_id")
    expected = [(1, 1, "a"), (2, 1, "B"), (3, 2, "c"), (4, 1, "d")]
    assert _rows(T.read_table(spark, path, SCHEMA)) == expected
    T.finish_merge(spark, path)
    assert _rows(T.read_table(spark, path, SCHEMA)) == expected


def test_partitions_can_be_emptied(spark, scratch):
    path = f"{scratch}/t"
    T.replace_partitions(spark.createDataFrame([(1, 1, "a"), (2, None, "b"), (3, 3, "c")], SCHEMA), path, "race_id")
    T.empty_partitions(spark, spark.createDataFrame([], SCHEMA), path, "race_id", [1, None])
    assert _rows(T.read_table(spark, path, SCHEMA)) == [(3, 3, "c")]


def test_the_first_drop_is_stored_without_a_staged_copy(spark, scratch):
    from paddock.jobs.presentation import _stored_once

    path = f"{scratch}/t"
    for value in ("a", "b"):
        rows = spark.createDataFrame([(1, 1, value)], SCHEMA)
        drop = _stored_once(spark, rows, path, lambda r: T.upsert(spark, r, path, ["k", "race_id"], "race_id"))
        assert _rows(drop) == _rows(T.read_table(spark, path, SCHEMA)) == [(1, 1, value)]
        assert os.path.exists(f"{path}__staging/drop") == (value == "b")
    nothing = spark.createDataFrame([], SCHEMA)
    other = f"{scratch}/empty"
    assert _rows(_stored_once(spark, nothing, other, lambda r: T.replace_partitions(r, other, "race_id"))) == []
