"""Physical plans: pruning reaches the scan; no Python UDF or Cartesian product."""

from __future__ import annotations

import pytest

from paddock import reports
from paddock.plans import analyses
from paddock.sinks.tables import read_table, replace_partitions
from paddock.sources.archive import read_archived_drop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["ranked_drivers", "top_drivers_by_year", "dominant_teams_era", "driver_standings",
           "quarantined_rows", "late_results", "teammate_head_to_head", "lap_time_quantiles",
           "batch_reconciliation", "dimension_changes"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_drop_filter_pushed_to_scan(spark, sf0001):
    df = read_archived_drop(spark, sf0001, "results", "2021-03-28").select("resultId")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan
    assert "ReadSchema: struct<resultId:bigint,file_date:string>" in plan


def test_season_filter_prunes_partitions(spark, scratch):
    path = f"{scratch}/standings"
    df = spark.createDataFrame([(2019, "a"), (2020, "b")], "race_year INT, driver_name STRING")
    replace_partitions(df, path, "race_year")
    sliced = analyses.season_slice(read_table(spark, path, "driver_name STRING, race_year INT"), 2020)
    plan = _plan(sliced)
    assert "PartitionFilters: [isnotnull(race_year" in plan and "(race_year" in plan
    assert [r.driver_name for r in sliced.collect()] == ["b"]


def test_validation_reads_its_batch_once(spark, scratch):
    from paddock.operators.keyed import mark_keyed_batch

    path = f"{scratch}/batch"
    spark.createDataFrame([("d", 1, 7, "a"), ("d", 1, None, "b")], "file_date STRING, k BIGINT, p BIGINT, v STRING") \
        .write.parquet(path)
    marked = mark_keyed_batch(spark.read.parquet(path), ("k", "p"), ("k", "p"))
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1
    assert {(r.v, r.reason) for r in marked.collect()} == {("a", None), ("b", "null_key")}


def test_freeing_a_folder_needs_no_python_on_the_executors(spark):
    from paddock.sinks.tables import no_rows

    plan = no_rows(spark, "k BIGINT")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("LocalRelation <empty>")
