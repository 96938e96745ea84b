"""Versions of dimensions against brute force over made-up snapshots."""

from __future__ import annotations

import random

import pytest

from paddock.datasets import DATASETS, DIMENSIONS
from paddock.jobs.versions import add_snapshot, stored_versions, version_schema
from paddock.lake import Lake

DATES = ["2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11"]


class MadeUpSnapshots:
    """Invented teams by delivery; an id may change, vanish, return or be sent twice."""

    def __init__(self, spark, seed: int):
        pick = random.Random(seed)
        self.spark = spark
        self.teams = {d: {i: (f"ref{i}", pick.choice(["Red", "red", "Red ", None]), pick.choice(["A", None]))
                          for i in range(25) if pick.random() < 0.8} for d in DATES}

    def read(self, name: str, file_date: str):
        rows = [(i, *values, f"page/{file_date}") for i, values in self.teams[file_date].items()]
        return self.spark.createDataFrame(rows + rows[:3], DATASETS[name].raw_schema)


def expected(teams: dict) -> list[tuple]:
    found = []
    for i in range(25):
        for k, d in enumerate(DATES):
            now, before = teams[d].get(i), teams[DATES[k - 1]].get(i) if k else None
            if now and now != before:
                until = next((e for e in DATES[k + 1:] if teams[e].get(i) != now), None)
                found.append((i, now[1], d, until))
    return sorted(found, key=str)


def test_versions_equal_brute_force(spark, scratch):
    """The newest delivery comes twice, first with other contents; its second form counts."""
    lake, source, wrong = Lake(scratch), MadeUpSnapshots(spark, 1), MadeUpSnapshots(spark, 2)
    for d in DATES[:-1]:
        add_snapshot(spark, lake, source, "constructors", d)
    add_snapshot(spark, lake, wrong, "constructors", DATES[-1])
    for name in set(DIMENSIONS) - {"constructors"}:
        spark.createDataFrame([], version_schema(name)).write.parquet(lake.versions(DATASETS[name].table))
    for _ in range(2):
        add_snapshot(spark, lake, source, "constructors", DATES[-1])
        found = [tuple(r)[1:] for r in stored_versions(spark, lake).where("dimension = 'constructors'").collect()]
        assert sorted(found, key=str) == expected(source.teams)
    with pytest.raises(ValueError):
        add_snapshot(spark, lake, source, "constructors", DATES[0])


def test_a_delivery_that_undoes_all_changes_leaves_nothing_closed(spark, scratch):
    lake, source, wrong = Lake(scratch), MadeUpSnapshots(spark, 3), MadeUpSnapshots(spark, 4)
    source.teams[DATES[1]] = source.teams[DATES[0]]
    add_snapshot(spark, lake, source, "constructors", DATES[0])
    add_snapshot(spark, lake, wrong, "constructors", DATES[1])
    add_snapshot(spark, lake, source, "constructors", DATES[1])
    stored = spark.read.schema(version_schema("constructors")).parquet(lake.versions("constructors_cleaned"))
    assert stored.count() == len(source.teams[DATES[0]])
    assert stored.where("valid_to is not null or valid_from > '2021-03-21'").isEmpty()
