"""Standings before and after each delivery, against standings computed anew for each state."""

from __future__ import annotations

import os

import pytest
from compare import data_root

from paddock import reports
from paddock.plans import marts
from paddock.plans.history import DropHistory
from paddock.sources.archive import drop_dates


class Until(DropHistory):
    """The history up to one delivery."""

    def __init__(self, spark, archive_dir, last):
        super().__init__(spark, archive_dir)
        self.last = last

    def raw(self, name):
        return super().raw(name).where(f"file_date <= '{self.last}'")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changes_equal_states_computed_anew(spark, tables):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    states, expected = [], []
    dates = drop_dates(spark.read.parquet(f"{folder}/results.parquet"))
    for d in dates:
        rows = marts.driver_standings(Until(spark, folder, d).race_results_history()).collect()
        states.append({tuple(r[:3]): (None if r.total_points is None else round(r.total_points, 4), r.wins, r.rankings)
                       for r in rows})
    for d, old, new in zip(dates[1:], states, states[1:]):
        for key in old.keys() | new.keys():
            before, after = old.get(key, (None,) * 3), new.get(key, (None,) * 3)
            if before != after:
                expected.append((d, *key, *(x for pair in zip(before, after) for x in pair)))
    found = [tuple(round(x, 4) if isinstance(x, float) else x for x in r)
             for r in reports.standings_changes_by_drop(spark, folder).collect()]
    assert expected and sorted(found, key=str) == sorted(expected, key=str)
