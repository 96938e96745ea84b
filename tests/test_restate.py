"""Renamed and moved races, drivers, teams and circuits reach all stored tables."""

from __future__ import annotations

from paddock import runs
from paddock.jobs import presentation
from paddock.plans import marts
from paddock.sinks.tables import read_table

from golden import D1, write_archive


def test_query_restates_the_archive(spark, scratch):
    archive = write_archive(spark, f"{scratch}/archive", changes={(D1, "circuits", 1): {"location": "Oldtown"}})
    found = runs.restate_marts(spark, archive)
    assert found.columns == marts.RACE_RESULTS_COLUMNS
    assert [r.circuit_location for r in found.collect()] == ["Testville"] * 8
