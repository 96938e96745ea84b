"""Strengths of drivers against a dense fit over made-up races."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paddock.plans.insights import teammate_head_to_head
from paddock.plans.strength import driver_strength


def dense_fit(ahead: Counter, drivers: set[int]) -> dict[int, float]:
    """Repeat the likelihood's own equation for each driver until nothing moves."""
    level = dict.fromkeys(drivers, 1.0)
    for _ in range(3000):
        level = {d: (1 + sum(ahead[d, t] for t in drivers)) / (2 / (level[d] + 1) + sum(
            (ahead[d, t] + ahead[t, d]) / (level[d] + level[t]) for t in drivers)) for d in drivers}
    return level


def test_strengths_equal_a_dense_fit(spark):
    """One driver wins nearly always, one never meets a teammate who finishes."""
    pick = random.Random(5)
    rows, ahead = [], Counter()
    for race in range(160):
        a, b = pick.sample(range(8), 2)
        first, second = sorted((a, b), key=lambda d: pick.random() * (d + 1) ** 2, reverse=True)
        rows += [(race, 2000 + race % 3, "red", first, 1), (race, 2000 + race % 3, "red", second, pick.choice([2, None]))]
        ahead[first, second] += 1
    rows += [(500, 2001, "blue", 20, None), (500, 2001, "blue", 21, None), (500, 2001, None, 22, 3), (500, 2001, "green", 23, 4)]
    history = spark.createDataFrame(rows, "race_id long, race_year int, team string, driver_id long, position int")
    found = {r.driver_id: r for r in driver_strength(teammate_head_to_head(history)).collect()}
    expected = dense_fit(ahead, {*range(8), 20, 21})
    assert found.keys() == expected.keys()
    for d, r in found.items():
        assert (r.ahead, r.behind) == (sum(ahead[d, t] for t in range(8)), sum(ahead[t, d] for t in range(8)))
        assert r.strength == pytest.approx(expected[d], rel=0.01)


def test_no_teammates_no_strengths(spark):
    none = spark.createDataFrame([], "driver_id long, teammate_id long, ahead long")
    assert driver_strength(none).collect() == []
