"""Keyed quarantine, latest-per-key and ranking, checked against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators.keyed import dedupe_by_key, latest_per_key, validate_keyed_batch
from paddock.operators.ranking import rank_global, top_k_with_ties

SCHEMA = "file_date STRING, result_id BIGINT, race_id BIGINT, driver_id BIGINT, position INT"


def _brute_results(rows):
    """Lowest id per (drop, race, driver); a tie of differing rows rejects the pair."""
    accepted, rejected = [], []
    nulls = {r for r in rows if None in r[1:4]}
    rejected += [(r, "null_key") for r in nulls]
    groups = defaultdict(set)
    for r in rows:
        if r not in nulls:
            groups[(r[0], r[2], r[3])].add(r)
    winners = []
    for rs in groups.values():
        low = min(r[1] for r in rs)
        at_low = [r for r in rs if r[1] == low]
        if len(at_low) > 1:
            rejected += [(r, "conflict") for r in rs]
        else:
            winners.append(at_low[0])
    per_key = Counter((r[0], r[1], r[2]) for r in winners)
    for r in winners:
        if per_key[(r[0], r[1], r[2])] > 1:
            rejected.append((r, "conflict"))
        else:
            accepted.append(r)
    return sorted(accepted), sorted(rejected, key=str)


small = st.integers(min_value=1, max_value=3)
row = st.tuples(st.sampled_from(["d1", "d2"]), st.one_of(st.none(), small), small,
                st.one_of(st.none(), small), st.one_of(st.none(), small))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=12))
def test_results_quarantine_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    acc, rej = validate_keyed_batch(df, ("result_id", "race_id", "driver_id"), ("result_id", "race_id"),
                                    ("race_id", "driver_id"))
    exp_acc, exp_rej = _brute_results(rows)
    assert sorted(tuple(r) for r in acc.collect()) == exp_acc
    got_rej = [(tuple(r)[:5], r.reason) for r in rej.collect()]
    assert sorted(got_rej, key=str) == sorted(exp_rej, key=str)


def test_conflicting_key_rejected_whole_identical_once(spark):
    schema = "file_date STRING, race_id BIGINT, driver_id BIGINT, lap INT, ms INT"
    df = spark.createDataFrame([("d", 1, 1, 1, 10), ("d", 1, 1, 1, 10), ("d", 1, 1, 2, 10),
                                ("d", 1, 1, 2, 11), ("d", 1, None, 3, 1)], schema)
    acc, rej = validate_keyed_batch(df, ("race_id", "driver_id", "lap"), ("race_id", "driver_id", "lap"))
    assert [tuple(r) for r in acc.collect()] == [("d", 1, 1, 1, 10)]
    assert Counter(r.reason for r in rej.collect()) == {"conflict": 2, "null_key": 1}


def test_latest_per_key_takes_newest_drop(spark):
    df = spark.createDataFrame([("d1", 1, "a"), ("d2", 1, "b"), ("d1", 2, "c")], "file_date STRING, k INT, v STRING")
    assert sorted(tuple(r) for r in latest_per_key(df, ("k",)).collect()) == [("d1", 2, "c"), ("d2", 1, "b")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=6), max_size=40))
def test_global_rank_matches_sql_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v INT").repartition(3)
    got = {r.id: r.rank for r in rank_global(df, [F.col("v").desc()], "rank").collect()}
    expected = {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}
    assert got == expected


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(1, 9), (2, 8), (3, 8), (4, 7)], "id INT, v INT")
    ranked = rank_global(df, [F.col("v").desc()], "r")
    assert sorted(r.id for r in top_k_with_ties(ranked, "r", 2).collect()) == [1, 2, 3]


def test_dedupe_by_key_keeps_first_by_total_order(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 3, "a"), (2, 9, "c")], "k INT, id INT, v STRING")
    got = dedupe_by_key(df, ["k"], [F.col("id").asc()])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 3, "a"), (2, 9, "c")]
