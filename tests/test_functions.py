"""Column expressions: names, race start times, scores and flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.columns import combine_date_time, flatten_name, is_win, load_time, position_score


def test_race_time_is_read_as_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.date(2020, 7, 5), "14:00:00")], "date DATE, time STRING")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(F.unix_timestamp(combine_date_time("date", "time")).alias("s")).collect()[0].s
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == int(dt.datetime(2020, 7, 5, 14, 0, tzinfo=dt.timezone.utc).timestamp())


def test_name_score_and_flag(spark):
    df = spark.createDataFrame(
        [(("Ana", "Test"), 1), (("Solo", None), 10), (("Bo", "Test"), None)],
        "name STRUCT<forename: STRING, surname: STRING>, position INT",
    )
    rows = df.select(flatten_name("name").alias("n"), position_score("position").alias("s"),
                     is_win("position").alias("w")).collect()
    assert [(r.n, r.s, r.w) for r in rows] == [("Ana Test", 10, True), (None, 1, None), ("Bo Test", None, None)]


def test_injected_clock(spark):
    got = spark.range(1).select(load_time("2024-01-02 03:04:05").alias("t")).collect()[0].t
    assert got == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_malformed_times_are_null(spark):
    df = spark.createDataFrame([(dt.date(2020, 7, 5), t) for t in ("14:10", "\\N", "", None, "14:00:00 ")],
                               "date DATE, time STRING")
    assert [r.t for r in df.select(combine_date_time().alias("t")).collect()] == [None] * 5
