"""Raw readers and cleaning: declared schemas, null markers and bad input."""

from __future__ import annotations

import os

from paddock.datasets import DATASETS
from paddock.plans.cleaning import clean
from paddock.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_null_marker_nulls_numbers_keeps_text(spark, scratch):
    # Made-up race rows: one with the \N marker in a numeric and a string field.
    path = f"{scratch}/races.csv"
    _write(path, "raceId,year,round,circuitId,name,date,time,url\n"
                 "1,2020,\\N,1,\\N,2020-07-05,\\N,u\n")
    row = files.csv_typed(spark, path, DATASETS["races"].raw_schema).collect()[0]
    assert row["round"] is None and row["name"] == "\\N"


def test_bad_race_times_become_null(spark, scratch):
    path = f"{scratch}/races.csv"
    _write(path, "raceId,year,round,circuitId,name,date,time,url\n"
                 "1,2020,1,1,A,2020-07-05,14:10,u\n2,2020,2,1,B,2020-07-12,\\N,u\n"
                 "3,2020,3,1,C,2020-07-19,,u\n4,2020,4,1,D,2020-07-26,13:05:00,u\n")
    raw = files.csv_typed(spark, path, DATASETS["races"].raw_schema)
    got = {r.race_id: r.race_timestamp for r in clean(raw, "races", "t", "2021-01-01").collect()}
    assert got[1] is None and got[2] is None and got[3] is None
    assert str(got[4]) == "2020-07-26 13:05:00"


def test_csv_binds_by_position(spark, scratch):
    path = f"{scratch}/c.csv"
    _write(path, "a,b,c,d,e,f,g,h,i\n7,ref,Name,Loc,Land,1.5,2.5,10,u\n")
    row = files.csv_typed(spark, path, DATASETS["circuits"].raw_schema).collect()[0]
    assert (row.circuitId, row.circuitRef, row.alt) == (7, "ref", 10)


def test_quoted_number_and_malformed_json(spark, scratch):
    # Made-up constructor lines: a quoted id and a broken line.
    path = f"{scratch}/constructors.json"
    _write(path, '{"constructorId": "5", "name": "Q"}\n{"constructorId": 6, "name": \n')
    rows = files.json_typed(spark, path, DATASETS["constructors"].raw_schema).collect()
    assert rows[0].constructorId is None and rows[0].name == "Q"
    assert all(v is None for v in rows[1])


def test_driver_without_surname_has_null_name(spark, scratch):
    path = f"{scratch}/drivers.json"
    _write(path, '{"driverId": 1, "name": {"forename": "Solo"}}\n'
                 '{"driverId": 2, "name": {"forename": "Ana", "surname": " de la Test"}}\n')
    raw = files.json_typed(spark, path, DATASETS["drivers"].raw_schema)
    got = {r.driver_id: r.name for r in clean(raw, "drivers", "t", "2021-01-01").collect()}
    assert got == {1: None, 2: "Ana  de la Test"}


def test_directory_scan_reads_stray_file_pattern_does_not(spark, scratch):
    folder = f"{scratch}/lap_times"
    _write(f"{folder}/lap_times_split_1.csv", "1,1,1,1,1:30.000,90000\n")
    _write(f"{folder}/lap_times_split_2.csv", "1,1,2,1,1:31.000,91000\n")
    _write(f"{folder}/lap_times_extra.csv", "1,1,1,1,1:30.000,90000\n")
    schema = DATASETS["lap_times"].raw_schema
    assert files.csv_directory(spark, folder, schema).count() == 3
    assert files.csv_glob(spark, f"{folder}/lap_times_split*.csv", schema).count() == 2


def test_multiline_json_array(spark, scratch):
    path = f"{scratch}/pit_stops.json"
    _write(path, '[\n{"raceId": 1, "driverId": 2, "stop": "1", "lap": 3},\n'
                 '{"raceId": 1, "driverId": 2, "stop": "2", "lap": 9}\n]')
    rows = files.json_multiline(spark, path, DATASETS["pit_stops"].raw_schema).collect()
    assert [r.stop for r in rows] == ["1", "2"]


def test_read_drop_uses_dataset_layout(spark, scratch):
    _write(f"{scratch}/raw/2021-01-01/qualifying/qualifying_split_1.json",
           '[{"qualifyId": 1, "raceId": 2, "q1": ""}]')
    df = files.read_drop(spark, DATASETS["qualifying"], f"{scratch}/raw", "2021-01-01")
    assert [(r.qualifyId, r.q1) for r in df.collect()] == [(1, "")]
