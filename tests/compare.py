"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

RAW_TABLES = ("circuits", "races", "constructors", "drivers", "results", "qualifying",
              "pit_stops", "lap_times")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(df, tables_dir: str, sql: str, ordered_by: str | None = None):
    """Same columns and the same multiset of rows (floats to 6 places)."""
    names, expected = duck_rows(tables_dir, sql)
    got = df.collect()
    assert df.columns == names, (df.columns, names)
    exp_n, got_n = normalized(expected), normalized([tuple(r) for r in got])
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    mism = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not mism, mism[:5]
    if ordered_by:
        idx = df.columns.index(ordered_by)
        values = [r[idx] for r in got]
        assert values == sorted(values, key=lambda v: (v is None, v), reverse=True) or values == sorted(
            [v for v in values if v is not None], reverse=True
        ) + [None] * values.count(None)
