"""Every report with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from paddock import reports
from paddock.plans import  marts

from compare import assert_same


def test_wide_rows_of_a_drop_match_sql(spark, sf001):
    df = reports.race_results(spark, sf001, "2021-04-18").drop("created_date")
    assert_same(df, sf001, marts.RACE_RESULTS_DROP_SQL)
