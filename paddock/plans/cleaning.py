"""Cleaning of raw rows into the cleaned layer's columns (one function for all datasets).

Renames to snake_case, drops the unused ``url``/``statusId``, builds the race
start timestamp and the flat driver name, and stamps lineage. Values are copied
unchanged otherwise: text keeps blanks, case and the literal ``\\N``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..datasets import DATASETS, Dataset
from ..functions.columns import combine_date_time, flatten_name, stamp_lineage


def cleaned_select(ds: Dataset) -> list:
    """The projection from raw to cleaned columns, in the cleaned table's order."""
    exprs = []
    for raw in ds.raw_columns:
        if ds.name == "races" and raw == "name":
            exprs.append(F.col("name").alias("race_name"))
            exprs.append(combine_date_time("date", "time").alias("race_timestamp"))
            continue
        if raw in ds.dropped:
            continue
        if ds.name == "drivers" and raw == "name":
            exprs.append(flatten_name("name").alias("name"))
            continue
        exprs.append(F.col(raw).alias(ds.renames.get(raw, raw)))
    return exprs


def clean(raw: DataFrame, dataset: str | Dataset, data_source: str,
          file_date: str | None = None, clock: _dt.datetime | str | None = None) -> DataFrame:
    """Clean raw rows of one dataset.

    ``file_date`` is the drop being loaded; when omitted the rows must carry a
    ``file_date`` column (archived rows of several drops), which is kept.
    """
    ds = DATASETS[dataset] if isinstance(dataset, str) else dataset
    exprs = cleaned_select(ds)
    if file_date is None:
        exprs.append(F.col("file_date"))
    out = raw.select(*exprs)
    out = stamp_lineage(out, data_source, file_date, clock)
    lineage = ["data_source", "file_date", "ingestion_date"]
    return out.select(*[c for c in out.columns if c not in lineage], *lineage)


def cleaned_schema(spark, dataset: str | Dataset):
    """The cleaned table's schema (declared types, lineage included)."""
    ds = DATASETS[dataset] if isinstance(dataset, str) else dataset
    empty = spark.createDataFrame([], ds.raw_schema)
    return clean(empty, ds, "", "1970-01-01").schema


def partition_column_last(df: DataFrame, partition_column: str) -> DataFrame:
    """Move the partition column to the end, keeping the others in order.

    A positional insert into a table partitioned by that column then stores
    every value under its own name.
    """
    return df.select(*[c for c in df.columns if c != partition_column], partition_column)
