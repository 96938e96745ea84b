"""Where the load jobs get one drop's raw rows from.

``FileDrops`` reads the delivered files (CSV, JSON lines, multi-line JSON,
split files) from dated drop folders with the declared schemas. ``ArchiveDrops``
reads the same rows from the Parquet drop archive. The load jobs accept
either, so backfills from the archive run the very same cleaning and merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..datasets import DATASETS
from .archive import drop_dates, read_archive, read_archived_drop
from .files import read_drop


class FileDrops:
    """Raw files under ``<raw_root>/<file_date>/``; the drop dates are given."""

    def __init__(self, spark: SparkSession, raw_root: str, file_dates: list[str]):
        self.spark = spark
        self.raw_root = raw_root
        self.file_dates = sorted(file_dates)

    def read(self, name: str, file_date: str) -> DataFrame:
        return read_drop(self.spark, DATASETS[name], self.raw_root, file_date)

    def dates(self, name: str = "results") -> list[str]:
        return list(self.file_dates)


class ArchiveDrops:
    """Raw rows of each drop from the Parquet archive (``file_date`` removed)."""

    def __init__(self, spark: SparkSession, archive_dir: str):
        self.spark = spark
        self.archive_dir = archive_dir

    def read(self, name: str, file_date: str) -> DataFrame:
        rows = read_archived_drop(self.spark, self.archive_dir, name, file_date)
        return rows.select(*DATASETS[name].raw_columns)

    def dates(self, name: str = "results") -> list[str]:
        return drop_dates(read_archive(self.spark, self.archive_dir, name))
