"""The drop archive: every raw dataset kept as one Parquet table.

Each archived row is a raw row plus ``file_date``, the drop that delivered it,
so the rows of one ``file_date`` are exactly that drop's raw file. The archive
is how analyses see the full delivery history without re-parsing text files,
and how the history of keyed loads is replayed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..datasets import DATASETS


def archive_path(archive_dir: str, name: str) -> str:
    return f"{archive_dir.rstrip('/')}/{name}.parquet"


def read_archive(spark: SparkSession, archive_dir: str, name: str) -> DataFrame:
    """All archived raw rows of one dataset, with their ``file_date``."""
    if name not in DATASETS:
        raise KeyError(f"unknown dataset {name!r}")
    return spark.read.parquet(archive_path(archive_dir, name))


def read_archived_drop(spark: SparkSession, archive_dir: str, name: str, file_date: str) -> DataFrame:
    """One drop's raw rows; the equality on ``file_date`` is pushed into the Parquet scan."""
    return read_archive(spark, archive_dir, name).where(F.col("file_date") == F.lit(file_date))


def drop_dates(df: DataFrame) -> list[str]:
    """The distinct drop dates of a dataset, oldest first.

    One value per weekly delivery, so this small control list is the only thing
    brought to the driver; it orders the per-drop loads.
    """
    rows = df.select("file_date").distinct().orderBy("file_date").collect()
    return [r["file_date"] for r in rows if r["file_date"] is not None]
