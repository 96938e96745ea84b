"""Readers for the raw file formats the drops arrive in.

Jobs always pass a declared schema: inference costs an extra pass over the
data and can change types from one drop to the next. The inferring readers are
kept for exploring a new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..datasets import Dataset


def csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text in columns ``_c0, _c1, ...``; a header line is read as data."""
    return spark.read.csv(path)


def csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the header line; every field as text."""
    return spark.read.csv(path, header=True)


def csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header names and types inferred by an extra pass over the file."""
    return spark.read.csv(path, header=True, inferSchema=True)


def csv_typed(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """Declared schema bound by position; the header line, if any, is skipped."""
    return spark.read.schema(schema).csv(path, header=header)


def csv_directory(spark: SparkSession, directory: str, schema: str | None = None) -> DataFrame:
    """Every file in a folder and below it as one headerless table, stray files included."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.csv(directory, recursiveFileLookup=True)


def csv_glob(spark: SparkSession, pattern: str, schema: str | None = None) -> DataFrame:
    """Headerless split files matching a glob pattern, typed when a schema is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.csv(pattern)


def json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from the data (fields in alphabetical order)."""
    return spark.read.json(path)


def json_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines bound to a declared schema by field name; nested objects become structs."""
    return spark.read.schema(schema).json(path)


def json_multiline(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Whole-file JSON documents (an array of objects, or one object) per file."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path, multiLine=True)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A stored table by path; partition columns are recovered from folder names."""
    return spark.read.parquet(path)


def catalog_table_scan(spark: SparkSession, database: str, table: str,
                       make_current: bool = False) -> DataFrame:
    """A stored table by qualified name, optionally making its database current."""
    if make_current:
        spark.catalog.setCurrentDatabase(database)
        return spark.table(table)
    return spark.table(f"{database}.{table}")


def drop_folder(raw_root: str, file_date: str) -> str:
    """Folder of one dated drop: ``<raw_root>/<file_date>``."""
    return f"{raw_root.rstrip('/')}/{file_date}"


def read_dataset(spark: SparkSession, ds: Dataset, location: str) -> DataFrame:
    """Read one dataset's raw files under ``location`` with its declared schema."""
    path = f"{location.rstrip('/')}/{ds.raw_path}"
    if ds.raw_format == "csv_header":
        return csv_typed(spark, path, ds.raw_schema, header=True)
    if ds.raw_format == "csv_split":
        return csv_glob(spark, f"{path}/{ds.raw_pattern}", ds.raw_schema)
    if ds.raw_format == "json_lines":
        return json_typed(spark, path, ds.raw_schema)
    if ds.raw_format == "json_document":
        return json_multiline(spark, path, ds.raw_schema)
    if ds.raw_format == "json_split":
        return json_multiline(spark, f"{path}/{ds.raw_pattern}", ds.raw_schema)
    raise ValueError(f"unknown raw format {ds.raw_format!r}")


def read_drop(spark: SparkSession, ds: Dataset, raw_root: str, file_date: str) -> DataFrame:
    """Read one dataset from one dated drop folder."""
    return read_dataset(spark, ds, drop_folder(raw_root, file_date))
