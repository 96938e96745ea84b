"""Past versions of circuits, races, teams and drivers, which the weekly overwrite loses.

A version is what a run of deliveries says about one entity without a change. It
is valid from its first delivery until the one that changed or dropped it. Tables
are partitioned by ``valid_to``: a new delivery rewrites the open versions, which
have none, and adds one folder for those it closes. Older folders stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..datasets import DATASETS, DIMENSIONS
from ..functions.columns import flatten_name
from ..lake import Lake
from ..sinks.tables import empty_partitions, finish_merge, merge_in, read_table, replace_partitions, table_exists


def version_schema(name: str) -> StructType:
    """All delivered columns but the link to a web page, and the dates of validity."""
    raw = StructType.fromDDL(DATASETS[name].raw_schema)
    return StructType([f for f in raw if f.name != "url"]).add("valid_from", "string").add("valid_to", "string")


def next_versions(stored: DataFrame, snapshot: DataFrame, id_column: str, file_date: str) -> DataFrame:
    """The versions that are open or closed on ``file_date``, from the open ones and that day's snapshot.

    Texts compare exactly and NULL equals NULL. An entity that was away starts anew.
    """
    values = [c for c in snapshot.columns if c != id_column]
    old = stored.select(id_column, F.struct(*values).alias("old"), "valid_from")
    new = snapshot.select(id_column, F.struct(*values).alias("new"))
    both = old.join(new, id_column, "full_outer")
    stays = F.col("old").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    before = F.struct(F.col("old").alias("of"), "valid_from",
                      F.when(~stays, F.lit(file_date)).alias("valid_to"))
    after = F.struct(F.col("new").alias("of"), F.lit(file_date).alias("valid_from"),
                     F.lit(None).cast("string").alias("valid_to"))
    versions = F.array_compact(F.array(F.when(F.col("old").isNotNull(), before),
                                       F.when(F.col("new").isNotNull() & ~stays, after)))
    return both.select(id_column, F.explode(versions).alias("v")).select(
        id_column, *(F.col(f"v.of.{c}").alias(c) for c in values), "v.valid_from", "v.valid_to")


def add_snapshot(spark: SparkSession, lake: Lake, source, name: str, file_date: str) -> None:
    """Add one delivery's snapshot to the stored versions of a dimension; the newest may come again.

    An id repeated in the snapshot counts once. An empty snapshot is no delivery.
    """
    ds, schema = DATASETS[name], version_schema(name)
    path = lake.versions(ds.table)
    snapshot = source.read(name, file_date).drop("url").dropDuplicates([ds.raw_columns[0]])
    if snapshot.isEmpty():
        return
    finish_merge(spark, path)
    if not table_exists(spark, path):
        first = next_versions(spark.createDataFrame([], schema), snapshot, ds.raw_columns[0], file_date)
        replace_partitions(first, path, "valid_to")
        return
    stored = read_table(spark, path, schema)
    newest, last_closed = stored.agg(F.max("valid_from"), F.max("valid_to")).first()
    if file_date < max(newest, last_closed or ""):
        raise ValueError(f"{name} already has a later snapshot than {file_date}")
    # Take back what this very delivery did before, then apply it.
    open_before = stored.where(F.col("valid_to").isNull() | (F.col("valid_to") == F.lit(file_date))).where(
        F.col("valid_from") < F.lit(file_date))
    versions = next_versions(open_before, snapshot, ds.raw_columns[0], file_date)
    closes_none = last_closed == file_date and versions.where("valid_to is not null").isEmpty()
    merge_in(spark, versions, path, "valid_to")
    if closes_none:
        empty_partitions(spark, stored, path, "valid_to", [file_date])


def stored_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every version of every dimension: dimension, entity_id, name, valid_from, valid_to."""
    parts = []
    for name in DIMENSIONS:
        ds = DATASETS[name]
        versions = read_table(spark, lake.versions(ds.table), version_schema(name))
        label = flatten_name("name") if name == "drivers" else F.col("name")
        parts.append(versions.select(F.lit(name).alias("dimension"), F.col(ds.raw_columns[0]).alias("entity_id"),
                                     label.alias("name"), "valid_from", "valid_to"))
    return reduce(DataFrame.unionByName, parts)
