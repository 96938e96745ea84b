"""Table sinks on plain Parquet: overwrite, partition replacement and keyed merges.

No table format with ``MERGE INTO`` is assumed. A keyed merge is a DataFrame
job: partitions without a row that the batch replaces get its rows as further
files. The others are read, anti-joined against the batch's keys, joined by the
batch's rows and staged, then replaced with a dynamic partition overwrite.

Guarantees and limits: one writer per table at a time. A merge replaces its
partitions in one job commit. If a run stops within that commit, rows are missing
until the next write to the table, which first completes the broken merge from its
staged copy (:func:`finish_merge`). If it stops earlier, part of the batch may be stored;
merging the same batch again completes it. The sink interface (batch, keys, partition
column) is narrow enough for a real ``MERGE INTO`` to replace it.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import load_time


# What a broken merge leaves to finish: its staged copy, and how to read and place it.
NOTE_SCHEMA = "staged STRING, partition_by STRING, columns STRING"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Read a stored table; a declared schema keeps partition column types exact."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def clustered(df: DataFrame, partition_by: str) -> DataFrame:
    """Bring each partition's rows together for writing; a large one is split over several tasks."""
    return df.hint("rebalance", F.col(partition_by))


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the whole table (every partition), optionally one folder per value."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        df = clustered(df, partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by)
    writer.parquet(path)


def write_parquet_path(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite a Parquet folder by path, with no catalog entry."""
    overwrite_table(df, path, partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the partitions present in ``df`` and keep all others.

    The per-write ``partitionOverwriteMode=dynamic`` option is honoured by path
    writes; an empty batch touches no partition and so changes nothing. Rows
    are clustered by the partition column first, so small partitions get one
    file each.
    """
    (
        clustered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty frame; the limit lets Spark write it without starting Python on the executors."""
    return spark.createDataFrame([], schema).limit(0)


def staging_path(path: str) -> str:
    """A fresh staging folder beside the table for one merge."""
    return f"{path.rstrip('/')}__staging/{uuid.uuid4().hex}"


def release_staging(spark: SparkSession, staged: str, schema: StructType) -> None:
    """Free the staged copy (a folder this merge made) by overwriting it with no rows."""
    no_rows(spark, schema).write.mode("overwrite").parquet(staged)


def _pending(path: str) -> str:
    return f"{path.rstrip('/')}__staging/pending"


def merge_in(spark: SparkSession, merged: DataFrame, path: str, partition_by: str) -> None:
    """Replace partitions by rows that were computed from the table itself.

    The rows are staged first, and a note beside the table names the staged copy
    until the table holds it, so a run that stops midway loses nothing.
    """
    staged = staging_path(path)
    merged.write.mode("overwrite").parquet(staged)  # the table's own write brings each partition together
    note = {"staged": staged, "partition_by": partition_by, "columns": merged.schema.json()}
    spark.range(1, numPartitions=1).select(*(F.lit(v).alias(k) for k, v in note.items())) \
        .write.mode("overwrite").parquet(_pending(path))
    finish_merge(spark, path)


def finish_merge(spark: SparkSession, path: str) -> None:
    """Complete the merge noted beside the table, if any; doing so twice changes nothing."""
    try:
        notes = spark.read.schema(NOTE_SCHEMA).parquet(_pending(path))
    except AnalysisException:
        return  # nothing was ever merged here
    for staged, partition_by, schema in notes.collect():
        rows = read_table(spark, staged, StructType.fromJson(json.loads(schema)))
        replace_partitions(rows, path, partition_by)
        forget_merge(spark, path)
        release_staging(spark, staged, rows.schema)


def forget_merge(spark: SparkSession, path: str) -> None:
    """Drop the note of a broken merge, as after the whole table was overwritten."""
    no_rows(spark, NOTE_SCHEMA).write.mode("overwrite").parquet(_pending(path))


def empty_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_by: str, values: list) -> None:
    """Leave no row in the partitions of ``values``; ``rows`` gives the table's columns.

    Each of them keeps an empty file and takes a small job of its own.
    """
    nothing = no_rows(spark, rows.drop(partition_by).schema)
    for value in values:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_by}={folder}")


def _touched_values(batch: DataFrame, partition_by: str) -> list:
    """Distinct partition values of a small bounded batch (seasons), for a static filter."""
    return [r[0] for r in batch.select(partition_by).distinct().collect()]


def merge_matches(spark: SparkSession, batch: DataFrame, path: str, match: list[str], partition_by: str) -> None:
    """Add a batch to a stored table, in place of the stored rows that equal it in ``match``.

    Only partitions with such a row are rewritten. The others, mostly those of new
    races, get the batch's rows as further files, before anything is rewritten.
    """
    low, high = batch.agg(F.min(partition_by), F.max(partition_by)).first()
    current = read_table(spark, path, batch.schema, batch.columns).where(F.col(partition_by).between(low, high))
    matched = batch.select(*match).distinct()
    held_path = f"{path.rstrip('/')}__staging/held"
    # Rows without a partition value have no key; the batch's take the place of the stored ones.
    current.join(matched, match, "left_semi").select(partition_by).unionAll(
        batch.where(F.col(partition_by).isNull()).select(partition_by)).distinct() \
        .write.mode("overwrite").parquet(held_path)
    held = spark.read.schema(batch.select(partition_by).schema).parquet(held_path)

    def inside(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(held, rows[partition_by].eqNullSafe(held[partition_by]), how)

    clustered(inside(batch, "left_anti"), partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    if not held.isEmpty():
        kept = inside(current, "left_semi").join(matched, match, "left_anti")
        merge_in(spark, kept.unionByName(inside(batch, "left_semi")), path, partition_by)


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: list[str],
           partition_by: str) -> None:
    """Merge a batch by key: matched rows are replaced whole, the rest inserted.

    Nothing is ever deleted. The key must include ``partition_by`` (so a key
    lives in exactly one partition) and must be unique and non-NULL in the
    batch; :func:`paddock.operators.keyed.validate_keyed_batch` ensures that.
    """
    if partition_by not in key:
        raise ValueError("the merge key must include the partition column")
    finish_merge(spark, path)
    if not table_exists(spark, path):
        replace_partitions(batch, path, partition_by)
        return
    merge_matches(spark, batch, path, key, partition_by)


def replace_groups_within_partitions(spark: SparkSession, batch: DataFrame, path: str,
                                     group: str, partition_by: str) -> None:
    """Replace every ``group`` present in the batch when partitions are coarser than groups.

    Inside each partition that holds one of these groups, their stored rows are
    dropped (anti join on the group) and the batch added; other groups of that
    partition are rewritten unchanged.
    """
    finish_merge(spark, path)
    if not table_exists(spark, path):
        replace_partitions(batch, path, partition_by)
        return
    merge_matches(spark, batch, path, [group], partition_by)


def upsert_races(spark: SparkSession, lake, batch: DataFrame, path: str, key: list[str]) -> None:
    """Keyed merge into a race-partitioned table laid out as ``lake`` says."""
    part = lake.race_partition()
    full_key = list(key) if part in key else [*key, part]
    upsert(spark, lake.with_race_partition(batch), path, full_key, part)


def replace_races(spark: SparkSession, lake, batch: DataFrame, path: str) -> None:
    """Replace every race present in the batch in a race-partitioned table."""
    if lake.race_folder_width <= 1:
        finish_merge(spark, path)
        replace_partitions(batch, path, "race_id")
    else:
        replace_groups_within_partitions(spark, lake.with_race_partition(batch), path, "race_id",
                                         lake.race_partition())


def overwrite_races(lake, batch: DataFrame, path: str) -> None:
    """Overwrite a whole race-partitioned table."""
    forget_merge(batch.sparkSession, path)
    overwrite_table(lake.with_race_partition(batch), path, lake.race_partition())


def merge_selected(spark: SparkSession, source: DataFrame, path: str, key: list[str],
                   update_columns: list[str], partition_by: str,
                   clock: _dt.datetime | str | None = None,
                   schema: str | None = None) -> None:
    """Merge updating only some columns, with ``created_date`` and ``updated_date``.

    Matched rows take ``update_columns`` from the source and get
    ``updated_date``; other columns keep their stored (first) values.
    Unmatched source rows are inserted with ``created_date`` and a NULL
    ``updated_date``. Nothing is deleted. Presence flags decide each column,
    so an update to NULL is stored as NULL. ``schema`` (DDL) casts the
    written rows to the table's declared types.
    """
    now = load_time(clock)
    data_columns = [c for c in source.columns]
    all_columns = data_columns + ["created_date", "updated_date"]

    def typed(df: DataFrame) -> DataFrame:
        if schema is None:
            return df.select(*all_columns)
        target = StructType.fromDDL(schema)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])

    finish_merge(spark, path)
    inserted = source.withColumns({"created_date": now, "updated_date": F.lit(None).cast("timestamp")})
    if not table_exists(spark, path):
        replace_partitions(typed(inserted), path, partition_by)
        return
    stored_schema = typed(inserted).schema
    target = read_table(spark, path, stored_schema, [f.name for f in stored_schema.fields])
    # Seasons to rewrite: those of stored rows the source matches, and those it
    # inserts into; at most one value per season, so a static filter is safe.
    matched_parts = target.select(*key, partition_by).join(source.select(*key), key, "left_semi")
    parts_df = matched_parts.select(partition_by).unionByName(source.select(partition_by))
    touched = _touched_values(parts_df, partition_by)
    if not touched:
        return
    current = target.where(F.col(partition_by).isin(touched)).withColumn("_t", F.lit(True))
    src = source.withColumn("_s", F.lit(True))
    t_cols = {c: F.col(f"t.{c}") for c in current.columns}
    s_cols = {c: F.col(f"s.{c}") for c in src.columns}
    joined = current.alias("t").join(src.alias("s"), key, "full_outer")
    in_t = F.col("t._t").isNotNull()
    in_s = F.col("s._s").isNotNull()
    out = []
    for c in data_columns:
        if c in key:
            out.append(F.col(c))
        elif c in update_columns:
            out.append(F.when(in_s, s_cols[c]).otherwise(t_cols[c]).alias(c))
        else:
            out.append(F.when(in_t, t_cols[c]).otherwise(s_cols[c]).alias(c))
    out.append(F.when(in_t, t_cols["created_date"]).otherwise(now).alias("created_date"))
    out.append(
        F.when(in_t & in_s, now).when(in_t, t_cols["updated_date"])
        .otherwise(F.lit(None).cast("timestamp")).alias("updated_date")
    )
    merge_in(spark, typed(joined.select(*out)), path, partition_by)


def empty_table(spark: SparkSession, path: str) -> None:
    """Remove every row and partition of a stored table; the next load starts afresh."""
    forget_merge(spark, path)
    if table_exists(spark, path):
        schema = read_table(spark, path).schema
        overwrite_table(spark.createDataFrame([], schema), path, schema.names[-1])


def create_table_as(spark: SparkSession, df: DataFrame, qualified_name: str) -> None:
    """Store a query result as a new catalog table; fails, changing nothing, if it exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(qualified_name)


def create_typed_table(spark: SparkSession, qualified_name: str, schema: str, location: str,
                       partition_by: str | None = None) -> None:
    """Create an empty table with declared types at ``location`` unless it exists."""
    parts = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema}) USING parquet{parts} "
        f"LOCATION '{location}'"
    )


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for reuse in SQL within the session."""
    df.createOrReplaceTempView(name)
    return df
