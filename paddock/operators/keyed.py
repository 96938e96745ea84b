"""Keyed batch operators: quarantine, dedupe and the end state of keyed loads.

Every operator here keeps ``file_date`` in its grouping keys, so the same code
handles one drop or the whole history of drops at once. Applied to the whole
history it computes, in one distributed pass, what a sequence of per-drop loads
leaves behind; the stateful sinks in :mod:`paddock.sinks.tables` do the same
one drop at a time against storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DROP_COLUMN = "file_date"


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def mark_keyed_batch(
    batch: DataFrame,
    required: tuple[str, ...],
    merge_key: tuple[str, ...],
    pair_key: tuple[str, ...] = (),
    value_columns: list[str] | None = None,
    drop_column: str = DROP_COLUMN,
) -> DataFrame:
    """Tell the rows of a batch that a keyed merge may apply from those it rejects.

    * A NULL in any ``required`` column rejects the row (reason ``null_key``).
    * Rows identical in every ``value_columns`` column count once. By default these
      are all but the load time; with text outside them, Spark sorts instead of hashing.
    * Without ``pair_key``: a ``merge_key`` that still has differing rows is
      rejected whole (reason ``conflict``).
    * With ``pair_key`` (results): per pair only the row with the lowest
      ``merge_key[0]`` survives; if differing rows share that lowest id, every
      row of the pair is rejected. Rows that lose to a lower id are neither kept
      nor rejected. Surviving rows of different pairs that share a
      ``merge_key`` are rejected too: one merge key, one row.

    Returns distinct rows with a ``reason`` column, which is NULL for accepted
    ones. All grouping includes ``drop_column``, so batches of
    several drops are validated independently in one job, which reads the batch once.
    Rows are hash-partitioned once on the drop and the pair (or key), which serves the
    exact dedupe and the pair window; with a pair key, the surviving rows are
    re-hashed on their merge key for the final check.
    """
    values = list(value_columns or [c for c in batch.columns if c != "ingestion_date"])
    # Hash on the full pair (or key): no single race or driver can pile up in
    # one task, and this one shuffle serves the exact dedupe and the pair window.
    # Rows without a key are told apart by a hash of their values, so they don't pile up either.
    group = [drop_column, *(pair_key or merge_key), "_keyless"]
    keyed = (
        batch.withColumn("_keyless", F.when(_any_null(required), F.xxhash64(*values)))
        .repartition(*[F.col(c) for c in group])
        .dropDuplicates([*values, "_keyless"])
    )
    keyless = F.col("_keyless").isNotNull()
    by_key = Window.partitionBy(drop_column, *merge_key, "_keyless")
    pair_conflict = F.lit(False)
    if pair_key:
        id_col = merge_key[0]
        by_pair = Window.partitionBy(*group)
        keyed = keyed.withColumn("_min_id", F.min(id_col).over(by_pair))
        keyed = keyed.withColumn(
            "_at_min", F.count(F.when(F.col(id_col) == F.col("_min_id"), F.lit(1))).over(by_pair)
        )
        pair_conflict = F.col("_at_min") > 1
        keyed = keyed.where(keyless | pair_conflict | (F.col(id_col) == F.col("_min_id")))
    # Rows of different pairs that still share a merge key cannot both be merged;
    # with a pair key, this window re-hashes the rows that are left on their merge key.
    sharing = F.count(F.when(~pair_conflict, F.lit(1))).over(by_key)
    keyed = keyed.withColumn("_rows", sharing)
    keyed = keyed.withColumn("reason", F.when(keyless, F.lit("null_key")).when(
        pair_conflict | (F.col("_rows") > 1), F.lit("conflict")))
    return keyed.drop("_keyless", "_min_id", "_at_min", "_rows")


def validate_keyed_batch(
    batch: DataFrame,
    required: tuple[str, ...],
    merge_key: tuple[str, ...],
    pair_key: tuple[str, ...] = (),
    value_columns: list[str] | None = None,
    drop_column: str = DROP_COLUMN,
) -> tuple[DataFrame, DataFrame]:
    """The batch of :func:`mark_keyed_batch` as ``(accepted, rejected)``; only ``rejected`` has a ``reason``."""
    marked = mark_keyed_batch(batch, required, merge_key, pair_key, value_columns, drop_column)
    return marked.where("reason is null").drop("reason"), marked.where("reason is not null")


def latest_per_key(rows: DataFrame, key: tuple[str, ...], order_column: str = DROP_COLUMN) -> DataFrame:
    """One row per key: the one with the greatest ``order_column``.

    This is the state a sequence of keyed merges (update whole row, insert the
    rest, never delete) leaves when batches are applied in ``order_column`` order
    and each batch holds a key at most once.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_column).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_group_wins(rows: DataFrame, group: tuple[str, ...],
                      order_column: str = DROP_COLUMN) -> DataFrame:
    """Keep, per ``group``, every row of the greatest ``order_column`` holding it.

    This is the state left by replacing whole groups (races) batch by batch:
    each group ends with exactly the rows of the latest batch that contained it.
    The latest batch per group is an aggregate (combined map-side, so a hot
    group costs no more than others), joined back on group and batch.
    """
    latest = rows.groupBy(*group).agg(F.max(order_column).alias(order_column))
    return rows.join(latest, [*group, order_column], "left_semi")


def first_and_latest(rows: DataFrame, key: tuple[str, ...], first_columns: list[str],
                     latest_columns: list[str], order_column: str = DROP_COLUMN) -> DataFrame:
    """Per key: ``first_columns`` from the earliest row, ``latest_columns`` from the
    latest, plus ``_versions`` (rows seen) and the first and last ``order_column``.

    The end state of a merge that inserts some columns once and updates others.
    Computed as one aggregate, so partial aggregation runs before the shuffle.
    """
    first = F.min_by(F.struct(*first_columns), F.col(order_column))
    last = F.max_by(F.struct(*latest_columns), F.col(order_column))
    agg = rows.groupBy(*key).agg(
        first.alias("_first"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("_versions"),
        F.min(order_column).alias("_first_order"),
        F.max(order_column).alias("_last_order"),
    )
    return agg.select(
        *key,
        *[F.col(f"_first.{c}").alias(c) for c in first_columns],
        *[F.col(f"_last.{c}").alias(c) for c in latest_columns],
        "_versions",
        "_first_order",
        "_last_order",
    )


def dedupe_by_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per key, the first by ``order``; a total order makes it deterministic."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
