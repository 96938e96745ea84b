"""Ranking operators.

``rank_within_group`` is a plain window: each group's rows are already
aggregated (one row per driver and season, say), so a group fits one task.

``rank_global`` ranks a whole table without the single-partition window that
``Window.orderBy`` without ``partitionBy`` would plan. Rows are range-partitioned
on the ranking keys, so equal keys share a partition, ranked locally, and shifted
by the number of rows in earlier partitions. Only one row per partition travels
through the offset step, so the work stays spread however large the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_group(df: DataFrame, partition: list[str], order: list[Column],
                      name: str = "rank") -> DataFrame:
    """SQL ``rank()`` inside each group: ties share a rank and leave a gap."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def rank_global(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole table, computed without a single-task window.

    The rows are range-partitioned on the ranking keys, so equal keys share a
    partition, and checkpointed to the shared checkpoint folder: both the local
    ranks and the per-partition row counts then read the very same partitions
    (a re-planned range partitioning could sample different bounds). A local
    rank plus the row count of all earlier partitions is the global rank.
    """
    from ..session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    local = tagged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(*order)))
    # One row per partition: a table bounded by the partition count, so the
    # single-task running sum and the broadcast below are safe at any scale.
    offsets = (
        tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_part_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_part_rows").over(
                    Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )


def top_k_with_ties(ranked: DataFrame, rank_column: str, k: int) -> DataFrame:
    """Rows with rank at most k; ties at k are all kept, so more than k rows can return."""
    return ranked.where(F.col(rank_column) <= k)
