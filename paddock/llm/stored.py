"""Tables written between the steps of a job, and totals that run through a sorted table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to the shared checkpoint folder and read them back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no more than its own tasks.
    """
    path = f"{new_run_folder(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on equal keys, where NULL equals NULL."""
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys))


def with_totals_before(df: DataFrame, order: list[str], totals: dict[str, str],
                       within: str | None = None) -> DataFrame:
    """Add, for each row, the sums over all rows that come before it.

    ``totals`` maps a new column to the numeric column it adds up. With
    ``within``, sums start anew for each of its values, which must be the first
    sort column. Rows are range-partitioned, so a value that holds most of the
    table spreads over many tasks; only one row per partition and value is
    gathered to carry the sums across partitions. Rows that tie on every sort
    column come in any order.
    """
    keys = ["_part"] + ([within] if within else [])
    ordered = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33)),
        "ordered")
    parts = ordered.groupBy(*keys).agg(*(F.sum(c).alias(f"_{name}") for name, c in totals.items()))
    earlier = Window.partitionBy(*([within] if within else [])).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = parts.select(*keys, *(
        F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals))
    local = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    summed = ordered.select("*", *(
        F.coalesce(F.sum(c).over(local), F.lit(0)).alias(name) for name, c in totals.items()))
    return summed.join(carried, same_keys(summed, carried, keys), "left").select(
        *(summed[c] for c in df.columns),
        *((summed[name] + carried[f"_{name}"]).alias(name) for name in totals))
