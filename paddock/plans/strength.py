"""Strengths of drivers apart from their cars, from how teammates finish against each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..session import new_run_folder


FULL_STEP = 1.5  # levels that come this much closer or further apart still raise the likelihood


def _written(df: DataFrame, path: str) -> DataFrame:
    """The rows, kept in the shared folder so that no later step computes them again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _measured(df: DataFrame, path: str, **totals: Column) -> tuple[DataFrame, dict[str, float]]:
    """Written rows and totals over them, taken while they are written."""
    seen = Observation()
    rows = _written(df.observe(seen, *(value.alias(name) for name, value in totals.items())), path)
    return rows, seen.get


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def driver_strength(head_to_head: DataFrame, error: float = 0.005) -> DataFrame:
    """Per driver: races ahead of and behind teammates, and the strength that explains them best.

    A driver of strength s finishes ahead of a teammate of strength t with
    probability s / (s + t). The fit maximises the likelihood of all races, to which
    each driver adds one race won and one lost against a rival of strength 1, so
    that it exists and is unique. ``error`` bounds the relative error of every strength.

    ``head_to_head`` holds driver_id, teammate_id and ahead, each pair in both
    orders. Newton's method works on log strengths; conjugate gradients solve
    its equations by joins and sums over pairs, so only a few totals leave the
    executors. Without pairs there are no rows.
    """
    folder = new_run_folder(head_to_head.sparkSession, "strength")
    none = F.lit(0).cast("long")
    pairs = _written(
        head_to_head.select("driver_id", "teammate_id", "ahead", none.alias("behind")).unionAll(
            head_to_head.select("teammate_id", "driver_id", none, "ahead"))
        .groupBy("driver_id", "teammate_id").agg(F.sum("ahead").alias("ahead"), F.sum("behind").alias("behind")),
        f"{folder}/pairs")
    drivers = _written(pairs.groupBy("driver_id").agg(F.sum("ahead").alias("ahead"), F.sum("behind").alias("behind"))
                       .withColumn("level", F.log((F.col("ahead") + 1) / (F.col("behind") + 1))), f"{folder}/drivers")
    missing, step = (0.0 if drivers.isEmpty() else math.inf), 0
    while missing > error:
        step += 1
        met, slopes, missing = _slopes(drivers, pairs, f"{folder}/{step}")
        if missing > error:
            drivers = _moved(slopes, met, max(error / 2, missing / 10), f"{folder}/{step}")
    return drivers.select("driver_id", "ahead", "behind", F.exp("level").alias("strength"))


def _slopes(drivers: DataFrame, pairs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, float]:
    """Each pair's weight, how the likelihood changes with each level, and how far off any level can be.

    ``own`` is the weight of the two added races. It stands on top of the pairs'
    weights in every equation, so no solution exceeds the largest slope / own.
    """
    levels = drivers.select("driver_id", "level")
    races, chance = F.col("ahead") + F.col("behind"), _chance(F.col("level") - F.col("mate_level"))
    met = _written(
        pairs.where(races > 0).join(levels, "driver_id").join(levels.toDF("teammate_id", "mate_level"), "teammate_id")
        .select("driver_id", "teammate_id", (races * chance).alias("expected"),
                (races * chance * (1 - chance)).alias("weight")), f"{folder}/met")
    totals = met.groupBy("driver_id").agg(F.sum("expected").alias("expected"), F.sum("weight").alias("weight"))
    alone = _chance(F.col("level"))
    slopes, off = _measured(
        drivers.join(totals, "driver_id", "left").select(
            *drivers.columns, (2 * alone * (1 - alone)).alias("own"),
            (F.col("ahead") + 1 - 2 * alone - F.coalesce("expected", F.lit(0.0))).alias("slope"),
            (2 * alone * (1 - alone) + F.coalesce("weight", F.lit(0.0))).alias("curve")),
        f"{folder}/slopes", most=F.max(F.abs(F.col("slope") / F.col("own"))))
    return met, slopes, off["most"]


def _moved(slopes: DataFrame, met: DataFrame, rest: float, folder: str) -> DataFrame:
    """The drivers after a Newton step, solved by conjugate gradients until no level is off by more than ``rest``."""
    weights = met.select("driver_id", "teammate_id", "weight")
    left, way, curve, turned = (F.col(c) for c in ("left", "way", "curve", "turned"))
    state = slopes.withColumn("move", F.lit(0.0)).withColumn("left", F.col("slope")).withColumn("way", left / curve)
    step = 0
    while True:
        step += 1
        ways = state.select(F.col("driver_id").alias("teammate_id"), "way")
        pulled = weights.join(ways, "teammate_id").groupBy("driver_id").agg(F.sum(F.col("weight") * way).alias("pull"))
        state, now = _measured(
            state.join(pulled, "driver_id", "left").withColumn(
                "turned", curve * way - F.coalesce("pull", F.lit(0.0))).drop("pull"), f"{folder}/solve-{step}",
            off=F.max(F.abs(left / F.col("own"))), size=F.sum(left * left / curve), along=F.sum(way * turned),
            cross=F.sum(left * turned / curve), square=F.sum(turned * turned / curve), longest=F.max(F.abs("move")))
        if now["off"] <= rest:
            break
        length = now["size"] / now["along"]
        further = max(0.0, 1 + (length * length * now["square"] - 2 * length * now["cross"]) / now["size"])
        state = state.withColumn("move", F.col("move") + length * way).withColumn("left", left - length * turned) \
            .withColumn("way", left / curve + further * way).drop("turned")
    apart = 2 * now["longest"]
    share = 1.0 if apart <= FULL_STEP else math.log1p(apart) / apart
    return state.select("driver_id", "ahead", "behind", (F.col("level") + share * F.col("move")).alias("level"))
