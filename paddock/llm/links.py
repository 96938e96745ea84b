"""Links between similar rows: comparing groups in bounded tasks, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.stored import stored


def dealt_pairs(rows: DataFrame, group: list[str], node: str, most: int, shared: DataFrame | None = None,
                bundled: int | None = None) -> DataFrame:
    """Deal each group's rows into slices so that any two rows meet in exactly one task.

    A group of up to ``most`` rows is one slice. A larger one has several, and
    its rows are repeated for each pair of slices (``low``, ``high``). Groups are
    bundled by ``task`` to keep tasks few, about ``bundled`` rows (default ``most``)
    together; each row knows its ``slice``.

    ``shared`` may hold (node, key) rows, a node's keys. Then only nodes with a key in
    common are sure to meet, and a large group's row goes to another slice only
    if one of its keys is there: long chains of rows that each resemble only the
    next cost in proportion to their length.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / F.lit(most)).cast("int").alias("_slices"))
    total = rows.count()
    sliced = rows.join(sizes, group).withColumn("slice", F.pmod(F.hash(node), "_slices"))
    every = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    if shared is None:
        met = sliced.withColumn("_other", every)
    else:
        large = sliced.where("_slices > 1")
        placed = shared.join(large.select(node, "slice"), node)
        there = placed.groupBy("key", "slice").agg(F.count("*").alias("rows")).groupBy("key").agg(
            F.collect_list(F.struct("slice", "rows")).alias("_there"))
        others = placed.join(there, "key").select(node, F.expr(
            "filter(_there, x -> x.slice != slice or x.rows > 1).slice").alias("_others")).groupBy(node).agg(
            F.explode(F.array_distinct(F.flatten(F.collect_list("_others")))).alias("_other"))
        met = sliced.where("_slices = 1").withColumn("_other", F.lit(0)).unionByName(
            large.join(others, node).select(*sliced.columns, "_other"))
    bundle = F.pmod(F.xxhash64(*group), F.lit(total // (bundled or most) + 1))
    return met.select("*", F.least("slice", "_other").alias("low"), F.greatest("slice", "_other").alias("high")) \
        .withColumn("task", F.when(F.col("_slices") == 1, bundle).otherwise(F.xxhash64(*group, "low", "high"))) \
        .drop("_slices", "_other")


def link_totals(linked: np.ndarray, copies: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a symmetric matrix of links: copies linked to each row, and its component's smallest node."""
    order = np.argsort(nodes, kind="stable")
    root = np.empty(len(nodes), np.int64)
    root[order] = np.arange(len(nodes))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(nodes)).min(1, initial=len(nodes)))
        if (lower == root).all():
            return linked @ copies, nodes[order[root]]
        root = lower


def hung_together(root: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest place that each place is joined to, after links between ``one`` and ``two`` are added to ``root``."""
    root = root.copy()
    while True:
        before = root.copy()
        least = np.minimum(root[one], root[two])
        np.minimum.at(root, before[one], least)
        np.minimum.at(root, before[two], least)
        root = root[root]
        if (root == before).all():
            return root


def components(edges: DataFrame) -> DataFrame:
    """(node, root): each node that has an edge, with the smallest node of its component.

    ``edges`` holds (node, root) pairs in any direction. Every step hangs a
    node's larger neighbours, then its smaller ones, on the smallest of them, until
    all components are stars. No component is gathered in one place.
    """
    both = [F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")]
    current = stored(edges.where("node != root").select(*both).distinct(), "edges")
    before = None
    while True:
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return current.unionAll(current.select("root", "root").distinct())
        before = now
        turned = current.unionAll(current.select("root", "node"))
        least = turned.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("_least"))
        upper = turned.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.col("_least").alias("root"))
        lowest = upper.groupBy("node").agg(F.min("root").alias("_least"))
        hung = upper.join(lowest, "node").where("root != _least").select("root", "_least")
        current = stored(lowest.unionAll(hung).toDF("node", "root").distinct(), "edges")
