"""Near-duplicate embeddings by a pigeonhole join over subspaces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.links import dealt_pairs, hung_together
from paddock.llm.near_texts import with_components
from paddock.llm.stored import stored

BLOCKS = 4
#: Steps from a cell to itself and half of its neighbours, which cover each pair of neighbours once.
NEIGHBOURS = [(0, 0), (1, 0), (0, 1), (1, 1), (1, -1)]
TILE = 1000  # vectors of a cell that are compared at a time


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or infinite component, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Subspaces:
    """Principal axes of unit vectors, dealt out to blocks, and each block's share of squared distance."""

    def __init__(self, sample: np.ndarray, least_cosine: float):
        spread, axes = np.linalg.eigh(np.cov(sample.T) if len(sample) > 1 else np.eye(sample.shape[1]))
        spread, axes = np.maximum(spread[::-1], 0) + 1e-6, axes[:, ::-1]
        self.blocks = [axes[:, b::BLOCKS] for b in range(min(BLOCKS, len(spread)))]
        shares = np.array([spread[b::BLOCKS].sum() for b in range(len(self.blocks))])
        self.budgets = (2 - 2 * least_cosine) * shares / shares.sum() * (1 + 1e-9)

    def cells(self, rows: np.ndarray, block: int) -> np.ndarray:
        """Cell on the block's two leading axes; vectors within its budget are in neighbouring cells."""
        leading = rows @ self.blocks[block][:, :2]
        if leading.shape[1] < 2:
            leading = np.column_stack([leading, np.zeros(len(rows))])
        return np.floor(leading / (np.sqrt(self.budgets[block]) * (1 + 1e-6))).astype(np.int64)

    def within(self, one: np.ndarray, two: np.ndarray, block: int) -> np.ndarray:
        """Pairs whose squared distance in a block is within its budget."""
        one, two = one @ self.blocks[block], two @ self.blocks[block]
        return (one * one).sum(1)[:, None] + (two * two).sum(1) - 2 * one @ two.T <= self.budgets[block]

    def links(self, rows: np.ndarray, copies: np.ndarray, side: np.ndarray | None,
              least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """For each row: copies linked to it, and the first row that it is joined to by links.

        With ``side``, which tells two groups of rows apart, only pairs across them are compared.
        """
        rough = rows.astype(np.float32)
        links, root, found, waiting = np.zeros(len(rows), np.int64), np.arange(len(rows)), [], 0
        for block in range(len(self.blocks)):
            for one, two, same in meetings(self.cells(rows, block), side):
                near = rough[one] @ rough[two].T >= least_cosine - 1e-3
                if same:
                    near &= one[:, None] < two
                one, two = one[near.any(1)], two[near.any(0)]
                if not len(one):
                    continue
                linked = (rows[one] @ rows[two].T >= least_cosine) & self.within(rows[one], rows[two], block)
                for earlier in range(block):
                    linked &= ~self.within(rows[one], rows[two], earlier)
                if same:
                    linked &= one[:, None] < two
                links[one] += linked @ copies[two]
                links[two] += copies[one] @ linked
                left, right = np.nonzero(linked)
                found.append((one[left], two[right]))
                waiting += len(left)
                if waiting > 1_000_000:
                    root, found, waiting = hung_together(root, *map(np.concatenate, zip(*found))), [], 0
        return links, hung_together(root, *map(np.concatenate, zip(*found))) if found else root


def meetings(cells: np.ndarray, side: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Groups of rows to compare, from equal or neighbouring cells, and whether both are from one cell and side."""
    def members(rows: np.ndarray) -> dict[tuple, np.ndarray]:
        return {cell: rows[at] for cell, at in pd.DataFrame(cells[rows]).groupby([0, 1]).indices.items()}

    if side is None:
        here = there = members(np.arange(len(cells)))
        steps = NEIGHBOURS
    else:
        here, there = members(np.flatnonzero(~side)), members(np.flatnonzero(side))
        steps = {(sign * x, sign * y) for x, y in NEIGHBOURS for sign in (1, -1)}
    for (x, y), rows in here.items():
        for right, up in steps:
            others = there.get((x + right, y + up), [])
            for i in range(0, len(rows), TILE):
                for j in range(i if others is rows else 0, len(others), TILE):
                    yield rows[i:i + TILE], others[j:j + TILE], others is rows


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, sample: int = 4000,
                 most: int = 50_000) -> DataFrame:
    """Per row: vec_id, n_links, component_id; links join equal labels at ``least_cosine`` or above.

    Two unit vectors that close differ little in at least one block of rotated
    axes, so each block is range-joined under its share of the squared distance;
    candidates are verified by cosine in double precision, each pair in the first
    block that finds it. A label's vectors meet in tasks that place them in the
    blocks' cells, so a vector is sent once for every ``most`` vectors of its label,
    not once for every cell. Equal vectors are one class and compared once. The axes
    come from a bounded sample; they affect speed, not results. Rows without a
    label or a direction link with nothing; only vectors of equal length compare.
    """
    key = F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")))
    rows = vectors.select("vec_id", F.when(
        F.col("label").isNotNull() & usable(F.col("embedding")), key).alias("node"), "label", "embedding")
    classes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("length", F.size("embedding")), "classes")
    picked = classes.orderBy("node").limit(sample).select("length", "embedding").toPandas()
    spaces = {int(n): Subspaces(unit_rows(part["embedding"]), least_cosine) for n, part in picked.groupby("length")}

    def space(length: int) -> Subspaces:
        return spaces.get(length) or Subspaces(np.eye(length), least_cosine)

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"node": [], "root": [], "links": []}, dtype=object)]
        for (_, length, low, high), part in rows.groupby(["label", "length", "low", "high"]):
            if len(part) < 2:
                continue
            part = part.sort_values("node")
            side = None if low == high else part["slice"].to_numpy() == high
            links, root = space(length).links(unit_rows(part["embedding"]), part["copies"].to_numpy(), side, least_cosine)
            nodes = part["node"].to_numpy()
            found.append(pd.DataFrame({"node": nodes, "root": nodes[root], "links": links})[links > 0])
        return pd.concat(found)

    met = dealt_pairs(classes, ["label", "length"], "node", most, bundled=1000)
    links = stored(met.groupBy("task").applyInPandas(verify, "node string, root string, links long"), "links")
    return with_components(rows.select("vec_id", "node"), classes, links, "vec_id").drop("root")
