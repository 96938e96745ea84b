"""Shards of near-equal size by a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.stored import same_keys, stored, with_totals_before


def with_position(df: DataFrame, column: str, size: str, position: str) -> DataFrame:
    """Add a category's place between 0 and 1: the share of all bytes in smaller categories.

    Meant for columns of few values, such as a language or a source: one row
    per value is gathered. NULL is the smallest.
    """
    sizes = df.groupBy(column).agg(F.sum(size).alias("_size"))
    below = F.sum("_size").over(Window.orderBy(column)) - F.col("_size")
    places = sizes.select(column, (below / F.sum("_size").over(Window.partitionBy())).alias(position))
    return df.join(places, same_keys(df, places, [column]), "left").select(df["*"], places[position])


def kd_shards(df: DataFrame, dimensions: list[str], size: str, ties: list[str],
              target_bytes: int) -> DataFrame:
    """Add shard: a leaf of a k-d tree, split until leaves reach ``target_bytes`` on average.

    Each node is halved at the weighted median of the dimension in which its
    documents spread most (dimensions are numbers on a common scale). The
    median comes from sums along the range-sorted table, so no node has to fit
    into one task. Rows of equal value are told apart by ``ties``, so a value
    held by a third of the table is cut like any other. Two halves differ by
    one document at most. NULL positions sort first; an empty table stays empty.
    """
    total = df.agg(F.sum(size)).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1.0, total / target_bytes)) - 1e-6))
    placed = df.withColumn("shard", F.lit(0))
    for _ in range(depth):
        spread = [F.coalesce(F.max(d) - F.min(d), F.lit(0.0)) for d in dimensions]
        nodes = placed.groupBy("shard").agg(
            F.sum(size).alias("_total"), F.array(*spread).alias("_spread")).select(
            "shard", "_total",
            F.array_position("_spread", F.array_max("_spread")).cast("int").alias("_widest"))
        split = placed.join(nodes, "shard").withColumn(
            "_value", F.element_at(F.array(*dimensions), F.col("_widest")))
        summed = with_totals_before(split, ["shard", "_value", *ties], {"_before": size}, "shard")
        upper = (2 * F.col("_before") + F.col(size) > F.col("_total")).cast("int")
        placed = summed.select(*df.columns, (F.col("shard") * 2 + upper).alias("shard"))
    return placed


def document_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard all documents by source, language and length, with gapless slots in each shard.

    Size is the text's UTF-8 bytes plus 1 (NULL: 1). Returns doc_id, size,
    text_crc32, shard and slot; equal texts lie next to each other where source,
    language and length agree. Repeated rows are sharded one by one.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    sized = stored(docs.select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    total = sized.agg(F.sum("size")).first()[0] or 1
    placed = with_position(with_position(sized, "source", "size", "by_source"), "lang", "size", "by_lang")
    placed = placed.withColumn("by_length", F.log2("size") / 32).drop("source", "lang")
    leaves = kd_shards(placed, ["by_source", "by_lang", "by_length"], "size", ["text_crc32", "doc_id"],
                       math.ceil(total / shards)).withColumn("_one", F.lit(1).cast("long"))
    slotted = with_totals_before(leaves, ["shard", "doc_id", "text_crc32"], {"slot": "_one"}, "shard")
    return slotted.select("doc_id", "size", "text_crc32", "shard", "slot")
