"""Exact copies of texts by an external content sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.stored import stored

HEAD = 32  # characters of a text that stand in a splitter


def without_white_space(text: Column) -> Column:
    """What two copies share: the text without ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def described(rows: pa.Table, edge: int | None) -> pa.Table:
    """Add each row's run's size and first doc_id, and ``edge`` to the rows of the first run."""
    starts = np.flatnonzero(rows["starts"].to_numpy())
    sizes = np.diff(starts, append=len(rows))
    run = np.repeat(np.arange(len(sizes)), sizes)
    return rows.append_column("keep_id", rows["doc_id"].take(pa.array(starts[run]))) \
        .append_column("size", pa.array(sizes[run])) \
        .append_column("edge", pa.array(np.full(len(rows), edge or 0), mask=(run > 0) | (edge is None)))


def runs_of_copies(batches: Iterator[pa.RecordBatch], range_id: int) -> Iterator[pa.Table]:
    """Describe the runs of equal neighbours of one sorted range; its first and last run get an edge."""
    held, before, edge = [], None, 2 * range_id
    for batch in batches:
        text = batch.column("text")
        if not len(text):
            continue
        starts = np.ones(len(text), bool)
        starts[0] = before is None or before != text[0]
        starts[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        before = text[len(text) - 1]
        held.append(pa.table({"doc_id": batch.column("doc_id"), "text_sha256": batch.column("text_sha256"),
                              "starts": starts}))
        if starts.any():  # all rows before the last start form whole runs
            rows = pa.concat_tables(held)
            last = len(rows) - len(text) + np.flatnonzero(starts)[-1]
            if last:
                yield described(rows.slice(0, last), edge)
                edge = None
            held = [rows.slice(last)]
    if held:
        yield described(pa.concat_tables(held), 2 * range_id + 1)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are the same without ASCII white space. Of equal
    texts the row with the most characters stays, then the one with the smallest
    doc_id; rows without an id come last. ``keep_id`` is the doc_id of the row that
    stays, and exactly one row of each group has ``kept``, repeated rows included.
    NULL and empty texts are equal to each other.

    Sampled splitters deal the rows into ranges, which tasks sort with spilling;
    then each text is compared in full with the one before it. A splitter holds a
    text's beginning, its digest and the row's place among its copies. So it is
    small however long texts are, and the copies of one text may spread over many
    ranges. Only runs at the edges of ranges, two for each range, are then joined
    with their continuation.
    """
    text = without_white_space(F.col("text"))
    order = [F.col("_head"), F.col("text_sha256"), F.col("_chars").desc(), F.col("doc_id").asc_nulls_last()]
    keyed = docs.select("doc_id", text.alias("text"), F.coalesce(F.length("text"), F.lit(0)).alias("_chars")).select(
        "*", F.substring("text", 1, HEAD).alias("_head"), F.sha2("text", 256).alias("text_sha256"))
    ranges = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text_sha256", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_copies(batches, TaskContext.get().partitionId()):
            yield from rows.combine_chunks().to_batches()

    found = stored(ranges.mapInArrow(
        find_runs, f"doc_id {id_type}, text_sha256 string, starts boolean, keep_id {id_type}, size long, edge long"),
        "copies")
    edges = found.where("edge is not null and starts").groupBy("text_sha256").agg(
        F.sum("size").alias("_size"), F.min(F.struct("edge", "keep_id")).alias("_first"))
    joined = found.join(F.broadcast(edges), "text_sha256", "left")
    return joined.select(
        "doc_id", F.when(F.col("_first").isNull(), F.col("keep_id")).otherwise(F.col("_first.keep_id")).alias("keep_id"),
        F.coalesce("_size", "size").alias("group_size"),
        (F.col("starts") & (F.col("_first").isNull() | (F.col("edge") == F.col("_first.edge")))).alias("kept"),
        "text_sha256")
