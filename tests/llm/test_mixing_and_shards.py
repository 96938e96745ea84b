"""Source mixing and k-d tree shards: the promises that hold for any input."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.llm.kd_shards import document_shards
from paddock.llm.mixing import mix_sources, mixed_documents, source_targets, word_count


def filled(sizes: dict, most: int = 3) -> dict:
    """Share by weight, cut at the limit and share again, step by step."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = {s: most * sizes[s] if s in full else
                 rest * weight[s] / sum(weight[o] for o in order if o not in full) for s in order}
        above = {s for s in order if s not in full and share[s] > most * sizes[s]}
        if not above:
            return share
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 1000, None: 2}, {"z": 7}, {"a": 0, "b": 10, "É": 1, "c": 1}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r.source: r.target for r in source_targets(table).collect()} == pytest.approx(filled(sizes))


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("case when id % 3 = 0 then null else concat('s', id % 7) end").alias("source"),
        F.expr("repeat('w ', int(id % 50))").alias("text"))
    rows = mix_sources(docs, word_count(F.col("text"))).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    again = mix_sources(docs.repartition(5), word_count(F.col("text"))).collect()
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in again)


def test_mix_of_odd_rows(odd_docs, no_docs):
    size = word_count(F.col("text"))
    rows = mix_sources(odd_docs, size).collect()
    assert len(rows) == 10 and {r.size for r in rows if r.doc_id in (4, 5)} == {0}
    assert mixed_documents(odd_docs, size).count() == sum(r.copies for r in rows)
    assert mix_sources(no_docs, size).count() == 0


def test_shards_are_even_and_gapless(spark):
    """One source, one language and one text hold most rows."""
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.expr("if(id % 5 = 0, 'b', 'a')").alias("source"),
        F.expr("if(id % 3 = 0, repeat('x', int(id % 90)), 'same')").alias("text"))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in document_shards(docs, 16).collect():
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 4 * 90


def test_shards_of_odd_rows(odd_docs, no_docs):
    rows = document_shards(odd_docs, 4).collect()
    assert len(rows) == 10 and {r.size for r in rows if r.doc_id in (4, 5)} == {1}
    assert document_shards(no_docs, 4).count() == 0


def test_mix_without_ids_is_the_same_in_any_partitioning(spark, words):
    """Made-up rows of equal size without ids: their texts settle which are taken."""
    docs = spark.createDataFrame([(None, words(i, 5), "ab"[i % 3 == 0]) for i in range(90)], "doc_id long, text string, source string")
    taken = [sorted(r.text for r in mixed_documents(docs.repartition(n, "text"), word_count(F.col("text"))).collect())
             for n in (1, 7)]
    assert taken[0] == taken[1] and len(set(taken[0])) < 90
