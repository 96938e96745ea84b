"""Exact copies against brute force, in one range and in many."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from paddock.llm.exact_copies import exact_copies


def expected(rows: list[tuple]) -> dict:
    """doc_id: (keep_id, group_size, kept, text_sha256), by comparing all texts."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, group in groups.items() for _, doc_id in group}


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_copies_equal_brute_force(spark, ranges):
    """Made-up texts: a third are copies of one text, so these fill several ranges."""
    pick = random.Random(ranges)
    same = "é" * 50
    rows = [(i, same + "  end" + " " * pick.randrange(4)) if i % 3 == 0 else
            (i, pick.choice([None, "", " \n", same + "x", same + " \tx", same + str(pick.randrange(40)), "a b", "ab"]))
            for i in range(900)]
    pick.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows)


def test_copies_of_odd_rows(spark, odd_docs, no_docs):
    """NULL ids, a row sent twice and clashing column names: one row of each group stays."""
    found = exact_copies(odd_docs.withColumnRenamed("lang", "size").withColumnRenamed("source", "text_sha256")).collect()
    kept = [r.doc_id for r in found if r.kept]
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found) == [
        (0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2), (5, 4, 2), (6, 6, 2), (6, 6, 2), (7, 7, 1), (8, 8, 1)]
    assert len(kept) == 8 and set(kept) == {None, 1, 2, 3, 4, 6, 7, 8}
    assert exact_copies(no_docs).count() == 0
