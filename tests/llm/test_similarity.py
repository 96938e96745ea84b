"""Near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.decontaminate import benchmark_overlap, clean_documents
from paddock.llm import near_vectors as near_vectors_module
from paddock.llm.links import components, dealt_pairs
from paddock.llm.near_texts import near_duplicates, shingle_sets, without_near_duplicates
from paddock.llm.near_vectors import near_vectors
from paddock.llm.stored import stored


def roots(n: int, pairs: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_rings(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 55), (55, 50), (70, 70)]
    found = components(spark.createDataFrame(pairs, "node long, root long")).collect()
    expected = roots(71, pairs)
    assert {r.node: r.root for r in found} == {n: expected[n] for p in pairs if p[0] != p[1] for n in p}


def test_rows_of_a_long_chain_meet_their_neighbours_only(spark):
    """Each row shares a key with the next; small groups stay whole."""
    rows = spark.createDataFrame([(i, 0) for i in range(300)] + [(i, i // 4) for i in range(400, 420)], "node long, root long")
    keys = spark.createDataFrame([(i, k) for i in range(420) for k in (i, i + 1)], "node long, key long")
    tasks = {}
    for r in dealt_pairs(rows, ["root"], "node", 10, keys).collect():
        tasks.setdefault((r.root, r.low, r.high), []).append((r.node, r.slice))
    met = [(a, b) for (_, low, high), part in tasks.items() for a, s in part for b, t in part
           if a < b and (low == high or s != t)]
    assert len(met) == len(set(met)) < 300 * 5
    assert {(i, i + 1) for i in range(299)} <= set(met)
    assert {(a, b) for a in range(400, 420) for b in range(a + 1, 420) if a // 4 == b // 4} <= set(met)


def test_near_texts_equal_brute_force(spark):
    """Made-up texts with a few words changed; one group exceeds a slice."""
    pick = random.Random(3)
    base = [f"w{pick.randrange(9999)}" for _ in range(120)]
    texts = []
    for _ in range(700):
        text = list(base)
        for _ in range(pick.randrange(5)):
            text[pick.randrange(120)] = f"n{pick.randrange(999)}"
        texts.append(" ".join(text))
    texts += [" ".join(f"w{pick.randrange(9999)}" for _ in range(40)) for _ in range(30)]
    sets = [set(s.tolist()) for s in shingle_sets(texts)]
    links = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == links
    assert all(r.component_id == r.doc_id for r in found if r.doc_id >= 700)


def test_near_texts_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.component_id or 0) for r in found) == [
        (0, 0, 0), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4), (5, 0, 5), (6, 1, 6), (6, 1, 6), (7, 0, 7), (8, 0, 8)]
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert near_duplicates(no_docs).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark, words):
    """Made-up rows without ids or with a repeated one; only the copies and near copies go."""
    rows = [(None, words(1, 60)), (None, words(2, 60)), (None, words(2, 60)), (5, words(3, 60)), (5, words(4, 60)),
            (None, words(4, 60) + " more"), (9, words(4, 60)), (None, ""), (None, ""), (None, None), (7, "?!"), (8, "é")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [rows[i] for i in (0, 1, 3, 4, 7, 8, 9, 10, 11)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_near_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 8))
    vectors = centres[pick.integers(0, 12, 400)] + pick.normal(size=(400, 8)) * 0.12
    labels = pick.integers(0, 2, 400)
    rows = [(i, [float(x) for x in v], int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    rows += [(400, None, 1), (401, [0.0] * 8, 1), (402, [None] * 8, 1), (403, rows[0][1], None),
             (404, [float("inf")] * 8, 1), (405, rows[0][1], rows[0][2]), (406, [1.0, 2.0], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    unit, labels = np.vstack([unit, unit[:1]]), np.append(labels, labels[0])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    ids = [*range(400), 405]
    found = {r.vec_id: r for r in near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert linked.sum() > 100
    assert [found[i].n_links for i in ids] == linked.sum(1).tolist()
    expected = roots(401, list(zip(*map(np.ndarray.tolist, np.nonzero(linked)))))
    assert [found[i].component_id for i in ids] == [ids[r] for r in expected]
    assert all(found[i].n_links == 0 for i in (400, 401, 402, 403, 404, 406))


def test_benchmark_passages(spark, odd_docs, no_docs, words):
    items = spark.createDataFrame([
        (10, words(1, 12)), (2, "ONE, two"), (3, None), (4, "absent"), (None, words(7, 10)), (10, words(1, 12))],
        "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlap(odd_docs, items).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in found.items() if i != 8} == {
        None: (3, 0, 0), 1: (60, 12, 1), 2: (60, 12, 1), 3: (61, 12, 1), 4: (0, 0, 0), 5: (0, 0, 0), 6: (2, 2, 1),
        7: (30_000, 10, 0)}
    clean = clean_documents(odd_docs, items)
    assert clean.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 4, 5, 8]
    assert clean_documents(odd_docs, items.where("false")).count() == 10
    own = clean_documents(odd_docs.withColumn("text_hash", F.lit("own")), items).select("text_hash").distinct().collect()
    assert [r.text_hash for r in own] == ["own"]
    assert benchmark_overlap(no_docs, items).count() == 0


def test_a_single_vector_links_with_nothing(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1)], "vec_id long, embedding array<double>, label int")
    assert [(r.vec_id, r.n_links, r.component_id) for r in near_vectors(rows).collect()] == [(1, 0, 1)]


def test_near_vectors_are_sent_a_few_times_only(spark, monkeypatch):
    """Made-up vectors of one label, more than a task takes: all links are found, from few rows."""
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(150, 16))
    vectors = centres[pick.integers(0, 150, 900)] + pick.normal(size=(900, 16)) * 0.12
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    written = []

    def counted(df, label):
        kept = stored(df, label)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(near_vectors_module, "stored", counted)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_vectors(rows, most=400).collect()}
    assert [found[i].n_links for i in range(900)] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(900)] == roots(900, list(zip(*map(np.ndarray.tolist, np.nonzero(linked)))))
    assert sum(written) < 6 * 900
