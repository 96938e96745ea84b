"""Trained scorers: held-out accuracy and defined results for odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import context_mixing
from paddock.llm.context_mixing import (BITS, END, PAIR, learn_weights, lm_scores, mixed_logs, pair, summed, text_slices,
                                        tokens)
from paddock.llm.quality import good_documents, with_quality
from paddock.llm.toxicity import score_toxicity, train_toxicity


def made_up(spark, n: int):
    """Invented texts: every fifth holds a made-up bad word, every seventh is all signs."""
    text = F.expr("""concat_ws(' ', transform(sequence(1, 30), i -> concat('w', pmod(hash(id, i), 300))),
                     if(id % 5 = 0, 'grobnik', 'pleasant'), if(id % 7 = 0, repeat('$$% ', 40), ''))""")
    return spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"),
                                 F.lit("a").alias("source"), F.length(text).alias("n_chars"))


def test_toxicity_on_held_out_texts(spark):
    docs = made_up(spark, 900)
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic").where("doc_id < 600")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(600, 900))


def test_quality_on_held_out_texts(spark):
    docs = made_up(spark, 900)
    labels = docs.selectExpr("doc_id", "int(doc_id % 7 != 0) as quality").where("doc_id < 500")
    kept = {r.doc_id for r in good_documents(docs, labels).collect()}
    assert kept == {i for i in range(900) if i % 7}


@pytest.mark.parametrize("labelled", [True, False])
def test_scorers_take_odd_rows(spark, odd_docs, no_docs, labelled):
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (5, 1, 0), (7, 0, None), (8, 1, 0), (None, 0, 1)],
                                   "doc_id long, quality int, toxic int").where(str(labelled))
    for docs, rows in ((odd_docs, 10), (no_docs, 0)):
        toxicity = score_toxicity(docs, train_toxicity(docs, labels)).collect()
        quality = with_quality(docs.drop("quality"), labels).collect()
        assert len(toxicity) == len(quality) == rows
        assert all(0 <= r.score <= 1 for r in toxicity) and all(0 <= r.quality.score <= 1 for r in quality)


def test_tokens_are_what_white_space_parts():
    texts = ["", " ", "a", " A\tb\x0b\x0cA\r\n", "\x1cx\x1f y\x85z\u3000w", "É é", "b " * 40, "a  b"]
    found = []
    for part in text_slices(pa.array(texts), 30):
        hashes, index, counts = tokens(part)
        assert counts.sum() == len(index)
        found += hashes[index].tolist()
    words = [w for text in texts for w in [*text.encode().lower().split(), None]]
    assert found == [END if w is None else xxhash.xxh3_64_intdigest(w) >> 1 or 1 for w in words]


def test_lm_scores(spark, odd_docs, no_docs):
    docs = made_up(spark, 400).withColumn("text", F.concat_ws(" ", "text", F.expr("if(doc_id % 2 = 0, 'A b c', 'D e f')")))
    rows = lm_scores(docs, F.col("doc_id") < 360).collect()
    tokens = {r.doc_id: [*r.text.lower().split(), ""] for r in docs.collect()}
    seen = Counter(t for i, words in tokens.items() if i < 360 for t in words)
    total, kinds = sum(seen.values()), len(seen)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words))
    held_out = [r for r in rows if r.doc_id >= 360]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert len(lm_scores(odd_docs, F.lit(True)).collect()) == 10
    assert {r.n_known for r in lm_scores(odd_docs, F.lit(False)).collect()} == {0}
    assert lm_scores(no_docs, F.lit(True)).count() == 0


def test_lm_scores_tell_all_contexts_apart(spark):
    """Made-up texts of random words, four copies each: two words settle the next, in 300,000 places."""
    text = F.expr("concat_ws(' ', transform(sequence(1, 1000), i -> concat('w', pmod(hash(id % 300, i), 20000))))")
    docs = spark.range(1200).select(F.col("id").alias("doc_id"), text.alias("text"))
    total = lm_scores(docs, F.lit(True)).agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens"))
    score, base = total.first()
    assert base < -4 and score > -1


def test_mixing_weights_fit_every_triple(monkeypatch):
    """Made-up counts: all tokens take part, and the weights are where their likelihood is greatest."""
    pick = np.random.default_rng(3)
    keys = np.unique(pick.integers(0, 40, (3000, 3)) @ (1 << np.array([PAIR, BITS, 0])))
    times = pick.integers(0, 4, len(keys))
    pairs = [summed(pair(keys, kind), times) for kind in (1, 2)]
    fits = []

    def noted(inputs, seen):
        weights = learn_weights(inputs, seen)
        missed = 1 / (1 + np.exp(weights @ inputs))
        fits.append((seen.sum(), np.abs(inputs @ (seen * missed) - (weights - 1 / len(inputs))).max()))
        return weights

    monkeypatch.setattr(context_mixing, "learn_weights", noted)
    mixed_logs(keys, times, pairs, np.bincount(keys & (1 << BITS) - 1, times, 1 << BITS).astype(np.int64))
    assert {seen for seen, _ in fits} == {times.sum()}
    assert max(slope for _, slope in fits) < times.sum() / 1000


def test_good_documents_keep_a_column_named_quality(spark):
    docs = made_up(spark, 200).withColumn("quality", F.lit("own"))
    labels = docs.selectExpr("doc_id", "int(doc_id % 7 != 0) as quality")
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.quality for r in kept.collect()} == {"own"}
