"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import combined, in_slices, word_hashes

BITS = 20  # weights: 8 MB at most


def hashed_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of every word, pair of words, and pair with one or two words between."""
    hashes, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    owners, grams = [text], [combined(hashes)]
    for gap in (1, 2, 3):
        same = text[:-gap] == text[gap:]
        owners.append(text[:-gap][same])
        grams.append(combined(hashes[:-gap], hashes[gap:] + np.uint64(gap))[same])
    return np.concatenate(owners), (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = 4, rate: float = 2.0, beta: float = 1.0,
         l1: float = 3.0, l2: float = 0.0) -> np.ndarray:
    """Weights of a logistic regression on rows of present slots; the last weight is the bias.

    Each coordinate has its own rate, which falls with its gradients so far;
    L1 keeps weights at zero that too little evidence supports.
    """
    z, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for row, label in zip(rows, labels):
            at = np.append(row, 1 << BITS)
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / rate * now
            squares[at] += slope * slope
    return weights(np.arange((1 << BITS) + 1))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_per_label: int = 6000) -> np.ndarray:
    """Weights learned from labelled texts, (doc_id, toxic) in ``labels``.

    At most ``most_per_label`` documents of each label are taken, by hash of
    their id, so the learning task is bounded. An id labelled twice counts as
    toxic if one label says so; NULL labels and ids are left out. Without labels
    all weights are 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("toxic = 1").orderBy(*by_hash).limit(most_per_label).unionAll(
        known.where("toxic = 0").orderBy(*by_hash).limit(most_per_label))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["mixed", "text"])
        grams: list[np.ndarray] = []
        for part in in_slices(list(rows["text"])):
            owner, slots = hashed_grams(part)
            ends = np.searchsorted(owner[order := np.argsort(owner, kind="stable")], np.arange(len(part) + 1))
            grams += [np.unique(slots[order][a:b]) for a, b in zip(ends, ends[1:])]
        weights = ftrl(grams, rows["toxic"].to_numpy())
        slots = np.flatnonzero(weights)
        return pd.DataFrame({"slot": slots, "weight": weights[slots]})

    learned = texts.select("text", "toxic", F.xxhash64("doc_id", F.lit(1)).alias("mixed")).groupBy().applyInPandas(
        learn, "slot long, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[learned["slot"].to_numpy(np.int64)] = learned["weight"]
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per row: doc_id and score from 0 to 1 over the whole text; NULL and empty texts get the bias alone."""
    slots = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((slots, weights[slots]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.zeros((1 << BITS) + 1)
        full[shared.value[0]] = shared.value[1]
        for batch in batches:
            scores = []
            for part in in_slices(batch.column("text").to_pylist()):
                owner, grams = hashed_grams(part)
                telling = full[grams] != 0
                present = np.unique(owner[telling] << BITS | grams[telling])
                total = np.bincount(present >> BITS, full[present & ((1 << BITS) - 1)], len(part)) + full[-1]
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([[], *scores]))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        score, f"doc_id {id_type}, score double")
