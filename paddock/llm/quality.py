"""Document quality by co-training a classifier of contents and one of metadata."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.stored import stored

COLUMNS = ["text", "lang", "source", "n_chars"]
CONTENT, METADATA = 12, 26  # numbers in each view


def content_view(text: str | None) -> list[float]:
    """Shares of kinds of characters and words in a text; all 0 for an empty one."""
    if not text:
        return [0.0] * CONTENT
    seen = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256) / len(text)
    words = text.split()
    return [seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum(), seen[128:].sum(), seen[44] + seen[46],
            seen[33] + seen[63], seen[35:39].sum() + seen[42], seen[124], seen[10],
            len(set(words)) / max(1, len(words)), len(words) / len(text), math.log1p(len(words)) / 10]


def metadata_view(lang: str | None, source: str | None, n_chars: float | None) -> list[float]:
    """Language and source, each hashed to a few slots, and the stated length."""
    slots = [0.0] * METADATA
    slots[zlib.crc32(str(lang).encode()) % 8] = 1.0
    slots[8 + zlib.crc32(str(source).encode()) % 16] = 1.0
    slots[24] = math.log1p(n_chars) / 10 if n_chars and n_chars > 0 else 0.0
    slots[25] = slots[24] ** 2
    return slots


def views(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    n_chars = rows["n_chars"].astype(float).fillna(0.0)
    return (np.array([content_view(t) for t in rows["text"]]).reshape(len(rows), CONTENT),
            np.array([metadata_view(*x) for x in zip(rows["lang"], rows["source"], n_chars)]).reshape(len(rows), METADATA))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
    return w


def logit(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def opened(blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Both views of the rows that were packed into blocks."""
    rows = np.frombuffer(b"".join(blocks), np.float32).reshape(-1, CONTENT + METADATA).astype(float)
    return rows[:, :CONTENT], rows[:, CONTENT:]


def pool_sums(pool: DataFrame, guessing: list[np.ndarray], models: list[np.ndarray],
              sure: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, curvature and slope of the loss over the pool rows that the other view is sure of.

    Tasks add up their own rows; the sums of all tasks have one number for each
    pair of weights, whatever the size of the pool.
    """
    sizes = [len(w) for w in models]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((n, n + 1)) for n in sizes]
        for batch in batches:
            for block in batch.column("rows").to_pylist():
                both = opened([block])
                for i, w in enumerate(models):
                    guess = logit(guessing[1 - i], both[1 - i])
                    told = np.abs(guess) >= math.log(sure / (1 - sure))
                    x = np.column_stack([both[i], np.ones(len(guess))])[told]
                    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                    sums[i] += x.T @ np.column_stack([x * (p * (1 - p))[:, None], p - (guess[told] > 0)])
        values = np.concatenate([s.ravel() for s in sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    found = pool.select("rows").mapInArrow(add, "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value")).toPandas()
    total = np.zeros(sum(n * (n + 1) for n in sizes))
    total[found["place"]] = found["value"]
    parts = np.split(total, [sizes[0] * (sizes[0] + 1)])
    return [(s[:, :-1], s[:, -1]) for s in (part.reshape(n, n + 1) for part, n in zip(parts, sizes))]


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: DataFrame, rounds: int = 3,
             sure: float = 0.95, steps: int = 10,
             ridge: float = 0.01) -> Callable[[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Learn two views together; returns the scorer (columns: content, metadata, both; 0 to 1).

    In each round a view labels the pool rows it is sure of for the other view to
    learn from. Every third labelled row is kept out of that: on those rows each
    view's logit is calibrated, then the calibrated views are weighed. ``pool``
    holds packed rows; each of Newton's steps sums over all of them in Spark tasks.
    """
    held = np.arange(len(y)) % 3 == 2
    known = [np.column_stack([v, np.ones(len(v))])[~held] for v in labelled]
    models = [logistic(v[~held], y[~held]) for v in labelled]
    for _ in range(rounds):
        guessing, models = models, [np.zeros_like(w) for w in models]
        for _ in range(steps):
            moves = []
            for x, w, (curve, slope) in zip(known, models, pool_sums(pool, guessing, models, sure)):
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                curve = curve + (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
                moves.append(np.linalg.solve(curve, slope + x.T @ (p - y[~held]) + ridge * w))
            models = [w - move for w, move in zip(models, moves)]
            if max(np.abs(move).max() for move in moves) < 0.01:
                break
    scales = [logistic(logit(w, v[held])[:, None], y[held]) for w, v in zip(models, labelled)]

    def calibrated(rows: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.column_stack([logit(s, logit(w, v)[:, None]) for s, w, v in zip(scales, models, rows)])

    weigh = logistic(calibrated([v[held] for v in labelled]), y[held])

    def score(rows: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        each = calibrated(rows)
        return 1 / (1 + np.exp(-np.column_stack([each, logit(weigh, each)])))

    return score


def with_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 9000, name: str = "quality") -> DataFrame:
    """Add a column, ``quality`` unless ``name`` says otherwise: struct of content, metadata and score, each the probability of good quality.

    Learns from at most ``most_labelled`` rows of (doc_id, quality) in ``labels``,
    picked by hash of their id, and from all other documents, as unlabelled
    ones; scores every whole text. NULLs count as empty texts or as values of
    their own. Without labels of both kinds every document scores 1.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("_label"))
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    # At most most_labelled ids: small enough to send to the texts.
    picked = known.join(ids, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    rows = docs.select("doc_id", *COLUMNS).join(F.broadcast(picked), "doc_id", "left").select(
        *COLUMNS, "_label", F.xxhash64("doc_id").alias("_order"))

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each labelled document, one for all others of a batch."""
        for part in parts:
            both = np.hstack(views(part)).astype(np.float32)
            told = part["_label"].notna().to_numpy()
            yield pd.DataFrame({"label": [*part["_label"][told], None], "order": [*part["_order"][told], 0],
                                "rows": [*(r.tobytes() for r in both[told]), both[~told].tobytes()]})

    seen = stored(rows.mapInPandas(pack, "label double, `order` long, rows binary"), "views")
    told = seen.where("label is not null").orderBy("order", "rows").limit(most_labelled).toPandas()
    if told["label"].nunique() < 2:
        return docs.withColumn(name, F.expr(
            "named_struct('content', 1.0D, 'metadata', 1.0D, 'score', 1.0D)"))
    scorer = co_train(opened(told["rows"].tolist()), (told["label"] > 0).to_numpy(float), seen.where("label is null"))

    @F.pandas_udf("content double, metadata double, score double")
    def quality(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame({"text": text, "lang": lang, "source": source, "n_chars": n_chars})
        return pd.DataFrame(scorer(views(rows)), columns=["content", "metadata", "score"])

    return docs.withColumn(name, quality(*COLUMNS))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose quality scores ``least`` or more, with their own columns.

    NULLs are scored like empty texts or as values of their own, never dropped for being NULL.
    """
    scored = with_quality(docs, labels, name="_quality")
    return scored.where(F.col("_quality.score") >= least).select(*docs.columns)
