"""Short codes for embeddings: each part of a vector names its nearest entry in a learned codebook."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.stored import stored

SCALE = 1024  # components become whole multiples of 1 / SCALE
MOST = 2.0 ** 18  # components from here on would give errors beyond a long
GROUP = 32  # codebook entries that share a bound


def whole_components(vector: Column) -> Column:
    """Components as scaled whole numbers; NULL if any is missing, not finite or of size MOST or more."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST)) & (F.size(vector) > 0)
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole numbers; wide ones need more digits than a double has."""
    kind = float if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < 2 ** 20 else np.longdouble
    points, entries = points.astype(kind), entries.astype(kind)
    return (points * points).sum(1)[:, None] - 2 * points @ entries.T + (entries * entries).sum(1)


def nearest_entries(points: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray,
                    books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest entry in the newest of ``books`` and its squared distance; ties go to lower indexes.

    ``bounds`` holds, for each group of entries, a distance below which none of them
    was in the round that ``stamps`` names. Since then it can have shrunk by no more
    than the group's entries have truly moved between that round's codebook and the
    newest one; steps there and back cancel out. Only groups that may hold an entry
    as near as the best of the point's own group are scanned; they get new bounds.
    """
    newest, groups = books[-1], np.arange(0, books.shape[1], GROUP)
    moved = np.maximum.reduceat(np.linalg.norm(newest - books, axis=2), groups, axis=1)
    least = bounds - moved[stamps, np.arange(len(groups))] - 1e-6
    found, entry = np.full(least.shape, np.inf), np.zeros(least.shape, np.int64)

    def scan(due: np.ndarray) -> None:
        for group, first in enumerate(groups):
            rows = np.flatnonzero(due[:, group])
            far = squared_distances(points[rows], newest[first:first + GROUP])
            entry[rows, group] = first + far.argmin(1)
            found[rows, group] = far.min(1)

    own = codes[:, None] // GROUP == np.arange(len(groups))
    scan(own)
    scan(~own & (least <= np.sqrt(found.min(1))[:, None]))
    scanned = np.isfinite(found)
    bounds = np.where(scanned, np.floor(np.sqrt(np.where(scanned, found, 0))), bounds).astype(np.int64)
    best = np.arange(len(points)), found.argmin(1)
    return entry[best], found[best].astype(np.int64), bounds, np.where(scanned, len(books) - 1, stamps)


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A list column whose lists are equally long, as one row each."""
    return batch.column(column).flatten().to_numpy().reshape(len(batch), -1)


def lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.astype(np.int32).ravel()), rows.shape[1]).cast(
        pa.list_(pa.int32()))


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256,
                 rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """(rows of vec_id, label, codes, error; codebooks as parts x entries x components).

    Components become whole numbers, floor(1024 x), and vectors are cut into equal
    parts. The codebook of a part starts as that part of the vectors with the
    smallest ids. Each round assigns every part to its nearest entry (ties to the
    lower index), then moves each entry to the rounded-down mean of its parts; unused
    entries stay. A last assignment gives the codes; ``error`` is a vector's squared
    distance to its entries.

    Left out are vectors that are NULL or empty, hold components that are NULL, not
    finite or 2^18 or more in size, or differ in length from the one with the smallest
    id. If a length can't be cut equally, zeros follow. Rows without an id come last;
    repeated rows count each time. Without vectors, codebooks have no entries.

    Every round is one pass over rows that carry their codes and bounds along, and
    one that sums components per entry. Only codebooks reach the driver.
    """
    whole = vectors.select("vec_id", "label", whole_components(F.col("embedding")).alias("components")).where(
        "components is not null")
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "components").select("components").limit(entries).collect()
    length = len(first[0].components) if first else parts
    width = -(-length // parts)
    start = [r.components + [0] * (parts * width - length) for r in first if len(r.components) == length]
    books = [np.array(start, np.int64).reshape(-1, parts, width).transpose(1, 0, 2)]
    n_entries = len(start)
    n_bounds = parts * -(-n_entries // GROUP)
    zeros = [F.array_repeat(F.lit(0), n) for n in (parts * width - length, parts, n_bounds)]
    rows = whole.where(F.size("components") == length).select(
        "vec_id", "label", F.concat("components", zeros[0]).alias("components"), zeros[1].alias("codes"),
        zeros[2].alias("bounds"), zeros[2].alias("stamps"), F.lit(0).cast("long").alias("error"))

    def assigned(rows: DataFrame) -> DataFrame:
        history = rows.sparkSession.sparkContext.broadcast(np.array(books))

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                points, codes, bounds, stamps = (
                    matrix(batch, c).reshape(len(batch), parts, -1) for c in ("components", "codes", "bounds", "stamps"))
                found = [nearest_entries(points[:, p], codes[:, p, 0], bounds[:, p], stamps[:, p], history.value[:, p])
                         for p in range(parts)]
                codes, errors, bounds, stamps = (np.stack(columns, 1) for columns in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("vec_id", "label", "components")), lists(codes),
                     *(lists(x.reshape(len(batch), -1)) for x in (bounds, stamps)), pa.array(errors.sum(1))],
                    batch.schema.names)

        return stored(rows.mapInArrow(assign, rows.schema), "codes")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of components and numbers of vectors, for each part and entry."""
        total = np.zeros(parts * n_entries * (width + 1), np.int64)
        for batch in batches:
            points = matrix(batch, "components").reshape(len(batch), parts, width)
            counted = np.concatenate([points, np.ones((len(batch), parts, 1), int)], 2)
            place = (matrix(batch, "codes") + np.arange(parts) * n_entries)[:, :, None] * (width + 1) + np.arange(width + 1)
            total += np.bincount(place.ravel(), counted.ravel(), len(total)).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "total"])

    for _ in range(rounds):
        rows = assigned(rows)
        sums = rows.select("components", "codes").mapInArrow(add_up, "place long, total long").groupBy("place").agg(
            F.sum("total").alias("total")).toPandas()
        total = np.zeros((parts, n_entries, width + 1), np.int64)
        np.put(total, sums["place"], sums["total"])
        count = total[:, :, -1:]
        books.append(np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books[-1]))
    return assigned(rows).select("vec_id", "label", "codes", "error"), books[-1]
