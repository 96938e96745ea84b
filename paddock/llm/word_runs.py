"""Repetitions in texts: runs of words with a period, caught while the words arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from paddock.llm.texts import combined, in_slices, look_up

REPEATS, SHORTEST = 4, 6  # a run repeats its period so often, and has so many words, at least
WORDS: dict[bytes, int] = {}


class RunCatcher:
    """Finds the runs of a growing sequence of word hashes.

    On level k, completed blocks of 2^k words keep catchers; they start every half
    block. Each appended word ends a suffix of 2^k words, which is compared, by its
    hash, with the block that ended more than half and at most a whole block before
    it. If they agree, the sequence from the one to the other has their distance as
    period and holds a square. A run with period q that repeats it four times
    contains such blocks and their next occurrence on the level where
    2^(k-1) < q <= 2^k, so none escapes. Squares that share a period merge.
    """

    def __init__(self):
        self.hashes = [np.zeros(0, np.uint64)]  # for each level, of the block that starts at each word
        self.squares = np.zeros((3, 0), np.int64)  # period, start and end of each

    def append(self, words: np.ndarray, longest: int) -> None:
        """Take in more words, of which no run is longer than ``longest``."""
        self.hashes[0] = np.concatenate([self.hashes[0], words])
        found = [self.squares, self.caught(0, len(words))]
        level, half = 1, 1
        while REPEATS * (half + 1) <= longest:
            if level == len(self.hashes):
                self.hashes.append(np.zeros(0, np.uint64))
            below, known = self.hashes[level - 1], len(self.hashes[level])
            new = combined(below[known:len(below) - half], below[known + half:])
            self.hashes[level] = np.concatenate([self.hashes[level], new])
            found.append(self.caught(level, len(new)))
            level, half = level + 1, 2 * half
        self.squares = np.concatenate(found, 1)

    def caught(self, level: int, new: int) -> np.ndarray:
        """Squares that the newest suffixes of a level make with their catchers."""
        hashes, half = self.hashes[level], (1 << level) // 2
        suffix = np.arange(len(hashes) - new, len(hashes))
        block = (suffix - 1) // half * half - half if half else suffix - 1
        suffix, block = suffix[block >= 0], block[block >= 0]
        same = hashes[suffix] == hashes[block]
        suffix, block = suffix[same], block[same]
        return np.stack([suffix - block, block, suffix + (1 << level)])

    def runs(self) -> np.ndarray:
        """Rows of start, length and smallest period of all runs so far, in this order."""
        period, start, end = self.squares[:, np.lexsort(self.squares[1::-1])]
        # Squares of one period that share at least a period are one repetition.
        apart = np.ones(len(period), bool)
        apart[1:] = (period[1:] != period[:-1]) | (start[1:] + period[1:] > end[:-1])
        first = np.flatnonzero(apart)
        period, start, end = period[first], start[first], end[np.append(first[1:], len(end))[:len(first)] - 1]
        # It may go on by less than half a block on either side.
        for level in reversed(range(len(self.hashes))):
            hashes, size = self.hashes[level], 1 << level
            able = size < period
            for side in (start, end):
                at = side - size if side is start else side - period
                fits = able & (at >= 0) & (at + period < len(hashes))
                at = np.where(fits, at, 0)
                more = fits & (hashes[at] == hashes[np.where(fits, at + period, 0)])
                side += np.where(more, -size if side is start else size, 0)
        length = end - start
        long = length >= np.maximum(SHORTEST, REPEATS * period)
        rows = np.stack([start, length, period], 1)[long]
        rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
        return rows[np.any(np.diff(rows[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def word_runs(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, runs (array of start, length, period) and collapsed.

    A run is a longest stretch of words with a period, the smallest one, that repeats
    it at least four times and has at least six words; words stand between ASCII white
    space and are numbered from 0. Runs are sorted by start, then period.
    ``collapsed`` joins by one space the words that are in no run or in the first
    period of each run that holds them. NULL and empty texts have no runs and collapse
    to an empty text. Words are told apart by 64-bit hashes.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in in_slices([text or "" for text in batch.column("text").to_pylist()]):
                words = [text.encode().split() for text in part]
                runs, owner = text_runs(words)
                offsets = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                for text in np.unique(owner):
                    dropped = np.zeros(len(words[text]) + 1, np.int64)
                    for start, length, period in runs[offsets[text]:offsets[text + 1]]:
                        dropped[start + period] += 1
                        dropped[start + length] -= 1
                    words[text] = [word for word, times in zip(words[text], np.cumsum(dropped).tolist()) if not times]
                found = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(part)), pa.ListArray.from_arrays(offsets, found),
                     pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])
                done += len(part)

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def text_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts, places counted within each text, and the number of each one's text."""
    sizes = np.array([len(words) for words in texts], np.int64)
    flat = [word for words in texts for word in words]
    hashes = np.array(look_up(flat, WORDS, lambda new: map(xxhash.xxh3_64_intdigest, new), 600_000), np.uint64)
    ends = np.cumsum(sizes)
    catcher = RunCatcher()
    # A number that occurs once stands after each text, so no run reaches into the next one.
    catcher.append(np.insert(hashes, ends, np.arange(len(texts), dtype=np.uint64)), int(sizes.max(initial=0)))
    runs = catcher.runs()
    starts = ends - sizes + np.arange(len(texts))
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[owner]
    return runs, owner
