"""Helpers for texts inside Python tasks: slices of a batch, remembered values, hashed words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import xxhash


def in_slices(texts: list[str], most_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``most_chars`` together; a longer text comes alone."""
    part, chars = [], 0
    for text in texts:
        if part and chars + len(text) > most_chars:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text)
    if part:
        yield part


def look_up(keys: list[str], known: dict, compute: Callable[[list[str]], Iterable], most: int) -> list:
    """Values of all keys; unknown ones are computed together, once each, and remembered.

    ``known`` is emptied first if it holds more than ``most`` keys.
    """
    if len(known) > most:
        known.clear()
    values = list(map(known.get, keys))
    unknown = [i for i, value in enumerate(values) if value is None]
    new = list({keys[i] for i in unknown})
    known.update(zip(new, compute(new)))
    for i in unknown:
        values[i] = known[keys[i]]
    return values


# ASCII letters in lower case, digits and all non-ASCII bytes stand for themselves; the rest parts words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
HASHES: dict[bytes, int] = {}


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, one text after the other, and each text's number of words."""
    words = [text.encode().translate(FOLD).split() for text in texts]
    hashes = look_up(list(chain.from_iterable(words)), HASHES, lambda new: map(xxhash.xxh3_64_intdigest, new), 600_000)
    return np.array(hashes, np.uint64), np.array([len(w) for w in words], np.int64)


def combined(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each run of hashes; their order counts."""
    total = np.zeros(len(hashes[0]), np.uint64)
    for part in hashes:
        total = (total ^ part) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total
