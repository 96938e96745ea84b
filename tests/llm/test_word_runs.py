"""Repeated words against brute force, read at once and word by word."""

from __future__ import annotations

import random

import numpy as np

from paddock.llm.word_runs import RunCatcher, text_runs, word_runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing words at every distance."""
    found = {}
    for period in range(len(words) // 4, 0, -1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found[start, end - start] = period
            start = max(start + 1, end - period)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(pick: random.Random, size: int) -> list[str]:
    """Words that repeat short passages, some of them cut off."""
    words = []
    while len(words) < size:
        words += [pick.choice("abc") for _ in range(pick.randrange(1, 12))] * pick.randrange(1, 8)
        del words[len(words) - pick.randrange(3):]
    return words


def test_runs_equal_brute_force():
    pick, total = random.Random(5), 0
    for _ in range(600):
        texts = [made_up(pick, pick.choice([0, 5, 40, 150])) for _ in range(4)]
        runs, owner = text_runs([[word.encode() for word in text] for text in texts])
        for i, text in enumerate(texts):
            expected = brute_force(text)
            assert [tuple(run) for run in runs[owner == i].tolist()] == expected
            total += len(expected)
    assert total > 2000


def test_runs_are_the_same_word_by_word():
    pick = random.Random(6)
    for _ in range(40):
        words = np.array([ord(word) for word in made_up(pick, 120)], np.uint64)
        whole, growing = RunCatcher(), RunCatcher()
        whole.append(words, len(words))
        for i in range(len(words)):
            growing.append(words[i:i + 1], i + 1)
        assert growing.runs().tolist() == whole.runs().tolist() == [list(r) for r in brute_force(words.tolist())]


def test_runs_of_odd_rows(spark, odd_docs, no_docs):
    """Repeats collapse to one period; NULLs, empty, long and repeated rows have defined results."""
    rows = [(10, "x " + "a b\tc " * 30 + "a  b d"), (11, "no " * 5), (12, "no " * 6)]
    more = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in word_runs(more).collect()}
    assert found[10] == ([(1, 92, 3)], "x a b c d")
    assert found[11] == ([], "no no no no no") and found[12] == ([(0, 6, 1)], "no")
    assert found[4] == found[5] == ([], "") and found[6] == ([], "one two") and found[None] == ([], "no id here")
    assert len(found[7][1].split()) == 30_000
    assert word_runs(no_docs).count() == 0
