"""Token counts and token files against the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from paddock.llm.token_counts import TokenCounter, count_tokens, transition
from paddock.llm.token_files import WordEncoder, read_token_files, token_digests, write_token_files

PIECES = [" ", "  ", "\n", "\t", "'", "s", "'re", "'ve", "'ll", "r", "l", "x", "A", "é", "12", "!", "''", ".", ",",
          "<|endoftext|>", "<|ENDOFTEXT|>", "　", "日", "\x1c", "²", "\r\n", "́", "İ", "Σ", "\x85"]


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def scrambled() -> list[str]:
    """Made-up texts that mix everything that splitting depends on."""
    pick = random.Random(5)
    return ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 14))) for _ in range(5000)]


def test_counts_equal_the_tokenizer(scrambled):
    counter = TokenCounter(vocabulary("byte_bpe_50k.json"), most=500)
    encoded = counter.tokenizer.encode_batch(scrambled, add_special_tokens=False)
    assert counter.count(scrambled).tolist() == [len(x.ids) for x in encoded]
    assert [counter.count([t])[0] for t in scrambled[:50]] == [len(x.ids) for x in encoded[:50]]


def test_an_unfinished_contraction_gives_back_its_letter():
    assert transition("quote r", 9) == ("start", 0)
    assert transition("quote r", 0)[1] == 3


def test_ids_equal_the_tokenizer(scrambled):
    encoder = WordEncoder(vocabulary("word_bpe_49k.json"), most=500)
    encoded = encoder.tokenizer.encode_batch(scrambled, add_special_tokens=False)
    ids, ends = encoder.encode(scrambled)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [x.ids for x in encoded]


def test_plain_words_equal_the_tokenizer():
    """Every sign below 0x250 alone, behind a letter, and between a letter and more signs."""
    encoder = WordEncoder(vocabulary("word_bpe_49k.json"))
    runs = [a + chr(c) + b for c in range(33, 0x250) for a, b in (("", ""), ("x", "."), ("X", "!y"), ("", "1,'s"))]
    runs += ["İstanbul", "ﬁne", "a\u0301b", "한국어", "ΑΣ", "don't", "x<|endoftext|>.", "naïve)", "Œuvre...", ""]
    assert encoder.encode_runs(runs) == encoder.encode_each(runs)


def test_counts_of_odd_rows(odd_docs, no_docs):
    name = vocabulary("byte_bpe_50k.json")
    rows = count_tokens(odd_docs, name).collect()
    assert len(rows) == 10
    assert {r.n_tokens for r in rows if r.doc_id in (4, 5)} == {0}
    assert count_tokens(no_docs, name).count() == 0


def test_files_round_trip(spark, odd_docs, no_docs, scratch):
    name = vocabulary("word_bpe_49k.json")
    write_token_files(odd_docs, f"{scratch}/tokens", name, 2)
    read = read_token_files(spark, f"{scratch}/tokens").orderBy("position").collect()
    tokenizer = WordEncoder(name).tokenizer
    whole = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in odd_docs.collect()}
    assert [r.doc_id for r in read] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    assert all(r.ids == whole[r.doc_id] for r in read)
    digests = sorted(token_digests(read_token_files(spark, f"{scratch}/tokens")).collect(), key=lambda r: r.start)
    assert [r.start for r in digests] == np.cumsum([0] + [len(r.ids) for r in read])[:-1].tolist()
    write_token_files(no_docs, f"{scratch}/none", name, 2)
    assert token_digests(read_token_files(spark, f"{scratch}/none")).count() == 0
