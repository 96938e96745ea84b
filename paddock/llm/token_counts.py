"""Token counts of documents: a compiled transducer splits texts, the tokenizers library counts each distinct piece."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import in_slices, look_up

# Character classes. The letters are those of 's 't 'm 'd 're 've 'll.
BLANK, SPACE, LETTER, NUMBER, OTHER, QUOTE, STMD, R, V, E, L, END = range(12)
LETTERS = {LETTER, STMD, R, V, E, L}
SPACES = "\t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
# Both are no characters of valid text: one ends a document, one stands for a special token.
DOCUMENT_END, SPECIAL = "\ud801", "\ud800"
STATES = ["start", "letters", "numbers", "others", "quote", "quote r", "quote v", "quote l",
          "blank", "space", "spaces+blank", "spaces"]
HERE, BEFORE = 1, 2  # a piece starts at this character, or at the one before


def transition(state: str, kind: int) -> tuple[str, int]:
    """Next state, and where pieces start, when a character of class ``kind`` is read.

    The pieces are contractions, runs of letters, numbers or other signs with
    one blank before them, and white space up to the last one before a word.
    """
    if state in ("quote r", "quote v", "quote l"):
        if kind == (L if state == "quote l" else E):
            return "start", 0
        after, starts = transition("letters", kind)  # the letter began a word of its own
        return after, starts | BEFORE
    if kind == END:
        return "start", HERE
    if kind in (BLANK, SPACE):
        run = state in ("blank", "space", "spaces+blank", "spaces")
        return {(False, BLANK): "blank", (False, SPACE): "space", (True, BLANK): "spaces+blank",
                (True, SPACE): "spaces"}[run, kind], 0 if run else HERE
    word = "letters" if kind in LETTERS else "numbers" if kind == NUMBER else "others"
    if state == "blank":
        return word, 0
    if state == "spaces+blank":
        return word, BEFORE
    if state == "quote" and kind in (STMD, R, V, L):
        return {STMD: "start", R: "quote r", V: "quote v", L: "quote l"}[kind], 0
    if word == state or (state == "quote" and word == "others"):
        return word, 0
    return "quote" if kind == QUOTE else word, HERE | (BEFORE if state == "spaces" else 0)


def compiled() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables: next state and piece starts by class * states + state; class by code point."""
    steps = [transition(s, k) for k in range(12) for s in STATES]
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        if (group := unicodedata.category(chr(code))[0]) in "LN":
            classes[code] = LETTER if group == "L" else NUMBER
    for kind, characters in ((SPACE, SPACES), (BLANK, " "), (QUOTE, "'"), (STMD, "stmd"), (R, "r"), (V, "v"),
                             (E, "e"), (L, "l"), (END, DOCUMENT_END + SPECIAL)):
        classes[[ord(c) for c in characters]] = kind
    return np.array([STATES.index(s) for s, _ in steps], np.uint8), np.array([b for _, b in steps], np.uint8), classes


def piece_starts(kinds: np.ndarray, after: np.ndarray, marks: np.ndarray, chunk: int = 256) -> np.ndarray:
    """Positions at which pieces start, by running the transducer over all chunks side by side.

    First every chunk is run from every state, which gives its state map. A
    parallel prefix scan composes the maps, so that each chunk's true entry state
    is known; a second run from there emits the piece starts.
    """
    n, states = -(-len(kinds) // chunk), len(STATES)
    padded = np.full(n * chunk, END, np.uint8)
    padded[:len(kinds)] = kinds
    columns = padded.reshape(n, chunk).T.astype(np.int16) * states
    maps = np.tile(np.arange(states, dtype=np.uint8), (n, 1))
    for column in columns:
        maps = after.take(maps + column[:, None])
    reach = 1
    while reach < n:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.concatenate([[0], maps[:-1, 0]]).astype(np.uint8)
    out = np.empty((chunk, n), np.uint8)
    for i, column in enumerate(columns):
        at = state + column
        out[i] = marks.take(at)
        state = after.take(at)
    emitted = out.T.ravel()
    starts = (emitted & HERE) > 0
    starts[:-1] |= (emitted[1:] & BEFORE) > 0
    return np.flatnonzero(starts[:len(kinds)])


class TokenCounter:
    """Counts tokens of byte-level BPE texts.

    Splitting is a transducer. The merges are not compiled: the tokenizers library
    counts a piece when it is first seen, and the count is remembered. ``most``
    bounds the counts kept; results do not depend on it.
    """

    def __init__(self, tokenizer_file: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.specials = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()),
                               key=len, reverse=True)
        self.after, self.marks, self.classes = compiled()
        self.most = most
        self.emitted: dict[str, int] = {}

    def compile_pieces(self, pieces: list[str]) -> list[int]:
        marks = {DOCUMENT_END: 0, SPECIAL: 1}
        encoded = self.tokenizer.encode_batch(["" if p in marks else p for p in pieces], add_special_tokens=False)
        return [marks.get(piece, len(x)) for piece, x in zip(pieces, encoded)]

    def count(self, texts: list[str]) -> np.ndarray:
        for special in self.specials:
            texts = [t.replace(special, SPECIAL) if special in t else t for t in texts]
        joined = DOCUMENT_END.join(texts) + DOCUMENT_END
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.classes[codes]
        starts = piece_starts(kinds, self.after, self.marks)
        pieces = [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)])]
        counts = np.array(look_up(pieces, self.emitted, self.compile_pieces, self.most), np.int64)
        ends = np.flatnonzero(codes[starts] == ord(DOCUMENT_END))
        return np.diff(np.concatenate([[0], np.cumsum(counts)[ends]]))


COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens, over whole texts.

    NULL texts count as empty. ``tokenizer_file`` holds a byte-level BPE that
    splits at contractions, and must be readable on every worker.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in COUNTERS:
            COUNTERS[tokenizer_file] = TokenCounter(tokenizer_file)
        for batch in batches:
            counts = [COUNTERS[tokenizer_file].count(part) for part in in_slices(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(np.concatenate([[], *counts]).astype("i8"))],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long")
