"""Token ids of documents in ORC files, with indexes and Bloom filters on document ids."""

from __future__ import annotations

import operator
import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.stored import stored, with_totals_before
from paddock.llm.texts import in_slices, look_up

# Letters whose lower case is one letter of the same kind.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-įĲ-ňŊ-ž]+")
# Signs that may stand behind them; no quote or bracket, which may start a contraction or a special token.
SIGNS = "!\"#$%&*+,-./:;=?@"
# Byte-level vocabularies write a byte as itself if it is printable, else as the next free sign from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
TOKEN_ID = operator.attrgetter("id")


class WordEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer that drops white space, run by run.

    A run is what stands between two blanks; its ids are remembered. A run of
    plain letters, with or without signs behind it, goes to the tokenizer's model
    at once; any other run takes all of the tokenizer's steps. Only for tokenizers
    in which no token spans white space or joins a letter with a sign. ``most``
    bounds the memory; the ids do not depend on it.
    """

    def __init__(self, tokenizer_file: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.most = most
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode_each(self, runs: list[str]) -> list[bytes]:
        return [np.array(encoded.ids, "<u4").tobytes()
                for encoded in self.tokenizer.encode_batch(runs, add_special_tokens=False)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of lower-case words and of runs of signs, each a piece that the model merges alone."""
        ids = []
        for piece in pieces:
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(BYTE_SIGNS)
            tokens = self.model.tokenize(piece)
            ids.append(struct.pack(f"<{len(tokens)}I", *map(TOKEN_ID, tokens)))
        return ids

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """Encodes a word once for all the ways it stands: capital, before a stop or a comma."""
        stems = [run.rstrip(SIGNS) for run in runs]
        plain = [PLAIN.fullmatch(stem) is not None for stem in stems]
        words = look_up([stem.lower() for stem in compress(stems, plain)], self.words, self.encode_pieces, self.most)
        signs = look_up([run[len(stem):] for run, stem in compress(zip(runs, stems), plain)],
                        self.words, self.encode_pieces, self.most)
        joined = map(operator.add, words, signs)
        others = iter(self.encode_each([run for run, is_plain in zip(runs, plain) if not is_plain]))
        return [next(joined if is_plain else others) for is_plain in plain]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after the other, and the offsets at which texts begin and end.

        Each different run is looked up once; Arrow finds them and lays out their ids.
        """
        runs = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        found = runs.flatten().dictionary_encode()
        ids = look_up(found.dictionary.to_numpy(zero_copy_only=False).tolist(), self.runs, self.encode_runs, self.most)
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("i4")
        laid_out = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4")).take(found.indices)
        ends = np.concatenate([[0], np.cumsum(lengths[found.indices.to_numpy()])])
        return laid_out.flatten().to_numpy(), ends[runs.offsets.to_numpy()]


ENCODERS: dict[str, WordEncoder] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write (doc_id, position, ids) as ORC in ascending doc_id order.

    Ids are those of the whole text (NULL: an empty one) and ``end_id``. Files
    hold consecutive ranges of doc_id, so a reader can take stripes in parallel,
    skip row groups by their index, and find single documents by Bloom filter.
    ``position`` grows from row to row across all files. Rows of one doc_id are
    ordered by their text's checksum. ``tokenizer_file`` must be readable on
    every worker.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in ENCODERS:
            ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
        for batch in batches:
            done = 0
            for texts in in_slices(batch.column("text").to_pylist()):
                ids, offsets = ENCODERS[tokenizer_file].encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = (offsets + np.arange(len(offsets))).astype("i4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)),
                     pa.ListArray.from_arrays(offsets, ids)], ["doc_id", "ids"])
                done += len(texts)

    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = whole.withColumn("_check", F.crc32(F.col("text").cast("binary"))).repartitionByRange(
        "doc_id", "_check").sortWithinPartitions("doc_id", "_check").select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(encode, f"doc_id {id_type}, ids array<int>").select(
        "doc_id", F.monotonically_increasing_id().alias("position"), "ids").write.options(**{
            "compression": "zstd", "orc.create.index": "true", "orc.row.index.stride": "10000",
            "orc.stripe.size": str(64 << 20), "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
        }).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files``: doc_id, position, ids."""
    return spark.read.orc(path)


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = np.asarray(ids.values).view("<u4"), np.asarray(ids.offsets)
            checks = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("position"), pa.array(np.diff(ends).astype("i8")),
                 pa.array(checks, pa.int64())], ["doc_id", "position", "n_tokens", "ids_crc32"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    digests = stored(tokens.select("doc_id", "position", "ids").mapInArrow(
        digest, f"doc_id {id_type}, position long, n_tokens long, ids_crc32 long"), "digests")
    return with_totals_before(digests, ["position"], {"start": "n_tokens"}).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
