"""Language-model scores of documents by logistic mixing of bit predictors.

Every token is a path of bits: frequent words (the head) have a code of BITS bits
by rank, all others (the tail) share code 0 and are then told apart by their own
counts. Each bit is predicted from four contexts: none, the word before, the one
before that, and both. Their evidence is exact: tables of what followed each
context, which grow with the corpus and are spread over cells of contexts. In each
cell, a set of weights for each place in the code mixes the predictions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.stored import stored

BITS = 15
PAIR = 2 * BITS + 1  # bits of a word before, which may be missing, and a code
CELL = 1_500_000  # tokens to learn from for each cell
FINER = 4  # groups of contexts in each row or column of cells
STEPS = 1024  # log probabilities travel as whole multiples of 1 / STEPS
FREQUENT = 130_000  # words whose counts every task knows; a bounded table
PIECE = 1 << 16  # triples that the fit of the mixing weights looks at together
END = 0  # stands for a text's end; no word has this hash


def text_slices(texts: pa.StringArray, most_bytes: int = 8_000_000) -> Iterator[pa.StringArray]:
    """Consecutive texts that start within the same ``most_bytes`` of the batch."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - sizes) // most_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(starts, np.append(starts[1:], len(texts))):
        yield texts.slice(start, stop - start)


def tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, for each token its place among them, and each text's number of tokens.

    Every text has one more token, its end, whose hash stands last.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten().dictionary_encode()
    names = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) >> 1 or 1 for w in names] + [END], np.int64)
    index = words.indices.to_numpy()
    real = index != (names.index(b"") if b"" in names else -1)  # white space at either end leaves an empty word
    before = np.concatenate([[0], np.cumsum(real)])
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    ends = before[offsets[1:]]
    return hashes, np.insert(index[real], ends, len(names)), np.diff(ends, prepend=0) + 1


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, best small ones, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's times."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


def merged(keys: list[bytes], times: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One table of keys and times from packed ones; unpacked ones never outgrow what is summed so far by much."""
    table, waiting, size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
    for k, t in zip(keys, times):
        waiting.append((np.cumsum(unpacked(k)), unpacked(t)))
        size += len(waiting[-1][0])
        if size > 500_000 + len(table[0]):
            table, waiting, size = summed(*map(np.concatenate, zip(table, *waiting))), [], 0
    return summed(*map(np.concatenate, zip(table, *waiting)))


def triples(code: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each token one number: the word before, the one before that, and its own code."""
    place = np.arange(len(code)) - np.repeat(np.cumsum(counts) - counts, counts)
    one, two = (np.where(place >= back, np.roll(code, back) + 1, 0) for back in (1, 2))
    return one << PAIR | two << BITS | code


def by_cell(triple: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that sort triples by cell, keeping their order in each, and the sorted cells.

    Cells form a square: the word before picks the row, the one before that the column.
    """
    cell = (triple >> PAIR) % lines * lines + (triple >> BITS & (2 << BITS) - 1) % lines
    order = np.argsort(cell, kind="stable")
    return order, cell[order]


def pair(triple: np.ndarray, kind: int) -> np.ndarray:
    """The code after the word before it (kind 1) or after the one before that (kind 2)."""
    return (triple >> (PAIR if kind == 1 else BITS) & (2 << BITS) - 1) << BITS | triple & (1 << BITS) - 1


def sides(keys: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the code: how often each key's context went its way there, and the other way.

    Keys are sorted and end in the code; what is before it is the context.
    """
    total = np.concatenate([[0], np.cumsum(times)])
    total = total.astype(np.min_scalar_type(int(total[-1])))
    above = None
    for depth in range(BITS + 1):
        starts = np.append(np.flatnonzero(np.diff(keys >> (BITS - depth), prepend=-1)), len(keys))
        below = np.repeat(np.diff(total[starts]), np.diff(starts))
        if depth:
            yield below.astype(np.float32), (above - below).astype(np.float32)
        above = below


def learn_weights(inputs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixing weights under which the inputs, log odds of what came, are likeliest; held near their mean.

    Newton's first steps look at one in 16 inputs, so that the last ones, over all, start close to the end.
    """
    even = 1 / len(inputs)
    weights = np.full(len(inputs), even)
    for step in [16] * 4 + [1] * 3:
        slope, curve = even - weights, np.eye(len(inputs))
        for start in range(0, len(times), PIECE):
            some, often = inputs[:, start:start + PIECE:step], times[start:start + PIECE:step].astype(np.float32)
            missed = 1 / (1 + np.exp(np.clip(weights.astype(np.float32) @ some, -30, 30)))
            often *= missed
            slope += some @ often
            curve += (some * (often * (1 - missed))) @ some.T
        weights += np.linalg.solve(curve, slope)
    return weights


def mixed_logs(keys: np.ndarray, times: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]],
               alone: np.ndarray) -> np.ndarray:
    """Log probability of each triple of a cell, from its own, its pairs' and its code's counts.

    The weights of each bit are learned from every triple seen, each token of
    which is taken out of the counts that predict it.
    """
    tables = [(np.arange(1 << BITS), alone), *pairs, (keys, times)]
    places = [(keys & (1 << BITS) - 1).astype(np.int32), *(np.searchsorted(known, pair(keys, kind)).astype(np.int32) for kind, (known, _) in
                                        enumerate(pairs, 1)), np.arange(len(keys), dtype=np.int32)]
    told = np.flatnonzero(times)
    learned = [at[told] for at in places]
    rarity = np.ones(len(keys))  # 1 / probability; at most e^(30 * BITS), which a double holds
    for both in zip(*(sides(*table) for table in tables)):
        weights = learn_weights(np.stack([np.log((np.maximum(own, 1) - 0.6) / (other + 0.4))[at]
                                          for (own, other), at in zip(both, learned)]), times[told])
        against = np.zeros(len(keys), np.float32)
        for weight, (own, other), at in zip(weights, both, places):
            against += (np.float32(weight) * np.log((other + 0.4) / (own + 0.4)))[at]
        rarity *= 1 + np.exp(np.minimum(against, 30))
    return -np.log(rarity)


def mixed_scores(slices: DataFrame, alone: np.ndarray, lines: int) -> DataFrame:
    """(row, bits): each text's log10 probability by the mixing model.

    ``slices`` holds the codes of many texts a row. Their distinct triples meet in
    ``lines`` x ``lines`` cells; the counts of pairs, summed over all texts, go to
    the cells of their row or column. Each cell sends its answers back to the slices.
    """
    spark = slices.sparkSession
    model = spark.sparkContext.broadcast(alone)
    block = "cell int, kind int, source long, keys binary, times binary"

    def opened(codes: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
        counts = np.frombuffer(counts, np.int32).astype(np.int64)
        return triples(unpacked(codes), counts), counts

    def blocks(keys: np.ndarray, times: np.ndarray, part: np.ndarray, kind: int, source: int | None) -> pa.RecordBatch:
        """Sorted keys, cut where ``part`` changes."""
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = np.append(starts[1:], len(keys))
        return pa.RecordBatch.from_arrays([
            pa.array(part[starts], pa.int32()), pa.array([kind] * len(starts), pa.int32()),
            pa.array([source] * len(starts), pa.int64()),
            pa.array([packed(np.diff(keys[a:b], prepend=0)) for a, b in zip(starts, ends)], pa.binary()),
            pa.array([packed(times[a:b]) for a, b in zip(starts, ends)], pa.binary())],
            ["cell", "kind", "source", "keys", "times"])

    def seen(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = opened(row["codes"], row["counts"])
        return summed(keys, np.repeat(np.frombuffer(row["learn"], np.int8), counts).astype(np.int64))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times = seen(row)
                order, cell = by_cell(keys, lines)
                yield blocks(keys[order], times[order], cell, 0, row["row"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times = seen(row)
                for kind in (1, 2):
                    pairs = pair(keys, kind)
                    group = (pairs >> BITS) % (lines * FINER)
                    found, total = summed(group << PAIR | pairs, times)
                    yield blocks(found & (1 << PAIR) - 1, total, found >> PAIR, kind, None)

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        group, kind = (k.as_py() for k in key)
        keys, times = merged(rows["keys"].to_pylist(), rows["times"].to_pylist())
        line = group % lines
        cells = [line * lines + i if kind == 1 else i * lines + line for i in range(lines)]
        found = [packed(np.diff(keys, prepend=0))], [packed(times)]
        return pa.table({"cell": pa.array(cells, pa.int32()), "kind": pa.array([kind] * lines, pa.int32()),
                         "source": pa.array([None] * lines, pa.int64()),
                         "keys": pa.array(found[0] * lines, pa.binary()), "times": pa.array(found[1] * lines, pa.binary())})

    def answer(key: tuple, rows: pa.Table) -> pa.Table:
        of_kind = [rows.filter(pc.equal(rows["kind"], kind)) for kind in range(3)]
        tables = [merged(part["keys"].to_pylist(), part["times"].to_pylist()) for part in of_kind]
        logs = np.rint(mixed_logs(*tables[0], tables[1:], model.value) * STEPS).astype(np.int32)
        asked = of_kind[0]["keys"].to_pylist()
        return pa.table({
            "row": of_kind[0]["source"], "cell": pa.array([key[0].as_py()] * len(asked), pa.int32()),
            "logs": pa.array([packed(-logs[np.searchsorted(tables[0][0], np.cumsum(unpacked(k)))]) for k in asked],
                             pa.binary())})

    def add_up(key: tuple, slices: pa.Table, answers: pa.Table) -> pa.Table:
        keys, counts = opened(slices["codes"][0].as_py(), slices["counts"][0].as_py())
        logs = np.concatenate([unpacked(x) for x in answers.sort_by("cell")["logs"].to_pylist()]) / -STEPS
        known = np.sort(keys)
        known = known[np.flatnonzero(np.diff(known, prepend=-1))]
        logs[by_cell(known, lines)[0]] = logs.copy()
        bits = np.add.reduceat(logs[np.searchsorted(known, keys)], np.cumsum(counts) - counts) / np.log(10)
        return pa.table({"row": key[0].as_py() + np.arange(len(counts)), "bits": bits})

    sums = slices.mapInArrow(count_pairs, block).repartition(2 * lines * FINER, "cell", "kind").groupBy("cell", "kind").applyInArrow(
        add, block)
    answers = slices.mapInArrow(ask, block).unionAll(sums).repartition(2 * lines * lines, "cell").groupBy(
        "cell").applyInArrow(answer, "row long, cell int, logs binary")
    return slices.groupBy("row").cogroup(answers.groupBy("row")).applyInArrow(add_up, "row long, bits double")


def lm_scores(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end.
    ``base_score`` is the log10 probability under smoothed word counts of the
    ``learn_from`` rows; ``score`` is that of the mixing model, in which, as in
    the base, all words never seen are one kind of token. Word counts, bit
    evidence and mixing weights come from all ``learn_from`` rows. Words are told apart by 63-bit hashes. NULL texts are
    empty; without rows to learn from, every word is unknown.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(learn_from, F.lit(False)).alias("learn"))
    learn = texts.where("learn")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, index, _ = tokens(part)
                times = np.bincount(index, minlength=len(hashes))
                used = times > 0
                yield pa.RecordBatch.from_arrays([pa.array(hashes[used]), pa.array(times[used])], ["word", "times"])

    counts = stored(learn.select("text").mapInArrow(count_words, "word long, times long").groupBy("word").agg(
        F.sum("times").alias("seen")), "words")
    n_all, n_words = (x or 0 for x in counts.agg(F.sum("seen"), F.count("*")).first())
    top = counts.orderBy(F.desc("seen"), "word").limit(FREQUENT).toPandas()
    top["rank"] = np.arange(1, len(top) + 1)
    top.loc[top["rank"] >= 1 << BITS, "rank"] = 0
    top = pd.concat([top, pd.DataFrame({"word": [-1], "seen": [0], "rank": [0]})]).sort_values("word")
    frequent, ranks, seen = (top[c].to_numpy(np.int64) for c in ("word", "rank", "seen"))
    alone = np.zeros(1 << BITS, np.int64)
    alone[ranks[ranks > 0]] = seen[ranks > 0]
    alone[0] = n_tail = n_all - int(alone.sum())
    tail_words = n_words - int((ranks > 0).sum())
    model = docs.sparkSession.sparkContext.broadcast((frequent, ranks, seen))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranks, seen = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                hashes, index, counts = tokens(part)
                at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                known = frequent[at] == hashes
                code = np.where(known, ranks[at], 0)[index]
                logs = np.where(known, np.log10(seen[at] + 0.1), 0)[index]
                rare = ~known[index]
                first = np.cumsum(counts) - counts
                offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), first))])
                own = batch.slice(done, len(part))
                learn = own.column("learn").to_numpy(zero_copy_only=False).astype(np.int8)
                # The codes of the whole slice stand in its first row.
                whole = [pa.array([x] + [None] * (len(part) - 1), pa.binary())
                         for x in (packed(code), counts.astype(np.int32).tobytes(), learn.tobytes())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(len(part))), own.column("doc_id"), own.column("n_bytes"),
                    pa.array(counts), pa.array(np.add.reduceat((code == 0).astype(np.int64), first)),
                    pa.array(np.add.reduceat(np.where(code > 0, logs, 0), first)),
                    pa.array(np.add.reduceat(np.where(code > 0, 0, logs), first)),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(hashes[index[rare]])), *whole],
                    ["row", "doc_id", "n_bytes", "n_tokens", "in_tail", "head", "tail", "rare", "codes", "counts", "learn"])
                done += len(part)
                row += len(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = stored(texts.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(
        encode, f"row long, doc_id {id_type}, n_bytes long, n_tokens long, in_tail long, head double, tail double, "
                "rare array<long>, codes binary, counts binary, learn binary"), "encoded")
    lines = math.isqrt(n_all // CELL) + 1
    bits = mixed_scores(encoded.where("codes is not null").select("row", "codes", "counts", "learn"), alone, lines)
    scored = encoded.select("row", "doc_id", "n_bytes", "n_tokens", "in_tail", "head", "tail",
                            F.size("rare").alias("n_rare")).join(bits, "row")

    words = encoded.select("row", F.explode("rare").alias("word"))
    rest = words.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("seen", F.lit(0)) + 0.1)).alias("_logs"), F.count("seen").alias("_known"))
    logs, known = F.col("tail") + F.coalesce("_logs", F.lit(0.0)), F.coalesce("_known", F.lit(0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") - F.col("n_rare") + known).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("head") + logs - F.col("n_tokens") * float(np.log10(n_all + 0.1 * (n_words + 1)))).alias("base_score"),
        (F.col("bits") + logs - F.col("in_tail") * float(np.log10(n_tail + 0.1 * (tail_words + 1)))).alias("score"))
