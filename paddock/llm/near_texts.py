"""Near-duplicate documents: a MinHash LSH forest finds candidates, exact Jaccard decides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.links import components, dealt_pairs, link_totals
from paddock.llm.stored import same_keys, stored
from paddock.llm.texts import combined, in_slices, word_hashes

TREES = 20
DEPTH = 8  # longest prefix that a tree can hold
WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"  # what a text with any word contains
COEFFICIENTS = np.random.default_rng(11).integers(1, 1 << 63, (2, TREES * DEPTH), np.uint64) | np.uint64(1)


def shingle_sets(texts: list[str], width: int = 5) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    sets = []
    for a, b in zip(ends - counts, ends):
        size = min(width, b - a)
        sets.append(np.unique(combined(*(hashes[a + i:b - size + 1 + i] for i in range(size))))
                    if size else np.zeros(0, np.uint64))
    return sets


def prefix_length(similarity: float, recall: float) -> int:
    """Shorten the prefixes until pairs of that similarity share one with the wanted probability."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def prefixes(shingles: np.ndarray, length: int) -> np.ndarray:
    """One key per tree: its first ``length`` minimum hashes."""
    multiply, add = (c.reshape(TREES, DEPTH)[:, :length].reshape(-1, 1) for c in COEFFICIENTS)
    least = np.full(TREES * length, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (multiply * shingles[start:start + 4096] + add).min(1))
    return combined(*least.reshape(TREES, length).T).view(np.int64)


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of pairs with at least that Jaccard similarity, without the diagonal."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    start = 0
    while start < len(column):  # about 2,000 shingles at a time
        stop = np.searchsorted(column, column[start] + 2000)
        part = np.zeros((len(sets), 2000), np.float32)
        part[owner[start:stop], column[start:stop] - column[start]] = 1
        common += part @ part.T
        start = stop
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Per row: doc_id, text_hash, class_id, n_links, component_id.

    Texts are compared by their distinct runs of five lower-cased words. Equal
    sets are one class, named by its smallest doc_id, and are compared once.
    Classes that share a prefix in any tree of the forest are compared exactly, in
    tasks of bounded size, each pair once. n_links counts the
    other rows at ``similarity`` or above; component_id is the smallest doc_id
    reachable through links. Texts without words, NULL ones too, link with
    nothing. Repeated rows are copies of each other.
    """
    return rooted_texts(docs, similarity, recall).drop("root")


def rooted_texts(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The rows of ``near_duplicates`` and each one's root, which names its component by its texts alone."""
    length = prefix_length(similarity, recall)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, trees = [], []
            for part in in_slices(batch.column("text").to_pylist()):
                for shingles in shingle_sets(part):
                    names.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None)
                    trees.append(prefixes(shingles, length) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(names, pa.string()),
                 pa.array(trees, pa.list_(pa.int64()))], ["doc_id", "text_hash", "node", "prefixes"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    signed = stored(texts.mapInArrow(
        sign, f"doc_id {id_type}, text_hash long, node string, prefixes array<long>"), "signed")
    classes = stored(signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("class_id"),
        F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")), "classes")

    tries = classes.select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = tries.groupBy("tree", "prefix").agg(F.min("node").alias("root"), F.max("node").alias("_last")).where(
        "root != _last")
    groups = components(tries.join(shared, ["tree", "prefix"]).select("node", "root"))

    members = groups.join(classes, "node").select("node", "root", "copies", "first.doc_id", "first.text_hash")
    with_text = members.join(texts, same_keys(members, texts, ["doc_id", "text_hash"])).select(
        "node", "root", "copies", "text").dropDuplicates(["node"])

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), part in rows.groupby(["root", "low", "high"]):
            linked = similar(shingle_sets(list(part["text"])), similarity)
            if low != high:
                side = part["slice"].to_numpy()
                linked &= side[:, None] != side[None, :]
            links, root = link_totals(linked, part["copies"].to_numpy(), part["node"].to_numpy())
            found.append(pd.DataFrame({"node": part["node"], "root": root, "links": links})[links > 0])
        return pd.concat(found)

    keys = tries.select("node", F.xxhash64("tree", "prefix").alias("key"))
    met = dealt_pairs(stored(with_text, "members"), ["root"], "node", 512, keys)
    links = stored(met.groupBy("task").applyInPandas(verify, "node string, root string, links long"), "links")
    return with_components(signed.drop("prefixes"), classes, links, "doc_id")


def with_components(rows: DataFrame, classes: DataFrame, links: DataFrame, row_id: str) -> DataFrame:
    """Give every row its class's n_links, component_id and root, the component's smallest node.

    Ids may be NULL or repeated, so only the root tells components apart; rows
    without a node have none.

    ``classes`` holds node, class_id and copies; ``links`` has each class's links
    and its smallest linked node, found task by task.
    """
    roots = components(links.select("node", "root"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = classes.select("node", "class_id", "copies").join(roots, "node", "left").join(counts, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("class_id").alias("component_id"))
    known = stored(placed.join(smallest, "root").select(
        "node", "root", "class_id", "component_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "components")
    return rows.join(known, "node", "left").select(
        *(rows[c] for c in rows.columns if c != "node"), F.coalesce("class_id", row_id).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", row_id).alias("component_id"), "root")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one of smallest doc_id; columns are kept.

    A document without an id stays only if none in its component has one. All
    rows without words stay. Of repeated rows with equal id and text one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_no_id"), "doc_id", "text_hash")).alias("first")
    chosen = rooted_texts(docs).where("root is not null").groupBy("root").agg(first).select("first.*")
    text = F.coalesce("text", F.lit(""))
    hashed = docs.where(text.rlike(WORD)).withColumn("_text_hash", F.xxhash64(text))
    match = hashed["doc_id"].eqNullSafe(chosen["doc_id"]) & (hashed["_text_hash"] == chosen["text_hash"])
    kept = hashed.join(chosen, match, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
    return kept.unionAll(docs.where(~text.rlike(WORD)))
