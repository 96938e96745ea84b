"""Find benchmark passages in documents with a prefix-filtered containment join."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.stored import same_keys, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 3


def folded_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for NULL."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(folded, F.lit(WORD), F.lit(0))


def shingles(words: str, width: int) -> Column:
    """All runs of ``width`` words, joined by a blank, in order of position."""
    def run(start: Column) -> Column:
        return F.concat_ws(" ", *(F.get(words, start + i) for i in range(width)))
    return F.when(F.size(words) >= width,
                  F.transform(F.sequence(F.lit(0), F.size(words) - width), run)).otherwise(F.array())


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, window, width, parts): each run of ``window`` item words and its shingles.

    Shorter items are one window; items without words have none.
    """
    words = items.select("item_id", folded_words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - window + 1, F.lit(1)))
    runs = words.select("item_id", "_words", F.explode(starts).alias("_start")).select(
        "item_id", F.slice("_words", F.col("_start"), F.lit(window)).alias("_run"))
    parts = F.lit(None).cast("array<string>")
    for width in range(1, SHINGLE + 1):
        fits = F.size("_run") == width if width < SHINGLE else F.size("_run") >= width
        parts = F.when(fits, shingles("_run", width)).otherwise(parts)
    return runs.select("item_id", F.array_join("_run", " ").alias("window"), F.size("_run").alias("width"),
                       F.least(F.size("_run"), F.lit(SHINGLE)).alias("shingle_width"), parts.alias("parts"))


def contained_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a window occurs: doc_id, text_hash, start, stop, window.

    Shingles of the documents that no window holds are dropped at once. Of each
    window only its rarest shingle, counted over all documents, looks for
    candidates; a window with a shingle that no document holds is out. A
    candidate has to hold every shingle of the window at its place.
    """
    distinct = windows.select("window", "width", "shingle_width", "parts").distinct()
    wanted = stored(distinct.select("shingle_width", F.explode("parts").alias("shingle")).distinct(), "shingles")
    widths = [r[0] for r in wanted.select("shingle_width").distinct().orderBy("shingle_width").collect()]
    worded = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                         folded_words(F.col("text")).alias("_words"))
    found = None
    for width in widths:  # usually the full shingle width alone; 3 values at most
        each = worded.select("doc_id", "text_hash", F.lit(width).alias("shingle_width"),
                             F.posexplode(shingles("_words", width)).alias("pos", "shingle"))
        found = each if found is None else found.unionAll(each)
    if found is None:
        found = worded.select("doc_id", "text_hash", F.lit(0).alias("shingle_width"), F.lit(0).alias("pos"),
                              F.lit("").alias("shingle")).where(F.lit(False))
    found = stored(found.join(wanted, ["shingle_width", "shingle"]), "occurrences")

    counts = found.groupBy("shingle_width", "shingle").count()
    rarest = distinct.select("*", F.posexplode("parts").alias("offset", "shingle")).join(
        counts, ["shingle_width", "shingle"], "left").groupBy("window", "width", "shingle_width", "parts").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("seen"), "shingle", "offset")).alias("_rarest"))
    prefixes = stored(rarest.where("_rarest.seen > 0").select(
        "window", "width", "shingle_width", "parts", "_rarest.shingle", "_rarest.offset"), "prefixes")

    near = Window.partitionBy("doc_id", "text_hash", "shingle_width").orderBy("pos")
    reach = windows.agg(F.max("width")).first()[0] or 1
    around = found.withColumn(
        "_around", F.collect_set(F.struct("pos", "shingle")).over(near.rangeBetween(-reach, reach)))
    start = F.col("pos") - F.col("offset")
    candidates = around.join(prefixes, ["shingle_width", "shingle"]).where(start >= 0).withColumn("start", start)
    held = F.transform(F.array_sort(F.filter(
        "_around", lambda x: (x["pos"] >= F.col("start")) & (x["pos"] < F.col("start") + F.size("parts")))),
        lambda x: x["shingle"])
    return candidates.where(held == F.col("parts")).select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("width")).alias("stop"), "window").distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    A document word is hit when it lies in an occurrence of a window of
    ``window`` item words. NULL and empty texts have no words; an item without an
    id hits words but is not listed; repeated rows are reported one by one. With
    no items, no document is contaminated.
    """
    windows = stored(item_windows(items, window), "windows")
    places = stored(contained_windows(docs, windows), "places")
    keys = ["doc_id", "text_hash"]
    earlier = F.max("stop").over(Window.partitionBy(*keys).orderBy("start", "stop").rowsBetween(
        Window.unboundedPreceding, -1))
    covered = places.select(*keys, "start", "stop").distinct().select(*keys, F.greatest(
        F.lit(0), F.col("stop") - F.greatest("start", F.coalesce(earlier, F.lit(0)))).alias("_new"))
    hits = covered.groupBy(*keys).agg(F.sum("_new").alias("n_hit"))
    listed = places.select(*keys, "window").join(windows.select("window", "item_id").distinct(), "window") \
        .groupBy(*keys).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    both = hits.join(listed, same_keys(hits, listed, keys), "left").select(hits["*"], "items")
    each = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return each.join(both, same_keys(each, both, keys), "left").select(
        each["doc_id"], "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of any item; columns are kept.

    Documents whose text is NULL or has no words stay; those without an id are told apart by their texts.
    """
    places = contained_windows(docs, stored(item_windows(items, window), "windows"))
    hit = stored(places.select("doc_id", F.col("text_hash").alias("_text_hash")).distinct(), "hit")
    hashed = docs.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    return hashed.join(hit, same_keys(hashed, hit, ["doc_id", "_text_hash"]), "left_anti").select(*docs.columns)
