"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.stored import same_keys, stored, with_totals_before

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Target size of each source, from a table of (source, source_size).

    Sources in code-point order, NULL last, weigh 1, 2, 3 in turn and share the
    total size. No target exceeds ``most_repeats`` times its source; what lies
    above is shared out again by weight. Sources are filled in order of their
    limit per weight, so those at their limit form a prefix and one pass finds
    the level of all others. The windows run over one row per source.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_limit", F.col("source").asc_nulls_last())
    weighted = sizes.select(
        "source", "source_size",
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
        .cast("double").alias("_weight"),
        (F.lit(float(most_repeats)) * F.col("source_size")).alias("_most"))
    level = weighted.withColumn("_limit", F.col("_most") / F.col("_weight")).select(
        "*",
        F.sum("source_size").over(everything).cast("double").alias("_total"),
        F.coalesce(F.sum("_most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0.0)).alias("_filled"),
        F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)).alias("_open"))
    full = F.col("_limit") <= (F.col("_total") - F.col("_filled")) / F.col("_open")
    marked = level.withColumn("_full", full)
    rest = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_most"))).over(everything), F.lit(0.0))
    weights = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    return marked.select("source", "source_size", F.when(F.col("_full"), F.col("_most"))
                         .otherwise(rest * F.col("_weight") / weights).alias("target"))


def mix_sources(docs: DataFrame, size: Column, seed: int = 7, most_repeats: int = 3,
                carried: tuple[str, ...] = ()) -> DataFrame:
    """Add size, source_size, target and copies: how often the mix takes each document.

    Every document of a source is expected target / source_size times. The
    expected copies are summed along the source, one random offset per source
    is added, and a document is taken once for each whole number its stretch
    crosses. Rows are summed in order of size, so the size taken differs from
    the target by less than twice the largest document. Repeated rows count one
    by one; documents of size 0 and NULL sources are mixed like all others; an
    empty table gives an empty table. Only doc_id, source, size and the
    ``carried`` columns are moved between tasks and returned.
    """
    sized = stored(docs.select("doc_id", "source", size.alias("size"), *carried), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), most_repeats)
    shuffled = sized.select("source", "size", F.xxhash64("doc_id", F.lit(seed)).alias("_mixed"), "doc_id",
                            F.lit(1).cast("long").alias("_one"), *carried)
    placed = with_totals_before(shuffled, ["source", "size", "_mixed", "doc_id", *carried], {"_before": "_one"}, "source")
    joined = placed.join(targets, same_keys(placed, targets, ["source"]), "left")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Multiples of 1/1024 stay exact in the sums below.
    offset = (F.pmod(F.xxhash64(placed["source"], F.lit(seed)), F.lit(1023)) + 1) / F.lit(1024.0)
    crossed = F.floor(offset + rate * (F.col("_before") + 1)) - F.floor(offset + rate * F.col("_before"))
    return joined.select("doc_id", placed["source"], "size", "source_size", "target", crossed.alias("copies"), *carried)


def mixed_documents(docs: DataFrame, size: Column) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns kept."""
    keys = ["doc_id", "source", "_text_hash"]
    hashed = docs.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    taken = mix_sources(hashed, size, carried=("_text_hash",)).groupBy(*keys).agg(
        F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    once = hashed.join(taken, same_keys(hashed, taken, keys)).select(hashed["*"], "_copies").dropDuplicates(keys)
    return once.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
