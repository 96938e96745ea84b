"""One function per training-data job, each ``(spark, tables_dir)`` over whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.context_mixing import lm_scores
from paddock.llm.decontaminate import benchmark_overlap
from paddock.llm.exact_copies import exact_copies
from paddock.llm.kd_shards import document_shards
from paddock.llm.mixing import mix_sources, word_count
from paddock.llm.near_texts import near_duplicates
from paddock.llm.near_vectors import near_vectors
from paddock.llm.quality import with_quality
from paddock.llm.stored import same_keys, stored
from paddock.llm.token_counts import count_tokens
from paddock.llm.token_files import read_token_files, token_digests, write_token_files
from paddock.llm.toxicity import score_toxicity, train_toxicity
from paddock.llm.vector_codes import vector_codes
from paddock.session import new_run_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1,024."""
    counts = count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as ORC token files, read them back and report what they hold."""
    path = f"{new_run_folder(spark, 'tokens')}/tokens"
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), 2)
    return token_digests(read_token_files(spark, path))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    return benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source")


def document_shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot, in 16 shards of near-equal bytes."""
    return document_shards(table(spark, tables_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, by contents, by metadata and by both."""
    scored = with_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scored.select("doc_id", F.col("quality.content").alias("content_score"),
                         F.col("quality.metadata").alias("metadata_score"), F.col("quality.score").alias("score"),
                         (F.col("quality.score") >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of all ids is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    weights = train_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies and near copies of each document: how many there are, and the group they form."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label and almost equal direction, and the groups they form."""
    found = near_vectors(table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id",
                        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document and its bits per byte; a tenth of all ids is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = lm_scores(table(spark, tables_dir, "documents"), ~held_out)
    bits = -F.col("score") / F.log10(F.lit(2.0)) / F.greatest("n_bytes", F.lit(1))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", bits.alias("bits_per_byte"))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of equal text but for white space, and the longest of each group, which stays."""
    return exact_copies(table(spark, tables_dir, "documents"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings as four bytes each, and what the codes lose, by vector and by label."""
    coded, codebooks = vector_codes(table(spark, tables_dir, "embeddings"))
    lost = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(lost, same_keys(coded, lost, ["label"])).select(
        "vec_id", F.array_join(code, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
