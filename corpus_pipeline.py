"""Turn raw documents into mixed, tokenized training data, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.decontaminate import clean_documents
from paddock.llm.mixing import mixed_documents, word_count
from paddock.llm.near_texts import without_near_duplicates
from paddock.llm.quality import good_documents
from paddock.llm.queries import table, tokenizer_file
from paddock.llm.stored import stored
from paddock.llm.token_files import read_token_files, token_digests, write_token_files
from paddock.session import new_run_folder


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that co-trained classifiers hold for good."""
    return good_documents(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return clean_documents(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixed_documents(docs, word_count(F.col("text")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and report each document's place in them."""
    path = f"{new_run_folder(spark, 'tokens')}/tokens"
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), 2)
    return token_digests(read_token_files(spark, path))


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written before the next one reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
