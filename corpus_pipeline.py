"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept. Its result is written
below the session's checkpoint folder and read again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizdir.llm import corpus, leaks, packing, perplexity, repeats, simhash
from bizdir.sources.store import new_run_folder, write_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted text."""
    return perplexity.keep_good(spark, docs, corpus.read(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_of_each(spark, docs, shingle_words=4, bits=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long strings that others hold already."""
    return repeats.without_repeats(spark, docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.without_leaks(spark, docs, corpus.read(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return packing.pack_documents(spark, docs, corpus.vocabulary("word_bpe_49k.json"), 2048)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    out = new_run_folder(spark, "corpus")
    docs = corpus.read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{out}/{number}")
    return docs
