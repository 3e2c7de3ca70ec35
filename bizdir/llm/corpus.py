"""The text jobs over a folder of corpus tables, one function of (spark, folder) each.

The folder holds ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, ...) as Parquet.
Vocabularies are read from the folder in the environment variable TOKENIZER_DIR,
which every executor must have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bizdir.llm import (
    fertility,
    grammar,
    leaks,
    licences,
    packing,
    perplexity,
    phrases,
    repeats,
    sharding,
    simhash,
    toxicity,
    urls,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    """The path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when 100-byte strings that stand earlier in the corpus are removed."""
    return repeats.repeats_removed(spark, read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, also reworded."""
    return leaks.find_leaks(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id among its near-copies."""
    return simhash.simhash_groups(spark, read(spark, folder, "documents"), shingle_words=4, bits=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in written training sequences of 2048 tokens, and their checksum there."""
    sequences = packing.pack_documents(spark, read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), 2048)
    return packing.check_sums(sequences)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether it is kept."""
    return perplexity.judge_quality(spark, read(spark, folder, "documents"), read(spark, folder, "labels"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the grammar-compressed files, and their checksum."""
    return grammar.store_tokens(spark, read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


# Hosts and paths that the crawl's pages are judged by.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, the rule that fits best and its verdict."""
    return urls.filter_urls(spark, read(spark, folder, "pages"), URL_RULES)


def tokeniser_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """How tokenisers cut each document up, and whether it is kept for that."""
    docs = read(spark, folder, "documents")
    return fertility.judge_fertility(spark, docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 16 with nearly equal bytes, and its slot there."""
    return sharding.shard_by_bytes(spark, read(spark, folder, "documents"), 16)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that state a known licence."""
    return licences.find_licences(read(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that belong together most."""
    return phrases.find_phrases(spark, read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance to be toxic, by a model of the labelled ones."""
    return toxicity.judge_toxicity(spark, read(spark, folder, "documents"), read(spark, folder, "labels"))
