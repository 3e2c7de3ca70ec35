"""Rejecting texts that public tokenisers cut up unlike their language's other texts.

Three measures per text: characters per token of a byte-level vocabulary, the share of
tokens that stand for single bytes because a piece vocabulary knows no better, and the
entropy of its tokens. Each language has its own bands, found from all of its texts of
about the same length. Plain rules on repeats and length come first.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.llm.text import Remembered, slices, spaced_word_ids
from bizdir.sources.store import bounded_broadcast, new_run_folder, write_table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8
COUNT = 1 << 31  # marks a number among piece ids
LEAST_WORDS, MOST_REPEATED = 20, 30  # words; percent of them

MEASURES = ("chars_per_token", "fallback_share", "entropy")

# A band has the centre of the shortest interval that holds half of the texts, which
# stays among the usual ones while fewer than half are odd. It reaches TIMES as far as
# that interval, and a measure has this much room at least.
STEPS, TIMES = 20, 5.0
ROOM = {"chars_per_token": 0.2, "fallback_share": 0.05, "entropy": 0.3}

# What the language's other lengths say counts as much as this many texts of a length at most.
NEIGHBOUR_TEXTS = 10


@cache
def known_words(byte_file: str, piece_file: str) -> tuple[Remembered, np.ndarray]:
    """How two vocabularies cut up a word, and which piece ids stand for a single byte.

    A word's value is a run of unsigned 32-bit integers as bytes: COUNT plus the
    number of tokens of the word with a space before it, then its piece ids.
    """
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokens, model = spaced_word_ids(Tokenizer.from_file(byte_file)), SentencePieceProcessor(model_file=piece_file)

    def cut_up(words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        both = zip(tokens(texts), model.encode(texts, num_threads=1), strict=True)
        return [array("I", [COUNT + len(ids), *pieces]).tobytes() for ids, pieces in both]

    single = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return Remembered(make_all=cut_up), single


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of WINDOW words that the text holds twice or more."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    _, which, found = np.unique(window, return_inverse=True, return_counts=True)
    again = (found[which] > 1).astype(np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += again
    edges[WINDOW:] -= again
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str, known: Remembered, single: np.ndarray) -> tuple:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    base = len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)
    known.learn(words)
    values = np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32)
    counts = values >= COUNT
    ids = values[~counts]
    if not len(ids):
        return *base, 0, None, None, None
    tokens = int((values[counts] - np.uint32(COUNT)).sum())
    _, found = np.unique(ids, return_counts=True)
    share = found / len(ids)
    entropy = float(-(share * np.log2(share)).sum())
    return *base, len(ids), chars / tokens, float(single[ids].mean()), entropy


def shortest_half(levels: Column) -> Column:
    """centre and reach (half the width) of the shortest interval between two of STEPS + 1 even quantiles that holds half of all."""

    def interval(i: int) -> Column:
        low, high = levels[i], levels[i + STEPS // 2]
        return F.struct(((high - low) / 2).alias("reach"), ((high + low) / 2).alias("centre"))

    return F.array_min(F.array(*map(interval, range(STEPS - STEPS // 2 + 1))))


def usual_levels(measured: DataFrame) -> DataFrame:
    """For each lang and size_class the shortest half of each measure. Copies of a text count once."""
    quantiles = [i / STEPS for i in range(STEPS + 1)]
    return (
        measured.where("NOT base_failed")
        .select("lang", "size_class", *MEASURES)
        .distinct()
        .groupBy("lang", "size_class")
        .agg(F.count("*").alias("n"), *(F.percentile_approx(m, quantiles).alias(m) for m in MEASURES))
        .select("lang", "size_class", "n", *(shortest_half(F.col(m)).alias(f"{m}_usual") for m in MEASURES))
    )


def with_neighbours(levels: DataFrame) -> DataFrame:
    """Blend each group's levels with those of its language's other lengths, near ones first, by their numbers of texts.

    The shortest half of few texts is too narrow by chance, which Rousseeuw's factor
    of 1 + 5 / n makes up for. A language's only text has nothing to be compared with.
    """
    near = levels.select("lang", F.struct(*levels.columns[1:]).alias("near"))
    apart = F.abs(F.col("size_class") - F.col("near.size_class"))
    weight = F.when(apart > 0, F.col("near.n") / F.pow(F.lit(4.0), apart))
    parts = [(m, part) for m in MEASURES for part in ("reach", "centre")]
    others = [(F.sum(weight * F.col(f"near.{m}_usual.{part}")) / F.sum(weight)).alias(f"{m}_{part}") for m, part in parts]
    own = [F.first(f"{m}_usual").alias(f"{m}_usual") for m in MEASURES]
    both = levels.join(near, "lang").groupBy("lang", "size_class").agg(
        F.first("n").alias("n"), F.least(F.coalesce(F.sum(weight), F.lit(0.0)), F.lit(NEIGHBOUR_TEXTS)).alias("more"), *own, *others
    )

    def blend(m: str, part: str) -> Column:
        alone, other = F.col(f"{m}_usual.{part}"), F.col(f"{m}_{part}")
        return F.coalesce((F.col("n") * alone + F.col("more") * other) / (F.col("n") + F.col("more")), alone).alias(part)

    wider = 1 + 5 / (F.col("n") + F.col("more"))
    return both.select("lang", "size_class", *(F.struct((blend(m, "reach") * wider).alias("reach"), blend(m, "centre")).alias(f"{m}_usual") for m in MEASURES))


def judge_fertility(
    spark: SparkSession,
    docs: DataFrame,
    byte_vocabulary: str,
    piece_vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Each document with its measures and whether it is kept.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier one), n_repeat_words, base_failed (too short or
    too repetitive), kept, and the three measures (NULL without words). NULL
    texts have no words, and NULL languages form a group. Rows keep their number.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, single = known_words(byte_vocabulary, piece_vocabulary)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                rows.append(measure(text, known, single))
                known.trim()
            types = [pa.int64()] * 6 + [pa.float64()] * 3
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), *columns], names)

    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_pieces"]
    names = ["id", "lang", *longs, *MEASURES]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, lang string, {', '.join(f'{c} long' for c in longs)}, {', '.join(f'{c} double' for c in MEASURES)}"
    texts = docs.select(
        docs[id_col].alias("id"),
        F.coalesce(docs[lang_col].cast("string"), F.lit("")).alias("lang"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )
    too_short = F.col("n_words") < LEAST_WORDS
    repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED
    # Entropy grows with length, so texts are compared with those of their size.
    measured = write_table(
        texts.mapInArrow(scan, schema)
        .withColumn("base_failed", too_short | repetitive)
        .withColumn("size_class", F.floor(F.log2(F.greatest("n_pieces", F.lit(1)))).cast("int")),
        f"{new_run_folder(spark, 'fertility')}/measured",
    )
    bands = with_neighbours(usual_levels(measured))
    inside = F.lit(True)
    for name in MEASURES:
        usual = F.col(f"{name}_usual")
        inside &= F.abs(F.col(name) - usual["centre"]) <= F.greatest(TIMES * usual["reach"], F.lit(ROOM[name]))
    return measured.join(bounded_broadcast(bands), ["lang", "size_class"], "left").select(
        F.col("id").alias(id_col),
        *longs[:5],
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
        *MEASURES,
    )
