"""Toxic texts, found by a logistic regression over hashed word n-grams.

The model is trained by FTRL-proximal: every feature has a learning rate of its own, and
an L1 penalty leaves nearly all weights at zero. What remains is a few thousand weights,
small enough to travel to every task. Features are single words, neighbouring pairs, and
pairs with one or two words between them; each counts once a text, so a few toxic words
weigh the same in a short text as in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.llm.text import rows_of, slices
from bizdir.llm.words import joined, read_words
from bizdir.sources.store import new_run_folder, write_table

# Features are hashed to 2^FEATURE_BITS coordinates.
FEATURE_BITS = 24

# Labelled texts of each class that the model learns from, at most.
MOST_PER_CLASS = 10_000

# FTRL: learning rate (ALPHA, BETA) and penalties on the sum (L1) and the squares (L2) of weights.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1

# How often the model reads the sample.
PASSES = 2

# ASCII bytes that stand between words: all but letters and digits.
BETWEEN = bytes(code for code in range(128) if not chr(code).isalnum())


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the coordinate of every feature, repeats included."""
    words = read_words([text.lower().encode() for text in texts], BETWEEN, b"\n")
    rows, features = [words.rows], [words.hashes]
    for step in (1, 2, 3):
        same = words.rows[step:] == words.rows[:-step]
        pairs = joined(words.hashes[:-step], words.hashes[step:]) + np.uint64(step)
        rows.append(words.rows[step:][same])
        features.append(pairs[same])
    places = (np.concatenate(features) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate(rows), places.astype(np.int64)


class Ftrl:
    """Logistic regression whose weights follow from two sums per coordinate."""

    def __init__(self, size: int):
        self.pull = np.zeros(size, np.float32)  # gradients, less what the weights have taken up
        self.squares = np.zeros(size, np.float32)  # squared gradients

    def weights(self, places: np.ndarray) -> np.ndarray:
        pull = self.pull[places]
        rates = (BETA + np.sqrt(self.squares[places])) / ALPHA + L2
        return np.where(np.abs(pull) > L1, (np.sign(pull) * L1 - pull) / rates, 0)

    def learn(self, places: np.ndarray, label: int) -> None:
        """One step on a text with the distinct features ``places``."""
        weights = self.weights(places)
        slope = chance(weights.sum()) - label
        squares = self.squares[places]
        self.pull[places] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / ALPHA * weights
        self.squares[places] = squares + slope**2


def chance(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # The coordinate behind the last one is the constant.
    model, constant = Ftrl((1 << FEATURE_BITS) + 1), np.array([1 << FEATURE_BITS])
    for batch in batches:
        for part in slices(iter([batch])):
            rows, places = text_features(part.column("text").to_pylist())
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(part.num_rows + 1))
            for row, label in enumerate(part.column("label").to_pylist()):
                own = np.unique(places[order[ends[row] : ends[row + 1]]])
                model.learn(np.concatenate([own, constant]), label)
    used = np.flatnonzero(np.abs(model.pull) > L1)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(model.weights(used).astype(float))], ["place", "weight"])


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Text and label of at most about MOST_PER_CLASS documents of each class, drawn by a hash of the id."""
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label"))
    known = known.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, MOST_PER_CLASS / max(1, sizes.get(1, 0)))
    known = known.where(draw < share.otherwise(MOST_PER_CLASS / max(1, sizes.get(0, 0))))
    return rows_of(docs, id_col, text_col).join(F.broadcast(known), "id").select("id", "label", "text")


def train(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates with a weight, and their weights; the constant comes last.

    ``labels`` has the id and the label, 1 for toxic; other labels, NULL included, teach
    nothing, and one 1 outweighs any 0 of the same id. The sample is bounded, so one task trains on it, in an order that follows
    from the ids. Without any label all weights are zero.
    """
    folder = new_run_folder(spark, "toxicity")
    sample = write_table(training_sample(docs, labels, id_col, text_col, label_col), f"{folder}/sample")
    again = sample.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
    ordered = again.repartition(1).sortWithinPartitions("pass", F.xxhash64("id"), "id", F.xxhash64("text"))
    found = ordered.select("label", "text").mapInArrow(_train, "place long, weight double")
    model = write_table(found, f"{folder}/weights").orderBy("place").toArrow()
    return model.column("place").to_numpy(), model.column("weight").to_numpy()


def score_texts(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ``score``, the chance from 0 to 1 that the whole text is toxic, one row per row of ``docs``.

    An empty or NULL text has the score of the constant alone.
    """
    kept = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = kept.value
        at_end = len(known) and known[-1] == 1 << FEATURE_BITS
        constant = weights[-1] if at_end else 0.0
        known = np.append(known, (1 << FEATURE_BITS) + 1)  # so that every search ends on a coordinate
        for batch in slices(batches):
            rows, places = text_features(batch.column("text").to_pylist())
            at = np.searchsorted(known, places)
            hits = known[at] == places
            pairs = np.unique(rows[hits] * len(known) + at[hits])
            sums = np.bincount(pairs // len(known), weights[pairs % len(known)], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chance(sums + constant))], ["id", "score"])

    found = rows_of(docs, id_col, text_col).mapInArrow(score, f"id {kind}, score double")
    return found.withColumnRenamed("id", id_col)


def held_out(id_col: str) -> Column:
    """Whether a document is kept for tests: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def judge_toxicity(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """id, ``held_out``, ``score`` and ``predicted`` of every document; nothing is learned from the held-out fifth.

    Rows with a NULL id are scored as well and count as not held out.
    """
    model = train(spark, docs, labels.where(~held_out(id_col)), id_col, text_col, label_col)
    scores = score_texts(docs, model, id_col, text_col)
    held = F.coalesce(held_out(id_col), F.lit(False)).alias("held_out")
    return scores.select(id_col, held, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
