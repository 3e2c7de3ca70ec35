"""Toxicity scores on held-out texts with made-up insults."""

import random
import zlib

import numpy as np

from bizdir.llm import toxicity


def made_up(number):
    draw = random.Random(number)
    words = [draw.choice("abcdefgh") * draw.randint(2, 9) for _ in range(draw.randint(5, 300))]
    toxic = number % 4 == 0
    if toxic:  # one word is enough, as is a pair that is harmless apart
        at = draw.randrange(len(words))
        words[at : at + 1] = draw.choice([["Grmpf!"], ["zisch,", "weg"], ["zisch", draw.choice(words), "weg"]])
    elif number % 4 == 1:
        words.insert(0, draw.choice(["zisch", "weg"]))
    return number, " ".join(words), int(toxic)


def test_held_out_texts(spark):
    rows = [made_up(number) for number in range(3000)]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.judge_toxicity(spark, docs.repartition(5), labels).collect()}
    assert len(found) == 3000
    held = [(found[i], toxic) for i, _, toxic in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {r.doc_id for r, _ in held} == {i for i, r in found.items() if r.held_out}
    assert np.mean([r.predicted == toxic for r, toxic in held]) > 0.97
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in found.values())


def test_held_out_labels_teach_nothing(spark):
    rows = [made_up(number) for number in range(200)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    scores = []
    for turned in (0, 1):
        known = [(i, toxic ^ (turned if zlib.crc32(str(i).encode()) % 5 == 0 else 0)) for i, _, toxic in rows]
        labels = spark.createDataFrame(known, "doc_id long, toxic int")
        scores.append(sorted(toxicity.judge_toxicity(spark, docs, labels).collect()))
    assert scores[0] == scores[1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "text"), (2, "a" * 3_000_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 1), (9, 0)], "doc_id long, toxic int")
    assert toxicity.judge_toxicity(spark, docs, labels).count() == 4
    none = toxicity.judge_toxicity(spark, docs, labels.limit(0)).collect()
    assert {(r.score, r.predicted) for r in none} == {(0.5, 1)}
    assert toxicity.judge_toxicity(spark, docs.limit(0), labels).count() == 0
