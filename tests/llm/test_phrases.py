"""Phrase mining against a plain count of made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from bizdir.llm import phrases
from bizdir.llm.tries import Trie


def plainly(rows, least, longest, top):
    """The same by dictionaries."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", small):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    covered = set()
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, words[i : i + size]
                if 100 * a >= 50 * counts[part]:
                    covered.add(part)
    found = []
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (le * ri), k, le, ri) for k, (le, ri) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result = []
    for lang in {row[0] for row in found}:
        for rank, row in enumerate(sorted(row for row in found if row[0] == lang)[:top], 1):
            _, score, a, phrase, left, right = row
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    random = np.random.default_rng(5)
    words = ["New", "york", "city", "the", "élan", "Émile", "a", "of", "x" * 300, "d'or"]
    rows = []
    for number in range(120):
        chosen = random.choice(words, size=40, p=np.array([4, 4, 3, 6, 2, 2, 5, 5, 1, 1]) / 33)
        marks = random.choice([" ", "  ", "\t", ". ", "\n", " , "], size=40, p=[0.7, 0.08, 0.08, 0.06, 0.04, 0.04])
        rows.append((["en", "fr", None][number % 3], "".join(w + m for w, m in zip(chosen, marks))))
    return [*rows, ("en", None), ("en", ""), ("de", "only once"), *[("en", "new york city")] * 30]


@pytest.mark.parametrize("longest, in_trie", [(3, 500_000), (4, 50)])
def test_equals_a_plain_count(spark, monkeypatch, longest, in_trie):
    monkeypatch.setattr(phrases, "PHRASES_IN_TRIE", in_trie)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    found = phrases.find_phrases(spark, docs, least=5, longest=longest, top=40)
    assert sorted(tuple(r) for r in found.collect()) == plainly(rows, 5, longest, 40)


def test_no_rows_give_no_phrases(spark):
    assert phrases.find_phrases(spark, spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_counts_phrases():
    random = np.random.default_rng(2)
    known = random.integers(0, 1 << 63, 3000, dtype=np.uint64)
    text = known[(random.pareto(0.8, 60_000) * 3).astype(int) % 3000]
    pieces = np.arange(len(text)) // 7
    sizes = {}
    for size in (2, 3):
        windows = np.lib.stride_tricks.sliding_window_view(text, size)
        same = pieces[size - 1 :] == pieces[: 1 - size]
        sizes[size] = np.unique(windows[same], axis=0, return_counts=True)
    some = {size: random.random(len(n)) < 0.6 for size, (_, n) in sizes.items()}
    trie = Trie([sizes[size][0][some[size]] for size in sizes])
    expected = np.concatenate([sizes[size][1][some[size]] for size in sizes])
    assert (trie.count(text, pieces, 3) == expected).all()
