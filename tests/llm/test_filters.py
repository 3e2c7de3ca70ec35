"""URL rules, shards, licences, fertility, quality and leaks on small tables."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from bizdir.llm import fertility, leaks, licences, perplexity, sharding, urls

RULES = [("allow", "org", "/"), ("block", "a.org", "/es/"), ("block", "a.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "")]
URLS = [
    "http://a.org/es/x", "http://A.ORG/en/12?q=/", "http://b.a.org/en/2", "http://xa.org/es/", "http://org", "https://c.com/fr/a/b",
    "ftp://c.com#x", "c.com/fr/", "http://c.com:80/fr/", None, "", "http://", "x://y://z/es/", "http://a.org//es/", "http://É.org/",
]


def test_urls_equal_a_search_of_all_rules(spark):
    found = urls.filter_urls(spark, spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string"), RULES)
    for row in found.collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", URLS[row.page_id] or "")
        host, path = match.groups() if match else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [
            (len(h), len(p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
        assert tuple(row) == (row.page_id, host, path, rule, verdict)


def test_shards_are_contiguous_and_even(spark, make_docs):
    rng = random.Random(1)
    rows = [(i * 3, "é" * rng.randrange(200)) for i in range(500)] + [(None, "x"), (7, None), (7, None)]
    found = sharding.shard_by_bytes(spark, make_docs(rows).repartition(7), 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in rows
    )
    ordered = sorted(found, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id or -1 for r in ordered] == sorted(r.doc_id or -1 for r in found)
    share = sum(r.size for r in found) / 8
    for shard in range(8):
        own = [r for r in ordered if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own))) and abs(sum(r.size for r in own) - share) < 401


def test_licences_equal_plain_dice(spark, make_docs):
    lines = ["Released under the MIT license", "licensed under cc-by-nc 4.0!", "Licensed under nothing at all", "word", "", "Released under the MIT License (the one)"]
    found = licences.find_licences(make_docs([(1, "\n".join(lines)), (2, None), (3, "")])).collect()

    def pairs(text):
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        return set(zip(words, words[1:], strict=False))

    expected = {}
    for at, line in enumerate(lines, 1):
        scores = [(2 * len(pairs(line) & pairs(t)) / max(1, len(pairs(line)) + len(pairs(t))), name) for name, t in licences.TEMPLATES]
        if max(scores)[0] >= 0.8:
            expected[at] = max(scores)[::-1]
    assert {r.line_number: (r.licence, r.dice) for r in found} == expected and expected


def test_usual_notices_are_found_and_near_misses_are_not(make_docs):
    """The notices are quoted from public licences; the near misses are made up for the test."""
    notices = {
        "Licensed under the MIT License.": "MIT",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "MIT",
        "Redistribution and use in source and binary forms, with or without": "BSD",
        'Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
        "   Version 2.0, January 2004": "Apache-2.0",
        "This program is free software: you can redistribute it and/or modify": "GPL",
    }
    misses = ["Licensed under the terms of your order", "Permission is hereby refused to any person without a ticket",
              "The program is free for all visitors", "Version 2.1, January 2014", "Redistribution of seats in both houses"]
    found = licences.find_licences(make_docs([(1, "\n".join(notices)), (2, "\n".join(misses))])).collect()
    assert {r.line: r.licence for r in found} == notices and {r.doc_id for r in found} == {1}


def test_repeated_words_equal_a_window_search():
    rng = random.Random(2)
    for size in (0, 5, 8, 9, 60, 300):
        words = [b"%d" % rng.randrange(2 if size < 50 else 3) for _ in range(size)]
        windows = [tuple(words[i : i + 8]) for i in range(size - 7)]
        again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert fertility.repeated_words(words) == len(again)


def prose(rng, size):
    """Invented sentences of common words."""
    words = "the river of stone and a window under seven old trees that hold it near this quiet town".split()
    return " ".join(rng.choice(words) for _ in range(size)).capitalize() + "."


def test_words_cut_up_together_equal_single_ones(tokenizers):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_file, piece_file = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    tokenizer, model = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    words = ["can't", "a\u00a0", "\u00a0", "\u3000b", "\x00", "<|endoftext|>", "\u0120x", "\U0001f600!", "1234,5", "q" * 99]
    known, single = fertility.known_words(byte_file, piece_file)
    found = fertility.measure(" ".join(words * 2), known, single)
    tokens = sum(len(tokenizer.encode(f" {w}", add_special_tokens=False).ids) for w in words)
    pieces = [i for w in words for i in model.encode(w)]
    assert found[5] == 2 * len(pieces)
    assert found[6] == sum(map(len, words)) / tokens
    assert found[7] == pytest.approx(sum(map(model.is_byte, pieces)) / len(pieces))


def test_fertility_rejects_odd_texts_only(spark, make_docs, tokenizers):
    rng = random.Random(3)
    rows = [(i, prose(rng, 80)) for i in range(200)] + [(500, " ".join("".join(chr(rng.randrange(0x1200, 0x1300)) for _ in range(5)) for _ in range(16)))]
    rows += [(501, "too short"), (502, None), (503, "one line here\n" * 30), (504, " ".join("".join(chr(rng.randrange(0x1200, 0x1300)) for _ in range(4)) for _ in range(22)))]
    docs = make_docs(rows, "lang string, key int")
    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    found = {r.doc_id: r for r in fertility.judge_fertility(spark, docs, *files).collect()}
    assert all(found[i].kept for i in range(200)) and not any(found[i].kept for i in (500, 501, 502, 503))
    lines = found[503]
    assert (lines.n_words, lines.word_chars, lines.n_dup_lines, lines.n_repeat_words) == (90, 330, 29, 90)


def test_many_odd_texts_do_not_widen_the_bands(spark, make_docs, tokenizers):
    """A third of all texts, invented here, have marks behind every word; all are of one length class."""
    rng = random.Random(8)
    rows = [(i, prose(rng, 80)) for i in range(200)]
    rows += [(i, " ".join(word + rng.choice(["###", "$$$"]) for word in prose(rng, 40).split())) for i in range(200, 300)]
    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    found = fertility.judge_fertility(spark, make_docs(rows, "lang string, key int"), *files).where("NOT base_failed").collect()
    assert len(found) == 300 and {r.doc_id for r in found if r.kept} == set(range(200))


def test_small_groups_reject_odd_texts(spark, make_docs, tokenizers):
    """Twelve invented texts, the last with marks behind every word."""
    rng = random.Random(10)
    rows = [(i, prose(rng, 80)) for i in range(11)] + [(11, " ".join(f"{word}###" for word in prose(rng, 40).split()))]
    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    found = fertility.judge_fertility(spark, make_docs(rows, "lang string, key int"), *files)
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(11))


def test_levels_of_small_languages_are_blended(spark):
    rows = [("a", True, 1.0)] * 90 + [("b", True, 3.0)] * 10 + [("c", False, 9.0)]
    rows = spark.createDataFrame(rows, "lang string, trusted boolean, log_perplexity double")
    found = perplexity.with_level(rows, "level", rows["log_perplexity"], 0.5).select("lang", "level").distinct().collect()
    assert dict(map(tuple, found)) == {"a": 1.0, "b": 2.0, "c": 1.0}


def test_quality_model_is_a_distribution(spark, make_docs):
    """After each word, the chances of all words and of an unknown one add up to 1."""
    rng = random.Random(4)
    from bizdir.llm.text import packed_texts
    from bizdir.sources.store import new_run_folder

    folder = new_run_folder(spark, "test")
    texts = packed_texts(make_docs([(i, prose(rng, 40)) for i in range(50)]), "doc_id", "text").selectExpr("*", "id % 2 AS model")
    pairs = perplexity.count_pairs(texts)
    values, unknown = perplexity.train(pairs, folder)
    for model in (0, 1):
        value = {r.code ^ (perplexity.OTHER_MODEL if model else 0): r.value for r in values.collect()}
        left_over = {r.word: r.left_over for r in spark.read.parquet(f"{folder}/words").where(f"model = {model}").collect()}
        for word, left in left_over.items():
            # A word's value also holds what the pairs behind it leave over.
            after = [value[w] - np.log(left_over[w]) + value.get(perplexity.pair_code(word, w), 0) for w in left_over]
            assert left * np.exp(unknown[model]) * (1 + np.exp(after).sum()) == pytest.approx(1)


def test_word_pairs_never_span_texts():
    text, first, second, sizes = perplexity.word_pairs([b"ab ab cd", b"", b" cd\n\xc3\xa9X1! ", b"  "])
    assert sizes.tolist() == [2 + 1, 0, 2, 0] and text.tolist() == [0, 0, 0, 2, 2, 2]
    assert first[[0, 3]].tolist() == second[[2, 5]].tolist() == [perplexity.EDGE] * 2
    assert second[1] == second[3] and (first[1:3] == second[:2]).all() and len(set(perplexity.pair_code(first, second).tolist())) == 6


def test_quality_knows_words(spark, make_docs):
    """The letters of invented clean prose, dealt anew, give words that trusted text never has."""
    rng = random.Random(9)
    rows = [(i, prose(rng, 80)) for i in range(120)]
    swapped = str.maketrans("aeioutnrs", "eioautrsn"[:9])
    rows += [(200 + i, prose(rng, 80).translate(swapped)) for i in range(20)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    found = perplexity.judge_quality(spark, make_docs(rows, "lang string, key int"), labels)
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(120))


def test_quality_keeps_prose(spark, make_docs):
    rng = random.Random(5)
    rows = [(i, prose(rng, 80)) for i in range(120)] + [(200, "%%% ||| " * 60), (201, "river " * 90), (202, ""), (203, None)]
    docs = make_docs(rows, "lang string, key int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(80)] + [(5, 0, 0), (6, 1, None)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in perplexity.judge_quality(spark, docs, labels).collect()}
    assert found == {key: key < 200 for key, _ in rows}
    assert {r.doc_id for r in perplexity.keep_good(spark, docs, labels).collect()} == set(range(120))
    unlabelled = perplexity.judge_quality(spark, docs, labels.where("false"))
    assert {r.doc_id for r in unlabelled.where("NOT kept").collect()} == {202, 203}


def test_quality_frees_what_it_needs_no_more(spark, make_docs, monkeypatch, tmp_path):
    """Word pairs outgrow the texts, so neither their tables nor the shuffles' files may pile up."""
    monkeypatch.setattr(perplexity, "new_run_folder", lambda *_: str(tmp_path))
    rng = random.Random(6)
    docs = make_docs([(i, prose(rng, 80)) for i in range(40)], "lang string, key int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    assert perplexity.judge_quality(spark, docs, labels).count() == 40
    for name in ("texts", "pairs", "follows", "words", "values"):
        assert spark.read.parquet(str(tmp_path / name)).count() == 0


def test_parts_of_word_pairs_add_up(spark, make_docs):
    from bizdir.llm.text import packed_texts

    rng = random.Random(7)
    texts = packed_texts(make_docs([(i, prose(rng, 40)) for i in range(20)]), "doc_id", "text").selectExpr("*", "id % 2 AS model")
    parts = [row for part in range(3) for row in perplexity.count_pairs(texts, part, 3).collect()]
    assert sorted(parts) == sorted(perplexity.count_pairs(texts).collect())


def test_leaks_are_found_and_near_misses_are_not(spark, make_docs):
    rng = random.Random(6)
    names = [f"{a}{b}" for a in ("ar", "be", "cor", "du") for b in ("lin", "mott", "nax", "pell", "quist")]

    def say(size):
        return " ".join(rng.choice(names) + rng.choice(names) for _ in range(size))

    items = [(i, f"What is {say(30)}? It is {say(6)}.") for i in range(20)] + [(90, None), (91, "?!"), (92, say(150))]
    rows, planted = [], set()
    for i in range(200):
        text = say(rng.randrange(1, 300))
        if i % 4 == 0:
            item = items[i // 4 % 20]
            words = item[1].upper().split()
            words[5:5] = ["so", "to", "speak"]  # a light paraphrase
            del words[12]
            text = f"{text} {' '.join(words)} {say(40)}"
            planted.add((i, item[0]))
        elif i % 4 == 1:
            text += " " + " ".join(items[3][1].split()[:15])
        rows.append((i, text))
    rows += [(300, f"{say(50)} {items[-1][1]}"), (301, None), (302, "")]
    planted.add((300, 92))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = make_docs(rows)
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(spark, docs, benchmark).collect()} == planted
    assert leaks.without_leaks(spark, docs, benchmark).count() == len(rows) - len({d for d, _ in planted})
    assert leaks.find_leaks(spark, docs, benchmark.where("false")).count() == 0


def test_short_items_side_by_side_are_all_leaks(spark, make_docs):
    """Invented items of six words each, ten to a passage."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(6)) + ".") for i in range(40)]
    rows = [(0, " ".join(text for _, text in items))] + [(i, f"other words {i} of no item " * 9) for i in range(1, 60)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = leaks.find_leaks(spark, make_docs(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, i) for i, _ in items}


def test_common_words_equal_dynamic_programming():
    rng = random.Random(7)
    for _ in range(50):
        a, b = ([b"%d" % rng.randrange(6) for _ in range(rng.randrange(1, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
            row = new
        assert leaks.common_words(a, b) == row[-1]


@pytest.mark.parametrize("job", ["shards", "licences", "urls", "quality", "leaks"])
def test_empty_tables(spark, make_docs, job):
    docs = make_docs([], "lang string, key int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = {
        "shards": lambda: sharding.shard_by_bytes(spark, docs),
        "licences": lambda: licences.find_licences(docs),
        "urls": lambda: urls.filter_urls(spark, docs, RULES, id_col="doc_id", url_col="text"),
        "quality": lambda: perplexity.judge_quality(spark, docs, labels),
        "leaks": lambda: leaks.find_leaks(spark, docs, spark.createDataFrame([(1, "a b c")], "item_id int, text string")),
    }
    assert results[job]().count() == 0
