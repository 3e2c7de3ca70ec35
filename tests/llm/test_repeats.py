"""Repeat removal against a search of every 100-byte string."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from bizdir.llm import repeats


def brute_force(rows):
    seen, found = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        runs = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        found[key] = (len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return found


def corpus():
    """Invented texts with shared passages, near-copies, copies and runs of one letter."""
    rng = random.Random(4)
    words = ["the", "of", "é", "river", "stone", "a", "löwe", "window", "under", "seven", "it"]

    def say(n):
        return " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))

    passage, other = say(60), say(25)
    rows = [(i, f"{say(rng.randrange(1, 80))} {passage} {say(20)}") for i in range(0, 60, 2)]
    rows += [(i, f"{say(5)} {other[rng.randrange(40):]} {say(5)} {passage[50:220]}") for i in range(1, 40, 2)]
    whole = say(150)
    rows += [(100 + i, whole if i % 3 else whole.replace(whole[200 + i * 9 : 203 + i * 9], "!")) for i in range(20)]
    return rows + [(200, None), (201, ""), (202, "x" * 99), (203, "z" * 500), (204, "z" * 250), (205, "é" * 300)]


def test_equals_brute_force(spark, make_docs):
    rows = corpus()
    found = repeats.repeats_removed(spark, make_docs(rows).repartition(5)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == brute_force(rows)


@pytest.mark.parametrize("most", [3, 50])
def test_common_anchors_keep_every_repeat(most):
    """Few blocks at once: what is settled and what the last comparison finds are all repeats, and no more."""
    blocks = [(k, i, 0, bytes([k]) * 60 + f"{i % 3:050}".encode()) for k in range(1, 9) for i in range(4 * k)]
    table = pa.table(dict(zip(["key", "id", "start", "block"], zip(*blocks, strict=True), strict=True)))
    # Ids that tell the keys apart, in the same order.
    table = table.set_column(1, "id", pa.array([100 * k + i for k, i, *_ in blocks]))
    found = pa.Table.from_batches(repeats.sort_suffixes(iter(table.to_batches(max_chunksize=7)), most)).to_pylist()
    again = [(r["id"], s) for r in found if r["lead"] is None for s in range(r["start"], r["stop"] - 99)]
    passed = sorted((r["lead"], r["rest"], r["id"], r["start"]) for r in found if r["lead"] is not None)
    again += [b[2:] for a, b in zip(passed, passed[1:], strict=False) if a[:2] == b[:2]]
    # The first ten strings of a block are the same in all blocks of its key, the last in every third.
    assert sorted(again) == [(100 * k + i, s) for k, i, *_ in blocks for s in range(11) if i > (2 if s == 10 else 0)]
    settled = [k for k in range(2, 8) if 4 * k <= most]  # neither at an edge nor too common
    assert {r[2] // 100 for r in passed} == set(range(1, 9)) - set(settled)


def test_long_text_is_read_in_parts(monkeypatch):
    monkeypatch.setattr(repeats, "PART", 1000)
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(900))
    covered = set()
    for _, offsets, data, ends in repeats.parts([1], [text]):
        part, start, count, _, _ = repeats.find_blocks(data, ends)
        begins = np.concatenate([[0], ends[:-1]])
        for p, s, c in zip(part, start, count, strict=True):
            covered |= set(range(s - begins[p] + offsets[p], s - begins[p] + offsets[p] + c))
    assert covered == set(range(len(text) - 99))


def test_copies_are_cut_from_documents(spark, make_docs):
    text = "".join(f"{i} words " for i in range(40))
    docs = make_docs([(1, text), (2, text), (3, "own start " + text), (4, None), (None, text)])
    kept = {(r.doc_id, r.text) for r in repeats.without_repeats(spark, docs).collect()}
    assert kept == {(1, text), (3, "own start "), (4, None), (None, text)}


def test_empty_table(spark, make_docs):
    assert repeats.repeats_removed(spark, make_docs([])).count() == 0


def test_a_row_delivered_twice_keeps_its_text_once(spark, make_docs):
    text = "".join(f"word{i} " for i in range(80))
    docs = make_docs([(7, text), (7, text), (9, f"new {text}"), (None, text), (None, text)])
    kept = repeats.without_repeats(spark, docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("7", text), ("9", "new "), ("None", text), ("None", text)]
    assert {r.n_removed for r in repeats.repeats_removed(spark, docs).collect() if r.doc_id == 7} == {0}


def test_edges_of_a_common_passage_do_not_meet(spark, make_docs, monkeypatch):
    """Each copy stands in other text, so almost no string at its edges has to be compared again."""
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(400))
    around = ["".join(rng.choice("ijklmnop ") for _ in range(300)) for _ in range(60)]
    rows = [(i, f"{text[:150]}{passage}{text[150:]}") for i, text in enumerate(around)]
    monkeypatch.setattr(repeats, "COMMON_BLOCKS", 10)
    found = repeats.repeats_removed(spark, make_docs(rows)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == brute_force(rows)
    keys = {}
    for _, text in rows:
        raw = text.encode()
        _, starts, counts, *_ = repeats.find_blocks(np.frombuffer(raw, np.uint8), np.array([len(raw)]))
        for start, count in zip(starts, counts, strict=True):
            parts = list(repeats.finer_blocks(raw[start : start + count - 1 + 100]))
            assert sorted(at for _, a, b in parts for at in range(a, b + 1)) == list(range(count))
            for key, a, b in parts:
                for at in range(start + a, start + b + 1):
                    keys.setdefault(key, []).append(raw[at : at + 100])
    single = {s for s in (s for held in keys.values() for s in held) if s not in passage.encode()}
    meeting = sum(s in single for held in keys.values() if len(held) > repeats.STEP for s in held)
    assert meeting <= 2 * (repeats.STEP - 1) * len(rows)
    assert all(len({key for key, held in keys.items() if s in held}) == 1 for s in list(single)[:50])
