"""SimHash groups against a comparison of all pairs, and components on awkward graphs."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from bizdir.llm import simhash
from bizdir.llm.components import connected_components
from bizdir.sources.store import new_run_folder


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    words = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in words]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_groups_equal_all_pairs(spark, make_docs):
    rng = random.Random(5)
    text = [f"Word{rng.randrange(500)}" for _ in range(400)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one É word"), (904, "ONE É word"), (950, " ".join(text))]
    for i in range(120):
        changed = list(text)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(400)] = "other"
        rows.append((i, " ".join(changed)))
    rows += [(300 + i, " ".join(f"w{rng.randrange(9999)}" for _ in range(30))) for i in range(50)]
    prints = {k: plain_fingerprint(t) for k, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    found = simhash.simhash_groups(spark, make_docs(rows)).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == groups(prints, links)


@pytest.mark.parametrize("block", [4096, 16])
def test_links_join_what_all_pairs_join(spark, block):
    """Random walks of a few bits give dense and stretched clusters, split into blocks or not."""
    rng = random.Random(6)
    prints = set()
    for _ in range(6):
        one = rng.getrandbits(64)
        for _ in range(60):
            prints.add(one)
            for _ in range(rng.randrange(1, 5)):
                one ^= 1 << rng.randrange(64)
    signed = [p - (p >> 63 << 64) for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long").repartition(5)
    folder = new_run_folder(spark, "test")
    links = [tuple(r) for r in simhash.near_links(frame, 4, folder, block).collect()]
    expected = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    assert groups(signed, links) == groups(signed, expected)


def test_large_groups_pass_on_in_blocks():
    batch = pa.RecordBatch.from_arrays([pa.array([1] * 10 + [2]), pa.array(range(11))], ["key", "fp"])
    passed = pa.Table.from_batches(simhash.compare_groups(iter([batch]), 4, 4)).to_pylist()
    assert Counter(r["block"] for r in passed) == {0: 4, 1: 4, 2: 2}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 90, 3)] + [(500, 400), (400, 500), (3, 3)]
    frame = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.root for r in connected_components(frame, new_run_folder(spark, "test")).collect()}
    assert found == groups({n for a, b in edges if a != b for n in (a, b)}, [(a, b) for a, b in edges if a != b])


def test_one_document_of_each_group_stays(spark, make_docs):
    text = " ".join(map(str, range(300)))
    docs = make_docs([(5, text), (3, text), (9, text + " more"), (4, "another text of five words"), (None, text)])
    kept = simhash.keep_one_of_each(spark, docs)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 4] and kept.columns == docs.columns


def test_empty_table(spark, make_docs):
    assert simhash.simhash_groups(spark, make_docs([])).count() == 0


def test_far_bits_are_refused(spark, make_docs):
    with pytest.raises(ValueError):
        simhash.simhash_groups(spark, make_docs([]), bits=6)


def test_fingerprint_of_signed_range():
    assert simhash.fingerprint("", 4) == 0 and isinstance(simhash.fingerprint("a b", 4), int)
    assert np.int64(simhash.fingerprint("a b c d e f", 4)) == simhash.fingerprint("A B C\nD  e f", 4)
