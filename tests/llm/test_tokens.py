"""Packing and token storage against the tokenizers library on whole texts."""

import random
import zlib

import numpy as np
import pytest

from bizdir.llm import grammar, packing

# Invented texts with odd white space, special names and long words.
TEXTS = [
    "The river's stone, it'll hold.\n\nTwo  spaces and\ta tab ",
    " starts <|endoftext|> with a space <|startoftext|>",
    "élan vital… İstanbul ΣΑΣ  e\u0301 \u00a0non-breaking\u2003wide \x1c control 12345 67",
    None,
    "",
    "   \n \n  ",
    "x" * 5000,
    "same words again and again " * 400,
    "same words again and again " * 400,
]


def ids_of(file, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_packing_equals_whole_texts(spark, make_docs, tokenizers):
    file = f"{tokenizers}/word_bpe_49k.json"
    rows = [*enumerate(TEXTS), (None, "no id"), (2**60 + 1, "large id")]
    sequences = packing.pack_documents(spark, make_docs(rows).repartition(3), file, capacity=64).localCheckpoint()
    found = packing.check_sums(sequences).collect()
    tokens = [token for r in sequences.collect() for token in r.tokens]
    assert sorted(tokens) == sorted(token for _, text in rows for token in ids_of(file, text).tolist())
    expected = {}
    for key, text in rows:
        ids = ids_of(file, text)
        for piece, at in enumerate(range(0, len(ids), 64)):
            expected[key, piece] = at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        ends = [offset + length for offset, length in sorted(held)]
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(held)] and ends[-1] <= 64


def test_sum_of_squares_fills_sequences():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 20_000)
    bins, offsets, free = packing.sum_of_squares(lengths, 100)
    filled = np.bincount(bins, weights=lengths)
    assert (filled + free == 100).all() and len(free) < 1.02 * lengths.sum() / 100
    assert (offsets + lengths <= 100).all()


def test_sum_of_squares_takes_the_best_place():
    """Each place equals the one a search over all open bins finds."""
    rng = np.random.default_rng(2)
    lengths, capacity = rng.integers(1, 12, 300), 12
    bins, _, _ = packing.sum_of_squares(lengths, capacity)
    gaps = []
    for length, chosen in zip(lengths, bins, strict=True):
        def cost(i, length=length):
            after = [*gaps, capacity] if i == len(gaps) else list(gaps)
            after[i] -= length
            return (np.bincount([g for g in after if 0 < g < capacity], minlength=1) ** 2).sum()

        costs = {i: cost(i) for i in range(len(gaps) + 1) if i == len(gaps) or gaps[i] >= length}
        assert costs[chosen] == min(costs.values())
        if chosen == len(gaps):
            gaps.append(capacity)
        gaps[chosen] -= length


def test_pieces_that_never_fit_together_are_settled(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 100)
    from bizdir.sources.store import new_run_folder

    rounds = []
    write = packing.write_table
    monkeypatch.setattr(packing, "write_table", lambda *a: rounds.append(a) or (write(*a) if len(rounds) < 9 else pytest.fail("no end")))
    ids = "CAST(repeat('ab', 55) AS BINARY) AS ids"
    pieces = spark.range(500).selectExpr("id", "0 AS piece", "0L AS start", "55L AS length", ids, "id AS row")
    placed = packing.pack_pieces(spark, pieces, 100, 2, new_run_folder(spark, "test")).collect()
    assert len({r.sequence_id for r in placed}) == len({r.pieces[0].id for r in placed}) == len(placed) == 500


def test_pieces_packed_again_keep_their_tokens(spark, make_docs, tokenizers, monkeypatch):
    """Many small tasks leave gaps; later rounds fill them and lose no token."""
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 60)
    file, rng = f"{tokenizers}/word_bpe_49k.json", random.Random(4)
    rows = [(f"doc {i}", " ".join(rng.choices(["stone", "river", "lantern"], k=rng.randrange(60)))) for i in range(400)]
    docs = spark.createDataFrame(rows, "name string, text string")
    found = packing.pack_documents(spark, docs, file, 64, id_col="name").collect()
    tokens = {p.name: r.tokens[p.offset : p.offset + p.length] for r in found for p in r.pieces}
    assert tokens == {name: ids_of(file, text).tolist() for name, text in rows}
    lengths = np.sort([len(ids) for ids in tokens.values()])[::-1]
    assert len(found) <= 1.03 * len(packing.sum_of_squares(lengths, 64)[2])  # what one task for all would need


def test_stored_tokens_round_trip(spark, make_docs, tokenizers, tmp_path):
    file = f"{tokenizers}/byte_bpe_50k.json"
    rows = list(enumerate(TEXTS))
    docs = make_docs(rows).repartition(4)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in grammar.store_tokens(spark, docs, file).collect()}
    start = 0
    for key, text in rows:
        ids = ids_of(file, text)
        assert found[key] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    grammar.write_tokens(docs, file, str(tmp_path / "tokens"))
    for block in spark.read.parquet(str(tmp_path / "tokens")).collect():
        for number, key in enumerate(block.ids):
            assert grammar.read_document(block.asDict(), number).tolist() == ids_of(file, TEXTS[key]).tolist()


def test_compression_is_lossless_and_pays():
    rng = random.Random(3)
    phrases = [[rng.randrange(1000) for _ in range(9)] for _ in range(20)]
    ids = np.array([i for _ in range(2000) for i in rng.choice(phrases)] + [7] * 999)
    symbols, rules, sizes = grammar.compress(ids, 1000)
    assert len(symbols) + 2 * len(rules) < len(ids) / 5
    assert grammar.expand(symbols, rules, 1000).tolist() == ids.tolist()
    assert [len(grammar.expand(np.array([1000 + i]), rules, 1000)) for i in range(len(rules))] == sizes.tolist()


def test_pairs_that_share_a_slot_are_counted_apart():
    """Eight times each is not frequent, though both fill one slot."""
    one, other = (0, grammar.SLOT_FACTOR + 5), (1, 5)
    ids = np.array([i for n in range(8) for i in (*one, 50_000 + n, *other, 60_000 + n)])
    symbols, rules, _ = grammar.compress(ids, 100_000)
    assert symbols.tolist() == ids.tolist() and not len(rules)
    _, rules, _ = grammar.compress(np.concatenate([ids, np.tile(one, 8)]), 100_000)
    assert list(one) in rules.tolist() and list(other) not in rules.tolist()


@pytest.mark.parametrize("job", [packing.pack_documents, grammar.store_tokens])
def test_empty_table(spark, make_docs, tokenizers, job):
    file = "word_bpe_49k.json" if job is packing.pack_documents else "byte_bpe_50k.json"
    assert job(spark, make_docs([]), f"{tokenizers}/{file}").count() == 0
