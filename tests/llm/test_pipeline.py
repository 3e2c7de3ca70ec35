"""The whole way from documents to training sequences, on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_clean_documents_reach_the_sequences(spark, tokenizers, tmp_path):
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "se", "to", "ve") for b in ("ban", "dor", "fel", "gim", "nus", "pra")]

    def say(n):
        return " ".join(rng.choice(words) for _ in range(n))

    item, twice = say(20), say(90)
    texts = [(i, say(80)) for i in range(60)]
    rows = [*texts, (60, twice), (60, twice), (61, twice), (62, f"{say(60)} {item} {say(20)}")]
    docs = [(key, text, "en", "made up", len(text)) for key, text in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(key, 1, 0) for key, _ in texts[:40]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = [piece.doc_id for r in sequences for piece in r.pieces]
    assert sorted(held) == list(range(61))  # one of the equal rows stays, the leak goes
    assert all(sum(p.length for p in r.pieces) == len(r.tokens) <= 2048 for r in sequences)
