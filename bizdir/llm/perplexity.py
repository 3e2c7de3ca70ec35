"""Keeping documents that read like trusted text, by an n-gram language model of words.

The model is an interpolated modified Kneser-Ney model of word pairs. A word is what
stands between white space, with its capitals and marks. One that repeats the word
before counts as unknown, and so does a word that trusted text never has.

Trusted documents fall into two halves. Each half trains a model, and a document is
scored by the model of the half it isn't in, so that trusted ones are as new to their
model as all others.

A document's log probability is a sum of one value for each of its words and word
pairs that the model has. Documents are read in chunks. A chunk's words and pairs,
each with the documents that hold it, go to the shards of the model that know them,
and what comes back is each document's sum. So neither the model nor a common word
has to fit into one task.

Word pairs take more room than the texts they come from. So they are counted, valued
and looked up in several parts, one after another, and each step's files go when the
next has what it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.llm.spans import SpanHashes
from bizdir.llm.text import bucket, packed_texts, slices, unpacked
from bizdir.sources.store import bounded_broadcast, drop_table, new_run_folder, shuffles_removed, write_table

SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))

# Words and pairs are known by codes of this many bits. A pair's code is that of its
# second word combined with that of its first, turned by TURN bits.
CODE_BITS, TURN = 48, 17
EDGE = 1  # the code of the place before and behind a text

# Changes the codes of the second model, so that both share their shards.
OTHER_MODEL = 0x5BD1E995A3C7

# Bytes of text in a chunk, and to each shard of the model; shards there are at least.
CHUNK_BYTES, LEAST_SHARDS = 1 << 23, 64

# Parts in which pairs are shuffled, which bounds what lies on disk at once.
PARTS = 3

# A document is rejected when its log perplexity exceeds the median of trusted
# documents in its language by more than TIMES the excess at their quantile HIGH.
HIGH, TIMES = 0.95, 2.5

# Chance moves the mean over few words more, with the root of their number,
# so the excess of texts below this many words counts for less.
FULL_LENGTH = 100

# What all languages say counts as much as this many trusted documents of one.
NEIGHBOUR_TEXTS = 10


def code_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CODE_BITS)).astype(np.int64)


def pair_code(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    turned = ((first << TURN) & ((1 << CODE_BITS) - 1)) | (first >> (CODE_BITS - TURN))
    return turned ^ second


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of neighbours its text's number and both words' codes; then each text's number of words.

    A text's first word follows an edge, and an edge follows its last, so no
    pair spans two texts. Repeated words are counted but in no pair.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data].astype(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    words = code_of(SpanHashes(data).of(starts, ends))
    text_of = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, side="left")
    sizes = np.bincount(text_of, minlength=len(texts))
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text_of[1:] != text_of[:-1])
    words, text_of = words[new], text_of[new]
    held = np.bincount(text_of, minlength=len(texts))
    line = np.full(len(words) + np.count_nonzero(held) + 1, EDGE, np.int64)
    line[np.arange(len(words)) + np.cumsum(held > 0)[text_of]] = words
    return np.repeat(np.arange(len(texts)), held + (held > 0)), line[:-1], line[1:], sizes


def write_parts(make: Callable[[int], DataFrame], path: str) -> DataFrame:
    """Write each of PARTS tables after the one before, and read them as one."""
    paths = [f"{path}/{part}" for part in range(PARTS)]
    for part, one in enumerate(paths):
        spark = write_table(make(part), one).sparkSession
    return spark.read.parquet(*paths)


def count_pairs(packed: DataFrame, part: int = 0, parts: int = 1) -> DataFrame:
    """model, first, second and n: how often each pair stands in the model's texts.

    Of several parts, each has the pairs of other first words.
    """
    names = ["model", "first", "second", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "packed"):
            text, first, second, _ = word_pairs(unpacked(batch.column("packed")))
            model = batch.column("model").to_numpy()[text]
            for number in (0, 1):
                own = np.flatnonzero((model == number) & (first % parts == part))
                _, at, n = np.unique(pair_code(first[own], second[own]), return_index=True, return_counts=True)
                columns = np.full(len(n), number), first[own][at], second[own][at], n
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return (
        packed.select("model", "packed")
        .mapInArrow(count, ", ".join(f"{name} long" for name in names))
        .groupBy("model", "first", "second")
        .agg(F.sum("n").alias("n"))
    )


def discounts(counts: DataFrame) -> list[float]:
    """What is taken from n-grams seen once, twice and more often (Chen and Goodman)."""
    n1, n2, n3, n4 = counts.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4))).first()
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]  # too few counts to tell
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)]


def discount(n: Column, taken: list[float]) -> Column:
    return F.when(n == 1, taken[0]).when(n == 2, taken[1]).otherwise(taken[2])


def pair_code_of(first: Column, second: Column) -> Column:
    """``pair_code`` of two columns."""
    turned = F.shiftleft(first, TURN).bitwiseAND(F.lit((1 << CODE_BITS) - 1)).bitwiseOR(F.shiftright(first, CODE_BITS - TURN))
    return turned.bitwiseXOR(second)


def train(pairs: DataFrame, folder: str) -> tuple[DataFrame, dict[int, float]]:
    """The value of each word and pair (columns code and value), and each model's log probability of an unknown word.

    A text's log probability is that of as many unknown words, plus the values
    of its words and pairs that the model has. A word's value covers its own
    probability and, as each word also stands before another, what its pairs
    leave over for words that never follow it. A pair's value is what it adds.
    A pair seen once may be chance: all of its count is left over, and it has no
    value of its own.
    """
    taken = [1.0, *discounts(pairs)[1:]]
    before = pairs.groupBy("model", F.col("first").alias("word")).agg(
        F.sum("n").alias("total"), (F.sum(discount(F.col("n"), taken)) / F.sum("n")).alias("left_over")
    )
    # A word alone counts by how many different words it follows.
    follows = pairs.groupBy("model", F.col("second").alias("word")).agg(F.count("*").alias("n"))
    follows = write_table(follows.join(before, ["model", "word"]), f"{folder}/follows")
    own = discounts(follows)
    sizes = follows.groupBy("model").agg(
        F.sum("n").alias("n"), F.sum(discount(F.col("n"), own)).alias("left"), F.count("*").alias("words")
    )
    unknown, chance = {}, F.lit(None).cast("double")
    for model, n, left, words in sizes.collect():  # two rows
        share = left / n / (words + 1)
        unknown[model] = float(np.log(share))
        chance = F.when(F.col("model") == model, (F.col("n") - discount(F.col("n"), own)) / n + share).otherwise(chance)
    words = write_table(follows.select("model", "word", "total", "left_over", chance.alias("p")), f"{folder}/words")
    firsts = bounded_broadcast(words.select("model", F.col("word").alias("first"), "total", "left_over"))
    seconds = bounded_broadcast(words.select("model", F.col("word").alias("second"), "p"))
    after_it = (F.col("n") - discount(F.col("n"), taken)) / F.col("total")
    added = F.log1p(after_it / (F.col("left_over") * F.col("p")))
    log_unknown = F.when(F.col("model") == 0, unknown.get(0, 0.0)).otherwise(unknown.get(1, 0.0))
    code = F.when(F.col("model") == 0, F.col("code")).otherwise(F.col("code").bitwiseXOR(F.lit(OTHER_MODEL)))

    def values(part: int) -> DataFrame:
        chosen = words.where(F.col("word") % PARTS == part)
        own_value = F.log("p") + F.log("left_over") - log_unknown
        return (
            chosen.select("model", F.col("word").alias("code"), own_value.alias("value"))
            .union(
                pairs.where((F.col("n") > 1) & (F.col("first") % PARTS == part))
                .join(firsts, ["model", "first"])
                .join(seconds, ["model", "second"])
                .select("model", pair_code_of(F.col("first"), F.col("second")), added)
            )
            .select(code.alias("code"), "value")
        )

    return write_parts(values, f"{folder}/values"), unknown


def squeezed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as compressed bytes, those of equal weight side by side."""
    planes = [column.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for column in columns]
    sizes = np.array([len(columns), *map(len, columns)], "<i8").tobytes()
    return zstandard.ZstdCompressor(level=1).compress(sizes + b"".join(planes))


def unsqueezed(data: bytes) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    count = int(raw[:8].view("<i8")[0])
    sizes = raw[8 : 8 * (count + 1)].view("<i8")
    ends = 8 * (count + 1 + np.cumsum(sizes))
    parts = [raw[end - 8 * size : end] for size, end in zip(sizes, ends, strict=True)]
    return [np.ascontiguousarray(part.reshape(8, -1).T).view("<i8").ravel() for part in parts]


def asker(shards: int) -> Callable:
    """Turns documents into one row per chunk and shard, and one per chunk that names its documents."""

    def rows_of(number: int, some: list[tuple]) -> pa.RecordBatch:
        batches, texts, codes, sizes = zip(*some, strict=True)
        starts = np.cumsum([0, *(len(size) for size in sizes)])
        text = np.concatenate([t + start for t, start in zip(texts, starts, strict=False)])
        code = np.concatenate(codes)
        order = np.lexsort((text, code))
        text, code = text[order], code[order]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0))
        n, text, code = np.diff(new, append=len(code)), text[new], code[new]
        shard = ((code >> (CODE_BITS // 2)) * shards) >> (CODE_BITS // 2)
        cuts = np.searchsorted(shard, np.arange(shards + 1))
        asked = []
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            first = np.flatnonzero(np.diff(code[start:stop], prepend=-1))
            steps, held = np.diff(code[start:stop][first], prepend=0), np.diff(first, append=stop - start)
            asked.append(squeezed(steps, held, text[start:stop], n[start:stop]))
        table = pa.Table.from_batches(batches)

        def once(values: pa.Array) -> pa.Array:
            """A list column that only the first row fills."""
            return pa.ListArray.from_arrays(pa.array([0, *[len(values)] * (shards)], pa.int32()), values)

        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(shards, number)),
                pa.array(np.arange(shards)),
                pa.array(asked, pa.binary()),
                *(once(pa.concat_arrays(table.column(name).chunks)) for name in ("id", "lang", "model")),
                once(pa.array(np.concatenate(sizes))),
            ],
            ["chunk", "shard", "asked", "id", "lang", "model", "n_words"],
        )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, some, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches):
            raw = [text.encode() for text in batch.column("text").to_pylist()]
            text, first, word, sizes = word_pairs(raw)
            other = np.where(batch.column("model").to_numpy()[text] == 1, OTHER_MODEL, 0)
            some.append((batch.select(["id", "lang", "model"]), np.tile(text, 2), np.concatenate([word ^ other, pair_code(first, word) ^ other]), sizes))
            size += sum(map(len, raw))
            if size >= CHUNK_BYTES:
                yield rows_of(number, some)
                number, some, size = number + 1, [], 0
        if some:
            yield rows_of(number, some)

    return ask


def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Replaces what chunks ask of a shard by the sums of its documents."""
    order = np.argsort(known.column("code").to_numpy())
    codes = np.append(known.column("code").to_numpy()[order], np.int64(1) << CODE_BITS)
    values = np.append(known.column("value").to_numpy()[order], 0.0)
    sums = []
    for data in asked.column("asked").to_pylist():
        steps, held, text, n = unsqueezed(data)
        wanted = np.cumsum(steps)
        at = np.searchsorted(codes, wanted)
        found = np.repeat(np.where(codes[at] == wanted, values[at], 0.0), held) * n
        total = np.bincount(text, weights=found)
        some = np.flatnonzero(total)
        sums.append(squeezed(some, total[some].view(np.int64)))
    at = asked.column_names.index("asked")
    return asked.set_column(at, "asked", pa.array(sums, pa.binary())).drop_columns(["shard"])


def add_up(rows: pa.Table) -> pa.Table:
    """The documents of one chunk with the sums of all shards."""
    columns = {name: pa.concat_arrays([c.flatten() for c in rows.column(name).chunks]) for name in ("id", "lang", "model", "n_words")}
    total = np.zeros(len(columns["id"]))
    for data in rows.column("asked").to_pylist():
        text, sums = unsqueezed(data)
        total[text] += sums.view(np.float64)
    return pa.table({**columns, "value": total})


def score(
    docs: DataFrame, values: DataFrame, unknown: dict[int, float], folder: str, id_col: str, text_col: str, lang_col: str
) -> DataFrame:
    """id, lang, n_words and log_perplexity (mean per word and the text's end; NULL for a text without words)."""
    kind = docs.schema[id_col].dataType.simpleString()
    model = F.lit(next(iter(unknown), 0)) if len(unknown) < 2 else half(docs[id_col])
    rows = docs.select(
        docs[id_col].alias("id"),
        F.coalesce(docs[lang_col].cast("string"), F.lit("")).alias("lang"),
        model.cast("long").alias("model"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-size // (CHUNK_BYTES * PARTS)))
    lists = f"id array<{kind}>, lang array<string>, model array<long>, n_words array<long>"
    shard = F.shiftright(F.shiftright("code", CODE_BITS // 2) * F.lit(shards), CODE_BITS // 2).cast("long")

    def sums(part: int) -> DataFrame:
        asked = rows.where(bucket(F.col("id"), F.lit("part"), parts=PARTS) == part).mapInArrow(
            asker(shards), f"chunk long, shard long, asked binary, {lists}"
        )
        return (
            asked.groupBy("shard")
            .cogroup(values.withColumn("shard", shard).groupBy("shard"))
            .applyInArrow(answer, f"chunk long, asked binary, {lists}")
            .groupBy("chunk")
            .applyInArrow(add_up, f"id {kind}, lang string, model long, n_words long, value double")
        )

    scored = write_parts(sums, f"{folder}/scored")
    log_unknown = F.when(F.col("model") == 0, unknown.get(0, 0.0)).otherwise(unknown.get(1, 0.0))
    mean = -(F.col("value") / (F.col("n_words") + 1) + log_unknown)
    return scored.select("id", "lang", "n_words", F.when(F.col("n_words") > 0, mean).alias("log_perplexity"))


def half(key: Column) -> Column:
    """Which half a document is in; the model of that number is trained on the other half."""
    return bucket(key, parts=2)


def with_level(rows: DataFrame, name: str, value: Column, quantile: float) -> DataFrame:
    """Add the quantile of ``value`` among trusted documents of the row's language, blended with that of all."""
    good = rows.where("trusted AND log_perplexity IS NOT NULL")
    level = F.percentile_approx(value, quantile)
    overall = good.agg(level).first()[0]
    own = good.groupBy("lang").agg(level.alias(name), F.count("*").alias("n"))
    general = F.lit(overall).cast("double")
    blended = (F.col("n") * F.col(name) + NEIGHBOUR_TEXTS * general) / (F.col("n") + NEIGHBOUR_TEXTS)
    own = own.select("lang", blended.alias(name))
    return rows.join(bounded_broadcast(own), "lang", "left").withColumn(name, F.coalesce(name, general))


def judge_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Each document with its perplexity under a model of trusted text, and whether it is kept.

    ``labels`` has the id, quality and toxic; trusted are documents labelled
    quality 1 and never toxic 1 or quality 0. All of them train the models.
    Columns: the id, lang ('' for NULL), n_words, perplexity, threshold, kept.
    Texts without words have no perplexity and are not kept. Without
    trusted documents there is no threshold and all other texts are kept.
    Rows of a repeated id are judged each for itself.
    """
    folder = new_run_folder(spark, "quality")
    trusted = (
        labels.groupBy(labels[id_col].alias("id"))
        .agg(F.min("quality").alias("low"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
        .where("low = 1 AND toxic = 0")
        .select("id")
    )
    texts = packed_texts(docs, id_col, text_col).join(trusted, "id", "left_semi")
    texts = texts.withColumn("model", (1 - half(F.col("id"))).cast("long"))
    with shuffles_removed(spark):
        texts = write_table(texts.select("model", "packed"), f"{folder}/texts")
        pairs = write_parts(lambda part: count_pairs(texts, part, PARTS), f"{folder}/pairs")
        drop_table(spark, f"{folder}/texts")
        values, unknown = train(pairs, folder)
        for done in ("pairs", "follows", "words"):
            drop_table(spark, f"{folder}/{done}")
        scored = score(docs, values, unknown, folder, id_col, text_col, lang_col)
        drop_table(spark, f"{folder}/values")
    rows = scored.join(trusted.withColumn("trusted", F.lit(True)), "id", "left")
    weight = F.sqrt(F.least(F.lit(1.0), F.greatest("n_words", F.lit(1)) / FULL_LENGTH))
    rows = with_level(rows, "middle", F.col("log_perplexity"), 0.5)
    rows = with_level(rows, "high", weight * (F.col("log_perplexity") - F.col("middle")), HIGH)
    threshold = F.exp(F.col("middle") + TIMES * F.col("high") / weight)
    return rows.select(
        F.col("id").alias(id_col),
        "lang",
        "n_words",
        F.exp("log_perplexity").alias("perplexity"),
        threshold.alias("threshold"),
        (F.col("log_perplexity").isNotNull() & F.coalesce(F.exp("log_perplexity") <= threshold, F.lit(True))).alias("kept"),
    )


def keep_good(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps; rows without a doc_id stay."""
    kept = judge_quality(spark, docs, labels).where("NOT kept").select(F.col("doc_id").alias("rejected"))
    return docs.join(kept, docs["doc_id"] == kept["rejected"], "left_anti")
