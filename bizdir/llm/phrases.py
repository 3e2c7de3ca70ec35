"""Phrases whose words stand together more often than each for itself would suggest.

Phrases are found level by level. A phrase can be frequent only if all its parts are, so
each level looks only at word sequences whose parts passed the level before, and sums
them up. The sums choose the candidates. A trie then counts the candidates over all text.
It is sent to every task, so it has a fixed size: where there are more candidates than it
takes, it holds the most frequent ones, and the others keep their sums, which are equal
unless two words share a 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizdir.llm.text import slices
from bizdir.llm.tries import Trie
from bizdir.llm.words import joined, read_words
from bizdir.sources.store import new_run_folder, write_table

BETWEEN = b" \t"  # between two words of a piece
BREAKS = b"\n\x0b\x0c\r.,;:!?"  # between two pieces

# Phrases that the trie takes at most; its arrays then take about 80 MB.
PHRASES_IN_TRIE = 500_000

# Bits of the filter that tells which parts are frequent (16 MB). Where two parts share a
# bit, a rare one passes too, which costs time but changes no result.
FILTER_BITS = 27

# Rows that a task sums up before it passes them on.
ROWS_HELD = 1_000_000

# A language's phrases are first ranked in so many parts.
RANK_PARTS = 64


def _texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    text, lang = F.coalesce(docs[text_col], F.lit("")), F.coalesce(docs[lang_col].cast("string"), F.lit("und"))
    return docs.select(text.alias("text"), lang.alias("lang"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each slice's words, their hashes (which differ by language) and the languages of its texts."""
    for batch in slices(batches):
        langs = batch.column("lang").to_pylist()
        seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        words = read_words([text.encode().lower() for text in batch.column("text").to_pylist()], BETWEEN, BREAKS)
        seed = np.array([seeds[lang] for lang in langs], np.uint64)
        yield words, joined(seed[words.rows], words.hashes), langs


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, word, hash and n; each language's total comes as a row without a word."""
    known: dict = {}
    totals: dict = {}

    def rows() -> pa.RecordBatch:
        found = [(lang, word, key, n) for key, (lang, word, n) in known.items()]
        found += [(lang, None, 0, n) for lang, n in totals.items()]
        langs, words, keys, counts = zip(*found)
        texts = pa.array(words, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(langs), texts, pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(counts, pa.int64())],
            ["lang", "word", "hash", "n"],
        )

    for words, hashes, langs in _read(batches):
        for row, n in enumerate(np.bincount(words.rows, minlength=len(langs)).tolist()):
            totals[langs[row]] = totals.get(langs[row], 0) + n
        for key, at, n in zip(*(part.tolist() for part in np.unique(hashes, return_index=True, return_counts=True))):
            if key in known:
                known[key][2] += n
            else:
                known[key] = [langs[words.rows[at]], words.word(at), n]
        if len(known) > ROWS_HELD // 2:
            yield rows()
            known, totals = {}, {}
    if totals:
        yield rows()


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """Rows of numbers whose last one is summed up over rows that are else equal."""
    rows = np.concatenate(parts)
    order = np.argsort(joined(*rows[:, :-1].T))
    rows = rows[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)]))
    sums = np.add.reduceat(rows[:, -1], new)
    rows = rows[new]
    rows[:, -1] = sums
    return rows


def _sums(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size > ROWS_HELD:
            held = [_summed(held)]
            size = len(held[0])
            if size > ROWS_HELD // 2:
                yield held.pop()
                size = 0
    if size:
        yield _summed(held)


def _columns(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def _count_sequences(length: int, frequent: np.ndarray) -> Callable:
    """Counts of the sequences of ``length`` words whose parts of one word less are all frequent."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for words, hashes, _ in _read(batches):
            size = max(0, len(hashes) - length + 2)
            parts = joined(*(hashes[i : i + size] for i in range(length - 1))) >> np.uint64(64 - FILTER_BITS)
            passed = (frequent[parts >> np.uint64(6)] >> (parts & np.uint64(63)) & np.uint64(1)).astype(bool)
            whole = words.pieces[length - 1 :] == words.pieces[: 1 - length]
            starts = np.flatnonzero(passed[:-1] & passed[1:] & whole)
            one = np.ones(len(starts), np.uint64)
            yield np.stack([*(hashes[starts + i] for i in range(length)), one], axis=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sums(found(batches)):
            columns = [pa.array(np.ascontiguousarray(column).view(np.int64)) for column in rows.T]
            yield pa.RecordBatch.from_arrays(columns, [*_columns(length), "n"])

    return count


def _hashes_of(batch, length: int) -> list[np.ndarray]:
    return [batch.column(name).to_numpy().view(np.uint64) for name in _columns(length)]


def part_filter(parts: DataFrame, length: int) -> np.ndarray:
    """A bit for each hash of a sequence in ``parts``, in an array of fixed size."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = joined(*_hashes_of(batch, length)) >> np.uint64(64 - FILTER_BITS)
            bit = np.uint64(1) << (places & np.uint64(63))
            slots = (places >> np.uint64(6)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(bit.view(np.int64))], ["slot", "bits"])

    found = parts.select(*_columns(length)).mapInArrow(bits, "slot long, bits long")
    found = found.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _least_in_trie(levels: dict[int, DataFrame]) -> int:
    """The step of frequency (an eighth of a power of two) from which on all candidates fit the trie."""
    steps = None
    for level in levels.values():
        one = level.select(F.floor(8 * F.log2("n")).alias("step"))
        steps = one if steps is None else steps.union(one)
    room, least = PHRASES_IN_TRIE, 0
    for step, n in sorted(steps.groupBy("step").count().collect(), reverse=True):
        room -= n
        if room < 0:
            return step + 1
    return least


def count_by_trie(texts: DataFrame, levels: dict[int, DataFrame], folder: str) -> dict[int, DataFrame]:
    """How often each candidate phrase stands in ``texts``: its words' hashes and f, by length.

    ``levels`` maps a length to its candidates and their sums n."""
    longest, least = max(levels), _least_in_trie(levels)
    inside = F.floor(8 * F.log2("n")) >= least
    phrases = [
        np.stack(_hashes_of(level.where(inside).select(*_columns(length)).toArrow(), length), axis=1)
        for length, level in levels.items()
    ]
    kept = texts.sparkSession.sparkContext.broadcast((Trie(phrases), phrases))
    names = [*_columns(longest), "length", "n"]
    total = texts.mapInArrow(_trie_counter(kept, longest), ", ".join(f"{name} long" for name in names))
    total = write_table(total.groupBy(*names[:-1]).agg(F.sum("n").alias("n")), f"{folder}/counted")
    return {
        length: total.where(F.col("length") == length).select(*_columns(length), "n").union(level.where(~inside))
        for length, level in levels.items()
    }


def _trie_counter(kept, longest: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, phrases = kept.value
        totals = np.zeros(trie.size, np.int64)
        for words, hashes, _ in _read(batches):
            totals += trie.count(hashes, words.pieces, longest)
        before = 0
        for part in phrases:
            n = totals[before : before + len(part)]
            before += len(part)
            columns = [pa.array(column[n > 0].view(np.int64)) for column in np.ascontiguousarray(part.T)]
            rows = int((n > 0).sum())
            columns += [pa.array(np.zeros(rows, np.int64))] * (longest - len(columns))
            columns += [pa.array(np.full(rows, part.shape[1])), pa.array(n[n > 0])]
            yield pa.RecordBatch.from_arrays(columns, [*_columns(longest), "length", "n"])

    return count


def frequent_phrases(
    spark: SparkSession, texts: DataFrame, folder: str, least: int, longest: int
) -> tuple[DataFrame, DataFrame]:
    """(lang, gram, phrase and f of every frequent word and phrase, lang and n of every language).

    ``gram`` is the array of the words' hashes."""
    counted = texts.mapInArrow(_count_words, "lang string, word string, hash long, n long")
    counted = counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
    counted = write_table(counted.where(f"word IS NULL OR n >= {least}"), f"{folder}/words")
    words = counted.where("word IS NOT NULL").select("lang", F.array("hash").alias("gram"), F.col("word").alias("phrase"), F.col("n").alias("f"))
    levels, parts = {}, counted.where("word IS NOT NULL").select(F.col("hash").alias("w0"))
    for length in range(2, longest + 1):
        count = _count_sequences(length, part_filter(parts, length - 1))
        names = _columns(length)
        found = texts.mapInArrow(count, ", ".join(f"{name} long" for name in [*names, "n"]))
        found = found.groupBy(*names).agg(F.sum("n").alias("n")).where(f"n >= {least}")
        parts = levels[length] = write_table(found, f"{folder}/candidates-{length}")
    grams = last = words
    for length, level in count_by_trie(texts, levels, folder).items():
        level = level.where(f"n >= {least}").select(F.array(*_columns(length)).alias("gram"), F.col("n").alias("f"))
        head = last.select("lang", F.col("gram").alias("head"), F.col("phrase").alias("before"))
        tail = words.select(F.col("gram").alias("tail"), F.col("phrase").alias("after"))
        level = level.withColumn("head", F.slice("gram", 1, length - 1)).withColumn("tail", F.slice("gram", length, 1))
        level = level.join(head, "head").join(tail, "tail")
        level = level.select("lang", "gram", F.concat_ws(" ", "before", "after").alias("phrase"), "f")
        last = write_table(level, f"{folder}/phrases-{length}")
        grams = grams.union(last)
    return grams, counted.where("word IS NULL").select("lang", "n")


def _spans(shortest: int, whole: bool):
    """Every run of ``shortest`` or more words of ``gram``, itself only if ``whole``."""
    size = "size(gram)" if whole else "size(gram) - 1"
    return F.expr(
        f"flatten(transform(sequence({shortest}, {size}), k -> "
        "transform(sequence(1, size(gram) - k + 1), i -> slice(gram, i, k))))"
    )


def weakest_cut(phrases: DataFrame, grams: DataFrame) -> DataFrame:
    """Each phrase with l, r and score of the cut in two that speaks least for it."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("gram") - 1)))
    cuts = cuts.withColumn("left", F.expr("slice(gram, 1, k)")).withColumn("right", F.expr("slice(gram, k + 1, size(gram) - k)"))
    cuts = cuts.join(grams.select(F.col("gram").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(grams.select(F.col("gram").alias("right"), F.col("f").alias("r")), "right")
    a, left, right = (f"cast({name} AS decimal(19, 0))" for name in ("f", "l", "r"))
    cuts = cuts.withColumn("score", F.expr(f"({a} * {a} * 1000000BD) div ({left} * {right})"))
    best = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")
    return cuts.groupBy("lang", "gram", "phrase", "f").agg(best).select("lang", "gram", "phrase", "f", "cut.*")


def find_phrases(
    spark: SparkSession,
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 10,
    longest: int = 3,
    covered: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are runs without a space or tab, with A-Z in small letters; phrases have 2 to
    ``longest`` words, cross no mark or line end, and stand in the texts at least ``least``
    times (a). The score is a^2 / (l * r) in millionths, where l and r count the phrase's
    two parts, at the cut that gives the least. A phrase goes if a longer one holds it and
    is at least ``covered`` percent as frequent. n counts the language's words. A NULL
    language counts as ``und``, a NULL text as empty; repeated rows count each time.
    """
    folder = new_run_folder(spark, "phrases")
    texts = _texts(docs, text_col, lang_col)
    grams, totals = frequent_phrases(spark, texts, folder, least, longest)
    phrases = grams.where("size(gram) > 1")
    longer = phrases.where("size(gram) > 2").select(F.explode(_spans(2, whole=False)).alias("gram"), F.col("f").alias("over"))
    longer = longer.groupBy("gram").agg(F.max("over").alias("over"))
    left = phrases.join(longer, "gram", "left").where(f"over IS NULL OR 100 * over < {covered} * f").drop("over")
    scored = weakest_cut(left, grams).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    order = [F.desc("score"), F.desc("f"), F.asc("phrase")]
    in_part = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    scored = scored.withColumn("rank", in_part).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
    return ranked.select("lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
