"""Reading texts inside Spark tasks: bounded slices of Arrow batches, remembered words.

Operators take a table with an id and a text column and look at nothing else,
so further columns of any name never clash. A NULL text counts as an empty one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text that a task holds as Python strings at once; one longer text
# comes alone.
SLICE_BYTES = 1 << 19

# Words of at most this many characters are remembered, and twice so many of them.
WORD_CHARS, WORDS_KEPT = 64, 400_000

# New words worked out together.
WORDS_AT_ONCE = 4096

# Latin letters, then ASCII marks: what most words are.
LETTERS_AND_MARKS = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-/:-@\[-`{-~]*)")

# Byte-level vocabularies write the bytes that Latin-1 does not print as the
# characters from U+0100 on, in order.
UNPRINTED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SIGNS = {byte: 0x100 + i for i, byte in enumerate(UNPRINTED)}


def rows_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and the text of each row; NULL texts become empty."""
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about SLICE_BYTES at most."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
        pa.default_memory_pool().release_unused()  # Python workers live on between tasks


class Remembered(dict):
    """``make(word)`` for each word, worked out once per Python worker.

    Words repeat far more often than they are new, so most texts need one
    lookup per word. Long words are not kept. A full memory is set aside between
    two texts, and only words met again move to the next one, which bounds both.
    With ``make_all``, which takes a list of words, ``learn`` works out a text's
    new words together, which costs less than one by one.
    """

    def __init__(self, make: Callable | None = None, make_all: Callable | None = None):
        super().__init__()
        self.make = make or (lambda word: make_all([word])[0])
        self.make_all = make_all
        self.older: dict = {}

    def learn(self, words: Iterable) -> None:
        new = []
        for word in set(words):
            if word in self:
                continue
            if word in self.older:
                self[word] = self.older.pop(word)
            elif len(word) <= WORD_CHARS:
                new.append(word)
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start : start + WORDS_AT_ONCE]
            self.update(zip(some, self.make_all(some), strict=True))

    def __missing__(self, word):
        value = self.older.pop(word, None)
        if value is None:
            value = self.make(word)
        if len(word) <= WORD_CHARS:
            self[word] = value
        return value

    def trim(self) -> None:
        if len(self) > WORDS_KEPT:
            self.older = dict(self)
            self.clear()


@cache
def load_tokenizer(file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
    return tokenizer


def signs_of(text: str) -> str:
    """A text's bytes as byte-level vocabularies write them; ASCII letters stay."""
    return text.encode().decode("latin-1").translate(BYTE_SIGNS)


@cache
def word_ids(file: str, before: str = "") -> Remembered:
    """The ids of a word with ``before``, a space or nothing, in front of it, as unsigned 32-bit integers.

    Byte-level vocabularies part a word's letters from the marks behind it and
    then merge each for itself. So the letters are remembered without their
    marks and go straight to the vocabulary's merges, at a quarter of the cost.
    """
    tokenizer = load_tokenizer(file)
    merges, normalizer = tokenizer.model, tokenizer.normalizer
    sign_before = signs_of(before)

    def encode(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(word: str) -> bytes:
        plain = LETTERS_AND_MARKS.fullmatch(word)
        if not plain:
            return encode(before + word)
        letters, behind = plain.groups()
        if behind:
            return known[letters] + marks[behind]
        # Normalizers compose characters and take capitals away, so small letters stay.
        normal = normalizer.normalize_str(word) if normalizer and not word.islower() else word
        if not normal.isalpha():  # a capital whose small form is a letter and an accent
            return encode(before + word)
        signs = sign_before + normal if normal.isascii() else signs_of(before + normal)
        return array("I", [token.id for token in merges.tokenize(signs)]).tobytes()

    known, marks = Remembered(ids), Remembered(encode)
    return known


def spaced_word_ids(tokenizer) -> Callable[[list[str]], list[np.ndarray]]:
    """A function that encodes many words at once, each with a space before it.

    The words hold no spaces. Byte-level vocabularies write a space as \u0120 and
    join none to the word before it, so that sign shows where each word's ids start.
    """
    pieces = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    spaced = np.array([(piece or "").startswith("\u0120") for piece in pieces])

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(words: list[str]) -> list[np.ndarray]:
        ids = ids_of("".join(f" {word}" for word in words))
        starts = np.flatnonzero(spaced[ids]).tolist()
        if len(starts) != len(words):  # a special token took in a space
            return [ids_of(f" {word}") for word in words]
        return [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]

    return encode


def bucket(*columns: Column, parts: int) -> Column:
    """A number from 0 to parts - 1 that follows from the columns' values alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


def packed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id and the text compressed, for texts that must cross a shuffle (half the bytes of Spark's own codec)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=1)
        for batch in slices(batches):
            packed = [codec.compress(text.encode()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "packed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows_of(docs, id_col, text_col).mapInArrow(pack, f"id {kind}, packed binary")


def unpacked(packed: pa.Array) -> list[bytes]:
    codec = zstandard.ZstdDecompressor()
    return [codec.decompress(one) for one in packed.to_pylist()]
