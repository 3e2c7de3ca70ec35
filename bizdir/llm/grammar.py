"""Storing token ids compressed by a grammar, with access to single documents.

Documents are kept in the order of their ids, in blocks. Re-Pair compresses a block:
frequent pairs of neighbouring symbols get a symbol of their own, again and again, until
no pair is frequent. Here each round replaces all pairs at least an eighth as frequent as
the most frequent one, which needs few rounds and no pointers between symbols.

A block is one row of a Parquet table: its documents' ids and numbers of tokens, the
rules (pairs of symbols), how many tokens each rule's symbol stands for, and the
compressed symbols. Adding up those numbers finds a document's symbols, so one document
can be read without expanding the others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizdir.llm.text import load_tokenizer, rows_of, slices, word_ids
from bizdir.sources.store import new_run_folder

BLOCK_TOKENS = 1 << 18

# A pair must occur this often in a block to get a symbol.
FREQUENT = 12

# Pairs are first counted by slots that several may share, so only those in
# well-filled slots need sorting.
SLOTS, SLOT_FACTOR = 1 << 18, 40503

# A space with white space before it; the vocabulary may join the two.
JOINED_SPACE = re.compile(r"\s ")


def encode(text: str, file: str) -> bytes:
    """The text's ids as little-endian unsigned 32-bit integers.

    Byte-level vocabularies of this kind never join a character with white space
    behind it, so a text's words can be encoded one by one.
    """
    tokenizer = load_tokenizer(file)
    first, *words = [text] if JOINED_SPACE.search(text) else text.split(" ")
    start = np.array(tokenizer.encode(first, add_special_tokens=False).ids, "<u4").tobytes()
    return start + b"".join(map(word_ids(file, " ").__getitem__, words))


def compress(symbols: np.ndarray, first_new: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the compressed symbols, the rules' pairs and how many ids each rule's symbol stands for."""
    symbols = symbols.astype(np.int64)
    rules, sizes = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        slots = (symbols[:-1] * SLOT_FACTOR + symbols[1:]) & (SLOTS - 1)
        ordered = np.sort(pairs[np.bincount(slots, minlength=SLOTS)[slots] >= FREQUENT])
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(starts, append=len(ordered))
        if counts.max(initial=0) < FREQUENT:
            break
        chosen = ordered[starts[counts >= max(FREQUENT, counts.max() // 8)]]
        taken = np.zeros(SLOTS, bool)
        taken[((chosen >> 32) * SLOT_FACTOR + (chosen & 0xFFFFFFFF)) & (SLOTS - 1)] = True
        at = np.flatnonzero(taken[slots])
        found = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        same = chosen[found] == pairs[at]
        at, rule = at[same], found[same]
        # Where chosen pairs overlap, every second one of the run is replaced.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        every_second = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[every_second], rule[every_second]
        left, right = chosen >> 32, chosen & 0xFFFFFFFF
        all_sizes = np.concatenate([[1], sizes])
        size = sum(all_sizes[np.maximum(side - first_new + 1, 0)] for side in (left, right))
        symbols[at] = first_new + len(rules) + rule
        symbols = np.delete(symbols, at + 1)
        rules, sizes = np.concatenate([rules, np.stack([left, right], 1)]), np.concatenate([sizes, size])
    return symbols, rules, sizes


def expand(symbols: np.ndarray, rules: np.ndarray, first_new: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    symbols = symbols.astype(np.int64)
    while (new := symbols >= first_new).any():
        place = np.cumsum(new + 1) - new - 1
        longer = np.empty(len(symbols) + int(new.sum()), np.int64)
        longer[place[~new]] = symbols[~new]
        pairs = rules[symbols[new] - first_new]
        longer[place[new]], longer[place[new] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = longer
    return symbols


def read_document(block: dict, number: int) -> np.ndarray:
    """The ids of one document of a block, expanding only the symbols that hold them."""
    symbols, sizes = np.frombuffer(block["symbols"], "<u4"), np.frombuffer(block["sizes"], "<u4")
    rules, first_new = np.frombuffer(block["rules"], "<u4").reshape(-1, 2), block["first_new"]
    ends = np.cumsum(np.concatenate([[1], sizes])[np.maximum(symbols.astype(np.int64) - first_new + 1, 0)])
    start = sum(block["lengths"][:number])
    stop = start + block["lengths"][number]
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    skipped = int(ends[low - 1]) if low else 0
    return expand(symbols[low:high], rules, first_new)[start - skipped : stop - skipped]


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents, an id 0 behind each, and write them to ``path`` in the order of their ids."""
    kind = docs.schema[id_col].dataType.simpleString()
    id_type = pa.int32() if kind == "int" else pa.string() if kind == "string" else pa.int64()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_new = load_tokenizer(tokenizer_file).get_vocab_size()
        before, keys, texts, size = 0, [], [], 0

        def block() -> pa.RecordBatch:
            symbols, rules, sizes = compress(np.frombuffer(b"".join(texts), "<u4"), first_new)
            packed = [x.astype("<u4").tobytes() for x in (rules, sizes, symbols)]
            row = [keys, [len(t) // 4 for t in texts], before, size, first_new, *packed]
            types = [pa.list_(id_type), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * 3]
            names = ["ids", "lengths", "before", "n", "first_new", "rules", "sizes", "symbols"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in slices(batches):
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text, tokenizer_file) + bytes(4)
                word_ids(tokenizer_file, " ").trim()
                if texts and size + len(ids) // 4 > BLOCK_TOKENS:
                    yield block()
                    before, keys, texts, size = before + size, [], [], 0
                keys.append(key)
                texts.append(ids)
                size += len(ids) // 4
        if texts:
            yield block()

    schema = (
        f"ids array<{kind}>, lengths array<long>, before long, n long, first_new long, "
        "rules binary, sizes binary, symbols binary"
    )
    (
        rows_of(docs, id_col, text_col)
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(blocks, schema)
        .withColumn("shard", F.spark_partition_id())
        .write.mode("overwrite")
        .parquet(path)
    )


def token_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode the files: each document's id, start (ids of all before it), n_tokens and ids_crc32."""
    stored = spark.read.parquet(path)
    element = stored.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "symbols"):
            for block in batch.to_pylist():
                symbols, rules = (np.frombuffer(block[name], "<u4") for name in ("symbols", "rules"))
                ids = expand(symbols, rules.reshape(-1, 2), block["first_new"]).astype("<u4")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [
                    pa.array(block["ids"], batch.schema.field("ids").type.value_type),
                    pa.array(np.full(len(ends), block["shard"], np.int32)),
                    pa.array(starts + block["before"]),
                    pa.array(ends - starts),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "shard", "within", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per written file
    starts = stored.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.sum("n").over(earlier).alias("before"))
    read = stored.mapInArrow(decode, f"id {element}, shard int, within long, n_tokens long, ids_crc32 long")
    return read.join(starts, "shard").select(
        F.col("id").alias(id_col),
        (F.coalesce("before", F.lit(0)) + F.col("within")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def store_tokens(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all documents' ids to a new folder and give the index that the files decode to.

    NULL and empty texts are a single end id. Rows without an id come first, and
    rows of a repeated id stand one after another. An empty table gives no rows.
    """
    path = f"{new_run_folder(spark, 'tokens')}/tokens"
    write_tokens(docs, tokenizer_file, path, id_col, text_col)
    return token_index(spark, path, id_col)
