"""Packing documents into training sequences of a fixed number of tokens.

Each text becomes token ids with an end id behind them. A document longer than
a sequence is cut into full pieces and a shorter last one; all others stay
whole. Sum-of-squares packing then chooses the place of each piece: with N(g)
open sequences that have g free tokens, a piece goes where the sum of N(g)^2
over all g becomes smallest. That keeps gaps of every size at hand, so that
later pieces fit exactly. The longest pieces come first, and short ones fill what
they leave.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.llm.text import bucket, load_tokenizer, rows_of, slices, word_ids
from bizdir.sources.store import new_run_folder, write_table

# Pieces that one task places, and the share of a sequence that may stay free
# before its pieces are packed once more, together with those of other tasks.
PIECES_PER_TASK = 10_000
FREE_SHARE = 1 / 128


def token_type(tokenizer_file: str) -> np.dtype:
    """The smallest integers that hold a vocabulary's ids: what tables and shuffles carry."""
    return np.dtype("<u2" if load_tokenizer(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4")


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece: its place in the document's ids, its length and its ids as ``token_type``.

    For vocabularies that drop white space and never join two words.
    """
    kind = token_type(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_file)
        for batch in slices(batches):
            rows = []
            for number, text in enumerate(batch.column("text").to_pylist()):
                words = b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))
                known.trim()
                ids = np.frombuffer(words + bytes(4), "<u4").astype(kind)
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append((number, piece, at, len(part), part.tobytes()))
            numbers, *columns = zip(*rows, strict=True)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(numbers)), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["id", "piece", "start", "length", "ids"],
            )

    key = docs.schema[id_col].dataType.simpleString()
    return rows_of(docs, id_col, text_col).mapInArrow(cut, f"id {key}, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces one after another; the bin and offset of each, and each bin's free tokens.

    Equal costs go to the smallest gap, which is the best fit.
    """
    never = np.int64(1) << 40
    open_bins = np.zeros(capacity + 1, np.int64)
    closed = np.full(capacity + 1, never)
    closed[capacity] = 0  # a new bin is always at hand
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    free: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        # Moving a bin from gap g to g - length changes the sum by
        # 2 N(g - length) - 2 N(g) + 2; the 2 is 1 for a full or a new bin.
        change = 2 * (open_bins[: capacity - length + 1] - open_bins[length:]) + closed[length:]
        change[0] -= 1
        change[-1] -= 1
        gap = int(change.argmin()) + length
        if gap == capacity:
            chosen = len(free)
            free.append(capacity)
        else:
            chosen = by_gap[gap].pop()
            open_bins[gap] -= 1
            if not by_gap[gap]:
                closed[gap] = never
        bins[i], offsets[i] = chosen, capacity - gap
        free[chosen] = rest = gap - length
        if rest:
            by_gap[rest].append(chosen)
            open_bins[rest] += 1
            closed[rest] = 0
    return bins, offsets, np.array(free, np.int64)


def placer(capacity: int, level: int) -> Callable:
    """Packs the pieces of one task and puts their ids together, one row per sequence."""

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = rows.column("length").to_numpy()
        rows = rows.take(np.lexsort((rows.column("row").to_numpy(), -lengths)))
        bins, offsets, free = sum_of_squares(rows.column("length").to_numpy(), capacity)
        by_place = np.lexsort((offsets, bins))
        rows = rows.append_column("offset", pa.array(offsets)).take(by_place).combine_chunks()
        starts = np.searchsorted(bins[by_place], np.arange(len(free) + 1))
        ids = rows.column("ids").to_pylist()
        held = rows.select(["offset", "id", "piece", "start", "length", "row"]).to_struct_array().combine_chunks()
        return pa.table({
            # Level and task name the sequence, so that no two tasks share one.
            "sequence_id": (level << 56) + (key[0].as_py() << 28) + np.arange(len(free)),
            "free": free,
            "tokens": pa.array([b"".join(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
            "pieces": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), held),
        })

    return place


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int, width: int, folder: str) -> DataFrame:
    """Put pieces (id, piece, start, length, ids of ``width`` bytes each, row: its number) into sequences.

    Tasks pack equal shares of the pieces, dealt by a hash of their numbers, and
    write whole sequences, so ids cross one shuffle. What lies in sequences with
    much free space after that is packed again by fewer tasks, until one task
    is left for the rest. Many pieces just above half a sequence leave gaps that
    nothing fills: once a round leaves over half of its pieces, the next is the last.
    """
    held = F.struct(F.lit(0).cast("long").alias("offset"), "id", "piece", "start", "length", "row")
    own = (-1 - F.col("row")).alias("sequence_id")  # below zero, where no shared sequence is
    packed = pieces.where(F.col("length") >= capacity).select(own, F.col("ids").alias("tokens"), F.array(held).alias("pieces"))
    left = pieces.where(F.col("length") < capacity)
    key = pieces.schema["id"].dataType.simpleString()
    inner = f"offset: long, id: {key}, piece: int, start: long, length: long, row: long"
    kinds = f"sequence_id long, free long, tokens binary, pieces array<struct<{inner}>>"
    count, level, last = left.count(), 0, False
    while count and not last:
        parts = -(-count // PIECES_PER_TASK)
        dealt = left.withColumn("part", bucket(F.col("row"), F.lit(level), parts=parts))
        placed = write_table(dealt.groupBy("part").applyInArrow(placer(capacity, level), kinds), f"{folder}/placed-{level}")
        loose = placed.where(F.col("free") > capacity * FREE_SHARE)
        rest = loose.agg(F.sum(F.size("pieces"))).first()[0] or 0
        last = parts == 1 or rest > count / 2
        done = placed if last else placed.where(F.col("free") <= capacity * FREE_SHARE)
        packed = packed.unionByName(done.drop("free"))
        ids = F.expr(f"substring(tokens, int(offset * {width} + 1), int(length * {width}))").alias("ids")
        left = loose.select("tokens", F.inline("pieces")).select("id", "piece", "start", "length", "row", ids)
        count, level = rest, level + 1
    return packed


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per sequence: sequence_id (any number), tokens (its token ids) and
    pieces, which tells for each piece in turn its offset in the sequence, the
    document's id, piece (from 0), start (the document's ids before it) and
    length. NULL and empty texts are a single end id. Each row of a repeated id
    is packed for itself. An empty table gives no rows. A special token's name in
    a text, such as ``<|endoftext|>``, is ordinary text. Ids may be of any type.
    """
    kind = token_type(tokenizer_file)
    folder = new_run_folder(spark, "packing")
    cut = cut_documents(docs, tokenizer_file, capacity, id_col, text_col)
    pieces = write_table(cut.withColumn("row", F.monotonically_increasing_id()), f"{folder}/pieces")

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "tokens"):
            parts = batch.column("tokens").to_pylist()
            ends = np.cumsum([0, *map(len, parts)]) // kind.itemsize
            ids = np.frombuffer(b"".join(parts), kind).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), tokens, batch.column("pieces")], batch.schema.names)

    packed = pack_pieces(spark, pieces, capacity, kind.itemsize, folder)
    key = docs.schema[id_col].dataType.simpleString()
    held = f"array<struct<offset: long, `{id_col}`: {key}, piece: int, start: long, length: long>>"
    packed = packed.select("sequence_id", "tokens", F.transform("pieces", lambda p: p.dropFields("row")).cast(held).alias("pieces"))
    return packed.mapInArrow(numbers, f"sequence_id long, tokens array<int>, pieces {held}")


def check_sums(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences, with the CRC-32 of its tokens there (ids_crc32)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pieces = batch.column("tokens"), batch.column("pieces")
            ids, rows = tokens.flatten().to_numpy(), pa.RecordBatch.from_struct_array(pieces.flatten())
            starts = np.cumsum([0, *tokens.value_lengths().to_pylist()])[:-1]
            numbers = np.repeat(np.arange(batch.num_rows), pieces.value_lengths().to_numpy())
            at = starts[numbers] + rows.column("offset").to_numpy()
            ends = at + rows.column("length").to_numpy()
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at.tolist(), ends.tolist(), strict=True)]
            rows = rows.append_column("ids_crc32", pa.array(sums, pa.int64()))
            yield rows.append_column("sequence_id", batch.column("sequence_id").take(pa.array(numbers)))

    key = sequences.schema["pieces"].dataType.elementType[1]
    kinds = f"offset long, `{key.name}` {key.dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, sequence_id long"
    return sequences.mapInArrow(add, kinds).select(f"`{key.name}`", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
