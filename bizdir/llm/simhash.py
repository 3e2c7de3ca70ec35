"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, what most of a text's word shingles
hash to, so similar texts differ in few bits. To find all pairs within four
bits without comparing all pairs, each fingerprint is cut into two halves. One
half of such a pair differs in at most two bits, so there is a value one bit or
less away from both. Each fingerprint therefore files itself under all values
in the ball of one bit around each of its halves, and only those that meet
under a value are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizdir.llm.components import connected_components
from bizdir.llm.text import rows_of, slices
from bizdir.sources.store import new_run_folder, write_table

SEED = 42

# The largest distance that two balls of one bit in two halves can bridge.
MOST_BITS = 5

# Fingerprints filed under one value that a task compares among themselves;
# larger groups are compared block by block in further tasks.
BLOCK = 4096


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit majority of the shingles' XXH64, repeats counted; 0 without words."""
    words = text.encode().lower().split()  # of bytes, so only ASCII letters and white space count
    if not words:
        return 0
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED)
            for i in range(max(1, len(words) - shingle_words + 1))
        ],
        "<u8",
    )
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """id and the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows_of(docs, id_col, text_col).mapInArrow(scan, f"id {kind}, fp long")


def file_under_balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with every value within one bit of one of its halves.

    The lower half's values are kept apart from the upper's by their sign.
    """
    flips = np.concatenate([[0], np.left_shift(1, np.arange(32, dtype=np.int64))])
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            fp = batch.column("fp").slice(start, 4096).to_numpy()
            lower, upper = fp & 0xFFFFFFFF, (fp >> 32) & 0xFFFFFFFF
            keys = np.concatenate([lower[:, None] ^ flips, -1 - (upper[:, None] ^ flips)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.repeat(fp, keys.shape[1]))], ["key", "fp"]
            )


def spanning_links(left: np.ndarray, right: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join what pairs between ``left`` and ``right`` within ``bits`` join.

    Walks from one fingerprint to all it reaches, so the links stay fewer than
    the fingerprints, however many pairs are close.
    """
    links, waiting = [], [right.copy(), left.copy()]
    while len(waiting[1]):
        stack = [(1, waiting[1][-1])]
        waiting[1] = waiting[1][:-1]
        while stack:
            side, one = stack.pop()
            others = waiting[1 - side]
            near = np.bitwise_count((others ^ one).view(np.uint64)) <= bits
            if near.any():
                found = others[near]
                links += [(int(one), int(other)) for other in found if other != one]
                stack += [(1 - side, other) for other in found]
                waiting[1 - side] = others[~near]
    return links


def compare_groups(batches: Iterator[pa.RecordBatch], bits: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal keys, from rows sorted by key.

    A run longer than ``most`` is not compared here: its rows pass on with the
    number of their block.
    """

    def output(links: list, key: int | None = None, rows: np.ndarray | None = None, block: int = 0) -> pa.RecordBatch:
        if rows is None:
            a, b = (np.array(links, np.int64).reshape(-1, 2)).T
            extra = [pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int32())]
        else:
            a = b = rows
            extra = [pa.array(np.full(len(a), key)), pa.array(np.full(len(a), block, np.int32))]
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *extra], ["a", "b", "key", "block"])

    def runs() -> Iterator[tuple[int, np.ndarray, int, bool]]:
        """Runs of two rows and more: key, fingerprints, block, whether the run ends here."""
        key, held, block = None, np.zeros(0, np.int64), 0
        for batch in batches:
            keys, fps = batch.column("key").to_numpy(), batch.column("fp").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            ends = np.append(starts[1:], len(keys))
            # Runs of one row inside a batch meet nobody; most are such.
            open_ended = (ends == len(keys)) | (starts == 0)
            for start, end in zip(*(x[(ends - starts > 1) | open_ended] for x in (starts, ends)), strict=True):
                if keys[start] != key:
                    if key is not None:
                        yield key, held, block, True
                    key, held, block = int(keys[start]), np.zeros(0, np.int64), 0
                held = np.concatenate([held, fps[start:end]])
                while len(held) > most:
                    yield key, held[:most], block, False
                    held, block = held[most:], block + 1
        if key is not None:
            yield key, held, block, True

    links: list[tuple[int, int]] = []
    for key, fps, block, ended in runs():
        if block or not ended:
            yield output([], key, fps, block)
        elif len(fps) > 1:
            links += spanning_links(fps, fps, bits)
            if len(links) > 100_000:
                yield output(links)
                links = []
    if links:
        yield output(links)


def near_links(prints: DataFrame, bits: int, folder: str, most: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all different fingerprints within ``bits`` of each other."""
    found = write_table(
        prints.mapInArrow(file_under_balls, "key long, fp long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: compare_groups(batches, bits, most), "a long, b long, key long, block int"),
        f"{folder}/meetings",
    )
    large = found.where("key IS NOT NULL").select("key", "block", F.col("a").alias("fp"))
    blocks = large.groupBy("key").agg(F.max("block").alias("last"))
    # A large group's blocks meet in pairs, each pair in a group of its own.
    pairs = large.join(blocks, "key").select(
        "key", "block", "fp", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    )
    low, high = F.least("block", "other"), F.greatest("block", "other")

    def compare_blocks(table: pa.Table) -> pa.Table:
        block, fps = table.column("block").to_numpy(), table.column("fp").to_numpy()
        first = block == block.min()
        links = spanning_links(fps[first], fps if first.all() else fps[~first], bits)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    met = pairs.select("key", low.alias("low"), high.alias("high"), "block", "fp")
    across = met.groupBy("key", "low", "high").applyInArrow(compare_blocks, "a long, b long")
    return found.where("key IS NULL").select("a", "b").union(across)


def simhash_groups(
    spark: SparkSession,
    docs: DataFrame,
    shingle_words: int = 4,
    bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document with its fingerprint and the smallest id it is linked to.

    Columns: the id, fingerprint (16 hex digits) and component_id. Fingerprints
    within ``bits`` bits are linked, over any number of steps. Texts without
    words have fingerprint zero and are linked like any other. Rows keep their
    number, repeated ids included; a row without an id counts in its group but
    never names it, unless all are without.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must lie between 0 and {MOST_BITS}")
    folder = new_run_folder(spark, "simhash")
    prints = write_table(fingerprints(docs, shingle_words, id_col, text_col), f"{folder}/fingerprints")
    # Equal fingerprints are one node, so a group of exact copies costs one row.
    nodes = write_table(prints.groupBy("fp").agg(F.min("id").alias("first")), f"{folder}/nodes")
    roots = connected_components(near_links(nodes.select("fp"), bits, folder), folder)
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    rooted = write_table(rooted, f"{folder}/rooted")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """The documents without near-copies: of each group, the one with the smallest doc_id stays.

    Rows without a doc_id stay, as none of them can be named.
    """
    groups = simhash_groups(spark, docs, shingle_words, bits)
    chosen = groups.where("doc_id <=> component_id OR doc_id IS NULL").select(F.col("doc_id").alias("chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"]), "left_semi")
