"""The prefix trie of conversations: which ones begin alike, for how long, and what sharing that saves.

Conversations are cut into shards of neighbouring ids. In a shard, each (position, turn)
has a bitset of the conversations with that turn there. A node's children come from
ANDing its own bitset with those, depth first. Shards then agree on nodes they share.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizdir.sources.store import new_run_folder, write_table

# Conversations of a shard, and turns after which it takes in no further one.
SHARD_CONVERSATIONS, SHARD_TURNS = 2048, 100_000

NODE = (
    "shard long, node int, parent int, depth long, key1 long, key2 long, n_convs long, n_ends long, "
    "conv_id long, chars long, ends string"
)


def _turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """id, turn, two hashes of role and text, and the text's characters; a row without hashes for each
    of ``conversations``, which may have no turn."""
    role, text = (F.coalesce(turns[name].cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.select(
        turns["conv_id"].cast("long").alias("id"),
        turns["turn"].cast("long").alias("turn"),
        F.xxhash64(role, text).alias("hash1"),
        F.xxhash64(F.lit(1), role, text).alias("hash2"),
        F.char_length(text).alias("chars"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("id")), allowMissingColumns=True)
    return rows.where("id IS NOT NULL")


def _by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each value of ``key``, which stand together."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(edges, edges[1:]):
            if held and keys[start] != last:
                yield last, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = keys[start]
    if held:
        yield last, pa.Table.from_batches(held)


def _shard_nodes(ids: list[int], turns: list[list[tuple]]) -> list[tuple]:
    """Every node of a shard's trie, parents first. A turn is (hash1, hash2, characters)."""
    having, ending = defaultdict(int), defaultdict(int)
    for number, own in enumerate(turns):
        bit = 1 << number
        ending[len(own)] |= bit
        for position, (hash1, hash2, _) in enumerate(own):
            having[position, hash1, hash2] |= bit
    nodes = []
    todo = [((1 << len(ids)) - 1, 0, -1, bytes(16), 0)]
    while todo:
        members, depth, parent, key, chars = todo.pop()
        node, left = len(nodes), members
        ends = members & ending[depth]
        first = ids[(members & -members).bit_length() - 1]
        key1, key2 = np.frombuffer(key, np.int64).tolist()
        names = ",".join(str(ids[number]) for number in _bits(ends)) if ends else None
        nodes.append((ids[0], node, parent, depth, key1, key2, members.bit_count(), ends.bit_count(), first, chars, names))
        left ^= ends
        while left:
            hash1, hash2, chars = turns[(left & -left).bit_length() - 1][depth]
            child = left & having[depth, hash1, hash2]
            left ^= child
            turn = np.array([hash1, hash2]).tobytes()
            todo.append((child, depth + 1, node, hashlib.blake2b(key + turn, digest_size=16).digest(), chars))
    return nodes


def _bits(members: int) -> Iterator[int]:
    """The places of the set bits, lowest first."""
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in NODE.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in NODE.split(", ")])

    def shard() -> pa.RecordBatch:
        columns = dict(zip(names, zip(*_shard_nodes(ids, turns))))
        return pa.RecordBatch.from_pydict(columns, schema)

    ids, turns, size = [], [], 0
    for conversation, rows in _by_group(batches, "id"):
        rows = rows.filter(rows.column("hash1").is_valid())
        ids.append(int(conversation))
        turns.append(list(zip(*(rows.column(name).to_pylist() for name in ("hash1", "hash2", "chars")))))
        size += len(turns[-1])
        if len(ids) == SHARD_CONVERSATIONS or size >= SHARD_TURNS:
            yield shard()
            ids, turns, size = [], [], 0
    if ids:
        yield shard()


SUMMED = "key1 long, key2 long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to the sums over subtrees. A node that several shards have counts in one."""
    for _, rows in _by_group(batches, "shard"):
        parents = rows.column("parent").to_numpy()
        owned, total = rows.column("owned").to_numpy(), rows.column("n_convs").to_numpy()
        own_children = np.bincount(parents[1:], owned[1:], len(parents)).astype(np.int64)
        leaves = (owned & (rows.column("n_ends").to_numpy() == total)).tolist()
        saved = (owned * (total - 1) * rows.column("chars").to_numpy()).tolist()
        for node in range(len(parents) - 1, 0, -1):
            leaves[parents[node]] += leaves[node]
            saved[parents[node]] += saved[node]
        first = rows.column("conv_id").to_numpy()
        above = pa.array(first[parents], mask=parents < 0)
        columns = [rows.column(name).combine_chunks() for name in ("key1", "key2", "conv_id", "depth")]
        columns += [above, rows.column("n_convs").combine_chunks(), pa.array(own_children), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in SUMMED.split(", ")])


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the first ``depth`` turns of its members; the root has none. Per node:
    ``key1`` and ``key2``, which name it; ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, NULL for the root; ``n_convs`` members; ``n_children``; ``n_leaves``, the
    nodes without children in its subtree; ``saved_chars``, the characters that need no second copy
    if every turn of the subtree is kept once. ``ends`` lists, by node and ``shard``, the members
    without a further turn, as text and in the order of ids; a later shard has greater ids.

    Turns are ordered by number, NULL first, and by a hash of their content where numbers are equal,
    so repeated rows are repeated turns. NULL roles and texts count as empty. ``conversations`` (conv_id)
    adds ones without turns. Rows without a conv_id belong to no conversation. No rows give no node. A
    task holds the hashes of one conversation's turns at once, whatever their number; no text is moved.
    """
    folder = new_run_folder(spark, "conversations")
    rows = write_table(_turns(turns, conversations), f"{folder}/turns")
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "hash1", "hash2")
    found = write_table(rows.select("id", "hash1", "hash2", "chars").mapInArrow(_grow, NODE), f"{folder}/nodes")
    shared = Window.partitionBy("key1", "key2")
    agreed = found.select(
        "shard", "node", "parent", "depth", "key1", "key2", "chars",
        F.sum("n_convs").over(shared).alias("n_convs"),
        F.sum("n_ends").over(shared).alias("n_ends"),
        F.min("conv_id").over(shared).alias("conv_id"),
        (F.min("shard").over(shared) == F.col("shard")).cast("int").alias("owned"),
    )
    sums = agreed.repartition("shard").sortWithinPartitions("shard", "node").mapInArrow(_sum_up, SUMMED)
    same = ["conv_id", "depth", "parent_conv_id", "n_convs"]
    added = ["n_children", "n_leaves", "saved_chars"]
    nodes = sums.groupBy("key1", "key2").agg(*[F.max(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in added])
    return nodes, found.where("ends IS NOT NULL").select("key1", "key2", "shard", "ends")


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(name).to_pylist() for name in ("key1", "key2", "ends")))

    found = []
    for key, lists in groupby(rows(), lambda row: row[:2]):
        total = hashlib.sha256(next(lists)[2].encode())
        for _, _, ends in lists:
            total.update(b"," + ends.encode())
        found.append((*key, total.hexdigest()))
        if len(found) == 10_000:
            yield pa.RecordBatch.from_pydict(dict(zip(("key1", "key2", "ends_sha256"), zip(*found))))
            found = []
    if found:
        yield pa.RecordBatch.from_pydict(dict(zip(("key1", "key2", "ends_sha256"), zip(*found))))


def end_hashes(ends: DataFrame) -> DataFrame:
    """key1, key2 and ``ends_sha256``, the SHA-256 of each node's whole list of ends, joined by commas.

    A long list passes in parts and in order, so no task holds it whole."""
    ordered = ends.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "shard")
    return ordered.select("key1", "key2", "ends").mapInArrow(_hash_ends, "key1 long, key2 long, ends_sha256 string")


def trie_report(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes without their keys, each with ``ends_sha256``; a node at which none ends has that of an empty text."""
    report = nodes.join(end_hashes(ends), ["key1", "key2"], "left")
    ends_hash = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return report.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), ends_hash,
    )
