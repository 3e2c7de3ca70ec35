"""Removing long strings that a corpus has held before, by a distributed suffix array.

A byte goes when it lies in a string of LENGTH bytes that also starts earlier:
in a document with a smaller id, or further up in the same one.

Sorting a suffix for every byte of a corpus would move a hundred times its size.
But a string's own content can choose the suffix that stands for it: of all places
in the string, the one whose next GRAM bytes have the smallest hash, its anchor.
Equal strings choose the same anchor. Neighbouring strings mostly share theirs, so
one row, a block, stands for some thirty of them.

1. Blocks are dealt to sorted ranges by the leading bytes of their anchor's suffix
   (Spark samples the splitters). Neighbours in that order tell which blocks are
   whole copies, and which share an anchor but differ around it. A block at the
   edge of a range counts as one that may differ.
2. Blocks of the second kind are fetched with their text and dealt to ranges in the
   same way. Those of an anchor that many share, such as the edges of a very common
   passage, are first cut finer, so that only strings with a long middle in common
   meet. Each range lists all suffixes that start in its blocks, truncated to
   LENGTH bytes, and sorts them by multikey quicksort. Equal neighbours are repeats.
   Anchors that a range shares with the next one, or that very many blocks share,
   are sorted in several lots. The first of equal suffixes in each lot then takes
   part in a last comparison across all ranges.
3. The repeated spans are cut out of each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizdir.llm.spans import BASE, SpanHashes, mixed
from bizdir.llm.text import packed_texts, rows_of, slices, unpacked
from bizdir.sources.store import bounded_broadcast, new_run_folder, write_table

LENGTH = 100
GRAM = 32

# Bytes hashed at once; longer texts are read in overlapping parts.
PART = 1 << 18

# Blocks whose suffixes are sorted together, which bounds a task's memory; an
# anchor that more blocks share is sorted in several lots.
BLOCKS_SORTED = 8192

# An anchor of more blocks than this is common. Its strings meet by their middle
# instead: neighbours in groups of STEP, by the bytes that all strings of a group hold.
COMMON_BLOCKS, STEP = 256, 12

POSITION = (1 << 24) - 1


def parts(keys: list, texts: list[str]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as buffers of about PART bytes: ids, their offsets in the texts, the bytes and each part's end."""
    held, ids, offsets, size = [], [], [], 0
    for key, text in zip(keys, texts, strict=True):
        raw = text.encode()
        for at in range(0, len(raw) - LENGTH + 1, PART):
            part = raw[at : at + PART + LENGTH - 1]
            if size + len(part) > 2 * PART:
                yield ids, np.array(offsets), np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(h) for h in held])
                held, ids, offsets, size = [], [], [], 0
            held.append(part)
            ids.append(key)
            offsets.append(at)
            size += len(part)
    if held:
        yield ids, np.array(offsets), np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(h) for h in held])


def find_blocks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of one buffer: part number, first string's start, number of strings, anchor key, hash of the whole."""
    hashes = SpanHashes(data)
    gram = hashes.of_length(GRAM)
    # The smallest hash of each string's places, with its place in the low bits:
    # minima over 1, 2, 4 ... places, then over two overlapping runs of those.
    low = (gram & ~np.uint64(POSITION)) | np.arange(len(gram), dtype=np.uint64)
    places, width = LENGTH - GRAM + 1, 1
    while 2 * width <= places:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < places:
        low = np.minimum(low[: width - places], low[places - width :])
    anchor = (low & np.uint64(POSITION)).astype(np.int64)
    part = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= ends[part]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(anchor))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    at = anchor[starts]
    lead = sum(data[at + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(4))
    key = (lead | (gram[at] >> np.uint64(32))).view(np.int64)
    whole = hashes.of(starts, starts + counts - 1 + LENGTH).view(np.int64)
    return part[starts], starts, counts, key, whole


def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for ids, offsets, data, ends in parts(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            part, start, count, key, whole = find_blocks(data, ends)
            start = start - np.concatenate([[0], ends[:-1]])[part] + offsets[part]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, batch.schema.field("id").type).take(pa.array(part)),
                    pa.array(start),
                    pa.array(count.astype(np.int32)),
                    pa.array(key),
                    pa.array(whole),
                ],
                ["id", "start", "n", "key", "whole"],
            )


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted blocks, those that repeat the one before, and the first of each kind that may differ.

    ``copy`` tells the two apart. Blocks that share their anchor with no other
    kind of block hold nothing repeated and are left out.
    """

    def output(rows: pa.Table, copy: bool) -> list[pa.RecordBatch]:
        rows = rows.select(["id", "start", "n", "key"])
        return rows.append_column("copy", pa.array(np.full(len(rows), copy))).combine_chunks().to_batches()

    held, shared = None, True  # the last first of its kind, and whether others before it have its anchor
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        key, whole = rows.column("key").to_numpy(), rows.column("whole").to_numpy()
        first = np.ones(len(key), bool)
        first[1:] = (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])
        firsts = np.flatnonzero(first)
        same = key[firsts[1:]] == key[firsts[:-1]]
        before, after = np.concatenate([[shared], same]), np.concatenate([same, [False]])
        yield from output(rows.take(pa.array(np.flatnonzero(~first))), True)
        yield from output(rows.take(pa.array(firsts[:-1][(before | after)[:-1]])), False)
        held, shared = rows.slice(firsts[-1], 1), bool(before[-1])
    if held is not None:
        yield from output(held, False)


def finer_blocks(block: bytes) -> Iterator[tuple[int, int, int]]:
    """A block of a common anchor in parts: key, first and last string's start.

    Equal strings hold their anchor at the same place, so they fall into groups of
    the same number, whose common bytes are equal as well."""
    low = SpanHashes(np.frombuffer(block, np.uint8)).of_length(GRAM) & ~np.uint64(POSITION)
    anchor, last = int(np.argmin(low)), len(block) - LENGTH
    for group in range((anchor - last) // STEP, anchor // STEP + 1):
        stop = anchor - group * STEP
        start = stop - STEP + 1
        middle = hashlib.blake2b(block[stop : start + LENGTH], digest_size=8).digest()
        yield int.from_bytes(middle, "little", signed=True), max(start, 0), min(stop, last)


def cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each listed block."""
    for batch in slices(batches, "packed"):
        for i, text in enumerate(unpacked(batch.column("packed"))):
            keys, starts, cut = [], [], []
            for found in batch.column("blocks")[i].as_py():
                start = found["start"]
                block = text[start : start + found["n"] - 1 + LENGTH]
                parts = finer_blocks(block) if found["common"] else [(found["key"], 0, found["n"] - 1)]
                for key, first, last in parts:
                    keys.append(key)
                    starts.append(start + first)
                    cut.append(block[first : last + LENGTH])
            ids = batch.column("id").take(pa.array(np.zeros(len(cut), np.int64) + i))
            columns = [pa.array(keys, pa.int64()), ids, pa.array(starts, pa.int64()), pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "id", "start", "block"])


def multikey_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of words, and which row in that order equals the one before.

    Sorts by the first word, then only rows that are still equal by the next.
    """
    order, run = np.arange(len(words)), np.zeros(len(words), np.int64)
    tied = np.arange(len(words))
    for column in range(words.shape[1]):
        word = words[order[tied], column]
        by = np.lexsort((word, run[tied]))
        order[tied], word = order[tied][by], word[by]
        new = np.ones(len(tied), bool)
        new[1:] = (word[1:] != word[:-1]) | (run[tied][1:] != run[tied][:-1])
        run[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if not len(tied):
            break
    equal = np.zeros(len(words), bool)
    equal[1:] = run[1:] == run[:-1]
    return order, equal


def suffixes(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes that start in the blocks: block number, place in the text, first LENGTH bytes as words."""
    data = np.frombuffer(b"".join(blocks.column("block").to_pylist()) + bytes(8), np.uint8)
    sizes = np.array([len(b) for b in blocks.column("block").to_pylist()])
    counts = sizes - LENGTH + 1
    block = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    width = -(-LENGTH // 8) * 8
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[(np.cumsum(sizes) - sizes)[block] + within].copy()
    rows[:, LENGTH:] = 0
    return block, blocks.column("start").to_numpy()[block] + within, rows.view(">u8").astype(np.uint64)


SUFFIX_ROWS = ["id", "start", "stop", "lead", "rest"]
LATER_ROWS = [*SUFFIX_ROWS, "part", "last_lead", "last_rest"]


def sort_suffixes(batches: Iterator[pa.RecordBatch], most: int = BLOCKS_SORTED) -> Iterator[pa.RecordBatch]:
    """Repeated spans (id, start, stop) of blocks sorted by key, id and start.

    Other ranges or lots may hold earlier copies of the first and the last anchor's
    suffixes, and of very common ones. The first of equals passes on alone for
    each lot, with its leading bytes and a hash of the others as lead and rest.
    """

    def rows(blocks: pa.Table, block: np.ndarray, *columns: np.ndarray | None) -> pa.RecordBatch:
        ids = blocks.column("id").combine_chunks().take(pa.array(block))
        given = [pa.nulls(len(block), pa.int64()) if c is None else pa.array(c) for c in columns]
        return pa.RecordBatch.from_arrays([ids, *given], SUFFIX_ROWS)

    def settle(blocks: pa.Table, whole: bool = True) -> Iterator[pa.RecordBatch]:
        """The blocks' repeated spans; unless they are the ``whole`` of their anchors, also what passes on."""
        block, start, words = suffixes(blocks)
        order, equal = multikey_sort(words)
        again = np.zeros(len(block), bool)
        again[order[equal]] = True  # the order is stable, so the earliest of equals comes first
        hits = np.flatnonzero(again)
        new = np.ones(len(hits), bool)
        new[1:] = (hits[1:] != hits[:-1] + 1) | (block[hits[1:]] != block[hits[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(hits)) - 1 if len(hits) else first
        yield rows(blocks, block[hits[first]], start[hits[first]], start[hits[last]] + LENGTH, None, None)
        if whole:
            return
        block, start, words = block[~again], start[~again], words[~again]
        rest = np.zeros(len(words), np.uint64)
        for column in range(1, words.shape[1]):
            rest = mixed(rest * np.uint64(BASE) + words[:, column])
        yield rows(blocks, block, start, start + LENGTH, words[:, 0].view(np.int64), rest.view(np.int64))

    def pass_on(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(blocks), most):
            yield from settle(blocks.slice(at, most), whole=False)

    held, edge = None, True  # blocks not yet sorted; whether the first of them are at the range's edge
    for batch in batches:
        held = pa.concat_tables([*([] if held is None else [held]), pa.Table.from_batches([batch])])
        while held is not None and len(held) > most or edge and held is not None:
            key = held.column("key").to_numpy()
            if edge or key[0] == key[most]:
                same = int(np.argmax(key != key[0])) or len(key)
                yield from pass_on(held.slice(0, same))
                # More blocks of that anchor may follow in the next batch.
                edge = same == len(key)
                held = None if edge else held.slice(same)
            else:
                stop = int(np.searchsorted(key[: most + 1] == key[most], True))
                yield from settle(held.slice(0, stop))
                held = held.slice(stop)
            if edge:
                break
    if held is not None:
        key = held.column("key").to_numpy()
        stop = int(np.argmax(key == key[-1]))
        if stop:
            yield from settle(held.slice(0, stop))
        yield from pass_on(held.slice(stop))


def later_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes sorted by lead, rest, id and start, those that equal the one before.

    For the first of the partition that isn't known yet. It passes on with its lead and
    rest, and with those of the partition's last suffix."""
    before, head = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in ("lead", "rest")], axis=1)
        if before is None:
            head, before = batch.slice(0, 1), keys[0]
            batch, keys = batch.slice(1), keys[1:]
        again = pa.array((keys == np.concatenate([[before], keys])[:-1]).all(axis=1))
        before = keys[-1] if len(keys) else before
        found = batch.select(["id", "start", "stop"]).filter(again)
        nothing = pa.nulls(found.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays([*found.columns, *[nothing] * (len(LATER_ROWS) - 3)], LATER_ROWS)
    if head is not None:
        part = TaskContext.get().partitionId()
        ends = [pa.array([int(value)], pa.int64()) for value in (part, *before)]
        yield pa.RecordBatch.from_arrays([*head.select(SUFFIX_ROWS).columns, *ends], LATER_ROWS)


def repeated_singles(single: DataFrame, folder: str) -> DataFrame:
    """id, start and stop of each single suffix that an equal one comes before.

    They are sorted over all tasks, so even the copies of a very common suffix are dealt
    out evenly. One row per task then tells whether its first suffix goes on from the last."""
    kind = single.schema["id"].dataType.simpleString()
    order, spans = ["lead", "rest", "id", "start"], ["id", "start", "stop"]
    columns = f"id {kind}, " + ", ".join(f"{name} long" for name in LATER_ROWS[1:])
    ordered = single.repartitionByRange(*order).sortWithinPartitions(*order)
    found = write_table(ordered.mapInArrow(later_suffixes, columns), f"{folder}/later")
    heads = found.where("part IS NOT NULL")
    last = F.lag(F.struct("last_lead", "last_rest")).over(Window.orderBy("part"))
    heads = heads.withColumn("last", last).where("last.last_lead = lead AND last.last_rest = rest")
    return found.where("part IS NULL").select(*spans).union(heads.select(*spans))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, folder: str) -> DataFrame:
    """id, start and stop of spans to remove; spans may overlap."""
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = rows_of(docs, id_col, text_col).mapInArrow(
        list_blocks, f"id {kind}, start long, n int, key long, whole long"
    )
    order = ["key", "whole", "id", "start"]
    compared = write_table(
        blocks.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compare_neighbours, f"id {kind}, start long, n int, key long, copy boolean"),
        f"{folder}/blocks",
    )
    copies = compared.where("copy").select("id", "start", (F.col("start") + F.col("n") - 1 + LENGTH).alias("stop"))
    differing = compared.where("NOT copy")
    common = differing.groupBy("key").count().where(F.col("count") > COMMON_BLOCKS).select("key", F.lit(True).alias("common"))
    common = bounded_broadcast(write_table(common, f"{folder}/common"))
    differing = differing.join(common, "key", "left").withColumn("common", F.coalesce("common", F.lit(False)))
    differing = differing.groupBy("id").agg(F.collect_list(F.struct("start", "n", "key", "common")).alias("blocks"))
    order = ["key", "id", "start"]
    found = write_table(
        packed_texts(docs, id_col, text_col)
        .join(differing, "id")
        .mapInArrow(cut_strings, f"key long, id {kind}, start long, block binary")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(sort_suffixes, f"id {kind}, start long, stop long, lead long, rest long"),
        f"{folder}/suffixes",
    )
    later = repeated_singles(found.where("lead IS NOT NULL"), folder)
    return copies.union(found.where("lead IS NULL").select("id", "start", "stop")).union(later)


def merged(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs that spans cover together."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], len(starts)) - 1].tolist(), strict=True))


def kept_bytes(text: bytes, spans: pa.Array) -> tuple[bytes, int]:
    """The text without its spans, and the number of runs they form."""
    spans = spans.flatten()
    if not len(spans):
        return text, 0
    runs = merged(spans.field("start").to_numpy(), spans.field("stop").to_numpy())
    ends = [0, *(x for run in runs for x in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)), len(runs)


def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "packed"):
        rows = []
        for i, text in enumerate(unpacked(batch.column("packed"))):
            kept, runs = kept_bytes(text, batch.column("spans").slice(i, 1))
            rows.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        columns = zip(*rows, strict=True)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def without_equal_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row of each id and text, as a row delivered twice repeats nothing. Only texts of repeated ids move."""
    repeated = docs.groupBy(F.col(id_col).alias("repeated")).count().where("count > 1 AND repeated IS NOT NULL")
    repeated = repeated.select("repeated").checkpoint()
    if repeated.isEmpty():
        return docs
    some = docs.join(repeated, docs[id_col] == repeated["repeated"], "left_semi").dropDuplicates([id_col, text_col])
    # NULL ids match nothing and stay.
    return docs.join(repeated, docs[id_col] == repeated["repeated"], "left_anti").unionByName(some)


def spans_by_document(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id and all spans to remove from its text, for ids that have any."""
    folder = new_run_folder(spark, "repeats")
    docs = without_equal_rows(docs.where(docs[id_col].isNotNull()), id_col, text_col)
    spans = repeated_spans(docs, id_col, text_col, folder)
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def repeats_removed(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What goes from each document when bytes that earlier text has held are removed.

    Columns: the id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 of the remaining bytes. NULL texts count as empty, and texts
    under 100 bytes stay whole. Ids should be unique: equal rows count as one,
    and other rows of one id are taken for one document. Rows without an id stay
    whole.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        packed_texts(docs, id_col, text_col)
        .join(spans_by_document(spark, docs, id_col, text_col), "id", "left")
        .mapInArrow(digest, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
        .withColumnRenamed("id", id_col)
    )


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with repeated strings cut from their text; those of which nothing is left go.

    Of rows that are equal in id and text one stays.
    A cut can fall inside a character, whose other bytes are dropped. A column
    n_chars, if there is one, is brought up to date.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at, spans = batch.schema.get_field_index("text"), batch.column(batch.num_columns - 1)
            texts = [
                text if text is None or not found else kept_bytes(text.encode(), spans.slice(i, 1))[0].decode(errors="ignore")
                for i, (text, found) in enumerate(zip(batch.column(at).to_pylist(), spans.is_valid().to_pylist(), strict=True))
            ]
            left = pa.array([not found or bool(t.strip()) for t, found in zip(texts, spans.is_valid().to_pylist(), strict=True)])
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(left)

    docs = without_equal_rows(docs, "doc_id", "text")
    found = spans_by_document(spark, docs, "doc_id", "text").withColumnRenamed("id", "cut_id")
    joined = docs.join(found, docs["doc_id"] == found["cut_id"], "left").select(*(docs[c] for c in docs.columns), found["spans"])
    kept = joined.mapInArrow(cut, docs.schema)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept
