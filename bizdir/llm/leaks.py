"""Finding documents that hold benchmark items, word for word or paraphrased.

1. Documents and items become bags of the items' words, weighted by how rare each
   word is among all documents (TF-IDF). Documents are read as passages: windows of
   two neighbouring steps of STEP words.
2. One pass over all passages sketches their matrix, and the sketch gives its leading
   singular vectors (randomised SVD, single-pass Nystroem form). They span the latent
   space in which passages and items are compared. The items are rows of the matrix
   too, and weigh as much as the documents, so that rare ones have their place in it.
3. Where a passage reaches as far the item's way as half of it, the words around it are compared with
   the item's: their longest common subsequence must hold most of the item, and most
   of its answer, which is its last sentence.

The items are a stated query set. They are read in blocks of bounded size, each
compared with every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bizdir.llm.text import bucket, rows_of, slices

STEP = 32

# Dimensions of the latent space, and items that are looked for in one pass over the
# documents: no more than dimensions, so that each can keep a direction of its own.
RANK = 256
ITEMS_AT_ONCE = 250

# A candidate passage reaches at least this far along the item's vector, as one with
# half of it would, whatever else it holds. So short items side by side are all found.
REACH = 0.5

# Least shares of the item's and its answer's words that are found in order.
ITEM_SHARE, ANSWER_SHARE = 0.8, 0.75

# Words whose vectors are added up at once.
WORDS_AT_ONCE = 1 << 13

# Words in at least a tenth of the documents tell little. They are left out of the
# bags, but an item keeps this many words at least.
COMMON, LEAST_WORDS = 0.1, 5

# ASCII characters other than letters and digits stand between words.
SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(SPACED).split()


def answer_of(text: str) -> list[bytes]:
    """The words of the last sentence that has any."""
    return next((w for s in reversed(re.split(r"[.!?\n]+", text)) if (w := words_of(s))), [])


def common_words(wanted: list[bytes], found: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per wanted word."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << i
    whole = row = (1 << len(wanted)) - 1
    for word in found:
        if met := row & places.get(word, 0):
            row = (row + met) | (row - met)
    return len(wanted) - (row & whole).bit_count()


class Passages:
    """The weighted words of some texts, by step."""

    def __init__(self, texts: list[list[bytes]], vocabulary: dict[bytes, int]):
        steps = [max(1, -(-len(words) // STEP)) for words in texts]
        self.first = np.cumsum([0, *steps])
        found = [np.array([vocabulary.get(w, -1) for w in words], np.int64) for words in texts]
        step = [np.arange(len(f)) // STEP + at for f, at in zip(found, self.first[:-1], strict=True)]
        terms, step = np.concatenate([np.zeros(0, np.int64), *found]), np.concatenate([np.zeros(0, np.int64), *step])
        self.terms, self.step = terms[terms >= 0], step[terms >= 0]

    def vectors(self, by_term: np.ndarray) -> np.ndarray:
        """The sum of the words' vectors for the passage that begins at each step.

        The last passage of a text is its last step alone.
        """
        sums = np.zeros((self.first[-1] + 1, by_term.shape[1]), np.float32)
        for at in range(0, len(self.terms), WORDS_AT_ONCE):
            step = self.step[at : at + WORDS_AT_ONCE]
            new = np.flatnonzero(np.diff(step, prepend=-1))
            sums[step[new]] += np.add.reduceat(by_term[self.terms[at : at + WORDS_AT_ONCE]], new)
        passages = sums[:-1].copy()
        inner = np.ones(len(passages), bool)
        inner[self.first[1:] - 1] = False
        passages[inner] += sums[1:][inner]
        return passages

    def add_products(self, passages: np.ndarray, total: np.ndarray) -> None:
        """Add to each word's row of ``total`` the vectors of all passages that hold it."""
        holding = passages.copy()
        later = np.ones(len(passages), bool)
        later[self.first[:-1]] = False
        holding[later] += passages[np.flatnonzero(later) - 1]
        for at in range(0, len(self.terms), WORDS_AT_ONCE):
            terms = self.terms[at : at + WORDS_AT_ONCE]
            order = np.argsort(terms, kind="stable")
            new = np.flatnonzero(np.diff(terms[order], prepend=-1))
            total[terms[order][new]] += np.add.reduceat(holding[self.step[at : at + WORDS_AT_ONCE][order]], new)


def rarity(docs: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The weight of each word: the log of all documents over those that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                held = vocabulary.keys() & set(words_of(text))
                total[[vocabulary[word] for word in held]] += 1
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counts = np.zeros(len(vocabulary) + 1)
    for term, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).clip(0.01).astype(np.float32)


def latent_space(
    docs: DataFrame, items: list[list[bytes]], vocabulary: dict[bytes, int], weights: np.ndarray
) -> np.ndarray:
    """For each word its weight times its row of the leading right singular vectors."""
    size = len(vocabulary)
    test = np.random.default_rng(7).standard_normal((size, min(RANK, size))).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(test.shape, np.float32)
        for batch in slices(batches):
            passages = Passages([words_of(t) for t in batch.column("text").to_pylist()], vocabulary)
            passages.add_products(passages.vectors(test * weights[:, None]), total)
        yield vectors_by_term(np.arange(size), total)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, vector in zip(batch.column("term").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                total[term] = total.get(term, 0) + np.frombuffer(vector, np.float32)
        if total:
            yield vectors_by_term(np.array(list(total)), np.array(list(total.values())))

    def vectors_by_term(terms: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        rows = [v.astype(np.float32).tobytes() for v in vectors]
        return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(rows, pa.binary())], ["term", "vector"])

    kinds = "term long, vector binary"
    product = np.zeros(test.shape)
    for term, vector in docs.mapInArrow(sketch, kinds).repartition("term").mapInArrow(add_up, kinds).collect():
        product[term] = np.frombuffer(vector, np.float32)
    own = np.zeros(test.shape, np.float32)
    passages = Passages(items, vocabulary)
    passages.add_products(passages.vectors(test * weights[:, None]), own)
    product += own * max(1.0, np.linalg.norm(product) / max(np.linalg.norm(own), 1e-9))
    product *= weights[:, None]  # now the transposed matrix times the matrix times the test vectors
    values, vectors = np.linalg.eigh((test.T @ product + product.T @ test) / 2)
    good = values > values.max(initial=0) * 1e-6
    basis, _, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (basis * weights[:, None]).astype(np.float32)


def search(docs: DataFrame, items: pa.Table, schema: StructType) -> DataFrame:
    """Rows of id, item and the three measures for these items' finds in all documents."""
    keys = items.column("item").combine_chunks()
    wanted = [(i, words_of(text), answer_of(text)) for i, text in enumerate(items.column("text").to_pylist())]
    wanted = [(i, words, answer) for i, words, answer in wanted if words]
    if not wanted:
        return docs.sparkSession.createDataFrame([], schema)
    terms = list(dict.fromkeys(word for _, words, _ in wanted for word in words))
    rare = dict(zip(terms, rarity(docs, {word: i for i, word in enumerate(terms)}).tolist(), strict=True))
    used = {word for word in terms if rare[word] > -np.log(COMMON)}
    for _, words, _ in wanted:
        if len(used.intersection(words)) < LEAST_WORDS:
            used.update(sorted(set(words), key=rare.get)[-LEAST_WORDS:])
    vocabulary = {word: i for i, word in enumerate(sorted(used))}
    weights = np.array([rare[word] for word in vocabulary], np.float32)
    by_term = latent_space(docs, [words for _, words, _ in wanted], vocabulary, weights)
    # An item longer than a passage is looked for by its parts.
    pieces = [(i, words[at : at + 2 * STEP]) for i, (_, words, _) in enumerate(wanted) for at in range(0, len(words), 2 * STEP)]
    item_of = np.array([i for i, _ in pieces])
    targets = np.array([by_term[[vocabulary[w] for w in words if w in vocabulary]].sum(0) for _, words in pieces])
    lengths = np.maximum(np.linalg.norm(targets, axis=1), 1e-9)
    targets = (targets / lengths[:, None]).T

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            passages = Passages(texts, vocabulary)
            vectors = passages.vectors(by_term)
            sizes = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
            best: dict[tuple[int, int], tuple] = {}
            for at in range(0, len(vectors), 4096):
                along = vectors[at : at + 4096] @ targets
                cosines = along / sizes[at : at + 4096, None]
                for row, column in zip(*np.nonzero(along >= REACH * lengths), strict=True):
                    text = int(np.searchsorted(passages.first, at + row, side="right")) - 1
                    item = int(item_of[column])
                    _, words, answer = wanted[item]
                    start = (at + int(row) - int(passages.first[text])) * STEP
                    around = texts[text][max(0, start - len(words)) : start + 2 * STEP + len(words)]
                    share = common_words(words, around) / len(words)
                    if share >= ITEM_SHARE:
                        found = share, common_words(answer, around) / len(answer), float(cosines[row, column])
                        if found[1] >= ANSWER_SHARE:
                            best[text, item] = max(found, best.get((text, item), found))
            columns = [
                batch.column("id").take(pa.array([text for text, _ in best], pa.int64())),
                keys.take(pa.array([wanted[item][0] for _, item in best], pa.int64())),
                *(pa.array([found[k] for found in best.values()], pa.float64()) for k in range(3)),
            ]
            if best:
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(scan, schema)


def find_leaks(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """The benchmark items that each document holds: one row per document and item.

    Columns: the id, the item's id, item_share and answer_share (of their words
    found in order) and cosine (in the latent space). NULL and empty texts hold
    nothing, and items without words are not looked for. Rows of a repeated id
    or item are compared each for itself.
    """
    schema = StructType(
        [
            StructField("id", docs.schema[id_col].dataType),
            StructField("item", benchmark.schema[item_col].dataType),
            *(StructField(name, DoubleType()) for name in ("item_share", "answer_share", "cosine")),
        ]
    )
    texts = rows_of(docs, id_col, text_col)
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark["text"]).where("text IS NOT NULL")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        some = items.where(bucket(F.col("item"), F.col("text"), parts=blocks) == block).toArrow()
        if some.num_rows:
            found = found.union(search(texts, some, schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = find_leaks(spark, docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked"], "left_anti")
