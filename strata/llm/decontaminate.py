"""Documents that contain items of a benchmark.

Test items make an inverted index with BM25 weights, each item's weights divided by their
sum, so that a score is the share of the item that a passage covers.  How rare a word is and
how long items are is counted over the whole benchmark.  Items are kept in
blocks with the highest weight of each word in each block.  Every document is cut into
overlapping passages, long enough to hold any item whole.  A passage is a query (block-max
WAND): an item can reach the threshold only with one of its pivots, its rarest words that
together weigh more than the rest may lack.  Postings lead from the pivots in a passage to
the blocks to look at.  Those whose highest weights cannot add up to the threshold are skipped,
and every item of the others that reaches it is retrieved.  A retrieved item counts if the
passage has its runs of five words, those of the question and of the answer (what follows
the last line break) taken together, to a share of ``OVERLAP`` or more.

Words are compared in lower case and without punctuation.  Items without words match
nothing, null texts count as empty, and repeated and null ids stay as they are.  Other
columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_batches import bounded_slices, offsets, ranges
from strata.llm.words import SHINGLE_WORDS, numbered_words
from strata.session import materialize
from strata.sources.tables import read_table

#: Share of an item's BM25 weight that a passage must cover, and of its runs of words.
THRESHOLD, OVERLAP = 0.6, 0.8
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
#: Items, and characters in them, whose index is sent to the executors at once; more take more passes.
INDEX_ITEMS, INDEX_CHARS = 20_000, 20_000_000
#: Weights are 4-byte floats, so a sum may be off by this much.
ROUNDING = 1e-4
NO_WORD = re.compile(r"\W+")
SLICE_BYTES = 1_000_000


@dataclass
class Statistics:
    """Of the whole benchmark: items with words, their mean length, and in how many of them a word is."""

    items: int
    mean_words: float
    items_with: dict[str, int]


def grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ones of sorted keys, and the values of each."""
    distinct, first = np.unique(keys, return_index=True)
    return distinct, np.split(values, first[1:])


class ItemIndex:
    """Items of similar length: none is longer than ``stride`` words."""

    def __init__(self, items: list[tuple[int, list[str], int]], stride: int, whole: Statistics):
        self.stride = stride
        items = sorted(items, key=lambda item: len(item[1]))
        self.items = [item_id for item_id, _, _ in items]
        self.terms = {word: n for n, word in enumerate(sorted({w for _, words, _ in items for w in words}), 1)}
        self.words = [[self.terms[w] for w in words] for _, words, _ in items]
        self.answers = [start for _, _, start in items]
        postings = defaultdict(list)
        for n, words in enumerate(self.words):
            for term, count in zip(*np.unique(words, return_counts=True)):
                postings[term].append((n, count * (K1 + 1) / (count + K1 * (1 - B + B * len(words) / whole.mean_words))))
        weights = defaultdict(lambda: defaultdict(lambda: np.zeros(BLOCK_ITEMS, np.float32)))
        for word, term in self.terms.items():
            rarity = np.log(1 + (whole.items - whole.items_with[word] + 0.5) / (whole.items_with[word] + 0.5))
            for n, weight in postings[term]:
                weights[n // BLOCK_ITEMS][term][n % BLOCK_ITEMS] = rarity * weight
        self.blocks = [self.block(weights[n]) for n in range(len(weights))]
        items_with = np.array([0] + [whole.items_with[word] for word in self.terms])
        pivots = [self.pivots(terms, table[1:], items_with) for terms, table, _ in self.blocks]
        term = np.concatenate([np.empty(0, np.int64), *pivots])
        order = np.argsort(term, kind="stable")
        self.pivot_blocks = np.repeat(np.arange(len(pivots)), [len(own) for own in pivots])[order]
        self.pivot_counts = np.bincount(term, minlength=len(self.terms) + 1)
        self.pivot_starts = offsets(self.pivot_counts)[:-1]

    @staticmethod
    def block(weights: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The terms of a block, their weights for its items as shares, and the highest of each.  Row 0 is for other terms."""
        table = np.array([np.zeros(BLOCK_ITEMS, np.float32), *weights.values()])
        table /= np.maximum(table.sum(axis=0), 1e-9)
        return np.array(list(weights), np.int64), table, table.max(axis=1)

    @staticmethod
    def pivots(terms: np.ndarray, shares: np.ndarray, items_with: np.ndarray) -> np.ndarray:
        """The terms of a block of which a passage must have one, or no item reaches the threshold."""
        order = np.argsort(items_with[terms], kind="stable")
        own = shares[order]
        before = np.cumsum(own, axis=0) - own
        return terms[order][((own > 0) & (before <= 1 - THRESHOLD + ROUNDING)).any(axis=1)]

    def number(self, words: list[str]) -> np.ndarray:
        """Number of each word's term; -1 for words of no item, 0 for what isn't a word."""
        plain = (NO_WORD.sub("", w) for w in words)
        return np.fromiter((self.terms.get(w, -1) if w else 0 for w in plain), np.int64, len(words))

    def overlap(self, item: int, passage: np.ndarray) -> tuple[float, float, float]:
        """Share of the item's runs of words that the passage has: of all, of the question, of the answer."""
        words, answer = self.words[item], self.answers[item]
        size = min(SHINGLE_WORDS, len(words))
        runs = lambda x: list(zip(*(x[n:] for n in range(size))))
        there = set(runs(passage.tolist()))
        hits = [run in there for run in runs(words)]
        parts = hits[: max(answer - size + 1, 1)] if answer else hits, hits[answer:] if answer else []
        return tuple(sum(part) / len(part) if part else 0.0 for part in (hits, *parts))

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, ...]]:
        """Score and overlaps of each (text, item) that counts; the best passage of each."""
        words, counts = numbered_words(texts, self.number)
        begins, blocks = offsets(counts), -(-counts // self.stride)
        first = offsets(blocks)[:-1]
        text = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(words)) - begins[text]
        passage = first[text] + inside // self.stride  # passage n has the words of blocks n and n + 1
        known = words > 0
        both = known & (inside >= self.stride)
        size = len(self.terms) + 1
        pairs = np.unique(np.concatenate([passage[known] * size + words[known], (passage[both] - 1) * size + words[both]]))
        if not len(pairs):
            return {}
        query, term = np.divmod(pairs, size)
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        queries, sizes = query[starts], np.diff(np.append(starts, len(query)))
        found: dict[tuple[int, int], tuple[float, ...]] = {}
        places = np.zeros(size, np.int64)
        met = self.pivot_blocks[ranges(self.pivot_starts[term], self.pivot_counts[term])]
        asked = np.repeat(np.repeat(np.arange(len(queries)), sizes), self.pivot_counts[term])
        met, asked = np.divmod(np.unique(met * len(queries) + asked), len(queries))
        for block, near in zip(*grouped(met, asked)):
            terms, weights, highest = self.blocks[block]
            places[terms] = np.arange(1, len(terms) + 1)
            place = places[term[ranges(starts[near], sizes[near])]]
            places[terms] = 0
            able = np.add.reduceat(highest[place], offsets(sizes[near])[:-1]) >= THRESHOLD
            if not able.any():
                continue
            own, near = np.repeat(able, sizes[near]), near[able]
            scores = np.add.reduceat(weights[place[own]], offsets(sizes[near])[:-1])
            for row, column in zip(*np.nonzero(scores >= THRESHOLD)):
                number, item = queries[near[row]], int(block) * BLOCK_ITEMS + int(column)
                doc = int(np.searchsorted(first + blocks, number, "right"))
                start = begins[doc] + (number - first[doc]) * self.stride
                shares = self.overlap(item, words[start : min(start + 2 * self.stride, begins[doc + 1])])
                if shares[0] >= OVERLAP:
                    found[doc, item] = max(found.get((doc, item), ()), (float(scores[row, column]), *shares))
        return found


def item_words(text: str | None) -> tuple[list[str], list[str]]:
    """The words of an item's question and of its answer."""
    question, _, answer = pc.utf8_lower(pa.scalar(text or "")).as_py().strip().rpartition("\n")  # as in documents
    return tuple([w for w in (NO_WORD.sub("", w) for w in part.split()) if w] for part in (question, answer))


def build_indexes(items: list[tuple[int, str | None]], whole: Statistics) -> list[ItemIndex]:
    """One index for each doubling of length, so that passages fit their items."""
    by_stride = defaultdict(list)
    for item_id, text in items:
        parts = item_words(text)
        if words := parts[0] + parts[1]:
            by_stride[max(64, 1 << (len(words) - 1).bit_length())].append((item_id, words, len(parts[0])))
    return [ItemIndex(group, stride, whole) for stride, group in sorted(by_stride.items())]


def item_indexes(benchmark: DataFrame):
    """Indexes of all items, in groups of about ``INDEX_ITEMS`` or ``INDEX_CHARS``, each small enough to be sent to the executors."""
    items, chars = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    groups = max(-(-items // INDEX_ITEMS), -(-chars // INDEX_CHARS), 1)
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)).cast("int")
    items = benchmark.select("item_id", "text", group.alias("part")).distinct()

    def count(batches):
        for part in bounded_slices(batches, "text", SLICE_BYTES):
            words = [question + answer for question, answer in map(item_words, part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("part"), pa.array(map(len, words), pa.int64()), pa.array([list(set(own)) for own in words], pa.list_(pa.string()))],
                ["part", "n_words", "words"])

    counted = items.mapInArrow(count, "part int, n_words long, words array<string>").where("n_words > 0")
    total, mean = counted.agg(F.count("*"), F.avg("n_words")).first()
    words = counted.select("part", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    if groups > 1:
        words = materialize(words)
    for n in range(groups):
        own = words.where(F.array_contains("parts", n)).select("word", "n").collect()
        yield build_indexes([(row["item_id"], row["text"]) for row in items.where(F.col("part") == n).collect()],
                            Statistics(total, mean, dict(map(tuple, own))))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` of every item in every document, with the BM25 ``score`` and the
    shares of the item, its question and its answer that are there."""
    spark, found = docs.sparkSession, None
    names = ["score", "overlap", "question_overlap", "answer_overlap"]
    for indexes in item_indexes(benchmark):
        shared = spark.sparkContext.broadcast(indexes)

        def run(batches, shared=shared):
            for part in bounded_slices(batches, "text", SLICE_BYTES):
                ids, texts = part.column("doc_id"), pc.fill_null(part.column("text"), "")
                for index in shared.value:
                    leaks = index.leaks(texts)
                    columns = [pa.array(column, pa.float64()) for column in zip(*leaks.values())] or [pa.array([], pa.float64())] * 4
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([doc for doc, _ in leaks], pa.int64())),
                         pa.array([index.items[item] for _, item in leaks], pa.int64()), *columns], ["doc_id", "item_id", *names])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            run, "doc_id long, item_id long, " + ", ".join(f"{name} double" for name in names))
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    for indexes in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def run(batches, shared=shared):
            for part in bounded_slices(batches, "text", SLICE_BYTES):
                clean = np.ones(part.num_rows, bool)
                for index in shared.value:
                    clean[[doc for doc, _ in index.leaks(pc.fill_null(part.column("text"), ""))]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
