"""Ranked lexical search: the documents with the highest term scores for each item.

Documents are read in slices.  In a slice every document owns one bit position, and a term's
occurrences set its bit in a few of the slice's bitmaps, chosen by hashing (a Bloom filter laid
out by bit).  The intersection of a term's bitmaps holds every document with the term, and some
others.  Further bitmaps say that a term occurs several times.  Adding up the terms' weights over
these bitmaps gives each document a score that it can't exceed.  Only documents whose bound
reaches the item's current k-th best score are scored exactly, from their own terms.

Documents with many terms would fill the bitmaps of short ones, so documents of like size share
bitmaps, and a slice needs memory by its text, not by the number of terms that are searched for.

Terms are runs of ASCII letters and digits and of any other characters beyond ASCII; only A-Z
are lower-cased.  Scores are whole numbers, so they don't depend on how documents are dealt.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrow_batches import bounded_slices, offsets, ranges
from strata.llm.words import mix
from strata.session import materialize
from strata.sources.tables import read_table

#: Text that shares bitmaps, in bytes; terms of the items that are sent to the tasks at once.
SLICE_BYTES, BLOCK_TERMS = 8_000_000, 200_000
#: Bitmaps for each term of the largest document, and how many of them one term sets.
BITMAPS, HASHES = 12, 3
#: A term has bitmaps of its own for each of these numbers of occurrences that it reaches.
OCCURRENCES = np.array([1, 2, 4])
#: A term's part in a score grows with its occurrences towards this number.
FULL = 1_000_000
NORMAL = np.frombuffer(bytes(
    n + 32 if 65 <= n <= 90 else n if n >= 128 or 48 <= n <= 57 or 97 <= n <= 122 else 32 for n in range(256)), np.uint8)


def split_terms(texts: pa.Array) -> pa.ListArray:
    """The terms of every text; a null has none.  Some lists also hold empty strings."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    at = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4) if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.empty(0, np.uint8)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(at - at[0]), pa.py_buffer(NORMAL[data]))
    return pc.ascii_split_whitespace(plain)


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text with repeats, and one entry for each text and term of ``vocabulary``:
    the text's position, the term's, and its occurrences."""
    lists = split_terms(texts)
    words = lists.flatten().dictionary_encode()
    used, row = words.indices.to_numpy(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    real = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[used]
    known = pc.fill_null(pc.index_in(words.dictionary, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)[used]
    pairs, times = np.unique(row[known >= 0] * len(vocabulary) + known[known >= 0], return_counts=True)
    return np.bincount(row[real], minlength=len(lists)), *np.divmod(pairs, max(len(vocabulary), 1)), times


def part(times: np.ndarray, evenness: np.ndarray) -> np.ndarray:
    """A term's part in a score, by its occurrences and the document's length."""
    return 1_000_000_000 * times // (1000 * times + 8 * evenness)


class Signatures:
    """Bitmaps over documents of like size: where a term may occur, and how often."""

    def __init__(self, docs: int, row: np.ndarray, term: np.ndarray, times: np.ndarray, hashes: np.ndarray):
        entry, level = np.nonzero(times[:, None] >= OCCURRENCES)
        self.docs, self.bitmaps = docs, BITMAPS * int(np.bincount(row[entry]).max())
        bits = np.zeros((self.bitmaps, docs), bool)
        for places in self._places(hashes[term[entry]], level):
            bits[places, row[entry]] = True
        bits = np.packbits(bits, axis=1)
        levels = np.arange(len(OCCURRENCES))
        first, *others = (bits[places] for places in self._places(hashes[:, None], levels))
        for other in others:
            first &= other
        self.may_have = first  # by term, level and document

    def _places(self, hashes: np.ndarray, level: np.ndarray) -> Iterator[np.ndarray]:
        for n in range(HASHES):
            yield mix(hashes + (level * HASHES + n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.bitmaps)

    def bounds(self, terms: np.ndarray, weights: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """For each document a score that it can't exceed; ``gains`` is what reaching each
        number of occurrences may add, by level and document."""
        found = np.unpackbits(self.may_have[terms], axis=2, count=self.docs).reshape(len(terms), -1)
        return ((weights.astype(float) @ found).reshape(gains.shape) * gains).sum(axis=0)


class Search:
    """Finds the ``k`` best documents of a block of items in any number of slices."""

    def __init__(self, items: pd.DataFrame, k: int):
        self.k, self.item_ids = k, items["item_id"].to_numpy()
        numbers, vocabulary = pd.factorize(np.concatenate([[], *items["terms"]]).astype(object))
        self.vocabulary = pa.array(vocabulary, pa.string())
        self.terms = np.split(numbers, offsets(items["terms"].map(len).to_numpy())[1:-1])
        self.documents = self.length = 0
        self.weights = np.zeros(len(vocabulary), np.int64)

    def statistics(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term; all documents with terms; all terms of all documents."""
        holding, total = np.zeros(len(self.vocabulary), np.int64), np.zeros(2, np.int64)
        for batch in bounded_slices(batches, "text", SLICE_BYTES):
            length, _, term, _ = count_terms(batch.column("text"), self.vocabulary)
            holding += np.bincount(term, minlength=len(holding))
            total += (np.count_nonzero(length), length.sum())
        values = np.concatenate([holding, total])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    def learn(self, values: np.ndarray) -> None:
        self.documents, self.length = (int(value) for value in values[-2:])
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in values[:-2].tolist()], np.int64)

    def best(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.terms)
        hashes = pd.util.hash_array(np.array(self.vocabulary.to_pylist(), object), categorize=False)
        for batch in bounded_slices(batches, "text", SLICE_BYTES):
            length, row, term, times = count_terms(batch.column("text"), self.vocabulary)
            evenness = 10 + 90 * length * self.documents // max(self.length, 1)
            of_doc = np.bincount(row, minlength=len(length))
            for size in np.unique(np.frexp(of_doc[of_doc > 0])[1]):
                docs = np.flatnonzero((of_doc > 0) & (np.frexp(of_doc)[1] == size))
                begins = offsets(of_doc)[docs]
                at = ranges(begins, of_doc[docs])
                group = (np.repeat(np.arange(len(docs)), of_doc[docs]), term[at], times[at])
                self._search(batch.column("doc_id").to_numpy()[docs], evenness[docs], *group, hashes, best)
        items = np.repeat(self.item_ids, [len(ids) for ids, _ in best])
        columns = [items, *(np.concatenate([found[n] for found in best] or [[]]).astype(np.int64) for n in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    def _search(self, ids, evenness, row, term, times, hashes, best) -> None:
        """Adds what one group of documents has to the best of every item."""
        signatures = Signatures(len(ids), row, term, times, hashes)
        limits = np.array([*(part(most, evenness) for most in OCCURRENCES[1:] - 1), np.full(len(ids), FULL)])
        gains = np.diff(limits, axis=0, prepend=0)
        begins, held, parts = offsets(np.bincount(row, minlength=len(ids))), np.zeros(len(self.weights), np.int64), part(times, evenness[row])

        def score(docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
            held[terms] = self.weights[terms]
            counts = begins[docs + 1] - begins[docs]
            at = ranges(begins[docs], counts)
            upto = offsets(held[term[at]] * parts[at])
            held[terms] = 0
            return np.diff(upto[offsets(counts)])

        for item, terms in enumerate(self.terms):
            bounds = signatures.bounds(terms, self.weights[terms], gains)
            waiting = np.argsort(-bounds, kind="stable")
            for docs in (waiting[: 2 * self.k], waiting[2 * self.k :]):  # the likeliest first, for a high floor
                found, scores = best[item]
                floor = scores[-1] if len(scores) == self.k else 1
                docs = docs[bounds[docs] >= floor]
                if len(docs):
                    new = score(docs, terms)
                    found, scores = np.concatenate([found, ids[docs][new > 0]]), np.concatenate([scores, new[new > 0]])
                    order = np.lexsort((found, -scores))[: self.k]
                    best[item] = found[order], scores[order]


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its different ``terms``, for items that have any."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), split_terms(batch.column("text"))], ["item_id", "terms"])

    rows = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    split_items = rows.mapInArrow(split, "item_id long, terms array<string>").select("item_id", F.explode("terms").alias("term"))
    return split_items.where("term != ''").groupBy("item_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def search(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents of each item.

    Equal scores go to the smaller id; documents without a common term aren't returned.  Rows
    without an id take no part; null and empty texts have no terms.  Rows of ``items`` with one
    id are one item with the terms of all; rows of ``docs`` with one id are documents of their
    own.  Other columns are ignored.  Items go to the tasks in blocks of about ``BLOCK_TERMS``
    terms; each block reads the documents twice, for statistics and for the search."""
    spark = items.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    terms = materialize(item_terms(items))
    blocks = math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 1) / BLOCK_TERMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        part_of_items = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        if part_of_items.empty:
            continue
        job = Search(part_of_items, k)
        values = docs.mapInArrow(job.statistics, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
        learned = values.toPandas().sort_values("place")["value"].to_numpy()
        if len(learned):
            job.learn(learned)
            found = found.unionByName(docs.mapInArrow(job.best, found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, sf_dir, "benchmark"), read_table(spark, sf_dir, "documents"))
