"""Groups of documents with nearly the same text.

A document is the multiset of its runs of five words.  Its signature comes from Poisson
processes over weight (BagMinHash): each distinct run owns the weights from 0 up to its
number of occurrences, in intervals that double in size.  Every interval throws points in
order of time onto random places of the signature, a point counts if its weight is within
the document's, and a place keeps its earliest point.  An interval stops as soon as its
next point would come too late for every place, which for most runs is at once.  Two
documents agree at a place with the probability of their weighted Jaccard similarity.

Documents that agree on a band of places are compared exactly:

1. Each bucket of a band compares its members with the first one of them.
2. Buckets whose members are still in several groups compare the rest in blocks.

Links of ``similarity`` or more join documents into groups, also through others.

Null texts count as empty.  Equal texts are always in one group, whatever their ids; a text
without words is like no other text.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_batches import bounded_slices, offsets, ranges
from strata.llm.words import mix, numbered_words, shingles
from strata.session import materialize
from strata.sources.tables import read_table

SIMILARITY = 0.8
#: At a similarity of 0.8, one pair in 40,000 agrees on no band.
BANDS, BAND_PLACES = 20, 4
PLACES = BANDS * BAND_PLACES
#: Runs of words in a block of documents that are compared with each other.
BLOCK_SHINGLES = 300_000
#: Parts into which the rows of one bucket or of one document's links are dealt; bits of a long.
PARTS = 64
#: Text handled at once; the arrays for it take about forty times as much memory.
SLICE_BYTES = 1_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    number = lambda words: np.fromiter((xxhash.xxh64_intdigest(w) | 1 if w else 0 for w in words), np.uint64, len(words))
    return shingles(*numbered_words(texts, number))


def occurrences(found: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, as positions in ``found``, with their numbers."""
    _, first, counts = np.unique(mix(found ^ (rows.astype(np.uint64) + np.uint64(1)) * STEP), return_index=True, return_counts=True)
    return first, counts


def signatures(found: np.ndarray, each: np.ndarray) -> np.ndarray:
    """One row of earliest points for each document with shingles."""
    rows = np.repeat(np.arange(len(each)), each)
    first, counts = occurrences(found, rows)
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1  # intervals [0, 1), [1, 2), [2, 4), [4, 8) and so on
    level = ranges(np.zeros(len(levels), np.int64), levels)
    width = np.where(level > 1, 2.0 ** (level - 1), 1.0)
    low = np.where(level > 0, width, 0.0)
    row, weight = np.repeat(rows[first], levels), np.repeat(counts, levels)
    seed = mix(np.repeat(found[first], levels) + level.astype(np.uint64) * STEP)
    time = np.zeros(len(row))
    earliest = np.full((len(each), PLACES), np.inf)
    while len(row):
        seed = mix(seed + STEP)
        time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (width * PLACES)
        point = mix(seed ^ STEP)
        counted = low + (point >> np.uint64(11)) * 2.0**-53 * width < weight
        place = (mix(point) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(earliest.reshape(-1), (row * PLACES + place)[counted], time[counted])
        early = time < earliest.max(axis=1)[row]
        row, weight, seed, time, width, low = (x[early] for x in (row, weight, seed, time, width, low))
    return earliest


def band_keys(earliest: np.ndarray) -> np.ndarray:
    """One key for each band, equal if all its places are."""
    points = earliest.view(np.uint64).reshape(len(earliest), BANDS, BAND_PLACES)
    keys = np.arange(BANDS, dtype=np.uint64) * np.ones((len(points), 1), np.uint64)
    for n in range(BAND_PLACES):
        keys = mix(keys * STEP + points[:, :, n])
    return keys.view(np.int64)


def sketch(batches):
    for part in bounded_slices(batches, "text", SLICE_BYTES):
        found, each = text_shingles(part.column("text"))
        some = each > 0
        keys = np.zeros((0, BANDS), np.int64)
        if some.any():
            keys = band_keys(signatures(found, each[some]))
        bands = pa.ListArray.from_arrays(pa.array(offsets(some * BANDS), pa.int32()), pa.array(keys.reshape(-1)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("key"), pa.array(each, pa.int32()), bands],
                                         ["doc_id", "key", "size", "bands"])


class Overlaps:
    """Exact multiset similarity of one document with many."""

    def __init__(self, texts: pa.Array):
        found, self.sizes = text_shingles(texts)
        rows = np.repeat(np.arange(len(texts)), self.sizes)
        first, counts = occurrences(found, rows)
        copy = ranges(np.zeros(len(counts), np.int64), counts)  # the n-th occurrence is an element of its own
        units, rows = mix(np.repeat(found[first], counts) + copy.astype(np.uint64) * STEP), np.repeat(rows[first], counts)
        order = np.argsort(rows, kind="stable")
        self.units, self.starts = units[order], offsets(self.sizes)
        order = np.argsort(units)
        self.sorted, self.rows = units[order], rows[order]

    def of(self, row: int) -> np.ndarray:
        own = self.units[self.starts[row] : self.starts[row + 1]]
        first, last = np.searchsorted(self.sorted, own), np.searchsorted(self.sorted, own, "right")
        shared = np.bincount(self.rows[ranges(first, last - first)], minlength=len(self.sizes))
        return shared / np.maximum(self.sizes + len(own) - shared, 1)


def confirmed(similarity: float):
    """Keeps the pairs whose texts are similar enough."""

    def run(batches):
        for part in bounded_slices(batches, "text", SLICE_BYTES):
            both = pa.concat_arrays([part.column("text"), part.column("centre_text")])
            found, sizes = text_shingles(both)
            pair = np.tile(np.arange(part.num_rows), 2)
            side = np.repeat(np.arange(2 * part.num_rows), sizes)
            first, counts = occurrences(found, side)
            unit = mix(found[first] ^ (pair[side[first]].astype(np.uint64) + np.uint64(1)) * STEP)
            order = np.argsort(unit, kind="stable")
            same = np.flatnonzero(unit[order][1:] == unit[order][:-1])
            shared = np.bincount(pair[side[first]][order][same], np.minimum(counts[order][same], counts[order][same + 1]), part.num_rows)
            total = sizes.reshape(2, -1).sum(axis=0) - shared
            links = part.select(["node", "centre"])
            yield links.filter(pa.array(shared >= similarity * np.maximum(total, 1)))

    return run


def in_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int"))


def parts_seen():
    """The parts in which a key has rows, as the bits of one number."""
    return F.expr("bit_or(shiftleft(1L, part))").alias("parts")


def meet(rows: DataFrame, facts: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with the one row of ``facts`` for their key.  A key may hold much of the table, so
    its facts are repeated for each part that it has rows in, and its parts are joined apart."""
    each = F.explode(F.expr(f"filter(sequence(0, {PARTS - 1}), n -> getbit(parts, n) = 1)"))
    return rows.join(facts.withColumn("part", each).drop("parts"), [*key, "part"]).drop("part")


def with_bucket(members: DataFrame, condition: str, *facts) -> DataFrame:
    """``members`` with aggregates of their bucket, where those fulfil ``condition``."""
    members, key = in_parts(members), ["band", "bucket"]
    return meet(members, members.groupBy(*key).agg(*facts, parts_seen()).where(condition), key)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to, also through others."""
    edges = materialize(in_parts(links.select("node", "centre").union(links.select("centre", "node")).distinct()))
    labels = materialize(edges.groupBy("node").agg(F.least("node", F.min("centre")).alias("component")))
    while True:
        known = edges.groupBy("centre").agg(parts_seen()).join(labels.withColumnRenamed("node", "centre"), "centre")
        near = meet(edges, known, ["centre"]).groupBy("node").agg(F.min("component").alias("near"))
        lower = materialize(in_parts(labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")))
        jumps = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = materialize(meet(lower, lower.groupBy("next").agg(parts_seen()).join(jumps, "next"), ["next"]).select(
            "node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("moved")))
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def with_keys(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("text", text).withColumn("key", F.unhex(F.md5(text)))


def duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each distinct text: its ``key``, ``first_id``, number of ``copies``, and the
    ``group_id`` (smallest ``doc_id``) of its group; ``leads`` marks one text of each group."""
    keyed = with_keys(docs.select(F.col("doc_id").cast("long"), "text"))
    sketches = keyed.mapInArrow(sketch, "doc_id long, key binary, size int, bands array<long>")
    texts = sketches.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                        F.first("size").alias("size"), F.first("bands").alias("bands"))
    texts = materialize(texts.orderBy(F.asc_nulls_last("first_id")).withColumn("node", F.monotonically_increasing_id()))

    members = texts.select("node", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = materialize(with_bucket(members, "n > 1", F.min(F.struct("node", "size")).alias("c"), F.count("*").alias("n")).drop("n"))
    alike = F.least("size", "c.size") >= similarity * F.greatest("size", "c.size")
    pairs = shared.where(alike & (F.col("node") != F.col("c.node"))).select("node", F.col("c.node").alias("centre")).distinct()

    wanted = texts.join(shared.select("node").distinct(), "node", "left_semi").select("node", "key", F.col("first_id").alias("doc_id"))
    found = keyed.join(wanted, (keyed["key"] == wanted["key"]) & keyed["doc_id"].eqNullSafe(wanted["doc_id"])).select("node", "text")
    found = materialize(found.dropDuplicates(["node"]))
    centres = found.select(F.col("node").alias("centre"), F.col("text").alias("centre_text"))
    links = materialize(pairs.join(found, "node").join(centres, "centre").select("node", "centre", "text", "centre_text").mapInArrow(
        confirmed(similarity), "node long, centre long"))
    links = links.union(remaining_links(shared, found, components(links), similarity))

    groups = components(links)
    roots = texts.select(F.col("node").alias("component"), F.col("first_id").alias("group_id"))
    own = texts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return own.join(roots, "component").select("key", "first_id", "copies", "group_id", (F.col("component") == F.col("node")).alias("leads"))


def remaining_links(shared: DataFrame, texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Links between members of a bucket that are in different groups so far.

    The first member has met all others already.  The rest is dealt to blocks by size, and
    each pair of blocks is one task's group, which returns fewer links than it has members."""
    rest = shared.where(F.col("node") != F.col("c.node")).join(groups, "node", "left").select(
        "band", "bucket", "node", "size", F.coalesce("component", "node").alias("component"))
    open_buckets = with_bucket(rest, "least < most", F.min("component").alias("least"), F.max("component").alias("most"),
                               F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks")).drop("least", "most")
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    cells = open_buckets.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(texts, "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        overlaps, component, node = Overlaps(pa.array(rows["text"], pa.string())), rows["component"].to_numpy().copy(), rows["node"].to_numpy()
        found = []
        for row in np.flatnonzero(component != rows["component"].mode()[0]):
            near = np.flatnonzero((overlaps.of(row) >= similarity) & (component != component[row]))
            _, one = np.unique(component[near], return_index=True)
            found += [(node[row], other) for other in node[near[one]]]
            component[np.isin(component, component[near])] = component[row]  # joined groups need no second link
        return pd.DataFrame(found, columns=["node", "centre"], dtype="int64")

    return cells.groupBy("band", "bucket", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).applyInPandas(
        compare, "node long, centre long")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``."""
    nothing, longest = F.lit(-(2**63)), max(map(len, docs.columns))
    names = [f"{name:_<{longest + 1}}" for name in ("_key", "_id")]  # longer than any column, so new
    own = docs.select("*", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias(names[0]), F.coalesce(F.col("doc_id").cast("long"), nothing).alias(names[1]))
    leads = duplicate_groups(docs, similarity).where("leads").select(F.col("key").alias(names[0]), F.coalesce("first_id", nothing).alias(names[1]))
    return own.join(leads, names, "left_semi").dropDuplicates(names).drop(*names)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document, named by its smallest ``doc_id``."""
    docs = read_table(spark, sf_dir, "documents")
    groups = duplicate_groups(docs).select("key", "group_id", "copies")
    return with_keys(docs.select("doc_id", "text")).select("doc_id", "key").join(groups, "key").select("doc_id", "group_id", "copies")
