"""Hard negatives: vectors of another label that score close below an anchor's positives.

Vectors are dealt to shards, which store them by bit: for each group of eight components and
each bit place one byte, whose bits are those of the eight components.  For an anchor, a table
of 256 sums per group says what each such byte adds to the product.  Looking up a vector's
bytes and adding them, doubled from one bit place to the next, gives the exact product without
multiplying.  The tables serve all vectors of a shard.

Every anchor meets every shard in a block of anchors, twice: first the vectors of its own label,
among which its positives are, then all others, of which those stay that lie within the range
that each positive allows.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize
from strata.sources.tables import read_table

#: Vectors of a shard and anchors of a block that meet in one group.
SHARD_ROWS, BLOCK_ROWS = 16_384, 2_048
#: Anchors and vectors whose products are computed at once, so that tables stay in the caches.
ANCHORS_AT_ONCE, VECTORS_AT_ONCE = 128, 2_048
LONG = (-(2**63), 2**63 - 1)


def whole_numbers(vectors: pd.Series, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, as Python integers where 64 bits don't do."""
    values = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale)
    if np.abs(values).max(initial=0) < 2**62:
        return values.astype(np.int64)
    exact = [[math.floor(float(x)) * scale if abs(x) > 2**53 else math.floor(float(x) * scale) for x in row] for row in vectors]
    return np.array(exact, object)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes by bit place (the sign first), group of eight components, and vector."""
    groups = -(-values.shape[1] // 8)
    padded = np.zeros((len(values), groups * 8), values.dtype)
    padded[:, : values.shape[1]] = values
    places = max(int(values.max()).bit_length(), int(values.min() + 1).bit_length()) + 1
    planes = [np.packbits(((padded >> place) & 1).astype(np.uint8), axis=1, bitorder="little").T for place in reversed(range(places))]
    return np.array(planes)


def products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all vectors, by vector and anchor."""
    places, groups, count = planes.shape
    reach = int(np.abs(anchors).sum(axis=1).max()) << places
    number = np.int32 if reach < 2**31 else np.int64 if reach < 2**63 else object
    parts = np.zeros((groups * 8, len(anchors)), number)
    parts[: anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), number)
    for n in range(8):
        tables[:, 1 << n : 2 << n] = tables[:, : 1 << n] + parts[n::8][:, None]
    total = np.zeros((count, len(anchors)), number)
    for start in range(0, count, VECTORS_AT_ONCE):
        some = total[start : start + VECTORS_AT_ONCE]
        for place in range(places):
            some *= -2 if place == 1 else 2  # the sign's place counts negative
            for group in range(groups):
                some += tables[group][planes[place, group, start : start + VECTORS_AT_ONCE]]
    return total if places > 1 else -total


class Shard:
    """Vectors in order of label and id; each id once."""

    def __init__(self, rows: pd.DataFrame, scale: int):
        rows = rows.assign(order=rows["embedding"].map(tuple)).sort_values(["vec_id", "label", "order"]).drop_duplicates("vec_id")
        rows = rows.sort_values(["label", "vec_id"])
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.planes = bit_planes(whole_numbers(rows["embedding"], scale))

    def of_label(self, label) -> slice:
        return slice(int(np.searchsorted(self.labels, label, "left")), int(np.searchsorted(self.labels, label, "right")))


def scored(shard: Shard, anchors: pd.DataFrame, scale: int, same: bool):
    """Each anchor with the ids and scores of the vectors that have its label, or another."""
    for label, rows in anchors.groupby("label", sort=False):
        own = shard.of_label(label)
        places = np.arange(own.start, own.stop) if same else np.delete(np.arange(len(shard.ids)), own)
        if len(places):
            planes, ids = np.ascontiguousarray(shard.planes[:, :, places]), shard.ids[places]
            for start in range(0, len(rows), ANCHORS_AT_ONCE):
                some = rows.iloc[start : start + ANCHORS_AT_ONCE]
                for anchor, scores in zip(some.itertuples(), products(whole_numbers(some["embedding"], scale), planes).T):
                    yield anchor, ids, scores


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties go to the smaller id."""
    if len(scores) > 4 * k and scores.dtype != object:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[first(ids[near], scores[near], k)] if len(near) < len(scores) else np.lexsort((ids, -scores))[:k]
    return np.array(sorted(range(len(ids)), key=lambda n: (-scores[n], ids[n]))[:k], int)


def mine(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3,
         low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the first negatives that are hard but not too close.

    A score is the inner product of ``floor(scale * x)``.  An anchor's ``positives`` are its best
    rows of the same label; a negative has another label and scores between ``low_percent`` and
    ``high_percent`` of the positive.  Higher scores come first, ties go to the smaller id.

    Both tables have ``vec_id``, ``label`` and ``embedding``.  Rows with a null in them, and
    vectors that are empty or hold null, NaN or infinite values, take no part.  Vectors meet only
    those of their own length and of other ids; of several rows with one id, the one with the
    smallest label and vector counts.  Scores beyond 64 bits count as the nearest number that fits.
    Anchors without positives, or with none in range, have no rows; other columns are ignored."""
    sound = F.expr("vec_id is not null and label is not null and size(embedding) > 0 and "
                   "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    columns = (F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("width"))
    vectors, anchors = (rows.where(sound).select(*columns) for rows in (vectors, anchors))
    shards = math.ceil(max(vectors.count(), 1) / SHARD_ROWS)
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "width")).alias("row")).select("vec_id", "row.*")
    blocks = math.ceil(max(anchors.count(), 1) / BLOCK_ROWS)
    deal = lambda seed, parts: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"width": rows["width"][:1], "shard": rows["shard"][:1], "vectors": [pickle.dumps(Shard(rows, scale))]})

    stored = materialize(vectors.withColumn("shard", deal(1, shards)).groupBy("width", "shard").applyInPandas(
        store, "width int, shard int, vectors binary"))
    key = ("width", "shard", "block")

    def meet(rows: DataFrame, function, schema: str) -> DataFrame:
        """Each block of anchors meets each shard once, in a group of bounded size."""
        cells = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        rows = rows.withColumn("block", deal(2, blocks)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        names = [column.split()[0] for column in schema.split(", ")]

        def of_group(shard: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
            found = function(pickle.loads(shard["vectors"][0]), some) if len(shard) and len(some) else []
            return pd.DataFrame(list(found), columns=names)

        return cells.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(of_group, schema)

    def find_positives(shard: Shard, some: pd.DataFrame):
        for anchor, ids, scores in scored(shard, some, scale, same=True):
            others = np.flatnonzero(ids != anchor.vec_id)
            for n in others[first(ids[others], scores[others], positives)]:
                yield anchor.vec_id, ids[n], min(max(int(scores[n]), LONG[0]), LONG[1])

    def find_negatives(shard: Shard, some: pd.DataFrame):
        for anchor, ids, scores in scored(shard, some, scale, same=False):
            limits = [(-(-low_percent * score // 100), high_percent * score // 100) for score in map(int, anchor.positive_scores)]
            near = np.flatnonzero((scores >= min(low for low, _ in limits)) & (scores <= max(high for _, high in limits)) & (ids != anchor.vec_id))
            for positive, score, (low, high) in zip(anchor.positive_ids, anchor.positive_scores, limits):
                fit = near[(scores[near] >= low) & (scores[near] <= high)]
                for n in fit[first(ids[fit], scores[fit], negatives)]:
                    yield anchor.vec_id, positive, score, ids[n], min(max(int(scores[n]), LONG[0]), LONG[1])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = meet(anchors, find_positives, "anchor_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
    chosen = materialize(best.where(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("found")).select(
        "vec_id", F.col("found.vec_id").alias("positive_ids"), F.col("found.score").alias("positive_scores")))
    found = meet(anchors.join(chosen, "vec_id"), find_negatives,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 50.

    Labels of ids divisible by 7 are moved on by one of ten, as noise in the labels would."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, sf_dir, "embeddings").withColumn("label", noisy)
    return mine(vectors.where(F.col("vec_id") % 50 == 0), vectors)
