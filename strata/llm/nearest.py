"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards, and each shard is a KD-tree: median splits along the widest
side, with the tight bounding box of every node.  The box gives the highest product that
anything below the node can reach.  A query visits nodes from the highest bound down and
stops below its k-th best score.  It first searches one shard; that k-th best score goes
with it to all others, which mostly need few of their leaves.

Scores are inner products of ``floor(scale * x)``, so they are whole numbers and free of
rounding.  Beyond 64 bits they count as the nearest number that fits.  Vectors that are null, empty or hold null, NaN or infinite values take no part.
Vectors meet only those of their own length.  Of several rows with one id the best score
counts, and a query never returns its own id.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize
from strata.sources.tables import read_table

#: Vectors of a shard, queries of a block, and vectors of a leaf.  Every shard is sent once to
#: each block of queries, so blocks are large.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8_192, 4_096, 256
FOUND = "query_id long, vec_id long, score long"
LONG = (-(2**63), 2**63 - 1)


class Tree:
    """Bounding boxes of all nodes, and the rows of each leaf as one range."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.low, self.high, self.ends, self.children, self.least_id = [], [], [], [], []
        waiting = [(0, len(ids), -1)]
        while waiting:
            a, b, parent = waiting.pop()
            rows = order[a:b]
            low, high = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
            node = len(self.ends)
            if parent >= 0:
                self.children[parent].append(node)
            for own, value in ((self.low, low), (self.high, high), (self.ends, (a, b)), (self.children, []),
                               (self.least_id, int(ids[rows].min()))):
                own.append(value)
            if b - a > LEAF_ROWS:
                middle = (b - a) // 2
                order[a:b] = rows[np.argpartition(vectors[rows, np.argmax(high - low)], middle)]
                waiting += [(a, a + middle, node), (a + middle, b, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def search(self, queries: np.ndarray, own_ids: list[int], k: int, floors: list[float]):
        """For each query the ids and scores of its ``k`` best rows that reach its floor."""
        if object in (queries.dtype, self.vectors.dtype):  # whole numbers beyond what 8-byte floats hold exactly
            queries, self.vectors, self.low, self.high = map(unbounded, (queries, self.vectors, self.low, self.high))
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for query, own, bound, floor in zip(queries, own_ids, bounds.tolist(), floors):
            ids, scores, last = np.empty(0, np.int64), np.empty(0, query.dtype), math.inf
            waiting = [(-bound[0], 0)]
            while waiting and -waiting[0][0] >= floor:
                _, node = heapq.heappop(waiting)
                if bound[node] == floor < LONG[1] and self.least_id[node] > last:
                    continue  # could only tie with larger ids
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bound[child], child))
                if not self.children[node]:
                    a, b = self.ends[node]
                    new = self.vectors[a:b] @ query
                    new = np.clip(new, *LONG) if new.dtype == object else new
                    fit = (new >= floor) & (self.ids[a:b] != own)
                    ids, scores = np.concatenate([ids, self.ids[a:b][fit]]), np.concatenate([scores, new[fit]])
                    best = np.lexsort((ids, -scores))
                    best = best[np.sort(np.unique(ids[best], return_index=True)[1])][:k]  # each id once
                    ids, scores = ids[best], scores[best]
                    if len(ids) == k:
                        floor, last = scores[-1], ids[-1]
            yield ids, scores


def unbounded(values: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python integers."""
    return values if values.dtype == object else np.array([[int(x) for x in row] for row in values], object)


def whole_numbers(vectors: pd.Series, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component: floats if all products of such vectors are exact."""
    values = np.stack(vectors.to_numpy()).astype(np.float64)
    if np.abs(values).max(initial=0) * scale < math.sqrt(2**53 / values.shape[1]) - 1:
        return np.floor(values * scale)
    return np.array([[int(x) * scale if abs(x) > 2**53 else math.floor(x * scale) for x in row] for row in values.tolist()], object)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` best for each query;
    ties go to the smaller id.  Both tables have ``vec_id`` and ``embedding``."""
    sound = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    columns = (F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width"))
    vectors = vectors.where(sound & F.col("vec_id").isNotNull()).select(*columns)
    queries = queries.where(sound & F.col("vec_id").isNotNull()).select(*columns)
    shards = math.ceil(max(vectors.count(), 1) / SHARD_ROWS)
    blocks = math.ceil(max(queries.count(), 1) / BLOCK_ROWS)
    deal = lambda seed, parts: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = Tree(rows["vec_id"].to_numpy(), whole_numbers(rows["embedding"], scale))
        return pd.DataFrame({"width": rows["width"][:1], "shard": rows["shard"][:1], "tree": [pickle.dumps(tree)]})

    trees = materialize(vectors.withColumn("shard", deal(1, shards)).groupBy("width", "shard").applyInPandas(
        build, "width int, shard int, tree binary"))

    def search(trees: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if trees.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = rows["vec_id"].tolist()
        found = list(pickle.loads(trees["tree"][0]).search(whole_numbers(rows["embedding"], scale), own, k, rows["floor"].tolist()))
        return pd.DataFrame({"query_id": np.repeat(own, [len(ids) for ids, _ in found]),
                             "vec_id": np.concatenate([ids for ids, _ in found]),
                             "score": np.concatenate([scores for _, scores in found]).astype(np.int64)})

    def searched(rows: DataFrame) -> DataFrame:
        """Each block of queries meets each shard once, in a group of bounded size."""
        cells = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        key = ("width", "shard", "block")
        return cells.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(search, FOUND)

    queries = queries.withColumn("block", deal(2, blocks))
    home = deal(3, shards)
    first = materialize(searched(queries.withColumn("shard", home).withColumn("floor", F.lit(float("-inf")))))
    floors = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).select(
        F.col("query_id").alias("vec_id"), F.expr(
            f"if(n >= {k}, if(abs(double(least)) < {2**53}, least, least - abs(double(least)) / {2**50}), double('-infinity'))").alias("floor"))
    others = queries.join(floors, "vec_id", "left").fillna(float("-inf"), ["floor"]).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
    best = first.unionByName(searched(others)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors)
