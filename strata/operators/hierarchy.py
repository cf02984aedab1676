"""Levels of a tree stored as an adjacency list, with no depth limit.

Semantics equal ``WITH RECURSIVE`` from the NULL-parent roots: level 1 for roots,
level k + 1 for rows whose parent is at level k.  Rows not reachable from a root
(orphans, cycles, self-parents and everything below them) never appear.

Every row points to an ancestor and knows how far away it is.  In each round a row
whose ancestor has a level gets its own, and all others jump to the ancestor of their
ancestor, so distances double: a tree of a thousand levels takes ten rounds.  A round
that levels no row is the last, since every row left is cut off from the roots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def hierarchy_levels(df: DataFrame, id_col: str, parent_col: str, level_col: str = "level") -> DataFrame:
    df = materialize(df)
    level = F.when(F.col(parent_col).isNull(), 1)
    rows = materialize(df.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_up"), F.lit(1).alias("_far"), level.alias("_level")))
    found = rows.where("_level is not null").count()
    while found:
        above = rows.select(F.col("_id").alias("_up"), F.col("_up").alias("_next"), F.col("_far").alias("_more"), F.col("_level").alias("_above"))
        waiting = rows.where("_level is null").join(above, "_up").select(
            "_id", F.col("_next").alias("_up"), (F.col("_far") + F.col("_more")).alias("_far"),
            (F.col("_above") + F.col("_far")).alias("_level"), F.lit(True).alias("_new"))
        rows = materialize(rows.where("_level is not null").withColumn("_new", F.lit(False)).unionByName(waiting))
        found = rows.where("_new and _level is not null").count()
        rows = rows.drop("_new")
    levels = rows.where("_level is not null").select("_id", F.col("_level").cast("int").alias(level_col))
    return df.join(levels, df[id_col] == levels["_id"]).select(*df.columns, level_col)


def subtree_totals(df: DataFrame, id_col: str, parent_col: str, measures: list[str]) -> DataFrame:
    """Sums of the numbers ``measures`` over every row and all rows below it, at any depth.

    ``df`` is a forest: no row is its own ancestor.  Every row holds the sums of the rows less
    than some distance below it.  In each round it adds those of the rows just that far
    below, and the distance doubles.  Rows without a parent in ``df`` are roots.
    """
    rows = materialize(df.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_up"), *measures))
    while not rows.where("_up is not null").isEmpty():
        added = rows.where("_up is not null").groupBy(F.col("_up").alias("_id")).agg(*[F.sum(m).alias(f"_add_{m}") for m in measures])
        above = rows.select(F.col("_id").alias("_up"), F.col("_up").alias("_next"))
        sums = [(F.col(m) + F.coalesce(f"_add_{m}", F.lit(0))).cast(df.schema[m].dataType).alias(m) for m in measures]
        rows = materialize(rows.join(above, "_up", "left").join(added, "_id", "left").select("_id", F.col("_next").alias("_up"), *sums))
    return rows.withColumnRenamed("_id", id_col).drop("_up")
