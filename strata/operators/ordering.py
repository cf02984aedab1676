"""Global orderings without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.  The
operators here compute the same global row numbers, running totals and ranks in
parallel, at every size in the same way:

1. Range-partition the rows by the sort key and checkpoint them with the number of
   their partition, so the input is evaluated once.
2. Run the window inside each partition.
3. Add, per partition, the totals of all earlier ones.  That table has one row per
   partition, so it is broadcast.

Order keys are given as ``(column, ascending, nulls_first)`` triples.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

SortKey = tuple[str, bool, bool]


def sort_columns(keys: Sequence[SortKey]) -> list[Column]:
    cols = []
    for name, ascending, nulls_first in keys:
        c = F.col(name)
        if ascending:
            cols.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
        else:
            cols.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
    return cols


def running_totals(
    df: DataFrame, order: Sequence[SortKey], sums: Mapping[str, Column], *, buckets: int | None = None
) -> DataFrame:
    """Add inclusive running sums of ``sums`` over the total order ``order``.

    ``order`` must be a total order (unique per row) for a deterministic result;
    ``{"rn": F.lit(1)}`` gives global row numbers.  ``buckets`` is the number of ranges,
    by default as many as the session's shuffles have partitions.
    """
    order_cols = sort_columns(order)
    staged = df.withColumns({f"_inc_{name}": expr for name, expr in sums.items()})
    ranged = staged.repartitionByRange(*([buckets] if buckets else []), *order_cols)
    placed = materialize(ranged.withColumn("_bucket", F.spark_partition_id()))

    w = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumns({f"_loc_{name}": F.sum(f"_inc_{name}").over(w) for name in sums})
    totals = placed.groupBy("_bucket").agg(*[F.sum(f"_inc_{name}").alias(f"_tot_{name}") for name in sums])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums]
    )
    out = local.join(F.broadcast(offsets), "_bucket").withColumns(
        {name: F.col(f"_loc_{name}") + F.col(f"_off_{name}") for name in sums}
    )
    return out.drop("_bucket", *[f"_{part}_{name}" for name in sums for part in ("inc", "loc", "off")])


def global_row_number(df: DataFrame, order: Sequence[SortKey], name: str = "row_number", **kw) -> DataFrame:
    """Row numbers 1..n over a total order, computed in parallel."""
    out = running_totals(df, order, {name: F.lit(1).cast("long")}, **kw)
    return out


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_jk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_jk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_jk_{k}" for k in keys])


def rank_by(df: DataFrame, order: Sequence[SortKey], name: str = "rank", stored: bool = False) -> DataFrame:
    """SQL ``rank()`` over the whole table: 1 + rows strictly before, ties share.

    Rows are first aggregated per distinct key value (partial aggregation absorbs hot
    values), the distinct values are ranked in parallel, and the result is joined
    back on the key (null-safe); adaptive execution splits a skewed key on the big
    side and broadcasts the value table when its measured size is small.  The rows are read
    twice, so they are checkpointed unless they are ``stored``, a plain scan of a table.
    """
    df = df if stored else materialize(df)
    keys = [k for k, _, _ in order]
    per_value = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_peers"))
    ranked = running_totals(per_value, order, {"_upto": F.col("_peers")})
    ranked = ranked.select(*keys, (F.col("_upto") - F.col("_peers") + 1).cast("int").alias(name))
    return _null_safe_join(df, ranked, keys)


def row_number_within(
    df: DataFrame, group: Sequence[str], order: Sequence[SortKey], name: str = "row_number"
) -> DataFrame:
    """``row_number()`` per group without one task per group.

    Numbers rows over the combined order (group keys, then ``order``) in parallel,
    then subtracts each group's first global number.  A group holding a third of the
    table is spread over many range buckets instead of landing in one task.
    ``order`` plus ``group`` must be a total order.
    """
    combined = [(g, True, True) for g in group] + list(order)
    numbered = global_row_number(df, combined, "_grn")
    starts = numbered.groupBy(*group).agg(F.min("_grn").alias("_gstart"))
    joined = _null_safe_join(numbered, starts, group)
    return joined.withColumn(name, (F.col("_grn") - F.col("_gstart") + 1).cast("int")).drop("_grn", "_gstart")
