"""Table maintenance: updates, raises, upserts and inserts with serial keys.

Every mutation is a function from the current table to its next state; the jobs
below then commit that state with ``strata.sources.catalog.commit_table`` (staged,
all or nothing) or append to the table.  The jobs run against a managed copy of the
landed table in a namespace of their own, so landed data is never modified.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordering import global_row_number
from strata.plans.staff import EMPLOYEE_COLUMNS, apply_raise, bonus_factor, overflowing_raises
from strata.session import materialize
from strata.sources.catalog import append_table, commit_table, copy_table, register_file_table, run_namespace
from strata.sources.tables import read_table, table_path

PRODUCT_COLUMNS = ("product_id", "product_name", "price", "stock")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT (keys) DO UPDATE SET update_cols = source values``.

    A full outer join with presence markers: target-only rows stay as they are,
    matched rows take the listed columns from the source (a source NULL overwrites)
    and keep every other column, source-only rows are inserted.  ``source`` must hold
    one row per key.
    """
    t = target.withColumn("_in_t", F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in source.columns if c not in keys]).withColumn(
        "_in_s", F.lit(True)
    )
    joined = t.join(s, keys, "full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif f"_s_{c}" in s.columns:
            cols.append(F.when(F.col("_in_t"), F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def latest_change_per_key(feed: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One feed row per key: the largest ``order`` tuple (partial aggregation, skew-safe)."""
    payload = order + [c for c in feed.columns if c not in order and c != key]
    latest = feed.groupBy(key).agg(F.max(F.struct(*payload)).alias("_l"))
    return latest.select(key, *[F.col(f"_l.{c}").alias(c) for c in payload])


def merge_product_feed(products: DataFrame, updates: DataFrame) -> DataFrame:
    feed = updates.filter(F.col("product_id").isNotNull())
    source = latest_change_per_key(feed, "product_id", ["changed_at", "update_id"]).select(*PRODUCT_COLUMNS)
    return upsert(products.select(*PRODUCT_COLUMNS), source, ["product_id"], ["price", "stock"])


def assign_serial(rows: DataFrame, target: DataFrame, id_col: str, order: list[tuple[str, bool, bool]]) -> DataFrame:
    """Give new rows ids m+1, m+2, ... in ``order``, m being the target's largest id (0 if empty)."""
    current = target.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("m")).select("m").scalar()
    numbered = global_row_number(rows, order, "_serial")
    return numbered.withColumn(id_col, (current + F.col("_serial")).cast("long")).drop("_serial")


def new_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Feed rows without a product_id, numbered after the catalogue's highest id."""
    fresh = updates.filter(F.col("product_id").isNull()).drop("product_id")
    numbered = assign_serial(fresh, products, "product_id", [("changed_at", True, True), ("update_id", True, True)])
    return numbered.select(*PRODUCT_COLUMNS)


def apply_defaults(rows: DataFrame, target_schema, defaults: dict[str, Column]) -> DataFrame:
    """Complete rows given for some columns: omitted columns take their default.

    A column present in ``rows`` keeps its value, even NULL; an omitted column gets
    ``defaults[col]`` or NULL, cast to the target type.
    """
    out = []
    for field in target_schema.fields:
        if field.name in rows.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            out.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*out)


def today_or(as_of: dt.date | None) -> Column:
    """``current_date()``, or a fixed date when the caller pins the run's date."""
    return F.lit(as_of) if as_of is not None else F.current_date()


def employee_defaults(as_of: dt.date | None = None) -> dict[str, Column]:
    """Declared defaults of the employees table: hire_date is the day of the insert."""
    return {"hire_date": today_or(as_of)}


def order_defaults(as_of: dt.date | None = None) -> dict[str, Column]:
    """Declared defaults of the orders table: order_date is the day of the insert."""
    return {"order_date": today_or(as_of)}


def insert_with_defaults(
    target: DataFrame, rows: DataFrame, defaults: dict[str, Column], id_col: str | None = None,
    order: list[tuple[str, bool, bool]] | None = None,
) -> DataFrame:
    """The rows to append: serial ids (when ``id_col`` is omitted) and defaults filled in."""
    if id_col and id_col not in rows.columns:
        rows = assign_serial(rows, target, id_col, order or [(rows.columns[0], True, True)])
    return apply_defaults(rows, target.schema, defaults)


# ---------------------------------------------------------------- registered jobs


def _registered(spark: SparkSession, data_dir: str, purpose: str, table: str) -> str:
    """The landed table in a namespace of its own.  A commit writes elsewhere, so nothing is copied."""
    return register_file_table(spark, f"{run_namespace(spark, purpose)}.{table}", table_path(data_dir, table))


def raise_job(spark: SparkSession, table: str, factor: Decimal, dept_id: int | None) -> DataFrame:
    current = spark.table(table)
    new_state = apply_raise(current, factor, dept_id)
    commit_table(new_state, table, overflowing_raises(current, factor, dept_id))
    return spark.table(table).select(*EMPLOYEE_COLUMNS)


def dept_raise_update(spark: SparkSession, data_dir: str, dept_id: int = 2, factor: Decimal = Decimal("1.10")) -> DataFrame:
    return raise_job(spark, _registered(spark, data_dir, "dept_raise", "employees"), factor, dept_id)


def give_bonus_percent(spark: SparkSession, data_dir: str, percent: Decimal = Decimal("5")) -> DataFrame:
    return raise_job(spark, _registered(spark, data_dir, "bonus", "employees"), bonus_factor(percent), None)


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _registered(spark, data_dir, "upsert", "products")
    commit_table(merge_product_feed(spark.table(table), read_table(spark, data_dir, "product_updates")), table)
    return spark.table(table)


def product_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    table = copy_table(read_table(spark, data_dir, "products"), f"{run_namespace(spark, 'insert')}.products")
    rows = new_products(spark.table(table), read_table(spark, data_dir, "product_updates"))
    # The new ids depend on the table being appended to, so they are materialized
    # (reliable checkpoint) before the append adds files to it.
    append_table(materialize(rows), table)
    return spark.table(table)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRODUCT_UPSERT_SQL = """
WITH src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM product_updates WHERE product_id IS NOT NULL) WHERE rn = 1
)
SELECT coalesce(t.product_id, s.product_id) AS product_id,
       CASE WHEN t.product_id IS NOT NULL THEN t.product_name ELSE s.product_name END AS product_name,
       CASE WHEN s.product_id IS NOT NULL THEN s.price ELSE t.price END AS price,
       CASE WHEN s.product_id IS NOT NULL THEN s.stock ELSE t.stock END AS stock
FROM products t FULL OUTER JOIN src s ON t.product_id = s.product_id
"""

PRODUCT_INSERT_NEW_SQL = """
SELECT product_id, product_name, price, stock FROM products
UNION ALL
SELECT CAST((SELECT coalesce(max(product_id), 0) FROM products)
            + row_number() OVER (ORDER BY changed_at, update_id) AS BIGINT) AS product_id,
       product_name, price, stock
FROM product_updates WHERE product_id IS NULL
"""
