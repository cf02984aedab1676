"""Constraint checks that return their violations as tables.

Parquet tables accept key, uniqueness and NOT NULL declarations without enforcing
them, so each check is a query: an empty result means the constraint holds, and a
writer can refuse a non-empty one before writing, which rejects the whole statement
as a database would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Declared primary keys: table -> key column.
PRIMARY_KEYS = {
    "departments": "dept_id",
    "employees": "emp_id",
    "customers": "customer_id",
    "products": "product_id",
    "product_updates": "update_id",
    "shop_orders": "order_id",
    "payments": "payment_id",
    "store_sales": "sale_id",
    "app_logs": "log_id",
    "orders_xml": "id",
}

#: Declared unique (non-key) columns.
UNIQUE_COLUMNS = (("departments", "dept_name"), ("customers", "email"))

#: Declared NOT NULL (non-key) columns: (table, column, key column).
NOT_NULL_COLUMNS = (("departments", "dept_name", "dept_id"),)

#: Declared references: (child table, column, child key, parent table, parent key).
FOREIGN_KEYS = (
    ("employees", "dept_id", "emp_id", "departments", "dept_id"),
    ("employees", "manager_id", "emp_id", "employees", "emp_id"),
    ("shop_orders", "customer_id", "order_id", "customers", "customer_id"),
    ("shop_orders", "product_id", "order_id", "products", "product_id"),
    ("payments", "order_id", "payment_id", "shop_orders", "order_id"),
)

#: Declared text lengths: (table, column, key column, max characters).
TEXT_BOUNDS = (
    ("departments", "dept_name", "dept_id", 50),
    ("employees", "emp_name", "emp_id", 100),
    ("customers", "customer_name", "customer_id", 100),
    ("customers", "city", "customer_id", 50),
    ("customers", "email", "customer_id", 120),
    ("products", "product_name", "product_id", 100),
    ("product_updates", "product_name", "update_id", 100),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.filter(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences")


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values held by more than one row (several NULLs are allowed)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"), "occurrences",
    )


def check_not_null(df: DataFrame, table: str, column: str, key: str) -> DataFrame:
    return df.filter(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(key).cast("long").alias("row_key")
    )


def check_foreign_key(child: DataFrame, table: str, column: str, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (a ``left_anti`` join)."""
    refs = child.filter(F.col(column).isNotNull()).select(
        F.col(child_key).alias("_row_key"), F.col(column).alias("_ref")
    )
    keys = parent.select(F.col(parent_key).alias("_ref")).filter(F.col("_ref").isNotNull())
    orphans = refs.join(keys, "_ref", "left_anti")
    return orphans.select(
        F.lit(table).alias("child_table"), F.lit(column).alias("fk_column"),
        F.col("_row_key").cast("long").alias("row_key"), F.col("_ref").cast("long").alias("missing_value"),
    )


def check_text_bounds(df: DataFrame, table: str, column: str, key: str, max_chars: int) -> DataFrame:
    """Values longer than ``max_chars`` code points once trailing spaces are removed."""
    length = F.char_length(F.rtrim(F.col(column)))
    return df.filter(F.col(column).isNotNull() & (length > max_chars)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(key).cast("long").alias("row_key"), length.cast("int").alias("value_length"),
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared keys checked in one aggregate.

    The (table, key as text) pairs of every table are unioned and counted together,
    one shuffle with map-side partial counts instead of one per table.
    """
    keys = _union(
        [
            read_table(spark, data_dir, t).select(F.lit(t).alias("table_name"), F.col(k).cast("string").alias("key_value"))
            for t, k in PRIMARY_KEYS.items()
        ]
    )
    counts = keys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("key_value").isNull() | (F.col("occurrences") > 1))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([check_unique(read_table(spark, data_dir, t), t, c) for t, c in UNIQUE_COLUMNS])


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([check_not_null(read_table(spark, data_dir, t), t, c, k) for t, c, k in NOT_NULL_COLUMNS])


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(
        [
            check_foreign_key(read_table(spark, data_dir, t), t, c, k, read_table(spark, data_dir, pt), pk)
            for t, c, k, pt, pk in FOREIGN_KEYS
        ]
    )


def type_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([check_text_bounds(read_table(spark, data_dir, t), t, c, k, n) for t, c, k, n in TEXT_BOUNDS])


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS
)

NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS BIGINT) AS row_key FROM {t} WHERE {c} IS NULL"
    for t, c, k in NOT_NULL_COLUMNS
)

FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS child_table, '{c}' AS fk_column, CAST(x.{k} AS BIGINT) AS row_key, CAST(x.{c} AS BIGINT) AS missing_value "
    f"FROM {t} x WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} = x.{c})"
    for t, c, k, pt, pk in FOREIGN_KEYS
)

TYPE_BOUND_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS BIGINT) AS row_key, "
    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS value_length FROM {t} WHERE length(rtrim({c}, ' ')) > {n}"
    for t, c, k, n in TEXT_BOUNDS
)
