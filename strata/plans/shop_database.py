"""The staff and shop database: declared tables, and what they refuse of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.shop import ORDER_DATE_STANDARDIZE_SQL, standardize_order_date
from strata.sources.catalog import run_namespace
from strata.sources.declared import create_declared_table, load_rows
from strata.sources.tables import read_table

#: In loading order: columns, and what is required, unique or refers to another table.
DECLARATIONS = {
    "departments": ("dept_id INT, dept_name VARCHAR(50)", {"required": ["dept_name"], "unique": ["dept_name"]}),
    "employees": (
        "emp_id BIGINT, emp_name VARCHAR(100), salary DECIMAL(10,2), dept_id INT, manager_id BIGINT, "
        "hire_date DATE DEFAULT current_date(), skills ARRAY<STRING>", {"references": {"dept_id": "departments"}}),
    "customers": ("customer_id BIGINT, customer_name VARCHAR(100), city VARCHAR(50), email VARCHAR(120), age STRING", {"unique": ["email"]}),
    "products": ("product_id BIGINT, product_name VARCHAR(100), price DECIMAL(8,2), stock INT", {}),
    "shop_orders": (
        "order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, unit_price DECIMAL(8,2), order_date DATE DEFAULT current_date()",
        {"references": {"customer_id": "customers", "product_id": "products"}}),
    "payments": ("payment_id BIGINT, order_id BIGINT, amount DECIMAL(10,2), payment_date DATE", {"references": {"order_id": "shop_orders"}}),
}


def create_shop_tables(spark: SparkSession, namespace: str) -> None:
    for table, (columns, rules) in DECLARATIONS.items():
        create_declared_table(spark, f"{namespace}.{table}", columns, **rules)


def load_shop_tables(spark: SparkSession, namespace: str, data_dir: str) -> DataFrame:
    """Loads each raw table after those that it refers to; returns every refused row."""
    refused = []
    for table in DECLARATIONS:
        rows = read_table(spark, data_dir, table)
        rows = standardize_order_date(rows) if table == "shop_orders" else rows
        out = load_rows(spark, f"{namespace}.{table}", rows)
        refused.append(out.select(F.lit(table).alias("table_name"), F.col(out.columns[0]).cast("long").alias("row_key"), "reason"))
    return reduce(DataFrame.unionByName, refused)


def shop_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    namespace = run_namespace(spark, "shop_database")
    create_shop_tables(spark, namespace)
    return load_shop_tables(spark, namespace, data_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _judged(table: str, key: str, lengths: dict[str, int], required=(), unique: str = "", references=(), source: str = "") -> str:
    """CTEs ``judged_<table>`` (key and reason) and ``loaded_<table>``."""
    any_of = lambda conditions: " OR ".join(conditions) or "false"
    long = any_of([f"coalesce(length(rtrim({c}, ' ')) > {n}, false)" for c, n in lengths.items()])
    unknown = any_of([f"({c} IS NOT NULL AND {c} NOT IN (SELECT {parent_key} FROM loaded_{parent}))" for c, parent, parent_key in references])
    repeated = f"{unique} IS NOT NULL AND row_number() OVER (PARTITION BY {unique}, reason ORDER BY {key}) > 1" if unique else "false"
    return f"""
first_{table} AS (
  SELECT *, CASE WHEN {any_of([f"{c} IS NULL" for c in required])} THEN 'missing_value' WHEN {long} THEN 'too_long'
                 WHEN {unknown} THEN 'unknown_reference' END AS reason FROM {source or table}),
judged_{table} AS (SELECT * EXCLUDE (reason), CASE WHEN reason IS NULL AND {repeated} THEN 'repeated_value' ELSE reason END AS reason FROM first_{table}),
loaded_{table} AS (SELECT * FROM judged_{table} WHERE reason IS NULL)"""


SHOP_DATABASE_LOAD_SQL = "WITH " + ",".join([
    _judged("departments", "dept_id", {"dept_name": 50}, ["dept_name"], "dept_name"),
    _judged("employees", "emp_id", {"emp_name": 100}, references=[("dept_id", "departments", "dept_id")]),
    _judged("customers", "customer_id", {"customer_name": 100, "city": 50, "email": 120}, unique="email"),
    _judged("products", "product_id", {"product_name": 100}),
    _judged("shop_orders", "order_id", {}, references=[("customer_id", "customers", "customer_id"), ("product_id", "products", "product_id")],
            source=f"({ORDER_DATE_STANDARDIZE_SQL})"),
    _judged("payments", "payment_id", {}, references=[("order_id", "shop_orders", "order_id")]),
]) + " UNION ALL ".join(
    f" SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS row_key, reason FROM judged_{table} WHERE reason IS NOT NULL"
    for table, key in (("departments", "dept_id"), ("employees", "emp_id"), ("customers", "customer_id"), ("products", "product_id"),
                       ("shop_orders", "order_id"), ("payments", "payment_id")))
