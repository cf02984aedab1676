"""Merging customer records that share an email, so that emails become unique.

Emails are compared in lower case; white space and accents matter.  Customers without an
email (NULL, empty or only spaces) are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize
from strata.sources.catalog import commit_table, register_file_table, run_namespace
from strata.sources.tables import table_path


def kept_records(customers: DataFrame) -> DataFrame:
    """Every ``customer_id`` with the smallest one among the customers with its email."""
    email = F.when(F.trim("email") != "", F.lower("email"))
    keyed = customers.select("customer_id", email.alias("_email"))
    smallest = keyed.where("_email is not null").groupBy("_email").agg(F.min("customer_id").alias("_kept"))
    return keyed.join(smallest, "_email", "left").select("customer_id", F.coalesce("_kept", "customer_id").alias("kept_customer_id"))


def merge_by_email(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The report of the merge, the customers kept, and the orders with their new customers."""
    records = materialize(kept_records(customers))
    merged = records.where("customer_id <> kept_customer_id").groupBy("customer_id").agg(F.min("kept_customer_id").alias("kept_customer_id"))
    placed = orders.groupBy("customer_id").agg(F.count("*").alias("_orders")).join(merged.select("customer_id"), "customer_id", "left_semi")
    report = records.join(placed, "customer_id", "left").select("customer_id", "kept_customer_id", F.coalesce("_orders", F.lit(0)).alias("moved_orders"))
    kept = customers.join(merged, "customer_id", "left_anti")
    moved = orders.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id"))
    return report, kept, moved.select(*orders.columns)


def merge_customer_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Merge the tables ``customers`` and ``shop_orders`` of ``namespace`` and report it.

    Orders move first: if the run ends in between, they belong to customers that are still
    there, and the next run completes the merge."""
    customers, orders = f"{namespace}.customers", f"{namespace}.shop_orders"
    report, kept, moved = merge_by_email(spark.table(customers), spark.table(orders))
    report = materialize(report)
    commit_table(moved, orders)
    commit_table(kept, customers)
    return report


def customer_email_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge over landed tables, which stay as they are: a namespace of its own gets the result."""
    namespace = run_namespace(spark, "customer_merge")
    for name in ("customers", "shop_orders"):
        register_file_table(spark, f"{namespace}.{name}", table_path(data_dir, name))
    return merge_customer_tables(spark, namespace)


CUSTOMER_EMAIL_MERGE_SQL = """
WITH k AS (
  SELECT customer_id, CASE WHEN trim(email, ' ') <> '' THEN min(customer_id) OVER (PARTITION BY lower(email)) ELSE customer_id END AS kept
  FROM customers
)
SELECT customer_id, kept AS kept_customer_id,
       CASE WHEN kept <> customer_id THEN (SELECT count(*) FROM shop_orders o WHERE o.customer_id = k.customer_id) ELSE 0 END AS moved_orders
FROM k
"""
