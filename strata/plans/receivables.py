"""What customers owe, from orders and payments that are stored together by order.

Both tables are written once in buckets of ``order_id``.  Every later report that joins them, or
sums payments per order, reads matching buckets side by side and shuffles neither table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.shop import ORDER_DATE_STANDARDIZE_SQL, amount_due, standardize_order_date
from strata.sources.catalog import run_namespace
from strata.sources.tables import read_table

REPORTED = dt.date(2025, 12, 31)
#: Oldest age in days of each part of the report; older orders are ``days_over_90``.
AGES = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90}


def store_by_order(df: DataFrame, name: str, buckets: int) -> str:
    """Writes the rows with an order as a table in buckets of ``order_id``, one sorted file each."""
    dealt = df.where("order_id is not null").repartition(buckets, "order_id")
    dealt.write.bucketBy(buckets, "order_id").sortBy("order_id").format("parquet").saveAsTable(name)
    return name


def receivables_aging(orders: DataFrame, payments: DataFrame, reported: dt.date = REPORTED) -> DataFrame:
    """Open amounts per customer, split by the age of the orders on the day ``reported``."""
    paid = payments.where("order_id is not null").groupBy("order_id").agg(F.sum("amount").alias("paid"))
    open_amount = (amount_due() - F.coalesce("paid", F.lit(0))).cast("decimal(20,2)")
    age = F.date_diff(F.lit(reported), "order_date")
    open_orders = orders.join(paid, "order_id", "left").select("customer_id", age.alias("age"), open_amount.alias("open")).where("open > 0")
    part = F.when(F.col("age").isNull(), "undated")
    for name, oldest in AGES.items():
        part = part.when(F.col("age") <= oldest, name)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("open"))), F.lit(0)).cast("decimal(20,2)")
    return open_orders.withColumn("part", part.otherwise("days_over_90")).groupBy("customer_id").agg(
        F.count("*").alias("open_orders"), total(F.lit(True)).alias("open_total"),
        *[total(F.col("part") == name).alias(name) for name in [*AGES, "days_over_90", "undated"]])


def receivables_aging_from_dir(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Stores orders and payments by order and reports from the stored tables."""
    namespace, buckets = run_namespace(spark, "receivables"), buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = store_by_order(standardize_order_date(read_table(spark, data_dir, "shop_orders")), f"{namespace}.orders", buckets)
    payments = store_by_order(read_table(spark, data_dir, "payments"), f"{namespace}.payments", buckets)
    return receivables_aging(spark.table(orders), spark.table(payments))


RECEIVABLES_AGING_SQL = f"""
WITH paid AS (SELECT order_id, sum(amount) AS paid FROM payments GROUP BY order_id),
o AS (
  SELECT o.*, CAST(quantity * unit_price AS DECIMAL(20,2)) - coalesce(paid, 0) AS open, DATE '{REPORTED}' - order_date AS age
  FROM ({ORDER_DATE_STANDARDIZE_SQL}) o LEFT JOIN paid USING (order_id))
SELECT customer_id, count(*) AS open_orders, CAST(sum(open) AS DECIMAL(20,2)) AS open_total,
       CAST(coalesce(sum(open) FILTER (WHERE age <= 30), 0) AS DECIMAL(20,2)) AS days_0_30,
       CAST(coalesce(sum(open) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS days_31_60,
       CAST(coalesce(sum(open) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS days_61_90,
       CAST(coalesce(sum(open) FILTER (WHERE age > 90), 0) AS DECIMAL(20,2)) AS days_over_90,
       CAST(coalesce(sum(open) FILTER (WHERE age IS NULL), 0) AS DECIMAL(20,2)) AS undated
FROM o WHERE open > 0 GROUP BY customer_id
"""
