"""How many customers come back, by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.shop import ORDER_DATE_STANDARDIZE_SQL, order_date_standardize_from_dir


def cohort_retention(orders: DataFrame) -> DataFrame:
    """For each cohort and month with orders of it, the share of its customers that ordered."""
    known = orders.where("customer_id is not null and order_date is not null")
    # A customer has one row a month after this, however many orders there are.
    months = known.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", later.alias("months_later")).agg(
        F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(order_date_standardize_from_dir(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH months AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM ({ORDER_DATE_STANDARDIZE_SQL})
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(cohort_size) AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, m
"""
