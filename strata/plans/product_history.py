"""Every version of a product's price and stock, with the period in which it held.

A version needs the values before it and the time of the one after it.  Both are looked up
within a product's month first, and only the ends of months are compared beyond it, so a product
with much of the feed is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.maintenance import PRODUCT_UPSERT_SQL, latest_change_per_key, merge_product_feed
from strata.sources.tables import read_table

MONTH = ["product_id", "month"]


def neighbour(rows: DataFrame, value: Column, name: str, after: bool) -> DataFrame:
    """``rows`` with ``value`` of their product's row before or after them as ``name``, NULL if there is none."""
    def look(window, column: str) -> Column:
        return (F.lead if after else F.lag)(column).over(window)

    rows = rows.withColumn("_value", value)
    at_end = (F.min_by if after else F.max_by)("_value", F.struct("valid_from"))
    ends = rows.groupBy(*MONTH).agg(at_end.alias("_end"))
    ends = ends.select(*MONTH, look(Window.partitionBy("product_id").orderBy("month"), "_end").alias("_beyond"))
    inside = rows.withColumn("_inside", look(Window.partitionBy(*MONTH).orderBy("valid_from"), "_value"))
    same_month = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in MONTH]
    joined = inside.alias("r").join(ends.alias("e"), same_month, "left")
    return joined.select("r.*", F.coalesce("_inside", "_beyond").alias(name)).drop("_value", "_inside")


def product_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The first version of a product in ``products`` has no ``valid_from``; that of any other
    product starts with its first update.  An update that changes neither price nor stock starts
    no version.  The name is the current one in all versions."""
    feed = updates.where("product_id is not null").withColumn("_moment", F.struct("product_id", "changed_at"))
    changes = latest_change_per_key(feed, "_moment", ["update_id"])
    states = products.select("product_id", "price", "stock", F.lit(None).cast("timestamp_ntz").alias("valid_from")).union(
        changes.select("product_id", "price", "stock", F.col("changed_at").cast("timestamp_ntz")))
    states = states.withColumn("month", F.trunc("valid_from", "month"))
    values = F.struct("price", "stock")
    changed = neighbour(states, values, "_before", after=False).where(~F.col("_before").eqNullSafe(values)).drop("_before")
    versions = neighbour(changed, F.col("valid_from"), "valid_to", after=True)
    names = merge_product_feed(products, updates).select("product_id", "product_name")
    return versions.join(names, "product_id").select(
        "product_id", "product_name", "price", "stock", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_versions(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_updates"))


PRODUCT_HISTORY_SQL = f"""
WITH states AS (
  SELECT product_id, price, stock, NULL::TIMESTAMP AS valid_from FROM products
  UNION ALL
  SELECT product_id, price, stock, changed_at FROM product_updates WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
), compared AS (
  SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w OR stock IS DISTINCT FROM lag(stock) OVER w AS changed
  FROM states WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
), versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM compared WHERE changed
)
SELECT product_id, u.product_name, v.price, v.stock, valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions v JOIN ({PRODUCT_UPSERT_SQL}) u USING (product_id)
"""
