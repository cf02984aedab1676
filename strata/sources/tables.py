"""Reading the landed Parquet tables.

Every table is a Parquet file or folder named ``<name>.parquet`` under a data folder.
Reads are lazy: Catalyst pushes filters into the scan and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "hotel_weather_raw", "weather_raw", "departments", "employees", "customers", "products",
    "product_updates", "shop_orders", "payments", "store_sales", "app_logs", "orders_xml", "new_hires",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table (``spark.read.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names=TABLES) -> None:
    """Register each landed table as a temporary view under its own name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
