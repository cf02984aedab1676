"""Catalog-backed queries: a stored view re-evaluated on every read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.shop import SALES_SUMMARY_VIEW_SQL
from strata.sources.catalog import quote, register_file_table, run_namespace
from strata.sources.tables import table_path


def create_sales_summary_view(spark: SparkSession, namespace: str, payments: str, orders: str, customers: str) -> str:
    """``CREATE VIEW <namespace>.sales_summary`` over three catalog tables."""
    name = f"{namespace}.sales_summary"
    body = SALES_SUMMARY_VIEW_SQL.format(payments=quote(payments), orders=quote(orders), customers=quote(customers))
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {body}")
    return name


def sales_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed tables in a new namespace, define the view, read it.

    Inside the namespace the tables are named without qualification (the view
    records the namespace it was created in); the caller's current namespace is
    restored afterwards.
    """
    ns = run_namespace(spark, "shop")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(ns)
    try:
        for t in ("payments", "shop_orders", "customers"):
            register_file_table(spark, t, table_path(data_dir, t))
        view = create_sales_summary_view(spark, ns, "payments", "shop_orders", "customers")
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.table(view)
