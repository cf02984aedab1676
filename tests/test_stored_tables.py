"""Declared tables that decide what they take, and tables stored for joins."""

import pytest

from strata.plans.receivables import receivables_aging, store_by_order
from strata.plans.shop import standardize_order_date
from strata.sources.catalog import run_namespace
from strata.sources.declared import create_declared_table, load_rows
from strata.sources.tables import read_table


@pytest.mark.parametrize("length, refused", [(4, {2: "too_long", 3: "missing_value", 4: "unknown_reference", 6: "repeated_value"}),
                                             (9, {3: "missing_value", 4: "unknown_reference", 5: "repeated_value", 6: "repeated_value"})])
def test_changing_a_declaration_changes_what_is_accepted(spark, length, refused):
    ns = run_namespace(spark, "declared")
    create_declared_table(spark, f"{ns}.teams", "id INT, name STRING")
    create_declared_table(spark, f"{ns}.people", f"id INT, name VARCHAR({length}), mail STRING, team INT, since DATE DEFAULT DATE'2020-02-02'",
                          required=["name"], unique=["mail"], references={"team": "teams"})
    assert load_rows(spark, f"{ns}.teams", spark.createDataFrame([(1, "a")], "id int, name string")).count() == 0
    rows = [(1, "Ann ", None, 1), (2, "Bernard", "b", None), (3, None, "c", 1), (4, "Di", "c", 2), (5, "Ed  ", "b", 1), (6, "Fay", "b", 1),
            (7, "\u00c9lu     ", "c", 1), (8, "Guy", None, None)]  # people made up for this test
    people = spark.createDataFrame(rows, "id int, name string, mail string, team int")
    out = load_rows(spark, f"{ns}.people", people)
    assert {r["id"]: r["reason"] for r in out.collect()} == refused
    loaded = spark.table(f"{ns}.people").collect()
    assert {r["id"] for r in loaded} == {r[0] for r in rows} - refused.keys() and {str(r["since"]) for r in loaded} == {"2020-02-02"}
    again = load_rows(spark, f"{ns}.people", people.where("id > 6").selectExpr("id + 10 as id", "name", "mail", "team"))
    assert [(r["id"], r["reason"]) for r in again.collect()] == [(17, "repeated_value")]


def test_tables_stored_by_order_join_without_a_shuffle(spark, sf001):
    ns = run_namespace(spark, "stored")
    orders = store_by_order(standardize_order_date(read_table(spark, sf001, "shop_orders")), f"{ns}.orders", 8)
    payments = store_by_order(read_table(spark, sf001, "payments"), f"{ns}.payments", 8)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = receivables_aging(spark.table(orders), spark.table(payments))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert "SortMergeJoin" in plan and len(exchanges) == 1 and "customer_id" in exchanges[0]
