"""Operators: parallel global orderings, the hierarchy walk, NOT IN and mutations."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.hierarchy import hierarchy_levels
from strata.operators.ordering import global_row_number, rank_by, row_number_within, running_totals
from strata.plans.maintenance import merge_product_feed, new_products, upsert
from strata.plans.shop import customers_without_orders
from strata.plans.staff import apply_raise, overflowing_raises
from strata.sources.catalog import ConstraintViolation, commit_table, copy_table, run_namespace


@pytest.fixture(scope="module")
def salaries(spark):
    # Made-up salaries with heavy ties and NULLs for the test.
    rows = [(i, (Decimal(i % 7) * 1000 if i % 11 else None), i % 3 if i % 13 else None) for i in range(1, 400)]
    return spark.createDataFrame(rows, "emp_id long, salary decimal(10,2), dept_id int")


def test_bucketed_row_numbers_equal_single_window(spark, salaries):
    order = [("salary", False, True), ("emp_id", True, True)]
    got = {r["emp_id"]: r["rn"] for r in global_row_number(salaries, order, "rn", buckets=7).collect()}
    w = Window.orderBy(F.col("salary").desc_nulls_first(), F.col("emp_id"))
    want = {r["emp_id"]: r["rn"] for r in salaries.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_bucketed_running_sums(spark, salaries):
    order = [("emp_id", True, True)]
    got = running_totals(salaries, order, {"s": F.coalesce("salary", F.lit(0))}, buckets=5)
    w = Window.orderBy("emp_id").rowsBetween(Window.unboundedPreceding, 0)
    want = salaries.withColumn("s", F.sum(F.coalesce("salary", F.lit(0))).over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rank_shares_ties_and_leaves_gaps(spark, salaries):
    got = {r["emp_id"]: r["rank"] for r in rank_by(salaries, [("salary", False, True)]).collect()}
    w = Window.orderBy(F.col("salary").desc_nulls_first())
    want = {r["emp_id"]: r["rank"] for r in salaries.withColumn("rank", F.rank().over(w)).collect()}
    assert got == want


def test_row_number_within_groups(spark, salaries):
    order = [("salary", False, True), ("emp_id", True, True)]
    got = {r["emp_id"]: r["rn"] for r in row_number_within(salaries, ["dept_id"], order, "rn").collect()}
    w = Window.partitionBy("dept_id").orderBy(F.col("salary").desc_nulls_first(), "emp_id")
    want = {r["emp_id"]: r["rn"] for r in salaries.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_hierarchy_skips_orphans_cycles_and_self_managers(spark):
    # Made-up management tree for the test: two roots, an orphan subtree, a cycle, a self-manager.
    rows = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, None), (7, 6),
            (10, 99), (11, 10), (20, 22), (21, 20), (22, 21), (30, 30), (31, 30)]
    df = spark.createDataFrame(rows, "emp_id long, manager_id long")
    got = {r["emp_id"]: r["level"] for r in hierarchy_levels(df, "emp_id", "manager_id").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 3, 5: 4, 6: 1, 7: 2}


def test_hierarchy_deep_chain_has_no_depth_limit(spark):
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 1001)]
    df = spark.createDataFrame(rows, "emp_id long, manager_id long")
    got = hierarchy_levels(df, "emp_id", "manager_id")
    assert got.agg(F.max("level")).first()[0] == 1000


@pytest.mark.parametrize(
    "orders, expected",
    [
        ([], {1, 2, 3}),
        ([(10, 1)], {2, 3}),
        ([(10, 1), (11, None)], set()),
    ],
)
def test_not_in_follows_sql_null_rules(spark, orders, expected):
    customers = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "customer_id long, customer_name string")
    orders_df = spark.createDataFrame(orders, "order_id long, customer_id long")
    got = {r["customer_id"] for r in customers_without_orders(customers, orders_df).collect()}
    assert got == expected


def test_raise_rounds_half_up_and_refuses_overflow(spark):
    emp = spark.createDataFrame(
        [(1, Decimal("100.05"), 2), (2, Decimal("99999999.99"), 1), (3, None, 2)],
        "emp_id long, salary decimal(10,2), dept_id int",
    )
    factor = Decimal("1.10")
    assert overflowing_raises(emp, factor, 2).count() == 0
    raised = {r["emp_id"]: r["salary"] for r in apply_raise(
        emp.withColumns({"emp_name": F.lit("x"), "manager_id": F.lit(None).cast("long"),
                         "hire_date": F.lit(None).cast("date"), "skills": F.lit(None).cast("array<string>")}),
        factor, 2).collect()}
    assert raised == {1: Decimal("110.06"), 2: Decimal("99999999.99"), 3: None}
    assert overflowing_raises(emp, factor, None).count() == 1


def test_commit_is_all_or_nothing(spark):
    ns = run_namespace(spark, "commit_test")
    table = f"{ns}.t"
    copy_table(spark.createDataFrame([(1, Decimal("1.00"))], "k long, v decimal(10,2)"), table)
    bad = spark.table(table).withColumn("v", F.lit(Decimal("2.00")))
    with pytest.raises(ConstraintViolation):
        commit_table(bad, table, violations=spark.table(table))
    assert spark.table(table).first()["v"] == Decimal("1.00")
    broken = bad.withColumn("v", F.raise_error(F.lit("made up for this test")).cast("decimal(10,2)"))
    with pytest.raises(Exception, match="made up"):
        commit_table(broken, table)
    assert spark.table(table).first()["v"] == Decimal("1.00")
    commit_table(bad, table)
    assert spark.table(table).first()["v"] == Decimal("2.00")


def test_upsert_is_idempotent_and_keeps_unlisted_columns(spark):
    products = spark.createDataFrame(
        [(1, "lamp", Decimal("10.00"), 5), (2, "desk", Decimal("99.00"), 1)],
        "product_id long, product_name string, price decimal(8,2), stock int",
    )
    feed = spark.createDataFrame(
        [
            (1, 1, "renamed", None, 7, "2025-12-01 00:00:00"),
            (2, 1, "older", Decimal("1.00"), 1, "2025-11-01 00:00:00"),
            (3, 3, "chair", Decimal("20.00"), 4, "2025-12-02 00:00:00"),
            (4, None, "new", Decimal("5.00"), 1, "2025-12-03 00:00:00"),
        ],
        "update_id long, product_id long, product_name string, price decimal(8,2), stock int, changed_at string",
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    once = merge_product_feed(products, feed)
    twice = merge_product_feed(once, feed)
    got = sorted(map(tuple, once.collect()))
    assert got == [(1, "lamp", None, 7), (2, "desk", Decimal("99.00"), 1), (3, "chair", Decimal("20.00"), 4)]
    assert sorted(map(tuple, twice.collect())) == got
    fresh = new_products(products, feed).collect()
    assert [tuple(r) for r in fresh] == [(3, "new", Decimal("5.00"), 1)]


def test_upsert_generic_full_outer(spark):
    t = spark.createDataFrame([(1, "a", 1)], "k long, name string, v int")
    s = spark.createDataFrame([(1, "b", None), (2, "c", 3)], "k long, name string, v int")
    got = sorted(map(tuple, upsert(t, s, ["k"], ["v"]).collect()))
    assert got == [(1, "a", None), (2, "c", 3)]


def test_ranks_and_row_numbers_equal_single_windows(spark, salaries):
    got = {r["emp_id"]: r["rank"] for r in rank_by(salaries, [("salary", True, False)]).collect()}
    w = Window.orderBy(F.col("salary").asc_nulls_last())
    want = {r["emp_id"]: r["rank"] for r in salaries.withColumn("rank", F.rank().over(w)).collect()}
    assert got == want
    order = [("dept_id", True, True), ("emp_id", False, True)]
    numbered = {r["emp_id"]: r["rn"] for r in global_row_number(salaries, order, "rn").collect()}
    w2 = Window.orderBy(F.col("dept_id").asc_nulls_first(), F.col("emp_id").desc())
    assert numbered == {r["emp_id"]: r["rn"] for r in salaries.withColumn("rn", F.row_number().over(w2)).collect()}


def test_descending_local_timestamps_across_a_clock_change(spark):
    # Made-up readings every minute through the night clocks fall back in New York.
    df = spark.range(300).select(
        "id", (F.lit("2024-11-03 00:00:00").cast("timestamp_ntz") + F.expr("make_dt_interval(0, 0, id, 0)")).alias("t")
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r["id"]: r["rn"] for r in global_row_number(df, [("t", False, True), ("id", True, True)], "rn", buckets=6).collect()}
        w = Window.orderBy(F.desc("t"), "id")
        want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == want
