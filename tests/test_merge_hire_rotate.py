"""Merging customers, refusing hiring requests, replacing a key, totals of deep trees."""

import pytest
from strata.operators.hierarchy import subtree_totals
from strata.plans.customer_merge import merge_by_email, merge_customer_tables
from strata.plans.hiring import accepted_hires, rejected_hires
from strata.plans.staff import manager_org_totals
from strata.sources.catalog import commit_table, run_namespace


def test_a_second_merge_moves_nothing(spark):
    customers = spark.createDataFrame([(1, "A@x"), (2, "a@X"), (3, None), (4, ""), (5, "  "), (6, "  "), (7, " a@x")], "customer_id long, email string")
    orders = spark.createDataFrame([(1, 2), (2, 2), (3, None), (4, 99), (5, 1)], "order_id long, customer_id long")
    space = run_namespace(spark, "merge_test")
    commit_table(customers, f"{space}.customers")
    commit_table(orders, f"{space}.shop_orders")
    moved = [r for r in merge_customer_tables(spark, space).collect() if r["customer_id"] != r["kept_customer_id"]]
    assert [tuple(r) for r in moved] == [(2, 1, 2)]
    assert {r["customer_id"] for r in spark.table(f"{space}.customers").collect()} == {1, 3, 4, 5, 6, 7}
    assert {tuple(r) for r in spark.table(f"{space}.shop_orders").collect()} == {(1, 1), (2, 1), (3, None), (4, 99), (5, 1)}
    report, kept, _ = merge_by_email(spark.table(f"{space}.customers"), spark.table(f"{space}.shop_orders"))
    assert report.where("moved_orders > 0 or customer_id <> kept_customer_id").count() == 0 and kept.count() == 6


@pytest.mark.parametrize("salary, reason", [
    ("99999999.994", None), ("99999999.995", "out_of_range"), ("-99999999.9949999", None), ("-99999999.995", "out_of_range"),
    ("0000000000000012.5", None), ("1" + "0" * 400, "out_of_range"), (" +.5 ", None), ("5.", None), (".", "not_numeric"), ("+", "not_numeric"),
    ("", "not_numeric"), ("  ", "not_numeric"), ("1.2.3", "not_numeric"), ("12\n", "not_numeric"), ("1e3", "not_numeric"), ("٣", "not_numeric"), (None, None),
])
def test_salaries_in_hiring_requests(spark, salary, reason):
    requests = spark.createDataFrame([(1, None, salary, None)], "request_id long, emp_name string, salary string, dept_id int")
    found = [(one["column_name"], one["reason"], one["value"]) for row in rejected_hires(requests, spark.createDataFrame([(1,)], "dept_id int")).collect()
             for one in row["rejections"]]
    assert found == ([("salary", reason, salary)] if reason else [])


def test_a_request_can_be_refused_for_several_values(spark):
    requests = spark.createDataFrame([(1, "é" * 101, "x", 9), (2, "a" * 100 + "  ", "1", 1)], "request_id long, emp_name string, salary string, dept_id int")
    (row,) = rejected_hires(requests, spark.createDataFrame([(1,), (1,), (None,)], "dept_id int")).collect()
    assert [one["column_name"] for one in row["rejections"]] == ["emp_name", "salary", "dept_id"]


def test_accepted_requests_keep_their_values_and_round_salaries(spark):
    typed = {" 48000 ": "48000.00", "36000.": "36000.00", "+.005": "0.01", "-1.005": "-1.01", "99999999.994": "99999999.99",
             "0" * 50 + "7." + "4" * 60: "7.44", None: None, "n/a": "refused", "1" * 50: "refused"}
    requests = spark.createDataFrame([(n, " é ", salary, None, 7) for n, salary in enumerate(typed)],
                                     "request_id long, emp_name string, salary string, dept_id int, manager_id long")
    found = accepted_hires(requests, spark.createDataFrame([(1,)], "dept_id int")).orderBy("request_id").collect()
    assert [r["salary"] and str(r["salary"]) for r in found] == [value for value in typed.values() if value != "refused"]
    assert {(r["emp_name"], r["dept_id"], r["manager_id"]) for r in found} == {(" é ", None, 7)}


def test_totals_of_a_deep_chain(spark):
    chain = spark.range(1, 301).selectExpr("id", "nullif(id - 1, 0) as parent", "id as amount")
    totals = {r["id"]: r["amount"] for r in subtree_totals(chain, "id", "parent", ["amount"]).collect()}
    assert totals == {n: sum(range(n, 301)) for n in range(1, 301)}


def test_payroll_leaves_out_unreachable_and_unpaid_staff(spark):
    staff = spark.createDataFrame([(1, "a", 5, None), (2, "b", None, 1), (3, "c", None, 2), (4, "d", 7, 5), (5, "e", 7, 4), (6, "f", 9, 1)],
                                  "emp_id long, emp_name string, salary int, manager_id long").selectExpr(
                                      "emp_id", "emp_name", "cast(salary as decimal(10,2)) salary", "manager_id")
    assert {tuple(r) for r in manager_org_totals(staff).collect()} == {(1, "a", 2, 3, 9), (2, "b", 1, 1, None)}
