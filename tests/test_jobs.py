"""Batch jobs: weather cleaning and gates, the action log, checks, approximations, plans."""

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.plans import hotel_weather as hw
from strata.plans import staff, validation, weather_batch
from strata.plans.quality import check_foreign_key, check_not_null, check_primary_key, check_text_bounds, check_unique
from strata.plans.weather_batch import (
    QualityGateFailed, clean_weather, enforce_gates, quality_gates, run_weather_batch,
)
from strata.sources.action_log import action_lines, append_action_log, read_action_log, summarize_action_log
from strata.sources.catalog import create_namespaces, describe_table, list_namespaces, register_file_table, run_namespace
from strata.sources.tables import read_table, table_path

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _valid_iso(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weather_batch_audit_matches_python(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/weather_raw.parquet").to_pylist()
    kept = [r for r in rows if _valid_iso(r["event_date"]) is not None]
    table = f"{run_namespace(spark, 'weather_test')}.weather_silver"
    audit = run_weather_batch(read_table(spark, data_dir, "weather_raw"), table)
    assert audit["rows_in"] == len(rows)
    assert audit["rows_out"] == len(kept)
    assert audit["rows_dropped"] == len(rows) - len(kept)
    assert audit["null_temperature_out"] == 0
    nan = sum(1 for r in kept if r["temperature"] is not None and math.isnan(r["temperature"]))
    assert audit["nan_temperature_out"] == nan
    assert audit["empty_input"] is False and audit["duration_seconds"] >= 0
    silver = spark.table(table)
    defaulted = sum(1 for r in kept if r["temperature"] is None)
    assert silver.filter(F.col("temperature") == 25.0).count() >= defaulted
    assert silver.filter(F.col("is_active").isNull()).count() == 0
    gates = {r["gate"]: (r["bad_rows"], r["passed"]) for r in enforce_gates(quality_gates(silver)).collect()}
    assert gates == {"non_empty": (0, True), "no_null_temperature": (0, True), "no_null_event_date": (0, True)}


def test_weather_gates_fail_on_bad_silver(spark, scratch):
    # Made-up readings for the test: nothing has a usable date.
    raw = spark.createDataFrame(
        [(1, "s", None, "n/a", None), (2, "s", 1.0, "2024-02-30", True)],
        "row_id long, station string, temperature double, event_date string, is_active boolean",
    )
    assert clean_weather(raw).count() == 0
    with pytest.raises(QualityGateFailed):
        run_weather_batch(raw, f"{run_namespace(spark, 'weather_test')}.weather_silver")
    bad = spark.createDataFrame([(1, None, None)], "row_id long, temperature double, event_date date")
    with pytest.raises(QualityGateFailed):
        enforce_gates(quality_gates(bad))


def test_action_log_round_trip(spark, sf001, scratch):
    from strata.plans.documents import app_log_fields_from_dir

    path = os.path.join(scratch, "log")
    started = dt.datetime(2026, 1, 2, 3, 4, 5, 600000)
    lines = action_lines(app_log_fields_from_dir(spark, sf001), started)
    append_action_log(lines, path)
    append_action_log(lines, path)
    back = read_action_log(spark, path)
    assert back.count() == 2 * lines.count()
    summary = summarize_action_log(spark, path)
    assert summary.agg(F.sum("lines")).first()[0] == 2 * lines.count()
    stamped = lines.filter(F.col("line").startswith("2026-01-02 03:04:05.600000 | ")).count()
    assert back.filter(F.col("time_text") == "2026-01-02 03:04:05.600000").count() == 2 * stamped


def test_action_log_parsing_rules(spark, scratch):
    # Made-up log lines for the test: padding, blanks, missing and extra separators.
    path = os.path.join(scratch, "log")
    spark.createDataFrame([("  t1 | u1 | login  ",), ("   ",), ("t2 | u2",), ("t3 | u3 | a | b",), ("",)], "value string") \
        .write.text(path)
    got = sorted(tuple(r) for r in read_action_log(spark, path).select("time_text", "user", "action").collect())
    assert got == [("t1", "u1", "login"), ("t2", "u2", None), ("t3", "u3", "a | b")]


def test_constraint_checks_find_planted_violations(spark):
    # Made-up rows for the test with one violation of each kind.
    parent = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (None, "c")], "id long, name string")
    child = spark.createDataFrame([(10, 1), (11, 5), (12, None)], "cid long, ref long")
    pk = {(r["key_value"], r["occurrences"]) for r in check_primary_key(parent, "p", "id").collect()}
    assert pk == {("2", 2), (None, 1)}
    uq = {(r["value"], r["occurrences"]) for r in check_unique(parent, "p", "name").collect()}
    assert uq == {("a", 2)}
    fk = [(r["row_key"], r["missing_value"]) for r in check_foreign_key(child, "c", "ref", "cid", parent, "id").collect()]
    assert fk == [(11, 5)]
    text = spark.createDataFrame([(1, "abc  "), (2, "abcd"), (3, "ééééé")], "k long, t string")
    bounds = {(r["row_key"], r["value_length"]) for r in check_text_bounds(text, "x", "t", "k", 3).collect()}
    assert bounds == {(2, 4), (3, 5)}
    nn = spark.createDataFrame([(1, None), (2, "")], "k long, v string")
    assert [r["row_key"] for r in check_not_null(nn, "x", "v", "k").collect()] == [1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejects_and_silver_partition_the_input(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = read_table(spark, data_dir, "hotel_weather_raw")
    silver = hw.silver_batch(raw)
    rejects = hw.silver_rejects(raw)
    assert silver.count() + rejects.count() == raw.count()
    assert silver.groupBy("id", "wthr_date").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximate_counts_within_stated_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = read_table(spark, data_dir, "hotel_weather_raw")
    silver = hw.silver_batch(raw)
    exact = silver.groupBy(*hw.GOLD_KEYS).agg(F.count_distinct("id").alias("num_distinct_hotels"))
    assert exact.exceptAll(hw.gold_metrics(silver).select(*exact.columns)).count() == 0
    per_city = hw.approx_hotels_per_city(raw)
    exact_city = raw.select(F.trim("country").alias("country"), F.trim("city").alias("city"), F.trim("id").alias("id")) \
        .groupBy("country", "city").agg(F.count_distinct("id").alias("n"))
    j = per_city.join(exact_city, [per_city["country"].eqNullSafe(exact_city["country"]),
                                   per_city["city"].eqNullSafe(exact_city["city"])])
    e = F.abs(F.col("approx_hotels") - F.col("n")) / F.greatest(F.col("n"), F.lit(1))
    s = j.agg(F.count(F.lit(1)), F.count_if(e <= 0.10), F.count_if(e <= 0.20)).first()
    assert s[0] == per_city.count() and s[1] >= 0.95 * s[0] and s[2] == s[0]


def test_relational_plans_have_no_python_and_no_single_partition_window(spark, sf001):
    plans = {
        "rank": staff.salary_rank_from_dir(spark, sf001),
        "top_two": staff.top_two_per_dept_from_dir(spark, sf001),
        "gold": hw.gold_exact_from_dir(spark, sf001),
    }
    for name, df in plans.items():
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text, name
    top_two = plans["top_two"]._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top_two


def test_bucketed_order_plan_has_no_single_partition_exchange(spark):
    from strata.operators.ordering import global_row_number

    df = spark.range(0, 5000).withColumn("v", F.col("id") % 97)
    text = global_row_number(df, [("v", False, True), ("id", True, True)], "rn", buckets=8) \
        ._jdf.queryExecution().executedPlan().toString()
    main = text.split("BroadcastExchange")[0]
    assert "SinglePartition" not in main
    assert "hashpartitioning(_bucket" in text


def test_catalog_helpers(spark, sf001):
    ns = run_namespace(spark, "catalog_test")
    create_namespaces(spark, [f"{ns}_bronze"])
    names = {r[0] for r in list_namespaces(spark).collect()}
    assert {ns, f"{ns}_bronze"} <= names
    register_file_table(spark, f"{ns}.departments", table_path(sf001, "departments"))
    cols = [r["col_name"] for r in describe_table(spark, f"{ns}.departments").collect()]
    assert cols[:2] == ["dept_id", "dept_name"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_arrival_delay_percentiles_hold_their_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/hotel_weather_raw.parquet").to_pylist()
    groups = {}
    for r in rows:
        text = r["wthr_date"].strip(" ") if r["wthr_date"] is not None else None
        day = _valid_iso(text)
        if day is None:
            continue
        start = dt.datetime(day.year, day.month, day.day)
        key = (r["country"].strip(" ") if r["country"] is not None else None,
               r["city"].strip(" ") if r["city"] is not None else None)
        groups.setdefault(key, []).append((r["received_at"] - start).total_seconds() / 3600)
    got = {(r["country"], r["city"]): r for r in hw.arrival_delays_from_dir(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        row, n = got[key], len(delays)
        assert row["reports"] == n
        assert abs(row["max_delay_hours"] - max(delays)) < 1e-6
        for p, col in ((0.5, "median_delay_hours"), (0.95, "p95_delay_hours")):
            v = row[col]
            below = sum(1 for d in delays if d < v - 1e-9)
            at_or_below = sum(1 for d in delays if d <= v + 1e-9)
            assert below <= p * n + 1 and at_or_below >= p * n - 1, (key, p, v)


def test_an_empty_batch_is_recorded_but_gives_no_table(spark, sf001, scratch):
    read_table(spark, sf001, "weather_raw").where("false").write.parquet(os.path.join(scratch, "weather_raw.parquet"))
    audit = weather_batch.weather_batch_audit(spark, scratch).first()
    assert audit["empty_input"] and audit["rows_in"] == audit["rows_out"] == 0
    with pytest.raises(weather_batch.QualityGateFailed):
        weather_batch.weather_batch_clean(spark, scratch)


def test_a_logged_action_is_one_line_and_otherwise_unchanged(spark, scratch):
    user = "DOM\\nick\nb\r\\"  # made up for this test
    fields = spark.createDataFrame([(1, True, user, "login", "t")], "log_id long, valid boolean, user string, action string, time_text string")
    (line,) = append_action_log(action_lines(fields, dt.datetime(2025, 1, 1)), scratch + "/log").collect()
    assert line["line"] == "t | DOM\\nick\u2424b\u240d\\ | login"
    (row,) = read_action_log(spark, scratch + "/log").collect()
    assert (row["time_text"], row["user"], row["action"]) == ("t", "DOM\\nick\u2424b\u240d\\", "login")


def test_quarantine_tables_hold_the_rejected_rows(spark, sf001):
    rejects = hw.silver_rejects_from_dir(spark, sf001)
    assert spark.table(hw.QUARANTINED_REPORTS).count() == rejects.count() > 0
    labelled = validation.customer_age_validation_job(spark, sf001)
    assert spark.table(validation.QUARANTINED_AGES).count() == labelled.where("status <> 'accepted'").count() > 0
