"""Distinct hotels over spans of days: estimates from stored summaries against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.hotel_activity import ACTIVE_HOTELS_SQL, active_hotels, city_active_hotels, daily_hotel_sketches, hotels_between
from tests.compare import duckdb_over


def share_within(pairs, relative, absolute):
    return sum(abs(found - exact) <= max(relative * exact, absolute) for found, exact in pairs) / len(pairs)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_estimates_are_near_the_exact_numbers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {tuple(r)[:3]: r["active_hotels"] for r in city_active_hotels(spark, data_dir).collect()}
    exact = {r[:3]: r[3] for r in duckdb_over(data_dir).execute(ACTIVE_HOTELS_SQL).fetchall()}
    assert found.keys() == exact.keys()
    assert share_within([(found[k], exact[k]) for k in exact], 0.1, 1) >= 0.95


def test_any_span_of_a_city_with_many_hotels(spark):
    """20,000 hotels, a tenth of which report on each of 40 days; one of them has an empty id."""
    reports = spark.range(80_000).selectExpr(
        "'X' as country", "'a' as city", "date_add(date'2024-02-01', cast(id % 40 as int)) as wthr_date",
        "if(id % 20000 = 0, '', cast(id % 20000 as string)) as id")
    sketches = daily_hotel_sketches(reports.union(reports))
    days = {r["wthr_date"]: r["id"] for r in reports.groupBy("wthr_date").agg(F.collect_set("id").alias("id")).collect()}
    union = lambda first, last: len(set().union(*[set(ids) for day, ids in days.items() if first <= day <= last]))
    pairs = [(r["active_hotels"], union(r["wthr_date"] - dt.timedelta(29), r["wthr_date"])) for r in active_hotels(sketches).collect()]
    first, last = dt.date(2024, 2, 3), dt.date(2024, 2, 20)
    pairs.append((hotels_between(sketches, first, last).first()["hotels"], union(first, last)))
    assert len(pairs) == 41 and share_within(pairs, 0.05, 0) == 1
    assert hotels_between(daily_hotel_sketches(reports.where("id = ''")), first, dt.date(2025, 1, 1)).count() <= 1
