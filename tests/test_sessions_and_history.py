"""Visits, product versions and forecasts on small made-up rows."""

import datetime as dt
import math

from strata.plans.app_sessions import user_sessions
from strata.plans.product_history import product_versions
from strata.plans.temperature_forecast import forecast

UPDATES = "update_id long, product_id long, product_name string, price decimal(8,2), stock int, changed_at timestamp_ntz"


def test_visits_go_on_past_midnight_and_over_whole_days(spark):
    start = dt.datetime(2025, 3, 1, 23, 0)
    minutes = list(range(0, 3 * 24 * 60, 30)) + [3 * 24 * 60 + 1, 5 * 24 * 60]  # a pause of 31 minutes, then of two days
    events = [("a", start + dt.timedelta(minutes=m), "purchase" if m == 0 else None) for m in minutes] + [("A", start, "view")] * 2
    found = user_sessions(spark.createDataFrame(events, "user string, at timestamp_ntz, action string")).collect()
    end = start + dt.timedelta(minutes=minutes[-3])
    assert sorted(map(tuple, found)) == [
        ("A", start, start, 2, 0), ("a", start, end, 144, 1),
        *[("a", t, t, 1, 0) for t in (start + dt.timedelta(minutes=m) for m in minutes[-2:])]]


def test_versions_meet_across_months_and_skip_updates_without_a_change(spark):
    at = lambda month, day: dt.datetime(2025, month, day)
    products = spark.createDataFrame([(1, "Pen", 2, 5)], "product_id long, product_name string, price int, stock int")
    products = products.withColumn("price", products["price"].cast("decimal(8,2)"))
    feed = spark.createDataFrame([(1, 1, "x", None, 5, at(1, 3)), (2, 1, "x", None, 5, at(3, 1)), (3, 1, "x", None, 6, at(3, 2)), (4, 1, "x", None, 7, at(3, 2)),
                                  (5, 2, "Old", None, None, at(2, 1)), (6, 2, "Cup", None, None, at(4, 1)), (7, None, "y", None, 1, at(1, 1))], UPDATES)
    for updates in (feed, feed.union(feed)):
        found = [tuple(r) for r in product_versions(products, updates).drop("price").orderBy("product_id", "valid_from").collect()]
        assert found == [(1, "Pen", 5, None, at(1, 3), False), (1, "Pen", 5, at(1, 3), at(3, 2), False), (1, "Pen", 7, at(3, 2), None, True),
                         (2, "Cup", None, at(2, 1), None, True)]


def test_a_city_seen_only_in_summer_gets_a_winter_forecast(spark):
    first = dt.date(2024, 12, 1)
    wave = lambda day: 10 * math.cos(2 * math.pi * (day - dt.date(2024, 7, 15)).days / 365.25)
    days = [first + dt.timedelta(n) for n in range(396)]
    rows = [("AT", "Wien", d, 10 + wave(d)) for d in days] + [("AT", None, d, 15 + wave(d)) for d in days if d.month == 7]
    rows += [("AT", "Wien", dt.date(2025, 5, 1), float("nan")), ("AT", "Graz", dt.date(2025, 5, 1), None), ("AT", "Linz", dt.date(2025, 12, 2), 1.0)]
    gold = spark.createDataFrame(rows, "country string, city string, wthr_date date, avg_temperature_c double")
    found = forecast(gold).collect()
    assert len(found) == 2 * 31 and {r["city"] for r in found} == {"Wien", None}
    assert all(abs(r["forecast_c"] - wave(r["wthr_date"]) - (10 if r["city"] else 15)) < 0.2 for r in found)
    without_december = forecast(gold.where("wthr_date < '2025-12-01'")).collect()
    assert {tuple(r)[:3]: round(r["forecast_c"], 6) for r in without_december} == {tuple(r)[:3]: round(r["forecast_c"], 6) for r in found}
    (one,) = {r["forecast_c"] for r in forecast(gold.where("wthr_date = '2025-05-01' and city = 'Wien' and not isnan(avg_temperature_c)")).collect()}
    assert math.isfinite(one)
    assert forecast(gold.where("false")).count() == 0
