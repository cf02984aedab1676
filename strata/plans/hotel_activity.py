"""Hotels that reported from a city over any span of days, from stored daily summaries.

Daily counts of distinct hotels don't add up, since most hotels report on several days.
Sketches do: one of a few kilobytes at most stands for the hotels of a city on a day, and the
union of several estimates the hotels of all these days.  So the summaries answer any span
without reading silver again, within about 3 percent in 95 of 100 cases, and exactly as long
as there are few hotels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.hotel_weather import SILVER_SQL, silver_batch
from strata.sources.catalog import commit_table, run_namespace
from strata.sources.tables import read_table

#: Two to this power registers in a sketch: a standard error of 1.6 percent.
PRECISION = 12


def daily_hotel_sketches(silver: DataFrame) -> DataFrame:
    """One summary of the reporting hotels for each country, city and day."""
    hotel = F.concat(F.lit("#"), "id")  # sketches leave out empty texts, and an empty id is a hotel too
    return silver.groupBy("country", "city", "wthr_date").agg(F.hll_sketch_agg(hotel, PRECISION).alias("hotels"))


def hotels_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct hotels of each city that reported from ``first`` to ``last``, both included."""
    span = sketches.where(F.col("wthr_date").between(F.lit(first), F.lit(last)))
    return span.groupBy("country", "city").agg(F.hll_sketch_estimate(F.hll_union_agg("hotels")).alias("hotels"))


def active_hotels(sketches: DataFrame, days: int = 30) -> DataFrame:
    """For each summary, the distinct hotels of its city on the ``days`` calendar days up to its own."""
    day = F.unix_date("wthr_date")
    span = Window.partitionBy("country", "city").orderBy(day).rangeBetween(1 - days, 0)
    hotels = F.hll_sketch_estimate(F.hll_union_agg("hotels").over(span))
    return sketches.select("country", "city", "wthr_date", hotels.alias("active_hotels"))


def city_active_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the daily summaries as a table and reads the last 30 days of each from it."""
    table = f"{run_namespace(spark, 'hotel_activity')}.daily_hotels"
    commit_table(daily_hotel_sketches(silver_batch(read_table(spark, data_dir, "hotel_weather_raw"))), table)
    return active_hotels(spark.table(table))


#: The exact numbers that ``city_active_hotels`` estimates.
ACTIVE_HOTELS_SQL = f"""
WITH silver AS ({SILVER_SQL}), days AS (SELECT DISTINCT country, city, wthr_date FROM silver)
SELECT d.country, d.city, d.wthr_date, count(DISTINCT s.id) AS active_hotels
FROM days d JOIN silver s ON s.country = d.country AND s.city = d.city AND s.wthr_date BETWEEN d.wthr_date - INTERVAL 29 DAY AND d.wthr_date
GROUP BY ALL
"""
