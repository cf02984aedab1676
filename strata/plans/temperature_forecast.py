"""Daily mean temperatures of the coming month for every city.

A city's temperature is its own level plus a yearly wave that all cities share.  The wave is
fitted to how cities differ from their own means (least squares with a level for each city), so
that a city which reports in one season only neither bends it nor gets that season's mean as
its forecast.  The fit needs a few sums over all city-days.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.hotel_weather import gold_exact_from_dir
from strata.session import materialize

CITY = ["country", "city"]
FIRST_DAY, DAYS = dt.date(2025, 12, 1), 31
#: Days of a year, and how often the parts of the wave go up and down in one.
YEAR, HARMONICS = 365.25, (1, 2)


def wave_parts(day: Column) -> list[Column]:
    angle = F.unix_date(day) * (2 * np.pi / YEAR)
    return [turn(angle * n) for n in HARMONICS for turn in (F.sin, F.cos)]


def forecast(gold: DataFrame, first_day: dt.date = FIRST_DAY, days: int = DAYS) -> DataFrame:
    """``forecast_c`` for each of ``days`` days and each city with a temperature before ``first_day``.
    Later temperatures are not looked at.  Cities are told apart exactly, and may be NULL."""
    usable = (F.col("wthr_date") < F.lit(first_day)) & (F.abs("avg_temperature_c") < float("inf"))  # NaN is above
    past = gold.where(usable).select(*CITY, F.col("avg_temperature_c").alias("t"), *[p.alias(f"x{n}") for n, p in enumerate(wave_parts(F.col("wthr_date")))])
    past = materialize(past)
    parts = [f"x{n}" for n in range(2 * len(HARMONICS))]
    columns = [*parts, "t"]
    levels = past.groupBy(*CITY).agg(*[F.avg(c).alias(c) for c in columns])

    own = Window.partitionBy(*CITY)
    apart = past.select(*[(F.col(c) - F.avg(c).over(own)).alias(c) for c in columns])
    sums = apart.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in parts for b in columns]).first()
    table = np.array(sums).reshape(len(parts), len(columns))
    wave = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-6)[0]  # the smallest wave if the days leave it open

    def height(values: list[Column]) -> Column:
        return sum((value * float(weight) for value, weight in zip(values, wave)), F.lit(0.0))

    ahead = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days - 1))))
    level = F.col("t") - height([F.col(p) for p in parts])
    return levels.select(*CITY, level.alias("level"), ahead.alias("wthr_date")).select(
        *CITY, "wthr_date", (F.col("level") + height(wave_parts(F.col("wthr_date")))).alias("forecast_c"))


def city_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(gold_exact_from_dir(spark, data_dir))
