"""Hotel weather reports: cleaning to silver, daily city metrics (gold), top cities.

The same column logic serves the batch plans here and the streaming jobs in
``strata.streaming``; batch silver is what the stream converges to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import blank_to_null, iso_date, trim_spaces
from strata.session import materialize
from strata.sources.catalog import commit_table, create_namespaces
from strata.sources.tables import read_table

#: The declared schema of a landed report.  Anything else is rescued.
DECLARED_COLUMNS = (
    "id", "name", "address", "city", "country", "geoHash", "wthr_date",
    "avg_tmpr_c", "avg_tmpr_f", "received_at",
)
TRIMMED = ("id", "name", "address", "city", "country", "geoHash", "wthr_date")
REQUIRED = ("id", "wthr_date", "name", "address", "city", "country")
PII_COLUMNS = ("name", "address")
SILVER_COLUMNS = DECLARED_COLUMNS + ("_rescued_data",)
GOLD_KEYS = ("country", "city", "wthr_date")
#: Sketch precision of the approximate distinct counts.  The promise is a 5% relative
#: standard error with at least 95% of groups within 10% and every group within 20%;
#: Spark's HyperLogLog++ has no sparse mode, so at rsd 0.05 (512 registers) a group of
#: two or three hotels can lose one to a register collision.  rsd 0.02 (2,048
#: registers, about 1.5 KB of state per group) keeps every group inside the bound.
APPROX_RSD = 0.02


def rescued_fields(df: DataFrame, extra: list[str] | tuple[str, ...]) -> DataFrame:
    """Fold the columns outside the declared schema into one JSON ``_rescued_data`` text.

    A row whose extra fields are all NULL gets NULL.
    """
    if not extra:
        return df.withColumn("_rescued_data", F.lit(None).cast("string"))
    blob = F.to_json(F.struct(*[F.col(c) for c in extra]))
    return df.withColumn("_rescued_data", F.nullif(blob, F.lit("{}"))).drop(*extra)


def rescued_number(field: str) -> Column:
    """The number that ``_rescued_data`` keeps for a field; NULL where it has none."""
    return F.get_json_object(F.col("_rescued_data"), f"$.{field}").try_cast("double")


def clean_reports(df: DataFrame) -> DataFrame:
    """Trim, parse the date, cast temperatures, blank PII to NULL (no rows dropped)."""
    cleaned = {c: trim_spaces(F.col(c)) for c in TRIMMED if c in df.columns}
    if "_rescued_data" in df.columns:
        cleaned["_rescued_data"] = trim_spaces(F.col("_rescued_data"))
    out = df.withColumns(cleaned)
    return out.withColumns(
        {
            "wthr_date": iso_date(F.col("wthr_date")),
            "avg_tmpr_c": F.col("avg_tmpr_c").try_cast("double"),
            "avg_tmpr_f": F.col("avg_tmpr_f").try_cast("double"),
            "name": blank_to_null(F.col("name")),
            "address": blank_to_null(F.col("address")),
        }
    )


def with_rescued_precip(raw: DataFrame) -> DataFrame:
    extra = [c for c in raw.columns if c not in DECLARED_COLUMNS]
    return rescued_fields(raw, extra)


def _cleaning_keys(raw: DataFrame) -> DataFrame:
    """Raw rows plus the cleaned dedup key and completeness flag."""
    key_id = trim_spaces(F.col("id"))
    key_date = iso_date(trim_spaces(F.col("wthr_date")))
    name = blank_to_null(trim_spaces(F.col("name")))
    address = blank_to_null(trim_spaces(F.col("address")))
    complete = (
        key_id.isNotNull() & key_date.isNotNull() & name.isNotNull() & address.isNotNull()
        & trim_spaces(F.col("city")).isNotNull() & trim_spaces(F.col("country")).isNotNull()
    )
    return raw.withColumns({"_key_id": key_id, "_key_date": key_date, "_complete": complete})


def silver_winners_raw(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split raw reports into (kept raw rows, incomplete raw rows, complete raw rows)."""
    tagged = _cleaning_keys(raw)
    complete = tagged.filter(F.col("_complete")).drop("_complete")
    incomplete = tagged.filter(~F.col("_complete")).drop("_complete", "_key_id", "_key_date")
    payload = ["received_at"] + [c for c in raw.columns if c != "received_at"]
    winners = complete.groupBy("_key_id", "_key_date").agg(F.min(F.struct(*payload)).alias("_w"))
    kept = winners.select(*[F.col(f"_w.{c}").alias(c) for c in payload]).select(*raw.columns)
    return kept, incomplete, complete.drop("_key_id", "_key_date")


def silver_batch(raw: DataFrame) -> DataFrame:
    """Silver in plaintext: cleaned, complete, one row per (id, wthr_date), first arrival kept."""
    kept, _, _ = silver_winners_raw(raw)
    return clean_reports(with_rescued_precip(kept)).select(*SILVER_COLUMNS)


def silver_rejects(raw: DataFrame) -> DataFrame:
    """Raw reports that silver drops, with reason 'incomplete' or 'duplicate'.

    Duplicates are the complete rows minus one copy of each kept row: a multiset
    difference (``exceptAll``), so exact repeats are counted correctly.
    """
    kept, incomplete, complete = silver_winners_raw(raw)
    duplicates = complete.exceptAll(kept)
    cols = [c for c in DECLARED_COLUMNS]
    return incomplete.select(*cols, F.lit("incomplete").alias("reason")).unionByName(
        duplicates.select(*cols, F.lit("duplicate").alias("reason"))
    )


def late_corrections(raw: DataFrame) -> DataFrame:
    """Later reports of an already kept hotel-day whose temperatures differ from it.

    Silver keeps the first arrival per (id, wthr_date) and drops the rest; a later
    report with other temperatures is a correction that silver ignores.  One row per
    such report: the kept and the late arrival time and Celsius temperature, and the
    delay in seconds.  Temperatures compare null-safely, and NaN equals NaN.
    """
    kept, _, complete = silver_winners_raw(raw)
    winners = _cleaning_keys(kept).select(
        "_key_id", "_key_date",
        F.col("received_at").alias("kept_received_at"),
        F.col("avg_tmpr_c").alias("kept_avg_tmpr_c"),
        F.col("avg_tmpr_f").alias("_kept_f"),
    )
    later = _cleaning_keys(complete).select(
        "_key_id", "_key_date", "received_at", "avg_tmpr_c", "avg_tmpr_f",
    )
    joined = later.join(winners, ["_key_id", "_key_date"])
    differs = ~(F.col("avg_tmpr_c").eqNullSafe(F.col("kept_avg_tmpr_c")) & F.col("avg_tmpr_f").eqNullSafe(F.col("_kept_f")))
    return joined.filter((F.col("received_at") > F.col("kept_received_at")) & differs).select(
        F.col("_key_id").alias("id"),
        F.col("_key_date").alias("wthr_date"),
        "kept_received_at",
        "kept_avg_tmpr_c",
        F.col("received_at").alias("late_received_at"),
        F.col("avg_tmpr_c").alias("late_avg_tmpr_c"),
        (F.timestamp_diff("MICROSECOND", F.col("kept_received_at"), F.col("received_at")) / F.lit(1_000_000.0))
        .alias("delay_seconds"),
    )


def gold_metrics(silver: DataFrame) -> DataFrame:
    """Per (country, city, wthr_date): hotels and mean/max/min/spread of avg_tmpr_c.

    Silver has one row per hotel and day, so counting ids counts distinct hotels."""
    agg = silver.groupBy(*GOLD_KEYS).agg(
        F.count("id").alias("num_distinct_hotels"),
        F.avg("avg_tmpr_c").alias("avg_temperature_c"),
        F.max("avg_tmpr_c").alias("max_temperature_c"),
        F.min("avg_tmpr_c").alias("min_temperature_c"),
    )
    return agg.withColumn("temperature_difference_c", F.expr("max_temperature_c - min_temperature_c"))


def city_anomalies(gold: DataFrame, days: int = 30, degrees: float = 7.0) -> DataFrame:
    """City-days whose mean temperature is more than ``degrees`` from the city's mean over the
    ``days`` calendar days before.  Days without a finite mean are left out throughout."""
    mean = F.col("avg_temperature_c")
    finite = gold.where(F.abs(mean) < float("inf")).select(*GOLD_KEYS, mean)  # NaN is above infinity
    before = Window.partitionBy("country", "city").orderBy(F.unix_date("wthr_date")).rangeBetween(-days, -1)
    trailing = finite.withColumns({"trailing_mean_c": F.avg(mean).over(before), "trailing_days": F.count(mean).over(before).cast("int")})
    departure = F.round(mean - F.col("trailing_mean_c"), 6)
    return trailing.withColumn("departure_c", departure).where(F.abs("departure_c") > degrees)


def weekly_city_metrics(silver: DataFrame) -> DataFrame:
    """Per (country, city, ISO week starting Monday): distinct hotels, reporting days and temperatures.

    Distinct hotels cannot be added up from daily counts (a hotel reports on many
    days), so the week is aggregated from silver directly, in one pass.
    """
    weekly = silver.withColumn("week_start", F.date_trunc("week", F.col("wthr_date")).cast("date"))
    return weekly.groupBy("country", "city", "week_start").agg(
        F.count_distinct("id").cast("long").alias("num_distinct_hotels"),
        F.count_distinct("wthr_date").cast("long").alias("reporting_days"),
        F.avg("avg_tmpr_c").alias("avg_temperature_c"),
        F.max("avg_tmpr_c").alias("max_temperature_c"),
        F.min("avg_tmpr_c").alias("min_temperature_c"),
    )


def city_coverage(silver: DataFrame) -> DataFrame:
    """Per (country, city): reporting days, first and last day, and the share of the
    feed's whole span (first to last day over all cities) on which it reported.

    The span is two dates from one small aggregate; the per-city counts are one
    grouped aggregate with map-side partial counts.
    """
    span = silver.agg(F.min("wthr_date").alias("lo"), F.max("wthr_date").alias("hi")).first()
    days = (span["hi"] - span["lo"]).days + 1 if span["lo"] is not None else None
    per_city = silver.groupBy("country", "city").agg(
        F.count_distinct("wthr_date").cast("long").alias("reporting_days"),
        F.min("wthr_date").alias("first_day"),
        F.max("wthr_date").alias("last_day"),
    )
    return per_city.withColumn("coverage", F.col("reporting_days") / F.lit(days).cast("double"))


def arrival_delays(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (country, city): how long reports take to arrive after their weather date.

    The delay is received_at minus the start of wthr_date, in hours, computed on
    time-zone-free timestamps (no daylight-saving shifts), over reports
    with a valid date.  Median and 95th percentile come from ``percentile_approx``,
    a fixed-size sketch per group (rank error about 1 / ``accuracy``), so a city
    holding a large share of the reports is never collected into one list.
    """
    date = iso_date(trim_spaces(F.col("wthr_date")))
    dated = raw.select(
        trim_spaces(F.col("country")).alias("country"),
        trim_spaces(F.col("city")).alias("city"),
        (F.timestamp_diff("MICROSECOND", date.cast("timestamp_ntz"), F.col("received_at")) / F.lit(3_600_000_000.0))
        .alias("delay_hours"),
    ).filter(F.col("delay_hours").isNotNull())
    return dated.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx("delay_hours", 0.5, accuracy).alias("median_delay_hours"),
        F.percentile_approx("delay_hours", 0.95, accuracy).alias("p95_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def precip_daily(silver: DataFrame) -> DataFrame:
    """Per (country, city, wthr_date): precipitation from the rescued ``precip_mm`` field.

    Fields outside the declared schema travel in ``_rescued_data``; this reads the
    number back out of that JSON text.  Days whose reports carry no precipitation
    have NULL statistics and zero reporting rows.
    """
    return silver.withColumn("_precip", rescued_number("precip_mm")).groupBy("country", "city", "wthr_date").agg(
        F.count("_precip").alias("reports_with_precip"),
        F.avg("_precip").alias("avg_precip_mm"),
        F.max("_precip").alias("max_precip_mm"),
    )


def country_daily(silver: DataFrame) -> DataFrame:
    """Per (country, wthr_date): reporting cities, distinct hotels and temperatures.

    Aggregated from silver rather than from gold, so hotel counts stay exact and the
    mean weighs every report, not every city, equally.
    """
    return silver.groupBy("country", "wthr_date").agg(
        F.count_distinct("city").cast("long").alias("cities"),
        F.count_distinct("id").cast("long").alias("num_distinct_hotels"),
        F.avg("avg_tmpr_c").alias("avg_temperature_c"),
        F.max("avg_tmpr_c").alias("max_temperature_c"),
        F.min("avg_tmpr_c").alias("min_temperature_c"),
    )


def city_peaks(gold: DataFrame) -> DataFrame:
    """Each city's largest daily number of distinct reporting hotels."""
    return gold.groupBy("country", "city").agg(F.max("num_distinct_hotels").alias("max_hotels"))


def top_cities(gold: DataFrame, k: int = 5) -> DataFrame:
    """The k cities with the highest peak, ranked 1..k (ties by country, then city).

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps k rows), so
    the ranked list has at most k rows and is safe to broadcast.
    """
    peaks = city_peaks(gold)
    top = peaks.orderBy(F.col("max_hotels").desc(), F.col("country").asc_nulls_first(), F.col("city").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("max_hotels").desc(), F.col("country").asc_nulls_first(), F.col("city").asc_nulls_first())
    return top.withColumn("city_rank", F.row_number().over(w).cast("int"))


def top_city_series(gold: DataFrame, k: int = 5) -> DataFrame:
    """The daily gold rows of the top-k cities, ordered by rank then date."""
    ranked = F.broadcast(
        top_cities(gold, k).select(F.col("country").alias("_r_country"), F.col("city").alias("_r_city"), "city_rank")
    )
    joined = gold.join(ranked, [F.col("country").eqNullSafe(F.col("_r_country")), F.col("city").eqNullSafe(F.col("_r_city"))])
    return joined.select(
        "city_rank",
        "country",
        "city",
        "wthr_date",
        F.col("num_distinct_hotels").alias("number_of_reported_hotels"),
        F.col("avg_temperature_c").alias("avg_tmpr_c"),
        F.col("max_temperature_c").alias("max_tmpr_c"),
        F.col("min_temperature_c").alias("min_tmpr_c"),
    ).orderBy("city_rank", "wthr_date")


def register_city_views(series: DataFrame, prefix: str = "top_city_") -> list[str]:
    """One temporary view per ranked city (``top_city_1_view`` ...), without key columns.

    Only the views of cities that exist are created (at most k names are collected).
    """
    ranks = [r[0] for r in series.select("city_rank").distinct().orderBy("city_rank").collect()]
    names = []
    for rank in ranks:
        name = f"{prefix}{rank}_view"
        series.filter(F.col("city_rank") == rank).drop("country", "city", "city_rank").createOrReplaceTempView(name)
        names.append(name)
    return names


def hotels_per_city(raw: DataFrame) -> DataFrame:
    """Distinct non-empty trimmed hotel ids per trimmed city (exact)."""
    ids = trim_spaces(F.col("id"))
    return (
        raw.select(trim_spaces(F.col("city")).alias("city"), ids.alias("id"))
        .groupBy("city")
        .agg(F.count_distinct(F.when(F.col("id") != "", F.col("id"))).alias("hotels"))
    )


def approx_hotels_per_city(raw: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct hotel ids per (country, city), HyperLogLog++ with error ``rsd``."""
    return (
        raw.select(
            trim_spaces(F.col("country")).alias("country"),
            trim_spaces(F.col("city")).alias("city"),
            trim_spaces(F.col("id")).alias("id"),
        )
        .groupBy("country", "city")
        .agg(F.approx_count_distinct("id", rsd).cast("long").alias("approx_hotels"))
    )


def city_weather(silver: DataFrame) -> DataFrame:
    """One row per (city, wthr_date) with the mean temperature of its reports."""
    return silver.groupBy("city", "wthr_date").agg(F.avg("avg_tmpr_c").alias("avg_tmpr_c"))


def hotel_city_weather(silver: DataFrame) -> DataFrame:
    """Each hotel (distinct id, city) joined on city name to its city's daily mean."""
    hotels = silver.select("id", "city").distinct()
    weather = city_weather(silver).withColumnRenamed("avg_tmpr_c", "city_avg_tmpr_c")
    return hotels.join(weather, "city").select("city", "id", "wthr_date", "city_avg_tmpr_c")


def city_day_numbers(silver: DataFrame) -> DataFrame:
    """Number each city's daily rows in date order.

    A city has at most one row per calendar day, so each window partition is
    bounded by the number of days in the span, not by the number of reports.
    """
    w = Window.partitionBy("city").orderBy(F.col("wthr_date").asc_nulls_first())
    return city_weather(silver).withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- registered plans


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_batch(read_table(spark, data_dir, "hotel_weather_raw"))


def gold_exact_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_metrics(_silver(spark, data_dir))


def city_anomalies_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_anomalies(gold_exact_from_dir(spark, data_dir))


def top_city_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    # Gold feeds both the ranking and the series; it is materialized once (reliable
    # checkpoint, one row per city and day) instead of being derived twice from raw.
    gold = materialize(gold_exact_from_dir(spark, data_dir))
    series = top_city_series(gold, 5)
    register_city_views(series)
    return series


def city_peak_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_peaks(gold_exact_from_dir(spark, data_dir))


QUARANTINED_REPORTS = "quarantine.hotel_weather_reports"


def silver_rejects_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rejected reports as the table ``QUARANTINED_REPORTS`` and return it."""
    create_namespaces(spark, ["quarantine"])
    return spark.table(commit_table(silver_rejects(read_table(spark, data_dir, "hotel_weather_raw")), QUARANTINED_REPORTS))


def weekly_city_metrics_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_city_metrics(_silver(spark, data_dir))


def city_coverage_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_coverage(_silver(spark, data_dir))


def arrival_delays_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delays(read_table(spark, data_dir, "hotel_weather_raw"))


def precip_daily_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return precip_daily(_silver(spark, data_dir))


def country_daily_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_daily(_silver(spark, data_dir))


def late_corrections_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_corrections(read_table(spark, data_dir, "hotel_weather_raw"))


def hotels_per_city_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels_per_city(read_table(spark, data_dir, "hotel_weather_raw"))


def approx_hotels_per_city_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hotels_per_city(read_table(spark, data_dir, "hotel_weather_raw"))


def hotel_city_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    # Silver feeds both sides of the join; it is materialized once rather than
    # deduplicated twice from raw.
    return hotel_city_weather(materialize(_silver(spark, data_dir)))


def city_weather_day_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_day_numbers(_silver(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SILVER_SQL = r"""
WITH tagged AS (
  SELECT *,
    trim(id, ' ') AS k_id,
    CASE WHEN regexp_full_match(trim(wthr_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(trim(wthr_date, ' '), '%Y-%m-%d')::DATE END AS k_date,
    nullif(trim(name, ' '), '') AS c_name,
    nullif(trim(address, ' '), '') AS c_address,
    trim(city, ' ') AS c_city, trim(country, ' ') AS c_country, trim("geoHash", ' ') AS c_geohash
  FROM hotel_weather_raw
), complete AS (
  SELECT * FROM tagged
  WHERE k_id IS NOT NULL AND k_date IS NOT NULL AND c_name IS NOT NULL AND c_address IS NOT NULL
    AND c_city IS NOT NULL AND c_country IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY k_id, k_date
    ORDER BY received_at, id NULLS FIRST, name NULLS FIRST, address NULLS FIRST, city NULLS FIRST,
             country NULLS FIRST, "geoHash" NULLS FIRST, wthr_date NULLS FIRST, avg_tmpr_c NULLS FIRST,
             avg_tmpr_f NULLS FIRST, precip_mm NULLS FIRST) AS rn
  FROM complete
)
SELECT k_id AS id, c_name AS name, c_address AS address, c_city AS city, c_country AS country,
       c_geohash AS "geoHash", k_date AS wthr_date, avg_tmpr_c, avg_tmpr_f, received_at, precip_mm
FROM ranked WHERE rn = 1
"""

GOLD_EXACT_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT country, city, wthr_date, count(DISTINCT id) AS num_distinct_hotels,
       avg(avg_tmpr_c) AS avg_temperature_c, max(avg_tmpr_c) AS max_temperature_c,
       min(avg_tmpr_c) AS min_temperature_c, max(avg_tmpr_c) - min(avg_tmpr_c) AS temperature_difference_c
FROM silver GROUP BY country, city, wthr_date
"""

CITY_ANOMALIES_SQL = f"""
WITH gold AS ({GOLD_EXACT_SQL}), t AS (
  SELECT country, city, wthr_date, avg_temperature_c, avg(avg_temperature_c) OVER w AS trailing_mean_c,
         CAST(count(*) OVER w AS INTEGER) AS trailing_days
  FROM gold WHERE isfinite(avg_temperature_c)
  WINDOW w AS (PARTITION BY country, city ORDER BY wthr_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, round(avg_temperature_c - trailing_mean_c, 6) AS departure_c FROM t
WHERE abs(round(avg_temperature_c - trailing_mean_c, 6)) > 7.0
"""

WEEKLY_CITY_METRICS_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT country, city, CAST(date_trunc('week', wthr_date) AS DATE) AS week_start,
       count(DISTINCT id) AS num_distinct_hotels, count(DISTINCT wthr_date) AS reporting_days,
       avg(avg_tmpr_c) AS avg_temperature_c, max(avg_tmpr_c) AS max_temperature_c, min(avg_tmpr_c) AS min_temperature_c
FROM silver GROUP BY 1, 2, 3
"""

CITY_COVERAGE_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT country, city, count(DISTINCT wthr_date) AS reporting_days, min(wthr_date) AS first_day,
       max(wthr_date) AS last_day,
       count(DISTINCT wthr_date) / CAST((SELECT max(wthr_date) - min(wthr_date) + 1 FROM silver) AS DOUBLE) AS coverage
FROM silver GROUP BY country, city
"""

PRECIP_DAILY_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT country, city, wthr_date, count(precip_mm) AS reports_with_precip, avg(precip_mm) AS avg_precip_mm,
       max(precip_mm) AS max_precip_mm
FROM silver GROUP BY country, city, wthr_date
"""

COUNTRY_DAILY_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT country, wthr_date, count(DISTINCT city) AS cities, count(DISTINCT id) AS num_distinct_hotels,
       avg(avg_tmpr_c) AS avg_temperature_c, max(avg_tmpr_c) AS max_temperature_c, min(avg_tmpr_c) AS min_temperature_c
FROM silver GROUP BY country, wthr_date
"""

CITY_PEAK_HOTELS_SQL = f"""
WITH gold AS ({GOLD_EXACT_SQL})
SELECT country, city, max(num_distinct_hotels) AS max_hotels FROM gold GROUP BY country, city
"""

TOP_CITY_DAILY_SERIES_SQL = f"""
WITH gold AS ({GOLD_EXACT_SQL}),
peaks AS (SELECT country, city, max(num_distinct_hotels) AS peak FROM gold GROUP BY country, city),
ranked AS (
  SELECT country, city, row_number() OVER (ORDER BY peak DESC, country ASC NULLS FIRST, city ASC NULLS FIRST) AS city_rank
  FROM peaks
)
SELECT CAST(r.city_rank AS INTEGER) AS city_rank, g.country, g.city, g.wthr_date,
       g.num_distinct_hotels AS number_of_reported_hotels, g.avg_temperature_c AS avg_tmpr_c,
       g.max_temperature_c AS max_tmpr_c, g.min_temperature_c AS min_tmpr_c
FROM gold g JOIN ranked r ON g.country IS NOT DISTINCT FROM r.country AND g.city IS NOT DISTINCT FROM r.city
WHERE r.city_rank <= 5
ORDER BY city_rank, wthr_date
"""

HOTELS_PER_CITY_SQL = r"""
SELECT trim(city, ' ') AS city, count(DISTINCT nullif(trim(id, ' '), '')) AS hotels
FROM hotel_weather_raw GROUP BY 1
"""

_RAW_TIE_BREAK = (
    "received_at, id NULLS FIRST, name NULLS FIRST, address NULLS FIRST, city NULLS FIRST, country NULLS FIRST, "
    '"geoHash" NULLS FIRST, wthr_date NULLS FIRST, avg_tmpr_c NULLS FIRST, avg_tmpr_f NULLS FIRST, precip_mm NULLS FIRST'
)

SILVER_REJECTS_SQL = f"""
WITH tagged AS (
  SELECT *,
    trim(id, ' ') AS k_id,
    CASE WHEN regexp_full_match(trim(wthr_date, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(trim(wthr_date, ' '), '%Y-%m-%d')::DATE END AS k_date,
    nullif(trim(name, ' '), '') IS NOT NULL AND nullif(trim(address, ' '), '') IS NOT NULL
      AND trim(city, ' ') IS NOT NULL AND trim(country, ' ') IS NOT NULL AS filled
  FROM hotel_weather_raw
), judged AS (
  SELECT *, k_id IS NOT NULL AND k_date IS NOT NULL AND filled AS complete FROM tagged
), ranked AS (
  SELECT *, CASE WHEN complete THEN row_number() OVER (PARTITION BY complete, k_id, k_date ORDER BY {_RAW_TIE_BREAK}) END AS rn
  FROM judged
)
SELECT id, name, address, city, country, "geoHash", wthr_date, avg_tmpr_c, avg_tmpr_f, received_at,
       CASE WHEN complete THEN 'duplicate' ELSE 'incomplete' END AS reason
FROM ranked WHERE NOT complete OR rn > 1
"""

LATE_CORRECTIONS_SQL = f"""
WITH tagged AS (
  SELECT *,
    trim(id, ' ') AS k_id,
    CASE WHEN regexp_full_match(trim(wthr_date, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(trim(wthr_date, ' '), '%Y-%m-%d')::DATE END AS k_date,
    nullif(trim(name, ' '), '') IS NOT NULL AND nullif(trim(address, ' '), '') IS NOT NULL
      AND trim(city, ' ') IS NOT NULL AND trim(country, ' ') IS NOT NULL AS filled
  FROM hotel_weather_raw
), complete AS (
  SELECT * FROM tagged WHERE k_id IS NOT NULL AND k_date IS NOT NULL AND filled
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k_id, k_date ORDER BY {_RAW_TIE_BREAK}) AS rn FROM complete
)
SELECT l.k_id AS id, l.k_date AS wthr_date, w.received_at AS kept_received_at, w.avg_tmpr_c AS kept_avg_tmpr_c,
       l.received_at AS late_received_at, l.avg_tmpr_c AS late_avg_tmpr_c,
       (epoch_us(l.received_at) - epoch_us(w.received_at)) / 1000000.0 AS delay_seconds
FROM complete l JOIN ranked w ON w.rn = 1 AND l.k_id = w.k_id AND l.k_date = w.k_date
WHERE l.received_at > w.received_at
  AND NOT (l.avg_tmpr_c IS NOT DISTINCT FROM w.avg_tmpr_c AND l.avg_tmpr_f IS NOT DISTINCT FROM w.avg_tmpr_f)
"""

STREAM_DEDUP_SQL = f"""
SELECT id, name, address, city, country, "geoHash", wthr_date, avg_tmpr_c, avg_tmpr_f, precip_mm, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY id, wthr_date ORDER BY {_RAW_TIE_BREAK}) AS rn FROM hotel_weather_raw)
WHERE rn = 1
"""

HOTEL_CITY_WEATHER_JOIN_SQL = f"""
WITH silver AS ({SILVER_SQL}),
hotels AS (SELECT DISTINCT id, city FROM silver),
weather AS (SELECT city, wthr_date, avg(avg_tmpr_c) AS city_avg_tmpr_c FROM silver GROUP BY city, wthr_date)
SELECT h.city, h.id, w.wthr_date, w.city_avg_tmpr_c FROM hotels h JOIN weather w ON h.city = w.city
"""

CITY_WEATHER_DAY_NUMBERS_SQL = f"""
WITH silver AS ({SILVER_SQL}),
weather AS (SELECT city, wthr_date, avg(avg_tmpr_c) AS avg_tmpr_c FROM silver GROUP BY city, wthr_date)
SELECT city, wthr_date, avg_tmpr_c, CAST(row_number() OVER (PARTITION BY city ORDER BY wthr_date) AS INTEGER) AS rank
FROM weather
"""
