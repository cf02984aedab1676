"""Batch cleaning of raw station readings into the silver weather table.

One write does all the work.  The counts the run log needs (rows in, rows out,
leftover NULL and NaN temperatures, NULL dates) are gathered by ``observe`` while
the write runs, so the input is read once and no separate counting action is
needed.  The quality gates then use those metrics, and any failure
is logged and re-raised.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import iso_date
from strata.sources.catalog import run_namespace
from strata.sources.tables import read_table

LOG = logging.getLogger("strata.weather")
DEFAULT_TEMPERATURE = 25.0
SILVER_COLUMNS = ("row_id", "station", "temperature", "event_date", "is_active")


class QualityGateFailed(Exception):
    """A silver quality gate found bad rows."""


def clean_weather(raw: DataFrame, default_temperature: float = DEFAULT_TEMPERATURE) -> DataFrame:
    """Default NULL temperature (NaN stays) and activity, parse dates, drop undated rows."""
    return raw.select(
        "row_id",
        "station",
        F.coalesce(F.col("temperature"), F.lit(default_temperature)).alias("temperature"),
        iso_date(F.col("event_date")).alias("event_date"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
    ).filter(F.col("event_date").isNotNull())


def quality_gates(silver: DataFrame) -> DataFrame:
    """Three gates in one aggregation: non_empty, no_null_temperature, no_null_event_date."""
    stats = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("temperature").isNull()).alias("null_temperature"),
        F.count_if(F.col("event_date").isNull()).alias("null_event_date"),
    )
    gates = stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("non_empty").alias("gate"), F.when(F.col("rows") == 0, 1).otherwise(0).cast("long").alias("bad_rows")),
                F.struct(F.lit("no_null_temperature").alias("gate"), F.col("null_temperature").cast("long").alias("bad_rows")),
                F.struct(F.lit("no_null_event_date").alias("gate"), F.col("null_event_date").cast("long").alias("bad_rows")),
            )
        ).alias("g")
    ).select("g.gate", "g.bad_rows")
    return gates.withColumn("passed", F.col("bad_rows") == 0)


def enforce_gates(gates: DataFrame) -> DataFrame:
    """Report the gates, then raise if any failed (three rows are collected)."""
    rows = gates.collect()
    for r in rows:
        LOG.info("gate %s: bad_rows=%s passed=%s", r["gate"], r["bad_rows"], r["passed"])
    failed = [r["gate"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateFailed(f"quality gates failed: {', '.join(failed)}")
    return gates


def run_weather_batch(raw: DataFrame, target_table: str, may_be_empty: bool = False) -> dict:
    """Clean ``raw`` and overwrite the silver table ``target_table``; return the run's audit record.

    An empty silver table is a failure, unless the input is empty too and ``may_be_empty``."""
    started = time.monotonic()
    try:
        seen = Observation("weather_in")
        kept = Observation("weather_out")
        observed_in = raw.observe(seen, F.count(F.lit(1)).alias("rows_in"))
        cleaned = clean_weather(observed_in).observe(
            kept,
            F.count(F.lit(1)).alias("rows_out"),
            F.count_if(F.col("temperature").isNull()).alias("null_temperature_out"),
            F.count_if(F.isnan("temperature")).alias("nan_temperature_out"),
            F.count_if(F.col("event_date").isNull()).alias("null_event_date_out"),
        )
        cleaned.write.mode("overwrite").format("parquet").saveAsTable(target_table)
        m_in, m_out = seen.get, kept.get
        audit = {
            "rows_in": int(m_in["rows_in"]),
            "rows_out": int(m_out["rows_out"]),
            "rows_dropped": int(m_in["rows_in"]) - int(m_out["rows_out"]),
            "null_temperature_out": int(m_out["null_temperature_out"]),
            "nan_temperature_out": int(m_out["nan_temperature_out"]),
            "empty_input": int(m_in["rows_in"]) == 0,
        }
        if audit["empty_input"]:
            LOG.warning("weather batch: the input is empty")
        problems = []
        if audit["rows_out"] == 0 and not (audit["empty_input"] and may_be_empty):
            problems.append("silver is empty")
        if audit["null_temperature_out"]:
            problems.append("silver has NULL temperatures")
        if int(m_out["null_event_date_out"]):
            problems.append("silver has NULL event dates")
        if problems:
            raise QualityGateFailed("; ".join(problems))
        audit["duration_seconds"] = time.monotonic() - started
        LOG.info("weather batch: %s", audit)
        return audit
    except Exception:
        LOG.exception("weather batch failed after %.3f s", time.monotonic() - started)
        raise


AUDIT_SCHEMA = (
    "rows_in long, rows_out long, rows_dropped long, null_temperature_out long, "
    "nan_temperature_out long, empty_input boolean, duration_seconds double"
)


def _silver_table(spark: SparkSession) -> str:
    return f"{run_namespace(spark, 'weather')}.weather_silver"


def weather_batch_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _silver_table(spark)
    run_weather_batch(read_table(spark, data_dir, "weather_raw"), table)
    return spark.table(table).select(*SILVER_COLUMNS)


def weather_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = run_weather_batch(read_table(spark, data_dir, "weather_raw"), _silver_table(spark), may_be_empty=True)
    return spark.createDataFrame([audit], AUDIT_SCHEMA)


def weather_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _silver_table(spark)
    run_weather_batch(read_table(spark, data_dir, "weather_raw"), table)
    return enforce_gates(quality_gates(spark.table(table)))


def weather_raw_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return read_table(spark, data_dir, "weather_raw").limit(n)


WEATHER_BATCH_CLEAN_SQL = """
SELECT row_id, station, coalesce(temperature, 25.0) AS temperature,
       CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_date, '%Y-%m-%d')::DATE END AS event_date,
       coalesce(is_active, false) AS is_active
FROM weather_raw
WHERE CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_date, '%Y-%m-%d')::DATE END IS NOT NULL
"""

WEATHER_QUALITY_GATES_SQL = f"""
WITH silver AS ({WEATHER_BATCH_CLEAN_SQL})
SELECT gate, bad_rows, bad_rows = 0 AS passed FROM (
  SELECT 'non_empty' AS gate, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END::BIGINT AS bad_rows FROM silver
  UNION ALL SELECT 'no_null_temperature', count(*) FILTER (WHERE temperature IS NULL) FROM silver
  UNION ALL SELECT 'no_null_event_date', count(*) FILTER (WHERE event_date IS NULL) FROM silver)
"""
