"""The pipe-delimited text action log: one ``time | user | action`` line per action.

Lines are appended with Spark's text writer (one file per task, so appends from
many runs never collide) and read back with the text reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import strip_whitespace
from strata.plans.documents import parse_app_logs
from strata.sources.tables import read_table

SEPARATOR = " | "
TIME_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def _one_line(value: Column) -> Column:
    """Line breaks as the symbols for them; everything else stands as it is."""
    return F.translate(value, "\n\r", "\u2424\u240d")


def action_lines(fields: DataFrame, run_started: dt.datetime) -> DataFrame:
    """(log_id, line) for valid rows with a user and an action; NULL time -> run start."""
    stamp = F.lit(run_started.strftime(TIME_FORMAT))
    usable = fields.filter(F.col("valid") & F.col("user").isNotNull() & F.col("action").isNotNull())
    line = F.concat_ws(SEPARATOR, F.coalesce(F.col("time_text"), stamp), F.col("user"), F.col("action"))
    return usable.select("log_id", _one_line(line).alias("line"))


def append_action_log(lines: DataFrame, path: str) -> DataFrame:
    lines.select("line").write.mode("append").text(path)
    return lines


def read_action_log(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank lines, stripped, split on the separator into at most three fields."""
    text = spark.read.text(path).select(strip_whitespace(F.col("value")).alias("line"))
    lines = text.filter(F.col("line") != "")
    parts = F.split(F.col("line"), r" \| ", 3)
    return lines.select(
        "line",
        parts.getItem(0).alias("time_text"),
        F.get(parts, F.lit(1)).alias("user"),
        F.get(parts, F.lit(2)).alias("action"),
    )


def summarize_action_log(spark: SparkSession, path: str) -> DataFrame:
    return read_action_log(spark, path).groupBy("user", "action").agg(F.count(F.lit(1)).alias("lines"))


def action_log_append_job(spark: SparkSession, data_dir: str, path: str, run_started: dt.datetime | None = None) -> DataFrame:
    started = run_started or dt.datetime.now()
    lines = action_lines(parse_app_logs(read_table(spark, data_dir, "app_logs")), started)
    return append_action_log(lines, path)
