"""Action-log jobs over a landed data folder, writing to a fresh log folder per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_run_folder
from strata.sources.action_log import action_log_append_job, summarize_action_log


def action_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's action lines to a new log folder; return the lines written."""
    return action_log_append_job(spark, data_dir, new_run_folder(spark, "action_log"))


def action_log_summary(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Write the log over ``runs`` runs, then read it back and count (user, action) lines."""
    path = new_run_folder(spark, "action_log")
    for _ in range(runs):
        action_log_append_job(spark, data_dir, path)
    return summarize_action_log(spark, path)
