"""Visits of the application's users: events of a user without a longer pause between them.

Events are joined into visits day by day first, so that a user with much of the log is spread
over many tasks.  Only the first and last visit of a day can go on in another day; these few are
then joined with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.documents import APP_LOG_FIELDS_SQL, parse_app_logs
from strata.sources.tables import read_table

PAUSE = "30 minutes"
EXACT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def joined_visits(pieces: DataFrame, keys: list[str], pause: str) -> DataFrame:
    """Visits of each key from pieces of visits, numbered by time in ``visit``."""
    in_time = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("session_start") > before + F.expr(f"interval {pause}"), F.lit(True))
    numbered = pieces.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(in_time))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))


def user_sessions(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """``events`` have a ``user``, an ``at`` (timestamp without zone) and an ``action``."""
    columns = ["user", "session_start", "session_end", "events", "purchases"]
    moments = events.groupBy("user", F.col("at").alias("session_start")).agg(
        F.count("*").alias("events"), F.count_if(F.col("action").eqNullSafe("purchase")).alias("purchases"))
    day = F.to_date("session_start").alias("day")
    daily = joined_visits(moments.select("*", F.col("session_start").alias("session_end"), day), ["user", "day"], pause)
    last = F.max("visit").over(Window.partitionBy("user", "day"))
    daily = daily.withColumn("at_edge", (F.col("visit") == 1) | (F.col("visit") == last))
    across = joined_visits(daily.where("at_edge").drop("visit"), ["user"], pause)
    return daily.where("not at_edge").select(*columns).union(across.select(*columns))


def placed_events(logs: DataFrame) -> DataFrame:
    """The valid log documents of a known user that tell date and time."""
    text: Column = F.col("time_text")
    at = F.when(text.rlike(EXACT_TIME), text.try_cast("timestamp_ntz"))
    return parse_app_logs(logs).where("valid and user is not null").select("user", "action", at.alias("at")).where("at is not null")


def app_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_sessions(placed_events(read_table(spark, data_dir, "app_logs")))


APP_USER_SESSIONS_SQL = f"""
WITH placed AS (
  SELECT "user", action, CASE WHEN regexp_full_match(time_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                              THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%S') END AS t
  FROM ({APP_LOG_FIELDS_SQL}) WHERE valid AND "user" IS NOT NULL
), gaps AS (
  SELECT *, coalesce(t > lag(t) OVER (PARTITION BY "user" ORDER BY t) + INTERVAL 30 MINUTE, true) AS starts FROM placed WHERE t IS NOT NULL
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY "user" ORDER BY t RANGE UNBOUNDED PRECEDING) AS n FROM gaps
)
SELECT "user", min(t) AS session_start, max(t) AS session_end, count(*) AS events, count(*) FILTER (action = 'purchase') AS purchases
FROM numbered GROUP BY "user", n
"""
