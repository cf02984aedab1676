"""Streaming: the streams equal the batch plans, across restarts and batch boundaries."""

import base64
import contextlib
import glob
import io
import os
import subprocess
import sys
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from strata.plans.hotel_weather import  gold_metrics, silver_batch
from strata.sources.tables import read_table
from tests.compare import norm


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def raw(spark, small):
    return read_table(spark, small, "hotel_weather_raw")


def land_in_parts(raw, folder, parts=3):
    """Write the raw reports as several files, cut by arrival time, in arrival order."""
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    cuts = raw.select(micros.alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + [int(c) for c in cuts] + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros >= lo)
        if hi is not None:
            cond = cond & (micros < hi)
        raw.filter(cond).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _rows(df, cols):
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def _landing(spark, raw, scratch, n=2):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for part in range(n):
        raw.where(F.pmod(F.hash("id", "received_at"), F.lit(n)) == part).coalesce(1).write.parquet(os.path.join(scratch, f"part{part}"))
        (file,) = [f for f in os.listdir(os.path.join(scratch, f"part{part}")) if f.endswith(".parquet")]
        os.rename(os.path.join(scratch, f"part{part}", file), os.path.join(landing, f"{part}.parquet"))
    return landing


def test_the_key_is_in_no_event_log(scratch):
    """A session of its own, since the event log is set when a session starts."""
    code = f"""
import os
from pyspark.sql import SparkSession, functions as F
from strata.functions.pii import decrypt_columns, encrypt_columns
conf = {{"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.compress": "false", "spark.eventLog.dir": {scratch!r}}}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
key = bytes(range(40, 72))
df = encrypt_columns(spark.range(9).select(F.col("id").cast("string").alias("name")), ["name"], key)
assert decrypt_columns(df, ["name"], key).where("decrypt_failed").count() == 0
df.write.format("noop").mode("overwrite").save()
spark.stop()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, env=os.environ | {"PYTHONPATH": root}, timeout=300)
    text = "".join(open(os.path.join(folder, f), errors="replace").read() for folder, _, files in os.walk(scratch) for f in files)
    key = bytes(range(40, 72))
    assert "aesEncrypt" in text or "aes_encrypt" in text.lower()
    assert key.hex() not in text.lower() and base64.b64encode(key).decode() not in text and key.decode() not in text
