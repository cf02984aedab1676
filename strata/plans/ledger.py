"""Wallet ledger: replay deposits and withdrawals per user under the account rules.

Rules, applied per user in log order from an opening balance of 0:

* a deposit is accepted when its amount is > 0 and adds it;
* a withdrawal is rejected when its amount exceeds the current balance, otherwise
  accepted and subtracted (withdrawing exactly the balance is accepted, and a
  negative withdrawal raises the balance);
* a NULL amount is rejected; rejected rows change nothing.

A rejection depends on earlier rejections, so a running sum cannot express the
balance.  It bounds it, though: a rejection leaves a balance higher than an accepted
withdrawal would, and no balance is ever negative.  So a balance is at least the running
sum of all amounts since any earlier row.

The log is cut into ranges of log ids, and each user's rows in a range into chunks.  A chunk
is summarised by its net change and by the smallest opening balance at which none of its
withdrawals fails.  If the bound reaches that, the chunk needs no replay: its rows take
running sums, in as many tasks as there are ranges.  Only the chunks that may open below it
are replayed row by row, per user and in order, and each other chunk is one step between
them.  That pass streams through sorted rows and holds one balance, so its memory is bounded
however many rows a user has.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.documents import APP_LOG_FIELDS_SQL, parse_app_logs
from strata.session import materialize
from strata.sources.tables import read_table

# Functions of this module run in Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of one user that are summarised together.
CHUNK_ROWS = 512
MONEY = "decimal(28,2)"
STEPS = f"user string, chunk long, log_id long, action string, amount {MONEY}"


def _balances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each row the balance before it.  Rows come by user and in order; those of the
    action ``chunk`` change the balance by their amount."""
    user, balance = None, Decimal(0)
    for batch in batches:
        before = []
        for u, action, amount in zip(batch["user"], batch["action"], batch["amount"]):
            if u != user:
                user, balance = u, Decimal(0)
            before.append(balance)
            if amount is None:
                continue
            if action == "withdraw":
                balance -= amount if amount <= balance else 0
            elif action == "chunk" or amount > 0:
                balance += amount
        yield batch.assign(balance_before=before)


def ledger_events(fields: DataFrame) -> DataFrame:
    """The rows that count: valid, with a user, action deposit or withdraw."""
    return fields.filter(
        F.col("valid") & F.col("user").isNotNull() & F.col("action").isin("deposit", "withdraw")
    ).select("log_id", "user", "action", "amount")


def summarise_chunks(events: DataFrame, partitions: int | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Events with their chunk (the log id that it begins with), the sum of its changes before
    the row if no withdrawal fails, and whether that is certain."""
    ranged = materialize(events).repartitionByRange(*([partitions] if partitions else []), "log_id")
    placed = materialize(ranged.withColumn("range", F.spark_partition_id()))
    amount = F.coalesce("amount", F.lit(0)).cast(MONEY)
    change = F.when(F.col("action") == "withdraw", -amount).otherwise(F.greatest(amount, F.lit(0))).cast(MONEY)
    in_range = Window.partitionBy("user", "range").orderBy("log_id")
    numbered = placed.withColumns({"change": change, "part": F.floor((F.row_number().over(in_range) - 1) / chunk_rows)})
    in_chunk = Window.partitionBy("user", "range", "part").orderBy("log_id")
    earlier = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    rows = materialize(numbered.select(
        *events.columns, "change", F.first("log_id").over(in_chunk).alias("chunk"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).cast(MONEY).alias("moved")))

    needed = F.max(F.when(F.col("action") == "withdraw", F.col("amount") - F.col("moved")))
    chunks = rows.groupBy("user", "chunk").agg(
        F.sum("change").alias("net"), needed.alias("needed"), F.min(F.col("moved") + F.col("change")).alias("lowest"))
    before = Window.partitionBy("user").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    opened = chunks.withColumn("opening_sum", F.coalesce(F.sum("net").over(before), F.lit(0)))
    lowest = F.least(F.min(F.col("opening_sum") + F.col("lowest")).over(before), F.lit(0))
    certain = F.coalesce(F.col("needed") <= F.col("opening_sum") - lowest, F.col("needed").isNull())
    chunks = opened.select(F.col("user").alias("of_user"), F.col("chunk").alias("of_chunk"), "net", certain.alias("certain"))
    return rows.join(chunks, (F.col("user") == F.col("of_user")) & (F.col("chunk") == F.col("of_chunk"))).drop("of_user", "of_chunk")


def replay_ledger(events: DataFrame, partitions: int | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every counted row with the balance before and after it and its decision."""
    rows = materialize(summarise_chunks(events, partitions, chunk_rows))
    steps = rows.where("not certain").select("user", "chunk", "log_id", "action", F.col("amount").cast(MONEY)).unionByName(
        rows.where("certain and log_id = chunk").select("user", "chunk", "log_id", F.lit("chunk").alias("action"), F.col("net").cast(MONEY).alias("amount")))
    ordered = steps.repartition(*([partitions] if partitions else []), "user").sortWithinPartitions("user", "log_id")
    walked = materialize(ordered.mapInPandas(_balances, f"{STEPS}, balance_before {MONEY}"))

    replayed = walked.where("action != 'chunk'").select(*events.columns, "balance_before")
    openings = walked.where("action = 'chunk'").select(F.col("chunk").alias("of_chunk"), F.col("user").alias("of_user"), "balance_before")
    summed = rows.where("certain").join(openings, (F.col("user") == F.col("of_user")) & (F.col("chunk") == F.col("of_chunk")))
    summed = summed.select(*events.columns, (F.col("balance_before") + F.col("moved")).alias("balance_before"))

    amount, before = F.col("amount"), F.col("balance_before").cast(MONEY)
    withdrawal = F.col("action") == "withdraw"
    status = F.when(amount.isNull() | ~withdrawal & (amount <= 0), "invalid_amount").when(
        withdrawal & (amount > before), "insufficient_funds").otherwise("ok")
    after = F.when(F.col("status") != "ok", before).when(withdrawal, before - amount).otherwise(before + amount)
    return replayed.unionByName(summed).withColumn("status", status).select(
        "log_id", "user", "action", amount.cast("decimal(18,2)").alias("amount"), before.alias("balance_before"),
        after.cast(MONEY).alias("balance_after"), (F.col("status") == "ok").alias("accepted"), "status")


def closing_balances(replayed: DataFrame) -> DataFrame:
    return replayed.groupBy("user").agg(
        F.max_by("balance_after", "log_id").cast("decimal(28,2)").alias("closing_balance"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def withdrawal_checks(replayed: DataFrame) -> DataFrame:
    """Each counted withdrawal with the balance at that moment; nothing is debited here."""
    w = replayed.filter(F.col("action") == "withdraw")
    status = (
        F.when(F.col("amount").isNull(), "invalid_amount")
        .when(F.col("amount") > F.col("balance_before"), "insufficient_funds")
        .otherwise("ok")
    )
    return w.select("log_id", "user", "amount", "balance_before", status.alias("status"))


def wallet_ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ledger_events(parse_app_logs(read_table(spark, data_dir, "app_logs")))
    return closing_balances(replay_ledger(events))


def withdrawal_funds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ledger_events(parse_app_logs(read_table(spark, data_dir, "app_logs")))
    return withdrawal_checks(replay_ledger(events))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LEDGER_WALK_SQL = f"""
WITH RECURSIVE fields AS ({APP_LOG_FIELDS_SQL}),
seq AS (
  SELECT log_id, "user", action, amount, row_number() OVER (PARTITION BY "user" ORDER BY log_id) AS n
  FROM fields WHERE valid AND "user" IS NOT NULL AND action IN ('deposit', 'withdraw')
),
walk AS (
  SELECT log_id, "user", action, amount, n, before, ok,
         CASE WHEN ok AND action = 'deposit' THEN before + amount WHEN ok THEN before - amount ELSE before END AS after
  FROM (
    SELECT *, CAST(0 AS DECIMAL(28,2)) AS before,
           CASE WHEN amount IS NULL THEN false WHEN action = 'deposit' THEN amount > 0 ELSE amount <= 0 END AS ok
    FROM seq WHERE n = 1)
  UNION ALL
  SELECT log_id, "user", action, amount, n, before, ok,
         CASE WHEN ok AND action = 'deposit' THEN before + amount WHEN ok THEN before - amount ELSE before END AS after
  FROM (
    SELECT s.log_id, s."user", s.action, s.amount, s.n, w.after AS before,
           CASE WHEN s.amount IS NULL THEN false WHEN s.action = 'deposit' THEN s.amount > 0
                ELSE s.amount <= w.after END AS ok
    FROM seq s JOIN walk w ON s."user" = w."user" AND s.n = w.n + 1)
)
"""

WALLET_LEDGER_BALANCES_SQL = LEDGER_WALK_SQL + """
SELECT "user", CAST(arg_max(after, n) AS DECIMAL(28,2)) AS closing_balance,
       count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS rejected
FROM walk GROUP BY "user"
"""

WITHDRAWAL_FUNDS_CHECK_SQL = LEDGER_WALK_SQL + """
SELECT log_id, "user", amount, CAST(before AS DECIMAL(28,2)) AS balance_before,
       CASE WHEN amount IS NULL THEN 'invalid_amount' WHEN amount > before THEN 'insufficient_funds' ELSE 'ok' END AS status
FROM walk WHERE action = 'withdraw'
"""
