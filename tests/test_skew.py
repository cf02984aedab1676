"""Hot keys: one value holding a third of the rows must not change any result."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.ordering import global_row_number, rank_by, row_number_within
from strata.plans.hotel_weather import silver_batch
from strata.plans.ledger import closing_balances, replay_ledger, summarise_chunks


def _hot(spark, n=6000):
    # Made-up rows for the test: key 0 holds a third of them.
    return spark.range(n).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        (F.col("id") * 7919 % 1000).cast("decimal(10,2)").alias("v"),
    )


def test_hot_value_in_bucketed_orderings(spark):
    df = _hot(spark)
    got = {r["row_id"]: (r["rn"]) for r in global_row_number(df, [("k", True, True), ("row_id", True, True)], "rn",
                                                                buckets=16).collect()}
    w = Window.orderBy("k", "row_id")
    want = {r["row_id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want
    ranks = {r["row_id"]: r["rank"] for r in rank_by(df, [("k", False, True)]).collect()}
    want_ranks = {r["row_id"]: r["rank"] for r in df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("k")))).collect()}
    assert ranks == want_ranks
    within = {r["row_id"]: r["rn"] for r in row_number_within(df, ["k"], [("v", False, True), ("row_id", True, True)],
                                                              "rn").collect()}
    w2 = Window.partitionBy("k").orderBy(F.desc("v"), "row_id")
    assert within == {r["row_id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(w2)).collect()}


def test_hot_key_first_arrival(spark):
    # Made-up reports for the test: one hotel-day repeated thousands of times.
    rows = [("hot" if i % 3 == 0 else f"{i}", "n", "a", "c", "X", "g", "2024-01-01", float(i), float(i), i)
            for i in range(3000)]
    raw = spark.createDataFrame(rows, "id string, name string, address string, city string, country string, "
                                      "geoHash string, wthr_date string, avg_tmpr_c double, avg_tmpr_f double, t long") \
        .withColumn("received_at", F.timestamp_seconds(F.lit(1_700_000_000) + (3000 - F.col("t"))).cast("timestamp_ntz")) \
        .drop("t")
    silver = silver_batch(raw)
    hot = silver.filter(F.col("id") == "hot").collect()
    assert len(hot) == 1 and hot[0]["avg_tmpr_c"] == 2997.0
    assert silver.count() == 1 + sum(1 for i in range(3000) if i % 3 != 0)


def test_hot_user_ledger(spark):
    # Made-up wallet history for the test: one user writes a third of the rows.
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 == 0 else f"u{i % 40}"
        action = "deposit" if i % 2 == 0 else "withdraw"
        rows.append((i, user, action, Decimal(str((i * 37) % 200)) / 2))
    events = spark.createDataFrame(rows, "log_id long, user string, action string, amount decimal(18,2)")
    chunked = summarise_chunks(events, partitions=4, chunk_rows=20)
    hot = chunked.filter("user = 'hot'").agg(F.count_if("certain"), F.count_if(~F.col("certain")), F.count_distinct("chunk")).first()
    assert hot[0] > hot[1] > 0 and hot[2] >= 50  # most of the hot user's rows need no replay
    got = {r["user"]: (r["closing_balance"], r["accepted"], r["rejected"])
           for r in closing_balances(replay_ledger(events, partitions=4, chunk_rows=20)).collect()}
    balances, acc, rej = {}, {}, {}
    for log_id, user, action, amount in rows:
        b = balances.get(user, Decimal(0))
        ok = amount > 0 if action == "deposit" else amount <= b
        if ok:
            balances[user] = b + amount if action == "deposit" else b - amount
        acc[user] = acc.get(user, 0) + ok
        rej[user] = rej.get(user, 0) + (not ok)
    assert got == {u: (balances.get(u, Decimal(0)), acc[u], rej[u]) for u in acc}
