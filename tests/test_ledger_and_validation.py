"""Ledger replay and age validation against straightforward Python versions."""

import json
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from strata.plans.ledger import closing_balances, replay_ledger, wallet_ledger_balances, withdrawal_funds_check
from strata.plans.validation import customer_age_validation, validate_positive_int


def _python_ledger(data_dir):
    rows = []
    for r in pq.read_table(f"{data_dir}/app_logs.parquet").to_pylist():
        try:
            doc = json.loads(r["log_data"]) if r["log_data"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        user, action = doc.get("user"), doc.get("action")
        if not isinstance(user, str) or action not in ("deposit", "withdraw"):
            continue
        amount = doc.get("amount")
        if isinstance(amount, bool) or not isinstance(amount, (int, float, str)):
            amount = None
        elif isinstance(amount, str):
            amount = Decimal(amount) if amount.replace(".", "", 1).lstrip("+-").isdigit() else None
        if amount is not None:
            amount = Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        rows.append((r["log_id"], user, action, amount))
    balances, acc, rej, checks = defaultdict(Decimal), defaultdict(int), defaultdict(int), {}
    for log_id, user, action, amount in sorted(rows):
        b = balances[user]
        if action == "withdraw":
            status = "invalid_amount" if amount is None else ("insufficient_funds" if amount > b else "ok")
            checks[log_id] = (user, amount, b, status)
        ok = amount is not None and (amount > 0 if action == "deposit" else amount <= b)
        if ok:
            balances[user] = b + amount if action == "deposit" else b - amount
            acc[user] += 1
        else:
            rej[user] += 1
    users = set(acc) | set(rej)
    return {u: (balances[u], acc[u], rej[u]) for u in users}, checks


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_matches_python_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want_bal, want_checks = _python_ledger(data_dir)
    got = {r["user"]: (r["closing_balance"], r["accepted"], r["rejected"]) for r in wallet_ledger_balances(spark, data_dir).collect()}
    assert got == want_bal
    got_checks = {r["log_id"]: (r["user"], r["amount"], r["balance_before"], r["status"])
                  for r in withdrawal_funds_check(spark, data_dir).collect()}
    assert got_checks == want_checks


def test_ledger_rules_on_small_history(spark):
    # Made-up account history for the test.
    rows = [
        (1, "a", "deposit", Decimal("100.00")),
        (2, "a", "withdraw", Decimal("150.00")),   # rejected: more than the balance
        (3, "a", "withdraw", Decimal("100.00")),   # accepted: exactly the balance
        (4, "a", "deposit", Decimal("0.00")),      # rejected: not positive
        (5, "a", "withdraw", Decimal("-20.00")),   # accepted: raises the balance
        (6, "a", "withdraw", None),                # rejected: no amount
        (7, "b", "deposit", Decimal("5.00")),
    ]
    events = spark.createDataFrame(rows, "log_id long, user string, action string, amount decimal(18,2)")
    got = {r["user"]: tuple(r)[1:] for r in closing_balances(replay_ledger(events, partitions=3)).collect()}
    assert got == {"a": (Decimal("20.00"), 3, 3), "b": (Decimal("5.00"), 1, 0)}


@pytest.mark.parametrize("chunk_rows", [1, 3, 40])
def test_chunks_do_not_change_the_replay(spark, chunk_rows):
    # Made-up account histories for the test: some often lack funds, some never do.
    draw, rows = random.Random(chunk_rows), []
    for log_id in range(900):
        user = draw.choice(["poor", "rich", "rich", "steady"])
        amount = Decimal(draw.randrange(-500, 20_000 if user == "poor" else 9_000)) / 100 if draw.random() < 0.95 else None
        deposit = draw.random() < {"poor": 0.4, "rich": 0.8, "steady": 0.55}[user]
        rows.append((log_id, user, "deposit" if deposit else "withdraw", amount))
    balances, want = defaultdict(Decimal), []
    for log_id, user, action, amount in rows:
        before = balances[user]
        ok = amount is not None and (amount > 0 if action == "deposit" else amount <= before)
        balances[user] += 0 if not ok else amount if action == "deposit" else -amount
        want.append((log_id, before, balances[user], ok))
    events = spark.createDataFrame(rows, "log_id long, user string, action string, amount decimal(18,2)")
    replayed = replay_ledger(events, partitions=5, chunk_rows=chunk_rows)
    assert sorted(tuple(r) for r in replayed.select("log_id", "balance_before", "balance_after", "accepted").collect()) == want


def _python_age(text):
    if text is None:
        return None, "not_integer"
    t = text.strip()
    body = t[1:] if t[:1] in "+-" else t
    parts = body.split("_")
    if not body or any(not p or not all(ch.isdecimal() for ch in p) for p in parts):
        return None, "not_integer"
    value = int(t)
    if not -(2**63) <= value <= 2**63 - 1:
        return None, "out_of_range"
    if value <= 0:
        return None, "not_positive"
    return value, "accepted"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_age_validation_matches_python_int(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {r["customer_id"]: (r["age"],) + _python_age(r["age"]) for r in pq.read_table(f"{data_dir}/customers.parquet").to_pylist()}
    got = {r["customer_id"]: (r["age"], r["age_value"], r["status"]) for r in customer_age_validation(spark, data_dir).collect()}
    assert got == want


def test_age_edge_values(spark):
    # Made-up typed ages for the test.
    ages = [" 34 ", "7.0", "1_0", "1__0", "-3", "0", "+41", "abc", "٤٢", "1e2", "", None,
            "99999999999999999999", "9223372036854775807", "-9223372036854775809", "4 2"]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "row_id long, age string")
    got = [(r["age_value"], r["status"]) for r in validate_positive_int(df, "age").orderBy("row_id").collect()]
    assert got == [_python_age(a) for a in ages]
