"""JSON and XML extraction against brute-force Python parsers, plus odd documents."""

import json
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from strata.plans.documents import app_log_fields_from_dir, order_xml_items_from_dir, parse_app_logs, parse_order_xml, purchase_log_items


def _expected_fields(log_id, text):
    none = (log_id, False, None, None, None, None, None, None)
    if text is None:
        return none
    try:
        doc = json.loads(text)
    except ValueError:
        return none
    if not isinstance(doc, dict):
        return none

    def s(k):
        v = doc.get(k)
        return v if isinstance(v, str) else None

    amount = doc.get("amount")
    if isinstance(amount, bool):
        amount = None
    elif isinstance(amount, (int, float)):
        amount = Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    elif isinstance(amount, str) and amount.replace(".", "", 1).lstrip("+-").isdigit() and not amount.endswith("."):
        amount = Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
    else:
        amount = None
    items = doc.get("items")
    return (log_id, True, s("user"), s("action"), s("device"), s("time"), amount,
            len(items) if isinstance(items, list) else None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_app_log_fields_match_python_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(f"{data_dir}/app_logs.parquet").to_pylist()
    want = sorted(_expected_fields(r["log_id"], r["log_data"]) for r in table)
    got = sorted(tuple(r) for r in app_log_fields_from_dir(spark, data_dir).collect())
    assert got == want


def test_app_log_edge_documents(spark):
    # Made-up log documents for the test: odd shapes and repeated keys.
    docs = [
        (1, '{"user": "a", "action": "x", "action": "y"}'),
        (2, "[]"),
        (3, "null"),
        (4, '"login"'),
        (5, "{}"),
        (6, '{"user": "b", "amount": "12.50", "items": []}'),
        (7, '{"user": 5, "amount": "1e2"}'),
        (8, '{"user": "\\u00e9t\\u00e9", "amount": -3}'),
        (9, '{"user": "c"'),
        (10, None),
    ]
    df = spark.createDataFrame(docs, "log_id long, log_data string")
    got = {r["log_id"]: r for r in parse_app_logs(df).collect()}
    assert got[1]["action"] == "y"
    assert [got[i]["valid"] for i in (2, 3, 4, 9, 10)] == [False] * 5
    assert got[5]["valid"] and got[5]["user"] is None
    assert got[6]["amount"] == Decimal("12.50") and got[6]["item_count"] == 0
    assert got[7]["user"] is None and got[7]["amount"] is None
    assert got[8]["user"] == "été" and got[8]["amount"] == Decimal("-3.00")


def _expected_items(doc_id, text):
    bad = [(doc_id, False, None, None, None, None)]
    if text is None:
        return bad
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return bad
    if root.tag != "order":
        return bad
    cust = root.find("customer")
    customer = cust.text.strip() if cust is not None and cust.text is not None else None
    items_el = root.find("items")
    items = items_el.findall("item") if items_el is not None else []
    if not items:
        return [(doc_id, True, customer, None, None, None)]
    out = []
    for i, it in enumerate(items, 1):
        p = it.get("price")
        price = None
        if p is not None:
            t = p
            if t.replace(".", "", 1).isdigit() and not t.startswith(".") and not t.endswith("."):
                price = Decimal(t).quantize(Decimal("0.01"))
        out.append((doc_id, True, customer, i, (it.text or "").strip() if it.text is not None else None, price))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_xml_items_match_python_xml(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(f"{data_dir}/orders_xml.parquet").to_pylist()
    want = sorted((r for t in table for r in _expected_items(t["id"], t["order_data"])), key=repr)
    got = sorted((tuple(r) for r in order_xml_items_from_dir(spark, data_dir).collect()), key=repr)
    assert got == want


def test_order_xml_edge_documents(spark):
    # Made-up order documents for the test.
    docs = [
        (1, '<order><customer>A &amp; B</customer><items><item price="12,50">X</item><item>Y</item></items></order>'),
        (2, "<order><customer>C</customer></order>"),
        (3, "<order><customer>C</customer>"),
        (4, "<invoice><customer>D</customer></invoice>"),
        (5, None),
    ]
    rows = parse_order_xml(spark.createDataFrame(docs, "id long, order_data string")).orderBy("id", "item_pos").collect()
    assert [tuple(r) for r in rows] == [
        (1, True, "A & B", 1, "X", None),
        (1, True, "A & B", 2, "Y", None),
        (2, True, "C", None, None, None),
        (3, False, None, None, None, None),
        (4, False, None, None, None, None),
        (5, False, None, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_action_counts_match_python(spark, request, folder):
    from strata.plans.documents import app_log_action_counts_from_dir

    data_dir = request.getfixturevalue(folder)
    fields = [_expected_fields(r["log_id"], r["log_data"]) for r in pq.read_table(f"{data_dir}/app_logs.parquet").to_pylist()]
    want = {}
    for _, valid, user, action, _, _, amount, _ in fields:
        if not valid:
            continue
        events, users, total = want.get(action, (0, set(), None))
        if user is not None:
            users = users | {user}
        if amount is not None:
            total = amount if total is None else total + amount
        want[action] = (events + 1, users, total)
    want = {a: (e, len(u), t) for a, (e, u, t) in want.items()}
    got = {r["action"]: (r["events"], r["users"], r["amount_total"]) for r in app_log_action_counts_from_dir(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_xml_totals_match_python(spark, request, folder):
    from strata.plans.documents import order_xml_totals_from_dir

    data_dir = request.getfixturevalue(folder)
    want = {}
    for t in pq.read_table(f"{data_dir}/orders_xml.parquet").to_pylist():
        items = _expected_items(t["id"], t["order_data"])
        if not items[0][1]:
            continue
        real = [i for i in items if i[3] is not None]
        prices = [i[5] for i in real if i[5] is not None]
        want[t["id"]] = (items[0][2], len(real), len(prices), sum(prices, Decimal("0")))
    got = {r["id"]: (r["customer"], r["item_count"], r["priced_items"], r["total"])
           for r in order_xml_totals_from_dir(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("text, valid", [
    ('{"user":"a"}', True), (' {"user":"a"}\n', True), ('{"user":"a"} xyz', False), ('{"user":"a"}{"user":"b"}', False),
    ('{"user":"a"},{"user":"b"}', False), ('{"user":"a"}]', False), ('{"user":"a"}}', False), ('{"user":"a"}] }', False), ('{"user":"a"},null', False),
    ('{"user":"a","items":[1]}', True), ('{"user":"a","items":[1]} x', False), ("[]", False), ("", False),
])
def test_only_one_complete_json_object_is_valid(spark, text, valid):  # texts made up for this test
    row = parse_app_logs(spark.createDataFrame([(1, text)], "log_id long, log_data string")).first()
    assert row["valid"] == valid and (row["user"] == "a") == valid


def test_a_price_is_digits_only(spark):  # prices made up for this test
    order = "<order><items>" + "".join(f'<item price="{p}">x</item>' for p in (" 12.50 ", "12.50", "12,50", "+1", "")) + "</items></order>"
    rows = parse_order_xml(spark.createDataFrame([(1, order)], "id long, order_data string")).orderBy("item_pos").collect()
    assert [r["price"] for r in rows] == [None, Decimal("12.50"), None, None, None]


@pytest.mark.parametrize("text, names", [
    ("<!-- new --><order><items><item>a</item></items></order>", ["a"]),
    ('<?xml version="1.0"?>\n<!DOCTYPE order>\n<order><items><item>a</item></items></order>\n<!-- end -->\n', ["a"]),
    ("<order><items><item>a</item></items><items/><items><item>b</item><item>c</item></items></order>", ["a", "b", "c"]),
    ("<order/>", [None]), ("<order><items><item>a</item></items></order> text", None), ("<order></order><order></order>", None),
    ("<order/><other/>", None), ("<other><order/></other>", None), ("<order><items></order>", None), ("<orders/>", None),
])
def test_only_one_order_element_is_valid(spark, text, names):  # texts made up for this test
    rows = parse_order_xml(spark.createDataFrame([(1, text)], "id long, order_data string")).collect()
    assert [r["valid"] for r in rows] == [names is not None] * len(names or [1])
    assert [r["item_name"] for r in rows] == (names or [None])


def test_items_that_are_not_whole_numbers_keep_their_rows(spark):
    # Log documents made up for this test.
    listed = '[1, 2.0, 2.5, 3e2, "4", null, {"a": 1}, [5], 9223372036854775807, 9223372036854775808, 1e30, -6, 1, true]'
    rows = [(1, '{"user": "a", "action": "view", "items": ' + listed + "}"), (2, '{"items": [9], "items": [7, 8]}'), (3, '{"items": []}'),
            (4, '{"items": {"a": 1}}'), (5, '{"items": 3}'), (6, "[[1]]"), (7, None)]
    items = purchase_log_items(spark.createDataFrame(rows, "log_id long, log_data string")).orderBy("log_id", "item_pos").collect()
    assert [r["item_id"] for r in items if r["log_id"] == 1] == [
        1, 2, None, 300, None, None, None, None, 2**63 - 1, None, None, -6, 1, None]
    assert [tuple(r) for r in items if r["log_id"] != 1] == [(2, None, None, 1, 7), (2, None, None, 2, 8)]
