"""JSON application logs and XML order documents: validate and extract.

JSON is parsed into Spark's ``VARIANT`` type with ``try_parse_json`` (malformed text
gives NULL instead of an error; a repeated key keeps its last value when
``spark.sql.variant.allowDuplicateKeys`` is on, see ``strata.session``).  XML is
parsed with ``from_xml`` in permissive mode, whose corrupt-record field marks
documents that are not well-formed.  Both run inside the JVM, per row, with no
Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize
from strata.sources.tables import read_table

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _string_field(v: Column, key: str) -> Column:
    sub = _field(v, key)
    return F.when(_type_of(sub) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def _amount(v: Column, key: str = "amount") -> Column:
    sub = _field(v, key)
    kind = _type_of(sub)
    numeric = F.try_variant_get(v, f"$.{key}", "decimal(18,2)")
    text = F.try_variant_get(v, f"$.{key}", "string")
    is_number = kind.startswith("DECIMAL") | kind.isin(*_NUMERIC_TYPES)
    return (
        F.when(is_number, numeric)
        .when((kind == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(18,2)"))
        .cast("decimal(18,2)")
    )


def _whole_document(text: Column) -> Column:
    """The JSON value that is all of ``text``.  The parser stops after the first value, so the
    text must hold up as the only element of an array.  Only a ``]`` in it could close that
    array early; such a text must hold up inside an object too."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"document":'), text, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & (~F.contains(text, F.lit("]")) | named.isNotNull())
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def log_documents(logs: DataFrame) -> DataFrame:
    """``log_id`` and the JSON value ``_v`` of every log row, NULL if its text isn't one.

    A key repeated in one document keeps its last value; the session setting that
    allows this is switched on here, before the plan is built, because parsing
    captures it when the plan is analyzed.
    """
    logs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As the element of a generated array the document is parsed once; otherwise each filter on a
    # field would parse it again.
    return logs.select("log_id", F.explode_outer(F.array(_whole_document(F.col("log_data")))).alias("_v"))


def parse_app_logs(logs: DataFrame) -> DataFrame:
    """One row per log row: validity and the typed fields of its JSON object."""
    parsed = log_documents(logs)
    valid = F.coalesce(_type_of(F.col("_v")).startswith("OBJECT"), F.lit(False))
    v = F.when(valid, F.col("_v"))
    items = _field(v, "items")
    item_count = F.when(
        _type_of(items).startswith("ARRAY"), F.array_size(F.try_variant_get(v, "$.items", "array<variant>"))
    )
    return parsed.select(
        "log_id",
        valid.alias("valid"),
        _string_field(v, "user").alias("user"),
        _string_field(v, "action").alias("action"),
        _string_field(v, "device").alias("device"),
        _string_field(v, "time").alias("time_text"),
        _amount(v).alias("amount"),
        item_count.cast("int").alias("item_count"),
    )


def _whole_number(v: Column) -> Column:
    """A JSON number without a fraction, if 64 bits hold it; else NULL."""
    kind, text, number = _type_of(v), F.try_variant_get(v, "$", "string"), F.try_variant_get(v, "$", "double")
    whole = (number == F.floor(number)) & (number >= -(2.0**63)) & (number < 2.0**63)
    exact = F.when(text.rlike(r"^-?[0-9]+(\.0*)?\z"), F.substring_index(text, ".", 1).try_cast("long"))
    return F.when(kind.isin("DOUBLE", "FLOAT"), F.when(whole, number.try_cast("long"))).when(
        kind.startswith("DECIMAL") | kind.isin(*_NUMERIC_TYPES), exact)


def purchase_log_items(logs: DataFrame) -> DataFrame:
    """One row per element of a document's ``items`` array, with its 1-based position.

    ``item_id`` is NULL for an element that isn't a whole number; its row stays."""
    listed = log_documents(logs).where(_type_of(F.col("_v")).startswith("OBJECT")).select(
        "log_id", _string_field(F.col("_v"), "user").alias("user"), _string_field(F.col("_v"), "action").alias("action"),
        _field(F.col("_v"), "items").alias("_items")).where(_type_of(F.col("_items")).startswith("ARRAY"))
    items = listed.lateralJoin(logs.sparkSession.tvf.variant_explode(F.col("_items").outer()))
    return items.select("log_id", "user", "action", (F.col("pos") + 1).cast("int").alias("item_pos"), _whole_number(F.col("value")).alias("item_id"))


def items_bought_together(items: DataFrame) -> DataFrame:
    """For each pair of items, the purchases with both, with either, and the lift: how much more
    often they meet than they would by chance.  Pairs are formed within each purchase."""
    bought = items.where("action = 'purchase' and item_id is not null")
    baskets = bought.groupBy("log_id").agg(F.array_sort(F.collect_set("item_id")).alias("basket"))
    baskets = materialize(baskets)
    of_item = baskets.select(F.explode("basket").alias("item")).groupBy("item").count()
    firsts = baskets.select("basket", F.posexplode("basket").alias("_pos", "item_a"))
    seconds = firsts.select("item_a", F.explode(F.expr("slice(basket, _pos + 2, size(basket))")).alias("item_b"))
    pairs = seconds.groupBy("item_a", "item_b").agg(F.count("*").alias("purchases_together"))
    for side in ("a", "b"):
        pairs = pairs.join(of_item.select(F.col("item").alias(f"item_{side}"), F.col("count").alias(f"purchases_{side}")), f"item_{side}")
    lift = F.col("purchases_together") * F.lit(float(baskets.count())) / (F.col("purchases_a").cast("double") * F.col("purchases_b"))
    return pairs.select("item_a", "item_b", "purchases_together", "purchases_a", "purchases_b", lift.alias("lift"))


def app_log_action_counts(fields: DataFrame) -> DataFrame:
    """Per action (NULL included): events, distinct users and total amount."""
    return (
        fields.filter("valid")
        .groupBy("action")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user").alias("users"),
            F.sum("amount").cast("decimal(28,2)").alias("amount_total"),
        )
    )


ORDER_XML_SCHEMA = (
    "_VALUE string, order array<struct<customer: string, items: array<struct<item: array<struct<_VALUE: string, "
    "_price: string>>>>>>, _corrupt_record string"
)
#: What may stand before the root element, and after it.
_PROLOG = r"^\s*+(?:<\?xml\s[^>]*+>)?(?:\s++|<!--[\s\S]*?-->|<\?[\s\S]*?\?>|<!DOCTYPE[^>\[]*+(?:\[[^\]]*+\]\s*+)?>)*+"
_EPILOG = r"(?:\s++|<!--(?:[^-]|-(?!->))*+-->|<\?[^>]*+\?>)++\z"
_ONE_ELEMENT = r"^<order(?:\s[^>]*+)?>[\s\S]*</order\s*+>\z|^<order(?:\s[^>]*+)?/>\z"


def parse_order_xml(docs: DataFrame) -> DataFrame:
    """One row per ordered item (or one row for a valid order without items).

    A document is valid when it is well-formed XML with root ``order``.  Invalid and
    NULL documents give one row with ``valid`` false and NULL fields.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}
    # The parser reads one element and ignores what follows, so the root is wrapped in
    # another element, in which a second root or stray text shows.
    root = docs.select("id", F.regexp_replace(F.regexp_replace("order_data", _PROLOG, ""), _EPILOG, "").alias("_root"))
    wrapped = F.concat(F.lit("<document>"), "_root", F.lit("</document>"))
    parsed = root.select("id", "_root", F.from_xml(wrapped, ORDER_XML_SCHEMA, options).alias("_d"))
    valid = F.coalesce(
        F.col("_root").rlike(_ONE_ELEMENT) & F.col("_d._corrupt_record").isNull() & (F.size("_d.order") == 1)
        & (F.trim(F.coalesce("_d._VALUE", F.lit(""))) == ""), F.lit(False))
    with_valid = parsed.select("id", valid.alias("valid"), F.get("_d.order", F.lit(0)).alias("_o"))
    items = F.when(F.col("valid"), F.flatten(F.filter("_o.items.item", lambda listed: listed.isNotNull())))
    exploded = with_valid.select(
        "id", "valid", F.when(F.col("valid"), F.trim(F.col("_o.customer"))).alias("customer_raw"),
        F.posexplode_outer(items).alias("_pos", "_item"),
    )
    price_text = F.col("_item._price")
    price = F.when(price_text.rlike(UNSIGNED_DECIMAL), price_text.try_cast("decimal(12,2)"))
    return exploded.select(
        "id",
        "valid",
        F.regexp_replace(F.col("customer_raw"), r"(?U)^\s+|\s+$", "").alias("customer"),
        F.when(F.col("_item").isNotNull(), F.col("_pos") + 1).cast("int").alias("item_pos"),
        F.regexp_replace(F.col("_item._VALUE"), r"(?U)^\s+|\s+$", "").alias("item_name"),
        price.cast("decimal(12,2)").alias("price"),
    )


def order_xml_totals(items: DataFrame) -> DataFrame:
    """Per valid order: customer, item count, priced items and the exact price total."""
    return (
        items.filter("valid")
        .groupBy("id")
        .agg(
            F.first("customer").alias("customer"),
            F.count("item_pos").cast("int").alias("item_count"),
            F.count("price").cast("int").alias("priced_items"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("total"),
        )
    )


# ---------------------------------------------------------------- registered plans


def app_log_fields_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_app_logs(read_table(spark, data_dir, "app_logs"))


def app_log_action_counts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_log_action_counts(app_log_fields_from_dir(spark, data_dir))


def purchase_log_items_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_log_items(read_table(spark, data_dir, "app_logs"))


def items_bought_together_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_bought_together(purchase_log_items_from_dir(spark, data_dir))


def order_xml_items_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_order_xml(read_table(spark, data_dir, "orders_xml"))


def order_xml_totals_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_xml_totals(order_xml_items_from_dir(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _last(key: str) -> str:
    # The value of the last occurrence of a key: keys and values are listed in
    # document order, so the first match in the reversed lists is the last one.
    return f"list_reverse(vs)[list_position(list_reverse(ks), '{key}')]"


#: The last value of each key of every document.
LOG_VALUES_SQL = f"""docs AS (
  SELECT log_id, TRY_CAST(log_data AS JSON) AS j FROM app_logs
), objs AS (
  SELECT log_id, coalesce(json_type(j) = 'OBJECT', false) AS valid,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS ks,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$.*') END AS vs
  FROM docs
), f AS (
  SELECT log_id, valid, {_last("user")} AS user_v, {_last("action")} AS action_v, {_last("device")} AS device_v,
         {_last("time")} AS time_v, {_last("amount")} AS amount_v, {_last("items")} AS items_v
  FROM objs
)"""

APP_LOG_FIELDS_SQL = f"""
WITH {LOG_VALUES_SQL}
SELECT log_id, valid,
  CASE WHEN json_type(user_v) = 'VARCHAR' THEN json_extract_string(user_v, '$') END AS "user",
  CASE WHEN json_type(action_v) = 'VARCHAR' THEN json_extract_string(action_v, '$') END AS action,
  CASE WHEN json_type(device_v) = 'VARCHAR' THEN json_extract_string(device_v, '$') END AS device,
  CASE WHEN json_type(time_v) = 'VARCHAR' THEN json_extract_string(time_v, '$') END AS time_text,
  CASE WHEN json_type(amount_v) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(amount_v, '$') AS DECIMAL(18,2))
       WHEN json_type(amount_v) = 'VARCHAR' AND regexp_full_match(json_extract_string(amount_v, '$'), '[+-]?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(json_extract_string(amount_v, '$') AS DECIMAL(18,2)) END AS amount,
  CASE WHEN json_type(items_v) = 'ARRAY' THEN CAST(json_array_length(items_v) AS INTEGER) END AS item_count
FROM f
"""

APP_LOG_ACTION_COUNTS_SQL = f"""
WITH fields AS ({APP_LOG_FIELDS_SQL})
SELECT action, count(*) AS events, count(DISTINCT "user") AS users, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM fields WHERE valid GROUP BY action
"""

PURCHASE_LOG_ITEMS_SQL = f"""
WITH {LOG_VALUES_SQL},
listed AS (
  SELECT log_id, CASE WHEN json_type(user_v) = 'VARCHAR' THEN json_extract_string(user_v, '$') END AS "user",
         CASE WHEN json_type(action_v) = 'VARCHAR' THEN json_extract_string(action_v, '$') END AS action,
         json_extract(items_v, '$[*]') AS listed_items
  FROM f WHERE json_type(items_v) = 'ARRAY'
)
SELECT log_id, "user", action, CAST(pos AS INTEGER) AS item_pos,
       CASE WHEN json_type(listed_items[pos]) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(listed_items[pos], '$') AS BIGINT) END AS item_id
FROM listed, unnest(range(1, len(listed_items) + 1)) AS positions(pos)
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS ({PURCHASE_LOG_ITEMS_SQL}),
bought AS (SELECT DISTINCT log_id, item_id FROM items WHERE action = 'purchase' AND item_id IS NOT NULL),
sold AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n FROM bought a JOIN bought b USING (log_id) WHERE a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, pairs.n AS purchases_together, a.n AS purchases_a, b.n AS purchases_b,
       pairs.n * (SELECT count(DISTINCT log_id) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.item_id = item_a JOIN sold b ON b.item_id = item_b
"""
