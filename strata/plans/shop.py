"""Shop analytics over customers, orders, products, payments and store sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import underscore_date
from strata.operators.ordering import rank_by, running_totals
from strata.sources.tables import read_table

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
#: Product categories of the store sales feed, by category_id.
CATEGORIES = {1: "electronics", 2: "clothing", 3: "grocery"}


def standardize_order_date(orders: DataFrame) -> DataFrame:
    """Rename order_dt to order_date and parse it as a strict yyyy_MM_dd date."""
    return orders.withColumn("order_dt", underscore_date(F.col("order_dt"))).withColumnRenamed("order_dt", "order_date")


def customer_orders_left(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers left-joined to their orders, as matched pairs plus order-less customers.

    A left outer join can only split or broadcast its preserved side, but the skew
    is in the orders (one customer may place a large share of them).  The matched
    pairs are an inner join, whose skewed side adaptive execution can split; the
    customers without orders come from an anti join against the distinct ordering
    ids, which partial aggregation shrinks before the shuffle.
    """
    people = customers.select("customer_id", "customer_name")
    matched = orders.select("order_id", "customer_id").join(people, "customer_id")
    ordering = orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    alone = people.join(ordering, "customer_id", "left_anti").withColumn("order_id", F.lit(None).cast("long"))
    return matched.select("customer_id", "customer_name", "order_id").unionByName(
        alone.select("customer_id", "customer_name", "order_id")
    )


def order_customer_product(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose customer and product both exist, with their names (inner joins)."""
    return (
        orders.join(customers, "customer_id")
        .join(products, "product_id")
        .select("order_id", "customer_name", "product_name", "quantity")
    )


def _paid_by_customer(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    return payments.join(orders.select("order_id", "customer_id"), "order_id").join(
        customers.select("customer_id", "customer_name"), "customer_id"
    )


def sales_summary(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer name (namesakes merge)."""
    return (
        _paid_by_customer(payments, orders, customers)
        .groupBy("customer_name")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    )


SALES_SUMMARY_VIEW_SQL = """
SELECT c.customer_name, CAST(SUM(p.amount) AS DECIMAL(20,2)) AS revenue
FROM {payments} p JOIN {orders} o USING (order_id) JOIN {customers} c USING (customer_id)
GROUP BY c.customer_name
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``customer_id NOT IN (SELECT customer_id FROM orders)`` with SQL NULL rules.

    Rather than the null-aware anti join (which broadcasts the whole subquery), two
    facts are computed first by one aggregate over one column: whether the
    subquery has any row and whether it holds a NULL.  Then: empty -> all
    customers; a NULL -> none; otherwise a plain ``left_anti`` join on non-NULL
    ids, planned by size like any join.
    """
    facts = orders.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id").isNull()).alias("nulls")).first()
    out = customers.select("customer_id", "customer_name")
    if facts["n"] == 0:
        return out
    if facts["nulls"] > 0:
        return out.limit(0)
    ids = orders.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return out.filter(F.col("customer_id").isNotNull()).join(ids, "customer_id", "left_anti")


def customers_never_ordered(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order, ignoring orders of unknown customers (``left_anti``)."""
    ids = orders.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return customers.join(ids, "customer_id", "left_anti").select("customer_id", "customer_name", "city")


def _product_names_per_customer(orders: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, product_name, times) with orders pre-aggregated per pair."""
    named = orders.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.groupBy("customer_id", "product_name").agg(F.count(F.lit(1)).alias("times"))


def _expand_sorted(pairs: DataFrame) -> DataFrame:
    """Per customer: the sorted product list with repeats, plus order counts.

    Orders are first counted per (customer, product) pair, so one customer's group
    carries at most one entry per distinct product; the repeats are re-expanded
    from the counts only when the output list is built.
    """
    per_customer = pairs.groupBy("customer_id").agg(
        F.sum("times").alias("order_count"),
        F.sort_array(
            F.collect_list(F.when(F.col("product_name").isNotNull(), F.struct("product_name", "times")))
        ).alias("_named"),
    )
    products = F.flatten(
        F.transform(F.col("_named"), lambda s: F.array_repeat(s["product_name"], s["times"].cast("int")))
    )
    return per_customer.select("customer_id", F.col("order_count").cast("long"), products.alias("products"))


def customer_product_lists(orders: DataFrame, products: DataFrame) -> DataFrame:
    return _expand_sorted(_product_names_per_customer(orders, products))


def repeat_buyers(orders: DataFrame, products: DataFrame, min_orders: int = 2) -> DataFrame:
    lists = customer_product_lists(orders, products)
    return lists.filter(F.col("order_count") >= min_orders).select("customer_id", "products")


def latest_order_per_customer(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's order with the latest date (NULL oldest), ties by larger order_id.

    ``max(struct(has_date, date, order_id, ...))`` is an ordinary aggregate with
    map-side partial aggregation, so a customer with a huge number of orders costs
    one small row per task before the shuffle.
    """
    dated = standardize_order_date(orders)
    latest = dated.groupBy("customer_id").agg(
        F.max(
            F.struct(
                F.col("order_date").isNotNull().alias("has_date"),
                F.col("order_date").alias("order_date"),
                F.col("order_id").alias("order_id"),
                F.col("product_id").alias("product_id"),
            )
        ).alias("_l")
    )
    flat = latest.select("customer_id", "_l.order_id", "_l.product_id", "_l.order_date")
    return flat.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "customer_id", "order_id", "product_name", "order_date"
    )


def order_quantity_frequencies(orders: DataFrame) -> DataFrame:
    """Orders per quantity value (NULL included), most frequent first, ties by first order id."""
    return (
        orders.groupBy("quantity")
        .agg(F.count(F.lit(1)).alias("frequency"), F.min("order_id").alias("first_order_id"))
        .orderBy(F.col("frequency").desc(), F.col("first_order_id").asc())
    )


def customer_revenue_rank(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per paying customer, ranked highest first (ties share a rank, NULL last)."""
    per_customer = (
        _paid_by_customer(payments, orders, customers)
        .groupBy("customer_id", "customer_name")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    )
    ranked = rank_by(per_customer, [("revenue", False, False)], "revenue_rank")
    return ranked.select("customer_id", "customer_name", "revenue", "revenue_rank")


def product_sales_volume(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: orders, units and gross value; orders are aggregated before the join."""
    line_value = F.when(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull(), F.col("quantity") * F.col("unit_price"))
    per_product = orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_value).alias("gross"),
    )
    joined = products.select("product_id", "product_name").join(per_product, "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("gross", F.lit(0)).cast("decimal(20,2)").alias("gross"),
    )


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with no payment (``left_anti`` against the paid order ids)."""
    paid = payments.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    return standardize_order_date(orders).join(paid, "order_id", "left_anti").select("order_id", "customer_id", "order_date")


def amount_due() -> Column:
    """What an order costs; NULL if its quantity or price is unknown."""
    return (F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)")


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount due per order against the exact sum paid; payments are aggregated before the join."""
    per_order = payments.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")
    )
    joined = orders.select("order_id", amount_due().alias("due")).join(per_order, "order_id", "left")
    payments_n = F.coalesce("payments", F.lit(0)).cast("long")
    paid = F.coalesce("paid", F.lit(0)).cast("decimal(20,2)")
    status = (
        F.when(payments_n == 0, "unpaid")
        .when(F.col("due").isNull(), "unknown")
        .when(paid == F.col("due"), "paid")
        .when(paid < F.col("due"), "under")
        .otherwise("over")
    )
    return joined.select("order_id", "due", payments_n.alias("payments"), paid.alias("paid"), status.alias("status"))


def pivot_sum(df: DataFrame, keys: list[str], on: str, labels: dict, value: str, out_type: str = "decimal(20,2)") -> DataFrame:
    """One summed column per label, in a single aggregate (conditional sums).

    ``groupBy().pivot()`` would add a second aggregation; ``sum(CASE WHEN ...)`` keeps
    it to one shuffle with map-side partial sums.  An empty cell is NULL.
    """
    aggs = [F.sum(F.when(F.col(on) == F.lit(k), F.col(value))).cast(out_type).alias(name) for k, name in labels.items()]
    return df.groupBy(*keys).agg(*aggs)


def store_category_pivot(sales: DataFrame) -> DataFrame:
    """Sales per store with one summed column per product category."""
    return pivot_sum(sales, ["store_id"], "category_id", CATEGORIES, "amount")


def store_month_pivot(sales: DataFrame) -> DataFrame:
    """Sales per store with one summed column per calendar month."""
    return pivot_sum(sales, ["store_id"], "sale_month", {i + 1: m for i, m in enumerate(MONTHS)}, "amount")


def payments_running_total(payments: DataFrame) -> DataFrame:
    """Running total of amounts by payment date; equal dates (and all NULL dates) share one total.

    Payments are first summed per date (partial aggregation), the running sums are
    taken over the distinct dates in parallel (``running_totals``), and each payment
    is joined back to its date's total.  The total stays NULL until a non-NULL
    amount has been summed.
    """
    per_date = payments.groupBy("payment_date").agg(
        F.sum("amount").alias("_day_sum"), F.count("amount").alias("_day_n")
    )
    cumulative = running_totals(
        per_date,
        [("payment_date", True, False)],
        {"_cum_sum": F.coalesce(F.col("_day_sum"), F.lit(0)), "_cum_n": F.col("_day_n")},
    )
    totals = cumulative.select(
        F.col("payment_date").alias("_d"),
        F.when(F.col("_cum_n") > 0, F.col("_cum_sum")).cast("decimal(20,2)").alias("running_total"),
    )
    joined = payments.join(totals, payments["payment_date"].eqNullSafe(totals["_d"]))
    return joined.select("payment_id", "payment_date", "amount", "running_total")


# ---------------------------------------------------------------- registered plans


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def order_date_standardize_from_dir(spark, data_dir):
    return standardize_order_date(_t(spark, data_dir, "shop_orders"))


def customer_orders_left_from_dir(spark, data_dir):
    return customer_orders_left(_t(spark, data_dir, "customers"), _t(spark, data_dir, "shop_orders"))


def order_customer_product_from_dir(spark, data_dir):
    return order_customer_product(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "customers"), _t(spark, data_dir, "products"))


def customers_without_orders_from_dir(spark, data_dir):
    return customers_without_orders(_t(spark, data_dir, "customers"), _t(spark, data_dir, "shop_orders"))


def customers_never_ordered_from_dir(spark, data_dir):
    return customers_never_ordered(_t(spark, data_dir, "customers"), _t(spark, data_dir, "shop_orders"))


def customer_product_lists_from_dir(spark, data_dir):
    return customer_product_lists(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "products"))


def repeat_buyers_from_dir(spark, data_dir):
    return repeat_buyers(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "products"))


def latest_order_per_customer_from_dir(spark, data_dir):
    return latest_order_per_customer(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "products"))


def order_quantity_frequencies_from_dir(spark, data_dir):
    return order_quantity_frequencies(_t(spark, data_dir, "shop_orders"))


def customer_revenue_rank_from_dir(spark, data_dir):
    return customer_revenue_rank(_t(spark, data_dir, "payments"), _t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "customers"))


def product_sales_volume_from_dir(spark, data_dir):
    return product_sales_volume(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "products"))


def unpaid_orders_from_dir(spark, data_dir):
    return unpaid_orders(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "payments"))


def order_payment_reconciliation_from_dir(spark, data_dir):
    return order_payment_reconciliation(_t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "payments"))


def payments_running_total_from_dir(spark, data_dir):
    return payments_running_total(_t(spark, data_dir, "payments"))


def store_category_pivot_from_dir(spark, data_dir):
    return store_category_pivot(_t(spark, data_dir, "store_sales"))


def store_month_pivot_from_dir(spark, data_dir):
    return store_month_pivot(_t(spark, data_dir, "store_sales"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ORDER_DATE = (
    "CASE WHEN regexp_full_match(order_dt, '[0-9]{4}_[0-9]{2}_[0-9]{2}') "
    "THEN try_strptime(order_dt, '%Y_%m_%d')::DATE END"
)

ORDER_DATE_STANDARDIZE_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, unit_price, {_ORDER_DATE} AS order_date FROM shop_orders
"""

CUSTOMER_ORDERS_LEFT_SQL = """
SELECT c.customer_id, c.customer_name, o.order_id FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
"""

ORDER_CUSTOMER_PRODUCT_SQL = """
SELECT o.order_id, c.customer_name, p.product_name, o.quantity
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id JOIN products p ON o.product_id = p.product_id
"""

SALES_SUMMARY_SQL = """
SELECT c.customer_name, CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue
FROM payments p JOIN shop_orders o ON p.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_name
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, customer_name FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders)
"""

CUSTOMERS_NEVER_ORDERED_SQL = """
SELECT customer_id, customer_name, city FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""

CUSTOMER_PRODUCT_LISTS_SQL = """
SELECT o.customer_id, count(*) AS order_count,
       coalesce(list_sort(list(p.product_name) FILTER (WHERE p.product_name IS NOT NULL)), []) AS products
FROM shop_orders o LEFT JOIN products p ON o.product_id = p.product_id
GROUP BY o.customer_id
"""

REPEAT_BUYERS_SQL = """
SELECT o.customer_id,
       coalesce(list_sort(list(p.product_name) FILTER (WHERE p.product_name IS NOT NULL)), []) AS products
FROM shop_orders o LEFT JOIN products p ON o.product_id = p.product_id
GROUP BY o.customer_id HAVING count(*) > 1
"""

LATEST_ORDER_PER_CUSTOMER_SQL = f"""
WITH d AS (SELECT *, {_ORDER_DATE} AS order_date FROM shop_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_id DESC) AS rn FROM d)
SELECT r.customer_id, r.order_id, p.product_name, r.order_date
FROM r LEFT JOIN products p ON r.product_id = p.product_id WHERE rn = 1
"""

ORDER_QUANTITY_FREQUENCIES_SQL = """
SELECT quantity, count(*) AS frequency, min(order_id) AS first_order_id FROM shop_orders
GROUP BY quantity ORDER BY frequency DESC, first_order_id
"""

CUSTOMER_REVENUE_RANK_SQL = """
WITH r AS (
  SELECT c.customer_id, c.customer_name, CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue
  FROM payments p JOIN shop_orders o ON p.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name
)
SELECT customer_id, customer_name, revenue, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM r
"""

PRODUCT_SALES_VOLUME_SQL = """
SELECT p.product_id, p.product_name, count(o.order_id) AS order_count,
       CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(o.quantity * o.unit_price), 0) AS DECIMAL(20,2)) AS gross
FROM products p LEFT JOIN shop_orders o ON o.product_id = p.product_id
GROUP BY p.product_id, p.product_name
"""

UNPAID_ORDERS_SQL = f"""
SELECT order_id, customer_id, {_ORDER_DATE} AS order_date FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id)
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT order_id, count(*) AS payments, sum(amount) AS paid FROM payments WHERE order_id IS NOT NULL GROUP BY order_id),
o AS (SELECT order_id, CAST(quantity * unit_price AS DECIMAL(20,2)) AS due FROM shop_orders)
SELECT o.order_id, o.due, coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid,
       CASE WHEN coalesce(p.payments, 0) = 0 THEN 'unpaid' WHEN o.due IS NULL THEN 'unknown'
            WHEN coalesce(p.paid, 0) = o.due THEN 'paid' WHEN coalesce(p.paid, 0) < o.due THEN 'under' ELSE 'over' END AS status
FROM o LEFT JOIN p ON o.order_id = p.order_id
"""

PAYMENTS_RUNNING_TOTAL_SQL = """
SELECT payment_id, payment_date, amount,
       CAST(sum(amount) OVER (ORDER BY payment_date ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS running_total
FROM payments
"""

STORE_CATEGORY_PIVOT_SQL = """
SELECT store_id,
       CAST(sum(amount) FILTER (WHERE category_id = 1) AS DECIMAL(20,2)) AS electronics,
       CAST(sum(amount) FILTER (WHERE category_id = 2) AS DECIMAL(20,2)) AS clothing,
       CAST(sum(amount) FILTER (WHERE category_id = 3) AS DECIMAL(20,2)) AS grocery
FROM store_sales GROUP BY store_id
"""

STORE_MONTH_PIVOT_SQL = "SELECT store_id, " + ", ".join(
    f"CAST(sum(amount) FILTER (WHERE sale_month = {i + 1}) AS DECIMAL(20,2)) AS {m}" for i, m in enumerate(MONTHS)
) + " FROM store_sales GROUP BY store_id"
