"""Counts and sums over orders, channels, products, shipping and coupons.

Every aggregate is expressed with built-in functions, so partial
aggregation runs before each shuffle; grouping keys are low-cardinality
(days, months, channels, methods, products), which keeps the shuffled data
small however many rows feed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import FORM_BRANDS, REFUND_POST_TYPE, REPORT_ATTRIBUTE_KEYS
from orderlens.functions.labels import channel_label, expand_platforms, platform_label
from orderlens.functions.text import digits_to_long, format_sheet_time, month_start, plain_decimal
from orderlens.operators.attributes import pivot_attributes
from orderlens.operators.filters import (brand_prefixes, filter_products, normalize_products,
                                         valid_orders)
from orderlens.operators.joins import IdSet, keep_ids, line_items
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.plans.catalog import product_catalog
from orderlens.plans.reports import channel_report_rows, product_report_rows
from orderlens.sources.tables import ShopTables


def _attribute(meta: DataFrame, key: str, alias: str, entity: str = "post_id") -> DataFrame:
    """One row per entity with the binary-text maximum of one key."""
    return (meta.where(F.col("meta_key") == key).groupBy(entity)
            .agg(F.max("meta_value").alias(alias)))


def channel_daily_orders(tables: ShopTables, start, end) -> DataFrame:
    """Channel report rows per note day and sales channel."""
    rows = channel_report_rows(tables, start, end)
    return (rows.groupBy(F.to_date("date_time").alias("note_day"),
                         channel_label("ord_category").alias("shop_sale"))
            .agg(F.count(F.lit(1)).alias("orders")))


def channel_monthly_revenue(tables: ShopTables, start, end) -> DataFrame:
    """Channel report rows per note month, channel and currency, with revenue
    from totals that are plain decimals and a count of those that are not."""
    rows = channel_report_rows(tables, start, end, extra_keys=(("_order_currency", "currency"),))
    total = plain_decimal("total_order")
    return (rows.groupBy(month_start("date_time").alias("note_month"),
                         channel_label("ord_category").alias("shop_sale"), F.col("currency"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(total).alias("revenue"),
                 F.count_if(total.isNull()).alias("bad_totals")))


def order_status_monthly(posts: DataFrame) -> DataFrame:
    """Order posts per month and status, excluded statuses and NULL included."""
    return (posts.where((F.col("post_type") == "shop_order") & F.col("post_date").isNotNull())
            .groupBy(month_start("post_date").alias("order_month"), "post_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def payment_method_mix(tables: ShopTables, start, end) -> DataFrame:
    """Valid orders per month and payment method (NULL when absent)."""
    orders = valid_orders(tables.posts, start, end).select("id", "post_date")
    method = IdSet.of(orders, "id").aggregate(tables.postmeta, "post_id",
                                              lambda m: _attribute(m, "_payment_method", "payment_method"))
    return (orders.join(method, orders["id"] == method["post_id"], "left")
            .groupBy(month_start("post_date").alias("order_month"), "payment_method")
            .agg(F.count(F.lit(1)).alias("orders")))


def refunds_per_order(tables: ShopTables) -> DataFrame:
    """Orders with refund posts: how many, the refunded amount, and refunds
    whose amount is not a plain decimal."""
    refunds = tables.posts.where(F.col("post_type") == REFUND_POST_TYPE).select("id", "post_parent")
    amount = IdSet.of(refunds, "id").aggregate(tables.postmeta, "post_id",
                                               lambda m: _attribute(m, "_refund_amount", "amount"))
    refunds = refunds.join(amount, refunds["id"] == amount["post_id"], "left") \
        .select("post_parent", plain_decimal("amount").alias("amount"))
    per_order = refunds.groupBy("post_parent").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("amount").alias("refunded"),
        F.count_if(F.col("amount").isNull()).alias("bad_amounts"))
    orders = tables.posts.where(F.col("post_type") == "shop_order").select("id", "post_status")
    orders = orders.join(per_order, orders["id"] == per_order["post_parent"], "inner")
    total = IdSet.of(orders, "id").aggregate(tables.postmeta, "post_id",
                                             lambda m: _attribute(m, "_order_total", "total_order"))
    return (orders.join(total, orders["id"] == total["post_id"], "left")
            .select(F.col("id").alias("order_id"), "post_status", "total_order", "refunds", "refunded",
                    "bad_amounts"))


def orders_per_phone(tables: ShopTables, start, end) -> DataFrame:
    """Billing phones (exact text) used on two or more valid orders of the period."""
    orders = valid_orders(tables.posts, start, end).select("id", "post_date")
    phone = IdSet.of(orders, "id").aggregate(tables.postmeta, "post_id",
                                             lambda m: _attribute(m, "_billing_phone", "phone"))
    return (orders.join(phone, orders["id"] == phone["post_id"], "inner")
            .where(F.col("phone").isNotNull())
            .groupBy("phone").agg(F.count(F.lit(1)).alias("orders"), F.min("post_date").alias("first_order"),
                                  F.max("post_date").alias("last_order"))
            .where(F.col("orders") >= 2))


def item_products(itemmeta: DataFrame) -> DataFrame:
    """Distinct ``(order_item_id, product_id)`` pairs from '_product_id' rows."""
    return (itemmeta.where((F.col("meta_key") == "_product_id") & F.col("meta_value").isNotNull())
            .select("order_item_id", F.col("meta_value").alias("product_id")).distinct())


def item_quantities(itemmeta: DataFrame) -> DataFrame:
    """Each item's quantity: its greatest '_qty' text when all digits, else 0."""
    qty = (itemmeta.where(F.col("meta_key") == "_qty").groupBy("order_item_id")
           .agg(F.max("meta_value").alias("_qty")))
    return qty.select("order_item_id", F.coalesce(digits_to_long("_qty"), F.lit(0)).alias("qty"))


def _valid_line_items(tables: ShopTables, start, end) -> DataFrame:
    orders = valid_orders(tables.posts, start, end).select(F.col("id").alias("order_id"), "post_date")
    items = line_items(tables.order_items).select("order_item_id", "order_id")
    return items.join(orders, "order_id")


def items_with_products(tables: ShopTables, start, end) -> DataFrame:
    items = _valid_line_items(tables, start, end)
    meta = keep_ids(tables.order_itemmeta.where(F.col("meta_key").isin("_product_id", "_qty")),
                    items, "order_item_id", "order_item_id")
    products = item_products(meta)
    qty = item_quantities(meta)
    return (items.join(products, "order_item_id")
            .join(qty, "order_item_id", "left")
            .withColumn("qty", F.coalesce("qty", F.lit(0))))


def daily_product_quantity(tables: ShopTables, start, end) -> DataFrame:
    """Units and orders per order day and product id text.

    Folded per (day, product, order) first, so distinct orders are a plain
    count of the second aggregation and no row is expanded.
    """
    rows = items_with_products(tables, start, end)
    per_order = (rows.groupBy(F.to_date("post_date").alias("order_day"), "product_id", "order_id")
                 .agg(F.sum("qty").alias("qty")))
    return (per_order.groupBy("order_day", "product_id")
            .agg(F.sum("qty").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("orders")))


def product_order_counts(tables: ShopTables, start, end) -> DataFrame:
    """Per product id text: valid orders, line items and units sold.

    Rows are one per (item, product), so a fold per (product, order) counts
    items exactly and the second fold counts orders.
    """
    rows = items_with_products(tables, start, end)
    per_order = rows.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("qty").alias("qty"))
    return (per_order.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("items").cast("bigint").alias("items"),
                 F.sum("qty").cast("bigint").alias("quantity")))


def order_baskets(tables: ShopTables, start, end) -> DataFrame:
    """Distinct ``order_id, post_date, product_id`` on line items of valid orders, ids as stored."""
    items = _valid_line_items(tables, start, end)
    meta = keep_ids(tables.order_itemmeta.where(F.col("meta_key") == "_product_id"),
                    items, "order_item_id", "order_item_id")
    return items.join(item_products(meta), "order_item_id").select("order_id", "post_date", "product_id").distinct()


# Products per salt group when a large basket forms its pairs.
PAIR_SPLIT = 500


def product_pair_orders(tables: ShopTables, start, end, min_orders: int = 20) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` valid orders.

    A pair can only reach ``min_orders`` if both products do, so products
    are first pruned to those in at least ``min_orders`` orders, and orders
    keeping fewer than two of them drop out before pairs are formed.  The
    pairs of one order come from a self-join on the order id, salted so an
    order with very many products is split over several tasks, and partial
    aggregation folds pairs before the shuffle.
    """
    baskets = order_baskets(tables, start, end).select("order_id", "product_id")
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_orders).select("product_id"))
    baskets = baskets.join(frequent, "product_id", "left_semi")
    sizes = (baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
             .where(F.col("k") >= 2)
             .select("order_id", F.greatest(F.lit(1), F.ceil(F.col("k") / PAIR_SPLIT)).cast("int").alias("_s")))
    baskets = baskets.join(sizes, "order_id")
    # A large basket is split into _s salt groups: each first product goes to one group by
    # its hash, each second product to every group, so every pair is formed exactly once
    # and a huge order's pairs spread over _s tasks.
    left = baskets.select("order_id", F.col("product_id").alias("product_a"),
                          F.pmod(F.xxhash64("product_id"), F.col("_s")).cast("int").alias("_salt"))
    right = baskets.select("order_id", F.col("product_id").alias("product_b"),
                           F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_salt"))
    pairs = left.join(right, ["order_id", "_salt"]).where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def order_products(tables: ShopTables, products: Sequence[str] | DataFrame) -> DataFrame:
    """Distinct ``(order_id, product_id)`` of line items carrying a chosen product."""
    matches = filter_products(tables.order_itemmeta, products).select(
        "order_item_id", F.col("meta_value").alias("product_id"))
    items = line_items(tables.order_items).select("order_item_id", "order_id")
    return items.join(matches, "order_item_id").select("order_id", "product_id").distinct()


def platform_product_orders(tables: ShopTables, start, end, products: Sequence[str],
                            platforms="All") -> DataFrame:
    """Per chosen product and platform, the product report's orders for that
    product alone.  One report over all chosen products is joined with the
    order-product pairs instead of running one report per product."""
    ids = normalize_products(products)
    report = product_report_rows(tables, start, end, ids, platforms).select("id", "ord_category")
    pairs = order_products(tables, ids)
    return (report.join(pairs, report["id"] == pairs["order_id"])
            .groupBy("product_id", platform_label("ord_category").alias("platform"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("platform").isNotNull()))


def _typed_lines(tables: ShopTables, start, end, item_type: str, keys, value_key: str):
    orders = valid_orders(tables.posts, start, end).select(F.col("id").alias("order_id"))
    lines = line_items(tables.order_items, item_type).join(orders, "order_id", "left_semi") \
        .select("order_item_id", "order_id", "order_item_name")
    meta = keep_ids(tables.order_itemmeta.where(F.col("meta_key").isin(*[k for k, _ in keys])),
                    lines, "order_item_id", "order_item_id")
    values = pivot_attributes(meta, "order_item_id", keys)
    return lines.join(values, "order_item_id", "left")


def shipping_method_orders(tables: ShopTables, start, end) -> DataFrame:
    """Shipping lines, orders and shipping revenue per shipping method."""
    lines = _typed_lines(tables, start, end, "shipping", (("method_id", "method"), ("cost", "cost")), "cost")
    cost = plain_decimal("cost")
    return (lines.groupBy("method")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum(cost).alias("cost_total"), F.count_if(cost.isNull()).alias("bad_costs")))


def coupon_usage(tables: ShopTables, start, end) -> DataFrame:
    """Coupon lines, orders and discounts per coupon code (the line's name)."""
    lines = _typed_lines(tables, start, end, "coupon", (("discount_amount", "discount"),), "discount")
    amount = plain_decimal("discount")
    return (lines.groupBy(F.col("order_item_name").alias("code"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum(amount).alias("discount_total"), F.count_if(amount.isNull()).alias("bad_amounts")))


def brand_products(stock: DataFrame, brands: Sequence[str] = FORM_BRANDS) -> DataFrame:
    """Distinct ``(brand, product_id)`` of each brand's catalog, from one scan."""
    catalog = product_catalog(stock, None)
    sku = F.lower(F.col("sku"))
    tags = []
    for brand in brands:
        cond = F.lit(False)
        for prefix in brand_prefixes(brand):
            cond = cond | sku.startswith(prefix.lower())
        tags.append(F.when(cond, F.lit(brand)))
    tagged = catalog.select("product_id", F.explode(F.filter(F.array(*tags), lambda b: b.isNotNull()))
                            .alias("brand"))
    return tagged.distinct()


def top_products_by_brand(tables: ShopTables, start, end, platforms="All", k: int = 10,
                          brands: Sequence[str] = FORM_BRANDS) -> DataFrame:
    """Each brand's k catalog products found in the most report orders."""
    tagged = brand_products(tables.stock, brands)
    chosen = tagged.select(F.col("product_id").cast("string").alias("product_id")).distinct()
    report = product_report_rows(tables, start, end, chosen, platforms).select("id")
    pairs = order_products(tables, chosen)
    counts = (report.join(pairs, report["id"] == pairs["order_id"]).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("orders")))
    ranked = tagged.join(counts.select(F.col("product_id").cast("bigint").alias("product_id"), "orders"),
                         "product_id")
    # One brand holds at most its catalog's products, a table that does not grow with orders.
    rank = F.row_number().over(Window.partitionBy("brand").orderBy(F.desc("orders"), F.asc("product_id")))
    return (ranked.withColumn("product_rank", rank).where(F.col("product_rank") <= k)
            .select("brand", "product_rank", "product_id", "orders"))


def brand_report_rows(tables: ShopTables, start, end, platforms="All",
                      brands: Sequence[str] = FORM_BRANDS) -> DataFrame:
    """The unformatted rows of every brand's order report, tagged by ``brand``,
    from one report over the union of their catalogs."""
    tagged = brand_products(tables.stock, brands).select(
        "brand", F.col("product_id").cast("string").alias("product_id"))
    chosen = tagged.select("product_id").distinct()
    report = product_report_rows(tables, start, end, chosen, platforms)
    order_brands = order_products(tables, chosen).join(tagged, "product_id") \
        .select("order_id", "brand").distinct()
    return (report.join(order_brands, report["id"] == order_brands["order_id"])
            .select("brand", "id", "date_time", "ord_category", "phone_number", "name", "total_order"))


def brand_reports_all_brands(tables: ShopTables, start, end, platforms="All",
                             brands: Sequence[str] = FORM_BRANDS) -> DataFrame:
    """The brand order report of every form brand, tagged by brand."""
    rows = brand_report_rows(tables, start, end, platforms, brands)
    return rows.select("brand", "id", format_sheet_time("date_time").alias("create_time"),
                       platform_label("ord_category").alias("ord_category"), "phone_number", "name", "total_order")


def _std(spark, data_dir):
    return ShopTables.from_parquet(spark, data_dir), params.STANDARD_START, params.STANDARD_END


def run_channel_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_daily_orders(*_std(spark, data_dir))


def run_channel_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_monthly_revenue(*_std(spark, data_dir))


def run_order_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_monthly(ShopTables.from_parquet(spark, data_dir).posts)


def run_payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_mix(*_std(spark, data_dir))


def run_refunds_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds_per_order(ShopTables.from_parquet(spark, data_dir))


def run_orders_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_per_phone(*_std(spark, data_dir))


def run_daily_product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_product_quantity(*_std(spark, data_dir))


def run_product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_order_counts(*_std(spark, data_dir))


def run_product_pair_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pair_orders(*_std(spark, data_dir), min_orders=20)


def run_platform_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_product_orders(*_std(spark, data_dir), params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)


def run_shipping_method_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping_method_orders(*_std(spark, data_dir))


def run_coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coupon_usage(*_std(spark, data_dir))


def run_top_products_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_brand(*_std(spark, data_dir), params.STANDARD_PLATFORMS, k=10)


def run_brand_reports_all_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_reports_all_brands(*_std(spark, data_dir), params.STANDARD_PLATFORMS)


# Reference SQL of the standard runs.
_PERIOD = _sql.valid_order_where("p", params.STANDARD_START, params.STANDARD_END)
_NOTE_PERIOD = f"date_time BETWEEN {_sql.ts(params.STANDARD_START)} AND {_sql.ts(params.STANDARD_END)}"
_CHANNEL_ROWS = f"""
  SELECT p.id, n.date_time, n.ord_category, a.phone_number, a.name, a.total_order, a.currency
  FROM posts p
  JOIN ({_sql.first_note(_NOTE_PERIOD)}) n ON n.order_id = p.id
  LEFT JOIN ({_sql.attribute_pivot(tuple(REPORT_ATTRIBUTE_KEYS) + (("_order_currency", "currency"),))}) a
    ON a.post_id = p.id
  WHERE {_sql.valid_order_where("p", None, None, any_type=True, with_period=False)}
"""

CHANNEL_DAILY_ORDERS_SQL = f"""
SELECT CAST(date_time AS DATE) AS note_day, {_sql.channel_case("ord_category")} AS shop_sale, count(*) AS orders
FROM ({_CHANNEL_ROWS}) r GROUP BY 1, 2
"""

CHANNEL_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', date_time) AS DATE) AS note_month, {_sql.channel_case("ord_category")} AS shop_sale,
       currency, count(*) AS orders, sum({_sql.plain_decimal("total_order")}) AS revenue,
       count(*) FILTER (WHERE {_sql.plain_decimal("total_order")} IS NULL) AS bad_totals
FROM ({_CHANNEL_ROWS}) r GROUP BY 1, 2, 3
"""

ORDER_STATUS_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', post_date) AS DATE) AS order_month, post_status, count(*) AS orders
FROM posts WHERE post_type = 'shop_order' AND post_date IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT CAST(date_trunc('month', p.post_date) AS DATE) AS order_month, m.payment_method, count(*) AS orders
FROM posts p LEFT JOIN (SELECT post_id, max(meta_value) AS payment_method FROM postmeta
                        WHERE meta_key = '_payment_method' GROUP BY post_id) m ON m.post_id = p.id
WHERE {_PERIOD} GROUP BY 1, 2
"""

REFUNDS_PER_ORDER_SQL = f"""
WITH r AS (
  SELECT p.post_parent, {_sql.plain_decimal("a.amount")} AS amount
  FROM posts p LEFT JOIN (SELECT post_id, max(meta_value) AS amount FROM postmeta
                          WHERE meta_key = '_refund_amount' GROUP BY post_id) a ON a.post_id = p.id
  WHERE p.post_type = 'shop_order_refund'
)
SELECT o.id AS order_id, o.post_status, t.total_order, count(*) AS refunds, sum(r.amount) AS refunded,
       count(*) FILTER (WHERE r.amount IS NULL) AS bad_amounts
FROM posts o JOIN r ON r.post_parent = o.id
LEFT JOIN (SELECT post_id, max(meta_value) AS total_order FROM postmeta WHERE meta_key = '_order_total'
           GROUP BY post_id) t ON t.post_id = o.id
WHERE o.post_type = 'shop_order'
GROUP BY o.id, o.post_status, t.total_order
"""

ORDERS_PER_PHONE_SQL = f"""
SELECT m.phone, count(*) AS orders, min(p.post_date) AS first_order, max(p.post_date) AS last_order
FROM posts p JOIN (SELECT post_id, max(meta_value) AS phone FROM postmeta WHERE meta_key = '_billing_phone'
                   GROUP BY post_id) m ON m.post_id = p.id
WHERE {_PERIOD} AND m.phone IS NOT NULL
GROUP BY m.phone HAVING count(*) >= 2
"""

_ITEM_ROWS = f"""
  SELECT i.order_item_id, i.order_id, p.post_date, pr.product_id,
         coalesce(CASE WHEN regexp_matches(q.qty, '^[0-9]+$') THEN TRY_CAST(q.qty AS BIGINT) END, 0) AS qty
  FROM posts p
  JOIN order_items i ON i.order_id = p.id AND i.order_item_type = 'line_item'
  JOIN (SELECT DISTINCT order_item_id, meta_value AS product_id FROM order_itemmeta
        WHERE meta_key = '_product_id' AND meta_value IS NOT NULL) pr ON pr.order_item_id = i.order_item_id
  LEFT JOIN (SELECT order_item_id, max(meta_value) AS qty FROM order_itemmeta WHERE meta_key = '_qty'
             GROUP BY order_item_id) q ON q.order_item_id = i.order_item_id
  WHERE {_PERIOD}
"""

DAILY_PRODUCT_QUANTITY_SQL = f"""
SELECT CAST(post_date AS DATE) AS order_day, product_id, sum(qty) AS quantity, count(DISTINCT order_id) AS orders
FROM ({_ITEM_ROWS}) r GROUP BY 1, 2
"""

PRODUCT_ORDER_COUNTS_SQL = f"""
SELECT product_id, count(DISTINCT order_id) AS orders, count(DISTINCT order_item_id) AS items,
       sum(qty) AS quantity
FROM ({_ITEM_ROWS}) r GROUP BY 1
"""

PRODUCT_PAIR_ORDERS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({_ITEM_ROWS}) r)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""

_CODES = _sql.in_list(expand_platforms(params.STANDARD_PLATFORMS))
_REPORT_ROWS = f"""
  SELECT p.id, n.ord_category
  FROM posts p
  JOIN ({_sql.first_note(f"ord_category IN {_CODES}")}) n ON n.order_id = p.id
  WHERE {_PERIOD} AND EXISTS (SELECT 1 FROM postmeta m WHERE m.post_id = p.id)
"""

PLATFORM_PRODUCT_ORDERS_SQL = f"""
SELECT op.product_id, {_sql.platform_case("r.ord_category")} AS platform, count(*) AS orders
FROM ({_REPORT_ROWS}) r
JOIN (SELECT DISTINCT i.order_id, m.meta_value AS product_id
      FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
      WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id'
        AND m.meta_value IN {_sql.in_list(params.STANDARD_PRODUCTS)}) op ON op.order_id = r.id
GROUP BY 1, 2
"""

SHIPPING_METHOD_ORDERS_SQL = f"""
WITH l AS (
  SELECT i.order_item_id, i.order_id,
         max(CASE WHEN m.meta_key = 'method_id' THEN m.meta_value END) AS method,
         max(CASE WHEN m.meta_key = 'cost' THEN m.meta_value END) AS cost
  FROM posts p JOIN order_items i ON i.order_id = p.id AND i.order_item_type = 'shipping'
  LEFT JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
  WHERE {_PERIOD}
  GROUP BY i.order_item_id, i.order_id
)
SELECT method, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum({_sql.plain_decimal("cost")}) AS cost_total,
       count(*) FILTER (WHERE {_sql.plain_decimal("cost")} IS NULL) AS bad_costs
FROM l GROUP BY method
"""

COUPON_USAGE_SQL = f"""
WITH l AS (
  SELECT i.order_item_id, i.order_id, i.order_item_name AS code,
         max(CASE WHEN m.meta_key = 'discount_amount' THEN m.meta_value END) AS discount
  FROM posts p JOIN order_items i ON i.order_id = p.id AND i.order_item_type = 'coupon'
  LEFT JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
  WHERE {_PERIOD}
  GROUP BY i.order_item_id, i.order_id, i.order_item_name
)
SELECT code, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum({_sql.plain_decimal("discount")}) AS discount_total,
       count(*) FILTER (WHERE {_sql.plain_decimal("discount")} IS NULL) AS bad_amounts
FROM l GROUP BY code
"""

_BRAND_PRODUCTS = """
  SELECT DISTINCT b.brand, s.product_id FROM stock s
  JOIN (VALUES ('BA'), ('EG'), ('MS')) b(brand) ON
    (b.brand = 'BA' AND (starts_with(lower(s.sku), 'ba') OR starts_with(lower(s.sku), 'bba')))
    OR (b.brand = 'EG' AND starts_with(lower(s.sku), 'eg'))
    OR (b.brand = 'MS' AND starts_with(lower(s.sku), 'ms'))
  WHERE s.type_combo = 0 AND s.sku IS NOT NULL AND lower(s.sku) NOT LIKE '%gif%'
    AND lower(s.sku) NOT LIKE '%gf%' AND lower(s.sku) LIKE '%-r'
"""

_ORDER_PRODUCT = """
  SELECT DISTINCT i.order_id, m.meta_value AS product_id
  FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id'
"""

TOP_PRODUCTS_BY_BRAND_SQL = f"""
WITH counts AS (
  SELECT CAST(op.product_id AS BIGINT) AS product_id, count(*) AS orders
  FROM ({_REPORT_ROWS}) r JOIN ({_ORDER_PRODUCT}) op ON op.order_id = r.id
  WHERE op.product_id IN (SELECT CAST(product_id AS VARCHAR) FROM ({_BRAND_PRODUCTS}))
  GROUP BY op.product_id
), ranked AS (
  SELECT bp.brand, bp.product_id, c.orders,
         row_number() OVER (PARTITION BY bp.brand ORDER BY c.orders DESC, bp.product_id ASC) AS product_rank
  FROM ({_BRAND_PRODUCTS}) bp JOIN counts c ON c.product_id = bp.product_id
)
SELECT brand, product_rank, product_id, orders FROM ranked WHERE product_rank <= 10
"""

BRAND_REPORT_ROWS_SQL = f"""
WITH attrs AS ({_sql.attribute_pivot(REPORT_ATTRIBUTE_KEYS)}),
n AS ({_sql.first_note(f"ord_category IN {_CODES}")}),
ob AS (
  SELECT DISTINCT op.order_id, bp.brand FROM ({_ORDER_PRODUCT}) op
  JOIN ({_BRAND_PRODUCTS}) bp ON CAST(bp.product_id AS VARCHAR) = op.product_id
)
SELECT ob.brand, p.id, n.date_time, n.ord_category, a.phone_number, a.name, a.total_order
FROM posts p JOIN n ON n.order_id = p.id JOIN attrs a ON a.post_id = p.id JOIN ob ON ob.order_id = p.id
WHERE {_PERIOD}
"""

BRAND_REPORTS_ALL_BRANDS_SQL = f"""
SELECT brand, id, {_sql.sheet_time("date_time")} AS create_time, {_sql.platform_case("ord_category")} AS ord_category,
       phone_number, name, total_order
FROM ({BRAND_REPORT_ROWS_SQL}) r
"""
