"""Jobs over the amounts and units of order items.

brand_channel_revenue
    Line revenue per month, brand, sales channel and currency.
order_total_reconciliation
    Each order's stored total against the sum of its items.
stock_cover
    How many days each product's stock lasts at its recent rate of sale.

Item and order attributes are folded per item and per order before any join,
so every join meets unique keys on one side at least.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import FORM_BRANDS
from orderlens.functions.labels import channel_label
from orderlens.functions.text import month_start, plain_decimal
from orderlens.operators.attributes import pivot_attributes
from orderlens.operators.filters import brand_prefixes, to_timestamp_bound, valid_orders
from orderlens.operators.joins import IdSet, line_items
from orderlens.operators.notes import one_row_per_order
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.plans.analytics import items_with_products
from orderlens.sources.tables import ShopTables

OTHER_BRAND = "other"


def product_brands(stock: DataFrame) -> DataFrame:
    """``product_id`` (text) and ``brand`` of every product, by its smallest SKU."""
    skus = stock.groupBy(F.col("product_id").cast("string").alias("product_id")).agg(F.lower(F.min("sku")).alias("sku"))
    brand = F.lit(None).cast("string")
    for name in FORM_BRANDS:
        for prefix in brand_prefixes(name):
            brand = F.when(F.col("sku").startswith(prefix.lower()), name).otherwise(brand)
    return skus.select("product_id", brand.alias("brand"))


def brand_channel_revenue(tables: ShopTables, start, end) -> DataFrame:
    """Line items of valid orders per order month, brand, sales channel and currency.

    Items are folded per order and brand first, so the distinct orders of the
    result are a plain count and orders meet their notes and currency once.
    """
    orders = valid_orders(tables.posts, start, end).select("id", "post_date")
    ids = IdSet.of(orders, "id")
    items = ids.filter(line_items(tables.order_items), "order_id").select("order_item_id", "order_id")
    attributes = pivot_attributes(tables.order_itemmeta, "order_item_id",
                                  (("_product_id", "product_id"), ("_line_total", "line_total")), only_keys=True)
    amount = plain_decimal("line_total")
    sold = (items.join(attributes, "order_item_id", "left").join(product_brands(tables.stock), "product_id", "left")
            .groupBy("order_id", F.coalesce("brand", F.lit(OTHER_BRAND)).alias("brand"))
            .agg(F.count(F.lit(1)).alias("items"), F.sum(amount).alias("revenue"), F.count_if(amount.isNull()).alias("bad_totals")))
    notes = ids.aggregate(tables.order_notes, "order_id", one_row_per_order).select(F.col("order_id").alias("noted_id"), "ord_category")
    currency = ids.aggregate(tables.postmeta, "post_id",
                             lambda m: pivot_attributes(m, "post_id", (("_order_currency", "currency"),), only_keys=True))
    orders = orders.join(notes, F.col("id") == notes["noted_id"], "left").join(currency, F.col("id") == currency["post_id"], "left")
    return (sold.join(orders, sold["order_id"] == orders["id"])
            .groupBy(month_start("post_date").alias("order_month"), "brand", channel_label("ord_category").alias("shop_sale"), "currency")
            .agg(F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"),
                 F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("bad_totals").alias("bad_totals")))


def order_total_reconciliation(tables: ShopTables, start, end) -> DataFrame:
    """Valid orders with their stored total, the sum of their items and whether both agree.

    Lines, fees and shipping count; line totals already include discounts.
    An order with an amount that cannot be read is 'unknown'.
    """
    orders = valid_orders(tables.posts, start, end).select("id")
    ids = IdSet.of(orders, "id")
    total = ids.aggregate(tables.postmeta, "post_id",
                          lambda m: pivot_attributes(m, "post_id", (("_order_total", "total"),), only_keys=True))
    amounts = pivot_attributes(tables.order_itemmeta, "order_item_id", (("_line_total", "line_total"), ("cost", "cost")), only_keys=True)
    amount = plain_decimal(F.when(F.col("order_item_type") == "shipping", F.col("cost")).otherwise(F.col("line_total")))
    counted = tables.order_items.where(F.col("order_item_type").isin("line_item", "fee", "shipping"))
    items = ids.aggregate(counted, "order_id", lambda rows: rows.join(amounts, "order_item_id", "left").groupBy("order_id").agg(
        F.sum(amount).alias("items_total"), F.count_if(amount.isNull()).alias("bad_amounts")))
    difference = (F.col("total") - F.col("items_total")).cast("decimal(28,2)")
    result = (F.when(F.col("difference").isNull() | (F.col("bad_amounts") > 0), "unknown")
              .when(F.col("difference") == 0, "match").otherwise("differs"))
    return (orders.join(total, orders["id"] == total["post_id"], "left").join(items, orders["id"] == items["order_id"], "left")
            .select("id", plain_decimal("total").alias("total"), "items_total",
                    F.coalesce("bad_amounts", F.lit(0).cast("bigint")).alias("bad_amounts"))
            .withColumn("difference", difference)
            .select("id", "total", "items_total", "difference", "bad_amounts", result.alias("result")))


def stock_cover(tables: ShopTables, as_of, days: int = 28) -> DataFrame:
    """Stock on hand of every product over all warehouses, the units sold in the
    ``days`` before ``as_of``, and the days that the stock lasts at that rate."""
    until = to_timestamp_bound(as_of, "as_of")
    since = until - dt.timedelta(days=days)
    on_hand = (tables.stock.distinct().groupBy("product_id")
               .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("on_hand")))
    sold = (items_with_products(tables, since, until).where(F.col("post_date") > F.lit(since))
            .groupBy(F.col("product_id").alias("sold_id")).agg(F.sum("qty").cast("bigint").alias("sold")))
    return (on_hand.join(sold, on_hand["product_id"].cast("string") == sold["sold_id"], "left")
            .select("product_id", "on_hand", F.coalesce("sold", F.lit(0).cast("bigint")).alias("sold"))
            .withColumn("cover_days", F.when(F.col("sold") != 0, F.col("on_hand") * days / F.col("sold"))))


def run_brand_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_channel_revenue(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START, params.STANDARD_END)


def run_order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_total_reconciliation(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START, params.STANDARD_END)


def run_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_cover(ShopTables.from_parquet(spark, data_dir), params.STANDARD_END)


# Reference SQL of the standard runs.
_VALID = _sql.valid_order_where("p", params.STANDARD_START, params.STANDARD_END)

BRAND_CHANNEL_REVENUE_SQL = f"""
WITH a AS ({_sql.attribute_pivot((("_product_id", "product_id"), ("_line_total", "line_total")), "order_itemmeta", "order_item_id")}),
s AS (SELECT CAST(product_id AS VARCHAR) AS product_id, lower(min(sku)) AS sku FROM stock GROUP BY 1),
lines AS (
  SELECT p.id, CAST(date_trunc('month', p.post_date) AS DATE) AS order_month, {_sql.plain_decimal("a.line_total")} AS amount,
         CASE WHEN starts_with(s.sku, 'ba') OR starts_with(s.sku, 'bba') THEN 'BA' WHEN starts_with(s.sku, 'eg') THEN 'EG'
              WHEN starts_with(s.sku, 'ms') THEN 'MS' ELSE 'other' END AS brand,
         {_sql.channel_case("n.ord_category")} AS shop_sale, c.currency
  FROM order_items i JOIN posts p ON p.id = i.order_id
  LEFT JOIN a ON a.order_item_id = i.order_item_id
  LEFT JOIN s ON s.product_id = a.product_id
  LEFT JOIN ({_sql.first_note()}) n ON n.order_id = p.id
  LEFT JOIN ({_sql.attribute_pivot((("_order_currency", "currency"),))}) c ON c.post_id = p.id
  WHERE i.order_item_type = 'line_item' AND {_VALID}
)
SELECT order_month, brand, shop_sale, currency, count(*) AS items, count(DISTINCT id) AS orders, sum(amount) AS revenue,
       count(*) FILTER (WHERE amount IS NULL) AS bad_totals
FROM lines GROUP BY 1, 2, 3, 4
"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH a AS ({_sql.attribute_pivot((("_line_total", "line_total"), ("cost", "cost")), "order_itemmeta", "order_item_id")}),
amounts AS (
  SELECT i.order_id, CASE WHEN i.order_item_type = 'shipping' THEN {_sql.plain_decimal("a.cost")}
                          ELSE {_sql.plain_decimal("a.line_total")} END AS amount
  FROM order_items i LEFT JOIN a ON a.order_item_id = i.order_item_id
  WHERE i.order_item_type IN ('line_item', 'fee', 'shipping')
), sums AS (
  SELECT order_id, sum(amount) AS items_total, count(*) FILTER (WHERE amount IS NULL) AS bad_amounts FROM amounts GROUP BY 1
), orders AS (
  SELECT p.id, {_sql.plain_decimal("t.total")} AS total, s.items_total, coalesce(s.bad_amounts, 0) AS bad_amounts
  FROM posts p LEFT JOIN sums s ON s.order_id = p.id
  LEFT JOIN ({_sql.attribute_pivot((("_order_total", "total"),))}) t ON t.post_id = p.id
  WHERE {_VALID}
)
SELECT id, total, items_total, total - items_total AS difference, bad_amounts,
       CASE WHEN total - items_total IS NULL OR bad_amounts > 0 THEN 'unknown' WHEN total = items_total THEN 'match'
            ELSE 'differs' END AS result
FROM orders
"""

STOCK_COVER_SQL = f"""
WITH products AS (
  SELECT DISTINCT i.order_item_id, m.meta_value AS product_id
  FROM order_items i JOIN posts p ON p.id = i.order_id JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id' AND {_VALID}
    AND p.post_date > {_sql.ts(params.STANDARD_END)} - INTERVAL 28 DAY
), units AS (
  SELECT order_item_id, CASE WHEN regexp_full_match(max(meta_value), '[0-9]+') THEN CAST(max(meta_value) AS BIGINT) ELSE 0 END AS qty
  FROM order_itemmeta WHERE meta_key = '_qty' GROUP BY 1
), sales AS (SELECT product_id, sum(coalesce(qty, 0)) AS sold FROM products LEFT JOIN units USING (order_item_id) GROUP BY 1),
held AS (SELECT product_id, sum(coalesce(quantity, 0)) AS on_hand FROM (SELECT DISTINCT * FROM stock) GROUP BY 1)
SELECT h.product_id, h.on_hand, coalesce(s.sold, 0) AS sold,
       CASE WHEN s.sold <> 0 THEN CAST(h.on_hand * 28 AS DOUBLE) / CAST(s.sold AS DOUBLE) END AS cover_days
FROM held h LEFT JOIN sales s ON s.product_id = CAST(h.product_id AS VARCHAR)
"""
