"""Order-level building blocks shared by many jobs.

valid_orders_in_period, orders_with_products, first_note_per_order,
order_attribute_pivot, item_attribute_pivot and orders_without_notes are
both jobs in their own right and the pieces the reports are made of.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import REPORT_ATTRIBUTE_KEYS
from orderlens.functions.labels import expand_platforms
from orderlens.operators import attributes, notes
from orderlens.operators.filters import filter_products, normalize_products, valid_orders
from orderlens.operators.joins import drop_ids, line_items
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.sources.tables import ShopTables


def valid_orders_in_period(posts: DataFrame, start, end) -> DataFrame:
    """Order posts of the period passing the status and type tests."""
    return valid_orders(posts, start, end).select("id", "post_date", "post_status")


def orders_with_products(order_items: DataFrame, itemmeta: DataFrame,
                         products: Sequence[str] | DataFrame) -> DataFrame:
    """Orders with a line item for a chosen product, and how many distinct
    chosen ids were found on each."""
    if not isinstance(products, DataFrame):
        products = normalize_products(products)
    matches = filter_products(itemmeta, products).select("order_item_id", "meta_value")
    items = line_items(order_items).select("order_item_id", "order_id")
    return (items.join(matches, "order_item_id")
            .groupBy("order_id").agg(F.count_distinct("meta_value").alias("matched_products")))


def first_note_per_order(order_notes: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    return notes.first_note_per_order(order_notes, codes)


def order_attribute_pivot(postmeta: DataFrame, keys=REPORT_ATTRIBUTE_KEYS) -> DataFrame:
    return attributes.order_attribute_pivot(postmeta, keys)


def item_attribute_pivot(itemmeta: DataFrame) -> DataFrame:
    return attributes.item_attribute_pivot(itemmeta)


def orders_without_notes(posts: DataFrame, order_notes: DataFrame, start, end) -> DataFrame:
    """Valid orders of the period with no note at all; every report drops them."""
    orders = valid_orders_in_period(posts, start, end)
    return drop_ids(orders, order_notes.select("order_id").distinct(), "id", "order_id")


def run_valid_orders_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables.from_parquet(spark, data_dir)
    return valid_orders_in_period(t.posts, params.STANDARD_START, params.STANDARD_END)


def run_orders_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables.from_parquet(spark, data_dir)
    return orders_with_products(t.order_items, t.order_itemmeta, params.STANDARD_PRODUCTS)


def run_first_note_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables.from_parquet(spark, data_dir)
    return first_note_per_order(t.order_notes, expand_platforms(params.STANDARD_PLATFORMS))


def run_order_attribute_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_attribute_pivot(ShopTables.from_parquet(spark, data_dir).postmeta)


def run_item_attribute_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_attribute_pivot(ShopTables.from_parquet(spark, data_dir).order_itemmeta)


def run_orders_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables.from_parquet(spark, data_dir)
    return orders_without_notes(t.posts, t.order_notes, params.STANDARD_START, params.STANDARD_END)


# Reference SQL of the standard runs.
_PERIOD = _sql.valid_order_where("p", params.STANDARD_START, params.STANDARD_END)
_CODES = _sql.in_list(expand_platforms(params.STANDARD_PLATFORMS))

VALID_ORDERS_IN_PERIOD_SQL = f"SELECT p.id, p.post_date, p.post_status FROM posts p WHERE {_PERIOD}"

ORDERS_WITH_PRODUCTS_SQL = f"""
SELECT i.order_id, count(DISTINCT m.meta_value) AS matched_products
FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id'
  AND m.meta_value IN {_sql.in_list(params.STANDARD_PRODUCTS)}
GROUP BY i.order_id
"""

FIRST_NOTE_PER_ORDER_SQL = f"""
WITH n AS (SELECT order_id, date_time, ord_category,
                  row_number() OVER (PARTITION BY order_id ORDER BY date_time NULLS LAST, ord_category NULLS LAST) AS rn,
                  count(*) OVER (PARTITION BY order_id) AS note_count
           FROM order_notes WHERE ord_category IN {_CODES})
SELECT order_id, date_time, ord_category, {_sql.channel_case("ord_category")} AS shop_sale,
       {_sql.platform_case("ord_category")} AS platform, note_count
FROM n WHERE rn = 1
"""

ORDER_ATTRIBUTE_PIVOT_SQL = """
SELECT post_id,
       max(CASE WHEN meta_key = '_billing_phone' THEN meta_value END) AS phone_number,
       max(CASE WHEN meta_key = '_shipping_first_name' THEN meta_value END) AS name,
       max(CASE WHEN meta_key = '_order_total' THEN meta_value END) AS total_order,
       count(*) AS attr_rows
FROM postmeta GROUP BY post_id
"""

ITEM_ATTRIBUTE_PIVOT_SQL = """
SELECT order_item_id,
       max(CASE WHEN meta_key = '_product_id' THEN meta_value END) AS product_id,
       max(CASE WHEN meta_key = '_qty' THEN meta_value END) AS qty,
       max(CASE WHEN meta_key = '_line_subtotal' THEN meta_value END) AS line_subtotal,
       max(CASE WHEN meta_key = '_line_total' THEN meta_value END) AS line_total,
       count(DISTINCT CASE WHEN meta_key = '_product_id' THEN meta_value END) AS product_values
FROM order_itemmeta GROUP BY order_item_id
"""

ORDERS_WITHOUT_NOTES_SQL = (f"SELECT p.id, p.post_date, p.post_status FROM posts p WHERE {_PERIOD} "
                            "AND NOT EXISTS (SELECT 1 FROM order_notes n WHERE n.order_id = p.id)")
