"""The order reports.

product_order_report
    Orders placed in a period, noted on chosen platforms, that contain any
    chosen product: one row per order with its first note's time, its
    platform label, phone, name and whole-order total, ready for the sheet.
channel_order_report
    Orders noted in a period with their sales-channel label, numbered in
    note-time order for the sheet.
brand_order_report
    The product picker's whole workflow as one job: list a brand's sellable
    products, narrow them by a name search, select all and report them.

Plan shape of the product report: every selective test runs first and
reaches the Parquet scans (status, type and period on posts; item type;
key and product ids on item attributes; platform codes on notes).  The
surviving order ids are written once (an ``IdSet``): their range filters
the note and attribute scans, whose rows are folded per order before they
meet the ids, so no order's raw rows are shuffled to one task.  No item row is ever joined in, so no order row is
multiplied and no de-duplication pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.labels import channel_label, expand_platforms, platform_label
from orderlens.functions.text import format_sheet_time
from orderlens.operators.attributes import pivot_attributes
from orderlens.operators.filters import (filter_platforms, filter_time_range, normalize_products,
                                         period_bounds, valid_orders)
from orderlens.operators.joins import IdSet, keep_ids, orders_containing
from orderlens.operators.notes import one_row_per_order
from orderlens.operators.ordering import address_rows
from orderlens.functions.dictionaries import REPORT_ATTRIBUTE_KEYS as _KEYS
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.session import new_work_dir
from orderlens.sources import sheet
from orderlens.sources.store import materialize
from orderlens.sources.tables import ShopTables

PRODUCT_REPORT_COLUMNS = ("id", "create_time", "ord_category", "phone_number", "name", "total_order")
CHANNEL_REPORT_COLUMNS = ("row_no", "id", "create_time", "shop_sale", "phone_number", "name",
                          "total_order")


def product_report_rows(tables: ShopTables, start, end, products: Sequence[str] | DataFrame,
                        platforms="All") -> DataFrame:
    """The product order report with the chosen note's raw ``date_time`` kept.

    Columns: id, date_time, ord_category (the code), phone_number, name,
    total_order.  Exports sort on ``date_time`` before it becomes text.
    """
    lo, hi = period_bounds(start, end)
    if not isinstance(products, DataFrame):
        products = normalize_products(products)
    codes = expand_platforms(platforms)

    orders = valid_orders(tables.posts, lo, hi).select("id")
    orders = keep_ids(orders, orders_containing(tables.order_items, tables.order_itemmeta, products),
                      "id", "order_id")
    candidates = IdSet.of(orders, "id")
    orders = candidates.ids("id")

    notes = filter_platforms(tables.order_notes.select("order_id", "date_time", "ord_category"), codes)
    notes = candidates.aggregate(notes, "order_id", one_row_per_order)

    # Any attribute row qualifies an order, so all keys are read for candidates.
    meta = tables.postmeta.select("post_id", "meta_key", "meta_value")
    attributes = candidates.aggregate(meta, "post_id", lambda m: pivot_attributes(m, "post_id"))

    return (orders.join(notes, orders["id"] == notes["order_id"], "inner")
            .join(attributes, F.col("id") == attributes["post_id"], "inner")
            .select("id", "date_time", "ord_category", "phone_number", "name", "total_order"))


def format_product_report(rows: DataFrame) -> DataFrame:
    """Sheet-ready columns: the time as text and the code as its platform label."""
    return rows.select("id", format_sheet_time("date_time").alias("create_time"),
                       platform_label("ord_category").alias("ord_category"),
                       "phone_number", "name", "total_order")


def product_order_report(tables: ShopTables, start, end, products: Sequence[str] | DataFrame,
                         platforms="All") -> DataFrame:
    """One row per valid order of the period, noted on the platforms, that has
    a line item for a chosen product.  Unordered.

    ``products`` is a list of id texts (blanks dropped; an empty list is an
    error) or a DataFrame with a ``product_id`` column (an empty one gives an
    empty report).  ``platforms`` is a group name such as 'All', or codes.
    """
    return format_product_report(product_report_rows(tables, start, end, products, platforms))


def channel_report_rows(tables: ShopTables, start, end,
                        extra_keys: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Channel report rows before numbering: id, date_time, ord_category,
    phone_number, name, total_order (and one column per ``extra_keys`` pair).

    Posts of any type qualify; a note in the period is required, an
    attribute row is not.
    """
    lo, hi = period_bounds(start, end)
    posts = valid_orders(tables.posts, any_type=True, with_period=False).select("id")
    notes = filter_time_range(tables.order_notes.select("order_id", "date_time", "ord_category"),
                              "date_time", lo, hi)
    # Notes are folded to one per order before meeting the posts, so the join keys are unique.
    notes = one_row_per_order(notes)
    notes = materialize(notes.join(posts, notes["order_id"] == posts["id"], "inner").drop("id"), "noted-orders")
    noted = IdSet.of(notes, "order_id")
    # Only the pivoted keys matter here; the key filter reaches the scan.
    keys = tuple(_KEYS) + tuple(extra_keys)
    meta = tables.postmeta.select("post_id", "meta_key", "meta_value")
    attributes = noted.aggregate(meta, "post_id",
                                 lambda m: pivot_attributes(m, "post_id", keys=keys, only_keys=True))
    return (notes.join(attributes, notes["order_id"] == attributes["post_id"], "left")
            .select(F.col("order_id").alias("id"), "date_time", "ord_category",
                    "phone_number", "name", "total_order", *[alias for _, alias in extra_keys]))


def format_channel_report(rows: DataFrame) -> DataFrame:
    return rows.select("id", format_sheet_time("date_time").alias("create_time"),
                       channel_label("ord_category").alias("shop_sale"),
                       "phone_number", "name", "total_order")


def channel_order_report(tables: ShopTables, start, end) -> DataFrame:
    """Orders noted in the period, labelled by sales channel and numbered
    1, 2, ... by note time then id (``row_no``)."""
    rows = channel_report_rows(tables, start, end)
    numbered = address_rows(rows, [F.col("date_time").asc_nulls_last(), F.col("id").asc()],
                            first_row=1, column="row_no")
    return numbered.select("row_no", "id", format_sheet_time("date_time").alias("create_time"),
                           channel_label("ord_category").alias("shop_sale"),
                           "phone_number", "name", "total_order")


def brand_order_report(tables: ShopTables, start, end, brand: str | None, platforms="All",
                       pattern: str | None = None) -> DataFrame:
    """The product order report for every sellable product of a brand whose
    name matches ``pattern``.  The selection stays a DataFrame, joined as a
    semi-join side, so it is never collected; an empty one gives no rows."""
    from orderlens.plans.catalog import brand_search_selection

    selection = brand_search_selection(tables.stock, brand, pattern)
    return product_order_report(tables, start, end, selection, platforms)


def report_from_range(range_table: DataFrame, label_column: str, with_row_no: bool = False) -> DataFrame:
    """Report rows read back from the sheet range they were written to (rows 2 on)."""
    body = range_table.where(F.col("row_no") >= 2)
    cols = [F.col("col_a").cast("bigint").alias("id"), F.col("col_b").alias("create_time"),
            F.col("col_c").alias(label_column), F.col("col_d").alias("phone_number"),
            F.col("col_e").alias("name"), F.col("col_f").alias("total_order")]
    if with_row_no:
        cols.insert(0, (F.col("row_no") - 1).alias("row_no"))
    return body.select(*cols)


def run_product_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard product report, written to a sheet range table from row 2
    (note time, then id order) and returned as read back from it."""
    from orderlens.plans.exports import product_report_grid

    tables = ShopTables.from_parquet(spark, data_dir)
    grid = product_report_grid(tables, params.STANDARD_START, params.STANDARD_END,
                               params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)
    folder = new_work_dir(spark, "product-report-range")
    sheet.write_grid_table(grid, folder)
    return report_from_range(sheet.read_grid_table(spark, folder), "ord_category")


def run_channel_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard channel report, written to a sheet range table from row 2
    and returned as read back from it."""
    from orderlens.plans.exports import channel_report_grid

    tables = ShopTables.from_parquet(spark, data_dir)
    grid = channel_report_grid(tables, params.STANDARD_START, params.STANDARD_END)
    folder = new_work_dir(spark, "channel-report-range")
    sheet.write_grid_table(grid, folder)
    return report_from_range(sheet.read_grid_table(spark, folder), "shop_sale", with_row_no=True)


def run_brand_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ShopTables.from_parquet(spark, data_dir)
    return brand_order_report(tables, params.STANDARD_START, params.STANDARD_END,
                              params.STANDARD_BRAND, params.STANDARD_PLATFORMS)


# Reference SQL of the standard runs: join-then-group, as the report was first written.

_ALL_CODES = expand_platforms(params.STANDARD_PLATFORMS)

PRODUCT_ORDER_REPORT_SQL = f"""
WITH attrs AS ({_sql.attribute_pivot(_KEYS)}),
first_note AS ({_sql.first_note(f"ord_category IN {_sql.in_list(_ALL_CODES)}")}),
report AS (
  SELECT p.id, n.date_time, n.ord_category, a.phone_number, a.name, a.total_order
  FROM posts p
  JOIN order_items i ON i.order_id = p.id
  JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
  JOIN first_note n ON n.order_id = p.id
  JOIN attrs a ON a.post_id = p.id
  WHERE {_sql.valid_order_where("p", params.STANDARD_START, params.STANDARD_END)}
    AND i.order_item_type = 'line_item' AND m.meta_key = '_product_id'
    AND m.meta_value IN {_sql.in_list(params.STANDARD_PRODUCTS)}
  GROUP BY p.id, n.date_time, n.ord_category, a.phone_number, a.name, a.total_order
)
SELECT id, {_sql.sheet_time("date_time")} AS create_time, {_sql.platform_case("ord_category")} AS ord_category,
       phone_number, name, total_order
FROM report
"""

CHANNEL_ORDER_REPORT_SQL = f"""
WITH attrs AS ({_sql.attribute_pivot(_KEYS)}),
first_note AS ({_sql.first_note(
    f"date_time BETWEEN {_sql.ts(params.STANDARD_START)} AND {_sql.ts(params.STANDARD_END)}")})
SELECT row_number() OVER (ORDER BY n.date_time ASC NULLS LAST, p.id ASC) AS row_no,
       p.id, {_sql.sheet_time("n.date_time")} AS create_time, {_sql.channel_case("n.ord_category")} AS shop_sale,
       a.phone_number, a.name, a.total_order
FROM posts p
JOIN first_note n ON n.order_id = p.id
LEFT JOIN attrs a ON a.post_id = p.id
WHERE {_sql.valid_order_where("p", None, None, any_type=True, with_period=False)}
"""

BRAND_ORDER_REPORT_SQL = f"""
WITH attrs AS ({_sql.attribute_pivot(_KEYS)}),
first_note AS ({_sql.first_note(f"ord_category IN {_sql.in_list(_ALL_CODES)}")}),
selected AS (
  SELECT DISTINCT CAST(product_id AS VARCHAR) AS product_id FROM stock
  WHERE type_combo = 0 AND sku IS NOT NULL AND lower(sku) NOT LIKE '%gif%' AND lower(sku) NOT LIKE '%gf%'
    AND lower(sku) LIKE '%-r' AND (starts_with(lower(sku), 'ba') OR starts_with(lower(sku), 'bba'))
)
SELECT p.id, {_sql.sheet_time("n.date_time")} AS create_time, {_sql.platform_case("n.ord_category")} AS ord_category,
       a.phone_number, a.name, a.total_order
FROM posts p
JOIN first_note n ON n.order_id = p.id
JOIN attrs a ON a.post_id = p.id
WHERE {_sql.valid_order_where("p", params.STANDARD_START, params.STANDARD_END)}
  AND p.id IN (SELECT i.order_id FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
               WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id'
                 AND m.meta_value IN (SELECT product_id FROM selected))
"""
