"""The product order report submitted as SQL text with bound parameters.

Parameters are bound, never spliced into the text, so values holding
quotes, '%' or SQL keywords stay plain data.  Lists are bound as arrays
and tested with ``array_contains``.  The text states the report the same
way the DataFrame job does (first note by a struct minimum, text maxima),
and returns the same rows and columns.

Orders are joined to the distinct ids of those with a chosen product.  A
semi-join in its place would be moved below the aggregations, and then all
attribute rows of an order, a tenth of the table for some, meet in one task.
An order needs an attribute of any key, so these are looked up by id alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import PLATFORM_LABELS
from orderlens.functions.labels import expand_platforms
from orderlens.operators.filters import normalize_products, period_bounds
from orderlens.plans import params
from orderlens.sources.tables import ShopTables

_PLATFORM_MAP = "map(" + ", ".join(f"'{k}', '{v}'" for k, v in PLATFORM_LABELS.items()) + ")"


def _report_text(start: str, end: str, products: str, platforms: str) -> str:
    return f"""
WITH dated AS (
  SELECT p.id FROM {{posts}} p
  WHERE p.post_status IS NOT NULL AND p.post_status NOT IN ('trash', 'wc-cancelled')
    AND p.post_type = 'shop_order'
    AND p.post_date BETWEEN CAST({start} AS TIMESTAMP_NTZ) AND CAST({end} AS TIMESTAMP_NTZ)
), chosen AS (
  SELECT DISTINCT i.order_id FROM {{order_items}} i
  WHERE i.order_item_type = 'line_item'
    AND i.order_item_id IN (SELECT m.order_item_id FROM {{order_itemmeta}} m
                            WHERE m.meta_key = '_product_id'
                              AND array_contains({products}, m.meta_value))
), notes AS (
  SELECT order_id, min(struct(date_time IS NULL AS t_null, date_time AS t, ord_category IS NULL AS c_null,
                              ord_category AS c)) AS first
  FROM {{order_notes}}
  WHERE array_contains({platforms}, ord_category)
  GROUP BY order_id
), described AS (
  SELECT DISTINCT post_id FROM {{postmeta}}
), attrs AS (
  SELECT post_id,
         max(CASE WHEN meta_key = '_billing_phone' THEN meta_value END) AS phone_number,
         max(CASE WHEN meta_key = '_shipping_first_name' THEN meta_value END) AS name,
         max(CASE WHEN meta_key = '_order_total' THEN meta_value END) AS total_order
  FROM {{postmeta}}
  WHERE meta_key IN ('_billing_phone', '_shipping_first_name', '_order_total')
  GROUP BY post_id
)
SELECT o.id,
       concat(lpad(CAST(month(n.first.t) AS STRING), 2, '0'), '/', lpad(CAST(day(n.first.t) AS STRING), 2, '0'), '/',
              lpad(CAST(year(n.first.t) AS STRING), 4, '0'), ' ', lpad(CAST(hour(n.first.t) AS STRING), 2, '0'), ':',
              lpad(CAST(minute(n.first.t) AS STRING), 2, '0'), ':',
              lpad(CAST(second(n.first.t) AS STRING), 2, '0')) AS create_time,
       try_element_at({_PLATFORM_MAP}, n.first.c) AS ord_category,
       a.phone_number, a.name, a.total_order
FROM dated o JOIN chosen c ON c.order_id = o.id JOIN notes n ON n.order_id = o.id JOIN described d ON d.post_id = o.id
LEFT JOIN attrs a ON a.post_id = o.id
"""


# The report with named parameters :startDate, :endDate, :productList and :platform.
BOUND_REPORT_NAMED = _report_text(":startDate", ":endDate", ":productList", ":platform")
# The same report with positional parameters, in the order startDate, endDate, productList, platform.
BOUND_REPORT_POSITIONAL = _report_text("?", "?", "?", "?")


def _array(values: Sequence[str]):
    return F.array(*[F.lit(str(v)) for v in values])


def bind_value(value):
    """A parameter value as Spark binds it: lists and tuples become arrays."""
    if isinstance(value, (list, tuple)):
        return _array(list(value))
    return value


def parameterized_query(spark: SparkSession, sql: str, args: dict | list, **tables: DataFrame) -> DataFrame:
    """Run SQL text with parameters bound by name (``:name``, a dict) or by
    position (``?``, a list).  Values are never spliced into the text; test
    list parameters with ``array_contains(:name, column)``.  ``{name}`` in the
    text stands for the table passed under that name, so the caller's own
    views stay as they are."""
    bound = {k: bind_value(v) for k, v in args.items()} if isinstance(args, dict) else [bind_value(v) for v in args]
    return spark.sql(sql, args=bound, **tables)


SHOP_TABLES = ("posts", "postmeta", "order_notes", "order_items", "order_itemmeta")


def bound_arguments(start, end, products, platforms) -> dict:
    """The parameter values, checked as the report function checks them."""
    lo, hi = period_bounds(start, end)
    return {"startDate": lo.isoformat(sep=" "), "endDate": hi.isoformat(sep=" "),
            "productList": normalize_products(products), "platform": expand_platforms(platforms)}


def sql_bound_order_report(tables: ShopTables, start, end, products, platforms="All",
                           positional: bool = False) -> DataFrame:
    """Run the report text with its parameters bound by name (or by position)."""
    spark: SparkSession = tables.spark
    frames = {name: tables.table(name) for name in SHOP_TABLES}
    args = bound_arguments(start, end, products, platforms)
    if positional:
        values = [args["startDate"], args["endDate"], args["productList"], args["platform"]]
        return parameterized_query(spark, BOUND_REPORT_POSITIONAL, values, **frames)
    return parameterized_query(spark, BOUND_REPORT_NAMED, args, **frames)


def run_sql_bound_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_bound_order_report(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START,
                                  params.STANDARD_END, params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)
