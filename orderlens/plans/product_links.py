"""The product meant by order lines whose product id is missing or wrong.

Reports find orders by the product ids on their lines, so they silently lose these orders.
A padded id still tells the product.  Otherwise the line's name does: it is a stock name, or
one with a shade added, so the beginnings of each distinct name are joined with the stock names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.operators.joins import line_items
from orderlens.sources.tables import ShopTables


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def comparable_name(name: Column) -> Column:
    """A name in composed characters and lower case, with single spaces between its words."""
    return F.trim(F.regexp_replace(F.lower(_composed(name)), r"(?U)\s+", " "))


def product_link_repair(tables: ShopTables) -> DataFrame:
    """``order_item_id, order_id, order_item_name, found_by, product_ids`` of line items without the exact id of a stock product.

    ``found_by`` is 'id' (an id with white space around it), 'name' (the longest stock name that
    the item's name equals or continues after a space) or 'none'; several products can be meant.
    """
    stock = tables.stock.select("product_id", "product_name").distinct()
    ids = stock.select("product_id", F.col("product_id").cast("string").alias("id_text")).distinct()
    values = tables.order_itemmeta.where(F.col("meta_key") == "_product_id").select(
        "order_item_id", "meta_value", F.regexp_replace("meta_value", r"(?U)^\s+|\s+$", "").alias("id_text"))
    linked = values.join(ids, "id_text").groupBy("order_item_id").agg(
        F.bool_or(F.col("meta_value") == F.col("id_text")).alias("exact"), F.array_sort(F.collect_set("product_id")).alias("by_id"))
    items = line_items(tables.order_items).select("order_item_id", "order_id", "order_item_name")
    lost = items.join(linked, "order_item_id", "left").where("exact is null or not exact").drop("exact").distinct()

    named = stock.select("product_id", comparable_name(F.col("product_name")).alias("fit")).where("fit != ''")
    named = named.groupBy("fit").agg(F.array_sort(F.collect_set("product_id")).alias("by_name"))
    words = F.split("name", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    names = lost.where("by_id is null").select("order_item_name").distinct()
    fits = (names.select("order_item_name", comparable_name(F.col("order_item_name")).alias("name"))
            .select("order_item_name", F.explode(beginnings).alias("fit")).join(named, "fit")
            .groupBy("order_item_name").agg(F.max_by("by_name", F.length("fit")).alias("by_name")))
    found_by = F.when(F.col("by_id").isNotNull(), "id").when(F.col("by_name").isNotNull(), "name").otherwise("none")
    return lost.join(fits, "order_item_name", "left").select(
        "order_item_id", "order_id", "order_item_name", found_by.alias("found_by"),
        F.coalesce("by_id", "by_name", F.array().cast("array<long>")).alias("product_ids"))


def run_product_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_link_repair(ShopTables.from_parquet(spark, data_dir))


# Reference SQL: every lost line beside every stock name.
PRODUCT_LINK_REPAIR_SQL = r"""
WITH ids AS (
  SELECT m.order_item_id, s.product_id, m.meta_value = CAST(s.product_id AS VARCHAR) AS exact
  FROM order_itemmeta m JOIN stock s ON regexp_replace(m.meta_value, '^\s+|\s+$', '', 'g') = CAST(s.product_id AS VARCHAR)
  WHERE m.meta_key = '_product_id'
), lost AS (
  SELECT DISTINCT order_item_id, order_id, order_item_name,
         trim(regexp_replace(lower(nfc_normalize(order_item_name)), '\s+', ' ', 'g')) AS name
  FROM order_items WHERE order_item_type = 'line_item' AND order_item_id NOT IN (SELECT order_item_id FROM ids WHERE exact)
), names AS (
  SELECT DISTINCT product_id, trim(regexp_replace(lower(nfc_normalize(product_name)), '\s+', ' ', 'g')) AS fit FROM stock
), fits AS (
  SELECT l.name, n.product_id, rank() OVER (PARTITION BY l.name ORDER BY length(n.fit) DESC) AS place
  FROM (SELECT DISTINCT name FROM lost) l JOIN names n ON n.fit != '' AND (l.name = n.fit OR starts_with(l.name, n.fit || ' '))
), by_id AS (SELECT order_item_id, list_sort(list(DISTINCT product_id)) AS products FROM ids GROUP BY 1),
by_name AS (SELECT name, list_sort(list(DISTINCT product_id)) AS products FROM fits WHERE place = 1 GROUP BY 1)
SELECT l.order_item_id, l.order_id, l.order_item_name,
       CASE WHEN i.products IS NOT NULL THEN 'id' WHEN n.products IS NOT NULL THEN 'name' ELSE 'none' END AS found_by,
       coalesce(i.products, n.products, []) AS product_ids
FROM lost l LEFT JOIN by_id i USING (order_item_id) LEFT JOIN by_name n USING (name)
"""
