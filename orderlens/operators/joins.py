"""Joins between orders, their attributes, notes and line items.

Reports need "orders that contain a chosen product" but never an item
column, so that test is a pair of left semi-joins rather than inner joins
followed by de-duplication; no order row is ever multiplied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.filters import filter_products


def line_items(order_items: DataFrame, item_type: str = "line_item") -> DataFrame:
    """Order items of one type."""
    return order_items.where(F.col("order_item_type") == F.lit(item_type))


def orders_containing(order_items: DataFrame, itemmeta: DataFrame,
                      products: Sequence[str] | DataFrame) -> DataFrame:
    """Distinct ``order_id`` of orders with a line item for a chosen product."""
    matches = filter_products(itemmeta, products).select("order_item_id")
    items = line_items(order_items).select("order_item_id", "order_id")
    return items.join(matches, "order_item_id", "left_semi").select("order_id").distinct()


def keep_ids(df: DataFrame, ids: DataFrame, df_key: str, ids_key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``ids`` (a left semi-join)."""
    other = ids.select(F.col(ids_key).alias("_keep_key"))
    return df.join(other, df[df_key] == other["_keep_key"], "left_semi")


def drop_ids(df: DataFrame, ids: DataFrame, df_key: str, ids_key: str) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``ids`` (a left anti-join)."""
    other = ids.select(F.col(ids_key).alias("_drop_key"))
    return df.join(other, df[df_key] == other["_drop_key"], "left_anti")


def join_order_details(posts: DataFrame, attributes: DataFrame, notes: DataFrame) -> DataFrame:
    """Inner join of orders to pivoted attributes (``post_id``) and chosen notes
    (``order_id``); an order without either is dropped."""
    return (posts.join(attributes, posts["id"] == attributes["post_id"], "inner").drop("post_id")
            .join(notes, F.col("id") == notes["order_id"], "inner").drop("order_id"))


def left_join_order_details(posts: DataFrame, attributes: DataFrame, notes: DataFrame) -> DataFrame:
    """Left outer form of :func:`join_order_details`: orders are kept without
    attributes or notes, with NULL columns."""
    return (posts.join(attributes, posts["id"] == attributes["post_id"], "left").drop("post_id")
            .join(notes, F.col("id") == notes["order_id"], "left").drop("order_id"))


class IdSet:
    """A materialized set of entity ids with its size and range.

    Restricting a large table (attributes, notes) to candidate entities and
    then aggregating by entity must never shuffle raw rows by entity: one
    entity may hold a tenth of the table and would land in one task.  So the
    ids' smallest and largest values filter the scan, the rows that remain
    are folded per entity (partially before the shuffle), and only then
    joined to the ids: both sides hold a key once.  Spark chooses how to join.

    The ids are written to a table in the shared folder once, so the plans
    that use them do not recompute them.
    """

    def __init__(self, frame: DataFrame, size: int, lo=None, hi=None):
        self.frame = frame
        self.size = size
        self.lo = lo
        self.hi = hi

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "IdSet":
        from orderlens.sources.store import materialize

        frame = materialize(df.select(F.col(column).alias("_id")).where(F.col("_id").isNotNull()).distinct(),
                            "ids")
        stats = frame.agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("lo"), F.max("_id").alias("hi")).first()
        return cls(frame, stats["n"], stats["lo"], stats["hi"])

    def ids(self, name: str) -> DataFrame:
        return self.frame.withColumnRenamed("_id", name)

    def in_range(self, rows: DataFrame, key: str) -> DataFrame:
        """Rows whose key lies between the smallest and largest id (none for an empty set)."""
        if self.size == 0:
            return rows.where(F.lit(False))
        return rows.where(F.col(key).between(F.lit(self.lo), F.lit(self.hi)))

    def filter(self, rows: DataFrame, key: str) -> DataFrame:
        """Rows whose key is in the set; for rows not aggregated by that key afterwards."""
        rows = self.in_range(rows, key)
        return rows.join(self.frame, rows[key] == self.frame["_id"], "left_semi")

    def aggregate(self, rows: DataFrame, key: str, aggregate) -> DataFrame:
        """``aggregate(rows)`` (grouped by ``key``) for the entities in the set."""
        grouped = aggregate(self.in_range(rows, key))
        # An inner join on unique keys: Catalyst keeps it above the aggregation.
        return grouped.join(self.frame, grouped[key] == F.col("_id"), "inner").drop("_id")
