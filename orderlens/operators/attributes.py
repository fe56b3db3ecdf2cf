"""Pivoting key-value attribute rows into columns.

Attributes are stored as ``(entity, meta_key, meta_value)`` rows, a key may
repeat for one entity, and every value is text.  A pivoted column holds the
greatest non-NULL value in binary text order, as the reports always showed
('9000' beats '10000').  Values are never trimmed or converted here.

The pivot is one hash-partitioned aggregation.  Partial aggregation runs
before the shuffle, so an entity with millions of rows (a bulk order
rewritten by a sync job) leaves each map task as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import REPORT_ATTRIBUTE_KEYS


def attribute_max(key: str, alias: str, key_col: str = "meta_key", value_col: str = "meta_value"):
    """Aggregate: the binary-text maximum value of one key, NULL when absent."""
    return F.max(F.when(F.col(key_col) == F.lit(key), F.col(value_col))).alias(alias)


def pivot_attributes(meta: DataFrame, entity: str = "post_id",
                     keys: Sequence[tuple[str, str]] = REPORT_ATTRIBUTE_KEYS,
                     count_rows: str | None = None, only_keys: bool = False) -> DataFrame:
    """One row per entity with one column per ``(meta_key, column)`` pair.

    ``count_rows`` adds a column counting all of the entity's rows, any key,
    repeats included.  ``only_keys`` reads just the pivoted keys (the filter
    reaches the scan), for callers that do not need every entity.
    """
    if only_keys:
        meta = meta.where(F.col("meta_key").isin([k for k, _ in keys]))
    aggs = [attribute_max(k, alias) for k, alias in keys]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(count_rows))
    return meta.groupBy(entity).agg(*aggs)


def order_attribute_pivot(postmeta: DataFrame,
                          keys: Sequence[tuple[str, str]] = REPORT_ATTRIBUTE_KEYS) -> DataFrame:
    """Phone, name and total per post, with the count of all its attribute rows."""
    return pivot_attributes(postmeta, "post_id", keys, count_rows="attr_rows")


ITEM_ATTRIBUTE_KEYS: tuple[tuple[str, str], ...] = (
    ("_product_id", "product_id"),
    ("_qty", "qty"),
    ("_line_subtotal", "line_subtotal"),
    ("_line_total", "line_total"),
)


def item_attribute_pivot(itemmeta: DataFrame) -> DataFrame:
    """Product, quantity and line amounts per order item, plus how many
    distinct product ids the item carries (above 1: edited to another product)."""
    aggs = [attribute_max(k, alias) for k, alias in ITEM_ATTRIBUTE_KEYS]
    aggs.append(F.count_distinct(F.when(F.col("meta_key") == "_product_id", F.col("meta_value")))
                .alias("product_values"))
    return itemmeta.groupBy("order_item_id").agg(*aggs)
