"""Groups of three or more products that are often bought together.

A group stands for all smaller ones that the same orders contain, so a combo of forty
products is one row and not 2^40.  Such closed groups form a tree: a group is extended by a
later product, then by every product that all remaining orders contain, and counts only if
none of those comes before the extending one.  So each group is found exactly once.

The orders behind one extension go to one task while they are few; there, the orders of each
product are a bitmap, and groups come from intersecting these.  An extension with more orders
than that is counted by Spark and extended once more, so no task holds a popular product's orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import params
from orderlens.plans.analytics import order_baskets
from orderlens.sources.store import materialize
from orderlens.sources.tables import ShopTables

#: An extension contained in more orders than this is not searched within one task.
TASK_ORDERS = 50_000


def _bitmap(places: np.ndarray, size: int) -> int:
    bits = np.zeros(size, dtype=bool)
    bits[places] = True
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def groups_within(orders: list[np.ndarray], known: set[int], added: int, min_orders: int) -> Iterator[tuple[list[int], int]]:
    """Closed groups, with their number of orders, that extend ``known`` by ``added`` or by ``added`` and later items.

    ``orders`` are the item sets of all orders that contain ``known`` and ``added``.
    """
    places, items = np.repeat(np.arange(len(orders)), [len(order) for order in orders]), np.concatenate(orders)
    by_item = np.argsort(items, kind="stable")
    found, starts = np.unique(items[by_item], return_index=True)
    bitmaps = {int(item): _bitmap(part, len(orders)) for item, part in zip(found, np.split(places[by_item], starts[1:]), strict=True)
               if len(part) >= min_orders}
    waiting = [(known, added, bitmaps)]
    while waiting:
        known, added, bitmaps = waiting.pop()
        shared = bitmaps[added]
        within = {item: both for item, bitmap in bitmaps.items() if (both := bitmap & shared).bit_count() >= min_orders}
        group = {item for item, bitmap in within.items() if bitmap == shared}
        if any(item < added and item not in known for item in group):
            continue  # found where that earlier item was added
        yield sorted(group), shared.bit_count()
        waiting.extend((group, item, within) for item in within if item > added and item not in group)


def closed_groups(orders: DataFrame, min_orders: int, task_orders: int = TASK_ORDERS) -> DataFrame:
    """``items, orders`` of every closed group in at least ``min_orders`` of the ``orders``, one row each with an array ``items``."""

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(groups_within(list(rows["items"]), set(key[0]), key[1], min_orders), columns=["items", "orders"])

    found = orders.sparkSession.createDataFrame([], "items array<long>, orders long")
    extended = orders.select(F.array().cast("array<long>").alias("known"), F.lit(-1).cast("long").alias("added"), "items")
    while True:
        later = F.filter("items", lambda item: (item > F.col("added")) & ~F.array_contains("known", item))
        tried = extended.select("known", F.explode(later).alias("added"), "items")
        counts = materialize(tried.groupBy("known", "added").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders), "extensions")
        few = tried.join(counts.where(F.col("orders") <= task_orders), ["known", "added"], "left_semi")
        found = found.unionByName(few.groupBy("known", "added").applyInPandas(search, "items array<long>, orders long"))
        many = counts.where(F.col("orders") > task_orders)
        if many.isEmpty():
            return found
        in_all = (tried.join(many, ["known", "added"]).select("known", "added", "orders", F.explode("items").alias("item"))
                  .groupBy("known", "added", "orders", "item").agg(F.count("*").alias("n")).where("n = orders")
                  .groupBy("known", "added", "orders").agg(F.array_sort(F.collect_list("item")).alias("group")))
        new = materialize(in_all.where("not exists(group, item -> item < added and not array_contains(known, item))"), "popular-groups")
        found = found.unionByName(new.select(F.col("group").alias("items"), "orders"))
        extended = materialize(tried.join(new.drop("orders"), ["known", "added"]).select(F.col("group").alias("known"), "added", "items"),
                               "orders-of-popular-groups")


def product_group_orders(tables: ShopTables, start, end, min_orders: int = 10, task_orders: int = TASK_ORDERS) -> DataFrame:
    """``products, size, orders``: closed groups of three or more products in at least ``min_orders`` valid orders.

    Product ids are texts as stored, in binary order.  Any group not listed is in as many orders
    as the most frequent listed group around it, or in fewer than ``min_orders``.  An order is
    copied once per frequent product in it, so a very large one costs the square of its products.
    """
    baskets = materialize(order_baskets(tables, start, end).select("order_id", "product_id"), "baskets")
    # Rare products get the low numbers: popular ones then have few later products to be extended by.
    numbered = materialize(baskets.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders)
                           .orderBy("n", "product_id").select("product_id", F.monotonically_increasing_id().alias("item")), "frequent-products")
    orders = baskets.join(numbered, "product_id").groupBy("order_id").agg(F.collect_list("item").alias("items")).where("size(items) >= 3")
    groups = closed_groups(materialize(orders.select("items"), "order-items"), min_orders, task_orders).where("size(items) >= 3")
    named = groups.select(F.col("items").alias("group"), "orders", F.explode("items").alias("item")).join(numbered, "item")
    named = named.groupBy("group", "orders").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    return named.select("products", F.size("products").cast("long").alias("size"), "orders")


def run_product_group_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_group_orders(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START, params.STANDARD_END)
