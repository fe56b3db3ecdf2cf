"""Groups of products bought together, forecasts of orders and repaired product links."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderlens.plans import forecast, product_groups, product_links
from orderlens.plans.analytics import order_baskets
from orderlens.sources.tables import ShopTables


def closed_by_intersection(orders, least):
    """All intersections of orders; each is closed."""
    found = set()
    for order in orders:
        found |= {order} | {order & other for other in found}
    counts = {group: sum(group <= order for order in orders) for group in found if group}
    return {(tuple(sorted(group)), n) for group, n in counts.items() if n >= least}


def test_closed_groups_match_intersections(spark):
    rng = random.Random(5)
    orders = [frozenset(item for item in range(12) if rng.random() < 0.25 + 0.5 * (item > 8)) for _ in range(60)]
    orders += [frozenset(range(20, 60))] * 7 + [frozenset({1, 2, 3})] * 9 + [frozenset({11})]
    orders = [order | {99} for order in orders]  # one item is in every order
    table = spark.createDataFrame([(sorted(order),) for order in orders], "items array<long>")
    want = closed_by_intersection(orders, 5)
    for task_orders in (1000, 20, 1):  # all in tasks, mixed, and all counted by Spark
        if task_orders == 1:
            want = closed_by_intersection(orders, 25)
        got = product_groups.closed_groups(table, 25 if task_orders == 1 else 5, task_orders).collect()
        assert len(got) == len(want)
        assert {(tuple(row["items"]), row["orders"]) for row in got} == want
    assert product_groups.closed_groups(table.limit(0), 5).count() == 0


def test_product_groups_of_shop_orders(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = ShopTables.from_parquet(spark, f"{data_root}/{folder}")
        period = ("2022-01-01T00:00", "2024-12-31T23:59")
        baskets = order_baskets(tables, *period).groupBy("order_id").agg(F.collect_set("product_id").alias("p")).collect()
        want = {found for found in closed_by_intersection([frozenset(row["p"]) for row in baskets if len(row["p"]) > 2], 3) if len(found[0]) > 2}
        got = product_groups.product_group_orders(tables, *period, min_orders=3).collect()
        assert {(tuple(row["products"]), row["orders"]) for row in got} == want and len(got) == len(want)
        assert all(row["size"] == len(row["products"]) for row in got)


def test_forecast_beats_repeating_the_last_weeks(spark, data_root):
    tables = ShopTables.from_parquet(spark, f"{data_root}/sf0.01")
    for start in (dt.datetime(2023, 6, 1), dt.datetime(2024, 3, 5), dt.datetime(2024, 12, 1)):
        rows = forecast.product_order_forecast(tables, start).collect()
        moment = dt.timedelta(microseconds=1)
        counts = [dict(order_baskets(tables, first, first + forecast.PERIOD - moment).groupBy("product_id").count().collect())
                  for first in (start - forecast.PERIOD, start)]
        earlier = order_baskets(tables, dt.datetime.min, start - moment).select("product_id").distinct().collect()
        assert sorted(row["product_id"] for row in rows) == sorted(row["product_id"] for row in earlier)
        assert all(row["orders_before"] == counts[0].get(row["product_id"], 0) and row["orders_expected"] >= 0 for row in rows)
        errors = [sum((row[column] - counts[1].get(row["product_id"], 0)) ** 2 for row in rows) for column in ("orders_expected", "orders_before")]
        assert errors[0] <= errors[1], (start, errors)


def test_forecast_without_a_year_of_orders(spark, data_root):
    tables = ShopTables.from_parquet(spark, f"{data_root}/sf0.001")
    rows = forecast.product_order_forecast(tables, "2022-06-01T00:00").collect()
    assert rows and all(row["orders_expected"] == row["orders_before"] for row in rows)
    assert forecast.product_order_forecast(tables, "2020-01-01T00:00").count() == 0


def test_product_links(spark):
    stock = spark.createDataFrame([(1, "Tint  Rose"), (2, "tint rose"), (3, "Tint"), (4, "Kem Dũ"), (5, " ")], "product_id long, product_name string")
    items = spark.createDataFrame([(i, 7, name, "line_item") for i, name in enumerate(
        ["x", "x", "TINT rose 03", "Tint Rosewood", "Kem Dũ", "Tints", "x", ""])], "order_item_id long, order_id long, order_item_name string, order_item_type string")
    meta = spark.createDataFrame([(0, "_product_id", "1"), (0, "_product_id", " 2"), (1, "_product_id", " 3 "), (1, "_product_id", "2\t"),
                                  (2, "_product_id", "0"), (6, "_qty", "1"), (6, "_product_id", None)], "order_item_id long, meta_key string, meta_value string")
    found = product_links.product_link_repair(ShopTables.from_frames(spark, {"stock": stock, "order_items": items.union(items), "order_itemmeta": meta}))
    assert {row["order_item_id"]: (row["found_by"], row["product_ids"]) for row in found.collect()} == {
        1: ("id", [2, 3]), 2: ("name", [1, 2]), 3: ("name", [3]), 4: ("name", [4]), 5: ("none", []), 6: ("none", []), 7: ("none", [])}
    assert found.count() == 7
