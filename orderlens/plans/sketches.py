"""Approximate answers with stated error bounds.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both merge partial
sketches across tasks, so memory per task stays fixed however large a
group gets.  Heavy hitters are counted exactly, which meets any error bound
and still aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.labels import channel_label, platform_label
from orderlens.functions.text import month_start, plain_decimal
from orderlens.operators.attributes import pivot_attributes
from orderlens.operators.filters import valid_orders
from orderlens.sources.store import materialize
from orderlens.operators.joins import IdSet, keep_ids, line_items
from orderlens.operators.notes import one_row_per_order
from orderlens.plans import params
from orderlens.plans.reports import channel_report_rows
from orderlens.sources.tables import ShopTables

# Rank accuracy of the quantile summaries: 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_phones_by_channel(tables: ShopTables, start, end, lg_config_k: int = 14) -> DataFrame:
    """Channel report rows per note month and channel, with an estimate of
    their distinct phone texts.

    The HyperLogLog sketch with ``2**lg_config_k`` buckets has a relative
    standard error of about 1.04 / sqrt(2**lg_config_k) (0.8% for 14); small
    groups are held as exact coupon lists, so their counts are exact but for
    rare hash collisions.  The sketch skips empty text, so an empty phone is
    counted beside it.
    """
    rows = channel_report_rows(tables, start, end)
    return (rows.groupBy(month_start("date_time").alias("note_month"),
                         channel_label("ord_category").alias("shop_sale"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.hll_sketch_agg("phone_number", lg_config_k).alias("_sketch"),
                 F.max((F.col("phone_number") == "").cast("int")).alias("_empty"))
            .select("note_month", "shop_sale", "orders",
                    (F.hll_sketch_estimate("_sketch") + F.coalesce("_empty", F.lit(0)))
                    .cast("double").alias("phones_estimate")))


def approx_order_total_quantiles(tables: ShopTables, start, end, currency: str = "VND") -> DataFrame:
    """Median, 90th and 99th percentile of plain-decimal totals of valid orders
    in ``currency``, per platform of the first note (NULL without one)."""
    orders = valid_orders(tables.posts, start, end).select("id")
    keys = (("_order_total", "total_order"), ("_order_currency", "currency"))
    attrs = IdSet.of(orders, "id").aggregate(tables.postmeta, "post_id",
                                             lambda m: pivot_attributes(m, "post_id", keys, only_keys=True))
    typed = (attrs.where(F.col("currency") == currency)
             .select("post_id", plain_decimal("total_order").alias("total"))
             .where(F.col("total").isNotNull()))
    typed = materialize(typed, "order-totals")
    notes = IdSet.of(typed, "post_id").aggregate(tables.order_notes, "order_id", one_row_per_order)
    labelled = typed.join(notes, typed["post_id"] == notes["order_id"], "left") \
        .select("total", platform_label("ord_category").alias("platform"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (labelled.groupBy("platform").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("platform", "n", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(18,2)").alias("p99")))


def approx_note_delay_quantiles(tables: ShopTables) -> DataFrame:
    """Median and 95th percentile of seconds from order time to first timed
    note, per sales channel of that note."""
    orders = tables.posts.where((F.col("post_type") == "shop_order") & F.col("post_date").isNotNull()) \
        .select("id", "post_date")
    # Notes are folded per order first, then meet the orders on unique keys.
    first = one_row_per_order(tables.order_notes.where(F.col("date_time").isNotNull()))
    delays = first.join(orders, first["order_id"] == orders["id"]).select(
        channel_label("ord_category").alias("shop_sale"),
        F.timestamp_diff("SECOND", F.col("post_date"), F.col("date_time")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95], QUANTILE_ACCURACY)
    return (delays.groupBy("shop_sale").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("shop_sale", "n", F.col("_q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p95_seconds")))


def heavy_hitter_products(tables: ShopTables, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all line items that carry a product id."""
    items = line_items(tables.order_items).select("order_item_id")
    product = (keep_ids(tables.order_itemmeta.where((F.col("meta_key") == "_product_id")
                                                    & F.col("meta_value").isNotNull()),
                        items, "order_item_id", "order_item_id")
               .groupBy("order_item_id").agg(F.max("meta_value").alias("product_id")))
    total = product.select(F.count(F.lit(1))).scalar()
    counts = product.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    return (counts.where(F.col("items") >= F.lit(support) * total)
            .select("product_id", F.col("items").cast("double").alias("items_estimate")))


def run_approx_distinct_phones_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_phones_by_channel(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START,
                                             params.STANDARD_END)


def run_approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_total_quantiles(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START,
                                        params.STANDARD_END)


def run_approx_note_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_note_delay_quantiles(ShopTables.from_parquet(spark, data_dir))


def run_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_products(ShopTables.from_parquet(spark, data_dir), 0.01)


# Reference SQL of the standard runs (exact counts; the estimates must lie within the stated bounds).
HEAVY_HITTER_PRODUCTS_SQL = """
WITH p AS (
  SELECT i.order_item_id, max(m.meta_value) AS product_id
  FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
  WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id' AND m.meta_value IS NOT NULL
  GROUP BY i.order_item_id
)
SELECT product_id, CAST(count(*) AS DOUBLE) AS items_estimate FROM p GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM p)
"""
