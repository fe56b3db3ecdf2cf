"""Buyers that sales channels share, for any period.

A sketch of the buyers of each day and channel is stored once.  Sketches of several days
merge into the one of their union, and those of two channels intersect, so every period is
answered from the stored sketches without reading its orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import CHANNEL_LABELS, UNDEFINED_CHANNEL
from orderlens.functions.labels import channel_label
from orderlens.operators.attributes import pivot_attributes
from orderlens.operators.filters import valid_orders
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.session import new_work_dir
from orderlens.sources import store
from orderlens.sources.tables import ShopTables

#: A sketch keeps up to 2**15 hashes (256 KB).  Up to that many buyers it counts exactly; beyond,
#: its standard error is 0.6 % of the buyers, for a shared number of those of either channel.
SKETCH_BITS = 15
SKETCH_SCHEMA = "day date, shop_sale string, buyers binary"


def store_daily_buyers(tables: ShopTables, folder: str) -> None:
    """Store a sketch of the buyers of each day and sales channel as a new version of ``folder``.

    A buyer is a phone of a valid order (of any type) that has a note of that day and channel.
    """
    orders = valid_orders(tables.posts, any_type=True, with_period=False).select("id")
    phones = pivot_attributes(tables.postmeta, "post_id", (("_billing_phone", "phone"),), only_keys=True).where(F.col("phone").isNotNull())
    # One row per order, day and channel: notes that say the same are folded before the joins.
    noted = tables.order_notes.where(F.col("date_time").isNotNull()) \
        .select("order_id", F.to_date("date_time").alias("day"), channel_label("ord_category").alias("shop_sale")).distinct()
    buyers = noted.join(phones.join(orders, phones["post_id"] == orders["id"], "left_semi"), F.col("order_id") == F.col("post_id"))
    # Hashed first, since a sketch skips empty text.
    sketches = buyers.groupBy("day", "shop_sale").agg(F.theta_sketch_agg(F.xxhash64("phone"), SKETCH_BITS).alias("buyers"))
    store.save_parquet(sketches.repartitionByRange("day").sortWithinPartitions("day"), folder)


def channel_buyer_overlap(spark: SparkSession, folder: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated buyers of every two channels from ``first_day`` to ``last_day`` and of both, from the stored sketches."""
    stored = store.read_parquet(spark, folder, SKETCH_SCHEMA).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    channels = store.materialize(stored.groupBy("shop_sale").agg(F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers")), "channel-buyers")
    # Each channel looks up those after it in the fixed list of labels.
    labels = F.array(*[F.lit(label) for label in sorted({*CHANNEL_LABELS.values(), UNDEFINED_CHANNEL})])
    first = channels.select(F.col("shop_sale").alias("channel_a"), F.col("buyers").alias("a"), F.explode(labels).alias("channel_b")).where("channel_a < channel_b")
    pairs = first.join(channels.select(F.col("shop_sale").alias("channel_b"), F.col("buyers").alias("b")), "channel_b")
    return pairs.select("channel_a", "channel_b", *[F.theta_sketch_estimate(sketch).cast("double").alias(name) for name, sketch in (
        ("buyers_a", F.col("a")), ("buyers_b", F.col("b")), ("buyers_both", F.theta_intersection("a", "b")))])


def run_channel_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "daily-buyers")
    store_daily_buyers(ShopTables.from_parquet(spark, data_dir), folder)
    return channel_buyer_overlap(spark, folder, *[dt.datetime.fromisoformat(day).date() for day in (params.STANDARD_START, params.STANDARD_END)])


# Reference SQL: exact numbers, which the sketches meet up to 2**SKETCH_BITS buyers.
CHANNEL_BUYER_OVERLAP_SQL = f"""
WITH phones AS ({_sql.attribute_pivot((("_billing_phone", "phone"),))}),
buyers AS (
  SELECT DISTINCT {_sql.channel_case('n.ord_category')} AS channel, a.phone
  FROM order_notes n JOIN posts p ON p.id = n.order_id JOIN phones a ON a.post_id = n.order_id
  WHERE {_sql.valid_order_where("p", None, None, any_type=True, with_period=False)} AND a.phone IS NOT NULL
    AND CAST(n.date_time AS DATE) BETWEEN DATE '{params.STANDARD_START[:10]}' AND DATE '{params.STANDARD_END[:10]}'
), sizes AS (SELECT channel, count(*) AS n FROM buyers GROUP BY channel),
shared AS (SELECT a.channel AS x, b.channel AS y, count(*) AS n FROM buyers a JOIN buyers b ON a.phone = b.phone AND a.channel < b.channel GROUP BY 1, 2)
SELECT a.channel AS channel_a, b.channel AS channel_b, CAST(a.n AS DOUBLE) AS buyers_a, CAST(b.n AS DOUBLE) AS buyers_b,
       CAST(coalesce(s.n, 0) AS DOUBLE) AS buyers_both
FROM sizes a JOIN sizes b ON a.channel < b.channel LEFT JOIN shared s ON s.x = a.channel AND s.y = b.channel
"""
