"""Billing phones one typing error apart.

A typing error replaces, adds or leaves out one digit, or swaps two neighbours.  Two such
phones agree in a text that is left when at most one digit is deleted from each, so phones
meet by these texts instead of each being compared with all others.  At most about a hundred
phones can share one, and a precise test follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.filters import valid_orders
from orderlens.sources.store import materialize
from orderlens.sources.tables import ShopTables


def national_number(phone: Column) -> Column:
    """A phone as 8 to 10 digits without country code and leading zeros, however it is spelled; else NULL."""
    digits = F.regexp_replace(F.regexp_replace(phone, r"[^0-9+]", ""), r"^(\+84)?0*", "")
    return F.when(digits.rlike(r"^[0-9]{8,10}$"), digits)


def order_phones(tables: ShopTables) -> DataFrame:
    """``order_id, phone``: every billing phone that a valid order has or once had."""
    earlier = tables.row_changes.where(F.col("source_table") == "postmeta").select(
        F.col("order_id").alias("post_id"), F.explode(F.array("before", "after")).alias("v")).select("post_id", "v.meta_key", "v.meta_value")
    values = tables.postmeta.select("post_id", "meta_key", "meta_value").unionByName(earlier).where(F.col("meta_key") == "_billing_phone")
    phones = values.select(F.col("post_id").alias("order_id"), national_number(F.col("meta_value")).alias("phone")).where(F.col("phone").isNotNull()).distinct()
    orders = valid_orders(tables.posts, with_period=False).select("id")
    return phones.join(orders, phones["order_id"] == orders["id"], "left_semi")


def _without(text: str, i: Column, skipped: int) -> Column:
    return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + skipped, F.lit(20)))


def _one_error(a: str, b: str) -> Column:
    """Whether one typing error turns ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.lit(20))) == F.col(b))
    return (F.levenshtein(F.col(a), F.col(b)) == 1) | swapped


def phone_typo_pairs(phones: DataFrame) -> DataFrame:
    """``phone_a, phone_b, orders_a, orders_b, orders_both`` for phones of ``order_id, phone`` one typing error apart."""
    phones = materialize(phones, "order-phones")
    counts = materialize(phones.groupBy("phone").agg(F.count("*").alias("orders")), "phones")
    shorter = F.transform(F.sequence(F.lit(1), F.length("phone")), lambda i: _without("phone", i, 1))
    keys = counts.select("phone", F.explode(F.array_distinct(F.concat(F.array("phone"), shorter))).alias("key"))
    met = keys.withColumnRenamed("phone", "phone_a").join(keys.withColumnRenamed("phone", "phone_b").hint("merge"), "key").where("phone_a < phone_b")
    pairs = materialize(met.where(_one_error("phone_a", "phone_b")).select("phone_a", "phone_b").distinct(), "phone-pairs")
    # Only orders with several phones can have both of a pair.
    several = phones.groupBy("order_id").agg(F.count("*").alias("n")).where("n > 1").select("order_id")
    mixed = materialize(phones.join(several.hint("merge"), "order_id", "left_semi"), "orders-with-phones")
    both = pairs.join(mixed.withColumnRenamed("phone", "phone_a").hint("merge"), "phone_a") \
        .join(mixed.withColumnRenamed("phone", "phone_b").hint("merge"), ["phone_b", "order_id"]) \
        .groupBy("phone_a", "phone_b").agg(F.count("*").alias("orders_both"))
    return (pairs.join(counts.toDF("phone_a", "orders_a").hint("merge"), "phone_a").join(counts.toDF("phone_b", "orders_b").hint("merge"), "phone_b")
            .join(both.hint("merge"), ["phone_a", "phone_b"], "left")
            .select("phone_a", "phone_b", "orders_a", "orders_b", F.coalesce("orders_both", F.lit(0)).alias("orders_both")))


def run_phone_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return phone_typo_pairs(order_phones(ShopTables.from_parquet(spark, data_dir)))


# Reference SQL: every phone beside all others.
PHONE_TYPO_PAIRS_SQL = r"""
WITH vals AS (
  SELECT post_id, meta_key, meta_value FROM postmeta
  UNION ALL SELECT order_id, before.meta_key, before.meta_value FROM row_changes WHERE source_table = 'postmeta'
  UNION ALL SELECT order_id, after.meta_key, after.meta_value FROM row_changes WHERE source_table = 'postmeta'
), phones AS (
  SELECT DISTINCT post_id, regexp_replace(regexp_replace(meta_value, '[^0-9+]', '', 'g'), '^(\+84)?0*', '') AS phone
  FROM vals WHERE meta_key = '_billing_phone' AND post_id IN (
    SELECT id FROM posts WHERE post_type = 'shop_order' AND post_status NOT IN ('trash', 'wc-cancelled'))
), p AS (SELECT * FROM phones WHERE regexp_matches(phone, '^[0-9]{8,10}$')),
counts AS (SELECT phone, count(*) AS orders FROM p GROUP BY phone)
SELECT a.phone AS phone_a, b.phone AS phone_b, a.orders AS orders_a, b.orders AS orders_b,
       (SELECT count(*) FROM p x JOIN p y ON x.post_id = y.post_id WHERE x.phone = a.phone AND y.phone = b.phone) AS orders_both
FROM counts a JOIN counts b ON a.phone < b.phone AND abs(length(a.phone) - length(b.phone)) <= 1
WHERE damerau_levenshtein(a.phone, b.phone) = 1
"""
