"""Buyers behind orders: contact components and first-time phones.

Contact components link orders that share a billing phone or e-mail,
transitively: every order is linked to the smallest order of each of its
contacts, and the components of those links are found in a number of rounds
that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import month_start
from orderlens.operators.attributes import pivot_attributes
from orderlens.operators.components import connected_components
from orderlens.operators.filters import valid_orders
from orderlens.sources.store import materialize
from orderlens.sources.tables import ShopTables


def order_contacts(tables: ShopTables) -> tuple[DataFrame, DataFrame]:
    """Valid orders (any date) and their contact edges ``(order_id, contact)``.

    A phone is its text maximum with surrounding white space removed; an
    e-mail is trimmed and lower-cased; empty values are no contact.
    """
    orders = valid_orders(tables.posts, with_period=False).select(F.col("id").alias("order_id"))
    # Folded per post first (partial aggregation), then joined on unique keys.
    attrs = pivot_attributes(tables.postmeta, "post_id", (("_billing_phone", "phone"), ("_billing_email", "email")),
                             only_keys=True)
    attrs = attrs.join(orders, attrs["post_id"] == orders["order_id"], "inner").drop("order_id")
    def strip(c: str):
        return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")

    phone = strip("phone")
    email = F.lower(strip("email"))
    edges = attrs.select(F.col("post_id").alias("order_id"), F.explode(F.array(
        F.when(phone != "", F.concat(F.lit("p:"), phone)),
        F.when(email != "", F.concat(F.lit("e:"), email)))).alias("contact")) \
        .where(F.col("contact").isNotNull())
    return orders, edges


def contact_components(orders: DataFrame, edges: DataFrame) -> DataFrame:
    """``order_id, component`` (the smallest order id linked to it)."""
    edges = materialize(edges, "contact-edges")
    # All orders of a contact are linked through its smallest one; stored first, so that Spark
    # can split the join of a contact that very many orders share.
    least = materialize(edges.groupBy("contact").agg(F.min("order_id").alias("least")), "contact-least")
    groups = connected_components(edges.join(least, "contact"), "order_id", "least")
    return (orders.join(groups, orders["order_id"] == groups["node"], "left")
            .select("order_id", F.coalesce(F.col("component"), F.col("order_id")).alias("component")))


def customer_contact_components(tables: ShopTables) -> DataFrame:
    """Every valid order with its contact component and the component's size."""
    orders, edges = order_contacts(tables)
    components = contact_components(orders, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("order_id", "component", "size")


def new_vs_returning_phones(tables: ShopTables) -> DataFrame:
    """Per month: orders that are their phone's first (by time, then id),
    orders from phones seen before, and phones buying for the first time."""
    orders = tables.posts.where(F.col("post_date").isNotNull())
    orders = valid_orders(orders, with_period=False).select("id", "post_date")
    phone = pivot_attributes(tables.postmeta, "post_id", (("_billing_phone", "phone"),), only_keys=True)
    with_phone = orders.join(phone, orders["id"] == phone["post_id"]).where(F.col("phone").isNotNull()) \
        .select("id", "post_date", "phone")
    # Each phone has exactly one first order, so per month: new orders = new phones =
    # phones whose first order falls in it, and returning = all orders minus new ones.
    # No order meets its phone's first order in a join, so a phone on a third of all
    # orders costs nothing extra.
    first = (with_phone.groupBy("phone").agg(F.min(F.struct("post_date", "id")).alias("_first"))
             .groupBy(month_start("_first.post_date").alias("order_month"))
             .agg(F.count(F.lit(1)).alias("new_orders")))
    total = with_phone.groupBy(month_start("post_date").alias("order_month")).agg(F.count(F.lit(1)).alias("all"))
    joined = total.join(first, "order_month", "left").fillna(0, ["new_orders"])
    return joined.select("order_month", F.col("new_orders").cast("bigint").alias("new_orders"),
                         (F.col("all") - F.col("new_orders")).cast("bigint").alias("returning_orders"),
                         F.col("new_orders").cast("bigint").alias("new_phones"))


def run_customer_contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_contact_components(ShopTables.from_parquet(spark, data_dir))


def run_new_vs_returning_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_returning_phones(ShopTables.from_parquet(spark, data_dir))


# Reference SQL of the standard runs.
NEW_VS_RETURNING_PHONES_SQL = """
WITH o AS (
  SELECT p.id, p.post_date, m.phone FROM posts p
  JOIN (SELECT post_id, max(meta_value) AS phone FROM postmeta WHERE meta_key = '_billing_phone'
        GROUP BY post_id) m ON m.post_id = p.id
  WHERE p.post_type = 'shop_order' AND p.post_status IS NOT NULL
    AND p.post_status NOT IN ('trash', 'wc-cancelled') AND p.post_date IS NOT NULL AND m.phone IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY post_date, id) = 1 AS is_new FROM o
)
SELECT CAST(date_trunc('month', post_date) AS DATE) AS order_month,
       count(*) FILTER (WHERE is_new) AS new_orders, count(*) FILTER (WHERE NOT is_new) AS returning_orders,
       count(DISTINCT phone) FILTER (WHERE is_new) AS new_phones
FROM r GROUP BY 1
"""
