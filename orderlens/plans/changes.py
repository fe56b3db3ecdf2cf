"""The order change feed, as batch jobs.

``order_changes`` lists, in arrival order (``change_id``), which order was
touched in which table.  Events may arrive twice (same ``change_id``), late,
or without a time.  These jobs give the latest change per order, the work
list of an incremental refresh, a de-duplicated feed, and the merge of
fresh report rows for changed orders into an earlier report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.filters import ntz_literal, to_timestamp_bound
from orderlens.operators.joins import drop_ids, keep_ids
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.plans.reports import PRODUCT_ORDER_REPORT_SQL, product_order_report
from orderlens.session import new_work_dir
from orderlens.sources import sheet, store
from orderlens.sources.tables import ShopTables


def latest_change_key() -> F.Column:
    """Orders changes by time (NULL lowest), then arrival; the maximum is the latest."""
    return F.struct(F.col("changed_at").isNotNull().alias("has_time"), F.col("changed_at").alias("t"),
                    F.col("change_id").alias("id"), F.col("change_kind").alias("kind"),
                    F.col("source_table").alias("source"))


def latest_change_per_order(changes: DataFrame) -> DataFrame:
    """Per order: the latest change's time, kind and table, how many distinct
    changes it had and whether it was ever deleted.  Repeated deliveries
    change nothing (``max`` and distinct counts ignore copies)."""
    grouped = changes.groupBy("order_id").agg(
        F.max("changed_at").alias("last_changed_at"),
        F.max(latest_change_key()).alias("_last"),
        F.count_distinct("change_id").alias("changes"),
        F.max((F.col("change_kind") == "delete").cast("int")).alias("_deleted"))
    return grouped.select("order_id", "last_changed_at", F.col("_last.kind").alias("last_kind"),
                          F.col("_last.source").alias("last_source"), "changes",
                          (F.coalesce(F.col("_deleted"), F.lit(0)) == 1).alias("deleted"))


def changed_since(changes: DataFrame, since) -> DataFrame:
    """Change rows after ``since``; with ``since`` None every row counts,
    including rows without a time."""
    if since is None:
        return changes
    return changes.where(F.col("changed_at") > ntz_literal(to_timestamp_bound(since, "since")))


def changed_orders_since(changes: DataFrame, since) -> DataFrame:
    """Orders touched after ``since``: first such time, distinct changes and
    the sorted source tables (at most the few shop tables)."""
    rows = changed_since(changes, to_timestamp_bound(since, "since"))
    return rows.groupBy("order_id").agg(
        F.min("changed_at").alias("first_changed_at"),
        F.count_distinct("change_id").alias("changes"),
        F.array_sort(F.collect_set("source_table")).alias("sources"))


def change_feed_dedup(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (copies are identical)."""
    return changes.dropDuplicates(["change_id"])


def write_clean_feed(feed: DataFrame, folder: str) -> str:
    """Store the feed in arrival order as a new version of ``folder``:
    range-partitioned and sorted on ``change_id`` so files follow one another."""
    return store.save_parquet(feed.repartitionByRange("change_id").sortWithinPartitions("change_id"), folder)


def report_upsert_changed_orders(tables: ShopTables, earlier: DataFrame, since, start, end, products,
                                 platforms="All") -> DataFrame:
    """The earlier report with every changed order's row replaced by its
    fresh report row (or dropped when the order no longer qualifies).

    Only changed orders are recomputed: their ids semi-join the order
    tables before the report is built.
    """
    since_ts = None if since is None else to_timestamp_bound(since, "since")
    changed = changed_since(tables.order_changes, since_ts).select("order_id").distinct()
    scoped = tables.with_table("posts", keep_ids(tables.posts, changed, "id", "order_id"))
    fresh = product_order_report(scoped, start, end, products, platforms)
    kept = drop_ids(earlier, changed, "id", "order_id")
    return kept.unionByName(fresh.select(*earlier.columns))


def run_latest_change_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_change_per_order(ShopTables.from_parquet(spark, data_dir).order_changes)


def run_changed_orders_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_orders_since(ShopTables.from_parquet(spark, data_dir).order_changes, params.STANDARD_SINCE)


def run_change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean feed to a fresh work folder and returns it, read back."""
    feed = change_feed_dedup(ShopTables.from_parquet(spark, data_dir).order_changes)
    path = write_clean_feed(feed, new_work_dir(spark, "clean-feed"))
    return spark.read.parquet(path)


def run_report_upsert_changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report stored in the sheet (the earlier export) is merged with fresh
    rows for orders changed since the standard time; the merged report is
    written as the stored report table and returned, read back."""
    tables = ShopTables.from_parquet(spark, data_dir)
    earlier = sheet.sheet_as_report(tables.sheet_rows)
    merged = report_upsert_changed_orders(tables, earlier, params.STANDARD_SINCE, params.STANDARD_START,
                                          params.STANDARD_END, params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)
    path = store.save_parquet(merged, new_work_dir(spark, "stored-report"))
    return spark.read.parquet(path)


# Reference SQL of the standard runs.
LATEST_CHANGE_PER_ORDER_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
r AS (SELECT order_id, change_kind, source_table,
             row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) AS rn
      FROM c)
SELECT c.order_id, max(c.changed_at) AS last_changed_at, any_value(r.change_kind) AS last_kind,
       any_value(r.source_table) AS last_source, count(DISTINCT c.change_id) AS changes,
       bool_or(c.change_kind = 'delete') AS deleted
FROM c JOIN r ON r.order_id = c.order_id AND r.rn = 1
GROUP BY c.order_id
"""

CHANGED_ORDERS_SINCE_SQL = f"""
SELECT order_id, min(changed_at) AS first_changed_at, count(DISTINCT change_id) AS changes,
       list_sort(list(DISTINCT source_table)) AS sources
FROM order_changes WHERE changed_at > TIMESTAMP '{dt.datetime.fromisoformat(params.STANDARD_SINCE).isoformat(sep=" ")}'
GROUP BY order_id
"""

CHANGE_FEED_DEDUP_SQL = "SELECT DISTINCT change_id, order_id, source_table, change_kind, changed_at FROM order_changes"

REPORT_UPSERT_CHANGED_ORDERS_SQL = f"""
WITH s AS (
  SELECT TRY_CAST(col_a AS BIGINT) AS id, row_no, col_b, col_c, col_d, col_e, col_f FROM sheet_rows
  WHERE row_no >= 2 AND col_a IS NOT NULL
), e AS (
  SELECT id, col_b AS create_time, col_c AS ord_category, col_d AS phone_number, col_e AS name, col_f AS total_order
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_no) AS rn FROM s WHERE id IS NOT NULL) WHERE rn = 1
), changed AS (
  SELECT DISTINCT order_id FROM order_changes WHERE changed_at > {_sql.ts(params.STANDARD_SINCE)}
)
SELECT * FROM e WHERE id NOT IN (SELECT order_id FROM changed)
UNION ALL
SELECT * FROM ({PRODUCT_ORDER_REPORT_SQL}) r WHERE id IN (SELECT order_id FROM changed)
"""
