"""Denormalised tables and stored snapshots.

orders_wide_snapshot / order_lines_wide
    One wide row per order or line item, with pivoted attributes, first
    note, labels and typed values, written partitioned by month.
shop_snapshot_ingest
    Copies the shop tables into Parquet snapshots with declared schemas,
    quarantining rows without a key and counting repeats.
monthly_product_order_reports
    The product report for every month of the data, stored one partition
    per month; re-running a month replaces only that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.labels import channel_label, expand_platforms, platform_label
from orderlens.functions.text import digits_to_long, format_sheet_time, month_start, plain_decimal
from orderlens.operators.attributes import pivot_attributes
from orderlens.operators.filters import normalize_products
from orderlens.operators.joins import IdSet, keep_ids, line_items, orders_containing
from orderlens.operators.notes import one_row_per_order
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.session import new_work_dir
from orderlens.sources import store
from orderlens.sources.schemas import ENTITY_COLUMNS, KEY_COLUMNS, SHOP_TABLES
from orderlens.sources.tables import ShopTables

WIDE_ORDER_KEYS = (("_billing_phone", "phone_number"), ("_shipping_first_name", "name"),
                   ("_order_total", "total_order"), ("_billing_email", "email"),
                   ("_payment_method", "payment_method"))


def orders_wide_snapshot(tables: ShopTables) -> DataFrame:
    """Every order post (any status) with attributes, first note, labels and typed total."""
    orders = tables.posts.where(F.col("post_type") == "shop_order").select("id", "post_date", "post_status")
    # Every order is wanted, so attributes and notes are folded per order first
    # (partial aggregation before the shuffle) and joined on unique keys.
    attrs = pivot_attributes(tables.postmeta, "post_id", WIDE_ORDER_KEYS, only_keys=True)
    notes = one_row_per_order(tables.order_notes)
    return (orders.join(attrs, orders["id"] == attrs["post_id"], "left")
            .join(notes, F.col("id") == notes["order_id"], "left")
            .select("id", "post_date", "post_status", "phone_number", "name", "total_order", "email",
                    "payment_method", F.col("date_time").alias("note_time"), "ord_category",
                    channel_label("ord_category").alias("shop_sale"),
                    platform_label("ord_category").alias("platform"),
                    plain_decimal("total_order").alias("total")))


def order_lines_wide(tables: ShopTables) -> DataFrame:
    """Every line item of an order post with its order, product, typed
    quantity and amount, and whether the product is in stock's catalog."""
    orders = tables.posts.where(F.col("post_type") == "shop_order") \
        .select(F.col("id").alias("order_id"), "post_date", "post_status")
    items = line_items(tables.order_items).join(orders, "order_id") \
        .select("order_item_id", "order_id", "post_date", "post_status",
                F.col("order_item_name").alias("item_name"))
    keys = (("_product_id", "product_id"), ("_qty", "qty_text"), ("_line_total", "line_total_text"))
    meta = keep_ids(tables.order_itemmeta.where(F.col("meta_key").isin([k for k, _ in keys])),
                    items, "order_item_id", "order_item_id")
    attrs = pivot_attributes(meta, "order_item_id", keys)
    stocked = tables.stock.select(F.col("product_id").cast("string").alias("product_id")).distinct() \
        .withColumn("in_catalog", F.lit(True))
    return (items.join(attrs, "order_item_id", "left").join(stocked, "product_id", "left")
            .select("order_item_id", "order_id", "post_date", "post_status", "item_name", "product_id",
                    digits_to_long("qty_text").alias("qty"), plain_decimal("line_total_text").alias("line_total"),
                    F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")))


def write_by_month(df: DataFrame, folder: str, time_col: str = "post_date",
                   partition_col: str = "post_month", order_col: str | None = None) -> str:
    """Store a table as a new version of ``folder``, partitioned by the month
    of ``time_col``.  Returns the version path.

    Rows are range-partitioned on (month, ``order_col``) before writing, so
    a busy month is split across tasks instead of landing in one, and each
    task writes a few large files sorted by ``order_col``.
    """
    order_col = order_col or df.columns[0]
    rows = (df.withColumn(partition_col, F.date_format(month_start(time_col), "yyyy-MM"))
            .repartitionByRange(partition_col, order_col).sortWithinPartitions(partition_col, order_col))
    return store.save_parquet(rows, folder, [partition_col])


def read_by_month(spark: SparkSession, folder: str, columns) -> DataFrame:
    """The latest stored version of a month-partitioned table."""
    return spark.read.parquet(store.latest_version(spark, folder)).select(*columns)


def ingest_snapshots(tables: ShopTables, target: str, names=SHOP_TABLES) -> DataFrame:
    """Copy each table to ``<target>/<name>`` as Parquet (posts partitioned by
    month of ``post_date``), rows with a NULL key to ``<target>/_quarantine/<name>``.

    Returns per table: rows read, repeated rows (rows minus distinct rows)
    and rows quarantined.  The source decides how reads are split: JDBC
    sources read by id ranges in parallel, files by splits.
    """
    stats = []
    for name in names:
        df = tables.table(name)
        key = F.col(KEY_COLUMNS[name])
        good = df.where(key.isNotNull())
        if name == "posts":
            copied = write_by_month(good, f"{target}/{name}", order_col="id")
        else:
            # Sorted by the entity column, so id filters skip whole row groups when read; the key
            # column spreads an entity with a large part of the rows over several tasks.
            order = list(dict.fromkeys((ENTITY_COLUMNS[name], KEY_COLUMNS[name])))
            copied = store.save_parquet(good.repartitionByRange(*order).sortWithinPartitions(*order), f"{target}/{name}")
        quarantined = store.save_parquet(df.where(key.isNull()), f"{target}/_quarantine/{name}")
        # Counted from what was stored, so the figures match the copy even when the source changes meanwhile.
        read = tables.spark.read
        stored = read.schema(df.schema).parquet(copied).select(df.columns).unionByName(read.schema(df.schema).parquet(quarantined))
        stats.append(stored.groupBy(df.columns).agg(F.count("*").alias("copies")).agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
            F.coalesce(F.sum(F.when(key.isNull(), F.col("copies"))), F.lit(0)).alias("null_keys")))
    result = stats[0]
    for part in stats[1:]:
        result = result.unionByName(part)
    return result


def month_report_rows(tables: ShopTables, products, platforms="All", months=None) -> DataFrame:
    """Product report rows of every month (or of ``months``, first days as
    'YYYY-MM-01' text or dates), tagged with ``report_month``.

    Each month's period ends at 23:59:00 of its last day, as the form sends
    it, so an order placed later that minute falls in no month.  One pass
    over the tables serves every month.
    """
    if not isinstance(products, DataFrame):
        products = normalize_products(products)
    codes = expand_platforms(platforms)
    month = month_start("post_date")
    month_end = F.to_timestamp_ntz(F.concat(F.last_day("post_date").cast("string"), F.lit(" 23:59:00")))
    posts = tables.posts.where(F.col("post_date").isNotNull() & (F.col("post_date") <= month_end))
    if months is not None:
        wanted = [str(m)[:7] for m in months]
        posts = posts.where(F.date_format(month_start("post_date"), "yyyy-MM").isin(wanted))
    orders = (posts.where(F.col("post_type") == "shop_order")
              .where(F.col("post_status").isNotNull() & ~F.col("post_status").isin("trash", "wc-cancelled"))
              .select("id", month.alias("report_month")))
    orders = keep_ids(orders, orders_containing(tables.order_items, tables.order_itemmeta, products),
                      "id", "order_id")
    orders = store.materialize(orders, "month-orders")
    candidates = IdSet.of(orders, "id")
    notes = tables.order_notes.where(F.col("ord_category").isin(codes)).select("order_id", "date_time",
                                                                               "ord_category")
    notes = candidates.aggregate(notes, "order_id", one_row_per_order)
    attrs = candidates.aggregate(tables.postmeta, "post_id", lambda m: pivot_attributes(m, "post_id"))
    rows = (orders.join(notes, orders["id"] == notes["order_id"])
            .join(attrs, F.col("id") == attrs["post_id"]))
    return rows.select("report_month", "id", format_sheet_time("date_time").alias("create_time"),
                       platform_label("ord_category").alias("ord_category"), "phone_number", "name", "total_order")


def write_month_partitions(rows: DataFrame, folder: str, months: list[str]) -> str:
    """Store report rows of ``months`` ('YYYY-MM') as a new version of
    ``folder``, partitioned by month, covering exactly those months.
    Readers take each month from the latest version covering it, so a
    re-run of one month replaces only that month, even when it is now
    empty.  Returns the version path."""
    return store.save_covering_version(
        rows.withColumn("month", F.date_format("report_month", "yyyy-MM")).repartitionByRange("month", "id"),
        folder, "month", months)


MONTH_REPORT_SCHEMA = ("report_month date, id bigint, create_time string, ord_category string, "
                       "phone_number string, name string, total_order string")


def read_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's rows from the latest version covering it."""
    return store.read_covering(spark, folder, MONTH_REPORT_SCHEMA + ", month string", "month").drop("month")


def months_between(spark: SparkSession, posts: DataFrame) -> list[str]:
    """Every calendar month from the earliest to the latest non-NULL post_date."""
    bounds = posts.agg(F.min("post_date").alias("lo"), F.max("post_date").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    year, month = bounds["lo"].year, bounds["lo"].month
    out = []
    while (year, month) <= (bounds["hi"].year, bounds["hi"].month):
        out.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def _std(spark, data_dir):
    return ShopTables.from_parquet(spark, data_dir)


ORDERS_WIDE_COLUMNS = ("id", "post_date", "post_status", "phone_number", "name", "total_order", "email",
                       "payment_method", "note_time", "ord_category", "shop_sale", "platform", "total")
ORDER_LINES_COLUMNS = ("order_item_id", "order_id", "post_date", "post_status", "item_name", "product_id",
                       "qty", "line_total", "in_catalog")


def run_orders_wide_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "orders-wide")
    write_by_month(orders_wide_snapshot(_std(spark, data_dir)), folder, order_col="id")
    return read_by_month(spark, folder, ORDERS_WIDE_COLUMNS)


def run_order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "order-lines-wide")
    write_by_month(order_lines_wide(_std(spark, data_dir)), folder, order_col="order_item_id")
    return read_by_month(spark, folder, ORDER_LINES_COLUMNS)


def run_shop_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "snapshots")
    stats = ingest_snapshots(_std(spark, data_dir), folder)
    return store.materialize(stats, "ingest-stats")


def run_monthly_product_order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _std(spark, data_dir)
    folder = new_work_dir(spark, "monthly-reports")
    months = months_between(spark, tables.posts)
    write_month_partitions(month_report_rows(tables, params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS),
                           folder, months)
    return read_month_partitions(spark, folder)


# Reference SQL of the standard runs.
ORDERS_WIDE_SNAPSHOT_SQL = f"""
SELECT p.id, p.post_date, p.post_status, a.phone_number, a.name, a.total_order, a.email, a.payment_method,
       n.date_time AS note_time, n.ord_category, {_sql.channel_case("n.ord_category")} AS shop_sale,
       {_sql.platform_case("n.ord_category")} AS platform, {_sql.plain_decimal("a.total_order")} AS total
FROM posts p
LEFT JOIN ({_sql.attribute_pivot(WIDE_ORDER_KEYS)}) a ON a.post_id = p.id
LEFT JOIN ({_sql.first_note()}) n ON n.order_id = p.id
WHERE p.post_type = 'shop_order'
"""

ORDER_LINES_WIDE_SQL = f"""
WITH a AS ({_sql.attribute_pivot((("_product_id", "product_id"), ("_qty", "qty"), ("_line_total", "line_total")),
                                 "order_itemmeta", "order_item_id")})
SELECT i.order_item_id, i.order_id, p.post_date, p.post_status, i.order_item_name AS item_name, a.product_id,
       CASE WHEN regexp_matches(a.qty, '^[0-9]+$') THEN TRY_CAST(a.qty AS BIGINT) END AS qty,
       {_sql.plain_decimal("a.line_total")} AS line_total,
       coalesce(a.product_id IN (SELECT CAST(product_id AS VARCHAR) FROM stock), false) AS in_catalog
FROM order_items i JOIN posts p ON p.id = i.order_id AND p.post_type = 'shop_order'
LEFT JOIN a ON a.order_item_id = i.order_item_id
WHERE i.order_item_type = 'line_item'
"""

SHOP_SNAPSHOT_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_read, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) "
    f"AS repeated_rows, count(*) FILTER (WHERE {KEY_COLUMNS[n]} IS NULL) AS null_keys FROM {n}"
    for n in SHOP_TABLES)

MONTHLY_PRODUCT_ORDER_REPORTS_SQL = f"""
WITH attrs AS ({_sql.attribute_pivot((("_billing_phone", "phone_number"), ("_shipping_first_name", "name"),
                                       ("_order_total", "total_order")))}),
n AS ({_sql.first_note(f"ord_category IN {_sql.in_list(expand_platforms(params.STANDARD_PLATFORMS))}")})
SELECT CAST(date_trunc('month', p.post_date) AS DATE) AS report_month, p.id,
       {_sql.sheet_time("n.date_time")} AS create_time, {_sql.platform_case("n.ord_category")} AS ord_category,
       a.phone_number, a.name, a.total_order
FROM posts p JOIN n ON n.order_id = p.id JOIN attrs a ON a.post_id = p.id
WHERE p.post_type = 'shop_order' AND p.post_status IS NOT NULL AND p.post_status NOT IN ('trash', 'wc-cancelled')
  AND p.post_date IS NOT NULL
  AND p.post_date <= CAST(last_day(p.post_date) AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE
  AND p.id IN (SELECT i.order_id FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
               WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id'
                 AND m.meta_value IN {_sql.in_list(params.STANDARD_PRODUCTS)})
"""
