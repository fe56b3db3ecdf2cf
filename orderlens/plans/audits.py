"""Data-quality audits of the shop tables.

The reports rely on rules (text maxima, first notes, known channel codes,
parents that exist) that dirty data bends.  These jobs show where: repeated
attribute keys, totals that are not numbers, orphan rows, notes far from
their orders, unknown or conflicting channel codes, orders missing report
fields, attribute skew and renamed products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import CHANNEL_LABELS, REPORT_ATTRIBUTE_KEYS
from orderlens.functions.labels import channel_label, platform_label
from orderlens.functions.text import PLAIN_DECIMAL_PATTERN
from orderlens.operators.filters import valid_orders
from orderlens.operators.joins import IdSet, keep_ids, line_items
from orderlens.operators.notes import first_note_key
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.session import new_work_dir
from orderlens.sources.tables import ShopTables


def duplicate_meta_keys(postmeta: DataFrame) -> DataFrame:
    """(post, key) pairs stored under two or more meta ids, with the value the
    reports pick (text maximum) against the latest edit (greatest meta id).

    Copies are dropped by meta id first (a shuffle on unique ids).  The one
    distinct count is then planned as a fold per (post, key, value) before
    the fold per (post, key), both partial before their shuffles, so a post
    holding millions of rows under one key never meets in one task.
    """
    rows = postmeta.dropDuplicates(["meta_id"])
    grouped = rows.groupBy("post_id", "meta_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("meta_value").alias("distinct_values"),
        F.max("meta_value").alias("max_value"),
        F.max(F.struct("meta_id", "meta_value")).alias("_latest"))
    return (grouped.where(F.col("entries") >= 2)
            .select("post_id", "meta_key", "entries", "distinct_values", "max_value",
                    F.col("_latest.meta_value").alias("latest_value"),
                    (~F.col("max_value").eqNullSafe(F.col("_latest.meta_value"))).alias("differs")))


def attribute_key_profile(postmeta: DataFrame) -> DataFrame:
    """Per attribute key: rows, posts, NULL and empty values, longest value and
    posts holding the key more than once.  Aggregated per (key, post) first,
    so a key on every post never meets in one task as raw rows."""
    per_post = postmeta.groupBy("meta_key", "post_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("meta_value").isNull()).alias("nulls"),
        F.count_if(F.col("meta_value") == "").alias("empties"),
        F.max(F.char_length("meta_value")).alias("longest"),
        # Two or more distinct meta ids exactly when the smallest and largest differ.
        (F.min("meta_id") != F.max("meta_id")).alias("repeated"))
    return per_post.groupBy("meta_key").agg(
        F.sum("rows").cast("bigint").alias("attr_rows"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("nulls").cast("bigint").alias("null_values"),
        F.sum("empties").cast("bigint").alias("empty_values"),
        F.max("longest").cast("int").alias("max_length"),
        F.count_if("repeated").alias("repeated_posts"))


def order_total_quarantine(postmeta: DataFrame) -> DataFrame:
    """'_order_total' rows whose value is not a plain decimal, with a reason."""
    totals = postmeta.where(F.col("meta_key") == "_order_total")
    value = F.col("meta_value")
    bad = totals.where(value.isNull() | ~value.rlike(PLAIN_DECIMAL_PATTERN))
    reason = (F.when(value.isNull(), "null")
              .when(F.regexp_replace(value, r"^\s+|\s+$", "") == "", "empty")
              .otherwise("not_decimal"))
    return (bad.select("meta_id", "post_id", "meta_value", reason.alias("reason"))
            .dropDuplicates(["meta_id"]))


def write_quarantine(rows: DataFrame, folder: str) -> str:
    """Store quarantined rows as the new version of the quarantine table."""
    from orderlens.sources import store

    return store.save_parquet(rows, folder)


def orphan_rows_audit(tables: ShopTables) -> DataFrame:
    """Per child relation, rows and distinct keys whose parent does not exist."""
    relations = [
        ("postmeta", "post_id", tables.postmeta, tables.posts, "id"),
        ("order_notes", "order_id", tables.order_notes, tables.posts, "id"),
        ("order_items", "order_id", tables.order_items, tables.posts, "id"),
        ("order_itemmeta", "order_item_id", tables.order_itemmeta, tables.order_items, "order_item_id"),
        ("order_changes", "order_id", tables.order_changes, tables.posts, "id"),
    ]
    parts = []
    for child_table, column, child, parent, parent_key in relations:
        # Child rows are counted per key first, so a key on millions of rows is one row
        # by the time it meets the parents.
        keys = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
        parent_keys = parent.select(F.col(parent_key).alias("_p"))
        orphans = keys.join(parent_keys, keys["_k"] == parent_keys["_p"], "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                                 F.count("_k").alias("orphan_keys"))
                     .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                             "orphan_rows", "orphan_keys"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def late_notes_audit(tables: ShopTables, max_lag_days: int = 30) -> DataFrame:
    """Notes timed before their order, or more than ``max_lag_days`` after it."""
    notes = tables.order_notes.where(F.col("date_time").isNotNull()) \
        .select("note_id", "order_id", "date_time").dropDuplicates(["note_id"])
    posts = tables.posts.where(F.col("post_date").isNotNull()).select(F.col("id").alias("order_id"),
                                                                      "post_date")
    joined = notes.join(posts, "order_id")
    limit = F.col("post_date") + F.make_dt_interval(F.lit(max_lag_days))
    kind = (F.when(F.col("date_time") < F.col("post_date"), "before_order")
            .when(F.col("date_time") > limit, "after_max_lag"))
    return (joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("note_id", "order_id", "post_date", "date_time",
                    F.timestamp_diff("SECOND", F.col("post_date"), F.col("date_time")).alias("lag_seconds"),
                    "kind"))


def unknown_channel_codes(order_notes: DataFrame) -> DataFrame:
    """Note codes the channel dictionary does not know (NULL included)."""
    code = F.col("ord_category")
    unknown = order_notes.where(code.isNull() | ~code.isin(list(CHANNEL_LABELS)))
    return unknown.groupBy(code.alias("code")).agg(F.count_distinct("note_id").alias("notes"),
                                                   F.count_distinct("order_id").alias("orders"))


def conflicting_note_codes(order_notes: DataFrame) -> DataFrame:
    """Orders whose notes carry two or more distinct codes, and the code the
    first-note rule picks."""
    grouped = order_notes.groupBy("order_id").agg(
        F.array_sort(F.collect_set("ord_category")).alias("codes"),
        F.count_distinct("note_id").alias("notes"),
        F.min(first_note_key()).alias("_first"))
    return (grouped.where(F.size("codes") >= 2)
            .select("order_id", "codes", "notes", F.col("_first.c").alias("chosen")))


def orders_missing_report_fields(tables: ShopTables, start, end) -> DataFrame:
    """Valid orders missing a phone, name or total (a value with a visible
    character), or without any attribute row."""
    orders = valid_orders(tables.posts, start, end).select("id")
    present = [F.max(F.when((F.col("meta_key") == k) & F.col("meta_value").rlike(r"\S"), 1)).alias(alias)
               for k, alias in REPORT_ATTRIBUTE_KEYS]
    found = IdSet.of(orders, "id").aggregate(tables.postmeta, "post_id",
                                             lambda m: m.groupBy("post_id").agg(*present))
    joined = orders.join(found, orders["id"] == found["post_id"], "left")
    missing = F.filter(F.array(*[F.when(F.col(alias).isNull(), F.lit(k)) for k, alias in REPORT_ATTRIBUTE_KEYS]),
                       lambda x: x.isNotNull())
    return (joined.select("id", F.col("post_id").isNotNull().alias("has_any_meta"), missing.alias("missing"))
            .where(F.size("missing") > 0))


def top_attribute_posts(tables: ShopTables, k: int = 20) -> DataFrame:
    """The k posts with the most attribute rows, their share of all rows and
    their post type.  A top-k merge keeps only k rows per task."""
    meta = tables.postmeta
    total = meta.select(F.count(F.lit(1))).scalar()
    per_post = meta.groupBy("post_id").agg(F.count(F.lit(1)).alias("attr_rows"),
                                           F.count_distinct("meta_key").alias("distinct_keys"))
    top = per_post.orderBy(F.desc("attr_rows"), F.asc("post_id")).limit(k)
    posts = tables.posts.select(F.col("id").alias("post_id"), "post_type")
    from pyspark.sql import Window

    # The window below sees only the k rows kept above.
    rank = F.row_number().over(Window.orderBy(F.desc("attr_rows"), F.asc("post_id")))
    return (top.join(posts, "post_id", "left")
            .select(rank.cast("int").alias("post_rank"), "post_id", "attr_rows", "distinct_keys",
                    (F.col("attr_rows") / total).alias("share"), "post_type"))


def channel_platform_crosswalk(order_notes: DataFrame) -> DataFrame:
    """Each code on notes with both of its labels."""
    return (order_notes.groupBy(F.col("ord_category").alias("code"))
            .agg(F.count_distinct("note_id").alias("notes"), F.count_distinct("order_id").alias("orders"))
            .select("code", channel_label("code").alias("shop_sale"), platform_label("code").alias("platform"),
                    "notes", "orders"))


def item_name_drift(tables: ShopTables) -> DataFrame:
    """Line items whose name matches none of their product's catalog names."""
    items = line_items(tables.order_items).select("order_item_id", "order_item_name")
    product = (keep_ids(tables.order_itemmeta.where(F.col("meta_key") == "_product_id"), items,
                        "order_item_id", "order_item_id")
               .groupBy("order_item_id").agg(F.max("meta_value").alias("product_text")))
    # One row per product: stock holds a few rows per product, so the name sets stay small.
    names = (tables.stock.groupBy("product_id")
             .agg(F.array_sort(F.collect_set("product_name")).alias("stock_names"))
             .withColumn("product_text", F.col("product_id").cast("string")))
    return (items.join(product, "order_item_id").join(names, "product_text")
            .where(~F.array_contains("stock_names", F.col("order_item_name")))
            .select("order_item_id", "product_id", "order_item_name", "stock_names"))


def product_report_drop_reasons(tables: ShopTables, start, end, products, platforms="All") -> DataFrame:
    """Why valid orders of the period are or are not in the product report.

    Each valid order gets the first test it fails, in the report's order:
    'no_chosen_product' (no line item for a chosen product),
    'no_platform_note' (no note on the chosen platforms), 'no_attributes'
    (no attribute row at all), else 'reported'.  One row per reason with its
    order count.  Each side is reduced to distinct order ids before the
    joins, so every join key is unique.
    """
    from orderlens.functions.labels import expand_platforms
    from orderlens.operators.joins import orders_containing

    codes = expand_platforms(platforms)
    orders = valid_orders(tables.posts, start, end).select("id")
    with_product = orders_containing(tables.order_items, tables.order_itemmeta, products) \
        .select(F.col("order_id").alias("p_id"))
    noted = tables.order_notes.where(F.col("ord_category").isin(codes)).select(F.col("order_id").alias("n_id")) \
        .distinct()
    attributed = tables.postmeta.select(F.col("post_id").alias("a_id")).distinct()
    joined = (orders.join(with_product, orders["id"] == with_product["p_id"], "left")
              .join(noted, F.col("id") == noted["n_id"], "left")
              .join(attributed, F.col("id") == attributed["a_id"], "left"))
    reason = (F.when(F.col("p_id").isNull(), "no_chosen_product")
              .when(F.col("n_id").isNull(), "no_platform_note")
              .when(F.col("a_id").isNull(), "no_attributes")
              .otherwise("reported"))
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("orders"))


def run_duplicate_meta_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_meta_keys(ShopTables.from_parquet(spark, data_dir).postmeta)


def run_attribute_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_key_profile(ShopTables.from_parquet(spark, data_dir).postmeta)


def run_order_total_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine table to a fresh work folder and returns it, read back."""
    rows = order_total_quarantine(ShopTables.from_parquet(spark, data_dir).postmeta)
    path = write_quarantine(rows, new_work_dir(spark, "total-quarantine"))
    return spark.read.parquet(path)


def run_orphan_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_rows_audit(ShopTables.from_parquet(spark, data_dir))


def run_late_notes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_notes_audit(ShopTables.from_parquet(spark, data_dir), 30)


def run_unknown_channel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_channel_codes(ShopTables.from_parquet(spark, data_dir).order_notes)


def run_conflicting_note_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_note_codes(ShopTables.from_parquet(spark, data_dir).order_notes)


def run_orders_missing_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_missing_report_fields(ShopTables.from_parquet(spark, data_dir),
                                        params.STANDARD_START, params.STANDARD_END)


def run_top_attribute_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_attribute_posts(ShopTables.from_parquet(spark, data_dir), 20)


def run_channel_platform_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_platform_crosswalk(ShopTables.from_parquet(spark, data_dir).order_notes)


def run_item_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_name_drift(ShopTables.from_parquet(spark, data_dir))


def run_product_report_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_report_drop_reasons(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START,
                                       params.STANDARD_END, params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)


# Reference SQL of the standard runs.
DUPLICATE_META_KEYS_SQL = """
WITH g AS (
  SELECT post_id, meta_key, count(DISTINCT meta_id) AS entries, count(DISTINCT meta_value) AS distinct_values,
         max(meta_value) AS max_value, arg_max_null(meta_value, meta_id) AS latest_value
  FROM postmeta GROUP BY post_id, meta_key
)
SELECT post_id, meta_key, entries, distinct_values, max_value, latest_value,
       max_value IS DISTINCT FROM latest_value AS differs
FROM g WHERE entries >= 2
"""

ATTRIBUTE_KEY_PROFILE_SQL = """
WITH pp AS (SELECT meta_key, post_id, count(DISTINCT meta_id) AS ids FROM postmeta GROUP BY 1, 2)
SELECT m.meta_key, count(*) AS attr_rows, count(DISTINCT m.post_id) AS posts,
       count(*) FILTER (WHERE m.meta_value IS NULL) AS null_values,
       count(*) FILTER (WHERE m.meta_value = '') AS empty_values,
       CAST(max(length(m.meta_value)) AS INTEGER) AS max_length,
       (SELECT count(*) FROM pp WHERE pp.meta_key = m.meta_key AND pp.ids >= 2) AS repeated_posts
FROM postmeta m GROUP BY m.meta_key
"""

ORDER_TOTAL_QUARANTINE_SQL = f"""
SELECT DISTINCT meta_id, post_id, meta_value,
       CASE WHEN meta_value IS NULL THEN 'null'
            WHEN regexp_replace(meta_value, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
            ELSE 'not_decimal' END AS reason
FROM postmeta
WHERE meta_key = '_order_total'
  AND (meta_value IS NULL OR NOT regexp_matches(meta_value, '{_sql.PLAIN_DECIMAL_RE}'))
"""

ORPHAN_ROWS_AUDIT_SQL = """
SELECT 'postmeta' AS child_table, 'post_id' AS child_column, count(*) AS orphan_rows,
       count(DISTINCT post_id) AS orphan_keys
FROM postmeta WHERE post_id NOT IN (SELECT id FROM posts)
UNION ALL
SELECT 'order_notes', 'order_id', count(*), count(DISTINCT order_id)
FROM order_notes WHERE order_id NOT IN (SELECT id FROM posts)
UNION ALL
SELECT 'order_items', 'order_id', count(*), count(DISTINCT order_id)
FROM order_items WHERE order_id NOT IN (SELECT id FROM posts)
UNION ALL
SELECT 'order_itemmeta', 'order_item_id', count(*), count(DISTINCT order_item_id)
FROM order_itemmeta WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items)
UNION ALL
SELECT 'order_changes', 'order_id', count(*), count(DISTINCT order_id)
FROM order_changes WHERE order_id NOT IN (SELECT id FROM posts)
"""

LATE_NOTES_AUDIT_SQL = """
WITH n AS (SELECT DISTINCT note_id, order_id, date_time FROM order_notes WHERE date_time IS NOT NULL)
SELECT n.note_id, n.order_id, p.post_date, n.date_time,
       CAST(trunc(epoch(n.date_time) - epoch(p.post_date)) AS BIGINT) AS lag_seconds,
       CASE WHEN n.date_time < p.post_date THEN 'before_order' ELSE 'after_max_lag' END AS kind
FROM n JOIN posts p ON p.id = n.order_id
WHERE p.post_date IS NOT NULL
  AND (n.date_time < p.post_date OR n.date_time > p.post_date + INTERVAL 30 DAY)
"""

UNKNOWN_CHANNEL_CODES_SQL = f"""
SELECT ord_category AS code, count(DISTINCT note_id) AS notes, count(DISTINCT order_id) AS orders
FROM order_notes
WHERE ord_category IS NULL OR ord_category NOT IN {_sql.in_list(CHANNEL_LABELS)}
GROUP BY ord_category
"""

CONFLICTING_NOTE_CODES_SQL = """
WITH c AS (
  SELECT order_id, list_sort(list(DISTINCT ord_category) FILTER (WHERE ord_category IS NOT NULL)) AS codes,
         count(DISTINCT note_id) AS notes,
         count(DISTINCT ord_category) AS n_codes
  FROM order_notes GROUP BY order_id
), f AS (
  SELECT order_id, ord_category AS chosen FROM (
    SELECT order_id, ord_category, row_number() OVER (PARTITION BY order_id
      ORDER BY date_time ASC NULLS LAST, ord_category ASC NULLS LAST) AS rn FROM order_notes) WHERE rn = 1
)
SELECT c.order_id, c.codes, c.notes, f.chosen FROM c JOIN f USING (order_id) WHERE c.n_codes >= 2
"""

_PERIOD = _sql.valid_order_where("p", params.STANDARD_START, params.STANDARD_END)

ORDERS_MISSING_REPORT_FIELDS_SQL = f"""
WITH f AS (
  SELECT post_id,
         bool_or(meta_key = '_billing_phone' AND regexp_matches(meta_value, '\\S')) AS has_phone,
         bool_or(meta_key = '_shipping_first_name' AND regexp_matches(meta_value, '\\S')) AS has_name,
         bool_or(meta_key = '_order_total' AND regexp_matches(meta_value, '\\S')) AS has_total
  FROM postmeta GROUP BY post_id
), r AS (
  SELECT p.id, f.post_id IS NOT NULL AS has_any_meta,
         list_filter(['_billing_phone', '_shipping_first_name', '_order_total'],
                     lambda x: NOT coalesce(CASE x WHEN '_billing_phone' THEN f.has_phone
                                              WHEN '_shipping_first_name' THEN f.has_name
                                              ELSE f.has_total END, false)) AS missing
  FROM posts p LEFT JOIN f ON f.post_id = p.id
  WHERE {_PERIOD}
)
SELECT id, has_any_meta, missing FROM r WHERE len(missing) > 0
"""

TOP_ATTRIBUTE_POSTS_SQL = """
WITH c AS (SELECT post_id, count(*) AS attr_rows, count(DISTINCT meta_key) AS distinct_keys
           FROM postmeta GROUP BY post_id),
r AS (SELECT *, row_number() OVER (ORDER BY attr_rows DESC, post_id ASC) AS post_rank FROM c)
SELECT CAST(r.post_rank AS INTEGER) AS post_rank, r.post_id, r.attr_rows, r.distinct_keys,
       r.attr_rows / (SELECT count(*) FROM postmeta) AS share, p.post_type
FROM r LEFT JOIN posts p ON p.id = r.post_id
WHERE r.post_rank <= 20
"""

CHANNEL_PLATFORM_CROSSWALK_SQL = f"""
SELECT ord_category AS code, {_sql.channel_case("ord_category")} AS shop_sale,
       {_sql.platform_case("ord_category")} AS platform,
       count(DISTINCT note_id) AS notes, count(DISTINCT order_id) AS orders
FROM order_notes GROUP BY ord_category
"""

ITEM_NAME_DRIFT_SQL = """
WITH ip AS (
  SELECT i.order_item_id, i.order_item_name, max(m.meta_value) AS product_text
  FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id AND m.meta_key = '_product_id'
  WHERE i.order_item_type = 'line_item'
  GROUP BY i.order_item_id, i.order_item_name
), names AS (
  SELECT product_id, list_sort(list(DISTINCT product_name)) AS stock_names FROM stock GROUP BY product_id
)
SELECT ip.order_item_id, n.product_id, ip.order_item_name, n.stock_names
FROM ip JOIN names n ON CAST(n.product_id AS VARCHAR) = ip.product_text
WHERE NOT list_contains(n.stock_names, ip.order_item_name)
"""

PRODUCT_REPORT_DROP_REASONS_SQL = f"""
SELECT CASE
         WHEN p.id NOT IN (SELECT i.order_id FROM order_items i JOIN order_itemmeta m ON m.order_item_id = i.order_item_id
                           WHERE i.order_item_type = 'line_item' AND m.meta_key = '_product_id'
                             AND m.meta_value IN {_sql.in_list(params.STANDARD_PRODUCTS)}) THEN 'no_chosen_product'
         WHEN p.id NOT IN (SELECT order_id FROM order_notes
                           WHERE ord_category IN ('0', '10', '20', '36', '46', '48', '58')) THEN 'no_platform_note'
         WHEN p.id NOT IN (SELECT post_id FROM postmeta) THEN 'no_attributes'
         ELSE 'reported' END AS reason,
       count(*) AS orders
FROM posts p WHERE {_PERIOD}
GROUP BY 1
"""
