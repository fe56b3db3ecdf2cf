"""Declared schemas of the shop tables.

Schemas are always declared, never inferred: attribute values are text even
when they look like numbers, and times carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


POSTS = _schema(("id", LongType()), ("post_date", TimestampNTZType()), ("post_status", StringType()),
                ("post_type", StringType()), ("post_parent", LongType()),
                ("post_modified", TimestampNTZType()))

POSTMETA = _schema(("meta_id", LongType()), ("post_id", LongType()), ("meta_key", StringType()),
                   ("meta_value", StringType()))

ORDER_NOTES = _schema(("note_id", LongType()), ("order_id", LongType()), ("date_time", TimestampNTZType()),
                      ("ord_category", StringType()), ("note_text", StringType()))

ORDER_ITEMS = _schema(("order_item_id", LongType()), ("order_item_name", StringType()),
                      ("order_item_type", StringType()), ("order_id", LongType()))

ORDER_ITEMMETA = _schema(("meta_id", LongType()), ("order_item_id", LongType()), ("meta_key", StringType()),
                         ("meta_value", StringType()))

STOCK = _schema(("product_id", LongType()), ("product_name", StringType()), ("sku", StringType()),
                ("type_combo", IntegerType()), ("warehouse", StringType()), ("quantity", IntegerType()),
                ("updated_at", TimestampNTZType()))

ORDER_CHANGES = _schema(("change_id", LongType()), ("order_id", LongType()), ("source_table", StringType()),
                        ("change_kind", StringType()), ("changed_at", TimestampNTZType()))

SHEET_ROWS = _schema(("row_no", LongType()), ("col_a", StringType()), ("col_b", StringType()),
                     ("col_c", StringType()), ("col_d", StringType()), ("col_e", StringType()),
                     ("col_f", StringType()))

# A row's values before or after a change; fields of other tables are NULL.
ROW_VALUES = _schema(("post_type", StringType()), ("post_status", StringType()), ("post_date", TimestampNTZType()),
                     ("meta_key", StringType()), ("meta_value", StringType()), ("date_time", TimestampNTZType()),
                     ("ord_category", StringType()))

ROW_CHANGES = _schema(("event_id", LongType()), ("arrived_at", TimestampNTZType()), ("source_table", StringType()),
                      ("change_kind", StringType()), ("order_id", LongType()), ("meta_id", LongType()),
                      ("note_id", LongType()), ("before", ROW_VALUES), ("after", ROW_VALUES))

REPORT_REFRESHES = _schema(("refresh_id", LongType()), ("started_at", TimestampNTZType()),
                           ("finished_at", TimestampNTZType()), ("outcome", StringType()),
                           ("first_event_id", LongType()), ("last_event_id", LongType()))

FEED_RECEIPTS = _schema(("receipt_id", LongType()), ("event_id", LongType()), ("received_at", TimestampNTZType()))

SCHEMAS: dict[str, StructType] = {
    "posts": POSTS,
    "postmeta": POSTMETA,
    "order_notes": ORDER_NOTES,
    "order_items": ORDER_ITEMS,
    "order_itemmeta": ORDER_ITEMMETA,
    "stock": STOCK,
    "order_changes": ORDER_CHANGES,
    "sheet_rows": SHEET_ROWS,
    "row_changes": ROW_CHANGES,
    "report_refreshes": REPORT_REFRESHES,
    "feed_receipts": FEED_RECEIPTS,
}

# The six tables of the operational shop database.
SHOP_TABLES = ("posts", "postmeta", "order_notes", "order_items", "order_itemmeta", "stock")

# The first column of each table is its key column.
KEY_COLUMNS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# The column each table is joined and grouped on; snapshots are sorted by it.
ENTITY_COLUMNS = {
    "posts": "id", "postmeta": "post_id", "order_notes": "order_id", "order_items": "order_id",
    "order_itemmeta": "order_item_id", "stock": "product_id", "order_changes": "order_id",
    "sheet_rows": "row_no", "row_changes": "order_id", "report_refreshes": "refresh_id",
    "feed_receipts": "event_id",
}
