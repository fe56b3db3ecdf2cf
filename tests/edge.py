"""A small hand-made shop: 14 orders and 10 products, each row chosen to pin
one rule of the reports.  All values are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io

from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import ShopTables

POSTS = """1,2023-05-01 00:00:00,wc-completed,shop_order
2,2023-05-31 23:59:00,wc-processing,shop_order
3,2023-05-31 23:59:01,wc-completed,shop_order
4,2023-05-10 08:00:00,trash,shop_order
5,2023-05-10 08:00:00,wc-cancelled,shop_order
6,2023-05-10 08:00:00,,shop_order
7,2023-05-11 08:00:00,wc-completed,shop_order_refund
8,2023-05-12 08:00:00,wc-completed,shop_order
9,2023-05-13 08:00:00,wc-refunded,shop_order
10,2023-05-14 08:00:00,wc-completed,shop_order
11,2023-05-15 08:00:00,wc-completed,shop_order
12,2023-05-16 08:00:00,wc-completed,shop_order
13,2023-05-17 08:00:00,wc-completed,shop_order
14,2023-04-30 08:00:00,wc-completed,shop_order"""

POSTMETA = """1,_billing_phone,0900000001
1,_shipping_first_name,An
1,_order_total,250000
2,_shipping_first_name,=1+1
2,_order_total,99.50
3,_order_total,3
4,_order_total,4
5,_order_total,5
6,_order_total,6
7,_order_total,-7
9,_payment_method,cod
10,_order_total,9000
10,_order_total,10000
11,_order_total,11
12,_order_total,n/a
13,_order_total,13
14,_order_total,14"""

ORDER_NOTES = """1,2023-05-01 00:00:00,10
2,2023-06-01 09:00:00,46
3,2023-05-31 23:59:01,10
4,2023-05-10 09:00:00,10
5,2023-05-10 09:00:00,10
6,2023-05-10 09:00:00,10
7,2023-05-11 09:00:00,0
8,2023-05-12 09:00:00,20
9,2023-05-13 09:00:00,36
10,2023-05-14 09:00:00,58
10,2023-05-14 10:00:00,20
12,2023-05-16 09:00:00,99
13,2023-05-17 09:00:00,48
14,2023-05-02 09:00:00,"""

ORDER_ITEMS = """10,1,line_item
11,1,line_item
20,2,line_item
30,3,line_item
40,4,line_item
50,5,line_item
60,6,line_item
70,7,line_item
80,8,line_item
90,9,line_item
100,10,line_item
110,11,line_item
120,12,line_item
130,13,shipping
131,13,line_item
140,14,line_item"""

ORDER_ITEMMETA = """10,_product_id,101
11,_product_id,102
20,_product_id,102
30,_product_id,101
40,_product_id,101
50,_product_id,101
60,_product_id,101
70,_product_id,101
80,_product_id,101
90,_product_id,101
100,_product_id,101
110,_product_id,101
120,_product_id,101
130,_product_id,101
131,_product_id,103
131,_qty,101
140,_product_id,101"""

STOCK = """101,Velvet Tint,BA01-R,0
102,Son Đỏ,BBA02-R,0
103,Blur Powder,EG03-R,0
104,Bean Essence,ms04-r,0
105,Gift Pouch,BAGIFT05-R,0
106,Gift Mirror,EGgf06-R,0
107,Tint Duo,BA07-R,1
108,Tint Tester,BA08-T,0
109,No Sku,,0
110,Other Tint,XX10-R,0"""


def _value(text: str, kind: str):
    if text == "":
        return None
    if kind in ("LongType()", "IntegerType()"):
        return int(text)
    if kind == "TimestampNTZType()":
        return dt.datetime.fromisoformat(text)
    return text


def _frame(spark, name: str, text: str, columns: list[str]):
    schema = SCHEMAS[name]
    kinds = {f.name: repr(f.dataType) for f in schema.fields}
    rows = []
    for record in csv.reader(io.StringIO(text)):
        values = dict(zip(columns, record))
        rows.append(tuple(_value(values[f.name], kinds[f.name]) if f.name in values else None
                          for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def edge_tables(spark) -> ShopTables:
    frames = {
        "posts": _frame(spark, "posts", POSTS, ["id", "post_date", "post_status", "post_type"]),
        "postmeta": _frame(spark, "postmeta", POSTMETA, ["post_id", "meta_key", "meta_value"]),
        "order_notes": _frame(spark, "order_notes", ORDER_NOTES, ["order_id", "date_time", "ord_category"]),
        "order_items": _frame(spark, "order_items", ORDER_ITEMS, ["order_item_id", "order_id", "order_item_type"]),
        "order_itemmeta": _frame(spark, "order_itemmeta", ORDER_ITEMMETA,
                                 ["order_item_id", "meta_key", "meta_value"]),
        "stock": _frame(spark, "stock", STOCK, ["product_id", "product_name", "sku", "type_combo"]),
    }
    return ShopTables.from_frames(spark, frames)


START = "2023-05-01T00:00"
END = "2023-05-31T23:59"
