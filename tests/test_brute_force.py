"""Jobs whose answers SQL cannot state simply, checked against brute force
in plain Python on the small table set, or against their error bounds."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ordering import address_rows
from orderlens.plans import customers, sketches
from orderlens.sources.tables import ShopTables


def table(data_root, folder, name):
    return pq.read_table(os.path.join(data_root, folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return request.param


def _max_values(meta, key):
    out = {}
    for row in meta:
        if row["meta_key"] == key and row["meta_value"] is not None:
            cur = out.get(row["post_id"])
            if cur is None or row["meta_value"].encode() > cur.encode():
                out[row["post_id"]] = row["meta_value"]
    return out


def test_contact_components_match_union_find(spark, data_root, folder):
    posts = table(data_root, folder, "posts")
    meta = table(data_root, folder, "postmeta")
    orders = [p["id"] for p in posts if p["post_type"] == "shop_order" and p["post_status"] is not None
              and p["post_status"] not in ("trash", "wc-cancelled")]
    phones = _max_values(meta, "_billing_phone")
    emails = _max_values(meta, "_billing_email")
    parent = {o: o for o in orders}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for o in orders:
        # Java's \s covers space, tab, line breaks, vertical tab and form feed.
        contacts = []
        phone = phones.get(o)
        if phone is not None and phone.strip(" \t\n\x0b\f\r"):
            contacts.append("p:" + phone.strip(" \t\n\x0b\f\r"))
        email = emails.get(o)
        if email is not None and email.strip(" \t\n\x0b\f\r"):
            contacts.append("e:" + email.strip(" \t\n\x0b\f\r").lower())
        for c in contacts:
            if c in seen:
                a, b = find(o), find(seen[c])
                parent[max(a, b)] = min(a, b)
            else:
                seen[c] = o
    members = defaultdict(list)
    for o in orders:
        members[find(o)].append(o)
    want = {}
    for group in members.values():
        for o in group:
            want[o] = (min(group), len(group))
    got = {r.order_id: (r.component, r.size)
           for r in customers.run_customer_contact_components(spark, os.path.join(data_root, folder)).collect()}
    assert got == want


def test_distinct_phone_estimates_within_bound(spark, data_root, folder):
    from orderlens.plans.analytics import channel_report_rows
    from orderlens.plans import params
    from orderlens.functions.labels import channel_label
    from orderlens.functions.text import month_start

    tables = ShopTables.from_parquet(spark, os.path.join(data_root, folder))
    exact = (channel_report_rows(tables, params.STANDARD_START, params.STANDARD_END)
             .groupBy(month_start("date_time").alias("m"), channel_label("ord_category").alias("s"))
             .agg(F.count_distinct("phone_number").alias("n")))
    est = sketches.approx_distinct_phones_by_channel(tables, params.STANDARD_START, params.STANDARD_END)
    joined = est.join(exact, (est.note_month == exact.m) & (est.shop_sale == exact.s)).collect()
    assert len(joined) == est.count()
    for r in joined:
        assert abs(r.phones_estimate - r.n) <= 0.08 * r.n


def _check_quantiles(values, n, estimate, q):
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    target = math.ceil(q * n)
    assert any(abs(r - target) <= 0.01 * n for r in ranks) or n == 0


def test_order_total_quantiles_within_rank_bound(spark, data_root, folder):
    from orderlens.plans import params
    from orderlens.functions.text import plain_decimal
    from orderlens.operators.filters import valid_orders
    from orderlens.operators.attributes import pivot_attributes
    from orderlens.operators.notes import one_row_per_order
    from orderlens.functions.labels import platform_label

    tables = ShopTables.from_parquet(spark, os.path.join(data_root, folder))
    got = sketches.approx_order_total_quantiles(tables, params.STANDARD_START, params.STANDARD_END).collect()
    orders = valid_orders(tables.posts, params.STANDARD_START, params.STANDARD_END).select("id")
    attrs = pivot_attributes(tables.postmeta, "post_id", (("_order_total", "t"), ("_order_currency", "c")))
    typed = (orders.join(attrs, orders.id == attrs.post_id).where(F.col("c") == "VND")
             .select("id", plain_decimal("t").alias("total")).where(F.col("total").isNotNull()))
    notes = one_row_per_order(tables.order_notes)
    rows = typed.join(notes, typed.id == notes.order_id, "left").select(
        "total", platform_label("ord_category").alias("platform")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.platform].append(r.total)
    assert {r.platform for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.platform])
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _check_quantiles(values, r.n, est, q)


def test_note_delay_quantiles_within_rank_bound(spark, data_root, folder):
    posts = {p["id"]: p["post_date"] for p in table(data_root, folder, "posts")
             if p["post_type"] == "shop_order" and p["post_date"] is not None}
    first = {}
    for n in table(data_root, folder, "order_notes"):
        if n["order_id"] in posts and n["date_time"] is not None:
            key = (n["date_time"], n["ord_category"] is None, n["ord_category"] or "")
            if n["order_id"] not in first or key < first[n["order_id"]][0]:
                first[n["order_id"]] = (key, n["ord_category"])
    from orderlens.functions.dictionaries import CHANNEL_LABELS

    groups = defaultdict(list)
    for order, ((t, _, _), code) in first.items():
        delta = t - posts[order]
        seconds = int(delta.total_seconds()) if delta.total_seconds() >= 0 else -int(-delta.total_seconds())
        groups[CHANNEL_LABELS.get(code, "Undefined!")].append(seconds)
    got = sketches.run_approx_note_delay_quantiles(spark, os.path.join(data_root, folder)).collect()
    assert {r.shop_sale for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.shop_sale])
        assert r.n == len(values)
        _check_quantiles(values, r.n, r.p50_seconds, 0.5)
        _check_quantiles(values, r.n, r.p95_seconds, 0.95)


def test_address_rows_equals_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") % 13).alias("t")).withColumn(
        "t", F.when(F.col("id") % 97 == 0, None).otherwise(F.col("t")))
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = address_rows(df, order, first_row=2).select("id", "sheet_row")
    want = df.select("id", (F.row_number().over(Window.orderBy(*order)) + 1).alias("sheet_row"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_product_pairs_with_salted_baskets(spark, data_root, monkeypatch):
    from orderlens.plans import analytics, params

    tables = ShopTables.from_parquet(spark, os.path.join(data_root, "sf0.01"))
    plain = sorted(tuple(r) for r in analytics.product_pair_orders(
        tables, params.STANDARD_START, params.STANDARD_END, 3).collect())
    monkeypatch.setattr(analytics, "PAIR_SPLIT", 2)
    salted = sorted(tuple(r) for r in analytics.product_pair_orders(
        tables, params.STANDARD_START, params.STANDARD_END, 3).collect())
    assert salted == plain and len(plain) > 0
