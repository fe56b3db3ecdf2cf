"""Reports over the hand-made shop, against results worked out by hand."""

import pytest

from orderlens.plans import catalog, reports
from orderlens.operators.selection import selection_frame
from tests.edge import END, START, edge_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


def test_product_order_report(tables):
    got = rows(reports.product_order_report(tables, START, END, ["101", "102"], "All"))
    assert got == sorted([
        (1, "05/01/2023 00:00:00", "Shopee", "0900000001", "An", "250000"),
        (9, "05/13/2023 09:00:00", "Tiki", None, None, None),
        (10, "05/14/2023 09:00:00", "TikTok", None, None, "9000"),
        (2, "06/01/2023 09:00:00", "Website", None, "=1+1", "99.50"),
    ])


def test_product_report_unknown_code_has_null_label(tables):
    got = rows(reports.product_order_report(tables, START, END, ["101"], ["99"]))
    assert got == [(12, "05/16/2023 09:00:00", None, None, None, "n/a")]


def test_product_report_blank_products_dropped_and_empty_rejected(tables):
    assert rows(reports.product_order_report(tables, START, END, ["", " ", "102"], "All")) == rows(
        reports.product_order_report(tables, START, END, ["102"], "All"))
    with pytest.raises(ValueError):
        reports.product_order_report(tables, START, END, ["", "  "], "All")
    with pytest.raises(ValueError):
        reports.product_order_report(tables, None, END, ["101"], "All")


def test_product_report_only_line_items_and_product_key(tables):
    # 101 occurs on order 13 only on a shipping item and under '_qty'.
    ids = [r[0] for r in reports.product_order_report(tables, START, END, ["101"], ["48"]).collect()]
    assert ids == []


def test_reversed_period_is_empty(tables):
    assert reports.product_order_report(tables, END, START, ["101"], "All").count() == 0


def test_channel_order_report(tables):
    got = [tuple(r) for r in reports.channel_order_report(tables, START, END).orderBy("row_no").collect()]
    assert got == [
        (1, 1, "05/01/2023 00:00:00", "ShopeeBbia", "0900000001", "An", "250000"),
        (2, 14, "05/02/2023 09:00:00", "Undefined!", None, None, "14"),
        (3, 7, "05/11/2023 09:00:00", "Customer", None, None, "-7"),
        (4, 8, "05/12/2023 09:00:00", "Lazada", None, None, None),
        (5, 9, "05/13/2023 09:00:00", "Tiki", None, None, None),
        (6, 10, "05/14/2023 09:00:00", "Tiktok", None, None, "9000"),
        (7, 12, "05/16/2023 09:00:00", "Undefined!", None, None, "n/a"),
        (8, 13, "05/17/2023 09:00:00", "Mixsoon", None, None, "13"),
    ]


@pytest.mark.parametrize("brand,expected", [
    (None, [101, 102, 103, 104, 110]), ("", [101, 102, 103, 104, 110]), ("null", [101, 102, 103, 104, 110]),
    ("BA", [101, 102]), ("ba", [101]), ("EG", [103]), ("MS", [104]), ("%", []),
])
def test_product_catalog_brands(tables, brand, expected):
    got = sorted(r.product_id for r in catalog.product_catalog(tables.stock, brand).collect())
    assert got == expected


@pytest.mark.parametrize("pattern,expected", [(" tint ", [101, 110]), ("đỏ", [102]), ("(", []), ("", None)])
def test_product_search(tables, pattern, expected):
    cat = catalog.product_catalog(tables.stock, None)
    got = sorted(r.product_id for r in catalog.product_search(cat, pattern).collect())
    if expected is None:
        expected = sorted(r.product_id for r in cat.collect())
    assert got == expected


def test_search_on_ids(tables):
    cat = catalog.product_catalog(tables.stock, None)
    got = sorted(r.product_id for r in catalog.product_search(cat, "^10[34]$", match_ids=True).collect())
    assert got == [103, 104]


def test_selection_add_and_remove(tables):
    added = catalog.selection_add(tables.stock, [101, 103], pattern="tint")
    assert sorted(r.product_id for r in added.collect()) == [101, 103, 110]
    removed = catalog.selection_remove(tables.stock, [101, 103], pattern="tint")
    assert sorted(r.product_id for r in removed.collect()) == [103]
    twice = catalog.selection_remove(tables.stock, removed, pattern="tint")
    assert sorted(r.product_id for r in twice.collect()) == [103]


def test_selection_split_and_counts(tables, spark):
    split = catalog.selection_split(tables.stock, None, [101, 103, 999])
    assert sorted((r.product_id, r.selected) for r in split.collect()) == [
        (101, True), (102, False), (103, True), (104, False), (110, False)]
    counts = catalog.picker_counts(tables.stock, None, [101, 103], "tint").collect()[0]
    assert tuple(counts) == (1, 2, 1, 3)
    empty = catalog.picker_counts(tables.stock, None, selection_frame(spark, []), "tint").collect()[0]
    assert tuple(empty) == (0, 0, 2, 5)


def test_brand_order_report_matches_product_report(tables):
    brand = rows(reports.brand_order_report(tables, START, END, "BA", "All"))
    direct = rows(reports.product_order_report(tables, START, END, ["101", "102"], "All"))
    assert brand == direct
    assert reports.brand_order_report(tables, START, END, "BA", "All", pattern="(").count() == 0


def test_catalog_json_keeps_nulls(tables):
    import json

    records = [json.loads(r.record) for r in catalog.product_catalog_json(tables.stock, "EG").collect()]
    assert records == [{"product_id": 103, "product_name": "Blur Powder", "sku": "EG03-R"}]


def test_order_detail_joins(tables):
    from orderlens.operators.attributes import pivot_attributes
    from orderlens.operators.joins import join_order_details, left_join_order_details
    from orderlens.operators.notes import one_row_per_order

    posts = tables.posts.where("id IN (1, 8, 11)").select("id")
    attrs = pivot_attributes(tables.postmeta, "post_id")
    notes = one_row_per_order(tables.order_notes)
    inner = sorted(r.id for r in join_order_details(posts, attrs, notes).collect())
    outer = sorted(r.id for r in left_join_order_details(posts, attrs, notes).collect())
    assert inner == [1] and outer == [1, 8, 11]


def test_sort_by_time_puts_null_last(spark):
    from orderlens.operators.ordering import sort_by_time

    df = spark.createDataFrame([(2, None), (1, "2023-01-02 00:00:00"), (3, "2023-01-01 00:00:00")],
                               "id bigint, date_time string")
    assert [r.id for r in sort_by_time(df).collect()] == [3, 1, 2]


def test_coerce_cells_types_declared_columns_only(spark):
    from orderlens.operators.coerce import coerce_cells

    # Made-up cells: a phone with a leading zero, a formula-looking name, odd totals.
    df = spark.createDataFrame([("0909", "=1+1", " 99.50 ", "05/14/2023 09:00:00", "12"),
                                ("+84 9", "An", "1.250.000", "13/45/2023 09:00:00", "1e5")],
                               "phone string, name string, total string, t string, qty string")
    got = coerce_cells(df, {"total": "decimal", "t": "sheet_time", "qty": "digits"}).collect()
    assert (got[0].phone, got[0].name, str(got[0].total), str(got[0].t), got[0].qty) == (
        "0909", "=1+1", "99.50", "2023-05-14 09:00:00", 12)
    assert (got[1].total, got[1].t, got[1].qty) == (None, None, None)


def test_parameterized_query_binds_lists_and_quotes(spark):
    from orderlens.plans.bound_sql import parameterized_query

    rows = parameterized_query(spark, "SELECT x FROM VALUES ('a'), ('b''c'), ('%') t(x) WHERE array_contains(:xs, x)",
                               {"xs": ["b'c", "%", "1') OR ('1'='1"]}).collect()
    assert sorted(r.x for r in rows) == ["%", "b'c"]
    rows = parameterized_query(spark, "SELECT x FROM VALUES (1), (2) t(x) WHERE x > ?", [1]).collect()
    assert [r.x for r in rows] == [2]


def test_bound_report_is_the_same_by_name_and_position(spark):
    from orderlens.plans.bound_sql import sql_bound_order_report

    spark.range(3).createOrReplaceTempView("posts")  # a caller's own view of that name stays
    tables = edge_tables(spark)
    products = [r["meta_value"] for r in tables.order_itemmeta.where("meta_key = '_product_id' and trim(meta_value) != ''").distinct().collect()]
    named, placed = (sorted(map(tuple, sql_bound_order_report(tables, START, END, products, positional=way).collect())) for way in (False, True))
    assert named == placed and named
    assert spark.table("posts").count() == 3


def test_bound_report_folds_attributes_before_any_join(spark):
    from orderlens.plans.bound_sql import sql_bound_order_report

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        report = sql_bound_order_report(edge_tables(spark), START, END, ["1"])
        lines = report._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    folds = [i for i, line in enumerate(lines) if "Aggregate [post_id" in line]
    assert folds
    for i in folds:
        depth = lines[i].index("Aggregate")
        below = next((j for j in range(i + 1, len(lines)) if len(lines[j]) - len(lines[j].lstrip(" :+-")) <= depth), len(lines))
        assert not any("Join" in line for line in lines[i + 1:below])
