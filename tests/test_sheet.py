"""Sheet writes, payloads and file exports."""

import json

import pytest
from pyspark.sql import functions as F

from orderlens.plans import exports
from orderlens.sources import sheet
from tests.edge import END, START, edge_tables

SHEET_SCHEMA = "row_no bigint, col_a string, col_b string, col_c string, col_d string, col_e string, col_f string"


def grid(spark, rows):
    return spark.createDataFrame([(r[0], *r[1:], None, None, None, None)[:7] for r in rows], SHEET_SCHEMA)


def cells(df):
    return sorted((r.row_no, r.col_a, r.col_b) for r in df.collect())


@pytest.fixture
def old(spark):
    return grid(spark, [(1, "id", "time"), (2, "a", "x"), (3, "b", "y"), (4, "c", "z")])


@pytest.mark.parametrize("new_rows,mode,expected", [
    ([(2, "n", None)], "overlay", [(1, "id", "time"), (2, "n", "x"), (3, "b", "y"), (4, "c", "z")]),
    ([(2, "n", None)], "replace", [(1, "id", "time"), (2, "n", None)]),
    ([], "overlay", [(1, "id", "time"), (2, "a", "x"), (3, "b", "y"), (4, "c", "z")]),
    ([], "replace", [(1, "id", "time")]),
])
def test_write_range(spark, old, new_rows, mode, expected):
    new = grid(spark, new_rows)
    once = sheet.write_range(new, old, mode)
    assert cells(once) == expected
    assert cells(sheet.write_range(new, once, mode)) == expected


def test_write_range_rejects_unknown_mode(spark, old):
    with pytest.raises(ValueError):
        sheet.write_range(old, old, "append")


def test_grid_table_round_trip(spark, old, scratch):
    sheet.write_grid_table(old, scratch + "/grid")
    sheet.write_grid_table(old, scratch + "/grid")
    assert cells(sheet.read_grid_table(spark, scratch + "/grid")) == cells(old)


def test_payloads_are_bounded_and_ordered(spark):
    tables = edge_tables(spark)
    payloads = exports.report_grid_payloads(tables, START, END, rows_per_block=3).orderBy("block_no").collect()
    report = exports.channel_order_report(tables, START, END).orderBy("row_no").collect()
    assert [p.a1_range for p in payloads] == ["raw-data!A2:F4", "raw-data!A5:F7", "raw-data!A8:F9"]
    values = [row for p in payloads for row in json.loads(p.payload)["values"]]
    assert values == [[r.id, r.create_time, r.shop_sale, r.phone_number, r.name, r.total_order] for r in report]


class UnsteadyClient(sheet.RecordingSheetClient):
    """Refuses the first attempt of every range."""

    def __init__(self):
        self.refused = set()

    def update(self, a1_range, payload):
        if a1_range not in self.refused:
            self.refused.add(a1_range)
            raise ConnectionError(a1_range)
        return super().update(a1_range, payload)


def test_remote_push_delivers_every_cell_after_retries(spark, monkeypatch):
    tables = edge_tables(spark)
    monkeypatch.setattr(sheet.time, "sleep", lambda seconds: None)
    products = [r["meta_value"] for r in tables.order_itemmeta.where("meta_key = '_product_id' and trim(meta_value) != ''").distinct().collect()]
    pushed = exports.product_report_remote_push(tables, START, END, products, UnsteadyClient, rows_per_block=2)
    grid = exports.product_report_grid(tables, START, END, products)
    rows = pushed.orderBy("row_no").collect()
    assert [tuple(r)[:1] + tuple(r)[2:] for r in rows] == [tuple(r) for r in grid.orderBy("row_no").collect()] and len(rows) > 2
    assert [r["a1_range"] for r in rows[:3]] == ["raw-data!A2:F3", "raw-data!A2:F3", f"raw-data!A4:F{min(5, len(rows) + 1)}"]


def test_csv_export_round_trip_keeps_awkward_text(spark, scratch):
    # Awkward cells made up for the test: quotes, commas, line breaks, '=' and NULL vs empty.
    schema = exports.REPORT_CSV_SCHEMA
    rows = [(1, 10, 'a,"b"\nc', "=1+1", None, "", "Đỏ "), (2, 11, None, "", "  x", "y", "\\N")]
    df = spark.createDataFrame(rows, schema)
    folder = scratch + "/csv"
    exports.export_report_csv(df, folder)
    exports.export_report_csv(df.limit(1), folder)
    back = exports.read_report_csv(spark, folder)
    assert sorted(tuple(r) for r in back.collect()) == [rows[0]]
    exports.export_report_csv(df, folder)
    assert sorted(tuple(r) for r in exports.read_report_csv(spark, folder).collect()) == rows


def test_sheet_as_report_takes_lowest_row(spark):
    s = spark.createDataFrame([(1, "id", "t", None, None, None, None), (2, "5", "a", None, None, None, None),
                               (3, "5", "b", None, None, None, None), (4, None, "c", None, None, None, None),
                               (5, "x", "d", None, None, None, None)], SHEET_SCHEMA)
    assert [(r.id, r.create_time) for r in sheet.sheet_as_report(s).collect()] == [(5, "a")]


def test_product_sheet_sync_and_stale_cells(spark):
    tables = edge_tables(spark)
    old = grid(spark, [(1, "id", "create_time"), (2, "7", "old"), (3, "8", "old"), (4, "9", "old"),
                       (5, "10", "old"), (6, "11", "old")])
    old = old.withColumn("col_d", F.lit("0900"))
    tables = tables.with_table("sheet_rows", old)
    synced = exports.product_order_sheet_sync(tables, START, END, ["101", "102"])
    got = {r.row_no: (r.col_a, r.col_b, r.col_d) for r in synced.collect()}
    assert got[1] == ("id", "create_time", "0900")
    assert got[2] == ("1", "05/01/2023 00:00:00", "0900000001")
    assert got[3] == ("9", "05/13/2023 09:00:00", "0900")
    assert got[6] == ("11", "old", "0900")
    stale = sorted(tuple(r) for r in exports.sheet_stale_cells(tables, START, END, ["101", "102"]).collect())
    assert (3, "D", "0900", "null_in_report") in stale
    assert (6, "A", "11", "beyond_report") in stale
    assert all(r[0] >= 2 for r in stale)


def test_month_rerun_replaces_only_its_partition(spark, data_root, scratch):
    import os

    from orderlens.plans import params, snapshots
    from orderlens.sources.tables import ShopTables

    tables = ShopTables.from_parquet(spark, os.path.join(data_root, "sf0.001"))
    folder = scratch + "/months"
    months = snapshots.months_between(spark, tables.posts)
    snapshots.write_month_partitions(snapshots.month_report_rows(tables, params.STANDARD_PRODUCTS), folder, months)

    def counts():
        return {r.report_month: r.n for r in snapshots.read_month_partitions(spark, folder).groupBy("report_month")
                .agg(F.count(F.lit(1)).alias("n")).collect()}

    before = counts()
    month = sorted(before)[len(before) // 2]
    month_text = month.strftime("%Y-%m")
    # Re-run one month with one product, then with a product list that matches nothing.
    one = snapshots.month_report_rows(tables, params.STANDARD_PRODUCTS[:1], months=[month_text])
    expected_one = one.count()
    snapshots.write_month_partitions(one, folder, [month_text])
    after = counts()
    assert {m: n for m, n in after.items() if m != month} == {m: n for m, n in before.items() if m != month}
    assert after.get(month, 0) == expected_one
    empty = snapshots.month_report_rows(tables, ["no-such-product"], months=[month_text])
    snapshots.write_month_partitions(empty, folder, [month_text])
    final = counts()
    assert month not in final
    assert {m: n for m, n in final.items()} == {m: n for m, n in before.items() if m != month}


def test_snapshot_spreads_the_attributes_of_one_order(spark, scratch):
    from orderlens.plans import snapshots
    from orderlens.sources.tables import ShopTables

    meta = spark.range(4000).selectExpr("id AS meta_id", "if(id % 10 = 0, id, 7) AS post_id", "'k' AS meta_key", "string(id) AS meta_value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        row, = snapshots.ingest_snapshots(ShopTables.from_frames(spark, {"postmeta": meta}), scratch, ("postmeta",)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tuple(row) == ("postmeta", 4000, 0, 0)
    files = ShopTables.from_snapshots(spark, scratch).postmeta.groupBy("_metadata.file_path").count().collect()
    assert max(file["count"] for file in files) < 1000


def test_snapshots_read_back_and_prune_months(spark, data_root, scratch):
    import os

    from orderlens.plans import params, reports, snapshots
    from orderlens.sources.tables import ShopTables

    source = ShopTables.from_parquet(spark, os.path.join(data_root, "odd"))
    stats = {r.table_name: tuple(r)[1:] for r in snapshots.ingest_snapshots(source, scratch + "/snap").collect()}
    assert set(stats) == {"posts", "postmeta", "order_notes", "order_items", "order_itemmeta", "stock"}
    copied = ShopTables.from_snapshots(spark, scratch + "/snap")
    for name in ("postmeta", "order_notes", "stock"):
        quarantined = spark.read.parquet(f"{scratch}/snap/_quarantine/{name}").count()
        assert copied.table(name).count() + quarantined == stats[name][0]
    start, end = "2023-05-01T00:00", "2023-06-30T23:59"
    direct = reports.product_order_report(source, start, end, params.STANDARD_PRODUCTS)
    from_snap = reports.product_order_report(copied, start, end, params.STANDARD_PRODUCTS)
    assert sorted(tuple(r) for r in from_snap.collect()) == sorted(tuple(r) for r in direct.collect())
    from orderlens.operators.filters import valid_orders

    plan = valid_orders(copied.posts, start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(post_month" in plan
