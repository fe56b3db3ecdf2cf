"""Readers, schemas and work folders."""

import os
from types import SimpleNamespace

import pytest

from orderlens.session import is_local, new_work_dir, shared_dir
from orderlens.sources import jdbc, store
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import ShopTables


def test_declared_schemas_read_the_tables(spark, data_root):
    tables = ShopTables.from_parquet(spark, os.path.join(data_root, "odd"))
    for name, schema in SCHEMAS.items():
        assert tables.table(name).schema.simpleString() == schema.simpleString()


def test_jdbc_custom_schema_follows_declared_types():
    assert jdbc._custom_schema("posts") == ("id BIGINT, post_date TIMESTAMP_NTZ, post_status STRING, post_type STRING, "
                                            "post_parent BIGINT, post_modified TIMESTAMP_NTZ")
    assert jdbc._custom_schema("stock").startswith("product_id BIGINT, product_name STRING, sku STRING, type_combo INT")


def test_work_dirs_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert first != second and first.startswith(base) and second.startswith(base)


def test_cluster_sessions_need_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: SimpleNamespace(get=lambda key, default: default), getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default)))
    assert is_local("local[4]") and not is_local("local-cluster[2,1,1024]")


def test_whole_numbers_end_with_the_text(spark):
    from orderlens.functions.text import digits_to_long

    df = spark.createDataFrame([("12",), ("12\n",), ("",), ("1.0",), (None,)], "v string")
    assert [row[0] for row in df.select(digits_to_long("v")).collect()] == [12, None, None, None, None]


def test_grid_files_follow_the_size(spark, scratch):
    from orderlens.sources import sheet

    cells = ", ".join(f"cast(id as string) as {name}" for name in sheet.SHEET_COLUMNS)
    grid = spark.range(1, 30_001, numPartitions=64).selectExpr("id as row_no", *cells.split(", ")).repartition(64, "row_no")
    path = sheet.write_grid_table(grid, scratch + "/grid")
    assert len([name for name in os.listdir(path) if name.startswith("part-")]) <= 8
    assert sheet.read_grid_table(spark, scratch + "/grid").count() == 30_000


def test_replayed_batches_take_the_last_attempt(spark, scratch):
    def save(value, key):
        store.save_covering_version(spark.createDataFrame([(value, "a")], "v int, part string"), scratch + "/t", "part", ["a"], key)

    for value in range(4):
        save(value, "000000000001")
        assert [row.v for row in store.read_covering(spark, scratch + "/t", "v int, part string", "part").collect()] == [value]


def test_versions_never_overwrite(spark, scratch):
    folder = scratch + "/table"
    one = store.save_parquet(spark.createDataFrame([(1,)], "a int"), folder)
    two = store.save_parquet(spark.createDataFrame([(2,)], "a int"), folder)
    assert one != two
    assert [r.a for r in store.read_parquet(spark, folder, "a int").collect()] == [2]
    assert [r.a for r in spark.read.parquet(one).collect()] == [1]
    assert store.read_parquet(spark, scratch + "/none", "a int").count() == 0


def test_time_functions_ignore_the_session_zone(spark):
    from pyspark.sql import functions as F

    from orderlens.functions.text import format_sheet_time, format_short_time, hour_start, parse_sheet_time

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; zone-less times must not move.
        df = spark.sql("SELECT timestamp_ntz'2023-03-12 02:30:05' AS t")
        row = df.select(format_sheet_time("t").alias("a"), format_short_time("t").alias("b"),
                        hour_start("t").cast("string").alias("c"),
                        parse_sheet_time(F.lit("03/12/2023 02:30:05")).cast("string").alias("d")).first()
        assert tuple(row) == ("03/12/2023 02:30:05", "3/12/2023 2:30:05", "2023-03-12 02:00:00",
                              "2023-03-12 02:30:05")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
