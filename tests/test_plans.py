"""Plan shape: no Python in the hot path, no cartesian products, filters at the scan."""

import os

import pytest

from orderlens.plans import analytics, audits, catalog, orders, reports, sketches
from orderlens.streaming import versions

PURE_JOBS = [
    reports.run_brand_order_report,
    catalog.run_product_catalog, orders.run_first_note_per_order, orders.run_order_attribute_pivot,
    analytics.run_channel_monthly_revenue, analytics.run_product_pair_orders, analytics.run_top_products_by_brand,
    analytics.run_brand_reports_all_brands, audits.run_duplicate_meta_keys, audits.run_attribute_key_profile,
    audits.run_orphan_rows_audit, audits.run_top_attribute_posts, sketches.run_approx_order_total_quantiles,
]


def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_python_or_cartesian(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_product_report_filters_reach_the_scans(spark, data_root):
    from orderlens.operators.filters import valid_orders
    from orderlens.operators.joins import keep_ids, orders_containing
    from orderlens.plans import params
    from orderlens.sources.tables import ShopTables

    tables = ShopTables.from_parquet(spark, os.path.join(data_root, "sf0.001"))
    candidates = keep_ids(valid_orders(tables.posts, params.STANDARD_START, params.STANDARD_END),
                          orders_containing(tables.order_items, tables.order_itemmeta, params.STANDARD_PRODUCTS),
                          "id", "order_id")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        report = reports.product_order_report(tables, params.STANDARD_START, params.STANDARD_END,
                                              params.STANDARD_PRODUCTS, params.STANDARD_PLATFORMS)
        text = plan_text(candidates) + plan_text(report)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(meta_key,_product_id)" in text
    assert "In(meta_value" in text
    assert "EqualTo(post_type,shop_order)" in text
    assert "EqualTo(order_item_type,line_item)" in text
    assert "In(ord_category" in text


def test_replayed_version_is_identical(spark, scratch):
    from pyspark.sql import functions as F

    schema = "id bigint, v string"
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    versions.upsert(spark, scratch, 0, first, ["id"], F.col("id") % 2)
    update = spark.createDataFrame([(2, "c"), (3, "d")], schema)
    once = sorted(tuple(r) for r in versions.upsert(spark, scratch, 1, update, ["id"], F.col("id") % 2).collect())
    again = sorted(tuple(r) for r in versions.upsert(spark, scratch, 1, update, ["id"], F.col("id") % 2).collect())
    assert once == again == [(1, "a"), (2, "c"), (3, "d")]


def test_core_reports_have_no_python_or_cartesian(spark, data_root):
    from orderlens.plans import params
    from orderlens.sources.tables import ShopTables

    tables = ShopTables.from_parquet(spark, tables_dir(data_root))
    for df in (reports.product_order_report(tables, params.STANDARD_START, params.STANDARD_END,
                                            params.STANDARD_PRODUCTS),
               reports.channel_order_report(tables, params.STANDARD_START, params.STANDARD_END)):
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text


def test_id_sets_filter_by_range_and_fold_before_shuffling(spark):
    from pyspark.sql import functions as F

    from orderlens.operators.joins import IdSet

    rows = spark.range(0, 10_000).select((F.col("id") % 500).alias("k"), F.col("id").alias("v"))
    ids = IdSet.of(spark.range(100, 110).withColumnRenamed("id", "k"), "k")
    assert (ids.size, ids.lo, ids.hi) == (10, 100, 109)
    folded = ids.aggregate(rows, "k", lambda r: r.groupBy("k").agg(F.count(F.lit(1)).alias("n")))
    text = plan_text(folded)
    # No raw row is shuffled by its key: the first exchange above the rows carries partial counts.
    assert text.count("partial_count") == 1 and "LeftSemi" not in text
    assert text.rindex("Exchange hashpartitioning(k") < text.index("partial_count")
    assert sorted(tuple(r) for r in folded.collect()) == [(k, 20) for k in range(100, 110)]
    empty = IdSet.of(spark.range(0).withColumnRenamed("id", "k"), "k")
    assert empty.aggregate(rows, "k", lambda r: r.groupBy("k").count()).count() == 0
