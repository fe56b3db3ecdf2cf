"""Properties of the product report on the hand-made shop."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.plans import reports
from tests.edge import END, START, edge_tables

PRODUCTS = ["101", "102", "103", "104", "110"]


def report_ids(tables, products):
    return {r.id for r in reports.product_order_report(tables, START, END, products, "All").collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(PRODUCTS), min_size=1, max_size=3),
       st.lists(st.sampled_from(PRODUCTS), min_size=1, max_size=3))
def test_union_of_product_sets(spark, first, second):
    tables = edge_tables(spark)
    assert report_ids(tables, first + second) == report_ids(tables, first) | report_ids(tables, second)


def test_repeated_rows_and_partitioning_change_nothing(spark):
    tables = edge_tables(spark)
    base = sorted(tuple(r) for r in reports.product_order_report(tables, START, END, PRODUCTS).collect())
    doubled = tables
    for name in ("postmeta", "order_notes", "order_itemmeta"):
        frame = tables.table(name)
        doubled = doubled.with_table(name, frame.unionAll(frame).repartition(3))
    again = sorted(tuple(r) for r in reports.product_order_report(doubled, START, END, PRODUCTS).collect())
    assert again == base
