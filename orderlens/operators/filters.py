"""Projections and row filters shared by the reports.

All tests are built-in column expressions, so equality, range and IN tests
reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import BRAND_PREFIXES, EXCLUDED_STATUSES, ORDER_POST_TYPE


def project_columns(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Pick, rename and order columns; ``(source, alias)`` pairs rename."""
    exprs = []
    for item in columns:
        if isinstance(item, tuple):
            exprs.append(F.col(item[0]).alias(item[1]))
        else:
            exprs.append(F.col(item))
    return df.select(*exprs)


def to_timestamp_bound(value: str | dt.datetime | dt.date | None, name: str) -> dt.datetime:
    """A period bound as a zone-less datetime; minute-precision text is accepted.

    A missing bound is an error: a report over an open period is never meant.
    """
    if value is None or (isinstance(value, str) and not value.strip()):
        raise ValueError(f"{name} is required")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value.strip().replace(" ", "T"))


def period_bounds(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Both bounds of an inclusive period.  A reversed period is empty, not an error."""
    return to_timestamp_bound(start, "start"), to_timestamp_bound(end, "end")


def filter_time_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Keep rows whose time lies in [start, end], both ends included; NULL fails."""
    lo, hi = period_bounds(start, end)
    c = F.col(column)
    return df.where((c >= ntz_literal(lo)) & (c <= ntz_literal(hi)))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def valid_status(column: str = "post_status", excluded: Iterable[str] = EXCLUDED_STATUSES) -> Column:
    """The status test of every report: not excluded and not NULL."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(excluded))


def exclude_statuses(df: DataFrame, statuses: Iterable[str] = EXCLUDED_STATUSES,
                     column: str = "post_status") -> DataFrame:
    """Drop rows with an excluded status, and rows with a NULL status."""
    return df.where(valid_status(column, statuses))


def filter_kind(df: DataFrame, **equals) -> DataFrame:
    """Keep rows where each named column equals the given value exactly."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


# Partition column of post snapshots: the month of post_date as 'yyyy-MM'.
MONTH_PARTITION = "post_month"


def valid_orders(posts: DataFrame, start=None, end=None, *, any_type: bool = False,
                 with_period: bool = True) -> DataFrame:
    """Order posts that pass the shared status test, optionally in a period.

    With ``any_type`` the post type is not tested (the channel report).
    """
    df = exclude_statuses(posts)
    if not any_type:
        df = filter_kind(df, post_type=ORDER_POST_TYPE)
    if with_period:
        df = filter_time_range(df, "post_date", start, end)
        if MONTH_PARTITION in df.columns:
            # Snapshots partitioned by month: the same period prunes whole partitions.
            lo, hi = period_bounds(start, end)
            df = df.where(F.col(MONTH_PARTITION).between(lo.strftime("%Y-%m"), hi.strftime("%Y-%m")))
    return df


def normalize_products(products: Iterable[object] | None) -> list[str]:
    """Chosen product ids as text, blanks dropped, order and first copies kept."""
    if products is None:
        raise ValueError("products must list at least one product id")
    ids: list[str] = []
    for item in products:
        if item is None:
            continue
        text = str(item)
        if not text.strip():
            continue
        if text not in ids:
            ids.append(text)
    if not ids:
        raise ValueError("products must list at least one product id")
    return ids


def products_frame(spark: SparkSession, products: Iterable[object] | DataFrame,
                   column: str = "product_id") -> DataFrame:
    """Chosen products as a one-column DataFrame of id text."""
    if isinstance(products, DataFrame):
        return products.select(F.col(column).cast("string").alias("product_id"))
    ids = normalize_products(products)
    return spark.createDataFrame([(i,) for i in ids], "product_id string")


def filter_products(itemmeta: DataFrame, products: Sequence[str] | DataFrame,
                    column: str = "product_id") -> DataFrame:
    """Item attribute rows keyed '_product_id' whose text is a chosen id exactly.

    A list becomes an IN test pushed to the scan; a DataFrame of products
    becomes a left semi-join, so the selection is never collected.
    """
    rows = itemmeta.where(F.col("meta_key") == "_product_id")
    if isinstance(products, DataFrame):
        chosen = products.select(F.col(column).cast("string").alias("_chosen_id")).where(
            F.trim(F.col("_chosen_id")) != "")
        return rows.join(chosen, rows["meta_value"] == chosen["_chosen_id"], "left_semi")
    ids = normalize_products(products)
    return rows.where(F.col("meta_value").isin(ids))


def filter_platforms(notes: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Notes whose channel code is one of ``codes`` (exact text); None keeps all."""
    if codes is None:
        return notes
    return notes.where(F.col("ord_category").isin(list(codes)))


def exclude_gift_skus(stock: DataFrame, markers: Sequence[str] = ("gif", "gf")) -> DataFrame:
    """Drop SKUs containing a gift marker (any case), and NULL SKUs."""
    sku = F.lower(F.col("sku"))
    cond = F.col("sku").isNotNull()
    for marker in markers:
        cond = cond & ~sku.contains(marker.lower())
    return stock.where(cond)


def filter_sku_suffix(stock: DataFrame, suffix: str = "-R") -> DataFrame:
    """Keep SKUs ending in ``suffix``, ignoring case; a trailing space fails."""
    return stock.where(F.lower(F.col("sku")).endswith(suffix.lower()))


def brand_prefixes(brand: str | None) -> tuple[str, ...] | None:
    """SKU prefixes of a brand; None when the brand means 'no brand test'."""
    if brand is None or brand == "" or brand == "null":
        return None
    return BRAND_PREFIXES.get(brand, (brand,))


def filter_brand(stock: DataFrame, brand: str | None) -> DataFrame:
    """Keep SKUs starting with the brand's prefixes, ignoring case.

    The brand is a literal prefix: '%' and '_' carry no wildcard meaning.
    """
    prefixes = brand_prefixes(brand)
    if prefixes is None:
        return stock
    sku = F.lower(F.col("sku"))
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | sku.startswith(prefix.lower())
    return stock.where(cond)
