"""The product catalog and the picker built on it.

The catalog lists sellable stock entries: not combos, no gift SKUs, SKUs
ending in '-R', optionally for one brand.  The picker narrows it with a
regular-expression search and moves products between the selected and
unselected sides; those moves are set operations on DataFrames here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dictionaries import FORM_BRANDS
from orderlens.operators.filters import exclude_gift_skus, filter_brand, filter_sku_suffix
from orderlens.operators.selection import (add_to_selection, remove_from_selection, selection_counts,
                                           selection_frame, split_selection)
from orderlens.plans import params
from orderlens.sources.tables import ShopTables

CATALOG_COLUMNS = ("product_id", "product_name", "sku")


def product_catalog(stock: DataFrame, brand: str | None = None) -> DataFrame:
    """Sellable stock rows, repeats kept: ``product_id, product_name, sku``.

    ``type_combo`` must be 0 (NULL fails); SKU tests ignore case.  A missing,
    empty or 'null' brand applies no brand test.
    """
    rows = stock.where(F.col("type_combo") == 0)
    rows = filter_sku_suffix(exclude_gift_skus(rows))
    rows = filter_brand(rows, brand)
    return rows.select(*CATALOG_COLUMNS)


def pattern_is_valid(spark: SparkSession, pattern: str) -> bool:
    """Whether the JVM's regular-expression engine accepts ``pattern``, so that
    an invalid search matches nothing instead of failing every task."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def search_condition(spark: SparkSession, pattern: str | None, name_col: str = "product_name",
                     id_col: str | None = None) -> Column:
    """The search box's test: the trimmed pattern as an unanchored regular
    expression, case-insensitive with Unicode case rules.  An empty or
    missing pattern matches everything; an invalid one matches nothing."""
    text = (pattern or "").strip()
    if not text:
        return F.lit(True)
    regex = "(?iu)" + text
    if not pattern_is_valid(spark, regex):
        return F.lit(False)
    cond = F.coalesce(F.col(name_col).rlike(regex), F.lit(False))
    if id_col:
        cond = cond | F.coalesce(F.col(id_col).cast("string").rlike(regex), F.lit(False))
    return cond


def product_search(catalog: DataFrame, pattern: str | None, match_ids: bool = False) -> DataFrame:
    """Catalog rows whose name (or, with ``match_ids``, id text) matches."""
    cond = search_condition(catalog.sparkSession, pattern, "product_name",
                            "product_id" if match_ids else None)
    return catalog.where(cond)


def brand_search_selection(stock: DataFrame, brand: str | None, pattern: str | None = None) -> DataFrame:
    """Distinct product ids a user selects by listing a brand, searching and
    moving every match over."""
    return product_search(product_catalog(stock, brand), pattern).select("product_id").distinct()


def candidates_frame(spark: SparkSession, stock: DataFrame, candidates: Iterable[int] | None,
                     brand: str | None, pattern: str | None) -> DataFrame:
    """Explicit candidate ids, or every catalog row matching the search."""
    if candidates is not None:
        return selection_frame(spark, candidates)
    return product_search(product_catalog(stock, brand), pattern).select("product_id")


def selection_add(stock: DataFrame, selection: Iterable[int] | DataFrame,
                  candidates: Iterable[int] | None = None, brand: str | None = None,
                  pattern: str | None = None) -> DataFrame:
    spark = stock.sparkSession
    return add_to_selection(selection_frame(spark, selection),
                            candidates_frame(spark, stock, candidates, brand, pattern))


def selection_remove(stock: DataFrame, selection: Iterable[int] | DataFrame,
                     candidates: Iterable[int] | None = None, brand: str | None = None,
                     pattern: str | None = None) -> DataFrame:
    spark = stock.sparkSession
    return remove_from_selection(selection_frame(spark, selection),
                                 candidates_frame(spark, stock, candidates, brand, pattern))


def selection_split(stock: DataFrame, brand: str | None, selection: Iterable[int] | DataFrame) -> DataFrame:
    catalog = product_catalog(stock, brand)
    return split_selection(catalog, selection_frame(stock.sparkSession, selection))


def picker_counts(stock: DataFrame, brand: str | None, selection: Iterable[int] | DataFrame,
                  pattern: str | None) -> DataFrame:
    catalog = product_catalog(stock, brand)
    spark = stock.sparkSession
    return selection_counts(catalog, selection_frame(spark, selection),
                            search_condition(spark, pattern))


def catalog_brand_counts(stock: DataFrame, brands: Iterable[str] = FORM_BRANDS) -> DataFrame:
    """Catalog entries and distinct products per brand of the form, plus 'ALL'.

    One scan: every sellable row is tagged with each brand it belongs to.
    """
    from orderlens.operators.filters import brand_prefixes

    base = product_catalog(stock, None)
    sku = F.lower(F.col("sku"))
    tags = []
    for brand in brands:
        cond = F.lit(False)
        for prefix in brand_prefixes(brand):
            cond = cond | sku.startswith(prefix.lower())
        tags.append(F.when(cond, F.lit(brand)))
    tags.append(F.lit("ALL"))
    tagged = base.select("product_id", F.explode(F.filter(F.array(*tags), lambda b: b.isNotNull()))
                         .alias("brand"))
    counts = tagged.groupBy("brand").agg(F.count(F.lit(1)).alias("entries"),
                                         F.count_distinct("product_id").alias("products"))
    spark = stock.sparkSession
    all_brands = spark.createDataFrame([(b,) for b in list(brands) + ["ALL"]], "brand string")
    return (all_brands.join(counts, "brand", "left")
            .select("brand", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products")))


def stock_duplicate_products(stock: DataFrame) -> DataFrame:
    """Products with two or more stock rows and how those rows differ."""
    full_row = F.struct(*[F.col(c) for c in stock.columns])
    return (stock.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("stock_rows"),
                 F.count_distinct(full_row).alias("distinct_rows"),
                 F.count_distinct("product_name").alias("names"),
                 F.count_distinct("sku").alias("skus"),
                 F.count_distinct("warehouse").alias("warehouses"))
            .where(F.col("stock_rows") >= 2))


def product_catalog_json(stock: DataFrame, brand: str | None = None) -> DataFrame:
    """Catalog rows as JSON records keyed by column name; NULL fields are
    written as null, never left out."""
    from orderlens.sources.sheet import json_records

    return json_records(product_catalog(stock, brand))


def write_json_records(records: DataFrame, folder: str) -> str:
    """Write records as JSON lines (one text file per partition) as a new
    version of ``folder``; returns the version path."""
    from orderlens.sources import store

    return store.save_version(lambda path: records.select("record").write.mode("errorifexists").text(path), folder)


def run_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_catalog(ShopTables.from_parquet(spark, data_dir).stock, params.STANDARD_BRAND)


def run_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = ShopTables.from_parquet(spark, data_dir).stock
    return product_search(product_catalog(stock, params.STANDARD_BRAND), params.STANDARD_PATTERN)


def run_brand_search_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = ShopTables.from_parquet(spark, data_dir).stock
    return brand_search_selection(stock, params.STANDARD_BRAND, params.STANDARD_PATTERN)


def run_selection_split(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = ShopTables.from_parquet(spark, data_dir).stock
    return selection_split(stock, params.STANDARD_BRAND, params.STANDARD_SELECTION)


def run_selection_add(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = ShopTables.from_parquet(spark, data_dir).stock
    return selection_add(stock, params.STANDARD_SELECTION, brand=params.STANDARD_BRAND,
                         pattern=params.STANDARD_PATTERN)


def run_selection_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = ShopTables.from_parquet(spark, data_dir).stock
    return selection_remove(stock, params.STANDARD_SELECTION, brand=params.STANDARD_BRAND,
                            pattern=params.STANDARD_PATTERN)


def run_selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = ShopTables.from_parquet(spark, data_dir).stock
    return picker_counts(stock, params.STANDARD_BRAND, params.STANDARD_SELECTION, params.STANDARD_PATTERN)


def run_catalog_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_brand_counts(ShopTables.from_parquet(spark, data_dir).stock)


def run_stock_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_duplicate_products(ShopTables.from_parquet(spark, data_dir).stock)


def run_product_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the records as JSON lines to a fresh work folder and returns
    what was written, read back."""
    from orderlens.session import new_work_dir

    records = product_catalog_json(ShopTables.from_parquet(spark, data_dir).stock, params.STANDARD_BRAND)
    path = write_json_records(records, new_work_dir(spark, "catalog-json"))
    return spark.read.text(path).select(F.col("value").alias("record"))


# Reference SQL of the standard runs.
_SELLABLE = ("type_combo = 0 AND sku IS NOT NULL AND lower(sku) NOT LIKE '%gif%' "
             "AND lower(sku) NOT LIKE '%gf%' AND lower(sku) LIKE '%-r'")
_BA = "(starts_with(lower(sku), 'ba') OR starts_with(lower(sku), 'bba'))"

PRODUCT_CATALOG_SQL = f"SELECT product_id, product_name, sku FROM stock WHERE {_SELLABLE} AND {_BA}"

PRODUCT_SEARCH_SQL = (f"SELECT product_id, product_name, sku FROM stock WHERE {_SELLABLE} AND {_BA} "
                      f"AND regexp_matches(product_name, '{params.STANDARD_PATTERN}', 'i')")

BRAND_SEARCH_SELECTION_SQL = (f"SELECT DISTINCT product_id FROM stock WHERE {_SELLABLE} AND {_BA} "
                              f"AND regexp_matches(product_name, '{params.STANDARD_PATTERN}', 'i')")

_SELECTION_VALUES = ", ".join(f"({i})" for i in params.STANDARD_SELECTION)

SELECTION_SPLIT_SQL = f"""
SELECT s.product_id, s.product_name, s.sku,
       s.product_id IN (SELECT v FROM (VALUES {_SELECTION_VALUES}) t(v)) AS selected
FROM stock s WHERE {_SELLABLE} AND {_BA}
"""

SELECTION_ADD_SQL = f"""
SELECT DISTINCT product_id FROM (
  SELECT CAST(v AS BIGINT) AS product_id FROM (VALUES {_SELECTION_VALUES}) t(v)
  UNION ALL
  SELECT product_id FROM stock WHERE {_SELLABLE} AND {_BA}
    AND regexp_matches(product_name, '{params.STANDARD_PATTERN}', 'i')
)
"""

SELECTION_REMOVE_SQL = f"""
SELECT DISTINCT CAST(v AS BIGINT) AS product_id FROM (VALUES {_SELECTION_VALUES}) t(v)
WHERE v NOT IN (SELECT product_id FROM stock WHERE {_SELLABLE} AND {_BA}
                AND regexp_matches(product_name, '{params.STANDARD_PATTERN}', 'i'))
"""

SELECTION_COUNTS_SQL = f"""
WITH c AS (
  SELECT product_id IN (SELECT v FROM (VALUES {_SELECTION_VALUES}) t(v)) AS selected,
         regexp_matches(product_name, '{params.STANDARD_PATTERN}', 'i') AS shown
  FROM stock WHERE {_SELLABLE} AND {_BA}
)
SELECT count(*) FILTER (WHERE selected AND shown) AS shown_selected,
       count(*) FILTER (WHERE selected) AS total_selected,
       count(*) FILTER (WHERE NOT selected AND shown) AS shown_unselected,
       count(*) FILTER (WHERE NOT selected) AS total_unselected
FROM c
"""

CATALOG_BRAND_COUNTS_SQL = f"""
WITH b(brand) AS (VALUES ('BA'), ('EG'), ('MS'), ('ALL')),
rows AS (SELECT product_id, lower(sku) AS s FROM stock WHERE {_SELLABLE})
SELECT b.brand, count(r.product_id) AS entries, count(DISTINCT r.product_id) AS products
FROM b LEFT JOIN rows r ON
  (b.brand = 'BA' AND (starts_with(r.s, 'ba') OR starts_with(r.s, 'bba')))
  OR (b.brand = 'EG' AND starts_with(r.s, 'eg'))
  OR (b.brand = 'MS' AND starts_with(r.s, 'ms'))
  OR b.brand = 'ALL'
GROUP BY b.brand
"""

STOCK_DUPLICATE_PRODUCTS_SQL = """
SELECT product_id, count(*) AS stock_rows,
       count(DISTINCT (product_id, product_name, sku, type_combo, warehouse, quantity, updated_at)) AS distinct_rows,
       count(DISTINCT product_name) AS names, count(DISTINCT sku) AS skus,
       count(DISTINCT warehouse) AS warehouses
FROM stock GROUP BY product_id HAVING count(*) >= 2
"""
