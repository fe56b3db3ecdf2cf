"""Reading the shop tables straight from the operational database.

Each table is read with its declared schema through Spark's JDBC source,
split into parallel range reads on its key column.  Filters written on the
resulting DataFrames (status, type, period, item type, product ids,
platform codes) are pushed into each range query's WHERE clause, so the
database returns only candidate rows.  Connection details always come
from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import KEY_COLUMNS, SCHEMAS
from orderlens.sources.tables import ShopTables


def _custom_schema(name: str) -> str:
    kinds = {"LongType()": "BIGINT", "IntegerType()": "INT", "StringType()": "STRING",
             "TimestampNTZType()": "TIMESTAMP_NTZ"}
    return ", ".join(f"{f.name} {kinds.get(repr(f.dataType), 'STRING')}" for f in SCHEMAS[name].fields)


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    """Smallest and largest key, read with one aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict, table: str | None = None,
                    num_partitions: int = 64, fetch_size: int = 10000) -> DataFrame:
    """One shop table over JDBC, in ``num_partitions`` key-range reads.

    Rows whose key is NULL fall in the first range, so none is lost.
    """
    table = table or name
    column = KEY_COLUMNS[name]
    options = dict(properties)
    options.update({"fetchsize": str(fetch_size), "customSchema": _custom_schema(name),
                    "preferTimestampNTZ": "true"})
    bounds = key_bounds(spark, url, table, column, properties)
    if bounds is None or num_partitions <= 1:
        df = spark.read.options(**options).jdbc(url, table)
    else:
        lo, hi = bounds
        df = spark.read.options(**options).jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                                                numPartitions=num_partitions)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def jdbc_shop_tables(spark: SparkSession, url: str, properties: dict, table_names: dict | None = None,
                     num_partitions: int = 64) -> ShopTables:
    """The shop tables read from a database; ``table_names`` maps our table
    names to the database's when they differ."""
    names = table_names or {}
    return ShopTables(spark, lambda n: read_jdbc_table(spark, url, n, properties, names.get(n, n),
                                                       num_partitions))


def live_database_order_report(spark: SparkSession, url: str, properties: dict, start, end, products,
                               platforms="All", table_names: dict | None = None,
                               num_partitions: int = 64) -> DataFrame:
    """The product order report read straight from the shop database."""
    from orderlens.plans.reports import product_order_report

    tables = jdbc_shop_tables(spark, url, properties, table_names, num_partitions)
    return product_order_report(tables, start, end, products, platforms)
