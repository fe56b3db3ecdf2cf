"""How many orders will contain each product in the next four weeks.

Orders are counted per product and period of four weeks back from the forecast's start.  Every
earlier period with a year before it is an example: linear regression learns how much the last
period, the last quarter, the last year and the same weeks a year ago tell about the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.filters import ntz_literal, to_timestamp_bound
from orderlens.plans import params
from orderlens.plans.analytics import order_baskets
from orderlens.sources.store import materialize
from orderlens.sources.tables import ShopTables

PERIOD = dt.timedelta(days=28)
#: Periods of four weeks in a year.
YEAR = 13


def _examples(history: DataFrame) -> DataFrame:
    """What the periods after number ``target`` (numbered backwards from 0) tell about it, from each product's ``counts``."""

    def mean(periods: int):
        recent = F.slice("counts", F.col("target") + 2, periods)
        return F.aggregate(recent, F.lit(0.0), lambda total, n: total + n) / periods

    return history.select("product_id", "counts", "target", mean(1).alias("last"), mean(3).alias("quarter"), mean(YEAR).alias("year"),
                          F.get("counts", F.col("target") + YEAR).cast("double").alias("year_ago"))


def product_order_forecast(tables: ShopTables, as_of) -> DataFrame:
    """``product_id, orders_before, orders_expected``: valid orders with the product in the 28 days before ``as_of`` and, forecast, after.

    Every product on a line item of an earlier valid order has a row; orders from ``as_of`` on
    are not read.  With less than 14 whole periods of history, the last count is the forecast.
    """
    start = to_timestamp_bound(as_of, "as_of")
    sold = order_baskets(tables, dt.datetime.min, start - dt.timedelta(microseconds=1))
    # A period includes its first moment and not its last.
    age = F.timestamp_diff("MICROSECOND", F.col("post_date"), ntz_literal(start)) - 1
    period = F.floor(age / (PERIOD // dt.timedelta(microseconds=1))).cast("int")
    counted = materialize(sold.groupBy("product_id", period.alias("period")).agg(F.count("*").alias("orders")), "orders-per-period")
    # The oldest period is rarely whole.
    whole = counted.agg(F.max("period")).first()[0] or 0
    by_period = F.map_from_entries(F.collect_list(F.struct("period", "orders")))
    every = F.sequence(F.lit(0), F.lit(max(whole - 1, 0)))
    history = materialize(counted.groupBy("product_id").agg(by_period.alias("found")).select(
        "product_id", F.transform(every, lambda p: F.coalesce(F.col("found")[p], F.lit(0))).alias("counts")), "product-histories")
    before = F.get("counts", F.lit(0)).alias("orders_before")
    if whole <= YEAR:
        return history.select("product_id", before, F.get("counts", F.lit(0)).cast("double").alias("orders_expected"))
    known = _examples(history.withColumn("target", F.explode(F.sequence(F.lit(0), F.lit(whole - 1 - YEAR)))))
    features = VectorAssembler(inputCols=["last", "quarter", "year", "year_ago"], outputCol="features")
    learner = LinearRegression(labelCol="orders", fitIntercept=False, solver="normal", regParam=0.01, standardization=True)
    model = learner.fit(features.transform(known.withColumn("orders", F.get("counts", F.col("target")).cast("double"))))
    # The coming period is number -1.
    coming = model.transform(features.transform(_examples(history.withColumn("target", F.lit(-1)))))
    return coming.select("product_id", before, F.greatest("prediction", F.lit(0.0)).alias("orders_expected"))


def run_product_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_order_forecast(ShopTables.from_parquet(spark, data_dir), params.STANDARD_FORECAST_START)
