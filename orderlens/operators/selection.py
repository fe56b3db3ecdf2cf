"""Product selections of the picker, as set operations on DataFrames.

A selection is a one-column DataFrame of product ids (or a list, turned
into one).  Catalog rows may repeat; selections never do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def selection_frame(spark: SparkSession, selection: Iterable[int] | DataFrame,
                    column: str = "product_id") -> DataFrame:
    """A selection as distinct ``product_id`` BIGINT rows."""
    if isinstance(selection, DataFrame):
        frame = selection.select(F.col(column).cast("bigint").alias("product_id"))
    else:
        frame = spark.createDataFrame([(int(i),) for i in selection if i is not None],
                                      "product_id bigint")
    return frame.where(F.col("product_id").isNotNull()).distinct()


def split_selection(catalog: DataFrame, selection: DataFrame) -> DataFrame:
    """Every catalog row with ``selected`` true when its id is in the selection."""
    chosen = selection.select(F.col("product_id").alias("_sel_id")).distinct() \
        .withColumn("_hit", F.lit(True))
    joined = catalog.join(chosen, catalog["product_id"] == chosen["_sel_id"], "left")
    return joined.select(*[catalog[c] for c in catalog.columns],
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("selected"))


def add_to_selection(selection: DataFrame, candidates: DataFrame) -> DataFrame:
    """The selection plus the candidates' ids, each id once."""
    return (selection.select("product_id").unionByName(candidates.select("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())


def remove_from_selection(selection: DataFrame, candidates: DataFrame) -> DataFrame:
    """The selection without the candidates' ids, each id once.  Ids that are
    not candidates stay, whether the search shows them or not."""
    remove = candidates.select(F.col("product_id").alias("_rm_id")).where(F.col("_rm_id").isNotNull())
    kept = selection.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return kept.join(remove, kept["product_id"] == remove["_rm_id"], "left_anti")


def selection_counts(catalog: DataFrame, selection: DataFrame, matches: Column) -> DataFrame:
    """The picker's counters in one row: shown and total rows on the selected
    and unselected sides.  ``matches`` is the search test on catalog rows."""
    split = split_selection(catalog.withColumn("_shown", matches), selection)
    shown = F.coalesce(F.col("_shown"), F.lit(False))
    return split.agg(
        F.count_if(F.col("selected") & shown).alias("shown_selected"),
        F.count_if(F.col("selected")).alias("total_selected"),
        F.count_if(~F.col("selected") & shown).alias("shown_unselected"),
        F.count_if(~F.col("selected")).alias("total_unselected"),
    )
