"""Sorting and sheet row addresses.

A sheet row number is a global position.  A window without a partition
would send every row to one task, so positions are computed in three
distributed steps instead:

1. a global sort range-partitions the rows on the full sort key (which
   ends in a unique id, so even a hot day or hour splits across tasks);
2. ``monotonically_increasing_id`` then encodes each row's partition and
   its position inside the partition;
3. row counts per partition (one row per partition, so a bounded table)
   give each partition its starting offset by a running sum, and that
   small table is joined back by broadcast.

The sorted rows and their positions are written once to a table in the
shared folder, so the positions the counts are taken from are the
positions that get numbered, even if an executor is lost and work is redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.store import materialize

_POSITION_BITS = 33


def sort_by_time(df: DataFrame, column: str = "date_time", tie: str = "id") -> DataFrame:
    """Ascending by time with NULL times last, ties broken by ``tie``."""
    return df.orderBy(F.col(column).asc_nulls_last(), F.col(tie).asc())


def address_rows(df: DataFrame, order_by: Sequence[Column], first_row: int = 2,
                 column: str = "sheet_row", checkpoint: bool = True) -> DataFrame:
    """Number rows ``first_row, first_row + 1, ...`` in ``order_by`` order.

    ``order_by`` must end in a unique key, so the order is total.
    """
    ordered = df.orderBy(*order_by).withColumn("_mono", F.monotonically_increasing_id())
    if checkpoint:
        ordered = materialize(ordered, "row-positions")
    located = (ordered.withColumn("_part", F.shiftright(F.col("_mono"), _POSITION_BITS))
               .withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    # One row per partition: bounded by the partition count, not by the data.
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    numbered = located.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(column, F.col("_offset") + F.col("_pos") + F.lit(first_row))
            .drop("_mono", "_part", "_pos", "_offset"))
