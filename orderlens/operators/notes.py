"""Choosing one note per order.

An order may carry several staff notes with different channel codes.  The
reports use the earliest note (NULL times last), then the smallest code
(NULL last); both fields come from that same note.  The choice is a
``min`` over a struct, so it is one aggregation with partial aggregation
before the shuffle: an order with a steady stream of notes costs one row
per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import channel_label, platform_label
from orderlens.operators.filters import filter_platforms


def first_note_key(time_col: str = "date_time", code_col: str = "ord_category") -> Column:
    """Sort key of a note: time (NULL last), then code (NULL last)."""
    return F.struct(F.col(time_col).isNull().alias("t_null"), F.col(time_col).alias("t"),
                    F.col(code_col).isNull().alias("c_null"), F.col(code_col).alias("c"))


def one_row_per_order(notes: DataFrame, count_notes: str | None = None) -> DataFrame:
    """``order_id, date_time, ord_category`` of each order's first note.

    ``count_notes`` adds the number of note rows considered, repeats included.
    """
    aggs = [F.min(first_note_key()).alias("_first")]
    if count_notes:
        aggs.append(F.count(F.lit(1)).alias(count_notes))
    picked = notes.groupBy("order_id").agg(*aggs)
    cols = [F.col("order_id"), F.col("_first.t").alias("date_time"),
            F.col("_first.c").alias("ord_category")]
    if count_notes:
        cols.append(F.col(count_notes))
    return picked.select(*cols)


def first_note_per_order(notes: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """The first note of every order among notes on ``codes`` (all notes when None),
    labelled with its sales channel and platform, and the number of qualifying notes."""
    first = one_row_per_order(filter_platforms(notes, codes), count_notes="note_count")
    return first.select("order_id", "date_time", "ord_category",
                        channel_label("ord_category").alias("shop_sale"),
                        platform_label("ord_category").alias("platform"),
                        "note_count")
