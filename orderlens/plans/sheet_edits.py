"""The fewest row edits that bring a sheet up to date.

Rows are known by their order.  An order in both reports can stay in its row only if all
staying rows keep their sequence.  Letting it stay saves a delete and an insert, or costs one
update if its cells changed, so the rows that stay are the heaviest increasing sequence of new
row numbers, taken in the old order.

Nearly all rows keep their sequence between two refreshes.  Rows that are neighbours in both
reports stay or move together, so they count as one piece with their summed weight, and the
pieces are cut into sections that no order crosses.  Each section is solved by itself; its size
follows the number of orders that moved, not the length of the sheet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.ordering import address_rows
from orderlens.plans import params
from orderlens.plans.reports import channel_order_report
from orderlens.plans.row_history import tables_as_of
from orderlens.sources.sheet import SHEET_COLUMNS, report_grid
from orderlens.sources.store import materialize
from orderlens.sources.tables import ShopTables

#: Rows, or pieces, that one window looks at together.
BLOCK = 100_000


def staying_pieces(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Which pieces, given in old order with their new ``places``, form the heaviest increasing sequence.

    Of equally heavy ones, the one whose pieces come first in the old order.
    """
    count = len(places)
    ranks = np.empty(count, dtype=np.int64)
    ranks[np.argsort(places)] = np.arange(count)
    # best[i]: the heaviest sequence that begins with piece i.  The tree answers for all places after one.
    best, tree = [0] * count, [0] * (count + 1)
    for i in range(count - 1, -1, -1):
        heaviest, node = 0, count - 1 - int(ranks[i])
        while node > 0:
            heaviest = max(heaviest, tree[node])
            node -= node & -node
        best[i] = heaviest + int(weights[i])
        node = count - int(ranks[i])
        while node <= count:
            tree[node] = max(tree[node], best[i])
            node += node & -node
    stays = np.zeros(count, dtype=bool)
    wanted, after = max(best, default=0), -1
    for i in range(count):
        if ranks[i] > after and best[i] == wanted:
            stays[i] = True
            wanted, after = wanted - int(weights[i]), ranks[i]
    return stays


def _greatest_before(rows: DataFrame, position: str, value: Column) -> DataFrame:
    """``rows`` with ``before``, the greatest ``value`` at an earlier ``position`` (0, 1, ...), found block by block."""
    rows = rows.withColumn("_block", F.floor(F.col(position) / BLOCK)).withColumn("_value", value)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each BLOCK positions
    blocks = rows.groupBy("_block").agg(F.max("_value").alias("_own")).select("_block", F.max("_own").over(earlier).alias("_before"))
    inside = Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_inside", F.max("_value").over(inside)).join(blocks, "_block")
    return found.withColumn("before", F.greatest("_before", "_inside")).drop("_block", "_value", "_before", "_inside")


def _sections(pieces: DataFrame) -> DataFrame:
    """``piece, place, weight`` with ``section``: the longest stretches that no piece crosses."""
    pieces = address_rows(pieces, [F.col("place").asc()], first_row=0, column="new_rank")
    pieces = address_rows(pieces, [F.col("piece").asc()], first_row=0, column="old_rank")
    # A section begins where the pieces before have exactly the first places of the new order too.
    begins = F.when(F.coalesce("before", F.lit(-1)) == F.col("old_rank") - 1, F.col("old_rank"))
    marked = _greatest_before(pieces, "old_rank", F.col("new_rank")).withColumn("begins", begins).drop("before")
    return _greatest_before(marked, "old_rank", F.col("begins")).withColumn("section", F.coalesce("begins", "before"))


def _solve(section: pd.DataFrame) -> pd.DataFrame:
    section = section.sort_values("piece")
    stays = staying_pieces(section["place"].to_numpy(), section["weight"].to_numpy())
    return section.loc[~stays, ["piece"]]


def moved_rows(shared: DataFrame) -> DataFrame:
    """``old_row`` of the orders that can't keep their row, from the ``old_row, new_row, changed`` of those in both reports."""
    by_row = Window.partitionBy(F.floor(F.col("old_row") / BLOCK)).orderBy("old_row")
    adjoins = (F.col("old_row") - F.lag("old_row").over(by_row) == 1) & (F.col("new_row") - F.lag("new_row").over(by_row) == 1)
    begins = shared.withColumn("begins", F.when(F.coalesce(adjoins, F.lit(False)), None).otherwise(F.col("old_row")))
    rows = materialize(begins.select("old_row", "new_row", "changed", F.max("begins").over(by_row).alias("piece")), "shared-rows")
    pieces = rows.groupBy("piece").agg(F.min("new_row").alias("place"), F.sum(F.when(F.col("changed"), 1).otherwise(2)).alias("weight"))
    sections = _sections(pieces).withColumn("pieces", F.count("*").over(Window.partitionBy("section")))
    moved = sections.where("pieces > 1").select("section", "piece", "place", "weight").groupBy("section").applyInPandas(_solve, "piece long")
    return rows.join(moved, "piece").select("old_row")


def sheet_edit_list(old: DataFrame, new: DataFrame) -> DataFrame:
    """``id, edit, old_row, new_row`` and the new cells, one row per edit: 'delete', 'update' or 'insert'.

    ``old`` and ``new`` have ``id``, ``row_no`` and the cells ``col_a`` to ``col_f``; an id
    occurs once in each.  Deleting, updating, then inserting at ``new_row`` turns the old sheet
    into the new one with the fewest edits.  Of equally short lists, the one that keeps the
    uppermost old rows is given.
    """
    cells = F.struct(*SHEET_COLUMNS)
    both = new.select("id", F.col("row_no").alias("new_row"), cells.alias("cells")).join(
        old.select("id", F.col("row_no").alias("old_row"), cells.alias("old_cells")), "id", "full")
    in_both = F.col("old_row").isNotNull() & F.col("new_row").isNotNull()
    rows = materialize(both.select("id", "old_row", "new_row", "cells", (in_both & ~F.col("cells").eqNullSafe(F.col("old_cells"))).alias("changed")), "sheet-rows")
    moved = moved_rows(rows.where(in_both).select("old_row", "new_row", "changed")).withColumn("moved", F.lit(True))
    rows = rows.join(moved, "old_row", "left").withColumn("moved", F.coalesce("moved", ~in_both))

    none = F.lit(None)
    delete = F.when(F.col("moved") & F.col("old_row").isNotNull(), F.struct(F.lit("delete").alias("edit"), "old_row", none.cast("long").alias("new_row")))
    insert = F.when(F.col("moved") & F.col("new_row").isNotNull(), F.struct(F.lit("insert").alias("edit"), none.cast("long").alias("old_row"), "new_row"))
    update = F.when(~F.col("moved") & F.col("changed"), F.struct(F.lit("update").alias("edit"), "old_row", "new_row"))
    edits = rows.select("id", "cells", F.explode(F.array_compact(F.array(delete, update, insert))).alias("e"))
    return edits.select("id", "e.*", *[F.when(F.col("e.edit") != "delete", F.col("cells")[name]).alias(name) for name in SHEET_COLUMNS])


def channel_sheet(report: DataFrame) -> DataFrame:
    """The channel order report as it stands in the sheet, from row 2, with the order of each row."""
    grid = report_grid(report.withColumn("_id", F.col("id")), "row_no", ["id", "create_time", "shop_sale", "phone_number", "name", "total_order"], offset=1, keep=("_id",))
    return grid.withColumnRenamed("_id", "id")


def channel_sheet_edits(tables: ShopTables, start, end, previous) -> DataFrame:
    """The edits that bring the channel report's sheet from its state at ``previous`` up to date."""
    return sheet_edit_list(channel_sheet(channel_order_report(tables_as_of(tables, previous), start, end)),
                           channel_sheet(channel_order_report(tables, start, end)))


def run_sheet_edit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_sheet_edits(ShopTables.from_parquet(spark, data_dir), params.STANDARD_START, params.STANDARD_END, params.STANDARD_PREVIOUS)
