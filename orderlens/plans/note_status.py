"""The status each order had when a staff note was written.

This is an as-of join: every note takes the last status period that had begun by its
time.  An order may have very many notes, so notes and periods are compared day by day:
the period that holds at the start of a day is carried over from earlier days first, and
one task then needs only one day of one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.row_history import ORDER_STATUS_HISTORY_SQL, order_status_history
from orderlens.sources.store import materialize
from orderlens.sources.tables import ShopTables


def note_order_status(notes: DataFrame, periods: DataFrame) -> DataFrame:
    """``note_id, order_id, date_time, period, post_status``, one row per note.

    ``periods`` has the columns of :func:`order_status_history`; those of an order follow
    each other in time.  A note without a time, or written while its order did not exist,
    has no period.  Rows that share a ``note_id`` are one note.
    """
    notes = notes.select("note_id", "order_id", "date_time").dropDuplicates(["note_id"])
    # Later states have greater ranks.  The end of a period counts as a state without one,
    # which the next period replaces if it begins at once.
    start = F.struct(F.coalesce("valid_from", F.lit("0001-01-01").cast("timestamp_ntz")).alias("at"),
                     F.struct((F.col("period") * 2).alias("rank"), "period", "post_status").alias("state"))
    end = F.when(F.col("valid_to").isNotNull(), F.struct(F.col("valid_to").alias("at"), F.struct(
        (F.col("period") * 2 + 1).alias("rank"), F.lit(None).cast("long").alias("period"), F.lit(None).cast("string").alias("post_status")).alias("state")))
    states = periods.select("order_id", F.explode(F.array_compact(F.array(start, end))).alias("s")).select("order_id", "s.*")
    states = materialize(states.withColumn("day", F.to_date("at")), "status-changes")

    timed = notes.where(F.col("date_time").isNotNull()).withColumn("day", F.to_date("date_time"))
    days = states.groupBy("order_id", "day").agg(F.max("state").alias("last")).unionByName(
        timed.select("order_id", "day").distinct(), allowMissingColumns=True)
    # An order has at most two rows here for each day.
    earlier = Window.partitionBy("order_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    carried = days.select("order_id", "day", F.max("last").over(earlier).alias("state")).where(F.col("state").isNotNull()).distinct()
    known = states.unionByName(carried.withColumn("at", F.col("day").cast("timestamp_ntz")))

    rows = known.unionByName(timed.select("order_id", "day", F.col("date_time").alias("at"), "note_id"), allowMissingColumns=True)
    so_far = Window.partitionBy("order_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("state", F.max("state").over(so_far)).where(F.col("note_id").isNotNull())
    result = found.select("note_id", "order_id", F.col("at").alias("date_time"), "state.period", "state.post_status")
    return result.unionByName(notes.where(F.col("date_time").isNull()), allowMissingColumns=True)


def run_note_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ShopTables.from_parquet(spark, data_dir)
    return note_order_status(tables.order_notes, order_status_history(tables))


# Reference SQL: every note beside all periods of its order.
NOTE_ORDER_STATUS_SQL = f"""
WITH periods AS ({ORDER_STATUS_HISTORY_SQL}),
notes AS (SELECT DISTINCT note_id, order_id, date_time FROM order_notes),
found AS (
  SELECT n.*, p.period, p.post_status, row_number() OVER (PARTITION BY n.note_id ORDER BY p.period DESC NULLS LAST) AS place
  FROM notes n LEFT JOIN periods p ON p.order_id = n.order_id AND n.date_time IS NOT NULL
    AND (p.valid_from IS NULL OR p.valid_from <= n.date_time) AND (p.valid_to IS NULL OR n.date_time < p.valid_to)
)
SELECT note_id, order_id, date_time, period, post_status FROM found WHERE place = 1
"""
