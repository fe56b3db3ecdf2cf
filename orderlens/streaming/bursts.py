"""Bursts of staff notes on one order, kept current as notes arrive.

Notes belong to one burst as long as each follows the one before within a given gap.  The
stored table holds every stretch of such notes, single notes too, with its first and last time.
That is all a late note needs: it begins a stretch, falls into one, or joins its neighbours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import new_work_dir
from orderlens.streaming import seen_ids, versions
from orderlens.streaming.sources import table_stream, trigger_options
from orderlens.streaming.summaries import order_range

STRETCH_SCHEMA = "order_id long, burst_start timestamp_ntz, burst_end timestamp_ntz, notes long"
ONE_DAY = dt.timedelta(days=1)


def _joined(stretches: DataFrame, gap: dt.timedelta, *within: str) -> DataFrame:
    """Stretches of the same ``within`` that follow each other in less than ``gap``, as one."""
    order = Window.partitionBy(*within).orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = stretches.withColumn("begins", F.coalesce(F.col("burst_start") >= reached + F.lit(gap), F.lit(True)).cast("int"))
    return begins.withColumn("run", F.sum("begins").over(order)).groupBy(*within, "run").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("notes").alias("notes")).drop("run")


def note_stretches(notes: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The stretches of ``notes``, which hold each note once; notes without a time belong to none.

    They are joined day by day first, so an order with very many notes is spread over its days.
    """
    single = notes.where(F.col("date_time").isNotNull()).select(
        "order_id", F.to_date("date_time").alias("day"), F.col("date_time").alias("burst_start"), F.col("date_time").alias("burst_end"), F.lit(1).alias("notes"))
    return _joined(_joined(single, gap, "order_id", "day"), gap, "order_id")


def keep_note_bursts(notes: DataFrame, folder: str, checkpoint: str, gap: dt.timedelta = ONE_DAY, run_once: bool = False, interval: str = "1 minute"):
    """Keep the bursts of the stream ``notes`` current in ``folder``; returns the running query."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = seen_ids.take_new(batch.sparkSession, f"{folder}/seen", batch_id, batch.select("note_id", "order_id", "date_time"), "note_id")
        versions.upsert(batch.sparkSession, f"{folder}/table", batch_id, note_stretches(new, gap), ["order_id"], order_range(),
                        combine=lambda rows: _joined(rows, gap, "order_id"))

    return (notes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(run_once, interval)).start())


def read_note_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """``order_id, burst_start, burst_end, notes`` of the stretches with two notes or more."""
    return versions.read_table(spark, f"{folder}/table", spark.createDataFrame([], STRETCH_SCHEMA).schema).where("notes > 1")


def run_note_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "note-bursts")
    notes = table_stream(spark, data_dir, "order_notes", "order_notes.parquet")
    keep_note_bursts(notes, f"{folder}/bursts", f"{folder}/checkpoint", run_once=True).awaitTermination()
    return read_note_bursts(spark, f"{folder}/bursts")


# Reference SQL: the bursts of the whole table.
NOTE_BURSTS_STREAM_SQL = """
WITH n AS (SELECT DISTINCT note_id, order_id, date_time FROM order_notes WHERE date_time IS NOT NULL),
marked AS (
  SELECT *, coalesce(date_time - lag(date_time) OVER w >= INTERVAL 1 DAY, TRUE) AS begins
  FROM n WINDOW w AS (PARTITION BY order_id ORDER BY date_time, note_id)
), placed AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY order_id ORDER BY date_time, note_id) AS burst FROM marked)
SELECT order_id, min(date_time) AS burst_start, max(date_time) AS burst_end, count(*) AS notes
FROM placed GROUP BY order_id, burst HAVING count(*) > 1
"""
