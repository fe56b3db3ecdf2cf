"""Continuously maintained summaries: latest change per order, first note
per order and notes per hour and channel.

No event is ever dropped for lateness.  Where the rules count a redelivered
event once, each batch first leaves out the ids seen before
(``streaming.seen_ids``) and then adds its sums to the stored result table,
so what is kept is the result itself and a few ranges of ids.  The first note
of an order needs no such memory: it is a streaming aggregation whose updates
replace the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.labels import channel_label, expand_platforms, platform_label
from orderlens.functions.text import hour_start
from orderlens.operators.filters import filter_platforms
from orderlens.operators.notes import first_note_key
from orderlens.plans import params
from orderlens.plans import sqltext as _sql
from orderlens.plans.changes import latest_change_key
from orderlens.session import new_work_dir
from orderlens.sources.schemas import ORDER_CHANGES
from orderlens.streaming import seen_ids, versions
from orderlens.streaming.sources import table_stream, trigger_options

FIRST_NOTE_SCHEMA = ("order_id bigint, date_time timestamp_ntz, ord_category string, shop_sale string, "
                     "platform string, note_count bigint")
HOURLY_SCHEMA = "hour_start timestamp_ntz, shop_sale string, notes bigint"


def order_range() -> Column:
    """The stored part of an order: its range of 100,000 ids."""
    return F.floor(F.col("order_id") / 100_000)


def _upsert_query(aggregated: DataFrame, output: str, checkpoint: str, keys: Sequence[str], part: Column,
                  run_once: bool, interval: str):
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        versions.upsert(batch.sparkSession, output, batch_id, batch, keys, part)

    return (aggregated.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(run_once, interval)).start())


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(F.max("last_changed_at").alias("last_changed_at"), F.max("last").alias("last"),
                                        F.sum("changes").alias("changes"), F.max("deleted").alias("deleted"))


def _change_rows(changes: DataFrame) -> DataFrame:
    """Each change as the summary of an order that has only this one."""
    return changes.select("order_id", F.col("changed_at").alias("last_changed_at"), latest_change_key().alias("last"),
                          F.lit(1).cast("long").alias("changes"), F.coalesce(F.col("change_kind") == "delete", F.lit(False)).alias("deleted"))


def keep_latest_changes(changes: DataFrame, folder: str, checkpoint: str, run_once: bool = False, interval: str = "1 minute"):
    """Keep the latest change per order current in ``folder``; returns the running query."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = seen_ids.take_new(batch.sparkSession, f"{folder}/seen", batch_id, batch, "change_id")
        versions.upsert(batch.sparkSession, f"{folder}/table", batch_id, _latest(_change_rows(new)), ["order_id"], order_range(), combine=_latest)

    return (changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(run_once, interval)).start())


def read_latest_changes(spark: SparkSession, folder: str) -> DataFrame:
    stored = _latest(_change_rows(spark.createDataFrame([], ORDER_CHANGES)))
    return versions.read_table(spark, f"{folder}/table", stored.schema).select(
        "order_id", "last_changed_at", F.col("last.kind").alias("last_kind"), F.col("last.source").alias("last_source"), "changes", "deleted")


def first_note_updates(notes: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Streaming first note per order among notes on ``codes``; every note row counts."""
    grouped = filter_platforms(notes, codes).groupBy("order_id").agg(
        F.min(first_note_key()).alias("_first"), F.count(F.lit(1)).alias("note_count"))
    return grouped.select("order_id", F.col("_first.t").alias("date_time"), F.col("_first.c").alias("ord_category"),
                          channel_label(F.col("_first.c")).alias("shop_sale"),
                          platform_label(F.col("_first.c")).alias("platform"), "note_count")


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "shop_sale").agg(F.sum("notes").alias("notes"))


def keep_hourly_notes(notes: DataFrame, folder: str, checkpoint: str, run_once: bool = False, interval: str = "1 minute"):
    """Keep the distinct notes per hour and channel current in ``folder``; timeless notes are
    left out.  Returns the running query."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = seen_ids.take_new(batch.sparkSession, f"{folder}/seen", batch_id, batch.select("note_id", "date_time", "ord_category"), "note_id")
        counted = _hourly(new.where(F.col("date_time").isNotNull()).select(
            hour_start("date_time").alias("hour_start"), channel_label("ord_category").alias("shop_sale"), F.lit(1).alias("notes")))
        versions.upsert(batch.sparkSession, f"{folder}/table", batch_id, counted, ["hour_start", "shop_sale"],
                        F.date_format("hour_start", "yyyy-MM"), combine=_hourly)

    return (notes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(run_once, interval)).start())


def read_hourly_notes(spark: SparkSession, folder: str) -> DataFrame:
    return versions.read_table(spark, f"{folder}/table", spark.createDataFrame([], HOURLY_SCHEMA).schema)


def latest_change_stream(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    changes = table_stream(spark, data_dir, "order_changes", "order_changes.parquet")
    keep_latest_changes(changes, f"{work_dir}/changes", f"{work_dir}/checkpoint", run_once=True).awaitTermination()
    return read_latest_changes(spark, f"{work_dir}/changes")


def first_note_stream(spark: SparkSession, data_dir: str, work_dir: str, codes: Sequence[str] | None) -> DataFrame:
    notes = table_stream(spark, data_dir, "order_notes", "order_notes.parquet")
    query = _upsert_query(first_note_updates(notes, codes), f"{work_dir}/table", f"{work_dir}/checkpoint", ["order_id"], order_range(), True, "1 minute")
    query.awaitTermination()
    return versions.read_table(spark, f"{work_dir}/table", spark.createDataFrame([], FIRST_NOTE_SCHEMA).schema)


def channel_hourly_note_stream(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    notes = table_stream(spark, data_dir, "order_notes", "order_notes.parquet")
    keep_hourly_notes(notes, f"{work_dir}/notes", f"{work_dir}/checkpoint", run_once=True).awaitTermination()
    return read_hourly_notes(spark, f"{work_dir}/notes")


def run_latest_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_change_stream(spark, data_dir, new_work_dir(spark, "latest-change"))


def run_first_note_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_note_stream(spark, data_dir, new_work_dir(spark, "first-note"),
                             expand_platforms(params.STANDARD_PLATFORMS))


def run_channel_hourly_note_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_hourly_note_stream(spark, data_dir, new_work_dir(spark, "hourly-notes"))


# Reference SQL of the standard runs: once caught up, each stream equals its batch job.
CHANNEL_HOURLY_NOTE_STREAM_SQL = f"""
WITH n AS (SELECT DISTINCT note_id, date_time, ord_category FROM order_notes WHERE date_time IS NOT NULL)
SELECT date_trunc('hour', date_time) AS hour_start, {_sql.channel_case('ord_category')} AS shop_sale, count(*) AS notes
FROM n GROUP BY 1, 2
"""
