"""A replica of the shop's posts, attributes and notes, kept current from the change-data feed.

For each row the change with the greatest event id decides, whatever the order
of arrival.  Deleted rows stay stored as such, so an older change that arrives
late cannot bring them back; readers do not see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_work_dir
from orderlens.sources.schemas import ROW_CHANGES, ROW_VALUES
from orderlens.streaming import versions
from orderlens.streaming.sources import table_stream, trigger_options

ROW_KEY = ("source_table", "row_id")
VALUE_COLUMNS = tuple(field.name for field in ROW_VALUES.fields)


def named_changes(changes: DataFrame) -> DataFrame:
    """The feed with ``row_id``, the key of the changed row; NULL when a change names no row."""
    table = F.col("source_table")
    return changes.withColumn("row_id", F.when(table == "posts", F.col("order_id")).when(table == "postmeta", F.col("meta_id"))
                              .when(table == "order_notes", F.col("note_id")))


def _stored_schema(spark: SparkSession):
    empty = named_changes(spark.createDataFrame([], ROW_CHANGES))
    return empty.select(*ROW_KEY, "event_id", "order_id", "after").schema


def replicate(changes: DataFrame, folder: str, checkpoint: str, run_once: bool = False, interval: str = "1 minute"):
    """Merge the stream ``changes`` into ``<folder>/rows``; changes that name no row go to ``<folder>/quarantine``.

    Returns the running query.  A restart with the same ``checkpoint`` resumes,
    and a batch that runs again changes nothing.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = named_changes(batch).persist()
        rows = batch.where(F.col("row_id").isNotNull()).select(*ROW_KEY, "event_id", "order_id", "after")
        # Neighbouring row ids share a stored part.
        part = F.concat_ws("-", "source_table", F.floor(F.col("row_id") / 1_000_000))
        versions.upsert(spark, f"{folder}/rows", batch_id, versions.newest_rows(rows, ROW_KEY, "event_id"), ROW_KEY, part,
                        newest_by="event_id")
        unnamed = batch.where(F.col("row_id").isNull()).drop("row_id").dropDuplicates(["event_id"])
        if not unnamed.isEmpty():
            versions.upsert(spark, f"{folder}/quarantine", batch_id, unnamed, ["event_id"], F.floor(F.col("event_id") / 1_000_000))
        batch.unpersist()

    return (changes.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(run_once, interval)).start())


def read_replica(spark: SparkSession, folder: str, start: DataFrame | None = None) -> DataFrame:
    """The rows that exist now.  ``start`` is an earlier copy with the same columns,
    which the replicated changes are laid over; by default it is empty."""
    stored = versions.read_table(spark, f"{folder}/rows", _stored_schema(spark))
    rows = stored.where(F.col("after").isNotNull()).select(*ROW_KEY, "order_id", *[f"after.{name}" for name in VALUE_COLUMNS])
    if start is None:
        return rows
    return start.join(stored.select(*ROW_KEY), list(ROW_KEY), "left_anti").unionByName(rows)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that name no row."""
    return versions.read_table(spark, f"{folder}/quarantine", ROW_CHANGES)


def run_shop_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_work_dir(spark, "shop-replica")
    changes = table_stream(spark, data_dir, "row_changes", "row_changes.parquet")
    replicate(changes, f"{folder}/replica", f"{folder}/checkpoint", run_once=True).awaitTermination()
    return read_replica(spark, f"{folder}/replica")


# Reference SQL: the replica once the whole feed is read.
SHOP_REPLICA_STREAM_SQL = f"""
WITH named AS (
  SELECT *, CASE source_table WHEN 'posts' THEN order_id WHEN 'postmeta' THEN meta_id WHEN 'order_notes' THEN note_id END AS row_id
  FROM row_changes
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, row_id ORDER BY event_id DESC) AS place FROM named WHERE row_id IS NOT NULL
)
SELECT source_table, row_id, order_id, {", ".join(f"after.{name}" for name in VALUE_COLUMNS)}
FROM placed WHERE place = 1 AND after IS NOT NULL
"""
