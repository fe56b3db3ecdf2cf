"""Result tables that micro-batches keep current.

A table is stored by parts (``sources.store``): a batch rewrites only the
parts that its keys fall in, as a new version that replaces those parts for
readers.  It starts from the versions before it, so a batch that runs again
after a failure produces the same rows, and nothing written earlier is
overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.sources import store

PART = "part"


def _stored(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(PART, StringType())])


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every part of the table from its latest version; empty before the first batch."""
    return store.read_covering(spark, folder, _stored(schema), PART).drop(PART)


def newest_rows(rows: DataFrame, keys: Sequence[str], newest_by: str) -> DataFrame:
    """The row with the greatest ``newest_by`` of each key."""
    row = F.struct(*rows.columns)
    return rows.groupBy(*keys).agg(F.max_by(row, newest_by).alias("_row")).select("_row.*")


def upsert(spark: SparkSession, folder: str, batch_id: int, updates: DataFrame, keys: Sequence[str], part: Column,
           newest_by: str | None = None, combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Replace the rows of the same ``keys`` by ``updates``; returns the table.

    With ``newest_by``, the row with the greatest value of that column stays
    instead, stored or new, so updates may arrive in any order.  With ``combine``,
    stored and new rows are added up: it gets both and returns one row per key.

    ``part`` gives a row's part from its keys.  Parts should hold neighbouring
    keys, as changes then touch few of them.
    """
    schema, key = updates.schema, f"{batch_id:012d}"
    # Stored once: the batch is read for its parts, for the kept rows and for the new ones.
    updates = store.materialize(updates.withColumn(PART, F.coalesce(part.cast("string"), F.lit("none"))), "batch")
    touched = [row[PART] for row in updates.select(PART).distinct().collect()]
    previous = store.read_covering(spark, folder, _stored(schema), PART, before_key=key, values=touched)
    if newest_by:
        current = newest_rows(previous.unionByName(updates), [PART, *keys], newest_by)
    elif combine:
        current = combine(previous.unionByName(updates)).withColumn(PART, F.coalesce(part.cast("string"), F.lit("none")))
    else:
        same = [previous[name].eqNullSafe(updates[name]) for name in keys]
        current = previous.join(updates, same, "left_anti").unionByName(updates)
    store.save_covering_version(current.repartitionByRange(PART, *keys), folder, PART, touched, key)
    return read_table(spark, folder, schema)
