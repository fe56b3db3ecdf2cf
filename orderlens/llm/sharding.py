"""Dealing a dataset into shards in a shuffled order that can be computed.

Rows are numbered from 0, and a Feistel network with a secret of its own permutes the numbers.
The network works on an even number of bits, so its range can exceed the number of rows; a
result beyond it is permuted again until it falls inside (cycle walking), which keeps the whole a
permutation.  The new number gives the row's shard and its slot there.  Both follow from the row
number, the number of rows and the seed, and can be turned back, without any stored table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import new_work_dir
from orderlens.sources.store import materialize

SHARDS = 8
SEED = 20240229
_ROUNDS = 6
#: Neighbouring slots that are written together.
BLOCK_ROWS = 20_000


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each value (the finaliser of SplitMix64)."""
    values = values + np.uint64((key * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permute(numbers: np.ndarray, count: int, seed: int, backwards: bool = False) -> np.ndarray:
    """The place of each row number below ``count`` in the shuffled order; ``backwards``, the number at each place."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [seed * _ROUNDS + i for i in range(_ROUNDS)]
    result = np.asarray(numbers).astype(np.uint64)
    outside = np.arange(len(result))
    while len(outside):
        left, right = result[outside] >> half, result[outside] & mask
        if backwards:
            for key in reversed(keys):
                left, right = right ^ (_mix(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mix(right, key) & mask)
        result[outside] = (left << half) | right
        outside = outside[result[outside] >= count]
    return result.astype(np.int64)


def locate(row_number: int, count: int, shards: int = SHARDS, seed: int = SEED) -> tuple[int, int]:
    """Shard and slot of a row."""
    place = int(permute(np.array([row_number]), count, seed)[0])
    return place % shards, place // shards


def row_at(shard: int, slot: int, count: int, shards: int = SHARDS, seed: int = SEED) -> int:
    """The number of the row that stands in a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), count, seed, backwards=True)[0])


def number_rows(table: DataFrame) -> tuple[DataFrame, int]:
    """``table`` with ``row_number`` from 0 without gaps, and the number of rows.

    ``table`` is read straight from Parquet files.  Its rows are numbered as they are stored, file
    after file in the order of their names, so numbering moves no row and doesn't depend on the cluster.
    """
    placed = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__index"))
    sizes = materialize(placed.groupBy("__file").count(), "shard-files")
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = sizes.select("__file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    numbered = placed.join(starts, "__file").withColumn("row_number", F.col("__start") + F.col("__index"))
    return numbered.drop("__file", "__index", "__start"), sizes.agg(F.sum("count")).first()[0] or 0


def write_shards(table: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write every row of ``table`` (read straight from Parquet files) to ``<folder>/shard=<n>`` with its ``slot``; counts of shards differ by one at most.

    A file holds rows of one shard in the order of their slots; a shard has as many files as its size needs.

    Values play no part: rows with nulls and repeated rows each get a slot of their own.
    Existing columns ``shard``, ``slot`` and ``row_number`` are replaced.  An empty table gives empty shards.
    """
    numbered, count = number_rows(table.drop("shard", "slot", "row_number"))

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    placed = numbered.withColumn("row_number", place("row_number"))
    placed = placed.withColumn("shard", (F.col("row_number") % shards).cast("int")).withColumn("slot", F.floor(F.col("row_number") / shards))
    stretch = F.floor(F.col("slot") / BLOCK_ROWS)
    placed.drop("row_number").repartition("shard", stretch).sortWithinPartitions("shard", "slot") \
        .write.mode("errorifexists").partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all shards; ``schema`` names the columns to read."""
    return spark.read.schema(f"{schema}, slot long, shard int").parquet(folder)


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to shards, reads them back and lists each one's place, size and checksum."""
    folder = f"{new_work_dir(spark, 'shards')}/documents"
    write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, folder, "doc_id long, text string").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
