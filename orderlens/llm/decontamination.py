"""Benchmark passages in documents, found by greedy string tiling.

Running hashes of a few words (Karp-Rabin) seed the search: a join brings together the
places where a document and a benchmark item share them.  For each such pair, the longest
common stretch of words is marked as a tile, then the longest one among the words still
free, and so on.  The share of an item's words that its tiles cover is high also when a
document holds the passage in pieces or in another order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_bytes import Texts, hash_filter, map_texts, may_hold, runs_of_words

#: Letters, digits and every byte of a character beyond ASCII.
_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def tile(places: list[tuple[int, int]], seed_words: int) -> list[tuple[int, int, int]]:
    """Tiles ``(document word, item word, length)`` from seeds ``(document word, item word)``.

    Longest first; equal lengths go to the earliest place in the document, then in the item.
    """
    stretches = []
    for at, of in sorted(set(places), key=lambda place: (place[0] - place[1], place[0])):
        if stretches and stretches[-1][0] + stretches[-1][2] - seed_words + 1 == at and stretches[-1][0] - stretches[-1][1] == at - of:
            stretches[-1][2] += 1
        else:
            stretches.append([at, of, seed_words])
    heap = [(-length, at, of) for at, of, length in stretches]
    heapq.heapify(heap)
    tiles, used, covered = [], set(), set()
    while heap:
        length, at, of = heapq.heappop(heap)
        free = [at + i not in used and of + i not in covered for i in range(-length)]
        if all(free):
            tiles.append((at, of, -length))
            used.update(range(at, at - length))
            covered.update(range(of, of - length))
            continue
        start = 0  # what is left of a stretch between marked words may still be a tile
        for end, open_ in enumerate([*free, False]):
            if not open_:
                if end - start >= seed_words:
                    heapq.heappush(heap, (start - end, at + start, of + start))
                start = end + 1
    return tiles


def _seeds(seed_words: int, bitmap: np.ndarray | None = None):
    """Per text its number of words, and the hash and place of every seed (that may be in ``bitmap``)."""

    def seeds(column: pa.Array) -> list[pa.Array]:
        texts = Texts(column)
        starts, ends = texts.words(_WORD)
        owner = texts.owner(starts)
        runs = runs_of_words(texts.hashes(starts, ends), seed_words)
        keep = owner[:len(runs)] == owner[seed_words - 1:seed_words - 1 + len(runs)]
        if bitmap is not None:
            keep &= may_hold(bitmap, runs)
        at = np.flatnonzero(keep)
        offsets = pa.array(np.searchsorted(owner[at], np.arange(texts.count + 1)).astype(np.int32))
        words = np.searchsorted(owner, np.arange(texts.count + 1))
        return [pa.array(np.diff(words), pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(runs[at].view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(at - words[owner[at]]))]

    return seeds


def _seed_table(rows: DataFrame, keys: list[str], seed_words: int, place: str, bitmap=None) -> DataFrame:
    fields = [T.StructField("n_words", T.LongType()), T.StructField("seeds", T.ArrayType(T.LongType())),
              T.StructField("places", T.ArrayType(T.LongType()))]
    listed = map_texts(rows, "text", fields, lambda: _seeds(seed_words, bitmap.value if bitmap else None))
    return listed.select(*keys, "n_words", F.explode(F.arrays_zip("seeds", "places")).alias("seed")).select(
        *keys, "n_words", F.col("seed.seeds").alias("seed"), F.col("seed.places").alias(place))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text", seed_words: int = 5,
                            coverage: float = 0.6) -> DataFrame:
    """Documents that hold at least ``coverage`` of an item's words in tiles of ``seed_words`` words or more.

    Returns ``doc_id, text_key, item_id, coverage, tiles, first_word``; ``text_key`` is the
    xxhash64 of the text, which tells rows with one id (or none) apart.  Items with fewer
    words than a seed match nothing, null texts are empty, equal rows give one result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).alias("item_id"), F.coalesce(F.col(item_text_column), F.lit("")).alias("text"))
    item_seeds = _seed_table(items, ["item_id"], seed_words, "item_place").withColumnRenamed("n_words", "item_words")
    # Words that no item can hold never reach the join.
    bitmap = spark.sparkContext.broadcast(hash_filter(item_seeds.select("seed")))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    doc_seeds = _seed_table(rows.withColumn("text_key", F.xxhash64("text")), ["doc_id", "text_key"], seed_words, "place", bitmap)
    shared = (doc_seeds.drop("n_words").join(item_seeds, "seed").groupBy("doc_id", "text_key", "item_id", "item_words")
              .agg(F.collect_set(F.struct("place", "item_place")).alias("places")))
    # A tile adds at most its seeds and the rest of its last one, so few seeds cannot reach the threshold.
    shared = shared.where(F.size("places") * seed_words >= coverage * F.col("item_words"))
    schema = T.StructType([*shared.schema.fields[:3], T.StructField("coverage", T.DoubleType()), T.StructField("tiles", T.IntegerType()),
                           T.StructField("first_word", T.LongType())])

    def tiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tile([(place["place"], place["item_place"]) for place in places], seed_words) for places in batch["places"]]
            result = batch[["doc_id", "text_key", "item_id"]].copy()
            result["coverage"] = [sum(length for _, _, length in tiles) / words for tiles, words in zip(found, batch["item_words"], strict=True)]
            result["tiles"] = [len(tiles) for tiles in found]
            result["first_word"] = [min(at for at, _, _ in tiles) for tiles in found]
            yield result[result["coverage"] >= coverage]

    return shared.mapInPandas(tiled, schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, with all their columns."""
    found = find_benchmark_passages(docs, benchmark, id_column, text_column, **options).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))) == F.col("__key"))
    return docs.join(found, same, "left_anti")


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
