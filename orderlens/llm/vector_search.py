"""Exact search for the vectors with the largest inner product, by MaxScore.

Every component is a term, and its postings are the vectors in which it is not zero.  What a
term can add to a query's score has a bound.  The weakest terms whose bounds together stay
below the score of ``k`` vectors already known are non-essential: a vector that only they would
find cannot be a result.  So the postings of the essential terms are traversed, and the other
terms are looked up only for vectors that can still be among the best.

Vectors are kept in shards.  Each is loaded once and meets all queries in blocks; it returns its
best for each query, and a merge keeps the best of all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 256
#: Vectors of a shard that are scored first, to learn which score a result must reach.
FIRST_ROWS = 512
#: Non-essential terms looked up at a time.
PROBED_TERMS = 8
_LOWEST = -(2**62)


def best_of_shard(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the ids and scores of its ``k`` best vectors (rows of integers), ties to smaller ids.

    ``own`` holds the id that each query leaves out.
    """
    exact = np.abs(queries.astype(np.float64)).max(initial=0) * np.abs(vectors.astype(np.float64)).max(initial=0) * vectors.shape[1] < 2**53
    kind = np.float64 if exact else np.int64  # floats hold these sums exactly and multiply faster
    queries, terms = queries.astype(kind), np.ascontiguousarray(vectors.T.astype(kind))
    low, high = terms.min(axis=1, initial=0), terms.max(axis=1, initial=0)
    most, least = np.maximum(queries * low, queries * high), np.minimum(queries * low, queries * high)

    needed = np.full(len(queries), _LOWEST, dtype=kind)
    if len(ids) > k:
        first = queries @ terms[:, :max(FIRST_ROWS, k + 1)]
        first[own[:, None] == ids[None, :first.shape[1]]] = _LOWEST
        needed = np.partition(first, first.shape[1] - k, axis=1)[:, first.shape[1] - k]
    weakest = np.argsort(most, axis=1, kind="stable")
    essential = np.empty(queries.shape, dtype=bool)
    np.put_along_axis(essential, weakest, np.cumsum(np.take_along_axis(most, weakest, 1), axis=1) >= needed[:, None], 1)
    partial = np.where(essential, queries, 0) @ terms
    posted = (essential.astype(np.float32) @ (terms != 0).astype(np.float32) > 0) | (needed <= 0)[:, None]

    found = []
    for i, query in enumerate(queries):
        others = weakest[i][~essential[i][weakest[i]]][::-1]
        more, bar = most[i, others].sum(), needed[i]
        alive = np.flatnonzero(posted[i] & (partial[i] + more >= bar) & (ids != own[i]))
        scores = partial[i, alive]
        for start in range(0, len(others), PROBED_TERMS):
            probed = others[start:start + PROBED_TERMS]
            scores = scores + query[probed] @ terms[np.ix_(probed, alive)]
            more = most[i, others[start + PROBED_TERMS:]].sum()
            if len(alive) > k:
                bar = max(bar, np.partition(scores, len(scores) - k)[len(scores) - k] + least[i, others[start + PROBED_TERMS:]].sum())
            keep = scores + more >= bar
            alive, scores = alive[keep], scores[keep]
        if len(alive) > k:
            keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            alive, scores = alive[keep], scores[keep]
        top = np.lexsort((ids[alive], -scores))[:k]
        found.append((ids[alive[top]], scores[top].astype(np.int64)))
    return found


def search_largest_products(queries: DataFrame, candidates: DataFrame, k: int = 10, id_column: str = "vec_id",
                            vector_column: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` candidates of each query with the largest inner product.

    Vectors are arrays of integers whose products fit 64 bits; a query never meets the
    candidate with its own id.  Ties go to the smaller id.  Vectors that are null, empty or
    hold null take no part, nor do rows without an id; rows that repeat an id count once, with
    the smallest vector.  Vectors meet only those of their own length.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
        rows = rows.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    rows = usable(candidates)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    held = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("asks", F.lit(False))
    # Every query is sent to every shard.
    asked = usable(queries).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    # The vectors of a shard come before the queries that they meet.
    met = held.unionByName(asked.withColumn("asks", F.lit(True))).withColumn("length", F.size("vector"))
    met = met.repartition(shards, "shard").sortWithinPartitions("shard", "length", "asks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded, parts = None, []
        for batch in batches:
            for (shard, length, asks), run in batch.groupby(["shard", "length", "asks"]):
                if loaded != (shard, length):
                    loaded, parts = (shard, length), []
                own, vectors = run["vec_id"].to_numpy(), np.stack(run["vector"].to_list())
                if not asks:
                    parts.append((own, vectors))
                    continue
                if len(parts) > 1:
                    parts = [tuple(np.concatenate(column) for column in zip(*parts, strict=True))]
                for start in range(0, len(own) if parts else 0, QUERY_ROWS):
                    block = slice(start, start + QUERY_ROWS)
                    found = best_of_shard(vectors[block], own[block], *parts[0], k)
                    yield pd.DataFrame({"query_id": np.repeat(own[block], [len(best) for best, _ in found]),
                                        "vec_id": np.concatenate([best for best, _ in found]),
                                        "score": np.concatenate([scores for _, scores in found])})

    best = met.select("shard", "length", "asks", "vec_id", "vector").mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all vectors for every hundredth one, on components scaled to integers."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = "size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    scaled = vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return search_largest_products(scaled.where(F.col("vec_id") % 100 == 0), scaled)
