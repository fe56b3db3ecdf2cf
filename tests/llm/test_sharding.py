"""Shards: a permutation, near equal counts, and places that can be computed."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlens.llm import sharding
from orderlens.sources.store import materialize
from tests.llm.rows import SCHEMA, frame, odd_rows, sentence


@pytest.mark.parametrize("count", [1, 2, 3, 17, 64, 65, 1000, 70_000])
def test_permutation_and_its_inverse(count):
    numbers = np.arange(count)
    places = sharding.permute(numbers, count, seed=5)
    assert sorted(places) == list(numbers)
    assert (sharding.permute(places, count, 5, backwards=True) == numbers).all()


def test_order_is_shuffled_and_depends_on_the_seed():
    numbers = np.arange(50_000)
    places = sharding.permute(numbers, 50_000, 1)
    assert abs(np.corrcoef(numbers, places)[0, 1]) < 0.02
    assert (places == sharding.permute(numbers, 50_000, 2)).mean() < 0.001
    # Neighbours fall into the same one of 8 shards about as often as chance has it.
    assert abs((places[1:] % 8 == places[:-1] % 8).mean() - 1 / 8) < 0.01


def test_shards_hold_every_row_in_its_computed_place(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 40)
    frame(spark, [(i, sentence(i % 50, 5), "en", "a", i, "own", 7) for i in range(1003)]).repartition(6).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    sharding.write_shards(docs, f"{scratch}/0", shards=5)
    rows = sharding.read_shards(spark, f"{scratch}/0", SCHEMA).collect()
    assert sorted(row[:7] for row in rows) == sorted(map(tuple, docs.collect()))
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert {shard: sorted(found) == list(range(len(found))) for shard, found in slots.items()} == dict.fromkeys(range(5), True)
    assert {len(found) for found in slots.values()} == {200, 201}
    # Row numbers follow the files, and each gives its row's place and the other way round.
    numbered, count = sharding.number_rows(docs)
    number_of = {row.doc_id: row.row_number for row in numbered.collect()}
    stored = [i for path in sorted(docs.inputFiles()) for i in pq.read_table(path.removeprefix("file:"), partitioning=None)["doc_id"].to_pylist()]
    assert [number_of[i] for i in stored] == list(range(count))
    for row in rows[::50]:
        assert sharding.locate(number_of[row.doc_id], count, 5) == (row.shard, row.slot)
        assert sharding.row_at(row.shard, row.slot, count, 5) == number_of[row.doc_id]
    # How the cluster cuts the files changes nothing.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        sharding.write_shards(docs, f"{scratch}/1", shards=5)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, rows)) == sorted(map(tuple, sharding.read_shards(spark, f"{scratch}/1", SCHEMA).collect()))


def test_odd_rows(spark, scratch):
    docs = materialize(frame(spark, odd_rows()).withColumnRenamed("hash", "slot"))
    sharding.write_shards(docs, f"{scratch}/odd", shards=3)
    rows = sharding.read_shards(spark, f"{scratch}/odd", "doc_id long, text string").collect()
    assert sorted((row.shard, row.slot) for row in rows) == sorted((i % 3, i // 3) for i in range(len(odd_rows())))
    sharding.write_shards(materialize(frame(spark, [])), f"{scratch}/none")
    assert sharding.read_shards(spark, f"{scratch}/none", "doc_id long").collect() == []


def test_listing_of_a_folder(spark, scratch):
    docs = frame(spark, [*odd_rows()[:7], (9, "é", "fr", "b", 1, None, None)])
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {row.doc_id: row for row in sharding.run_sharding(spark, scratch).collect()}
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    assert {i: (row["size"], row.text_crc32) for i, row in rows.items()} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert {(row.law, row.grown_shard) for row in rows.values()} == {("rows", None)}
