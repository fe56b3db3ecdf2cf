"""Source mixing, token storage and vector search."""

import math
import os
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.llm import id_codec, source_mix, token_store, vector_search
from tests.llm.rows import frame, odd_rows, sentence


def sources(spark):
    sizes = {"large": 600, "middle": 200, None: 100}
    return frame(spark, [(i * 1000 + j, sentence(i * 1000 + j, 20), "en", name, 0, None, 0) for i, (name, size) in enumerate(sizes.items()) for j in range(size)])


def test_repetition_limit(spark):
    mixed = source_mix.mix_sources(sources(spark), most_repeats=2.0)
    used = {row["source"]: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert used["large"] == 600
    assert 195 <= used[None] <= 200  # twice its rows, less what the last block would exceed
    assert used["middle"] == pytest.approx(200 * 3 ** (math.log(2) / math.log(6)), abs=5)
    assert mixed.select("doc_id").distinct().count() == 900
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").count() == 0


def test_entropy_target(spark):
    shares = spark.createDataFrame([(700,), (200,), (100,), (0,)], "tokens long")
    exponent = source_mix.find_exponent(shares, entropy=1.0)
    weights = np.array([700, 200, 100]) ** exponent
    weights = weights / weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.0, abs=1e-4)
    assert source_mix.find_exponent(shares, entropy=5.0) == 0
    assert source_mix.find_exponent(shares, most_repeats=1e9) == 0


def test_mix_of_odd_rows(spark):
    mixed = source_mix.mix_sources(frame(spark, odd_rows()))
    assert mixed.where("copy = 0").count() == len(odd_rows())
    assert source_mix.mix_sources(frame(spark, [])).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 2**29 - 2) | st.integers(0, 5), max_size=300), st.integers(1, 30))
def test_ids_survive_coding(ids, times):
    ids = np.array(ids * times, dtype=np.int64)
    assert (id_codec.decode(id_codec.encode(ids)) == ids).all()


def test_damage_is_noticed():
    data = bytearray(id_codec.encode(np.arange(5000) % 97))
    data[20 + 3 * 8] ^= 1  # the first digit of the first of three blocks
    with pytest.raises(ValueError):
        id_codec.decode(bytes(data))


def test_coded_ids_keep_their_form():
    ids = np.arange(9000) ** 2 % 4999 * (np.arange(9000) % 3)
    data = id_codec.encode(ids)
    assert (len(data), zlib.crc32(data)) == (11936, 2218814250)
    assert (id_codec.decode(data) == ids).all()


def test_words_of_any_signs_match_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        words = token_store.WordTokenizer(source.read())
    # Made-up texts of letters, signs, marks, spaces and added tokens in any order.
    parts = [*"aZé'sSßẞİıſςÀ9²½ \t\n\x0b\x1c\x85\xa0\u3000\u0327\u0301\u212a\u212b…,.!<|>-_\x00\x7fжЙ中한ǅÿŸ", "'ll", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>", " the ", "</w>"]
    random = np.random.default_rng(5)
    texts = ["", *("".join(random.choice(parts, size)) for size in random.integers(1, 14, 4000))]
    ids, sizes = words.encode(pa.array(texts), 1)
    expected = [[*words.tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_words_share_the_merges_of_their_pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        words = token_store.WordTokenizer(source.read())
    words.encode(pa.array(["Order order, ORDER. (order)", "order"]), 1)
    assert set(words.pieces) == {"order", ",", ".", "(", ")"}


def test_stored_tokens_match_the_tokenizer(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*odd_rows(), (20, "one <|endoftext|> two", "en", "a", 0, None, 0), (21, "a<|startoftext|>B", "en", "a", 0, None, 0)]
    token_store.write_tokens(frame(spark, rows), path, 1, f"{scratch}/ids", shard_ids=5000)
    found = token_store.read_tokens(spark, f"{scratch}/ids").withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    assert [row["doc_id"] for row in found] == sorted((row[0] for row in rows), key=lambda i: (i is not None, i))
    texts, start = {row[0]: row[1] for row in rows}, 0
    for row in found:
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], row["crc"]) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_coding_takes_little_memory_beside_the_ids():
    ids = (np.arange(1 << 20) * 7919 % 49_000).astype(np.int32)
    id_codec.encode(ids[:5000])
    tracemalloc.start()
    data = id_codec.encode(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 36 * len(ids)
    assert (id_codec.decode(data) == ids).all()


def test_empty_token_store(spark, scratch):
    token_store.write_tokens(frame(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, f"{scratch}/ids")
    assert token_store.read_tokens(spark, f"{scratch}/ids").count() == 0


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    random = np.random.default_rng(2)
    vectors = random.integers(-3, 4, (400, 8)).tolist()  # small numbers make many ties
    rows = [*enumerate(vectors), (400, None), (401, []), (402, [None] * 8), (None, vectors[0]), (5, vectors[5]), (403, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.search_largest_products(table.where("vec_id % 20 = 0 or vec_id = 403"), table, k=10).collect()
    matrix = np.array(vectors)
    expected = set()
    for query in range(0, 400, 20):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(row) for row in found} == expected
    assert vector_search.search_largest_products(table.limit(0), table).count() == 0
    assert vector_search.search_largest_products(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("filled, largest", [(1.0, 50), (0.1, 50), (0.02, 3), (0.5, 2**28)])
def test_best_of_shard_matches_all_products(monkeypatch, filled, largest):
    monkeypatch.setattr(vector_search, "FIRST_ROWS", 40)
    random = np.random.default_rng(3)
    vectors = random.integers(-largest, largest + 1, (300, 24)) * (random.random((300, 24)) < filled)
    vectors[:, :4] *= 5  # strong terms leave others non-essential
    ids = random.permutation(300)
    found = vector_search.best_of_shard(vectors[:50], ids[:50], ids, vectors, 6)
    for row, (best, scores) in enumerate(found):
        products = vectors @ vectors[row]
        expected = [i for i in np.lexsort((ids, -products)) if i != row][:6]
        assert best.tolist() == ids[expected].tolist() and scores.tolist() == products[expected].tolist()


def test_partial_copy_skips_blocks_that_do_not_fit(spark):
    # One text of the small source is longer than what may be repeated; the others still are.
    rows = [(i, sentence(i, 20), "en", "large", 0, None, 0) for i in range(400)]
    rows += [(1000 + i, sentence(i, 20 if i else 3000), "en", "small", 0, None, 0) for i in range(100)]
    mixed = source_mix.mix_sources(frame(spark, rows), most_repeats=1.5)
    again = {row["doc_id"] for row in mixed.where("source = 'small' and copy = 1").collect()}
    assert len(again) >= 95 and 1000 not in again
