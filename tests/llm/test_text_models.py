"""Language identification, quality scores and language-model scores."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import language_id, language_model, quality
from orderlens.llm.recurrent_model import STATE, RecurrentModel
from orderlens.llm.text_bytes import Texts, slices
from tests.llm.rows import frame, odd_rows, sentence


def two_languages(count):
    letters = {"aa": "abcde", "zz": "vwxyz"}
    chosen = random.Random(5)
    return [(i, " ".join("".join(chosen.choices(letters[lang], k=4)) for _ in range(12)), lang, "s", 0, None, 0)
            for i in range(count) for lang in [("aa", "zz")[i % 2]]]


def test_languages_are_told_apart(spark):
    docs = frame(spark, two_languages(200))
    model = language_id.fit_language_model(docs.where("doc_id < 100"))
    found = language_id.identify_languages(docs.where("doc_id >= 100"), model)
    assert found.where("lang != lang_pred").count() == 0
    assert found.where("score between 0 and 1").count() == 100


def test_texts_without_letters_have_no_language(spark):
    model = language_id.fit_language_model(frame(spark, two_languages(40)))
    found = language_id.identify_languages(frame(spark, odd_rows()), model).collect()
    assert len(found) == len(odd_rows())
    assert {row["doc_id"] for row in found if row["lang_pred"] == "und"} == {1, 2, 3, 4}


def test_no_labelled_text_gives_no_language(spark):
    empty = frame(spark, [])
    model = language_id.fit_language_model(empty)
    assert {row["lang_pred"] for row in language_id.identify_languages(frame(spark, odd_rows()), model).collect()} == {"und"}
    assert language_id.identify_languages(empty, model).count() == 0


def test_quality_is_learned_from_words(spark):
    docs = frame(spark, [(i, sentence(i, 40, "good" if i % 2 else "bad"), None, None, 0, None, 0) for i in range(300)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit_quality_model(docs, labels.where("doc_id < 200"))
    found = quality.score_quality(docs.where("doc_id >= 200"), model)
    assert found.where(F.col("predicted") != F.col("doc_id") % 2).count() == 0


def test_quality_scores_every_odd_row(spark):
    labels = spark.createDataFrame([(5, 1), (5, 0), (6, 0), (None, 1), (7, None)], "doc_id long, quality int")
    docs = frame(spark, odd_rows())
    found = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    assert found.where("score between 0 and 1 and predicted in (0, 1)").count() == len(odd_rows())
    assert quality.score_quality(frame(spark, []), quality.fit_quality_model(frame(spark, []), labels)).count() == 0


def test_word_hashes_do_not_depend_on_the_place():
    import pyarrow as pa

    texts = Texts(pa.array(["one two", None, "two ONE"]))
    hashes = texts.hashes(*texts.words(quality._WORD))
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and hashes[0] != hashes[1]


def brute_base(rows, training):
    split = [(row[1] or "").lower().split() + [None] for row in rows]
    counts = collections.Counter(token for row, tokens in zip(rows, split, strict=True) if training(row) for token in tokens)
    total, distinct = sum(counts.values()), len(counts)
    return [(len(tokens), sum(counts[t] > 0 for t in tokens), sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)) for tokens in split]


def test_base_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 64)  # most words then take the path of rare ones
    rows = odd_rows() + [(i, sentence(i, 50), "en", "a", 0, None, 0) for i in range(20, 60)]
    found = language_model.score_texts(frame(spark, rows), F.col("doc_id") % 3 != 1).collect()
    expected = brute_base(rows, lambda row: row[0] is not None and row[0] % 3 != 1)
    key = lambda item: (item[0] is not None, item)
    ours = sorted(((row["doc_id"], row["n_tokens"], row["n_known"], round(row["base_score"], 4)) for row in found), key=str)
    assert ours == sorted(((row[0], tokens, known, round(base, 4)) for row, (tokens, known, base) in zip(rows, expected, strict=True)), key=str)
    assert all(row["score"] < 0 for row in found)


def test_word_order_is_learned_from_every_text(spark):
    """Only one of very many texts shows in which order the words follow each other."""
    cycle = " ".join(f"c{i}" for i in range(20))
    rows = [(i, "c1", *[None] * 5) for i in range(30_000)]
    rows[5] = (5, " ".join([cycle] * 10_000), *[None] * 5)
    rows.append((-1, " ".join([cycle] * 20), *[None] * 5))
    found = language_model.score_texts(frame(spark, rows), F.col("doc_id") >= 0).where("doc_id = -1").first()
    assert found["score"] > 0.9 * found["base_score"]  # logarithms: without the order both are equal


def test_scores_without_training_rows(spark):
    docs = frame(spark, odd_rows())
    found = language_model.score_texts(docs, F.lit(False))
    assert found.where("score = 0 and base_score = 0 and n_tokens >= 1").count() == len(odd_rows())
    assert language_model.score_texts(frame(spark, []), F.lit(True)).count() == 0


def test_recurrent_model_is_a_distribution_and_learns_order():
    stream = np.tile([0, 1, 2, 3], 4000)
    model = RecurrentModel(np.array([4000.0] * 4 + [0.0]), others=1)
    model.train(stream, first=0, lanes=16, epochs=4)
    state = model.step(np.array([1]), np.zeros((1, 16), dtype=np.float32))[0]
    every = np.exp(model.log_likelihood(np.repeat(state, 5, axis=0), np.arange(5)))
    assert every.sum() == pytest.approx(1, abs=1e-3)
    ordered, shuffled = np.array([1, 2, 3, 0]), np.array([3, 1, 2, 0])
    scores = model.score(np.concatenate((ordered, shuffled)), np.array([0, 4, 8]), first=0)
    assert scores[0] > scores[1] + 2


def test_short_texts_are_cut_by_number():
    batch = pa.RecordBatch.from_pydict({"text": ["a"] * 1200 + [None, "b" * 900_000, ""]})
    parts = list(slices(batch, "text", most_texts=500))
    assert max(part.num_rows for part in parts) == 500 and pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()


def test_recurrent_gradients_equal_small_changes_of_the_weights():
    random = np.random.default_rng(4)
    model = RecurrentModel(random.integers(1, 50, 70).astype(float), 6)
    model.weights = {key: value.astype(np.float64) for key, value in model.weights.items()}
    symbols, first = random.integers(0, 70, (9, 5)), 3
    symbols[4, 2] = first  # a sequence that begins within the window

    def loss():
        state, total = np.zeros((5, STATE)), 0
        for given, wanted in zip(symbols[:-1], symbols[1:], strict=True):
            state = model.step(given, np.where((given == first)[:, None], 0, state))[0]
            total -= model.log_likelihood(state, wanted).sum()
        return total / symbols[1:].size

    gradients, _ = model._gradients(symbols[:-1], symbols[1:], np.zeros((STATE, 5), dtype=np.float32), first)
    for key, gradient in gradients.items():
        for at in [np.unravel_index(np.abs(gradient).argmax(), gradient.shape), *(tuple(random.integers(0, gradient.shape)) for _ in range(5))]:
            losses = []
            for change in (1e-4, -2e-4):
                model.weights[key][at] += change
                losses.append(loss())
            model.weights[key][at] += 1e-4
            assert abs((losses[0] - losses[1]) / 2e-4 - gradient[at]) < 1e-5, (key, at)
