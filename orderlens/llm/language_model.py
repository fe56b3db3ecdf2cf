"""Log-likelihood of whole documents under a word-level language model.

Word counts come from all training documents.  The most frequent words, a bounded list,
are known to every task, which runs the recurrent model (``recurrent_model``) over whole
texts.  Its weights are learned from all training documents too: tasks learn from their own
texts, and the average of their weights is where all go on.  Rarer words are sent to their counts by a join, as their list grows with the data.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.recurrent_model import CLASS_WORDS, RecurrentModel
from orderlens.llm.text_bytes import fold, slices
from orderlens.sources.store import materialize

#: Frequent words of the recurrent model, and words whose counts every task holds.
MODEL_WORDS, SHARED_WORDS = 64 * CLASS_WORDS, 1 << 16
#: How often the weights of all tasks are averaged, each time after another share of the texts, and the symbols a task learns from at once.
ROUNDS, STRETCH = 4, 1 << 21
#: The end of a text as a token; no word holds a line break.
END = b"\n"
_UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _ending(byte: int) -> int:
    """The class of a word outside the model by its last byte: a letter, a digit, a stop, a comma, other signs, other scripts."""
    if 97 <= byte <= 122:
        return byte - 97
    if byte >= 128:
        return 26 + byte % 4
    if 48 <= byte <= 57:
        return 30
    return {46: 31, 44: 32}.get(byte, 33 + byte % 7)


ENDINGS = bytes(_ending(byte) for byte in range(256))
OTHERS = max(ENDINGS) + 1


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased (A-Z) words between ASCII white space."""
    return (text or b"").translate(_UPPER_TO_LOWER).split()


def count_tokens(docs: DataFrame, text_column: str) -> DataFrame:
    """``token, n`` over all texts, with one end token for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["token", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(words_of(text.as_py()))
                counts[END] += 1
                if len(counts) > 500_000:
                    yield flush()
                    counts.clear()
        yield flush()

    return docs.select(text_column).mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Scorer:
    """What every scoring task holds: the shared words with their counts, and the recurrent model."""

    def __init__(self, shared: list[tuple[bytes, int]], tokens: int, distinct: int, others: np.ndarray):
        """``shared`` is in descending order of counts; ``others`` has the tokens and distinct words of each ending class."""
        self.tokens, self.distinct = tokens, distinct
        self.words = min(MODEL_WORDS, len(shared))
        self.places = {token: place for place, (token, _) in enumerate(shared)}
        ends = np.array([ENDINGS[token[-1]] for token, _ in shared], dtype=np.int64)
        self.symbols = np.where(np.arange(len(shared)) < self.words, np.arange(len(shared)), self.words + ends)
        # A place after the shared words stands for a word of each ending class whose count is joined later.
        self.symbols = np.concatenate((self.symbols, self.words + np.arange(OTHERS)))
        counts = np.array([count for _, count in shared], dtype=np.float64)
        self.logs = np.concatenate((np.log10(counts + 1), np.zeros(OTHERS)))
        self.shares = np.log10(others.sum(axis=1) + 1)
        self.model = RecurrentModel(np.concatenate((counts[:self.words], others[:, 0])), OTHERS)

    def look_up(self, words: list[bytes]) -> tuple[list[int], list[bytes]]:
        """Places of all words and the end, and the words that are not shared."""
        get, shared, rare, places = self.places.get, len(self.places), [], []
        for word in words:
            place = get(word)
            if place is None:
                rare.append(word)
                place = shared + ENDINGS[word[-1]]
            places.append(place)
        places.append(get(END, shared))
        return places, rare

    def score(self, column: pa.Array) -> list[pa.Array]:
        """Tokens, shared tokens, base and model sums (without the counts of rare words), and rare words of each text."""
        found = [self.look_up(words_of(text)) for text in column.cast(pa.binary()).to_pylist()]
        lengths = np.array([len(places) for places, _ in found], dtype=np.int64)
        places = np.fromiter((place for item, _ in found for place in item), dtype=np.int64, count=int(lengths.sum()))
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        known, symbols = self.logs[places], self.symbols[places]
        base = np.add.reduceat(known, bounds[:-1]) - lengths * math.log10(self.tokens + self.distinct + 1)
        outside = symbols >= self.words
        # Outside the model's words, counts share out the probability of the ending class.
        shares = np.where(outside, known - self.shares[np.maximum(symbols - self.words, 0)], 0)
        score = self.model.score(symbols, bounds, int(self.symbols[self.places[END]])) / math.log(10) + np.add.reduceat(shares, bounds[:-1])
        rare = [words for _, words in found]
        return [pa.array(lengths), pa.array(lengths - [len(words) for words in rare]), pa.array(base), pa.array(score), pa.array(rare, pa.list_(pa.binary()))]


def learn_weights(docs: DataFrame, scorer: Scorer, text_column: str) -> None:
    """Fit the recurrent part of ``scorer`` on every text; only sums of weights leave the tasks."""
    context, first = docs.sparkSession.sparkContext, int(scorer.symbols[scorer.places[END]])
    shared = context.broadcast(scorer)
    for turn in range(ROUNDS):
        current = context.broadcast(scorer.model.weights)

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, current=current) -> Iterator[pa.RecordBatch]:
            known, model = shared.value, copy.copy(shared.value.model)
            model.weights = {key: value.copy() for key, value in current.value.items()}
            pending, held, learned, row = [], 0, 0, 0

            def train(stream: np.ndarray) -> None:
                lanes = max(1, min(128, len(stream) // 48))
                # The last lane is filled up from the beginning, so that no symbol is left out.
                model.train(np.resize(stream, -(-len(stream) // lanes) * lanes).astype(np.int64), first, lanes, rate=4e-3 / (turn + 1))

            for batch in batches:
                for text in batch.column(0).cast(pa.binary()):
                    row += 1
                    if row % ROUNDS != turn:
                        continue
                    pending.append(known.symbols[known.look_up(words_of(text.as_py()))[0]].astype(np.int32))
                    held, learned = held + len(pending[-1]), learned + len(pending[-1])
                    while held >= 2 * STRETCH:  # what stays is never too short to learn from
                        stream = np.concatenate(pending)
                        train(stream[:STRETCH])
                        pending, held = [stream[STRETCH:]], held - STRETCH
            if held:
                train(np.concatenate(pending))
            weights = np.concatenate([value.reshape(-1) for value in model.weights.values()]).astype(np.float64) * learned
            yield pa.RecordBatch.from_arrays([pa.array([learned]), pa.array([weights.tobytes()], pa.binary())], names=["learned", "weights"])

        found = docs.select(text_column).mapInArrow(learn, "learned long, weights binary").rdd
        learned, total = (found.map(lambda row: (row["learned"], np.frombuffer(row["weights"])))
                          .treeReduce(lambda one, two: (one[0] + two[0], one[1] + two[1])))
        if learned:
            ends = np.cumsum([value.size for value in scorer.model.weights.values()])[:-1]
            scorer.model.weights = {key: part.reshape(value.shape).astype(np.float32) for (key, value), part in
                                    zip(scorer.model.weights.items(), np.split(total / learned, ends), strict=True)}


def fit_scorer(docs: DataFrame, counts: DataFrame, text_column: str) -> Scorer | None:
    """Counts and recurrent weights from all of ``docs``; None without any training token."""
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    if not tokens:
        return None
    end_first = F.when(F.col("token") == F.lit(END), 0).otherwise(1)
    shared = [(bytes(row["token"]), row["n"]) for row in counts.orderBy(end_first, F.desc("n"), "token").limit(SHARED_WORDS).collect()]
    last = F.conv(F.hex(F.substring("token", -1, 1)), 16, 10).cast("int")
    others = np.zeros((OTHERS, 2))
    for row in counts.groupBy(last.alias("last")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        others[ENDINGS[row["last"]]] += row["n"], row["words"]
    for token, count in shared[:MODEL_WORDS]:
        others[ENDINGS[token[-1]]] -= count, 1
    scorer = Scorer(shared, tokens, distinct, others)
    learn_weights(docs, scorer, text_column)
    return scorer


def score_texts(docs: DataFrame, training: Column, text_column: str = "text") -> DataFrame:
    """Score every text with counts and a model learned from the rows for which ``training`` is true.

    Adds ``n_tokens`` and ``n_known`` (tokens and those seen in training, the end included),
    ``train_tokens``, ``base_score`` (log10 probability from add-one counts) and ``score`` (from the
    model), and drops the text.  Null texts are empty: only the end is scored.  Existing columns of
    these names are replaced.  Without training rows both scores are 0, as every token is then certain.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    train = docs.where(training)
    counts = materialize(count_tokens(train, text_column), "token-counts")
    rows = docs.drop(*new)
    scorer = fit_scorer(train, counts, text_column)
    if scorer is None:
        sizes = F.coalesce(F.regexp_count(text_column, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long") + 1
        return rows.withColumns({"n_tokens": sizes, "n_known": F.lit(0).cast("long"), "train_tokens": F.lit(0).cast("long"),
                                 "base_score": F.lit(0.0), "score": F.lit(0.0)}).drop(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    kept = [i for i, name in enumerate(rows.columns) if name != text_column]
    text_at = rows.columns.index(text_column)
    schema = T.StructType([*[rows.schema.fields[i] for i in kept], *[T.StructField(f"__{name}", kind) for name, kind in (
        ("tokens", T.LongType()), ("shared", T.LongType()), ("base", T.DoubleType()), ("model", T.DoubleType()), ("rare", T.ArrayType(T.BinaryType())))]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Many texts at once, as each step of the model advances all of them.
            for part in slices(batch, text_column, 12 << 20):
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in kept], *shared.value.score(part.column(text_at))], names=schema.fieldNames())

    scored = materialize(rows.mapInArrow(run, schema).withColumn("__row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("__row", F.explode("__rare").alias("token")).join(counts, "token", "left")
    joined = rare.groupBy("__row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("__logs"), F.count("n").alias("__found"))
    logs = F.coalesce("__logs", F.lit(0.0))
    return scored.join(joined, "__row", "left").select(
        *[F.col(f"`{rows.columns[i]}`") for i in kept], F.col("__tokens").alias("n_tokens"),
        (F.col("__shared") + F.coalesce("__found", F.lit(0))).alias("n_known"), F.lit(scorer.tokens).cast("long").alias("train_tokens"),
        (F.col("__base") + logs).alias("base_score"), (F.col("__model") + logs).alias("score"))


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows = docs.withColumn("held_out", F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False)))
    return score_texts(rows, fold(F.col("doc_id"), 7) != 2)
