"""Quality classifier on averaged subword embeddings.

A text is the mean of learned vectors of its words, word pairs and character n-grams, all
hashed into one table; a softmax layer turns the mean into a probability.  Vectors and
layer are trained together by stochastic gradient descent in numpy.  As the output is
linear in the mean, scoring needs only each bucket's contribution to the output, which is
computed once after training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_bytes import Texts, fold, map_texts, runs_of_words

BUCKETS = 1 << 18
GRAM_LENGTHS = (3, 4)
_SHIFT = np.uint64(64 - 18)
_WORD = np.ones(256, dtype=bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word pairs and character n-grams, and the text each belongs to."""
    starts, ends = texts.words(_WORD)
    hashes = texts.hashes(starts, ends)
    owner = texts.owner(starts)
    pairs = runs_of_words(hashes, 2)
    same = owner[:-1] == owner[1:] if len(owner) else np.zeros(0, bool)
    # A word that follows itself is one feature, whatever the word.
    pairs[hashes[:-1] == hashes[1:]] = 0
    buckets = [hashes >> _SHIFT, pairs[same] >> _SHIFT]
    owners = [owner, owner[:-1][same] if len(owner) else owner]
    by_byte = np.repeat(np.arange(texts.count), np.diff(texts.bounds))
    wide = texts.bytes.astype(np.uint64)
    for length in GRAM_LENGTHS:
        count = max(0, len(wide) - length + 1)
        code = np.full(count, length, dtype=np.uint64)
        for step in range(length):
            code = (code << np.uint64(8)) | wide[step:step + count]
        inside = by_byte[:count] == by_byte[length - 1:length - 1 + count]
        buckets.append(((code * np.uint64(0x9E3779B97F4A7C15)) >> _SHIFT)[inside])
        owners.append(by_byte[:count][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


@dataclass
class QualityModel:
    """Contribution of each feature bucket to the log odds of label 1, and the constant part."""

    contribution: np.ndarray
    constant: float

    def scores(self, texts: Texts) -> np.ndarray:
        buckets, owners = features(texts)
        total = np.bincount(owners, weights=self.contribution[buckets], minlength=texts.count)
        mean = total / np.bincount(owners, minlength=texts.count).clip(1)
        return 1 / (1 + np.exp(-np.clip(mean + self.constant, -50, 50)))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 12, epochs: int = 5,
          rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Train on bags of (buckets, shares that sum to 1) with labels 0 or 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    output = np.zeros((dimensions, 2), dtype=np.float32)
    bias = np.log((np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)).astype(np.float32)
    steps, step = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for row in random.permutation(len(bags)):
            buckets, shares = bags[row]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            logits = mean @ output + bias
            probability = np.exp(logits - logits.max())
            error = probability / probability.sum()
            error[labels[row]] -= 1
            back = output @ error
            output -= now * np.outer(mean, error)
            bias -= 0.1 * now * error
            # A bag holds about a thousand buckets, so each one's share of the gradient is
            # tiny; shares are scaled to the largest to let rare telling features move.
            vectors[buckets] -= now * np.outer(shares / shares.max(), back) if len(buckets) else 0
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", most_texts: int = 4000) -> QualityModel:
    """Fit on documents with a label of 0 or 1; other and null labels, ids and texts are ignored.

    About ``most_texts`` rows, chosen by a hash of the id, are used: each arrives at the
    Spark driver as the buckets of one text.  An id labelled twice counts with its larger label.
    """
    known = (labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id"))
             .agg(F.max(label_column).cast("int").alias("label")).where("id is not null"))
    rate = min(1.0, most_texts / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id", F.lit("quality sample")), F.lit(1_000_000)) < rate * 1_000_000)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).na.drop().join(known, "id")

    def make():
        def bags(column):
            buckets, owners = features(Texts(column))
            keys, counts = np.unique(owners * BUCKETS + buckets, return_counts=True)
            cuts = np.searchsorted(keys, np.arange(len(column) + 1) * BUCKETS)
            parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return [pa.array([(keys[part] % BUCKETS).astype("<u4").tobytes() for part in parts], pa.binary()),
                    pa.array([counts[part].clip(max=65535).astype("<u2").tobytes() for part in parts], pa.binary())]

        return bags

    fields = [T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())]
    bags, truth = [], []
    sample = map_texts(rows, "text", fields, make)
    for row in sorted(sample.collect(), key=lambda row: (str(row["id"]), bytes(row["buckets"]))):
        counts = np.frombuffer(row["counts"], "<u2").astype(np.float32)
        if len(counts):
            bags.append((np.frombuffer(row["buckets"], "<u4").astype(np.int32), counts / counts.sum()))
            truth.append(row["label"])
    return train(bags, np.array(truth, dtype=np.int64))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", threshold: float = 0.3,
                  keep_text: bool = True) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` to every row, replacing columns of these names.

    Null and empty texts have no features: their score is the model's constant part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda column: [pa.array(shared.value.scores(Texts(column)))]

    scored = map_texts(docs, text_column, [T.StructField("score", T.DoubleType())], make, keep_text)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, learning from four fifths of the labelled rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    model = fit_quality_model(docs, labels)
    rows = docs.select("doc_id", "text", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"))
    return score_quality(rows, model, keep_text=False).select("doc_id", "held_out", "score", "predicted")
