"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams (one to three bytes, blended) that
both contain: ``k(x, y) = |x and y| / sqrt(|x| |y|)`` over hashed n-gram sets.  The kernel
is approximated by its values against a few landmark texts (Nystroem), and one ridge
regression per language separates it from the rest.  Whole texts are scored in batches by
two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_bytes import Texts, fold, map_texts

BUCKETS = 1 << 14
LONGEST_GRAM = 3
#: Texts in one n-gram matrix, which takes 64 kB for each.
MATRIX_TEXTS = 500
UNKNOWN = "und"


def gram_sets(texts: Texts) -> np.ndarray:
    """A row per text: which n-gram buckets occur in it."""
    found = np.zeros(texts.count * BUCKETS, dtype=np.float32)
    row = np.repeat(np.arange(texts.count, dtype=np.int64) * BUCKETS, np.diff(texts.bounds))
    code = np.zeros(len(texts.bytes), dtype=np.uint32)
    for length in range(1, LONGEST_GRAM + 1):
        # An n-gram ends at each byte; the line break after each text keeps texts apart.
        code[length - 1:] += texts.bytes[:len(texts.bytes) - length + 1].astype(np.uint32) << np.uint32(8 * (length - 1))
        bucket = ((code + np.uint32(length << 24)) * np.uint32(2654435761)) >> np.uint32(18)
        found[row[length - 1:] + bucket[length - 1:]] = 1
    return found.reshape(texts.count, BUCKETS)


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Normalised n-gram presence kernel between the rows of two set matrices."""
    sizes = np.sqrt(np.outer(left.sum(axis=1), right.sum(axis=1)))
    return (left @ right.T) / np.maximum(sizes, 1)


@dataclass
class LanguageModel:
    """Landmark n-gram sets and, per language, the weight of each landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        return kernel(gram_sets(texts), self.landmarks) @ self.weights


def fit_language_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                       texts_per_language: int = 250, landmarks_per_language: int = 32, ridge: float = 1e-3) -> LanguageModel:
    """Fit on labelled documents (rows with null id, text or language are ignored).

    About ``texts_per_language`` rows of each language, chosen by a hash of the id, are
    used; that bounds what reaches the Spark driver, as n-gram sets of 2 kB each.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.col(lang_column).alias("lang")).na.drop().where(F.length("text") > 0)
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0), np.float32))
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / counts[lang]))])
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000)

    def make():
        return lambda column: [pa.array([np.packbits(row > 0).tobytes() for row in gram_sets(Texts(column))], pa.binary())]

    sample = map_texts(chosen, "text", [T.StructField("grams", T.BinaryType())], make, most_texts=MATRIX_TEXTS).select("id", "lang", "grams").collect()
    sample.sort(key=lambda row: (row["lang"], str(row["id"]), bytes(row["grams"])))
    sets = np.array([np.unpackbits(np.frombuffer(row["grams"], np.uint8)) for row in sample], dtype=np.float32)
    sets = sets.reshape(len(sample), BUCKETS)
    truth = np.array([languages.index(row["lang"]) for row in sample], dtype=np.int64)
    picks = np.concatenate([np.flatnonzero(truth == lang)[:landmarks_per_language] for lang in range(len(languages))])
    landmarks = sets[picks]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    useful = values > 1e-6 * max(values.max(initial=0), 1e-12)
    project = vectors[:, useful] / np.sqrt(values[useful])
    mapped = kernel(sets, landmarks) @ project
    targets = np.where(truth[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Languages weigh the same however many rows each has in the sample.
    weight = 1.0 / np.bincount(truth, minlength=len(languages)).clip(1)[truth][:, None]
    solved = np.linalg.solve((mapped * weight).T @ mapped + ridge * np.eye(mapped.shape[1]), (mapped * weight).T @ targets)
    return LanguageModel(languages, landmarks, (project @ solved).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                       keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of these names.

    Texts that are null, empty or without any letter, and all texts when the model has no
    language, give ``und`` with score 0.  Ties go to the language first in name order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = docs.withColumn("__letters", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))

    def make():
        fitted = shared.value

        def predict(column):
            if not fitted.languages:
                return [pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column)))]
            scores = fitted.scores(Texts(column))
            best = scores.argmax(axis=1)
            sure = np.clip((scores[np.arange(len(best)), best].astype(np.float64) + 1) / 2, 0, 1)
            return [pa.array([fitted.languages[i] for i in best], pa.string()), pa.array(sure)]

        return predict

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    found = map_texts(lettered, text_column, fields, make, keep_text, most_texts=MATRIX_TEXTS)
    return found.withColumns({"lang_pred": F.when(F.col("__letters"), F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(F.col("__letters"), F.col("score")).otherwise(0.0)}).drop("__letters")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(fold(F.col("doc_id"), 3) != 1))
    rows = docs.select("doc_id", "text", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"))
    return identify_languages(rows, model, keep_text=False).select("doc_id", "held_out", "lang_pred", "score")
