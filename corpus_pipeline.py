"""Prepare a corpus for language-model training.

``STAGES`` turn the ``documents`` table into training data step by step: texts without a
recognisable language go, one of each group of near duplicates stays, documents that hold
benchmark passages go, sources are mixed to flatter weights, and the result is written as
token ids.  Every stage is a function of ``(spark, docs, data_dir)``.

All stages but the last return rows of ``docs`` with their columns unchanged, whatever the names of
further columns.  Documents without a text or a letter leave at the first stage; of rows that repeat
an id one stays; a null source is a source of its own.  An empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import remove_contaminated
from orderlens.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.source_mix import mix_sources
from orderlens.llm.token_store import store_and_summarise
from orderlens.sources.store import materialize


def _unchanged(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], added: Sequence[str]) -> DataFrame:
    """The rows of ``stage(docs)`` with the columns of ``docs``, also where the stage adds columns of the same names."""
    hidden = {name: f"__own_{name}" for name in docs.columns if name in added}
    return stage(docs.withColumnsRenamed(hidden)).select([F.col(hidden.get(name, name)).alias(name) for name in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a recognised language; null, empty and letterless texts go."""
    model = fit_language_model(docs)
    return _unchanged(docs, lambda rows: identify_languages(rows, model).where(F.col("lang_pred") != UNKNOWN), ("lang_pred", "score"))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, those of small sources again until the mix is reached."""
    return _unchanged(docs, mix_sources, ("copy", "block", "n_words"))


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids in the shared folder; returns each one's place, length and checksum."""
    return store_and_summarise(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
