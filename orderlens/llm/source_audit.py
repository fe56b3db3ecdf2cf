"""How far the sources of a language differ in their words.

A word counts for a language if enough of its documents hold it.  With these words as its
vocabulary, a ``CountVectorizerModel`` turns documents into exact sparse vectors.  Their sums per
source hold only the words that occur there.  Every other word of the language has the same smoothed share in a
source, so two sources are compared through the words that occur in at least one of them.
All shares are whole billionths and all sums are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.store import materialize

#: Words are runs of letters and of characters beyond ASCII; everything else parts them.
#: Capitals are small letters by then.
BETWEEN_WORDS = r"[^a-z\x80-\x{10FFFF}]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Cells of the dense block of sources and words that one task compares at a time.
_CELLS = 1_000_000


def _share(count: str, total: str, words: str) -> F.Column:
    """The smoothed share of a word in billionths, from 1."""
    return F.expr(f"1 + (1000000000 * CAST({count} + 5 AS DECIMAL(24, 0))) div ({total} + 5 * {words})")


def word_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, index, word, n`` (``index`` numbers the words) for the words of each language that ``min_documents`` of its documents hold.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls.  One vocabulary serves all languages, so the
    table is not read once for each.
    """
    # Plain ASCII takes the quick way; in other texts only A to Z may change.
    small = F.when(F.octet_length("text") == F.length("text"), F.lower("text")).otherwise(F.translate("text", _CAPITALS, _SMALL))
    rows = docs.select("lang", "source", F.split(small, BETWEEN_WORDS).alias("words"))
    # Texts that begin or end between words give empty ones.
    held = rows.select("lang", F.explode(F.array_distinct("words")).alias("word")).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("documents"))
    kept = materialize(held.where(F.col("documents") >= min_documents).select("lang", "word"), "frequent-words")
    vocabulary = kept.select("word").distinct().toPandas()
    if vocabulary.empty:
        return docs.sparkSession.createDataFrame([], "lang string, source string, index int, word string, n long")
    model = CountVectorizerModel.from_vocabulary(vocabulary["word"].tolist(), inputCol="words", outputCol="counts")
    names = docs.sparkSession.createDataFrame(vocabulary.reset_index(names="index"), "index int, word string").join(kept, "word")
    vector = F.unwrap_udt("counts")
    entries = model.transform(rows).select("lang", "source", F.explode(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("n"))).alias("e"))
    sums = entries.groupBy("lang", "source", F.col("e.index").alias("index")).agg(F.sum(F.col("e.n").cast("long")).alias("n"))
    # A word may be frequent in another language only.
    return sums.join(names, ["lang", "index"]).select("lang", "source", "index", "word", "n")


def pair_distances(words: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, other, value``: the summed difference of shares, for every two sources of a language.

    ``words`` has ``lang, source, index, share``; ``groups`` has ``lang, source, place`` (from 0 in its language),
    ``absent`` (the share of a word that does not occur) and ``words`` (those of its language).
    """
    base = groups.select("lang", "place", "absent")
    most = (groups.agg(F.max("place")).first()[0] or 0) + 1
    width = max(1, _CELLS // most)
    # Words are dealt to blocks, each with about as many words as fit the cells.
    blocks = (groups.agg(F.max("words")).first()[0] or 0) // width + 1
    block = F.pmod("index", F.lit(blocks))

    def compare(key, rows: pd.DataFrame, sources: pd.DataFrame):
        absent = np.zeros(most, dtype=np.int64)
        absent[sources["place"]] = sources["absent"]
        apart = np.abs(absent[:, None] - absent)
        column, names = pd.factorize(rows["index"])
        total = np.zeros((most, most), dtype=np.int64)
        for start in range(0, len(names), width):
            inside = (column >= start) & (column < start + width)
            place, word, share = (values[inside] for values in (rows["place"].to_numpy(), column - start, rows["share"].to_numpy()))
            shares = np.repeat(absent[:, None], min(width, len(names) - start), axis=1)
            occurs = np.zeros(shares.shape, dtype=bool)
            shares[place, word], occurs[place, word] = share, True
            for source in np.unique(place):
                # A word of both sources is counted at the first of them.
                own = np.flatnonzero(occurs[source])
                fresh = ~occurs[:, own]
                fresh[source:] = True
                difference = np.abs(shares[:, own] - shares[source, own]) - apart[:, [source]]
                total[source] += (difference * fresh).sum(axis=1)
        total += total.T
        found = total[np.ix_(sources["place"], sources["place"])]
        one, other = np.indices(found.shape)
        place = sources["place"].to_numpy()
        return pd.DataFrame({"lang": key[0], "place": place[one.ravel()], "other": place[other.ravel()], "value": found.ravel()})

    located = words.join(groups.select("lang", "source", "place"), ["lang", "source"]).select("lang", block.alias("block"), "place", "index", "share")
    per_block = base.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    parts = located.groupBy("lang", "block").cogroup(per_block.groupBy("lang", "block")) \
        .applyInPandas(compare, "lang string, place long, other long, value long")
    extra = parts.groupBy("lang", "place", "other").agg(F.sum("value").alias("value")).where("place != other")
    one = groups.select("lang", "place", "source", "absent", "words")
    other = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"), F.col("absent").alias("absent_"))
    return extra.join(one, ["lang", "place"]).join(other, ["lang", "other"]).select(
        "lang", "source", F.col("item").alias("other"), (F.col("value") + F.col("words") * F.abs(F.col("absent") - F.col("absent_"))).alias("value"))


def audit_sources(docs: DataFrame, min_documents: int = 30, most_terms: int = 50, text_column: str = "text", lang_column: str = "lang",
                  source_column: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    In part ``pair``, the other sources of the language by the sum over its words of the difference of
    their shares; in part ``term``, up to ``most_terms`` words that the source uses more than its
    language does, by that difference.  Shares are smoothed as if each word had occurred five more times.

    Null languages, sources and texts count as empty ones.  Ties are ranked by name.  A language without
    a word in enough documents has distances of 0.  Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(alias)
                         for name, alias in ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))])
    counts = materialize(word_counts(docs, min_documents), "source-words")
    by_word = counts.groupBy("lang", "word").agg(F.sum("n").alias("lang_n"))
    langs = by_word.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    place = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long")
    groups = materialize(groups.withColumn("place", place).withColumn("absent", F.when(F.col("words") > 0, _share("0", "total", "words")).otherwise(0)), "source-groups")

    words = counts.join(groups, ["lang", "source"]).select("lang", "source", "index", "word", "n", "words", "lang_total", _share("n", "total", "words").alias("share"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = pair_distances(words, groups).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value") \
        .withColumn("rank", F.row_number().over(by_value))
    terms = words.join(by_word, ["lang", "word"]).withColumn("value", F.col("share") - _share("lang_n", "lang_total", "words")).where("value > 0") \
        .select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"), "value") \
        .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= most_terms)
    return pairs.unionByName(terms)


def run_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all ``documents``."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
