"""Removal of runs of lines that repeat earlier text, by winnowing.

Each line has a hash.  From every window of lines that holds at least ``run_words`` words
the smallest hash is selected as a fingerprint, so two equal runs of that length always
share one.  Only windows whose fingerprint occurs elsewhere go on: they are compared as a
whole, and every one that repeats an earlier one is removed.  Windows that begin and
windows that end at each line together extend a match over the whole repeated run.

Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.store import materialize


def _windows(lines: DataFrame, run_words: int) -> DataFrame:
    """For every line, the shortest run of enough words that begins there and the one that ends there:
    ``doc, first, last, mark`` (the fingerprint and its line) and ``run`` (a hash of all its lines)."""
    text = Window.partitionBy("doc")
    until = F.sum("words").over(text.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    placed = lines.withColumn("until", until).withColumn("since", F.col("until") - F.col("words"))

    def runs(frame) -> DataFrame:
        return placed.select("doc", F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"),
                             F.sum("words").over(frame).alias("total"), F.min(F.struct("hash", "line")).over(frame).alias("mark"),
                             F.xxhash64(F.collect_list("hash").over(frame)).alias("run"))

    begins, ends = runs(text.orderBy("since").rangeBetween(0, run_words - 1)), runs(text.orderBy("until").rangeBetween(1 - run_words, 0))
    return begins.unionByName(ends).where(F.col("total") >= run_words).drop("total").distinct()


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", run_words: int = 50) -> DataFrame:
    """``doc, lines``: for each document with repeated runs, the sorted numbers (from 0) of the lines to remove.

    ``doc`` is a struct of the id and the xxhash64 of the text.
    """
    rows = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key")).alias("doc"),
                       F.posexplode(F.split(text_column, "\n")).alias("line", "content"))
    # Rows that repeat id and text are one document, so their lines are taken once.
    lines = (rows.select("doc", "line", F.xxhash64("content").alias("hash"), F.regexp_count("content", F.lit(r"\S+")).cast("long").alias("words"))
             .where("words > 0").distinct())
    windows = materialize(_windows(lines, run_words), "line-windows")
    marks = materialize(windows.select("doc", "mark").distinct().groupBy("mark.hash").agg(F.count("*").alias("places")).where("places > 1")
                        .select(F.col("hash").alias("shared")), "shared-marks")
    # Stored, as both the first occurrences and the later ones are taken from it.
    matched = materialize(windows.join(marks, F.col("mark.hash") == F.col("shared")).select("doc", "first", "last", "run"), "matched-runs")
    origins = materialize(matched.groupBy("run").agg(F.min(F.struct("doc", "first", "last")).alias("origin"), F.count("*").alias("places"))
                          .where("places > 1").drop("places"), "run-origins")
    later = matched.join(origins, "run").where(F.struct("doc", "first", "last") > F.col("origin"))
    # A run that overlaps its own first occurrence loses only what goes beyond it.
    begin = F.when(F.col("doc") == F.col("origin.doc"), F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    removed = later.withColumn("begin", begin).where("begin <= last").select("doc", F.explode(F.sequence("begin", "last")).alias("line"))
    return removed.distinct().groupBy("doc").agg(F.array_sort(F.collect_list("line")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", run_words: int = 50) -> DataFrame:
    """All rows and columns of ``docs``, with repeated runs cut from the text and their count in ``removed_lines``.

    A run is removed when it has at least ``run_words`` words and its lines stand, in the same
    order, earlier in the same or a smaller document (by id, then hash of the text; null ids
    first).  The first occurrence stays.  Blank lines neither break a run nor are removed.
    Null texts stay null; a text that repeats another as a whole becomes empty; rows with equal
    id and text are treated alike.  An existing column ``removed_lines`` is replaced.
    """
    found = repeated_lines(docs, id_column, text_column, run_words).select("doc.id", "doc.key", "lines").toDF("__id", "__key", "__lines")
    rows = docs.drop("removed_lines")
    joined = rows.join(found, F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text_column) == F.col("__key")), "left")
    lines = F.split(text_column, "\n")
    pieces = F.zip_with(F.concat(F.array(F.lit(-1)), "__lines"), F.concat("__lines", F.array(F.size(lines))),
                        lambda before, after: F.slice(lines, before + 2, after - before - 1))
    text = F.when(F.col("__lines").isNull(), F.col(text_column)).otherwise(F.array_join(F.flatten(pieces), "\n"))
    return joined.select(*[text.alias(name) if name == text_column else F.col(f"`{name}`") for name in rows.columns],
                         F.coalesce(F.size("__lines"), F.lit(0)).alias("removed_lines"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of 50 words or more that repeat earlier lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
