"""Mixing sources by temperature.

With token shares ``p`` and an exponent ``a`` between 0 and 1, source ``s`` gets a weight in
proportion to ``p[s] ** a``: 1 keeps the shares, 0 makes all sources equal.  The exponent is
found by bisection for a target entropy or a limit on repetition.  The mix is as large as it
must be for the most reduced source to be used once; others repeat.  Each copy of a source is
a fresh deal of its rows into blocks, and the last copy takes blocks while its budget lasts.

Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.store import materialize

BLOCKS = 1024
#: Each search round splits the interval in 64, which is six halvings at once.
_POINTS, _ROUNDS = 64, 4


def _measures(shares: DataFrame, low: float, high: float) -> DataFrame:
    """``a, entropy, repeats`` of the mix at evenly spaced exponents."""
    exponents = F.explode(F.transform(F.sequence(F.lit(0), F.lit(_POINTS)), lambda i: F.lit(low) + i * ((high - low) / _POINTS)))
    weights = shares.where("tokens > 0").withColumn("a", exponents).withColumn("log_weight", F.col("a") * F.log(F.col("tokens").cast("double")))
    # Entropy of w / sum(w) is log(sum w) - sum(w log w) / sum(w).
    weight = F.exp("log_weight")
    repeat = F.log(F.col("tokens").cast("double")) * (F.col("a") - 1)
    return weights.groupBy("a").agg((F.log(F.sum(weight)) - F.sum(weight * F.col("log_weight")) / F.sum(weight)).alias("entropy"),
                                    F.exp(F.max(repeat) - F.min(repeat)).alias("repeats"))


def find_exponent(shares: DataFrame, most_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent for sources with ``tokens``: the smallest that repeats none more than ``most_repeats``
    times, or the largest whose mix has at least ``entropy`` (in nats); the nearest end of 0 to 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        points = _measures(shares, low, high)
        step = (high - low) / _POINTS
        if entropy is None:
            best = points.where(F.col("repeats") <= most_repeats * (1 + 1e-12)).agg(F.min("a")).first()[0]
            best = 1.0 if best is None else best
            low, high = max(low, best - step), best
        else:
            best = points.where(F.col("entropy") >= entropy - 1e-12).agg(F.max("a")).first()[0]
            best = 0.0 if best is None else best
            low, high = best, min(high, best + step)
    return high if entropy is None else low


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                most_repeats: float | None = 1.5, entropy: float | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as the mix needs it, with ``copy`` (from 0), ``block`` and ``n_words``.

    Ordered by ``copy, block``, the rows of a source are its permutation; every row occurs at
    least once.  Tokens are words between white space.  A null source is a source of its own;
    null and empty texts have no tokens and follow their source; a source without any token is
    used once.  Existing columns of the three new names are replaced.
    """

    def dealt(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.col(id_column), F.col(text_column), copy), F.lit(BLOCKS)).cast("int")

    rows = docs.drop("copy", "block", "n_words").withColumn("n_words", F.coalesce(F.regexp_count(text_column, F.lit(r"\S+")), F.lit(0)))
    # The last, partial copy is always dealt as number -1, so one pass counts its blocks before the exponent is known.
    blocks = materialize(rows.groupBy(F.col(source_column).alias("__source"), dealt(F.lit(-1)).alias("last_block"))
                         .agg(F.sum("n_words").alias("tokens")), "source-blocks")
    shares = materialize(blocks.groupBy("__source").agg(F.sum("tokens").alias("tokens")), "source-shares")
    exponent = find_exponent(shares, most_repeats, entropy)
    largest = shares.agg(F.max("tokens")).first()[0] or 1
    repeats = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(largest), F.lit(exponent - 1))).otherwise(1.0)
    plan = shares.withColumn("repeats", repeats).withColumn("whole", F.floor(F.col("repeats") + 1e-9).cast("int"))
    budget = plan.select(F.col("__source").alias("source_"), "whole", ((F.col("repeats") - F.col("whole")) * F.col("tokens")).alias("budget"))
    # The partial copy takes each block, in turn, that still fits its budget.
    in_turn = F.array_sort(F.collect_list(F.struct("last_block", "tokens")))
    taken = F.aggregate(in_turn, F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<int>").alias("blocks")),
                        lambda state, block: F.when(state["sum"] + block["tokens"] <= F.first("budget"), F.struct(
                            (state["sum"] + block["tokens"]).alias("sum"), F.array_append(state["blocks"], block["last_block"]).alias("blocks")))
                        .otherwise(state))["blocks"]
    fitted = (blocks.join(budget, F.col("__source").eqNullSafe(F.col("source_"))).groupBy("__source", "whole")
              .agg(in_turn["last_block"].alias("all"), taken.alias("taken"))
              .select("__source", "whole", "taken", F.explode("all").alias("__block"))
              .select("__source", "whole", "__block", F.array_contains("taken", F.col("__block")).alias("fits")))
    mixed = rows.join(materialize(fitted, "source-budgets"),
                      F.col(source_column).eqNullSafe(F.col("__source")) & (dealt(F.lit(-1)) == F.col("__block")))
    copies = F.when(F.col("fits"), F.col("whole")).otherwise(F.col("whole") - 1)
    mixed = mixed.withColumn("copy", F.explode(F.sequence(F.lit(0), copies)))
    mixed = mixed.withColumn("block", F.when(F.col("copy") == F.col("whole"), dealt(F.lit(-1))).otherwise(dealt(F.col("copy"))))
    return mixed.select(*[F.col(f"`{name}`") for name in rows.columns if name != "n_words"], "copy", "block", "n_words")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources uses it, with its place in the order of its source."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "source", "copy", "block", "n_words")
