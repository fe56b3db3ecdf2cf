"""Near-duplicate documents by one-permutation MinHash.

A document is its set of word shingles.  One hash function deals the shingles into bins
and keeps the smallest of each; empty bins borrow from other bins in an order that is the
same for all documents (optimal densification).  Bands of bins form bucket keys, at three
widths: narrow bands bring together everything similar, wide ones the closest texts within
large groups.  Inside a bucket a star of pairs is formed first, around the member that
shares most buckets with others, and confirmed on the full sets.  Members that the stars do
not join are then compared by their differences from the centre: few texts share the rare
ones, so pairs do not grow with the square of a group's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.text_bytes import Texts, hash_filter, map_texts, may_hold, mix, runs_of_words
from orderlens.operators.components import connected_components
from orderlens.sources.store import materialize

BINS = 128
#: Bins per band; each width uses as many bands as fit the bins.
BAND_WIDTHS = (5, 9, 21)
_WORD = np.ones(256, dtype=bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
#: For every bin, the order in which it looks for a filled one.
_DONORS = np.stack([np.random.default_rng(bin_).permutation(BINS) for bin_ in range(BINS)])


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each text, and where each text begins.

    A text with fewer words than ``length`` has its whole word sequence as its one shingle.
    """
    texts = Texts(column)
    starts, ends = texts.words(_WORD)
    hashes, owner = texts.hashes(starts, ends), texts.owner(starts)
    runs = runs_of_words(hashes, length)
    same = owner[:len(runs)] == owner[length - 1:length - 1 + len(runs)]
    found, owners = [runs[same]], [owner[:len(runs)][same]]
    counts = np.bincount(owner, minlength=texts.count)
    for size in range(1, length):
        short = runs_of_words(hashes, size)
        first = np.searchsorted(owner, np.flatnonzero(counts == size))
        found.append(mix(short[first] + np.uint64(size)))
        owners.append(owner[first])
    values, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[new], owners[new]
    return values, np.searchsorted(owners, np.arange(texts.count + 1))


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The densified bin minima of each set (rows of empty sets are zero)."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    bins = (values >> np.uint64(64 - 7)).astype(np.int64)
    place = owner * BINS + bins
    first = np.ones(len(place), dtype=bool)
    first[1:] = place[1:] != place[:-1]  # values ascend, so the first of a bin is its minimum
    result = np.zeros(count * BINS, dtype=np.uint64)
    filled = np.zeros(count * BINS, dtype=bool)
    result[place[first]], filled[place[first]] = values[first], True
    result, filled = result.reshape(count, BINS), filled.reshape(count, BINS)
    rows, empty = np.nonzero(~filled & (np.diff(bounds) > 0)[:, None])
    for turn in range(BINS):
        if not len(rows):
            break
        donor = _DONORS[empty, turn]
        take = filled[rows, donor]
        result[rows[take], empty[take]] = result[rows[take], donor[take]] + np.uint64(turn)
        rows, empty = rows[~take], empty[~take]
    return result


def _sketch(length: int):
    def sketch(column: pa.Array) -> list[pa.Array]:
        values, bounds = shingle_sets(column, length)
        sizes = np.diff(bounds)
        sums = np.concatenate(([0], np.cumsum(mix(values), dtype=np.uint64))).astype(np.uint64)
        minima = signatures(values, bounds)
        keys = [runs_of_words(minima[:, start:start + width].reshape(-1), width)[::width] + np.uint64(start * 64 + width)
                for width in BAND_WIDTHS for start in range(0, BINS - width + 1, width)] if len(column) else []
        keys = mix(np.stack(keys, axis=1)).view(np.int64)
        offsets = np.concatenate(([0], np.cumsum(np.where(sizes > 0, keys.shape[1], 0)))).astype(np.int32)
        return [pa.array(sizes, pa.int64()), pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[sizes > 0].reshape(-1)))]

    return sketch


def _full_set(length: int):
    def full_set(column: pa.Array) -> list[pa.Array]:
        values, bounds = shingle_sets(column, length)
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))]

    return full_set


def _bucket_members(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``key, id, size`` of every bucket with two members or more, and ``id, degree``, the sizes of an id's buckets together."""
    keyed = sketches.select("id", F.explode("keys").alias("key"))
    sizes = materialize(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    members = materialize(keyed.join(sizes, "key"), "bucket-members")
    return members, materialize(members.groupBy("id").agg(F.sum("size").alias("degree")), "bucket-degrees")


def _stars(members: DataFrame, degrees: DataFrame) -> DataFrame:
    """The members of each bucket without its ``centre``, which stands beside them."""
    centres = materialize(members.join(degrees, "id").groupBy("key")
                          .agg(F.max_by("id", F.struct("degree", -F.col("id"))).alias("centre")), "bucket-centres")
    return members.join(centres, "key").where("id != centre")


def _sets_of(rows: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """``id, shingles`` of the rows ``id, text`` whose id is in the only column of ``ids``, and of few others.

    A filter on ids spares all other texts, and none is shuffled.
    """
    wanted = rows.sparkSession.sparkContext.broadcast(hash_filter(ids.select(F.xxhash64(*ids.columns))))
    sets = map_texts(rows.where("id is not null").withColumn("hash", F.xxhash64("id")), "text",
                     [T.StructField("shingles", T.ArrayType(T.LongType()))], lambda: _full_set(length),
                     choose=lambda batch: may_hold(wanted.value, batch.column(2).to_numpy())).drop("hash")
    return materialize(sets, "shingle-sets")


def _compare_with_centres(pairs: DataFrame, sets: DataFrame, centres: DataFrame) -> DataFrame:
    """Adds to the pairs ``n, centre_n``, the sizes of both sets, ``d``, the number of differences, and those of crowded pairs.

    Only ``d <= n`` differences are kept, so a long centre does not weigh on short texts.
    """
    both = (pairs.join(sets, "id").withColumnRenamed("shingles", "own")
            .join(centres.withColumnRenamed("id", "centre"), "centre"))
    sizes = both.withColumns({"n": F.size("own").cast("long"), "centre_n": F.size("shingles").cast("long"), "shared": F.size(F.array_intersect("own", "shingles"))})
    d = F.col("n") + F.col("centre_n") - 2 * F.col("shared")
    differences = F.when(F.col("crowded") & (d <= F.col("n")), F.concat(F.array_except("own", "shingles"), F.array_except("shingles", "own")))
    return materialize(sizes.select("centre", "id", "crowded", "n", "centre_n", d.alias("d"), differences.alias("differences")), "compared-pairs")


def _families(stars: DataFrame, compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Texts to compare with each other, as differences from what their family has in common.

    A family is the texts near one centre.  Texts far from a centre that share its bucket form
    one more family, which has nothing in common (``centre`` 0, ``whole``).  The bounds overlap so that
    two similar texts of a bucket always meet in one of the two.
    """
    near = compared.where("differences is not null").select(F.lit(False).alias("whole"), "centre", "id", "n", "centre_n", "differences")
    far = compared.where(F.col("crowded") & (100 * F.col("d") >= (2 * percent - 100) * F.col("n"))).select("centre", "id")
    placed = materialize(stars.where("size > 2").select("key", "centre", "id").join(far, ["centre", "id"]).select("key", "id"), "far-members")
    crowded = placed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    alone = placed.join(crowded, "key").select("id").distinct().join(sets, "id").select(
        F.lit(True).alias("whole"), F.lit(0).cast("long").alias("centre"), "id", F.size("shingles").cast("long").alias("n"), F.lit(0).cast("long").alias("centre_n"),
        F.col("shingles").alias("differences"))
    return near.unionByName(alone)


def _links_within_families(families: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between texts of a family that the links found so far do not join.

    With ``d`` differences of a set of ``n`` shingles from the common ones, let its ``excess`` be
    ``(100 + percent) d - (100 - percent) n``.  Two texts are similar exactly when they share
    ``(excess + excess) / (2 (100 + percent))`` differences or more.  Texts linked with the centre are
    joined by it, so one text of a pair is an outlier, with an excess over the centre's bound.
    What it must share is then so much that one of its rarest differences is among it: pairs
    are sought by these alone, and counting all differences decides.
    """
    plus, minus = 100 + percent, 100 - percent
    groups = materialize(connected_components(links, "left", "right"), "star-components")
    rows = (families.join(groups, families["id"] == groups["node"], "left").drop("node")
            .withColumn("component", F.coalesce("component", "id")).withColumn("d", F.size("differences"))
            .withColumn("excess", F.expr(f"{plus}L * d - {minus}L * n")).withColumn("bound", F.expr(f"{minus}L * centre_n"))
            .withColumn("outlier", F.expr("whole or excess > bound")))
    # An id may stand for several texts, so its differences tell members apart.
    rows = rows.withColumn("member", F.struct("id", F.xxhash64("differences").alias("text"))).drop("id")
    family = ["whole", "centre"]
    rows = materialize(rows.dropDuplicates([*family, "member"]), "family-members")
    # Only families with an outlier and several components have pairs left to compare.
    open_ = rows.groupBy(family).agg(F.max("outlier").alias("any"), F.min("component").alias("a"), F.max("component").alias("b"))
    rows = materialize(rows.join(open_.where("any and a != b").select(family), family), "open-families")
    # The least excess that a similar text can have, from its size and the differences that it must share.
    least = F.expr(f"greatest(excess - ceil({200 * minus}L * n / {percent}), -ceil({100 * minus}L * n / {percent}))")
    needed = lambda other: F.greatest(F.lit(1), F.ceil((F.col("excess") + other) / (2 * plus) - 1e-9))
    rows = rows.withColumn("long", F.col("d") - needed(least)).withColumn(
        "short", F.col("d") - needed(F.when(F.col("whole"), least).otherwise(F.greatest(least, F.col("bound") + 1))))
    marks = rows.select(*family, "member", F.explode("differences").alias("mark")).withColumn("mark", F.xxhash64(*family, "mark"))
    common = materialize(marks.groupBy("mark").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-differences")
    # Differences of one text alone come first in the order of rarity; only their number matters.
    ranked = (marks.join(common, "mark").groupBy(*family, "member").agg(F.sort_array(F.collect_list(F.struct("texts", "mark"))).alias("marks"))
              .join(rows.drop("differences"), [*family, "member"])
              .select(*family, "member", "component", "excess", "outlier", "d", "long", "short", F.size("marks").alias("held"), F.posexplode("marks")))
    ranked = (ranked.withColumn("place", F.expr("d - held + pos")).where("place <= if(outlier, long, short)")
              .select(*family, "member", "component", "excess", "outlier", F.col("col.mark").alias("mark"), F.expr("d - place").alias("rest"),
                      F.expr("place <= short").alias("early")))
    ranked = materialize(ranked, "rare-differences")
    other = ranked.where("early").select("mark", *[F.col(name).alias(f"other_{name}") for name in ("member", "component", "excess", "rest")])
    pairs = (ranked.where("outlier").join(other, "mark")
             .where(f"component != other_component and {2 * plus} * least(rest, other_rest) >= excess + other_excess")
             .select(*family, F.least("member", "other_member").alias("left"), F.greatest("member", "other_member").alias("right")).distinct())
    ends = rows.select(*family, "member", "excess", "differences")
    both = (materialize(pairs, "candidate-pairs").join(ends.withColumnsRenamed({"member": "left", "excess": "one", "differences": "own"}), [*family, "left"])
            .join(ends.withColumnRenamed("member", "right"), [*family, "right"]))
    return both.where(2 * plus * F.size(F.array_intersect("own", "differences")) >= F.col("one") + F.col("excess")).select("left.id", "right.id").toDF("left", "right")


def link_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                         percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Sets and confirmed links of the documents.

    Returns ``(sketches, links)``: per row ``id, n_shingles, set_key, keys``, and pairs
    ``left, right`` of ids whose sets share at least ``percent`` percent of their union.
    Ids are integers; rows with a null id, null or wordless texts are linked with nothing;
    rows that repeat an id count as one document.  Equal sets are linked through the
    smallest id, and only that one is compared further.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType()),
              T.StructField("keys", T.ArrayType(T.LongType()))]
    sketches = materialize(map_texts(rows, "text", fields, lambda: _sketch(shingle_words)), "near-duplicate-sketches")
    present = sketches.where("id is not null and n_shingles > 0")
    first = materialize(present.groupBy("set_key", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("copies"),
                                                                     F.first("keys").alias("keys")), "distinct-sets")
    copied = first.where("copies > 1").select("set_key", "n_shingles", "first")
    equal = present.select("set_key", "n_shingles", "id").join(copied, ["set_key", "n_shingles"]).select(
        F.col("first").alias("left"), F.col("id").alias("right"))
    members, degrees = _bucket_members(first.select(F.col("first").alias("id"), "keys"))
    stars = materialize(_stars(members, degrees), "bucket-stars")
    pairs = materialize(stars.groupBy("centre", "id").agg(F.max(F.col("size") > 2).alias("crowded")), "star-pairs")
    # Centres are few beside their members, so their sets are kept apart: each join then shuffles only the sets that it needs.
    sets = _sets_of(rows, pairs.select("id"), shingle_words)
    compared = _compare_with_centres(pairs, sets, _sets_of(rows, pairs.select("centre"), shingle_words))
    links = compared.where(f"{100 + percent}L * d <= {100 - percent}L * (n + centre_n)").select(F.col("centre").alias("left"), F.col("id").alias("right"))
    more = _links_within_families(_families(stars, compared, sets, percent), links, percent)
    return sketches, materialize(links.union(more).union(equal).where("left != right"), "near-duplicate-links")


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links, the id itself when there is
    none; ``kept`` marks the row that stays of each group (all rows with a null id).
    """
    sketches, links = link_near_duplicates(docs, id_column, text_column, shingle_words, percent)
    groups = connected_components(links, "left", "right")
    return (sketches.join(groups, sketches["id"] == groups["node"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with all columns, one of each group of near duplicates (the smallest id).

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = materialize(group_near_duplicates(docs, id_column, text_column, shingle_words, percent).where("doc_id is not null")
                         .groupBy(F.col("doc_id").alias("__id")).agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
                         .where("rows > 1 or not kept"), "near-duplicate-groups")
    same = F.col(id_column) == F.col("__id")
    repeated = docs.join(groups.where("kept"), same, "left_semi").dropDuplicates([id_column])
    return docs.join(groups, same, "left_anti").unionByName(repeated)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=85)
