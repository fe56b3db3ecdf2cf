"""A Merkle manifest of a dataset: digests that prove each row's place in it.

Every row is a leaf.  The rows of one group (such as a language) form a tree, in the order of
their ids, and the roots of these trees, in the order of the groups, form the tree above them.
A parent's digest covers its children's digests, so one root stands for the whole dataset and a
row needs only the siblings along its path to be checked against it.

Nodes are not joined with each other.  Conditional aggregates spread the nodes below one
ancestor into columns, one for each slot.  Joined in order they give the parents' digests; with a
node's own slot left out, they are its siblings.  One shuffle covers several generations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordering import address_rows
from orderlens.sources.store import materialize

#: The most slots that one shuffle spreads, as generations of the tree.
_SLOTS = 16
_NO_STEPS = "array<struct<left:string,right:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in hex over each value as its UTF-8 length, a colon and its text; a null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings along its path."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _generations(fanout: int) -> int:
    return max(1, next(n for n in range(64) if fanout ** (n + 1) > _SLOTS))


def _depth(leaves: Column, fanout: int) -> Column:
    """How many times ``leaves`` nodes must be gathered by ``fanout`` until one is left."""
    powers = [fanout ** n for n in range(64) if fanout ** n < 1 << 63]
    return F.size(F.filter(F.array(*[F.lit(power).cast("long") for power in powers]), lambda power: power < leaves))


def _spread(nodes: DataFrame, below: int, fanout: int) -> DataFrame:
    """``tree, depth, block`` with the nodes of each generation in the block, ``g0`` to the topmost.

    ``below`` is how many generations lie under these nodes.  A tree that has reached its root keeps it.
    """
    generations = _generations(fanout)
    slots = fanout ** generations
    slot = F.pmod("place", F.lit(slots))
    spread = nodes.groupBy("tree", "depth", F.floor(F.col("place") / slots).alias("block")).agg(
        F.array(*[F.max(F.when(slot == i, F.col("node"))) for i in range(slots)]).alias("g0"))
    for g in range(generations):
        children, size = F.col(f"g{g}"), slots // fanout ** (g + 1)

        def parent(i: Column) -> Column:
            run = F.slice(children, i * fanout + 1, fanout)
            return F.when(F.get(children, i * fanout).isNotNull(), F.sha2(F.array_join(run, ""), 256))

        parents = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), parent)
        spread = spread.withColumn(f"g{g + 1}", F.when(F.col("depth") > below + g, parents).otherwise(F.slice(children, 1, size)))
    return spread


def _siblings(place: Column, below: int, fanout: int) -> Column:
    """The steps from a node up through its block: at each generation, the siblings on either side."""
    steps = []
    slot = F.pmod(place, F.lit(fanout ** _generations(fanout)))
    for g in range(_generations(fanout)):
        own = F.floor(slot / fanout ** g).cast("int")
        before = F.pmod(own, F.lit(fanout))
        run = own - before + 1
        step = F.struct(F.array_join(F.slice(F.col(f"g{g}"), run, before), "").alias("left"),
                        F.array_join(F.slice(F.col(f"g{g}"), own + 2, fanout - 1 - before), "").alias("right"))
        steps.append(F.when(F.col("depth") > below + g, step))
    return F.array_compact(F.array(*steps))


def grow_trees(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """``tree, tree_root`` of every tree, and ``nodes`` with their ``steps`` to it.

    ``nodes`` has ``tree``, ``depth`` (of the tree), ``place`` (in the tree, from 0) and ``node`` (the digest).
    """
    generations = _generations(fanout)
    slots = fanout ** generations
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    layers, current = [], nodes
    for below in range(0, max(deepest, 1), generations):
        layers.append(materialize(_spread(current, below, fanout), "merkle-nodes"))
        current = layers[-1].select("tree", "depth", F.col("block").alias("place"), F.get(f"g{generations}", F.lit(0)).alias("node"))
    # From the top down, each block learns the steps that lead on from it.
    above = layers[-1].withColumn("above", F.array().cast(_NO_STEPS))
    for below, layer in reversed(list(enumerate(layers[:-1], 1))):
        upper = above.select("tree", F.col("block").alias("upper"), F.col("above").alias("rest"), *[F.col(f"g{g}").alias(f"u{g}") for g in range(generations)])
        joined = layer.withColumn("upper", F.floor(F.col("block") / slots)).join(upper, ["tree", "upper"])
        own = joined.select("tree", "block", "depth", "rest", *[F.col(f"u{g}").alias(f"g{g}") for g in range(generations)], F.struct(*[f"g{g}" for g in range(generations)]).alias("mine"))
        own = own.withColumn("above", F.concat(_siblings(F.col("block"), below * generations, fanout), F.col("rest")))
        above = own.select("tree", "block", "above", "mine.*")
    blocks = above.select("tree", "block", "above", *[f"g{g}" for g in range(generations)])
    located = nodes.withColumn("block", F.floor(F.col("place") / slots)).join(blocks, ["tree", "block"])
    steps = F.concat(_siblings(F.col("place"), 0, fanout), F.col("above"))
    return current.select("tree", F.col("node").alias("tree_root")), located.select(*nodes.columns, steps.alias("steps"))


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id",
                    group_column: str = "lang", found: Mapping[str, str] | None = None, fanout: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id and ``leaf``, the ``subroot`` of its group, the ``root`` of all, its
    ``steps`` (the siblings on either side, from the leaf to the root), and ``folded_root`` with ``verified``.

    ``found`` names, for some of the ``columns``, another column of ``docs`` with the value found in a copy
    that is to be checked.  ``folded_root`` follows from the copy's values and the original siblings, so
    ``verified`` tells whether the copy's row is unchanged.

    A null group is a group of its own and comes first, as does a null id.  Rows with equal ids follow their
    digests, so repeated rows and the order of rows don't change the root.  Null values differ from empty
    ones.  Other columns are ignored; an empty table gives no rows.
    """
    found = found or {}
    leaf = row_digest([F.col(name) for name in columns])
    changed = F.lit(False)
    for name, other in found.items():
        changed = changed | ~F.col(name).eqNullSafe(F.col(other))
    copy = F.when(changed, row_digest([F.col(found.get(name, name)) for name in columns]))
    leaves = materialize(docs.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"), leaf.alias("node"), copy.alias("copy")), "merkle-leaves")
    leaves = address_rows(leaves, [F.col(name).asc_nulls_first() for name in ("group", "id", "node", "copy")], first_row=0, column="row")
    trees = materialize(leaves.groupBy("group").agg(F.min("row").alias("tree"), F.count("*").alias("leaves")), "merkle-trees")
    trees = trees.withColumn("depth", _depth(F.col("leaves"), fanout))
    leaves = leaves.withColumnRenamed("group", "own").join(trees, F.col("own").eqNullSafe(F.col("group"))) \
        .select("id", "copy", "node", "tree", "depth", (F.col("row") - F.col("tree")).alias("place"))
    roots, leaves = grow_trees(leaves, fanout)

    subroots = address_rows(roots, [F.col("tree").asc()], first_row=0, column="place")
    depth = _depth(F.lit(subroots.count()), fanout)
    subroots = subroots.select(F.col("tree").alias("group_tree"), F.lit(0).alias("tree"), depth.alias("depth"), "place", F.col("tree_root").alias("node"))
    root, subroots = grow_trees(subroots, fanout)
    upper = subroots.join(root, "tree").select(F.col("group_tree").alias("tree"), F.col("node").alias("subroot"),
                                               F.col("tree_root").alias("root"), F.col("steps").alias("upper_steps"))
    rows = leaves.join(materialize(upper, "merkle-subroots"), "tree").withColumn("steps", F.concat("steps", "upper_steps"))
    rows = rows.withColumn("folded_root", fold(F.coalesce("copy", "node"), F.col("steps")))
    return rows.select(F.col("id").alias(id_column), F.col("node").alias("leaf"), "subroot", "root", "steps", "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_digest(steps: Column) -> Column:
    """One digest over all siblings of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)
