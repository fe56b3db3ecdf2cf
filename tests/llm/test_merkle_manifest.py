"""The manifest against a tree built plainly in Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderlens.llm.merkle_manifest import merkle_manifest, proof_digest
from tests.llm.rows import frame, odd_rows

NAMES = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}" for name in NAMES])


def tree(nodes, fanout):
    """The root, and for every node the siblings on its path."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for i, members in enumerate(groups[start:start + fanout]):
                for member in members:
                    paths[member].append(("".join(run[:i]), "".join(run[i + 1:])))
            parents.append(digest(*run))
            merged.append([m for members in groups[start:start + fanout] for m in members])
        nodes, groups = parents, merged
    return nodes[0], paths


def plain_manifest(rows, fanout):
    """``id, leaf, subroot, root, proof`` of every row."""
    by_lang = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf_of(r))):
        by_lang.setdefault(row["lang"], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = [tree([leaf_of(row) for row in by_lang[lang]], fanout) for lang in langs]
    root, upper = tree([subroot for subroot, _ in subtrees], fanout)
    return [(row["doc_id"], leaf_of(row), subroot, root, digest(*[left + right for left, right in path + above]))
            for lang, (subroot, paths), above in zip(langs, subtrees, upper) for row, path in zip(by_lang[lang], paths)]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_plain_trees(spark, fanout):
    rng = random.Random(fanout)
    sizes = {"en": 70, "é": 17, "de": 16, None: 5, "": 2, "one": 1}
    rows = [(i, f"text {i}", lang, rng.choice(["a", None]), i, None, 0) for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    docs = frame(spark, rows).withColumn("copy_n_chars", F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = merkle_manifest(docs, found={"n_chars": "copy_n_chars"}, fanout=fanout).withColumn("proof", proof_digest(F.col("steps"))).collect()
    want = plain_manifest([row.asDict() for row in docs.collect()], fanout)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found) == sorted(want)
    assert all(r.verified == (r.doc_id % 5 != 0) == (r.folded_root == r.root) for r in found)


def test_odd_rows(spark):
    docs = frame(spark, odd_rows())
    found = merkle_manifest(docs.repartition(3)).withColumn("proof", proof_digest(F.col("steps"))).collect()
    want = plain_manifest([row.asDict() for row in docs.collect()], 2)
    assert sorted(map(str, [(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found])) == sorted(map(str, want))
    assert all(r.verified for r in found)
    assert merkle_manifest(frame(spark, [])).collect() == []
