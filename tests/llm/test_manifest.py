"""The digest tree against one built by hand."""

from __future__ import annotations

import hashlib

import pytest
from corpus_tables import documents
from pyspark.sql import functions as F

from tidewater.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root, and of every leaf the (before, after) digests of its siblings, lowest level first."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize(("fanout", "block"), [(2, 1024), (2, 4), (3, 9), (5, 2)])
def test_tree_equals_one_built_by_hand(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    sizes = {None: 1, "": 2, "de": 23, "en": 70, "é": 9}
    rows = [(i, name, sha(name or "-", str(i))) for name, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows[::-1], "at long, tree string, leaf string").withColumn("node", F.lit("extra"))
    found = manifest.with_proofs(table, "leaf", "tree", ["at"], fanout).collect()

    plain = {name: plain_tree([leaf for _, tree, leaf in rows if tree == name], fanout) for name in sizes}
    root, tops = plain_tree([plain[name][0] for name in sizes], fanout)
    tops = dict(zip(sizes, tops, strict=True))
    assert len(found) == len(rows)
    for row in found:
        expected = plain[row.tree][1][row["at"]] + tops[row.tree]
        assert (row.subroot, row.root, [tuple(s) for s in row.proof]) == (plain[row.tree][0], root, expected)


def test_proofs_hold_until_a_leaf_changes(spark):
    leaves = documents(spark, ["same", "same", None, ""], [1, 1, 2, None])
    leaves = leaves.select("doc_id", "lang", manifest.digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    proven = manifest.with_proofs(leaves, "leaf", "lang", ["doc_id"])
    kept = manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")
    broken = manifest.folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")
    assert {(r[0], r[1]) for r in proven.select(kept, broken).collect()} == {(True, False)}


def test_digest_tells_null_and_empty_apart(spark):
    row = spark.range(1).select(
        manifest.digest(F.lit(None), F.lit("é"), F.lit(12)), manifest.digest(F.lit("")), manifest.digest(F.lit("-"))
    ).first()
    assert tuple(row) == (sha("-2:é2:12"), sha("0:"), sha("1:-"))


def test_no_rows_no_leaves(spark):
    leaves = documents(spark, []).select("doc_id", "lang", F.lit("x").alias("leaf"))
    assert manifest.with_proofs(leaves, "leaf", "lang", ["doc_id"]).count() == 0
