"""A Merkle tree over a table: one digest vouches for all rows, and every row can
be checked against it with a few digests.

1. Leaves get their place in their tree from a sorted table, whose partitions are
   numbered in order; no tree, however large, passes through one task.
2. Levels are built bottom-up by a pivot: conditional aggregates spread the
   children of each parent over ``fanout`` slot columns, and the parent's digest
   is that of all slots together.  The children stay in the parent's row, so a
   block of about a thousand leaves becomes one row after a single shuffle.
   The blocks are the leaves of the next round.
3. Top-down, every parent's row falls apart into its children again.  All slots
   but the child's own are its siblings, which lengthen the proof it inherits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

BLOCK_LEAVES = 1024
STEP = "struct<before: string, after: string>"


def digest(*values: Column) -> Column:
    """Digest of values laid end to end: each with its length in bytes before it, a null as ``-``."""
    text = [v.cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*framed), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` from 0 in the given order,
    and ``leaves``, the tree's size.  Rows that agree in all of ``order`` keep some order."""
    place = F.monotonically_increasing_id()
    keys = ["tree", *order, "tie"]  # the tie lets equal rows spread over partitions
    ordered = rows.withColumn("tie", place).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stored(ordered.drop("tie").withColumn("place", place), "ordered-leaves")
    ordered = ordered.withColumn("part", F.shiftright("place", 33))
    runs = ordered.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")  # of a row per partition that holds some of it
    shift = F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")
    runs = runs.select("tree", "part", shift.alias("shift"), F.sum("size").over(tree).alias("leaves"))
    return ordered.join(runs, ["tree", "part"]).select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("at"), "leaves"
    )


def parents(nodes: DataFrame, fanout: int, level: int) -> DataFrame:
    """One level up.  A tree that has come down to one node keeps it as it is."""
    slots = [
        F.first(F.when(F.pmod("at", F.lit(fanout)) == k, F.col("node")), ignorenulls=True).alias(f"slot{k}")
        for k in range(fanout)
    ]
    up = F.floor(F.col("at") / fanout).alias("at")
    wide = nodes.groupBy("tree", "block", "leaves", up).agg(*slots)
    digests = [F.col(f"slot{k}.digest") for k in range(fanout)]
    whole = F.when(F.col("leaves") <= fanout**level, digests[0]).otherwise(F.sha2(F.concat_ws("", *digests), 256))
    children = F.array(*[f"slot{k}" for k in range(fanout)])
    return wide.select("tree", "block", "leaves", "at", F.struct(whole.alias("digest"), children.alias("children")).alias("node"))


def children(nodes: DataFrame, fanout: int, level: int) -> DataFrame:
    """One level down: every node's children, each with its siblings put before the node's own proof."""
    slots = [F.col("node.children")[k] for k in range(fanout)]
    digests = [slot["digest"] for slot in slots]
    steps = [
        F.struct(F.concat_ws("", *digests[:k]).alias("before"), F.concat_ws("", *digests[k + 1 :]).alias("after"))
        for k in range(fanout)
    ]
    each = F.array(*[F.struct(slot.alias("node"), step.alias("step")) for slot, step in zip(slots, steps, strict=True)])
    spread = nodes.select("tree", "leaves", "heads", "proof", F.explode(each).alias("child")).where("child.node is not null")
    longer = F.when(F.col("leaves") <= fanout**level, F.col("proof")).otherwise(F.concat(F.array("child.step"), "proof"))
    return spread.select("tree", "leaves", "heads", longer.alias("proof"), "child.node")


def levels_per_round(fanout: int) -> int:
    return max(1, int(math.log(BLOCK_LEAVES, fanout) + 1e-9))


def grow(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Trees over ``tree``, ``at``, ``leaves`` and ``node`` (a struct with
    ``digest``), as one stored table of blocks per round; the last has one row per tree."""
    rounds, levels = [], levels_per_round(fanout)
    while not rounds or not rounds[-1].where("at > 0").isEmpty():
        block = F.floor(F.col("at") / fanout**levels).alias("block")
        nodes = leaves.select("tree", block, "leaves", "at", "node").repartition("tree", "block")
        for level in range(levels):
            nodes = parents(nodes, fanout, len(rounds) * levels + level)
        rounds.append(stored(nodes.drop("block"), "tree-blocks"))
        leaves = rounds[-1].withColumn("node", F.struct("node.digest", "at"))
    return rounds


def descend(rounds: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``node`` of every leaf with the ``heads`` of its tree and its ``proof``:
    its siblings from the lowest level up, and then what ``tops`` has for the tree."""
    levels, found = levels_per_round(fanout), tops.withColumn("at", F.lit(0).cast("long"))
    for done in reversed(range(len(rounds))):
        nodes = rounds[done].join(found, ["tree", "at"])
        for level in reversed(range(done * levels, (done + 1) * levels)):
            nodes = children(nodes, fanout, level)
        found = nodes.select("tree", "node", "heads", "proof")
        if done:
            found = found.select("tree", "node.at", "heads", "proof")
    return found


def with_proofs(rows: DataFrame, leaf: str, group: str, order: list[str], fanout: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    The digests in column ``leaf`` form a tree per value of ``group`` (null is
    a group), in the given order; the subroots, ordered by group as text with
    null first, form the tree of the ``root``.  A parent is the digest of up to
    ``fanout`` children, also of a single last one; a tree of one leaf is that
    leaf.  ``proof`` lists the digests ``before`` and ``after`` the row's own,
    level by level up to the root.  Repeated rows are leaves of their own; of
    an empty table the result is empty.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    node = F.struct(F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    keys = [F.col(c).alias(f"order{k}") for k, c in enumerate([*order, leaf])]
    leaves = stored(rows.select(tree.alias("tree"), *keys, node.alias("node")), "leaves")
    trees = grow(numbered(leaves, *[f"order{k}" for k in range(len(keys))]), fanout)

    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.struct("node.digest", "tree").alias("node"))
    top = grow(numbered(subroots, "name"), fanout)
    roots = top[-1].select("tree", F.col("node.digest").alias("heads"), F.array().cast(f"array<{STEP}>").alias("proof"))
    heads = F.struct(F.col("node.digest").alias("subroot"), F.col("heads").alias("root")).alias("heads")
    tops = descend(top, roots, fanout).select("node.tree", heads, "proof")
    return descend(trees, tops, fanout).select("node.row.*", "heads.subroot", "heads.root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
