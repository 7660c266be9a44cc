"""Near-duplicate documents by min-max hashing, with every link confirmed on whole sets.

Documents link when their sets of word pairs have a Jaccard similarity of 0.8 or more.

1. Documents with equal sets are one class from here on.
2. Under each of 150 permutations a set leaves both its least and its greatest
   member, so 150 hash evaluations give a signature of 300 values.  These fall
   into 60 bands of 5; two sets of similarity s agree in a whole band with
   probability s**5, so that a link has no band in common once in 10**10 cases.
3. Classes that share bands form clusters, and most members of a cluster are
   near copies of the same text.  So each is first compared with the hub, the
   class that shares most bands, and only those that don't link with it are
   compared with all others, in blocks that fit a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow import map_arrow
from tidewater.llm.common import id_and_text, stored
from tidewater.llm.components import connected_components
from tidewater.llm.membership import key_bitmap, may_hold
from tidewater.llm.near_duplicates import overlaps
from tidewater.llm.text_arrays import Texts, WordHasher, chunks, mixed

BANDS = 60
BAND_VALUES = 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
AT_ONCE = 1 << 11  # set members permuted at a time
BLOCK = 1000

ODD = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)  # a factor per permutation of 64-bit numbers


def word_pairs(texts: Texts, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's pairs of neighbouring words; of a
    text of one word, that word; of a text without words, none."""
    words = hasher(texts)
    pairs = mixed(words.hashes[:-1] * ODD[0] + words.hashes[1:] * ODD[1])
    for begin, end in zip(words.starts[:-1], words.starts[1:], strict=True):
        yield np.unique(pairs[begin : end - 1]) if end - begin > 1 else words.hashes[begin:end]


def band_keys(members: np.ndarray) -> np.ndarray:
    """A key per band of the set's signature."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)
    most = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(members), AT_ONCE):
        permuted = ODD[:, None] * members[at : at + AT_ONCE]
        least = np.minimum(least, permuted.min(1))
        most = np.maximum(most, permuted.max(1))
    values = mixed(np.concatenate([least, most])).reshape(BAND_VALUES, BANDS)
    return mixed((values * ODD[:BAND_VALUES, None]).sum(0) + ODD[:BANDS])


def digest_of(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def mark_of(digest: bytes) -> int:
    """A short name of a class, good enough to look for candidates."""
    return int.from_bytes(digest[:8], "little", signed=True)


def signatures(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``digest`` (null for an empty set) of every document,
    and ``mark`` and ``bands`` of the first of equal sets in a task."""

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        hasher, seen = WordHasher(fold_case=True), set()

        def work(column: pa.Array) -> list[pa.Array]:
            found = []
            for members in (m for texts in chunks(column) for m in word_pairs(texts, hasher)):
                digest = digest_of(members) if len(members) else None
                new = len(members) > 3 and digest not in seen  # smaller sets link only with equal ones
                seen.add(digest)
                found.append((
                    len(members), digest, mark_of(digest) if new else None,
                    band_keys(members).view(np.int64) if new else None,
                ))
            types = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()))
            return [pa.array([row[k] for row in found], kind) for k, kind in enumerate(types)]

        return work

    return map_arrow(rows, "utf8", {"n": "bigint", "digest": "binary", "mark": "bigint", "bands": "array<bigint>"}, build)


def shared_bands(sets: DataFrame) -> DataFrame:
    """``mark``, ``first`` and ``bands``: how many bands a class shares with the
    first of all classes in each."""
    sent = sets.where("mark is not null").select(F.explode("bands").alias("band"), "mark")
    first = sent.groupBy("band").agg(F.min("mark").alias("first"), F.count("*").alias("classes")).where("classes > 1")
    met = sent.join(first.select("band", "first"), "band").where("mark <> first")
    return met.groupBy("mark", "first").agg(F.count("*").alias("bands"))


def whole_sets(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``digest`` and ``pairs`` of the classes in ``members``, with its other columns.

    A bitmap of fixed size tells most other documents apart before anything
    is shuffled; the join with ``members`` removes what it lets through.
    """
    wanted = rows.sparkSession.sparkContext.broadcast(key_bitmap(members, "mark"))

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        hasher, seen, maybe = WordHasher(fold_case=True), set(), wanted.value

        def work(column: pa.Array) -> list[pa.Array]:
            marks, digests, found = [], [], []
            for pairs in (m for texts in chunks(column) for m in word_pairs(texts, hasher)):
                digest = digest_of(pairs)
                new = digest not in seen and may_hold(maybe, mark_of(digest))
                if new:
                    seen.add(digest)
                marks.append(mark_of(digest) if new else None)
                digests.append(digest)
                found.append(pairs.view(np.int64) if new else None)
            return [pa.array(marks, pa.int64()), pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))]

        return work

    columns = {"mark": "bigint", "digest": "binary", "pairs": "array<bigint>"}
    sets = map_arrow(rows.select("utf8"), "utf8", columns, build).where("mark is not null")
    return sets.join(members, "mark").dropDuplicates(["mark", "digest"])


def block_links(stragglers: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Links ``a``-``b`` that join all that links of two blocks join, one per class at most."""
    left, right = ([pairs.view(np.uint64) for pairs in side["pairs"]] for side in (stragglers, others))
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    linked = 9 * overlaps(left, right) >= 4 * sizes
    none = len(left)
    least = np.arange(none)
    while True:
        reached = np.where(linked, least[:, None], none).min(0)
        now = np.minimum(least, np.where(linked, reached, none).min(1))
        if (now == least).all():
            break
        least = now
    names, met = stragglers["digest"].to_numpy(), reached < none
    return pd.DataFrame({
        "a": np.concatenate([names, others["digest"].to_numpy()[met]]),
        "b": np.concatenate([names[least], names[reached[met]]]),
    })


def links_of_group(group: pd.DataFrame) -> pd.DataFrame:
    """`block_links` of every cluster in a task's group."""
    found = [pd.DataFrame({"a": [], "b": []}, dtype=object)]
    for _, cluster in group.groupby("cluster"):
        stragglers, others = cluster[cluster["straggler"]], cluster[~cluster["straggler"]]
        if len(stragglers) and len(others):
            found.append(block_links(stragglers, others))
    return pd.concat(found)


def straggler_links(members: DataFrame) -> DataFrame:
    """Links of classes that don't link with their hub (``near_hub`` false) with
    any class of their cluster but the hub.  Small clusters share tasks; of a
    large one, every pair of blocks is a group of its own."""
    sizes = members.groupBy("cluster").agg(F.count_if(~F.col("near_hub")).alias("left"), F.count("*").alias("right"))
    sizes = stored(sizes.where("left > 0 and right > 2"), "straggler-clusters")
    bundles = 1 + (sizes.agg(F.sum("right")).first()[0] or 0) // BLOCK
    left, right = (F.ceil(F.col(side) / BLOCK) for side in ("left", "right"))

    def place(row: Column, column: Column) -> Column:
        alone = F.pmod(F.xxhash64("cluster"), F.lit(bundles)).cast("string")
        return F.when(left * right == 1, alone).otherwise(F.concat_ws("-", "cluster", row, column))

    def own(blocks: Column) -> Column:
        return F.pmod(F.xxhash64("digest"), blocks)

    placed = members.join(sizes, "cluster")
    rows = F.transform(F.sequence(F.lit(1), right), lambda k: place(own(left), k - 1))
    columns = F.transform(F.sequence(F.lit(1), left), lambda k: place(k - 1, own(right)))
    sides = [
        side.select("cluster", "digest", "pairs", F.lit(straggler).alias("straggler"), F.explode(groups).alias("name"))
        for side, straggler, groups in ((placed.where("not near_hub"), True, rows), (placed, False, columns))
    ]
    return sides[0].unionByName(sides[1]).groupBy("name").applyInPandas(
        lambda group: links_of_group(group), "a binary, b binary"
    )


def minhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct word pairs) and
    ``component_id``, the smallest id reachable by links.

    Words are runs of anything but ASCII white space, with A-Z as a-z.  A text
    of one word has that word as its set; an empty or null text has none and
    links with nothing.  Rows that share an id are documents of their own.
    """
    rows = id_and_text(docs, id_col, text_col).select("doc_id", F.encode("text", "UTF-8").alias("utf8"))
    sets = stored(signatures(rows), "signatures")
    met = stored(shared_bands(sets), "shared-bands")
    clusters = connected_components(met.select(F.col("mark").alias("a"), F.col("first").alias("b")))
    clusters = stored(clusters.select(F.col("node").alias("mark"), F.col("component").alias("cluster")), "clusters")

    shares = met.groupBy("first").agg(F.sum("bands").alias("bands")).withColumnRenamed("first", "mark")
    hubs = clusters.join(shares, "mark").groupBy("cluster").agg(F.max_by("mark", F.struct("bands", "mark")).alias("hub"))
    members = stored(whole_sets(rows, clusters), "cluster-sets")
    hub = members.join(hubs.select(F.col("hub").alias("mark")), "mark").select(
        "cluster", F.col("digest").alias("hub"), F.col("pairs").alias("hub_pairs")
    ).dropDuplicates(["cluster"])
    common = F.size(F.array_intersect("pairs", "hub_pairs"))
    near = (9 * common >= 4 * (F.size("pairs") + F.size("hub_pairs"))).alias("near_hub")
    checked = stored(members.join(hub, "cluster").select("cluster", "digest", "pairs", "hub", near), "hub-links")
    links = checked.where("near_hub").select(F.col("digest").alias("a"), F.col("hub").alias("b"))
    joined = connected_components(links.unionByName(straggler_links(checked)))

    filled = sets.where("digest is not null").select("doc_id", "n", "digest")
    filled = filled.join(joined.withColumnRenamed("node", "digest"), "digest", "left")
    filled = filled.select("doc_id", "n", F.coalesce("component", "digest").alias("component"))
    least = filled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where("digest is null").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return filled.join(least, "component").select("doc_id", "n", "component_id").unionByName(alone).withColumnRenamed("n", "n_shingles")
