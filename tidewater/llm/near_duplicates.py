"""Exact set-similarity join of documents on their word shingles.

Documents link when their sets of 5-word shingles have a Jaccard similarity of
0.75 or more.  The join loses no link and never compares all pairs:

1. Documents with equal sets are one class from here on.
2. Every class sends shingles (all of a small set, the first part in hash order
   of a large one) to inverted lists.  Linked sets share most of what they
   send, so a class too few of whose shingles occur elsewhere is done.
3. The rest look for partners size-aware.  Small sets enumerate subsets of two
   shingles from their rarest shared ones, large sets enter the inverted lists
   of single ones; the boundary is the size with the least total cost.
4. Classes that met form clusters.  Inside one, similarities are exact, from
   whole sets.  A large cluster is cut into blocks, and each pair of blocks is
   a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrow import map_arrow
from tidewater.llm.common import id_and_text, stored
from tidewater.llm.components import connected_components
from tidewater.llm.membership import key_bitmap, may_hold
from tidewater.llm.text_arrays import Texts, WordHasher, chunks, mixed

SHINGLE = 5
# How many more shingles a set sends than a partner may lack: the share and the
# least number.  Sets of up to 64 shingles send all of them.
SURPLUS_PART = 10
LEAST_SURPLUS = 48
BLOCK = 1000
BOUNDARIES = (8, 16, 32, 64, 128)
COMPARISONS_PER_ROW = 1000  # comparing two sets in a block costs this much less than a row that is shuffled


def shingle_sets(texts: Texts, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; of a text with fewer words
    than a shingle, the whole sequence as one; of a text without words, none."""
    words = hasher(texts)
    h, n = words.hashes, max(len(words.hashes) - SHINGLE + 1, 0)
    factors = mixed(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors):
        runs += h[k : k + n] * factor
    runs = mixed(runs)
    for begin, end in zip(words.starts[:-1], words.starts[1:], strict=True):
        if end - begin >= SHINGLE:
            yield np.unique(runs[begin : end - SHINGLE + 1])
        elif end > begin:
            short = (h[begin:end] * factors[: end - begin]).sum() + np.uint64(end - begin)
            yield mixed(np.array([short]))
        else:
            yield h[:0]


def digest_of(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set."""
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def needed(n: int) -> int:
    """Shingles of a set of ``n`` that any partner must have."""
    return -(-3 * n // 4)


def surplus(n: int) -> int:
    """How many of the shingles it sends a set shares with a partner that sends as many beyond its own spare ones."""
    return min(needed(n), max(LEAST_SURPLUS, n // SURPLUS_PART + 1))


def least_common(n: Column) -> Column:
    """How many sent shingles a set of ``n`` shares with any partner: `surplus`
    of the smallest size a partner may have."""
    lowest = F.ceil(n * 0.75)
    most = F.greatest(F.lit(LEAST_SURPLUS), F.floor(lowest / SURPLUS_PART) + 1)
    return F.least(F.ceil(lowest * 0.75), most).cast("int")


def sets_of(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``n``, ``digest`` (null for an empty set) and ``sent`` of every
    document; ``sent`` only for the first of equal sets in a task."""

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        hasher, seen = WordHasher(fold_case=True), set()

        def work(column: pa.Array) -> list[pa.Array]:
            sizes, digests, parts = [], [], []
            for shingles in (s for texts in chunks(column) for s in shingle_sets(texts, hasher)):
                n = len(shingles)
                digest = digest_of(shingles) if n else None
                new = n > 2 and digest not in seen  # smaller sets have no partner but equal ones
                seen.add(digest)
                sizes.append(n)
                digests.append(digest)
                parts.append(shingles[: n - needed(n) + surplus(n)].view(np.int64) if new else None)
            return [pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(parts, pa.list_(pa.int64()))]

        return work

    return map_arrow(rows, "utf8", {"n": "bigint", "digest": "bigint", "sent": "array<bigint>"}, build)


def partner_keys(sets: DataFrame) -> DataFrame:
    """``key`` and ``digest`` such that linked classes have a key in common."""
    sent = sets.where("sent is not null").select(
        F.explode("sent").alias("token"), "digest", F.col("n").cast("int").alias("n")
    )
    same = Window.partitionBy("token")
    elsewhere = sent.select(
        "*",
        F.count("*").over(same).cast("int").alias("df"),
        F.min("digest").over(same).alias("low"),
        F.max("digest").over(same).alias("high"),
    ).where("low < high")
    # A set's own shingles, rarest first; a document's length bounds the list.
    rare = elsewhere.groupBy("digest").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_set(F.struct("df", "token"))).alias("shared")
    )
    spare = F.size("shared") - least_common(F.col("n"))
    rare = stored(rare.where(spare >= 0).withColumn("spare", spare), "rare-shingles")

    pairs = (F.col("spare") + 2) * (F.col("spare") + 1) / 2
    lists = F.aggregate(
        F.slice("shared", F.lit(1), F.col("spare") + 1),
        F.lit(0.0),
        lambda cost, x: cost + 1 + x["df"] / COMPARISONS_PER_ROW,
    )
    costs = rare.agg(*[F.sum(F.when(F.col("n") <= b, pairs).otherwise(lists)) for b in BOUNDARIES]).first()
    boundary = min(zip(costs, BOUNDARIES, strict=True), key=lambda c: (c[0] or 0, c[1]))[1]

    single = F.transform(F.slice("shared", F.lit(1), F.col("spare") + 1), lambda x: x["token"])
    both = F.slice("shared", F.lit(1), F.col("spare") + 2)
    subsets = F.flatten(
        F.transform(both, lambda x, i: F.transform(F.slice(both, F.lit(1), i), lambda y: F.xxhash64(y["token"], x["token"])))
    )
    small = rare.where(F.col("n") * 3 <= 4 * boundary).select("digest", F.explode(subsets).alias("key"))
    large = rare.where(F.col("n") > boundary).select("digest", F.explode(single).alias("key"))
    return small.unionByName(large)


def whole_sets(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``digest`` and ``shingles`` (packed) of the classes in ``members``.

    A bitmap of fixed size tells most other documents apart before anything
    is shuffled; the join with ``members`` removes what it lets through.
    """
    wanted = rows.sparkSession.sparkContext.broadcast(key_bitmap(members, "digest"))

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        hasher, seen, maybe = WordHasher(fold_case=True), set(), wanted.value

        def work(column: pa.Array) -> list[pa.Array]:
            digests, found = [], []
            for shingles in (s for texts in chunks(column) for s in shingle_sets(texts, hasher)):
                digest = digest_of(shingles) if len(shingles) else None
                new = digest is not None and digest not in seen and may_hold(maybe, digest)
                if new:
                    seen.add(digest)
                digests.append(digest if new else None)
                found.append(shingles.tobytes() if new else None)
            return [pa.array(digests, pa.int64()), pa.array(found, pa.binary())]

        return work

    sets = map_arrow(rows.select("utf8"), "utf8", {"digest": "bigint", "shingles": "binary"}, build)
    return sets.where("digest is not null").join(members, "digest").dropDuplicates(["digest"])


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which set (row) holds which shingle (column), by rising column, for the
    shingles that a set of ``left`` and another one of ``right`` have in common.

    Most shingles of a block are in one set alone, so few columns are left."""
    inside = left is right
    sets = left if inside else [*left, *right]
    tokens, at = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    if inside:
        shared = np.bincount(at, minlength=len(tokens)) > 1
    else:
        on_left = rows < len(left)
        shared = np.bincount(at[on_left], minlength=len(tokens)) > 0
        shared &= np.bincount(at[~on_left], minlength=len(tokens)) > 0
    kept = shared[at]
    rows, columns = rows[kept], (np.cumsum(shared) - 1)[at[kept]]
    order = np.argsort(columns, kind="stable")
    return rows[order], columns[order]


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sets.  For one list with
    itself, the diagonal counts only what other sets hold too."""
    (rows, columns), step = shared_shingles(left, right), 4096
    n_sets, n_columns = len(left) + (0 if left is right else len(right)), int(columns[-1]) + 1 if len(columns) else 0
    total = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, n_columns, step):
        part = slice(*np.searchsorted(columns, [begin, begin + step]))
        has = np.zeros((n_sets, min(step, n_columns - begin)), np.float32)
        has[rows[part], columns[part] - begin] = 1
        total += has[: len(left)] @ has[-len(right) :].T
    return total


def links(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Exact links between two blocks of one cluster (or inside one): for each
    class that has any, the smallest class it reaches here and how many
    documents it links with."""
    inside = left is right
    a = [np.frombuffer(x, np.uint64) for x in left["shingles"]]
    b = a if inside else [np.frombuffer(x, np.uint64) for x in right["shingles"]]
    size_a, size_b = (np.array([len(s) for s in sets]) for sets in (a, b))
    linked = 7 * overlaps(a, b) >= 3 * (size_a[:, None] + size_b[None, :])
    if inside:
        np.fill_diagonal(linked, False)
    ids_a, ids_b = left["digest"].to_numpy(), right["digest"].to_numpy()
    least_a, least_b, most = ids_a.copy(), ids_b.copy(), np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(least_a, np.where(linked, least_b[None, :], most).min(1))
        new_b = new_a if inside else np.minimum(least_b, np.where(linked, new_a[:, None], most).min(0))
        if (new_a == least_a).all() and (new_b == least_b).all():
            break
        least_a, least_b = new_a, new_b
    sides = [(ids_a, least_a, linked @ right["copies"].to_numpy())]
    if not inside:
        sides.append((ids_b, least_b, linked.T @ left["copies"].to_numpy()))
    for ids, least, n in sides:
        yield pd.DataFrame({"a": ids, "b": least, "n_links": n})[n > 0]


def links_of_group(group: pd.DataFrame) -> pd.DataFrame:
    """Links of each cluster in a task's group; ``side`` tells the two blocks apart."""
    found = [pd.DataFrame({"a": [], "b": [], "n_links": []}, dtype=np.int64)]
    for _, cluster in group.groupby("cluster"):
        left, right = cluster[cluster["side"] == 0], cluster[cluster["side"] == 1]
        found += links(left, right if len(right) else left) if len(left) else []
    return pd.concat(found)


def verified_links(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n_links``: exact links inside clusters.  Small clusters
    share tasks; of a large one, every pair of blocks is a group of its own."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    placed = clusters.join(sizes, "cluster")
    bundles = max(1, clusters.count() // BLOCK)
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    groups = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.concat_ws("-", "cluster", F.least(F.col("own"), other), F.greatest(F.col("own"), other)).alias("name"),
            (F.col("own") > other).cast("int").alias("side"),
        ),
    )
    alone = F.array(
        F.struct(F.pmod(F.xxhash64("cluster"), F.lit(bundles)).cast("string").alias("name"), F.lit(0).alias("side"))
    )
    placed = (
        placed.withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("digest", "cluster", "copies", F.explode(F.when(F.col("blocks") == 1, alone).otherwise(groups)).alias("group"))
        .select("digest", "cluster", "copies", "group.name", "group.side")
    )
    return (
        sets.select("digest", "shingles")
        .join(placed, "digest")
        .groupBy("name")
        .applyInPandas(lambda group: links_of_group(group), "a bigint, b bigint, n_links bigint")
    )


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links) and ``n_links`` (documents it links with).

    Words are runs of anything but ASCII white space, with A-Z as a-z.  Fewer
    than five words count as one shingle; an empty or null text has none and
    links with nothing.  Rows that share an id are documents of their own.
    """
    rows = id_and_text(docs, id_col, text_col).select("doc_id", F.encode("text", "UTF-8").alias("utf8"))
    sets = stored(sets_of(rows), "shingle-sets")

    first = Window.partitionBy("key")
    met = partner_keys(sets).select("digest", F.min("digest").over(first).alias("first")).where("digest <> first")
    met = connected_components(met.select(F.col("digest").alias("a"), F.col("first").alias("b")))

    copies = sets.where("digest is not null").groupBy("digest").agg(F.count("*").alias("copies"))
    clusters = stored(
        met.select(F.col("node").alias("digest"), F.col("component").alias("cluster")).join(copies, "digest"), "clusters"
    )
    found = stored(verified_links(whole_sets(rows, clusters.select("digest")), clusters), "links")
    joined = connected_components(found.select("a", "b"))
    classes = copies.join(
        joined.select(F.col("node").alias("digest"), "component"), "digest", "left"
    ).join(found.groupBy(F.col("a").alias("digest")).agg(F.sum("n_links").alias("others")), "digest", "left")
    filled = sets.where("digest is not null").drop("sent").join(classes, "digest")
    filled = filled.withColumn("component", F.coalesce("component", "digest"))
    least = filled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    links_each = (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    return (
        filled.join(least, "component")
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id", links_each)
        .unionByName(
            sets.where("digest is null").select(
                "doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links")
            )
        )
    )
