"""Order-independent document fingerprints that can be updated in place.

Every paragraph is cut into sentences and each sentence is hashed to a wide
vector of 0/1 lanes.  A fingerprint is the lane-wise sum of these vectors
modulo 2**20, with the number of sentences beside it.  Sums don't depend on
order; adding or removing a paragraph adds or subtracts its own fingerprint
(`combine`, `remove`), without the rest of the text.

Three lanes share one 64-bit integer: 20 bits each and one guard bit, cleared
after every addition, so no lane carries into the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import id_and_text, let

SENTENCE_END = r"\n|(?<=[.!?])[ \t]+"
LANE_BITS = 21
HASHES = 2
SLOTS = HASHES * LANE_BITS  # integers per fingerprint, three lanes each
ONES = 1 | 1 << LANE_BITS | 1 << 2 * LANE_BITS
KEEP = ONES * (2 ** (LANE_BITS - 1) - 1)
DOCS_PER_BUCKET = 2000
MAX_BUCKETS = 100_000
MAX_BOUNDS = 256


def fingerprint(text: Column) -> Column:
    """``struct(n, lanes)`` of a text: its number of sentences and their summed
    vectors.  The empty text has no sentence and only zero lanes."""

    def add(lanes: Column, piece: Column) -> Column:
        hashes = F.array(*[F.xxhash64(piece, F.lit(seed)) for seed in range(HASHES)])
        return let(
            hashes,
            lambda h: F.transform(
                lanes,
                lambda lane, i: (
                    lane
                    + F.call_function(
                        "shiftrightunsigned", F.get(h, F.floor(i / LANE_BITS).cast("int")), i % LANE_BITS
                    ).bitwiseAND(F.lit(ONES))
                ).bitwiseAND(F.lit(KEEP)),
            ),
        )

    pieces = F.filter(F.split(text, SENTENCE_END), lambda p: F.length(F.trim(p)) > 0)
    zero = F.array_repeat(F.lit(0).cast("long"), SLOTS)
    return let(
        pieces, lambda p: F.struct(F.size(p).cast("long").alias("n"), F.aggregate(p, zero, add).alias("lanes"))
    )


def combine(a: Column, b: Column) -> Column:
    """Fingerprint of two texts laid together, from their fingerprints."""
    lanes = F.zip_with(a["lanes"], b["lanes"], lambda x, y: (x + y).bitwiseAND(F.lit(KEEP)))
    return F.struct((a["n"] + b["n"]).alias("n"), lanes.alias("lanes"))


def remove(a: Column, b: Column) -> Column:
    """Fingerprint of a text without a part of it, from the fingerprints of both."""
    negated = F.transform(b["lanes"], lambda y: (F.lit(KEEP) - y + F.lit(ONES)).bitwiseAND(F.lit(KEEP)))
    lanes = F.zip_with(a["lanes"], negated, lambda x, y: (x + y).bitwiseAND(F.lit(KEEP)))
    return F.struct((a["n"] - b["n"]).alias("n"), lanes.alias("lanes"))


def as_string(fp: Column) -> Column:
    """Lowercase hex of a fingerprint, as long for every text."""
    parts = F.transform(F.concat(F.array(fp["n"]), fp["lanes"]), lambda x: F.lpad(F.lower(F.hex(x)), 16, "0"))
    return F.array_join(parts, "")


def likeness(a: Column, b: Column) -> Column:
    """How much of their sentences two texts share, 0 to 1, estimated from
    their fingerprints alone.

    Read as -1/+1 votes, the lanes of different sentences cancel out, so the
    cosine of two fingerprints estimates that of the sentence counts.  Equal
    fingerprints give 1, an empty text against any other 0.
    """
    low = 2 ** (LANE_BITS - 1) - 1

    def votes(fp: Column) -> Column:
        lanes = F.flatten(
            F.transform(
                fp["lanes"],
                lambda x: F.array(*[F.shiftright(x, LANE_BITS * k).bitwiseAND(F.lit(low)) for k in range(3)]),
            )
        )
        return F.transform(lanes, lambda c: (c * 2 - fp["n"]).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def cosine(v: Column) -> Column:
        size = F.sqrt(dot(v["x"], v["x"]) * dot(v["y"], v["y"]))
        return F.when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(v["x"], v["y"]) / size)))

    return F.when((a["n"] == b["n"]) & (a["lanes"] == b["lanes"]), 1.0).otherwise(
        let(F.struct(votes(a).alias("x"), votes(b).alias("y")), cosine)
    )


def with_bucket(docs: DataFrame) -> DataFrame:
    """Add ``bucket``: consecutive runs of ``doc_id`` of about the same size,
    higher ids in higher buckets.

    At most 256 quantiles of the ids come to the driver; between two of them
    buckets are evenly wide, so their number follows the table up to 100,000.
    """
    rows, bounds = docs.agg(
        F.count("doc_id"),
        F.percentile_approx("doc_id", [i / MAX_BOUNDS for i in range(MAX_BOUNDS + 1)], 10_000),
    ).first()
    edges = sorted(set(bounds or []))
    if len(edges) < 2:
        return docs.withColumn("bucket", F.lit(0).cast("long"))
    wanted = min(MAX_BUCKETS, max(1, rows // DOCS_PER_BUCKET))
    if wanted < len(edges) - 1:
        step = -(-(len(edges) - 1) // wanted)
        edges = edges[:-1:step] + edges[-1:]
    each = max(1, wanted // (len(edges) - 1))
    last = len(edges) - 2
    known = F.array(*[F.lit(int(e)) for e in edges])
    inner = F.array(*[F.lit(int(e)) for e in edges[1:-1]]) if last else F.array().cast("array<bigint>")
    part = F.size(F.filter(inner, lambda e: e <= F.col("doc_id")))
    share = (F.col("doc_id") - F.get(known, F.col("part"))) / (
        F.get(known, F.col("part") + 1) - F.get(known, F.col("part"))
    )
    inside = F.least(F.lit(each - 1), F.greatest(F.lit(0), F.floor(share * each)))
    return docs.withColumn("part", part).withColumn(
        "bucket", F.coalesce((F.col("part") * each + inside).cast("long"), F.lit(-1).cast("long"))
    ).drop("part")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_own`` (fingerprint) of the document that follows in
    descending ``doc_id`` (after the last: the first); ``docs`` has ``doc_id``
    and ``text``, the result also ``own``, its fingerprint.

    Each bucket of ids also gets a copy of the first document of the bucket
    below, so one window per bucket finds every neighbour and whole texts are
    shuffled once.  Rows that share an id follow each other by text; a null id
    comes last.  A table of one row is its own neighbour.
    """
    rows = with_bucket(docs)
    order = F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("i"), F.xxhash64("text").alias("h"))
    heads = rows.groupBy("bucket").agg(F.max(order).alias("head"))  # at most MAX_BUCKETS rows
    below = Window.orderBy(F.col("bucket").desc())
    everywhere = below.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select(
        F.col("bucket").alias("to_bucket"),
        F.coalesce(F.lead("head").over(below), F.first("head").over(everywhere)).alias("head"),
    )
    copies = (
        rows.select(order.alias("head"), "doc_id", "text")
        .join(F.broadcast(heads), "head")
        .dropDuplicates(["to_bucket"])
        .select("doc_id", "text", F.col("to_bucket").alias("bucket"), F.lit(True).alias("copy"))
    )
    both = rows.select("doc_id", "text", "bucket", F.lit(False).alias("copy")).unionByName(copies)
    along = Window.partitionBy("bucket").orderBy("copy", F.col("doc_id").desc_nulls_last(), F.xxhash64("text").desc())
    return (
        both.withColumn("own", fingerprint(F.col("text")))
        .withColumn("next_text", F.lead("text").over(along))
        .withColumn("next_own", F.lead("own").over(along))
        .where(~F.col("copy"))
        .drop("copy", "bucket")
    )


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, an edited form of it, and how alike they are.

    The edit replaces the last half (rounded down) of a text's characters by as
    many of the start of the next document, in descending id.  One row per
    input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text
    counts as empty; an empty table gives an empty result.
    """
    rows = with_next_text(id_and_text(docs, id_col, text_col))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.expr("left(text, cast(n_chars - n_chars div 2 as int))"), F.substring(F.col("next_text"), F.lit(1), half)
    )
    return (
        rows.withColumn("n_chars", F.length("text").cast("long"))
        .select("doc_id", "n_chars", "own", "next_own", edited.alias("edited"))
        .withColumn("edited_own", fingerprint(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            as_string(F.col("own")).alias("fingerprint"),
            as_string(F.col("edited_own")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited_own")).alias("near_edited"),
            likeness(F.col("own"), F.col("next_own")).alias("near_next"),
        )
    )
