"""Remove passages that occur more than once in a corpus, byte by byte.

A byte goes when it lies in a 200-byte string that also starts anywhere else.
The suffixes that could tell are far too many to sort whole, and most of them
lie in unique text.  So suffixes are sorted only where a repeat is possible:

1. Every 200-byte string has an anchor: the 128-byte string inside it with the
   smallest hash.  Equal strings have equal anchors, so a repeat leaves its
   anchor in two places.  Anchors that occur once end here, and with them
   nearly all unique text.
2. Around each other anchor lies its context: all 200-byte strings that hold
   it.  Equal contexts are repeats as a whole and are counted, not compared.
3. A 200-byte string reaches at least 36 bytes beyond its anchor on one side.
   So the other contexts meet by the anchor with the 36 bytes before it, and by
   the anchor with the 36 bytes after it.  What is equal there is again counted;
   only the rest is compared.  A group that would overfill a task, as at the edge
   of a common passage, is halved again in the same way, down to single strings.
4. In each group a difference-cover suffix array puts equal strings side by
   side, and comparing neighbours' 200-byte prefixes gives the repeated ones exactly.
5. What was found is joined per text into maximal runs and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.arrow import map_arrow
from tidewater.llm.common import free_name, id_and_text, stored
from tidewater.llm.membership import key_bitmap, may_hold
from tidewater.llm.suffixes import suffix_array
from tidewater.llm.text_arrays import Texts, WordHasher, chunks, mixed

REPEAT = 200
ANCHOR = 128
SPAN = REPEAT - ANCHOR  # how far a repeat reaches beyond its anchor, on both sides together
HALF = SPAN // 2
CONTEXTS_PER_GROUP = 4000
PLACE = ("anchor", "at", "context", "back", "back_body", "on", "on_body")


class AnchorFinder:
    """Finds the anchors of a chunk's texts."""

    def __init__(self):
        self.hasher = WordHasher()

    def hashes(self, texts: Texts) -> np.ndarray:
        """Hash of the 128-byte string at each position of the chunk."""
        self.hasher(texts)
        begin = np.arange(max(len(texts.data) - ANCHOR + 1, 0))
        return self.hasher.between(begin, begin + ANCHOR)

    def __call__(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the hashes of its anchors and all their places, by place."""
        hashes = self.hashes(texts)
        least, width = hashes, 1
        while width < SPAN + 1:  # least hash of SPAN + 1 neighbours, by doubling
            step = min(width, SPAN + 1 - width)
            least = np.minimum(least[: max(len(least) - step, 0)], least[step:])
            width += step
        for begin, end in zip(texts.starts[:-1], texts.starts[1:], strict=True):
            if end - begin < REPEAT:
                yield hashes[:0], np.zeros(0, np.int64)
                continue
            anchors = np.unique(least[begin : end - REPEAT + 1])
            own = hashes[begin : end - ANCHOR + 1]
            near = np.flatnonzero(own <= anchors[-1])
            hit = anchors[np.minimum(np.searchsorted(anchors, own[near]), len(anchors) - 1)] == own[near]
            yield own[near[hit]], near[hit]


def short_digest(data: bytes) -> int:
    """A signed 64-bit integer, the last eight bytes of the data's SHA-256."""
    return int.from_bytes(hashlib.sha256(data).digest()[-8:], "big", signed=True)


def text_key(utf8: Column) -> Column:
    """`short_digest` of a text as a column."""
    return F.conv(F.right(F.sha2(utf8, 256), F.lit(16)), 16, -10).cast("bigint")


def anchored_texts(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (equal for equal texts), ``n_bytes``, ``sha256`` and
    the text's ``anchors``; those only for the first of equal texts in a task."""

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        find, seen = AnchorFinder(), set()

        def work(column: pa.Array) -> list[pa.Array]:
            keys = [short_digest(text) for text in column.to_pylist()]
            anchors = []
            for key, (hashes, _) in zip(keys, (a for texts in chunks(column) for a in find(texts)), strict=True):
                if key in seen:
                    anchors.append(None)
                    continue
                seen.add(key)
                found, n = np.unique(hashes, return_counts=True)
                anchors.append([{"hash": h, "again": a} for h, a in zip(found.view(np.int64).tolist(), (n > 1).tolist(), strict=True)])
            kind = pa.list_(pa.struct([("hash", pa.int64()), ("again", pa.bool_())]))
            return [pa.array(keys, pa.int64()), pa.array(anchors, kind)]

        return work

    sized = rows.select("doc_id", F.octet_length("utf8").cast("long").alias("n_bytes"), F.sha2("utf8", 256).alias("sha256"), "utf8")
    return map_arrow(sized, "utf8", {"key": "bigint", "anchors": "array<struct<hash: bigint, again: boolean>>"}, build)


def side_hashes(
    hasher: WordHasher, begin: int, end: int, places: np.ndarray, before: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the 200-byte strings that reach ``before`` to ``before + HALF`` bytes
    back from each anchor: a hash of what all of them hold, and one of all they
    cover.  Both are 0 where the text, from ``begin`` to ``end``, has no such string."""
    farthest = np.minimum(before + HALF, places)
    nearest = np.maximum(before, places + REPEAT - (end - begin))
    some, whole = nearest <= farthest, begin + places
    core, body = np.zeros((2, len(places)), np.uint64)
    core[some] = hasher.between(whole[some] - before, whole[some] + ANCHOR + HALF - before)
    body[some] = hasher.between((whole - farthest)[some], (whole - nearest)[some] + REPEAT) ^ farthest[some].astype(np.uint64)
    return core, body


def suspects(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``key``, ``text`` and ``places`` of the texts that hold ``repeated`` anchors,
    each text once.  A place has its anchor, position and digest of the context,
    and `side_hashes` of its strings that reach farther back, and farther on."""
    wanted = rows.sparkSession.sparkContext.broadcast(key_bitmap(repeated, "key"))

    def keyed() -> Callable[[pa.Array], list[pa.Array]]:
        seen, maybe = set(), wanted.value

        def work(column: pa.Array) -> list[pa.Array]:
            keys, texts = [], []
            for text in column.to_pylist():
                key = short_digest(text)
                new = key not in seen and may_hold(maybe, key)
                if new:
                    seen.add(key)
                keys.append(key if new else None)
                texts.append(text if new else None)
            return [pa.array(keys, pa.int64()), pa.array(texts, pa.binary())]

        return work

    def placed() -> Callable[[pa.Array], list[pa.Array]]:
        find = AnchorFinder()

        def work(column: pa.Array) -> list[pa.Array]:
            found, at = [], 0
            bodies, known = column.field("text"), column.field("known").to_pylist()
            for texts in chunks(bodies):
                for begin, end, (hashes, places) in zip(texts.starts[:-1], texts.starts[1:], find(texts), strict=True):
                    text, wanted_here = texts.data[begin:end], np.array(known[at], np.int64).view(np.uint64)
                    keep = np.isin(hashes, wanted_here)
                    places = places[keep]
                    columns = [hashes[keep].view(np.int64).tolist(), places.tolist()]
                    for before in (HALF, 0):
                        columns += (h.view(np.int64).tolist() for h in side_hashes(find.hasher, begin, end, places, before))
                    found.append(
                        [
                            (h, p, short_digest(context(text, p)[0].tobytes() + bytes([min(p, SPAN)])), *sides)
                            for h, p, *sides in zip(*columns, strict=True)
                        ]
                    )
                    at += 1
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in PLACE]))
            return [bodies, pa.array([[dict(zip(PLACE, row, strict=True)) for row in rows] for rows in found], kind)]

        return work

    texts = map_arrow(rows.select("utf8"), "utf8", {"key": "bigint", "text": "binary"}, keyed).where("key is not null")
    texts = texts.join(repeated, "key").dropDuplicates(["key"])
    columns = {"text": "binary", "places": f"array<struct<{', '.join(f'{name}: bigint' for name in PLACE)}>>"}
    return map_arrow(texts.select("key", F.struct("text", "known").alias("both")), "both", columns, placed)


def context(text: np.ndarray, at: int) -> tuple[np.ndarray, int]:
    """All 200-byte strings around the anchor at ``at``, and where they begin."""
    begin = max(at - SPAN, 0)
    return text[begin : at + REPEAT], begin


def repeated_parts(group: pd.DataFrame) -> pd.DataFrame:
    """Which part of each context is covered by strings that start elsewhere too.

    The contexts are laid end to end and their suffixes sorted, which puts equal
    200-byte prefixes side by side.  A string counts once for each place in the
    corpus, however many contexts show that place.
    """
    bodies = [np.frombuffer(b, np.uint8) for b in group["body"]]
    sizes = np.array([len(b) for b in bodies])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    laid = np.zeros(starts[-1], np.int64)
    owner = np.repeat(np.arange(len(bodies)), sizes + 1)
    inner = np.arange(starts[-1]) - starts[owner]
    laid[inner < sizes[owner]] = np.concatenate(bodies).astype(np.int64) + 2
    laid[laid == 0] = 1  # what ends a context comes before all bytes
    order = suffix_array(laid)
    order = order[inner[order] + REPEAT <= sizes[owner[order]]]

    hasher = WordHasher()
    data = np.where(laid > 1, laid - 2, 0).astype(np.uint8)
    hasher(Texts(data, np.array([0, len(data)])))
    prefix = hasher.between(order, order + REPEAT)
    begins = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    at = group["begin"].to_numpy()[owner[order]] + inner[order]
    place = mixed(group["key"].to_numpy().view(np.uint64)[owner[order]]) + at.astype(np.uint64)
    runs = np.diff(np.concatenate([begins, [len(order)]]))
    twice = np.repeat(np.minimum.reduceat(place, begins) != np.maximum.reduceat(place, begins), runs)
    hits, at = owner[order][twice], at[twice]
    found = pd.DataFrame({"row": hits, "begin": at}).groupby("row")["begin"].agg(["min", "max"])
    return pd.DataFrame(
        {"key": group["key"].to_numpy()[found.index], "begin": found["min"].to_numpy(), "end": found["max"].to_numpy() + REPEAT}
    )


def trimmed(rows: DataFrame, source: str, offset: Column, size: Column) -> DataFrame:
    """Cut ``body`` out of the bytes ``source``, which begin at ``offset`` and end at
    ``size`` in their text: all 200-byte strings that reach at least ``before``
    and ``after`` bytes beyond the anchor at ``at``.  Rows without any go."""
    nearest = F.greatest("before", F.col("at") + REPEAT - size).alias("nearest")
    farthest = F.least(SPAN - F.col("after"), F.col("at") - offset).alias("farthest")
    begin, length = F.col("at") - F.col("farthest"), F.col("farthest") - F.col("nearest") + REPEAT
    body = F.substring(source, (begin - offset + 1).cast("int"), length.cast("int"))
    rows = rows.select("*", nearest, farthest).where("nearest <= farthest")
    return rows.select("key", "at", "before", "after", "group", "kinds", begin.alias("begin"), body.alias("body"))


def halved(contexts: DataFrame) -> DataFrame:
    """Send each context to two smaller groups, one for strings that reach farther
    back and one for those that reach farther on.  Contexts alone in a group go."""
    more = F.ceil((SPAN - F.col("before") - F.col("after")) / 2)
    sides = F.array(
        F.struct((F.col("before") + more).alias("before"), "after"), F.struct("before", (F.col("after") + more).alias("after"))
    )
    end = F.col("begin") + F.octet_length("body")
    split = contexts.select("key", "at", "kinds", F.lit(0).alias("group"), F.col("begin").alias("from"), end.alias("to"), F.col("body").alias("wide"), F.inline(sides))
    split = trimmed(split, "wide", F.col("from"), F.col("to"))
    core = F.substring("body", (F.col("at") - F.col("before") - F.col("begin") + 1).cast("int"), (F.col("before") + F.col("after") + ANCHOR).cast("int"))
    split = stored(split.withColumn("group", F.xxhash64(core, "before")).drop("kinds"), "halved-contexts")
    sizes = split.groupBy("group", "before").agg(F.count("*").alias("kinds")).where("kinds > 1")
    return stored(split.join(sizes, ["group", "before"]), "contexts")


def repeated_runs(texts: DataFrame) -> DataFrame:
    """``key``, ``begin`` and ``end`` of repeated stretches in `suspects`; they may overlap."""
    places = texts.select("key", F.octet_length("text").cast("long").alias("n"), F.explode("places").alias("p")).select(
        "key", "p.*", F.greatest(F.col("p.at") - SPAN, F.lit(0)).alias("begin"), F.least(F.col("p.at") + REPEAT, "n").alias("end")
    ).where(F.col("end") - F.col("begin") >= REPEAT)
    first = F.min(F.struct("key", "at", "back", "back_body", "on", "on_body")).alias("first")
    kinds = stored(places.groupBy("anchor", "context").agg(F.count("*").alias("n"), first), "context-kinds")
    whole = kinds.where("n > 1").select("anchor", "context")
    found = places.join(whole, ["anchor", "context"], "left_semi").select("key", "begin", "end")

    none, half = F.lit(0).cast("long"), F.lit(HALF).cast("long")
    both = F.array(
        F.struct(F.col("first.back").alias("group"), F.col("first.back_body").alias("covered"), half.alias("before"), none.alias("after")),
        F.struct(F.col("first.on").alias("group"), F.col("first.on_body").alias("covered"), none.alias("before"), half.alias("after")),
    )
    halves = kinds.select("n", "first.key", "first.at", F.inline(both)).where("covered <> 0")
    sides = halves.groupBy("group", "before", "after", "covered").agg(
        F.sum("n").alias("n"), F.count("*").alias("contexts"), F.min(F.struct("key", "at")).alias("first")
    )
    sides = stored(sides, "context-halves")
    alike = sides.where("contexts > 1").select("group", "before", "covered")
    alike = halves.where("n = 1").join(alike, ["group", "before", "covered"], "left_semi").select("key", "at", "before")
    meet = sides.groupBy("group", "before").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"))
    meet = meet.where("kinds > 1 and fewest = 1").drop("fewest")
    sides = sides.select("first.*", "group", "before", "after")
    to_cut = sides.join(meet, ["group", "before"]).groupBy("key").agg(  # bounded by the text
        F.collect_list(F.struct("at", "before", "after", "group", "kinds")).alias("cuts")
    )
    cut = texts.select("key", "text").join(to_cut, "key").select("key", "text", F.inline("cuts"))
    contexts = stored(trimmed(cut, "text", none, F.octet_length("text")), "contexts")
    alike = alike.join(texts.select("key", F.octet_length("text").cast("long").alias("size")), "key")
    found = found.unionByName(alike.select(
        "key",
        (F.col("at") - F.least(F.col("before") + HALF, "at")).alias("begin"),
        (F.col("at") - F.greatest("before", F.col("at") + REPEAT - F.col("size")) + REPEAT).alias("end"),
    ))
    while True:
        fit = contexts.where(F.col("kinds") <= CONTEXTS_PER_GROUP)
        tasks = max(1, 4 * fit.count() // CONTEXTS_PER_GROUP)  # small groups share one, a large one adds little to it
        bundles = fit.select("key", "begin", "body", F.pmod(F.xxhash64("group"), F.lit(tasks)).alias("bundle"))
        parts = bundles.groupBy("bundle").applyInPandas(
            lambda group: repeated_parts(group), "key bigint, begin bigint, end bigint"
        )
        found = found.unionByName(parts)
        crowded = contexts.where(F.col("kinds") > CONTEXTS_PER_GROUP)
        if crowded.isEmpty():
            return found
        single = F.col("before") + F.col("after") == SPAN  # such a group is one string in many places
        found = found.unionByName(crowded.where(single).select("key", "begin", (F.col("begin") + REPEAT).alias("end")))
        contexts = halved(crowded.where(~single))


def cut_out(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``key``, ``kept`` (remaining bytes), ``n_removed`` and ``n_spans`` of the texts with ``runs``."""

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        def work(column: pa.Array) -> list[pa.Array]:
            kept, removed, spans = [], [], []
            for row in column.to_pylist():
                text, at, n, out = row["text"], 0, 0, []
                for run in sorted(row["runs"], key=lambda r: (r["begin"], -r["end"])):
                    if run["begin"] > at or not n:
                        out.append(text[at : run["begin"]])
                        n += 1
                    at = max(at, run["end"])
                out.append(text[at:])
                kept.append(b"".join(out))
                removed.append(len(text) - len(kept[-1]))
                spans.append(n)
            return [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]

        return work

    by_text = runs.distinct().groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))
    both = texts.select("key", "text").join(by_text, "key").select("key", F.struct("text", "runs").alias("both"))
    return map_arrow(both, "both", {"kept": "binary", "n_removed": "bigint", "n_spans": "bigint"}, build)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What repeats leave of every document, in two tables.

    The first has one row per input row: ``doc_id``, ``key``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``.  The
    second has ``key`` and ``kept``, the remaining bytes, for the texts that
    lost any but not all of them.  A null text counts as empty, texts under 200
    bytes stay, and a longer text that occurs twice goes whole in both places.
    """
    rows = id_and_text(docs, id_col, text_col).select("doc_id", F.encode("text", "UTF-8").alias("utf8"))
    anchored = stored(anchored_texts(rows), "anchored-texts")

    same = Window.partitionBy("hash")
    anchors = anchored.where("anchors is not null").select("key", F.inline("anchors"))
    shared = anchors.select(
        "key", "hash", F.min("key").over(same).alias("low"), F.max("key").over(same).alias("high"), F.max("again").over(same).alias("twice")
    ).where("low < high or twice")
    repeated = stored(shared.groupBy("key").agg(F.collect_set("hash").alias("known")), "repeated-anchors")

    texts = stored(suspects(rows, repeated), "suspect-texts")
    left = stored(cut_out(texts, repeated_runs(texts)), "kept-texts")
    copies = anchored.groupBy("key").agg(F.count("*").alias("copies"))
    partly = left.select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= REPEAT)
    summary = (
        anchored.select("doc_id", "key", "n_bytes", "sha256")
        .join(copies.join(partly, "key", "left"), "key")
        .select(
            "doc_id",
            "key",
            "n_bytes",
            F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        )
    )
    return summary, left.select("key", "kept")


def keep_unrepeated(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all rows and columns stay.

    A character of which a repeat ends inside loses its other bytes too.  A
    null text stays null.
    """

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda column: [pa.array([b.decode("utf-8", "ignore") for b in column.to_pylist()], pa.string())]

    summary, left = without_repeats(docs)
    key, gone, rest = (free_name(docs, name) for name in ("key", "gone", "kept"))
    texts = map_arrow(left.select(F.col("key").alias(key), F.col("kept").alias("bytes")), "bytes", {rest: "string"}, build)
    changed = (
        summary.where("n_removed > 0")
        .select(F.col("key").alias(key), (F.col("n_removed") == F.col("n_bytes")).alias(gone))
        .distinct()
        .join(texts, key, "left")
    )
    text = F.when(F.col(gone), F.lit("")).otherwise(F.coalesce(rest, "text"))
    joined = docs.withColumn(key, text_key(F.encode("text", "UTF-8"))).join(changed, key, "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns])
