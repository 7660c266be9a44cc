"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over all words of the labelled examples, each word
scaled by how much it tells about the label.  The examples lie in a block-max
inverted index; a text's nearest ones by cosine are found exactly, leaving out
blocks that can't hold any.  Their votes, weighted by likeness, are turned into
probabilities by how such votes came out among the examples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow import map_arrow
from tidewater.llm.common import id_and_text, stored
from tidewater.llm.labelled import class_sizes, training_sample
from tidewater.llm.text_arrays import SPACE_BYTES, Texts, WordHasher, chunks

PER_CLASS = 3000
BLOCK = 256
COMMON = 512
TEXTS_AT_ONCE = 64
NEIGHBOURS = 25
PRIOR_VOTES = 0.5
BINS = 10
SEPARATORS = SPACE_BYTES + b".,;:!?()\"'|*#$%&<>[]{}"


def word_hasher() -> WordHasher:
    return WordHasher(fold_case=True, separators=SEPARATORS)


def word_counts(texts: Texts, hasher: WordHasher, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences), sorted by text and term.  Terms are places in
    the sorted ``terms``, other words are left out; without ``terms`` they are hashes."""
    words = hasher(texts)
    row, hashes = np.repeat(np.arange(len(texts.starts) - 1), np.diff(words.starts)), words.hashes
    known = np.unique(hashes) if terms is None else terms
    if not len(known):
        return row[:0], row[:0], row[:0]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    key, n = np.unique(row[hit] * len(known) + at[hit], return_counts=True)
    term = key % len(known)
    return key // len(known), known[term] if terms is None else term, n


class Index(NamedTuple):
    """Labelled examples for exact search.  A posting is an example and the weight
    of a term in its unit vector.  Postings lie by term and example; those of one
    term in one block of examples form a run, known by its largest weight.  The
    `COMMON` longest lists are rows of a matrix instead, with all examples."""

    terms: np.ndarray
    weights: np.ndarray  # of each term, before a text's vector is made a unit vector
    labels: np.ndarray
    stands_for: np.ndarray  # how many labels of the table one example stands for
    ids: np.ndarray
    examples: np.ndarray  # of each posting
    values: np.ndarray
    runs: np.ndarray  # term -> its first run
    begins: np.ndarray  # run -> its first posting
    blocks: np.ndarray  # run -> its block
    largest: np.ndarray  # run -> largest weight
    common: np.ndarray  # term -> its row in the matrix, or -1
    matrix: np.ndarray
    bins: np.ndarray  # vote share -> probability; last: no term at all


def unit(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weight = (1 + np.log(counts)) * weights
    return weight / np.sqrt((weight**2).sum())


def spread(begins: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``begins[i]`` to ``begins[i + 1]`` for each i of ``at``, and which i each belongs to."""
    sizes = begins[at + 1] - begins[at]
    owner = np.repeat(np.arange(len(at)), sizes)
    return np.arange(len(owner)) + (begins[at] - np.cumsum(sizes) + sizes)[owner], owner


def nearest(
    index: Index, terms: np.ndarray, weights: np.ndarray, known: np.ndarray, skip: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """The examples most like a text and their cosines, best first.

    ``known`` is what common terms add to each example's cosine.  Blocks are
    scored by falling bound, ever more at a time, until no other can hold a
    better example than those found.
    """
    runs, owner = spread(index.runs, terms)
    block, weight = index.blocks[runs], weights[owner]
    edges = np.arange(0, len(known), BLOCK)
    bounds = np.maximum.reduceat(known, edges) + np.bincount(block, weight * index.largest[runs], len(edges))
    bounds *= 1 + 1e-9  # sums may round differently
    order = np.argsort(-bounds, kind="stable")
    best, scores = np.zeros(0, np.int64), np.zeros(0)
    at, step = 0, 1
    while at < len(order) and bounds[order[at]] > 0 and (len(best) < NEIGHBOURS or bounds[order[at]] >= scores[-1]):
        chosen = np.zeros(len(edges), bool)
        chosen[order[at : at + step]] = True
        near = np.flatnonzero(chosen[block])
        postings, run = spread(index.begins, runs[near])
        sums = known + np.bincount(index.examples[postings], weight[near][run] * index.values[postings], len(known))
        if skip >= 0:
            sums[skip] = 0
        enough = sums >= scores[-1] if len(best) == NEIGHBOURS else sums > 0  # others can't be among the nearest
        found = np.flatnonzero(enough & np.repeat(chosen, BLOCK)[: len(sums)])
        best, scores = np.concatenate([best, found]), np.concatenate([scores, sums[found]])
        keep = np.lexsort((best, -scores))[:NEIGHBOURS]
        best, scores = best[keep], scores[keep]
        at, step = at + step, 2 * step
    return best, np.minimum(scores, 1.0)


def nearest_to_each(
    index: Index, texts: list[tuple[np.ndarray, np.ndarray]], examples: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """`nearest` of each text, given as terms and weights.  With ``examples``
    the texts are those of the index, in order, and none finds itself."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        part = texts[at : at + TEXTS_AT_ONCE]
        shares = np.zeros((len(part), len(index.matrix)))
        for k, (terms, weights) in enumerate(part):
            row = index.common[terms]
            shares[k, row[row >= 0]] = weights[row >= 0]
        for k, known in enumerate(shares @ index.matrix):
            none = not len(part[k][0])
            yield (np.zeros(0, np.int64), np.zeros(0)) if none else nearest(index, *part[k], known, at + k if examples else -1)


def vote(index: Index, examples: np.ndarray, likeness: np.ndarray) -> int:
    """Bin of the toxic share of the neighbours' votes."""
    share = (likeness @ index.labels[examples]) / (likeness.sum() + PRIOR_VOTES)
    return min(int(share * BINS), BINS - 1)


def rising(hits: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Hit rates that never fall from bin to bin: neighbours that would are pooled."""
    pools: list[list[float]] = []
    for hit, total in zip(hits, totals, strict=True):
        pools.append([hit, total, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hit, total, width = pools.pop()
            pools[-1] = [pools[-1][0] + hit, pools[-1][1] + total, pools[-1][2] + width]
    return np.repeat([hit / total for hit, total, _ in pools], [width for *_, width in pools])


def information(toxic: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How much it tells about an example's label whether it holds a term: the
    likelihood-ratio statistic of the term's counts in toxic and other examples."""
    total = np.zeros(len(toxic))
    held = toxic + others
    for of_label, size in ((others, sizes[0]), (toxic, sizes[1])):
        for seen, expected in ((of_label, held * size / sizes.sum()), (size - of_label, (sizes.sum() - held) * size / sizes.sum())):
            total += np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0)
    return np.maximum(2 * total, 0)


def example_terms(sample: DataFrame) -> DataFrame:
    """``doc_id``, ``y``, and the ``term`` hashes of each text with their counts ``n``."""

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        hasher = word_hasher()

        def work(column: pa.Array) -> list[pa.Array]:
            terms, counts = [], []
            for texts in chunks(column):
                row, term, n = word_counts(texts, hasher)
                cuts = np.searchsorted(row, np.arange(1, len(texts.starts) - 1))
                terms += np.split(term.view(np.int64), cuts)
                counts += np.split(n, cuts)
            return [pa.array(part, pa.list_(pa.int64())) for part in (terms, counts)]

        return work

    utf8 = sample.select("doc_id", "y", F.encode("text", "UTF-8").alias("utf8"))
    return map_arrow(utf8, "utf8", {"term": "array<bigint>", "n": "array<bigint>"}, build)


def document_frequencies(rows: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Number of texts that hold each term; every task adds up its own first."""
    sent = rows.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = word_hasher(), np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                total += np.bincount(word_counts(texts, hasher, sent.value)[1], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": held, "n": total[held]})

    counted = rows.select(F.encode("text", "UTF-8").alias("utf8")).mapInArrow(count, "term bigint, n bigint")
    found = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # one row per term of the examples
    frequency = np.zeros(len(terms))
    frequency[found["term"].to_numpy()] = found["n"].to_numpy()
    return frequency


def build_index(
    docs: DataFrame, labels: DataFrame, use: Column, per_class: int = PER_CLASS, label: str = "toxic"
) -> Index:
    """Index at most ``per_class`` labelled examples of each label, among the labels that ``use`` admits.

    Every word of the examples is a term.  It weighs its inverse document
    frequency over all of ``docs``, times the root of its `information`.  Words
    no example holds, or that tell nothing about the label, weigh nothing.
    """
    rows = id_and_text(docs)
    sample = stored(training_sample(rows, labels, label, use, per_class), "toxicity-examples")
    known = example_terms(sample).toArrow().sort_by("doc_id")
    ids, y = np.array(known["doc_id"].to_pylist()), known["y"].to_numpy().astype(np.int64)
    sizes = np.bincount(y, minlength=2)
    example = np.repeat(np.arange(len(y)), pc.list_value_length(known["term"]).to_numpy())
    hashes = pc.list_flatten(known["term"]).to_numpy().view(np.uint64)
    n = pc.list_flatten(known["n"]).to_numpy()

    terms, term = np.unique(hashes, return_inverse=True)
    toxic = np.bincount(term, y[example], len(terms))
    told = information(toxic, np.bincount(term, minlength=len(terms)) - toxic, sizes)
    weights = np.log1p(rows.count() / np.maximum(document_frequencies(rows, terms), 1)) * np.sqrt(told)
    some = weights > 1e-6
    keep = some[term]
    terms, weights = terms[some], weights[some]
    example, term, n = example[keep], (np.cumsum(some) - 1)[term[keep]], n[keep]
    values = (1 + np.log(n)) * weights[term]
    values /= np.sqrt(np.bincount(example, values**2, len(y)))[example]

    # Examples with the same leading term go side by side, which keeps the bounds of their blocks low.
    lead = np.full(len(y), -1)
    rising_value = np.argsort(values, kind="stable")
    lead[example[rising_value]] = term[rising_value]
    order = np.lexsort((lead, y))
    example = np.argsort(order)[example]
    by_term = np.lexsort((example, term))
    example, term, values = example[by_term], term[by_term], values[by_term]
    by_example = np.argsort(example, kind="stable")
    cuts = np.searchsorted(example[by_example], np.arange(1, len(y)))
    texts = list(zip(np.split(term[by_example], cuts), np.split(values[by_example], cuts), strict=True))[: len(y)]

    common = np.full(len(terms), -1)
    longest = np.argsort(-np.bincount(term, minlength=len(terms)), kind="stable")[:COMMON]
    common[longest] = np.arange(len(longest))
    matrix, listed = np.zeros((len(longest), len(y))), common[term] < 0
    matrix[common[term[~listed]], example[~listed]] = values[~listed]
    example, term, values = example[listed], term[listed], values[listed]
    blocks = len(y) // BLOCK + 1
    places, begins = np.unique(term * blocks + example // BLOCK, return_index=True)
    stands_for = np.array(class_sizes(labels, label, use)) / np.maximum(sizes, 1)
    index = Index(
        terms, weights, y[order], (stands_for / max(stands_for.max(), 1e-9))[y[order]], ids[order], example, values,
        np.searchsorted(places // blocks, np.arange(len(terms) + 1)), np.append(begins, len(values)), places % blocks,
        np.maximum.reduceat(values, begins) if len(begins) else values, common, matrix, np.zeros(BINS + 1),
    )
    return index._replace(bins=calibrate(index, texts))


def calibrate(index: Index, examples: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Share of toxic examples by the bin their neighbours' votes put them in, each example left out in turn."""
    hits, totals = np.full(BINS + 1, 0.05), np.full(BINS + 1, 0.5)
    for k, found in enumerate(nearest_to_each(index, examples, examples=True)):
        place = vote(index, *found) if len(examples[k][0]) else BINS
        hits[place] += index.stands_for[k] * index.labels[k]
        totals[place] += index.stands_for[k]
    return np.concatenate([rising(hits[:BINS], totals[:BINS]), hits[BINS:] / totals[BINS:]])


def score_toxicity(docs: DataFrame, index: Index, evidence: int = 3) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (probability of being
    toxic) and ``evidence`` (the nearest examples, with their likeness).

    A text without any word of the examples, such as an empty or null one, has
    no evidence and gets the share of toxic ones among such examples.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(index))  # bounded by the examples
    kind = docs.schema["doc_id"].dataType.simpleString()
    pair = pa.struct([("doc_id", pa.from_numpy_dtype(index.ids.dtype) if len(index.ids) else pa.int64()), ("likeness", pa.float64())])

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        own, hasher = Index(*sent.value), word_hasher()

        def work(column: pa.Array) -> list[pa.Array]:
            scores, shown = [], []
            for texts in chunks(column):
                row, term, n = word_counts(texts, hasher, own.terms)
                cuts = np.searchsorted(row, np.arange(len(texts.starts)))
                parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                vectors = [(term[part], unit(n[part], own.weights[term[part]])) for part in parts]
                for (terms, _), (examples, likeness) in zip(vectors, nearest_to_each(own, vectors), strict=True):
                    scores.append(own.bins[vote(own, examples, likeness) if len(terms) else BINS])
                    best = zip(own.ids[examples[:evidence]].tolist(), likeness[:evidence].tolist(), strict=True)
                    shown.append([{"doc_id": i, "likeness": s} for i, s in best])
            return [pa.array(scores, pa.float64()), pa.array(shown, pa.list_(pair))]

        return work

    rows = id_and_text(docs).select("doc_id", F.encode("text", "UTF-8").alias("utf8"))
    columns = {"score": "double", "evidence": f"array<struct<doc_id: {kind}, likeness: double>>"}
    return map_arrow(rows, "utf8", columns, build)
