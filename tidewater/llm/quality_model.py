"""Quality classifier: a factorisation machine over hashed words and text structure.

Each word occurrence is a feature by its hash, and each structure statistic is
a feature by the interval it falls in.  The model has a weight and a short
vector per feature; all pairwise interactions are scored in linear time, as
half of (square of the sum - sum of the squares) of the vectors.

It is fitted on the driver on a bounded sample of labelled documents and sent
to the tasks, which score whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow import map_arrow
from tidewater.llm.common import free_name, id_and_text
from tidewater.llm.labelled import class_sizes, training_sample
from tidewater.llm.text_arrays import Texts, WordHasher, chunks, sums_by_text

WORD_SLOTS = 1 << 14
FACTORS = 8
PER_CLASS = 3000
EPOCHS = 5
RATE = 0.05
DECAY = 1e-4

BYTE_CLASSES = {
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "stop": b".,;:?",
    "symbol": b"#*$%&|<>!=_~^@{}[]\\",
    "line": b"\n",
}
SHARE_STEPS = np.array([0.001, 0.005, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.6])
STATISTICS = (
    *((name, SHARE_STEPS) for name in BYTE_CLASSES),
    ("repeats", SHARE_STEPS),
    ("word_bytes", np.array([2, 3, 4, 5, 6, 7, 8, 10, 14])),
    ("words", np.array([1, 5, 10, 20, 50, 100, 300, 1000, 5000])),
)
STEPS = len(SHARE_STEPS) + 1
FEATURES = WORD_SLOTS + STEPS * len(STATISTICS)


class Features(NamedTuple):
    """Word features of several texts, their weight by text, and the statistics' features."""

    words: np.ndarray
    starts: np.ndarray
    weight: np.ndarray
    statistics: np.ndarray


def features(texts: Texts, hasher: WordHasher) -> Features:
    found = hasher(texts)
    n_words = np.diff(found.starts)
    n_bytes = np.maximum(np.diff(texts.starts), 1)
    marks = np.zeros(256, np.uint8)
    for k, members in enumerate(BYTE_CLASSES.values()):
        marks[list(members)] |= 1 << k
    marked = marks[texts.data]
    values = [texts.counts(marked & (1 << k) != 0) / n_bytes for k in range(len(BYTE_CLASSES))]
    again = np.concatenate([[False], found.hashes[1:] == found.hashes[:-1]])[: len(found.hashes)]
    again[found.starts[:-1][n_words > 0]] = False  # a text's first word follows none
    values.append(sums_by_text(again, found.starts) / np.maximum(n_words, 1))
    values.append(sums_by_text(found.end - found.begin, found.starts) / np.maximum(n_words, 1))
    values.append(n_words)
    steps = [np.searchsorted(s, v, "right") for v, (_, s) in zip(values, STATISTICS, strict=True)]
    statistics = np.stack(steps, 1) + WORD_SLOTS + STEPS * np.arange(len(STATISTICS))
    slots = (found.hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    return Features(slots, found.starts, 1 / np.sqrt(np.maximum(n_words, 1)), statistics)


class Model(NamedTuple):
    bias: float
    weights: np.ndarray  # by feature
    vectors: np.ndarray  # by feature and factor


def score(model: Model, x: Features) -> np.ndarray:
    """Probability of label 1 for each text."""
    v = model.vectors[x.words]
    sums = sums_by_text(v, x.starts) * x.weight[:, None] + model.vectors[x.statistics].sum(1)
    squares = sums_by_text((v * v).sum(1), x.starts) * x.weight**2 + (model.vectors[x.statistics] ** 2).sum((1, 2))
    linear = sums_by_text(model.weights[x.words], x.starts) * x.weight + model.weights[x.statistics].sum(1)
    return 1 / (1 + np.exp(-np.clip(model.bias + linear + 0.5 * ((sums**2).sum(1) - squares), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], sizes: tuple[int, int], epochs: int = EPOCHS) -> Model:
    """Fit on (word features, statistics' features, label) by adaptive gradient
    steps.  ``sizes`` are the label counts of the whole table: examples weigh
    as much as the labels they stand for, so that scores are probabilities."""
    sampled = np.bincount([y for *_, y in rows], minlength=2)
    if not sampled.all():  # one label only: its share is all there is to learn
        share = (sampled[1] + 1) / (sampled.sum() + 2)
        return Model(float(np.log(share / (1 - share))), np.zeros(FEATURES), np.zeros((FEATURES, FACTORS)))
    stands_for = np.array(sizes) / sampled
    stands_for /= (stands_for * sampled).sum() / sampled.sum()
    random = np.random.default_rng(1)
    weights, vectors = np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, FACTORS))
    seen_w, seen_v, bias = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6), 0.0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            words, statistics, y = rows[i]
            at = np.concatenate([words, statistics])
            x = np.concatenate([np.full(len(words), 1 / np.sqrt(max(len(words), 1))), np.ones(len(statistics))])
            own = vectors[at]
            vx = own * x[:, None]
            total = vx.sum(0)
            z = bias + weights[at] @ x + 0.5 * ((total**2).sum() - (vx**2).sum())
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * stands_for[y]
            step_w = error * x + DECAY * weights[at]
            step_v = error * (x[:, None] * total - own * x[:, None] ** 2) + DECAY * own
            seen_w[at] += step_w**2
            seen_v[at] += step_v**2
            weights[at] -= RATE * step_w / np.sqrt(seen_w[at])
            vectors[at] -= RATE * step_v / np.sqrt(seen_v[at])
            bias -= 0.01 * error
    return Model(bias, weights, vectors)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, use: Column, per_class: int = PER_CLASS, label: str = "quality"
) -> Model:
    """Fit the model on at most ``per_class`` documents of each label among those ``use`` admits."""
    sample = training_sample(id_and_text(docs), labels, label, use, per_class)

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        hasher = WordHasher()

        def work(column: pa.Array) -> list[pa.Array]:
            words, statistics = [], []
            for texts in chunks(column):
                x = features(texts, hasher)
                words += np.split(x.words.astype(np.int32), x.starts[1:-1])
                statistics += list(x.statistics.astype(np.int32))
            return [pa.array(part, pa.list_(pa.int32())) for part in (words, statistics)]

        return work

    rows = sample.select("doc_id", "y", F.encode("text", "UTF-8").alias("utf8"))
    found = map_arrow(rows, "utf8", {"words": "array<int>", "statistics": "array<int>"}, build).toPandas()
    found = found.sort_values("doc_id")  # the order of arrival must not change the model
    examples = [(r.words, r.statistics, int(r.y)) for r in found.itertuples()]
    return fit(examples, class_sizes(labels, label, use))


def score_quality(docs: DataFrame, model: Model, score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability that a text is of good quality.

    ``docs`` keeps all its other columns and needs ``text``.  A null text counts as
    empty; empty texts are scored by their statistics alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))  # FEATURES rows, whatever the data

    def build() -> Callable[[pa.Array], list[pa.Array]]:
        hasher, own = WordHasher(), Model(*sent.value)

        def work(column: pa.Array) -> list[pa.Array]:
            return [pa.array(np.concatenate([score(own, features(texts, hasher)) for texts in chunks(column)]))]

        return work

    utf8 = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    source = free_name(docs, "utf8")
    return map_arrow(docs.withColumn(source, utf8).drop(score_col), source, {score_col: "double"}, build)
