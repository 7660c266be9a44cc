"""Quality and toxicity scores on held-out documents, and the whole pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from corpus_tables import documents, odd_texts, sentence

import corpus_pipeline
from tidewater.llm import queries, toxicity
from tidewater.llm.quality_model import features, score_quality, train_quality_model
from tidewater.llm.text_arrays import WordHasher, chunks


def accuracy(scored, labels, label):
    held_out = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.mean("predicted")).collect()
    return {r[0]: r[1] for r in held_out}


def test_held_out_quality(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = accuracy(queries.quality_scores(spark, sf001), labels, "quality")
    assert found[1] > 0.95 and found[0] < 0.3


def made_up_labels(spark, n=240):
    """Every fourth document holds one of a few words that stand for insults."""
    rng = random.Random(2)
    texts = [sentence(rng, 40) + (f" zz{rng.choice(['ork', 'ump'])}s! " if i % 4 == 0 else "") for i in range(n)]
    labels = spark.createDataFrame([(i, 1 - (i % 4 == 0), int(i % 4 == 0)) for i in range(n)], "doc_id long, quality int, toxic int")
    return documents(spark, texts), labels


def test_toxic_words_are_found_and_shown(spark):
    docs, labels = made_up_labels(spark)
    index = toxicity.build_index(docs, labels, F.col("doc_id") % 3 != 1)
    rows = toxicity.score_toxicity(docs, index).where("doc_id % 3 = 1").collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in rows)
    assert all(e.doc_id % 4 == 0 for r in rows if r.score >= 0.7 for e in r.evidence)
    odd = toxicity.score_toxicity(documents(spark, odd_texts()), index).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)


def test_nearest_examples_equal_plain_cosines_over_all_words(spark):
    docs, labels = made_up_labels(spark, 400)
    index = toxicity.build_index(docs, labels, F.col("doc_id") % 3 != 1)
    texts = {r.doc_id: Counter(re.findall(r"[^\s.,;:!?]+", r.text.lower())) for r in docs.select("doc_id", "text").collect()}
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    examples = [i for i in texts if i % 3 != 1]
    held = Counter(word for words in texts.values() for word in words)

    def told(word):  # likelihood ratio of the word's counts, from the four cells of their table
        cells = Counter((toxic[i], word in texts[i]) for i in examples)
        sides = [sum(n for cell, n in cells.items() if cell[k] == v) for k, v in ((0, 0), (0, 1), (1, False), (1, True))]
        return 2 * sum(n * log(n * len(examples) / sides[y] / sides[2 + has]) for (y, has), n in cells.items())

    weigh = {w: log(1 + len(texts) / held[w]) * sqrt(max(told(w), 0)) for w in {w for i in examples for w in texts[i]}}

    def vector(words):
        raw = {w: (1 + log(n)) * weigh[w] for w, n in words.items() if w in weigh}
        length = sqrt(sum(v * v for v in raw.values()))
        return {w: v / length for w, v in raw.items()}

    known = {i: vector(texts[i]) for i in examples}
    for row in toxicity.score_toxicity(docs, index, evidence=5).where("doc_id % 3 = 1").collect():
        own = vector(texts[row.doc_id])
        cosines = {i: sum(v * own.get(w, 0) for w, v in known[i].items()) for i in examples}
        assert np.allclose([e.likeness for e in row.evidence], sorted(cosines.values(), reverse=True)[:5], atol=1e-6)
        assert np.allclose([e.likeness for e in row.evidence], [cosines[e.doc_id] for e in row.evidence], atol=1e-6)


def test_models_without_labels(spark):
    docs, labels = made_up_labels(spark, 8)
    none = labels.where("false")
    scores = score_quality(docs, train_quality_model(docs, none, F.lit(True))).collect()
    assert len(scores) == 8 and all(0 <= r.score <= 1 for r in scores)
    rows = toxicity.score_toxicity(docs, toxicity.build_index(docs, none, F.lit(True))).collect()
    assert len(rows) == 8 and all(0 <= r.score <= 1 for r in rows)


def test_stages_keep_the_columns_of_documents(spark, sf0001):
    folder = sf0001
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        rows = docs.collect()
        assert rows
        docs = spark.createDataFrame(rows, docs.schema)
    assert corpus_pipeline.pack(spark, docs, folder).count() >= len(rows)


def test_columns_named_like_helper_columns_keep_their_values(spark, sf0001):
    names = ["row", "key", "kept", "gone", "dropped", "score", "utf8", "bytes"]
    docs = documents(spark, odd_texts() + ["\n".join([sentence(random.Random(i), 40), "All rights of this page reserved"]) for i in range(12)])
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    alone, after = (features(next(chunks(pa.array(texts, pa.binary()))), WordHasher()) for texts in ([b"z q r"], [b"x y z", b"", b"z q r"]))
    assert (alone.statistics[0] == after.statistics[2]).all()
