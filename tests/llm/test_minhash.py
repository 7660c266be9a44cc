"""Near duplicates by min-max hashing against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from corpus_tables import documents, odd_texts, sentence
from pyspark.sql import functions as F

from tidewater.llm import minhash


def plain(texts):
    """(number of word pairs, smallest linked document) of every text, by all pairs."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) for t in texts]
    sets = [set(zip(w, w[1:], strict=False)) or set(w) for w in words]
    least = list(range(len(sets)))
    linked = [
        (a, b) for b in range(len(sets)) for a in range(b)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    for _ in range(len(sets)):
        before = list(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    return [(len(s), c) for s, c in zip(sets, least, strict=True)]


def chain(n):
    """Each text shares most with the next, but little with one far away, so that
    no hub links with all; then short texts around the limit and odd ones."""
    rng = random.Random(n)
    words = sentence(rng, 100 + 6 * n).split()
    steps = [" ".join(words[6 * k : 6 * k + 100]) for k in range(n)]
    rng.shuffle(steps)
    return [*steps, *(" ".join(words[:k]) for k in range(1, 15)), *odd_texts()]


@pytest.mark.parametrize("block", [1000, 7])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = chain(50)
    table = documents(spark, texts).withColumn("digest", F.lit(1)).withColumn("cluster", F.lit("x"))
    found = minhash.minhash_components(table).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(i, *p) for i, p in enumerate(plain(texts))]


def test_bands_miss_no_link():
    rng = np.random.default_rng(4)
    for n in (4, 9, 40, 400):
        for _ in range(200):
            members = rng.integers(0, 2**63, n + n // 4, np.uint64)
            part = minhash.band_keys(members[:n])
            assert (part == minhash.band_keys(members)).any(), n  # similarity 0.8


def test_no_documents_no_groups(spark):
    assert minhash.minhash_components(documents(spark, [])).count() == 0
