"""Near duplicates and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus_tables import documents, odd_texts, sentence

from tidewater.llm import near_duplicates, repeats
from tidewater.llm.components import connected_components
from tidewater.llm.suffixes import suffix_array


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def plain_components(texts):
    sets, least = [shingles(t) for t in texts], list(range(len(texts)))
    linked = [
        (a, b) for b in range(len(sets)) for a in range(b)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    degree = Counter(x for pair in linked for x in pair)
    return [(i, len(s), least[i], degree[i]) for i, s in enumerate(sets)]


def edited_copies(n):
    """Copies of one text with more and more words changed, and short texts around the limit."""
    rng = random.Random(n)
    words = sentence(rng, 150).split()
    copies = [" ".join("new" if rng.random() < k / 4000 else w for w in words) for k in range(n)]
    return [*copies, *(" ".join(words[:k]) for k in range(1, 20)), *odd_texts()]


@pytest.mark.parametrize("block", [1000, 7])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = edited_copies(60)
    found = near_duplicates.near_duplicate_components(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == plain_components(texts)


def test_only_shared_shingles_are_compared():
    rng = np.random.default_rng(3)
    own = rng.choice(10**6, (40, 300), replace=False).astype(np.uint64) + np.uint64(10)
    sets = [np.unique(np.append(own[i], np.arange(i % 4, 5, dtype=np.uint64))) for i in range(40)]
    left, right = sets[:15], sets[15:]
    for a, b in ((left, right), (sets, sets)):
        assert near_duplicates.shared_shingles(a, b)[1].max() < 5
        plain = np.array([[len(np.intersect1d(x, y)) for y in b] for x in a])
        different = np.array([[x is not y for y in b] for x in a])
        assert (near_duplicates.overlaps(a, b) == plain)[different].all()


def test_no_documents_no_components(spark):
    assert near_duplicates.near_duplicate_components(documents(spark, [])).count() == 0


def test_connected_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (60, 60)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 50: 50, 51: 50}


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def plain_removal(texts):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in bodies for i in range(len(b) - 199))
    for b in bodies:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes()
        yield len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


def test_removed_bytes_equal_a_plain_search(spark):
    texts = edited_copies(12)
    summary, _ = repeats.without_repeats(documents(spark, texts))
    rows = summary.orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == list(plain_removal(texts))


def test_no_group_grows_with_a_common_passage(spark, monkeypatch):
    rng, compare = random.Random(8), repeats.repeated_parts

    def compare_few(group):
        assert len(group) <= 120
        return compare(group)

    monkeypatch.setattr(repeats, "CONTEXTS_PER_GROUP", 40)
    monkeypatch.setattr(repeats, "repeated_parts", compare_few)
    passage, endings = sentence(rng, 70), [sentence(rng, 8) for _ in range(20)]
    texts = [f"{sentence(rng, 30)} {passage} {rng.choice(endings)} {sentence(rng, 30)}" for _ in range(300)]
    summary, _ = repeats.without_repeats(documents(spark, texts))
    rows = summary.orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == list(plain_removal(texts))


def test_unrepeated_texts_keep_their_columns(spark):
    texts = ["é" * 101 + "a", "é" * 101 + "b", None, "short"]
    docs = documents(spark, texts)
    kept = repeats.keep_unrepeated(docs)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.orderBy("doc_id").collect()] == ["a", "b", None, "short"]
    assert repeats.keep_unrepeated(documents(spark, [])).count() == 0
