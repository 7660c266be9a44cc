"""Small document tables for the corpus operators' tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, ids=None):
    """A documents table; the column ``source`` is null in every other row."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", None if k % 2 else "s", len(t or "")) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def odd_texts(seed: int = 3) -> list[str | None]:
    """Null, empty, blank, one-word, repeated, near-equal, non-Latin and long texts."""
    rng = random.Random(seed)
    base = sentence(rng, 120)
    words = base.split()
    near = [" ".join(w if rng.random() > rate else "edit" for w in words) for rate in (0.01, 0.02, 0.05, 0.3)]
    return [
        None, "", " \n\t ", "one", "One", "one two three", "é ß 漢字 x y", base, base, base.upper(), *near,
        f"{sentence(rng, 60)}\n{base[:260]}\n{sentence(rng, 60)}", "ab " * 400, "x" * 450,
        "\n".join(sentence(rng, 30) for _ in range(200)), base[:199], base[:200], "no space" + "é" * 150,
    ]
