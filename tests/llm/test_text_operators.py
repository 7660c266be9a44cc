"""Fingerprints, quality rules, licences, line templates, tokens and packing."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from corpus_tables import documents, odd_texts, sentence
from tokenizers import Tokenizer

from tidewater.llm import fingerprints, licence_texts
from tidewater.llm.licences import scan_licences
from tidewater.llm.line_templates import drop_recurring_lines
from tidewater.llm.packing import binary_lengths, pack_documents
from tidewater.llm.quality_rules import apply_quality_rules
from tidewater.llm.tokens import SPLIT_PATTERN, decode_bytes, encode_bytes, read_ranks, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_fingerprints_with_edits(spark):
    texts = odd_texts()
    ids = [*range(len(texts) - 1), 3]  # an id that occurs twice
    rows = fingerprints.fingerprints_with_edits(documents(spark, texts, ids)).collect()
    assert len(rows) == len(texts)
    unique = [i for i in ids if ids.count(i) == 1]
    by_id = {r.doc_id: r for r in rows}
    full = {i: t or "" for i, t in zip(ids, texts, strict=True)}
    order = sorted(ids, reverse=True)
    for i in unique:
        text, half = full[i], len(full[i]) // 2
        following = order[(order.index(i) + 1) % len(order)]
        assert by_id[i].n_chars == len(text)
        assert 0 <= by_id[i].near_edited <= 1 and 0 <= by_id[i].near_next <= 1
        if following in unique:
            edited = text[: len(text) - half] + full[following][:half]
            assert by_id[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert (edited == text) <= (by_id[i].near_edited == 1)
    assert by_id[7].fingerprint == by_id[8].fingerprint and by_id[8].near_next == 1
    assert fingerprints.fingerprints_with_edits(documents(spark, [])).count() == 0


def test_fingerprints_add_and_subtract(spark):
    row = spark.createDataFrame([("a b.\nc d.\n", "e f.\n", "e f.\nc d.\na b.")], "x string, y string, z string").select(
        *[fingerprints.fingerprint(F.col(c)).alias(c) for c in "xyz"]
    )
    x, y, z = (F.col(c) for c in "xyz")
    same = row.select(fingerprints.combine(x, y) == z, fingerprints.remove(z, y) == x, x == z).first()
    assert tuple(same) == (True, True, False)


def expected_measures(text):
    words = WORD.findall(text)
    lines = [s for s in text.split("\n") if WORD.search(s)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)
    )


def test_quality_measures_match_a_plain_count(spark):
    texts = [*odd_texts(), "a | b # c\na | b # c\n\na | b # c", "w " * 8, "w " * 9]
    rows = apply_quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    for text, r in zip(texts, rows, strict=True):
        want = expected_measures(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_licence_texts_and_notices(spark):
    mit = licence_texts.MIT
    texts = [
        "Copyright (c) 2020 A. Person\n\n" + mit.replace("sublicense", "sub-licence").upper(),  # a made-up holder
        mit + " and more",
        "Some prose.\nreleased under the MIT licence\nMore prose.",
        None,
        "...",
    ]
    rows = scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text_licence for r in rows] == ["MIT", None, None, None, None]
    assert [r.notices for r in rows] == [[], [], ["MIT"], [], []]
    assert rows[3].text_digest is None and rows[4].text_digest is None
    twice = scan_licences(documents(spark, [texts[2]] * 2, [7, 7])).collect()
    assert [(r.notices, r.n_notice_lines) for r in twice] == [(["MIT"], 1)] * 2


def test_headers_and_identifiers_are_notices(spark):
    apache = """# Copyright 2020 A. Person
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""  # a made-up holder
    gnu = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,"""
    texts = {
        apache: ["Apache-2.0"],
        gnu: ["LGPL-2.1"],
        "/* SPDX-License-Identifier: (BSD-3-Clause OR MPL-2.0) */\nint x;": ["BSD-3-Clause", "MPL-2.0"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "Some words. Released under the MIT License. See the file for details.": ["MIT"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "You need a driving license. The MIT campus is large.": [],
    }
    rows = scan_licences(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.notices for r in rows] == list(texts.values())
    assert [r.n_notice_lines for r in rows] == [1, 1, 1, 1, 1, 1, 0]


def test_published_licence_files_are_known_however_wrapped(spark):
    folder = os.path.join(os.path.dirname(licence_texts.__file__), "licence_files")
    names = sorted(os.listdir(folder))
    texts = [open(os.path.join(folder, name), encoding="utf-8").read() for name in names]
    want = [name.removesuffix(".txt") for name in names]
    holder = "Copyright (c) 2020 A. Person"  # made up
    texts += [f"MIT License\n\n{holder}\n\n{licence_texts.MIT}", texts[0].split("   END OF TERMS")[0]]
    want += ["MIT", "Apache-2.0"]
    for name, text in licence_texts.SHORT_LICENCES.items():
        texts += ["\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n")) for width in range(30, 100, 3)]
        want += [name] * len(range(30, 100, 3))
    rows = scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text_licence for r in rows] == want


def test_recurring_templates_are_dropped_and_prose_stays(spark):
    rng = random.Random(5)
    own = [sentence(rng, 40) for _ in range(12)]
    texts = [f"{s}\nVisit our page {i} times to read all the other news of today" for i, s in enumerate(own)]
    texts += [texts[0], "Visit our page 7 times to read all the other news of today", None, "", "\n\n"]
    rows = drop_recurring_lines(documents(spark, texts), min_documents=10).orderBy("doc_id").collect()
    assert [r.text for r in rows[:12]] == own
    assert [r.text for r in rows[13:]] == texts[13:]  # a bare notice is left for other steps
    open_field = [f"{s}\nwritten for the weekly letter of {w} and the small garden club" for s, w in zip(own, own[0].split(), strict=False)]
    rows = drop_recurring_lines(documents(spark, open_field), min_documents=10).orderBy("doc_id").collect()
    assert [r.text for r in rows] == own


def test_long_notices_leave_short_pages_but_copies_stay_whole(spark):
    rng = random.Random(7)
    own, notice = [sentence(rng, 4) for _ in range(12)], sentence(rng, 40)
    copied = f"{sentence(rng, 30)}\n{sentence(rng, 5)}"
    texts = [f"{s}\n{notice}" for s in own] + [copied] * 12
    rows = drop_recurring_lines(documents(spark, texts), min_documents=10).orderBy("doc_id").collect()
    assert [r.text for r in rows] == own + [copied] * 12


def test_rows_of_numbers_stay_unless_equal(spark):
    rng = random.Random(6)
    own = [f"{sentence(rng, 40)}\n{i} {i * 7} {i * 31}\n{i} | 4 | {i} | 5 | 6" for i in range(12)]
    rows = drop_recurring_lines(documents(spark, [f"{s}\n10 20 30" for s in own]), min_documents=10).orderBy("doc_id").collect()
    assert [r.text for r in rows] == own


def test_byte_tokens_equal_tiktoken_and_decode(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rng = random.Random(1)
    pieces = list(" \n\t\r\x0b\x1c\x85  aAbé漢1२'.,!$_-ß😀") + ["'s", "'ll", "  ", "the", "<|endoftext|>"]
    texts = [*odd_texts(), *("".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400))]
    encoded = encode_bytes(documents(spark, texts), path, offsets=True)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for r in encoded.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == plain.encode_ordinary(texts[r.doc_id] or "")
        assert r.starts == plain.decode_with_offsets(ids)[1]
    decoded = decode_bytes(encoded.drop("starts"), path).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded} == {i: t or "" for i, t in enumerate(texts)}


def test_packing_keeps_every_id_once(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*odd_texts(), "ΣΑΣ é <|endoftext|> DON'T 12"]
    rows = pack_documents(documents(spark, texts), path).orderBy("doc_id", "start").collect()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 for r in own)
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(ids) for r in own)


@pytest.mark.parametrize("n", [1, 2047, 2048, 2049, 10_000])
def test_binary_lengths(n):
    assert sum(binary_lengths(n)) == n


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("x", "/some/folder") == os.path.join("/some/folder", "x")
