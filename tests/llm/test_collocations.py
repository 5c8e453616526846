"""Phrase counts and scores against plain counting on small made-up texts."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tillkit.llm.collocations import Grams, _hashes, collocations, phrase_counts, repeated_passages

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"  # the last two: names the operator uses


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", "y") for i, (t, lang) in enumerate(rows)], SCHEMA)


def _rows():
    rng = np.random.default_rng(5)
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("...", "de"), ("one", "und"), ("a\x0bb  C\td é;É", None), ("Of of " * 4000, "en")]
    for i in range(400):
        words = [f"w{k}" for k in rng.geometric(0.15, rng.integers(1, 40))]
        if i % 4 == 0:
            words[len(words) // 2:0] = "under the terms of the LICENSE".split()
        text = "".join(w + rng.choice([" ", "  ", "\t", ". ", ",", "\n", "!"], p=[.7, .05, .05, .05, .05, .05, .05]) for w in words)
        rows.append((text, ["en", "de", None][i % 3]))
    return rows + rows[:50]


def _plain(rows, longest, least):
    """{lang: {phrase: count}}, every phrase counted by itself."""
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_plain_counting(spark, longest):
    rows = _rows()
    expected = set()
    for lang, own in _plain(rows, longest, 10).items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= 10}
        ranked = []
        for p, a in found.items():
            if any(100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in found.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        expected |= {(lang, i, p.decode(), -a, l, r, own[()], -s)
                     for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:40], 1)}
    got = [tuple(r)[:8] for r in collocations(_docs(spark, rows), top=40, longest=longest).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_passages_are_whole_and_counted(spark):
    rows = [(f"w{i % 30} under the Terms of the license w{i % 40}. By the terms of trade, the license ends", "en") for i in range(120)]
    found = repeated_passages(phrase_counts(_docs(spark, rows))).collect()
    assert {(r.passage, r.n) for r in found} == {
        ("under the terms", 120), ("by the terms", 120), ("the terms of", 240), ("terms of the license", 120),
        ("terms of trade", 120), ("the license ends", 120)}


def test_no_texts_no_phrases(spark):
    assert collocations(_docs(spark, [("x", "en")]).limit(0)).count() == 0
    assert collocations(_docs(spark, [(None, None), ("a b", "en")])).count() == 0


def test_strings_are_gathered_and_hashed_in_little_memory():
    n, size = 200_000, 30
    data = np.frombuffer(b"0123456789" * (n * size // 10), np.uint8)
    length, start = np.full(n, size), np.arange(n) * size
    grams = Grams(data, start[::-1], length, start, length, length)
    tracemalloc.start()
    try:
        assert np.array_equal(grams.bytes(), data)
        hashes = _hashes(data, start, length)
        assert len(set(hashes.tolist())) == 1
        assert tracemalloc.get_traced_memory()[1] < 8 * len(data)
    finally:
        tracemalloc.stop()
