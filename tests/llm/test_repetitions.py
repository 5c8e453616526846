"""Periodic runs against comparing every word with every later one."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tillkit.llm.repetitions import periodic_runs, run_digests


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, spans = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j - i + q >= 12:
                spans.setdefault((i, j + q), q)  # the smallest period comes first
            i = j + 1
    runs = sorted((start, q, end - start) for (start, end), q in spans.items())
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return n, [(s, length, q) for s, q, length in runs], " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts():
    rng = np.random.default_rng(7)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "é\x0bé " * 9, "x" + " ab cd" * 700, "a b c " * 5 + "a b d " * 5]
    for i in range(150):
        words = [f"w{k}" for k in rng.integers(0, int(rng.choice([2, 3, 30])), rng.integers(5, 300))]
        for _ in range(rng.integers(0, 4)):  # repeat a stretch, sometimes a repetitive one
            at, size = rng.integers(len(words)), rng.integers(1, 60)
            words[at:at + size] = (words[at:at + size] * int(rng.integers(2, 6)))[:rng.integers(size, 5 * size + 1)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts + texts[-30:]


@pytest.mark.parametrize("long_bytes, first_band", [(10**6, 1024), (0, 1), (200, 4)])
def test_runs_equal_comparing_all_words(spark, long_bytes, first_band):
    texts = _texts()
    ids = [None if i % 40 == 7 else i // 2 for i in range(len(texts))]  # null and repeated ids
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, runs string, period int")
    got = periodic_runs(docs, long_bytes, first_band).collect()
    line = lambda i, n, runs, text: (str(i), n, [tuple(r) for r in runs], text)
    assert sorted(line(*r) for r in got) == sorted(line(i, *_plain(t)) for i, t in zip(ids, texts))


def test_digests_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "b " + "a " * 14), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in run_digests(periodic_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {1: (15, 1, 1, 14, 1, 14000, sha("1,14,1\n"), sha("b a")), 2: (0, 0, None, None, None, None, sha(""), sha(""))}
    assert periodic_runs(docs.limit(0)).count() == 0
