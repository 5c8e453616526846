"""Statistics, secrets and packing equal plain versions of the same rules on random odd texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillkit.llm.packing import pack_documents
from tillkit.llm.quality import quality_rules
from tillkit.llm.secrets import BASE_RULES, scan_secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    # Made-up credentials and symbols between ordinary words.
    parts = ["one", "two", "é𝄞", "#*", "<a|b>", "\n", "\n\n", "\t", " ", "password=", "Secret", "\"", "'", ":", " = ",
             "api_key", "apikey: ", "Abc+/_.=-9", "deadbeef" * 4, "0f" * 17, "AKIA", "QWERTY123456", "AKIAQWERTY123456", "ſecret=12345678"]
    joined = [rng.choice(["", " ", " "]).join(rng.choice(parts, rng.integers(1, 90))) for _ in range(300)]
    return [None, "", " \n ", "a b c a b c", "x\ny\nx\n x", "same line\n" * 60, *joined, joined[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _statistics(text):
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_text_statistics(spark, docs, texts):
    labels = spark.createDataFrame([(i, i % 2) for i in range(6, 206)], "doc_id long, quality int")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
             for r in quality_rules(docs, labels).collect()}
    assert found == {i: _statistics(text or "") for i, text in enumerate(texts)}


def _secrets(text):
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets(docs, texts):
    kinds = {rule.kind for rule in BASE_RULES}
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings if f.kind in kinds] for r in scan_secrets(docs).collect()}
    assert found == {i: _secrets(text or "") for i, text in enumerate(texts)}


def test_packed_pieces_hold_the_tokens_of_their_texts(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(path), {}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 128):
            part = np.array(ids[start:start + 128], "<u4")
            pieces[i, start // 128] = (start, len(part), zlib.crc32(part.tobytes()))
    rows = pack_documents(docs, path, capacity=128).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == pieces and len(rows) == len(pieces)
