"""Document operators on small made-up rows, against plain versions of the same rules."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from tillkit.llm.mixing import cycled_weights, mix_sources
from tillkit.llm.ngram_join import ngram_join
from tillkit.llm.packing import WordIds, pack_documents, packing_plan
from tillkit.llm.quality import quality_rules
from tillkit.llm.secrets import RULES, redact, scan_secrets
from tillkit.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, source string, size string"  # size: an extra column of a used name


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, ["a", None, "b"][i % 3], "x") for i, t in enumerate(texts)], SCHEMA)


def _texts(n=60, seed=1):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", "  \n ", "one", "one", "ONE", "two words", "é è x", "long " * 5000]
    for _ in range(n):
        words = list(rng.choice(vocabulary, rng.integers(5, 120)))
        texts.append(" ".join(words))
        for _ in range(rng.integers(0, 4)):  # near copies with one word changed
            words = list(words)
            words[rng.integers(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 60)])
def test_ngram_join_equals_all_pairs(spark, n, percent):
    texts = _texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("ONE", "one"))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join(_docs(spark, texts), n, percent).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_secrets_are_found_once_per_version_and_redacted(spark, tmp_path):
    # Made-up credentials.
    texts = [None, "", 'é password="abcdefgh1" x', 'é password="abcdefgh1" x', "token: short", "AKIA" + "Q" * 12,
             "0123456789abcdef" * 2 + " secret=" + "z" * 9]
    docs, ledger = _docs(spark, texts), str(tmp_path / "ledger")
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in scan_secrets(docs, ledger).collect()}
    assert found == {0: [], 1: [], 2: [("assign", 2, 21)], 3: [("assign", 2, 21)], 4: [], 5: [("access", 0, 16)],
                     6: [("hex", 0, 32), ("assign", 33, 49)]}
    rows = spark.read.parquet(ledger).count()
    again = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in scan_secrets(docs, ledger).collect()}
    assert again == found and spark.read.parquet(ledger).count() == rows  # nothing is scanned twice
    both = docs.join(scan_secrets(docs, ledger, RULES).select("doc_id", "findings"), "doc_id")
    clean = {r[0]: r[1] for r in both.select("doc_id", redact(both["text"], both["findings"])).collect()}
    assert clean[2] == 'é [secret]" x' and clean[6] == "[secret] [secret]" and clean[4] == "token: short"


def test_private_keys_are_redacted_whole(spark):
    # Made-up keys.
    line = "MIIEvQ+/" * 8
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = [f"a\n{begin}\n{headers}{line}\n{line}\nabc=\n{end}\nb", f"a {begin}\n{headers}{line}\n{line}\nabc=\nand more b",
             f'a "{begin}\\n{line}\\nabc=\\n{end}\\n" b', f"a {begin} {line} {line} and b", f"a {begin} starts a key",
             f"a {begin}\n" + f"{line}\n" * 5000 + f"{end} b", f"{begin}\n{line}\n{end}\nb\n{begin}\n{line}\n{end}"]
    docs = _docs(spark, texts)
    both = docs.join(scan_secrets(docs).select("doc_id", "findings"), "doc_id")
    clean = {r[0]: r[1] for r in both.select("doc_id", redact(both["text"], both["findings"])).collect()}
    assert clean == {0: "a\n[secret]\nb", 1: "a [secret]\nand more b", 2: 'a "[secret]\\n" b', 3: "a [secret] and b",
                     4: "a [secret] starts a key", 5: "a [secret] b", 6: "[secret]\nb\n[secret]"}


def test_mix_meets_targets(spark):
    docs = _docs(spark, [None, ""] + ["w " * (1 + i % 7) for i in range(3000)])
    rows = mix_sources(docs, cycled_weights(docs)).collect()
    assert len(rows) == 3002 and all(r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(total * weight / 6)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7


def test_packing_is_gapless_and_tight(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(_docs(spark, _texts()), path, capacity=64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 64 + 1


def test_plan_prefers_exact_complements():
    counts = np.zeros(11, np.int64)
    counts[[7, 3, 6, 2, 5]] = [2, 2, 1, 2, 1]
    plan = packing_plan(counts)
    assert sum(times for _, times in plan) == 4  # 7+3, 7+3, 6+2+2 and 5


def test_a_small_word_cache_gives_the_same_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    small, large = WordIds(path, 3), WordIds(path)
    for text in (b"one two three four five", b"five six one", b"seven eight nine ten one two"):
        data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
        assert list(small.encode(data, offsets)) == list(large.encode(data, offsets))
    assert len(small.known) < len(large.known)


def test_labels_teach_quality_and_toxicity(spark):
    rng = np.random.default_rng(3)
    plain = lambda: " ".join(f"w{k}." if k % 9 == 0 else f"w{k}" for k in rng.integers(0, 300, 70))
    texts = [None, ""] + [plain() + (" You utter nitwit." if i % 4 == 0 else "") if i % 3 else
                          plain().replace(" ", "### ") for i in range(900)]
    docs = _docs(spark, texts)
    label = lambda i: (i, int((i - 2) % 3 != 0), int((i - 2) % 4 == 0 and (i - 2) % 3 != 0))
    labels = spark.createDataFrame([label(i) for i in range(2, 602)], "doc_id long, quality int, toxic int")
    rated = {r.doc_id: r for r in quality_rules(docs, labels).collect()}
    toxic = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert rated[0].base_failed and rated[1].n_words == 0 and len(rated) == len(toxic) == len(texts)
    held = range(602, 902)
    assert np.mean([rated[i].kept == bool(label(i)[1]) for i in held]) > 0.95
    assert np.mean([(toxic[i].score >= 0.7) == bool(label(i)[2]) for i in held]) > 0.95
    hit = next(toxic[i] for i in held if label(i)[2])
    assert any("nitwit" in texts[hit.doc_id][s.start:s.end] for s in hit.offending)


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    assert ngram_join(docs).count() == scan_secrets(docs).count() == 0
    assert mix_sources(docs, cycled_weights(docs)).count() == 0
    assert pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules(docs, labels).count() == toxicity_scores(docs, labels).count() == 0
