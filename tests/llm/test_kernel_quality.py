"""Quality from text statistics: held-out accuracy on made-up texts, and the calibration by itself."""

from __future__ import annotations

import numpy as np

from tillkit.llm.kernel_quality import isotonic_knots, kernel_quality_scores


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(4)
    prose = lambda: ". ".join(" ".join(f"w{k}" for k in rng.integers(0, 500, 9)) for _ in range(rng.integers(2, 15)))
    kinds = [prose, lambda: prose().replace(" ", "## "), lambda: "Buy now! " * int(rng.integers(5, 80)), lambda: prose().upper()]
    texts = [None, "", "a"] + [kinds[0 if i % 2 else 1 + i % 3]() for i in range(1500)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, (i - 3) % 2) for i in range(3, 1000)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in kernel_quality_scores(docs, labels).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    held = range(1000, len(texts))
    assert np.mean([(scores[i] >= 0.5) == bool((i - 3) % 2) for i in held]) > 0.97


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in kernel_quality_scores(docs, labels).collect()] == [0.5] * 3
    assert kernel_quality_scores(docs.limit(0), labels).count() == 0
    one = kernel_quality_scores(docs, spark.createDataFrame([(1, 1)], labels.schema)).collect()
    assert len(one) == 3 and all(0 <= r.score <= 1 for r in one)


def test_isotonic_fit_is_the_closest_rising_one():
    rng = np.random.default_rng(2)
    score, n = np.arange(8.0), rng.integers(1, 5, 8).astype(float)
    for _ in range(20):
        label = rng.integers(0, 5, 8) / 4
        knots, share = isotonic_knots(score, label, n)
        assert (np.diff(knots) > 0).all() and (np.diff(share) > 0).all()
        # The closest rising values are the max-min averages of neighbouring labels.
        average = lambda i, j: (label[i:j + 1] * n[i:j + 1]).sum() / n[i:j + 1].sum()
        best = [max(min(average(i, j) for j in range(k, 8)) for i in range(k + 1)) for k in range(8)]
        assert np.allclose(sorted(set(np.round(best, 9))), share)
