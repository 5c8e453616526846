"""Each stage of the corpus pipeline on small made-up documents with missing and repeated ids."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def _prose(rng, words=80):
    return " ".join(f"w{k}" for k in rng.integers(0, 2000, words))


def test_every_secret_is_marked(spark):
    # Made-up credentials.
    rows = [(None, "password=abcdefgh1 x"), (1, "one secret=abcdefgh2 y"), (1, "z"), (1, "longer text, token: abcdefgh3"), (2, None)]
    got = STAGES["secrets"](spark, _docs(spark, rows), "").collect()
    assert sorted((str(r.doc_id), str(r.text), r.n_chars) for r in got) == [
        ("1", "longer text, [secret]", 21), ("1", "one [secret] y", 14), ("1", "z", 1), ("2", "None", 0), ("None", "[secret] x", 10)]


@pytest.mark.parametrize("ids", [list(range(8)), [None, None, 1, 1, 1, 2, 3, 3]])
def test_one_row_of_each_group_stays(spark, ids):
    rng = np.random.default_rng(1)
    a, b, c = _prose(rng), _prose(rng), _prose(rng)
    rows = list(zip(ids, [a, a + " more", a, b, c, b + " more", None, None]))
    got = [r.text for r in STAGES["near copies"](spark, _docs(spark, rows), "").collect()]
    assert len(got) == 5 and got.count(None) == 2
    assert sum(t.startswith(a) for t in got if t) == sum(t.startswith(b) for t in got if t) == got.count(c) == 1


def test_bad_texts_go_and_the_rest_is_mixed_and_packed(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, _prose(rng) if i % 3 else _prose(rng).replace(" ", "### ")) for i in range(600)] + [(600, None), (None, "short")]
    docs = _docs(spark, rows)
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    good = STAGES["quality rules"](spark, docs, str(tmp_path))
    assert good.columns == docs.columns
    kept = {r.doc_id for r in good.collect()}
    assert len(kept ^ {i for i in range(600) if i % 3}) < 12
    mixed = STAGES["source mix"](spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.select("doc_id").collect()} >= kept
    packed = STAGES["packing"](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {i for i, _ in rows}
