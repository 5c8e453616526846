"""Ranker and embedding operators: exact metrics, sampling laws and planted signals."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tillkit.operators import  pairs


def test_dense_index_is_sorted_and_gapless(spark):
    values = ["b", "a", "Zed", "é", "a", None, "c", "b"]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    got = {r.v: r.idx for r in pairs.dense_index(df, "v", partitions=3).collect()}
    expected = sorted({v for v in values if v is not None}, key=lambda s: s.encode("utf-8"))
    assert [k for k, _ in sorted(got.items(), key=lambda kv: kv[1])] == expected
    assert sorted(got.values()) == list(range(len(expected)))


def _positives(spark):
    # Four products; o_all holds all of them, o_three all but one, o_one a single product.
    rows = [("o_all", p) for p in "ABCD"] + [("o_three", p) for p in "ABC"] + [("o_one", "A")] \
        + [("o_one", "A")]
    return spark.createDataFrame(rows, "order_id string, product_id string")
