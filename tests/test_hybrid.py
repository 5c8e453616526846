"""Hybrid recommender: SQL agreement, a hand-computed fixture, and exact top-n."""

from __future__ import annotations

import pytest

from tillkit.operators import hybrid


# Seven orders: ABC, ABC, AAB, CD, D, AD, D. A and B are food (10, 12), C and D drinks (4, 6).
BASKETS = ["ABC", "ABC", "AAB", "CD", "D", "AD", "D"]
PRICES = {"A": 10.0, "B": 12.0, "C": 4.0, "D": 6.0}


@pytest.fixture(scope="module")
def basket_fact(spark):
    rows = []
    for o, basket in enumerate(BASKETS):
        for i, item in enumerate(basket):
            rows.append((f"I{o}{i}", f"O{o}", f"P{item}", item, PRICES[item], item in "AB",
                         item in "CD"))
    return spark.createDataFrame(
        rows, "order_item_id string, order_id string, product_id string, product_name string, "
              "product_price double, is_food_item boolean, is_drink_item boolean")


@pytest.fixture(scope="module")
def model(basket_fact):
    return hybrid.fit_hybrid(basket_fact)


def test_popularity(model):
    got = {r.item: r.popularity for r in model.popularity.collect()}
    assert got == pytest.approx({"A": 1.0, "D": 0.5, "B": 0.0, "C": 0.0})


def test_itemset_counts(basket_fact):
    baskets = hybrid.order_baskets(hybrid.named_items(basket_fact))
    got = {"".join(r["items"]): r["count"] for r in hybrid.frequent_itemsets(baskets).collect()}
    assert got == {"A": 4, "B": 3, "C": 3, "D": 4, "AB": 3, "AC": 2, "AD": 1, "BC": 2, "CD": 1,
                   "ABC": 2}


def test_rules_keep_multi_item_consequents(model):
    rules = {("".join(r.antecedent), "".join(r.consequent)): r for r in model.rules.collect()}
    assert len(rules) == 12
    assert sum(1 for a, c in rules if len(c) == 2) == 3
    assert rules[("B", "AC")].confidence == pytest.approx(0.666667, abs=1e-6)
    assert rules[("B", "AC")].lift == pytest.approx(2.333333, abs=1e-6)


def test_cf_and_content_similarity(model):
    cf = {r.item_a + r.item_b: r.similarity for r in model.cf.collect()}
    assert cf == pytest.approx({"AB": 0.866025, "AC": 0.577350, "AD": 0.25, "BC": 0.666667,
                                "CD": 0.288675}, abs=1e-6)
    anchors = model.content.sparkSession.createDataFrame([("A",), ("B",), ("C",)], "anchor string")
    sim = {r.anchor + r.item: r.similarity
           for r in hybrid.item_content_similarity(model.content, anchors).collect()}
    expected = {"AB": 0.946100, "AC": -0.354787, "AD": -0.230769, "BC": -0.545455,
                "BD": -0.354787, "CD": 0.946100}
    for pair, value in expected.items():
        assert sim[pair] == pytest.approx(value, abs=1e-6)


def test_recommendations_for_the_four_request_kinds(spark, model):
    requests = spark.createDataFrame(
        [(1, "A", []), (2, None, ["B"]), (3, "D", ["B"]), (4, None, None), (5, "Nope", ["Z"])],
        "request_id bigint, viewed_item string, basket array<string>")
    got = {}
    for r in hybrid.hybrid_recommend(model, requests).collect():
        got.setdefault(r.request_id, []).append((r.item, round(r.score, 6)))
    assert got[1] == [("B", 0.630240), ("C", 0.124504), ("D", 0.080769)]
    assert got[2] == [("A", 0.433333), ("C", 0.266667), ("D", 0.05)]
    assert got[3] == [("C", 0.665967), ("A", 0.464103)]
    assert got[4] == [("A", 0.1), ("D", 0.05), ("B", 0.0), ("C", 0.0)]
    assert got[5] == got[4]
