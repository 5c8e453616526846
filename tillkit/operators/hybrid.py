"""Hybrid product recommender: popularity, co-purchase, association rules and content.

An item is a product name as stored (exact: case, spaces, Unicode). ``n(X)`` is the
number of orders whose basket holds every item of X and ``N`` the number of orders
with at least one named item.

Fitting produces four small tables (popularity, item-item cosine, rules, content
features), each bounded by the catalog or by the support floor, never by the
number of orders. Scoring joins them to a table of requests in one job:

* co-purchase pairs are formed inside each order's *distinct* item set, so an
  order's pair count is bounded by the catalog however many units it holds, and
  pair counts are aggregated map-side before their shuffle;
* frequent itemsets come from MLlib's distributed FP-growth; rules are derived from
  the itemsets (every antecedent/consequent split, multi-item consequents too);
* top-n recommendations are exact without scoring every (request, item): see
  :func:`hybrid_recommend`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from tillkit.operators.pairs import pair_with_bounded
from tillkit.sources.storage import stored_once

DEFAULT_WEIGHTS = {"cf": 0.4, "content": 0.3, "rules": 0.2, "pop": 0.1}
MIN_SUPPORT = 0.005
MIN_LIFT = 1.0
SCORE_DECIMALS = 6


def _scalars(df: DataFrame, *exprs: Column) -> tuple:
    row = df.agg(*exprs).first()
    return tuple(row)


def min_max_scaled(col: str, lo, hi) -> Column:
    """``(x - lo) / (hi - lo)``, and 0 when every value is equal."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (F.col(col).cast(DoubleType()) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def named_items(item_fact: DataFrame, item_col: str = "product_name") -> DataFrame:
    """``(order_id, item, product_id, ...)`` item-fact rows that have a name (repeats kept)."""
    return item_fact.where(F.col(item_col).isNotNull()).withColumnRenamed(item_col, "item")


def item_popularity(named: DataFrame) -> DataFrame:
    """Sales rows per item, min-max scaled to 0..1."""
    sales = named.groupBy("item").agg(F.count(F.lit(1)).cast(LongType()).alias("sales"))
    lo, hi = _scalars(sales, F.min("sales"), F.max("sales"))
    return sales.withColumn("popularity", min_max_scaled("sales", lo, hi))


def order_baskets(named: DataFrame) -> DataFrame:
    """The sorted set of distinct items in each order (sets are merged map-side)."""
    return named.groupBy("order_id").agg(F.sort_array(F.collect_set("item")).alias("items")) \
        .withColumn("n_items", F.size("items").cast(IntegerType()))


def item_order_counts(baskets: DataFrame) -> DataFrame:
    """``n({a})`` per item."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item") \
        .agg(F.count(F.lit(1)).alias("n"))


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """``(item_a, item_b)`` for every pair a < b inside each basket."""
    pos = baskets.select("items", F.posexplode("items").alias("_i", "item_a"))
    return pos.select("item_a", F.explode(
        F.slice("items", F.col("_i") + 2, F.size("items") - F.col("_i") - 1)).alias("item_b"))


def item_cf_similarity(baskets: DataFrame) -> DataFrame:
    """Item-item cosine ``n(a,b) / sqrt(n(a) n(b))`` for pairs bought together."""
    counts = item_order_counts(baskets)
    pairs = basket_pairs(baskets).groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).cast(LongType()).alias("n_ab"))
    na = counts.select(F.col("item").alias("item_a"), F.col("n").alias("_na"))
    nb = counts.select(F.col("item").alias("item_b"), F.col("n").alias("_nb"))
    return pairs.join(na, "item_a").join(nb, "item_b").select(
        "item_a", "item_b", "n_ab",
        (F.col("n_ab") / F.sqrt(F.col("_na").cast(DoubleType()) * F.col("_nb"))).alias("similarity"))


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT,
                      n_orders: int | None = None) -> DataFrame:
    """Every item set X with ``n(X) / N >= min_support``, from distributed FP-growth."""
    n = n_orders if n_orders is not None else baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame(
            [], "items array<string>, size int, count bigint, support double")
    # Mine a hair below the floor, then apply the floor exactly on the counts.
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9),
                     minConfidence=1.0).fit(baskets.select("items"))
    sets = model.freqItemsets.select(F.sort_array("items").alias("items"),
                                     F.col("freq").cast(LongType()).alias("count"))
    return sets.select("items", F.size("items").cast(IntegerType()).alias("size"), "count",
                       (F.col("count") / F.lit(float(n))).alias("support")) \
        .where(F.col("support") >= F.lit(min_support))


def _split(keep: int) -> Column:
    """The items whose bit in ``_mask`` equals ``keep``."""
    return F.expr(f"filter(items, (x, i) -> (shiftright(_mask, i) & 1) = {keep})")


def association_rules(itemsets: DataFrame, n_orders: int, min_lift: float = MIN_LIFT) -> DataFrame:
    """Every split X -> Y of each frequent set of two or more items, with lift >= ``min_lift``.

    The lift test is exact integer arithmetic: ``n(XY) * N >= min_lift * n(X) * n(Y)``.
    """
    multi = itemsets.where(F.col("size") >= 2).select("items", F.col("count").alias("n_xy"), "size")
    masks = multi.withColumn("_mask", F.explode(F.sequence(
        F.lit(1).cast(LongType()), F.expr("shiftleft(CAST(1 AS BIGINT), size) - 2"))))
    splits = masks.select(_split(1).alias("antecedent"), _split(0).alias("consequent"), "n_xy")
    counts = itemsets.select("items", "count")
    joined = (splits.join(counts.withColumnRenamed("items", "antecedent")
                          .withColumnRenamed("count", "n_x"), "antecedent")
              .join(counts.withColumnRenamed("items", "consequent")
                    .withColumnRenamed("count", "n_y"), "consequent"))
    big = DecimalType(38, 0)
    n = F.lit(n_orders).cast(big)
    if min_lift == 1.0:
        keep = F.col("n_xy").cast(big) * n >= F.col("n_x").cast(big) * F.col("n_y").cast(big)
    else:
        keep = (F.col("n_xy") * F.lit(float(n_orders))
                >= F.lit(min_lift) * F.col("n_x") * F.col("n_y"))
    rules = joined.where(keep).select(
        "antecedent", "consequent",
        (F.col("n_xy") / F.lit(float(n_orders))).alias("support"),
        (F.col("n_xy") / F.col("n_x").cast(DoubleType())).alias("confidence"),
        (F.col("n_xy") / F.col("n_x").cast(DoubleType()) * F.lit(float(n_orders))
         / F.col("n_y")).alias("lift"))
    rules = stored_once(rules)
    lo, hi = _scalars(rules, F.min("lift"), F.max("lift"))
    return rules.withColumn("lift_norm", min_max_scaled("lift", lo, hi))


def mined_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT,
                min_lift: float = MIN_LIFT) -> DataFrame:
    """Association rules of stored ``baskets``; itemsets are mined once and stored."""
    n_orders = baskets.count()
    itemsets = stored_once(frequent_itemsets(baskets, min_support, n_orders))
    return association_rules(itemsets, n_orders, min_lift)


def item_content_features(named: DataFrame) -> DataFrame:
    """``(item, price_z, is_food, is_drink)`` from each item's row with the smallest product_id."""
    attrs = named.groupBy("item").agg(F.min_by(
        F.struct(F.col("product_price").cast(DoubleType()).alias("price"),
                 F.col("is_food_item").alias("food"), F.col("is_drink_item").alias("drink")),
        F.col("product_id")).alias("a")).select("item", "a.*")
    mean, sd = _scalars(attrs, F.avg("price"), F.stddev_samp("price"))
    usable = sd is not None and sd == sd and sd != 0
    z = ((F.col("price") - F.lit(mean)) / F.lit(sd)) if usable else F.lit(0.0)
    return attrs.select("item", F.coalesce(z, F.lit(0.0)).alias("price_z"),
                        _flag("food").alias("is_food"), _flag("drink").alias("is_drink"))


def _flag(col: str) -> Column:
    """1.0 when the flag is true, else 0.0 (NULL included)."""
    return F.when(F.col(col), 1.0).otherwise(0.0)


def _cosine3(a: str, b: str) -> Column:
    cols = ("price_z", "is_food", "is_drink")
    dot = sum((F.col(f"{a}{c}") * F.col(f"{b}{c}") for c in cols), F.lit(0.0))
    na = F.sqrt(sum((F.col(f"{a}{c}") * F.col(f"{a}{c}") for c in cols), F.lit(0.0)))
    nb = F.sqrt(sum((F.col(f"{b}{c}") * F.col(f"{b}{c}") for c in cols), F.lit(0.0)))
    return F.coalesce(F.try_divide(dot, na * nb), F.lit(0.0))


def item_content_similarity(features: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(anchor, item, similarity)``: each anchor against every other item."""
    left = anchors.select(F.col("anchor")).distinct().join(
        features.select(F.col("item").alias("anchor"),
                        *[F.col(c).alias(f"a_{c}") for c in ("price_z", "is_food", "is_drink")]),
        "anchor")
    right = features.select("item", *[F.col(c).alias(f"b_{c}")
                                      for c in ("price_z", "is_food", "is_drink")])
    paired = pair_with_bounded(left, right).where(F.col("anchor") != F.col("item"))
    return paired.select("anchor", "item", _cosine3("a_", "b_").alias("similarity"))


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Baskets without NULLs or repeats (NULL basket = empty); other columns unchanged."""
    basket = F.array_distinct(F.filter(F.coalesce("basket", F.array().cast("array<string>")),
                                       lambda x: x.isNotNull()))
    return requests.withColumn("basket", basket)


def basket_rule_scores(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Summed confidence of fired rules, per (request, consequent item not in the basket).

    Requests meet rules by an equi-join on the rule's first antecedent item; the rest of
    the antecedent is then checked against the basket.
    """
    reqs = requests.select("request_id", "basket")
    held = reqs.select("request_id", "basket", F.explode("basket").alias("_first"))
    keyed = rules.select(F.element_at("antecedent", 1).alias("_first"), "antecedent",
                         "consequent", "confidence")
    fired = held.join(keyed, "_first").where(
        F.forall("antecedent", lambda x: F.array_contains(F.col("basket"), x)))
    items = fired.select("request_id", "basket", "confidence",
                         F.explode("consequent").alias("item")) \
        .where(~F.array_contains(F.col("basket"), F.col("item")))
    return items.groupBy("request_id", "item").agg(F.sum("confidence").alias("rule_score")) \
        .where(F.col("rule_score") > 0)


@dataclass
class HybridModel:
    popularity: DataFrame   # item, sales, popularity
    cf: DataFrame           # item_a, item_b, n_ab, similarity
    rules: DataFrame        # antecedent, consequent, support, confidence, lift, lift_norm
    content: DataFrame      # item, price_z, is_food, is_drink


def fit_hybrid(item_fact: DataFrame, min_support: float = MIN_SUPPORT,
               min_lift: float = MIN_LIFT) -> HybridModel:
    """Fit the four model tables; item rows, baskets, itemsets and rules are each computed once."""
    named = stored_once(named_items(item_fact).select(
        "order_id", "item", "product_id", "product_price", "is_food_item", "is_drink_item"))
    baskets = stored_once(order_baskets(named))
    return HybridModel(item_popularity(named), stored_once(item_cf_similarity(baskets)),
                       mined_rules(baskets, min_support, min_lift), item_content_features(named))


def _weights(weights: dict | None) -> dict:
    return {**DEFAULT_WEIGHTS, **(weights or {})}


def _request_frame(model: HybridModel, requests: DataFrame) -> DataFrame:
    """Normalised requests with ``anchor``: the viewed item when it is a known item."""
    known = model.popularity.select(F.col("item").alias("viewed_item"), F.lit(True).alias("_k"))
    reqs = normalize_requests(requests).join(known, "viewed_item", "left")
    return reqs.withColumn("anchor", F.when(F.col("_k"), F.col("viewed_item"))).drop("_k")


def anchor_scores(model: HybridModel, anchors: DataFrame, weights: dict | None = None) -> DataFrame:
    """``(anchor, item, base, sales)``: the request-independent part of the score.

    ``base = w_cf * cf + w_content * content + w_pop * popularity`` for every item
    other than the anchor; a NULL anchor (no usable viewed item) gives popularity only.
    Its size is (anchors + 1) x items, bounded by the catalog.
    """
    w = _weights(weights)
    a = anchors.select("anchor").where(F.col("anchor").isNotNull()).distinct()
    sim = item_content_similarity(model.content, a)
    cf_dir = model.cf.select(F.col("item_a").alias("anchor"), F.col("item_b").alias("item"),
                             "similarity").unionByName(
        model.cf.select(F.col("item_b").alias("anchor"), F.col("item_a").alias("item"),
                        "similarity"))
    items = model.popularity.select("item", "sales", "popularity")
    grid = pair_with_bounded(a, items).where(F.col("anchor") != F.col("item"))
    with_anchor = (grid.join(cf_dir.withColumnRenamed("similarity", "_cf"), ["anchor", "item"], "left")
                   .join(sim.withColumnRenamed("similarity", "_ct"), ["anchor", "item"], "left"))
    scored = with_anchor.select(
        "anchor", "item", "sales",
        (F.lit(w["cf"]) * F.coalesce("_cf", F.lit(0.0))
         + F.lit(w["content"]) * F.coalesce("_ct", F.lit(0.0))
         + F.lit(w["pop"]) * F.col("popularity")).alias("base"))
    cold = items.select(F.lit(None).cast("string").alias("anchor"), "item", "sales",
                        (F.lit(w["pop"]) * F.col("popularity")).alias("base"))
    return scored.unionByName(cold)


def _join_base(rows: DataFrame, base: DataFrame) -> DataFrame:
    """Attach ``base`` and ``sales`` by (anchor, item), a NULL anchor matching the cold-start rows."""
    b = base.select(F.col("anchor").alias("_ba"), F.col("item").alias("_bi"), "base", "sales")
    return rows.join(b, F.col("anchor").eqNullSafe(F.col("_ba")) & (F.col("item") == F.col("_bi"))) \
        .drop("_ba", "_bi")


def hybrid_scores(model: HybridModel, requests: DataFrame, weights: dict | None = None) -> DataFrame:
    """``(request_id, item, score)`` for every item except the viewed item and the basket."""
    w = _weights(weights)
    reqs = _request_frame(model, requests)
    base = anchor_scores(model, reqs, weights)
    rule = basket_rule_scores(model.rules, reqs)
    items = model.popularity.select("item")
    grid = pair_with_bounded(reqs.select("request_id", "viewed_item", "basket", "anchor"), items)
    kept = grid.where((F.col("viewed_item").isNull() | (F.col("item") != F.col("viewed_item")))
                      & ~F.array_contains("basket", F.col("item")))
    joined = _join_base(kept, base).select("request_id", "item", "base")
    return joined.join(rule, ["request_id", "item"], "left").select(
        "request_id", "item",
        (F.col("base") + F.lit(w["rules"]) * F.coalesce("rule_score", F.lit(0.0))).alias("score"))


def hybrid_recommend(model: HybridModel, requests: DataFrame, top_n: int = 5,
                     weights: dict | None = None) -> DataFrame:
    """The best ``top_n`` items per request: ``(request_id, rank, item, score)``.

    Order: score rounded to 6 places descending, then sales descending, then item.
    Exact without scoring every item: rule scores only add to ``base``, so an item
    outside a request's top ``top_n + excluded`` by base, and without a rule score,
    can never overtake the items ahead of it. Candidates are those top items (an
    equi-join on ``(anchor, rank)``) plus the items the basket's rules reach.
    """
    w = _weights(weights)
    reqs = _request_frame(model, requests).withColumn(
        "_k", F.lit(top_n) + F.size("basket") + F.when(F.col("anchor").isNotNull(), 1).otherwise(0))
    # Read twice below (ranking and final scores); bounded by (anchors + 1) x items.
    base = stored_once(anchor_scores(model, reqs, weights))
    order = [F.round("base", SCORE_DECIMALS).desc(), F.col("sales").desc(), F.col("item").asc()]
    ranked = base.withColumn("_r", F.row_number().over(
        Window.partitionBy("anchor").orderBy(*order)))
    wanted = reqs.select("request_id", "anchor", F.explode(F.sequence(F.lit(1), F.col("_k")))
                         .alias("_r"))
    keyed = ranked.select(F.col("anchor").alias("_ba"), F.col("_r").alias("_br"), "item")
    top = wanted.join(keyed, F.col("anchor").eqNullSafe(F.col("_ba")) & (F.col("_r") == F.col("_br"))) \
        .select("request_id", "item")
    rule = basket_rule_scores(model.rules, reqs)
    cands = top.unionByName(rule.select("request_id", "item")).distinct()
    info = cands.join(reqs.select("request_id", "viewed_item", "basket", "anchor"), "request_id")
    info = info.where((F.col("viewed_item").isNull() | (F.col("item") != F.col("viewed_item")))
                      & ~F.array_contains("basket", F.col("item")))
    scored = _join_base(info, base).select("request_id", "item", "base", "sales") \
        .join(rule, ["request_id", "item"], "left") \
        .withColumn("score", F.col("base") + F.lit(w["rules"]) * F.coalesce("rule_score", F.lit(0.0)))
    final = [F.round("score", SCORE_DECIMALS).desc(), F.col("sales").desc(), F.col("item").asc()]
    ranked_final = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("request_id").orderBy(*final)))
    return ranked_final.where(F.col("rank") <= top_n).select(
        "request_id", F.col("rank").cast(IntegerType()), "item", "score")
