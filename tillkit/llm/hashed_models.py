"""Linear models over hashed text features, fitted in shards on labelled rows.

A document is a bag of instances (one for a document-level model, sentences for a
multiple-instance one) and an instance a bag of hashed features. An instance's logit is
the bias plus the sum, or the scaled mean, of its features' weights; a document is
positive when at least one instance is (noisy-or), which for one instance is plain
logistic regression. Shards of a bounded sample are fitted side by side and their weights
averaged, so no task holds the sample and only one weight vector per shard is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkit.llm.text_arrays import mix

DIMENSIONS = 1 << 18
SHARD_ROWS = 2500
SHARD_BYTES = 8_000_000


@dataclass
class Bags:
    """Features of a run of texts: ``features[i]`` belongs to instance ``instance[i]``."""

    features: np.ndarray
    instance: np.ndarray
    document: np.ndarray  # the document of each instance, ascending
    documents: int


def bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Feature numbers of hashes; the same text under another kind is another feature."""
    return (mix(hashes + np.uint64(kind)) >> np.uint64(64 - 18)).astype(np.int32)


def logits(bags: Bags, weights: np.ndarray, scale: float | None) -> np.ndarray:
    """Logit of each instance; the last weight is the bias, ``scale`` the factor of a mean."""
    n = len(bags.document)
    sums = np.bincount(bags.instance, weights[bags.features], minlength=n)
    if scale:
        sums *= scale / np.maximum(np.bincount(bags.instance, minlength=n), 1)
    return sums + weights[-1]


def noisy_or(bags: Bags, z: np.ndarray) -> np.ndarray:
    """Probability that at least one instance of each document is positive; 0 without any."""
    return -np.expm1(-np.bincount(bags.document, np.logaddexp(0, z), minlength=bags.documents))


def telling(parts: list[Bags], labels: np.ndarray, deviations: float = 4.0) -> list[Bags]:
    """Only features that positive documents hold far more often than chance would have it.

    Rare features could otherwise stand for single training documents.
    """
    total, among, done = np.zeros(DIMENSIONS, np.int64), np.zeros(DIMENSIONS, np.int64), 0
    for bags in parts:
        held = np.unique(bags.document[bags.instance].astype(np.int64) * DIMENSIONS + bags.features)
        feature, positive = held % DIMENSIONS, labels[done + held // DIMENSIONS] > 0
        total += np.bincount(feature, minlength=DIMENSIONS)
        among += np.bincount(feature[positive], minlength=DIMENSIONS)
        done += bags.documents
    expected = total * (labels > 0).mean()
    keep = (among >= 3) & (among - expected > deviations * np.sqrt(expected))
    return [Bags(bags.features[keep[bags.features]], bags.instance[keep[bags.features]], bags.document, bags.documents)
            for bags in parts]


def fit(parts: list[Bags], labels: np.ndarray, scale: float | None, steps: int = 80, rate: float = 0.1,
        decay: float = 1e-6) -> np.ndarray:
    """Weights that maximise the likelihood of the labels, by Adam over the whole shard.

    ``labels`` are those of all parts in order. Gradients are added up part by part.
    """
    if scale is None:
        parts = telling(parts, labels)
    weights = np.zeros(DIMENSIONS + 1, np.float32)
    positive = max(labels.mean(), 1e-3)
    weights[-1] = np.log(positive / (1 - min(positive, 0.999))) if scale else -4.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    ends = np.cumsum([bags.documents for bags in parts])
    own = [labels[end - bags.documents:end] for bags, end in zip(parts, ends)]
    shares = [scale / np.maximum(np.bincount(bags.instance, minlength=len(bags.document)), 1) if scale
              else np.ones(len(bags.document)) for bags in parts]
    for step in range(1, steps + 1):
        grad = np.zeros(DIMENSIONS + 1)
        for bags, y, share in zip(parts, own, shares):
            z = logits(bags, weights, scale)
            p = np.clip(noisy_or(bags, z), 1e-6, 1 - 1e-6)
            pull = np.where(y > 0, -(1 - p) / p, 1.0)[bags.document] / (1 + np.exp(-z)) / len(labels)
            grad[:-1] += np.bincount(bags.features, (pull * share)[bags.instance], minlength=DIMENSIONS)
            grad[-1] += pull.sum()
        grad = grad.astype(np.float32)
        grad[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad * grad
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of ``key``."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(most / total * (1 << 30)))


def fit_shards(rows: DataFrame, key: Column, bags_of: Callable[[pa.ChunkedArray], Iterator[Bags]],
               scale: float | None) -> np.ndarray:
    """Average weights of models fitted on the shards of ``rows`` (text, label 0 or 1).

    There is a shard for every :data:`SHARD_ROWS` rows or :data:`SHARD_BYTES` of text, so
    longer texts make more shards, not larger ones.
    """
    def one(table: pa.Table) -> pa.Table:
        parts = [Bags(part.features, part.instance.astype(np.int32), part.document.astype(np.int32), part.documents)
                 for part in bags_of(table["text"])]
        weights = fit(parts, table["label"].to_numpy().astype(float), scale)
        return pa.table({"rows": pa.array([len(table)], pa.int64()), "weights": pa.array([weights.tobytes()])})

    number, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(1, round(number / SHARD_ROWS), round(size / SHARD_BYTES))
    fitted = (rows.select("text", "label", F.pmod(F.xxhash64(F.lit("shard"), key), F.lit(shards)).alias("shard"))
              .groupBy("shard").applyInArrow(one, "rows long, weights binary").collect())
    if not fitted:
        return np.zeros(DIMENSIONS + 1, np.float32)
    return np.average([np.frombuffer(r["weights"], np.float32) for r in fitted], axis=0,
                      weights=[r["rows"] for r in fitted]).astype(np.float32)


def calibration(scored: DataFrame) -> tuple[float, float]:
    """Slope and offset that turn logits ``z`` into probabilities of ``label`` (Platt scaling).

    Works on counts by rounded logit, a table of bounded size.
    """
    counts = (scored.groupBy(F.round(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), "z")), 1).alias("z"), "label")
              .agg(F.count("*").alias("n")).collect())
    if len({r["label"] for r in counts}) < 2:
        return 1.0, 0.0
    z, y, n = (np.array([r[k] for r in counts], float) for k in ("z", "label", "n"))
    positives = (y * n).sum()
    target = np.where(y > 0, (positives + 1) / (positives + 2), 1 / (n.sum() - positives + 2))
    ab = np.array([1.0, 0.0])
    x = np.stack([z, np.ones_like(z)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        hessian = (x.T * (n * p * (1 - p))) @ x + 1e-6 * np.eye(2)
        ab -= np.clip(np.linalg.solve(hessian, x.T @ (n * (p - target))), -1, 1)
    return float(ab[0]), float(ab[1])
