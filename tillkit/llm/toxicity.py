"""Toxicity by multiple-instance learning: sentence scores trained from document labels.

A document is toxic when at least one of its sentences is. Sentence probabilities combine
by noisy-or, so labels of whole documents are enough to learn which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkit.llm.hashed_models import Bags, bounded_sample, bucket, calibration, fit_shards, logits, noisy_or
from tillkit.llm.text_arrays import byte_codes, split_words

SENTENCE_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))
SENTENCE_WORDS = 30  # a longer sentence counts as several
SAMPLE_ROWS = 16_000
THRESHOLD = 0.7


def _features(words) -> tuple[Bags, np.ndarray]:
    """Words and runs of four bytes within words, by sentence; and each sentence's first word."""
    n = len(words.hashes)
    if not n:
        return Bags(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), len(words)), np.zeros(0, int)
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    ends = np.concatenate(([0], np.cumsum(SENTENCE_ENDS[words.data])))[words.start]
    new = np.concatenate(([True], (np.diff(text) != 0) | (np.diff(ends) != 0)))
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    new |= (np.arange(n) - first) % SENTENCE_WORDS == 0
    sentence = np.cumsum(new) - 1
    codes = byte_codes(True, letters=True)[words.data]
    size = words.end - words.start
    word = np.repeat(np.arange(n), np.maximum(size - 3, 0))
    run_starts = np.concatenate(([0], np.cumsum(np.maximum(size - 3, 0))))[:-1]
    at = words.start[word] + np.arange(len(word)) - run_starts[word]
    runs = np.zeros(len(at), np.uint64)
    for k in range(4):
        runs += codes[at + k] * np.uint64(2 * 31**k + 1)
    opening = (at == words.start[word]).astype(np.uint64)  # the run that begins a word is its own feature
    features = np.concatenate([bucket(words.hashes, 1), bucket(runs + opening, 3)])
    return Bags(features, np.concatenate([sentence, sentence[word]]), text[new], len(words)), np.flatnonzero(new)


def _bags(column) -> Iterator[Bags]:
    for words in split_words(column, fold_case=True, letters=True):
        yield _features(words)[0]


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-12, 1 - 1e-12)
    return np.log(p / (1 - p))


def _logits(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [noisy_or(bags, logits(bags, weights, None)) for bags in _bags(batch["text"])]
            z = _logit(np.concatenate(scores)) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(z)], ["label", "z"])
    return run


def _scores(weights: np.ndarray, slope: float, offset: float, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], fold_case=True, letters=True):
                bags, first = _features(words)
                z = logits(bags, weights, None)
                score = 1 / (1 + np.exp(-slope * _logit(noisy_or(bags, z)) - offset))
                chance = 1 / (1 + np.exp(-np.clip(slope * z + offset, -500, 500)))
                hit = np.flatnonzero(chance >= threshold)
                points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
                last = np.append(first[1:], len(words.hashes)) - 1
                start = words.text_start[bags.document[hit]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(points[words.start[first[hit]]] - points[start]),
                     pa.array(points[words.end[last[hit]]] - points[start]), pa.array(chance[hit])],
                    ["start", "end", "score"])
                bounds = np.searchsorted(bags.document[hit], np.arange(len(words) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(words.first_row, len(words)), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(bounds), spans)], ["doc_id", "score", "offending"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                    threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, ``score`` and ``offending`` sentences (code point spans and scores) for each row.

    ``labels`` holds the doc_id and toxic (1 or 0) of the rows to learn from, of which about
    ``sample_rows`` are used at most. Null and empty texts have no sentence
    and the lowest score.
    """
    chosen = bounded_sample(labels.where("toxic is not null and doc_id is not null"), F.col("doc_id"), sample_rows)
    rows = docs.select("doc_id", "text").join(
        chosen.select("doc_id", F.col("toxic").cast("int").alias("label")).hint("shuffle_hash"), "doc_id")
    weights = fit_shards(rows, F.col("doc_id"), _bags, None)
    slope, offset = calibration(rows.select("label", "text").mapInArrow(_logits(weights), "label int, z double"))
    return docs.select("doc_id", "text").mapInArrow(
        _scores(weights, slope, offset, threshold),
        "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>")
