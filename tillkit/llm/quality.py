"""Quality rules: text statistics with fixed limits, then a learned and calibrated score.

The learned part is logistic regression over hashed word and character n-grams, fitted on
rows labelled good or bad and calibrated on labelled rows it did not see. Texts are scored
in Arrow batches; a text stays when its probability of being good reaches a fixed limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkit.llm.hashed_models import Bags, bounded_sample, bucket, calibration, fit_shards, logits
from tillkit.llm.text_arrays import byte_codes, ngram_hashes, split_words

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.3
SAMPLE_ROWS = 12_000
SCALE = 30.0

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _features(words) -> Bags:
    """Single words, word pairs and runs of four bytes of each text, case and symbols included."""
    counts = np.diff(words.bounds)
    pairs, pair_bounds = ngram_hashes(words, 2)
    codes = byte_codes(False)[words.data]
    runs = np.zeros(max(len(codes) - 3, 0), np.uint64)
    for k in range(4):
        runs += codes[k:k + len(runs)] * np.uint64(2 * 31**k + 1)
    where = np.searchsorted(words.text_start, np.arange(len(runs)), "right") - 1
    inside = where == np.searchsorted(words.text_start, np.arange(3, len(runs) + 3), "right") - 1
    texts = np.arange(len(words))
    return Bags(np.concatenate([bucket(words.hashes, 1), bucket(pairs, 2), bucket(runs[inside], 3)]),
                np.concatenate([np.repeat(texts, counts), np.repeat(texts, np.diff(pair_bounds)), where[inside]]),
                texts, len(words))


def _bags(column) -> Iterator[Bags]:
    for words in split_words(column):
        yield _features(words)


def _statistics(words) -> np.ndarray:
    """The five counts of :data:`STATISTICS` for each text."""
    data, starts = words.data, words.text_start
    ahead = lambda flags: np.concatenate(([0], np.cumsum(flags)))[starts]
    solid = (byte_codes(False)[data] != 0) & ((data & 0xC0) != 0x80)
    out = np.zeros((len(words), 5), np.int64)
    out[:, 0] = np.diff(words.bounds)
    out[:, 1] = np.diff(ahead(solid))
    out[:, 2] = np.diff(ahead(SYMBOLS[data]))
    grams, bounds = ngram_hashes(words, 3)
    for i in range(len(words)):
        lines = [line for line in data[starts[i]:starts[i + 1]].tobytes().split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
        out[i, 3] = len(lines) - len(set(lines))
        own = grams[bounds[i]:bounds[i + 1]]
        if len(own):
            _, which, times = np.unique(own, return_inverse=True, return_counts=True)
            if len(times) < len(own):
                again = np.flatnonzero(times[which] > 1)
                covered = np.zeros(len(own) + 2, bool)
                for k in range(3):
                    covered[again + k] = True
                out[i, 4] = covered.sum()
    return out


def _scores(weights: np.ndarray, slope: float, offset: float, statistics: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [n for n in batch.schema.names if n != "text"]
            for words in split_words(batch["text"]):
                z = slope * logits(_features(words), weights, SCALE) + offset
                rows = [batch[n].slice(words.first_row, len(words)) for n in others]
                counts = list(_statistics(words).T) if statistics else []
                yield pa.RecordBatch.from_arrays(rows + [pa.array(np.ascontiguousarray(c)) for c in counts] + [pa.array(z)],
                                                 [str(k) for k in range(len(rows) + len(counts) + 1)])
    return run


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """(weights, slope, offset) fitted on at most about ``sample_rows`` rows of ``labels``.

    ``labels`` holds doc_id and quality (1 good, 0 bad; null rows are left out). Four
    fifths fit the weights, the rest the calibration. Without labels of both kinds the
    score is the same for every text.
    """
    chosen = bounded_sample(labels.where("quality is not null and doc_id is not null"), F.col("doc_id"), sample_rows)
    rows = (docs.select("doc_id", "text")
            .join(chosen.select("doc_id", F.col("quality").cast("int").alias("label")).hint("shuffle_hash"), "doc_id")
            .withColumn("held", F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(5)) == 0))
    weights = fit_shards(rows.where("not held"), F.col("doc_id"), _bags, SCALE)
    scored = rows.where("held").select("label", "text").mapInArrow(
        _scores(weights, 1.0, 0.0, False), "label int, z double")
    slope, offset = calibration(scored)
    return weights, slope, offset


def quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, five text statistics, ``base_failed``, ``quality_score`` and ``kept`` for each row.

    Null texts count as empty and fail, as do texts under 50 words and texts with more than
    half their words in repeated three-word windows.
    """
    model = fit_quality(docs, labels, sample_rows)
    scored = docs.select("doc_id", "text").mapInArrow(_scores(*model, True), f"doc_id long, {STATISTICS}, z double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("quality_score", 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), "z")))))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= MIN_PROBABILITY)).drop("z"))


def good_rows(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, with all their columns."""
    weights, slope, offset = fit_quality(docs, labels, sample_rows)
    least = float(np.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                counts = _statistics(words)
                z = slope * logits(_features(words), weights, SCALE) + offset
                kept = ((counts[:, 0] >= MIN_WORDS) & (100 * counts[:, 4] <= MAX_REPEATED_PERCENT * counts[:, 0])
                        & (z >= least))
                yield batch.slice(words.first_row, len(words)).filter(pa.array(kept))
    return docs.mapInArrow(run, docs.schema)
