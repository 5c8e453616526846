"""Quality of documents from what can be counted in them, whatever their words say.

Each text is reduced to a dozen and a half statistics. Random Fourier features of these
approximate a Gaussian kernel, so a linear fit on them draws curved borders. The fit is ridge
regression in closed form: every partition sums its part of the normal equations, whose size
depends on neither documents nor labels. Labelled rows left out of the fit calibrate the
result by isotonic regression, so that a score is the share of good texts among its like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkit.llm.tables import written
from tillkit.llm.text_arrays import Words, mix, ngram_hashes, split_words

FREQUENCIES = 256
WIDTH = 3.0        # of the kernel, in standard deviations
RIDGE = 1e-4       # of the number of rows
SEED = 12

#: Kinds of characters: other letters, capitals, digits, punctuation, symbols, spaces, line ends; -1 continues one.
KINDS = np.full(256, 4)
for _kind, _characters in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                     b".,;:!?'\"()-", b"", b" \t\x0b\x0c\r", b"\n"]):
    KINDS[np.frombuffer(_characters, np.uint8)] = _kind
KINDS[0xC0:] = 0
KINDS[0x80:0xC0] = -1


def _repeats(hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many of its hashes are distinct and how often the most frequent one occurs."""
    own, at, times = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                               return_index=True, return_counts=True)
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, text[at], times)
    return np.bincount(text[at], minlength=texts), most


def text_statistics(words: Words) -> np.ndarray:
    """A row of numbers for each text; all but the first three are shares or logarithms."""
    texts, counts = len(words), np.diff(words.bounds)
    kinds = np.bincount(np.repeat(np.arange(texts), np.diff(words.text_start)) * 8 + KINDS[words.data] + 1,
                        minlength=8 * texts).reshape(texts, 8)[:, 1:]
    chars, n = np.maximum(kinds.sum(1), 1), np.maximum(counts, 1)
    text = np.repeat(np.arange(texts), counts)
    distinct, most = _repeats(words.hashes, text, texts)
    triples, bounds = ngram_hashes(words, 3)
    distinct_triples, most_triples = _repeats(triples, np.repeat(np.arange(texts), np.diff(bounds)), texts)
    length = (words.end - words.start).astype(float)
    again = np.zeros(len(text), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    mean = lambda values: np.bincount(text, values, minlength=texts) / n
    spread = np.sqrt(np.maximum(mean(length**2) - mean(length)**2, 0))
    return np.column_stack([
        np.log1p(counts), np.log1p(mean(length)), np.log1p(spread), kinds / chars[:, None],
        distinct / n**0.8, most / n, distinct_triples / np.maximum(counts - 2, 1), most_triples / n,
        mean(again), mean(length == 1), np.log1p(counts / (kinds[:, 6] + 1))])


STATISTICS = 17


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch["text"]):
            rows = text_statistics(words)
            lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, STATISTICS, dtype=np.int32), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(words.first_row, len(words)), lists], ["doc_id", "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, STATISTICS)


class KernelFeatures:
    """Cosines of random directions through the standardised statistics, and a constant."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(SEED)
        self.centre, self.spread = centre, np.where(spread > 1e-9, spread, 1.0)
        self.directions = random.normal(0, 1 / WIDTH, (STATISTICS, FREQUENCIES))
        self.phases = random.uniform(0, 2 * np.pi, FREQUENCIES)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.spread, -6, 6)
        waves = np.sqrt(2 / FREQUENCIES) * np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(waves))])


def fit_ridge(rows: DataFrame, features: KernelFeatures) -> np.ndarray:
    """Ridge weights of ``rows`` (statistics, label), from normal equations summed by partition."""
    size = FREQUENCIES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                z = features(_matrix(part["statistics"]))
                total += z.T @ np.column_stack([z, part["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array([r.tobytes() for r in total], pa.binary())],
                                         ["line", "sums"])

    def add(lines: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float64) for x in lines["sums"].to_pylist())
        return pa.table({"line": lines["line"].slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "line long, sums binary"
    lines = rows.select("statistics", "label").mapInArrow(sums, schema).groupBy("line").applyInArrow(add, schema).collect()
    if not lines:
        return np.zeros(size)
    system = np.stack([np.frombuffer(r["sums"], np.float64) for r in sorted(lines, key=lambda r: r["line"])])
    equations, right = system[:, :-1], system[:, -1]
    penalty = RIDGE * max(equations[-1, -1], 1) * np.eye(size)
    penalty[-1, -1] = 1e-9
    return np.linalg.solve(equations + penalty, right)


def isotonic_knots(score: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and the rising shares of label 1 that fit them best, by pooling neighbours that fall."""
    blocks: list[list[float]] = []  # sum of scores, of labels, and count
    for s, y, k in sorted(zip(score.tolist(), label.tolist(), n.tolist())):
        blocks.append([s * k, y * k, k])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total = np.array(blocks)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def kernel_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score, the probability that a text is good, for each row of ``docs``.

    ``labels`` holds doc_id and quality (1 good, 0 bad; rows with nulls are left out). All of
    them are used, a fifth to calibrate. Null texts count as empty and are scored like any
    other. Without labels every score is 0.5.
    """
    measured = written(docs.select("doc_id", "text").mapInArrow(
        _measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>"), "text-statistics")
    known = (labels.where("quality is not null and doc_id is not null")
             .select("doc_id", F.col("quality").cast("double").alias("label")))
    rows = written(measured.join(known, "doc_id").select(
        "statistics", "label", (F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(5)) == 0).alias("held")), "labelled-statistics")
    fitted = rows.where("not held")
    at = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = fitted.agg(*[F.avg(x) for x in at], *[F.stddev_pop(x) for x in at]).first()
    if moments[0] is None:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    features = KernelFeatures(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]))
    weights = fit_ridge(fitted, features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                raw = features(_matrix(part["statistics"])) @ weights
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(raw)], ["0", "1"])

    # At most 3001 rounded scores, whatever the number of rows.
    told = (rows.where("held").select("label", "statistics").mapInArrow(score, "label double, raw double")
            .groupBy(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")), 3).alias("raw"))
            .agg(F.avg("label").alias("label"), F.count("*").alias("n")).collect())
    known_score, share = isotonic_knots(*(np.array([r[k] for r in told], float) for k in ("raw", "label", "n"))) \
        if told else (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in score(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.interp(part.column(1).to_numpy(), known_score, share))], ["0", "1"])

    return measured.mapInArrow(calibrated, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
