"""Stretches of text that repeat with a period: all maximal runs of every document, and texts without them.

A run is a stretch of words in which words one period apart are the same, that is at least
twice its smallest period and :data:`LEAST_WORDS` long, and that no neighbouring word extends.

Periods are searched by octave: 1, 2-3, 4-7 and so on. Boundaries lie half the octave's
smallest period apart, so every run of the octave has words between two boundaries that
recur one period on. From such blocks the match is followed to both sides, as the values of a
Z-function at the boundary would tell, here read from hashes of blocks of doubling length.

A long document is exploded into overlapping tiles for each band of octaves, larger ones for
longer periods. Tiles are solved wherever they land; the pieces they find are shuffled by
document and period and stitched where they meet. A shorter document is a single tile, so it is
solved where it is read, together with its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillkit.llm.tables import written
from tillkit.llm.text_arrays import mix, split_words

LEAST_WORDS = 12
LONG_BYTES = 32_000    # longer texts are dealt out in tiles
FIRST_BAND = 1024      # longest octave of the smallest tiles; each further band reaches 16 times as far
RUNS = "array<struct<start:long,length:long,period:long>>"


@lru_cache(maxsize=4)
def _smallest_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of each number below ``limit``."""
    factors = np.arange(limit, dtype=np.int32)
    for k in range(2, int(limit**0.5) + 1):
        if factors[k] == k:
            multiples = factors[k * k::k]
            multiples[multiples == np.arange(k * k, limit, k)] = k
    return factors


def _matches(words: np.ndarray, octaves: list[tuple[int, int, int]]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each octave (smallest period, first boundary, end of the boundaries): from, to, period, open.

    The words ``from`` to ``to`` recur a period later, and that is their smallest period.
    ``open`` marks matches that hold the first or last block and may go on beyond the boundaries.
    """
    longest = max((p for p, _, _ in octaves), default=1)
    blocks = [np.concatenate((words, np.zeros(4 * longest, np.uint64)))]  # hashes of 1, 2, 4, ... words
    factor = np.uint64(0x9E3779B97F4A7C15)
    for least, first, end in octaves:
        m = max(1, least // 2)
        while 1 << (len(blocks) - 1) < m:
            held, reach = blocks[-1], 1 << (len(blocks) - 1)
            longer = held * factor
            longer[:-reach] += held[reach:]
            blocks.append(mix(longer))
        own = blocks[m.bit_length() - 1]
        at = own[first:end:m]
        later = np.lib.stride_tricks.as_strided(own[first + least:], (len(at), least), (8 * m, 8))
        block, shift = np.nonzero(later == at[:, None])
        chained = np.sort(shift * len(at) + block)
        if not len(chained):
            continue
        opens = np.ones(len(chained), bool)
        opens[1:] = (np.diff(chained) != 1) | (chained[1:] % len(at) == 0)
        begin = np.flatnonzero(opens)
        period = least + chained[begin] // len(at)
        low, high = chained[begin] % len(at), chained[np.append(begin[1:], len(chained)) - 1] % len(at)
        x, y = first + low * m, first + (high + 1) * m
        # A period is not the smallest one if the words of one period repeat themselves.
        smallest, rest = np.ones(len(x), bool), period.copy()
        while (rest > 1).any():
            prime = _smallest_factors(2 * least)[rest]
            part = period // np.maximum(prime, 1)
            length = period - part
            same = rest > 1
            for k in range(4):
                step = np.maximum(np.minimum(k * m, length - m), 0)
                same &= own[x + step] == own[x + part + step]
            smallest &= ~same
            rest //= np.maximum(prime, 1)
        x, y, period = x[smallest], y[smallest], period[smallest]
        edge = (low == 0) | (high == len(at) - 1)
        for level in reversed(range(m.bit_length() - 1)):
            step, held = 1 << level, blocks[level]
            back = np.maximum(x - step, 0)
            x = np.where((x >= step) & (held[back] == held[back + period]), back, x)
            y = np.where(held[y] == held[y + period], y + step, y)
        yield x, y, period, edge[smallest]


def _octaves(longest_period: int) -> list[int]:
    return [1 << k for k in range(max(longest_period, 0).bit_length())]


def _whole_runs(words) -> tuple[np.ndarray, ...]:
    """document, start, length and period of the runs of all documents of a slice, in order."""
    counts = np.diff(words.bounds)
    order = np.argsort(-counts, kind="stable")  # documents too short for an octave are left out at the end
    begin = np.concatenate(([0], np.cumsum(counts[order] + 1)))
    joined = mix(np.arange(1, begin[-1] + 1, dtype=np.uint64))  # what stays of it parts the documents
    inside = np.arange(len(words.hashes)) + np.repeat(begin[:-1], counts[order]) \
        - np.repeat(np.cumsum(counts[order]) - counts[order], counts[order])
    source = np.arange(len(words.hashes)) + np.repeat(
        words.bounds[:-1][order] - np.cumsum(counts[order]) + counts[order], counts[order])
    joined[inside] = words.hashes[source]
    octaves = [(p, 0, int(begin[np.count_nonzero(counts >= max(2 * p, LEAST_WORDS))]))
               for p in _octaves(int(counts.max(initial=0)) // 2)]
    found = [(x, y, q) for x, y, q, _ in _matches(joined, [o for o in octaves if o[2]])]
    if not found:
        return (np.zeros(0, int),) * 4
    x, y, q = (np.concatenate(part) for part in zip(*found))
    whole = (y - x >= q) & (y - x + q >= LEAST_WORDS)
    x, y, q = x[whole], y[whole], q[whole]
    place = np.searchsorted(begin, x, "right") - 1
    document, start = order[place], x - begin[place]
    by = np.lexsort((q, start, document))
    return document[by], start[by], (y - x + q)[by], q[by]


def _collapsed(words, document: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that follow the first period of a run."""
    change = np.zeros(len(words.hashes) + 1, int)
    first = words.bounds[document]
    np.add.at(change, first + start + period, 1)
    np.add.at(change, first + start + length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    size = words.end[kept] - words.start[kept] + 1
    ends = np.concatenate(([0], np.cumsum(size)))
    source = np.arange(ends[-1]) + np.repeat(words.start[kept] - ends[:-1], size)
    data = np.append(words.data, np.uint8(32))[np.minimum(source, len(words.data))]
    data[ends[1:] - 1] = 32
    bounds = ends[np.searchsorted(kept, words.bounds)]
    # The space after a text's last word belongs to no text.
    last = np.diff(bounds) > 0
    solid = np.ones(len(data), bool)
    solid[bounds[1:][last] - 1] = False
    offsets = bounds - np.concatenate(([0], np.cumsum(last)))
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[solid]))


def _result(words, runs: tuple[np.ndarray, ...]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each document."""
    bounds = np.searchsorted(runs[0], np.arange(len(words) + 1)).astype(np.int32)
    each = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in runs[1:]], ["start", "length", "period"])
    return pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(bounds, each), _collapsed(words, *runs).cast(pa.string())


def _solve_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch["text"]):
            row = batch["doc_id"].slice(words.first_row, len(words))
            yield pa.RecordBatch.from_arrays([row, *_result(words, _whole_runs(words))], ["doc_id", "n_words", "runs", "collapsed"])


def _tiles(first_band: int):
    """Rows of word numbers for each band of octaves, overlapping by what its longest period needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                for i in range(len(words)):
                    own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
                    numbers = np.unique(own, return_inverse=True)[1].astype(np.int32) + 1
                    least, most = 1, first_band
                    while 2 * least <= len(own):
                        for at in range(0, len(own), 8 * most):
                            origin = max(0, at - most)
                            yield pa.RecordBatch.from_pydict({
                                "text_id": batch["text_id"].slice(words.first_row + i, 1), "least": [least], "most": [most],
                                "origin": [origin], "core": [at - origin],
                                "words": [numbers[origin:at + 12 * most].tobytes()]})
                        least, most = 2 * most, 16 * most
    return run


def _solve_tile(tile: pa.Table) -> pa.Table:
    row = tile.to_pylist()[0]
    words = mix(np.frombuffer(row["words"], np.int32).astype(np.uint64))
    end = min(row["core"] + 8 * row["most"], len(words))
    octaves = [(p, row["core"], end) for p in _octaves(row["most"]) if p >= row["least"]]
    found = list(_matches(words, octaves)) or [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)]
    x, y, q, edge = (np.concatenate(part) for part in zip(*found))
    told = edge | (y - x >= q)
    x, y, q = (part[told].astype(np.int64) for part in (x + row["origin"], y + row["origin"], q))
    return pa.table({"text_id": pa.repeat(pa.scalar(row["text_id"]), len(x)), "period": q, "start": x, "end": y})


def _apply_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch["text"]):
            runs = batch["runs"].slice(words.first_row, len(words)).fill_null([])
            document = np.repeat(np.arange(len(words)), pa.compute.list_value_length(runs).to_numpy())
            each = [pa.compute.struct_field(runs.flatten(), k).to_numpy() for k in ("start", "length", "period")]
            row = batch["text_id"].slice(words.first_row, len(words))
            yield pa.RecordBatch.from_arrays([row, *_result(words, (document, *each))], ["text_id", "n_words", "runs", "collapsed"])


def _stitched(pieces: DataFrame) -> DataFrame:
    """text_id and its runs, from matches that may go on in the next tile."""
    before = Window.partitionBy("text_id", "period").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    joined = (pieces.distinct().withColumn("fresh", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
              .withColumn("part", F.sum("fresh").over(before)).groupBy("text_id", "period", "part")
              .agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length")))
    whole = joined.where((F.col("length") >= 2 * F.col("period")) & (F.col("length") >= LEAST_WORDS))
    runs = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return whole.groupBy("text_id").agg(F.transform(runs, lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"))


def periodic_runs(docs: DataFrame, long_bytes: int = LONG_BYTES, first_band: int = FIRST_BAND) -> DataFrame:
    """doc_id, n_words, runs (start, length and period in words) and collapsed text of each row of ``docs``.

    Words are parted by white space. Runs are ordered by start, then period. The collapsed text
    keeps of every run only its first period; its words are joined by one space. Null and empty
    texts have no words, no runs and an empty collapsed text. Rows are kept as they are, repeated
    and null ids included; each distinct long text is searched once.
    """
    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.octet_length("text") > long_bytes, F.lit(False))
    schema = f"n_words long, runs {RUNS}, collapsed string"
    short = docs.where(~long).mapInArrow(_solve_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")
    rows = docs.where(long).select("doc_id", F.sha2("text", 256).alias("text_id"), "text")
    texts = written(rows.groupBy("text_id").agg(F.first("text").alias("text")), "long-texts")
    pieces = (texts.mapInArrow(_tiles(first_band), "text_id string, least long, most long, origin long, core long, words binary")
              .groupBy("text_id", "least", "origin", "core").applyInArrow(_solve_tile, "text_id string, period long, start long, end long"))
    solved = texts.join(_stitched(pieces), "text_id", "left").mapInArrow(_apply_runs, f"text_id string, {schema}")
    return short.unionByName(rows.select("doc_id", "text_id").join(solved, "text_id").drop("text_id"))


def run_digests(found: DataFrame) -> DataFrame:
    """One line a document of :func:`periodic_runs`: its longest run, and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                              (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
