"""Best-fit packing of token sequences by exact complements.

Texts become token ids with a known tokenizer; only those over the capacity are cut. How
pieces share sequences depends on their lengths alone, so the plan is made from the number
of pieces of each length, a table no longer than the capacity: a piece is completed with
one, two or three others whose lengths add up to exactly what is left, as often as such
pieces are available, and only then by best fit. Pieces then find their places by length
and rank, without any task seeing them all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillkit.llm.tables import written
from tillkit.llm.text_arrays import text_slices

CACHED_WORDS = 500_000  # in each of two generations: about 150 MB a worker in all
TASK_WORDS = 100_000  # the same for a cache that lasts for one task
ENCODED_WORDS = 5_000
SLICE_BYTES = 8_000_000


class WordIds:
    """Token ids of texts through a bounded cache of words.

    For tokenizers that drop white space and never join across it, a text's ids are those
    of its words in a row. A full cache becomes the older generation, from which words
    that are met again return, so frequent words stay and rare ones go.
    """

    def __init__(self, path: str, most: int = CACHED_WORDS):
        from tokenizers import Tokenizer
        self.tokenizer, self.most, self.known, self.older = Tokenizer.from_file(path), most, {}, {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > self.most:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = [w for w in words if w not in known]
        known.update((w, older[w]) for w in missing if w in older)
        new = [w for w in missing if w not in known]
        for k in range(0, len(new), ENCODED_WORDS):  # an encoding takes far more memory than its ids
            part = new[k:k + ENCODED_WORDS]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, encoded))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit numbers; ``offsets`` part the texts."""
        texts = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data))
        parted = pc.ascii_split_whitespace(texts)
        words = parted.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        ids = [self.known[w] for w in distinct]
        at = words.indices.to_numpy()
        ends = np.cumsum(parted.value_lengths().to_numpy())
        for lo, hi in zip(np.concatenate(([0], ends[:-1])), ends):
            yield b"".join(map(ids.__getitem__, at[lo:hi].tolist()))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """One cache for all tasks of a worker process."""
    return WordIds(path)


def _pieces(path: str, capacity: int, end_id: int, keep_words: bool = True):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(path) if keep_words else WordIds(path, TASK_WORDS)
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                row, piece, length, crc = [], [], [], []
                for i, ids in enumerate(words.encode(data, offsets)):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        row.append(first + i)
                        piece.append(k)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                number = pa.array(piece, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row, pa.int64())), number,
                     pa.array(np.array(piece, np.int64) * capacity), pa.array(length, pa.int64()),
                     pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


class Supply:
    """How many pieces of each length are left, with the sums that pairs of them can make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.pairs = np.zeros(len(counts), np.int64)  # by sum: pairs of lengths in supply
        self.known = np.zeros(len(counts), bool)
        for length in np.flatnonzero(counts):
            self._change(length, 1)

    def _change(self, length: int, by: int) -> None:
        if by > 0:
            self.known[length] = True
        room = len(self.pairs) - length
        self.pairs[length:] += by * self.known[:room]
        if by < 0:
            self.known[length] = False

    def take(self, lengths: list[int], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
        for length in set(lengths):
            if not self.left[length]:
                self._change(length, -1)

    def times(self, lengths: list[int]) -> int:
        """How often these lengths can be had together."""
        return min(int(self.left[x]) // lengths.count(x) for x in set(lengths))

    def single(self, gap: int) -> list[int]:
        return [gap] if self.left[gap] else []

    def pair(self, gap: int) -> list[int]:
        """The pair of this sum with the longest piece."""
        if self.pairs[gap] <= 0:
            return []
        for a in range(gap - 1, (gap - 1) // 2, -1):
            if self.left[a] and self.left[gap - a] and self.times([a, gap - a]):
                return [a, gap - a]
        return []

    def triple(self, gap: int) -> list[int]:
        firsts = np.flatnonzero(self.known[1:gap - 1] & (self.pairs[gap - 1:1:-1] > 0)) + 1
        for a in firsts[::-1]:
            rest = self.pair(gap - int(a))
            if rest and self.times([int(a), *rest]):
                return [int(a), *rest]
        return []


def packing_plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths, times): sequences to make from ``counts[length]`` pieces of each length.

    Every entry uses up a length or a kind of sequence, so the plan's size depends on the
    capacity and not on the number of pieces.
    """
    capacity, supply, plan = len(counts) - 1, Supply(counts), []
    for longest in range(capacity, 0, -1):
        while supply.left[longest]:
            chosen = [longest]
            gap = capacity - longest
            while gap:
                for more in (supply.single, supply.pair, supply.triple):
                    found = more(gap)
                    if found and supply.times(chosen + found):
                        chosen, gap = chosen + found, 0
                        break
                else:
                    fits = [int(x) for x in np.flatnonzero(supply.left[:gap + 1])[::-1][:len(chosen) + 1]
                            if supply.times(chosen + [int(x)])]
                    if not fits:
                        break
                    chosen, gap = chosen + fits[:1], gap - fits[0]
            times = supply.times(chosen)
            supply.take(chosen, times)
            plan.append((chosen, times))
    return plan


def _places(plan: list[tuple[list[int], int]]):
    """Runs of ranks within a length: (length and first rank, first sequence, step, offset)."""
    used, sequence, runs = {}, 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            runs.append((length << 44 | rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    return [np.array(c, np.int64) for c in zip(*sorted(runs))] if runs else [np.zeros(0, np.int64)] * 3


def _seated(places):
    keys, sequences, offsets = places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["length"].to_numpy() << 44 | batch["rank"].to_numpy()
            k = np.searchsorted(keys, at, "right") - 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [batch[n] for n in names] + [pa.array(sequences[k] + at - keys[k]), pa.array(offsets[k])],
                [*names, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   keep_words: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its text's token ids and ``end_id``; null and empty texts are the latter
    alone. ``tokenizer_path`` names a tokenizer file every executor can read.
    With ``keep_words`` Python workers keep their word caches after a task: the next task is
    faster, but other steps of the session have less memory.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = written(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_path, capacity, end_id, keep_words),
                                                            columns),
                     "packing-pieces")
    counted = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most a row per length
    counts = np.zeros(capacity + 1, np.int64)
    for row in counted:
        counts[row["length"]] = row["n"]
    places = _places(packing_plan(counts))
    # Ranks within a length: pieces are dealt over about as many groups as a group has rows.
    groups = max(1, int(counts.sum() ** 0.5))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = dealt.groupBy("length", "deal").agg(F.count("*").alias("n"))
    before = sizes.select("length", "deal", (F.sum("n").over(
        Window.partitionBy("length").orderBy("deal")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = (dealt.withColumn("inside", inside).join(before, ["length", "deal"])
              .withColumn("rank", F.col("before") + F.col("inside")).drop("deal", "inside", "before"))
    return ranked.mapInArrow(_seated(places), f"{columns}, sequence_id long, offset long")
