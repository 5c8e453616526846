"""Phrases whose words keep company: exact counts from a weighted graph of overlapping grams.

Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends into pieces, pieces at
spaces and tabs into words. Every word opens one gram of up to ``longest`` words. A full
gram is an edge from its leading words to its trailing ones; a shorter one marks how a piece
ends. Only these are counted over the corpus. The count of any shorter phrase is the flow
through its node: the sum over the edges that leave it, plus the pieces that end in it.

Nodes with one way in and one way out carry the same flow on both sides, so runs of them are
compacted into paths: passages whose words always follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkit.llm.tables import written
from tillkit.llm.text_arrays import mix, text_slices
from tillkit.sources.storage import cut_lineage

LEAST_COUNT = 10
KEY = ["lang", "phrase"]

WORD, SPACE, END = 0, 1, 2
CLASSES = np.zeros(256, np.uint8)
CLASSES[np.frombuffer(b" \t", np.uint8)] = SPACE
CLASSES[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = END
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
CODES = mix(np.arange(1, 257, dtype=np.uint64))


#: Bytes of text whose grams are aggregated at once, and those that a task counts at once.
BUCKET_BYTES = 8_000_000
SLICE_BYTES = 2_000_000
#: Strings whose bytes are gathered or hashed together: that takes over twenty times their own room.
STRINGS_AT_ONCE = 20_000
PACKED = "lang string, bucket int, phrases binary, lengths binary, sizes binary, counts binary"
COUNTED = PACKED + ", phrase string, size int, n long"


@dataclass
class Grams:
    """Strings within ``data``, each with a hash, its number of words and how often it occurs."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hashes: np.ndarray
    size: np.ndarray
    n: np.ndarray

    def take(self, rows: np.ndarray) -> Grams:
        return Grams(self.data, *(x[rows] for x in (self.start, self.length, self.hashes, self.size, self.n)))

    def bytes(self) -> np.ndarray:
        """All strings, one after the other."""
        ends = np.cumsum(self.length)
        out = np.empty(int(self.length.sum()), np.uint8)
        for i in range(0, len(ends), STRINGS_AT_ONCE):
            length, end = self.length[i:i + STRINGS_AT_ONCE], ends[i:i + STRINGS_AT_ONCE]
            place = np.arange(end[0] - length[0], end[-1])
            out[place[0]:end[-1]] = self.data[np.repeat(self.start[i:i + STRINGS_AT_ONCE] - end + length, length) + place]
        return out

    def strings(self) -> pa.Array:
        ends = np.concatenate(([0], np.cumsum(self.length))).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(self.start), pa.py_buffer(ends), pa.py_buffer(self.bytes()))

    def summed(self) -> Grams:
        """Each distinct string once, with the sum of its counts."""
        if not len(self.start):
            return self
        groups = self.hashes
        while True:
            order = np.argsort(groups)
            same = np.flatnonzero(groups[order][1:] == groups[order][:-1])
            one, other = self.take(order[same]), self.take(order[same + 1])
            if np.array_equal(one.length, other.length) and np.array_equal(one.bytes(), other.bytes()):
                break
            groups = self.strings().dictionary_encode().indices.to_numpy()  # two strings share a hash
        first = np.delete(np.arange(len(order)), same + 1)
        out = self.take(order[first])
        out.n = np.add.reduceat(self.n[order], first)
        return out


def _hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each of the strings that follow each other in ``data``, none of them empty."""
    power = np.cumprod(np.full(int(length.max(initial=0)) + 1, 0xD6E8FEB86659FD93, np.uint64), dtype=np.uint64)
    sums = np.zeros(len(start), np.uint64)
    for i in range(0, len(start), STRINGS_AT_ONCE):
        first, size = start[i:i + STRINGS_AT_ONCE], length[i:i + STRINGS_AT_ONCE]
        end = first[-1] + size[-1]
        terms = power[np.arange(first[0], end) - np.repeat(first, size)] * CODES[data[first[0]:end]]
        sums[i:i + STRINGS_AT_ONCE] = np.add.reduceat(terms, first - first[0])
    return mix(sums)


def _grams(data: np.ndarray, offsets: np.ndarray, longest: int) -> Grams:
    """All grams of the texts, their words joined by one space."""
    data = np.insert(data, offsets[1:], 10)  # a line end closes every text
    solid = CLASSES[data] == WORD
    after = np.zeros(len(data), bool)
    after[1:] = solid[:-1] & ~solid[1:]
    start = np.flatnonzero(solid & ~np.concatenate(([False], solid[:-1])))
    length = np.flatnonzero(after) - start + 1
    piece = np.cumsum(CLASSES[data] == END)[start]
    joined = np.where(solid, FOLDED[data], 32)[solid | after].astype(np.uint8)  # every word and one space
    begin = np.cumsum(length) - length
    words = _hashes(joined, begin, length)
    size, hashes = np.ones(len(start), np.int8), words.copy()
    for k in range(1, longest):
        further = piece[k:] == piece[:-k]
        size[:-k] += further
        hashes[:-k] += words[k:] * further * mix(np.array([k], np.uint64))
    end = np.append(begin, len(joined))[np.arange(len(start)) + size]
    return Grams(joined, begin, end - 1 - begin, mix(hashes), size, np.ones(len(start), np.int64)).summed()


def _packed(grams: Grams, buckets: int) -> pa.RecordBatch:
    """A row for each bucket that holds some of the grams."""
    bucket = (grams.hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    own, first = np.unique(bucket[order], return_index=True)
    rows = {name: [] for name in ("phrases", "lengths", "sizes", "counts")}
    for i, j in zip(first, np.append(first[1:], len(order))):
        part = grams.take(order[i:j])
        rows["phrases"].append(pa.compress(part.bytes().tobytes(), "zstd", asbytes=True))
        rows["lengths"].append(part.length.astype(np.int32).tobytes())
        rows["sizes"].append(part.size.tobytes())
        rows["counts"].append(part.n.tobytes())
    return pa.record_batch({"bucket": pa.array(own, pa.int32()), **{k: pa.array(v, pa.binary()) for k, v in rows.items()}})


def _unpacked(rows: pa.Table) -> Grams:
    joined = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[name].to_pylist()])
    each = [int(np.frombuffer(x, np.int32).sum()) for x in rows["lengths"].to_pylist()]
    data = np.frombuffer(b"".join(pa.decompress(x, size, "zstd", asbytes=True)
                                  for x, size in zip(rows["phrases"].to_pylist(), each)), np.uint8)
    length = joined("lengths", np.int32).astype(np.int64)
    start = np.cumsum(length) - length
    return Grams(data, start, length, _hashes(data, start, length), joined("sizes", np.int8), joined("counts", np.int64))


def _open_grams(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pa.compute.equal(batch["lang"], lang))
                for _, data, offsets in text_slices(texts, SLICE_BYTES):
                    packed = _packed(_grams(data, offsets, longest), buckets)
                    yield packed.add_column(0, "lang", pa.repeat(pa.scalar(lang), len(packed)))
                    del packed
        pa.default_memory_pool().release_unused()  # workers live on after a task and would keep it
    return run


def _flows(size: int, buckets: int, least: int):
    """Counts of the phrases of ``size`` words in a bucket, and what they add to their leading words."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        lang, found = key[0].as_py(), _unpacked(rows).summed()
        own = found.size == size
        frequent = found.take(np.flatnonzero(own & (found.n >= least)))
        phrases, sizes, counts = frequent.strings().cast(pa.string()), frequent.size, frequent.n
        if size == 1:
            phrases, sizes, counts = pa.concat_arrays([phrases, pa.array([""])]), np.append(sizes, 0), np.append(counts, found.n.sum())
            packed = _packed(found.take(np.zeros(0, int)), buckets)
        else:
            found = Grams(found.bytes(), np.cumsum(found.length) - found.length, *(getattr(found, k) for k in ("length", "hashes", "size", "n")))
            spaces = np.append(0, np.flatnonzero(found.data == 32))
            last = spaces[np.searchsorted(spaces, found.start + found.length) - 1]
            found.length, found.size = np.where(own, last - found.start, found.length), found.size - own
            data, length = found.bytes(), found.length
            start = np.cumsum(length) - length
            packed = _packed(Grams(data, start, length, _hashes(data, start, length), found.size.astype(np.int8), found.n).summed(), buckets)
        pa.default_memory_pool().release_unused()  # as above
        total = len(packed) + len(phrases)
        ahead, behind = (lambda column: pa.concat_arrays([column, pa.nulls(len(phrases), column.type)])), pa.nulls(len(packed), pa.int32())
        return pa.table({"lang": pa.repeat(pa.scalar(lang), total), **{k: ahead(packed[k]) for k in packed.schema.names},
                         "phrase": pa.concat_arrays([behind.cast(pa.string()), phrases]),
                         "size": pa.concat_arrays([behind, pa.array(sizes.astype(np.int32))]),
                         "n": pa.concat_arrays([behind.cast(pa.int64()), pa.array(counts.astype(np.int64))])})
    return run


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, size and n: how often each phrase of up to ``longest`` words occurs.

    Holds phrases found ``least`` times or more in their language (null: ``und``), and for
    each language a phrase of size 0 with the number of all its words. Null texts are empty.

    Grams travel packed, many to a row, to buckets by the hash of the whole gram, so a word
    or pair that opens a third of all grams is spread too. Every step adds equal grams up
    before it sends them on, and the number of buckets grows with the texts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-total // BUCKET_BYTES))
    packed, counted = texts.mapInArrow(_open_grams(longest, buckets), PACKED), []
    for size in range(longest, 0, -1):
        level = written(packed.groupBy("lang", "bucket").applyInArrow(_flows(size, buckets, least), COUNTED), f"phrases-of-{size}")
        counted.append(level.where("phrase is not null").select(*KEY, "size", "n"))
        packed = level.where("phrase is null").drop("phrase", "size", "n")
    # Only the languages' totals still lie in parts.
    return reduce(DataFrame.union, counted).groupBy(*KEY, "size").agg(F.sum("n").alias("n"))


def _words(phrase: str | Column, first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def compacted_paths(counts: DataFrame, longest: int = 3) -> DataFrame:
    """lang, phrase, path, place and path_words for every full gram of ``counts``.

    Edges that meet in a node through which nothing else flows belong to one path. It is
    named by its first edge; ``place`` counts from 0 and ``path_words`` is the length of the
    whole passage. Found by pointer doubling: a path of n edges takes about log2(n) joins.
    """
    full = counts.where(F.col("size") == longest).select(
        *KEY, "n", _words("phrase", 1, longest - 1).alias("source"), _words("phrase", 2, longest - 1).alias("target"))
    node = counts.where(F.col("size") == longest - 1).select("lang", F.col("phrase").alias("node"), F.col("n").alias("flow"))
    # The one edge that brings a node all its flow, and the one that takes it all away.
    into = full.join(node.withColumnRenamed("node", "target"), ["lang", "target"]).where("n = flow")
    out = full.join(node.withColumnRenamed("node", "source"), ["lang", "source"]).where("n = flow")
    before = (out.select("lang", F.col("source").alias("node"), "phrase")
              .join(into.select("lang", F.col("target").alias("node"), F.col("phrase").alias("path")), ["lang", "node"])
              .where("phrase != path").select(*KEY, "path"))
    at = cut_lineage(full.select(*KEY).join(before, KEY, "left").select(
        *KEY, F.coalesce("path", "phrase").alias("path"), F.col("path").isNotNull().cast("int").alias("place")))
    while True:
        ahead = at.where("place > 0").select("lang", F.col("phrase").alias("path"), F.col("path").alias("further"),
                                             F.col("place").alias("more"))
        moved = at.join(ahead, ["lang", "path"], "left")
        if moved.where("further is not null").isEmpty():
            break
        at = cut_lineage(moved.select(*KEY, F.coalesce("further", "path").alias("path"),
                                      (F.col("place") + F.coalesce("more", F.lit(0))).alias("place")))
    lengths = at.groupBy("lang", "path").agg((F.max("place") + longest).alias("path_words"))
    return at.join(lengths, ["lang", "path"]).select(*KEY, "path", "place", "path_words")


def repeated_passages(counts: DataFrame, longest: int = 3) -> DataFrame:
    """lang, passage and n: each compacted path of ``counts`` written out, with its count."""
    placed = compacted_paths(counts, longest).join(counts.select(*KEY, "n"), KEY)
    last = F.transform(F.array_sort(F.collect_list(F.struct("place", F.substring_index("phrase", " ", -1).alias("word")))),
                       lambda x: x["word"])
    return (placed.groupBy("lang", "path").agg(last.alias("words"), F.first("n").alias("n"))
            .select("lang", F.concat_ws(" ", _words("path", 1, longest - 1), F.array_join("words", " ")).alias("passage"), "n"))


def collocations(docs: DataFrame, top: int = 2000, longest: int = 3, least: int = LEAST_COUNT,
                 held_percent: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts attract each other.

    A phrase found ``a`` times, cut into parts found ``l`` and ``r`` times, scores
    floor(1000000 * a * a / (l * r)); its lowest-scoring cut counts, the earliest of equal
    ones. Phrases that occur within a longer one in ``held_percent`` of their places or more
    are left out. Columns: lang, rank, phrase, a, l, r, n (words of the language), score, and
    path_words, the length of the passage whose words always come with the phrase's.

    Null texts and texts without words add nothing; an empty table has no phrases. Rows that
    are repeated count each time.
    """
    counts = written(phrase_counts(docs, longest, least), "phrase-counts")
    candidates = counts.where("size > 1")
    cuts = candidates.select(*KEY, "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("*", _words("phrase", F.lit(1), F.col("k")).alias("left"),
                       _words("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    count_of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .withColumn("over", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"))
              .withColumn("under", wide("l") * wide("r")).withColumn("score", F.expr("over div under"))
              .groupBy(*KEY, "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # The most frequent longer candidate around each shorter phrase.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda at: _words("phrase", at, m))))
    around = (candidates.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy(*KEY).agg(F.max("n").alias("around")))
    kept = (scored.join(around, KEY, "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < held_percent * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    paths = compacted_paths(counts, longest).select(*KEY, "path_words")
    return (best.join(totals, "lang").join(paths, KEY, "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score",
                    F.coalesce("path_words", "size").cast("long").alias("path_words")))
