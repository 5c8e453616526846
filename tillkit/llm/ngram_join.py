"""Similarity join of documents by the Jaccard index of their word n-gram sets.

Two documents link when the intersection of their sets of distinct n-grams holds at
least ``min_percent`` percent of the union; linked documents form a class. The join is
exact, and runs in the size-aware way: small sets meet through fixed-size subsets that
similar sets must share, large ones through inverted lists of their rarest n-grams, and
the size that parts the two is the one with the least estimated work.

Work is kept in proportion to the input like this:

- documents with equal sets are one node, whatever their number;
- a set that holds enough n-grams found nowhere else cannot link. That is decided from
  a slice of the hash space, so most documents leave before any list is built;
- in each list all members first meet one leader. Only members that are still in
  different classes are compared further, in blocks, so a group of near copies costs
  links in proportion to its size and not to its square;
- a distance bound on bucket counts of each set drops nearly all pairs that cannot link
  before the exact sets are read.

Defined results: null or empty texts have no n-grams and link with nothing; a text of
fewer than ``n`` words has its whole word sequence as its only n-gram; rows that share an
id count as one document, and a row with a null id gets the class of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkit.llm.components import connected_components
from tillkit.llm.tables import written
from tillkit.llm.text_arrays import mix, ngram_hashes, split_words

BUCKETS = 384
BLOCK = 512
SUBSET_LIMIT = 1000  # sizes whose sets have more subsets than this are always large


def _needed(size, min_percent: int):
    """Least n-grams a set of this size shares with any set it links with."""
    return -(-min_percent * size // 100)


def _subset_count(size: int, min_percent: int) -> int:
    """Subset keys of a set: one size for each size the larger partner may have."""
    return sum(comb(size, _needed(m, min_percent)) for m in range(size, 100 * size // min_percent + 1))


def _profiles(n: int, below: int):
    """Per text: set size, a fingerprint of the set, and its n-grams with hashes under ``below``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], fold_case=True):
                hashes, bounds = ngram_hashes(words, n, whole_if_short=True)
                sets = [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in range(len(words))]
                prints = [(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets]
                slices = [s[:np.searchsorted(s, np.uint64(below))] for s in sets]
                ends = np.cumsum([0] + [len(s) for s in slices]).astype(np.int32)
                two = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(words.first_row, len(words)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(two[:, 0]), pa.array(two[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(slices).view(np.int64)))],
                    ["id", "size", "print_a", "print_b", "sampled"])
    return run


def _whole_sets(n: int):
    """Per text: the whole set, and how many of its n-grams fall into each bucket (at most 255)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], fold_case=True):
                hashes, bounds = ngram_hashes(words, n, whole_if_short=True)
                sets = [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in range(len(words))]
                counts = [np.minimum(np.bincount((s % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS),
                                     255).astype(np.uint8).tobytes() for s in sets]
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(words.first_row, len(words)),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(counts, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["id", "size", "counts", "grams"])
    return run


def _subset_keys(largest: int, min_percent: int):
    """A key for each subset by which a small set can meet a partner no larger than ``largest``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for i, grams in zip(batch["id"].to_pylist(), batch["grams"]):
                mixed = mix(np.array(grams.values, np.int64).view(np.uint64))
                size = len(mixed)
                for m in range(size, min(largest, 100 * size // min_percent) + 1):
                    kept = np.array(list(combinations(range(size), _needed(m, min_percent))))
                    sums = mix(mixed[kept].sum(axis=1, dtype=np.uint64) + np.uint64(m))
                    keys.append(sums.view(np.int64))
                    ids.extend([i] * len(sums))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(np.concatenate(keys) if keys else [], pa.int64())],
                ["id", "key"])
    return run


def _may_link(size_a, size_b, counts_a, counts_b, min_percent: int) -> np.ndarray:
    """False where sizes or bucket counts prove that two sets cannot link."""
    low, high = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    shared = -(-min_percent * (size_a + size_b) // (100 + min_percent))
    apart = np.abs(counts_a.astype(np.int16) - counts_b).sum(axis=-1)
    return (100 * low >= min_percent * high) & (apart <= size_a + size_b - 2 * shared)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BUCKETS)


def _leader_pairs(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch["id"].to_numpy(), batch["leader"].to_numpy()
            keep = _may_link(batch["size"].to_numpy(), batch["leader_size"].to_numpy(),
                             _matrix(batch["counts"]), _matrix(batch["leader_counts"]), min_percent)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[keep], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def _block_pairs(min_percent: int):
    """Pairs of list members in different classes that may link; a list is at most two blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            members = batch["members"]
            flat = members.flatten()
            ids, size, group, block = (flat.field(k).to_numpy() for k in ("id", "size", "class", "block"))
            counts = _matrix(flat.field("counts"))
            ends = np.concatenate(([0], np.cumsum(members.value_lengths().to_numpy())))
            across = batch["across"].to_numpy(zero_copy_only=False)
            for k in range(len(members)):
                lo, hi = ends[k], ends[k + 1]
                for i in range(lo, hi - 1):
                    rest = np.arange(i + 1, hi)
                    rest = rest[(group[rest] != group[i]) & ((block[rest] != block[i]) == across[k])]
                    if len(rest):
                        rest = rest[_may_link(size[i], size[rest], counts[i], counts[rest], min_percent)]
                        found.append(np.stack([np.minimum(ids[i], ids[rest]), np.maximum(ids[i], ids[rest])], 1))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    grams = sets.select("id", "grams")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.distinct()
            .join(grams.withColumnsRenamed({"id": "a", "grams": "grams_a"}), "a")
            .join(grams.withColumnsRenamed({"id": "b", "grams": "grams_b"}), "b")
            .where(100 * shared >= min_percent * (F.size("grams_a") + F.size("grams_b") - shared))
            .select("a", "b"))


def _inverted_entries(sets: DataFrame, min_percent: int) -> DataFrame:
    """(id, size, key): each set under its rarest n-grams, as many as a similar set cannot all lack."""
    tokens = sets.select("id", "size", F.explode("grams").alias("key"))
    held = tokens.groupBy("key").agg(F.count("*").alias("held")).where("held > 1")
    ranked = (tokens.join(held, "key").groupBy("id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("held", "key"))).alias("shared")))
    # N-grams found in no other set come first in the order, and need no list.
    spare = F.col("size") - F.ceil(F.lit(min_percent) * F.col("size") / 100) + 1 \
        - (F.col("size") - F.size("shared"))
    return (ranked.where(spare > 0)
            .select("id", "size", F.explode(F.slice("shared", F.lit(1), spare.cast("int"))).alias("s"))
            .select("id", "size", "s.key", "s.held"))


def _largest_small(sets: DataFrame, inverted: DataFrame, min_percent: int) -> int:
    """The set size up to which shared subsets cost less than scanning lists."""
    limit = 0
    while _subset_count(limit + 1, min_percent) <= SUBSET_LIMIT:
        limit += 1
    number = dict(sets.where(F.col("size") <= limit).groupBy("size").count().collect())
    scanned = dict(inverted.where(F.col("size") <= limit).groupBy("size").agg(F.sum("held")).collect())
    best, least, cost = 0, 0, 0
    for size in range(1, limit + 1):
        cost += number.get(size, 0) * _subset_count(size, min_percent) - scanned.get(size, 0)
        if cost <= least:
            best, least = size, cost
    return best


def ngram_join(docs: DataFrame, n: int = 5, min_percent: int = 80, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own id included.
    Ids are integers. The returned plan reads tables written under the shared folder.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # A slice of the hash space wide enough for a typical set to show its lack of partners.
    part = 1.1 - min_percent / 100 if min_percent > 10 else 1.0
    profiles = written(texts.mapInArrow(
        _profiles(n, min(int(part * 2**64), 2**64 - 1)),
        "id long, size long, print_a long, print_b long, sampled array<long>"), "ngram-profiles")
    prints = ["size", "print_a", "print_b"]
    classes = profiles.where("size > 0").groupBy(*prints).agg(F.min("id").alias("node"))

    lonely = (profiles.select("print_a", F.explode("sampled").alias("gram")).groupBy("gram")
              .agg(F.min("print_a").alias("print_a"), F.max("print_a").alias("last"))
              .where("print_a = last").groupBy("print_a").agg(F.count("*").alias("lonely")))
    spare = F.col("size") - F.ceil(F.lit(min_percent) * F.col("size") / 100) + 1
    linkable = (classes.join(lonely, "print_a", "left").where(F.coalesce("lonely", F.lit(0)) < spare)
                .select(F.col("node").alias("id")).where("id is not null").distinct())
    sets = written(texts.join(linkable.hint("shuffle_hash"), "id", "left_semi")
                   .mapInArrow(_whole_sets(n), "id long, size long, counts binary, grams array<long>")
                   .where("size > 0"), "ngram-sets")

    inverted = written(_inverted_entries(sets, min_percent), "ngram-lists")
    small = _largest_small(sets, inverted, min_percent)
    by_subset = (sets.where(F.col("size") <= small).select("id", "grams")
                 .mapInArrow(_subset_keys(small, min_percent), "id long, key long"))
    by_list = inverted.where(100 * F.col("size") >= min_percent * small).select("id", "key")
    entries = by_subset.withColumn("kind", F.lit(0)).union(by_list.withColumn("kind", F.lit(1)))
    together = entries.groupBy("kind", "key").agg(F.count("*").alias("members")).where("members > 1")
    listed = written(entries.join(together, ["kind", "key"])
                     .join(sets.select("id", "size", "counts"), "id"), "ngram-candidates")

    chosen = (listed.where("members > 2").groupBy("kind", "key")
              .agg(F.min(F.struct(F.xxhash64("id", "key"), "id", "size", "counts")).alias("l"))
              .select("kind", "key", F.col("l.id").alias("leader"), F.col("l.size").alias("leader_size"),
                      F.col("l.counts").alias("leader_counts")))
    led = (listed.join(chosen, ["kind", "key"]).where("id != leader")
           .select("id", "size", "counts", "leader", "leader_size", "leader_counts")
           .mapInArrow(_leader_pairs(min_percent), "a long, b long"))
    first_links = written(_verified(led, sets, min_percent), "ngram-links")
    near = connected_components(first_links)

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = (listed.join(near.withColumnRenamed("node", "id"), "id", "left")
             .withColumns({"class": F.coalesce("component", "id"), "block": own,
                           "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
             .groupBy("kind", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .agg(F.collect_list(F.struct("id", "size", "class", "block", "counts")).alias("members"),
                  F.min("class").alias("first"), F.max("class").alias("last"))
             .where("first != last").select("members", (F.col("i") != F.col("j")).alias("across")))
    rest = _verified(cells.mapInArrow(_block_pairs(min_percent), "a long, b long"), sets, min_percent)
    reached = connected_components(first_links.union(rest))

    named = (classes.join(reached.withColumnRenamed("node", "node"), "node", "left")
             .select(*prints, F.coalesce("component", "node").alias("class_id")))
    return (profiles.select("id", *prints).join(named, prints, "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("class_id", "id").alias("component_id")))
