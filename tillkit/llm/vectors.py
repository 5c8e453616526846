"""Near-duplicate vectors through a robust-pruned flat neighbour graph.

Vectors go to the shards of their nearest centres, so that shards overlap. No two centres
are alike enough to link, so that a group of near copies is not dealt over many shards. Each shard
builds its part of the graph: from its nearest and some random others a vector keeps those
that no kept neighbour is much closer to. The lists a vector gets in different shards are
united. Every vector then searches its shards: greedily from several medoids, and on
through everything within range once something is. A pair that shares several shards counts in the
first of them, so that links are counted and groups joined where they are found, and no
pairs are written. A sample of vectors is compared with all others to measure recall; below
the target the search is repeated with more overlap and more steps, and at last all vectors
are compared. Links are decided by the cosine in double precision.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkit.llm.components import connected_components
from tillkit.llm.tables import written

SHARD_ROWS = 400          # vectors per centre
MOST_CENTRES = 1 << 16    # bounds what is sent to every task: 32 MB for 64 dimensions
PART_ROWS = 1500          # vectors of a shard that one task indexes
NEIGHBOURS = 24
MEDOIDS = 8
AUDITED = 256             # vectors with links that show the recall
MOST_AUDITED = 1 << 15    # vectors looked at to find so many
BLOCK_ROWS = 2000         # vectors compared with as many others at once
_VECTOR = "array<double>"
#: Of a vector: the rows and vectors that it links with, and a vector of its group.
LINKS = "id long, near long, links long, root long"

log = logging.getLogger(__name__)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def spread_centres(x: np.ndarray, least: float) -> np.ndarray:
    """Rows of ``x`` of which no two have a cosine of ``least`` or more, and one is that near to each row left out."""
    kept = x[:0]
    for lo in range(0, len(x), 256):
        block = x[lo:lo + 256]
        block = block[(block @ kept.T < least).all(1)]
        alike, live = block @ block.T >= least, np.ones(len(block), bool)
        for k in range(len(block)):
            if live[k]:
                live[k + 1:] &= ~alike[k, k + 1:]
        kept = np.concatenate([kept, block[live]])
    return kept


def _shards(centres: np.ndarray, overlap: int):
    """The shards of each vector: its nearest centres."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                near = np.argpartition(-(_matrix(part["vector"]) @ centres.T), min(overlap, len(centres)) - 1)[:, :overlap]
                row = pa.array(np.repeat(np.arange(len(near)), near.shape[1]))
                near = pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*(part[c].take(row) for c in ("id", "copies", "vector")),
                                                  near.flatten(), near.take(row)], ["id", "copies", "vector", "shard", "shards"])
    return run


def pruned_neighbours(x: np.ndarray, keep: int = NEIGHBOURS, alpha: float = 1.2) -> np.ndarray:
    """Neighbour numbers of each row of ``x`` (unit vectors), padded with the row's own."""
    n = len(x)
    near = min(2 * keep, n - 1)
    rng = np.random.default_rng(n)
    lists = np.repeat(np.arange(n)[:, None], keep, 1)
    for lo in range(0, n if near > 0 else 0, 256):
        rows = np.arange(lo, min(lo + 256, n))
        alike = x[rows] @ x.T
        alike[np.arange(len(rows)), rows] = -9
        some = np.concatenate([np.argpartition(-alike, near - 1)[:, :near], rng.integers(0, n, (len(rows), 16))], 1)
        away = 2 - 2 * np.take_along_axis(alike, some, 1)  # squared distances, the row itself far off
        between = 2 - 2 * np.einsum("ijk,ilk->ijl", x[some], x[some])
        live, each = away < 10, np.arange(len(rows))
        for k in range(keep):
            best = np.where(live, away, np.inf).argmin(1)
            ok = live[each, best]
            lists[rows[ok], k] = some[ok, best[ok]]
            live &= alpha * between[each, best] > away
            live[each, best] = False
            if not live.any():
                break
    return lists


def range_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, least: float, steps: int) -> np.ndarray:
    """True where a row of ``x`` was found within range of a query, by search over ``links``.

    Queries first walk greedily, a neighbour list a step. Then the lists of everything within
    range are looked at together, until they show nothing new within range.
    """
    n = len(x)
    starts = [int((x @ x.mean(0)).argmax())]
    while len(starts) < min(MEDOIDS, n):  # the next start is the vector least like those before
        starts.append(int((x @ x[starts].T).max(1).argmin()))
    seen = np.full((len(queries), n), -np.inf)
    seen[:, starts] = queries @ x[starts].T
    open_ = seen.copy()  # likeness of vectors whose neighbours are still to be looked at
    active = np.arange(len(queries))
    some = max(1, (512 * 192) // links.shape[1])  # bounds the vectors held at once
    for _ in range(steps):
        best = open_[active].argmax(1)
        value = open_[active, best]
        go = np.isfinite(value) & (value < least)  # within range the second part goes on
        active, best = active[go], best[go]
        if not len(active):
            break
        open_[active, best] = -np.inf
        for lo in range(0, len(active), some):
            q, b = active[lo:lo + some], links[best[lo:lo + some]]
            new = np.isneginf(seen[q[:, None], b])
            alike = np.einsum("ik,ijk->ij", queries[q], x[b])
            i, j = np.nonzero(new)
            seen[q[i], b[i, j]] = open_[q[i], b[i, j]] = alike[i, j]
    listed = np.zeros((n, n), np.float32)
    listed[np.arange(n)[:, None], links] = 1
    within = open_ >= least
    active = np.nonzero(within.any(1))[0]
    while len(active):
        new = (within[active].astype(np.float32) @ listed > 0) & np.isneginf(seen[active])
        q, b = np.nonzero(new)
        for lo in range(0, len(q), 1 << 16):
            i, j = active[q[lo:lo + (1 << 16)]], b[lo:lo + (1 << 16)]
            seen[i, j] = np.einsum("ik,ik->i", queries[i], x[j])
        within[active] = new & (seen[active] >= least)
        active = active[within[active].any(1)]
    return seen >= least


def _graph(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    lists = pruned_neighbours(_matrix(table["vector"]))
    a, b = np.repeat(ids, lists.shape[1]), ids[lists.ravel()]
    return pa.table({"id": np.concatenate([a, b])[np.concatenate([a != b] * 2)],
                     "other": np.concatenate([b, a])[np.concatenate([a != b] * 2)]})


def _met_before(shard: int, one: pa.Table, other: pa.Table) -> np.ndarray:
    """True where a row of ``one`` and one of ``other`` share a shard numbered below ``shard``."""
    lists = [_matrix(t["shards"]).astype(np.int64) for t in (one, other)]
    known = np.intersect1d(*lists)
    known = known[known < shard]
    met = np.zeros((len(one), len(other)), bool)
    for lo in range(0, len(known), 1024):
        part = known[lo:lo + 1024]
        held = []
        for shards in lists:
            at = np.minimum(np.searchsorted(part, shards), len(part) - 1)
            row, place = np.nonzero(part[at] == shards)
            held.append(np.zeros((len(shards), len(part)), np.float32))
            held[-1][row, at[row, place]] = 1
        met |= held[0] @ held[1].T > 0
    return met


def link_counts(one: pa.Table, other: pa.Table, hits: np.ndarray) -> pa.Table:
    """The links (see ``LINKS``) of the rows of two tables (id, copies), where ``hits`` is true.

    The tables are the same, or share no row. A group of linked rows is told by one of them.
    """
    same = one["id"].equals(other["id"])
    if same:
        hits = hits | hits.T
        np.fill_diagonal(hits, False)
    a, b = np.nonzero(hits)
    ids, copies = ([t[c].to_numpy() for t in ([one] if same else [one, other])] for c in ("id", "copies"))
    ids, copies = np.concatenate(ids), np.concatenate(copies)
    if not same:
        a, b = np.concatenate([a, b + len(one)]), np.concatenate([b + len(one), a])
    links = np.bincount(a, minlength=len(ids))
    near = np.bincount(a, copies[b], len(ids)).astype(np.int64)
    root = np.arange(len(ids))
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, root, low.copy())
        low = low[low]
        if (low == root).all():
            break
        root = low
    some = links > 0
    return pa.table({"id": ids[some], "near": near[some], "links": links[some], "root": ids[root[some]]})


def _found(least: float, steps: int):
    def run(table: pa.Table) -> pa.Table:
        indexed = table.filter(table["indexed"])
        asking = table.filter(table["asking"])
        if not len(indexed) or not len(asking):
            return link_counts(indexed, indexed, np.zeros((len(indexed),) * 2, bool))
        ids = indexed["id"].to_numpy()
        order = np.argsort(ids)
        x, lists = _matrix(indexed["vector"]), indexed["others"].combine_chunks()
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        near = lists.flatten().to_numpy()
        at = order[np.minimum(np.searchsorted(ids, near, sorter=order), len(ids) - 1)]
        here = ids[at] == near
        row, at = np.repeat(np.arange(len(ids)), sizes)[here], at[here]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        links = np.repeat(np.arange(len(ids))[:, None], place.max(initial=0) + 1, 1)
        links[row, place] = at
        hits = range_search(x, links, _matrix(asking["vector"]), least, steps)
        return link_counts(asking, indexed, hits & ~_met_before(table["shard"][0].as_py(), asking, indexed))
    return run


def graph_links(nodes: DataFrame, least: float, overlap: int, steps: int) -> DataFrame:
    """Links (see ``LINKS``) of ``nodes`` (id, copies, unit vector) found with a cosine of ``least`` or more.

    A vector has a row for each part of a shard that holds some of its links.
    """
    count = min(MOST_CENTRES, max(1, -(-nodes.count() // SHARD_ROWS)))
    picked = nodes.orderBy(F.xxhash64(F.lit("centre"), "id")).limit(count).select("vector").toArrow()
    if not picked.num_rows:
        return nodes.select("id", *(F.col("id").alias(c) for c in ("near", "links", "root")))
    centres = spread_centres(_matrix(picked["vector"]), least)
    placed = nodes.mapInArrow(_shards(centres, overlap), f"id long, copies long, vector {_VECTOR}, shard int, shards array<int>")
    sizes = placed.groupBy("shard").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    members = written(placed.join(sizes, "shard").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")),
                      "vector-shards")
    lists = (members.groupBy("shard", "part").applyInArrow(_graph, "id long, other long")
             .groupBy("id").agg(F.collect_set("other").alias("others")))
    # A part is searched by itself and by all later parts of its shard, one at a time.
    index = (members.join(lists, "id", "left")
             .withColumn("by", F.explode(F.sequence("part", F.col("parts") - 1)))
             .select("id", "copies", "vector", "others", "shards", "shard", "part", "by", F.lit(True).alias("indexed"),
                     (F.col("by") == F.col("part")).alias("asking")))
    queries = (members.where("part > 0").withColumn("on", F.explode(F.sequence(F.lit(0), F.col("part") - 1)))
               .select("id", "copies", "vector", F.lit(None).cast("array<long>").alias("others"), "shards", "shard",
                       F.col("on").alias("part"), F.col("part").alias("by"),
                       F.lit(False).alias("indexed"), F.lit(True).alias("asking")))
    return index.union(queries).groupBy("shard", "part", "by").applyInArrow(_found(least, steps), LINKS)


def all_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links (see ``LINKS``) of ``nodes`` (id, copies, unit vector) with a cosine of ``least`` or more, by comparing all."""
    blocks = max(1, -(-nodes.count() // BLOCK_ROWS))

    def compare(table: pa.Table) -> pa.Table:
        first = table.filter(table["block"].to_numpy() == table["low"][0].as_py())
        second = table.filter(table["block"].to_numpy() == table["high"][0].as_py())
        x, y = _matrix(first["vector"]), _matrix(second["vector"])
        hits = x @ y.T >= least if len(first) and len(second) else np.zeros((len(first), len(second)), bool)
        return link_counts(first, second, hits)
    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks)).cast("int")
    return (nodes.select("id", "copies", "vector", block.alias("block"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .select("id", "copies", "vector", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"))
            .groupBy("low", "high").applyInArrow(compare, LINKS))


def audit_recall(nodes: DataFrame, links: DataFrame, least: float, sample: int = AUDITED) -> float:
    """Mean share of a vector's links that ``links`` holds, over ``sample`` vectors that have any.

    More vectors are compared with all others until so many have links, or ``MOST_AUDITED`` or all are.
    """
    size = sample
    while True:
        asked = nodes.orderBy(F.xxhash64(F.lit("audit"), "id")).limit(size).toArrow()
        if not asked.num_rows:
            return 1.0
        ids, queries = asked["id"].to_numpy(), _matrix(asked["vector"])

        def compare(batches, ids=ids, queries=queries):
            for batch in batches:
                for lo in range(0, batch.num_rows, 256):
                    part = batch.slice(lo, 256)
                    alike = _matrix(part["vector"]) @ queries.T >= least
                    count = (alike & (part["id"].to_numpy()[:, None] != ids)).sum(0)
                    some = count > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(count[some])], ["id", "links"])
        true = nodes.mapInArrow(compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("true"))
        found = links.groupBy("id").agg(F.sum("links").alias("found"))
        each = true.join(found, "id", "left").select((F.coalesce("found", F.lit(0)) / F.col("true")).alias("share"))
        linked, recall = each.agg(F.count("*"), F.avg("share")).first()
        if linked >= sample or asked.num_rows < size or size >= MOST_AUDITED:
            return recall if linked else 1.0
        size = min(8 * size, MOST_AUDITED)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, target_recall: float = 0.95) -> DataFrame:
    """vec_id, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``vectors`` holds vec_id and embedding. Null and zero vectors, and those with a null or
    non-finite component, link with nothing; nor do those that haven't the commonest length
    (of several, the greatest). Equal vectors are one node of the graph, and link with each
    other. A row with a null id has null results but counts as a link.
    """
    raw = F.col("embedding").cast(_VECTOR)
    length = (vectors.groupBy(F.size("embedding").alias("length")).count().where("length > 0")
              .orderBy(F.desc("count"), F.desc("length")).first())
    top = F.array_max(F.transform("raw", F.abs))
    scaled = F.transform("raw", lambda v: v / F.col("top"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, v: s + v * v))
    usable = ((F.size("raw") == (length["length"] if length else 0))
              & F.forall("raw", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))) 
    rows = written(
        vectors.select("vec_id", raw.alias("raw")).withColumn("top", F.when(usable, top))
        .withColumn("scaled", F.when(F.col("top") > 0, scaled)).withColumn("norm", norm)
        .select("vec_id", F.when(F.col("top") > 0, F.transform("scaled", lambda v: v / F.col("norm"))).alias("vector")),
        "vectors")
    grouped = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    nodes = written(grouped.where("id is not null"), "vector-nodes")

    overlap, steps = 3, 40
    while True:
        links = written(graph_links(nodes, least, overlap, steps), "vector-links")
        recall = audit_recall(nodes, links, least)
        log.info("recall %.3f with overlap %d and %d steps", recall, overlap, steps)
        if recall >= target_recall:
            break
        if overlap > 24:
            links = written(all_links(nodes, least), "vector-links")
            break
        overlap, steps = 2 * overlap, 2 * steps

    linked = links.groupBy("id").agg(F.sum("near").alias("near"))
    reached = connected_components(links.where("id != root").select(F.col("root").alias("a"), F.col("id").alias("b")))
    results = (nodes.join(linked, "id", "left")
               .join(reached.withColumnRenamed("node", "id"), "id", "left")
               .select("vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.join(results, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
