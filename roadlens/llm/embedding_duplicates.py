"""Near-duplicate embeddings by navigable small-world graphs, one per shard.

Vectors are dealt out to shards. Each shard's task builds a hierarchical graph
of its vectors and then answers the queries of all vectors, which stream past
it. A beam that ends inside the similarity threshold is widened, and the beam's
starting width doubles until a comparison with a full scan of the shard passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored
from roadlens.operators.spatial import connected_components

SHARDS = 8                 # at least; more shards mean shorter tasks but more searches
SHARD_VECTORS = 500_000    # at most in one shard, which bounds a task's memory
NEIGHBOURS = 16
BEAM = 32
BRUTE_FORCE = 256          # smaller layers are scanned
AUDITED, RECALL = 128, 0.98
_CELLS = 1 << 23           # visited marks, or numbers of compared vectors, held at once
_PAIRS = 1 << 20           # links held before they are reduced to spanning edges


class Graph:
    """A layer over the first ``n`` rows of ``vectors``; its upper layer covers a
    sixteenth of them and gives each search its entry points."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, n = vectors, len(vectors)
        self.upper = Graph(vectors[:n // 16]) if n > BRUTE_FORCE else None
        self.links = np.full((n, 2 * NEIGHBOURS), -1, dtype=np.int32)
        done = min(n, BRUTE_FORCE)
        if self.upper is not None:
            self._connect(np.arange(done), *_nearest(vectors[:done] @ vectors[:done].T, np.arange(done)))
        while done < n:  # a tenth more at a time, compared with the graph and with each other
            new = np.arange(done, min(n, done + max(64, done // 10)))
            ids, sims = self.search(vectors[new], BEAM)
            mates, mate_sims = _nearest(vectors[new] @ vectors[new].T, np.arange(len(new)))
            self._connect(new, np.hstack([ids, new[mates]]), np.hstack([sims, mate_sims]))
            done = int(new[-1]) + 1

    def _connect(self, new: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
        """Link each new vector to its nearest, and those back to it."""
        best = np.argsort(-sims, axis=1, kind="stable")[:, :NEIGHBOURS]
        ids, sims = np.take_along_axis(ids, best, 1), np.take_along_axis(sims, best, 1)
        self.links[new, :ids.shape[1]] = np.where(np.isfinite(sims), ids, -1)
        back = np.isfinite(sims)
        source, target = np.repeat(new, back.sum(axis=1)), ids[back]
        order = np.lexsort((-sims[back], target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        for k in range(NEIGHBOURS):  # the k-th new link back replaces an empty or random one
            at = place == k
            free = self.links[target[at], NEIGHBOURS:] < 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (source[at] * 7919 + k) % NEIGHBOURS)
            self.links[target[at], NEIGHBOURS + slot] = source[at]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of about the ``beam`` nearest vectors of each query."""
        size = max(1, _CELLS // len(self.vectors))
        if self.upper is None:
            sims = queries @ self.vectors.T
            best = np.argsort(-sims, axis=1)[:, :beam]
            return best, np.take_along_axis(sims, best, 1)
        parts = [self._search(queries[i:i + size], beam) for i in range(0, len(queries), size)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        entry, entry_sims = self.upper.search(queries, min(8, beam))
        ids, sims = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf, np.float32)
        ids[:, :entry.shape[1]], sims[:, :entry.shape[1]] = entry, entry_sims
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)  # the last column is for no vector
        seen[rows, ids] = True
        fresh = ids >= 0
        width = max(4, beam // 8)
        while True:
            active = np.flatnonzero(fresh.any(axis=1))
            if not len(active):
                return ids, sims
            order = np.argsort(np.where(fresh[active], -sims[active], np.inf), axis=1)[:, :width]
            picked = np.take_along_axis(np.where(fresh[active], ids[active], -1), order, 1)
            fresh[active[:, None], order] = False
            found = np.sort(np.where(picked[:, :, None] >= 0, self.links[picked], -1).reshape(len(active), -1), axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[active[:, None], found]] = -1
            seen[active[:, None], found] = True
            r, c = np.nonzero(found >= 0)
            new = np.full(found.shape, -np.inf, np.float32)
            new[r, c] = np.einsum("ij,ij->i", queries[active[r]], self.vectors[found[r, c]])
            every = np.hstack([sims[active], new])
            best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            sims[active] = np.take_along_axis(every, best, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], found]), best, 1)
            fresh[active] = np.take_along_axis(np.hstack([fresh[active], found >= 0]), best, 1)

    def slices_within(self, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, id) of the vectors found at ``least`` similarity or more, a few
        queries at a time: the wider the beam, the fewer. Beams that are full of
        such vectors are doubled."""
        waiting = np.arange(len(queries))
        while len(waiting):
            beam = min(beam, len(self.vectors))
            size, wider = max(1, _CELLS // (beam * self.vectors.shape[1])), []
            for low in range(0, len(waiting), size):
                some = waiting[low:low + size]
                ids, sims = self.search(queries[some], beam)
                full = (sims.min(axis=1) >= least) & (beam < len(self.vectors))
                r, c = np.nonzero((sims >= least) & ~full[:, None])
                yield some[r], ids[r, c]
                wider.append(some[full])
            waiting, beam = np.concatenate(wider), beam * 2

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """All of ``slices_within`` at once."""
        out = list(self.slices_within(queries, least, beam))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, int), np.zeros(0, int))


def _nearest(sims: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sims[own, own] = -np.inf
    best = np.argsort(-sims, axis=1)[:, :NEIGHBOURS]
    return best, np.take_along_axis(sims, best, 1)


def audited_beam(graph: Graph, least: float) -> int:
    """The first beam width whose links of a sample reach RECALL of a full scan's."""
    sample = np.random.default_rng(0).permutation(len(graph.vectors))[:AUDITED]
    real, beam = int((graph.vectors[sample] @ graph.vectors.T >= least).sum()), BEAM
    while beam < len(graph.vectors) and len(graph.within(graph.vectors[sample], least, beam)[0]) < RECALL * real:
        beam *= 2
    return beam


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (smallest, member) that connect what the pairs (a, b) connect."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = flat[:len(a)], flat[len(a):]
    label = np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[x], label[y]), label.copy()
        for side in (x, y, label[x], label[y]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(nodes))
            return nodes[label[moved]], nodes[moved]
        label = new


def _connected(src: np.ndarray, dst: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Spanning edges of earlier ones and new pairs together."""
    return spanning_edges(np.concatenate([src, *(a for a, _ in pairs)]), np.concatenate([dst, *(b for _, b in pairs)]))


def _search_shards(rows: DataFrame, least: float) -> DataFrame:
    """(node, n_links, linked): link counts (``linked`` null) and connecting edges.

    Within a partition a shard's own vectors come first and build its graph; the
    queries follow in batches, so memory holds one shard only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, graph, own, beam = None, None, [], BEAM
        for whole in batches:
            keys = whole["shard"].to_numpy() * 2 + whole["is_query"].to_numpy(zero_copy_only=False)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if low == high:
                    continue
                batch = whole.slice(low, high - low)
                exact = np.stack([np.asarray(v.values, np.float64) for v in batch["embedding"]])
                exact /= np.linalg.norm(exact, axis=1, keepdims=True)
                part = batch["node"].to_numpy(), batch["copies"].to_numpy(), exact
                if keys[low] // 2 != shard:
                    shard, graph, own = keys[low] // 2, None, []
                if keys[low] % 2 == 0:
                    own.append(part)
                    continue
                if graph is None:
                    nodes, copies, vectors = (np.concatenate(x) for x in zip(*own, strict=True))
                    graph = Graph(vectors.astype(np.float32))
                    beam = audited_beam(graph, least)
                ids = part[0]
                counts = np.zeros(len(ids), np.int64)
                src, dst, pairs, waiting = ids[:0], ids[:0], [], 0
                for query, found in graph.slices_within(exact.astype(np.float32), least - 1e-5, beam):
                    sure = np.einsum("ij,ij->i", exact[query], vectors[found]) >= least
                    sure &= ids[query] != nodes[found]
                    query, found = query[sure], found[sure]
                    np.add.at(counts, query, copies[found])
                    pairs.append((ids[query], nodes[found]))
                    waiting += len(query)
                    if waiting > _PAIRS:
                        src, dst = _connected(src, dst, pairs)
                        pairs, waiting = [], 0
                src, dst = _connected(src, dst, pairs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids, dst])), pa.array(np.concatenate([counts, np.zeros(len(dst), np.int64)])),
                     pa.array(np.concatenate([np.zeros(len(ids), np.int64), src]),
                              mask=np.arange(len(ids) + len(dst)) < len(ids))], ["node", "n_links", "linked"])

    return rows.mapInArrow(run, "node long, n_links long, linked long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, shards: int = SHARDS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``least``; ``component_id`` is the smallest vec_id reachable. The graphs may
    miss a few links but report none that isn't one. Vectors that are null, zero
    or hold null or non-finite components, and rows without a vec_id, link with
    nothing; neither do vectors of different lengths. Equal vectors are searched
    once and all count as links of each other.
    """
    usable = (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    distinct = stored(rows.filter("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    shards = max(shards, -(-distinct.count() // SHARD_VECTORS))
    base = F.size("embedding").cast("long") * shards
    columns = ["shard", "is_query", "node", "copies", "embedding"]
    own = distinct.withColumn("shard", base + F.pmod(F.xxhash64("node"), F.lit(shards))).withColumn("is_query", F.lit(False))
    # Only shards that hold vectors are asked.
    asked = distinct.withColumn("shard", F.explode(F.sequence(base, base + shards - 1))).withColumn("is_query", F.lit(True)).join(
        F.broadcast(own.select("shard").distinct()), "shard")
    dealt = own.select(*columns).unionByName(asked.select(*columns)).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
    found = stored(_search_shards(dealt, least), "vector-links")
    component = connected_components(found.filter("linked is not null").select(F.col("linked").alias("src"), F.col("node").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("_links"))
    nodes = (distinct.join(counts, "node").join(component.withColumnsRenamed({"v": "node"}), "node", "left")
             .select("embedding", (F.col("_links") + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("label", "node").alias("component_id")))
    out = rows.join(nodes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
