"""Exact removal of repeated passages by hash-compared suffix sorting.

Every 100-byte string ("window") that also starts earlier in the corpus is
found, and all bytes it covers are removed:

1. Of the 32-byte grams in a window, the one with the smallest hash is its
   anchor. Equal windows have equal anchors, so they can only meet where anchors
   do. Consecutive windows with one anchor form a context of at most 168 bytes.
2. A context whose whole text occurs earlier is repeated altogether. That
   settles the inside of copied passages, before and in one shuffle by anchor.
3. What is left are the edges, where contexts share an anchor but not all their
   text. Their suffixes (what follows the anchor) and reversed prefixes (what
   precedes it) are merge-sorted. Prefix polynomial hashes and a binary search
   give the common extension of two of them, so a comparison takes logarithmic
   time, and common extensions of neighbours are verified byte by byte. Two
   windows are equal if both their parts lie in one run of the sorted orders.
4. An anchor with too many edges for one task has its windows compared one by
   one, by 128-bit digests: first among neighbouring rows, then one carrier of
   each distinct window with the carriers from elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.hashing import BASE_INVERSE, mix, powers, prefix_hashes, substring_hashes, utf8_slices
from roadlens.llm.storage import stored

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
SPAN = WINDOW_BYTES - ANCHOR_BYTES + 1  # grams in a window
# Edge contexts compared together, on average, and the most of one anchor.
EDGES_AT_ONCE = 5000
# Edge contexts of larger anchors whose windows are held in memory at once.
SPLIT_AT_ONCE = 2000

_PLACE = np.uint64(0xFFFFFFFF)


def anchored_contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, first byte in the row, windows, anchor's distance from the first
    byte, anchor hash, context hash) of the runs of windows with one anchor."""
    n = len(data)
    if n < WINDOW_BYTES:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_hashes(data)
    grams = mix((prefix[ANCHOR_BYTES:] - prefix[:-ANCHOR_BYTES]) * powers(BASE_INVERSE, n + 1)[:n - ANCHOR_BYTES + 1])
    # Smallest of SPAN neighbours by doubling; the low half says where, leftmost first.
    least, width = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= SPAN:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < SPAN:
        least = np.minimum(least[:width - SPAN], least[SPAN - width:])
    anchor = (least & _PLACE).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    window = np.flatnonzero(row[:n - WINDOW_BYTES + 1] == row[WINDOW_BYTES - 1:])
    new = np.ones(len(window), dtype=bool)
    new[1:] = (anchor[window[1:]] != anchor[window[:-1]]) | (row[window[1:]] != row[window[:-1]])
    first = np.flatnonzero(new)
    start, count = window[first], np.diff(np.append(first, len(window)))
    at = anchor[start]
    return (row[start], start - offsets[row[start]], count, at - start, grams[at],
            substring_hashes(prefix, start, start + count + WINDOW_BYTES - 1))


def _contexts(docs: DataFrame) -> DataFrame:
    """One row per context: ``anchor``, ``context``, ``doc``, ``place`` (first
    byte, windows, anchor distance and text key in one number) and ``known``,
    true if the same context occurs earlier within the batch. Such rows need no
    partner any more and get a key of their own, so copied texts don't pile up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["doc"].to_numpy(), batch["text_key"].to_numpy()
            for base, data, offsets in utf8_slices(batch["text"]):
                row, start, count, distance, anchor, context = anchored_contexts(data, offsets)
                doc = ids[base + row]
                place = start << 32 | count << 24 | distance << 16 | keys[base + row]
                order = np.lexsort((start, doc, context))
                row, start, doc, place, anchor, context = (x[order] for x in (row, start, doc, place, anchor, context))
                first = np.searchsorted(context, context)
                known = (doc != doc[first]) | (start != start[first])
                anchor = np.where(known, mix(anchor + context + place.astype(np.uint64)), anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), pa.array(doc), pa.array(place),
                     pa.array(known)], ["anchor", "context", "doc", "place", "known"])

    return docs.select("doc", "text", "text_key").mapInArrow(
        run, "anchor long, context long, doc long, place long, known boolean")


def _judged(contexts: DataFrame) -> DataFrame:
    """Contexts that are repeated, and ``edge`` contexts that only share an anchor."""
    same = Window.partitionBy("anchor", "context").orderBy("doc", F.shiftright("place", 32))
    meeting = Window.partitionBy("anchor")
    seen = contexts.repartition("anchor").select(
        "anchor", "doc", "place", (F.col("known") | (F.rank().over(same) > 1)).alias("repeated"),
        (F.min("context").over(meeting) != F.max("context").over(meeting)).alias("edge"))
    return seen.filter("repeated or edge").withColumn("edge", ~F.col("repeated"))


def suffix_order(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, common) of the suffixes [start, end): their sorted order, and the
    length each has in common with the one before it."""
    prefix, inverse = prefix_hashes(data), powers(BASE_INVERSE, len(data) + 1)
    lengths, padded = ends - starts, np.append(data, np.uint8(0)).astype(np.int64)

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.minimum(lengths[a], lengths[b])
        x, y = starts[a], starts[b]
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = (prefix[x + middle] - prefix[x]) * inverse[x] == (prefix[y + middle] - prefix[y]) * inverse[y]
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b; a shorter one comes first, ties by number."""
        n = common(a, b)
        next_a = np.where(n < lengths[a], padded[starts[a] + n], -1)
        next_b = np.where(n < lengths[b], padded[starts[b] + n], -1)
        return (next_a < next_b) | ((next_a == next_b) & (a < b))

    order, run = np.arange(len(starts)), 1
    while run < len(order):  # merge neighbouring runs: an element's new place counts both runs' smaller ones
        place = np.arange(len(order))
        base = place // (2 * run) * (2 * run)
        left = place - base < run
        other = np.where(left, base + run, base)
        low = np.minimum(other, len(order))
        high = np.minimum(other + run, len(order))
        first = low.copy()
        while (low < high).any():
            open_ = np.flatnonzero(low < high)
            middle = (low[open_] + high[open_]) // 2
            smaller = before(order[middle], order[open_])
            low[open_] = np.where(smaller, middle + 1, low[open_])
            high[open_] = np.where(smaller, high[open_], middle)
        merged = np.empty_like(order)
        merged[base + (place - base - np.where(left, 0, run)) + low - first] = order
        order, run = merged, 2 * run
    shared = np.zeros(len(order), np.int64)
    shared[1:] = common(order[1:], order[:-1])
    for k in range(int(shared.max(initial=0))):  # verify: where bytes differ, the hashes had collided
        long = np.flatnonzero(shared > k)
        shared[long[data[starts[order[long]] + k] != data[starts[order[long - 1]] + k]]] = k
    return order, shared


def repeated_windows(data: np.ndarray, bounds: np.ndarray, anchors: np.ndarray, counts: np.ndarray,
                     place: np.ndarray) -> np.ndarray:
    """Marks the windows of contexts that also start at a smaller ``place``.

    Context i is ``data[bounds[i]:bounds[i + 1]]``, its anchor stands at byte
    ``anchors[i]`` of ``data``; contexts come in ascending ``place``. Row i,
    column k of the result is the k-th window of context i.
    """
    n = len(anchors)
    right, right_common = suffix_order(data, anchors, bounds[1:])
    left, left_common = suffix_order(np.ascontiguousarray(data[::-1]), len(data) - anchors, len(data) - bounds[:-1])
    out = np.zeros((n, SPAN), dtype=bool)
    first_offset = anchors - bounds[:-1]
    right_run, left_run = np.empty(n, np.int64), np.empty(n, np.int64)
    for offset in range(SPAN):  # of the anchor within the window
        k = first_offset - offset
        has = np.flatnonzero((k >= 0) & (k < counts))
        if len(has) < 2:
            continue
        right_run[right] = np.cumsum(right_common < WINDOW_BYTES - offset)
        left_run[left] = np.cumsum(left_common < offset)
        _, first, group = np.unique(right_run[has] * (n + 1) + left_run[has], return_index=True, return_inverse=True)
        repeated = place[has] > place[has[first[group]]]
        out[has[repeated], k[has[repeated]]] = True
    return out


def _single_windows(contexts: DataFrame) -> DataFrame:
    """(doc, text_key, start, windows): repeated windows of contexts, however many
    share an anchor. Only one carrier of each distinct window leaves a slice of
    rows, so a common window doesn't pile up in the task that compares it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), SPLIT_AT_ONCE):
                found, least = [], {}
                for row in batch.slice(low, SPLIT_AT_ONCE).to_pylist():
                    for k in range(row["windows"]):
                        digest = hashlib.blake2b(row["bytes"][k:k + WINDOW_BYTES], digest_size=16).digest()
                        place = row["doc"], row["start"] + k
                        least[digest] = min(place, least.get(digest, place))
                        found.append((digest, *place, row["text_key"]))
                digests, docs, starts, keys = zip(*found, strict=True)
                known = [(doc, start) > least[digest] for digest, doc, start, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array(docs, pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(known)], ["digest", "doc", "text_key", "start", "known"])

    single = stored(contexts.select("doc", "text_key", "start", "windows", "bytes").mapInArrow(
        run, "digest binary, doc long, text_key long, start long, known boolean"), "single-windows")
    earlier = F.rank().over(Window.partitionBy("digest").orderBy("doc", "start"))
    met = single.filter("not known").withColumn("_place", earlier).filter("_place > 1")
    columns = ["doc", "text_key", "start", F.lit(1).cast("long").alias("windows")]
    return single.filter("known").select(*columns).unionByName(met.select(*columns))


def _edge_windows(docs: DataFrame, edges: DataFrame, edges_at_once: int) -> DataFrame:
    """(doc, text_key, start, windows): runs of repeated windows in edge contexts."""
    parts = 1 + edges.count() // edges_at_once
    large = stored(edges.groupBy("anchor").count().filter(F.col("count") > edges_at_once).select("anchor"), "large-anchors")
    by_text = edges.groupBy("doc", F.col("place").bitwiseAND(0xFFFF).alias("text_key")).agg(
        F.collect_set(F.struct("anchor", "place")).alias("contexts"))
    cut = docs.join(by_text, ["doc", "text_key"]).select("doc", "text_key", F.to_binary("text", F.lit("utf-8")).alias("_bytes"),
                                                         F.explode("contexts").alias("c"))
    start, count = F.shiftright("c.place", 32), F.shiftright("c.place", 24).bitwiseAND(0xFF)
    texts = cut.select(
        "doc", "text_key", F.col("c.anchor").alias("anchor"), start.alias("start"), count.alias("windows"),
        F.shiftright("c.place", 16).bitwiseAND(0xFF).alias("distance"), F.pmod("c.anchor", F.lit(parts)).alias("part"),
        F.substring("_bytes", (start + 1).cast("int"), (count + WINDOW_BYTES - 1).cast("int")).alias("bytes"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(at=group["start"] + group["distance"]).sort_values(["doc", "at"], ignore_index=True)
        place = np.cumsum(np.append(False, np.diff(group["doc"]) != 0) | np.append(False, np.diff(group["at"]) != 0))
        bounds = np.concatenate([[0], np.cumsum(group["windows"].to_numpy() + WINDOW_BYTES - 1)])
        marks = repeated_windows(np.frombuffer(b"".join(group["bytes"]), np.uint8), bounds,
                                 bounds[:-1] + group["distance"].to_numpy(), group["windows"].to_numpy(), place)
        edge = np.diff(np.pad(marks.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, first = np.nonzero(edge == 1)
        last = np.nonzero(edge == -1)[1]
        found = group.iloc[row]
        return pd.DataFrame({"doc": found["doc"], "text_key": found["text_key"], "start": found["start"] + first,
                             "windows": last - first})

    def compared(some: DataFrame) -> DataFrame:
        return some.drop("anchor").groupBy("part").applyInPandas(compare, "doc long, text_key long, start long, windows long")

    if large.isEmpty():
        return compared(texts)
    texts = stored(texts, "edge-contexts")
    # Large anchors are few: each has more than edges_at_once edges.
    return compared(texts.join(F.broadcast(large), "anchor", "left_anti")).unionByName(
        _single_windows(texts.join(F.broadcast(large), "anchor", "left_semi")))


def remove_repeated_passages(docs: DataFrame, edges_at_once: int = EDGES_AT_ONCE) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row.

    A byte of the UTF-8 text goes if it is covered by a 100-byte string that
    also starts earlier: in a text with a smaller doc_id, or earlier in the same
    text. ``n_spans`` counts the runs of removed bytes and ``kept_sha256`` is
    the hex digest of what is left. A null text is empty; texts under 100 bytes
    lose nothing. A null doc_id counts as the smallest. Rows that repeat a
    document are equally early, so neither is removed for the other.
    """
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"),
                        F.xxhash64("text").bitwiseAND(0xFFFF).alias("text_key"))
    judged = stored(_judged(_contexts(keyed)), "judged-contexts")
    inside = judged.filter("repeated").select(
        "doc", F.col("place").bitwiseAND(0xFFFF).alias("text_key"), F.shiftright("place", 32).alias("start"),
        F.shiftright("place", 24).bitwiseAND(0xFF).alias("windows"))
    edges = stored(_edge_windows(keyed, judged.filter("edge"), edges_at_once), "edge-windows")
    runs = inside.unionByName(edges).groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "windows")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                data = np.frombuffer((text.as_py() or "").encode("utf-8"), np.uint8)
                step = np.zeros(len(data) + 1, np.int64)
                if runs.is_valid:
                    start, windows = (runs.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(step, start, 1)
                    np.add.at(step, start + windows + WINDOW_BYTES - 1, -1)
                gone = np.cumsum(step)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return keyed.join(runs, ["doc", "text_key"], "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
