"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Every text becomes its set of distinct word shingles, named by a hash of the
   set, and a signature of b-bit MinHash values. Equal sets are one node.
2. Signatures are cut into chunks. By the pigeonhole principle two signatures
   within the distance threshold differ in at most one value of some chunk, so
   each chunk is indexed once for every value that may be wrong. All such pairs
   meet in a bucket.
3. Buckets that share nodes form candidate groups. Each text of a group is
   fetched once, and links are confirmed on full shingle sets.

No pairs are written out: what is needed is who is connected, so a group
compares a text only while it could still connect two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.embedding_duplicates import spanning_edges
from roadlens.llm.hashing import BASE, mix, shingles, utf8_slices
from roadlens.llm.storage import likely_in, stored
from roadlens.operators.spatial import connected_components

SHINGLE_WORDS = 5
SIGNATURE_VALUES = 64
# Deviations that a signature's distance may lie above its mean for a pair that
# is exactly as similar as the threshold.
DEVIATIONS = 4.5
# Text that one task compares at a time, and texts shared by all blocks of a
# group that is larger.
BLOCK_BYTES = 16 << 20
PIVOTS = 8

_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, SIGNATURE_VALUES, dtype=np.uint64) | np.uint64(1)


def chunk_bounds(percent: int) -> np.ndarray:
    """Bounds of the signature's chunks, so many that a pair within the distance
    threshold has at most one differing value in one of them."""
    apart = 1 - percent / 100
    distance = SIGNATURE_VALUES * apart + DEVIATIONS * math.sqrt(SIGNATURE_VALUES * apart * (1 - apart))
    chunks = min(int(distance) // 2 + 1, SIGNATURE_VALUES // 2)
    return np.linspace(0, SIGNATURE_VALUES, chunks + 1).astype(int)


def _set_ids(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A 64-bit name for each run of distinct shingle hashes, whatever their order."""
    return mix(np.add.reduceat(mix(values), firsts)).view(np.int64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, bytes, set_id, signature) of every row; set_id and
    signature are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in utf8_slices(batch["text"]):
                row, values = shingles(data, offsets, SHINGLE_WORDS)
                n = np.bincount(row, minlength=len(offsets) - 1)
                has = np.flatnonzero(n)
                ids, signatures = np.zeros(len(n), np.int64), np.zeros((len(n), SIGNATURE_VALUES), np.uint16)
                if len(has):
                    starts = np.searchsorted(row, has)
                    ids[has] = _set_ids(values, starts)
                    for k, a in enumerate(_MULTIPLIERS):
                        signatures[has, k] = np.minimum.reduceat(values * a, starts) >> np.uint64(24) & np.uint64(0xFFFF)
                packed = [s.tobytes() if full else None for s, full in zip(signatures, n > 0, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(n)), pa.array(n), pa.array(np.diff(offsets)),
                     pa.array(ids, mask=n == 0), pa.array(packed, pa.binary())],
                    ["doc_id", "n_shingles", "bytes", "set_id", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, bytes long, set_id long, signature binary")


def candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) edges that connect all sets which meet in a bucket.

    There is one bucket for each chunk and each value of it that may differ. What
    meets within a batch is connected on the spot, by one edge less than there are
    sets, and then goes to its buckets under one name. So of many copies, each
    batch sends a single set on. The rest is one shuffle by bucket, where each
    set is connected to the one before it.
    """
    bounds = chunk_bounds(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["set_id"].to_numpy()
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SIGNATURE_VALUES)
            buckets, firsts, met, others = [], [], [], []
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                for wrong in range(low, high):
                    key = np.full(len(values), wrong, np.uint64)
                    for k in range(low, high):
                        if k != wrong:
                            key = mix(key * np.uint64(BASE) + values[:, k])
                    bucket, first, group = np.unique(key, return_index=True, return_inverse=True)
                    later = np.flatnonzero(first[group] != np.arange(len(ids)))
                    buckets.append(bucket)
                    firsts.append(first)
                    met.append(ids[first[group[later]]])
                    others.append(ids[later])
            smallest, member = spanning_edges(np.concatenate(met), np.concatenate(others))
            place = np.searchsorted(np.append(member, ids.max()), ids)
            name = np.where(np.append(member, 0)[place] == ids, np.append(smallest, 0)[place], ids)
            sent = name[np.concatenate(firsts)]
            # Finished edges need no bucket; a place of their own spreads them.
            for key, to, by in ((np.concatenate(buckets), sent, sent), (mix(member.view(np.uint64)), member, smallest)):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(to), pa.array(by)], ["bucket", "set_id", "met"])

    met = sets.select("set_id", "signature").mapInArrow(run, "bucket long, set_id long, met long")
    before = F.lag("set_id").over(Window.partitionBy("bucket").orderBy("set_id"))
    return (met.withColumn("_before", before)
            .select(F.when(F.col("met") == F.col("set_id"), F.col("_before")).otherwise(F.col("met")).alias("src"),
                    F.col("set_id").alias("dst")).filter("src is not null").distinct())


def linked_components(sizes: np.ndarray, row: np.ndarray, values: np.ndarray, labels: np.ndarray,
                      percent: int) -> np.ndarray:
    """Smallest member of each member's component, where members are linked if
    their sets' similarity is at least ``percent``.

    ``row`` and ``values`` list every member's distinct shingles, and members of
    equal ``labels`` are known to be connected. A member is compared with all
    others unless all that were not compared yet are connected already.
    """
    _, component = np.unique(labels, return_inverse=True)
    waiting = np.ones(len(sizes), dtype=bool)
    _, shingle = np.unique(values, return_inverse=True)
    by_shingle = np.argsort(shingle, kind="stable")
    holders = row[by_shingle]
    first = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    begin = np.concatenate([[0], np.cumsum(sizes)])
    while True:
        counts = np.bincount(component[waiting], minlength=len(sizes))
        present = np.flatnonzero(counts)
        if len(present) < 2:
            break
        member = int(np.flatnonzero(waiting & (component == present[np.argmin(counts[present])]))[0])
        mine = shingle[begin[member]:begin[member + 1]]
        lengths = first[mine + 1] - first[mine]
        places = np.repeat(first[mine] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[places], minlength=len(sizes))
        linked = 100 * shared >= percent * (sizes + sizes[member] - shared)
        touched = np.unique(component[linked])
        component[np.isin(component, touched)] = touched[0]
        waiting[member] = False
    smallest = np.full(len(sizes), len(sizes))
    np.minimum.at(smallest, component, np.arange(len(sizes)))
    return smallest[component]


def _confirmed_edges(members: DataFrame, percent: int) -> DataFrame:
    """(src, dst) edges that connect the linked members of each (part, block).

    ``members`` has part, block, set_id, label and text. A text whose set isn't
    the one asked for (another row with the same doc_id) is left out.
    """

    def link(group: pd.DataFrame) -> pd.DataFrame:
        rows, values, base = [], [], 0
        for _, data, offsets in utf8_slices(pa.array(group["text"], pa.string())):
            row, found = shingles(data, offsets, SHINGLE_WORDS)
            rows.append(row + base)
            values.append(found)
            base += len(offsets) - 1
        row, found = np.concatenate(rows), np.concatenate(values)
        sizes = np.bincount(row, minlength=base)
        own = np.zeros(base, bool)
        has = np.flatnonzero(sizes)
        own[has] = _set_ids(found, np.searchsorted(row, has)) == group["set_id"].to_numpy()[has]
        place = np.cumsum(own) - 1
        ids, labels = group["set_id"].to_numpy()[own], group["label"].to_numpy()[own]
        smallest = linked_components(sizes[own], place[row[own[row]]], found[own[row]], labels, percent)
        joined = smallest != np.arange(len(ids))
        return pd.DataFrame({"src": ids[smallest[joined]], "dst": ids[joined]})

    return members.groupBy("part", "block").applyInPandas(link, "src long, dst long")


def link_groups(parts: DataFrame, sets: DataFrame, docs: DataFrame, percent: int,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(v, label): the components of the sets linked within candidate groups.

    ``parts`` names the candidate group of every set with candidates. A group of
    more than ``block_bytes`` of text is dealt out to blocks, all of which also
    get the group's most frequent texts. What that leaves outside the group's
    largest component is dealt to slices of ``block_bytes``. Each slice is then
    compared with every other slice and with every block of the largest
    component, one pair at a time, so no pair that could connect anything is left
    out and no comparison holds more than two of them.
    """
    members = parts.join(sets.select(F.col("set_id").alias("v"), "rep", "copies", "bytes"), "v")
    blocks = members.groupBy("label").agg(F.ceil(F.sum("bytes") / block_bytes).alias("blocks"))
    dealt = stored(members.join(blocks, "label").select(
        F.col("label").alias("part"), F.col("v").alias("set_id"), "rep", "copies", "blocks",
        F.pmod(F.xxhash64("v"), F.col("blocks")).alias("block")), "candidate-groups")
    texts = likely_in(docs.select(F.col("doc_id").alias("rep"), "text"), dealt, "rep")
    texts = stored(dealt.select("rep", "set_id", "part", "copies", "blocks", "block").join(texts, "rep"), "candidate-texts")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    common = Window.partitionBy("part").orderBy(F.desc("copies"), "set_id")
    large = texts.filter("blocks > 1")
    pivots = large.withColumn("_place", F.row_number().over(common)).filter(F.col("_place") <= PIVOTS)
    columns = ["part", "block", "set_id", "label", "text"]
    first = texts.withColumn("label", F.col("set_id"))
    shared = pivots.withColumn("label", F.col("set_id")).withColumn("_own", F.col("block")).withColumn("block", everywhere)
    edges = stored(_confirmed_edges(
        first.select(*columns).unionByName(shared.filter("block != _own").select(*columns)), percent), "links")
    found = connected_components(edges)
    if large.isEmpty():
        return found
    labelled = stored(large.join(found.withColumnsRenamed({"v": "set_id"}), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id")), "labelled-groups")
    size = F.struct("members", "label")
    largest = labelled.groupBy("part", "label").agg(F.count("*").alias("members"), F.sum(F.octet_length("text")).alias("bytes")).groupBy(
        "part").agg(F.max_by("label", size).alias("_largest"),
                    F.ceil((F.sum("bytes") - F.max_by("bytes", size)) / block_bytes).alias("slices"))
    # Slices are numbered first, then the blocks of the largest component, which need no comparison with each other.
    inside, places = F.col("label") == F.col("_largest"), F.col("slices") + F.col("blocks")
    placed = labelled.join(largest, "part").filter("slices > 0").withColumn(
        "_own", F.when(inside, F.col("slices") + F.col("block")).otherwise(F.pmod(F.xxhash64("set_id"), F.col("slices")))).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("slices")).otherwise(places) - 1))).filter("_own != _other")
    pairs = placed.withColumn("block", F.least("_own", "_other") * places + F.greatest("_own", "_other"))
    more = _confirmed_edges(pairs.select(*columns), percent)
    return connected_components(stored(edges.unionByName(more), "more-links"))


def near_duplicates(docs: DataFrame, percent: int = 80, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Rows are linked if their shingle sets' Jaccard similarity is at least
    ``percent`` / 100; ``component_id`` is the smallest doc_id reachable by
    links, and ``kept`` marks the row that carries it. A text of fewer than five
    words is one shingle; null, empty and blank texts have none and link with
    nothing. Repeated rows are equal and all keep their mark. A row without a
    doc_id links with equal texts only and is kept where its component has no
    doc_id at all.
    """
    prints = stored(fingerprints(docs), "fingerprints")
    sets = stored(prints.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bytes").alias("bytes"),
        F.first("signature").alias("signature")), "shingle-sets")
    parts = connected_components(candidate_edges(sets, percent))
    links = link_groups(parts, sets, docs, percent, block_bytes)
    component = stored(sets.select("set_id", "rep").join(links.withColumnsRenamed({"v": "set_id"}), "set_id", "left")
                       .withColumn("label", F.coalesce("label", "set_id")), "components")
    smallest = component.groupBy("label").agg(F.min("rep").alias("component_id"))
    of_set = stored(component.join(smallest, "label").select("set_id", "component_id"), "component-ids")
    return (prints.select("doc_id", "n_shingles", "set_id").join(of_set, "set_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, one for each component of
    near-duplicates: the one with the smallest doc_id. Rows without a doc_id and
    texts without words stay; of fully repeated documents one row stays."""
    kept = stored(near_duplicates(docs, percent).filter("kept and doc_id is not null").select("doc_id").distinct(), "kept-ids")
    copy = Window.partitionBy("doc_id", "_text").orderBy(F.lit(0))
    named = docs.join(kept, "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    once = named.withColumn("_copy", F.row_number().over(copy)).filter("_copy = 1").select(*docs.columns)
    return once.unionByName(docs.filter("doc_id is null"))
