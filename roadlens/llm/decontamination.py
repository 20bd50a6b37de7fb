"""Benchmark decontamination: rare n-gram seeds and Smith-Waterman alignment.

Word n-grams of the test items are looked up in all training texts. Each item's
rarest n-grams in the corpus are its seeds. Where a text holds a seed, the
passage around it is aligned with the whole item, which finds copies with
changed, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import BASE, mix, utf8_slices, words

SEED_WORDS = 3
# The share of an item's n-grams, rarest first, that serve as seeds.
SEED_SHARE = 0.9
MATCH, MISMATCH, GAP = 2, -1, -1
# Alignment score of a leak as a share of a perfect copy's score.
LEAK_SCORE = 0.5
# Test items compared in one pass over the corpus; more take more passes.
ITEMS_PER_PASS = 50_000

_SLOTS = 20  # bits of the table that rules out most n-grams at once


def _ngrams(hashes: np.ndarray) -> np.ndarray:
    """Hash of every run of SEED_WORDS words."""
    n = max(0, len(hashes) - SEED_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for j in range(SEED_WORDS):
        out = out * np.uint64(BASE) + hashes[j:j + n]
    return mix(out)


class Seeds:
    """n-grams of the test items, sorted for lookup, with their items and places."""

    def __init__(self, items: list[np.ndarray], wanted: np.ndarray | None = None):
        grams = [_ngrams(i) for i in items]
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])
        gram = np.concatenate(grams or [np.zeros(0, np.uint64)])
        if wanted is not None:
            gram, item, place = gram[wanted], item[wanted], place[wanted]
        order = np.argsort(gram, kind="stable")
        self.gram, self.item, self.place, self.order = gram[order], item[order], place[order], order
        self.known = np.zeros(1 << _SLOTS, dtype=bool)
        self.known[self.gram >> np.uint64(64 - _SLOTS)] = True

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(word hashes, first word of each row, places of known n-grams, their
        first index in ``gram``)."""
        starts, _, hashes = words(data, offsets)
        first = np.searchsorted(starts, offsets)
        grams = _ngrams(hashes)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _SLOTS)])
        found = np.searchsorted(self.gram, grams[at])
        inside = np.searchsorted(first, at, "right") == np.searchsorted(first, at + SEED_WORDS - 1, "right")
        real = inside & (found < len(self.gram))
        real[real] = self.gram[found[real]] == grams[at[real]]
        return hashes, first, at[real], found[real]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """(score, end) of the best local alignment of two word sequences."""
    steps = np.arange(len(passage) + 1) * GAP
    above, best, end = np.zeros(len(passage) + 1, int), 0, 0
    for word in item:
        here = np.maximum(above + GAP, 0)
        here[1:] = np.maximum(here[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        here = np.maximum.accumulate(here - steps) + steps  # gaps in the item
        top = int(here.argmax())
        if here[top] > best:
            best, end = int(here[top]), top
        above = here
    return best, end


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for _, data, offsets in utf8_slices(pa.array(texts, pa.string())):
        starts, _, hashes = words(data, offsets)
        out += np.split(hashes, np.searchsorted(starts, offsets[1:-1]))
    return out


def _count_seeds(docs: DataFrame, items: list[np.ndarray]) -> np.ndarray:
    """How often each n-gram of the items occurs in the corpus, in item order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = Seeds(items)
        total = np.zeros(len(seeds.gram) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in utf8_slices(batch["text"]):
                total += np.bincount(seeds.hits(data, offsets)[3], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    seeds = Seeds(items)
    by_first = np.zeros(len(seeds.gram), np.int64)
    for gram, n in rows:
        by_first[gram] = n
    out = np.zeros(len(seeds.gram), np.int64)
    out[seeds.order] = by_first[np.searchsorted(seeds.gram, seeds.gram)]
    return out


def rare_seeds(items: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Marks the rarest SEED_SHARE of each item's n-grams, at least one."""
    wanted, at = np.zeros(len(counts), bool), 0
    for item in items:
        n = max(0, len(item) - SEED_WORDS + 1)
        rarest = np.argsort(counts[at:at + n], kind="stable")[:int(np.ceil(n * SEED_SHARE))]
        wanted[at + rarest] = True
        at += n
    return wanted


def _matches(texts: pa.Array, seeds: Seeds, items: list[np.ndarray], least: float) -> Iterator[tuple[int, int, float, int]]:
    """(row, item, score, end word) of every item found in a column of texts."""
    for base, data, offsets in utf8_slices(texts):
        hashes, first, places, found = seeds.hits(data, offsets)
        after = np.searchsorted(seeds.gram, seeds.gram[found], "right")
        row_of = np.searchsorted(first, places, "right") - 1
        begins: dict[tuple[int, int], set[int]] = {}
        for at, row, low, high in zip(*(x.tolist() for x in (places, row_of, found, after)), strict=True):
            for k in range(low, high):
                begins.setdefault((row, int(seeds.item[k])), set()).add(at - int(seeds.place[k]))
        for (row, item), diagonals in begins.items():
            text = hashes[first[row]:first[row + 1]]
            score, end = _best_passage(items[item], text, sorted(d - int(first[row]) for d in diagonals))
            if score >= least:
                yield base + row, item, score, end


def _best_passage(item: np.ndarray, text: np.ndarray, diagonals: list[int]) -> tuple[float, int]:
    """Best share of a perfect score, and where it ends, among the passages that
    would start at ``diagonals``; passages that overlap are aligned as one."""
    slack = len(item) // 2 + SEED_WORDS
    best, low = (0.0, 0), None
    for k, begin in enumerate(diagonals):
        low = begin if low is None else low
        if k + 1 < len(diagonals) and diagonals[k + 1] <= begin + slack:
            continue
        start = max(0, low - slack)
        score, end = align(item, text[start:begin + len(item) + slack])
        best = max(best, (score / (MATCH * len(item)), start + end))
        low = None
    return best


def _passes(docs: DataFrame, benchmark: DataFrame) -> Iterator[tuple[list[int | None], list[np.ndarray], np.ndarray]]:
    """(ids, word hashes, wanted seeds) of the items of each pass."""
    items = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        hashes = _word_hashes([r["text"] for r in rows])
        yield [r["item_id"] for r in rows], hashes, rare_seeds(hashes, _count_seeds(docs, hashes))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAK_SCORE) -> DataFrame:
    """(doc_id, item_id, score, end_word) of every text that holds a test item.

    ``score`` is the best alignment's share of a perfect copy's score, at least
    ``least``, and ``end_word`` the number of words up to its end. Test items of
    fewer than three words and null or empty texts match nothing. Repeated rows
    of either table are reported each. Items are compared in passes of
    ITEMS_PER_PASS, so what each task holds does not grow with the benchmark.
    """

    def scan(ids: list[int | None], items: list[np.ndarray], wanted: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seeds = Seeds(items, wanted)
            for batch in batches:
                rows, item, score, end = list(zip(*_matches(batch["text"], seeds, items, least), strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array([ids[i] for i in item], pa.int64()),
                     pa.array(score, pa.float64()), pa.array(end, pa.int64())], ["doc_id", "item_id", "score", "end_word"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, score double, end_word long")

    return reduce(DataFrame.unionByName, (scan(*one) for one in _passes(docs, benchmark)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAK_SCORE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no test item."""

    def clean(kept: DataFrame, one: tuple[list[int | None], list[np.ndarray], np.ndarray]) -> DataFrame:
        _, items, wanted = one

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seeds = Seeds(items, wanted)
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[match[0] for match in _matches(batch["text"], seeds, items, least)]] = False
                yield batch.filter(pa.array(keep))

        return kept.mapInArrow(run, kept.schema)

    return reduce(clean, _passes(docs, benchmark), docs)
