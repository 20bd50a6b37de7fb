"""Groups of spelling variants: words that are one edit apart, found in a trie.

The trie is a table of edges, and all words walk down it together. A state is a
word, its position, a node and the edits made so far; one join with the edge table
takes every state to the next node. A state that ends at a word with one edit has
found a neighbour.

Three things keep the frontier small:

- Nodes with a single way on are skipped: an edge carries the text up to the next
  branch, and states that don't match it end at once.
- Before the edit, a word is on its own path, so its states there are known. The edit
  itself is made where two paths part.
- Two words that are one edit apart agree in their first or in their last half. Words
  are therefore walked forwards and backwards, each time from their middle on, where
  nodes have few branches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.hashing import BASE, mix
from roadlens.llm.storage import likely_in, stored

RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
# A form must be so many times as frequent as its variant.
FORM_FACTOR = 10

_STATES_BYTES = 4 << 20
_END = 2**31 - 1


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """(word, n): runs of letters with A-Z in lower case, and how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                if text.is_valid:  # bytes have only A-Z lower-cased
                    found.update(RUN.findall(text.as_py().encode().lower().decode()))
            words = [w for w in found if len(w) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())],
                                             ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= least_occurrences)


def trie_steps(words: DataFrame) -> DataFrame:
    """One row for every node on the second half of a word's path, forwards and
    backwards: ``backwards``, ``text``, ``n``, ``depth``, ``node`` (a hash of the
    first ``depth`` letters), and the codes of the next two letters, 0 at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            for backwards in (False, True):
                texts = [w[::-1] for w in words] if backwards else words
                letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
                length = np.array([len(w) for w in texts], np.int64)
                start = np.cumsum(length) - length
                place = (np.arange(len(letters)) - np.repeat(start, length)).astype(np.uint64)
                hashes = np.append(np.uint64(0), np.cumsum(mix(letters * np.uint64(BASE) + place)))
                steps = length - length // 2 + 1
                row = np.repeat(np.arange(len(texts)), steps)
                depth = np.arange(len(row)) - np.repeat(np.cumsum(steps) - steps, steps) + length[row] // 2
                node = mix(hashes[start[row] + depth] - hashes[start[row]] + np.uint64(backwards)).view(np.int64)
                padded = np.append(letters, np.zeros(2, np.uint64)).astype(np.int32)
                ahead = [np.where(depth + k < length[row], padded[start[row] + depth + k], 0).astype(np.int32) for k in (0, 1)]
                cuts = np.flatnonzero(np.diff(np.cumsum(length[row]) // _STATES_BYTES)) + 1
                column, counts = pa.array(texts, pa.string()), batch["n"]
                for part in np.split(np.arange(len(row)), cuts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), backwards)), column.take(pa.array(row[part])), counts.take(pa.array(row[part])),
                         pa.array(depth[part].astype(np.int32)), pa.array(node[part]), *(pa.array(a[part]) for a in ahead)],
                        ["backwards", "text", "n", "depth", "node", "next", "after"])

    return words.select("word", "n").mapInArrow(
        run, "backwards boolean, text string, n long, depth int, node long, next int, after int")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` that differ by exactly one
    inserted, deleted or replaced letter, in both directions."""
    branches = stored(trie_steps(words).groupBy("node").agg(F.min("next").alias("_a"), F.max("next").alias("_b"))
                      .filter("_a != _b").select("node"), "trie-branches")
    below = Window.partitionBy("backwards", "text").orderBy("depth")
    path = stored(likely_in(trie_steps(words), branches, "node").join(branches, "node").withColumns({
        "to_node": F.lead("node").over(below), "to_depth": F.lead("depth").over(below)}), "trie-paths")
    # All words below an edge branch next at the same node; without one, there is a single word.
    edges = stored(path.groupBy("node", F.col("next").alias("letter")).agg(
        F.min_by(F.struct("to_node", "to_depth", F.col("text").alias("via"), F.col("n").alias("via_n")), "text").alias("_e"))
        .select("node", "letter", "_e.*"), "trie-edges")

    def follows(at: Column, shift: int | Column) -> Column:
        """Whether the word, ``shift`` letters ahead of the node, goes on like the edge."""
        length = F.coalesce("to_depth", F.lit(_END)) - at
        return F.substring("text", at + shift + 1, length) == F.substring("via", at + 1, length)

    depth, letter, own = F.col("depth"), F.col("letter"), F.col("next")
    replaced = (letter > own) & follows(depth + 1, 0)
    deleted = (letter != own) & (letter == F.col("after")) & follows(depth, 1)
    edit = F.explode(F.filter(F.array(F.when(replaced, 0), F.when(deleted, 1)), lambda s: s.isNotNull()))
    state = ["backwards", "text", "n", "shift", "to_node", "to_depth", "via", "via_n"]
    frontier = stored(path.drop("to_node", "to_depth").join(edges, "node").filter(
        (own != 0) & (replaced | deleted) & (F.substring("text", F.lit(1), depth) == F.substring("via", F.lit(1), depth)))
        .withColumn("shift", edit).select(*state), "frontier")
    reached = []
    while not frontier.isEmpty():
        reached.append(frontier.filter("to_node is null"))
        open_ = frontier.filter("to_node is not null").select(
            "backwards", "text", "n", "shift", F.col("to_node").alias("node"), F.col("to_depth").alias("depth"))
        letter_ahead = F.ascii(F.substring("text", depth + F.col("shift") + 1, F.lit(1)))
        frontier = stored(open_.withColumn("letter", letter_ahead).join(edges, ["node", "letter"]).filter(
            follows(depth, F.col("shift"))).select(*state), "frontier")
    if not reached:
        reached = [frontier]

    def forwards(column: str) -> Column:
        return F.when(F.col("backwards"), F.reverse(column)).otherwise(F.col(column))

    pairs = reduce(DataFrame.unionByName, reached).select(
        forwards("text").alias("word"), "n", forwards("via").alias("near"), F.col("via_n").alias("near_n"))
    mirrored = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(mirrored).repartition("word").dropDuplicates(["word", "near"])


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, form, form_n, root) of words with a form. Frequencies grow at least
    tenfold along a chain of forms, so a few doublings reach its end."""
    chains = stored(forms.withColumn("root", F.col("form")), "form-chains")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        longer = stored(chains.join(further, "root", "left").select(
            "word", "form", "form_n", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("moved")), "form-chains")
        chains = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return chains


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES,
                      form_factor: int = FORM_FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``docs``.

    Words are runs of letters, A-Z in lower case, of at least ``least_letters``
    letters that occur ``least_occurrences`` times. ``n_near`` counts the words one
    edit away. A word's ``form`` is the most frequent of these (of equally frequent
    ones the smallest) if it is at least ``form_factor`` times as frequent as the
    word, else null. ``root`` is reached by following forms, and is the word itself
    where it has none. Null and empty texts have no words; repeated rows count each;
    other columns are ignored.
    """
    words = stored(word_counts(docs, least_letters, least_occurrences), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("_n"), "near"))
    near = stored(near_words(words).groupBy("word").agg(F.first("n").alias("n"), F.count("*").alias("n_near"), best.alias("_best")), "near-words")
    forms = near.filter(-F.col("_best._n") >= form_factor * F.col("n")).select(
        "word", F.col("_best.near").alias("form"), (-F.col("_best._n")).alias("form_n"))
    return words.join(near.select("word", "n_near"), "word", "left").join(_with_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
