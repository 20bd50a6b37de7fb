"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent character n-grams in order of
frequency. A document is ranked the same way, and the language whose profile
is the least out of place wins (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400
LONGEST_NGRAM = 3
# Profiles are learned from at most this many labelled documents per language.
DOCS_PER_LANGUAGE = 1000

_BITS = 21  # a code point
_LETTER = np.zeros(0x110000, dtype=bool)


def _letters() -> np.ndarray:
    if not _LETTER[97]:
        _LETTER[:] = [chr(c).isalpha() for c in range(0x110000)]
    return _LETTER


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, count) of one text, n-grams being packed code points.

    Letters are lower-cased, everything between them is one space, and the
    text is padded with spaces, so word starts and ends have n-grams too.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype="<u4").astype(np.int64)
    codes[~_letters()[codes]] = 32
    keep = codes != 32
    keep[0] = True
    keep[1:] |= codes[:-1] != 32
    codes = codes[keep]
    grams, packed = [], np.zeros(len(codes), dtype=np.int64)
    for n in range(LONGEST_NGRAM):
        packed = (packed[:len(codes) - n] << _BITS) | codes[n:]
        grams.append(packed)
    found, counts = np.unique(np.concatenate(grams), return_counts=True)
    real = found != 32
    return found[real], counts[real]


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller packed value."""
    return grams[np.lexsort((grams, -counts))[:PROFILE_SIZE]]


def learn_profiles(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, list[int]]:
    """Profile of every ``lang`` value, from text and lang of labelled rows.

    Rows with a null text, lang or doc_id teach nothing. Of each language, the
    ``docs_per_language`` documents with the smallest hashes of their ids are
    read whole. The result has PROFILE_SIZE numbers per language.
    """
    usable = labelled.select("doc_id", "text", "lang").dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("_place", F.row_number().over(order))
              .filter(F.col("_place") <= docs_per_language).select("doc_id", "lang").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                grams, counts = ngram_counts(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    # The chosen ids are few: docs_per_language for each language code.
    totals = (usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles: dict[str, list[int]] = {}
    for row in (totals.withColumn("_place", F.row_number().over(top)).filter(F.col("_place") <= PROFILE_SIZE)
                .orderBy("lang", "_place").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Learned profiles, ready for comparison."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        every = np.unique(np.concatenate([np.array(p, np.int64) for p in profiles.values()] or [np.zeros(0, np.int64)]))
        self.grams = np.append(every, np.int64(-1))
        self.ranks = np.full((len(self.langs), len(self.grams)), -1, dtype=np.int64)
        for i, lang in enumerate(self.langs):
            self.ranks[i, np.searchsorted(every, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(self, text: str) -> tuple[str, float]:
        """The language least out of place and how well it fits: 1 for the
        profile itself, 0 for a text that shares no n-gram with it."""
        mine = ranked(*ngram_counts(text))
        if not len(mine) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams[:-1], mine)
        at[self.grams[at] != mine] = len(self.grams) - 1
        theirs = self.ranks[:, at]
        place = np.arange(len(mine))
        distance = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - place)).sum(axis=1)
        best = int(np.argmin(distance))
        return self.langs[best], float(1 - distance[best] / (PROFILE_SIZE * len(mine)))


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The rows of ``docs`` as (doc_id, lang_pred, score), judged by text alone.

    ``lang_pred`` is ``und`` with score 0 for a null text or one without any
    letter. Ties go to the language first in the alphabet. Repeated rows are
    judged each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            found = [known.nearest(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in some
    language: null texts and texts without any letter go. Where no profile could
    be learned, any text with a letter counts as being in some language."""

    def in_some_language(known: Profiles, text: str) -> bool:
        if not known.langs:
            return len(ngram_counts(text)[0]) > 0
        return known.nearest(text)[0] != UNDETERMINED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            keep = [in_some_language(known, text.as_py() or "") for text in batch["text"]]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no profile is learned from, so
    accuracy can be measured on them. A null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
