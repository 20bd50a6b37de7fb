"""Scores of texts under an n-gram model: word pairs with interpolated modified
Kneser-Ney smoothing.

Spark counts words, then pairs of words. Tasks count within large slices of text and
pass on sorted keys with their counts, dealt by hash, so that a common word or pair
is one entry per slice and each slot holds its share of the keys, however often they
occur. A slot's keys end up as one sorted array of 64-bit values in the shared folder,
with their counts beside them.

Scoring tasks map these arrays into memory and search them for a slice's distinct
words and pairs. Only the pages that a search touches are read, one slot at a time.
Where the shared folder is no file system of the machine, a slot's arrays are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import mix, unmix, utf8_slices, words
from roadlens.llm.storage import stored
from roadlens.session import new_run_folder

# Text whose keys share one slot.
SLOT_BYTES = 32 << 20
# Discounts for counts of 1, 2 and more, where a corpus is too small to derive them.
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)

_END = np.uint64(0)  # ends a text and comes before its first word
_SLICE_BYTES = 4 << 20
_TOKENS_AT_ONCE = 4 << 20
_TYPES = {"key": "<u8", "n": "<i8", "pair_n": "<f4", "before": "<u4", "once": "<u4", "twice": "<u4", "more": "<u4"}
# What is known of a word: how many words come before it, and how many follow it once, twice and more often.
_NEIGHBOURS = ("once", "twice", "more", "before")
_PARCEL = "slot int, keys binary, counts binary, sizes array<long>"


class HashArrays(NamedTuple):
    """Sorted 64-bit keys in files, by their leading ``bits``; a key's id is its rank."""

    folder: str
    bits: int
    first_ids: np.ndarray

    def column(self, slot: int, name: str) -> np.ndarray:
        if self.first_ids[slot] == self.first_ids[slot + 1]:
            return np.zeros(0, _TYPES[name])
        store, path = fs.FileSystem.from_uri(f"{self.folder}/{slot}.{name}")
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, _TYPES[name], "r")
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read(), _TYPES[name])

    def look_up(self, keys: np.ndarray, *names: str) -> tuple[np.ndarray, ...]:
        """Ids of sorted ``keys``, -1 where missing, and their values, 0 where missing."""
        ids, values = np.full(len(keys), -1), [np.zeros(len(keys)) for _ in names]
        for slot, part in _by_slot(slots_of(keys, self.bits)):
            own = self.column(slot, "key")
            if len(own):
                place = np.minimum(np.searchsorted(own, keys[part]), len(own) - 1)
                hit = np.flatnonzero(own[place] == keys[part])
                ids[part.start + hit] = self.first_ids[slot] + place[hit]
                for name, value in zip(names, values, strict=True):
                    value[part.start + hit] = self.column(slot, name)[place[hit]]
        return ids, *values


class LanguageModel(NamedTuple):
    words: HashArrays
    pairs: HashArrays
    n_tokens: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    # Share that word frequencies leave to all words alike, unknown ones included.
    unseen: float


def slots_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)


def _by_slot(slots: np.ndarray) -> Iterator[tuple[int, slice]]:
    cuts = [0, *(np.flatnonzero(np.diff(slots)) + 1).tolist(), len(slots)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if start < end:
            yield int(slots[start]), slice(start, end)


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _parcels(keys: np.ndarray, slot_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count the keys and deal them out by slot."""
    found, counts = np.unique(keys, return_counts=True)
    for slot, part in _by_slot(slot_of(found)):
        yield _row(slot, _planes(np.diff(found[part], prepend=np.uint64(0))), _planes(counts[part]), None)


def _row(slot: int, keys: bytes | None, counts: bytes | None, sizes: list[int] | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([keys], pa.binary()), pa.array([counts], pa.binary()),
                                       pa.array([sizes], pa.list_(pa.int64()))], ["slot", "keys", "counts", "sizes"])


def _merged(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of one slot's parcels and their total counts."""
    keys = np.concatenate([np.cumsum(_from_planes(k.as_buffer())) for k in parcels["keys"]])
    counts = np.concatenate([_from_planes(c.as_buffer()) for c in parcels["counts"]]).astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def _write(folder: str, slot: int, **columns: np.ndarray) -> None:
    """Store a slot's arrays. Each file appears whole; a repeated task finds it there."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    for name, values in columns.items():
        if store.get_file_info(f"{path}/{slot}.{name}").type != fs.FileType.NotFound:
            continue
        draft = f"{path}/{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            out.write(values.astype(_TYPES[name]).tobytes())
        store.move(draft, f"{path}/{slot}.{name}")


def _histogram(counts: np.ndarray) -> list[int]:
    """How many entries there are, and how many have a count of 1, 2, 3 and 4."""
    return [len(counts), *np.bincount(counts[counts <= 4], minlength=5)[1:].tolist()]


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and more (Chen and Goodman, 1998)."""
    out = [0.0, *USUAL_DISCOUNTS]
    if ones and twos and threes:
        share = ones / (ones + 2 * twos)
        for k, (n, above) in enumerate([(ones, twos), (twos, threes), (threes, fours)], 1):
            derived = k - (k + 1) * share * above / n
            out[k] = derived if 0 < derived <= k else out[k]
    return np.array(out)


def token_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token hashes, end of every row's tokens) of slices of a column.
    Every text ends with an end token. So does a slice, and as ``np.roll`` puts its
    last token before its first, every text also begins after an end token."""
    for row, data, offsets in utf8_slices(texts, _SLICE_BYTES):
        starts, _, hashes = words(data, offsets)
        ends = np.searchsorted(starts, offsets[1:]) + np.arange(1, len(offsets))
        is_word = np.ones(ends[-1], bool)
        is_word[ends - 1] = False
        tokens = np.full(ends[-1], _END)
        tokens[is_word] = hashes
        yield row, tokens, ends


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64))


def _counted(docs: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray], bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for _, tokens, _ in token_slices(batch["text"]):
                waiting.append(keys_of(tokens))
                if sum(map(len, waiting)) >= _TOKENS_AT_ONCE:
                    yield from _parcels(np.concatenate(waiting), lambda k: slots_of(k, bits))
                    waiting = []
        if waiting:
            yield from _parcels(np.concatenate(waiting), lambda k: slots_of(k, bits))

    return docs.select("text").mapInArrow(run, _PARCEL)


def _reduced(parcels: DataFrame, run: Callable[[int, pa.Table], Iterator[pa.RecordBatch]], name: str) -> tuple[DataFrame, dict[int, list[int]]]:
    """``run`` on every slot: the parcels it passes on, and each slot's sizes."""

    def of_slot(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(run(key[0].as_py(), table))

    made = stored(parcels.groupBy("slot").applyInArrow(of_slot, _PARCEL), name)
    sizes = made.filter("sizes is not null").select("slot", "sizes").collect()  # a few numbers per slot
    return made.filter("sizes is null"), {r.slot: r.sizes for r in sizes}


def _first_ids(sizes: dict[int, list[int]], bits: int) -> np.ndarray:
    return np.cumsum([0, *(sizes[s][0] if s in sizes else 0 for s in range(1 << bits))])


def learn(docs: DataFrame) -> LanguageModel:
    """Count the words and word pairs of all ``text`` values; null texts are empty."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // SLOT_BYTES).bit_length()
    word_folder, pair_folder = new_run_folder(spark, "word-arrays"), new_run_folder(spark, "pair-arrays")

    def write_words(slot: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, counts = _merged(parcels)
        _write(word_folder, slot, key=keys, n=counts)
        yield _row(slot, None, None, [len(keys), int(counts.sum())])

    _, sizes = _reduced(_counted(docs, lambda tokens: tokens, bits), write_words, "word-sizes")
    known = HashArrays(word_folder, bits, _first_ids(sizes, bits))
    if known.first_ids[-1] >= 1 << 32:
        raise ValueError(f"{known.first_ids[-1]} distinct words; pairs are packed from ids of 32 bits")

    def pairs_of(tokens: np.ndarray) -> np.ndarray:
        distinct, place = np.unique(tokens, return_inverse=True)
        ids = known.look_up(distinct)[0][place]
        return _pair_keys(np.roll(ids, 1), ids)

    def write_pairs(slot: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, counts = _merged(parcels)
        _write(pair_folder, slot, key=keys, pair_n=counts)
        yield _row(slot, None, None, _histogram(counts))
        both = unmix(keys)
        follows = (both >> np.uint64(32)) * np.uint64(4) + np.minimum(counts - 1, 2).astype(np.uint64)
        before = (both & np.uint64(0xFFFFFFFF)) * np.uint64(4) + np.uint64(3)
        yield from _parcels(np.concatenate([follows, before]),
                            lambda k: np.searchsorted(known.first_ids, (k >> np.uint64(2)).astype(np.int64), "right") - 1)

    neighbours, pair_sizes = _reduced(_counted(docs, pairs_of, bits), write_pairs, "pair-sizes")

    def write_neighbours(slot: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, counts = _merged(parcels)
        table = np.zeros((known.first_ids[slot + 1] - known.first_ids[slot], 4), np.int64)
        table[(keys >> np.uint64(2)).astype(np.int64) - known.first_ids[slot], (keys & np.uint64(3)).astype(np.int64)] = counts
        _write(word_folder, slot, **dict(zip(_NEIGHBOURS, table.T, strict=True)))
        yield _row(slot, None, None, _histogram(table[:, 3]))

    _, before_sizes = _reduced(neighbours, write_neighbours, "neighbour-sizes")

    def total(found: dict[int, list[int]]) -> list[int]:
        return np.sum([*found.values(), [0] * 5], axis=0).tolist()

    n_words, *few = total(before_sizes)
    n_pairs, *few_pairs = total(pair_sizes)
    word_discounts = discounts(*few)
    taken_off = word_discounts[1:] @ [few[0], few[1], n_words - few[0] - few[1]]
    return LanguageModel(known, HashArrays(pair_folder, bits, _first_ids(pair_sizes, bits)), sum(s[1] for s in sizes.values()),
                         word_discounts, discounts(*few_pairs), float(taken_off / n_pairs) if n_pairs else 1.0)


def _token_scores(tokens: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token whether it is known, and its log10 probability by word counts
    alone (one added to each) and by the model."""
    n_words, n_pairs = int(model.words.first_ids[-1]), int(model.pairs.first_ids[-1])
    distinct, word = np.unique(tokens, return_inverse=True)
    ids, n, before, *followed = model.words.look_up(distinct, "n", "before", "once", "twice", "more")
    alone = np.log10((n + 1) / (model.n_tokens + n_words + 1))
    lower = (before - model.word_discounts[np.minimum(before, 3).astype(int)]) / max(n_pairs, 1) + model.unseen / (n_words + 1)
    left_over = np.where(ids < 0, 1.0, model.pair_discounts[1:] @ np.array(followed) / np.maximum(n, 1))
    previous = np.roll(word, 1)
    chance = left_over[previous] * lower[word]
    both = np.flatnonzero((ids[word] >= 0) & (ids[previous] >= 0))
    keys, place = np.unique(_pair_keys(ids[previous[both]], ids[word[both]]), return_inverse=True)
    together = model.pairs.look_up(keys, "pair_n")[1]
    together -= model.pair_discounts[np.minimum(together, 3).astype(int)]
    chance[both] += together[place] / n[previous[both]]
    return ids[word] >= 0, alone[word], np.log10(chance)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity) of every document.

    Tokens are words, A-Z in lower case, and one end token. ``n_known`` counts those
    that the model has seen among its ``train_tokens``. ``score`` is the log10
    probability of the whole text, and ``base_score`` that by word counts alone, one
    added to each. Null and empty texts are just an end token. Repeated rows are
    scored each, null ids are kept, other columns are ignored. A model of an empty
    table gives every token the probability 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tokens, ends in token_slices(batch["text"]):
                starts = np.append(0, ends[:-1])
                known, alone, chance = (np.add.reduceat(v, starts) for v in _token_scores(tokens, model))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(ends)), pa.array(ends - starts), pa.array(known), pa.array(np.full(len(ends), model.n_tokens)),
                     pa.array(alone), pa.array(chance), pa.array(10 ** (-chance / (ends - starts)))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
