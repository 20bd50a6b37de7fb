"""Byte-level BPE encoding and decoding with published rank files.

A text is split into pre-tokens by the vocabulary's split pattern. Within a
pre-token a segment tree over byte positions keeps, for every range, the
leftmost pair of the lowest merge rank. The root names the next merge; a merge
updates the leaves of the merged pair, of its predecessor and of the position
it swallows, each in logarithmic time, so a pre-token of n bytes costs
O(n log n) however long it is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = 1 << 62
# Pre-tokens remembered per Python worker, so that memory stays bounded.
CACHED_PIECES = 500_000


def default_ranks_path() -> str:
    """The multilingual 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    end = list(range(1, n + 1))        # end of the live part that starts here
    before = list(range(-1, n - 1))    # start of the live part before it
    tree = [NO_MERGE] * (2 * size)     # rank * size + position: the minimum is the leftmost
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(i: int, value: int) -> None:
        node = size + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    def pair(i: int) -> int:
        if end[i] == n:
            return NO_MERGE
        rank = ranks.get(piece[i:end[end[i]]])
        return NO_MERGE if rank is None else rank * size + i

    while tree[1] < NO_MERGE:
        i = tree[1] & (size - 1)
        swallowed = end[i]
        end[i] = end[swallowed]
        if end[i] < n:
            before[end[i]] = i
        update(swallowed, NO_MERGE)
        update(i, pair(i))
        if before[i] >= 0:
            update(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class PieceIds(dict):
    """Pre-token -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge_piece(piece.encode("utf-8"), self.ranks), dtype="<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class ByteBpe:
    """A vocabulary: split pattern, ranks, and the bytes of every id."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        compiled = regex.compile(pattern)
        self.split, self.matches = compiled.findall, compiled.finditer
        self.pieces = PieceIds(self.ranks)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(ranks_path: str) -> ByteBpe:
    """The vocabulary of a rank file, loaded once per Python worker."""
    return ByteBpe(ranks_path)


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row: ``ids`` holds the whole text's token ids as
    little-endian unsigned 32-bit integers.

    Special tokens' strings are ordinary text. A null or empty text has no
    ids; repeated rows are encoded each; other columns are ignored.
    ``ranks_path`` must be readable on every executor.
    """
    path = ranks_path or default_ranks_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            ids = pa.array([bpe.encode(text.as_py() or "") for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of encoded rows; ``decoded`` holds the UTF-8 bytes
    of the text. Null ids give null bytes."""
    path = ranks_path or default_ranks_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            out = pa.array([None if not x.is_valid else bpe.decode(x.as_py()) for x in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], out], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every row: what ``encode`` and then ``decode``
    give, in one pass and with one vocabulary in memory for each task."""
    path = ranks_path or default_ranks_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            ids = [bpe.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document its token count and SHA-256 digests of its ids and of the
    text decoded from them, to compare vocabularies or verify a stored corpus."""
    return encode_and_decode(docs, ranks_path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
