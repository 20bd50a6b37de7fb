"""Token counts that survive edits.

A document's pre-tokens are the leaves of a segment tree whose nodes sum
characters and tokens. An edit re-encodes only the leaves it touches plus the
boundary context on which the split pattern's decisions depend, puts the new
sums into the touched leaves and updates the sums above them; the rest of the
text is never tokenized again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.byte_bpe import ByteBpe, default_ranks_path, vocabulary

# Where a pre-token ends is decided by at most this many characters after it
# (the two letters of 're, 've and 'll).
CONTEXT = 2

# Personal data that cleaning replaces: e-mail addresses, payment card
# numbers (13 to 19 digits) and phone numbers such as (212) 555-0100. Each
# pattern starts with a character that few positions of a text hold.
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9][0-9]{12,}")
CARD_DIGITS = 19
PHONE = re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}")


class CountTree:
    """Segment tree over the pre-tokens of one text.

    ``sums[node]`` is (characters, tokens) below the node. Leaf slots keep
    their place: an edit's new pre-tokens share the first slot they touch and
    leave the others empty.
    """

    def __init__(self, leaves: np.ndarray):
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), dtype=np.int64)
        self.sums[self.size:self.size + len(leaves)] = leaves
        low = self.size
        while low > 1:
            self.sums[low // 2:low] = self.sums[low:2 * low:2] + self.sums[low + 1:2 * low:2]
            low //= 2

    @classmethod
    def of(cls, text: str, bpe: ByteBpe) -> CountTree:
        return cls(leaf_sums(text, bpe))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, char: int) -> tuple[int, int]:
        """(slot, its first character) of the slot holding character ``char``;
        (size, length) for the end of the text."""
        if char >= self.sums[1, 0]:
            return self.size, int(self.sums[1, 0])
        node, start = 1, 0
        while node < self.size:
            node *= 2
            left = int(self.sums[node, 0])
            if char - start >= left:
                start += left
                node += 1
        return node - self.size, start

    def put(self, slot: int, chars: int, tokens: int) -> None:
        node = self.size + slot
        self.sums[node] = chars, tokens
        while node > 1:
            node //= 2
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def edit(self, text: str, start: int, end: int, new: str, bpe: ByteBpe) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``. Returns the edited text and
        the number of characters encoded again.

        The split of a suffix depends on the suffix alone, so encoding stops as
        soon as a new boundary behind the edit meets an old one. The old one must
        lie behind the first leaf read, whose slot takes the new sums.
        """
        edited = text[:start] + new + text[end:]
        shift = len(edited) - len(text)
        first, begin = self.find(max(0, start - CONTEXT))
        after, at, tokens = self.size, begin, 0
        for match in bpe.matches(edited, begin):
            tokens += len(bpe.pieces[match.group()]) // 4
            at = match.end()
            if at >= start + len(new):
                after, boundary = self.find(at - shift)
                if boundary == at - shift and after > first:
                    break
        first = min(first, self.size - 1)
        for slot in range(first + 1, after):
            if self.sums[self.size + slot, 0]:
                self.put(slot, 0, 0)
        self.put(first, at - begin, tokens)
        return edited, at - begin


def leaf_sums(text: str, bpe: ByteBpe) -> np.ndarray:
    """(characters, tokens) of every pre-token."""
    pieces = bpe.split(text)
    out = np.empty((len(pieces), 2), dtype=np.int32)
    out[:, 0] = np.fromiter(map(len, pieces), np.int32, len(pieces))
    out[:, 1] = np.fromiter(map(len, map(bpe.pieces.__getitem__, pieces)), np.int32, len(pieces)) // 4
    return out


def personal_data(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, replacement) of every piece of personal data, kind by kind."""
    behind = 0
    for host in MAIL_HOST.finditer(text):
        start = behind + len(text[behind:host.start()].rstrip(LOCAL_PART))
        if start < host.start():
            yield start, host.end(), "<email>"
            behind = host.end()
    for digits in DIGITS.finditer(text):
        if digits.end() - digits.start() <= CARD_DIGITS:
            yield digits.start(), digits.end(), "<card>"
    for phone in PHONE.finditer(text):
        yield phone.start(), phone.end(), "<phone>"


def personal_data_edits(text: str) -> list[tuple[int, int, str]]:
    """(start, end, replacement) of every piece of personal data, last first,
    so that earlier positions stay valid while the edits are applied. Of
    overlapping pieces the leftmost counts."""
    edits: list[tuple[int, int, str]] = []
    for start, end, mark in sorted(personal_data(text)):
        if not edits or start >= edits[-1][1]:
            edits.append((start, end, mark))
    return edits[::-1]


def redact(text: str, leaves: np.ndarray, bpe: ByteBpe) -> tuple[int, int, int, int, str | None]:
    """Tokens, edits, tokens after them, characters encoded again and the edited
    text (null without edits) of one text, given the leaves of its tree."""
    before = int(leaves[:, 1].sum())
    edits = personal_data_edits(text)
    if not edits:
        return before, 0, before, 0, None
    tree, encoded = CountTree(leaves), 0
    for start, end, new in edits:
        text, chars = tree.edit(text, start, end, new, bpe)
        encoded += chars
    return before, len(edits), tree.tokens, encoded, text


COUNTS_DDL = "doc_id long, n_tokens long, n_edits long, n_tokens_edited long, chars_encoded long, edited_text string"
_COUNTS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_edits", pa.int64()),
                            ("n_tokens_edited", pa.int64()), ("chars_encoded", pa.int64()),
                            ("edited_text", pa.string())])


def _counts_batch(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * (len(_COUNTS_SCHEMA) - 1)
    types = _COUNTS_SCHEMA.types[1:]
    return pa.RecordBatch.from_arrays(
        [ids, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], _COUNTS_SCHEMA.names)


def build_trees(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, text, tree) of every row, ``tree`` being the leaves as pairs of
    32-bit integers. Inner sums are rebuilt when a tree is loaded.

    A null text counts as empty and has no leaves. Other columns are ignored.
    """
    path = ranks_path or default_ranks_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            trees = pa.array([leaf_sums(t.as_py() or "", bpe).tobytes() for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], trees], ["doc_id", "text", "tree"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, tree binary")


def redacted_counts(trees: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token counts of every document before and after its personal data is
    replaced by marks, from the stored trees.

    Returns doc_id, n_tokens, n_edits, n_tokens_edited, chars_encoded (how much
    text the edits made the tokenizer read) and edited_text (null where nothing
    was replaced). Repeated rows are counted each.
    """
    path = ranks_path or default_ranks_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            yield _counts_batch(batch["doc_id"], [
                redact(text.as_py() or "", np.frombuffer(tree.as_py(), np.int32).reshape(-1, 2), bpe)
                for text, tree in zip(batch["text"], batch["tree"], strict=True)])

    return trees.select("doc_id", "text", "tree").mapInArrow(run, COUNTS_DDL)


def build_and_redact(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """What ``build_trees`` and then ``redacted_counts`` give, in one pass that
    holds one tree at a time, for callers that don't keep the trees."""
    path = ranks_path or default_ranks_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch["text"])
            yield _counts_batch(batch["doc_id"], [redact(text, leaf_sums(text, bpe), bpe) for text in texts])

    return docs.select("doc_id", "text").mapInArrow(run, COUNTS_DDL)
