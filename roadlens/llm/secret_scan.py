"""Secret scanning through nested encodings.

The text is scanned as it stands. Then every URL-encoded, Unicode-escaped,
base64 or compressed piece in it is decoded in place, the decoded layer is
scanned again, and so on until nothing more decodes or a layer comes back.
Base64 that is broken into lines of equal width is decoded as one piece.
Large compressed pieces are unpacked and scanned part by part, whatever their size;
the first secret of each kind in them takes their place in the next layer.
Each character of a layer remembers which part of the original text it came
from, so a secret found in any layer is reported where it stands in the text.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import html
import lzma
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any
from urllib.parse import unquote_to_bytes

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_DIGEST = re.compile(r"[0-9a-f]{32,}")
VALUE_CHARS, ACCESS_CHARS = 8, 16
# An assignment needs one of these; looking for them first is much faster.
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")

ESCAPES = re.compile(
    r"(?P<url>(?:%(?:25)*[0-9A-Fa-f]{2})+)"
    r"|(?P<unicode>(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+)"
    r"|(?P<entity>(?:&\#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});)+)"
    r"|(?P<base64>[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2})")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
_LEAST_BASE64 = 16
_MAY_DECODE = re.compile(r"%[0-9A-Fa-f]{2}|\\[uUx][0-9A-Fa-f]{2}|&\#|[A-Za-z0-9+/_-]{16}")
_CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")

# An escape that was escaped again, however often.
_ESCAPED_AGAIN = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
_JOINT = re.compile(r"[_/-]")

# Packed bytes are unpacked so many at a time, which yields a few MB at most.
_STEP = 256
# Unpacked bytes that are scanned at a time, and how many of them the next part repeats.
_PART, _OVERLAP = 1 << 20, 1 << 16
UNPACKERS = {
    b"\x1f\x8b": lambda: zlib.decompressobj(31),
    b"\x78": zlib.decompressobj,
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ\x00": lzma.LZMADecompressor,
    b"\x28\xb5\x2f\xfd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_BROKEN = (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError)

Span = tuple[int, int, int]  # start, index in KINDS, end


def find_secrets(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind in one layer."""
    found: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= VALUE_CHARS]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= ACCESS_CHARS]
    found += [(m.start(), 2, m.end()) for m in HEX_DIGEST.finditer(text)]
    return sorted(found)


def _opener(data: bytes) -> Callable[[], Any] | None:
    return next((opened for magic, opened in UNPACKERS.items() if data.startswith(magic)), None)


def _unpacked(packed: Iterable[bytes], used: list[int]) -> Iterator[bytes]:
    """What one or several compressed streams after each other hold; ``used`` adds up
    the packed bytes they take."""
    unpacker = None
    for data in packed:
        at = 0
        while at < len(data):
            if unpacker is None:
                if (opened := _opener(data[at:at + 8])) is None:
                    return
                unpacker = opened()
            step = data[at:at + _STEP]
            out = unpacker.decompress(step)
            taken = len(step) - len(unpacker.unused_data)
            at, used[0] = at + taken, used[0] + taken
            yield out
            if unpacker.eof:
                unpacker = None


def _opened(parts: Iterator[bytes], starts: set[bytes]) -> Iterator[bytes]:
    """Bytes unpacked as often as they are packed; a stream that holds itself ends."""
    first = b""
    while len(first) < 12 and (more := next(parts, None)) is not None:
        first += more
    if len(first) >= 12 and first[:1] != b"\x78" and _opener(first) and first[:64] not in starts:
        yield from _opened(_unpacked(chain([first], parts), [0]), starts | {first[:64]})
    else:
        yield first
        yield from parts


def _inside(data: bytes) -> tuple[str | None, int]:
    """What compressed data says, and how many bytes of it were compressed; None if it
    isn't really. Of more than one part, the first secret of each kind stands for all."""
    found: dict[int, str] = {}
    waiting, used, whole, failed = bytearray(), [0], True, False

    def scan_part() -> None:
        text = waiting.decode("utf-8", "replace")
        for start, kind, end in scan(text)[1]:
            found.setdefault(kind, text[start:end])

    try:
        for out in _opened(_unpacked([data], used), {data[:64]}):
            waiting += out
            if len(waiting) >= _PART:
                scan_part()
                whole = False
                del waiting[:-_OVERLAP]
    except (*_BROKEN, RecursionError):
        failed = True
    if whole:
        return None if failed or not waiting else waiting.decode("utf-8", "replace"), used[0]
    scan_part()
    return "\n\n".join(found.values()) or " ", len(data) if failed else used[0]


def _as_text(data: bytes) -> tuple[str | None, int]:
    """Readable UTF-8 text, or the secrets inside compressed data, and how many bytes
    of ``data`` that took."""
    if _opener(data):
        inside, used = _inside(data)
        if inside:
            return inside, used
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None, len(data)
    return None if _CONTROL.search(text) else text, len(data)


def _decoded(piece: re.Match[str]) -> str | None:
    """What a piece says, or None if it isn't an encoding of readable text."""
    text = piece.group()
    if piece.lastgroup == "url":
        once = _as_text(unquote_to_bytes(text))[0]
        return _as_text(unquote_to_bytes(_ESCAPED_AGAIN.sub("%", text)))[0] or once if "%25" in text else once
    if piece.lastgroup == "unicode":
        try:  # surrogate pairs become one character
            return text.encode("ascii").decode("unicode_escape").encode("utf-16", "surrogatepass").decode("utf-16")
        except UnicodeDecodeError:
            return None
    return html.unescape(text)


def _from_base64(text: str) -> tuple[str | None, int]:
    """What base64 says, or None, and how many of its characters that took."""
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return None, len(text)
    new, used = _as_text(data)
    return new, len(text) if used == len(data) else -(-used * 4 // 3)


def _base64_pieces(layer: str, start: int, end: int) -> Iterator[tuple[int, int, str | None]]:
    """(start, end, decoded) of the base64 in neighbouring lines.

    Lines of equal width and a shorter one after them are tried as one piece,
    then without the shorter one, which may be other text, then line by line.
    """
    lines, at = [m.span() for m in _BASE64_LINE.finditer(layer, start, end)], 0
    while at < len(lines):
        width, full = lines[at][1] - lines[at][0], at + 1
        while full < len(lines) and lines[full][1] - lines[full][0] == width:
            full += 1
        shorter = full < len(lines) and lines[full][1] - lines[full][0] < width
        new = None
        for stop in (full + 1, full) if shorter else (full,):
            if width >= _LEAST_BASE64 and stop > at + 1 and not new:
                new, used = _from_base64("".join(layer[a:b] for a, b in lines[at:stop]))
                last = min(stop, at - (-used // width))  # a packed stream may end before the lines do
        if new:
            yield lines[at][0], lines[last - 1][1], new
            at = last
            continue
        for a, b in lines[at:full]:
            if b - a >= _LEAST_BASE64:
                yield _after_a_name(layer, a, b)
        at = full


def _after_a_name(layer: str, start: int, end: int) -> tuple[int, int, str | None]:
    """One line's base64, which may be joined to a name before it, as in ``key_cGFz…``."""
    new = _from_base64(layer[start:end])[0]
    for joint in _JOINT.finditer(layer, start, end) if not new else ():
        a = joint.end()
        # Few places pass the test of their first bytes, so long pieces aren't decoded again and again.
        if end - a >= _LEAST_BASE64 and _from_base64(layer[a:a + _LEAST_BASE64])[0] and (new := _from_base64(layer[a:end])[0]):
            return a, end, new
    return start, end, new


def _pieces(layer: str) -> Iterator[tuple[int, int, str | None]]:
    """(start, end, decoded) of everything in a layer that looks encoded."""
    for piece in ESCAPES.finditer(layer):
        if piece.lastgroup == "base64":
            yield from _base64_pieces(layer, *piece.span())
        else:
            yield *piece.span(), _decoded(piece)


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """(secrets of the text as it stands, all secrets of all its layers), both
    with code-point positions in ``text``."""
    base = find_secrets(text)
    if not _MAY_DECODE.search(text):
        return base, base
    every, seen, layer = set(base), {hash(text)}, text
    starts, ends = np.arange(len(text)), np.arange(1, len(text) + 1)
    while True:
        parts, from_, to, at = [], [], [], 0
        for a, b, new in _pieces(layer):
            if not new or new == layer[a:b]:
                continue
            parts += [layer[at:a], new]
            from_ += [starts[at:a], np.full(len(new), starts[a:b].min())]
            to += [ends[at:a], np.full(len(new), ends[a:b].max())]
            at = b
        if not parts:
            break
        layer = "".join([*parts, layer[at:]])
        starts, ends = np.concatenate([*from_, starts[at:]]), np.concatenate([*to, ends[at:]])
        if hash(layer) in seen:
            break
        seen.add(hash(layer))
        decoded = np.concatenate([[0], np.cumsum(ends - starts != 1)])
        every.update((int(starts[a:b].min()), kind, int(ends[a:b].max()))
                     for a, kind, b in find_secrets(layer) if decoded[b] > decoded[a])
    return base, sorted(every)


def written(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then kind, then end; comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base_spans, spans, n_assign, n_access, n_hex) of every row.

    ``base_spans`` holds the secrets of the text as it stands, which the counts
    count, and ``spans`` those of all decoded layers as well, both as
    comma-joined ``kind:start:end`` in code points. A null text is empty.
    Repeated rows are scanned each; other columns are ignored.
    """
    names = ["base_spans", "spans", "n_assign", "n_access", "n_hex"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(text.as_py() or "") for text in batch["text"]]
            texts = [pa.array([written(f[i]) for f in found], pa.string()) for i in (0, 1)]
            counts = [pa.array([sum(s[1] == k for s in base) for base, _ in found], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *texts, *counts], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, base_spans string, spans string, n_assign long, n_access long, n_hex long")


def redact_secrets(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """``docs`` with every secret of every layer replaced by ``mark`` in
    ``text``; overlapping spans become one mark. All other columns and all rows
    stay as they are."""

    def redacted(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in scan(text)[1] if text else []:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    return docs.withColumn("text", clean("text"))
