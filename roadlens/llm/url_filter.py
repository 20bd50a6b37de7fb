"""URL filtering with a sorted digest array.

The rules are stored in one file: their 64-bit xxHash keys in ascending order,
verdicts, and full strings. Spark ships the file to every executor, where all
Python workers share one memory map of it, so a list of many millions of rules
costs each machine its size once. A batch of URLs is probed with a vectorised
binary search, and each hit is confirmed against the stored string.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import new_run_folder

# Every executor receives the whole file.
MAX_INDEX_BYTES = 4 << 30
VERDICTS = ("allow", "block")


class Rule(NamedTuple):
    """Fits a host and all its subdomains if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


# Sites that are left out of the corpus, and the parts of them that are let in
# again (or the reverse).
SITE_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def write_index(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Store the rules as a digest array and ship it; returns the name under
    which tasks open it. Repeated rules count once, the last verdict holds."""
    verdict_of = {f"{r.host.lower()}{r.path}": VERDICTS.index(r.verdict) for r in rules}
    texts = sorted((xxhash.xxh64_intdigest(t), t.encode(), v) for t, v in verdict_of.items())
    lengths = sorted({len(r[r.index("/"):]) if "/" in r else 0 for r in verdict_of})
    parts = [np.array([len(texts), len(lengths)], "<u8"), np.array(lengths, "<u8"),
             np.array([t[0] for t in texts], "<u8"), np.cumsum([0, *(len(t[1]) for t in texts)]).astype("<u8"),
             np.array([t[2] for t in texts], "u1")]
    data = b"".join([*(p.tobytes() for p in parts), *(t[1] for t in texts)])
    if len(data) > MAX_INDEX_BYTES:
        raise ValueError(f"the rule index has {len(data)} bytes; every executor would receive it")
    folder, name = new_run_folder(spark, "url-rules"), f"url-rules-{uuid.uuid4().hex}.idx"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


class RuleIndex:
    """The memory-mapped digest array."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        n, n_lengths = (int(x) for x in data[:16].view("<u8"))
        at = 16 + 8 * n_lengths
        self.path_lengths = data[16:at].view("<u8").tolist()
        self.keys = data[at:at + 8 * n].view("<u8")
        self.ends = data[at + 8 * n:at + 16 * n + 8].view("<u8")
        self.verdicts = data[at + 16 * n + 8:at + 17 * n + 8]
        self.texts = data[at + 17 * n + 8:]

    def candidates(self, host: str, path: str) -> list[str]:
        """Every string a fitting rule could have, longest first."""
        suffixes, at = [host], host.find(".")
        while at >= 0:
            suffixes.append(host[at + 1:])
            at = host.find(".", at + 1)
        found = [s + path[:n] for s in suffixes if s for n in self.path_lengths if n <= len(path)]
        return sorted(found, key=len, reverse=True)

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """(rule, verdict) of the longest rule fitting each URL, or None."""
        asked = [self.candidates(h, p) for h, p in zip(hosts, paths, strict=True)]
        flat = [text for texts in asked for text in texts]
        row = np.repeat(np.arange(len(asked)), [len(texts) for texts in asked])
        keys = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
        out: list[tuple[str, str] | None] = [None] * len(asked)
        left, right = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        for i in np.flatnonzero(left < right):  # the hits, each row's longest first
            if out[row[i]] is None:
                for k in range(left[i], right[i]):
                    if self.texts[self.ends[k]:self.ends[k + 1]].tobytes() == flat[i].encode():
                        out[row[i]] = flat[i], VERDICTS[self.verdicts[k]]
        return out


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = tuple(SITE_RULES), default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    The longest fitting rule (host and path together) decides; without one,
    ``rule`` is null and ``verdict`` is ``default``. Pages without a usable url
    have an empty host and path and fit no rule. Repeated rows are judged each;
    other columns are ignored.
    """
    name = write_index(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            found = index.longest(batch["host"].to_pylist(), batch["path"].to_pylist())
            rule = pa.array([f[0] if f else None for f in found], pa.string())
            verdict = pa.array([f[1] if f else default for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("page_id", "host", "path")), rule, verdict],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
