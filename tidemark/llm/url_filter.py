"""Judge urls by rules on hosts and paths, looked up in a sorted digest array.

The rules lie in one file: sorted 64-bit xxhash keys, then the strings. Each
Python worker maps the file into memory, looks all keys of a batch up by
vectorised binary search, and compares the stored string of each hit, so that a
collision of hashes decides nothing.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The index goes to every executor; a larger one is refused.
MOST_BYTES = 1 << 30


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


class RuleIndex:
    """Sorted digests of rules over a buffer that :func:`index_bytes` made."""

    def __init__(self, buffer: np.ndarray):
        n, n_lengths, self.most_labels = buffer[:24].view(np.int64).tolist()
        numbers = buffer[24:24 + 8 * (2 * n + 1 + n_lengths)].view(np.int64)
        self.keys = numbers[:n].view(np.uint64)
        self.ends = numbers[n:2 * n + 1]
        self.path_lengths = numbers[2 * n + 1:].tolist()
        self.strings = buffer[24 + numbers.nbytes:]

    def find(self, rules: list[str]) -> list[str | None]:
        """The verdict stored for each ``host`` + path string, None where there is no such rule."""
        if not rules or not len(self.keys):
            return [None] * len(rules)
        digests = np.array([xxhash.xxh64_intdigest(r) for r in rules], np.uint64)
        at = np.searchsorted(self.keys, digests)
        found: list[str | None] = [None] * len(rules)
        for k in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == digests):
            place = int(at[k])
            while place < len(self.keys) and self.keys[place] == digests[k]:
                stored = self.strings[self.ends[place]:self.ends[place + 1]].tobytes().decode()
                verdict, _, rule = stored.partition(" ")
                if rule == rules[k]:
                    found[k] = verdict
                    break
                place += 1
        return found


def index_bytes(rules: Iterable[Rule]) -> bytes:
    """The index file of ``rules``. Of rules for the same host and path the last counts."""
    last = {r.host + r.path: r for r in rules}
    rows = sorted((xxhash.xxh64_intdigest(name), f"{r.verdict} {name}".encode()) for name, r in last.items())
    lengths = sorted({len(r.path) for r in last.values()})
    ends = np.cumsum([0] + [len(s) for _, s in rows])
    most_labels = max((r.host.count(".") + 1 for r in last.values()), default=0)
    return b"".join([np.array([len(rows), len(lengths), most_labels], np.int64).tobytes(),
                     np.array([k for k, _ in rows], np.uint64).tobytes(), ends.astype(np.int64).tobytes(),
                     np.array(lengths, np.int64).tobytes(), *[s for _, s in rows]])


@lru_cache(maxsize=4)
def _mapped(content: bytes) -> RuleIndex:
    """The index mapped from a file of this worker; the file goes as soon as it is open."""
    with tempfile.NamedTemporaryFile() as file:
        file.write(content)
        file.flush()
        return RuleIndex(np.memmap(file.name, np.uint8, "r"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z as a-z, and path of a url; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def judge(index: RuleIndex, places: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
    """The longest fitting rule and its verdict for each (host, path), else None twice."""
    asked, owners = [], []
    for k, (host, path) in enumerate(places):
        if host.count(".") >= index.most_labels:  # no rule has so many labels
            host = ".".join(host.rsplit(".", index.most_labels)[1:])
        while host:
            for length in index.path_lengths:
                if length <= len(path):
                    asked.append(host + path[:length])
                    owners.append(k)
            host = host.partition(".")[2]
    out: list[tuple[str | None, str | None]] = [(None, None)] * len(places)
    for k, rule, verdict in zip(owners, asked, index.find(asked)):
        if verdict and len(rule) > len(out[k][0] or ""):
            out[k] = (rule, verdict)
    return out


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    A rule fits its host and all subdomains when the url's path starts with the
    rule's. The longest one (host and path together, then the longer host) decides;
    without one ``rule`` is null and the verdict ``otherwise``. Null urls and urls
    without ``://`` have neither host nor path.
    """
    content = index_bytes(rules)
    if len(content) > MOST_BYTES:
        raise ValueError(f"the rules take {len(content)} bytes; at most {MOST_BYTES} can be sent to executors")
    index = pages.sparkSession.sparkContext.broadcast(content)

    def run(batches):
        for batch in batches:
            places = [split_url(u) for u in batch.column("url").to_pylist()]
            judged = judge(_mapped(index.value), places)
            hosts, paths = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                 pa.array([r for r, _ in judged], pa.string()),
                 pa.array([v or otherwise for _, v in judged], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
