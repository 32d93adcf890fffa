"""Allow and block web addresses by host and path, most specific entry first.

The entries form a trie over the labels of the host from right to left and then
over the segments of the path, so one walk along an address meets every entry
that fits it, whatever the number of entries.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import ship_package

#: Most entries in one trie, some hundred bytes each; more entries make more tries, used one after the other.
ENTRIES_PER_TRIE = 200_000

Entry = tuple[str, str]  # verdict (allow or block), host and path such as "example.org/es/"


@dataclass
class Node:
    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    #: Last, perhaps unfinished segment of an entry's path -> the entry.
    ends: dict[str, Entry] = field(default_factory=dict)
    #: Lengths of these segments, longest first, so that only such beginnings of a segment are looked up.
    lengths: tuple[int, ...] = ()


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    cut = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:cut].partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def build_trie(entries: Iterable[Entry]) -> Node:
    """Of entries with the same host and path, a block entry wins."""
    root = Node()
    for entry in sorted(entries, key=lambda e: e[0] == "block"):
        host, slash, path = entry[1].partition("/")
        node = root
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.ends[last] = entry
        node.lengths = tuple(sorted({*node.lengths, len(last)}, reverse=True))
    return root


def longest_entry(root: Node, host: str, path: str) -> Entry | None:
    """The longest entry that fits the host or a parent domain and begins the path.

    At equal length the one for the longer host wins.
    """
    best, node = None, root
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        here = node
        for segment in segments:
            for length in here.lengths:
                entry = here.ends.get(segment[:length]) if length <= len(segment) else None
                if entry and (best is None or len(entry[1]) >= len(best[1])):
                    best = entry
                    break
            here = here.segments.get(segment)
            if here is None:
                break
    return best


def filter_urls(pages: DataFrame, entries: Iterable[Entry], default: str = "allow") -> DataFrame:
    """Judge every address: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest fitting entry, or null, and then the verdict is
    ``default``. Each trie is broadcast; it holds at most ``ENTRIES_PER_TRIE``
    entries. Every worker keeps all tries, some hundred bytes for each entry.
    """
    spark = pages.sparkSession
    ship_package(spark)
    entries = sorted(set(entries))
    tries = [spark.sparkContext.broadcast(build_trie(entries[i:i + ENTRIES_PER_TRIE]))
             for i in range(0, len(entries), ENTRIES_PER_TRIE)]
    kind = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        parts = [split_url(u.as_py()) for u in urls]
        best: list[Entry | None] = [None] * len(parts)
        for trie in tries:
            for i, (host, path) in enumerate(parts):
                entry = longest_entry(trie.value, host, path)
                if entry and (best[i] is None or (len(entry[1]), entry[1].find("/")) > (len(best[i][1]), best[i][1].find("/"))):
                    best[i] = entry
        return pa.array([{"host": h, "path": p, "rule": e and e[1], "verdict": e[0] if e else default}
                         for (h, p), e in zip(parts, best)], kind)

    return pages.select("page_id", judge("url").alias("j")).select("page_id", "j.*")
