"""Allows or blocks URLs by a list of hosts, paths and words that may hold millions of entries.

The list is a sorted array of 64-bit digests, memory-mapped by every Python worker of a machine, with the full entries
beside it. Each URL's possible entries are hashed and looked up by binary search all at once; a digest found is
confirmed against the entry itself.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

#: Entries are ``host/path`` with the verdict for that host, its subdomains and all paths that start so.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: URLs that no rule fits are blocked when their host has one of these words between dots and hyphens.
BLOCKED_WORDS = ("adult", "casino", "poker", "porn", "spam", "xxx")

_HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_WORD = "word:"


class UrlList:
    """The list's files, which Spark sends to every machine once."""

    def __init__(self, spark: SparkSession, rules: dict[str, str], words: Iterable[str]):
        entries = {**rules, **{_WORD + word: "block" for word in words}}
        ordered = sorted((xxhash.xxh64_intdigest(entry), entry, verdict) for entry, verdict in entries.items())
        folder, self.name = tempfile.mkdtemp(prefix="url-list-"), f"url-list-{uuid.uuid4().hex}"
        np.save(f"{folder}/{self.name}.npy", np.array([digest for digest, _, _ in ordered], dtype=np.uint64))
        table = pa.table([[entry for _, entry, _ in ordered], [verdict for _, _, verdict in ordered]], ["entry", "verdict"])
        with pa.OSFile(f"{folder}/{self.name}.arrow", "wb") as file, pa.ipc.new_file(file, table.schema) as writer:
            writer.write_table(table)
        self.path_lengths = sorted({len(rule) - rule.index("/") for rule in rules})
        for ending in ("npy", "arrow"):
            spark.sparkContext.addFile(os.path.join(folder, f"{self.name}.{ending}"))

    def open(self) -> tuple[np.ndarray, pa.ChunkedArray, pa.ChunkedArray]:
        table = pa.ipc.open_file(pa.memory_map(SparkFiles.get(f"{self.name}.arrow"))).read_all()
        return np.load(SparkFiles.get(f"{self.name}.npy"), mmap_mode="r"), table["entry"], table["verdict"]


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES, words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    The host follows the first ``://``, with A-Z lower-cased; a null URL or one without ``://`` has an empty host and
    path. The longest rule that fits decides. ``rule`` is null where none does; the host's words decide then, and a URL
    without a listed word is allowed.
    """
    listed = UrlList(pages.sparkSession, rules, words)
    return pages.select("page_id", "url").mapInArrow(
        _Judge(listed), "page_id long, host string, path string, rule string, verdict string"
    )


class _Judge:
    def __init__(self, listed: UrlList):
        self.listed = listed

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, entries, verdicts = self.listed.open()
        for batch in batches:
            parts = [_HOST_AND_PATH.search(url or "") for url in batch.column("url").to_pylist()]
            hosts = [part[1].translate(_UPPER_TO_LOWER) if part else "" for part in parts]
            paths = [part[2] if part else "" for part in parts]
            rows, candidates = [], []
            for row, (host, path) in enumerate(zip(hosts, paths)):
                found = self.candidates(host, path)
                candidates += found
                rows += [row] * len(found)
            wanted = np.fromiter(map(xxhash.xxh64_intdigest, candidates), dtype=np.uint64, count=len(candidates))
            first, last = np.searchsorted(digests, wanted, "left"), np.searchsorted(digests, wanted, "right")
            rules: list[str | None] = [None] * len(hosts)
            decided = ["allow"] * len(hosts)
            for at in np.flatnonzero(first < last):
                row, candidate = rows[at], candidates[at]
                for place in range(first[at], last[at]):
                    if entries[place].as_py() == candidate:
                        if candidate.startswith(_WORD):
                            decided[row] = decided[row] if rules[row] else verdicts[place].as_py()
                        elif rules[row] is None or len(candidate) > len(rules[row]):
                            rules[row], decided[row] = candidate, verdicts[place].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(values, pa.string()) for values in (hosts, paths, rules, decided))],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    def candidates(self, host: str, path: str) -> list[str]:
        """All entries that would fit: the host and the domains above it with each listed length of path, and words."""
        labels = host.split(".")
        domains = [".".join(labels[at:]) for at in range(len(labels))]
        starts = [path[:length] for length in self.listed.path_lengths if length <= len(path)]
        return [domain + start for domain in domains for start in starts] + [
            _WORD + word for word in re.split("[.-]", host)
        ]
