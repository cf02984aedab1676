"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule names a host and the beginning of a path.  It covers the host, all its
subdomains and every path that begins so; of several rules the longest counts.  The
rules are written once as a file: sorted 64-bit xxhash digests, then the rule strings.
Every worker maps the file into memory, so that its processes share one copy.  A URL is
judged by looking up each end of its host with each length of path that rules have, all
URLs of a batch in one binary search; a hit counts only if the stored string is equal.

The host stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
its letters A to Z in lower case; the path follows, up to ``?``, ``#`` or the end.  Both are
empty for null URLs and URLs without ``://``.  URLs that no rule covers are allowed.
Repeated and null ids stay as they are; other columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_folder, new_run_folder
from strata.sources.tables import read_table

#: (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
HEADER = np.dtype([("digest", "<u8"), ("start", "<i8"), ("length", "<i4"), ("blocks", "<i4")])


def rule_file(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """Counts of rules, path lengths and labels of the longest host; path lengths; sorted digests with places; the strings."""
    verdicts = {(host + path, len(host)): verdict for host, path, verdict in rules}
    keys = sorted(verdicts, key=lambda key: xxhash.xxh64_intdigest(key[0]))
    strings = [f"{size}:{text}".encode() for text, size in keys]
    table = np.zeros(len(keys), HEADER)
    table["digest"] = [xxhash.xxh64_intdigest(text) for text, _ in keys]
    table["length"] = [len(s) for s in strings]
    table["start"] = np.cumsum(table["length"]) - table["length"]
    table["blocks"] = [verdicts[key] == "block" for key in keys]
    paths = np.array(sorted({len(text) - size for text, size in keys}), "<i8")
    labels = max((text[:size].count(".") + 1 for text, size in keys), default=0)
    return np.array([len(keys), len(paths), labels], "<i8").tobytes() + paths.tobytes() + table.tobytes() + b"".join(strings)


class RuleTable:
    """The rule file of ``path``, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count, lengths, self.labels = data[:24].view("<i8").tolist()
        self.path_lengths = data[24 : 24 + 8 * lengths].view("<i8").tolist()
        at = 24 + 8 * lengths
        self.table = data[at : at + count * HEADER.itemsize].view(HEADER)
        self.digests = np.ascontiguousarray(self.table["digest"])
        self.strings = data[at + count * HEADER.itemsize :]

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str]]:
        """The rule that counts for each URL, or None, and its verdict."""
        rows, probes = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.rsplit(".", self.labels)[-self.labels :] if host and self.labels else []  # no rule has a longer host
            ends = [".".join(labels[n:]) for n in range(len(labels))]
            for length in self.path_lengths:
                if length <= len(path):
                    probes += [(end, path[:length]) for end in ends]
                    rows += [row] * len(ends)
        found: list[tuple[str | None, str]] = [(None, "allow")] * len(hosts)
        keys = np.fromiter((xxhash.xxh64_intdigest(end + path) for end, path in probes), np.uint64, len(probes))
        first, last = np.searchsorted(self.digests, keys), np.searchsorted(self.digests, keys, "right")
        for hit in np.flatnonzero(first < last).tolist():
            end, path = probes[hit]
            for entry in self.table[first[hit] : last[hit]]:
                stored = self.strings[entry["start"] : entry["start"] + entry["length"]].tobytes()
                if stored == f"{len(end)}:{end}{path}".encode() and len(end + path) > len(found[rows[hit]][0] or ""):
                    found[rows[hit]] = (end + path, "block" if entry["blocks"] else "allow")
        return found


@functools.lru_cache(maxsize=4)
def rule_table(path: str) -> RuleTable:
    return RuleTable(path)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every ``url``."""
    content = rule_file(rules)
    name = f"url-rules-{xxhash.xxh128_hexdigest(content)}"
    context = pages.sparkSession.sparkContext
    if not any(path.endswith(name) for path in context.listFiles):
        folder = ensure_folder(pages.sparkSession, new_run_folder(pages.sparkSession, "url-rules"))
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{root}/{name}") as file:
            file.write(content)
        context.addFile(f"{folder}/{name}")  # Spark copies it to every executor

    def run(batches):
        table = rule_table(SparkFiles.get(name))
        for batch in batches:
            verdicts = table.judge(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            found = [pa.array(column, pa.string()) for column in zip(*verdicts)] or [pa.array([], pa.string())] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "rule", "verdict"])

    rest = F.expr("if(locate('://', url) > 0, substring(url, locate('://', url) + 3), '')")
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    parts = pages.select(F.col("page_id").cast("long"), F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id",
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    return parts.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
