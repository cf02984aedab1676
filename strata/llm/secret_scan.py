"""Credentials in texts, found through a trigram index.

Every pattern is turned into a Boolean query over the three-byte sequences that any
match must contain.  An inverted index of those sequences is built for each slice of
texts; postings are intersected and united as the query says, and the pattern itself
runs over the texts that remain.  A pattern without mandatory trigrams, such as a long
run of hexadecimal digits, scans all texts.

Null texts count as empty.  Rows are independent, so repeated and null ids stay as they
are; other columns are ignored.  Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_batches import bounded_slices
from strata.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0


#: Rules whose spans the digest covers, in the order in which equal starts are listed.
BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("code_host", r"(?:ghp|gho|ghs)_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("signed_claims", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: Alternative strings that a query follows through a pattern before it settles for what it has.
MOST_STRINGS = 32


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """What every match contains: each outer entry must hold, by one of its sets of
    lower-case trigrams at least.  An empty list means that no trigram is mandatory."""
    clauses: list[list[frozenset[bytes]]] = []

    def settle(strings: set[str]) -> set[str]:
        grams = [frozenset(b[i : i + 3] for i in range(len(b) - 2)) for b in (s.lower().encode() for s in sorted(strings))]
        if all(grams):
            clauses.append(grams)
        return {""}

    def strings_of(op, arg) -> set[str] | None:
        """All strings that a part can match, or None if they are too many to list."""
        if op is ops.LITERAL:
            return {chr(arg)}
        if op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
            return {chr(c) for _, c in arg}
        if op is ops.AT:
            return {""}
        if op is ops.SUBPATTERN:
            return joined(arg[-1])
        if op is ops.BRANCH:
            parts = [joined(part) for part in arg[1]]
            return None if None in parts else set().union(*parts)
        if op is ops.MAX_REPEAT and arg[:2] == (0, 1):
            inner = joined(arg[2])
            return None if inner is None else inner | {""}
        return None

    def joined(parts) -> set[str] | None:
        found = {""}
        for part in parts:
            own = strings_of(*part)
            if own is None or len(found) * len(own) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, own)}
        return found

    current = {""}
    for part in syntax.parse(pattern):
        own = strings_of(*part)
        if own is None:
            current = settle(current)
        else:
            if len(current) * len(own) > MOST_STRINGS:
                current = settle(current)
            current = {a + b for a, b in product(current, own)}
    settle(current)
    return clauses


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
        grams = sorted({g for *_, query in self.rules for clause in query for s in clause for g in s})
        self.number = {gram: n for n, gram in enumerate(grams, 1)}
        self.wanted = np.zeros(1 << 24, np.uint8 if len(grams) < 256 else np.uint16)
        for gram, n in self.number.items():
            self.wanted[int.from_bytes(gram)] = n
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[ord("A") : ord("Z") + 1] += 32

    def postings(self, texts: pa.StringArray) -> list[np.ndarray]:
        """For each trigram of the rules, by its number, the texts that contain it."""
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = self.lower[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
        found = self.wanted[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(found)
        row = np.searchsorted(ends - ends[0], at, side="right") - 1
        inside = at + 3 <= ends[row + 1] - ends[0]
        pairs = np.unique(found[at[inside]].astype(np.int64) * len(texts) + row[inside])
        cuts = np.searchsorted(pairs, np.arange(len(self.number) + 2) * len(texts))
        return [pairs[a:b] % len(texts) for a, b in zip(cuts, cuts[1:])]

    def candidates(self, query: list, postings: list[np.ndarray], rows: int) -> np.ndarray:
        left = np.arange(rows)
        for clause in query:
            either = [reduce(np.intersect1d, [postings[self.number[g]] for g in grams]) for grams in clause]
            left = np.intersect1d(left, reduce(np.union1d, either))
        return left

    def spans(self, texts: pa.StringArray) -> list[list[tuple[int, int, int]]]:
        """``(start, rule number, end)`` of every secret of every text, in this order."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        enough = pc.sum(pc.binary_length(texts)).as_py() or 0
        postings = self.postings(texts) if enough > 2 else [np.empty(0, np.int64)] * (len(self.number) + 1)
        strings = texts.to_pylist()
        for n, (rule, pattern, query) in enumerate(self.rules):
            for row in self.candidates(query, postings, len(texts)).tolist():
                found[row] += [(m.start(), n, m.end()) for m in pattern.finditer(strings[row])
                               if len(m[rule.group]) >= rule.shortest]
        return [sorted(row) for row in found]


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, the kind, start and end of every secret in ``text``."""

    def run(batches):
        scanner = Scanner(rules)
        for part in bounded_slices(batches, "text"):
            spans = scanner.spans(pc.fill_null(part.column("text"), ""))
            secrets = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in row] for row in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(secrets, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``.  Other columns and
    texts without secrets stay as they are; null texts stay null."""

    def run(batches):
        scanner = Scanner(rules)
        for part in bounded_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            for row, spans in enumerate(scanner.spans(pc.fill_null(part.column("text"), ""))):
                kept, end = [], 0
                for a, _, b in spans:
                    if a >= end:
                        kept += [texts[row][end:a], mask]
                    end = max(end, b)
                if spans:
                    texts[row] = "".join(kept) + texts[row][end:]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, pa.string()))

    return docs.mapInArrow(run, docs.schema)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, a digest of their places, and all places."""
    found = scan(read_table(spark, sf_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(places(base), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))
