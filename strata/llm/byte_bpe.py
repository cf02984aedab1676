"""Byte-level BPE: texts to token ids, and ids back to bytes.

The tokenizers library encodes every distinct word once per worker; whole texts are
then put together from the ids of their words.  Words are cut before white space that
follows other characters.  The vocabulary's split pattern never joins characters over
such a place, so the ids are those of the whole text.

A token stands for bytes, not characters: one character can be spread over several
tokens.  Offsets therefore name, for each token, the characters that it touches, and
decoding joins bytes before anything reads them as UTF-8.

Null and empty texts have no tokens.  Rows are independent of each other: repeated and
null ids stay as they are, and other columns are ignored.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.arrow_batches import bounded_slices, offsets, ranges
from strata.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"

#: White space as the split pattern knows it: U+001C to U+001F are not part of it.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 250_000

#: Text encoded at once, in bytes; its words and ids take about thirty times as much memory.
SLICE_BYTES = 1_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Codec:
    """Encoder and decoder of one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        table = byte_characters()
        tokens = {i: bytes(table[c] for c in token) for token, i in json.loads(vocabulary)["model"]["vocab"].items()
                  if all(c in table for c in token)}
        pieces = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_lengths = np.array([len(p) for p in pieces])
        self.token_starts = offsets(self.token_lengths)[:-1]
        self.token_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.lengths = np.empty(0, np.int64)

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.index]
        if len(self.index) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = list(words)
        if new:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.lengths = np.concatenate([self.lengths, [len(x) for x in ids]])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.int32)])
            self.starts = offsets(self.lengths)[:-1]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        words = [WORD.findall(text or "") for text in texts]
        self.learn(set().union(*words))
        counts = np.array([len(w) for w in words], np.int64)
        known = np.fromiter((self.index[w] for row in words for w in row), np.int64, int(counts.sum()))
        lengths = self.lengths[known]
        ends = offsets(lengths)[offsets(counts)]
        ids = self.ids[ranges(self.starts[known], lengths)] if len(known) else self.ids[:0]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat = ids.flatten().to_numpy()
        ends = offsets(self.token_lengths[flat])[offsets(row_lengths(ids))]
        data = self.token_bytes[ranges(self.token_starts[flat], self.token_lengths[flat])]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])

    def character_spans(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """First character that each token touches, and the one after the last."""
        flat = ids.flatten().to_numpy()
        lengths = self.token_lengths[flat]
        data = self.token_bytes[ranges(self.token_starts[flat], lengths)]
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters begun before each byte
        ends = np.cumsum(lengths)
        starts = ends - lengths
        opens = (data[starts] & 0xC0) != 0x80
        rows = offsets(row_lengths(ids))
        base = np.repeat(begun[offsets(lengths)[rows[:-1]]], np.diff(rows))
        bounds = pa.array(rows, pa.int32())
        return (pa.ListArray.from_arrays(bounds, pa.array(begun[starts] - ~opens - base, pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(begun[ends] - base, pa.int32())))


def row_lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy())


@functools.lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary's JSON text from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, spans: bool = False, decoded: bool = False, text: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole ``text``; with ``spans`` also the
    characters of each token (``char_starts``, ``char_ends``), with ``decoded`` also the
    bytes that the ids stand for, made in the same pass, and with ``text`` the text itself."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        own = codec(shared.value)
        for part in bounded_slices(batches, "text", SLICE_BYTES):
            ids = own.encode(part.column("text").to_pylist())
            found = [part.column("doc_id"), ids, *(own.character_spans(ids) if spans else ()),
                     *([own.decode(ids)] if decoded else ()), *([part.column("text")] if text else ())]
            yield pa.RecordBatch.from_arrays(found, names)

    names = ["doc_id", "token_ids"] + ["char_starts", "char_ends"] * spans
    schema = ", ".join(["doc_id long"] + [f"{name} array<int>" for name in names[1:]] + ["decoded binary"] * decoded + ["text string"] * text)
    names += ["decoded"] * decoded + ["text"] * text
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        own = codec(shared.value)
        for batch in batches:
            ids = batch.column("token_ids")
            yield pa.RecordBatch.from_arrays([*batch.columns, own.decode(ids)], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, decoded binary")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded bytes of every document."""
    encoded = encode(read_table(spark, sf_dir, "documents"), read_vocabulary(), decoded=True)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
