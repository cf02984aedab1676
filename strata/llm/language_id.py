"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier per position, over
hashed lower-case byte trigrams, predicts on which side a text lies.  The language whose
codeword has the smallest loss wins; a position weighs as much for a language as its
classifier was right on that language's sample.  A text whose two best languages are
nearly as good as each other is flagged as ambiguous.  What a text's mean evidence is worth
is learned from the sample, as one scale for each position, and is the same for every length.

The classifiers learn from about ``SAMPLE`` whole texts of each language, chosen by a
hash of their ids.  Only ``text`` enters a prediction, and always whole.  Null texts and
texts without letters are ``und`` with score 0, and so is everything if there is nothing
to learn from.  Repeated and null ids stay as they are; other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.arrow_batches import bounded_slices
from strata.sources.tables import read_table

#: Texts of each language to learn from.
SAMPLE = 3_000
#: Tasks that count the sample; each returns one row per language.
COUNTING_TASKS = 12
BUCKETS = 1 << 14
#: Difference in score below which two languages cannot be told apart.
AMBIGUOUS = 0.2
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A") : ord("Z") + 1] += 32


def trigrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram of all texts, and where each text begins; a place
    that reaches into the next text has the bucket ``BUCKETS``."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    found = np.full(len(data) + 1, BUCKETS, np.int64)
    if len(data) > 2:
        found[: len(data) - 2] = ((data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA6B ^ data[2:] * 0xC2B2AE35) >> 11) % BUCKETS
    for back in (1, 2):
        found[np.maximum(ends[1:] - back, 0)] = BUCKETS
    return found, ends


def code_matrix(languages: int) -> np.ndarray:
    """Codewords as rows: all ways to part up to seven languages, drawn ones for more."""
    if languages <= 7:
        words = np.array([[n >> k & 1 for n in range(1, 1 << languages - 1)] for k in range(languages)], np.int8)
        return words.reshape(languages, -1) * 2 - 1
    drawn = np.random.default_rng(0).choice([-1, 1], (languages, 15 * math.ceil(math.log2(languages))))
    drawn[0], drawn[1] = 1, -1  # each position has both sides
    return drawn


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    #: Log-odds of each trigram bucket for each position; the last bucket says nothing.
    weights: np.ndarray
    #: How far each language trusts each position.
    trust: np.ndarray
    #: What the mean evidence at each position is worth.
    scale: np.ndarray

    def evidence(self, texts: pa.StringArray) -> np.ndarray:
        """One row per text, one column per position: positive for the side of +1."""
        found, starts = trigrams(texts)
        inside = np.maximum(np.diff(starts) - 2, 1)
        sums = [np.add.reduceat(weights[found], starts[:-1]) for weights in self.weights]
        return np.array(sums).reshape(len(self.weights), len(texts)).T / inside[:, None] * self.scale

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Probability-like score of each language for each text."""
        agreement = self.evidence(texts)[:, None, :] * self.codes[None]
        loss = (np.logaddexp(0, -agreement) * self.trust[None]).sum(axis=2)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def train(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``doc_id``, ``text`` and ``lang`` of ``docs``; rows without a text or language are skipped."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.empty((0, 0)), np.empty((0, BUCKETS + 1)), np.empty((0, 0)), np.empty(0))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, sample / sizes[lang])))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(draw < share[F.col("lang")]).select("lang", "text").repartition(COUNTING_TASKS)

    def count(batches):
        totals = {}
        for part in bounded_slices(batches, "text"):
            found, starts = trigrams(part.column("text"))
            for lang, a, b in zip(part.column("lang").to_pylist(), starts, starts[1:]):
                counts = np.bincount(found[a:b], minlength=BUCKETS + 1)[:BUCKETS]
                totals[lang] = totals.get(lang, 0) + counts / max(counts.sum(), 1)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(totals, pa.string()),
                                          "counts": pa.array([x.tobytes() for x in totals.values()], pa.binary())})

    use = {lang: np.full(BUCKETS, 1e-9) for lang in languages}
    for row in chosen.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        use[row["lang"]] += np.frombuffer(row["counts"])
    shares = np.array([use[lang] / use[lang].sum() for lang in languages]) + 1e-5
    codes = code_matrix(len(languages))
    sides = [np.log(shares[code > 0].mean(axis=0) / shares[code < 0].mean(axis=0)) for code in codes.T]
    weights = np.zeros((codes.shape[1], BUCKETS + 1), np.float32)
    weights[:, :BUCKETS] = np.array(sides).reshape(-1, BUCKETS)
    model = Model(languages, codes, weights, np.ones(codes.shape), np.ones(codes.shape[1]))

    def judge(batches):
        for part in bounded_slices(batches, "text"):
            row = [languages.index(lang) for lang in part.column("lang").to_pylist()]
            margins = model.evidence(part.column("text")) * codes[row]  # above 0 where the classifier is right
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(list(margins), pa.list_(pa.float64()))], ["lang", "margins"])

    margins = [F.col("margins")[n] for n in range(codes.shape[1])]
    if margins:
        measured = [f(m) for m in margins for f in (lambda m: F.avg((m > 0).cast("double")), F.avg, F.var_pop)]
        judged = chosen.mapInArrow(judge, "lang string, margins array<double>").groupBy("lang").agg(*measured).collect()
        found = np.array([row[1:] for row in judged], float).reshape(len(judged), -1, 3)
        for row, right in zip(judged, np.maximum(found[:, :, 0], 0.01)):
            model.trust[languages.index(row["lang"])] = right / right.mean()
        # Log-odds of two normal distributions that lie on either side of 0.
        mean, spread = found[:, :, 1].mean(axis=0), found[:, :, 2].mean(axis=0)
        model.scale = np.clip(2 * np.maximum(mean, 0) / np.maximum(spread, 1e-9), 1, 1e4)
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_ambiguous``, replacing columns of these names."""
    own = ("lang_pred", "lang_score", "lang_ambiguous")
    kept = docs.drop(*own)

    def run(batches):
        for part in bounded_slices(batches, "text"):
            texts = pc.fill_null(part.column("text"), "")
            letters = np.array([bool(model.languages and LETTER.search(t)) for t in texts.to_pylist()])
            scores = model.scores(texts) if model.languages else np.zeros((len(texts), 1))
            first = scores.argmax(axis=1)
            best = np.where(letters, scores.max(axis=1), 0.0)
            second = np.sort(scores, axis=1)[:, -2] if scores.shape[1] > 1 else np.zeros(len(texts))
            names = [model.languages[n] if known else UNDETERMINED for n, known in zip(first, letters)]
            found = [pa.array(names, pa.string()), pa.array(best), pa.array(letters & (best - second < AMBIGUOUS))]
            yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, *own])

    added = T.StructType().add("lang_pred", "string").add("lang_score", "double").add("lang_ambiguous", "boolean")
    return kept.mapInArrow(run, T.StructType(kept.schema.fields + added.fields))


def held_out():
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify(docs.select("doc_id", "text"), train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_ambiguous").alias("ambiguous"))
