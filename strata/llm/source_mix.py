"""Mixing sources to target weights: how many words to take from every document.

A source's target divided by its size says how many copies of each of its documents the mix
takes, mostly a fraction such as 1.4.  The whole copies are plain; the fractions are settled
by pivotal rounding.  Two documents meet, and one passes words to the other until one of them
is taken once more or not at all; chance decides which, so that each keeps its expected
number of words.  The other one, still a fraction, meets the next document.

Documents meet in blocks of bounded size, one document of each block stays open, and the
open ones meet in the same way until each source has a single one left.  A source of any
size is thus spread over many tasks, and each level passes on one row of ``BLOCK_ROWS``.
That last document gives its first words only, so every source meets its target to the word.
Blocks and draws follow from the documents' ids and sizes, so equal tables give equal mixes.

Only Spark expressions run here; texts are read once, for their number of words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordering import global_row_number, running_totals
from strata.session import materialize
from strata.sources.tables import read_table

#: Documents that meet in one block, on average.
BLOCK_ROWS = 256
#: Sources up to which their targets are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
WHITE_SPACE = r"\x20\x09-\x0D"
WHITE_SPACE_CHARACTERS = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    begun = F.ltrim(text, F.lit(WHITE_SPACE_CHARACTERS))
    marks = F.regexp_replace(begun, F.lit(f"[^{WHITE_SPACE}]++[{WHITE_SPACE}]*+"), F.lit("w"))
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target``, the words to take from each source of ``source`` and ``source_size``.

    Sources in order of code points, null last, take ``weights`` in turn and share ``share``
    times all words by them.  None gives more than ``most`` times its size; what is over goes
    to the others by weight.  So all but the full sources get the same number of words for a
    unit of weight: the highest of the levels at which the source itself isn't full yet."""
    turn = F.pmod(F.col("turn") - 1, F.lit(len(weights))).cast("int")
    weighed = global_row_number(sources, [("source", True, False)], "turn").withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("turn")
    weighed = materialize(weighed.withColumn("full_at", most * F.col("source_size") / F.col("weight")))
    total = weighed.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    if total["size"] is None:
        return weighed.select(*sources.columns, F.lit(0.0).alias("target"))
    upto = running_totals(weighed, [("full_at", True, True), ("source", True, False)],
                          {"size_upto": F.col("source_size"), "weight_upto": F.col("weight")})
    words_left = share * total["size"] - most * (F.col("size_upto") - F.col("source_size"))
    level = words_left / (total["weight"] - (F.col("weight_upto") - F.col("weight")))
    even = upto.select("full_at", level.alias("level")).where("full_at >= level").agg(F.max("level")).first()[0]
    target = most * F.col("source_size")
    if even is not None:
        target = F.least(target, even * F.col("weight"))
    return weighed.select(*sources.columns, target.alias("target"))


def _with(value: Column, use) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _meet(state: Column, new: Column) -> Column:
    """The open document of ``state`` meets ``new``: one is settled, the other stays open."""
    held = state["held"]
    both = held["words"] + new["words"]
    held_most, held_least = F.least(held["size"].cast("double"), both), both - F.least(new["size"].cast("double"), both)
    draw = F.shiftrightunsigned(F.xxhash64(held["key"], held["doc_id"], new["key"], new["doc_id"]), 11) / float(2**53)

    def settle(choice: Column) -> Column:
        more = (choice["held_out"] == choice["held_takes"])  # the settled one is taken once more
        out, stay = F.when(choice["held_out"], held).otherwise(new), F.when(choice["held_out"], new).otherwise(held)
        left = F.greatest(both - F.when(more, out["size"]).otherwise(F.lit(0)), F.lit(0.0))
        settled = out.withField("words", F.when(more, out["size"]).otherwise(F.lit(0)).cast("double"))
        return F.struct(stay.withField("words", left).alias("held"), F.concat(state["settled"], F.array(settled)).alias("settled"))

    takes = draw * (held_most - held_least) < held["words"] - held_least
    return _with(takes, lambda t: _with(F.struct(
        t.alias("held_takes"), F.when(t, held["size"] <= both).otherwise(new["size"] > both).alias("held_out")), settle))


def settle_fractions(open_rows: DataFrame) -> DataFrame:
    """Settles ``words``, at most ``size``, of every document to all or none of its words.

    ``open_rows`` has ``source``, ``blocks`` (how many its source is dealt to) and ``doc``, a
    struct of ``size``, ``key``, ``doc_id``, ``whole`` and ``words``.  Each source keeps its
    sum of words; at most one document in it keeps a part."""
    done, level = [], 0
    while True:
        block = F.pmod(F.xxhash64("doc.key", "doc.doc_id", F.lit(level)), F.col("blocks"))
        met = open_rows.groupBy("source", "blocks", block.alias("block")).agg(F.array_sort(F.collect_list("doc")).alias("docs"))
        first = F.struct(F.col("docs")[0].alias("held"), F.slice("docs", 1, 0).alias("settled"))
        state = F.aggregate(F.slice("docs", F.lit(2), F.size("docs")), first, _meet)
        met = materialize(met.select("source", "blocks", state.alias("state")))
        done.append(met.select("source", F.explode("state.settled").alias("doc")))
        held = met.select("source", F.ceil(F.col("blocks") / BLOCK_ROWS).alias("blocks"), F.col("state.held").alias("doc"))
        if (met.agg(F.max("blocks")).first()[0] or 1) == 1:
            return reduce(DataFrame.unionAll, done, held.select("source", "doc"))
        open_rows, level = held, level + 1


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The words that the mix takes from every row of ``docs`` (``doc_id``, ``source``, ``text``).

    ``size`` counts the words of the text (0 for null or empty texts, of which nothing is
    taken), ``source_size`` and ``target`` those of its source and those to take from it.
    ``taken`` is how many words the document gives: whole copies, but for one document of each
    source whose last copy may be cut.  Null is a source of its own, repeated rows and ids each
    count, an empty table gives an empty mix, and other columns are ignored."""
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = materialize(source_targets(sources, weights, share, most))
    small = F.broadcast(targets) if targets.count() <= BROADCAST_SOURCES else targets
    named = small.withColumnRenamed("source", "of_source")
    copies = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    doc = F.struct("size", F.xxhash64("doc_id", "size").alias("key"), "doc_id", F.floor(copies).alias("whole"),
                   ((copies - F.floor(copies)) * F.col("size")).alias("words"))
    settled = settle_fractions(sized.join(named, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "source", F.ceil(F.col("docs") / BLOCK_ROWS).alias("blocks"), doc.alias("doc")))
    taken = F.col("doc.whole") * F.col("doc.size") + F.round("doc.words").cast("long")
    return settled.join(named, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc.doc_id", "source", "doc.size", "source_size", "target", taken.alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One and a half times the words of all documents, weighed 3, 1, 2 by source."""
    return mix(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
