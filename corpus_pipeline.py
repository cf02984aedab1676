"""Prepares documents for training: known language, one of each near copy, no benchmark
items, no credentials, then tokens.

Every stage takes the session, the documents that the stage before kept, and the folder of
tables; all but the last return the columns of ``documents``.  ``run`` stores each stage's
result, so a lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, decontaminate, language_id, near_duplicates, secret_scan
from strata.session import new_run_folder
from strata.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters, null ones among them, and texts whose language can't be told.
    If no text has a known language to learn from, all texts with letters stay.  Repeated rows
    stay, and so does every column, whatever its name."""
    model = language_id.train(docs.where(~language_id.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    aside = {name: f"own {name}" for name in docs.columns if name.startswith("lang_")}  # identify adds columns of such names
    found = language_id.identify(docs.withColumnsRenamed(aside), model)
    clear = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & ~F.col("lang_ambiguous"))
    return clear.select([F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.  Null and empty texts
    are copies of each other, and of repeated rows one stays."""
    return near_duplicates.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item.  Null and empty texts and repeated rows stay."""
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts and corrects their lengths.  All rows stay; null texts stay null."""
    clean = secret_scan.redact(docs)
    if "n_chars" in clean.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType))
    return clean


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly its bytes.  A null or empty text
    has no tokens; repeated rows each have theirs."""
    encoded = byte_bpe.encode(docs, byte_bpe.read_vocabulary(), decoded=True, text=True)
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
