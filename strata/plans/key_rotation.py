"""Replacing the encryption key of a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.pii import decrypt, encrypt_columns
from strata.sources.catalog import commit_table


def rotate_key(spark: SparkSession, table: str, columns: Sequence[str], old_key: bytes, new_key: bytes) -> DataFrame:
    """Encrypt ``columns`` of ``table`` under ``new_key`` and return the table.

    Plaintexts exist only while a row is worked on.  A value that ``old_key`` does not decrypt
    fails the job and leaves the table as it was.  The files of the version before, still
    under the old key, stay in their folder until its owner removes them."""
    plain = spark.table(table).withColumns({c: decrypt(F.col(c), old_key) for c in columns})
    commit_table(encrypt_columns(plain, columns, new_key), table)
    return spark.table(table)
