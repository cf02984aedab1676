"""Catalog helpers: namespaces, tables over landed files, and all-or-nothing commits.

Parquet tables have no transaction log, so an overwrite that fails half-way would
leave a damaged table.  ``commit_table`` therefore writes the complete new state to
a new folder first (a failing job leaves the current table untouched), and only then
points the table there, in one catalog call.  The files of the previous version stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import new_run_folder


class ConstraintViolation(Exception):
    """Raised when a write is refused because its checks found violations."""


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespaces(spark: SparkSession, names, root: str | None = None) -> list[str]:
    """``CREATE DATABASE IF NOT EXISTS`` for each name, under ``root`` when given."""
    for name in names:
        if root:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{root.rstrip('/')}/{name}.db'")
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")
    return list(names)


def list_namespaces(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE {quote(name)}")


def run_namespace(spark: SparkSession, purpose: str) -> str:
    """A new namespace for one run, located in a fresh run folder."""
    folder = new_run_folder(spark, purpose)
    name = f"{purpose}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{folder}'")
    return name


def register_file_table(spark: SparkSession, name: str, path: str) -> str:
    """A read-only catalog table over landed Parquet data (nothing is copied)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} USING parquet LOCATION '{path}'")
    return name


def point_table(spark: SparkSession, name: str, folder: str) -> str:
    """Make ``folder`` the data of table ``name``; the files that it had before stay."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        return name
    return register_file_table(spark, name, folder)


def copy_table(df: DataFrame, name: str) -> str:
    """A managed copy of ``df`` that later jobs may replace or append to."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)
    return name


def commit_table(df: DataFrame, name: str, violations: DataFrame | None = None) -> str:
    """Replace table ``name`` with ``df``, all or nothing.

    ``violations`` (rows that make the new state invalid) are checked first; any row
    refuses the commit.  The new state is written to a folder of its own, so an
    error while computing it (such as a decimal overflow under ANSI mode) leaves
    ``name`` unchanged.
    """
    spark = df.sparkSession
    if violations is not None and not violations.isEmpty():
        raise ConstraintViolation(f"refusing to replace {name}: the new state violates its constraints")
    folder = f"{new_run_folder(spark, 'tables')}/{name.rpartition('.')[2]}"
    df.write.parquet(folder)
    return point_table(spark, name, folder)


def append_table(df: DataFrame, name: str) -> str:
    df.write.format("parquet").mode("append").saveAsTable(name)
    return name
