"""Tables whose declarations decide what they take.

Types, lengths and defaults stand in a table's columns; required columns, unique columns and
references stand in its properties, since Parquet tables keep no constraints.  Loading reads
all of them from the catalog, so changing a declaration changes what is accepted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize
from strata.sources.catalog import quote

REQUIRED, UNIQUE, REFERENCES = "declared.required", "declared.unique", "declared.references"


def create_declared_table(spark: SparkSession, name: str, columns: str, required: Sequence[str] = (), unique: Sequence[str] = (),
                          references: Mapping[str, str] | None = None) -> str:
    """An empty table.  ``columns`` is SQL such as ``id BIGINT, name VARCHAR(50), since DATE
    DEFAULT current_date()``; the first one is the key.  ``references`` names, for a column, the
    table of the same namespace whose key it must hold."""
    properties = {REQUIRED: required, UNIQUE: unique, REFERENCES: [f"{c}={table}" for c, table in (references or {}).items()]}
    listed = ", ".join(f"'{key}' = '{','.join(values)}'" for key, values in properties.items())
    spark.sql(f"CREATE TABLE {quote(name)} ({columns}) USING parquet TBLPROPERTIES ({listed})")
    return name


def _declared(spark: SparkSession, name: str) -> tuple[list[str], list[str], dict[str, str], dict[str, int]]:
    """Required columns, unique columns, references and lengths of a table."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}
    required, unique, references = ([v for v in properties.get(key, "").split(",") if v] for key in (REQUIRED, UNIQUE, REFERENCES))
    types = {f.name: f.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "") for f in spark.table(name).schema}
    lengths = {column: int(kind[8:-1]) for column, kind in types.items() if kind.startswith("varchar(")}
    return required, unique, dict(reference.split("=") for reference in references), lengths


def load_rows(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Adds the rows that table ``name`` can take and returns the others, with their ``reason``.

    Rows count in the order of the key.  The reason is the first that applies of
    ``missing_value``, ``too_long``, ``unknown_reference`` and ``repeated_value``.  A reference
    may be NULL, and so may a unique value, any number of times.  Lengths are code points
    without trailing spaces.  The unique value of a refused row stays free.  Columns that
    ``rows`` lacks take their declared defaults."""
    required, unique, references, lengths = _declared(spark, name)
    key = spark.table(name).columns[0]
    any_of = lambda conditions: reduce(lambda a, b: a | b, conditions, F.lit(False))
    missing = any_of([F.col(c).isNull() for c in required if c in rows.columns])
    too_long = any_of([F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False)) for c, n in lengths.items() if c in rows.columns])
    judged, unknown = rows, []
    for n, (column, table) in enumerate(references.items()):
        parent = spark.table(f"{name.rpartition('.')[0]}.{table}")
        held = parent.select(F.col(parent.columns[0]).alias(f"_parent{n}")).distinct()
        judged = judged.join(held, F.col(column) == F.col(f"_parent{n}"), "left")
        unknown.append(F.col(column).isNotNull() & F.col(f"_parent{n}").isNull())
    reason = F.when(missing, "missing_value").when(too_long, "too_long").when(any_of(unknown), "unknown_reference")
    judged = materialize(judged.select(*rows.columns, reason.alias("reason")))
    for column in unique:
        place = lambda new: F.struct(F.lit(new).alias("new"), F.col(key).alias("key"))
        values = judged.where("reason is null").select(column, place(True).alias("place")).unionByName(
            spark.table(name).select(column, place(False).alias("place")))
        first = values.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.min("place").alias("_first"))
        repeated = F.col("reason").isNull() & (F.col("_first") < place(True))
        judged = materialize(judged.join(first, F.col(column) == F.col("_value"), "left").select(
            *rows.columns, F.when(repeated, "repeated_value").otherwise(F.col("reason")).alias("reason")))
    columns = ", ".join(quote(c) for c in rows.columns)
    spark.sql(f"INSERT INTO {quote(name)} ({columns}) SELECT {columns} FROM {{accepted}}", accepted=judged.where("reason is null"))
    return judged.where("reason is not null")
