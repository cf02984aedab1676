"""Validation of typed-in values, labelling each row for acceptance or quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import ASCII_DIGITS, UNICODE_DIGITS, ascii_digits, strip_whitespace
from strata.sources.catalog import commit_table, create_namespaces
from strata.sources.tables import read_table

#: An optional sign, then decimal digits of any script with single underscores between digits.
INTEGER_TEXT = r"^[+-]?\p{Nd}+(_\p{Nd}+)*$"
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def validate_positive_int(df: DataFrame, col: str) -> DataFrame:
    """Add ``<col>_value`` (bigint when accepted) and ``status`` to every row.

    status is 'not_integer' (NULL, blank or not integer text), 'out_of_range'
    (outside 64-bit signed), 'not_positive' (0 or less) or 'accepted'.
    """
    text = strip_whitespace(F.col(col))
    is_int = text.isNotNull() & text.rlike(INTEGER_TEXT)
    digits = ascii_digits(F.regexp_replace(text, "_", ""))
    sign = F.when(digits.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    magnitude = F.regexp_replace(F.regexp_replace(digits, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    fits_decimal = F.length(magnitude) <= 20
    value = F.when(is_int & fits_decimal, F.concat(sign, magnitude).try_cast("decimal(38,0)"))
    in_range = value.between(F.lit(LONG_MIN).cast("decimal(38,0)"), F.lit(LONG_MAX).cast("decimal(38,0)"))
    status = (
        F.when(~is_int, "not_integer")
        .when(~F.coalesce(in_range, F.lit(False)), "out_of_range")
        .when(value <= 0, "not_positive")
        .otherwise("accepted")
    )
    return df.withColumn("status", status).withColumn(
        f"{col}_value", F.when(F.col("status") == "accepted", value.cast("long"))
    )


def customer_age_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "customers")
    return validate_positive_int(customers.select("customer_id", "age"), "age").select(
        "customer_id", "age", "age_value", "status"
    )


QUARANTINED_AGES = "quarantine.customer_ages"


def customer_age_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every customer's age; the rows not accepted become the table ``QUARANTINED_AGES``."""
    labelled = customer_age_validation(spark, data_dir)
    create_namespaces(spark, ["quarantine"])
    commit_table(labelled.where("status <> 'accepted'"), QUARANTINED_AGES)
    return labelled


#: Unicode White_Space characters (the set stripped around typed values).
_SPACE_CLASS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CUSTOMER_AGE_VALIDATION_SQL = f"""
WITH t AS (
  SELECT customer_id, age,
         regexp_replace(age, '^{_SPACE_CLASS}+|{_SPACE_CLASS}+$', '', 'g') AS s
  FROM customers
), p AS (
  SELECT *, s IS NOT NULL AND regexp_full_match(s, '[+-]?\\p{{Nd}}+(_\\p{{Nd}}+)*') AS is_int,
         translate(replace(s, '_', ''), '{UNICODE_DIGITS}', '{ASCII_DIGITS}') AS digits
  FROM t
), v AS (
  SELECT *, CASE WHEN is_int THEN TRY_CAST(digits AS HUGEINT) END AS value FROM p
)
SELECT customer_id, age,
       CASE WHEN is_int AND value BETWEEN -9223372036854775808 AND 9223372036854775807 AND value > 0
            THEN CAST(value AS BIGINT) END AS age_value,
       CASE WHEN NOT is_int THEN 'not_integer'
            WHEN value IS NULL OR value NOT BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'out_of_range'
            WHEN value <= 0 THEN 'not_positive' ELSE 'accepted' END AS status
FROM v
"""
