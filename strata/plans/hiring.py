"""Hiring requests: those that the employees table can take, and those that it cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.catalog import commit_table, create_namespaces
from strata.sources.tables import read_table

NAME_CHARS = 100
#: An optional sign, then digits with at most one decimal point.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
#: Digits of a salary before the decimal point.
WHOLE_DIGITS = 8
REJECTED_HIRES = "quarantine.hiring_requests"


def checked_hires(requests: DataFrame, departments: DataFrame) -> DataFrame:
    """All requests, each with its ``rejections``: the values that break their column's declaration.

    Names are too long, salaries are no numbers or have too many digits, or the department
    does not exist.  NULL breaks no declaration."""
    known = departments.select(F.col("dept_id").alias("_known")).where("_known is not null").distinct()
    joined = requests.join(known, requests["dept_id"] == known["_known"], "left")
    salary = F.trim("salary")
    whole = F.regexp_extract(salary, r"^[+-]?0*([0-9]*)", 1)
    cents = F.rpad(F.substring(F.regexp_extract(salary, r"\.([0-9]*)", 1), 1, 3), 3, "0")
    # Text is compared instead of numbers, since no type holds any number of digits.
    rounds_up = (whole == "9" * WHOLE_DIGITS) & (cents >= "995")
    salary_reason = F.when(~salary.rlike(NUMBER), "not_numeric").when((F.length(whole) > WHOLE_DIGITS) | rounds_up, "out_of_range")
    checks = [
        ("emp_name", F.when(F.length(F.rtrim("emp_name")) > NAME_CHARS, "too_long")),
        ("salary", salary_reason),
        ("dept_id", F.when(F.col("dept_id").isNotNull() & F.col("_known").isNull(), "unknown_department")),
    ]
    found = F.array(*[F.struct(F.lit(name).alias("column_name"), reason.alias("reason"), F.col(name).cast("string").alias("value"))
                      for name, reason in checks])
    rejections = F.filter(found, lambda one: one["reason"].isNotNull())
    return joined.select(*requests.columns, rejections.alias("rejections"))


def rejected_hires(requests: DataFrame, departments: DataFrame) -> DataFrame:
    """The requests with at least one rejection."""
    return checked_hires(requests, departments).where(F.size("rejections") > 0)


def accepted_hires(requests: DataFrame, departments: DataFrame) -> DataFrame:
    """The requests without a rejection, the typed salary as a number rounded to cents."""
    taken = checked_hires(requests, departments).where(F.size("rejections") == 0)
    return taken.drop("rejections").withColumn("salary", F.trim("salary").cast("decimal(10,2)"))


def employee_insert_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each value refused; the requests themselves become the table ``REJECTED_HIRES``."""
    create_namespaces(spark, ["quarantine"])
    commit_table(rejected_hires(read_table(spark, data_dir, "new_hires"), read_table(spark, data_dir, "departments")), REJECTED_HIRES)
    return spark.table(REJECTED_HIRES).select("request_id", F.inline("rejections"))


EMPLOYEE_INSERT_REJECTS_SQL = r"""
WITH s AS (
  SELECT request_id, salary, regexp_full_match(trim(salary, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS numeric FROM new_hires
)
SELECT request_id, 'emp_name' AS column_name, 'too_long' AS reason, emp_name AS value FROM new_hires WHERE length(rtrim(emp_name, ' ')) > 100
UNION ALL SELECT request_id, 'salary', 'not_numeric', salary FROM s WHERE NOT numeric
UNION ALL SELECT request_id, 'salary', 'out_of_range', salary FROM s
  WHERE CASE WHEN numeric THEN abs(CAST(trim(salary, ' ') AS DOUBLE)) >= 99999999.995 END
UNION ALL SELECT request_id, 'dept_id', 'unknown_department', CAST(dept_id AS VARCHAR) FROM new_hires
  WHERE dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = new_hires.dept_id)
"""
