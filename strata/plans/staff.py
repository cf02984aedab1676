"""Staff analytics: departments, salaries, ranks, raises and the management tree."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.hierarchy import hierarchy_levels, subtree_totals
from strata.operators.ordering import global_row_number, rank_by, row_number_within
from strata.session import materialize
from strata.sources.tables import read_table

EMPLOYEE_COLUMNS = ("emp_id", "emp_name", "salary", "dept_id", "manager_id", "hire_date", "skills")


def employee_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join of employees to their department name."""
    return employees.join(departments, "dept_id").select("emp_id", "emp_name", "dept_name")


def salary_rank(employees: DataFrame) -> DataFrame:
    """``rank()`` by salary descending, NULL salaries first (all share rank 1)."""
    ranked = rank_by(employees.select("emp_id", "emp_name", "salary"), [("salary", False, True)], "rank", stored=True)
    return ranked.select("emp_id", "emp_name", "salary", "rank")


def dept_salary_row_number(employees: DataFrame) -> DataFrame:
    """Row numbers within each department by salary descending (NULLs first), then emp_id."""
    base = employees.select("emp_id", "emp_name", "dept_id", "salary")
    numbered = row_number_within(base, ["dept_id"], [("salary", False, True), ("emp_id", True, True)], "row_number")
    return numbered.select("emp_id", "emp_name", "dept_id", "salary", "row_number")


def dept_max_salary(employees: DataFrame) -> DataFrame:
    """Highest salary per department (NULL department is a group of its own)."""
    return employees.groupBy("dept_id").agg(F.max("salary").alias("max_salary"))


def dept_avg_salary(employees: DataFrame) -> DataFrame:
    """Mean of non-NULL salaries per department as double (exact sum / count)."""
    return employees.groupBy("dept_id").agg(
        (F.sum("salary").cast("double") / F.count("salary")).alias("avg_salary")
    )


def above_average_salary(employees: DataFrame) -> DataFrame:
    """Employees paid strictly more than the exact company-wide mean.

    The mean is never rounded: ``salary * n > total`` compares exact decimals.  The
    total and count come from one aggregate (a single row of two numbers) and enter
    the filter as literals, so the salaries are scanned once for them.
    """
    stats = employees.agg(F.sum("salary").alias("total"), F.count("salary").alias("n")).first()
    if not stats["n"]:
        return employees.select(*EMPLOYEE_COLUMNS).limit(0)
    return employees.filter(F.col("salary") * F.lit(stats["n"]) > F.lit(stats["total"])).select(*EMPLOYEE_COLUMNS)


def top_two_per_dept(employees: DataFrame, n: int = 2) -> DataFrame:
    """At most n top-paid employees per department, keeping their row number ``rn``.

    ``row_number() ... <= n`` lets Catalyst insert a per-task group limit before the
    shuffle, so only n rows per department and task are exchanged, however skewed.
    """
    w = Window.partitionBy("dept_id").orderBy(F.col("salary").desc_nulls_first(), F.col("emp_id").asc())
    return (
        employees.select("emp_id", "emp_name", "dept_id", "salary")
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= n)
        .withColumn("rn", F.col("rn").cast("int"))
    )


def second_highest_salary(employees: DataFrame, n: int = 2) -> DataFrame:
    """The n-th value of the distinct salaries sorted descending with NULL first."""
    return employees.select("salary").distinct().orderBy(F.col("salary").desc_nulls_first()).offset(n - 1).limit(1)


def apply_raise(employees: DataFrame, factor: Decimal, dept_id: int | None = None) -> DataFrame:
    """Multiply salaries by an exact decimal factor, rounding half up to cents.

    ``dept_id`` limits the raise to one department (a NULL department never
    matches).  The product is computed in exact decimal arithmetic; the cast back to
    decimal(10,2) fails under ANSI mode if a value no longer fits.
    """
    raised = F.round(F.col("salary") * F.lit(factor), 2)
    cond = F.col("salary").isNotNull()
    if dept_id is not None:
        cond = cond & (F.col("dept_id") == F.lit(dept_id))
    new_salary = F.when(cond, raised).otherwise(F.col("salary")).cast("decimal(10,2)")
    return employees.withColumn("salary", new_salary).select(*EMPLOYEE_COLUMNS)


def overflowing_raises(employees: DataFrame, factor: Decimal, dept_id: int | None = None) -> DataFrame:
    """Rows whose raised salary would not fit decimal(10,2)."""
    raised = F.round(F.col("salary") * F.lit(factor), 2)
    cond = F.col("salary").isNotNull()
    if dept_id is not None:
        cond = cond & (F.col("dept_id") == F.lit(dept_id))
    return employees.filter(cond & raised.try_cast("decimal(10,2)").isNull())


def bonus_factor(percent: Decimal) -> Decimal:
    """1 + percent / 100 as an exact decimal."""
    return Decimal(1) + Decimal(percent) / Decimal(100)


def staff_bonus(employees: DataFrame, rate: Decimal = Decimal("0.10")) -> DataFrame:
    """A bonus column of salary x rate, exact and unrounded."""
    return employees.select(
        "emp_id", "emp_name", "salary", (F.col("salary") * F.lit(rate)).cast("decimal(14,4)").alias("bonus")
    )


def dept_staff_by_salary(employees: DataFrame, departments: DataFrame, dept_name: str) -> DataFrame:
    """One department's employees by salary descending (NULLs last), then emp_id."""
    wanted = departments.filter(F.col("dept_name") == F.lit(dept_name)).select("dept_id")
    return (
        employees.join(wanted, "dept_id", "left_semi")
        .select("emp_id", "dept_id", "salary")
        .orderBy(F.col("salary").desc_nulls_last(), F.col("emp_id").asc())
    )


def salary_leaderboard(employees: DataFrame) -> DataFrame:
    """Unique positions by salary descending then emp_id, with a printable label."""
    paid = employees.filter(F.col("salary").isNotNull()).select("emp_id", "emp_name", "salary")
    numbered = global_row_number(paid, [("salary", False, False), ("emp_id", True, True)], "position")
    label = F.format_string(
        "Rank %d: %s (%s)", F.col("position"), F.coalesce(F.col("emp_name"), F.lit("")), F.col("salary").cast("string")
    )
    return numbered.select(F.col("position").cast("long"), "emp_id", "emp_name", "salary", label.alias("label"))


def dept_skill_sets(employees: DataFrame, dept_a: int, dept_b: int) -> DataFrame:
    """Skills of two departments labelled 'both', 'only_a' or 'only_b'."""
    skills = (
        employees.filter(F.col("dept_id").isin(dept_a, dept_b))
        .select("dept_id", F.explode("skills").alias("skill"))
        .filter(F.col("skill").isNotNull())
    )
    per_skill = skills.groupBy("skill").agg(
        F.max((F.col("dept_id") == dept_a).cast("int")).alias("in_a"),
        F.max((F.col("dept_id") == dept_b).cast("int")).alias("in_b"),
    )
    side = F.when((F.col("in_a") == 1) & (F.col("in_b") == 1), "both").when(F.col("in_a") == 1, "only_a").otherwise("only_b")
    return per_skill.select("skill", side.alias("side"))


def dept_payroll_report(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department (all of them): headcount, paid staff and salary statistics.

    Employees are aggregated per dept_id first, so the join sees one row per
    department instead of every employee.
    """
    per_dept = employees.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("salary").alias("paid"),
        F.sum("salary").alias("total_salary"),
        (F.sum("salary").cast("double") / F.count("salary")).alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )
    joined = departments.join(per_dept, "dept_id", "left")
    return joined.select(
        "dept_id",
        "dept_name",
        F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"),
        F.coalesce("paid", F.lit(0)).cast("long").alias("paid"),
        F.col("total_salary").cast("decimal(20,2)"),
        "avg_salary",
        "max_salary",
        "min_salary",
    )


def employee_hierarchy(employees: DataFrame) -> DataFrame:
    """Level of every employee reachable from a root of the management tree."""
    return hierarchy_levels(employees.select("emp_id", "emp_name", "manager_id"), "emp_id", "manager_id")


def unreachable_employees(employees: DataFrame) -> DataFrame:
    """Employees the management walk never reaches, with the reason.

    'self_managed' when an employee is their own manager, 'missing_manager' when the
    manager id matches no employee, otherwise 'unreachable_manager' (the manager is
    in a cycle or below a missing manager).  These are exactly the rows that
    ``employee_hierarchy`` leaves out.
    """
    reached = employee_hierarchy(employees).select("emp_id")
    missing = employees.select("emp_id", "emp_name", "manager_id").join(reached, "emp_id", "left_anti")
    known = employees.select(F.col("emp_id").alias("_known")).distinct()
    tagged = missing.join(known, missing["manager_id"] == known["_known"], "left")
    reason = (
        F.when(F.col("manager_id") == F.col("emp_id"), "self_managed")
        .when(F.col("_known").isNull(), "missing_manager")
        .otherwise("unreachable_manager")
    )
    return tagged.select("emp_id", "emp_name", "manager_id", reason.alias("reason"))


def manager_org_totals(employees: DataFrame) -> DataFrame:
    """For every manager reachable from a root: direct reports, all employees below, and their payroll.

    The payroll is NULL if nobody below has a salary."""
    reached = hierarchy_levels(employees.select("emp_id", "emp_name", "manager_id", "salary"), "emp_id", "manager_id")
    own_pay = F.coalesce("salary", F.lit(0)).cast("decimal(28,2)")
    staff = materialize(reached.withColumns(
        {"heads": F.lit(1).cast("long"), "paid": F.col("salary").isNotNull().cast("long"), "pay": own_pay}))
    totals = subtree_totals(staff, "emp_id", "manager_id", ["heads", "paid", "pay"]).select(
        "emp_id", F.col("heads").alias("_heads"), F.col("paid").alias("_paid"), F.col("pay").alias("_pay"))
    direct = staff.where("manager_id is not null").groupBy(F.col("manager_id").alias("emp_id")).agg(F.count("*").alias("direct_reports"))
    payroll = F.when(F.col("_paid") > F.col("paid"), F.col("_pay") - F.col("pay")).cast("decimal(28,2)")
    return staff.join(direct, "emp_id").join(totals, "emp_id").select(
        "emp_id", "emp_name", "direct_reports", (F.col("_heads") - 1).alias("all_reports"), payroll.alias("payroll"))


# ---------------------------------------------------------------- registered plans


def _emp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def employee_departments_from_dir(spark, data_dir):
    return employee_departments(_emp(spark, data_dir), _dept(spark, data_dir))


def salary_rank_from_dir(spark, data_dir):
    return salary_rank(_emp(spark, data_dir))


def dept_salary_row_number_from_dir(spark, data_dir):
    return dept_salary_row_number(_emp(spark, data_dir))


def dept_max_salary_from_dir(spark, data_dir):
    return dept_max_salary(_emp(spark, data_dir))


def dept_avg_salary_from_dir(spark, data_dir):
    return dept_avg_salary(_emp(spark, data_dir))


def above_average_salary_from_dir(spark, data_dir):
    return above_average_salary(_emp(spark, data_dir))


def top_two_per_dept_from_dir(spark, data_dir):
    return top_two_per_dept(_emp(spark, data_dir))


def second_highest_salary_from_dir(spark, data_dir):
    return second_highest_salary(_emp(spark, data_dir))


def staff_bonus_from_dir(spark, data_dir):
    return staff_bonus(_emp(spark, data_dir))


def dept_staff_by_salary_from_dir(spark, data_dir, dept_name: str = "Platform Engineering"):
    return dept_staff_by_salary(_emp(spark, data_dir), _dept(spark, data_dir), dept_name)


def salary_leaderboard_from_dir(spark, data_dir):
    return salary_leaderboard(_emp(spark, data_dir))


def dept_skill_sets_from_dir(spark, data_dir, dept_a: int = 1, dept_b: int = 2):
    return dept_skill_sets(_emp(spark, data_dir), dept_a, dept_b)


def dept_payroll_report_from_dir(spark, data_dir):
    return dept_payroll_report(_emp(spark, data_dir), _dept(spark, data_dir))


def unreachable_employees_from_dir(spark, data_dir):
    return unreachable_employees(_emp(spark, data_dir))


def employee_hierarchy_levels_from_dir(spark, data_dir):
    return employee_hierarchy(_emp(spark, data_dir))


def manager_org_totals_from_dir(spark, data_dir):
    return manager_org_totals(_emp(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

EMPLOYEE_DEPARTMENTS_SQL = """
SELECT e.emp_id, e.emp_name, d.dept_name FROM employees e JOIN departments d ON e.dept_id = d.dept_id
"""

SALARY_RANK_SQL = """
SELECT emp_id, emp_name, salary, CAST(rank() OVER (ORDER BY salary DESC NULLS FIRST) AS INTEGER) AS rank FROM employees
"""

DEPT_SALARY_ROW_NUMBER_SQL = """
SELECT emp_id, emp_name, dept_id, salary,
       CAST(row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC NULLS FIRST, emp_id) AS INTEGER) AS row_number
FROM employees
"""

DEPT_MAX_SALARY_SQL = "SELECT dept_id, max(salary) AS max_salary FROM employees GROUP BY dept_id"

DEPT_AVG_SALARY_SQL = """
SELECT dept_id, CAST(sum(salary) AS DOUBLE) / count(salary) AS avg_salary FROM employees GROUP BY dept_id
"""

ABOVE_AVERAGE_SALARY_SQL = """
SELECT * FROM employees WHERE salary * (SELECT count(salary) FROM employees) > (SELECT sum(salary) FROM employees)
"""

TOP_TWO_PER_DEPT_SQL = """
SELECT * FROM (
  SELECT emp_id, emp_name, dept_id, salary,
         CAST(row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC NULLS FIRST, emp_id) AS INTEGER) AS rn
  FROM employees) WHERE rn <= 2
"""

SECOND_HIGHEST_SALARY_SQL = """
SELECT salary FROM (SELECT DISTINCT salary FROM employees) ORDER BY salary DESC NULLS FIRST LIMIT 1 OFFSET 1
"""

STAFF_BONUS_SQL = """
SELECT emp_id, emp_name, salary, CAST(salary * 0.10 AS DECIMAL(14,4)) AS bonus FROM employees
"""

DEPT_STAFF_BY_SALARY_SQL = """
SELECT emp_id, dept_id, salary FROM employees
WHERE dept_id IN (SELECT dept_id FROM departments WHERE dept_name = 'Platform Engineering')
ORDER BY salary DESC NULLS LAST, emp_id
"""

SALARY_LEADERBOARD_SQL = """
SELECT position, emp_id, emp_name, salary,
       'Rank ' || position || ': ' || coalesce(emp_name, '') || ' (' || CAST(salary AS VARCHAR) || ')' AS label
FROM (SELECT *, row_number() OVER (ORDER BY salary DESC, emp_id) AS position FROM employees WHERE salary IS NOT NULL)
"""

DEPT_SKILL_SETS_SQL = """
WITH s AS (
  SELECT DISTINCT dept_id, skill FROM (SELECT dept_id, unnest(skills) AS skill FROM employees WHERE dept_id IN (1, 2))
  WHERE skill IS NOT NULL
)
SELECT skill, CASE WHEN bool_or(dept_id = 1) AND bool_or(dept_id = 2) THEN 'both'
                   WHEN bool_or(dept_id = 1) THEN 'only_a' ELSE 'only_b' END AS side
FROM s GROUP BY skill
"""

DEPT_PAYROLL_REPORT_SQL = """
SELECT d.dept_id, d.dept_name, count(e.emp_id) AS headcount, count(e.salary) AS paid,
       CAST(sum(e.salary) AS DECIMAL(20,2)) AS total_salary,
       CAST(sum(e.salary) AS DOUBLE) / nullif(count(e.salary), 0) AS avg_salary,
       max(e.salary) AS max_salary, min(e.salary) AS min_salary
FROM departments d LEFT JOIN employees e ON e.dept_id = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""

EMPLOYEE_HIERARCHY_LEVELS_SQL = """
WITH RECURSIVE tree AS (
  SELECT emp_id, emp_name, manager_id, 1 AS level FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.emp_id, e.emp_name, e.manager_id, t.level + 1 FROM employees e JOIN tree t ON e.manager_id = t.emp_id
)
SELECT emp_id, emp_name, manager_id, CAST(level AS INTEGER) AS level FROM tree
"""

UNREACHABLE_EMPLOYEES_SQL = """
WITH RECURSIVE tree AS (
  SELECT emp_id FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.emp_id FROM employees e JOIN tree t ON e.manager_id = t.emp_id
)
SELECT e.emp_id, e.emp_name, e.manager_id,
       CASE WHEN e.manager_id = e.emp_id THEN 'self_managed'
            WHEN NOT EXISTS (SELECT 1 FROM employees m WHERE m.emp_id = e.manager_id) THEN 'missing_manager'
            ELSE 'unreachable_manager' END AS reason
FROM employees e WHERE NOT EXISTS (SELECT 1 FROM tree t WHERE t.emp_id = e.emp_id)
"""

DEPT_RAISE_UPDATE_SQL = """
SELECT emp_id, emp_name,
       CASE WHEN dept_id = 2 AND salary IS NOT NULL THEN CAST(round(salary * 1.10, 2) AS DECIMAL(10,2)) ELSE salary END AS salary,
       dept_id, manager_id, hire_date, skills
FROM employees
"""

GIVE_BONUS_PERCENT_SQL = """
SELECT emp_id, emp_name, CAST(round(salary * 1.05, 2) AS DECIMAL(10,2)) AS salary,
       dept_id, manager_id, hire_date, skills
FROM employees
"""

MANAGER_ORG_TOTALS_SQL = """
WITH RECURSIVE tree AS (
  SELECT emp_id, manager_id, salary FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.emp_id, e.manager_id, e.salary FROM employees e JOIN tree t ON e.manager_id = t.emp_id
), below AS (
  SELECT manager_id AS boss, salary, 1 AS far FROM tree WHERE manager_id IS NOT NULL
  UNION ALL
  SELECT e.manager_id, b.salary, b.far + 1 FROM below b JOIN employees e ON b.boss = e.emp_id WHERE e.manager_id IS NOT NULL
)
SELECT e.emp_id, e.emp_name, count(*) FILTER (far = 1) AS direct_reports, count(*) AS all_reports,
       CAST(sum(b.salary) AS DECIMAL(28,2)) AS payroll
FROM below b JOIN employees e ON b.boss = e.emp_id GROUP BY e.emp_id, e.emp_name
"""
