"""The workforce questions: over exported files, as SQL, and over a folder of tables.

The exports are headerless tab-separated files read with declared schemas
(:mod:`quarry.sources.delimited`); they are registered as the views ``emp``,
``dept`` and ``salgrade`` so that every question can also run as SQL.  Each
answer is written to its own folder under the output folder.

Run all ten questions from a shell::

    python -m quarry.plans.workforce EXPORTS_DIR OUTPUT_DIR

where ``EXPORTS_DIR`` holds ``emp``, ``dept`` and ``salgrade``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import workforce as ops
from quarry.session import scratch_path
from quarry.sources.delimited import WORKFORCE_SCHEMAS, scan_named_table, scan_typed_table
from quarry.tables import read_table

# The questions in SQL over the views emp, dept and salgrade.  The same text runs in
# Spark and in DuckDB.
HIRE_DATE_BY_NAME_SQL = "SELECT hiredate FROM emp WHERE ename = 'SMITH'"
JOB_BY_NAME_SQL = "SELECT job FROM emp WHERE ename = 'FORD'"
FIRST_HIRE_SQL = ("SELECT ename, hiredate FROM emp WHERE hiredate IS NOT NULL "
                  "ORDER BY hiredate, empno LIMIT 1")
HEADCOUNT_BY_DEPT_SQL = "SELECT deptno, COUNT(*) AS headcount FROM emp GROUP BY deptno"
HEADCOUNT_BY_CITY_SQL = ("SELECT d.loc, COUNT(*) AS headcount FROM emp e "
                         "JOIN dept d ON e.deptno = d.deptno GROUP BY d.loc")
AVG_SALARY_BY_CITY_SQL = ("SELECT d.loc, AVG(CAST(e.sal AS DOUBLE)) AS avg_sal FROM emp e "
                          "JOIN dept d ON e.deptno = d.deptno GROUP BY d.loc")
MAX_SALARY_BY_DEPT_SQL = "SELECT deptno, MAX(sal) AS maxsal FROM emp GROUP BY deptno"
TOP_PAID_PER_DEPT_SQL = """SELECT DISTINCT e.ename, e.deptno FROM emp e
JOIN (SELECT deptno, MAX(sal) AS maxsal FROM emp WHERE deptno IS NOT NULL GROUP BY deptno) m
  ON e.deptno = m.deptno AND e.sal = m.maxsal"""
PAID_ANY_DEPT_MAX_SQL = """SELECT e.deptno, e.ename FROM emp e
JOIN (SELECT deptno, MAX(sal) AS maxsal FROM emp GROUP BY deptno) m ON e.sal = m.maxsal"""
MIDDLE_MANAGERS_SQL = """SELECT DISTINCT empno, mgr FROM emp
WHERE mgr IS NOT NULL AND empno IN (SELECT mgr FROM emp WHERE mgr IS NOT NULL)"""
SECOND_LEVEL_MANAGERS_SQL = """SELECT DISTINCT ename FROM emp WHERE empno IN (
  SELECT mgr FROM emp WHERE mgr IS NOT NULL AND empno IN (SELECT mgr FROM emp WHERE mgr IS NOT NULL))"""
HIRES_BY_YEAR_SQL = ("SELECT CAST(EXTRACT(YEAR FROM hiredate) AS INT) AS hire_year, "
                     "COUNT(*) AS headcount FROM emp GROUP BY 1")
PAY_GRADE_SQL = ("SELECT e.ename, s.grade FROM emp e "
                 "JOIN salgrade s ON s.losal < e.sal AND e.sal <= s.hisal")
EMP_WITH_DEPT_SQL = """SELECT e.empno, e.ename, e.job, e.mgr, e.hiredate, e.sal, e.deptno, d.dname, d.loc
FROM emp e JOIN dept d ON e.deptno = d.deptno"""
GRADE_COUNTS_BY_CITY_SQL = """SELECT d.loc, s.grade, COUNT(*) AS headcount FROM emp e
JOIN dept d ON e.deptno = d.deptno JOIN salgrade s ON s.losal < e.sal AND e.sal <= s.hisal
GROUP BY d.loc, s.grade"""
PAY_REVIEW_SQL = """WITH staff AS (SELECT DISTINCT empno, mgr, sal, deptno FROM emp),
medians AS (SELECT deptno, median(CAST(sal AS DOUBLE)) AS dept_median FROM staff GROUP BY deptno)
SELECT e.empno, e.deptno, e.sal, m.dept_median, CAST(e.sal AS DOUBLE) / nullif(m.dept_median, 0) AS pay_ratio,
  b.sal AS mgr_sal, e.sal > b.sal AS above_manager
FROM staff e LEFT JOIN medians m ON e.deptno IS NOT DISTINCT FROM m.deptno LEFT JOIN staff b ON b.empno = e.mgr"""
DEPT_SALARY_STATS_SQL = """SELECT d.deptno, d.dname, d.loc, COUNT(e.deptno) AS headcount,
  SUM(CAST(e.sal AS DOUBLE)) AS total_sal, AVG(CAST(e.sal AS DOUBLE)) AS avg_sal,
  MIN(e.sal) AS min_sal, MAX(e.sal) AS max_sal
FROM dept d LEFT JOIN emp e ON e.deptno = d.deptno GROUP BY d.deptno, d.dname, d.loc"""
SALARY_RANK_IN_DEPT_SQL = """SELECT empno, deptno, sal,
  CASE WHEN sal IS NOT NULL THEN CAST(DENSE_RANK() OVER (
    PARTITION BY deptno, sal IS NULL ORDER BY sal DESC) AS INT) END AS sal_rank
FROM (SELECT DISTINCT empno, deptno, sal FROM emp)"""
EMP_VALIDATED_LOAD_SQL = """SELECT DISTINCT empno, ename, job, mgr, hiredate, sal, deptno FROM emp
WHERE ename IS NOT NULL AND sal IS NOT NULL AND hiredate IS NOT NULL
  AND deptno IN (SELECT deptno FROM dept)"""

QUESTIONS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "hire_date_by_name": (lambda t: ops.hire_date_by_name(t["emp"]), HIRE_DATE_BY_NAME_SQL),
    "job_by_name": (lambda t: ops.job_by_name(t["emp"]), JOB_BY_NAME_SQL),
    "first_hire": (lambda t: ops.first_hire(t["emp"]), FIRST_HIRE_SQL),
    "headcount_by_dept": (lambda t: ops.headcount_by_dept(t["emp"]), HEADCOUNT_BY_DEPT_SQL),
    "headcount_by_city": (lambda t: ops.headcount_by_city(t["emp"], t["dept"]), HEADCOUNT_BY_CITY_SQL),
    "avg_salary_by_city": (lambda t: ops.avg_salary_by_city(t["emp"], t["dept"]), AVG_SALARY_BY_CITY_SQL),
    "max_salary_by_dept": (lambda t: ops.max_salary_by_dept(t["emp"]), MAX_SALARY_BY_DEPT_SQL),
    "top_paid_per_dept": (lambda t: ops.top_paid_per_dept(t["emp"]), TOP_PAID_PER_DEPT_SQL),
    "paid_any_dept_max": (lambda t: ops.paid_any_dept_max(t["emp"]), PAID_ANY_DEPT_MAX_SQL),
    "middle_managers": (lambda t: ops.middle_managers(t["emp"]), MIDDLE_MANAGERS_SQL),
    "second_level_managers": (lambda t: ops.second_level_managers(t["emp"]), SECOND_LEVEL_MANAGERS_SQL),
    "hires_by_year": (lambda t: ops.hires_by_year(t["emp"]), HIRES_BY_YEAR_SQL),
    "pay_grade": (lambda t: ops.pay_grade(t["emp"], t["salgrade"]), PAY_GRADE_SQL),
    "emp_with_dept": (lambda t: ops.emp_with_dept(t["emp"], t["dept"]), EMP_WITH_DEPT_SQL),
}

# The ten numbered questions; question 7 is answered in both of its forms.
TEN_QUESTIONS = ["hire_date_by_name", "job_by_name", "first_hire", "headcount_by_dept",
                 "headcount_by_city", "avg_salary_by_city", "top_paid_per_dept",
                 "paid_any_dept_max", "second_level_managers", "hires_by_year", "pay_grade"]


def load_exports(spark: SparkSession, exports_dir: str) -> dict[str, DataFrame]:
    """Read the three exports with their declared schemas and register them as views."""
    tables = {}
    for name, schema in WORKFORCE_SCHEMAS.items():
        raw = scan_typed_table(spark, f"{exports_dir.rstrip('/')}/{name}", schema)
        tables[name] = scan_named_table(spark, raw, name)
    return tables


def answer(spark: SparkSession, exports_dir: str, output_dir: str, question: str,
           via: str = "dataframe") -> DataFrame:
    """Answer one question from the exports, write it to ``output_dir/question``, read it back.

    ``via="sql"`` runs the SQL form over the registered views instead of the
    DataFrame operators; both give the same rows.
    """
    build, sql = QUESTIONS[question]
    tables = load_exports(spark, exports_dir)
    result = spark.sql(sql) if via == "sql" else build(tables)
    target = f"{output_dir.rstrip('/')}/{question}"
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_workforce_questions(spark: SparkSession, exports_dir: str, output_dir: str,
                            via: str = "dataframe") -> dict[str, DataFrame]:
    """Answer the ten questions from the exports, each written to its own folder."""
    return {q: answer(spark, exports_dir, output_dir, q, via) for q in TEN_QUESTIONS}


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Depth and top of every employee's chain of managers."""
    (emp,) = _tables(spark, folder, "emp")
    return ops.management_chain(emp)


def reports_count(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and transitive report counts of every manager."""
    (emp,) = _tables(spark, folder, "emp")
    return ops.reports_count(emp)


def dept_salary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Staff and salary summary of every department."""
    emp, dept = _tables(spark, folder, "emp", "dept")
    return ops.dept_salary_stats(emp, dept)


def salary_rank_in_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Dense salary rank of every employee within its department."""
    (emp,) = _tables(spark, folder, "emp")
    return ops.salary_rank_in_dept(emp)


def approx_salary_quartiles_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated salary quartiles of every department."""
    (emp,) = _tables(spark, folder, "emp")
    return ops.approx_salary_quartiles_by_dept(emp)


def grade_counts_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount per city and pay grade."""
    emp, dept, salgrade = _tables(spark, folder, "emp", "dept", "salgrade")
    return ops.grade_counts_by_city(emp, dept, salgrade)


def pay_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every salary against the department's median and the manager's salary."""
    (emp,) = _tables(spark, folder, "emp")
    return ops.pay_review(emp)


def run_emp_validation(spark: SparkSession, emp: DataFrame, dept: DataFrame,
                       clean_path: str, quarantine_path: str) -> DataFrame:
    """Write good emp rows to ``clean_path`` and bad ones with a reason to
    ``quarantine_path`` (both replaced on a rerun); return the clean table."""
    good, bad = ops.validate_emp(emp, dept)
    good.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(clean_path)


def emp_validated_load(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Validate the emp table of ``folder``; the clean and quarantine tables go to
    ``output_dir`` (a fresh folder under the shared checkpoint folder by default)."""
    emp, dept = _tables(spark, folder, "emp", "dept")
    out = output_dir or scratch_path(spark, "emp_validated_load")
    return run_emp_validation(spark, emp, dept, f"{out}/clean", f"{out}/quarantine")


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print(__doc__)
        return 2
    from quarry.session import build_session

    run_workforce_questions(build_session(), args[0], args[1])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())


# Reference SQL (DuckDB recursive CTEs) for the chain queries.
MANAGEMENT_CHAIN_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT empno, mgr FROM emp),
walk(empno, cur, depth) AS (
  SELECT empno, empno, 0 FROM e
  UNION ALL
  SELECT w.empno, c.mgr, w.depth + 1 FROM walk w JOIN e c ON c.empno = w.cur
  WHERE c.mgr IN (SELECT empno FROM e) AND w.depth < 1000),
last AS (SELECT empno, max(depth) AS depth, arg_max(cur, depth) AS cur FROM walk GROUP BY empno)
SELECT l.empno,
       CASE WHEN l.depth < 1000 THEN CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN l.depth < 1000 THEN l.cur END AS top_empno,
       COALESCE(l.depth < 1000 AND t.mgr IS NOT NULL, false) AS top_unknown
FROM last l JOIN e t ON t.empno = l.cur"""

REPORTS_COUNT_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT empno, mgr FROM emp),
links AS (SELECT empno AS x, mgr AS a FROM e WHERE mgr IN (SELECT empno FROM e)),
up(x, a) AS (SELECT x, a FROM links UNION SELECT u.x, l.a FROM up u JOIN links l ON l.x = u.a),
direct AS (SELECT a, COUNT(*) AS n_direct FROM links GROUP BY a),
total AS (SELECT a, COUNT(*) AS n_total FROM up WHERE x <> a GROUP BY a)
SELECT d.a AS empno, d.n_direct, COALESCE(t.n_total, 0) AS n_total
FROM direct d LEFT JOIN total t ON t.a = d.a"""
