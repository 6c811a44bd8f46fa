"""Workforce questions: operators against their SQL forms, export round trips and a
hand-built staff table."""

import datetime

import pytest
from pyspark.sql import functions as F

from quarry.operators import workforce as ops
from quarry.plans import workforce as plans
from quarry.session import scratch_path
from quarry.sources.delimited import DEPT_SCHEMA, EMP_SCHEMA, SALGRADE_SCHEMA, write_typed_table
from quarry.tables import read_table

from oracle import assert_same, rows

TABLE_QUERIES = [
    (plans.dept_salary_stats, plans.DEPT_SALARY_STATS_SQL),
    (plans.salary_rank_in_dept, plans.SALARY_RANK_IN_DEPT_SQL),
    (plans.grade_counts_by_city, plans.GRADE_COUNTS_BY_CITY_SQL),
    (plans.emp_validated_load, plans.EMP_VALIDATED_LOAD_SQL),
    (plans.management_chain, plans.MANAGEMENT_CHAIN_SQL),
    (plans.reports_count, plans.REPORTS_COUNT_SQL),
    (plans.pay_review, plans.PAY_REVIEW_SQL),
]


def _tables(spark, folder):
    return {t: read_table(spark, folder, t) for t in ("emp", "dept", "salgrade")}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("question", sorted(plans.QUESTIONS))
def test_question_operators_match_sql(spark, data_dir, folder_name, question):
    folder = f"{data_dir}/{folder_name}"
    build, sql = plans.QUESTIONS[question]
    assert_same(build(_tables(spark, folder)), folder, sql)


@pytest.mark.parametrize("query,sql", TABLE_QUERIES, ids=[q.__name__ for q, _ in TABLE_QUERIES])
def test_table_queries_match_sql(spark, data_dir, query, sql):
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        assert_same(query(spark, folder), folder, sql)


def test_answers_from_exports_equal_answers_from_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    base = scratch_path(spark, "exports-test")
    for t in ("emp", "dept", "salgrade"):
        write_typed_table(read_table(spark, folder, t), f"{base}/exports/{t}")
    tables = _tables(spark, folder)
    for question in plans.QUESTIONS:
        for via in ("dataframe", "sql"):
            got = plans.answer(spark, f"{base}/exports", f"{base}/{via}", question, via=via)
            want = plans.QUESTIONS[question][0](tables)
            assert got.columns == want.columns
            assert rows(got.toPandas()) == rows(want.toPandas()), (question, via)


def test_exports_read_bad_fields_as_null(spark, tmp_path):
    path = tmp_path / "t"
    path.mkdir()
    # made-up export lines for the test: a bad number, a short line, an extra field, a quote
    (path / "part.txt").write_text('x\tB\tbad\n7\t"q\n1\t2\t2020-01-02 03:04:05.000000\textra\n')
    df = plans.scan_typed_table(spark, str(path), "a INT, b STRING, c TIMESTAMP")
    got = sorted(df.collect(), key=lambda r: (r.a is not None, r.a or 0))
    assert (got[0].a, got[0].b, got[0].c) == (None, "B", None)
    assert (got[1].a, got[1].b, got[1].c) == (1, "2", datetime.datetime(2020, 1, 2, 3, 4, 5))
    assert (got[2].a, got[2].b, got[2].c) == (7, '"q', None)


@pytest.fixture(scope="module")
def staff(spark):
    d = datetime.datetime
    emp = spark.createDataFrame([
        (1, "KING", "PRESIDENT", None, d(1990, 3, 1), 5000.0, 10),
        (2, "JONES", "MANAGER", 1, d(1991, 6, 15), 3000.0, 20),
        (3, "FORD", "ANALYST", 2, d(1991, 12, 30), 3000.0, 20),
        (4, "SMITH", "CLERK", 3, d(1989, 11, 20), 1000.0, 20),
        (5, "OKAFOR", "MANAGER", 1, d(1992, 1, 10), 3000.0, 10),
        (6, "LIND", "CLERK", 5, d(1992, 7, 4), 1001.0, 30),
        (7, "RAO", "CLERK", 5, None, None, 30),
        (8, "VEGA", "CLERK", 5, d(1993, 2, 2), 2000.0, None),
    ], EMP_SCHEMA)
    dept = spark.createDataFrame([(10, "FINANCE", "OSLO"), (20, "LAB", "LIMA"),
                                  (30, "SALES", "LIMA"), (40, "OPS", "PUNE")], DEPT_SCHEMA)
    salgrade = spark.createDataFrame([(1, 1, 1000), (2, 1001, 2000), (3, 2001, 9999)],
                                     SALGRADE_SCHEMA)
    return emp, dept, salgrade


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_hand_built_staff(staff):
    emp, dept, salgrade = staff
    assert [r.hiredate for r in ops.hire_date_by_name(emp).collect()] == [datetime.datetime(1989, 11, 20)]
    assert [r.job for r in ops.job_by_name(emp).collect()] == ["ANALYST"]
    assert tuple(ops.first_hire(emp).first()) == ("SMITH", datetime.datetime(1989, 11, 20))
    assert sorted(ops.headcount_by_dept(emp).collect(), key=lambda r: r.deptno or -1) == \
        sorted([(10, 2), (20, 3), (30, 2), (None, 1)], key=lambda r: r[0] or -1)
    assert _set(ops.headcount_by_city(emp, dept)) == [("LIMA", 5), ("OSLO", 2)]
    assert _set(ops.avg_salary_by_city(emp, dept)) == [("LIMA", 2000.25), ("OSLO", 4000.0)]
    assert _set(ops.top_paid_per_dept(emp).select("ename")) == [("FORD",), ("JONES",), ("KING",), ("LIND",)]
    assert _set(ops.paid_any_dept_max(emp).select("ename")) == sorted(
        [("FORD",), ("JONES",), ("KING",), ("LIND",), ("OKAFOR",), ("VEGA",)])
    assert _set(ops.middle_managers(emp).select("empno")) == [(2,), (3,), (5,)]
    assert _set(ops.second_level_managers(emp)) == [("JONES",), ("KING",)]
    assert _set(ops.pay_grade(emp, salgrade)) == sorted(
        [("SMITH", 1), ("VEGA", 2), ("KING", 3), ("JONES", 3), ("FORD", 3), ("OKAFOR", 3)])
    years = {r.hire_year: r.headcount for r in ops.hires_by_year(emp).collect()}
    assert years == {1989: 1, 1990: 1, 1991: 2, 1992: 2, 1993: 1, None: 1}


def test_management_chain_handles_loops_and_missing_managers(spark):
    emp = spark.createDataFrame([
        (1, None), (2, 1), (3, 2), (4, 99),  # 4 reports to someone not in the table
        (5, 6), (6, 5), (7, 5),                # 5 and 6 manage each other; 7 hangs below
    ], "empno BIGINT, mgr BIGINT").withColumn("ename", F.lit("X"))
    chain = {r.empno: (r.depth, r.top_empno, r.top_unknown) for r in ops.management_chain(emp).collect()}
    assert chain[1] == (0, 1, False) and chain[3] == (2, 1, False)
    assert chain[4] == (0, 4, True)
    assert chain[5][:2] == (None, None) and chain[7][:2] == (None, None)
    counts = {r.empno: (r.n_direct, r.n_total) for r in ops.reports_count(emp).collect()}
    assert counts[1] == (1, 2) and counts[2] == (1, 1)
    assert counts[5] == (2, 2) and counts[6] == (1, 2)


def test_reports_count_on_a_long_chain_and_a_loop(spark):
    # Made-up staff: a chain of 300 managers, and a loop of three with a tail below it.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 301)]
    rows += [(1001, 1003), (1002, 1001), (1003, 1002), (1004, 1003), (1005, 1004)]
    emp = spark.createDataFrame(rows, "empno BIGINT, mgr BIGINT")
    got = {r.empno: (r.n_direct, r.n_total) for r in ops.reports_count(emp).collect()}
    assert got[1] == (1, 299) and got[150] == (1, 150) and got[299] == (1, 1)
    assert got[1001] == (1, 4) and got[1003] == (2, 4) and got[1004] == (1, 1)
    assert 300 not in got and 1005 not in got


def test_estimated_quartiles_are_near_the_asked_ranks(spark):
    # Made-up salaries: one large department with repeats, and one with a missing salary.
    sals = {10: [float(i * 37 % 9001) for i in range(30_000)], 20: [100.0, 200.0, 300.0, None]}
    emp = spark.createDataFrame([(d, s) for d, values in sals.items() for s in values], "deptno INT, sal FLOAT")
    for r in ops.approx_salary_quartiles_by_dept(emp).collect():
        known = [s for s in sals[r.deptno] if s is not None]
        slack = len(known) / 10_000 + 1
        for share, found in ((0.25, r.q1), (0.5, r["median"]), (0.75, r.q3)):
            assert found in known
            assert sum(s < found for s in known) - slack <= share * len(known) <= sum(s <= found for s in known) + slack
