"""Workforce questions over ``emp``, ``dept`` and ``salgrade`` DataFrames.

``emp`` has ``empno, ename, job, mgr, hiredate, sal, deptno``; ``dept`` has
``deptno, dname, loc``; ``salgrade`` has ``grade, losal, hisal``.  Unless an
operator says it works on distinct employees, every emp row counts, exact repeats
included.

Scale notes.  One department may hold a large share of all staff, so per-city and
per-grade questions aggregate ``emp`` by department (and salary) before joining
the small dimension tables: the shuffle then moves one partial row per key and
task instead of every employee.  Per-department rankings rank the distinct
salaries of a department, never its employees, and join the ranks back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from quarry.functions.time import utc_day
from quarry.operators.iterate import materialise
from quarry.operators.joins import band_join

EMP_COLUMNS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "deptno"]


def employees(emp: DataFrame) -> DataFrame:
    """One row per distinct ``empno`` (repeated rows are copies)."""
    return emp.dropDuplicates(["empno"])


def hire_date_by_name(emp: DataFrame, name: str = "SMITH") -> DataFrame:
    """Question 1: ``hiredate`` of each row whose ``ename`` equals ``name`` exactly."""
    return emp.where(F.col("ename") == F.lit(name)).select("hiredate")


def job_by_name(emp: DataFrame, name: str = "FORD") -> DataFrame:
    """Question 2: ``job`` of each row whose ``ename`` equals ``name`` exactly."""
    return emp.where(F.col("ename") == F.lit(name)).select("job")


def first_hire(emp: DataFrame) -> DataFrame:
    """Question 3: ``(ename, hiredate)`` of the earliest hire; ties to the smallest empno."""
    return (emp.where(F.col("hiredate").isNotNull())
            .orderBy(F.asc("hiredate"), F.asc("empno")).limit(1)
            .select("ename", "hiredate"))


def headcount_by_dept(emp: DataFrame) -> DataFrame:
    """Question 4: rows per ``deptno``; a null department is its own group."""
    return emp.groupBy("deptno").agg(F.count(F.lit(1)).alias("headcount"))


def emp_with_dept(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Every emp row with a known department, followed by its ``dname`` and ``loc``."""
    return emp.join(dept.select("deptno", "dname", "loc"), "deptno", "inner").select(*EMP_COLUMNS, "dname", "loc")


def _per_dept(emp: DataFrame, dept: DataFrame, *aggs) -> DataFrame:
    """Aggregate emp by department, then attach the department's columns."""
    per = emp.groupBy("deptno").agg(*aggs)
    return per.join(dept, "deptno", "inner")


def headcount_by_city(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Question 5: rows per department city; cities without staff have no row."""
    per = _per_dept(emp, dept, F.count(F.lit(1)).alias("n"))
    return per.groupBy("loc").agg(F.sum("n").cast("bigint").alias("headcount"))


def avg_salary_by_city(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Question 6: mean non-null salary per department city, as a double."""
    per = _per_dept(emp, dept, F.sum(F.col("sal").cast("double")).alias("s"),
                    F.count("sal").alias("c"))
    return per.groupBy("loc").agg(
        (F.sum("s") / F.when(F.sum("c") > 0, F.sum("c"))).alias("avg_sal"))


def max_salary_by_dept(emp: DataFrame) -> DataFrame:
    """Highest non-null salary per ``deptno`` (null group included)."""
    return emp.groupBy("deptno").agg(F.max("sal").alias("maxsal"))


def top_paid_per_dept(emp: DataFrame) -> DataFrame:
    """Question 7 as stated: distinct ``(ename, deptno)`` earning their department's maximum."""
    maxima = (emp.where(F.col("deptno").isNotNull())
              .groupBy(F.col("deptno").alias("_d")).agg(F.max("sal").alias("_max")))
    matched = emp.join(maxima, (F.col("deptno") == F.col("_d")) & (F.col("sal") == F.col("_max")))
    return matched.select("ename", "deptno").distinct()


def paid_any_dept_max(emp: DataFrame) -> DataFrame:
    """Question 7 as the script computes it: rows whose salary equals any group's maximum.

    One output row per matching (row, group), so repeats are kept.
    """
    maxima = emp.groupBy("deptno").agg(F.max("sal").alias("_max")).select("_max")
    return emp.join(maxima, F.col("sal") == F.col("_max"), "inner").select("deptno", "ename")


def middle_managers(emp: DataFrame) -> DataFrame:
    """Distinct ``(empno, mgr)`` of employees with a manager and at least one report."""
    reports = emp.where(F.col("mgr").isNotNull()).select(F.col("mgr").alias("_boss")).distinct()
    staff = employees(emp.select("empno", "mgr")).where(F.col("mgr").isNotNull())
    return staff.join(reports, staff["empno"] == reports["_boss"], "left_semi")


def second_level_managers(emp: DataFrame, distinct_names: bool = True) -> DataFrame:
    """Question 8: names of managers with a report who has reports of its own.

    ``distinct_names=False`` returns one row per qualifying employee instead.
    """
    middle = middle_managers(emp).select(F.col("mgr").alias("_m")).distinct()
    qualifying = employees(emp.select("empno", "ename"))
    out = qualifying.join(middle, qualifying["empno"] == middle["_m"], "left_semi").select("ename")
    return out.distinct() if distinct_names else out


def hires_by_year(emp: DataFrame) -> DataFrame:
    """Question 9: rows per UTC calendar year of ``hiredate`` (null year its own group)."""
    return (emp.groupBy(F.year(utc_day(F.col("hiredate"))).cast("int").alias("hire_year"))
            .agg(F.count(F.lit(1)).alias("headcount")))


def pay_grade(emp: DataFrame, salgrade: DataFrame) -> DataFrame:
    """Question 10: ``(ename, grade)`` for each row and band with ``losal < sal <= hisal``."""
    return (band_join(emp.select("ename", "sal"), salgrade.select("grade", "losal", "hisal"),
                      "sal", "losal", "hisal")
            .select("ename", "grade"))


def grade_counts_by_city(emp: DataFrame, dept: DataFrame, salgrade: DataFrame) -> DataFrame:
    """Rows per (department city, pay grade); overlapping bands count in each."""
    per = (emp.where(F.col("sal").isNotNull())
           .groupBy("deptno", "sal").agg(F.count(F.lit(1)).alias("n")))
    located = per.join(dept.select("deptno", "loc"), "deptno", "inner")
    graded = band_join(located, salgrade.select("grade", "losal", "hisal"), "sal", "losal", "hisal")
    return graded.groupBy("loc", "grade").agg(F.sum("n").cast("bigint").alias("headcount"))


def dept_salary_stats(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Per dept row (staffless ones included): headcount and salary total, mean, min, max."""
    per = emp.where(F.col("deptno").isNotNull()).groupBy("deptno").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum(F.col("sal").cast("double")).alias("total_sal"),
        F.count("sal").alias("_n_sal"),
        F.min("sal").alias("min_sal"),
        F.max("sal").alias("max_sal"))
    joined = dept.select("deptno", "dname", "loc").join(per, "deptno", "left")
    return joined.select(
        "deptno", "dname", "loc",
        F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
        "total_sal",
        (F.col("total_sal") / F.when(F.col("_n_sal") > 0, F.col("_n_sal"))).alias("avg_sal"),
        "min_sal", "max_sal")


def salary_rank_in_dept(emp: DataFrame) -> DataFrame:
    """Dense salary rank (1 = highest) of each distinct employee within its department.

    The window runs over the distinct salaries of each department, whose number is
    bounded by the salary scale however many people a department holds.  Null
    salaries get a null rank.
    """
    people = employees(emp.select("empno", "deptno", "sal"))
    levels = people.where(F.col("sal").isNotNull()).select("deptno", "sal").distinct()
    ranked = levels.withColumn(
        "sal_rank",
        F.dense_rank().over(Window.partitionBy("deptno").orderBy(F.desc("sal"))).cast("int"))
    r = ranked.select(F.col("deptno").alias("_d"), F.col("sal").alias("_s"), "sal_rank")
    joined = people.join(r, people["deptno"].eqNullSafe(r["_d"]) & (people["sal"] == r["_s"]), "left")
    return joined.select("empno", "deptno", "sal", "sal_rank")


def management_chain(emp: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per distinct employee: ``depth`` of its chain of managers, ``top_empno`` and ``top_unknown``.

    A chain stops at an employee whose ``mgr`` is null (``top_unknown`` false) or
    names nobody in ``emp`` (``top_unknown`` true).  Pointer jumping doubles the
    length of every pointer each round, so the rounds grow with the logarithm of
    the deepest chain.  A chain caught in a loop never stops: its depth and top are
    null and ``top_unknown`` is false.
    """
    people = employees(emp.select("empno", "mgr"))
    known = people.select(F.col("empno").alias("_known"))
    start = people.join(known, people["mgr"] == known["_known"], "left")
    stops = F.col("mgr").isNull() | F.col("_known").isNull()
    state = materialise(start.select(
        "empno",
        F.when(stops, F.col("empno")).otherwise(F.col("mgr")).alias("ptr"),
        F.when(stops, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        stops.alias("done"),
        (F.col("mgr").isNotNull() & F.col("_known").isNull()).alias("unknown")))
    open_rows = state.where(~F.col("done")).count()
    for _ in range(max_rounds):
        if open_rows == 0:
            break
        parent = state.select(F.col("empno").alias("p_empno"), F.col("ptr").alias("p_ptr"),
                              F.col("dist").alias("p_dist"), F.col("done").alias("p_done"),
                              F.col("unknown").alias("p_unknown"))
        settled = state.where(F.col("done"))
        moving = state.where(~F.col("done")).join(parent, F.col("ptr") == F.col("p_empno"), "inner")
        stepped = moving.select("empno", F.col("p_ptr").alias("ptr"),
                                (F.col("dist") + F.col("p_dist")).alias("dist"),
                                F.col("p_done").alias("done"), F.col("p_unknown").alias("unknown"))
        state = materialise(settled.unionByName(stepped))
        still_open = state.where(~F.col("done")).count()
        if still_open == open_rows:
            break
        open_rows = still_open
    return state.select(
        "empno",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top_empno"),
        (F.col("done") & F.col("unknown")).alias("top_unknown"))


def _loop_counts(links: DataFrame) -> DataFrame:
    """``(a, n_total)``: employees below each manager where every chain ends in a loop.

    Pointers up the chain double in length until they are longer than any chain; they then
    point into the loops, at every member of them.  Each member has everyone who ends in its
    loop below it.  Without the members' own managers the rest is a forest.
    """
    people = links.count()
    state = materialise(links.select("x", F.col("a").alias("ptr"), F.least("x", "a").alias("low")))
    length = 1
    while length < people:
        above = state.select(F.col("x").alias("ptr"), F.col("ptr").alias("_next"), F.col("low").alias("_low"))
        state = materialise(state.join(above, "ptr").select(
            "x", F.col("_next").alias("ptr"), F.least("low", "_low").alias("low")))
        length *= 2
    # A member's pointer passed its whole loop, so ``low`` names the loop.
    loop = materialise(state.join(state.select(F.col("ptr").alias("x")).distinct(), "x", "left_semi")
                       .select(F.col("x").alias("ptr"), F.col("low").alias("loop")))
    sizes = state.join(loop, "ptr").groupBy("loop").agg((F.count(F.lit(1)) - 1).alias("n_total"))
    members = loop.join(sizes, "loop").select(F.col("ptr").alias("a"), "n_total")
    forest = links.join(loop.select(F.col("ptr").alias("x")), "x", "left_anti")
    below = _tree_counts(forest, 64).join(loop.select(F.col("ptr").alias("a")), "a", "left_anti")
    return members.unionByName(below)


def _tree_counts(links: DataFrame, max_rounds: int) -> DataFrame:
    """``(a, n_total)``: employees below each manager of a forest (no loops).

    Doubling over ancestors: with ``T_k(m)`` the reports within ``2^k`` levels below
    ``m`` and ``A_k(y)`` the manager ``2^k`` levels above ``y``,
    ``T_{k+1}(m) = T_k(m) + sum of T_k(y) over y with A_k(y) = m`` and
    ``A_{k+1}(y) = A_k(A_k(y))``.  Each round is a few joins and one aggregation over
    one row per employee, and the rounds grow with the logarithm of the deepest
    chain; no (report, manager) pair list is built.
    """
    nodes = links.select(F.col("x").alias("y")).union(links.select(F.col("a").alias("y"))).distinct()
    parent = links.select(F.col("x").alias("y"), F.col("a").alias("anc"))
    direct = links.groupBy(F.col("a").alias("y")).agg(F.count(F.lit(1)).alias("t"))
    state = materialise(nodes.join(parent, "y", "left").join(direct, "y", "left")
                        .select("y", "anc", F.coalesce("t", F.lit(0)).alias("t")))
    for _ in range(max_rounds):
        if state.where(F.col("anc").isNotNull()).isEmpty():
            break
        add = (state.where(F.col("anc").isNotNull())
               .groupBy(F.col("anc").alias("y")).agg(F.sum("t").alias("add")))
        hop = state.select(F.col("y").alias("anc"), F.col("anc").alias("anc2"))
        state = materialise(state.join(add, "y", "left").join(hop, "anc", "left")
                            .select("y", F.col("anc2").alias("anc"),
                                    (F.col("t") + F.coalesce("add", F.lit(0))).alias("t")))
    else:
        raise RuntimeError(f"reporting chains longer than 2^{max_rounds} levels")
    return state.where(F.col("t") > 0).select(F.col("y").alias("a"), F.col("t").alias("n_total"))


def reports_count(emp: DataFrame) -> DataFrame:
    """Per employee with direct reports: distinct direct and all (transitive) reports.

    Employees whose chain reaches a top (the forest part) are counted by doubling
    over ancestors; everyone below such an employee is in the forest too.  The
    others are caught in a reporting loop or hang below one.  Nobody counts itself.
    """
    people = employees(emp.select("empno", "mgr"))
    known = people.select(F.col("empno").alias("_known"))
    links = materialise(people.join(known, people["mgr"] == known["_known"], "left_semi")
                        .select(F.col("empno").alias("x"), F.col("mgr").alias("a")))
    chain = management_chain(emp)
    looped = chain.where(F.col("depth").isNull()).select(F.col("empno").alias("x"))
    in_loops = links.join(looped, "x", "left_semi")
    in_forest = links.join(looped, "x", "left_anti")
    total = _tree_counts(in_forest, 64).unionByName(_loop_counts(in_loops))
    direct = links.groupBy("a").agg(F.count(F.lit(1)).alias("n_direct"))
    return (direct.join(total, "a", "left")
            .select(F.col("a").alias("empno"), "n_direct",
                    F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total")))


def validate_emp(emp: DataFrame, dept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct emp rows into good rows and bad rows with a ``reason``.

    A row is bad when ``ename``, ``sal`` or ``hiredate`` is null, or ``deptno`` is
    null or not a known department.  Managers that are missing are allowed.
    """
    rows = emp.select(*EMP_COLUMNS).distinct()
    known = dept.select(F.col("deptno").alias("_dept")).distinct()
    checked = rows.join(known, rows["deptno"] == known["_dept"], "left")
    reason = F.concat_ws(
        ";",
        F.when(F.col("ename").isNull(), F.lit("ename is null")),
        F.when(F.col("sal").isNull(), F.lit("sal is null")),
        F.when(F.col("hiredate").isNull(), F.lit("hiredate is null")),
        F.when(F.col("deptno").isNull(), F.lit("deptno is null"))
         .when(F.col("_dept").isNull(), F.lit("deptno not in dept")))
    checked = checked.withColumn("reason", reason)
    good = checked.where(F.col("reason") == "").select(*EMP_COLUMNS)
    bad = checked.where(F.col("reason") != "").select(*EMP_COLUMNS, "reason")
    return good, bad


def approx_salary_quartiles_by_dept(emp: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ``deptno``: estimated q1, median and q3 of salary from a quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and task; its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("sal", [0.25, 0.5, 0.75], accuracy)
    return (emp.groupBy("deptno").agg(q.alias("_q"))
            .select("deptno",
                    F.col("_q")[0].cast("float").alias("q1"),
                    F.col("_q")[1].cast("float").alias("median"),
                    F.col("_q")[2].cast("float").alias("q3")))


def dept_medians(staff: DataFrame) -> DataFrame:
    """``(deptno, dept_median)``: the exact middle of each department's known salaries, the mean
    of the middle two for an even number.

    Salaries are counted first, so a huge department reaches its task as one row for each
    different salary; the middle is where the running count passes half.
    """
    counts = staff.where(F.col("sal").isNotNull()).groupBy("deptno", "sal").agg(F.count(F.lit(1)).alias("n"))
    dept = Window.partitionBy("deptno")
    upto = F.sum("n").over(dept.orderBy("sal"))
    ranked = counts.select("deptno", "sal", (upto - F.col("n")).alias("before"), upto.alias("upto"), F.sum("n").over(dept).alias("all"))
    # Ranks of the middle two from 0 on; the same one for an odd number.
    middle = lambda rank: F.max(F.when((F.col("before") <= rank) & (rank < F.col("upto")), F.col("sal").cast("double")))
    low, high = F.floor((F.col("all") - 1) / 2), F.floor(F.col("all") / 2)
    return ranked.groupBy("deptno").agg(((middle(low) + middle(high)) / 2).alias("dept_median"))


def pay_review(emp: DataFrame) -> DataFrame:
    """Every employee's salary against the department's median and the manager's salary:
    ``(empno, deptno, sal, dept_median, pay_ratio, mgr_sal, above_manager)``.

    A null department is one of its own.  Values that a missing salary, manager or median leaves
    open are null.
    """
    staff = employees(emp.select("empno", "mgr", "sal", "deptno"))
    medians = dept_medians(staff).withColumnRenamed("deptno", "_dept")
    managers = staff.select(F.col("empno").alias("mgr"), F.col("sal").alias("mgr_sal"))
    return (staff.join(medians, F.col("deptno").eqNullSafe(F.col("_dept")), "left").join(managers, "mgr", "left")
            .select("empno", "deptno", "sal", "dept_median", F.try_divide(F.col("sal").cast("double"), "dept_median").alias("pay_ratio"),
                    "mgr_sal", (F.col("sal") > F.col("mgr_sal")).alias("above_manager")))
