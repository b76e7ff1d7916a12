"""Workforce reports: the employee project scorecard, salary history views,
manager lookups, department payroll, salary ranks, spans of control, hires and
workload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmarts.functions import classify_project_status, month_start, round_ratio, rounded_percent, year_start
from bizmarts.functions.dates import AsOf, as_of_column
from bizmarts.functions.sql_text import exact_percent_sql, exact_round_ratio_sql
from bizmarts.operators.latest import latest_row_per_key, rows_on_latest_value, rows_on_latest_value_at
from bizmarts.operators.ranking import sort_nulls_high, sort_nulls_low
from bizmarts.plans import lookups
from bizmarts.sources import load_table, publish, require_columns

EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "department_id", "manager_id", "status", "hire_date"]
SALARY_COLUMNS = ["employee_id", "salary", "bonus", "effective_date"]
TASK_COLUMNS = ["task_id", "project_id", "assigned_to", "status", "updated_at"]
OFFICE_CITIES = ("New York", "Chicago", "San Francisco")
CODE_COLUMNS = ["code_id", "code_kind", "code_name", "location"]


# --------------------------------------------------------------------------
# Salary history
# --------------------------------------------------------------------------

def latest_salary_per_employee(salaries: DataFrame) -> DataFrame:
    """Every salary row on each employee's greatest non-NULL effective_date (ties and repeats kept)."""
    return rows_on_latest_value(salaries.select(*SALARY_COLUMNS), ["employee_id"], "effective_date")


LATEST_SALARY_PER_EMPLOYEE_SQL = """
SELECT employee_id, salary, bonus, effective_date FROM salaries s
WHERE effective_date = (SELECT MAX(effective_date) FROM salaries x WHERE x.employee_id = s.employee_id)
"""


def salary_as_of(salaries: DataFrame, as_of: AsOf) -> DataFrame:
    """The salary rows in force on ``as_of``: each employee's greatest date <= as_of, ties kept."""
    return rows_on_latest_value_at(salaries.select(*SALARY_COLUMNS), ["employee_id"], "effective_date", as_of_column(as_of))


def salary_as_of_sql(as_of_sql: str = "CURRENT_DATE") -> str:
    return f"""
SELECT employee_id, salary, bonus, effective_date FROM salaries s
WHERE effective_date = (SELECT MAX(effective_date) FROM salaries x
                        WHERE x.employee_id = s.employee_id AND x.effective_date <= {as_of_sql})
"""


SALARY_AS_OF_SQL = salary_as_of_sql()


def current_pay(salaries: DataFrame) -> DataFrame:
    """One pay row per employee: on the greatest dated effective_date, the greatest
    salary, then bonus (NULL smallest).  A struct ``max`` per employee, combined map-side."""
    dated = salaries.select(*SALARY_COLUMNS).where(F.col("effective_date").isNotNull())
    return latest_row_per_key(dated, ["employee_id"], ["effective_date", "salary", "bonus"])


CURRENT_PAY_SQL = """
(SELECT employee_id, salary, bonus, effective_date FROM (
   SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, salary DESC NULLS LAST,
                                bonus DESC NULLS LAST) AS rn
   FROM salaries WHERE effective_date IS NOT NULL) WHERE rn = 1)
"""


def salary_history_intervals(salaries: DataFrame) -> DataFrame:
    """Validity intervals per distinct pay record; ``valid_to`` is the employee's next date (exclusive)."""
    records = salaries.select(*SALARY_COLUMNS).where(F.col("effective_date").isNotNull()).distinct()
    dates = records.select("employee_id", "effective_date").distinct()
    following = Window.partitionBy("employee_id").orderBy("effective_date")
    nxt = dates.withColumn("valid_to", F.lead("effective_date").over(following))
    return records.join(nxt, ["employee_id", "effective_date"]).select(
        "employee_id",
        "salary",
        "bonus",
        F.col("effective_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


SALARY_HISTORY_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT employee_id, salary, bonus, effective_date FROM salaries WHERE effective_date IS NOT NULL),
n AS (SELECT employee_id, effective_date,
             lead(effective_date) OVER (PARTITION BY employee_id ORDER BY effective_date) AS valid_to
      FROM (SELECT DISTINCT employee_id, effective_date FROM d))
SELECT d.employee_id, d.salary, d.bonus, d.effective_date AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM d JOIN n USING (employee_id, effective_date)
"""


def salary_raise_history(salaries: DataFrame) -> DataFrame:
    """Change of the (greatest) salary at each dated salary change, as amount and percent."""
    per_date = (
        salaries.where(F.col("effective_date").isNotNull() & F.col("salary").isNotNull())
        .groupBy("employee_id", "effective_date")
        .agg(F.max("salary").alias("salary"))
    )
    by_date = Window.partitionBy("employee_id").orderBy("effective_date")
    with_prev = per_date.withColumn("previous_salary", F.lag("salary").over(by_date))
    raise_amount = F.col("salary") - F.col("previous_salary")
    return with_prev.select(
        "employee_id",
        "effective_date",
        "salary",
        "previous_salary",
        raise_amount.alias("raise_amount"),
        rounded_percent(raise_amount, F.col("previous_salary")).alias("raise_percent"),
    )


SALARY_RAISE_HISTORY_SQL = f"""
WITH s AS (SELECT employee_id, effective_date, MAX(salary) AS salary FROM salaries
           WHERE effective_date IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(salary) OVER (PARTITION BY employee_id ORDER BY effective_date) AS previous_salary FROM s)
SELECT employee_id, effective_date, salary, previous_salary, salary - previous_salary AS raise_amount,
       {exact_percent_sql('salary - previous_salary', 'previous_salary')} AS raise_percent
FROM p
"""


# --------------------------------------------------------------------------
# People and departments
# --------------------------------------------------------------------------

def with_manager_names(employees: DataFrame, managers: DataFrame | None = None) -> DataFrame:
    """Left-join each employee's direct manager names (from ``managers``, default the same table)."""
    managers = employees if managers is None else managers
    m = managers.select(
        F.col("employee_id").alias("_manager_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
    )
    return employees.join(m, employees["manager_id"] == m["_manager_id"], "left").drop("_manager_id")


def employee_manager_lookup(employees: DataFrame) -> DataFrame:
    """Each employee with manager_id and the manager's names (NULL if unknown)."""
    return with_manager_names(employees.select("employee_id", "first_name", "last_name", "manager_id")).select(
        "employee_id", "manager_id", "manager_first_name", "manager_last_name"
    )


EMPLOYEE_MANAGER_LOOKUP_SQL = """
SELECT e.employee_id, e.manager_id, m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM employees e LEFT JOIN employees m ON e.manager_id = m.employee_id
"""


def department_payroll_summary(employees: DataFrame, codes: DataFrame, salaries: DataFrame) -> DataFrame:
    """Headcount and current payroll of active employees per department."""
    active = employees.where(F.col("status") == "Active").select("employee_id", "department_id")
    paid = active.join(current_pay(salaries), "employee_id").join(lookups.departments(codes), "department_id")
    per_dept = paid.groupBy("department_id", "department_name", "location").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").alias("total_salary"),
        F.sum("bonus").alias("total_bonus"),
        F.count("salary").alias("_paid"),
    )
    return per_dept.select(
        "department_id",
        "department_name",
        "location",
        "headcount",
        "total_salary",
        "total_bonus",
        round_ratio(F.col("total_salary"), F.col("_paid")).alias("avg_salary"),
    )


DEPARTMENT_PAYROLL_SUMMARY_SQL = f"""
SELECT d.code_id AS department_id, d.code_name AS department_name, d.location, CAST(COUNT(*) AS BIGINT) AS headcount,
       SUM(p.salary) AS total_salary, SUM(p.bonus) AS total_bonus,
       {exact_round_ratio_sql('SUM(p.salary)', 'COUNT(p.salary)')} AS avg_salary
FROM employees e JOIN {CURRENT_PAY_SQL} p USING (employee_id)
JOIN lookup_codes d ON d.code_kind = 'department' AND e.department_id = d.code_id
WHERE e.status = 'Active'
GROUP BY 1, 2, 3
"""


def compensation_rank_in_department(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Rank of each active employee's current salary in the department (ties share a rank).

    The rank is 1 + the number of colleagues paid more.  Employees are reduced
    to (department, salary, count) before the window, so a department holding
    a third of the staff is sorted over its distinct salaries only.
    """
    pay = current_pay(salaries).where(F.col("salary").isNotNull()).select("employee_id", "salary")
    staff = (
        employees.where((F.col("status") == "Active") & F.col("department_id").isNotNull())
        .select("employee_id", "department_id")
        .join(pay, "employee_id")
    )
    levels = staff.groupBy("department_id", "salary").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("department_id").orderBy(F.col("salary").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        "department_id",
        "salary",
        (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("int").alias("salary_rank"),
        F.sum("_n").over(Window.partitionBy("department_id")).alias("department_headcount"),
    )
    return staff.join(ranks, ["department_id", "salary"]).select(
        "employee_id", "department_id", "salary", "salary_rank", "department_headcount"
    )


COMPENSATION_RANK_IN_DEPARTMENT_SQL = f"""
WITH s AS (SELECT e.employee_id, e.department_id, p.salary FROM employees e JOIN {CURRENT_PAY_SQL} p USING (employee_id)
           WHERE e.status = 'Active' AND e.department_id IS NOT NULL AND p.salary IS NOT NULL)
SELECT employee_id, department_id, salary,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY salary DESC) AS INTEGER) AS salary_rank,
       CAST(COUNT(*) OVER (PARTITION BY department_id) AS BIGINT) AS department_headcount
FROM s
"""


def manager_span_of_control(employees: DataFrame) -> DataFrame:
    """Direct reports (and active ones) per manager_id, self-references excluded."""
    reports = employees.where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
    spans = reports.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"), F.count_if(F.col("status") == "Active").alias("active_reports")
    )
    known = employees.select(F.col("employee_id").alias("manager_id")).distinct().withColumn("_known", F.lit(True))
    return spans.join(known, "manager_id", "left").select(
        "manager_id", "direct_reports", "active_reports", F.coalesce(F.col("_known"), F.lit(False)).alias("manager_known")
    )


MANAGER_SPAN_OF_CONTROL_SQL = """
SELECT manager_id, CAST(COUNT(*) AS BIGINT) AS direct_reports,
       CAST(COUNT(*) FILTER (WHERE status = 'Active') AS BIGINT) AS active_reports,
       manager_id IN (SELECT employee_id FROM employees) AS manager_known
FROM employees WHERE manager_id IS NOT NULL AND manager_id <> employee_id GROUP BY manager_id
"""


def monthly_hires_by_department(employees: DataFrame) -> DataFrame:
    """Hires per department_id (as stored) and month of hire_date."""
    return (
        employees.where(F.col("hire_date").isNotNull())
        .groupBy("department_id", month_start(F.col("hire_date")).alias("hire_month"))
        .agg(F.count(F.lit(1)).alias("hires"))
    )


MONTHLY_HIRES_BY_DEPARTMENT_SQL = """
SELECT department_id, CAST(date_trunc('month', hire_date) AS DATE) AS hire_month, CAST(COUNT(*) AS BIGINT) AS hires
FROM employees WHERE hire_date IS NOT NULL GROUP BY 1, 2
"""


def latest_task_state(tasks: DataFrame) -> DataFrame:
    """One row per task_id: its greatest updated_at, ties by the greatest status (NULL smallest)."""
    return latest_row_per_key(tasks.select(*TASK_COLUMNS), ["task_id"], ["updated_at", "status"])


LATEST_TASK_STATE_SQL = """
(SELECT task_id, project_id, assigned_to, status, updated_at FROM (
   SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, status DESC NULLS LAST,
                                project_id DESC NULLS LAST, assigned_to DESC NULLS LAST) AS rn
   FROM tasks) WHERE rn = 1)
"""


def employee_workload(employees: DataFrame, assignments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Distinct assigned projects and open / completed current tasks per employee."""
    projects = assignments.groupBy("employee_id").agg(F.count_distinct("project_id").alias("_projects"))
    done = F.col("status") == "Completed"
    state = latest_task_state(tasks).where(F.col("assigned_to").isNotNull())
    per_person = state.groupBy(F.col("assigned_to").alias("employee_id")).agg(
        F.count_if(~F.coalesce(done, F.lit(False))).alias("_open"), F.count_if(done).alias("_done")
    )
    return (
        employees.select("employee_id")
        .join(projects, "employee_id", "left")
        .join(per_person, "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce(F.col("_projects"), F.lit(0)).alias("assigned_projects"),
            F.coalesce(F.col("_open"), F.lit(0)).alias("open_tasks"),
            F.coalesce(F.col("_done"), F.lit(0)).alias("completed_tasks"),
        )
    )


EMPLOYEE_WORKLOAD_SQL = f"""
WITH lt AS {LATEST_TASK_STATE_SQL},
ap AS (SELECT employee_id, COUNT(DISTINCT project_id) AS n FROM project_assignments GROUP BY 1),
tk AS (SELECT assigned_to, COUNT(*) FILTER (WHERE status IS DISTINCT FROM 'Completed') AS o,
              COUNT(*) FILTER (WHERE status = 'Completed') AS c FROM lt GROUP BY 1)
SELECT e.employee_id, CAST(coalesce(ap.n, 0) AS BIGINT) AS assigned_projects,
       CAST(coalesce(tk.o, 0) AS BIGINT) AS open_tasks, CAST(coalesce(tk.c, 0) AS BIGINT) AS completed_tasks
FROM employees e LEFT JOIN ap USING (employee_id) LEFT JOIN tk ON tk.assigned_to = e.employee_id
"""


# --------------------------------------------------------------------------
# The employee project scorecard
# --------------------------------------------------------------------------

SCORECARD_GROUP = [
    "employee_id",
    "first_name",
    "last_name",
    "department_name",
    "manager_first_name",
    "manager_last_name",
    "salary",
    "bonus",
    "project_name",
    "project_start",
    "project_end",
]


def employee_project_scorecard(
    employees: DataFrame,
    codes: DataFrame,
    salaries: DataFrame,
    assignments: DataFrame,
    projects: DataFrame,
    tasks: DataFrame,
    managers: DataFrame | None = None,
    as_of: AsOf = None,
    locations: Sequence[str] = OFFICE_CITIES,
    min_completion: int = 50,
    limit: int | None = 100,
    nulls_high: bool = True,
) -> DataFrame:
    """Active employees in the office cities with manager, latest pay and task progress per recent project.

    Rows multiply as the joins say: every salary row tied on the latest date,
    every assignment row and every task row count.  The project date filter
    runs after the left joins, so an employee with only old projects drops out
    while one with no project stays (labelled 'Ongoing').

    Plan: tasks are counted per (project_id, assigned_to) before the join, so
    the join adds one row per assignment instead of one per task; summing those
    counts over each group gives the same totals as counting joined task rows.
    """
    require_columns(employees, "employees", ["employee_id", "first_name", "last_name", "department_id", "manager_id", "status"])
    require_columns(codes, "lookup_codes", ["code_id", "code_kind", "code_name", "location"])
    require_columns(salaries, "salaries", SALARY_COLUMNS)
    require_columns(assignments, "project_assignments", ["employee_id", "project_id"])
    require_columns(projects, "projects", ["project_id", "project_name", "start_date", "end_date"])
    require_columns(tasks, "tasks", ["task_id", "project_id", "assigned_to", "status"])
    as_of_col = as_of_column(as_of)
    offices = lookups.departments(codes).where(F.col("location").isin(list(locations)))
    people = employees.select("employee_id", "first_name", "last_name", "department_id", "manager_id", "status").where(
        F.col("status") == "Active"
    )
    people = with_manager_names(people.join(offices, "department_id"), managers if managers is not None else employees)
    pay = latest_salary_per_employee(salaries).select("employee_id", "salary", "bonus")
    task_counts = tasks.groupBy(F.col("project_id").alias("_task_project"), F.col("assigned_to").alias("_task_owner")).agg(
        F.count("task_id").alias("_tasks"), F.count_if(F.col("status") == "Completed").alias("_done")
    )
    project_cols = projects.select(
        F.col("project_id").alias("_project_id"),
        "project_name",
        F.col("start_date").alias("project_start"),
        F.col("end_date").alias("project_end"),
    )
    joined = (
        people.join(pay, "employee_id")
        .join(assignments.select("employee_id", F.col("project_id").alias("_assigned_project")), "employee_id", "left")
        .join(project_cols, F.col("_assigned_project") == F.col("_project_id"), "left")
        .join(
            task_counts,
            (F.col("_task_project") == F.col("_project_id")) & (F.col("_task_owner") == F.col("employee_id")),
            "left",
        )
        .where((F.col("project_start") >= year_start(as_of_col)) | F.col("project_start").isNull())
    )
    grouped = joined.groupBy(*SCORECARD_GROUP).agg(
        F.sum(F.coalesce(F.col("_tasks"), F.lit(0))).cast("bigint").alias("total_tasks"),
        F.sum(F.coalesce(F.col("_done"), F.lit(0))).cast("bigint").alias("completed_tasks"),
    )
    pct = rounded_percent(F.col("completed_tasks"), F.col("total_tasks"))
    result = (
        grouped.withColumn("completion_percentage", pct)
        .where((F.col("completion_percentage") > F.lit(min_completion)) | F.col("completion_percentage").isNull())
        .select(
            "employee_id",
            "first_name",
            "last_name",
            "department_name",
            "manager_first_name",
            "manager_last_name",
            "salary",
            "bonus",
            (F.col("salary") + F.col("bonus")).alias("total_compensation"),
            "project_name",
            "project_start",
            "project_end",
            classify_project_status(F.col("project_end"), as_of_col).alias("project_status"),
            "total_tasks",
            "completed_tasks",
            "completion_percentage",
        )
    )
    ordered = result.orderBy(*scorecard_order(nulls_high))
    return ordered.limit(limit) if limit is not None else ordered


def scorecard_order(nulls_high: bool = True) -> list:
    """Total pay descending, last name, project start descending, then the remaining keys."""
    s = sort_nulls_high if nulls_high else sort_nulls_low
    return [
        s("total_compensation", descending=True),
        s("last_name"),
        s("project_start", descending=True),
        s("employee_id"),
        s("project_name"),
        s("project_end"),
        s("salary"),
        s("bonus"),
    ]


def employee_project_scorecard_sql(as_of_sql: str = "CURRENT_DATE", limit: int | None = 100) -> str:
    limit_sql = f"LIMIT {limit}" if limit is not None else ""
    return f"""
WITH d AS (SELECT code_id, code_name AS department_name, location FROM lookup_codes WHERE code_kind = 'department'),
j AS (
  SELECT e.employee_id, e.first_name, e.last_name, d.department_name, m.first_name AS manager_first_name,
         m.last_name AS manager_last_name, s.salary, s.bonus, p.project_name, p.start_date AS project_start,
         p.end_date AS project_end, t.task_id, t.status AS task_status
  FROM employees e
  JOIN d ON e.department_id = d.code_id
  LEFT JOIN employees m ON e.manager_id = m.employee_id
  JOIN salaries s ON e.employee_id = s.employee_id
   AND s.effective_date = (SELECT MAX(x.effective_date) FROM salaries x WHERE x.employee_id = e.employee_id)
  LEFT JOIN project_assignments a ON e.employee_id = a.employee_id
  LEFT JOIN projects p ON a.project_id = p.project_id
  LEFT JOIN tasks t ON t.project_id = p.project_id AND t.assigned_to = e.employee_id
  WHERE e.status = 'Active' AND d.location IN ('New York', 'Chicago', 'San Francisco')
    AND (p.start_date >= CAST(date_trunc('year', {as_of_sql}) AS DATE) OR p.start_date IS NULL)),
g AS (
  SELECT employee_id, first_name, last_name, department_name, manager_first_name, manager_last_name, salary, bonus,
         salary + bonus AS total_compensation, project_name, project_start, project_end,
         CASE WHEN project_end IS NULL THEN 'Ongoing' WHEN project_end < {as_of_sql} THEN 'Completed'
              ELSE 'In Progress' END AS project_status,
         CAST(COUNT(task_id) AS BIGINT) AS total_tasks,
         CAST(SUM(CASE WHEN task_status = 'Completed' THEN 1 ELSE 0 END) AS BIGINT) AS completed_tasks
  FROM j GROUP BY employee_id, first_name, last_name, department_name, manager_first_name, manager_last_name,
                  salary, bonus, project_name, project_start, project_end)
SELECT *, {exact_percent_sql('completed_tasks', 'total_tasks')} AS completion_percentage FROM g
WHERE {exact_percent_sql('completed_tasks', 'total_tasks')} > 50 OR total_tasks = 0
ORDER BY total_compensation DESC NULLS FIRST, last_name NULLS LAST, project_start DESC NULLS FIRST, employee_id,
         project_name NULLS LAST, project_end NULLS LAST, salary NULLS LAST, bonus NULLS LAST
{limit_sql}
"""


EMPLOYEE_PROJECT_SCORECARD_SQL = employee_project_scorecard_sql()


# --------------------------------------------------------------------------
# Jobs over the raw tables
# --------------------------------------------------------------------------

def employee_project_scorecard_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = None,
    limit: int | None = 100,
    name: str = "employee_project_scorecard",
) -> DataFrame:
    result = employee_project_scorecard(
        load_table(spark, tables_dir, "employees", ["employee_id", "first_name", "last_name", "department_id", "manager_id", "status"]),
        load_table(spark, tables_dir, "lookup_codes", CODE_COLUMNS),
        load_table(spark, tables_dir, "salaries", SALARY_COLUMNS),
        load_table(spark, tables_dir, "project_assignments", ["employee_id", "project_id"]),
        load_table(spark, tables_dir, "projects", ["project_id", "project_name", "start_date", "end_date"]),
        load_table(spark, tables_dir, "tasks", ["task_id", "project_id", "assigned_to", "status"]),
        as_of=as_of,
        limit=limit,
    )
    return publish(result, name, order_by=scorecard_order())


def _salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "salaries", SALARY_COLUMNS)


def latest_salary_per_employee_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_salary_per_employee(_salaries(spark, tables_dir))


def salary_as_of_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return salary_as_of(_salaries(spark, tables_dir), as_of)


def salary_history_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_history_intervals(_salaries(spark, tables_dir))


def salary_raise_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_raise_history(_salaries(spark, tables_dir))


def employee_manager_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_manager_lookup(load_table(spark, tables_dir, "employees", ["employee_id", "first_name", "last_name", "manager_id"]))


def department_payroll_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_payroll_summary(
        load_table(spark, tables_dir, "employees", ["employee_id", "department_id", "status"]),
        load_table(spark, tables_dir, "lookup_codes", CODE_COLUMNS),
        _salaries(spark, tables_dir),
    )


def compensation_rank_in_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    employees = load_table(spark, tables_dir, "employees", ["employee_id", "department_id", "status"])
    return compensation_rank_in_department(employees, _salaries(spark, tables_dir))


def manager_span_of_control_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manager_span_of_control(load_table(spark, tables_dir, "employees", ["employee_id", "manager_id", "status"]))


def monthly_hires_by_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_hires_by_department(load_table(spark, tables_dir, "employees", ["department_id", "hire_date"]))


def employee_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_workload(
        load_table(spark, tables_dir, "employees", ["employee_id"]),
        load_table(spark, tables_dir, "project_assignments", ["employee_id", "project_id"]),
        load_table(spark, tables_dir, "tasks", TASK_COLUMNS),
    )
