"""Project and expense reports: budget utilization, task progress, staffing,
monthly burn, overruns, late claims and the expense category mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmarts.functions import month_start, round_ratio, rounded_percent, utc_date
from bizmarts.functions.dates import AsOf, as_of_column
from bizmarts.functions.sql_text import exact_percent_sql, exact_round_ratio_sql
from bizmarts.functions.text import strip_lower
from bizmarts.operators.ranking import sort_nulls_high, sort_nulls_low
from bizmarts.plans.workforce import LATEST_TASK_STATE_SQL, TASK_COLUMNS, latest_task_state
from bizmarts.sources import load_table, publish, require_columns

EXPENSE_COLUMNS = ["expense_id", "project_id", "expense_amount", "expense_date", "category", "submitted_at"]


def _spend_per_project(expenses: DataFrame) -> DataFrame:
    """Sum of expense_amount per project_id (NULL when no amount), combined map-side."""
    return expenses.groupBy("project_id").agg(F.sum("expense_amount").alias("total_expenses"))


def project_budget_utilization(projects: DataFrame, expenses: DataFrame, nulls_high: bool = True) -> DataFrame:
    """Spend against budget for active projects, largest utilization first.

    Expenses are summed per project before the join; projects are unique by id,
    so this equals grouping the joined rows.  The percentage is exact decimal
    arithmetic rounded half away from zero, NULL on a zero or NULL budget.
    """
    require_columns(projects, "projects", ["project_id", "project_name", "budget", "status"])
    require_columns(expenses, "expenses", ["project_id", "expense_amount"])
    active = projects.where(F.col("status") == "Active").select("project_id", "project_name", "budget")
    spend = _spend_per_project(expenses.select("project_id", "expense_amount"))
    result = active.join(spend, "project_id", "left").select(
        "project_id",
        "project_name",
        "budget",
        "total_expenses",
        (F.col("budget") - F.col("total_expenses")).alias("remaining_budget"),
        rounded_percent(F.col("total_expenses"), F.col("budget")).alias("budget_utilization_percent"),
    )
    return result.orderBy(*utilization_order(nulls_high))


def utilization_order(nulls_high: bool = True) -> list:
    """Utilization descending (NULL largest by default), then project_id."""
    by_pct = sort_nulls_high if nulls_high else sort_nulls_low
    return [by_pct("budget_utilization_percent", descending=True), F.col("project_id").asc()]


PROJECT_BUDGET_UTILIZATION_SQL = f"""
SELECT p.project_id, p.project_name, p.budget, SUM(e.expense_amount) AS total_expenses,
       p.budget - SUM(e.expense_amount) AS remaining_budget,
       {exact_percent_sql('SUM(e.expense_amount)', 'p.budget')} AS budget_utilization_percent
FROM projects p LEFT JOIN expenses e ON p.project_id = e.project_id
WHERE p.status = 'Active'
GROUP BY p.project_id, p.project_name, p.budget
ORDER BY budget_utilization_percent DESC NULLS FIRST, p.project_id
"""


def task_completion_by_assignment(assignments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Task rows and completed ones for each distinct (employee, project) assignment."""
    pairs = assignments.select("employee_id", "project_id").distinct()
    counts = tasks.groupBy(F.col("assigned_to").alias("employee_id"), "project_id").agg(
        F.count(F.lit(1)).alias("_tasks"), F.count_if(F.col("status") == "Completed").alias("_done")
    )
    total = F.coalesce(F.col("_tasks"), F.lit(0))
    done = F.coalesce(F.col("_done"), F.lit(0))
    return pairs.join(counts, ["employee_id", "project_id"], "left").select(
        "employee_id",
        "project_id",
        total.alias("total_tasks"),
        done.alias("completed_tasks"),
        rounded_percent(done, total).alias("completion_percentage"),
    )


TASK_COMPLETION_BY_ASSIGNMENT_SQL = f"""
WITH a AS (SELECT DISTINCT employee_id, project_id FROM project_assignments),
c AS (SELECT a.employee_id, a.project_id, CAST(COUNT(t.task_id) AS BIGINT) AS total_tasks,
             CAST(COUNT(t.task_id) FILTER (WHERE t.status = 'Completed') AS BIGINT) AS completed_tasks
      FROM a LEFT JOIN tasks t ON t.project_id = a.project_id AND t.assigned_to = a.employee_id GROUP BY 1, 2)
SELECT *, {exact_percent_sql('completed_tasks', 'total_tasks')} AS completion_percentage FROM c
"""


def project_task_progress(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Distinct tasks and completed ones per project, by each task's latest state."""
    state = latest_task_state(tasks)
    counts = state.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("_tasks"), F.count_if(F.col("status") == "Completed").alias("_done")
    )
    total = F.coalesce(F.col("_tasks"), F.lit(0))
    done = F.coalesce(F.col("_done"), F.lit(0))
    return projects.select("project_id", "project_name").join(counts, "project_id", "left").select(
        "project_id",
        "project_name",
        total.alias("total_tasks"),
        done.alias("completed_tasks"),
        rounded_percent(done, total).alias("completion_percentage"),
    )


PROJECT_TASK_PROGRESS_SQL = f"""
WITH lt AS {LATEST_TASK_STATE_SQL},
c AS (SELECT p.project_id, p.project_name, CAST(COUNT(lt.task_id) AS BIGINT) AS total_tasks,
             CAST(COUNT(lt.task_id) FILTER (WHERE lt.status = 'Completed') AS BIGINT) AS completed_tasks
      FROM projects p LEFT JOIN lt ON lt.project_id = p.project_id GROUP BY 1, 2)
SELECT *, {exact_percent_sql('completed_tasks', 'total_tasks')} AS completion_percentage FROM c
"""


def overdue_active_projects(projects: DataFrame, tasks: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Active projects past their end date with unfinished tasks (latest state; NULL status is unfinished)."""
    as_of_col = as_of_column(as_of)
    unfinished = (
        latest_task_state(tasks)
        .where(~F.coalesce(F.col("status") == "Completed", F.lit(False)))
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("open_tasks"))
    )
    overdue = projects.where((F.col("status") == "Active") & (F.col("end_date") < as_of_col))
    return overdue.join(unfinished, "project_id").select(
        "project_id",
        "project_name",
        "end_date",
        F.datediff(as_of_col, F.col("end_date")).cast("int").alias("days_overdue"),
        "open_tasks",
    )


def overdue_active_projects_sql(as_of_sql: str = "CURRENT_DATE") -> str:
    return f"""
WITH lt AS {LATEST_TASK_STATE_SQL},
o AS (SELECT project_id, CAST(COUNT(*) AS BIGINT) AS open_tasks FROM lt
      WHERE status IS DISTINCT FROM 'Completed' GROUP BY 1)
SELECT p.project_id, p.project_name, p.end_date, CAST(date_diff('day', p.end_date, {as_of_sql}) AS INTEGER) AS days_overdue,
       o.open_tasks
FROM projects p JOIN o USING (project_id) WHERE p.status = 'Active' AND p.end_date < {as_of_sql}
"""


OVERDUE_ACTIVE_PROJECTS_SQL = overdue_active_projects_sql()


def project_staffing(projects: DataFrame, assignments: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct assigned employees, leads and active people per project."""
    people = assignments.groupBy("project_id", "employee_id").agg(
        F.max(F.coalesce(F.col("role") == "Lead", F.lit(False))).alias("_lead")
    )
    active = employees.where(F.col("status") == "Active").select("employee_id").withColumn("_active", F.lit(True))
    counts = people.join(active, "employee_id", "left").groupBy("project_id").agg(
        F.count(F.lit(1)).alias("_assigned"),
        F.count_if(F.col("_lead")).alias("_leads"),
        F.count_if(F.col("_active").isNotNull()).alias("_active_n"),
    )
    return projects.select("project_id").join(counts, "project_id", "left").select(
        "project_id",
        F.coalesce(F.col("_assigned"), F.lit(0)).alias("assigned_employees"),
        F.coalesce(F.col("_leads"), F.lit(0)).alias("leads"),
        F.coalesce(F.col("_active_n"), F.lit(0)).alias("active_employees"),
    )


PROJECT_STAFFING_SQL = """
SELECT p.project_id, CAST(COUNT(DISTINCT a.employee_id) AS BIGINT) AS assigned_employees,
       CAST(COUNT(DISTINCT a.employee_id) FILTER (WHERE a.role = 'Lead') AS BIGINT) AS leads,
       CAST(COUNT(DISTINCT a.employee_id) FILTER (WHERE e.status = 'Active') AS BIGINT) AS active_employees
FROM projects p LEFT JOIN project_assignments a ON a.project_id = p.project_id
LEFT JOIN employees e ON e.employee_id = a.employee_id
GROUP BY p.project_id
"""


def project_monthly_burn(projects: DataFrame, expenses: DataFrame) -> DataFrame:
    """Monthly and cumulative spend per project against its budget.

    Expenses are summed per (project, month) first; the running total is a
    window over one project's months, a few dozen rows even for the largest
    programme.
    """
    monthly = (
        expenses.where(F.col("project_id").isNotNull() & F.col("expense_date").isNotNull() & F.col("expense_amount").isNotNull())
        .groupBy("project_id", month_start(F.col("expense_date")).alias("month"))
        .agg(F.sum("expense_amount").alias("monthly_amount"))
    )
    running = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.sum("monthly_amount").over(running).cast("decimal(38,2)")
    return (
        monthly.join(projects.select("project_id", "budget"), "project_id")
        .withColumn("cumulative_amount", cumulative)
        .select(
            "project_id",
            "month",
            "monthly_amount",
            "cumulative_amount",
            "budget",
            rounded_percent(F.col("cumulative_amount"), F.col("budget")).alias("cumulative_percent"),
        )
    )


PROJECT_MONTHLY_BURN_SQL = f"""
WITH m AS (SELECT project_id, CAST(date_trunc('month', expense_date) AS DATE) AS month, SUM(expense_amount) AS monthly_amount
           FROM expenses WHERE project_id IS NOT NULL AND expense_date IS NOT NULL AND expense_amount IS NOT NULL GROUP BY 1, 2),
c AS (SELECT m.*, CAST(SUM(monthly_amount) OVER (PARTITION BY m.project_id ORDER BY month) AS DECIMAL(38,2)) AS cumulative_amount,
             p.budget FROM m JOIN projects p ON p.project_id = m.project_id)
SELECT project_id, month, monthly_amount, cumulative_amount, budget,
       {exact_percent_sql('cumulative_amount', 'budget')} AS cumulative_percent FROM c
"""


def budget_overrun_projects(projects: DataFrame, expenses: DataFrame) -> DataFrame:
    """Projects of any status whose total recorded expenses exceed a non-NULL budget."""
    spend = _spend_per_project(expenses.select("project_id", "expense_amount"))
    return (
        projects.where(F.col("budget").isNotNull())
        .select("project_id", "project_name", "status", "budget")
        .join(spend, "project_id")
        .where(F.col("total_expenses") > F.col("budget"))
        .withColumn("overrun", F.col("total_expenses") - F.col("budget"))
    )


BUDGET_OVERRUN_PROJECTS_SQL = """
WITH s AS (SELECT project_id, SUM(expense_amount) AS total_expenses FROM expenses GROUP BY 1)
SELECT p.project_id, p.project_name, p.status, p.budget, s.total_expenses, s.total_expenses - p.budget AS overrun
FROM projects p JOIN s USING (project_id) WHERE p.budget IS NOT NULL AND s.total_expenses > p.budget
"""


def expense_late_submissions(expenses: DataFrame, max_days: int = 30) -> DataFrame:
    """Claims submitted more than ``max_days`` after the expense date (UTC submission day)."""
    late = F.datediff(utc_date(F.col("submitted_at")), F.col("expense_date"))
    return (
        expenses.select("expense_id", "project_id", "expense_date", "submitted_at")
        .withColumn("days_late", late.cast("int"))
        .where(F.col("days_late") > max_days)
        .dropDuplicates(["expense_id"])
    )


EXPENSE_LATE_SUBMISSIONS_SQL = """
SELECT DISTINCT expense_id, project_id, expense_date, submitted_at,
       CAST(date_diff('day', expense_date, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM expenses
WHERE expense_date IS NOT NULL AND date_diff('day', expense_date, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE)) > 30
"""


def expense_category_mix(expenses: DataFrame) -> DataFrame:
    """Spend per project and normalized category with its share of the project's spend."""
    per_category = (
        expenses.where(F.col("project_id").isNotNull() & F.col("expense_amount").isNotNull())
        .groupBy("project_id", strip_lower(F.col("category")).alias("category_key"))
        .agg(F.sum("expense_amount").alias("amount"))
    )
    project_total = F.sum("amount").over(Window.partitionBy("project_id"))
    return per_category.select(
        "project_id", "category_key", "amount", rounded_percent(F.col("amount"), project_total).alias("share_percent")
    )


EXPENSE_CATEGORY_MIX_SQL = f"""
WITH c AS (SELECT project_id, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category_key,
                  SUM(expense_amount) AS amount
           FROM expenses WHERE project_id IS NOT NULL AND expense_amount IS NOT NULL GROUP BY 1, 2)
SELECT project_id, category_key, amount,
       {exact_percent_sql('amount', 'SUM(amount) OVER (PARTITION BY project_id)')} AS share_percent FROM c
"""


def project_spend_projection(projects: DataFrame, expenses: DataFrame, as_of: AsOf = None) -> DataFrame:
    """End-of-schedule spend projected at each running active project's pace so far.

    Projects with status exactly 'Active', dates with end after start, a
    positive budget and a start on or before ``as_of``.  ``spent_to_date`` sums
    expenses dated on or before ``as_of`` (0 without any); the pace is spend per
    elapsed day up to ``as_of`` or the end date, whichever is first;
    ``projected_total`` = spent_to_date * schedule days / elapsed days, rounded
    half away from zero to 2 places (NULL on the start day itself).
    """
    as_of_col = as_of_column(as_of)
    running = projects.where(
        (F.col("status") == "Active")
        & (F.col("end_date") > F.col("start_date"))
        & (F.col("budget") > 0)
        & (F.col("start_date") <= as_of_col)
    ).select("project_id", "project_name", "budget", "start_date", "end_date")
    spent = (
        expenses.where(F.col("expense_date") <= as_of_col)
        .groupBy("project_id")
        .agg(F.sum("expense_amount").alias("_spent"))
    )
    elapsed = F.datediff(F.least(as_of_col, F.col("end_date")), F.col("start_date"))
    schedule = F.datediff(F.col("end_date"), F.col("start_date"))
    joined = running.join(spent, "project_id", "left").select(
        "project_id",
        "project_name",
        "budget",
        F.coalesce(F.col("_spent"), F.lit(0)).cast("decimal(28,2)").alias("spent_to_date"),
        elapsed.alias("elapsed_days"),
        schedule.alias("schedule_days"),
    )
    projected = round_ratio(F.col("spent_to_date") * F.col("schedule_days"), F.col("elapsed_days"))
    return joined.withColumn("projected_total", projected).select(
        "project_id",
        "project_name",
        "budget",
        "spent_to_date",
        "elapsed_days",
        "schedule_days",
        "projected_total",
        (F.col("projected_total") - F.col("budget")).alias("projected_overrun"),
        rounded_percent(F.col("projected_total"), F.col("budget")).alias("projected_percent"),
    )


def project_spend_projection_sql(as_of_sql: str = "CURRENT_DATE") -> str:
    return f"""
WITH r AS (SELECT project_id, project_name, budget, start_date, end_date FROM projects
           WHERE status = 'Active' AND end_date > start_date AND budget > 0 AND start_date <= {as_of_sql}),
s AS (SELECT project_id, SUM(expense_amount) AS spent FROM expenses WHERE expense_date <= {as_of_sql} GROUP BY 1),
j AS (SELECT r.project_id, r.project_name, r.budget, CAST(coalesce(s.spent, 0) AS DECIMAL(28,2)) AS spent_to_date,
             CAST(date_diff('day', r.start_date, least({as_of_sql}, r.end_date)) AS INTEGER) AS elapsed_days,
             CAST(date_diff('day', r.start_date, r.end_date) AS INTEGER) AS schedule_days
      FROM r LEFT JOIN s USING (project_id)),
p AS (SELECT *, {exact_round_ratio_sql('spent_to_date * schedule_days', 'elapsed_days')} AS projected_total FROM j)
SELECT *, projected_total - budget AS projected_overrun, {exact_percent_sql('projected_total', 'budget')} AS projected_percent FROM p
"""


PROJECT_SPEND_PROJECTION_SQL = project_spend_projection_sql()


# --------------------------------------------------------------------------
# Jobs over the raw tables
# --------------------------------------------------------------------------

def project_budget_utilization_job(spark: SparkSession, tables_dir: str, name: str = "project_budget_utilization") -> DataFrame:
    projects = load_table(spark, tables_dir, "projects", ["project_id", "project_name", "budget", "status"])
    expenses = load_table(spark, tables_dir, "expenses", ["project_id", "expense_amount"])
    return publish(project_budget_utilization(projects, expenses), name, order_by=utilization_order())


# --------------------------------------------------------------------------
# Overlapping projects
# --------------------------------------------------------------------------

def peak_project_overlap(assignments: DataFrame, projects: DataFrame) -> DataFrame:
    """The most projects that ran at once for each assigned employee, and the first unbroken run of days with that many.

    A project adds one on its first day and takes one away on the day after its
    last.  These changes are summed per employee and day, so the running sum sorts at most
    one row per day, however many projects someone has.
    """
    runs = projects.where(F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    mine = assignments.select("employee_id", "project_id").distinct().join(runs.select("project_id", "start_date", "end_date"), "project_id")
    change = F.explode(
        F.array(
            F.struct(F.col("start_date").alias("day"), F.lit(1).alias("more")),
            F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("more")),
        )
    )
    days = mine.select("employee_id", change.alias("c")).where("c.day is not null").groupBy("employee_id", F.col("c.day").alias("day")).agg(F.sum("c.more").alias("_more"))
    person = Window.partitionBy("employee_id")
    counted = days.select("employee_id", "day", F.sum("_more").over(person.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("_running"))
    at_peak = F.col("_running") == F.col("_peak")
    marked = counted.withColumn("_peak", F.max("_running").over(person)).withColumn("_start", F.min(F.when(at_peak, F.col("day"))).over(person))
    return marked.groupBy("employee_id").agg(
        F.max("_peak").alias("peak_projects"),
        F.min("_start").alias("peak_start"),
        F.date_sub(F.min(F.when(~at_peak & (F.col("day") > F.col("_start")), F.col("day"))), 1).alias("peak_end"),
    )


PEAK_PROJECT_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT employee_id, project_id, start_date, end_date FROM project_assignments JOIN projects USING (project_id)
           WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
d AS (SELECT employee_id, start_date AS day FROM a UNION SELECT employee_id, end_date + 1 FROM a WHERE end_date IS NOT NULL),
c AS (SELECT d.employee_id, d.day, COUNT(a.project_id) AS n
      FROM d LEFT JOIN a ON a.employee_id = d.employee_id AND a.start_date <= d.day AND (a.end_date IS NULL OR a.end_date >= d.day) GROUP BY 1, 2),
p AS (SELECT employee_id, MAX(n) AS peak FROM c GROUP BY 1),
s AS (SELECT c.employee_id, p.peak, MIN(c.day) AS start FROM c JOIN p ON c.employee_id = p.employee_id AND c.n = p.peak GROUP BY 1, 2)
SELECT s.employee_id, s.peak AS peak_projects, s.start AS peak_start, CAST(MIN(c.day) - 1 AS DATE) AS peak_end
FROM s LEFT JOIN c ON c.employee_id = s.employee_id AND c.day > s.start AND c.n <> s.peak GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# Claims entered twice
# --------------------------------------------------------------------------

def possible_double_claims(expenses: DataFrame, max_days: int = 14) -> DataFrame:
    """Expense claims of the same project and amount within ``max_days`` days after another one.

    Each claim is compared with the one just before it, by date and then by id.
    Claims are put in order within their day, and days within their project and
    amount, so an amount that a large programme claims all the time is never sorted as a whole.
    """
    claims = (
        expenses.where(F.col("project_id").isNotNull() & F.col("expense_date").isNotNull() & (F.col("expense_amount") > 0))
        .select("expense_id", "project_id", "expense_amount", "expense_date")
        .distinct()
    )
    key = ["project_id", "expense_amount"]
    before = F.lag("expense_id").over(Window.partitionBy(*key, "expense_date").orderBy("expense_id"))
    out = ["expense_id", "earlier_expense_id", *key, "expense_date", "days_apart"]
    same_day = claims.select("*", before.alias("earlier_expense_id"), F.lit(0).alias("days_apart")).where("earlier_expense_id is not null").select(*out)
    days = claims.groupBy(*key, "expense_date").agg(F.min("expense_id").alias("expense_id"), F.max("expense_id").alias("_last"))
    by_day = Window.partitionBy(*key).orderBy("expense_date")
    earlier = days.select(
        "*", F.lag("_last").over(by_day).alias("earlier_expense_id"), F.datediff("expense_date", F.lag("expense_date").over(by_day)).alias("days_apart")
    )
    return same_day.unionByName(earlier.where(F.col("days_apart") <= max_days).select(*out))


POSSIBLE_DOUBLE_CLAIMS_SQL = """
WITH c AS (SELECT DISTINCT expense_id, project_id, expense_amount, expense_date FROM expenses
           WHERE project_id IS NOT NULL AND expense_date IS NOT NULL AND expense_amount > 0),
l AS (SELECT expense_id, lag(expense_id) OVER w AS earlier_expense_id, project_id, expense_amount, expense_date,
             CAST(expense_date - lag(expense_date) OVER w AS INTEGER) AS days_apart
      FROM c WINDOW w AS (PARTITION BY project_id, expense_amount ORDER BY expense_date, expense_id))
SELECT * FROM l WHERE days_apart <= 14
"""


def task_completion_by_assignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    assignments = load_table(spark, tables_dir, "project_assignments", ["employee_id", "project_id"])
    return task_completion_by_assignment(assignments, load_table(spark, tables_dir, "tasks", TASK_COLUMNS))


def project_task_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    projects = load_table(spark, tables_dir, "projects", ["project_id", "project_name"])
    return project_task_progress(projects, load_table(spark, tables_dir, "tasks", TASK_COLUMNS))


def overdue_active_projects_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    projects = load_table(spark, tables_dir, "projects", ["project_id", "project_name", "end_date", "status"])
    return overdue_active_projects(projects, load_table(spark, tables_dir, "tasks", TASK_COLUMNS), as_of)


def project_staffing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_staffing(
        load_table(spark, tables_dir, "projects", ["project_id"]),
        load_table(spark, tables_dir, "project_assignments", ["employee_id", "project_id", "role"]),
        load_table(spark, tables_dir, "employees", ["employee_id", "status"]),
    )


def project_monthly_burn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    projects = load_table(spark, tables_dir, "projects", ["project_id", "budget"])
    expenses = load_table(spark, tables_dir, "expenses", ["project_id", "expense_amount", "expense_date"])
    return project_monthly_burn(projects, expenses)


def budget_overrun_projects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    projects = load_table(spark, tables_dir, "projects", ["project_id", "project_name", "status", "budget"])
    return budget_overrun_projects(projects, load_table(spark, tables_dir, "expenses", ["project_id", "expense_amount"]))


def expense_late_submissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expense_late_submissions(load_table(spark, tables_dir, "expenses", EXPENSE_COLUMNS))


def expense_category_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expense_category_mix(load_table(spark, tables_dir, "expenses", ["project_id", "expense_amount", "category"]))


def project_spend_projection_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    projects = load_table(spark, tables_dir, "projects", ["project_id", "project_name", "budget", "start_date", "end_date", "status"])
    expenses = load_table(spark, tables_dir, "expenses", ["project_id", "expense_amount", "expense_date"])
    return project_spend_projection(projects, expenses, as_of)


def peak_project_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_project_overlap(
        load_table(spark, tables_dir, "project_assignments", ["employee_id", "project_id"]),
        load_table(spark, tables_dir, "projects", ["project_id", "start_date", "end_date"]),
    )


def possible_double_claims_job(spark: SparkSession, tables_dir: str, max_days: int = 14) -> DataFrame:
    return possible_double_claims(load_table(spark, tables_dir, "expenses", ["expense_id", "project_id", "expense_amount", "expense_date"]), max_days)
