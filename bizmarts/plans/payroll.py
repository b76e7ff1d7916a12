"""Payroll reports over time and over projects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmarts.functions import month_start
from bizmarts.functions.dates import AsOf, as_of_column
from bizmarts.operators.latest import latest_row_per_key
from bizmarts.plans import lookups
from bizmarts.plans.workforce import CODE_COLUMNS, CURRENT_PAY_SQL, SALARY_COLUMNS, current_pay
from bizmarts.sources import load_table


def department_project_cost(
    employees: DataFrame, salaries: DataFrame, assignments: DataFrame, projects: DataFrame, codes: DataFrame
) -> DataFrame:
    """Current pay of each department's active staff, split evenly over the projects they are assigned to.

    Staff without a known project put their whole cost under a NULL project, so
    the costs of all rows add up to the pay of all staff.
    """
    cost = (F.coalesce("salary", F.lit(0)) + F.coalesce("bonus", F.lit(0))).cast("double")
    staff = employees.where(F.col("status") == "Active").join(current_pay(salaries), "employee_id").select("employee_id", "department_id", cost.alias("_cost"))
    known = projects.select("project_id", "project_name", "budget")
    assigned = assignments.select("employee_id", "project_id").distinct().join(known.select("project_id"), "project_id", "left_semi")
    shares = assigned.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_projects"))
    split = staff.join(shares, "employee_id", "left").join(assigned, "employee_id", "left")
    per_project = split.groupBy("department_id", "project_id").agg(
        F.count(F.lit(1)).alias("staff"), F.sum(F.col("_cost") / F.coalesce("_projects", F.lit(1))).alias("payroll_cost")
    )
    percent = F.when(F.col("budget") != 0, 100 * F.col("payroll_cost") / F.col("budget").cast("double"))
    return (
        per_project.join(lookups.departments(codes), "department_id", "left")
        .join(known, "project_id", "left")
        .select("department_id", "department_name", "project_id", "project_name", "budget", "staff", "payroll_cost", percent.alias("budget_percent"))
    )


DEPARTMENT_PROJECT_COST_SQL = f"""
WITH s AS (SELECT e.employee_id, e.department_id, CAST(coalesce(p.salary, 0) + coalesce(p.bonus, 0) AS DOUBLE) AS cost
           FROM employees e JOIN {CURRENT_PAY_SQL} p USING (employee_id) WHERE e.status = 'Active'),
a AS (SELECT DISTINCT employee_id, project_id FROM project_assignments WHERE project_id IN (SELECT project_id FROM projects)),
x AS (SELECT s.*, a.project_id, COUNT(*) OVER (PARTITION BY employee_id) AS n FROM s LEFT JOIN a USING (employee_id)),
g AS (SELECT department_id, project_id, COUNT(*) AS staff, SUM(cost / n) AS payroll_cost FROM x GROUP BY 1, 2)
SELECT g.department_id, d.code_name AS department_name, g.project_id, p.project_name, p.budget, g.staff, g.payroll_cost,
       CASE WHEN p.budget <> 0 THEN 100 * g.payroll_cost / CAST(p.budget AS DOUBLE) END AS budget_percent
FROM g LEFT JOIN (SELECT * FROM lookup_codes WHERE code_kind = 'department') d ON d.code_id = g.department_id
       LEFT JOIN projects p ON p.project_id = g.project_id
"""


def monthly_payroll_history(employees: DataFrame, salaries: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Pay in force at the end of every month for today's active staff, per department.

    A person counts from the month of their first pay record on.  Each month's
    total is the last one plus what changed: pay records become changes per
    department and month, and a running sum over months gives the totals.  The
    history is never spread out to one row per person and month.
    """
    this_month = month_start(as_of_column(as_of))
    staff = employees.where(F.col("status") == "Active").select("employee_id", "department_id")
    known = salaries.select(*SALARY_COLUMNS).where(F.col("effective_date") <= F.last_day(as_of_column(as_of)))
    # Of one month's records the last counts at its end; of one date's records the greatest.
    monthly = latest_row_per_key(
        known.withColumn("month", month_start(F.col("effective_date"))), ["employee_id", "month"], ["effective_date", "salary", "bonus"]
    )
    by_month = Window.partitionBy("employee_id").orderBy("month")

    def change(value: Column) -> Column:
        return value - F.coalesce(F.lag(value).over(by_month), F.lit(0))

    changes = {"headcount": change(F.lit(1))}
    for pay in ("salary", "bonus"):
        changes[f"total_{pay}"] = change(F.coalesce(F.col(pay), F.lit(0)))
        changes[f"_with_{pay}"] = change(F.col(pay).isNotNull().cast("int"))
    moved = monthly.select("employee_id", "month", *[c.alias(name) for name, c in changes.items()]).join(staff, "employee_id")
    sums = moved.groupBy("department_id", "month").agg(*[F.sum(name).alias(name) for name in changes])
    months = Window.partitionBy("department_id").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    standing = sums.select(
        "department_id",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(months), -1), this_month).alias("_until"),
        *[F.sum(name).over(so_far).alias(name) for name in changes],
    ).withColumn("month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))))
    totals = [F.when(F.col(f"_with_{pay}") > 0, F.col(f"total_{pay}")).cast("decimal(28,2)").alias(f"total_{pay}") for pay in ("salary", "bonus")]
    return standing.select("department_id", "month", "headcount", *totals)


def monthly_payroll_history_sql(as_of_sql: str = "CURRENT_DATE") -> str:
    return f"""
WITH s AS (SELECT s.*, e.department_id FROM salaries s JOIN employees e USING (employee_id) WHERE e.status = 'Active'
             AND s.effective_date <= last_day({as_of_sql})),
m AS (SELECT department_id, CAST(unnest(generate_series(date_trunc('month', MIN(effective_date)), date_trunc('month', {as_of_sql}), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM s GROUP BY 1),
r AS (SELECT m.month, s.*, row_number() OVER (PARTITION BY m.month, employee_id ORDER BY effective_date DESC, salary DESC NULLS LAST, bonus DESC NULLS LAST) AS rn
      FROM m JOIN s ON m.department_id IS NOT DISTINCT FROM s.department_id AND s.effective_date <= last_day(m.month))
SELECT department_id, month, COUNT(*) AS headcount, CAST(SUM(salary) AS DECIMAL(28,2)) AS total_salary, CAST(SUM(bonus) AS DECIMAL(28,2)) AS total_bonus
FROM r WHERE rn = 1 GROUP BY 1, 2
"""


MONTHLY_PAYROLL_HISTORY_SQL = monthly_payroll_history_sql()


def department_project_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_project_cost(
        load_table(spark, tables_dir, "employees", ["employee_id", "department_id", "status"]),
        load_table(spark, tables_dir, "salaries", SALARY_COLUMNS),
        load_table(spark, tables_dir, "project_assignments", ["employee_id", "project_id"]),
        load_table(spark, tables_dir, "projects", ["project_id", "project_name", "budget"]),
        load_table(spark, tables_dir, "lookup_codes", CODE_COLUMNS),
    )


def monthly_payroll_history_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return monthly_payroll_history(
        load_table(spark, tables_dir, "employees", ["employee_id", "department_id", "status"]), load_table(spark, tables_dir, "salaries", SALARY_COLUMNS), as_of
    )
