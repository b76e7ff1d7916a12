"""Organisation hierarchy reports: every employee's managers at all levels,
subtree headcount and payroll, and the depth of each management chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.operators.hierarchy import ancestor_closure, parent_edges
from bizmarts.operators.latest import rows_on_latest_value
from bizmarts.sources import load_table

# DuckDB recursive walk up the manager chain; a chain stops before repeating a node.
CLOSURE_SQL = """
(WITH RECURSIVE edges AS (
   SELECT employee_id AS child, manager_id AS parent FROM employees
   WHERE manager_id IS NOT NULL AND manager_id <> employee_id AND manager_id IN (SELECT employee_id FROM employees)),
 walk(employee_id, ancestor_id, depth, path) AS (
   SELECT child, parent, 1, [child, parent] FROM edges
   UNION ALL
   SELECT w.employee_id, e.parent, w.depth + 1, list_append(w.path, e.parent)
   FROM walk w JOIN edges e ON w.ancestor_id = e.child WHERE NOT list_contains(w.path, e.parent))
 SELECT employee_id, ancestor_id, CAST(MIN(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2)
"""


def org_hierarchy_closure(employees: DataFrame) -> DataFrame:
    """Every (employee, direct or indirect manager) pair with the number of levels between them."""
    return ancestor_closure(parent_edges(employees))


ORG_HIERARCHY_CLOSURE_SQL = f"SELECT * FROM {CLOSURE_SQL} c"


def org_subtree_headcount(employees: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Direct reports, all reports below, and active reports below every employee.

    Counts are aggregated per ancestor from the closure pairs (unique per pair),
    partially per map task, so the top of a large organisation is one partial
    row per task rather than one hot group.
    """
    closure = org_hierarchy_closure(employees) if closure is None else closure
    status = employees.select(F.col("employee_id"), F.col("status"))
    below = closure.join(status, "employee_id").groupBy(F.col("ancestor_id").alias("employee_id")).agg(
        F.count_if(F.col("depth") == 1).alias("_direct"),
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("status") == "Active").alias("_active"),
    )
    return employees.select("employee_id").join(below, "employee_id", "left").select(
        "employee_id",
        F.coalesce(F.col("_direct"), F.lit(0)).alias("direct_reports"),
        F.coalesce(F.col("_total"), F.lit(0)).alias("total_reports"),
        F.coalesce(F.col("_active"), F.lit(0)).alias("active_total_reports"),
    )


ORG_SUBTREE_HEADCOUNT_SQL = f"""
WITH c AS {CLOSURE_SQL}
SELECT e.employee_id,
       CAST((SELECT COUNT(*) FROM c WHERE c.ancestor_id = e.employee_id AND c.depth = 1) AS BIGINT) AS direct_reports,
       CAST((SELECT COUNT(*) FROM c WHERE c.ancestor_id = e.employee_id) AS BIGINT) AS total_reports,
       CAST((SELECT COUNT(*) FROM c JOIN employees x ON x.employee_id = c.employee_id
             WHERE c.ancestor_id = e.employee_id AND x.status = 'Active') AS BIGINT) AS active_total_reports
FROM employees e
"""


def current_salary(salaries: DataFrame) -> DataFrame:
    """Greatest non-NULL salary among each employee's rows on their greatest dated effective_date."""
    return rows_on_latest_value(salaries.select("employee_id", "salary", "effective_date"), ["employee_id"], "effective_date").groupBy(
        "employee_id"
    ).agg(F.max("salary").alias("salary"))


def org_subtree_payroll(employees: DataFrame, salaries: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Active people and their current salaries in every employee's organisation, itself included."""
    closure = org_hierarchy_closure(employees) if closure is None else closure
    members = closure.select("ancestor_id", "employee_id").unionByName(
        employees.select(F.col("employee_id").alias("ancestor_id"), "employee_id")
    )
    active_pay = (
        employees.where(F.col("status") == "Active")
        .select("employee_id")
        .join(current_salary(salaries), "employee_id", "left")
    )
    per_head = members.join(active_pay, "employee_id").groupBy(F.col("ancestor_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("_people"), F.sum("salary").alias("subtree_salary")
    )
    return employees.select("employee_id").join(per_head, "employee_id", "left").select(
        "employee_id", F.coalesce(F.col("_people"), F.lit(0)).alias("people"), "subtree_salary"
    )


ORG_SUBTREE_PAYROLL_SQL = f"""
WITH c AS {CLOSURE_SQL},
m AS (SELECT ancestor_id, employee_id FROM c UNION ALL SELECT employee_id, employee_id FROM employees),
cs AS (SELECT employee_id, MAX(salary) AS salary FROM salaries s
       WHERE effective_date = (SELECT MAX(effective_date) FROM salaries x WHERE x.employee_id = s.employee_id) GROUP BY 1),
a AS (SELECT e.employee_id, cs.salary FROM employees e LEFT JOIN cs USING (employee_id) WHERE e.status = 'Active'),
p AS (SELECT m.ancestor_id, COUNT(*) AS people, SUM(a.salary) AS subtree_salary FROM m JOIN a USING (employee_id) GROUP BY 1)
SELECT e.employee_id, CAST(coalesce(p.people, 0) AS BIGINT) AS people, CAST(p.subtree_salary AS DECIMAL(28,2)) AS subtree_salary
FROM employees e LEFT JOIN p ON p.ancestor_id = e.employee_id
"""


def management_chain_depth(employees: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Levels above each employee and the ancestor at the top (smallest id on a tie)."""
    closure = org_hierarchy_closure(employees) if closure is None else closure
    top = closure.groupBy("employee_id").agg(F.max(F.struct(F.col("depth"), (-F.col("ancestor_id")).alias("_neg"))).alias("_top"))
    return employees.select("employee_id").join(top, "employee_id", "left").select(
        "employee_id",
        F.coalesce(F.col("_top.depth"), F.lit(0)).cast("int").alias("levels"),
        F.coalesce(-F.col("_top._neg"), F.col("employee_id")).alias("top_id"),
    )


MANAGEMENT_CHAIN_DEPTH_SQL = f"""
WITH c AS {CLOSURE_SQL},
t AS (SELECT employee_id, MAX(depth) AS levels FROM c GROUP BY 1),
tt AS (SELECT c.employee_id, t.levels, MIN(c.ancestor_id) AS top_id FROM c JOIN t ON c.employee_id = t.employee_id
       AND c.depth = t.levels GROUP BY 1, 2)
SELECT e.employee_id, CAST(coalesce(tt.levels, 0) AS INTEGER) AS levels, coalesce(tt.top_id, e.employee_id) AS top_id
FROM employees e LEFT JOIN tt USING (employee_id)
"""


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "employees", ["employee_id", "manager_id", "status"])


def org_hierarchy_closure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_hierarchy_closure(_employees(spark, tables_dir))


def org_subtree_headcount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_subtree_headcount(_employees(spark, tables_dir))


def org_subtree_payroll_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    salaries = load_table(spark, tables_dir, "salaries", ["employee_id", "salary", "effective_date"])
    return org_subtree_payroll(_employees(spark, tables_dir), salaries)


def management_chain_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return management_chain_depth(_employees(spark, tables_dir))
