import pytest

from bizmarts.plans import projects as P
from compare import assert_same_rows
from table_data import sf_dir

CASES = [
    ("project_budget_utilization", P.project_budget_utilization_job, P.PROJECT_BUDGET_UTILIZATION_SQL, True),
    ("task_completion_by_assignment", P.task_completion_by_assignment_job, P.TASK_COMPLETION_BY_ASSIGNMENT_SQL, False),
    ("project_task_progress", P.project_task_progress_job, P.PROJECT_TASK_PROGRESS_SQL, False),
    ("overdue_active_projects", P.overdue_active_projects_job, P.OVERDUE_ACTIVE_PROJECTS_SQL, False),
    ("project_staffing", P.project_staffing_job, P.PROJECT_STAFFING_SQL, False),
    ("project_monthly_burn", P.project_monthly_burn_job, P.PROJECT_MONTHLY_BURN_SQL, False),
    ("budget_overrun_projects", P.budget_overrun_projects_job, P.BUDGET_OVERRUN_PROJECTS_SQL, False),
    ("expense_late_submissions", P.expense_late_submissions_job, P.EXPENSE_LATE_SUBMISSIONS_SQL, False),
    ("expense_category_mix", P.expense_category_mix_job, P.EXPENSE_CATEGORY_MIX_SQL, False),
    ("project_spend_projection", P.project_spend_projection_job, P.PROJECT_SPEND_PROJECTION_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_project_report_matches_sql(spark, duck, name, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir()), duck, sql, ordered=ordered)
