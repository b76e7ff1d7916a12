import pytest

from bizmarts.plans import workforce as W
from compare import assert_same_rows
from table_data import sf_dir

CASES = [
    ("employee_project_scorecard", W.employee_project_scorecard_job, W.EMPLOYEE_PROJECT_SCORECARD_SQL, True),
    ("latest_salary_per_employee", W.latest_salary_per_employee_job, W.LATEST_SALARY_PER_EMPLOYEE_SQL, False),
    ("salary_as_of", W.salary_as_of_job, W.SALARY_AS_OF_SQL, False),
    ("salary_history_intervals", W.salary_history_intervals_job, W.SALARY_HISTORY_INTERVALS_SQL, False),
    ("salary_raise_history", W.salary_raise_history_job, W.SALARY_RAISE_HISTORY_SQL, False),
    ("employee_manager_lookup", W.employee_manager_lookup_job, W.EMPLOYEE_MANAGER_LOOKUP_SQL, False),
    ("department_payroll_summary", W.department_payroll_summary_job, W.DEPARTMENT_PAYROLL_SUMMARY_SQL, False),
    ("compensation_rank_in_department", W.compensation_rank_in_department_job, W.COMPENSATION_RANK_IN_DEPARTMENT_SQL, False),
    ("manager_span_of_control", W.manager_span_of_control_job, W.MANAGER_SPAN_OF_CONTROL_SQL, False),
    ("monthly_hires_by_department", W.monthly_hires_by_department_job, W.MONTHLY_HIRES_BY_DEPARTMENT_SQL, False),
    ("employee_workload", W.employee_workload_job, W.EMPLOYEE_WORKLOAD_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_workforce_report_matches_sql(spark, duck, name, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir()), duck, sql, ordered=ordered)


def test_scorecard_without_limit_matches_sql(spark, duck):
    df = W.employee_project_scorecard_job(spark, sf_dir(), limit=None, name="scorecard_all")
    assert_same_rows(df, duck, W.employee_project_scorecard_sql(limit=None), ordered=True)
