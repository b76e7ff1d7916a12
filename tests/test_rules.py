"""Hand-built cases for the reports' semantic rules (all rows are made up).

Evaluation date 2001-06-30; columns not mentioned hold values that pass every filter.
"""

import datetime as dt
from decimal import Decimal

from bizmarts.plans import customers as C
from bizmarts.plans import inventory as I
from bizmarts.plans import projects as P
from bizmarts.plans import sales as S
from bizmarts.plans import workforce as W

AS_OF = "2001-06-30"
D = dt.date
M = Decimal

CODES = [
    (1, "region", "North", None),
    (2, "category", "Tools", None),
    (3, "department", "Sales", "Chicago"),
]
CODE_SCHEMA = "code_id bigint, code_kind string, code_name string, location string"


# --------------------------------------------------------------------------
# Lifetime value
# --------------------------------------------------------------------------

def _clv_inputs(spark, orders, items):
    customers = spark.createDataFrame([(1, "A", "a"), (2, "B", "b")], "customer_id bigint, first_name string, last_name string")
    o = spark.createDataFrame(orders, "order_id bigint, customer_id bigint, order_date date")
    i = spark.createDataFrame(items, "order_id bigint, quantity int, unit_price decimal(18,2)")
    return customers, o, i


def test_customer_without_orders_sorts_first_unless_nulls_low(spark):
    c, o, i = _clv_inputs(spark, [(10, 2, D(2001, 1, 1))], [(10, 1, M("10.00"))])
    top = C.customer_lifetime_value(c, o, i, limit=1).collect()
    assert (top[0].customer_id, top[0].total_orders, top[0].lifetime_value, top[0].last_order_date) == (1, 0, None, None)
    assert C.customer_lifetime_value(c, o, i, limit=1, nulls_high=False).collect()[0].customer_id == 2


def test_total_orders_counts_lines_and_lineless_orders(spark):
    c, o, i = _clv_inputs(
        spark, [(10, 2, D(2001, 1, 1)), (11, 2, D(2001, 2, 1))], [(10, 2, M("5.00")), (10, 2, M("5.00")), (10, 2, M("5.00"))]
    )
    row = [r for r in C.customer_lifetime_value(c, o, i, limit=None).collect() if r.customer_id == 2][0]
    assert row.total_orders == 4 and row.lifetime_value == M("30.00")


# --------------------------------------------------------------------------
# Quarterly sales
# --------------------------------------------------------------------------

def _sales(spark, orders, items, customers=(7,)):
    o = spark.createDataFrame(orders, "order_id bigint, customer_id bigint, region_id bigint, order_date date, status string")
    i = spark.createDataFrame(items, "order_id bigint, product_id bigint, quantity int, unit_price decimal(18,2)")
    p = spark.createDataFrame([(100, 2)], "product_id bigint, category_id bigint")
    c = spark.createDataFrame([(x,) for x in customers], "customer_id bigint")
    codes = spark.createDataFrame(CODES, CODE_SCHEMA)
    return S.regional_category_sales(o, i, p, codes, c, as_of=AS_OF).collect()


def test_shipped_counts_lines_not_orders(spark):
    rows = _sales(spark, [(1, 7, 1, D(2001, 2, 1), "Shipped")], [(1, 100, 1, M("30000.00")), (1, 100, 1, M("30000.00"))])
    assert (rows[0].total_orders, rows[0].shipped_orders, rows[0].cancelled_orders) == (1, 2, 0)


def test_order_with_versions_of_two_customers_counts_once(spark):
    orders = [(1, 7, 1, D(2001, 2, 1), "Pending"), (1, 8, 1, D(2001, 2, 1), "Shipped"), (2, 8, 1, D(2001, 2, 2), "Shipped")]
    row = _sales(spark, orders, [(1, 100, 1, M("30000.00")), (2, 100, 2, M("100.00"))], customers=(7, 8))[0]
    assert (row.total_orders, row.unique_customers, row.total_units_sold, row.shipped_orders) == (2, 2, 4, 2)
    assert row.total_sales == M("60200.00") and row.avg_unit_price == M("20033.333333")


def test_average_price_is_not_weighted(spark):
    rows = _sales(spark, [(1, 7, 1, D(2001, 2, 1), "Shipped")], [(1, 100, 1, M("100.00")), (1, 100, 99, M("1000.00"))])
    assert rows[0].avg_unit_price == M("550.000000") and rows[0].total_sales == M("99100.00")


def test_sales_window_starts_on_january_first_two_years_back_without_end(spark):
    orders = [(1, 7, 1, D(1998, 12, 31), "Shipped"), (2, 7, 1, D(1999, 1, 1), "Shipped"), (3, 7, 1, D(2002, 1, 1), "Shipped")]
    items = [(n, 100, 1, M("60000.00")) for n in (1, 2, 3)]
    assert sorted(r.order_year for r in _sales(spark, orders, items)) == [1999, 2002]


def test_sales_threshold_is_strict(spark):
    orders = [(1, 7, 1, D(2001, 2, 1), "Shipped"), (2, 7, 1, D(2001, 5, 1), "Shipped")]
    items = [(1, 100, 1, M("50000.00")), (2, 100, 1, M("50000.01"))]
    assert [r.order_quarter for r in _sales(spark, orders, items)] == [2]


def test_unknown_customer_drops_the_order(spark):
    assert _sales(spark, [(1, 8, 1, D(2001, 2, 1), "Shipped")], [(1, 100, 1, M("60000.00"))]) == []


# --------------------------------------------------------------------------
# Employee project scorecard
# --------------------------------------------------------------------------

def _scorecard(spark, salaries=None, assignments=None, projects=None, tasks=None, employees=None):
    employees = employees or [(1, "Ann", "Lee", 3, None, "Active")]
    salaries = salaries if salaries is not None else [(1, M("100.00"), M("10.00"), D(2001, 1, 1))]
    e = spark.createDataFrame(employees, "employee_id bigint, first_name string, last_name string, department_id bigint, manager_id bigint, status string")
    s = spark.createDataFrame(salaries, "employee_id bigint, salary decimal(18,2), bonus decimal(18,2), effective_date date")
    a = spark.createDataFrame(assignments or [], "employee_id bigint, project_id bigint")
    p = spark.createDataFrame(projects or [], "project_id bigint, project_name string, start_date date, end_date date")
    t = spark.createDataFrame(tasks or [], "task_id bigint, project_id bigint, assigned_to bigint, status string")
    codes = spark.createDataFrame(CODES, CODE_SCHEMA)
    return W.employee_project_scorecard(e, codes, s, a, p, t, as_of=AS_OF, limit=None).collect()


def test_completion_threshold_uses_rounded_percentage(spark):
    projects = [(10 + k, f"P{k}", D(2001, 3, 1), None) for k in range(4)]
    assignments = [(1, 10 + k) for k in range(4)]
    tasks = [
        (1, 10, 1, "Completed"), (2, 10, 1, "Open"),
        (3, 11, 1, "Completed"), (4, 11, 1, "Completed"), (5, 11, 1, "Open"),
        (6, 12, 1, "Open"),
    ]
    rows = {r.project_name: r for r in _scorecard(spark, assignments=assignments, projects=projects, tasks=tasks)}
    assert set(rows) == {"P1", "P3"}
    assert rows["P1"].completion_percentage == M("66.67")
    assert (rows["P3"].total_tasks, rows["P3"].completed_tasks, rows["P3"].completion_percentage) == (0, 0, None)


def test_latest_salary_ties_multiply_rows(spark):
    salaries = [(1, M("100.00"), M("1.00"), D(2001, 1, 1)), (1, M("200.00"), M("1.00"), D(2001, 1, 1))]
    assert len(_scorecard(spark, salaries=salaries)) == 2


def test_identical_latest_salaries_double_task_counts(spark):
    salaries = [(1, M("100.00"), M("1.00"), D(2001, 1, 1))] * 2
    rows = _scorecard(
        spark, salaries=salaries, assignments=[(1, 10)], projects=[(10, "P", D(2001, 3, 1), None)], tasks=[(1, 10, 1, "Completed")]
    )
    assert len(rows) == 1 and rows[0].total_tasks == 2 and rows[0].completion_percentage == M("100.00")


def test_future_salary_wins_and_undated_employee_drops(spark):
    salaries = [(1, M("100.00"), M("1.00"), D(2001, 1, 1)), (1, M("300.00"), M("1.00"), D(2005, 1, 1))]
    assert [r.salary for r in _scorecard(spark, salaries=salaries)] == [M("300.00")]
    assert _scorecard(spark, salaries=[(1, M("100.00"), M("1.00"), None)]) == []


def test_old_project_only_drops_employee_and_no_project_is_ongoing(spark):
    old = _scorecard(spark, assignments=[(1, 10)], projects=[(10, "Old", D(2000, 12, 31), None)])
    assert old == []
    none = _scorecard(spark)
    assert len(none) == 1 and none[0].project_name is None and none[0].project_status == "Ongoing"


def test_project_status_by_end_date(spark):
    projects = [(10, "A", D(2001, 3, 1), D(2001, 6, 29)), (11, "B", D(2001, 3, 1), D(2001, 6, 30)), (12, "C", D(2001, 3, 1), None)]
    rows = {r.project_name: r.project_status for r in _scorecard(spark, assignments=[(1, 10), (1, 11), (1, 12)], projects=projects)}
    assert rows == {"A": "Completed", "B": "In Progress", "C": "Ongoing"}


def test_projects_with_equal_name_and_dates_merge(spark):
    projects = [(10, "Same", D(2001, 3, 1), None), (11, "Same", D(2001, 3, 1), None)]
    tasks = [(1, 10, 1, "Completed"), (2, 11, 1, "Completed")]
    rows = _scorecard(spark, assignments=[(1, 10), (1, 11)], projects=projects, tasks=tasks)
    assert len(rows) == 1 and rows[0].total_tasks == 2


def test_null_bonus_gives_null_total_sorted_first(spark):
    employees = [(1, "Ann", "Lee", 3, None, "Active"), (2, "Bo", "Ray", 3, None, "Active")]
    salaries = [(1, M("100.00"), None, D(2001, 1, 1)), (2, M("900.00"), M("1.00"), D(2001, 1, 1))]
    rows = _scorecard(spark, salaries=salaries, employees=employees)
    assert rows[0].employee_id == 1 and rows[0].total_compensation is None


# --------------------------------------------------------------------------
# Restock and budget
# --------------------------------------------------------------------------

def test_restock_only_when_stock_strictly_below_level(spark):
    products = spark.createDataFrame(
        [(1, "a", 4, 5, 9, True), (2, "b", 5, 5, 9, True), (3, "c", None, 5, 9, True), (4, "d", 4, None, 9, True), (5, "e", 1, 5, 8, True)],
        "product_id bigint, product_name string, stock_quantity int, reorder_level int, supplier_id bigint, active boolean",
    )
    suppliers = spark.createDataFrame([(9, "S")], "supplier_id bigint, supplier_name string")
    rows = {r.product_id: r.restock_status for r in I.inventory_restock_status(products, suppliers).collect()}
    assert rows == {1: "Restock Needed", 2: "Sufficient Stock", 3: "Sufficient Stock", 4: "Sufficient Stock"}


def _budget(spark, budget, expenses):
    projects = spark.createDataFrame([(1, "P", budget, "Active")], "project_id bigint, project_name string, budget decimal(18,2), status string")
    ex = spark.createDataFrame([(1, e) for e in expenses], "project_id bigint, expense_amount decimal(18,2)")
    return P.project_budget_utilization(projects, ex).collect()[0]


def test_budget_edges(spark):
    r = _budget(spark, M("100.00"), [])
    assert (r.total_expenses, r.remaining_budget, r.budget_utilization_percent) == (None, None, None)
    r = _budget(spark, M("0.00"), [M("5.00")])
    assert (r.remaining_budget, r.budget_utilization_percent) == (M("-5.00"), None)
    r = _budget(spark, M("100.00"), [M("150.00")])
    assert (r.remaining_budget, r.budget_utilization_percent) == (M("-50.00"), M("150.00"))


def test_percentages_are_exact(spark):
    assert _budget(spark, M("20000.00"), [M("201.00")]).budget_utilization_percent == M("1.01")
    assert _budget(spark, M("10000000.00"), [M("100499.96")]).budget_utilization_percent == M("1.00")
