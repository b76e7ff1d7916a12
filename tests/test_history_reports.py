"""Late versions, the posting journal, prices, ABC classes, payroll over time and level shifts."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from bizmarts.plans import churn, history, inventory, level_shifts, payroll, pricing, projects, star_schema
from compare import assert_same_rows
from pyspark.sql import functions as F
from table_data import sf_dir

ORDERS = "order_id bigint, customer_id bigint, region_id bigint, order_date date, status string, updated_at timestamp"
ITEMS = "order_id bigint, line_number int, product_id bigint, quantity int, unit_price decimal(18,2)"

CASES = [
    (inventory.inventory_abc_classes_job, inventory.INVENTORY_ABC_CLASSES_SQL),
    (pricing.mispriced_order_lines_job, pricing.MISPRICED_ORDER_LINES_SQL),
    (pricing.sales_change_drivers_job, pricing.SALES_CHANGE_DRIVERS_SQL),
    (history.late_order_versions_job, history.LATE_ORDER_VERSIONS_SQL),
    (history.sales_posting_journal_job, history.SALES_POSTING_JOURNAL_SQL),
    (payroll.department_project_cost_job, payroll.DEPARTMENT_PROJECT_COST_SQL),
    (payroll.monthly_payroll_history_job, payroll.MONTHLY_PAYROLL_HISTORY_SQL),
    (projects.peak_project_overlap_job, projects.PEAK_PROJECT_OVERLAP_SQL),
    (projects.possible_double_claims_job, projects.POSSIBLE_DOUBLE_CLAIMS_SQL),
    (star_schema.sales_star_schema_job, star_schema.SALES_STAR_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_report_matches_sql(spark, duck, job, sql):
    assert_same_rows(job(spark, sf_dir()), duck, sql)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{text}T12:00:00+00:00")


def test_abc_classes_at_exact_shares(spark):
    sales = {1: 80, 2: 15, 3: 5, 4: 0, 5: -7, 6: None}
    products = spark.createDataFrame([(p, f"p{p}", True) for p in sales] + [(7, "off", False), (8, "?", None)], "product_id bigint, product_name string, active boolean")
    items = [(1, 1, p, 1, Decimal(s)) for p, s in sales.items() if s is not None] + [(9, 1, 3, 1, Decimal(900)), (1, 2, 6, None, Decimal(4))]
    orders = spark.createDataFrame([(1,), (1,)], "order_id bigint")
    found = inventory.inventory_abc_classes(products, spark.createDataFrame(items, ITEMS), orders).collect()
    assert {r.product_id: (r.sales_rank, r.abc_class) for r in found} == {1: (1, "A"), 2: (2, "B"), 3: (3, "C"), 4: (4, "C"), 6: (5, "C"), 5: (6, "C")}


def test_mispriced_lines_keep_when_prices_scale(spark):
    rng = random.Random(2)
    prices = {p: [rng.choice([1, 9, 10, 11, 100, 101, 1000]) for _ in range(rng.randint(1, 9))] for p in range(30)}

    def lines(times):
        rows = [(p, n, p, 1, Decimal(v * times)) for p, vs in prices.items() for n, v in enumerate(vs)]
        found = pricing.mispriced_order_lines(spark.createDataFrame([*rows, (1, 99, None, 1, Decimal(1)), (1, 98, 1, 1, None)], ITEMS))
        return {(r.product_id, r.line_number) for r in found.collect()}

    want = {(p, n) for p, vs in prices.items() for n, v in enumerate(vs) if v > 10 * np.median(vs) or 10 * v < np.median(vs)}
    assert want and lines(1) == lines(7) == want


def test_late_versions_move_sales(spark):
    orders = [
        (1, 1, 1, d("2024-01-10"), "Pending", at("2024-01-11")),
        (1, 1, 2, d("2024-02-10"), "Shipped", at("2024-04-11")),
        (1, 1, 2, d("2024-02-10"), "Shipped", at("2024-04-11")),
        (2, 1, 1, d("2024-01-01"), "Shipped", at("2024-01-31")),
        (3, 1, 1, None, "Shipped", at("2024-06-01")),
    ]
    items = spark.createDataFrame([(1, 1, 1, 2, Decimal(5)), (2, 1, 1, 1, Decimal(3)), (3, 1, 1, 1, Decimal(9))], ITEMS)
    codes = spark.createDataFrame([(1, "region", "N"), (2, "region", "S")], "code_id bigint, code_kind string, code_name string")
    found = history.late_order_versions(spark.createDataFrame(orders, ORDERS), items, codes).collect()
    assert sorted(map(tuple, found)) == [
        ("N", d("2024-01-01"), 2, 0, 0, 3, 13, -10),
        ("S", d("2024-02-01"), 1, 1, 1, 10, 0, 10),
    ]
    timely = spark.createDataFrame([o for o in orders if o[5] < at("2024-02-01")], ORDERS)
    assert {r.sales_moved for r in history.late_order_versions(timely, items, codes).collect()} == {0}


def test_posted_months_stay_closed(spark):
    items = spark.createDataFrame([(1, 1, 1, 2, Decimal(5)), (2, 1, 1, 1, Decimal(3))], ITEMS)
    first = [(1, 1, 1, d("2024-01-10"), "Pending", at("2024-01-11")), (2, 1, None, None, None, at("2024-01-12"))]
    later = [(1, 1, 1, d("2024-01-10"), "Shipped", at("2024-03-01")), (2, 1, None, None, None, at("2024-03-02"))]
    january = {(d("2024-01-01"), 1, d("2024-01-01"), "Pending", 10), (d("2024-01-01"), None, None, None, 3)}
    march = {(d("2024-03-01"), 1, d("2024-01-01"), "Pending", -10), (d("2024-03-01"), 1, d("2024-01-01"), "Shipped", 10)}

    def post(rows, through=None):
        return set(map(tuple, history.post_sales(spark.createDataFrame(rows, ORDERS), items, "journal_of_test", through).collect()))

    assert post(first + later, "2024-02-15") == january
    assert post(first + later) == january | march
    assert post(first + later) == january | march
    late = [(1, 1, 2, d("2024-01-10"), "Shipped", at("2024-01-20"))]
    assert post(first + later + late) == january | march


def test_payroll_history_counts_each_month_end(spark):
    employees = spark.createDataFrame([(1, 10, "Active"), (2, 10, "Active"), (3, None, "Active"), (4, 10, "active")], "employee_id bigint, department_id bigint, status string")
    pay = [
        (1, Decimal(100), None, d("2024-01-31")), (1, Decimal(90), Decimal(5), d("2024-01-31")), (1, Decimal(70), Decimal(1), d("2024-03-01")), (1, Decimal(80), None, d("2024-03-31")),
        (2, None, Decimal(7), d("2024-02-10")), (3, None, None, d("2024-04-30")), (4, Decimal(1), None, d("2024-01-01")), (1, Decimal(1), None, d("2024-05-01")), (2, Decimal(1), None, None),
    ]
    salaries = spark.createDataFrame(pay, "employee_id bigint, salary decimal(18,2), bonus decimal(18,2), effective_date date")
    found = payroll.monthly_payroll_history(employees, salaries, "2024-04-15").collect()
    assert {(r.department_id, r.month.month): tuple(r)[2:] for r in found} == {
        (10, 1): (1, 100, None), (10, 2): (2, 100, 7), (10, 3): (2, 80, 7), (10, 4): (2, 80, 7), (None, 4): (1, None, None),
    }


def test_project_costs_add_up(spark):
    tables = sf_dir()
    cost = payroll.department_project_cost_job(spark, tables).agg(F.sum("payroll_cost")).first()[0]
    staff = spark.read.parquet(f"{tables}/employees.parquet").where("status = 'Active'")
    paid = payroll.current_pay(spark.read.parquet(f"{tables}/salaries.parquet")).join(staff, "employee_id", "left_semi")
    assert cost == pytest.approx(float(paid.agg(F.sum(F.coalesce("salary", F.lit(0)) + F.coalesce("bonus", F.lit(0)))).first()[0]))


def test_project_overlap_matches_counting_days(spark):
    rng = random.Random(5)
    start = d("2024-01-01")
    runs = {p: (start + dt.timedelta(rng.randrange(20)), start + dt.timedelta(rng.randrange(25)) if rng.random() < 0.8 else None) for p in range(25)}
    given = [(e, rng.randrange(27)) for e in range(12) for _ in range(rng.randint(1, 5))]
    days = [start + dt.timedelta(n) for n in range(40)]
    want = {}
    for e in range(12):
        mine = [runs[p] for p in {p for x, p in given if x == e} if p in runs]
        count = [sum(a <= day and (b is None or b >= day) for a, b in mine if b is None or b >= a) for day in days]
        if max(count):
            first = count.index(max(count))
            last = next((n for n in range(first, 40) if count[n] != max(count)), None)
            want[e] = (max(count), days[first], days[last - 1] if last else None)
    found = projects.peak_project_overlap(
        spark.createDataFrame(given, "employee_id bigint, project_id bigint"),
        spark.createDataFrame([(p, a, b) for p, (a, b) in runs.items()] + [(26, None, None)], "project_id bigint, start_date date, end_date date"),
    )
    assert {r.employee_id: tuple(r)[1:] for r in found.collect()} == want


def test_double_claims_follow_the_claim_before(spark):
    rows = [(1, 7, 5, "2024-01-01"), (3, 7, 5, "2024-01-01"), (2, 7, 5, "2024-01-15"), (4, 7, 5, "2024-01-30"), (5, 7, 6, "2024-01-01"), (6, 8, 5, "2024-01-01"), (7, 7, -5, "2024-01-01"), (8, 7, -5, "2024-01-01")]
    claims = spark.createDataFrame([(i, p, Decimal(a), d(day)) for i, p, a, day in rows + rows[:2]], "expense_id bigint, project_id bigint, expense_amount decimal(18,2), expense_date date")
    found = projects.possible_double_claims(claims).collect()
    assert sorted((r.expense_id, r.earlier_expense_id, r.days_apart) for r in found) == [(2, 3, 14), (3, 1, 0)]


def _cheapest(values, least):
    n, order = len(values), sorted(values)
    ranks = [(2 * order.index(v) + 1 + order.count(v)) / 2 for v in values]

    def divisions(start):
        if start == n:
            yield []
        for end in range(start + least, n + 1):
            yield from ([end, *rest] for rest in divisions(end))

    def cost(ends):
        levels = [ranks[a:b] for a, b in zip([0, *ends], ends)]
        spread = sum((r - sum(level) / len(level)) ** 2 for level in levels for r in level)
        return round(spread + 3 * math.log(n) * (n * n - 1) / 12 * (len(ends) - 1), 6), len(ends), ends

    return min(map(cost, divisions(0)))[2][:-1] if n >= least else []


def test_levels_match_all_divisions():
    rng = random.Random(1)
    cut = 0
    for _ in range(60):
        n = rng.randint(1, 26)
        step, jump = rng.randint(0, n), rng.randrange(9)
        values = np.array([rng.randrange(3) + (jump if i >= step else 0) for i in range(n)], dtype=object)
        assert level_shifts.level_starts(values, 3) == _cheapest(list(values), 3)
        cut += bool(_cheapest(list(values), 3))
    assert cut


def test_planted_level_shift_is_found(spark):
    rng = random.Random(3)
    start = d("2024-01-01")
    rows = [(r, start + dt.timedelta(n), Decimal(rng.randint(50, 150) + (200 if r == "N" and n >= 90 else 0))) for r in ("N", None) for n in range(180)]
    lines = spark.createDataFrame([*rows, ("N", d("2025-01-01"), Decimal(1)), ("N", None, Decimal(1))], "region_name string, order_date date, line_amount decimal(18,2)")
    found = level_shifts.sales_level_shifts(lines, "2024-12-31").collect()
    assert [(r.region_name, r.shift_date) for r in found] == [("N", start + dt.timedelta(90))]
    assert found[0].median_after > found[0].median_before + 150


def test_churn_risk_knows_slow_and_quick_customers(spark):
    """Made-up customers: the first half orders every month, the others about once a year."""
    rng = random.Random(7)
    as_of, rows = d("2025-01-01"), []
    for c in range(400):
        day = rng.randrange(60)
        while day < 820:
            date = d("2023-01-01") + dt.timedelta(day)
            rows.append((len(rows), c, 1, date, "Shipped", dt.datetime(date.year, date.month, date.day, 12)))
            day += rng.randint(20, 40) if c < 200 else rng.randint(200, 500)
    orders = spark.createDataFrame(rows, ORDERS)
    risk = {r.customer_id: r.churn_risk for r in churn.customer_churn_risk(orders, as_of).collect()}
    came = {r[1] for r in rows if as_of <= r[3] < as_of + dt.timedelta(90)}
    pairs = [(risk[a] > risk[b]) for a in risk if a not in came for b in risk if b in came]
    assert sum(pairs) / len(pairs) > 0.85 and all(0 <= r <= 1 for r in risk.values())
    before = churn.customer_churn_risk(orders.where(F.col("updated_at") < F.lit(as_of)), as_of)
    assert {r.customer_id: r.churn_risk for r in before.collect()} == pytest.approx(risk)
    assert churn.customer_churn_risk(orders.where("order_id < 3"), as_of).count() == len({r[1] for r in rows[:3]})
    assert churn.customer_churn_risk(orders.where("false"), as_of).count() == 0


def test_churn_history_shuffles_each_order_version_once(spark):
    orders = spark.createDataFrame([(1, 7, 1, d("2026-01-05"), "Shipped", at("2026-01-06"))], ORDERS)
    plan = churn.ordering_history(orders, "2026-06-30", 90, 4)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and "max(CASE WHEN" not in plan


def test_star_schema_ids_have_one_row_each(spark):
    facts = star_schema.sales_star_schema_job(spark, sf_dir())
    facts = star_schema.sales_star_schema_job(spark, sf_dir())
    prefix = star_schema.run_name("sales_star", sf_dir())
    for table, column in (("customers", "customer_id"), ("products", "product_id"), ("regions", "region_id"), ("categories", "category_id")):
        members = spark.table(f"{prefix}_{table}")
        assert members.count() == members.select(column).distinct().count()
        assert facts.join(members, column, "left_anti").count() == 0
    accepted = spark.table(f"{prefix}_accepted")
    assert accepted.distinct().count() == facts.count()
    assert accepted.count() + spark.table(f"{prefix}_quarantined").count() == spark.read.parquet(f"{sf_dir()}/order_items.parquet").count()
