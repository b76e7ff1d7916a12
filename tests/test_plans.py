"""Physical plans and properties of the core reports on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from bizmarts.operators.joins import tasks_for
from bizmarts.plans import customers as C
from bizmarts.plans import inventory as I
from bizmarts.plans import orders as O
from bizmarts.plans import projects as P
from bizmarts.plans import sales as S
from bizmarts.plans import pricing
from bizmarts.plans import workforce as W
from bizmarts.sources import load_table
from table_data import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sales_inputs(spark):
    return dict(
        items=load_table(spark, sf_dir(), "order_items", ["order_id", "product_id", "quantity", "unit_price"]),
        products=load_table(spark, sf_dir(), "products", ["product_id", "category_id"]),
        codes=load_table(spark, sf_dir(), "lookup_codes"),
        customers=load_table(spark, sf_dir(), "customers", ["customer_id"]),
    )


def _reports(spark):
    orders = load_table(spark, sf_dir(), "customer_orders", O.ORDER_COLUMNS)
    return {
        "regional": S.regional_category_sales(orders, as_of="2026-06-30", **_sales_inputs(spark)),
        "clv": C.customer_lifetime_value(
            load_table(spark, sf_dir(), "customers", ["customer_id", "first_name", "last_name"]),
            load_table(spark, sf_dir(), "customer_orders", ["order_id", "customer_id", "order_date"]),
            load_table(spark, sf_dir(), "order_items", ["order_id", "quantity", "unit_price"]),
        ),
        "restock": I.inventory_restock_status(load_table(spark, sf_dir(), "products"), load_table(spark, sf_dir(), "suppliers")),
        "budget": P.project_budget_utilization(load_table(spark, sf_dir(), "projects"), load_table(spark, sf_dir(), "expenses")),
        "scorecard": W.employee_project_scorecard(
            load_table(spark, sf_dir(), "employees"),
            load_table(spark, sf_dir(), "lookup_codes"),
            load_table(spark, sf_dir(), "salaries"),
            load_table(spark, sf_dir(), "project_assignments"),
            load_table(spark, sf_dir(), "projects"),
            load_table(spark, sf_dir(), "tasks"),
            as_of="2026-06-30",
        ),
    }


def test_date_bound_and_columns_reach_the_scan(spark):
    df = _reports(spark)["regional"]
    text = df._jdf.queryExecution().executedPlan().toString()
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    explained = df._jdf.queryExecution().explainString(formatted)
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in explained
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int,unit_price:decimal(18,2)>" in explained
    assert "CartesianProduct" not in text


def test_top_k_does_not_sort_everything(spark):
    text = plan_text(_reports(spark)["clv"])
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["regional", "clv", "restock", "budget", "scorecard"])
def test_no_cartesian_product_or_python_in_core_reports(spark, name):
    text = plan_text(_reports(spark)[name])
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text


def test_repartitioned_input_gives_the_same_result(spark):
    customers = load_table(spark, sf_dir(), "customers", ["customer_id", "first_name", "last_name"])
    orders = load_table(spark, sf_dir(), "customer_orders", ["order_id", "customer_id", "order_date"])
    items = load_table(spark, sf_dir(), "order_items", ["order_id", "quantity", "unit_price"])
    a = C.customer_lifetime_value(customers, orders, items, limit=None)
    b = C.customer_lifetime_value(customers.repartition(7), orders.repartition(5, "customer_id"), items.repartition(3), limit=None)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_over_current_orders_equal_sales_over_the_same_rows(spark):
    orders = load_table(spark, sf_dir(), "customer_orders", O.ORDER_COLUMNS)
    current = O.current_orders_model(orders)
    once = spark.createDataFrame(current.collect(), current.schema)
    a = S.regional_category_sales(current, as_of="2026-06-30", **_sales_inputs(spark))
    b = S.regional_category_sales(once, as_of="2026-06-30", **_sales_inputs(spark))
    assert a.collect() == b.collect()


def test_remaining_plus_expenses_is_budget(spark):
    df = P.project_budget_utilization(load_table(spark, sf_dir(), "projects"), load_table(spark, sf_dir(), "expenses"))
    both = df.where(F.col("remaining_budget").isNotNull())
    assert both.count() > 0
    assert both.where(F.col("remaining_budget") + F.col("total_expenses") != F.col("budget")).count() == 0


def test_latest_rows_and_top_k_limit_before_the_shuffle(spark):
    from bizmarts.operators import rows_on_latest_value, top_k_per_group

    salaries = load_table(spark, sf_dir(), "salaries")
    latest = plan_text(rows_on_latest_value(salaries, ["employee_id"], "effective_date"))
    assert "WindowGroupLimit" in latest
    items = load_table(spark, sf_dir(), "order_items").groupBy("product_id", "order_id").count()
    top = plan_text(top_k_per_group(items, ["product_id"], [F.col("count").desc(), F.col("order_id")], 5, "k"))
    assert "WindowGroupLimit" in top


def test_lines_of_a_frequent_product_are_not_sorted_for_the_product_join(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(O.enriched_lines(spark, sf_dir()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin [product_id" in text
    assert "SortMergeJoin [product_id" not in text


def test_tasks_grow_with_the_rows_of_a_table(spark):
    assert tasks_for(spark.range(100_000), 100) == 1000
    assert tasks_for(spark.range(0)) == spark.sparkContext.defaultParallelism


def test_regional_sales_count_orders_and_customers_in_tasks_by_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(S, "tasks_for", lambda table: 301)
    text = plan_text(_reports(spark)["regional"])
    assert "Expand" not in text
    assert text.count("301), REPARTITION_BY_NUM") == 3


def test_sales_change_drivers_sum_up_products_in_tasks_by_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(pricing, "tasks_for", lambda table: 301)
    text = plan_text(pricing.sales_change_drivers_job(spark, sf_dir()))
    assert "Union" not in text
    assert text.count("301), REPARTITION_BY_NUM") == 2
