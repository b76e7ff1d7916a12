"""Streaming jobs: final results equal the batch definitions, including after a
restart and when rows arrive in several files out of order."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bizmarts.plans.orders import ORDER_COLUMNS, current_orders_model
from bizmarts.plans.projects import project_task_progress
from bizmarts.sources import load_table
from bizmarts.sources.upsert import MergedTable
from bizmarts.streaming import jobs as J
from compare import assert_same_rows
from table_data import sf_dir

def test_order_upsert_matches_current_orders(spark):
    got = J.streaming_order_upsert_job(spark, sf_dir())
    want = current_orders_model(load_table(spark, sf_dir(), "customer_orders", ORDER_COLUMNS))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_order_dedup_matches_distinct(spark, duck):
    assert_same_rows(J.streaming_order_dedup_job(spark, sf_dir()), duck, J.STREAMING_ORDER_DEDUP_SQL)


def test_status_counts(spark, duck):
    assert_same_rows(J.streaming_order_status_counts_job(spark, sf_dir()), duck, J.STREAMING_ORDER_STATUS_COUNTS_SQL)


def test_daily_region_sales(spark, duck):
    assert_same_rows(J.streaming_daily_region_sales_job(spark, sf_dir()), duck, J.STREAMING_DAILY_REGION_SALES_SQL)


def test_task_completion_matches_batch(spark):
    got = J.streaming_task_completion_job(spark, sf_dir())
    tasks = load_table(spark, sf_dir(), "tasks")
    projects = tasks.select("project_id").distinct().withColumn("project_name", F.lit(None).cast("string"))
    want = project_task_progress(projects, tasks).drop("project_name")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_spend_alerts(spark, duck):
    assert_same_rows(J.streaming_project_spend_alerts_job(spark, sf_dir()), duck, J.STREAMING_PROJECT_SPEND_ALERTS_SQL)


def test_out_of_order_files_and_restart(spark):
    """Order versions split over files that land newest-first, with one file landing twice
    and the query restarted between arrivals; the target still equals the batch model."""
    orders = load_table(spark, sf_dir(), "customer_orders", ORDER_COLUMNS)
    landing = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(landing, "customer_orders.parquet")
    parts = orders.withColumn("_p", F.pmod(F.xxhash64("order_id", "updated_at"), F.lit(3)))
    name = "upsert_restart_test"
    for i, p in enumerate([2, 0, 1, 0]):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
        J.start_order_upsert(spark, landing, name, name).awaitTermination()
    got = J.merged_orders(name).read(spark)
    want = current_orders_model(orders)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_task_completion_matches_sql(spark, duck):
    assert_same_rows(J.streaming_task_completion_job(spark, sf_dir()), duck, J.STREAMING_TASK_COMPLETION_SQL)


def test_daily_sales_follow_late_headers_and_lines(spark, duck):
    """Lines land before their headers and headers land newest-first, over several
    restarts; the maintained daily figures still equal the batch definition."""
    landing = tempfile.mkdtemp(prefix="landing-")
    orders = load_table(spark, sf_dir(), "customer_orders", ORDER_COLUMNS)
    items = load_table(spark, sf_dir(), "order_items")
    o_parts = orders.withColumn("_p", F.pmod(F.xxhash64("order_id", "updated_at"), F.lit(2)))
    i_parts = items.withColumn("_p", F.pmod(F.xxhash64("order_id", "line_number"), F.lit(2)))
    name = "daily_restart_test"
    orders.limit(0).write.parquet(os.path.join(landing, "customer_orders.parquet"))
    steps = [("order_items", i_parts, 0), ("customer_orders", o_parts, 1), ("order_items", i_parts, 1), ("customer_orders", o_parts, 0)]
    for table, parts, p in steps:
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(os.path.join(landing, f"{table}.parquet"))
        for q in J.start_daily_region_sales(spark, landing, name):
            q.awaitTermination()
    assert_same_rows(J.read_daily_region_sales(spark, name), duck, J.STREAMING_DAILY_REGION_SALES_SQL)


def test_task_moving_between_projects_counts_once(spark):
    """A task moves from project 1 to project 2 in a later file (made-up rows)."""
    landing = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(landing, "tasks.parquet")
    schema = "task_id bigint, project_id bigint, assigned_to bigint, status string, title string, updated_at timestamp"
    first = [(1, 1, 5, "Open", "a", dt.datetime(2024, 1, 1)), (2, 1, 5, "Completed", "b", dt.datetime(2024, 1, 1))]
    second = [(1, 2, 5, "Completed", "a", dt.datetime(2024, 2, 1)), (2, 1, 5, "Open", "b", dt.datetime(2023, 12, 1))]
    name = "task_move_test"
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        J.start_task_completion(spark, landing, name).awaitTermination()
    got = sorted((r.project_id, r.total_tasks, r.completed_tasks) for r in J.read_task_completion(spark, name).collect())
    assert got == [(1, 1, 1), (2, 1, 1)]


def test_spend_alert_moves_when_an_earlier_claim_arrives_late(spark):
    """Made-up claims for one project with budget 100, landing in three files."""
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame([(1, 100.0)], "project_id bigint, budget double").select(
        "project_id", F.col("budget").cast("decimal(18,2)").alias("budget")
    ).write.parquet(os.path.join(landing, "projects.parquet"))
    schema = "expense_id bigint, project_id bigint, expense_amount decimal(18,2), expense_date date, category string, description string, submitted_at timestamp"
    t = lambda h: dt.datetime(2024, 1, 1, h)
    files = [
        [(2, 1, 60, None, "x", "d", t(2)), (3, 1, 60, None, "x", "d", t(3))],
        [(4, 1, 10, None, "x", "d", t(4))],
        [(1, 1, 50, None, "x", "d", t(1))],
    ]
    name = "alert_late_test"
    seen = []
    for rows in files:
        df = spark.createDataFrame([(a, b, float(c), d, e, f, g) for a, b, c, d, e, f, g in rows],
                                   schema.replace("decimal(18,2)", "double"))
        df.withColumn("expense_amount", F.col("expense_amount").cast("decimal(18,2)")).coalesce(1).write.mode("append").parquet(
            os.path.join(landing, "expenses.parquet")
        )
        J.start_project_spend_alerts(spark, landing, name).awaitTermination()
        r = J.read_spend_alerts(spark, name).collect()
        seen.append((r[0].expense_id, float(r[0].total_at_alert)))
    assert seen == [(3, 120.0), (3, 120.0), (2, 110.0)]


def _stop_once(monkeypatch, table_name):
    """Let the next merge into ``table_name`` fail before it writes."""
    merge, stopped = MergedTable.merge, []

    def stopping(self, batch):
        if self.name == table_name and not stopped:
            stopped.append(True)
            raise RuntimeError("stopped")
        merge(self, batch)

    monkeypatch.setattr(MergedTable, "merge", stopping)


def test_order_leaves_its_old_day_after_a_stop(spark, monkeypatch):
    """Made-up order that moves from region 1 to 2; the job stops between storing the order and the figures."""
    name, day = "daily_stop_test", dt.date(2024, 1, 1)
    schema = "order_id bigint, customer_id bigint, region_id bigint, order_date date, status string, updated_at timestamp"
    J.on_line_totals(spark.sql("SELECT 1L order_id, CAST(5 AS DECIMAL(38,2)) sales, 2L lines"), name)
    J.on_order_headers(spark.createDataFrame([(1, 1, 1, day, "Pending", dt.datetime(2024, 1, 1))], schema), name)
    moved = spark.createDataFrame([(1, 1, 2, day, "Shipped", dt.datetime(2024, 1, 2))], schema)
    _stop_once(monkeypatch, f"{name}_daily")
    with pytest.raises(RuntimeError):
        J.on_order_headers(moved, name)
    J.on_order_headers(moved, name)
    assert [(r.region_id, r.lines) for r in J.read_daily_region_sales(spark, name).collect()] == [(2, 2)]


def test_task_leaves_its_old_project_after_a_stop(spark, monkeypatch):
    """Made-up task that moves from project 1 to 2; the job stops between storing the task and the counts."""
    name = "task_stop_test"
    schema = "task_id bigint, project_id bigint, assigned_to bigint, status string, updated_at timestamp"
    J.on_tasks(spark.createDataFrame([(1, 1, 5, "Open", dt.datetime(2024, 1, 1))], schema), name)
    moved = spark.createDataFrame([(1, 2, 5, "Completed", dt.datetime(2024, 1, 2))], schema)
    _stop_once(monkeypatch, f"{name}_projects")
    with pytest.raises(RuntimeError):
        J.on_tasks(moved, name)
    J.on_tasks(moved, name)
    assert [(r.project_id, r.completed_tasks) for r in J.read_task_completion(spark, name).collect()] == [(2, 1)]
