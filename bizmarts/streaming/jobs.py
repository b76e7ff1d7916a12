"""The streaming jobs.

Each ``start_*`` function starts one query and returns it (run it with any
trigger); each ``*_job`` runs the query over everything that has landed
(``availableNow``) and returns the maintained result.  Reruns resume from the
progress log, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizmarts.functions import rounded_percent, utc_date
from bizmarts.functions.sql_text import exact_percent_sql
from bizmarts.operators.running import first_threshold_crossing
from bizmarts.plans.orders import ORDER_COLUMNS
from bizmarts.plans.workforce import TASK_COLUMNS
from bizmarts.sources import load_table
from bizmarts.sources.publish import table_location
from bizmarts.sources.storage import run_name
from bizmarts.sources.upsert import MergedTable
from bizmarts.streaming.sources import progress_dir, stream_table

ORDER_TIE_BREAK = ("updated_at", "status", "region_id", "customer_id", "order_date")


def _merge(batch: DataFrame, table: MergedTable) -> None:
    table.merge(batch)
    table.compact(batch.sparkSession)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def _start(df: DataFrame, name: str, handler, output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start the query; ``handler`` gets each batch, kept so that using it twice reads the source once."""

    def handle(batch: DataFrame, _id: int) -> None:
        kept = batch.persist()
        try:
            handler(kept)
        finally:
            kept.unpersist()

    writer = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", progress_dir(df.sparkSession, name))
        .foreachBatch(handle)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --------------------------------------------------------------------------
# Order header stream: distinct rows, and the current version per order
# --------------------------------------------------------------------------

def start_order_dedup(spark: SparkSession, tables_dir: str, target: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows not seen before go to the files of ``target``; the seen ones are kept in the state store."""
    distinct = stream_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS).dropDuplicates()
    writer = distinct.writeStream.queryName(name).format("parquet").option("path", table_location(spark, target))
    return writer.option("checkpointLocation", progress_dir(spark, name)).trigger(**(trigger or {"availableNow": True})).start()


def streaming_order_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order-header row once, however late its repeats arrive."""
    name = run_name("streaming_order_dedup", tables_dir)
    _run(start_order_dedup(spark, tables_dir, name, name))
    schema = load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS).schema
    return spark.read.schema(schema).parquet(table_location(spark, name))


def merged_orders(name: str) -> MergedTable:
    """The current version of each order."""
    return MergedTable(name, ("order_id",), ORDER_TIE_BREAK)


def start_order_upsert(spark: SparkSession, tables_dir: str, target: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    stream = stream_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS)
    return _start(stream, name, lambda batch: _merge(batch, merged_orders(target)), trigger=trigger)


def streaming_order_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-orders table maintained from the order stream."""
    name = run_name("streaming_order_upsert", tables_dir)
    _run(start_order_upsert(spark, tables_dir, name, name))
    return merged_orders(name).read(spark)


# --------------------------------------------------------------------------
# Versions per status and UTC day of record time
# --------------------------------------------------------------------------

def status_counts(name: str) -> MergedTable:
    return MergedTable(name, ("window_start", "status"), ("versions",))


def start_order_status_counts(spark: SparkSession, tables_dir: str, target: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Tumbling one-day windows of ``updated_at`` per status, in update mode.

    No watermark: late rows must still count, and the state holds one row per
    (day, status), which grows with the calendar, not with the data.  Counts
    only grow, so merging them into the target keeps the largest.
    """
    stream = stream_table(spark, tables_dir, "customer_orders", ["status", "updated_at"])
    counts = stream.groupBy(F.window("updated_at", "1 day").start.alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("versions")
    )
    return _start(
        counts,
        name,
        lambda batch: _merge(batch, status_counts(target)),
        output_mode="update",
        trigger=trigger,
    )


def streaming_order_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = run_name("streaming_order_status_counts", tables_dir)
    _run(start_order_status_counts(spark, tables_dir, name, name))
    return status_counts(name).read(spark)


# --------------------------------------------------------------------------
# Daily sales per region from the header and line streams
# --------------------------------------------------------------------------

_DAILY_LOCK = threading.Lock()


def daily_region_sales(current_orders: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Sales and line count per (region_id, order_date) of the current order versions."""
    dated = current_orders.where(F.col("order_date").isNotNull()).select("order_id", "region_id", "order_date")
    return (
        dated.join(order_totals.select("order_id", "sales", "lines"), "order_id")
        .groupBy("region_id", "order_date")
        .agg(F.sum("sales").cast("decimal(38,2)").alias("sales"), F.sum("lines").cast("bigint").alias("lines"))
    )


def daily_figures(name: str) -> MergedTable:
    return MergedTable(f"{name}_daily", ("region_id", "order_date"))


def order_totals(name: str) -> MergedTable:
    """Sales and lines per order; the line count only grows."""
    return MergedTable(f"{name}_lines", ("order_id",), ("lines",))


def _day_keys(order_versions: DataFrame, orders: DataFrame) -> DataFrame:
    """(region_id, order_date) of the given orders' versions, dated ones only."""
    return (
        order_versions.join(orders, "order_id", "left_semi")
        .where(F.col("order_date").isNotNull())
        .select(F.col("region_id").alias("_k_region"), F.col("order_date").alias("_k_date"))
    )


def refresh_days(spark: SparkSession, name: str, keys: DataFrame) -> None:
    """Recompute the daily figures of ``keys`` from the two state tables and merge
    them into ``{name}_daily``; a key left without lines is stored with 0 lines."""
    orders, totals = merged_orders(f"{name}_orders"), order_totals(name)
    if not (orders.exists(spark) and totals.exists(spark)):
        return
    keys = keys.distinct()
    on_key = (F.col("region_id").eqNullSafe(F.col("_k_region"))) & (F.col("order_date") == F.col("_k_date"))
    current = orders.read(spark).join(keys, on_key, "left_semi")
    figures = daily_region_sales(current, totals.read(spark))
    rows = keys.join(figures, on_key, "left").select(
        F.col("_k_region").alias("region_id"),
        F.col("_k_date").alias("order_date"),
        "sales",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
    _merge(rows, daily_figures(name))


def on_order_headers(batch: DataFrame, name: str) -> None:
    """Merge order versions, then refresh every day that any stored version of these orders names.

    That includes the day an order counted under before, also when a stopped
    batch is run again: old versions leave the table only after the refresh.
    """
    spark, orders = batch.sparkSession, merged_orders(f"{name}_orders")
    with _DAILY_LOCK:
        orders.merge(batch)
        refresh_days(spark, name, _day_keys(orders.versions(spark), batch.select("order_id")))
        orders.compact(spark)


def on_line_totals(batch: DataFrame, name: str) -> None:
    """Merge the orders' line totals, then refresh the days of those orders."""
    spark, orders = batch.sparkSession, merged_orders(f"{name}_orders")
    with _DAILY_LOCK:
        _merge(batch, order_totals(name))
        if orders.exists(spark):
            refresh_days(spark, name, _day_keys(orders.versions(spark), batch.select("order_id")))


def start_daily_region_sales(
    spark: SparkSession, tables_dir: str, name: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries keeping ``{name}_daily`` current: one per input stream.

    Headers merge into ``{name}_orders`` (newest version wins).  Lines are
    summed per order_id by a stateful aggregation (exactly once through the
    progress log) and the totals, which only grow in line count, merge into
    ``{name}_lines``.  After each merge the batch's affected days are
    recomputed from both state tables: for a header batch the days its orders
    counted under before and after, for a line batch the days of its orders.
    A late header or line therefore updates its day whenever it arrives.  The
    two handlers take turns (a lock on the Spark driver), so the last refresh
    of a day always sees both state tables as merged.
    """
    headers = stream_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS)
    lines = stream_table(spark, tables_dir, "order_items", ["order_id", "quantity", "unit_price"])
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("sales"), F.count(F.lit(1)).alias("lines")
    )
    q1 = _start(headers, f"{name}_h", lambda batch: on_order_headers(batch, name), trigger=trigger)
    q2 = _start(per_order, f"{name}_l", lambda batch: on_line_totals(batch, name), output_mode="update", trigger=trigger)
    return q1, q2


def read_daily_region_sales(spark: SparkSession, name: str) -> DataFrame:
    """The maintained daily figures (days left without lines are hidden)."""
    return daily_figures(name).read(spark).where(F.col("lines") > 0)


def streaming_daily_region_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = run_name("streaming_daily_region_sales", tables_dir)
    for q in start_daily_region_sales(spark, tables_dir, name):
        _run(q)
    if not daily_figures(name).exists(spark):
        return daily_region_sales(load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS).limit(0),
                                  spark.createDataFrame([], "order_id bigint, sales decimal(38,2), lines bigint"))
    return read_daily_region_sales(spark, name)


# --------------------------------------------------------------------------
# Task completion per project from the task change stream
# --------------------------------------------------------------------------

def task_completion(task_state: DataFrame) -> DataFrame:
    """Tasks and completed ones per project of each task's latest row."""
    return (
        task_state.groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("total_tasks"), F.count_if(F.col("status") == "Completed").alias("completed_tasks"))
        .withColumn("completion_percentage", rounded_percent(F.col("completed_tasks"), F.col("total_tasks")))
    )


def merged_tasks(name: str) -> MergedTable:
    """The latest row of each task."""
    return MergedTable(f"{name}_tasks", ("task_id",), ("updated_at", "status"))


def project_counts(name: str) -> MergedTable:
    return MergedTable(f"{name}_projects", ("project_id",))


def on_tasks(batch: DataFrame, name: str) -> None:
    """Merge task versions, then recount every project that any stored version of these tasks names.

    That includes the project a task has left, also when a stopped batch is run
    again: old versions leave the table only after the recount.
    """
    spark, tasks = batch.sparkSession, merged_tasks(name)
    tasks.merge(batch)
    ids = batch.select("task_id").distinct()
    touched = tasks.versions(spark).join(ids, "task_id", "left_semi").select("project_id").distinct()
    counts = task_completion(tasks.read(spark).join(touched, "project_id", "left_semi"))
    rows = touched.join(counts, "project_id", "left").select(
        "project_id",
        F.coalesce(F.col("total_tasks"), F.lit(0)).alias("total_tasks"),
        F.coalesce(F.col("completed_tasks"), F.lit(0)).alias("completed_tasks"),
        "completion_percentage",
    )
    _merge(rows, project_counts(name))
    tasks.compact(spark)


def start_task_completion(spark: SparkSession, tables_dir: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Task versions merge into ``{name}_tasks`` (latest row per task wins) and the
    affected projects' counts into ``{name}_projects``, batch by batch.  A task
    moving between projects is taken off its old project in the same batch."""
    stream = stream_table(spark, tables_dir, "tasks", TASK_COLUMNS)
    return _start(stream, name, lambda batch: on_tasks(batch, name), trigger=trigger)


def read_task_completion(spark: SparkSession, name: str) -> DataFrame:
    return project_counts(name).read(spark).where(F.col("total_tasks") > 0)


def streaming_task_completion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = run_name("streaming_task_completion", tables_dir)
    _run(start_task_completion(spark, tables_dir, name))
    if not project_counts(name).exists(spark):
        return task_completion(load_table(spark, tables_dir, "tasks", TASK_COLUMNS).limit(0))
    return read_task_completion(spark, name)


# --------------------------------------------------------------------------
# Budget alerts from the expense claim stream
# --------------------------------------------------------------------------

def budget_alerts(claims: DataFrame, projects: DataFrame) -> DataFrame:
    """The claim at which each project's running total (by submitted_at, expense_id) first exceeds its budget.

    Claims are cut into UTC days for ``first_threshold_crossing``, so a large
    programme is searched day by day instead of in one task.
    """
    budgets = projects.where(F.col("budget") > 0).select("project_id", "budget")
    usable = claims.where(F.col("project_id").isNotNull() & F.col("expense_amount").isNotNull()).select(
        "project_id", "submitted_at", "expense_id", "expense_amount"
    )
    crossing = first_threshold_crossing(
        usable.join(budgets, "project_id"),
        key="project_id",
        order=["submitted_at", "expense_id"],
        amount="expense_amount",
        threshold="budget",
        chunk=utc_date(F.col("submitted_at")),
    )
    return crossing.select(
        "project_id",
        "budget",
        F.col("submitted_at").alias("alert_at"),
        "expense_id",
        F.col("running_total").cast("decimal(28,2)").alias("total_at_alert"),
    )


def stored_claims(name: str) -> MergedTable:
    return MergedTable(f"{name}_claims", ("expense_id",), ("submitted_at",))


def stored_alerts(name: str) -> MergedTable:
    """The newest finding per project; one without an alert time says that there is no alert."""
    return MergedTable(f"{name}_alerts", ("project_id",))


def refresh_alerts(batch: DataFrame, name: str, projects: DataFrame) -> None:
    """Store the batch's new claims (one per expense_id), then recompute the alert
    of every project the batch touched whose alert can change, and merge it
    into the alerts.

    The newest finding wins, so a late claim that moves a project's first
    crossing replaces the earlier alert; a touched project without a crossing
    gets a row with no alert time, which hides any alert stored for it before.
    """
    spark, claims, alerts = batch.sparkSession, stored_claims(name), stored_alerts(name)
    _merge(batch, claims)
    usable = batch.where(F.col("project_id").isNotNull() & F.col("expense_amount").isNotNull())
    earliest = usable.groupBy("project_id").agg(F.min(F.struct("submitted_at", "expense_id")).alias("_first_new"))
    if alerts.exists(spark):
        # A project that already alerted keeps its alert unless a claim ordered before it arrives.
        stored = read_spend_alerts(spark, name).select(
            "project_id", F.struct(F.col("alert_at").alias("submitted_at"), "expense_id").alias("_alert")
        )
        earliest = earliest.join(stored, "project_id", "left").where(
            F.col("_alert").isNull() | (F.col("_first_new") < F.col("_alert"))
        )
    touched = earliest.select("project_id")
    touched_claims = claims.read(spark).join(touched, "project_id", "left_semi")
    found = budget_alerts(touched_claims, projects.join(touched, "project_id", "left_semi"))
    _merge(touched.join(found, "project_id", "left"), alerts)


def read_spend_alerts(spark: SparkSession, name: str) -> DataFrame:
    return stored_alerts(name).read(spark).where(F.col("alert_at").isNotNull())


def start_project_spend_alerts(spark: SparkSession, tables_dir: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    stream = stream_table(spark, tables_dir, "expenses", ["expense_id", "project_id", "expense_amount", "submitted_at"])
    projects = load_table(spark, tables_dir, "projects", ["project_id", "budget"])
    return _start(stream, name, lambda batch: refresh_alerts(batch, name, projects), trigger=trigger)


def streaming_project_spend_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = run_name("streaming_project_spend_alerts", tables_dir)
    _run(start_project_spend_alerts(spark, tables_dir, name))
    if not stored_alerts(name).exists(spark):
        return budget_alerts(load_table(spark, tables_dir, "expenses").limit(0), load_table(spark, tables_dir, "projects"))
    return read_spend_alerts(spark, name)


# --------------------------------------------------------------------------
# DuckDB SQL stating the final state of each stream
# --------------------------------------------------------------------------

STREAMING_ORDER_DEDUP_SQL = "SELECT DISTINCT order_id, customer_id, region_id, order_date, status, updated_at FROM customer_orders"

STREAMING_ORDER_UPSERT_SQL = """
SELECT order_id, customer_id, region_id, order_date, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, status DESC NULLS LAST,
         region_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
  FROM customer_orders) WHERE rn = 1
"""

STREAMING_ORDER_STATUS_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 DAY, updated_at) AS window_start, status, CAST(COUNT(*) AS BIGINT) AS versions
FROM customer_orders GROUP BY 1, 2
"""

STREAMING_DAILY_REGION_SALES_SQL = f"""
WITH cur AS ({STREAMING_ORDER_UPSERT_SQL})
SELECT c.region_id, c.order_date, CAST(SUM(i.unit_price * i.quantity) AS DECIMAL(38,2)) AS sales,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM order_items i JOIN cur c ON c.order_id = i.order_id WHERE c.order_date IS NOT NULL GROUP BY 1, 2
"""

STREAMING_TASK_COMPLETION_SQL = f"""
WITH lt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY updated_at DESC, status DESC NULLS LAST,
            project_id DESC NULLS LAST, assigned_to DESC NULLS LAST) AS rn FROM tasks) WHERE rn = 1),
c AS (SELECT project_id, CAST(COUNT(*) AS BIGINT) AS total_tasks,
             CAST(COUNT(*) FILTER (WHERE status = 'Completed') AS BIGINT) AS completed_tasks FROM lt GROUP BY 1)
SELECT project_id, total_tasks, completed_tasks,
       {exact_percent_sql('completed_tasks', 'total_tasks')} AS completion_percentage FROM c
"""

STREAMING_PROJECT_SPEND_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT expense_id, project_id, expense_amount, submitted_at FROM expenses
           WHERE project_id IS NOT NULL AND expense_amount IS NOT NULL),
r AS (SELECT c.*, p.budget, SUM(expense_amount) OVER (PARTITION BY c.project_id ORDER BY submitted_at, expense_id
             ROWS UNBOUNDED PRECEDING) AS running FROM c JOIN projects p ON p.project_id = c.project_id WHERE p.budget > 0),
f AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY submitted_at, expense_id) AS k FROM r WHERE running > budget)
SELECT project_id, budget, submitted_at AS alert_at, expense_id, CAST(running AS DECIMAL(28,2)) AS total_at_alert FROM f WHERE k = 1
"""
