"""Customer reports: lifetime value, RFM scores, cohorts, order gaps, sessions,
repeat purchases, customers without orders and shared emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmarts.functions import quarter_start, rounded_percent
from bizmarts.functions.dates import AsOf, as_of_column
from bizmarts.functions.sql_text import CURRENT_ORDERS_SQL, exact_percent_sql
from bizmarts.functions.text import strip_lower
from bizmarts.operators.ranking import count_below, sort_nulls_high, sort_nulls_low
from bizmarts.operators.sessions import daily_counts, gap_sessions
from bizmarts.plans import lookups
from bizmarts.plans.orders import ORDER_COLUMNS, current_orders_model
from bizmarts.sources import load_table, publish, require_columns
from bizmarts.sources.storage import checkpoint_root

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name"]

# DuckDB SQL stating the lifetime-value report, written join-first as the
# report is specified; the Spark plan pre-aggregates instead.
CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT c.customer_id, c.first_name, c.last_name,
       CAST(COUNT(o.order_id) AS BIGINT) AS total_orders,
       CAST(SUM(oi.unit_price * oi.quantity) AS DECIMAL(38,2)) AS lifetime_value,
       MAX(o.order_date) AS last_order_date
FROM customers c
LEFT JOIN customer_orders o ON c.customer_id = o.customer_id
LEFT JOIN order_items oi ON o.order_id = oi.order_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY lifetime_value DESC NULLS FIRST, c.customer_id
LIMIT 100
"""


def customer_lifetime_value(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    limit: int | None = 100,
    nulls_high: bool = True,
) -> DataFrame:
    """Top customers by all-time spend over every order row and line (no status filter).

    ``total_orders`` counts joined order rows: k for an order with k lines, 1 for
    an order without lines, 0 for a customer without orders.

    Plan: lines are summed per order_id and orders per customer_id before the
    customer join, so each join sees at most one row per key on one side and
    a customer holding a large share of orders is combined map-side instead of
    landing in one join partition.
    """
    require_columns(customers, "customers", CUSTOMER_COLUMNS)
    require_columns(orders, "customer_orders", ["order_id", "customer_id", "order_date"])
    require_columns(items, "order_items", ["order_id", "quantity", "unit_price"])
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("_amount"),
    )
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum(F.coalesce(F.col("_lines"), F.lit(1))).alias("total_orders"),
            F.sum("_amount").alias("lifetime_value"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    result = customers.select(*CUSTOMER_COLUMNS).join(per_customer, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "lifetime_value",
        "last_order_date",
    )
    ordered = result.orderBy(*lifetime_value_order(nulls_high))
    return ordered.limit(limit) if limit is not None else ordered


def lifetime_value_order(nulls_high: bool = True) -> list[Column]:
    """Lifetime value descending (NULL largest by default), then customer_id."""
    by_value = sort_nulls_high if nulls_high else sort_nulls_low
    return [by_value("lifetime_value", descending=True), F.col("customer_id").asc()]


def customer_lifetime_value_job(
    spark: SparkSession, tables_dir: str, limit: int | None = 100, name: str = "customer_lifetime_value"
) -> DataFrame:
    customers = load_table(spark, tables_dir, "customers", CUSTOMER_COLUMNS)
    orders = load_table(spark, tables_dir, "customer_orders", ["order_id", "customer_id", "order_date"])
    items = load_table(spark, tables_dir, "order_items", ["order_id", "quantity", "unit_price"])
    result = customer_lifetime_value(customers, orders, items, limit=limit)
    return publish(result, name, order_by=lifetime_value_order())


# --------------------------------------------------------------------------
# Behaviour of ordering customers (over the current version of each order)
# --------------------------------------------------------------------------

def _dated_customer_orders(orders: DataFrame) -> DataFrame:
    """Current order rows with a known customer and order date."""
    return current_orders_model(orders).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _score(below: str, n: Column) -> Column:
    """1 + floor(5 * below / n), capped at 5."""
    return F.least(F.lit(5), (F.lit(1) + F.floor(F.col(below) * F.lit(5) / n))).cast("int")


def customer_rfm_segments(orders: DataFrame, items: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) for every ordering customer.

    A score counts the customers with a strictly worse value: larger recency,
    smaller frequency or smaller spend.  Those counts come from ``count_below``,
    which ranks over distinct values range by range instead of in one task.
    """
    current = _dated_customer_orders(orders).select("order_id", "customer_id", "order_date")
    per_order = items.groupBy("order_id").agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("_amount"))
    per_customer = (
        current.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.datediff(as_of_column(as_of), F.max("order_date")).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        )
        .withColumn("_neg_recency", -F.col("recency_days"))
    )
    # One row per customer, read by three ranks and a count: checkpoint it once
    # (to the shared checkpoint directory) instead of recomputing the order scan.
    checkpoint_root(per_customer.sparkSession)
    per_customer = per_customer.checkpoint()
    n = per_customer.select(F.count(F.lit(1))).scalar()
    ranked = count_below(per_customer, "_neg_recency", "_r_below")
    ranked = count_below(ranked, "frequency", "_f_below", over=per_customer)
    ranked = count_below(ranked, "monetary", "_m_below", over=per_customer)
    scored = ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score("_r_below", n).alias("r_score"),
        _score("_f_below", n).alias("f_score"),
        _score("_m_below", n).alias("m_score"),
    )
    return scored.withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score"))


def _customer_rfm_sql(as_of_sql: str = "CURRENT_DATE") -> str:
    def score(col: str, worse: str) -> str:
        return (
            f"CAST(least(5, 1 + floor(5 * (SELECT COUNT(*) FROM pc x WHERE x.{col} {worse} pc.{col}) "
            f"/ (SELECT COUNT(*) FROM pc))) AS INTEGER)"
        )

    return f"""
WITH cur AS (SELECT * FROM {CURRENT_ORDERS_SQL} c WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
amt AS (SELECT order_id, SUM(unit_price * quantity) AS a FROM order_items GROUP BY 1),
pc AS (SELECT customer_id, CAST(date_diff('day', MAX(order_date), {as_of_sql}) AS INTEGER) AS recency_days,
              CAST(COUNT(*) AS BIGINT) AS frequency, CAST(coalesce(SUM(a), 0) AS DECIMAL(38,2)) AS monetary
       FROM cur LEFT JOIN amt USING (order_id) GROUP BY 1),
s AS (SELECT customer_id, recency_days, frequency, monetary,
             {score('recency_days', '>')} AS r_score, {score('frequency', '<')} AS f_score,
             {score('monetary', '<')} AS m_score FROM pc)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s
"""


CUSTOMER_RFM_SEGMENTS_SQL = _customer_rfm_sql()


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-quarter cohort ordering again n quarters later."""
    current = _dated_customer_orders(orders)
    active = current.select("customer_id", quarter_start(F.col("order_date")).alias("_quarter")).distinct()
    cohorts = current.groupBy("customer_id").agg(quarter_start(F.min("order_date")).alias("cohort_quarter"))
    sizes = cohorts.groupBy("cohort_quarter").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.months_between("_quarter", "cohort_quarter") / F.lit(3)).cast("int")
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_quarter", since.alias("quarters_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_quarter").select(
        "cohort_quarter",
        "quarters_since",
        "active_customers",
        "cohort_size",
        rounded_percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_percent"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH cur AS (SELECT * FROM {CURRENT_ORDERS_SQL} c WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
co AS (SELECT customer_id, CAST(date_trunc('quarter', MIN(order_date)) AS DATE) AS cohort_quarter FROM cur GROUP BY 1),
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS q FROM cur),
cnt AS (SELECT cohort_quarter, CAST(date_diff('month', cohort_quarter, q) / 3 AS INTEGER) AS quarters_since,
               CAST(COUNT(*) AS BIGINT) AS active_customers FROM act JOIN co USING (customer_id) GROUP BY 1, 2),
sz AS (SELECT cohort_quarter, CAST(COUNT(*) AS BIGINT) AS cohort_size FROM co GROUP BY 1)
SELECT cohort_quarter, quarters_since, active_customers, cohort_size,
       {exact_percent_sql('active_customers', 'cohort_size')} AS retention_percent
FROM cnt JOIN sz USING (cohort_quarter)
"""


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Orders per customer with the mean and longest gap in days between consecutive orders.

    The mean gap telescopes to (last - first) / (orders - 1).  The longest gap
    only needs consecutive *distinct* days (same-day gaps are 0), so the window
    runs over at most one row per customer and day, however many orders a
    wholesale account places.
    """
    current = _dated_customer_orders(orders)
    totals = current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    days = current.select("customer_id", "order_date").distinct()
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.select("customer_id", F.datediff("order_date", F.lag("order_date").over(by_day)).alias("_gap"))
    longest = gaps.groupBy("customer_id").agg(F.max("_gap").alias("_max_gap"))
    several = F.col("orders") > 1
    return totals.join(longest, "customer_id", "left").select(
        "customer_id",
        "orders",
        "first_order_date",
        "last_order_date",
        F.when(several, F.datediff("last_order_date", "first_order_date") / (F.col("orders") - 1)).cast("double").alias("avg_gap_days"),
        F.when(several, F.coalesce(F.col("_max_gap"), F.lit(0))).cast("int").alias("max_gap_days"),
    )


CUSTOMER_ORDER_GAPS_SQL = f"""
WITH cur AS (SELECT * FROM {CURRENT_ORDERS_SQL} c WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, order_date,
             date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id), order_date) AS gap
      FROM cur)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS orders, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date, CAST(AVG(gap) AS DOUBLE) AS avg_gap_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1
"""


def repeat_purchase_rate(orders: DataFrame, codes: DataFrame) -> DataFrame:
    """Share of each year's buyers per region name who placed two or more orders."""
    current = _dated_customer_orders(orders).join(lookups.regions(codes), "region_id", "left")
    per_buyer = current.groupBy(F.year("order_date").alias("order_year"), "region_name", "customer_id").agg(
        F.count(F.lit(1)).alias("_orders")
    )
    return (
        per_buyer.groupBy("order_year", "region_name")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"))
        .select(
            "order_year",
            "region_name",
            "buyers",
            "repeat_buyers",
            rounded_percent(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_percent"),
        )
    )


REPEAT_PURCHASE_RATE_SQL = f"""
WITH cur AS (SELECT * FROM {CURRENT_ORDERS_SQL} c WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
b AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, r.code_name AS region_name, customer_id, COUNT(*) AS n
      FROM cur LEFT JOIN (SELECT * FROM lookup_codes WHERE code_kind = 'region') r ON cur.region_id = r.code_id
      GROUP BY 1, 2, 3),
a AS (SELECT order_year, region_name, CAST(COUNT(*) AS BIGINT) AS buyers,
             CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers FROM b GROUP BY 1, 2)
SELECT order_year, region_name, buyers, repeat_buyers, {exact_percent_sql('repeat_buyers', 'buyers')} AS repeat_percent FROM a
"""


def customer_purchase_sessions(orders: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Buying sessions per customer: a new one starts after more than ``max_gap_days`` without an order."""
    days = daily_counts(_dated_customer_orders(orders), ["customer_id"], "order_date", "_orders")
    sessions = gap_sessions(days, ["customer_id"], "order_date", max_gap_days)
    return sessions.groupBy("customer_id", "session_start").agg(
        F.max("order_date").alias("session_end"), F.sum("_orders").cast("bigint").alias("orders")
    )


CUSTOMER_PURCHASE_SESSIONS_SQL = f"""
WITH cur AS (SELECT * FROM {CURRENT_ORDERS_SQL} c WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
m AS (SELECT customer_id, order_date,
             CASE WHEN lag(order_date) OVER w IS NULL OR date_diff('day', lag(order_date) OVER w, order_date) > 30
                  THEN 1 ELSE 0 END AS new_session
      FROM cur WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY customer_id ORDER BY order_date, new_session DESC
                                      ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT customer_id, MIN(order_date) AS session_start, MAX(order_date) AS session_end, CAST(COUNT(*) AS BIGINT) AS orders
FROM s GROUP BY customer_id, sid
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose id appears on no order row (an anti join; no row multiplication)."""
    return customers.select("customer_id", "first_name", "last_name", "signup_date").join(
        orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, first_name, last_name, signup_date FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.customer_id = c.customer_id)
"""


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Customers sharing an email (trimmed, lower-cased) with the group's smallest id as keeper.

    Group sizes come from an aggregate joined back on the email key, so a
    shared address with many records is counted map-side, never collected.
    """
    keyed = customers.select("customer_id", strip_lower(F.col("email")).alias("normalized_email")).where(
        F.col("normalized_email").isNotNull() & (F.col("normalized_email") != "")
    )
    groups = keyed.groupBy("normalized_email").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("customer_id").alias("keeper_id")
    ).where(F.col("group_size") >= 2)
    return keyed.join(groups, "normalized_email").select("normalized_email", "customer_id", "group_size", "keeper_id")


DUPLICATE_CUSTOMER_EMAILS_SQL = """
WITH k AS (SELECT customer_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email FROM customers),
g AS (SELECT normalized_email, CAST(COUNT(*) AS BIGINT) AS group_size, MIN(customer_id) AS keeper_id
      FROM k WHERE normalized_email IS NOT NULL AND normalized_email <> '' GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT normalized_email, customer_id, group_size, keeper_id FROM k JOIN g USING (normalized_email)
"""


# --------------------------------------------------------------------------
# Jobs over the raw tables
# --------------------------------------------------------------------------

def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS)


def customer_rfm_segments_job(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    items = load_table(spark, tables_dir, "order_items", ["order_id", "quantity", "unit_price"])
    return customer_rfm_segments(_orders(spark, tables_dir), items, as_of)


def customer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_cohort_retention(_orders(spark, tables_dir))


def customer_order_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_order_gaps(_orders(spark, tables_dir))


def repeat_purchase_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = load_table(spark, tables_dir, "lookup_codes", ["code_id", "code_kind", "code_name"])
    return repeat_purchase_rate(_orders(spark, tables_dir), codes)


def customer_purchase_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_purchase_sessions(_orders(spark, tables_dir))


def customers_without_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = load_table(spark, tables_dir, "customers", ["customer_id", "first_name", "last_name", "signup_date"])
    return customers_without_orders(customers, load_table(spark, tables_dir, "customer_orders", ["customer_id"]))


def duplicate_customer_emails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_customer_emails(load_table(spark, tables_dir, "customers", ["customer_id", "email"]))
