"""Reports on how sales figures changed as order versions were recorded: figures
moved by late versions, and a journal that keeps closed months closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmarts.functions import month_start, utc_date
from bizmarts.functions.dates import AsOf, as_of_column
from bizmarts.functions.sql_text import CURRENT_ORDERS_SQL
from bizmarts.plans import lookups
from bizmarts.plans.orders import ORDER_COLUMNS
from bizmarts.sources import load_table
from bizmarts.sources.storage import run_name
from bizmarts.sources.upsert import MergedTable


def order_amounts(items: DataFrame) -> DataFrame:
    """Per order the sum of its lines, ``_amount``; repeated lines count, lines without an amount don't."""
    return items.groupBy("order_id").agg(F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(38,2)").alias("_amount"))


def _newest(where: Column | None = None) -> Column:
    """The version that counts: the last recorded, ties decided as for current orders."""
    version = F.struct("updated_at", "status", "region_id", "customer_id", "order_date")
    return F.max(version if where is None else F.when(where, version))


# --------------------------------------------------------------------------
# Late versions
# --------------------------------------------------------------------------

def late_order_versions(orders: DataFrame, items: DataFrame, codes: DataFrame, late_days: int = 30) -> DataFrame:
    """Per region and order month: versions recorded more than ``late_days`` days late, and the sales they moved.

    ``final_sales`` places each order by its last version and ``timely_sales`` by
    the last one that was not late.  Both states of an order come from one
    aggregation.  Versions without an order date are never late.
    """
    late = F.coalesce(F.datediff(utc_date(F.col("updated_at")), F.col("order_date")) > late_days, F.lit(False))
    versions = orders.select(*ORDER_COLUMNS).distinct().withColumn("_late", late)
    month = month_start(F.col("order_date"))
    counted = versions.groupBy("region_id", month.alias("order_month"), "order_id").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if("_late").alias("late_versions")
    )
    states = versions.groupBy("order_id").agg(_newest().alias("_final"), _newest(~F.col("_late")).alias("_timely")).join(order_amounts(items), "order_id")
    zero, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(38,2)")
    placed = F.explode(
        F.array(
            F.struct(F.col("_final").alias("at"), F.col("_amount").alias("final_sales"), nothing.alias("timely_sales")),
            F.struct(F.col("_timely").alias("at"), nothing.alias("final_sales"), F.col("_amount").alias("timely_sales")),
        )
    )
    moved = states.select(placed.alias("s")).select(
        "s.at.region_id", month_start(F.col("s.at.order_date")).alias("order_month"),
        zero.alias("versions"), zero.alias("late_versions"), "s.final_sales", "s.timely_sales",
    )
    parts = counted.select(
        "region_id", "order_month", "versions", "late_versions",
        nothing.alias("final_sales"), nothing.alias("timely_sales"),
    ).unionByName(moved)
    # An order can have late versions in two regions of one name, so late orders are counted by name.
    by_name = parts.where(F.col("order_month").isNotNull()).join(lookups.regions(codes), "region_id", "left")
    late_orders = (
        counted.where((F.col("late_versions") > 0) & F.col("order_month").isNotNull())
        .join(lookups.regions(codes), "region_id", "left")
        .select("region_name", "order_month", "order_id")
        .distinct()
        .groupBy("region_name", "order_month")
        .agg(F.count(F.lit(1)).alias("late_orders"))
    )
    totals = by_name.groupBy("region_name", "order_month").agg(
        *[F.sum(c).alias(c) for c in ("versions", "late_versions")], *[F.coalesce(F.sum(c), nothing).cast("decimal(38,2)").alias(c) for c in ("final_sales", "timely_sales")]
    )
    found = late_orders.withColumnsRenamed({"region_name": "_name", "order_month": "_month"})
    same = F.col("region_name").eqNullSafe(F.col("_name")) & (F.col("order_month") == F.col("_month"))
    return totals.join(found, same, "left").select(
        "region_name", "order_month", "versions", "late_versions", F.coalesce("late_orders", zero).alias("late_orders"),
        "final_sales", "timely_sales", (F.col("final_sales") - F.col("timely_sales")).cast("decimal(38,2)").alias("sales_moved"),
    )


LATE_ORDER_VERSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT order_id, customer_id, region_id, order_date, status, updated_at,
                  coalesce(date_diff('day', order_date, CAST(updated_at AT TIME ZONE 'UTC' AS DATE)) > 30, FALSE) AS late FROM customer_orders),
r AS (SELECT code_id, code_name FROM lookup_codes WHERE code_kind = 'region'),
a AS (SELECT order_id, SUM(unit_price * quantity) AS amount FROM order_items GROUP BY 1),
n AS (SELECT code_name AS region_name, CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS versions,
             COUNT(*) FILTER (WHERE late) AS late_versions, COUNT(DISTINCT order_id) FILTER (WHERE late) AS late_orders
      FROM v LEFT JOIN r ON code_id = region_id WHERE order_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT code_name, CAST(date_trunc('month', order_date) AS DATE) AS m, SUM(amount) AS s
      FROM {CURRENT_ORDERS_SQL} c LEFT JOIN r ON code_id = region_id LEFT JOIN a USING (order_id) GROUP BY 1, 2),
t AS (SELECT code_name, CAST(date_trunc('month', order_date) AS DATE) AS m, SUM(amount) AS s
      FROM {CURRENT_ORDERS_SQL.replace("FROM customer_orders", "FROM v WHERE NOT late")} c LEFT JOIN r ON code_id = region_id LEFT JOIN a USING (order_id) GROUP BY 1, 2)
SELECT region_name, order_month, versions, late_versions, late_orders, CAST(coalesce(f.s, 0) AS DECIMAL(38,2)) AS final_sales,
       CAST(coalesce(t.s, 0) AS DECIMAL(38,2)) AS timely_sales, CAST(coalesce(f.s, 0) - coalesce(t.s, 0) AS DECIMAL(38,2)) AS sales_moved
FROM n LEFT JOIN f ON f.code_name IS NOT DISTINCT FROM region_name AND f.m = order_month
       LEFT JOIN t ON t.code_name IS NOT DISTINCT FROM region_name AND t.m = order_month
"""


# --------------------------------------------------------------------------
# Posting journal
# --------------------------------------------------------------------------

POSTING_KEYS = ("posted_month", "region_id", "order_month", "status")


def sales_postings(orders: DataFrame, items: DataFrame) -> DataFrame:
    """What each month's order versions changed in known sales, per region, order month and status.

    At the end of a month an order stands where its last version so far puts it.
    When that version is new, its amount is posted there and taken back from
    where the order stood before.  Only an order's last version of each month matters, so
    the sort per order sees at most one row a month.
    """
    monthly = orders.groupBy("order_id", month_start(utc_date(F.col("updated_at"))).alias("posted_month")).agg(_newest().alias("_now"))
    before = F.lag("_now").over(Window.partitionBy("order_id").orderBy("posted_month"))
    moves = monthly.withColumn("_before", before).join(order_amounts(items), "order_id")
    both = F.explode(
        F.array(
            F.struct(F.col("_now").alias("at"), F.col("_amount").alias("amount")),
            F.struct(F.col("_before").alias("at"), (-F.col("_amount")).alias("amount")),
        )
    )
    posted = moves.select("posted_month", both.alias("p")).where("p.at is not null")
    return (
        posted.groupBy("posted_month", "p.at.region_id", month_start(F.col("p.at.order_date")).alias("order_month"), "p.at.status")
        .agg(F.sum("p.amount").cast("decimal(38,2)").alias("amount"))
        .where(F.col("amount") != 0)
        .select(*POSTING_KEYS, "amount")
    )


def post_sales(orders: DataFrame, items: DataFrame, journal: str, through: AsOf = None) -> DataFrame:
    """Add the months up to that of ``through`` (default all) to the table ``journal`` and return it.

    Months that were posted stay as they are: a run adds only months after the last
    one in the journal, so a repeated run adds nothing.  A month should be posted
    once it is over.
    """
    spark = orders.sparkSession
    table = MergedTable(journal, POSTING_KEYS)
    new = sales_postings(orders, items)
    if through is not None:
        new = new.where(F.col("posted_month") <= as_of_column(through))
    last = table.versions(spark).agg(F.max("posted_month")).first()[0] if table.exists(spark) else None
    if last is not None:
        new = new.where(F.col("posted_month") > F.lit(last))
    table.merge(new)
    table.compact(spark)
    return table.read(spark)


SALES_POSTING_JOURNAL_SQL = """
WITH v AS (SELECT *, CAST(date_trunc('month', CAST(updated_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS pm FROM customer_orders),
a AS (SELECT order_id, SUM(unit_price * quantity) AS amount FROM order_items GROUP BY 1),
m AS (SELECT DISTINCT pm FROM v),
k AS (SELECT m.pm, v.order_id, v.region_id, CAST(date_trunc('month', v.order_date) AS DATE) AS om, v.status,
             row_number() OVER (PARTITION BY m.pm, v.order_id ORDER BY v.updated_at DESC, v.status DESC NULLS LAST, v.region_id DESC NULLS LAST,
                                v.customer_id DESC NULLS LAST, v.order_date DESC NULLS LAST) AS rn
      FROM m JOIN v ON v.pm <= m.pm),
s AS (SELECT pm, region_id, om, status, SUM(amount) AS known FROM k JOIN a USING (order_id) WHERE rn = 1 GROUP BY 1, 2, 3, 4),
n AS (SELECT pm, lead(pm) OVER (ORDER BY pm) AS next FROM m),
d AS (SELECT pm, region_id, om, status, known FROM s
      UNION ALL SELECT n.next, region_id, om, status, -known FROM s JOIN n USING (pm) WHERE n.next IS NOT NULL)
SELECT pm AS posted_month, region_id, om AS order_month, status, CAST(SUM(known) AS DECIMAL(38,2)) AS amount
FROM d GROUP BY 1, 2, 3, 4 HAVING SUM(known) <> 0
"""


def late_order_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_order_versions(
        load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS),
        load_table(spark, tables_dir, "order_items", ["order_id", "quantity", "unit_price"]),
        load_table(spark, tables_dir, "lookup_codes", ["code_id", "code_kind", "code_name"]),
    )


def sales_posting_journal_job(spark: SparkSession, tables_dir: str, through: AsOf = None) -> DataFrame:
    return post_sales(
        load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS),
        load_table(spark, tables_dir, "order_items", ["order_id", "quantity", "unit_price"]),
        run_name("sales_posting_journal", tables_dir),
        through,
    )
