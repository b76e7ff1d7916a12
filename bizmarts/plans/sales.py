"""Sales reports over order lines: quarterly region/category sales and the
line-fact analyses (rollups, pivots, growth, moving averages, shares, top-k,
price distributions, sketches and sampling)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizmarts.functions import month_start, round_ratio, rounded_percent, years_back_start
from bizmarts.functions.dates import AsOf
from bizmarts.functions.sql_text import (
    CURRENT_ORDERS_SQL,
    ORDER_LINES_ENRICHED_SQL,
    exact_percent_sql,
    exact_round_ratio_sql,
)
from bizmarts.operators.joins import hashed, tasks_for
from bizmarts.operators.ranking import sort_nulls_high, top_k_per_group
from bizmarts.plans import lookups
from bizmarts.plans.orders import (
    ORDER_COLUMNS,
    current_orders_model,
    enriched_lines,
    published_current_orders,
)
from bizmarts.sources import load_table, publish, require_columns

SALES_REGIONS = ("North", "South", "East", "West")
CODE_COLUMNS = ["code_id", "code_kind", "code_name", "location"]


# --------------------------------------------------------------------------
# Quarterly sales by region and category
# --------------------------------------------------------------------------

def regional_category_sales(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    codes: DataFrame,
    customers: DataFrame,
    as_of: AsOf = None,
    years_back: int = 2,
    region_names: Sequence[str] = SALES_REGIONS,
    min_sales: int = 50000,
) -> DataFrame:
    """Quarterly sales per region and category from 1 January ``years_back`` years ago.

    ``orders`` is taken row by row as given (every stored version counts).  The
    region belongs to the order.  Inner joins drop lines without an order,
    product, category, region or known customer.  ``shipped_orders`` and
    ``cancelled_orders`` count joined lines.  Groups are by name, so equal names
    merge.

    Plan: the date bound is one literal pushed to the order scan; regions and
    categories are broadcast (fixed code list); the customer join only tests
    existence, so it runs as a left-semi join on the filtered orders before the
    line join.  Lines meet their product first, and are then summed up per order
    and per customer, in as many tasks as the number of lines asks for.  Distinct
    orders and customers are thereby counted without a task that keeps ever more
    of them in memory as the tables grow.
    """
    require_columns(orders, "orders", ["order_id", "customer_id", "region_id", "order_date", "status"])
    require_columns(items, "order_items", ["order_id", "product_id", "quantity", "unit_price"])
    require_columns(products, "products", ["product_id", "category_id"])
    require_columns(customers, "customers", ["customer_id"])
    tasks = tasks_for(items)
    sales_regions = lookups.regions(codes).where(F.col("region_name").isin(list(region_names)))
    recent = (
        orders.select("order_id", "customer_id", "region_id", "order_date", "status")
        .where(F.col("order_date") >= years_back_start(as_of, years_back))
        .join(sales_regions, "region_id", "inner")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .select(
            "order_id", "customer_id", "status", "region_name",
            F.year("order_date").alias("order_year"), F.quarter("order_date").alias("order_quarter"),
        )
    )
    product_category = products.select("product_id", "category_id").join(lookups.categories(codes), "category_id", "inner")
    sold = (
        items.select("order_id", "product_id", "quantity", "unit_price")
        .join(hashed(product_category), "product_id", "inner")
        .select("order_id", "category_name", "quantity", "unit_price")
    )
    lines = recent.repartition(tasks, "order_id").join(sold.repartition(tasks, "order_id"), "order_id", "inner")
    cell = ["region_name", "category_name", "order_year", "order_quarter"]
    price = F.col("unit_price")
    sums = ["total_orders", "total_units_sold", "total_sales", "_price_sum", "_price_n", "shipped_orders", "cancelled_orders"]
    extremes = [F.max("max_unit_price").alias("max_unit_price"), F.min("min_unit_price").alias("min_unit_price")]
    per_order = lines.groupBy("order_id", *cell).agg(
        F.collect_set("customer_id").alias("_customers"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum(price * F.col("quantity")).alias("total_sales"),
        F.sum(price).alias("_price_sum"),
        F.count(price).alias("_price_n"),
        F.max(price).alias("max_unit_price"),
        F.min(price).alias("min_unit_price"),
        F.count_if(F.col("status") == "Shipped").alias("shipped_orders"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled_orders"),
    ).withColumn("total_orders", F.lit(1).cast("bigint"))
    # An order whose versions name several customers counts for each of them, but its sums only once.
    per_customer = (
        per_order.select("*", F.posexplode("_customers").alias("_place", "customer_id"))
        .select(*cell, "customer_id", *[F.when(F.col("_place") == 0, F.col(c)).alias(c) for c in sums], "max_unit_price", "min_unit_price")
        .repartition(tasks, *cell, "customer_id")
        .groupBy(*cell, "customer_id")
        .agg(*[F.sum(c).alias(c) for c in sums], *extremes)
    )
    grouped = per_customer.groupBy(*cell).agg(*[F.sum(c).alias(c) for c in sums], *extremes, F.count(F.lit(1)).alias("unique_customers"))
    return (
        grouped.where(F.col("total_sales") > F.lit(min_sales))
        .select(
            "region_name",
            "category_name",
            "order_year",
            "order_quarter",
            "total_orders",
            "total_units_sold",
            F.col("total_sales").cast("decimal(38,2)").alias("total_sales"),
            round_ratio(F.col("_price_sum").cast("decimal(28,2)"), F.col("_price_n"), 1, 6).cast("decimal(22,6)").alias("avg_unit_price"),
            "max_unit_price",
            "min_unit_price",
            "unique_customers",
            "shipped_orders",
            "cancelled_orders",
        )
        .orderBy(*regional_sales_order())
    )


def regional_sales_order() -> list:
    """Region and category ascending (NULL last), then year and quarter descending."""
    return [
        sort_nulls_high("region_name"),
        sort_nulls_high("category_name"),
        F.col("order_year").desc(),
        F.col("order_quarter").desc(),
    ]


def _sales_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "items": load_table(spark, tables_dir, "order_items", ["order_id", "product_id", "quantity", "unit_price"]),
        "products": load_table(spark, tables_dir, "products", ["product_id", "category_id"]),
        "codes": load_table(spark, tables_dir, "lookup_codes", CODE_COLUMNS),
        "customers": load_table(spark, tables_dir, "customers", ["customer_id"]),
    }


def regional_category_sales_job(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, name: str = "regional_category_sales"
) -> DataFrame:
    orders = load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS)
    result = regional_category_sales(orders, as_of=as_of, **_sales_inputs(spark, tables_dir))
    return publish(result, name, order_by=regional_sales_order())


def material_category_sales_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf = None,
    name: str = "material_category_sales",
    model: str | None = None,
) -> DataFrame:
    """The same report over the published current-orders model, read by name.

    ``model`` names an already published model table; without it the model is
    published first from ``tables_dir``.
    """
    current = spark.table(model) if model is not None else published_current_orders(spark, tables_dir)
    result = regional_category_sales(current, as_of=as_of, **_sales_inputs(spark, tables_dir))
    return publish(result, name, order_by=regional_sales_order())


def _regional_sales_sql(order_source: str) -> str:
    return f"""
WITH lines AS (
  SELECT r.code_name AS region_name, c.code_name AS category_name, o.order_date, o.order_id,
         cu.customer_id, o.status, oi.quantity, oi.unit_price
  FROM {order_source} o
  JOIN order_items oi ON o.order_id = oi.order_id
  JOIN products p ON oi.product_id = p.product_id
  JOIN (SELECT * FROM lookup_codes WHERE code_kind = 'category') c ON p.category_id = c.code_id
  JOIN (SELECT * FROM lookup_codes WHERE code_kind = 'region') r ON o.region_id = r.code_id
  JOIN customers cu ON o.customer_id = cu.customer_id
  WHERE o.order_date >= CAST(date_trunc('year', CURRENT_DATE) - INTERVAL 2 YEAR AS DATE)
    AND r.code_name IN ('North', 'South', 'East', 'West'))
SELECT region_name, category_name, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
       CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS total_sales,
       CAST({exact_round_ratio_sql('SUM(unit_price)', 'COUNT(unit_price)', 1, 6)} AS DECIMAL(22,6)) AS avg_unit_price,
       MAX(unit_price) AS max_unit_price, MIN(unit_price) AS min_unit_price,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(SUM(CASE WHEN status = 'Shipped' THEN 1 ELSE 0 END) AS BIGINT) AS shipped_orders,
       CAST(SUM(CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_orders
FROM lines
GROUP BY region_name, category_name, year(order_date), quarter(order_date)
HAVING SUM(unit_price * quantity) > 50000
ORDER BY region_name, category_name, order_year DESC, order_quarter DESC
"""


REGIONAL_CATEGORY_SALES_SQL = _regional_sales_sql("customer_orders")
MATERIAL_CATEGORY_SALES_SQL = _regional_sales_sql(CURRENT_ORDERS_SQL)


# --------------------------------------------------------------------------
# Line-fact analyses
# --------------------------------------------------------------------------

def _dated_amounts(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull() & F.col("line_amount").isNotNull())


def sales_rollup_region_category(lines: DataFrame) -> DataFrame:
    """Yearly sales with region-category, region and grand-total subtotals.

    ``level`` counts rolled-up columns (0 detail .. 3 grand total), so a NULL
    name in the data is told apart from a subtotal's NULL.
    """
    rolled = _dated_amounts(lines).rollup(
        "region_name", "category_name", F.year("order_date").alias("order_year")
    ).agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.sum("line_amount").cast("decimal(38,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
    )
    return rolled.select("region_name", "category_name", "order_year", "level", "total_sales", "lines")


SALES_ROLLUP_REGION_CATEGORY_SQL = f"""
SELECT region_name, category_name, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(bit_count(GROUPING(region_name, category_name, year(order_date))) AS INTEGER) AS level,
       CAST(SUM(line_amount) AS DECIMAL(38,2)) AS total_sales, CAST(COUNT(*) AS BIGINT) AS lines
FROM {ORDER_LINES_ENRICHED_SQL} l
WHERE order_date IS NOT NULL AND line_amount IS NOT NULL
GROUP BY ROLLUP (region_name, category_name, year(order_date))
"""


def sales_quarter_pivot(lines: DataFrame) -> DataFrame:
    """Sales per region, category and year with one column per calendar quarter."""
    amounts = _dated_amounts(lines)
    q = F.quarter("order_date")
    quarters = [
        F.sum(F.when(q == i, F.col("line_amount"))).cast("decimal(38,2)").alias(f"q{i}_sales") for i in range(1, 5)
    ]
    return amounts.groupBy("region_name", "category_name", F.year("order_date").alias("order_year")).agg(
        *quarters, F.sum("line_amount").cast("decimal(38,2)").alias("year_sales")
    )


SALES_QUARTER_PIVOT_SQL = f"""
SELECT region_name, category_name, CAST(year(order_date) AS INTEGER) AS order_year,
  {", ".join(f"CAST(SUM(CASE WHEN quarter(order_date) = {i} THEN line_amount END) AS DECIMAL(38,2)) AS q{i}_sales" for i in range(1, 5))},
  CAST(SUM(line_amount) AS DECIMAL(38,2)) AS year_sales
FROM {ORDER_LINES_ENRICHED_SQL} l
WHERE order_date IS NOT NULL AND line_amount IS NOT NULL
GROUP BY 1, 2, 3
"""


def category_yoy_growth(lines: DataFrame) -> DataFrame:
    """Sales per category and year against the previous calendar year."""
    yearly = _dated_amounts(lines).groupBy("category_name", F.year("order_date").alias("order_year")).agg(
        F.sum("line_amount").cast("decimal(38,2)").alias("sales")
    )
    by_year = Window.partitionBy("category_name").orderBy("order_year")
    prev_year = F.lag("order_year").over(by_year)
    prev_sales = F.when(prev_year == F.col("order_year") - 1, F.lag("sales").over(by_year))
    with_prev = yearly.withColumn("previous_sales", prev_sales)
    growth = rounded_percent(F.col("sales") - F.col("previous_sales"), F.col("previous_sales"))
    return with_prev.select("category_name", "order_year", "sales", "previous_sales", growth.alias("growth_percent"))


CATEGORY_YOY_GROWTH_SQL = f"""
WITH y AS (
  SELECT category_name, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(SUM(line_amount) AS DECIMAL(38,2)) AS sales
  FROM {ORDER_LINES_ENRICHED_SQL} l
  WHERE order_date IS NOT NULL AND line_amount IS NOT NULL GROUP BY 1, 2)
SELECT a.category_name, a.order_year, a.sales, b.sales AS previous_sales,
       {exact_percent_sql('a.sales - b.sales', 'b.sales')} AS growth_percent
FROM y a LEFT JOIN y b
  ON a.category_name IS NOT DISTINCT FROM b.category_name AND b.order_year = a.order_year - 1
"""


def monthly_sales_moving_average(lines: DataFrame) -> DataFrame:
    """Monthly sales per region, gap months filled with 0, with a 3-month moving average."""
    monthly = _dated_amounts(lines).groupBy("region_name", month_start(F.col("order_date")).alias("month")).agg(
        F.sum("line_amount").alias("_sales")
    )
    spans = monthly.groupBy(F.col("region_name").alias("_region")).agg(
        F.min("month").alias("_first"), F.max("month").alias("_last")
    )
    calendar = spans.select(
        "_region", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month")
    )
    on = [F.col("_region").eqNullSafe(F.col("region_name")), F.col("_month") == F.col("month")]
    filled = calendar.join(monthly, on, "left").select(
        F.col("_region").alias("region_name"),
        F.col("_month").alias("month"),
        F.coalesce(F.col("_sales"), F.lit(0)).cast("decimal(38,2)").alias("sales"),
    )
    trailing = Window.partitionBy("region_name").orderBy("month").rowsBetween(-2, 0)
    moving = round_ratio(F.sum("sales").over(trailing), F.lit(3), 1, 2)
    return filled.select("region_name", "month", "sales", moving.alias("moving_avg_3m"))


MONTHLY_SALES_MOVING_AVERAGE_SQL = f"""
WITH m AS (
  SELECT region_name, CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(line_amount) AS sales
  FROM {ORDER_LINES_ENRICHED_SQL} l
  WHERE order_date IS NOT NULL AND line_amount IS NOT NULL GROUP BY 1, 2),
span AS (SELECT region_name, min(month) AS f, max(month) AS t FROM m GROUP BY 1),
cal AS (SELECT region_name, CAST(unnest(generate_series(f, t, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
filled AS (
  SELECT cal.region_name, cal.month, CAST(coalesce(m.sales, 0) AS DECIMAL(38,2)) AS sales
  FROM cal LEFT JOIN m ON cal.region_name IS NOT DISTINCT FROM m.region_name AND cal.month = m.month)
SELECT region_name, month, sales,
       {exact_round_ratio_sql('SUM(sales) OVER (PARTITION BY region_name ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', '3', 1, 2)} AS moving_avg_3m
FROM filled
"""


def region_share_of_sales(lines: DataFrame) -> DataFrame:
    """Each region's share of the year's sales (regions per year are few, so the
    per-year total is a window over that year's region rows)."""
    yearly = _dated_amounts(lines).groupBy(F.year("order_date").alias("order_year"), "region_name").agg(
        F.sum("line_amount").cast("decimal(38,2)").alias("sales")
    )
    total = F.sum("sales").over(Window.partitionBy("order_year"))
    return yearly.select("order_year", "region_name", "sales", rounded_percent(F.col("sales"), total).alias("share_percent"))


REGION_SHARE_OF_SALES_SQL = f"""
WITH y AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, region_name,
         CAST(SUM(line_amount) AS DECIMAL(38,2)) AS sales
  FROM {ORDER_LINES_ENRICHED_SQL} l
  WHERE order_date IS NOT NULL AND line_amount IS NOT NULL GROUP BY 1, 2)
SELECT order_year, region_name, sales,
       {exact_percent_sql('sales', 'SUM(sales) OVER (PARTITION BY order_year)')} AS share_percent
FROM y
"""


def top_products_per_category(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k products with most units sold within each category (ties by product_id)."""
    per_product = (
        lines.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("category_name", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"), F.sum("line_amount").cast("decimal(38,2)").alias("sales"))
    )
    top = top_k_per_group(
        per_product, ["category_name"], [F.col("units_sold").desc(), F.col("product_id").asc()], k, "rank_in_category"
    )
    names = products.select("product_id", "product_name")
    return top.join(names, "product_id", "left").select(
        "category_name", F.col("rank_in_category").cast("int"), "product_id", "product_name", "units_sold", "sales"
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH p AS (
  SELECT category_name, product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold,
         CAST(SUM(line_amount) AS DECIMAL(38,2)) AS sales
  FROM {ORDER_LINES_ENRICHED_SQL} l
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_name ORDER BY units_sold DESC, product_id) AS INTEGER) AS rank_in_category FROM p)
SELECT r.category_name, r.rank_in_category, r.product_id, pr.product_name, r.units_sold, r.sales
FROM r LEFT JOIN products pr ON r.product_id = pr.product_id WHERE rank_in_category <= 5
"""


def top_customers_per_region(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest sales in each region (ties by customer_id)."""
    per_customer = (
        _dated_amounts(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("region_name", "customer_id")
        .agg(F.sum("line_amount").cast("decimal(38,2)").alias("sales"), F.count_distinct("order_id").alias("orders"))
    )
    top = top_k_per_group(
        per_customer, ["region_name"], [F.col("sales").desc(), F.col("customer_id").asc()], k, "rank_in_region"
    )
    return top.select("region_name", F.col("rank_in_region").cast("int"), "customer_id", "sales", "orders")


TOP_CUSTOMERS_PER_REGION_SQL = f"""
WITH c AS (
  SELECT region_name, customer_id, CAST(SUM(line_amount) AS DECIMAL(38,2)) AS sales,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
  FROM {ORDER_LINES_ENRICHED_SQL} l
  WHERE order_date IS NOT NULL AND line_amount IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region_name ORDER BY sales DESC, customer_id) AS INTEGER) AS rank_in_region FROM c)
SELECT region_name, rank_in_region, customer_id, sales, orders FROM r WHERE rank_in_region <= 10
"""


def _group_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median per group as a DOUBLE (mean of the two middle values when even).

    Values are first reduced to (group, value, count), so a group with a huge
    number of rows is sorted over its distinct values only.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(group).orderBy(value)
    cum = hist.withColumn("_upto", F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(group))
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    picked = cum.groupBy(group).agg(
        F.min(F.when(F.col("_upto") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_upto") >= hi, F.col(value))).alias("_hi"),
    )
    return picked.select(group, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias("median_price"))


def category_price_statistics(lines: DataFrame) -> DataFrame:
    """Count, mean, population standard deviation, median and extremes of unit prices per category."""
    priced = lines.where(F.col("unit_price").isNotNull()).select("category_name", "unit_price")
    as_double = F.col("unit_price").cast("double")
    stats = priced.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("priced_lines"),
        F.avg(as_double).alias("mean_price"),
        F.stddev_pop(as_double).alias("stddev_price"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    medians = _group_medians(priced, "category_name", "unit_price")
    joined = stats.join(medians, stats.category_name.eqNullSafe(medians.category_name), "inner")
    return joined.select(
        stats.category_name, "priced_lines", "mean_price", "stddev_price", "median_price", "min_price", "max_price"
    )


CATEGORY_PRICE_STATISTICS_SQL = f"""
SELECT category_name, CAST(COUNT(*) AS BIGINT) AS priced_lines,
       AVG(CAST(unit_price AS DOUBLE)) AS mean_price, STDDEV_POP(CAST(unit_price AS DOUBLE)) AS stddev_price,
       MEDIAN(CAST(unit_price AS DOUBLE)) AS median_price, MIN(unit_price) AS min_price, MAX(unit_price) AS max_price
FROM {ORDER_LINES_ENRICHED_SQL} l
WHERE unit_price IS NOT NULL GROUP BY 1
"""


def approx_price_quantiles_by_category(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile unit price per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, combined
    map-side; each result is a price from the data with rank error at most
    1/accuracy of the group's rows.
    """
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.where(F.col("unit_price").isNotNull())
        .groupBy("category_name")
        .agg(q.alias("_q"))
        .select(
            "category_name",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


def sampled_sales_estimate(lines: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Estimated sales per region from a Bernoulli sample of lines, scaled by 1/fraction."""
    return sales_from_sample(lines.sample(withReplacement=False, fraction=fraction, seed=seed), fraction)


def sales_from_sample(sample: DataFrame, fraction: float) -> DataFrame:
    """Sales per region estimated from lines that were sampled at ``fraction``."""
    return sample.groupBy("region_name").agg(
        (F.coalesce(F.sum(F.col("line_amount").cast("double")), F.lit(0.0)) / F.lit(fraction)).alias("est_sales"),
        F.count(F.lit(1)).alias("sample_lines"),
    )


# --------------------------------------------------------------------------
# Order-header analyses
# --------------------------------------------------------------------------

def approx_distinct_customers_by_region_day(orders: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per region and order day.

    The sketches of small groups stay small; with 2**14 registers the error is about 0.8 %.
    """
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("region_id", "order_date")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)), F.lit(0)).cast("bigint").alias("est_customers"))
    )


def heavy_hitter_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all lines with a known product.

    Line counts per product are exact (partial counts per product are combined
    map-side, so a product holding a tenth of all lines costs one row per map
    task), so the estimate carries no error.  The total is a scalar subquery
    evaluated inside the plan, not a driver-side action.
    """
    known = items.where(F.col("product_id").isNotNull()).select("product_id")
    total = known.select(F.count(F.lit(1))).scalar()
    counts = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") > F.lit(share) * total).select(
        "product_id", "est_lines", (F.col("est_lines") / total).cast("double").alias("est_share")
    )


HEAVY_HITTER_PRODUCTS_SQL = """
WITH k AS (SELECT product_id FROM order_items WHERE product_id IS NOT NULL),
c AS (SELECT product_id, CAST(COUNT(*) AS BIGINT) AS est_lines FROM k GROUP BY 1)
SELECT product_id, est_lines, est_lines / (SELECT COUNT(*) FROM k) AS est_share
FROM c WHERE est_lines > 0.01 * (SELECT COUNT(*) FROM k)
"""


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders per current status (as stored), share of all orders, and how many were versioned."""
    current = current_orders_model(orders).select("order_id", "status")
    versions = orders.select(*ORDER_COLUMNS).distinct().groupBy("order_id").agg(
        (F.count(F.lit(1)) > 1).alias("_versioned")
    )
    per_status = current.join(versions, "order_id", "left").groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_versioned")).alias("versioned_orders")
    )
    total = F.sum("orders").over(Window.partitionBy())
    return per_status.select("status", "orders", rounded_percent(F.col("orders"), total).alias("percent"), "versioned_orders")


ORDER_STATUS_BREAKDOWN_SQL = f"""
WITH cur AS {CURRENT_ORDERS_SQL},
v AS (SELECT order_id, COUNT(*) > 1 AS versioned FROM (SELECT DISTINCT * FROM customer_orders) GROUP BY order_id),
s AS (SELECT status, CAST(COUNT(*) AS BIGINT) AS orders,
             CAST(SUM(CASE WHEN v.versioned THEN 1 ELSE 0 END) AS BIGINT) AS versioned_orders
      FROM cur LEFT JOIN v USING (order_id) GROUP BY status)
SELECT status, orders, {exact_percent_sql('orders', 'SUM(orders) OVER ()')} AS percent, versioned_orders FROM s
"""


FUNNEL_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled", "Returned")


def order_fulfilment_funnel(orders: DataFrame) -> DataFrame:
    """Per month of each order's current order date: orders, and how many were
    ever recorded with each status (exact values) in any of their versions.

    One aggregation per order_id gives both the current version (struct max)
    and the status flags, combined map-side; the months are then counted.
    """
    per_order = orders.select(*ORDER_COLUMNS).groupBy("order_id").agg(
        F.max(F.struct("updated_at", "status", "region_id", "customer_id", "order_date")).alias("_cur"),
        *[F.max(F.col("status") == status).alias(f"_{status.lower()}") for status in FUNNEL_STATUSES],
    )
    dated = per_order.where(F.col("_cur.order_date").isNotNull())
    return dated.groupBy(month_start(F.col("_cur.order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.col(f"_{status.lower()}")).alias(f"ever_{status.lower()}") for status in FUNNEL_STATUSES],
    )


ORDER_FULFILMENT_FUNNEL_SQL = f"""
WITH cur AS {CURRENT_ORDERS_SQL},
f AS (SELECT order_id, {", ".join(f"bool_or(status = '{st}') AS f_{st.lower()}" for st in FUNNEL_STATUSES)}
      FROM customer_orders GROUP BY 1)
SELECT CAST(date_trunc('month', cur.order_date) AS DATE) AS order_month, CAST(COUNT(*) AS BIGINT) AS orders,
       {", ".join(f"CAST(COUNT(*) FILTER (WHERE f_{st.lower()}) AS BIGINT) AS ever_{st.lower()}" for st in FUNNEL_STATUSES)}
FROM cur JOIN f USING (order_id) WHERE cur.order_date IS NOT NULL GROUP BY 1
"""


def order_ship_latency(orders: DataFrame) -> DataFrame:
    """Hours from order-date midnight (UTC) to the first shipped/delivered record,
    per region and order month, for orders whose current status is shipped or delivered."""
    done = F.col("status").isin("Shipped", "Delivered")
    current = current_orders_model(orders).where(done & F.col("order_date").isNotNull())
    first_done = orders.where(done).groupBy("order_id").agg(F.min("updated_at").alias("_first_done"))
    hours = (F.unix_micros("_first_done") - F.unix_date("order_date").cast("bigint") * F.lit(86_400_000_000)) / F.lit(3_600_000_000.0)
    latency = current.join(first_done, "order_id", "inner").select(
        "region_id", month_start(F.col("order_date")).alias("order_month"), hours.alias("_hours")
    )
    return latency.groupBy("region_id", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("_hours").alias("avg_latency_hours"), F.max("_hours").alias("max_latency_hours")
    )


ORDER_SHIP_LATENCY_SQL = f"""
WITH cur AS (SELECT * FROM {CURRENT_ORDERS_SQL} c WHERE status IN ('Shipped', 'Delivered') AND order_date IS NOT NULL),
f AS (SELECT order_id, MIN(updated_at) AS t FROM customer_orders WHERE status IN ('Shipped', 'Delivered') GROUP BY 1)
SELECT region_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(COUNT(*) AS BIGINT) AS orders,
       AVG((epoch_us(t) - CAST(date_diff('day', DATE '1970-01-01', order_date) AS BIGINT) * 86400000000) / 3600000000.0) AS avg_latency_hours,
       MAX((epoch_us(t) - CAST(date_diff('day', DATE '1970-01-01', order_date) AS BIGINT) * 86400000000) / 3600000000.0) AS max_latency_hours
FROM cur JOIN f USING (order_id) GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Jobs over the raw tables
# --------------------------------------------------------------------------

def _lines_job(report):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(enriched_lines(spark, tables_dir))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"Run ``{report.__name__}`` over the line fact of the tables in ``tables_dir``."
    return job


sales_rollup_region_category_job = _lines_job(sales_rollup_region_category)
sales_quarter_pivot_job = _lines_job(sales_quarter_pivot)
category_yoy_growth_job = _lines_job(category_yoy_growth)
monthly_sales_moving_average_job = _lines_job(monthly_sales_moving_average)
region_share_of_sales_job = _lines_job(region_share_of_sales)
top_customers_per_region_job = _lines_job(top_customers_per_region)
category_price_statistics_job = _lines_job(category_price_statistics)
approx_price_quantiles_by_category_job = _lines_job(approx_price_quantiles_by_category)


def top_products_per_category_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    products = load_table(spark, tables_dir, "products", ["product_id", "product_name"])
    return top_products_per_category(enriched_lines(spark, tables_dir), products, k)


def sampled_sales_estimate_job(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    # Lines are sampled before the joins, which leaves the sample's distribution as it is.
    return sales_from_sample(enriched_lines(spark, tables_dir, fraction, seed), fraction)


def approx_distinct_customers_by_region_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = load_table(spark, tables_dir, "customer_orders", ["customer_id", "region_id", "order_date"])
    return approx_distinct_customers_by_region_day(orders)


def heavy_hitter_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_products(load_table(spark, tables_dir, "order_items", ["product_id"]))


def order_status_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_breakdown(load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS))


def order_fulfilment_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_fulfilment_funnel(load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS))


def order_ship_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ship_latency(load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS))
