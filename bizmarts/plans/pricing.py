"""Price reports: lines priced far from their product's usual price, and what
prices, volume and range contributed to a change in sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.functions.sql_text import ORDER_LINES_ENRICHED_SQL
from bizmarts.operators.joins import hashed, tasks_for
from bizmarts.operators.running import totals_before
from bizmarts.plans.orders import ITEM_COLUMNS, enriched_lines
from bizmarts.sources import load_table


# --------------------------------------------------------------------------
# Mispriced lines
# --------------------------------------------------------------------------

def usual_prices(items: DataFrame) -> DataFrame:
    """The exact median price of each product's lines: ``product_id``, ``usual_price``.

    Equal prices of a product are counted first, and the counts are summed up
    over ranges of prices.  A product with many lines therefore spreads over
    several tasks, also if no two of its prices are equal.
    """
    prices = items.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()).groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    placed = totals_before(prices, [F.col("unit_price").asc()], {"_before": F.col("_n")}, keys=["product_id"])
    lines = prices.groupBy("product_id").agg(F.sum("_n").alias("_lines"))

    def price_at(place: Column) -> Column:
        return F.max(F.when((F.col("_before") <= place) & (place < F.col("_before") + F.col("_n")), F.col("unit_price")))

    middle = placed.join(lines, "product_id").groupBy("product_id").agg(
        price_at(F.floor((F.col("_lines") - 1) / 2)).alias("_low"), price_at(F.floor(F.col("_lines") / 2)).alias("_high")
    )
    return middle.select("product_id", ((F.col("_low") + F.col("_high")) * F.lit(0.5).cast("decimal(2,1)")).cast("decimal(20,3)").alias("usual_price"))


def mispriced_order_lines(items: DataFrame, factor: int = 10) -> DataFrame:
    """Order lines priced more than ``factor`` times above or below their product's usual price.

    ``distortion`` is what the line's sales gain or lose by its price.  Products
    whose usual price is zero or less are left out: no price is far from it.
    """
    usual = usual_prices(items).where(F.col("usual_price") > 0)
    price, normal, times = F.col("unit_price"), F.col("usual_price"), F.lit(factor)
    return (
        items.select(*ITEM_COLUMNS)
        .join(hashed(usual), "product_id")
        .where((price > normal * times) | (price * times < normal))
        .select(*ITEM_COLUMNS, "usual_price", ((price - normal) * F.col("quantity")).cast("decimal(38,3)").alias("distortion"))
    )


MISPRICED_ORDER_LINES_SQL = """
WITH r AS (SELECT product_id, unit_price, row_number() OVER (PARTITION BY product_id ORDER BY unit_price) AS place,
                  count(*) OVER (PARTITION BY product_id) AS n
           FROM order_items WHERE product_id IS NOT NULL AND unit_price IS NOT NULL),
u AS (SELECT product_id, CAST(SUM(CAST(unit_price AS DECIMAL(30,3)) * (CASE WHEN n % 2 = 1 THEN 2 ELSE 1 END)) * CAST(0.5 AS DECIMAL(2,1)) AS DECIMAL(20,3)) AS usual_price
      FROM r WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1)
SELECT i.order_id, i.line_number, i.product_id, i.quantity, i.unit_price, u.usual_price,
       CAST((i.unit_price - u.usual_price) * i.quantity AS DECIMAL(38,3)) AS distortion
FROM order_items i JOIN u USING (product_id)
WHERE u.usual_price > 0 AND (i.unit_price > 10 * u.usual_price OR 10 * i.unit_price < u.usual_price)
"""


# --------------------------------------------------------------------------
# Drivers of a change in sales
# --------------------------------------------------------------------------

def sales_change_drivers(lines: DataFrame) -> DataFrame:
    """Each category's change in yearly sales, split into effects of prices, of volume and of its range of products.

    A product sold in both years is compared with itself: its change in price
    counts at the new volume, and its change in volume at the old price.  All
    other products (new, dropped, or without units on balance) make up the
    range effect.  The three effects add up to the change.
    """
    sold = lines.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull() & F.col("line_amount").isNotNull())
    yearly = sold.groupBy("category_name", "product_id", F.year("order_date").alias("sales_year")).agg(
        F.sum("line_amount").alias("sales"), F.sum("quantity").alias("units")
    )
    # Each year's figures are used twice: as this year's, and as those before the next year.
    used = yearly.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
    product = used.groupBy("category_name", "product_id", (F.col("sales_year") + F.col("_later")).alias("sales_year")).agg(
        *[F.max(F.when(F.col("_later") == 0, F.col(c))).alias(c) for c in ("sales", "units")],
        *[F.max(F.when(F.col("_later") == 1, F.col(c))).alias(f"old_{c}") for c in ("sales", "units")],
    )
    comparable = F.coalesce((F.col("units") > 0) & (F.col("old_units") > 0), F.lit(False))
    price, old_price = (F.col(s).cast("double") / F.col(u) for s, u in (("sales", "units"), ("old_sales", "old_units")))
    change = F.coalesce("sales", F.lit(0)) - F.coalesce("old_sales", F.lit(0))

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("double")

    return (
        product.groupBy("category_name", "sales_year")
        .agg(
            F.sum("old_sales").cast("decimal(38,2)").alias("previous_sales"),
            F.sum("sales").cast("decimal(38,2)").alias("sales"),
            total((price - old_price) * F.col("units"), comparable).alias("price_effect"),
            total((F.col("units") - F.col("old_units")) * old_price, comparable).alias("volume_effect"),
            total(change, ~comparable).alias("range_effect"),
        )
        .where(F.col("sales").isNotNull() & F.col("previous_sales").isNotNull())
        .select("category_name", "sales_year", "previous_sales", "sales", "price_effect", "volume_effect", "range_effect")
    )


SALES_CHANGE_DRIVERS_SQL = f"""
WITH y AS (SELECT category_name AS c, product_id AS p, CAST(year(order_date) AS INTEGER) AS y, SUM(line_amount) AS s, SUM(quantity) AS u
           FROM {ORDER_LINES_ENRICHED_SQL} l
           WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND line_amount IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT coalesce(a.c, b.c) AS c, coalesce(a.y, b.y + 1) AS y, a.s, a.u, b.s AS os, b.u AS ou,
             coalesce(a.u > 0 AND b.u > 0, FALSE) AS same
      FROM y a FULL JOIN y b ON a.c IS NOT DISTINCT FROM b.c AND a.p = b.p AND a.y = b.y + 1)
SELECT c AS category_name, y AS sales_year, CAST(SUM(os) AS DECIMAL(38,2)) AS previous_sales, CAST(SUM(s) AS DECIMAL(38,2)) AS sales,
       coalesce(SUM((CAST(s AS DOUBLE) / u - CAST(os AS DOUBLE) / ou) * u) FILTER (WHERE same), 0) AS price_effect,
       coalesce(SUM((u - ou) * (CAST(os AS DOUBLE) / ou)) FILTER (WHERE same), 0) AS volume_effect,
       coalesce(SUM(CAST(coalesce(s, 0) - coalesce(os, 0) AS DOUBLE)) FILTER (WHERE NOT same), 0) AS range_effect
FROM j GROUP BY 1, 2 HAVING SUM(s) IS NOT NULL AND SUM(os) IS NOT NULL
"""


def mispriced_order_lines_job(spark: SparkSession, tables_dir: str, factor: int = 10) -> DataFrame:
    return mispriced_order_lines(load_table(spark, tables_dir, "order_items", ITEM_COLUMNS), factor)


def sales_change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks = tasks_for(load_table(spark, tables_dir, "order_items", ITEM_COLUMNS))
    return sales_change_drivers(enriched_lines(spark, tables_dir, tasks=tasks))
