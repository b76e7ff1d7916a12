"""Inventory and supplier reports: restock status, supplier exposure and sales,
product return rates, ABC classes and products that never sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.functions import classify_restock, rounded_percent, utc_date
from bizmarts.functions.sql_text import CURRENT_ORDERS_SQL, ORDER_LINES_ENRICHED_SQL, exact_percent_sql
from bizmarts.operators.joins import hashed
from bizmarts.operators.ranking import sort_nulls_high, sort_nulls_low
from bizmarts.operators.running import totals_before
from bizmarts.plans.orders import ORDER_COLUMNS, current_orders_model, enriched_lines
from bizmarts.sources import load_table, publish, require_columns

PRODUCT_COLUMNS = ["product_id", "product_name", "stock_quantity", "reorder_level", "supplier_id", "active"]


def _active_supplied(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Active products (``active`` true; false and NULL dropped) with their supplier row."""
    return (
        products.select(*PRODUCT_COLUMNS)
        .where(F.col("active"))
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner")
    )


def inventory_restock_status(products: DataFrame, suppliers: DataFrame, nulls_high: bool = True) -> DataFrame:
    """Active products with their supplier, flagged 'Restock Needed' when stock < reorder level.

    Equal stock and level, or a NULL on either side, is 'Sufficient Stock'.
    Sorted by label, then stock (NULL largest by default), then product_id.
    """
    require_columns(products, "products", PRODUCT_COLUMNS)
    require_columns(suppliers, "suppliers", ["supplier_id", "supplier_name"])
    return (
        _active_supplied(products, suppliers)
        .select(
            "product_id",
            "product_name",
            "stock_quantity",
            "reorder_level",
            "supplier_name",
            classify_restock(F.col("stock_quantity"), F.col("reorder_level")).alias("restock_status"),
        )
        .orderBy(*restock_order(nulls_high))
    )


def restock_order(nulls_high: bool = True) -> list:
    """Label ascending, then stock (NULL largest by default), then product_id."""
    by_stock = sort_nulls_high if nulls_high else sort_nulls_low
    return [F.col("restock_status").asc(), by_stock("stock_quantity"), F.col("product_id").asc()]


INVENTORY_RESTOCK_STATUS_SQL = """
SELECT p.product_id, p.product_name, p.stock_quantity, p.reorder_level, s.supplier_name,
       CASE WHEN p.stock_quantity < p.reorder_level THEN 'Restock Needed' ELSE 'Sufficient Stock' END AS restock_status
FROM products p JOIN suppliers s ON p.supplier_id = s.supplier_id
WHERE p.active = TRUE
ORDER BY restock_status, p.stock_quantity NULLS LAST, p.product_id
"""


def supplier_restock_exposure(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: active products, how many need restocking, and that share."""
    needed = F.col("stock_quantity") < F.col("reorder_level")
    per_supplier = _active_supplied(products, suppliers).groupBy("supplier_id", "supplier_name").agg(
        F.count(F.lit(1)).alias("active_products"), F.count_if(needed).alias("restock_needed")
    )
    return per_supplier.select(
        "supplier_id",
        "supplier_name",
        "active_products",
        "restock_needed",
        rounded_percent(F.col("restock_needed"), F.col("active_products")).alias("restock_percent"),
    )


SUPPLIER_RESTOCK_EXPOSURE_SQL = f"""
WITH a AS (SELECT s.supplier_id, s.supplier_name, CAST(COUNT(*) AS BIGINT) AS active_products,
                  CAST(COUNT(*) FILTER (WHERE p.stock_quantity < p.reorder_level) AS BIGINT) AS restock_needed
           FROM products p JOIN suppliers s ON p.supplier_id = s.supplier_id WHERE p.active GROUP BY 1, 2)
SELECT *, {exact_percent_sql('restock_needed', 'active_products')} AS restock_percent FROM a
"""


def supplier_sales_summary(lines: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sales, units, distinct products and orders per supplier over current-order lines.

    Lines meet their supplier unsummed: an order seldom holds a product twice, so
    sums per product and order would take as much memory as the lines.
    """
    supplied = products.select("product_id", "supplier_id").join(
        suppliers.select("supplier_id", "supplier_name"), "supplier_id", "inner"
    )
    return (
        lines.join(hashed(supplied), "product_id", "inner")
        .groupBy("supplier_id", "supplier_name")
        .agg(
            F.sum("line_amount").cast("decimal(38,2)").alias("sales"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct("product_id").alias("products_sold"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


SUPPLIER_SALES_SUMMARY_SQL = f"""
SELECT s.supplier_id, s.supplier_name, CAST(SUM(l.line_amount) AS DECIMAL(38,2)) AS sales,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(COUNT(DISTINCT l.product_id) AS BIGINT) AS products_sold,
       CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders
FROM {ORDER_LINES_ENRICHED_SQL} l
JOIN products p ON l.product_id = p.product_id
JOIN suppliers s ON p.supplier_id = s.supplier_id
GROUP BY 1, 2
"""


def product_return_rates(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold (positive quantities) and returned (negative ones) per product, with the return rate."""
    q = F.col("quantity")
    per_product = (
        items.where(F.col("product_id").isNotNull() & q.isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
            F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("units_returned"),
        )
    )
    return per_product.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "product_id",
        "product_name",
        "units_sold",
        "units_returned",
        rounded_percent(F.col("units_returned"), F.col("units_sold")).alias("return_percent"),
    )


PRODUCT_RETURN_RATES_SQL = f"""
WITH a AS (SELECT product_id, CAST(coalesce(SUM(CASE WHEN quantity > 0 THEN quantity END), 0) AS BIGINT) AS units_sold,
                  CAST(coalesce(SUM(CASE WHEN quantity < 0 THEN -quantity END), 0) AS BIGINT) AS units_returned
           FROM order_items WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1)
SELECT a.product_id, p.product_name, units_sold, units_returned,
       {exact_percent_sql('units_returned', 'units_sold')} AS return_percent
FROM a LEFT JOIN products p ON a.product_id = p.product_id
"""


def products_never_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    """Products on no order line at all (an anti join against the distinct product ids of lines)."""
    return products.select("product_id", "product_name", "category_id", "active").join(
        items.select("product_id").distinct(), "product_id", "left_anti"
    )


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, product_name, category_id, active FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
"""


def supplier_lead_time(orders: DataFrame, items: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Days from order date to the first shipped or delivered record, per supplier.

    Orders count when their current version is 'Shipped' or 'Delivered' and
    dated; the lead time is the UTC day of their earliest 'Shipped' or
    'Delivered' version minus the order date.  An order counts once per
    supplier whose products are on its lines.  Lead times are computed per
    order before the supplier join, so a supplier of many orders aggregates
    one row per order.
    """
    done = F.col("status").isin("Shipped", "Delivered")
    current = current_orders_model(orders).where(done & F.col("order_date").isNotNull()).select("order_id", "order_date")
    first_done = orders.where(done).groupBy("order_id").agg(F.min("updated_at").alias("_first_done"))
    leads = current.join(first_done, "order_id").select(
        "order_id", F.datediff(utc_date(F.col("_first_done")), F.col("order_date")).alias("_lead")
    )
    pairs = (
        items.select("order_id", "product_id")
        .join(hashed(products.select("product_id", "supplier_id").where(F.col("supplier_id").isNotNull())), "product_id")
        .select("order_id", "supplier_id")
        .distinct()
    )
    return (
        pairs.join(leads, "order_id")
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("_lead").alias("avg_lead_days"),
            F.max("_lead").cast("int").alias("max_lead_days"),
        )
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .select("supplier_id", "supplier_name", "orders", "avg_lead_days", "max_lead_days")
    )


SUPPLIER_LEAD_TIME_SQL = f"""
WITH cur AS (SELECT * FROM {CURRENT_ORDERS_SQL} c WHERE status IN ('Shipped', 'Delivered') AND order_date IS NOT NULL),
f AS (SELECT order_id, MIN(updated_at) AS t FROM customer_orders WHERE status IN ('Shipped', 'Delivered') GROUP BY 1),
l AS (SELECT order_id, date_diff('day', cur.order_date, CAST(f.t AT TIME ZONE 'UTC' AS DATE)) AS lead FROM cur JOIN f USING (order_id)),
p AS (SELECT DISTINCT i.order_id, pr.supplier_id FROM order_items i JOIN products pr ON pr.product_id = i.product_id
      WHERE pr.supplier_id IS NOT NULL)
SELECT p.supplier_id, s.supplier_name, CAST(COUNT(*) AS BIGINT) AS orders, AVG(l.lead) AS avg_lead_days,
       CAST(MAX(l.lead) AS INTEGER) AS max_lead_days
FROM p JOIN l USING (order_id) JOIN suppliers s ON s.supplier_id = p.supplier_id GROUP BY 1, 2
"""


def inventory_abc_classes(products: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Active products in classes by the sales they bring: A for the first 80 %, B up to 95 %, C for the rest.

    Products are ranked by sales; a product's class depends on the sales of those
    ranked ahead of it.  Sales count every line of a known order, repeated lines
    included, and products that bring nothing are in class C.  Ranks and running
    totals come from ranges of products, so no task sorts the whole catalogue.
    """
    sold = (
        items.select("order_id", "product_id", (F.col("unit_price") * F.col("quantity")).alias("_amount"))
        .join(orders.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("_amount").alias("_sales"))
    )
    active = products.where("active").select("product_id", "product_name").join(sold, "product_id", "left")
    priced = active.select("product_id", "product_name", F.coalesce("_sales", F.lit(0)).cast("decimal(38,2)").alias("sales"))
    ranked = totals_before(
        priced, [F.col("sales").desc(), F.col("product_id").asc()], {"ahead": F.lit(1), "before": F.greatest("sales", F.lit(0).cast("decimal(38,2)"))}
    )
    total = priced.agg(F.sum(F.greatest("sales", F.lit(0).cast("decimal(38,2)"))).alias("_total"))
    # 80 % and 95 % of the total are compared as whole multiples, which is exact.
    abc = (
        F.when(F.col("sales") <= 0, "C")
        .when(F.col("before") * 5 < F.col("_total") * 4, "A")
        .when(F.col("before") * 20 < F.col("_total") * 19, "B")
        .otherwise("C")
    )
    return ranked.crossJoin(F.broadcast(total)).select(
        "product_id", "product_name", "sales", (F.col("ahead") + 1).cast("bigint").alias("sales_rank"), abc.alias("abc_class")
    )


INVENTORY_ABC_CLASSES_SQL = """
WITH s AS (
  SELECT p.product_id, p.product_name, CAST(coalesce(SUM(i.unit_price * i.quantity), 0) AS DECIMAL(38,2)) AS sales
  FROM products p LEFT JOIN (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM customer_orders)) i
    ON i.product_id = p.product_id
  WHERE p.active GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER w AS sales_rank,
             coalesce(SUM(greatest(sales, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             SUM(greatest(sales, 0)) OVER () AS total
      FROM s WINDOW w AS (ORDER BY sales DESC, product_id))
SELECT product_id, product_name, sales, sales_rank,
       CASE WHEN sales <= 0 THEN 'C' WHEN before * 5 < total * 4 THEN 'A' WHEN before * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""


def inventory_restock_status_job(spark: SparkSession, tables_dir: str, name: str = "inventory_restock_status") -> DataFrame:
    products = load_table(spark, tables_dir, "products", PRODUCT_COLUMNS)
    suppliers = load_table(spark, tables_dir, "suppliers", ["supplier_id", "supplier_name"])
    return publish(inventory_restock_status(products, suppliers), name, order_by=restock_order())


def supplier_restock_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = load_table(spark, tables_dir, "products", PRODUCT_COLUMNS)
    suppliers = load_table(spark, tables_dir, "suppliers", ["supplier_id", "supplier_name"])
    return supplier_restock_exposure(products, suppliers)


def supplier_sales_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = load_table(spark, tables_dir, "products", ["product_id", "supplier_id"])
    suppliers = load_table(spark, tables_dir, "suppliers", ["supplier_id", "supplier_name"])
    return supplier_sales_summary(enriched_lines(spark, tables_dir), products, suppliers)


def product_return_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = load_table(spark, tables_dir, "order_items", ["product_id", "quantity"])
    return product_return_rates(items, load_table(spark, tables_dir, "products", ["product_id", "product_name"]))


def products_never_sold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = load_table(spark, tables_dir, "products", ["product_id", "product_name", "category_id", "active"])
    return products_never_sold(products, load_table(spark, tables_dir, "order_items", ["product_id"]))


def supplier_lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_lead_time(
        load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS),
        load_table(spark, tables_dir, "order_items", ["order_id", "product_id"]),
        load_table(spark, tables_dir, "products", ["product_id", "supplier_id"]),
        load_table(spark, tables_dir, "suppliers", ["supplier_id", "supplier_name"]),
    )


def inventory_abc_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_abc_classes(
        load_table(spark, tables_dir, "products", ["product_id", "product_name", "active"]),
        load_table(spark, tables_dir, "order_items", ["order_id", "product_id", "quantity", "unit_price"]),
        load_table(spark, tables_dir, "customer_orders", ["order_id"]),
    )
