"""The sales star schema: one fact row per order line, and a table each of
customers, products, regions and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.functions.sql_text import CURRENT_ORDERS_SQL
from bizmarts.functions.text import strip_lower
from bizmarts.operators.joins import hashed
from bizmarts.operators.latest import latest_row_per_key
from bizmarts.plans.orders import ITEM_COLUMNS, ORDER_COLUMNS, current_orders_model
from bizmarts.plans.quality import quarantine_order_lines, write_quarantine
from bizmarts.sources import load_table, write_table
from bizmarts.sources.storage import run_name

#: Stands for a customer, region or category that is missing or unknown.
UNKNOWN = -1


def merged_codes(codes: DataFrame, kind: str) -> DataFrame:
    """Codes of one kind with the code that stands for them: ``code_id``, ``member_id``, ``name``.

    Codes whose names are equal but for case and surrounding spaces are one member,
    known by its smallest code; a code without a name is a member of its own.
    """
    named = codes.where(F.col("code_kind") == kind).select("code_id", "code_name", strip_lower(F.col("code_name")).alias("_same"))
    first = named.groupBy("_same").agg(F.min(F.struct("code_id", "code_name")).alias("_first"))
    return named.join(first.where("_same is not null"), "_same", "left").select(
        "code_id", F.coalesce("_first.code_id", "code_id").alias("member_id"), F.trim("_first.code_name").alias("name")
    )


def sales_facts(accepted: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per accepted order line, repeated lines once, with the ids of its customer, region, category and product."""
    headers = current_orders_model(orders).join(customers.select("customer_id", F.col("customer_id").alias("_known")).distinct(), "customer_id", "left")
    regions, categories = (
        F.broadcast(merged_codes(codes, kind).select(F.col("code_id").alias(f"_{kind}"), F.col("member_id").alias(f"{kind}_member"))) for kind in ("region", "category")
    )

    def known(column: str) -> Column:
        return F.coalesce(column, F.lit(UNKNOWN).cast("bigint"))

    placed = headers.join(regions, F.col("region_id") == F.col("_region"), "left").select(
        "order_id", "order_date", "status", known("_known").alias("customer_id"), known("region_member").alias("region_id")
    )
    sorted_products = products.select("product_id", "category_id").join(categories, F.col("category_id") == F.col("_category"), "left")
    return (
        accepted.select(*ITEM_COLUMNS)
        .distinct()
        .join(placed, "order_id")
        .join(hashed(sorted_products.select("product_id", known("category_member").alias("category_id"))), "product_id")
        .select(
            "order_id", "line_number", "order_date", "status", "customer_id", "region_id", "category_id", "product_id", "quantity", "unit_price",
            (F.col("unit_price") * F.col("quantity")).cast("decimal(29,2)").alias("amount"),
        )
    )


def load_star_schema(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, codes: DataFrame, prefix: str
) -> DataFrame:
    """Write the star schema as tables named ``prefix`` and return its fact rows.

    Written are ``<prefix>_facts``, ``_customers``, ``_products``, ``_regions``, ``_categories``, the lines that can't be
    priced or placed with their reason (``_quarantined``), and all others as they came (``_accepted``).  Every id of
    the fact rows has exactly one row in its table; -1 stands for an unknown member.  A rerun replaces all tables.
    """
    spark = items.sparkSession
    write_quarantine(quarantine_order_lines(items, orders, products), f"{prefix}_accepted", f"{prefix}_quarantined")
    products = latest_row_per_key(products, ["product_id"], [])
    for kind, name in (("region", "regions"), ("category", "categories")):
        members = merged_codes(codes, kind).where("code_id = member_id").select(F.col("member_id").alias(f"{kind}_id"), F.col("name").alias(f"{kind}_name"))
        write_table(members.union(spark.sql(f"select {UNKNOWN}L, 'Unknown'")), f"{prefix}_{name}")
    unknown = spark.range(1).select(F.lit(UNKNOWN).cast("bigint").alias("customer_id"))
    write_table(latest_row_per_key(customers, ["customer_id"], []).unionByName(unknown, allowMissingColumns=True), f"{prefix}_customers")
    categories = F.broadcast(merged_codes(codes, "category").select(F.col("code_id").alias("category_id"), "member_id"))
    sorted_products = products.join(categories, "category_id", "left").withColumn("category_id", F.coalesce("member_id", F.lit(UNKNOWN).cast("bigint")))
    write_table(sorted_products.select(*products.columns), f"{prefix}_products")
    write_table(sales_facts(spark.table(f"{prefix}_accepted"), orders, products, customers, codes), f"{prefix}_facts")
    return spark.table(f"{prefix}_facts")


SALES_STAR_SCHEMA_SQL = f"""
WITH m AS (SELECT code_kind, code_id, CASE WHEN code_name IS NULL THEN code_id
                  ELSE MIN(code_id) OVER (PARTITION BY code_kind, lower(trim(code_name))) END AS member FROM lookup_codes),
i AS (SELECT DISTINCT order_id, line_number, product_id, quantity, unit_price FROM order_items
      WHERE quantity IS NOT NULL AND unit_price IS NOT NULL)
SELECT i.order_id, i.line_number, o.order_date, o.status, coalesce(c.customer_id, -1) AS customer_id, coalesce(r.member, -1) AS region_id,
       coalesce(k.member, -1) AS category_id, i.product_id, i.quantity, i.unit_price, CAST(i.unit_price * i.quantity AS DECIMAL(29,2)) AS amount
FROM i JOIN {CURRENT_ORDERS_SQL} o USING (order_id) JOIN products p USING (product_id)
LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON c.customer_id = o.customer_id
LEFT JOIN m r ON r.code_kind = 'region' AND r.code_id = o.region_id
LEFT JOIN m k ON k.code_kind = 'category' AND k.code_id = p.category_id
"""


def sales_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_star_schema(
        load_table(spark, tables_dir, "order_items", ITEM_COLUMNS),
        load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS),
        load_table(spark, tables_dir, "products"),
        load_table(spark, tables_dir, "customers"),
        load_table(spark, tables_dir, "lookup_codes"),
        run_name("sales_star", tables_dir),
    )
