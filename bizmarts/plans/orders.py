"""Order-header models: the current version of each order, and the wide line fact.

``customer_orders`` holds one row per recorded version of an order.  The current
version is the greatest ``updated_at``; ties go to the greatest status, then
region_id, customer_id and order_date, NULL comparing smallest.  It is computed
with a struct ``max`` per order_id, which Spark aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.operators.joins import hashed
from bizmarts.operators.latest import latest_row_per_key
from bizmarts.plans import lookups
from bizmarts.sources import load_table, publish, require_columns

ORDER_COLUMNS = ["order_id", "customer_id", "region_id", "order_date", "status", "updated_at"]
ITEM_COLUMNS = ["order_id", "line_number", "product_id", "quantity", "unit_price"]
CURRENT_ORDERS_TABLE = "current_orders"


def current_orders_model(orders: DataFrame) -> DataFrame:
    """One row per order_id: its latest recorded version, values unchanged."""
    require_columns(orders, "customer_orders", ORDER_COLUMNS)
    return latest_row_per_key(
        orders.select(*ORDER_COLUMNS),
        keys=["order_id"],
        order_by=["updated_at", "status", "region_id", "customer_id", "order_date"],
    )


def order_lines_enriched(
    items: DataFrame, current_orders: DataFrame, products: DataFrame, codes: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Every line of a current order with its header, region, category and line amount.

    Lines whose order has no header drop; a missing region, product or category
    gives NULL and keeps the line.

    At least ``tasks`` tasks share each join, if given, and the lines come dealt out by
    product, so that a report can sum them up per product where they are.
    """
    require_columns(items, "order_items", ITEM_COLUMNS)
    headers = current_orders.select("order_id", "customer_id", "region_id", "order_date", "status")
    product_category = products.select("product_id", "category_id").join(
        lookups.categories(codes), "category_id", "left"
    )
    lines = items.select(*ITEM_COLUMNS)
    if tasks is not None:
        lines = lines.repartition(tasks, "order_id")
        product_category = product_category.repartition(tasks, "product_id")
    return (
        lines
        .join(headers, "order_id", "inner")
        .join(lookups.regions(codes), "region_id", "left")
        .join(hashed(product_category), "product_id", "left")
        .select(
            "order_id",
            "line_number",
            "product_id",
            "quantity",
            "unit_price",
            (F.col("unit_price") * F.col("quantity")).alias("line_amount"),
            "customer_id",
            "region_id",
            "region_name",
            "order_date",
            "status",
            "category_id",
            "category_name",
        )
    )


def current_orders_model_job(
    spark: SparkSession, tables_dir: str, name: str = CURRENT_ORDERS_TABLE, how: str = "table"
) -> DataFrame:
    """Compute and publish the current-orders model under ``name``; return it read by name."""
    orders = load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS)
    return publish(current_orders_model(orders), name, how=how)


def published_current_orders(spark: SparkSession, tables_dir: str, name: str = CURRENT_ORDERS_TABLE) -> DataFrame:
    """Publish the current-orders model for ``tables_dir`` and read it back by name."""
    current_orders_model_job(spark, tables_dir, name)
    return spark.table(name)


def enriched_lines(
    spark: SparkSession, tables_dir: str, fraction: float | None = None, seed: int | None = None, tasks: int | None = None
) -> DataFrame:
    """The line fact for the raw tables in ``tables_dir``, or for a random ``fraction`` of its lines."""
    items = load_table(spark, tables_dir, "order_items", ITEM_COLUMNS)
    if fraction is not None:
        items = items.sample(withReplacement=False, fraction=fraction, seed=seed)
    orders = load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS)
    return order_lines_enriched(
        items,
        current_orders_model(orders),
        load_table(spark, tables_dir, "products", ["product_id", "category_id"]),
        load_table(spark, tables_dir, "lookup_codes", ["code_id", "code_kind", "code_name", "location"]),
        tasks,
    )


def order_lines_enriched_job(
    spark: SparkSession, tables_dir: str, name: str = "order_lines_enriched", how: str = "table"
) -> DataFrame:
    return publish(enriched_lines(spark, tables_dir), name, how=how)
