"""Data-quality jobs over the raw extracts: schema validation, referential
integrity, column profiles, line quarantine and de-duplication, and the orphan
and missing-row lists.

Every check is one aggregation per table (or per reference) so the work is a
scan plus a shuffle of partial aggregates; the per-table results are unioned
into one small DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.operators.joins import hashed
from bizmarts.plans.orders import ITEM_COLUMNS, ORDER_COLUMNS, current_orders_model
from bizmarts.sources import RAW_TABLES, TABLE_SCHEMAS, load_table, write_table

# (from table, from column, to table, to column) for every id that refers to another table.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("employees", "department_id", "lookup_codes", "code_id"),
    ("products", "category_id", "lookup_codes", "code_id"),
    ("customer_orders", "region_id", "lookup_codes", "code_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("salaries", "employee_id", "employees", "employee_id"),
    ("project_assignments", "employee_id", "employees", "employee_id"),
    ("tasks", "assigned_to", "employees", "employee_id"),
    ("project_assignments", "project_id", "projects", "project_id"),
    ("tasks", "project_id", "projects", "project_id"),
    ("expenses", "project_id", "projects", "project_id"),
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "customer_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --------------------------------------------------------------------------
# Line-level checks
# --------------------------------------------------------------------------

def orphan_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order_id has no order header (repeats kept)."""
    return items.select(*ITEM_COLUMNS).join(orders.select("order_id"), "order_id", "left_anti")


ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = i.order_id)
"""


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with no line at all, with their latest version's date and status."""
    return (
        current_orders_model(orders)
        .join(items.select("order_id"), "order_id", "left_anti")
        .select("order_id", "order_date", "status")
    )


ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, order_date, status FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
         region_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
  FROM customer_orders) o
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""


def dedupe_order_lines(items: DataFrame) -> DataFrame:
    """Distinct order lines over all five columns (NULL equals NULL); idempotent."""
    return items.select(*ITEM_COLUMNS).distinct()


DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT order_id, line_number, product_id, quantity, unit_price FROM order_items"


def quarantine_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with ``reject_reason``: the first failed check, or NULL if accepted.

    Checks in order: unknown_order, unknown_product (NULL or not in products),
    missing_quantity, missing_price.  Zero and negative quantities are accepted.
    Known ids are distinct key sets, so each line matches at most one row and
    no line is multiplied.
    """
    order_ids = orders.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    product_ids = products.select("product_id").distinct().withColumn("_product_known", F.lit(True))
    checked = items.select(*ITEM_COLUMNS).join(order_ids, "order_id", "left").join(hashed(product_ids), "product_id", "left")
    reason = (
        F.when(F.col("_order_known").isNull(), F.lit("unknown_order"))
        .when(F.col("_product_known").isNull(), F.lit("unknown_product"))
        .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
        .when(F.col("unit_price").isNull(), F.lit("missing_price"))
    )
    return checked.select(*ITEM_COLUMNS, reason.alias("reject_reason"))


QUARANTINE_ORDER_LINES_SQL = """
SELECT i.*, CASE
  WHEN NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = i.order_id) THEN 'unknown_order'
  WHEN i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) THEN 'unknown_product'
  WHEN i.quantity IS NULL THEN 'missing_quantity'
  WHEN i.unit_price IS NULL THEN 'missing_price' END AS reject_reason
FROM order_items i
"""


def write_quarantine(checked: DataFrame, accepted_table: str, quarantined_table: str) -> DataFrame:
    """Write accepted lines and quarantined lines (with reason) to two tables.

    Returns both tables read back as one DataFrame, so later steps read the
    written files instead of recomputing the checks.
    """
    spark = checked.sparkSession
    write_table(checked.where(F.col("reject_reason").isNull()).drop("reject_reason"), accepted_table)
    write_table(checked.where(F.col("reject_reason").isNotNull()), quarantined_table)
    accepted = spark.table(accepted_table).withColumn("reject_reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.table(quarantined_table))


# --------------------------------------------------------------------------
# Table-level checks
# --------------------------------------------------------------------------

def table_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, repeated rows and NULL first column of one table, in one aggregation.

    Rows are grouped on all columns (NULL equal to NULL); the group count gives
    the number of distinct rows, and the groups are combined map-side.
    """
    first = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("_distinct"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_first_column"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        (F.col("row_count") - F.col("_distinct")).alias("repeated_rows"),
        "null_first_column",
    )


def validate_source_tables(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Read each raw table by its declared schema (failing on a missing or
    mistyped column before any row is read) and count rows and repeats."""
    frames = {name: load_table(spark, tables_dir, name) for name in tables}
    return _union([table_counts(df, name) for name, df in frames.items()])


def _table_counts_sql(name: str) -> str:
    cols = ", ".join(TABLE_SCHEMAS[name].fieldNames())
    first = TABLE_SCHEMAS[name].fieldNames()[0]
    return (
        f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
        f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {name})) AS BIGINT) AS repeated_rows, "
        f"CAST(COUNT(*) FILTER (WHERE {first} IS NULL) AS BIGINT) AS null_first_column FROM {name}"
    )


VALIDATE_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(_table_counts_sql(n) for n in RAW_TABLES)


def reference_check(source: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """checked_rows, orphan_rows and orphan_values for one reference.

    Referencing values are first counted per distinct value, so the join to the
    distinct target keys sees one row per value however often it repeats.
    """
    values = source.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = target.select(F.col(target_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    keys = keys.withColumn("_known", F.lit(True))
    orphan = F.col("_known").isNull()
    return values.join(keys, "_v", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    )


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reference in ``REFERENCES``: rows checked, orphan rows and orphan values."""
    frames = []
    for src, col, dst, dst_col in REFERENCES:
        check = reference_check(
            load_table(spark, tables_dir, src, [col]), col, load_table(spark, tables_dir, dst, [dst_col]), dst_col
        )
        frames.append(
            check.select(
                F.lit(f"{src}.{col}").alias("from_column"),
                F.lit(f"{dst}.{dst_col}").alias("to_column"),
                "checked_rows",
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(frames)


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}.{c}' AS from_column, '{d}.{dc}' AS to_column, CAST(COUNT({c}) AS BIGINT) AS checked_rows,
       CAST(COUNT({c}) FILTER (WHERE {c} NOT IN (SELECT {dc} FROM {d} WHERE {dc} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT {c}) FILTER (WHERE {c} NOT IN (SELECT {dc} FROM {d} WHERE {dc} IS NOT NULL)) AS BIGINT) AS orphan_values
FROM {s}"""
    for s, c, d, dc in REFERENCES
)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values for every column of one table.

    One aggregation holds all columns; Spark plans the several exact distinct
    counts with one Expand and two shuffles of partial aggregates.  The wide
    result row is then unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d__{c}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_count"), F.col(f"d__{c}").alias("distinct_count"))
        for c in df.columns
    ]
    return wide.select(F.lit(table_name).alias("table_name"), "row_count", F.explode(F.array(*entries)).alias("_c")).select(
        "table_name", F.col("_c.column_name").alias("column_name"), "row_count", "_c.null_count", "_c.distinct_count"
    )


def data_profile_nulls(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Profile every column of every raw table."""
    return _union([column_profile(load_table(spark, tables_dir, name), name) for name in tables])


DATA_PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {t}"
    for t in RAW_TABLES
    for c in TABLE_SCHEMAS[t].fieldNames()
)


# --------------------------------------------------------------------------
# Jobs over the raw tables
# --------------------------------------------------------------------------

def orphan_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = load_table(spark, tables_dir, "order_items", ITEM_COLUMNS)
    return orphan_order_lines(items, load_table(spark, tables_dir, "customer_orders", ["order_id"]))


def orders_without_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = load_table(spark, tables_dir, "customer_orders", ORDER_COLUMNS)
    return orders_without_lines(orders, load_table(spark, tables_dir, "order_items", ["order_id"]))


def dedupe_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_order_lines(load_table(spark, tables_dir, "order_items", ITEM_COLUMNS))


def quarantine_order_lines_job(
    spark: SparkSession,
    tables_dir: str,
    accepted_table: str = "order_lines_accepted",
    quarantined_table: str = "order_lines_quarantined",
) -> DataFrame:
    checked = quarantine_order_lines(
        load_table(spark, tables_dir, "order_items", ITEM_COLUMNS),
        load_table(spark, tables_dir, "customer_orders", ["order_id"]),
        load_table(spark, tables_dir, "products", ["product_id"]),
    )
    return write_quarantine(checked, accepted_table, quarantined_table)


def validate_source_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_source_tables(spark, tables_dir)


def referential_integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referential_integrity_report(spark, tables_dir)


def data_profile_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_profile_nulls(spark, tables_dir)
