"""Declared schemas of the twelve raw tables the reports receive.

Ids are BIGINT, money is DECIMAL(18,2), timestamps are UTC instants.  Nothing in
these tables is cleaned or checked upstream, so every column is nullable.
"""

from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "lookup_codes": _schema(
        ("code_id", T.LongType()),
        ("code_kind", T.StringType()),
        ("code_name", T.StringType()),
        ("location", T.StringType()),
    ),
    "employees": _schema(
        ("employee_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("department_id", T.LongType()),
        ("manager_id", T.LongType()),
        ("status", T.StringType()),
        ("hire_date", T.DateType()),
    ),
    "salaries": _schema(
        ("employee_id", T.LongType()),
        ("salary", _MONEY),
        ("bonus", _MONEY),
        ("effective_date", T.DateType()),
    ),
    "projects": _schema(
        ("project_id", T.LongType()),
        ("project_name", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("budget", _MONEY),
        ("status", T.StringType()),
    ),
    "project_assignments": _schema(
        ("employee_id", T.LongType()),
        ("project_id", T.LongType()),
        ("role", T.StringType()),
        ("assigned_on", T.DateType()),
    ),
    "tasks": _schema(
        ("task_id", T.LongType()),
        ("project_id", T.LongType()),
        ("assigned_to", T.LongType()),
        ("status", T.StringType()),
        ("title", T.StringType()),
        ("updated_at", T.TimestampType()),
    ),
    "customers": _schema(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("country", T.StringType()),
        ("signup_date", T.DateType()),
    ),
    "customer_orders": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("region_id", T.LongType()),
        ("order_date", T.DateType()),
        ("status", T.StringType()),
        ("updated_at", T.TimestampType()),
    ),
    "order_items": _schema(
        ("order_id", T.LongType()),
        ("line_number", T.IntegerType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", _MONEY),
    ),
    "products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("category_id", T.LongType()),
        ("stock_quantity", T.IntegerType()),
        ("reorder_level", T.IntegerType()),
        ("supplier_id", T.LongType()),
        ("active", T.BooleanType()),
    ),
    "suppliers": _schema(
        ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()),
        ("country", T.StringType()),
    ),
    "expenses": _schema(
        ("expense_id", T.LongType()),
        ("project_id", T.LongType()),
        ("expense_amount", _MONEY),
        ("expense_date", T.DateType()),
        ("category", T.StringType()),
        ("description", T.StringType()),
        ("submitted_at", T.TimestampType()),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)
