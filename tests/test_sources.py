"""Reading raw tables by declared schema, and the quarantine tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bizmarts.plans import quality as Q
from bizmarts.plans import sales as S
from bizmarts.sources import SchemaMismatchError, load_table
from table_data import sf_dir


def _folder_with(spark, name, df):
    folder = tempfile.mkdtemp(prefix="tables-")
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_missing_column_fails_naming_table_and_column(spark):
    folder = _folder_with(spark, "customer_orders", load_table(spark, sf_dir(), "customer_orders").drop("region_id"))
    with pytest.raises(SchemaMismatchError, match="customer_orders.*region_id"):
        S.regional_category_sales_job(spark, folder)


def test_mistyped_column_fails(spark):
    df = load_table(spark, sf_dir(), "order_items").withColumn("quantity", F.col("quantity").cast("string"))
    folder = _folder_with(spark, "order_items", df)
    with pytest.raises(SchemaMismatchError, match="order_items.*quantity.*string"):
        load_table(spark, folder, "order_items")


def test_extra_columns_are_ignored(spark):
    df = load_table(spark, sf_dir(), "suppliers").withColumn("note", F.lit("x"))
    folder = _folder_with(spark, "suppliers", df)
    assert load_table(spark, folder, "suppliers").columns == ["supplier_id", "supplier_name", "country"]


def test_quarantine_tables_split_the_input(spark):
    out = Q.quarantine_order_lines_job(spark, sf_dir(), "lines_ok_test", "lines_bad_test")
    items = load_table(spark, sf_dir(), "order_items")
    accepted = spark.table("lines_ok_test")
    rejected = spark.table("lines_bad_test")
    assert accepted.count() + rejected.count() == items.count()
    both = accepted.unionByName(rejected.drop("reject_reason"))
    assert both.exceptAll(items).count() == 0 and items.exceptAll(both).count() == 0
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
    assert out.count() == items.count()
