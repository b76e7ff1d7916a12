from pyspark.sql import functions as F

from bizmarts.plans import customers as C
from compare import assert_same_rows
from table_data import sf_dir


def test_lifetime_value_matches_sql(spark, duck):
    df = C.customer_lifetime_value_job(spark, sf_dir())
    assert df.columns == ["customer_id", "first_name", "last_name", "total_orders", "lifetime_value", "last_order_date"]
    assert_same_rows(df, duck, C.CUSTOMER_LIFETIME_VALUE_SQL, ordered=True)


def test_lifetime_value_counts_lines_and_orders_without_lines(spark):
    customers = spark.createDataFrame([(1, "A", "a"), (2, "B", "b")], "customer_id bigint, first_name string, last_name string")
    orders = spark.createDataFrame(
        [(10, 2, "2024-01-01"), (11, 2, "2024-02-01")], "order_id bigint, customer_id bigint, order_date string"
    ).withColumn("order_date", F.to_date("order_date"))
    items = spark.createDataFrame(
        [(10, 2, "5.00"), (10, 2, "5.00"), (10, 2, "5.00")], "order_id bigint, quantity int, unit_price string"
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(18,2)"))
    rows = C.customer_lifetime_value(customers, orders, items, limit=None).collect()
    # NULL value sorts as the largest, so the customer without orders comes first.
    assert [r.customer_id for r in rows] == [1, 2]
    assert (rows[0].total_orders, rows[0].lifetime_value, rows[0].last_order_date) == (0, None, None)
    assert rows[1].total_orders == 4 and str(rows[1].lifetime_value) == "30.00"
    low = C.customer_lifetime_value(customers, orders, items, limit=1, nulls_high=False).collect()
    assert low[0].customer_id == 2
