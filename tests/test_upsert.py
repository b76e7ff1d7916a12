"""The bucketed merge: partial batches, out-of-order and repeated batches, and
tables carried over to a new session (made-up order rows)."""

import datetime as dt

from pyspark.sql import functions as F
from bizmarts.plans.orders import ORDER_COLUMNS, current_orders_model
from bizmarts.sources.upsert import MergedTable

SCHEMA = "order_id bigint, customer_id bigint, region_id bigint, order_date date, status string, updated_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_table_left_by_an_earlier_session_is_picked_up(spark):
    t, table = dt.datetime(2024, 1, 1), MergedTable("merge_carry_test", ("order_id",), ("updated_at",))
    table.merge(_rows(spark, [(1, 1, 1, None, "Pending", t), (2, 1, 1, None, "Pending", t)]))
    later = spark.newSession()
    table.merge(_rows(later, [(1, 1, 1, None, "Shipped", t + dt.timedelta(hours=1))]))
    assert sorted((r.order_id, r.status) for r in table.read(later).collect()) == [(1, "Shipped"), (2, "Pending")]


def test_a_write_that_stopped_is_not_read(spark):
    t, table = dt.datetime(2024, 1, 1), MergedTable("merge_stop_test", ("order_id",), ("updated_at",))
    table.merge(_rows(spark, [(1, 1, 1, None, "Pending", t)]))
    # Made up: what a stop leaves of the next batch, files without the mark that the write ended.
    left = spark.conf.get("spark.sql.warehouse.dir") + "/merge_stop_test/batch-000000001"
    batch = _rows(spark, [(1, 1, 1, None, "Shipped", t + dt.timedelta(hours=1)), (2, 1, 1, None, "Pending", t)])
    batch.withColumn("_batch", F.lit(1).cast("bigint")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    assert [r.status for r in table.read(spark).collect()] == ["Pending"]
    table.merge(batch)
    assert sorted((r.order_id, r.status) for r in table.read(spark).collect()) == [(1, "Shipped"), (2, "Pending")]


def test_compacted_table_is_the_same_and_takes_new_batches(spark):
    ordered = MergedTable("merge_compact_test", ("order_id",), ("updated_at",))
    newest = MergedTable("newest_compact_test", ("order_id",))
    t = dt.datetime(2024, 1, 1)
    for i, hour in enumerate([3, 1, 2, 0]):
        for table in (ordered, newest):
            table.merge(_rows(spark, [(1, i, 1, None, "Pending", t + dt.timedelta(hours=hour))]))
            table.compact(spark, after=2)
    assert [r.customer_id for r in ordered.read(spark).collect()] == [0]
    assert [r.customer_id for r in newest.read(spark).collect()] == [3]
