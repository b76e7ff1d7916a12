import pytest

from bizmarts.plans import inventory as I
from bizmarts.plans import quality as Q
from compare import assert_same_rows
from table_data import sf_dir

CASES = [
    ("inventory_restock_status", I.inventory_restock_status_job, I.INVENTORY_RESTOCK_STATUS_SQL, True),
    ("supplier_restock_exposure", I.supplier_restock_exposure_job, I.SUPPLIER_RESTOCK_EXPOSURE_SQL, False),
    ("supplier_sales_summary", I.supplier_sales_summary_job, I.SUPPLIER_SALES_SUMMARY_SQL, False),
    ("product_return_rates", I.product_return_rates_job, I.PRODUCT_RETURN_RATES_SQL, False),
    ("products_never_sold", I.products_never_sold_job, I.PRODUCTS_NEVER_SOLD_SQL, False),
    ("supplier_lead_time", I.supplier_lead_time_job, I.SUPPLIER_LEAD_TIME_SQL, False),
    ("orphan_order_lines", Q.orphan_order_lines_job, Q.ORPHAN_ORDER_LINES_SQL, False),
    ("orders_without_lines", Q.orders_without_lines_job, Q.ORDERS_WITHOUT_LINES_SQL, False),
    ("dedupe_order_lines", Q.dedupe_order_lines_job, Q.DEDUPE_ORDER_LINES_SQL, False),
    ("quarantine_order_lines", Q.quarantine_order_lines_job, Q.QUARANTINE_ORDER_LINES_SQL, False),
    ("validate_source_tables", Q.validate_source_tables_job, Q.VALIDATE_SOURCE_TABLES_SQL, False),
    ("referential_integrity_report", Q.referential_integrity_report_job, Q.REFERENTIAL_INTEGRITY_REPORT_SQL, False),
    ("data_profile_nulls", Q.data_profile_nulls_job, Q.DATA_PROFILE_NULLS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, duck, name, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir()), duck, sql, ordered=ordered)
