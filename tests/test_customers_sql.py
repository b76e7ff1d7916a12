import pytest

from bizmarts.plans import customers as C
from compare import assert_same_rows
from table_data import sf_dir

CASES = [
    ("customer_rfm_segments", C.customer_rfm_segments_job, C.CUSTOMER_RFM_SEGMENTS_SQL),
    ("customer_cohort_retention", C.customer_cohort_retention_job, C.CUSTOMER_COHORT_RETENTION_SQL),
    ("customer_order_gaps", C.customer_order_gaps_job, C.CUSTOMER_ORDER_GAPS_SQL),
    ("repeat_purchase_rate", C.repeat_purchase_rate_job, C.REPEAT_PURCHASE_RATE_SQL),
    ("customer_purchase_sessions", C.customer_purchase_sessions_job, C.CUSTOMER_PURCHASE_SESSIONS_SQL),
    ("customers_without_orders", C.customers_without_orders_job, C.CUSTOMERS_WITHOUT_ORDERS_SQL),
    ("duplicate_customer_emails", C.duplicate_customer_emails_job, C.DUPLICATE_CUSTOMER_EMAILS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_customer_report_matches_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir()), duck, sql)
