import pytest

from bizmarts.plans import sales as S
from compare import assert_same_rows
from table_data import sf_dir

CASES = [
    ("regional_category_sales", S.regional_category_sales_job, S.REGIONAL_CATEGORY_SALES_SQL, True),
    ("material_category_sales", S.material_category_sales_job, S.MATERIAL_CATEGORY_SALES_SQL, True),
    ("sales_rollup_region_category", S.sales_rollup_region_category_job, S.SALES_ROLLUP_REGION_CATEGORY_SQL, False),
    ("sales_quarter_pivot", S.sales_quarter_pivot_job, S.SALES_QUARTER_PIVOT_SQL, False),
    ("category_yoy_growth", S.category_yoy_growth_job, S.CATEGORY_YOY_GROWTH_SQL, False),
    ("monthly_sales_moving_average", S.monthly_sales_moving_average_job, S.MONTHLY_SALES_MOVING_AVERAGE_SQL, False),
    ("region_share_of_sales", S.region_share_of_sales_job, S.REGION_SHARE_OF_SALES_SQL, False),
    ("top_products_per_category", S.top_products_per_category_job, S.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    ("top_customers_per_region", S.top_customers_per_region_job, S.TOP_CUSTOMERS_PER_REGION_SQL, False),
    ("category_price_statistics", S.category_price_statistics_job, S.CATEGORY_PRICE_STATISTICS_SQL, False),
    ("order_status_breakdown", S.order_status_breakdown_job, S.ORDER_STATUS_BREAKDOWN_SQL, False),
    ("order_ship_latency", S.order_ship_latency_job, S.ORDER_SHIP_LATENCY_SQL, False),
    ("order_fulfilment_funnel", S.order_fulfilment_funnel_job, S.ORDER_FULFILMENT_FUNNEL_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_sales_report_matches_sql(spark, duck, name, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir()), duck, sql, ordered=ordered)
