"""Approximate and sampled reports checked against exact answers within their stated error."""

import math
from collections import defaultdict

from bizmarts.plans import sales as S
from bizmarts.plans.orders import enriched_lines
from table_data import sf_dir


def test_distinct_customers_estimate(spark, duck):
    got = {(r.region_id, r.order_date): r.est_customers for r in S.approx_distinct_customers_by_region_day_job(spark, sf_dir()).collect()}
    exact = {
        (r, d): n
        for r, d, n in duck.execute(
            "SELECT region_id, order_date, COUNT(DISTINCT customer_id) FROM customer_orders WHERE order_date IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    assert set(got) == set(exact)
    close = [abs(got[k] - n) <= 0.05 * n for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items() if n >= 1000)


def test_price_quantiles_within_rank_error(spark):
    lines = enriched_lines(spark, sf_dir())
    prices = defaultdict(list)
    for r in lines.where("unit_price IS NOT NULL").select("category_name", "unit_price").collect():
        prices[r.category_name].append(r.unit_price)
    got = S.approx_price_quantiles_by_category(lines).collect()
    assert {r.category_name for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.category_name])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a price of {r.category_name}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sampled_estimate_is_exact_with_every_line(spark, duck):
    lines = enriched_lines(spark, sf_dir())
    got = {r.region_name: (r.est_sales, r.sample_lines) for r in S.sampled_sales_estimate(lines, fraction=1.0).collect()}
    exact = {
        r.region_name: (float(r.s or 0), r.n)
        for r in lines.groupBy("region_name").agg({"line_amount": "sum", "*": "count"})
        .withColumnRenamed("sum(line_amount)", "s").withColumnRenamed("count(1)", "n").collect()
    }
    assert set(got) == set(exact)
    for k, (s, n) in exact.items():
        assert abs(got[k][0] - s) < 1e-6 * max(1.0, abs(s)) and got[k][1] == n


def test_sampled_estimate_keeps_about_the_fraction(spark):
    lines = enriched_lines(spark, sf_dir())
    n = lines.count()
    kept = sum(r.sample_lines for r in S.sampled_sales_estimate(lines, fraction=0.2, seed=3).collect())
    assert abs(kept - 0.2 * n) < 5 * math.sqrt(0.2 * 0.8 * n)
