"""Products bought together, purchase sequences and recommendations, on made-up purchases."""

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from bizmarts.plans import baskets as B
from compare import assert_same_rows
from table_data import sf_dir
from test_plans import plan_text

ORDERS = "order_id bigint, customer_id bigint, region_id bigint, order_date date, status string, updated_at timestamp"
ITEMS = "order_id bigint, line_number int, product_id bigint, quantity int"


def test_products_bought_together_matches_sql(spark, duck):
    assert_same_rows(B.products_bought_together_job(spark, sf_dir()), duck, B.PRODUCTS_BOUGHT_TOGETHER_SQL)


@pytest.mark.parametrize("part_size", [3, 500])
def test_pairs_of_large_and_small_baskets(spark, part_size):
    rng = random.Random(4)
    baskets = {o: rng.sample(range(12), rng.choice([0, 1, 2, 3, 12])) for o in range(40)}
    rows = [(o, n, p, 1) for o, ps in baskets.items() for n, p in enumerate(ps)]
    rows += rows[:5] + [(0, 90, 77, 0), (0, 91, None, 1), (0, 92, 78, None)]
    together = Counter(pair for ps in baskets.values() for pair in itertools.permutations(ps, 2))
    alone = Counter(p for ps in baskets.values() for p in ps)
    filled = sum(bool(ps) for ps in baskets.values())
    found = B.products_bought_together(spark.createDataFrame(rows, ITEMS), min_orders=6, part_size=part_size).collect()
    assert {(r.product_id, r.other_product_id): r.orders_together for r in found} == {k: n for k, n in together.items() if n >= 6}
    lift = {(r.product_id, r.other_product_id): r.lift for r in found}
    for r in found:
        pair = (r.product_id, r.other_product_id)
        assert r.confidence == pytest.approx(together[pair] / alone[pair[0]])
        assert r.lift == pytest.approx(r.confidence / (alone[pair[1]] / filled))
        assert r.lift == lift[pair[::-1]]


def _orders(purchases):
    """One order per (customer, day, products)."""
    start = dt.date(2024, 1, 1)
    orders, items = [], []
    for number, (customer, day, products) in enumerate(purchases):
        date = start + dt.timedelta(day)
        orders.append((number, customer, 1, date, "Shipped", dt.datetime(date.year, date.month, date.day, 12)))
        items += [(number, n, p, 1) for n, p in enumerate(products)]
    return orders, items


def test_purchase_sequences_match_brute_force(spark):
    rng = random.Random(6)
    purchases = [(c, day, [rng.randrange(4) for _ in range(rng.randint(1, 2))]) for c in range(20) for day in rng.sample(range(9), rng.randint(1, 4))]
    orders, items = _orders(purchases)
    history = defaultdict(dict)
    for customer, day, products in purchases:
        history[customer].setdefault(day, set()).update(100 + p for p in products)
    support = Counter()
    for days in history.values():
        followed = set()
        for size in range(2, len(days) + 1):
            for chosen in itertools.combinations(sorted(days), size):
                followed.update(itertools.product(*[days[d] for d in chosen]))
        support.update(followed)
    products = spark.createDataFrame([(p, 100 + p) for p in range(4)] + [(9, None)], "product_id bigint, category_id bigint")
    items += [(0, 50, 9, 1), (0, 51, 44, 1), (0, 52, 1, -1), *items[:3]]
    found = B.purchase_sequences(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ITEMS), products, min_share=0.35)
    assert {r.category_path: (r.steps, r.customers, r.share) for r in found.collect()} == {
        ">".join(map(str, path)): (len(path), n, n / 20) for path, n in support.items() if n >= 7
    }
    none = spark.createDataFrame([], ORDERS)
    assert B.purchase_sequences(none, spark.createDataFrame(items, ITEMS), products).count() == 0


def test_baskets_and_pairs_are_grouped_in_tasks_by_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(B, "tasks_for", lambda table: 301)
    text = plan_text(B.products_bought_together_job(spark, sf_dir()))
    assert "SortMergeJoin [product_id" not in text
    for keys in ("order_id#", "order_id#.*_left#.*_right#", "product_id#.*other_product_id#"):
        assert re.search(rf"hashpartitioning\({keys}[^()]*301\), REPARTITION_BY_NUM", text), keys
