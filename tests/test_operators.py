"""Operators checked against brute force on small random inputs with ties,
NULLs and negative amounts."""

import datetime as dt
import random

from bizmarts.operators import count_below, latest_row_per_key, rows_on_latest_value


def test_count_below_matches_brute_force(spark):
    rng = random.Random(1)
    values = [rng.choice([None, *range(-5, 40)]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    got = {r.id: r.below for r in count_below(df, "v", "below", ranges=7).collect()}
    known = [v for v in values if v is not None]
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else sum(1 for w in known if w < v))


def test_latest_row_per_key_orders_null_smallest(spark):
    # (key, updated, status): ties on updated are broken by status, NULL smallest.
    rows = [(1, 5, None), (1, 5, "A"), (1, 4, "Z"), (2, None, "Q"), (2, 1, None), (3, 2, "B"), (3, 2, "B")]
    df = spark.createDataFrame(rows, "k bigint, u bigint, s string")
    got = sorted(tuple(r) for r in latest_row_per_key(df, ["k"], ["u", "s"]).collect())
    assert got == [(1, 5, "A"), (2, 1, None), (3, 2, "B")]


def test_rows_on_latest_value_keeps_ties_and_drops_undated(spark):
    rows = [(1, 3, "a"), (1, 3, "b"), (1, 2, "c"), (2, None, "d"), (3, 1, "e"), (3, 1, "e")]
    df = spark.createDataFrame(rows, "k bigint, d bigint, x string")
    got = sorted(tuple(r) for r in rows_on_latest_value(df, ["k"], "d").collect())
    assert got == [(1, 3, "a"), (1, 3, "b"), (3, 1, "e"), (3, 1, "e")]
