"""Model-based reports checked against brute force and held-out accuracy on
small inputs built here (all names, emails and amounts are made up)."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from bizmarts.functions.text import fold_accents


def _brute_force_forecast(first_index, ys, last_index, horizon, season_length):
    """Least squares on (period index, value), plus mean residual per season position, less the fewer there are."""
    t = np.arange(first_index, first_index + len(ys))
    if len(ys) > 1:
        slope, intercept = np.polyfit(t, ys, 1)
        trend = lambda x: intercept + slope * x
    else:
        trend = lambda x: float(ys[0])
    adjust = {}
    if season_length:
        for p in range(season_length):
            r = [y - trend(x) for x, y in zip(t, ys) if x % season_length == p]
            adjust[p] = sum(r) / len(r) * (1 - 1 / len(r)) if r else 0.0
    return {
        step: max(0.0, trend(last_index + step) + adjust.get((last_index + step) % (season_length or 1), 0.0))
        for step in range(1, horizon + 1)
    }


def _brute_force_duplicates(rows):
    """Pairwise version: union records sharing an email; attach email-less
    records to the single emailed person carrying the same name."""
    def norm_name(f, l):
        if f is None and l is None:
            return None
        def part(x):
            if x is None:
                return ""
            x = " ".join(x.strip().lower().split())
            return x.translate(str.maketrans("éèüöñç", "eeuonc"))
        return part(f) + "|" + part(l)

    email = {cid: (e.strip().lower() or None) if e is not None else None for cid, _, _, e in rows}
    name = {cid: norm_name(f, l) for cid, f, l, _ in rows}
    person = {}
    for a in email:
        if email[a] is not None:
            person[a] = min(b for b in email if email[b] == email[a])
    for a in email:
        if email[a] is None and name[a] is not None:
            owners = {person[b] for b in person if name[b] == name[a]}
            if len(owners) == 1:
                person[a] = owners.pop()
    size = {}
    for p in person.values():
        size[p] = size.get(p, 0) + 1
    return {a: p for a, p in person.items() if size[p] >= 2}


def test_fold_accents(spark):
    out = spark.createDataFrame([("núñez çé",)], "s string").select(fold_accents(F.col("s"))).first()[0]
    assert out == "nunez ce"
