"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from table_helpers import duck_for, tables_dir
from tiffin.plans import reports
from tiffin.plans.inputs import with_clean


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_customers_within_bounds(spark, scale):
    folder = tables_dir(scale)
    exact = dict(
        duck_for(folder)
        .execute(with_clean("SELECT city, count(DISTINCT customer_id) FROM detail GROUP BY city"))
        .fetchall()
    )
    got = {r["city"]: r["approx_customers"] for r in reports.approx_distinct_customers_by_city(spark, folder).collect()}
    assert set(got) == set(exact)
    for city, c in exact.items():
        bound = 2 if c < 40 else 0.05 * c
        assert abs(got[city] - c) <= bound, (city, got[city], c)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_delivery_quantiles_within_rank_error(spark, scale):
    folder = tables_dir(scale)
    con = duck_for(folder)
    values: dict = {}
    for city, d in con.execute(
        with_clean("SELECT city, delivery_duration_minutes FROM detail WHERE delivery_duration_minutes IS NOT NULL")
    ).fetchall():
        values.setdefault(city, []).append(d)
    got = {r["city"]: r for r in reports.approx_delivery_quantiles_by_city(spark, folder).collect()}
    assert set(got) == set(values)
    for city, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[city]
        assert row["n_timed"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            v = row[col]
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - tol <= target <= hi + tol, (city, q, v, lo, hi, target)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_hitters_bounds(spark, scale):
    folder = tables_dir(scale)
    con = duck_for(folder)
    counts = dict(con.execute(with_clean("SELECT restaurant_id, count(order_id) FROM detail GROUP BY 1")).fetchall())
    total = sum(counts.values())
    got = {r["restaurant_id"]: r["approx_orders"] for r in reports.approx_top_restaurants(spark, folder).collect()}
    for rid, f in counts.items():
        if f >= 0.01 * total:
            assert rid in got
        if f < 0.005 * total:
            assert rid not in got
    for rid, est in got.items():
        assert abs(est - counts[rid]) <= 0.005 * total
