"""The grouped polynomial trend against numpy.polyfit, and its laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from table_helpers import tables_dir
from tiffin.operators.trend import peak_per_group, polynomial_trend
from tiffin.plans import insights


def _fit(pdf: pd.DataFrame) -> np.ndarray:
    x = pdf["h"].to_numpy(float)
    y = pdf["y"].to_numpy(float)
    deg = min(4, len(x) - 1)
    return np.polyval(np.polyfit(x, y, deg), x)


def test_matches_numpy_per_group(spark):
    rng = np.random.default_rng(3)
    rows = []
    groups = {"a": range(24), "b": [0, 5, 9, 13, 17, 21, 23], "c": [1, 2, 3], "d": [7], "e": [4, 20]}
    for g, hours in groups.items():
        for h in hours:
            rows.append((g, int(h), int(rng.integers(0, 500))))
    df = spark.createDataFrame(rows, "g string, h int, y long")
    got = polynomial_trend(df, "h", "y", degree=4, by=["g"]).toPandas()
    for g, pdf in got.groupby("g"):
        pdf = pdf.sort_values("h")
        np.testing.assert_allclose(pdf["trend"].to_numpy(), _fit(pdf), rtol=1e-7, atol=1e-6)
        assert pdf["trend"].sum() == pytest.approx(pdf["y"].sum(), rel=1e-9)
        if len(pdf) <= 5:
            np.testing.assert_allclose(pdf["trend"].to_numpy(), pdf["y"].to_numpy(float), atol=1e-6)


def test_exact_quartic_is_recovered(spark):
    hours = list(range(0, 24, 2))
    coef = [0.01, -0.4, 3.0, 5.0, 100.0]
    rows = [(h, float(np.polyval(coef, h))) for h in hours]
    got = polynomial_trend(spark.createDataFrame(rows, "h int, y double"), "h", "y").orderBy("h").toPandas()
    np.testing.assert_allclose(got["trend"], got["y"], rtol=1e-9, atol=1e-7)


def test_null_group_is_its_own_curve(spark):
    rows = [(None, h, h * 2) for h in range(6)] + [("x", h, 10) for h in range(6)]
    got = polynomial_trend(spark.createDataFrame(rows, "g string, h int, y long"), "h", "y", by=["g"]).toPandas()
    assert len(got) == 12
    flat = got[got["g"] == "x"]["trend"]
    np.testing.assert_allclose(flat, 10.0, atol=1e-9)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_hourly_trend_jobs_match_numpy(spark, scale):
    folder = tables_dir(scale)
    for job, key in [
        (insights.hourly_trend, None),
        (insights.hourly_trend_by_city, "city"),
        (insights.hourly_trend_by_restaurant, "restaurant_id"),
        (insights.hourly_trend_by_cuisine, "cuisine"),
    ]:
        got = job(spark, folder).toPandas()
        assert got["order_hour"].notna().all()
        groups = [(None, got)] if key is None else got.groupby(key, dropna=False)
        for _, pdf in groups:
            pdf = pdf.sort_values("order_hour").rename(columns={"order_hour": "h", "total_orders": "y"})
            np.testing.assert_allclose(pdf["trend"].to_numpy(), _fit(pdf), rtol=1e-6, atol=1e-5)


def test_peak_hour_ties_go_to_smaller_hour(spark):
    rows = [("a", 3, 5.0), ("a", 7, 5.0 * (1 + 1e-12)), ("a", 9, 1.0), ("b", 2, 1.0), ("b", 4, 2.0)]
    df = spark.createDataFrame(rows, "city string, order_hour int, trend double")
    got = {r["city"]: r["order_hour"] for r in peak_per_group(df, ["city"]).collect()}
    assert got == {"a": 3, "b": 4}


def test_peak_hour_by_city_is_argmax_of_trend(spark):
    folder = tables_dir("odd")
    trend = insights.hourly_trend_by_city(spark, folder).toPandas()
    peaks = insights.peak_hour_by_city(spark, folder).toPandas()
    assert len(peaks) == trend["city"].nunique(dropna=False)
    for _, p in peaks.iterrows():
        city = trend[trend["city"].isna()] if p["city"] is None else trend[trend["city"] == p["city"]]
        best = city["trend"].max()
        near = city[city["trend"] >= best - abs(best) * 1e-9]
        assert p["peak_hour"] == near["order_hour"].min()


def test_trend_plan_has_no_python(spark):
    plan = insights.hourly_trend_by_city(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
