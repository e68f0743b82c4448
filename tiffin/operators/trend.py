"""Least-squares polynomial trends, one curve per group, evaluated in-sample.

The fit uses discrete orthogonal polynomials (Forsythe, "Generation and Use of
Orthogonal Polynomials for Data-Fitting with a Digital Computer", J. SIAM 5(2),
1957) instead of normal equations, which are badly conditioned on raw hours.
With u the hour mapped to [-1, 1] and every sum taken over one group's points:

    p[-1] = 0, p[0] = 1, s[k] = sum p[k]^2
    p[k+1] = (u - sum(u p[k]^2) / s[k]) p[k] - (s[k] / s[k-1]) p[k-1]
    trend  = sum over k <= min(degree, n - 1) of (sum(y p[k]) / s[k]) p[k]

Each sum is a window aggregate over the group, so a whole grouped fit is a
handful of window passes on one hash partitioning: no Python, no collect, and
the groups (at most 24 points each for hours) spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def polynomial_trend(
    points: DataFrame,
    x: str,
    y: str,
    degree: int = 4,
    by: Sequence[str] = (),
    out: str = "trend",
    center: float = 11.5,
    half_range: float = 11.5,
) -> DataFrame:
    """Append ``out``: the degree-``min(degree, n - 1)`` least-squares fit of ``y`` on ``x``.

    ``points`` holds one row per distinct ``x`` within each ``by`` group, with
    no NULL ``x``.  ``center`` and ``half_range`` map ``x`` to about [-1, 1]
    (the defaults suit hours 0-23); they change rounding only, not the fit.
    """
    w = Window.partitionBy(*by)
    u = "_trend_u"
    n = "_trend_n"
    df = points.withColumns(
        {
            u: (F.col(x).cast("double") - F.lit(center)) / F.lit(half_range),
            n: F.count(F.lit(1)).over(w),
            out: F.lit(0.0),
            "_trend_p_prev": F.lit(0.0),
            "_trend_p": F.lit(1.0),
            "_trend_s_prev": F.lit(1.0),
        }
    )
    yv = F.col(y).cast("double")
    for k in range(degree + 1):
        p = F.col("_trend_p")
        df = df.withColumns(
            {
                "_trend_s": F.sum(p * p).over(w),
                "_trend_yp": F.sum(yv * p).over(w),
                "_trend_upp": F.sum(F.col(u) * p * p).over(w),
            }
        )
        has_term = F.col(n) > k
        s = F.col("_trend_s")
        df = df.withColumn(out, F.col(out) + F.when(has_term, F.col("_trend_yp") / s * p).otherwise(F.lit(0.0)))
        if k == degree:
            break
        has_next = F.col(n) > k + 1
        alpha = F.col("_trend_upp") / s
        beta = s / F.col("_trend_s_prev")
        p_next = F.when(has_next, (F.col(u) - alpha) * p - beta * F.col("_trend_p_prev")).otherwise(F.lit(0.0))
        df = df.withColumns({"_trend_p_prev": p, "_trend_p": p_next, "_trend_s_prev": F.when(has_term, s).otherwise(F.lit(1.0))})
    return df.drop(u, n, "_trend_p_prev", "_trend_p", "_trend_s_prev", "_trend_s", "_trend_yp", "_trend_upp")


def peak_per_group(
    trend: DataFrame,
    by: Sequence[str],
    x: str = "order_hour",
    value: str = "trend",
    rel_tol: float = 1e-9,
) -> DataFrame:
    """Per group, the row with the greatest ``value``; near-ties go to the smaller ``x``.

    Values within ``rel_tol`` (relative to the group maximum) count as tied.
    """
    w = Window.partitionBy(*by)
    best = F.max(value).over(w)
    near = F.col(value) >= best - F.abs(best) * F.lit(rel_tol)
    candidates = trend.withColumn("_is_near", near).where("_is_near")
    first_x = F.min(x).over(w)
    return candidates.withColumn("_first_x", first_x).where(F.col(x) == F.col("_first_x")).drop("_is_near", "_first_x")
