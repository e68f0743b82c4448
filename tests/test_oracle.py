"""Every job that has a plain-SQL statement of its result must match it.

The SQL runs in DuckDB over the same Parquet tables; the job runs on Spark.
Both the regular tables and the odd ones (NULLs, repeats, hot keys) are used.
"""

from __future__ import annotations

import importlib

import pytest

from table_helpers import assert_same, duck_for, tables_dir

MODULES = [
    "tiffin.plans.reports",
    "tiffin.plans.insights",
    "tiffin.plans.quality",
    "tiffin.plans.activity",
    "tiffin.plans.batch",
    "tiffin.plans.master",
    "tiffin.plans.settlement",
    "tiffin.plans.staffing",
]


def _cases():
    for modname in MODULES:
        mod = importlib.import_module(modname)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name != "CLEAN_SQL" and not name.startswith("_"):
                yield pytest.param(modname, name[: -len("_SQL")].lower(), name, id=f"{name[:-4].lower()}")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("modname,job,sql_name", list(_cases()))
def test_job_matches_sql(spark, scale, modname, job, sql_name):
    mod = importlib.import_module(modname)
    folder = tables_dir(scale)
    con = duck_for(folder)
    assert_same(getattr(mod, job)(spark, folder), con, getattr(mod, sql_name))


LOOKUP_JOBS = [
    ("tiffin.plans.reports", "orders_by_city"),
    ("tiffin.plans.reports", "top_restaurants"),
    ("tiffin.plans.reports", "avg_delivery_by_city"),
    ("tiffin.plans.reports", "cancellation_rate_by_city"),
    ("tiffin.plans.reports", "orders_by_city_month"),
    ("tiffin.plans.reports", "orders_by_rating_band"),
    ("tiffin.plans.reports", "orders_by_restaurant"),
    ("tiffin.plans.reports", "repeat_customer_rate_by_city"),
    ("tiffin.plans.insights", "kpi_summary"),
    ("tiffin.plans.insights", "restaurant_leaderboard_by_city"),
    ("tiffin.plans.activity", "orders_7day_rolling_by_city"),
]


@pytest.mark.parametrize("modname,job", LOOKUP_JOBS, ids=[j for _, j in LOOKUP_JOBS])
def test_pre_aggregated_lookup_matches_sql(spark, modname, job):
    """The path taken when the dimension is too large to broadcast gives the same rows."""
    mod = importlib.import_module(modname)
    folder = tables_dir("odd")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(getattr(mod, job)(spark, folder), duck_for(folder), getattr(mod, f"{job.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
