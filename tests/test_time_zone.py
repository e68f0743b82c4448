"""Order times keep the fields they were written with, also in a session whose time zone isn't UTC."""

from __future__ import annotations

import pytest

from table_helpers import tables_dir
from tiffin.plans import activity, reports, staffing

JOBS = [
    reports.orders_by_day,
    reports.orders_by_weekday_hour,
    activity.orders_7day_rolling_by_city,
    activity.customer_cohort_retention,
    staffing.forecast_hourly_orders_by_city,
    staffing.peak_deliveries_by_city,
]


@pytest.fixture
def zones(spark):
    """Runs a function in a UTC session and in a New York one."""
    before = spark.conf.get("spark.sql.session.timeZone")

    def run(build):
        found = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = build()
            whole = [f"unix_micros({c}) {c}" if t == "timestamp" else c for c, t in df.dtypes]
            found.append(sorted(map(repr, df.selectExpr(*whole).collect())))
        return found

    yield run
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_rows_in_another_time_zone(spark, zones, job):
    utc, new_york = zones(lambda: job(spark, tables_dir("odd")))
    assert utc == new_york and utc
