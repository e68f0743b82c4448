"""Every job copes with empty inputs: counts are 0, means NULL, lists empty."""

from __future__ import annotations

import pytest

from tiffin.plans import activity, batch, insights, quality, reports
from tiffin.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_tables")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_kpis_on_empty_input(spark, empty_dir):
    assert insights.kpi_total_orders(spark, empty_dir).collect()[0]["total_orders"] == 0
    assert insights.kpi_cuisine_count(spark, empty_dir).collect()[0]["total_cuisines"] == 0
    assert insights.kpi_avg_rating(spark, empty_dir).collect()[0]["avg_rating"] is None
    row = insights.kpi_summary(spark, empty_dir).collect()[0]
    assert (row["total_orders"], row["avg_rating"], row["total_cuisines"]) == (0, None, 0)


@pytest.mark.parametrize(
    "job",
    [
        reports.orders_by_city, reports.top_restaurants, reports.avg_delivery_by_city, reports.orders_by_hour,
        reports.payment_mix_by_city, reports.approx_distinct_customers_by_city, reports.approx_top_restaurants,
        reports.approx_delivery_quantiles_by_city, reports.orders_by_cuisine_tag, insights.top_cities,
        insights.restaurant_leaderboard_by_city, insights.hourly_trend, insights.hourly_trend_by_city,
        insights.peak_hour_by_city, activity.customer_cohort_retention, activity.orders_7day_rolling_by_city,
        activity.month_over_month_by_city, activity.feed_fulfilment_times, quality.duplicate_order_report,
        quality.quarantine_bad_orders, quality.orphan_orders, batch.export_detail_csv, batch.read_saved_report,
    ],
    ids=lambda f: f.__name__,
)
def test_reports_are_empty(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_profile_and_summary_list_every_column(spark, empty_dir):
    prof = quality.data_quality_profile(spark, empty_dir).collect()
    assert len(prof) == sum(len(s.fields) for s in RAW_SCHEMAS.values())
    assert all(r["n_rows"] == 0 and r["n_distinct"] == 0 for r in prof)
    summary = {r["dataset"]: (r["n_rows"], r["n_columns"]) for r in quality.dataset_summary(spark, empty_dir).collect()}
    assert summary == {name: (0, len(s.fields)) for name, s in RAW_SCHEMAS.items()}


def test_batch_job_and_reconciliation_on_empty_input(spark, empty_dir):
    assert batch.process_food_orders(spark, empty_dir).count() == 0
    assert all(r["matches"] and r["report_total"] == 0 for r in quality.report_reconciliation(spark, empty_dir).collect())
