"""The dashboard job: saved reports in, headline panels out.

It runs the batch job, loads four of its saved reports back with declared
schemas (a missing report loads as empty and simply yields no panel rows),
and computes the three KPIs, the top-15 city and cuisine lists, the top-20
restaurant leaderboard and the quartic hourly trend.  All panels come back as
one long table so a front end can render them in any layout:

    panel, rank, label, total_orders, value

``label`` is the panel's key as text (city, cuisine, restaurant tuple or hour)
and ``value`` carries the non-count figure (rating, trend), where there is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import reports as R
from tiffin.operators.ranking import top_k, without_placeholder
from tiffin.operators.trend import polynomial_trend
from tiffin.plans.batch import load_saved_report, run_batch
from tiffin.session import work_dir
from tiffin.sources.tables import FOOD_ORDERS, RESTAURANT_MASTER, load_table

SAVED_PANEL_SCHEMA = (
    "panel string, position int, restaurant_name string, city string, cuisine string, rating double, "
    "total_orders bigint, value double"
)
TUPLE_KEYS = ["restaurant_name", "city", "cuisine", "rating"]


def _panel(df: DataFrame, panel: str, rank=None, label=None, total=None, value=None) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
        (total if total is not None else F.lit(None)).cast("bigint").alias("total_orders"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
    )


def dashboard_panels(by_city: DataFrame, by_cuisine: DataFrame, top_restaurants: DataFrame, by_hour: DataFrame) -> DataFrame:
    """All dashboard panels from the four saved reports."""
    kpis = [
        _panel(by_city.agg(F.count(F.lit(1)).alias("n"), F.sum(R.TOTAL).alias("t")).where(F.col("n") > 0),
               "kpi_total_orders", total=F.col("t")),
        _panel(top_restaurants.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("r")).where(F.col("n") > 0),
               "kpi_avg_rating", value=F.col("r")),
        _panel(by_cuisine.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0),
               "kpi_cuisine_count", total=F.col("n")),
    ]
    cities = top_k(by_city, R.by_count_desc(["city"]), 15)
    cuisines = top_k(by_cuisine, R.by_count_desc(["cuisine"]), 15)
    leaders = top_k(without_placeholder(top_restaurants), R.by_count_desc(TUPLE_KEYS), 20)
    hours = by_hour.where(F.col("order_hour").isNotNull())
    trend = polynomial_trend(hours, "order_hour", R.TOTAL, degree=4)
    panels = kpis + [
        _panel(cities, "top_cities", F.col("rank"), F.col("city"), F.col(R.TOTAL)),
        _panel(cuisines, "top_cuisines", F.col("rank"), F.col("cuisine"), F.col(R.TOTAL)),
        _panel(
            leaders, "restaurant_leaderboard", F.col("rank"),
            F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in TUPLE_KEYS]),
            F.col(R.TOTAL), F.col("rating"),
        ),
        _panel(trend, "hourly_trend", F.col("order_hour"), F.col("order_hour"), F.col(R.TOTAL), F.col("trend")),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def report_panels(by_city: DataFrame, by_cuisine: DataFrame, restaurants: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Every panel from the four reports, with each panel's own columns. ``position`` is the rank, the hour, or 1.

    An empty report leaves out the panels that need it.
    """
    def figure(report: DataFrame, value: Column) -> DataFrame:
        rows = report.agg(F.count(F.lit(1)).alias("n"), value.cast("double").alias("value")).where("n > 0")
        return rows.select(F.lit(1).alias("position"), "value")

    trend = polynomial_trend(by_hour.where(F.col("order_hour").isNotNull()), "order_hour", R.TOTAL, degree=4)
    panels = {
        "kpi_total_orders": figure(by_city, F.sum(R.TOTAL)),
        "kpi_avg_rating": figure(restaurants, F.avg("rating")),
        "kpi_cuisine_count": figure(by_cuisine, F.count(F.lit(1))),
        "top_cities": top_k(by_city, R.by_count_desc(["city"]), 15),
        "top_cuisines": top_k(by_cuisine, R.by_count_desc(["cuisine"]), 15),
        "restaurant_leaderboard": top_k(without_placeholder(restaurants), R.by_count_desc(TUPLE_KEYS), 20),
        "hourly_trend": trend.withColumnsRenamed({"order_hour": "position", "trend": "value"}),
    }
    out = by_city.sparkSession.createDataFrame([], SAVED_PANEL_SCHEMA)
    for name, rows in panels.items():
        named = rows.withColumnRenamed("rank", "position").withColumn("panel", F.lit(name))
        out = out.unionByName(named.withColumn("position", F.col("position").cast("int")), allowMissingColumns=True)
    return out


def saved_dashboard(spark: SparkSession, reports_dir: str) -> DataFrame:
    """``report_panels`` from the report folders of an earlier batch run.

    Reads nothing but ``reports_dir``.  A missing report counts as empty.
    """
    names = ("orders_by_city", "orders_by_cuisine", "top_restaurants", "orders_by_hour")
    return report_panels(*(load_saved_report(spark, reports_dir, name) for name in names))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job into the dashboard's own folder, then build every panel from its saved reports."""
    output_dir = work_dir(spark, "dashboard_refresh", "reports")
    run_batch(
        spark,
        load_table(spark, tables_dir, RESTAURANT_MASTER),
        load_table(spark, tables_dir, FOOD_ORDERS),
        output_dir,
    )
    return dashboard_panels(
        load_saved_report(spark, output_dir, "orders_by_city"),
        load_saved_report(spark, output_dir, "orders_by_cuisine"),
        load_saved_report(spark, output_dir, "top_restaurants"),
        load_saved_report(spark, output_dir, "orders_by_hour"),
    )
