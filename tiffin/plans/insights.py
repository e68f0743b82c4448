"""Headline figures, ranked lists and hourly demand trends.

These are the dashboard's numbers, computed as Spark jobs: the KPIs are
aggregates over the reports, the top lists are bounded top-k selections
(never a full sort of the report), and the trends are grouped least-squares
fits done with window sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import reports as R
from tiffin.operators.clean import clean_orders as clean_order_rows
from tiffin.operators.clean import clean_restaurants as clean_restaurant_rows
from tiffin.operators.ranking import top_k, top_k_per_group, without_placeholder
from tiffin.operators.trend import peak_per_group, polynomial_trend
from tiffin.plans.inputs import Inputs, cleaned_inputs, with_clean
from tiffin.sources.tables import FOOD_ORDERS, RESTAURANT_MASTER, load_table

TUPLE_KEYS = ["restaurant_name", "city", "cuisine", "rating"]
TREND_DEGREE = 4


# --- cleaned tables ----------------------------------------------------------


def clean_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restaurant master deduplicated per restaurant_id with numeric rating columns."""
    return clean_restaurant_rows(load_table(spark, tables_dir, RESTAURANT_MASTER))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders deduplicated per order_id, nine columns, typed."""
    return clean_order_rows(load_table(spark, tables_dir, FOOD_ORDERS))


CLEAN_RESTAURANTS_SQL = with_clean("SELECT * FROM clean_restaurants")
CLEAN_ORDERS_SQL = with_clean("SELECT * FROM clean_orders")


# --- KPIs --------------------------------------------------------------------


def _total_orders(inputs: Inputs) -> DataFrame:
    return inputs.orders.agg(F.count("order_id").alias("total_orders"))


def _avg_rating(inputs: Inputs) -> DataFrame:
    tuples = R.count_report(inputs.orders, inputs.restaurants, TUPLE_KEYS)
    return tuples.agg(F.avg("rating").alias("avg_rating"))


def _cuisine_count(inputs: Inputs) -> DataFrame:
    cuisines = R.count_report(inputs.orders, inputs.restaurants, ["cuisine"])
    return cuisines.agg(F.count(F.lit(1)).alias("total_cuisines"))


def kpi_total_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total orders: the sum of the per-city counts, i.e. distinct non-NULL order ids."""
    return _total_orders(cleaned_inputs(spark, tables_dir))


def kpi_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean rating over the (name, city, cuisine, rating) rows of top_restaurants."""
    return _avg_rating(cleaned_inputs(spark, tables_dir))


def kpi_cuisine_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of whole cuisine texts ordered from, the NULL cuisine included."""
    return _cuisine_count(cleaned_inputs(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three headline figures in one row, from a single pass.

    All three derive from the top_restaurants tuples: their order counts sum
    to the total, their ratings give the unweighted mean, and their distinct
    cuisine texts (NULL counted once) are the cuisine variants.
    """
    inputs = cleaned_inputs(spark, tables_dir)
    tuples = R.count_report(inputs.orders, inputs.restaurants, TUPLE_KEYS)
    return tuples.agg(
        F.coalesce(F.sum(R.TOTAL), F.lit(0)).cast("bigint").alias("total_orders"),
        F.avg("rating").alias("avg_rating"),
        (F.count_distinct("cuisine") + F.max(F.col("cuisine").isNull().cast("int"))).cast("bigint").alias("total_cuisines"),
    ).select("total_orders", "avg_rating", F.coalesce("total_cuisines", F.lit(0)).cast("bigint").alias("total_cuisines"))


KPI_TOTAL_ORDERS_SQL = with_clean("SELECT count(order_id) AS total_orders FROM detail")
KPI_AVG_RATING_SQL = with_clean(
    "SELECT avg(rating) AS avg_rating FROM (SELECT DISTINCT restaurant_name, city, cuisine, rating FROM detail)"
)
KPI_CUISINE_COUNT_SQL = with_clean("SELECT count(*) AS total_cuisines FROM (SELECT DISTINCT cuisine FROM detail)")
KPI_SUMMARY_SQL = with_clean(
    """SELECT (SELECT count(order_id) FROM detail) AS total_orders,
              (SELECT avg(rating) FROM (SELECT DISTINCT restaurant_name, city, cuisine, rating FROM detail)) AS avg_rating,
              (SELECT count(*) FROM (SELECT DISTINCT cuisine FROM detail)) AS total_cuisines"""
)


# --- ranked lists ------------------------------------------------------------


def top_cities(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` cities with the most orders, ranked 1..k; ties by city, NULL first."""
    inputs = cleaned_inputs(spark, tables_dir)
    return top_k(R.count_report(inputs.orders, inputs.restaurants, ["city"]), R.by_count_desc(["city"]), k)


def top_cuisines(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` cuisine texts with the most orders, ranked 1..k."""
    inputs = cleaned_inputs(spark, tables_dir)
    return top_k(R.count_report(inputs.orders, inputs.restaurants, ["cuisine"]), R.by_count_desc(["cuisine"]), k)


def restaurant_leaderboard(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` leading restaurant tuples by orders, placeholder name excluded, ranked 1..k."""
    inputs = cleaned_inputs(spark, tables_dir)
    tuples = without_placeholder(R.count_report(inputs.orders, inputs.restaurants, TUPLE_KEYS))
    return top_k(tuples, R.by_count_desc(TUPLE_KEYS), k)


def restaurant_leaderboard_by_city(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` leading restaurant tuples within each city, placeholder excluded."""
    inputs = cleaned_inputs(spark, tables_dir)
    tuples = without_placeholder(R.count_report(inputs.orders, inputs.restaurants, TUPLE_KEYS))
    order = R.by_count_desc(["restaurant_name", "cuisine", "rating"])
    return top_k_per_group(tuples, ["city"], order, k)


def top_slowest_cities(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` cities with the longest mean delivery time, ranked 1..k."""
    inputs = cleaned_inputs(spark, tables_dir)
    means = R.delivery_report(inputs.orders, inputs.restaurants, ["city"]).where(
        F.col("avg_delivery_duration").isNotNull()
    )
    return top_k(means.select("city", "avg_delivery_duration"), R.by_mean_desc(["city"]), k)


def _top_sql(select: str, source: str, order: str, k: int) -> str:
    return with_clean(
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {select} FROM ({source}) "
        f"ORDER BY {order} LIMIT {k}"
    )


TOP_CITIES_SQL = _top_sql(
    "city, total_orders",
    "SELECT city, count(order_id) AS total_orders FROM detail GROUP BY city",
    "total_orders DESC, city ASC NULLS FIRST",
    15,
)
TOP_CUISINES_SQL = _top_sql(
    "cuisine, total_orders",
    "SELECT cuisine, count(order_id) AS total_orders FROM detail GROUP BY cuisine",
    "total_orders DESC, cuisine ASC NULLS FIRST",
    15,
)
RESTAURANT_LEADERBOARD_SQL = _top_sql(
    "restaurant_name, city, cuisine, rating, total_orders",
    "SELECT restaurant_name, city, cuisine, rating, count(order_id) AS total_orders FROM detail "
    "WHERE restaurant_name IS DISTINCT FROM 'Unknown Restaurant' GROUP BY ALL",
    "total_orders DESC, restaurant_name ASC NULLS FIRST, city ASC NULLS FIRST, cuisine ASC NULLS FIRST, "
    "rating ASC NULLS FIRST",
    20,
)
RESTAURANT_LEADERBOARD_BY_CITY_SQL = with_clean(
    """SELECT city, rank, restaurant_name, cuisine, rating, total_orders FROM (
         SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY total_orders DESC,
                  restaurant_name ASC NULLS FIRST, cuisine ASC NULLS FIRST, rating ASC NULLS FIRST) AS INTEGER) AS rank
         FROM (SELECT restaurant_name, city, cuisine, rating, count(order_id) AS total_orders FROM detail
               WHERE restaurant_name IS DISTINCT FROM 'Unknown Restaurant' GROUP BY ALL))
       WHERE rank <= 10"""
)
TOP_SLOWEST_CITIES_SQL = _top_sql(
    "city, avg_delivery_duration",
    "SELECT city, avg(delivery_duration_minutes) AS avg_delivery_duration FROM detail GROUP BY city "
    "HAVING avg(delivery_duration_minutes) IS NOT NULL",
    "avg_delivery_duration DESC, city ASC NULLS FIRST",
    15,
)


# --- hourly trends -----------------------------------------------------------


def hourly_points(inputs: Inputs, by: list[str]) -> DataFrame:
    """Orders per group and observed hour (rows with a NULL hour left out)."""
    timed = inputs.orders.where(F.col("order_hour").isNotNull())
    return R.count_report(timed, inputs.restaurants, [*by, "order_hour"])


def hourly_trend_for(inputs: Inputs, by: list[str], degree: int = TREND_DEGREE) -> DataFrame:
    """Per group: order_hour, total_orders and the fitted trend at that hour."""
    points = hourly_points(inputs, by)
    return polynomial_trend(points, "order_hour", R.TOTAL, degree=degree, by=by).select(
        *by, "order_hour", R.TOTAL, "trend"
    )


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartic least-squares trend of orders over hour of day, at the observed hours."""
    return hourly_trend_for(cleaned_inputs(spark, tables_dir), [])


def hourly_trend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quartic hourly trend per city (NULL city its own group)."""
    return hourly_trend_for(cleaned_inputs(spark, tables_dir), ["city"])


def hourly_trend_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quartic hourly trend per whole cuisine text."""
    return hourly_trend_for(cleaned_inputs(spark, tables_dir), ["cuisine"])


def hourly_trend_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quartic hourly trend per restaurant_id text; one observed hour gives a constant."""
    return hourly_trend_for(cleaned_inputs(spark, tables_dir), ["restaurant_id"])


def peak_hour_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the observed hour where the fitted trend peaks (near-ties to the smaller hour)."""
    trend = hourly_trend_for(cleaned_inputs(spark, tables_dir), ["city"])
    peaks = peak_per_group(trend, ["city"], x="order_hour", value="trend")
    return peaks.select(
        "city",
        F.col("order_hour").alias("peak_hour"),
        F.col("trend").alias("peak_trend"),
        F.col(R.TOTAL).alias("peak_orders"),
    )
