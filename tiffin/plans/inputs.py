"""Cleaned inputs and detail rows of the order workload, from a folder of landed tables.

``CLEAN_SQL`` states the same cleaning in plain SQL (DuckDB dialect) over the
raw tables ``restaurant_master`` and ``food_orders``.  It defines the views
``clean_restaurants``, ``clean_orders`` and ``detail`` as a WITH clause that the
per-query SQL texts build on; tests run both and compare.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.clean import clean_orders, clean_restaurants
from tiffin.operators.enrich import add_time_parts, build_detail
from tiffin.sources.tables import FOOD_ORDERS, RESTAURANT_MASTER, load_table


@dataclass
class Inputs:
    """Cleaned dimension and fact; ``orders`` already carries the calendar parts."""

    restaurants: DataFrame
    orders: DataFrame

    @property
    def detail(self) -> DataFrame:
        return build_detail(self.orders.drop("order_year", "order_month", "order_hour"), self.restaurants)


def cleaned_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """Read and clean the restaurant master and the order export."""
    restaurants = clean_restaurants(load_table(spark, tables_dir, RESTAURANT_MASTER))
    orders = add_time_parts(clean_orders(load_table(spark, tables_dir, FOOD_ORDERS)))
    return Inputs(restaurants, orders)


def detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18-column detail table: one row per cleaned order with its restaurant."""
    return cleaned_inputs(spark, tables_dir).detail


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def number_sql(x: str) -> str:
    """SQL for the strict text-to-double rule."""
    t = _trim(x)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST({t} AS DOUBLE) END"


def time_sql(x: str) -> str:
    """SQL for the strict text-to-timestamp rule."""
    t = _trim(x)
    layout = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?$"
    return f"CASE WHEN regexp_matches({t}, '{layout}') THEN TRY_CAST({t} AS TIMESTAMP) END"


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


_R_TUPLE = ["restaurant_name", "city", "rating", "rating_count", "cuisine", "address"]
_O_TUPLE = [
    "customer_id", "driver_id", "restaurant_id", "quantity", "payment_method", "order_status",
    "order_time", "delivery_duration_minutes",
]

def clean_sql(order_extra: tuple[str, ...] = ()) -> str:
    """WITH clause defining clean_restaurants, clean_orders and detail over the raw tables.

    ``order_extra`` raw order columns are carried on clean_orders from the
    winning row, breaking ties after the nine fact columns.
    """
    carried = "".join(f"{c}, " for c in order_extra)
    tie_break = _desc(list(_O_TUPLE) + list(order_extra))
    return f"""
WITH r_ranked AS (
  SELECT restaurant_id, {", ".join(_R_TUPLE)},
         row_number() OVER (PARTITION BY restaurant_id ORDER BY {_desc(_R_TUPLE)}) AS rn
  FROM restaurant_master
), clean_restaurants AS (
  SELECT restaurant_id, restaurant_name, city, {number_sql("rating")} AS rating,
         {number_sql("rating_count")} AS rating_count, cuisine, address
  FROM r_ranked WHERE rn = 1
), o_ranked AS (
  SELECT order_id, {carried}{", ".join(_O_TUPLE)},
         row_number() OVER (PARTITION BY order_id ORDER BY {tie_break}) AS rn
  FROM food_orders
), clean_orders AS (
  SELECT order_id, customer_id, driver_id, restaurant_id, {number_sql("quantity")} AS quantity,
         payment_method, order_status, {time_sql("order_time")} AS order_time,
         {number_sql("delivery_duration_minutes")} AS delivery_duration_minutes{"".join(f", {c}" for c in order_extra)}
  FROM o_ranked WHERE rn = 1
), detail AS (
  SELECT o.restaurant_id, o.order_id, o.customer_id, o.driver_id, o.quantity, o.payment_method,
         o.order_status, o.order_time, o.delivery_duration_minutes, r.restaurant_name, r.city,
         r.rating, r.rating_count, r.cuisine, r.address,
         CAST(year(o.order_time) AS INTEGER) AS order_year,
         CAST(month(o.order_time) AS INTEGER) AS order_month,
         CAST(hour(o.order_time) AS INTEGER) AS order_hour
  FROM clean_orders o LEFT JOIN clean_restaurants r ON o.restaurant_id = r.restaurant_id
)"""


CLEAN_SQL = clean_sql()


def with_clean(select_sql: str, more_ctes: str = "") -> str:
    """Prefix a SELECT with ``CLEAN_SQL`` (and optional extra CTEs starting with a comma)."""
    return f"{CLEAN_SQL}{more_ctes}\n{select_sql}"
