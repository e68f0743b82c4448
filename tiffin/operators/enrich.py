"""Enrichment: attach restaurant attributes and calendar parts to each order.

The join is a many-to-one left equi-join on the exact restaurant_id text.
No broadcast is forced: the optimizer broadcasts the dimension only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and, under
adaptive execution, when its measured shuffle output is under the adaptive
threshold.  Beyond that it is a sort-merge join, and adaptive skew handling
splits the partitions of hot restaurants on the order side (a left outer join
may split its left side), so one restaurant taking a third of all orders is
spread over many tasks, each joined with that restaurant's single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.parsing import utc_date, utc_hour

# Columns of the detail table, in order.
DETAIL_COLUMNS = [
    "restaurant_id", "order_id", "customer_id", "driver_id", "quantity", "payment_method",
    "order_status", "order_time", "delivery_duration_minutes", "restaurant_name", "city",
    "rating", "rating_count", "cuisine", "address", "order_year", "order_month", "order_hour",
]

# Declared schema of the detail table, used to read an exported copy back.
DETAIL_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype, True)
        for name, dtype in [
            ("restaurant_id", T.StringType()), ("order_id", T.StringType()), ("customer_id", T.StringType()),
            ("driver_id", T.StringType()), ("quantity", T.DoubleType()), ("payment_method", T.StringType()),
            ("order_status", T.StringType()), ("order_time", T.TimestampType()),
            ("delivery_duration_minutes", T.DoubleType()), ("restaurant_name", T.StringType()),
            ("city", T.StringType()), ("rating", T.DoubleType()), ("rating_count", T.DoubleType()),
            ("cuisine", T.StringType()), ("address", T.StringType()), ("order_year", T.IntegerType()),
            ("order_month", T.IntegerType()), ("order_hour", T.IntegerType()),
        ]
    ]
)


def enrich_orders(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Left-join cleaned orders to the cleaned dimension by restaurant_id.

    Unmatched orders (NULL, unknown, space- or zero-prefixed ids) keep NULL
    restaurant columns.  The dimension must be unique per restaurant_id, as
    ``clean_restaurants`` makes it, so the row count is preserved.
    """
    return orders.join(restaurants, on="restaurant_id", how="left")


def add_time_parts(df: DataFrame, ts: str = "order_time") -> DataFrame:
    """Append order_year, order_month (1-12) and order_hour (0-23) of ``ts`` in UTC, whatever the session's time zone is."""
    date = utc_date(ts)
    return df.withColumns({"order_year": F.year(date), "order_month": F.month(date), "order_hour": utc_hour(ts)})


def build_detail(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Cleaned orders and restaurants to the 18-column detail table."""
    return add_time_parts(enrich_orders(orders, restaurants)).select(*DETAIL_COLUMNS)
