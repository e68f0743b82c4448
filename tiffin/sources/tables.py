"""Names and schemas of the three raw inputs, and a Parquet loader.

The batch inputs are CSV exports, so every business column is text. When the
exports have already been landed as Parquet (one table per folder or file),
``load_table`` reads them with column pruning and filter pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESTAURANT_MASTER = "restaurant_master"
FOOD_ORDERS = "food_orders"
ORDER_EVENTS = "order_events"

# Columns of the restaurant export, in export order.
RESTAURANT_RAW_COLUMNS = [
    "restaurant_id", "restaurant_name", "city", "rating", "rating_count", "cost",
    "cuisine", "license_no", "link", "address", "menu",
]

# Columns of the order export, in export order.
ORDER_RAW_COLUMNS = [
    "order_id", "customer_id", "driver_id", "restaurant_id", "restaurant_name", "cuisine",
    "city", "quantity", "unit_price", "total_amount", "payment_method", "order_status",
    "order_time", "delivery_duration_minutes", "distance_km", "customer_rating",
]

# Columns the feed adds in front of each order record: the file it came in,
# when the file appeared, and the producer's running file number.
FEED_META_COLUMNS = ["source_file", "arrived_at", "emit_seq"]
FEED_COLUMNS = FEED_META_COLUMNS + ORDER_RAW_COLUMNS


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RESTAURANT_RAW_SCHEMA = text_schema(RESTAURANT_RAW_COLUMNS)
ORDER_RAW_SCHEMA = text_schema(ORDER_RAW_COLUMNS)
FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("emit_seq", T.LongType(), True),
    ]
    + list(ORDER_RAW_SCHEMA.fields)
)

RAW_SCHEMAS = {
    RESTAURANT_MASTER: RESTAURANT_RAW_SCHEMA,
    FOOD_ORDERS: ORDER_RAW_SCHEMA,
    ORDER_EVENTS: FEED_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of the workload.

    The three workload tables are read with their declared schema (columns
    bound by name, extra columns ignored, no footer-inference job); any other
    table with the schema its files carry.
    """
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
