"""Cleaning: keep the needed columns, one row per key, typed values.

Deduplication is an aggregate, not a window: ``groupBy(key).agg(max(struct))``
plans as a partial (map-side) plus final aggregate.  That matters twice at
scale.  A hot key, such as the single group of NULL order ids or a block of
verbatim copies, collapses to one row per map task before the shuffle, so no
reducer receives a whole hot group.  And the optimizer knows the result is
unique per key, so a left join against it can be removed where a report does
not read its columns.

The winner is the greatest raw tuple of the kept columns, compared column by
column as text by code point with NULL lowest, so repeats, row order and
partitioning never change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.parsing import parse_number, parse_order_time

# Columns the restaurant dimension keeps, key first.
RESTAURANT_COLUMNS = [
    "restaurant_id", "restaurant_name", "city", "rating", "rating_count", "cuisine", "address",
]

# Columns the order fact keeps, key first.
ORDER_COLUMNS = [
    "order_id", "customer_id", "driver_id", "restaurant_id", "quantity", "payment_method",
    "order_status", "order_time", "delivery_duration_minutes",
]


def dedup_by_key(df: DataFrame, key: str, tuple_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` value (NULL keys form one group).

    The surviving row is the one whose ``tuple_columns`` (default: all other
    columns, in order) are greatest, NULL lowest.  Output keeps ``df``'s column
    order.
    """
    rest = [c for c in df.columns if c != key]
    order = list(tuple_columns) if tuple_columns is not None else rest
    carried = [c for c in rest if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + carried])).alias("_winner")
    return df.groupBy(key).agg(winner).select(key, *[F.col(f"_winner.{c}").alias(c) for c in rest])


def select_restaurants(raw: DataFrame) -> DataFrame:
    """The seven dimension columns, bound by name; extra columns are ignored."""
    return raw.select(*RESTAURANT_COLUMNS)


def select_orders(raw: DataFrame) -> DataFrame:
    """The nine fact columns, bound by name; extra columns are ignored."""
    return raw.select(*ORDER_COLUMNS)


def cast_restaurants(df: DataFrame) -> DataFrame:
    """rating and rating_count to DOUBLE under the strict number rule."""
    return df.withColumns({"rating": parse_number("rating"), "rating_count": parse_number("rating_count")})


def cast_orders(df: DataFrame) -> DataFrame:
    """quantity and duration to DOUBLE, order_time to TIMESTAMP; unparsable text gives NULL."""
    return df.withColumns(
        {
            "quantity": parse_number("quantity"),
            "order_time": parse_order_time("order_time"),
            "delivery_duration_minutes": parse_number("delivery_duration_minutes"),
        }
    )


def dedup_restaurants(df: DataFrame) -> DataFrame:
    """One row per restaurant_id text; case and spaces matter."""
    return dedup_by_key(df, "restaurant_id")


def dedup_orders(df: DataFrame) -> DataFrame:
    """One row per order_id text; all NULL-id rows give a single row."""
    return dedup_by_key(df, "order_id")


def clean_restaurants(raw: DataFrame) -> DataFrame:
    """Restaurant master to the typed dimension, one row per restaurant_id.

    Columns are pruned before the dedup so the aggregate carries only what the
    dimension keeps; casts run after it, on the winning raw text.
    """
    return cast_restaurants(dedup_restaurants(select_restaurants(raw)))


def clean_orders(raw: DataFrame) -> DataFrame:
    """Raw orders to the typed fact, one row per order_id."""
    return cast_orders(dedup_orders(select_orders(raw)))


def clean_orders_with(raw: DataFrame, extra: list[str]) -> DataFrame:
    """``clean_orders`` plus raw ``extra`` columns taken from the same winning row.

    The winner is still decided by the nine fact columns alone; the extra
    columns only break ties between rows equal on those.
    """
    kept = raw.select(*ORDER_COLUMNS, *extra)
    return cast_orders(dedup_by_key(kept, "order_id", ORDER_COLUMNS[1:]))
