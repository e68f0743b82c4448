"""Count and delivery-time reports over cleaned orders and the restaurant dimension.

Every report groups orders by a few keys and counts non-NULL order ids (so the
single NULL-id order adds 0 but still forms its group), optionally with mean
delivery minutes.

``rollup`` is the one generic aggregate behind them.  Keys that live on the
order (status, payment method, calendar parts, restaurant_id, customer_id ...)
are grouped directly.  When a key lives on the restaurant (city, cuisine, name,
rating), orders are first pre-aggregated per ``restaurant_id`` and order-side
keys, and only those partial rows are joined to the dimension and aggregated
again.  The partial aggregate runs map-side, so the fact table is never
shuffled for the join, and a restaurant taking a third of all orders arrives at
the join as one row per map task.  The result equals grouping the joined detail
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns the detail table takes from the restaurant dimension.
DIMENSION_ATTRIBUTES = ["restaurant_name", "city", "rating", "rating_count", "cuisine", "address"]

TOTAL = "total_orders"
ROWS = "n_rows"
TIMED = "n_timed"
DURATION_SUM = "_duration_sum"
CANCELLED = "cancelled"
COMPLETED = "completed"


def _partial_measures(delivery: bool, statuses: bool) -> list[Column]:
    measures = [F.count("order_id").alias(TOTAL), F.count(F.lit(1)).alias(ROWS)]
    if delivery:
        measures += [
            F.count("delivery_duration_minutes").alias(TIMED),
            F.sum("delivery_duration_minutes").alias(DURATION_SUM),
        ]
    if statuses:
        with_id = F.col("order_id").isNotNull()
        measures += [
            F.count_if(with_id & (F.col("order_status") == "Cancelled")).alias(CANCELLED),
            F.count_if(with_id & (F.col("order_status") == "Completed")).alias(COMPLETED),
        ]
    return measures


def _final_measures(delivery: bool, statuses: bool) -> list[Column]:
    names = [TOTAL, ROWS] + ([TIMED, DURATION_SUM] if delivery else []) + ([CANCELLED, COMPLETED] if statuses else [])
    return [(F.sum(n).cast("double") if n == DURATION_SUM else F.sum(n)).alias(n) for n in names]


def _with_mean(df: DataFrame, delivery: bool) -> DataFrame:
    if not delivery:
        return df
    return df.withColumn(
        "avg_delivery_duration",
        F.when(F.col(TIMED) > 0, F.col(DURATION_SUM) / F.col(TIMED)),
    ).drop(DURATION_SUM)


def rollup(
    orders: DataFrame,
    restaurants: DataFrame | None,
    keys: Sequence[str],
    delivery: bool = False,
    statuses: bool = False,
) -> DataFrame:
    """Group cleaned orders (with time parts) by ``keys``.

    Returns ``keys`` plus total_orders and n_rows (all rows, NULL ids too);
    with ``delivery`` also n_timed and avg_delivery_duration (NULL when no
    duration); with ``statuses`` also the cancelled and completed counts.
    Keys that ``orders`` lacks (restaurant attributes such as city, or ones
    derived from them) are looked up in ``restaurants`` by exact restaurant_id
    text, NULL for unmatched orders.
    """
    keys = list(keys)
    dim_keys = [k for k in keys if k not in orders.columns]
    order_keys = [k for k in keys if k in orders.columns]
    partial = _partial_measures(delivery, statuses)
    if not dim_keys:
        return _with_mean(orders.groupBy(*order_keys).agg(*partial), delivery)
    if restaurants is None:
        raise ValueError(f"keys {dim_keys} need the restaurant dimension")
    lookup = restaurants.select("restaurant_id", *dim_keys)
    by_restaurant_keys = ["restaurant_id"] + [k for k in order_keys if k != "restaurant_id"]
    per_restaurant = orders.groupBy(*by_restaurant_keys).agg(*partial)
    joined = per_restaurant.join(lookup, "restaurant_id", "left")
    final = joined.groupBy(*keys).agg(*_final_measures(delivery, statuses))
    return _with_mean(final, delivery)


def count_report(orders: DataFrame, restaurants: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """keys + total_orders: orders per group, NULL keys forming their own group."""
    return rollup(orders, restaurants, keys).select(*keys, TOTAL)


def delivery_report(orders: DataFrame, restaurants: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """keys + n_timed + avg_delivery_duration (unrounded, cancelled orders included)."""
    return rollup(orders, restaurants, keys, delivery=True).select(*keys, TIMED, "avg_delivery_duration")


def by_count_desc(keys: Sequence[str]) -> list[Column]:
    """Report order: total_orders descending, ties by the keys ascending, NULL first."""
    return [F.col(TOTAL).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def by_keys_asc(keys: Sequence[str]) -> list[Column]:
    """Report order: keys ascending, NULL first."""
    return [F.col(k).asc_nulls_first() for k in keys]


def by_mean_desc(keys: Sequence[str]) -> list[Column]:
    """Report order: mean descending with NULL last, ties by the keys ascending."""
    return [F.col("avg_delivery_duration").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


# The eight reports of the batch job: name -> (group keys, sort order, measure).
BATCH_REPORTS = {
    "orders_by_city": (["city"], "count"),
    "orders_by_cuisine": (["cuisine"], "count"),
    "orders_by_status": (["order_status"], "count"),
    "payment_method_summary": (["payment_method"], "count"),
    "avg_delivery_by_city": (["city"], "mean"),
    "top_restaurants": (["restaurant_name", "city", "cuisine", "rating"], "count"),
    "orders_by_month": (["order_year", "order_month"], "time"),
    "orders_by_hour": (["order_hour"], "time"),
}


def batch_report(name: str, orders: DataFrame, restaurants: DataFrame | None) -> tuple[DataFrame, list[Column]]:
    """One of the eight batch reports and the order its file is written in."""
    keys, kind = BATCH_REPORTS[name]
    if kind == "mean":
        report = rollup(orders, restaurants, keys, delivery=True).select(*keys, "avg_delivery_duration")
        return report, by_mean_desc(keys)
    report = count_report(orders, restaurants, keys)
    return report, by_count_desc(keys) if kind == "count" else by_keys_asc(keys)


def batch_report_from_detail(name: str, detail: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The same report computed straight from materialized detail rows."""
    keys, kind = BATCH_REPORTS[name]
    grouped = detail.groupBy(*keys)
    if kind == "mean":
        return grouped.agg(F.avg("delivery_duration_minutes").alias("avg_delivery_duration")), by_mean_desc(keys)
    report = grouped.agg(F.count("order_id").alias(TOTAL))
    return report, by_count_desc(keys) if kind == "count" else by_keys_asc(keys)


def share_within(df: DataFrame, part: str, by: Sequence[str], name: str) -> DataFrame:
    """``part`` divided by its sum over the rows sharing ``by``; NULL when that sum is 0.

    The window partitions aggregated rows, so each group holds only its
    sub-groups (e.g. a city's few payment methods), never raw orders.
    """
    total = F.sum(part).over(Window.partitionBy(*by))
    return df.withColumn(name, F.when(total > 0, F.col(part) / total))

