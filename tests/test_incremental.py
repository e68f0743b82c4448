"""Incremental city counts and the feed merge, against recomputing from scratch."""

from __future__ import annotations

from table_helpers import assert_same, duck_for, tables_dir
from pyspark.sql import functions as F

from tiffin.operators.clean import ORDER_COLUMNS
from tiffin.plans import incremental as I
from tiffin.plans import reports
from tiffin.session import fresh_dir
from tiffin.sources.tables import load_table


def _counts(df) -> dict:
    return {r["city"]: r["total_orders"] for r in df.collect()}


def test_batches_add_up_to_the_whole_table(spark):
    folder = tables_dir("odd")
    orders = load_table(spark, folder, "food_orders")
    restaurants = I.restaurants_for(spark, folder)
    state = fresh_dir(spark, "test", "incremental")
    # three batches cut by order time text; conflicting records of one order land in different batches
    cuts = [
        F.col("order_time").isNull() | (F.col("order_time") < "2025-05"),
        (F.col("order_time") >= "2025-05") & (F.col("order_time") < "2025-09"),
        F.col("order_time") >= "2025-09",
    ]
    for i, cut in enumerate(cuts, start=1):
        after = I.process_order_batch(spark, state, i, orders.where(cut), restaurants)
    whole = _counts(reports.orders_by_city(spark, folder))
    assert _counts(after) == whole
    again = I.process_order_batch(spark, state, 4, orders.where(cuts[1]), restaurants)
    assert _counts(again) == whole
    replay = I.process_order_batch(spark, state, 3, orders.where(cuts[2]), restaurants)
    assert _counts(replay) == whole


def test_merge_matches_sql(spark):
    folder = tables_dir("odd")
    once = I.merge_order_updates(spark, folder)
    assert_same(once, duck_for(folder), I.MERGE_ORDER_UPDATES_SQL)
    once_rows = sorted(map(tuple, once.collect()), key=str)
    twice = I.merge_updates(once.drop("source"), I.latest_feed_records(load_table(spark, folder, "order_events")))
    assert sorted(map(tuple, twice.collect()), key=str) == once_rows


def test_counts_follow_a_changed_master(spark):
    # made-up orders and restaurants: restaurant 1 moves between two batches
    rows = lambda ids: spark.createDataFrame([(i, "1") for i in ids], "order_id string, restaurant_id string")
    whole = lambda df: df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in ORDER_COLUMNS])
    master = lambda city: spark.createDataFrame([("1", city)], "restaurant_id string, city string")
    state = fresh_dir(spark, "test", "moved")
    I.process_order_batch(spark, state, 1, whole(rows(["a", "b"])), master("Old Town"))
    assert _counts(I.process_order_batch(spark, state, 2, whole(rows(["b", "c"])), master("New Town"))) == {"New Town": 3}
