"""Incremental jobs: keep results current as new order data arrives.

``process_order_batch`` keeps orders_by_city up to date batch by batch without
recounting earlier batches.  Two change logs live in a state folder: the winning
raw record of every order, and the number of orders per restaurant.  A batch
appends the new winners of its own orders, and by how much they change the
counts.  Cities are looked up when the report is read, so a changed restaurant
master moves earlier orders too.

``merge_order_updates`` upserts the latest feed record of each order into the
cleaned batch orders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.clean import ORDER_COLUMNS, cast_orders, clean_orders, dedup_orders, select_orders
from tiffin.operators.clean import clean_restaurants as clean_restaurant_rows
from tiffin.plans.inputs import number_sql, time_sql, with_clean
from tiffin.session import work_dir
from tiffin.sources.tables import FOOD_ORDERS, ORDER_EVENTS, RESTAURANT_MASTER, load_table
from tiffin.sources.versioned import append_changes, committed_versions, read_log, upsert_rows, write_version


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once under the state folder and read it back, so later steps reuse it."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _restaurant_counts(winners: DataFrame, sign: int) -> DataFrame:
    """Orders and rows per restaurant_id; only orders with an id count as orders."""
    return winners.groupBy("restaurant_id").agg(
        (F.count("order_id") * sign).alias("total_orders"), (F.count(F.lit(1)) * sign).alias("n_rows")
    )


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("restaurant_id").agg(
        F.sum("total_orders").alias("total_orders"), F.sum("n_rows").alias("n_rows")
    )


def fold_batch(
    spark: SparkSession,
    state: str,
    number: int,
    batch: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    count: Callable[[DataFrame, int], DataFrame],
    add_up: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fold one batch of order records into the state; returns the counts over all orders after it.

    ``merge`` keeps one record per order_id, ``count`` counts such records (times
    1 or -1), and ``add_up`` sums counts.  Two change logs are kept: the record of
    every order, and the counts.  A batch appends its own orders' records and by
    how much they change the counts.  Using the last number again replaces that
    batch, so a replay changes nothing.
    """
    winners_log, counts_log, staging = f"{state}/winners", f"{state}/restaurant_counts", f"{state}/batches/{number}"
    batch = _staged(spark, merge(batch), f"{staging}/batch")
    ids = batch.select(F.col("order_id").alias("_id"))
    earlier = read_log(spark, winners_log, batch.schema, below=number)
    touched = earlier.join(ids, F.col("order_id").eqNullSafe(F.col("_id")), "left_semi")
    old = _staged(spark, merge(touched), f"{staging}/old")
    new = _staged(spark, merge(old.unionByName(batch)), f"{staging}/new")

    change = add_up(count(new, 1).unionByName(count(old, -1)))
    append_changes(spark, counts_log, number, change, add_up)
    append_changes(spark, winners_log, number, new, merge)
    return add_up(read_log(spark, counts_log, change.schema, below=number + 1)).where("n_rows > 0")


def process_order_batch(
    spark: SparkSession, state_dir: str, batch_number: int, raw_orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Fold one batch of raw orders into the state; returns orders_by_city after it.

    ``restaurants`` is the cleaned dimension.  ``batch_number`` must grow from
    batch to batch; using the last number again replaces that batch.
    """
    counts = fold_batch(
        spark, state_dir.rstrip("/"), batch_number, select_orders(raw_orders), dedup_orders, _restaurant_counts, _summed
    )
    located = counts.join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
    return located.groupBy("city").agg(F.sum("total_orders").alias("total_orders"))


# --- feed updates into the batch orders -------------------------------------------


def latest_feed_records(events: DataFrame) -> DataFrame:
    """Per non-NULL order_id, its feed record with the greatest emit_seq, cast as cleaned orders."""
    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    latest = events.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("emit_seq", *rest)).alias("_latest")
    )
    return cast_orders(latest.select("order_id", *[F.col(f"_latest.{c}").alias(c) for c in rest]))


def merge_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Base rows (source 'batch') with every updated id replaced by its update (source 'feed')."""
    return upsert_rows(base.withColumn("source", F.lit("batch")), updates.withColumn("source", F.lit("feed")), "order_id")


def merge_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest feed records into the cleaned batch orders and write them as the table's next version.

    The new version takes the place of the old one, which stays readable for
    those who still use it.
    """
    table = work_dir(spark, "merged_orders")
    base = clean_orders(load_table(spark, tables_dir, FOOD_ORDERS))
    updates = latest_feed_records(load_table(spark, tables_dir, ORDER_EVENTS))
    number = max(committed_versions(spark, table), default=-1) + 1
    return write_version(spark, table, number, lambda _: merge_updates(base, updates))


def restaurants_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned restaurant dimension of a folder of landed tables."""
    return clean_restaurant_rows(load_table(spark, tables_dir, RESTAURANT_MASTER))


MERGE_ORDER_UPDATES_SQL = with_clean(
    """SELECT *, 'batch' AS source FROM clean_orders c
       WHERE c.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM updates u WHERE u.order_id = c.order_id)
       UNION ALL SELECT *, 'feed' AS source FROM updates""",
    f""", updates AS (
  SELECT order_id, customer_id, driver_id, restaurant_id, {number_sql("quantity")} AS quantity, payment_method,
         order_status, {time_sql("order_time")} AS order_time,
         {number_sql("delivery_duration_minutes")} AS delivery_duration_minutes
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY emit_seq DESC) AS rn
        FROM order_events WHERE order_id IS NOT NULL)
  WHERE rn = 1)""",
)
