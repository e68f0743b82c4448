"""Customer, driver and calendar activity over the cleaned orders and the feed.

Windows here always run over already-aggregated rows (a customer's distinct
months, a city's dates or months), never over raw orders, so a window
partition stays small even for the busiest city or customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.parsing import parse_order_time, utc_date
from tiffin.operators import reports as R
from tiffin.plans.inputs import cleaned_inputs, time_sql, with_clean
from tiffin.session import fresh_dir
from tiffin.sources.tables import ORDER_EVENTS, load_table


def customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer_id: orders, first and last order time."""
    orders = cleaned_inputs(spark, tables_dir).orders
    return orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )


CUSTOMER_ORDER_COUNTS_SQL = with_clean(
    """SELECT customer_id, count(order_id) AS total_orders, min(order_time) AS first_order_time,
              max(order_time) AS last_order_time FROM clean_orders GROUP BY customer_id"""
)


def driver_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver_id: orders, completed orders and mean delivery minutes."""
    orders = cleaned_inputs(spark, tables_dir).orders
    rolled = R.rollup(orders, None, ["driver_id"], delivery=True, statuses=True)
    return rolled.select("driver_id", R.TOTAL, R.COMPLETED, "avg_delivery_duration")


DRIVER_WORKLOAD_SQL = with_clean(
    """SELECT driver_id, count(order_id) AS total_orders,
              count(order_id) FILTER (WHERE order_status = 'Completed') AS completed,
              avg(delivery_duration_minutes) AS avg_delivery_duration
       FROM clean_orders GROUP BY driver_id"""
)


def _month_index(ts: str) -> F.Column:
    return F.year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first-order month and how many are active k months later.

    Orders reduce to distinct (customer, month) pairs first; the cohort of each
    pair is the minimum month over the customer's pairs, a window over at most
    one row per month of activity.
    """
    orders = cleaned_inputs(spark, tables_dir).orders.where(
        F.col("order_id").isNotNull() & F.col("order_time").isNotNull()
    )
    pairs = orders.select("customer_id", _month_index("order_time").alias("m")).distinct()
    with_cohort = pairs.withColumn("cohort", F.min("m").over(Window.partitionBy("customer_id")))
    active = with_cohort.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.select(
        (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        size.alias("cohort_size"),
        "active_customers",
    )


CUSTOMER_COHORT_RETENTION_SQL = with_clean(
    """, pairs AS (
         SELECT DISTINCT customer_id, year(order_time) * 12 + month(order_time) - 1 AS m FROM clean_orders
         WHERE order_id IS NOT NULL AND order_time IS NOT NULL
       ), cohorts AS (SELECT customer_id, min(m) AS cohort FROM pairs GROUP BY customer_id)
       SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
              CAST(p.m - c.cohort AS INTEGER) AS month_offset,
              (SELECT count(*) FROM cohorts c2 WHERE c2.cohort = c.cohort) AS cohort_size,
              count(*) AS active_customers
       FROM pairs p JOIN cohorts c USING (customer_id) GROUP BY c.cohort, p.m - c.cohort"""
)


def orders_7day_rolling_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and active date: that day's orders and the sum over it and the six days before."""
    inputs = cleaned_inputs(spark, tables_dir)
    dated = inputs.orders.where(F.col("order_time").isNotNull()).withColumn("order_date", utc_date("order_time"))
    days = R.count_report(dated, inputs.restaurants, ["city", "order_date"]).withColumnRenamed(R.TOTAL, "day_orders")
    w = Window.partitionBy("city").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return days.withColumn("rolling_7day", F.sum("day_orders").over(w))


ORDERS_7DAY_ROLLING_BY_CITY_SQL = with_clean(
    """SELECT city, order_date, day_orders,
              sum(day_orders) OVER (PARTITION BY city ORDER BY order_date
                                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_7day
       FROM (SELECT city, CAST(order_time AS DATE) AS order_date, count(order_id) AS day_orders
             FROM detail WHERE order_time IS NOT NULL GROUP BY 1, 2)"""
)


def month_over_month_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: orders, the previous calendar month's orders (0 if none) and growth."""
    inputs = cleaned_inputs(spark, tables_dir)
    months = R.count_report(inputs.orders, inputs.restaurants, ["city", "order_year", "order_month"]).where(
        F.col("order_month").isNotNull()
    )
    m = F.col("order_year") * 12 + F.col("order_month") - 1
    w = Window.partitionBy("city").orderBy(m)
    prev = F.when(F.lag(m).over(w) == m - 1, F.lag(R.TOTAL).over(w)).otherwise(F.lit(0)).cast("bigint")
    with_prev = months.withColumn("prev_orders", prev)
    growth = F.when(
        F.col("prev_orders") > 0, (F.col(R.TOTAL) - F.col("prev_orders")) / F.col("prev_orders")
    )
    return with_prev.withColumn("growth", growth)


MONTH_OVER_MONTH_BY_CITY_SQL = with_clean(
    """, months AS (
         SELECT city, order_year, order_month, count(order_id) AS total_orders FROM detail
         WHERE order_month IS NOT NULL GROUP BY 1, 2, 3)
       SELECT a.city, a.order_year, a.order_month, a.total_orders, coalesce(b.total_orders, 0) AS prev_orders,
              CASE WHEN coalesce(b.total_orders, 0) > 0
                   THEN (a.total_orders - b.total_orders) / b.total_orders END AS growth
       FROM months a LEFT JOIN months b
         ON a.city IS NOT DISTINCT FROM b.city
        AND b.order_year * 12 + b.order_month = a.order_year * 12 + a.order_month - 1"""
)


def fulfilment_times(events: DataFrame) -> DataFrame:
    """Per feed order with both a 'Preparing' and a 'Completed' record: first to last, in minutes."""
    parsed = events.where(F.col("order_id").isNotNull()).withColumn("_t", parse_order_time("order_time")).where(
        F.col("_t").isNotNull()
    )
    per_order = parsed.groupBy("order_id").agg(
        F.min(F.when(F.col("order_status") == "Preparing", F.col("_t"))).alias("placed_at"),
        F.max(F.when(F.col("order_status") == "Completed", F.col("_t"))).alias("completed_at"),
    )
    done = per_order.where(F.col("placed_at").isNotNull() & F.col("completed_at").isNotNull())
    minutes = (F.unix_micros("completed_at") - F.unix_micros("placed_at")) / F.lit(60_000_000.0)
    return done.withColumn("minutes", minutes)


def feed_fulfilment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from the first 'Preparing' record to the 'Completed' record per feed order."""
    return fulfilment_times(load_table(spark, tables_dir, ORDER_EVENTS))


FEED_FULFILMENT_TIMES_SQL = f"""
SELECT order_id, placed_at, completed_at, (epoch_us(completed_at) - epoch_us(placed_at)) / 60000000.0 AS minutes FROM (
  SELECT order_id,
         min(t) FILTER (WHERE order_status = 'Preparing') AS placed_at,
         max(t) FILTER (WHERE order_status = 'Completed') AS completed_at
  FROM (SELECT order_id, order_status, {time_sql("order_time")} AS t FROM order_events WHERE order_id IS NOT NULL)
  WHERE t IS NOT NULL GROUP BY order_id)
WHERE placed_at IS NOT NULL AND completed_at IS NOT NULL"""


def status_transitions(records: DataFrame, slices: DataFrame | None = None) -> DataFrame:
    """Counts of consecutive status pairs (from_status, to_status) per order, by emit_seq.

    ``slices`` is ``records`` range-partitioned by (order_id, emit_seq) with
    the partition index in ``_p``, written out so the index is fixed.  The
    previous record of a row is found inside its slice (a window over that
    slice only) or, for a slice's first row, as the last record of the
    order's previous slice, so an order with a great many records is spread
    over many tasks.  An order's first record pairs with a NULL from_status.
    """
    rows = slices if slices is not None else records.withColumn("_p", F.lit(0))
    w_local = Window.partitionBy("order_id", "_p").orderBy("emit_seq")
    local = rows.withColumn("_prev", F.lag("order_status").over(w_local)).withColumn(
        "_first", F.row_number().over(w_local) == 1
    )
    chunks = rows.groupBy("order_id", "_p").agg(F.max_by("order_status", "emit_seq").alias("_last"))
    carry = chunks.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("order_id").orderBy("_p"))
    ).select("order_id", "_p", "_carry")
    joined = local.join(carry, ["order_id", "_p"], "left")
    previous = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    pairs = joined.select(previous.alias("from_status"), F.col("order_status").alias("to_status"))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def feed_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How feed orders move through statuses: consecutive status pairs by emit_seq, counted.

    Repeated deliveries (same emit_seq) count once; records without an order
    id are left out.
    """
    events = load_table(spark, tables_dir, ORDER_EVENTS)
    records = events.where(F.col("order_id").isNotNull()).select("order_id", "emit_seq", "order_status").dropDuplicates(
        ["emit_seq"]
    )
    partitions = spark.sparkContext.defaultParallelism
    path = fresh_dir(spark, "feed_status_transitions")
    records.repartitionByRange(partitions, "order_id", "emit_seq").withColumn(
        "_p", F.spark_partition_id()
    ).write.parquet(path)
    return status_transitions(records, spark.read.parquet(path))


FEED_STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT lag(order_status) OVER (PARTITION BY order_id ORDER BY emit_seq) AS from_status, order_status AS to_status
  FROM (SELECT DISTINCT order_id, emit_seq, order_status FROM order_events WHERE order_id IS NOT NULL))
GROUP BY from_status, to_status"""
