"""How many drivers and kitchens are needed: deliveries under way at once, and next week's orders."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.parsing import utc_date
from tiffin.operators import reports as R
from tiffin.plans.inputs import cleaned_inputs, with_clean

HOUR_MICROS = 3_600_000_000
# Longer deliveries count as never ending, so that their end stays within a long.
ENDLESS_MICROS = 4e18


def peak_deliveries_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and date: the most deliveries under way when one is placed, and the first time that happens.

    Placed and ended deliveries are summed per instant.  Running totals are
    taken within an hour of a city, and on top of the totals of its earlier hours.
    """
    inputs = cleaned_inputs(spark, tables_dir)
    micros = F.round(F.col("delivery_duration_minutes") * 60e6)
    length = F.when(micros > ENDLESS_MICROS, F.lit(ENDLESS_MICROS)).otherwise(micros).cast("long")
    runs = inputs.orders.where("order_id IS NOT NULL AND order_time IS NOT NULL").select(
        "restaurant_id", F.unix_micros("order_time").alias("start"), length.alias("length")
    ).where("length > 0")
    located = runs.join(inputs.restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
    steps = located.select("city", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct((F.col("start") + F.col("length")).alias("at"), F.lit(-1).alias("step")),
    )).alias("s"))
    instants = steps.groupBy("city", F.col("s.at").alias("at")).agg(F.sum("s.step").alias("net"), F.max("s.step").alias("placed"))
    instants = instants.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    earlier = Window.partitionBy("city").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("city", "hour").agg(F.sum("net").alias("net")).select(
        F.col("city").alias("_city"), F.col("hour").alias("_hour"), F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before")
    )
    within = F.sum("net").over(Window.partitionBy("city", "hour").orderBy("at"))
    running = instants.withColumn("within", within).where("placed = 1").join(
        hours, F.col("city").eqNullSafe(F.col("_city")) & (F.col("hour") == F.col("_hour"))
    )
    moments = running.select("city", F.timestamp_micros("at").alias("at"), F.floor(F.col("at") / (24 * HOUR_MICROS)).cast("int").alias("day"),
                             (F.col("before") + F.col("within")).alias("under_way"), (-F.col("at")).alias("_early"))
    best = moments.groupBy("city", "day").agg(F.max(F.struct("under_way", "_early", "at")).alias("best"))
    return best.select("city", F.date_from_unix_date("day").alias("order_date"), F.col("best.under_way").alias("peak_deliveries"), F.col("best.at").alias("peak_at"))


PEAK_DELIVERIES_BY_CITY_SQL = with_clean(
    """SELECT city, CAST(instant AS DATE) AS order_date, CAST(max(under_way) AS BIGINT) AS peak_deliveries, arg_max(instant, (under_way, -epoch_us(instant))) AS peak_at
       FROM (SELECT city, instant, max(step) AS placed, sum(sum(step)) OVER (PARTITION BY city ORDER BY instant) AS under_way
             FROM (SELECT city, start AS instant, 1 AS step FROM runs UNION ALL SELECT city, start + to_microseconds(length), -1 FROM runs)
             GROUP BY city, instant)
       WHERE placed = 1 GROUP BY 1, 2""",
    """, runs AS (SELECT city, order_time AS start, CAST(round(delivery_duration_minutes * 60e6) AS BIGINT) AS length FROM detail
                  WHERE order_id IS NOT NULL AND order_time IS NOT NULL AND round(delivery_duration_minutes * 60e6) > 0)""",
)

FIRST_FORECAST = datetime.date(2025, 12, 25)
FORECAST_DAYS = 7
LEARNED_DAYS = 28


def forecast_hourly_orders_by_city(spark: SparkSession, tables_dir: str, first: datetime.date = FIRST_FORECAST) -> DataFrame:
    """Per city, date and hour of the week from ``first``: the orders placed and those forecast.

    The forecast is the city's mean at that hour over the 28 dates before
    ``first``.  Every city with an earlier order has all hours of the week.
    """
    inputs = cleaned_inputs(spark, tables_dir)
    dated = inputs.orders.where("order_id IS NOT NULL AND order_time IS NOT NULL").withColumn("order_date", utc_date("order_time"))
    counts = R.count_report(dated, inputs.restaurants, ["city", "order_date", "order_hour"])
    start, none = F.lit(first), F.lit(0.0)
    week = F.explode(F.sequence(start, F.date_add(start, FORECAST_DAYS - 1))).alias("order_date")
    past = counts.where(F.col("order_date") < start)
    learned = past.where(F.col("order_date") >= F.date_sub(start, LEARNED_DAYS)).groupBy("city", "order_hour").agg((F.sum(R.TOTAL) / LEARNED_DAYS).alias("mean"))
    hours = past.select("city").distinct().select("city", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("order_hour"))
    parts = [
        hours.select("city", week, "order_hour", F.lit(0).cast("long").alias("actual"), none.alias("forecast"), F.lit(True).alias("known")),
        learned.select("city", week, "order_hour", F.lit(0).cast("long"), "mean", F.lit(True)),
        counts.where(F.col("order_date").between(start, F.date_add(start, FORECAST_DAYS - 1))).select("city", "order_date", "order_hour", R.TOTAL, none, F.lit(False)),
    ]
    slots = parts[0].union(parts[1]).union(parts[2]).groupBy("city", "order_date", "order_hour")
    summed = slots.agg(F.sum("actual").alias("actual_orders"), F.sum("forecast").alias("forecast_orders"), F.max("known").alias("known"))
    return summed.where("known").drop("known")


FORECAST_HOURLY_ORDERS_BY_CITY_SQL = with_clean(
    f"""SELECT c.city, CAST(d AS DATE) AS order_date, CAST(h AS INTEGER) AS order_hour,
               count(*) FILTER (WHERE CAST(o.order_time AS DATE) = CAST(d AS DATE)) AS actual_orders,
               count(*) FILTER (WHERE o.order_time < DATE '{FIRST_FORECAST}') / {LEARNED_DAYS}.0 AS forecast_orders
        FROM (SELECT DISTINCT city FROM timed WHERE order_time < DATE '{FIRST_FORECAST}') c
        CROSS JOIN generate_series(DATE '{FIRST_FORECAST}', DATE '{FIRST_FORECAST}' + {FORECAST_DAYS - 1}, INTERVAL 1 DAY) days(d)
        CROSS JOIN range(24) hours(h)
        LEFT JOIN timed o ON o.city IS NOT DISTINCT FROM c.city AND o.order_hour = h AND o.order_time >= DATE '{FIRST_FORECAST}' - {LEARNED_DAYS}
        GROUP BY 1, 2, 3""",
    ", timed AS (SELECT city, order_time, order_hour FROM detail WHERE order_id IS NOT NULL AND order_time IS NOT NULL)",
)
