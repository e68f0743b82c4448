"""Report jobs over the detail rows of the order workload.

Each job takes a session and the folder of landed tables and returns a
DataFrame.  The eight batch reports also write their sorted single-file CSV
under the shared work folder, as the batch job does.  Next to each job is the
same result stated in plain SQL (``*_SQL``) over the raw tables, used by the
tests as an independent statement of what the job computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.parsing import parse_number, strip_text, utc_date
from tiffin.operators import reports as R
from tiffin.plans.inputs import clean_sql, cleaned_inputs, number_sql, with_clean
from tiffin.session import fresh_dir, work_dir
from tiffin.sources.csv import write_report


def _written(spark: SparkSession, name: str, tables_dir: str) -> DataFrame:
    """Compute a batch report once, keep it as a Parquet table, write its sorted CSV file from that.

    The Parquet copy in the shared folder is what the caller gets back: it is
    lossless (CSV cannot tell empty text from NULL) and it cuts the lineage,
    so reading the result never reruns the cleaning.  It goes to a new folder
    per call, so a later run never pulls files from under an earlier result;
    the CSV report itself is replaced in place.
    """
    inputs = cleaned_inputs(spark, tables_dir)
    report, order_by = R.batch_report(name, inputs.orders, inputs.restaurants)
    table = fresh_dir(spark, "report_tables", name)
    report.write.mode("overwrite").parquet(table)
    report = spark.read.parquet(table)
    write_report(report, work_dir(spark, "reports", name), order_by)
    return report


def _count_sql(keys: str, where: str = "") -> str:
    return with_clean(f"SELECT {keys}, count(order_id) AS total_orders FROM detail {where} GROUP BY {keys}")


# --- the eight batch reports -------------------------------------------------


def orders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per restaurant city (exact text, NULL for unmatched orders), largest first."""
    return _written(spark, "orders_by_city", tables_dir)


def orders_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per whole cuisine text; 'A,B' and 'B,A' stay apart."""
    return _written(spark, "orders_by_cuisine", tables_dir)


def orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per order status text, cancelled included."""
    return _written(spark, "orders_by_status", tables_dir)


def payment_method_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per payment method text; no amounts."""
    return _written(spark, "payment_method_summary", tables_dir)


def avg_delivery_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean delivery minutes per city, slowest first, NULL mean last."""
    return _written(spark, "avg_delivery_by_city", tables_dir)


def top_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per (name, city, cuisine, rating) tuple, largest first, no row limit."""
    return _written(spark, "top_restaurants", tables_dir)


def orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per calendar month of order time, oldest first."""
    return _written(spark, "orders_by_month", tables_dir)


def orders_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per hour of day over all dates, in hour order."""
    return _written(spark, "orders_by_hour", tables_dir)


ORDERS_BY_CITY_SQL = _count_sql("city")
ORDERS_BY_CUISINE_SQL = _count_sql("cuisine")
ORDERS_BY_STATUS_SQL = _count_sql("order_status")
PAYMENT_METHOD_SUMMARY_SQL = _count_sql("payment_method")
AVG_DELIVERY_BY_CITY_SQL = with_clean(
    "SELECT city, avg(delivery_duration_minutes) AS avg_delivery_duration FROM detail GROUP BY city"
)
TOP_RESTAURANTS_SQL = _count_sql("restaurant_name, city, cuisine, rating")
ORDERS_BY_MONTH_SQL = _count_sql("order_year, order_month")
ORDERS_BY_HOUR_SQL = _count_sql("order_hour")


# --- more breakdowns ---------------------------------------------------------


def _count(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    inputs = cleaned_inputs(spark, tables_dir)
    return R.count_report(inputs.orders, inputs.restaurants, keys)


def orders_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per city and calendar month."""
    return _count(spark, tables_dir, ["city", "order_year", "order_month"])


def orders_by_city_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per city and hour of day."""
    return _count(spark, tables_dir, ["city", "order_hour"])


def orders_by_status_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per status text and calendar month; no case folding."""
    return _count(spark, tables_dir, ["order_status", "order_year", "order_month"])


def orders_by_city_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per city and status text."""
    return _count(spark, tables_dir, ["city", "order_status"])


ORDERS_BY_CITY_MONTH_SQL = _count_sql("city, order_year, order_month")
ORDERS_BY_CITY_HOUR_SQL = _count_sql("city, order_hour")
ORDERS_BY_STATUS_MONTH_SQL = _count_sql("order_status, order_year, order_month")
ORDERS_BY_CITY_STATUS_SQL = _count_sql("city, order_status")


def orders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per calendar date of order time; NULL time is its own row."""
    inputs = cleaned_inputs(spark, tables_dir)
    orders = inputs.orders.withColumn("order_date", utc_date("order_time"))
    return R.count_report(orders, None, ["order_date"])


ORDERS_BY_DAY_SQL = with_clean(
    "SELECT CAST(order_time AS DATE) AS order_date, count(order_id) AS total_orders FROM detail GROUP BY 1"
)


def orders_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per ISO day of week (1 Monday .. 7 Sunday) and hour of day."""
    inputs = cleaned_inputs(spark, tables_dir)
    orders = inputs.orders.withColumn("weekday", F.weekday(utc_date("order_time")) + 1)
    return R.count_report(orders, None, ["weekday", "order_hour"])


ORDERS_BY_WEEKDAY_HOUR_SQL = with_clean(
    "SELECT CAST(isodow(order_time) AS INTEGER) AS weekday, order_hour, count(order_id) AS total_orders "
    "FROM detail GROUP BY 1, 2"
)


def delivery_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per 10-minute band of delivery duration; NULL durations form the NULL band."""
    inputs = cleaned_inputs(spark, tables_dir)
    band = (F.floor(F.col("delivery_duration_minutes") / 10) * 10).cast("double")
    return R.count_report(inputs.orders.withColumn("bucket_start", band), None, ["bucket_start"])


DELIVERY_TIME_HISTOGRAM_SQL = with_clean(
    "SELECT CAST(floor(delivery_duration_minutes / 10) * 10 AS DOUBLE) AS bucket_start, "
    "count(order_id) AS total_orders FROM detail GROUP BY 1"
)


def orders_by_rating_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per half-star band of the restaurant's rating; NULL rating is the NULL band."""
    inputs = cleaned_inputs(spark, tables_dir)
    restaurants = inputs.restaurants.withColumn("rating_band", (F.floor(F.col("rating") * 2) / 2).cast("double"))
    return R.count_report(inputs.orders, restaurants, ["rating_band"])


ORDERS_BY_RATING_BAND_SQL = with_clean(
    "SELECT CAST(floor(rating * 2) / 2 AS DOUBLE) AS rating_band, count(order_id) AS total_orders "
    "FROM detail GROUP BY 1"
)


def orders_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per restaurant_id text with the master's name and city; ids sharing a name stay apart."""
    return _count(spark, tables_dir, ["restaurant_id", "restaurant_name", "city"])


ORDERS_BY_RESTAURANT_SQL = _count_sql("restaurant_id, restaurant_name, city")


def orders_by_cuisine_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per single cuisine tag: the list is split at commas, tags trimmed, empties dropped.

    An order counts once per distinct tag; NULL cuisine counts under a NULL tag.
    Orders are pre-aggregated per restaurant before the tags are exploded, so
    the explode runs over restaurants, not orders.
    """
    inputs = cleaned_inputs(spark, tables_dir)
    per_restaurant = R.count_report(inputs.orders, None, ["restaurant_id"])
    joined = per_restaurant.join(inputs.restaurants.select("restaurant_id", "cuisine"), "restaurant_id", "left")
    tags = F.array_distinct(
        F.filter(F.transform(F.split("cuisine", ","), strip_text), lambda t: t != F.lit(""))
    )
    exploded = joined.withColumn(
        "cuisine_tag",
        F.explode(F.when(F.col("cuisine").isNull(), F.array(F.lit(None).cast("string"))).otherwise(tags)),
    )
    return exploded.groupBy("cuisine_tag").agg(F.sum(R.TOTAL).alias(R.TOTAL))


ORDERS_BY_CUISINE_TAG_SQL = with_clean(
    """SELECT cuisine_tag, count(order_id) AS total_orders FROM (
         SELECT order_id, unnest(list_distinct(list_filter(
                  list_transform(string_split(cuisine, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                  lambda x: x <> ''))) AS cuisine_tag
         FROM detail WHERE cuisine IS NOT NULL
         UNION ALL
         SELECT order_id, NULL AS cuisine_tag FROM detail WHERE cuisine IS NULL
       ) GROUP BY cuisine_tag"""
)


# --- delivery times ----------------------------------------------------------


def _delivery(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    inputs = cleaned_inputs(spark, tables_dir)
    return R.delivery_report(inputs.orders, inputs.restaurants, keys)


def avg_delivery_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed orders and mean delivery minutes per restaurant_id text."""
    return _delivery(spark, tables_dir, ["restaurant_id"])


def avg_delivery_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed orders and mean delivery minutes per whole cuisine text."""
    return _delivery(spark, tables_dir, ["cuisine"])


def avg_delivery_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed orders and mean delivery minutes per hour the order was placed."""
    return _delivery(spark, tables_dir, ["order_hour"])


def _delivery_sql(key: str) -> str:
    return with_clean(
        f"SELECT {key}, count(delivery_duration_minutes) AS n_timed, "
        f"avg(delivery_duration_minutes) AS avg_delivery_duration FROM detail GROUP BY {key}"
    )


AVG_DELIVERY_BY_RESTAURANT_SQL = _delivery_sql("restaurant_id")
AVG_DELIVERY_BY_CUISINE_SQL = _delivery_sql("cuisine")
AVG_DELIVERY_BY_HOUR_SQL = _delivery_sql("order_hour")


# --- shares and rates --------------------------------------------------------


def payment_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per city and payment method, with the method's share of the city's orders."""
    counts = _count(spark, tables_dir, ["city", "payment_method"])
    return R.share_within(counts, R.TOTAL, ["city"], "share")


PAYMENT_MIX_BY_CITY_SQL = with_clean(
    """SELECT city, payment_method, total_orders,
              CASE WHEN sum(total_orders) OVER (PARTITION BY city) > 0
                   THEN total_orders / sum(total_orders) OVER (PARTITION BY city) END AS share
       FROM (SELECT city, payment_method, count(order_id) AS total_orders FROM detail GROUP BY 1, 2)"""
)


def cancellation_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, cancelled orders (status exactly 'Cancelled') and their share per city."""
    inputs = cleaned_inputs(spark, tables_dir)
    rolled = R.rollup(inputs.orders, inputs.restaurants, ["city"], statuses=True)
    rate = F.when(F.col(R.TOTAL) > 0, F.col(R.CANCELLED) / F.col(R.TOTAL))
    return rolled.select("city", R.TOTAL, R.CANCELLED, rate.alias("cancel_rate"))


CANCELLATION_RATE_BY_CITY_SQL = with_clean(
    """SELECT city, count(order_id) AS total_orders,
              count(order_id) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
              CASE WHEN count(order_id) > 0
                   THEN count(order_id) FILTER (WHERE order_status = 'Cancelled') / count(order_id) END AS cancel_rate
       FROM detail GROUP BY city"""
)


def repeat_customer_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: distinct customers, those with two or more orders there, and their share.

    Orders are counted per (restaurant, customer) before the dimension lookup,
    then per (city, customer), so only distinct pairs ever shuffle.
    """
    inputs = cleaned_inputs(spark, tables_dir)
    orders = inputs.orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    per_customer = R.count_report(orders, inputs.restaurants, ["city", "customer_id"])
    return per_customer.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(R.TOTAL) >= 2).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


REPEAT_CUSTOMER_RATE_BY_CITY_SQL = with_clean(
    """SELECT city, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
              (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
       FROM (SELECT city, customer_id, count(*) AS n FROM detail
             WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2)
       GROUP BY city"""
)


# --- approximate summaries ---------------------------------------------------


def approx_distinct_customers_by_city(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per city from mergeable HyperLogLog sketches.

    One sketch is built per restaurant from the orders (map-side, so a hot
    restaurant costs one sketch per task), the sketches are joined to the
    dimension and unioned per city.  Small cities are counted exactly by the
    sketch's list mode; large ones are within about 1% (lgK 14).
    """
    inputs = cleaned_inputs(spark, tables_dir)
    per_restaurant = inputs.orders.groupBy("restaurant_id").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch")
    )
    joined = per_restaurant.join(inputs.restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
    per_city = joined.groupBy("city").agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return per_city.select("city", F.hll_sketch_estimate("_sketch").alias("approx_customers"))


def approx_delivery_quantiles_by_city(spark: SparkSession, tables_dir: str, k: int = 4096) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per city from KLL sketches.

    A KLL sketch reserves room for ``k`` values up front, so sketches are
    built per city, never per restaurant: the timed orders are narrowed to
    (restaurant_id, minutes), the city is looked up, and each task merges one sketch per city before the
    shuffle.  With ``k`` = 4096 the rank error stays well under 1% of a city's
    timed orders, and cities with fewer than ``k`` timed orders are exact.
    """
    inputs = cleaned_inputs(spark, tables_dir)
    timed = inputs.orders.where(F.col("delivery_duration_minutes").isNotNull()).select(
        "restaurant_id", "delivery_duration_minutes"
    )
    lookup = inputs.restaurants.select("restaurant_id", "city")
    joined = timed.join(lookup, "restaurant_id", "left")
    per_city = joined.groupBy("city").agg(F.kll_sketch_agg_double("delivery_duration_minutes", k).alias("_sketch"))
    return per_city.select(
        "city",
        F.kll_sketch_get_n_double("_sketch").alias("n_timed"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.9)).alias("p90"),
    )


def approx_top_restaurants(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Restaurant ids taking at least ``min_share`` of all orders, with their order counts.

    Counting per id is a mergeable aggregate, so the counts are exact at the
    cost of one partial aggregate; the total is a scalar subquery.  At most
    1 / ``min_share`` ids can qualify, so the result is small by construction.
    """
    inputs = cleaned_inputs(spark, tables_dir)
    counts = R.count_report(inputs.orders, None, ["restaurant_id"])
    total = inputs.orders.agg(F.count("order_id")).scalar()
    return counts.where(F.col(R.TOTAL) >= F.lit(min_share) * total).select(
        "restaurant_id", F.col(R.TOTAL).alias("approx_orders")
    )


APPROX_TOP_RESTAURANTS_SQL = with_clean(
    """SELECT restaurant_id, count(order_id) AS approx_orders FROM detail GROUP BY restaurant_id
       HAVING count(order_id) >= 0.01 * (SELECT count(order_id) FROM detail)"""
)


# --- money and distance ----------------------------------------------------------


def _orders_with(spark: SparkSession, tables_dir: str, extra: list[str]):
    from tiffin.operators.clean import clean_orders_with, clean_restaurants
    from tiffin.operators.enrich import add_time_parts
    from tiffin.sources.tables import FOOD_ORDERS, RESTAURANT_MASTER, load_table

    orders = add_time_parts(clean_orders_with(load_table(spark, tables_dir, FOOD_ORDERS), extra))
    return orders, clean_restaurants(load_table(spark, tables_dir, RESTAURANT_MASTER))


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value per restaurant city: orders that were not cancelled, their summed and mean total_amount.

    total_amount follows the strict number rule; orders with an unparsable
    amount count as orders but add no value.  Orders are summed per restaurant
    before the city lookup, like every other city report.
    """
    orders, restaurants = _orders_with(spark, tables_dir, ["total_amount"])
    valued = orders.where(F.col("order_id").isNotNull() & ~F.col("order_status").eqNullSafe("Cancelled")).withColumn(
        "amount", parse_number("total_amount")
    )
    per_restaurant = valued.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("n_valued"), F.sum("amount").alias("revenue")
    )
    joined = per_restaurant.join(restaurants.select("restaurant_id", "city"), "restaurant_id", "left")
    per_city = joined.groupBy("city").agg(
        F.sum("n").alias("paid_orders"), F.sum("n_valued").alias("n_valued"), F.sum("revenue").alias("revenue")
    )
    return per_city.select(
        "city", "paid_orders", "revenue",
        F.when(F.col("n_valued") > 0, F.col("revenue") / F.col("n_valued")).alias("avg_order_value"),
    )


def delivery_speed_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delivery minutes and minutes per km per 1-km distance band (NULL band for unparsable distance)."""
    orders, _ = _orders_with(spark, tables_dir, ["distance_km"])
    km = parse_number("distance_km")
    banded = orders.where(F.col("order_id").isNotNull()).select(
        F.floor(km).cast("double").alias("distance_band"),
        "delivery_duration_minutes",
        F.when(km > 0, F.col("delivery_duration_minutes") / km).alias("_per_km"),
    )
    return banded.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("delivery_duration_minutes").alias("n_timed"),
        F.avg("delivery_duration_minutes").alias("avg_delivery_duration"),
        F.avg("_per_km").alias("avg_minutes_per_km"),
    )


REVENUE_BY_CITY_SQL = (
    clean_sql(("total_amount",))
    + f"""
SELECT r.city, count(*) AS paid_orders, sum({number_sql("o.total_amount")}) AS revenue,
       avg({number_sql("o.total_amount")}) AS avg_order_value
FROM clean_orders o LEFT JOIN clean_restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.order_id IS NOT NULL AND o.order_status IS DISTINCT FROM 'Cancelled'
GROUP BY r.city"""
)

DELIVERY_SPEED_BY_DISTANCE_SQL = (
    clean_sql(("distance_km",))
    + f"""
SELECT CAST(floor({number_sql("distance_km")}) AS DOUBLE) AS distance_band, count(*) AS total_orders,
       count(delivery_duration_minutes) AS n_timed, avg(delivery_duration_minutes) AS avg_delivery_duration,
       avg(CASE WHEN {number_sql("distance_km")} > 0
                THEN delivery_duration_minutes / {number_sql("distance_km")} END) AS avg_minutes_per_km
FROM clean_orders WHERE order_id IS NOT NULL GROUP BY 1"""
)


def customer_rating_by_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant_id of the orders: rated orders, their mean customer_rating, and the gap to the master rating.

    customer_rating follows the strict number rule and comes from each
    order's winning row.  Ratings are averaged per restaurant on the order
    side before the master lookup, so orders never shuffle for the join.
    A positive gap means customers rate the restaurant above its listing.
    """
    orders, restaurants = _orders_with(spark, tables_dir, ["customer_rating"])
    rated = orders.where(F.col("order_id").isNotNull()).withColumn("_stars", parse_number("customer_rating"))
    per_restaurant = rated.groupBy("restaurant_id").agg(
        F.count("_stars").alias("n_rated"), F.avg("_stars").alias("avg_customer_rating")
    )
    master = restaurants.select("restaurant_id", "restaurant_name", F.col("rating").alias("master_rating"))
    joined = per_restaurant.join(master, "restaurant_id", "left")
    return joined.select(
        "restaurant_id", "restaurant_name", "master_rating", "n_rated", "avg_customer_rating",
        (F.col("avg_customer_rating") - F.col("master_rating")).alias("rating_gap"),
    )


CUSTOMER_RATING_BY_RESTAURANT_SQL = (
    clean_sql(("customer_rating",))
    + f"""
SELECT o.restaurant_id, r.restaurant_name, r.rating AS master_rating,
       count({number_sql("o.customer_rating")}) AS n_rated,
       avg({number_sql("o.customer_rating")}) AS avg_customer_rating,
       avg({number_sql("o.customer_rating")}) - r.rating AS rating_gap
FROM clean_orders o LEFT JOIN clean_restaurants r ON o.restaurant_id = r.restaurant_id
WHERE o.order_id IS NOT NULL
GROUP BY o.restaurant_id, r.restaurant_name, r.rating"""
)
