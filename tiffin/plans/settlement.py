"""Money per restaurant and customer: monthly statements and campaign scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.parsing import parse_number
from tiffin.operators.clean import clean_orders_with
from tiffin.operators.enrich import add_time_parts
from tiffin.plans.inputs import clean_sql, number_sql
from tiffin.session import fresh_dir
from tiffin.sources.tables import FOOD_ORDERS, load_table


def priced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders with an id and their ``amount``: the total, else price times quantity, else NULL."""
    orders = clean_orders_with(load_table(spark, tables_dir, FOOD_ORDERS), ["total_amount", "unit_price"])
    rebuilt = parse_number("unit_price") * F.col("quantity")
    return orders.where(F.col("order_id").isNotNull()).withColumns(
        {"amount": F.coalesce(parse_number("total_amount"), rebuilt), "rebuilt_amount": rebuilt}
    )


def contradictory_totals(orders: DataFrame) -> DataFrame:
    """Priced orders whose written total differs from price times quantity by a cent or more."""
    gap = F.abs(parse_number("total_amount") - F.col("rebuilt_amount"))
    return orders.where(F.round(gap, 2) >= 0.01).select("order_id", "restaurant_id", "total_amount", "unit_price", "quantity", "rebuilt_amount")


def restaurant_monthly_statement(spark: SparkSession, tables_dir: str, contradictions: str | None = None) -> DataFrame:
    """Per restaurant and month: completed and cancelled orders with their amounts, and orders without a price.

    Orders whose total contradicts price times quantity are written to the
    folder ``contradictions`` (default: a new one in the shared work folder).
    """
    orders = priced_orders(spark, tables_dir)
    contradictory_totals(orders).write.parquet(contradictions or fresh_dir(spark, "contradictory_totals"))

    def settled(status: str) -> list[Column]:
        is_status = F.coalesce(F.col("order_status") == status, F.lit(False))
        amount = F.coalesce(F.sum(F.when(is_status, F.col("amount"))), F.lit(0.0))
        return [F.count_if(is_status).alias(f"{status.lower()}_orders"), amount.alias(f"{status.lower()}_amount")]

    return add_time_parts(orders).groupBy("restaurant_id", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *settled("Completed"),
        *settled("Cancelled"),
        F.count_if(F.col("amount").isNull()).alias("unpriced_orders"),
    )


_AMOUNT_SQL = f"coalesce({number_sql('total_amount')}, {number_sql('unit_price')} * quantity)"
_PRICED_SQL = clean_sql(("total_amount", "unit_price")) + f", priced AS (SELECT *, {_AMOUNT_SQL} AS amount FROM clean_orders WHERE order_id IS NOT NULL)"

RESTAURANT_MONTHLY_STATEMENT_SQL = f"""{_PRICED_SQL}
SELECT restaurant_id, CAST(year(order_time) AS INTEGER) AS order_year, CAST(month(order_time) AS INTEGER) AS order_month,
       count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'Completed') AS completed_orders,
       coalesce(sum(amount) FILTER (WHERE order_status = 'Completed'), 0) AS completed_amount,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
       coalesce(sum(amount) FILTER (WHERE order_status = 'Cancelled'), 0) AS cancelled_amount,
       count(*) FILTER (WHERE amount IS NULL) AS unpriced_orders
FROM priced GROUP BY ALL"""


def fifths(rows: DataFrame, value: str) -> list:
    """The values above which a row is in the second, third, fourth and last fifth of all rows by ``value``.

    Rows are counted per distinct value first.  Running totals come from slices
    of a range partition and the slices' own totals, so no task sees all values.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "value_counts")
    counts = rows.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts.repartitionByRange("value").withColumn("slice", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    slices = counts.groupBy("slice").agg(F.sum("n").alias("size")).orderBy("slice").collect()
    total = sum(s["size"] for s in slices)
    marks = [-(-k * total // 5) for k in range(1, 5)]
    found, before = {}, 0
    for part in slices:
        inside = [m for m in marks if before < m <= before + part["size"]]
        if inside:
            running = F.sum("n").over(Window.partitionBy("slice").orderBy("value")) + before
            reached = counts.where(F.col("slice") == part["slice"]).select("value", running.alias("reached"))
            least = reached.agg(*[F.min(F.when(F.col("reached") >= m, F.col("value"))) for m in inside]).first()
            found.update(zip(inside, least))
        before += part["size"]
    return [found[m] for m in marks] if total else []


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: last order, number of orders, money spent, and how each compares with all customers, from 1 to 5.

    A score is 1 plus the fifths of all customers that are strictly below.
    Cancelled orders and orders without a time are left out.
    """
    orders = priced_orders(spark, tables_dir).where(
        F.col("order_time").isNotNull() & ~F.col("order_status").eqNullSafe("Cancelled")
    )
    path = fresh_dir(spark, "customer_values")
    orders.groupBy("customer_id").agg(
        F.max("order_time").alias("last_order_time"),
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 2).alias("total_spent"),
        F.unix_micros(F.max("order_time")).alias("_last"),
    ).write.parquet(path)
    customers = spark.read.parquet(path)

    def score(value: str) -> Column:
        return sum((F.when(F.col(value) > mark, 1).otherwise(0) for mark in fifths(customers, value)), F.lit(1)).cast("int")

    return customers.select(
        "customer_id", "last_order_time", "total_orders", "total_spent",
        score("_last").alias("recency_score"),
        score("total_orders").alias("frequency_score"),
        score("total_spent").alias("money_score"),
    )


CUSTOMER_RFM_SCORES_SQL = f"""{_PRICED_SQL}, customers AS (
  SELECT customer_id, max(order_time) AS last_order_time, count(*) AS total_orders,
         round(coalesce(sum(amount), 0), 2) AS total_spent
  FROM priced WHERE order_time IS NOT NULL AND order_status IS DISTINCT FROM 'Cancelled' GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_time) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS money_score
FROM customers"""
