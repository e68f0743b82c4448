"""Predictions measured on the orders that came later, against what anyone could guess."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from tiffin.operators.ranking import global_ranks
from tiffin.plans.inputs import cleaned_inputs
from tiffin.session import fresh_dir

NEW = pd.Timestamp("2025-12-01")


def timed_orders(spark, folder):
    orders = cleaned_inputs(spark, folder).orders.where("order_id IS NOT NULL AND order_time IS NOT NULL")
    return orders.select("order_id", "customer_id", "restaurant_id", "order_time", "delivery_duration_minutes").toPandas()


def test_global_ranks(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n")).repartition(9)
    assert global_ranks(df, [F.desc("n")], fresh_dir(spark, "test", "ranks")).where("rank != 5000 - n").count() == 0
