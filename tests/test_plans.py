"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from table_helpers import tables_dir
from tiffin.operators import reports as R
from tiffin.operators.enrich import enrich_orders
from tiffin.operators.ranking import top_k, top_k_per_group
from tiffin.plans import insights
from tiffin.plans.inputs import cleaned_inputs
from tiffin.sources.tables import load_table


def _plan(df, final: bool = False) -> str:
    if final:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_restaurant_is_split_in_the_detail_join(spark):
    # made-up skew: one restaurant takes a third of the orders; the dimension is too big to broadcast
    orders = spark.range(300000).select(
        F.concat(F.lit("O"), F.col("id")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("r"), (F.col("id") % 5000).cast("string")))
        .alias("restaurant_id"),
    )
    restaurants = spark.range(5000).select(
        F.concat(F.lit("r"), F.col("id")).alias("restaurant_id"), F.lit("c").alias("city")
    ).union(spark.createDataFrame([("hot", "hot city")], "restaurant_id string, city string"))
    with conf(
        spark,
        **{
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        },
    ):
        joined = enrich_orders(orders, restaurants)
        plan = _plan(joined, final=True)
    assert "SortMergeJoin(skew=true)" in plan
    assert joined.count() == 300000


def test_reports_pick_the_lookup_by_dimension_size(spark):
    inputs = cleaned_inputs(spark, tables_dir("sf0.01"))
    small = _plan(R.count_report(inputs.orders, inputs.restaurants, ["city"]))
    assert "BroadcastHashJoin" in small and "Python" not in small
    with conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        large = _plan(R.count_report(inputs.orders, inputs.restaurants, ["city"]))
    join_line = next(i for i, line in enumerate(large.splitlines()) if "Join" in line)
    below = "\n".join(large.splitlines()[join_line + 1: join_line + 3])
    assert "HashAggregate(keys=[restaurant_id" in below


def test_top_k_is_bounded(spark):
    inputs = cleaned_inputs(spark, tables_dir("sf0.01"))
    report = R.count_report(inputs.orders, inputs.restaurants, ["city"])
    assert "TakeOrderedAndProject" in _plan(top_k(report, R.by_count_desc(["city"]), 15))
    per_city = top_k_per_group(
        R.count_report(inputs.orders, inputs.restaurants, insights.TUPLE_KEYS),
        ["city"],
        R.by_count_desc(["restaurant_name", "cuisine", "rating"]),
        10,
    )
    assert "WindowGroupLimit" in _plan(per_city)


def test_scans_are_pruned_and_filtered(spark):
    orders = load_table(spark, tables_dir("sf0.01"), "food_orders")
    plan = _plan(orders.where(F.col("order_status") == "Cancelled").select("order_id"))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Cancelled)]" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_no_python_in_batch_reports(spark):
    inputs = cleaned_inputs(spark, tables_dir("sf0.01"))
    for name in R.BATCH_REPORTS:
        report, _ = R.batch_report(name, inputs.orders, inputs.restaurants)
        plan = _plan(report)
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_quarantine_broadcasts_the_written_unknown_ids(spark):
    from tiffin.plans import quality
    from tiffin.session import fresh_dir

    folder = tables_dir("sf0.01")
    orders = load_table(spark, folder, "food_orders")
    path = fresh_dir(spark, "test", "unknown_ids")
    quality.unknown_restaurant_ids(orders, load_table(spark, folder, "restaurant_master")).write.parquet(path)
    plan = _plan(quality.bad_order_rows(orders, spark.read.parquet(path)))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(restaurant_id" not in plan
