"""The dashboard over the batch orders and the running feed, published anew after every micro-batch.

Four small reports feed all panels, and all of them are sums over the number of
orders per restaurant and hour.  A micro-batch changes these numbers by its own
orders only (``tiffin.plans.incremental.fold_batch``).  Its panels are written as
one version of a table, which counts once it is complete, so readers always see
all panels of one moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.parsing import parse_order_time, utc_hour
from tiffin.operators.reports import TOTAL
from tiffin.plans.dashboard import SAVED_PANEL_SCHEMA, TUPLE_KEYS, report_panels
from tiffin.plans.incremental import fold_batch
from tiffin.session import fresh_dir
from tiffin.sources.versioned import committed_versions, read_version, write_version
from tiffin.streaming.feed import StreamRun, run_to_end, stream_order_files

# Batch orders come before every feed record of the same order.
BATCH_SEQ = -1


def _newest(records: DataFrame) -> DataFrame:
    """Per order_id the restaurant and hour of the record with the greatest emit_seq."""
    newest = records.groupBy("order_id").agg(F.max(F.struct("emit_seq", "restaurant_id", "order_hour")).alias("r"))
    return newest.select("order_id", "r.*")


def _counts(records: DataFrame, sign: int) -> DataFrame:
    """Orders and rows per restaurant_id and hour; only orders with an id count as orders."""
    return records.groupBy("restaurant_id", "order_hour").agg(
        (F.count("order_id") * sign).alias(TOTAL), (F.count(F.lit(1)) * sign).alias("n_rows")
    )


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("restaurant_id", "order_hour").agg(F.sum(TOTAL).alias(TOTAL), F.sum("n_rows").alias("n_rows"))


def panels_of(counts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """All panels from the orders per restaurant_id and hour."""
    per_restaurant = counts.groupBy("restaurant_id").agg(F.sum(TOTAL).alias(TOTAL))
    located = per_restaurant.join(restaurants.select("restaurant_id", *TUPLE_KEYS), "restaurant_id", "left")
    report = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum(TOTAL).alias(TOTAL))
    return report_panels(report(located, "city"), report(located, "cuisine"), report(located, *TUPLE_KEYS), report(counts, "order_hour"))


def read_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """The panels of the newest complete micro-batch; empty before the job's first one."""
    panels = read_version(spark, f"{output.rstrip('/')}/panels")
    return spark.createDataFrame([], SAVED_PANEL_SCHEMA) if panels is None else panels


def live_dashboard(spark: SparkSession, run: StreamRun, orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Keep all panels under ``run.output`` current over ``orders`` and the feed; returns the newest ones at the end.

    ``orders`` are cleaned batch orders with their time parts, taken in when the
    job first starts; ``restaurants`` are cleaned too, and read once each time it
    starts.  An order with feed records counts once, as its newest record says.
    Feed records without an order_id are left out.
    """
    output = run.output.rstrip("/")
    master = fresh_dir(spark, "live_dashboard_master")
    restaurants.write.parquet(master)
    master = spark.read.schema(restaurants.schema).parquet(master)

    def publish(number: int, records: DataFrame) -> None:
        counts = fold_batch(spark, f"{output}/state", number, records, _newest, _counts, _summed)
        write_version(spark, f"{output}/panels", number, lambda _: panels_of(counts, master).coalesce(1))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        hour = utc_hour(parse_order_time("order_time")).alias("order_hour")
        publish(batch_id + 1, batch.where(F.col("order_id").isNotNull()).select("order_id", "emit_seq", "restaurant_id", hour))

    if not committed_versions(spark, f"{output}/panels"):
        publish(0, orders.select("order_id", F.lit(BATCH_SEQ).cast("long").alias("emit_seq"), "restaurant_id", "order_hour"))
    stream = stream_order_files(spark, run.feed, max_files_per_trigger=run.max_files_per_trigger)
    run_to_end(spark, stream.writeStream.foreachBatch(take_in), run.checkpoint, run)
    return read_dashboard(spark, output)
