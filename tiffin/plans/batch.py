"""The batch job: two raw inputs in, the detail table and eight reports out.

Cleaning, deduplication and the join run once.  Their result is written as a
new Parquet table in the shared work folder and read back, which cuts the lineage:
the CSV export and all eight reports then scan only the columns they need
from that table, and a lost executor costs a re-read of files in the shared
folder, never a rerun of the dedup shuffles.  The CSV folders are replaced on
every run; the returned detail rows stay readable.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.operators import reports as R
from tiffin.operators.clean import clean_orders, clean_restaurants
from tiffin.operators.enrich import DETAIL_SCHEMA, build_detail
from tiffin.operators.reports import BATCH_REPORTS, batch_report_from_detail
from tiffin.plans.inputs import cleaned_inputs, with_clean
from tiffin.session import fresh_dir, work_dir
from tiffin.sources.csv import read_export, read_report, write_csv_folder, write_report
from tiffin.sources.tables import (
    FOOD_ORDERS,
    ORDER_RAW_SCHEMA,
    RESTAURANT_MASTER,
    RESTAURANT_RAW_SCHEMA,
    load_table,
)

log = logging.getLogger(__name__)

DETAIL_FOLDER = "joined_food_orders"

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Schemas of the saved report files, for loading them back.
REPORT_SCHEMAS = {
    "orders_by_city": _schema(("city", _S), ("total_orders", _L)),
    "orders_by_cuisine": _schema(("cuisine", _S), ("total_orders", _L)),
    "orders_by_status": _schema(("order_status", _S), ("total_orders", _L)),
    "payment_method_summary": _schema(("payment_method", _S), ("total_orders", _L)),
    "avg_delivery_by_city": _schema(("city", _S), ("avg_delivery_duration", _D)),
    "top_restaurants": _schema(
        ("restaurant_name", _S), ("city", _S), ("cuisine", _S), ("rating", _D), ("total_orders", _L)
    ),
    "orders_by_month": _schema(("order_year", _I), ("order_month", _I), ("total_orders", _L)),
    "orders_by_hour": _schema(("order_hour", _I), ("total_orders", _L)),
}


def run_batch(
    spark: SparkSession,
    restaurants_raw: DataFrame,
    orders_raw: DataFrame,
    output_dir: str,
    raw_counts: dict | None = None,
) -> DataFrame:
    """Clean, join, export and report; returns the detail rows (backed by the written table).

    Columns are bound by name, so extra or reordered input columns are fine.
    Writes ``output_dir``/joined_food_orders (CSV parts with a header) and one
    folder per report holding a single sorted CSV file.  The raw row counts of
    both inputs are observed while the detail table is written (no extra pass
    over the inputs), logged, and stored in ``raw_counts`` if given.
    """
    seen_restaurants = Observation("raw_restaurants")
    seen_orders = Observation("raw_orders")
    restaurants_raw = restaurants_raw.observe(seen_restaurants, F.count(F.lit(1)).alias("rows"))
    orders_raw = orders_raw.observe(seen_orders, F.count(F.lit(1)).alias("rows"))

    detail = build_detail(clean_orders(orders_raw), clean_restaurants(restaurants_raw))
    table = fresh_dir(spark, "detail_table")
    detail.write.parquet(table)
    counts = {
        "restaurant_master": _observed_rows(seen_restaurants, restaurants_raw),
        "food_orders": _observed_rows(seen_orders, orders_raw),
    }
    log.info("raw rows: restaurants=%d orders=%d", counts["restaurant_master"], counts["food_orders"])
    if raw_counts is not None:
        raw_counts.update(counts)
    detail = spark.read.parquet(table)

    writes = [lambda: write_csv_folder(detail, f"{output_dir.rstrip('/')}/{DETAIL_FOLDER}")]
    for name in BATCH_REPORTS:
        report, order_by = batch_report_from_detail(name, detail)
        writes.append(lambda r=report, o=order_by, n=name: write_report(r, f"{output_dir.rstrip('/')}/{n}", o))
    run_concurrently(writes)
    return detail


def _observed_rows(observation: Observation, df: DataFrame) -> int:
    """The observed row count; an explicit count if nothing was observed.

    Adaptive execution removes a plan branch over an empty input, metrics
    node included, so an empty input leaves no observation behind.
    """
    try:
        return int(observation.get["rows"])
    except Py4JJavaError:
        return df.count()


def run_concurrently(actions: list, max_workers: int = 9) -> None:
    """Run independent Spark actions as concurrent jobs; re-raise the first failure.

    The nine outputs only read the written detail table, so they can share
    the executors instead of queueing: small report jobs fill the slots the
    large export leaves free.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def run_batch_from_csv(spark: SparkSession, restaurants_path: str, orders_path: str, output_dir: str) -> DataFrame:
    """``run_batch`` over the raw CSV exports themselves."""
    return run_batch(
        spark,
        read_export(spark, restaurants_path, RESTAURANT_RAW_SCHEMA),
        read_export(spark, orders_path, ORDER_RAW_SCHEMA),
        output_dir,
    )


def process_food_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job over the landed tables; outputs go under the shared work folder."""
    return run_batch(
        spark,
        load_table(spark, tables_dir, RESTAURANT_MASTER),
        load_table(spark, tables_dir, FOOD_ORDERS),
        work_dir(spark, "process_food_orders"),
    )


def load_saved_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Load one report folder written by ``run_batch``; empty if it is missing."""
    return read_report(spark, f"{output_dir.rstrip('/')}/{name}", REPORT_SCHEMAS[name])


def export_detail_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the detail rows as CSV and read them back with the declared 18-column schema."""
    detail = cleaned_inputs(spark, tables_dir).detail
    path = fresh_dir(spark, "export_detail_csv")
    write_csv_folder(detail, path)
    return read_report(spark, path, DETAIL_SCHEMA)


def read_saved_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write orders_by_city as one sorted CSV file in a fresh folder and load it back."""
    inputs = cleaned_inputs(spark, tables_dir)
    report, order_by = R.batch_report("orders_by_city", inputs.orders, inputs.restaurants)
    path = fresh_dir(spark, "saved_reports", "orders_by_city")
    write_report(report, path, order_by)
    return read_report(spark, path, REPORT_SCHEMAS["orders_by_city"])


PROCESS_FOOD_ORDERS_SQL = with_clean("SELECT * FROM detail")
# CSV cannot tell empty text from NULL, so the exported copy reads empty text back as NULL.
EXPORT_DETAIL_CSV_SQL = with_clean(
    "SELECT * REPLACE ("
    + ", ".join(
        f"nullif({c}, '') AS {c}"
        for c in ["restaurant_id", "order_id", "customer_id", "driver_id", "payment_method", "order_status",
                  "restaurant_name", "city", "cuisine", "address"]
    )
    + ") FROM detail"
)
READ_SAVED_REPORT_SQL = with_clean(
    "SELECT nullif(city, '') AS city, count(order_id) AS total_orders FROM detail GROUP BY city"
)
