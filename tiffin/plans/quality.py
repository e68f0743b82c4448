"""Data-quality jobs over the raw inputs: sizes, profiles, duplicates, rejects.

The cleaning path never drops a row for bad values; it turns them into NULL.
These jobs are the side outputs that show what was wrong and where: they
count, list and quarantine, each as grouped Spark aggregates, so a hot key or a
block of verbatim copies collapses map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.parsing import is_blank, parse_number, parse_order_time
from tiffin.operators import reports as R
from tiffin.operators.clean import dedup_restaurants, select_restaurants
from tiffin.plans.inputs import cleaned_inputs, number_sql, time_sql, with_clean
from tiffin.session import fresh_dir
from tiffin.sources.tables import FOOD_ORDERS, ORDER_EVENTS, RESTAURANT_MASTER, load_table

PROFILED_TABLES = [RESTAURANT_MASTER, FOOD_ORDERS, ORDER_EVENTS]


class ReconciliationError(AssertionError):
    """A count report does not add up to the headline order total."""


# --- sizes and profiles ------------------------------------------------------


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (repeats and NULL keys included) and columns of each raw input."""
    parts = []
    for name in PROFILED_TABLES:
        df = load_table(spark, tables_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("dataset"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, blank texts (text columns only) and distinct non-NULL values.

    Each row is unpivoted to (column, value) pairs and counted per distinct
    pair first; that partial aggregate is what shuffles, so a value repeated
    in a third of the rows costs one row per task.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]
    )
    long = df.select(F.explode(pairs).alias("p")).select("p.*")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("column_name").isin(text) & F.col("value").isNotNull() & is_blank("value")
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.when(blank, F.col("n"))).alias("n_blank"),
        F.count("value").alias("n_distinct"),
    )
    # Every column gets a row, also when the table is empty.
    columns = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return columns.join(stats, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ["n_rows", "n_null", "n_blank", "n_distinct"]],
    )


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, blank and distinct-value counts for every column of the three raw inputs."""
    out = None
    for name in PROFILED_TABLES:
        prof = column_profile(load_table(spark, tables_dir, name), name)
        out = prof if out is None else out.unionByName(prof)
    return out


DATASET_SUMMARY_SQL = """
SELECT 'restaurant_master' AS dataset, count(*) AS n_rows, 11 AS n_columns FROM restaurant_master
UNION ALL SELECT 'food_orders', count(*), 16 FROM food_orders
UNION ALL SELECT 'order_events', count(*), 19 FROM order_events"""


# --- duplicates and conflicts ------------------------------------------------


def duplicate_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids with two or more raw rows, how many distinct rows they carry, and whether they conflict."""
    raw = load_table(spark, tables_dir, FOOD_ORDERS)
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("order_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return per_id.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_distinct_rows") > 1)


DUPLICATE_ORDER_REPORT_SQL = """
SELECT order_id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT order_id, customer_id, driver_id, restaurant_id, restaurant_name, cuisine, city, quantity,
             unit_price, total_amount, payment_method, order_status, order_time, delivery_duration_minutes,
             distance_km, customer_rating, count(*) AS n
      FROM food_orders GROUP BY ALL)
GROUP BY order_id HAVING sum(n) >= 2"""


def _conflicting_restaurant_ids(raw: DataFrame) -> DataFrame:
    """restaurant_id and its number of distinct raw rows, for ids with two or more."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n_distinct")).where(
        F.col("n_distinct") >= 2
    )


def restaurant_rating_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For ids with differing raw rows: each rating text, its row count, and whether cleaning keeps it."""
    raw = load_table(spark, tables_dir, RESTAURANT_MASTER)
    conflicted = _conflicting_restaurant_ids(raw).select("restaurant_id")
    per_rating = raw.groupBy("restaurant_id", "rating").agg(F.count(F.lit(1)).alias("n_rows"))
    winners = dedup_restaurants(select_restaurants(raw)).select(
        "restaurant_id", F.col("rating").alias("_kept_rating")
    )
    return (
        per_rating.join(conflicted, "restaurant_id", "left_semi")
        .join(winners, "restaurant_id", "inner")
        .select("restaurant_id", "rating", "n_rows", F.col("rating").eqNullSafe(F.col("_kept_rating")).alias("kept"))
    )


RESTAURANT_RATING_CONFLICTS_SQL = with_clean(
    """SELECT p.restaurant_id, p.rating, p.n_rows, p.rating IS NOT DISTINCT FROM w.rating AS kept
       FROM (SELECT restaurant_id, rating, count(*) AS n_rows FROM restaurant_master GROUP BY 1, 2) p
       JOIN (SELECT restaurant_id FROM (SELECT DISTINCT * FROM restaurant_master) GROUP BY 1 HAVING count(*) >= 2) c
         ON p.restaurant_id = c.restaurant_id
       JOIN (SELECT restaurant_id, rating FROM r_ranked WHERE rn = 1) w ON p.restaurant_id = w.restaurant_id"""
)


# --- quarantine --------------------------------------------------------------


def _present(c: str) -> F.Column:
    return ~is_blank(c)


def _flag(reason: str, hit, raw_value) -> F.Column:
    return F.struct(F.lit(reason).alias("reason"), hit.alias("hit"), raw_value.cast("string").alias("raw_value"))


def _explode_flags(df: DataFrame, key: str, flags: list) -> DataFrame:
    failed = F.filter(F.array(*flags), lambda f: F.coalesce(f["hit"], F.lit(False)))
    return df.select(key, F.explode(failed).alias("f")).select(key, "f.reason", "f.raw_value")


def _write_quarantine(spark: SparkSession, rejects: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, "quarantine", name)
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def unknown_restaurant_ids(raw_orders: DataFrame, raw_restaurants: DataFrame) -> DataFrame:
    """Restaurant id texts that orders use and no master row has (blank ids excluded).

    Both sides are reduced to distinct ids map-side first, so this compares
    two id sets, never the order rows themselves.
    """
    used = raw_orders.select("restaurant_id").where(~is_blank("restaurant_id")).distinct()
    listed = raw_restaurants.select("restaurant_id").distinct()
    return used.join(listed, "restaurant_id", "left_anti")


def bad_order_rows(raw_orders: DataFrame, unknown_ids: DataFrame) -> DataFrame:
    """One row per raw order row and failed check: order_id, reason, raw_value.

    NULL or blank text is missing, not bad.  ``unknown_ids`` (from
    ``unknown_restaurant_ids``) is joined to the order rows; written out first,
    its real size lets the planner broadcast it when small, and otherwise the
    join splits hot restaurant partitions.
    """
    rows = raw_orders.join(unknown_ids.withColumn("_unknown", F.lit(True)), "restaurant_id", "left")
    flags = [
        _flag("null_order_id", F.col("order_id").isNull(), F.lit(None)),
        _flag("bad_order_time", _present("order_time") & parse_order_time("order_time").isNull(), F.col("order_time")),
        _flag("bad_quantity", _present("quantity") & parse_number("quantity").isNull(), F.col("quantity")),
        _flag(
            "bad_duration",
            _present("delivery_duration_minutes") & parse_number("delivery_duration_minutes").isNull(),
            F.col("delivery_duration_minutes"),
        ),
        _flag("unknown_restaurant", _present("restaurant_id") & F.col("_unknown").isNotNull(), F.col("restaurant_id")),
    ]
    return _explode_flags(rows, "order_id", flags)


def bad_restaurant_rows(raw: DataFrame) -> DataFrame:
    """Unparsable rating texts per raw row, plus one row per id with conflicting records."""
    flags = [
        _flag("bad_rating", _present("rating") & parse_number("rating").isNull(), F.col("rating")),
        _flag("bad_rating_count", _present("rating_count") & parse_number("rating_count").isNull(), F.col("rating_count")),
    ]
    per_row = _explode_flags(raw, "restaurant_id", flags)
    conflicts = _conflicting_restaurant_ids(raw).select(
        "restaurant_id", F.lit("conflicting_duplicate").alias("reason"), F.col("n_distinct").cast("string").alias("raw_value")
    )
    return per_row.unionByName(conflicts)


def quarantine_bad_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected order checks to the quarantine table and return it."""
    orders = load_table(spark, tables_dir, FOOD_ORDERS)
    unknown = unknown_restaurant_ids(orders, load_table(spark, tables_dir, RESTAURANT_MASTER))
    unknown_path = fresh_dir(spark, "quarantine", "unknown_restaurant_ids")
    unknown.write.parquet(unknown_path)
    return _write_quarantine(spark, bad_order_rows(orders, spark.read.parquet(unknown_path)), "orders")


def quarantine_bad_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected restaurant checks to the quarantine table and return it."""
    return _write_quarantine(spark, bad_restaurant_rows(load_table(spark, tables_dir, RESTAURANT_MASTER)), "restaurants")


def _blank_sql(c: str) -> str:
    return f"coalesce(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '', true)"


QUARANTINE_BAD_ORDERS_SQL = f"""
SELECT order_id, 'null_order_id' AS reason, NULL::VARCHAR AS raw_value FROM food_orders WHERE order_id IS NULL
UNION ALL SELECT order_id, 'bad_order_time', order_time FROM food_orders
  WHERE NOT {_blank_sql("order_time")} AND ({time_sql("order_time")}) IS NULL
UNION ALL SELECT order_id, 'bad_quantity', quantity FROM food_orders
  WHERE NOT {_blank_sql("quantity")} AND ({number_sql("quantity")}) IS NULL
UNION ALL SELECT order_id, 'bad_duration', delivery_duration_minutes FROM food_orders
  WHERE NOT {_blank_sql("delivery_duration_minutes")} AND ({number_sql("delivery_duration_minutes")}) IS NULL
UNION ALL SELECT order_id, 'unknown_restaurant', restaurant_id FROM food_orders o
  WHERE NOT {_blank_sql("restaurant_id")}
    AND NOT EXISTS (SELECT 1 FROM restaurant_master r WHERE r.restaurant_id = o.restaurant_id)"""

QUARANTINE_BAD_RESTAURANTS_SQL = f"""
SELECT restaurant_id, 'bad_rating' AS reason, rating AS raw_value FROM restaurant_master
  WHERE NOT {_blank_sql("rating")} AND ({number_sql("rating")}) IS NULL
UNION ALL SELECT restaurant_id, 'bad_rating_count', rating_count FROM restaurant_master
  WHERE NOT {_blank_sql("rating_count")} AND ({number_sql("rating_count")}) IS NULL
UNION ALL SELECT restaurant_id, 'conflicting_duplicate', CAST(count(*) AS VARCHAR)
  FROM (SELECT DISTINCT * FROM restaurant_master) GROUP BY restaurant_id HAVING count(*) >= 2"""


# --- referential checks ------------------------------------------------------


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders whose restaurant_id text matches no cleaned restaurant, per id text."""
    inputs = cleaned_inputs(spark, tables_dir)
    per_id = R.rollup(inputs.orders, None, ["restaurant_id"])
    return per_id.join(inputs.restaurants.select("restaurant_id"), "restaurant_id", "left_anti").select(
        "restaurant_id", R.TOTAL, R.ROWS
    )


def idle_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned restaurants that no cleaned order refers to."""
    inputs = cleaned_inputs(spark, tables_dir)
    ordered = inputs.orders.select("restaurant_id").distinct()
    return inputs.restaurants.join(ordered, "restaurant_id", "left_anti").select(
        "restaurant_id", "restaurant_name", "city", "rating"
    )


ORPHAN_ORDERS_SQL = with_clean(
    """SELECT restaurant_id, count(order_id) AS total_orders, count(*) AS n_rows FROM clean_orders o
       WHERE NOT EXISTS (SELECT 1 FROM clean_restaurants r WHERE r.restaurant_id = o.restaurant_id)
       GROUP BY restaurant_id"""
)
IDLE_RESTAURANTS_SQL = with_clean(
    """SELECT restaurant_id, restaurant_name, city, rating FROM clean_restaurants r
       WHERE NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.restaurant_id = r.restaurant_id)"""
)


# --- reconciliation ----------------------------------------------------------

RECONCILED_REPORTS = [
    "orders_by_city", "orders_by_cuisine", "orders_by_status", "payment_method_summary",
    "top_restaurants", "orders_by_month", "orders_by_hour",
]


def reconcile(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per count report: its total, the headline total, and whether they match."""
    expected = orders.agg(F.count("order_id")).scalar()
    out = None
    for name in RECONCILED_REPORTS:
        report, _ = R.batch_report(name, orders, restaurants)
        total = report.agg(F.coalesce(F.sum(R.TOTAL), F.lit(0)).cast("bigint").alias("report_total")).select(
            F.lit(name).alias("report"), "report_total"
        )
        out = total if out is None else out.unionByName(total)
    return out.withColumn("expected", expected).withColumn("matches", F.col("report_total") == F.col("expected"))


def assert_reconciled(result: DataFrame) -> DataFrame:
    """Raise ``ReconciliationError`` naming every report that does not match; else return ``result``."""
    result = result.persist(StorageLevel.MEMORY_AND_DISK)
    bad = [r["report"] for r in result.where(~F.col("matches")).select("report").collect()]
    if bad:
        raise ReconciliationError(f"reports do not add up to the order total: {bad}")
    return result


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every count report against the headline total; raise if any differs."""
    inputs = cleaned_inputs(spark, tables_dir)
    return assert_reconciled(reconcile(inputs.orders, inputs.restaurants))


REPORT_RECONCILIATION_SQL = with_clean(
    "SELECT report, report_total, expected, report_total = expected AS matches FROM ("
    + " UNION ALL ".join(
        f"SELECT '{n}' AS report, (SELECT count(order_id) FROM detail) AS report_total, "
        f"(SELECT count(order_id) FROM detail) AS expected"
        for n in RECONCILED_REPORTS
    )
    + ")"
)
