"""Structured Streaming jobs over the live order feed.

The feed is a drop folder: producers write small CSV files (a header and one or
more order records) and move them in when complete.  Every job here reads it
with a declared schema through Spark's file source, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point: files are
neither lost nor counted twice.

Feed semantics.  An order is sent again whenever its status changes; the
record with the greatest ``emit_seq`` is the current one, whatever order the
files arrive in.  Files delivered twice are identical rows.

Runner functions take the feed folder, an output folder and a checkpoint
folder, take in the waiting files (optionally in several micro-batches via
``max_files_per_trigger``) and return the result as a batch DataFrame read from
the output.  The query-building
functions return streaming DataFrames for callers that want their own sink or
trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.parsing import parse_order_time
from tiffin.session import fresh_dir
from tiffin.sources.csv import bind_files
from tiffin.sources.tables import FEED_COLUMNS, FEED_SCHEMA
from tiffin.sources.versioned import append_changes, committed_versions, read_log, version_path

# --- source ------------------------------------------------------------------


# Without these, a record can't be told from others of its order; a file may lack any other column.
REQUIRED_COLUMNS = ["arrived_at", "emit_seq", "order_id"]


def stream_order_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = FEED_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of every feed record in ``folder``, columns as ``schema`` declares.

    Each file's own header says which column is which, so producers may order,
    pad, add or leave out columns from file to file.  Files are taken oldest
    first; ``max_files_per_trigger`` caps how many one micro-batch reads.
    Quoted fields may hold commas, quotes and line breaks.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return bind_files(reader.load(folder).select("value"), schema, [c for c in REQUIRED_COLUMNS if c in schema.names])


def stamp_arrival(stream: DataFrame, clock: Column | None = None) -> DataFrame:
    """Replace order_time with the processing clock truncated to whole seconds.

    ``clock`` defaults to ``current_timestamp()``, which Spark reads once per
    micro-batch, so the stamp says when a batch ran, not the order of rows.
    """
    now = clock if clock is not None else F.current_timestamp()
    return stream.withColumn("order_time", F.date_trunc("second", now))


def dedup_deliveries(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a file (same emit_seq), however late a file is read.

    The state store keeps one file number per file, without its record.
    """
    return stream.dropDuplicates(["emit_seq"])


# --- running -----------------------------------------------------------------


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and writes its result.

    ``state_partitions`` is the number of state-store partitions of the
    query's stateful operators (default: the cluster's parallelism).  Spark
    fixes it in the checkpoint when the query first starts.  ``every`` (such as
    ``1 minute``) keeps the job running and looks for new files that often;
    without it, the job takes in the waiting files and ends.
    """

    feed: str
    output: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    state_partitions: int | None = None
    every: str | None = None


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_to_end(spark: SparkSession, writer, checkpoint: str, run: StreamRun) -> None:
    """Start the query and wait until it has taken in the waiting files, or is stopped if ``run.every`` is given.

    Stateful operators take their partition count from the session when a
    query first starts; the runner sets it for that moment only (the query
    keeps its own copy of the session settings), so state is split over the
    cluster's cores instead of a batch-sized shuffle default.
    """
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    wanted = run.state_partitions or spark.sparkContext.defaultParallelism
    spark.conf.set(SHUFFLE_PARTITIONS, str(wanted))
    try:
        trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
        query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)
    query.awaitTermination()


def _stage_batch(spark: SparkSession, batch: DataFrame, output: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows under ``output``/_batches and read them back.

    What follows then reads files in the shared folder rather than re-running
    the micro-batch plan; a replayed batch overwrites its own folder.
    """
    path = f"{output.rstrip('/')}/_batches/batch={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def append_to_files(spark: SparkSession, stream: DataFrame, run: StreamRun) -> DataFrame:
    """Run the stream into a Parquet table, exactly once, and return the table."""
    run_to_end(spark, stream.writeStream.format("parquet").option("path", run.output).outputMode("append"), run.checkpoint, run)
    return _read_sink(spark, run.output, stream.schema)


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file sink's output through its commit log; empty (with ``schema``) if nothing was written."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_order_files(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Copy every feed record, unchanged, into a Parquet table (exactly once) and return it."""
    return append_to_files(spark, stream_order_files(spark, run.feed, max_files_per_trigger=run.max_files_per_trigger), run)


def stamped_order_files(spark: SparkSession, run: StreamRun, clock: Column | None = None) -> DataFrame:
    """Feed records with order_time replaced by the (truncated) processing clock."""
    stream = stamp_arrival(stream_order_files(spark, run.feed, max_files_per_trigger=run.max_files_per_trigger), clock)
    return append_to_files(spark, stream.select("source_file", "emit_seq", "order_id", "order_time"), run)


# --- windows with late files ----------------------------------------------------


def windowed_files_stream(stream: DataFrame, width: str = "15 minutes", lateness: str = "30 minutes") -> DataFrame:
    """Each file (repeats once) with the aligned window of its parsed order_time, and whether it is ``late``.

    A file is late when it arrived more than ``lateness`` after its window
    closed; that is decided from its own columns, never from batch timing.
    """
    parsed = dedup_deliveries(stream).withColumn("_t", parse_order_time("order_time")).where(F.col("_t").isNotNull())
    win = parsed.withColumn("_w", F.window("_t", width))
    return win.select(
        *FEED_COLUMNS,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        (F.col("arrived_at") > F.col("_w.end") + F.expr(f"INTERVAL {lateness}")).alias("late"),
    )


WINDOW_COUNTS = "window_start timestamp, window_end timestamp, n_files bigint, n_late bigint"


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end").agg(F.sum("n_files").alias("n_files"), F.sum("n_late").alias("n_late"))


def orders_per_window(spark: SparkSession, run: StreamRun, width: str = "15 minutes", lateness: str = "30 minutes") -> DataFrame:
    """On-time and late files per window; the late files themselves go to the side table ``late_files``.

    The feed is read once.  Each micro-batch appends its own counts and late files, so it costs its own size.
    """
    counts_path, late_path = (f"{run.output.rstrip('/')}/{name}" for name in ("windows", "late_files"))

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        counts = batch.groupBy("window_start", "window_end").agg(F.count_if(~F.col("late")).alias("n_files"), F.count_if("late").alias("n_late"))
        batch.where("late").drop("late").write.mode("overwrite").parquet(version_path(late_path, batch_id))
        append_changes(spark, counts_path, batch_id, counts, _add_up)
        batch.unpersist()

    stream = stream_order_files(spark, run.feed, max_files_per_trigger=run.max_files_per_trigger)
    run_to_end(spark, windowed_files_stream(stream, width, lateness).writeStream.foreachBatch(add), run.checkpoint, run)
    return _add_up(read_log(spark, counts_path, T.StructType.fromDDL(WINDOW_COUNTS)))


# --- enrichment ------------------------------------------------------------------


def enrich_events(events: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each feed record with the master's name, city, cuisine and rating, which are NULL for unknown restaurants."""
    attrs = restaurants.select("restaurant_id", "restaurant_name", "city", "cuisine", "rating")
    return events.join(attrs, "restaurant_id", "left").select(
        "emit_seq", "order_id", "restaurant_id", "order_status", "restaurant_name", "city", "cuisine", "rating"
    )


def enriched_events(spark: SparkSession, run: StreamRun, restaurants: DataFrame) -> DataFrame:
    """Take in the waiting feed files and return every record so far (repeats once) with its restaurant's attributes.

    The master is written once when the run starts.  Each micro-batch is
    joined to it as a batch job of its own, since Spark splits a restaurant
    with very many records there, but not inside a stateful stream.
    """
    master, table = fresh_dir(spark, "feed-master"), f"{run.output.rstrip('/')}/events"
    restaurants.write.parquet(master)
    master = spark.read.schema(restaurants.schema).parquet(master)

    def look_up(batch: DataFrame, batch_id: int) -> None:
        events = _stage_batch(spark, batch, run.output, batch_id)
        enrich_events(events, master).write.mode("overwrite").parquet(version_path(table, batch_id))

    stream = stream_order_files(spark, run.feed, max_files_per_trigger=run.max_files_per_trigger)
    events = dedup_deliveries(stream).select("emit_seq", "order_id", "restaurant_id", "order_status")
    run_to_end(spark, events.writeStream.foreachBatch(look_up), run.checkpoint, run)
    schema = enrich_events(spark.createDataFrame([], events.schema), master).schema
    folders = [version_path(table, version) for version in committed_versions(spark, table)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# --- stale arrivals ----------------------------------------------------------------

STALE_COLUMNS = ["source_file", "emit_seq", "order_id", "arrived_at", "delay_seconds"]


def stale_rows(rows: DataFrame) -> DataFrame:
    """The rows whose order had a greater emit_seq in a file that arrived strictly earlier.

    ``rows`` must carry ``_p``, the index of a range partition by (order_id,
    arrival), so one order's rows spread over many partitions however many
    there are.  The running maximum is a parallel prefix scan: inside a
    partition a window over that partition's slice, and between partitions a
    window over one row each, so no order is ever gathered into one task.
    """
    w_local = Window.partitionBy("order_id", "_p").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local_max", F.max("emit_seq").over(w_local))
    # Rows of one arrival instant share a partition, since they share the range key.
    chunks = rows.groupBy("order_id", "_p").agg(F.max("emit_seq").alias("_chunk_max"))
    w_carry = Window.partitionBy("order_id").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("order_id", "_p", F.max("_chunk_max").over(w_carry).alias("_carry"))
    joined = local.join(carry, ["order_id", "_p"], "left")
    return joined.where(F.greatest("_local_max", "_carry") > F.col("emit_seq")).select(*STALE_COLUMNS)


def stale_arrivals(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Feed files that arrived after a newer update of the same order.

    The stream appends each file's arrival to a table, at the cost of its own
    rows.  Arrival times are compared over that whole table, so the order in
    which files are read makes no difference.
    """
    stream = stream_order_files(spark, run.feed, max_files_per_trigger=run.max_files_per_trigger)
    arrivals = stream.where(F.col("order_id").isNotNull()).select(
        "source_file",
        "emit_seq",
        "order_id",
        "arrived_at",
        F.unix_micros("arrived_at").alias("_arr"),
        ((F.unix_micros("arrived_at") - F.unix_micros(parse_order_time("order_time"))) / F.lit(1e6)).alias(
            "delay_seconds"
        ),
    )
    found = append_to_files(spark, arrivals, run)
    partitions = run.state_partitions or spark.sparkContext.defaultParallelism
    ranged = found.repartitionByRange(partitions, "order_id", "_arr").withColumn("_p", F.spark_partition_id())
    # Written once, so that every later read sees the same partition numbers.
    path = fresh_dir(spark, "arrivals")
    ranged.write.parquet(path)
    return stale_rows(spark.read.schema(ranged.schema).parquet(path))
