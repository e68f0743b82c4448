"""Feed jobs on a small hand-built drop folder, checked against brute force in pandas.

Every feed row below is made up for the test: a few orders with status
updates, a late file with an older update, a file delivered twice, a NULL
order id and an unparsable time.
"""

from __future__ import annotations

import csv
import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tiffin.session import fresh_dir
from tiffin.sources.tables import FEED_COLUMNS
from tiffin.streaming import feed as S

T0 = datetime(2026, 1, 5, 10, 0, 0, tzinfo=timezone.utc)


def _row(seq, order_id, status, written_min, arrive_min, restaurant="100042", duration=None, time_text=None):
    written = T0 + timedelta(minutes=written_min)
    return {
        "source_file": f"order_{order_id}.csv" if order_id else "order_nan.csv",
        "arrived_at": T0 + timedelta(minutes=arrive_min, microseconds=seq),
        "emit_seq": seq,
        "order_id": order_id,
        "customer_id": "CUS1",
        "driver_id": "DRV1",
        "restaurant_id": restaurant,
        "restaurant_name": "Feed Name",
        "cuisine": "Feed Cuisine",
        "city": "Feed City",
        "quantity": "1",
        "unit_price": "10.00",
        "total_amount": "10.00",
        "payment_method": "UPI",
        "order_status": status,
        "order_time": time_text if time_text is not None else written.strftime("%Y-%m-%d %H:%M:%S"),
        "delivery_duration_minutes": duration,
        "distance_km": "2.5",
        "customer_rating": None,
    }


FILES = [
    [_row(0, "A", "Preparing", 0, 0), _row(1, "B", "Preparing", 1, 1)],
    [_row(2, "A", "On Delivery", 5, 5), _row(3, "C", "Preparing", 6, 6, restaurant=" 100042")],
    # B's 'On Delivery' update (seq 4) is held back and arrives after its 'Completed' one
    [_row(5, "B", "Completed", 40, 41, duration="39.0"), _row(6, None, "Preparing", 42, 42)],
    [_row(7, "A", "Completed", 50, 50, duration="50.0"), _row(7, "A", "Completed", 50, 50, duration="50.0")],
    [_row(4, "B", "On Delivery", 10, 130), _row(8, "C", "Cancelled", 131, 131, time_text="not-a-time")],
]


def _write_feed(folder: str, files: list[list[dict]], start: int = 0, columns=lambda i: FEED_COLUMNS) -> None:
    """``columns`` gives the header order of file ``i``."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files, start=start):
        path = os.path.join(folder, f"batch-{i:03d}.csv")
        with open(path, "w", newline="") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_ALL)
            w.writerow([f" {c} " for c in columns(i)])
            for r in rows:
                vals = []
                for c in columns(i):
                    v = r.get(c, "x")
                    if isinstance(v, datetime):
                        v = v.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
                    vals.append("" if v is None else v)
                w.writerow(vals)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _all_rows(files=FILES) -> pd.DataFrame:
    return pd.DataFrame([r for f in files for r in f])


@pytest.fixture()
def run(spark, tmp_path):
    feed = str(tmp_path / "feed")
    return S.StreamRun(feed, fresh_dir(spark, "test", "out"), fresh_dir(spark, "test", "ckpt"), max_files_per_trigger=1)


def test_files_are_read_whole_and_once(spark, run):
    _write_feed(run.feed, FILES)
    got = S.read_order_files(spark, run)
    assert got.columns == FEED_COLUMNS
    assert got.count() == len(_all_rows())
    assert got.where(F.col("emit_seq") == 3).select("restaurant_id").first()[0] == " 100042"


def test_each_file_is_bound_by_its_own_header(spark, run):
    layouts = [FEED_COLUMNS, FEED_COLUMNS[::-1], ["note"] + [c for c in FEED_COLUMNS if c != "distance_km"]]
    columns = lambda i: layouts[i % 3]
    run.max_files_per_trigger = None  # all layouts in one micro-batch
    _write_feed(run.feed, FILES[:4], columns=columns)
    assert S.read_order_files(spark, run).count() == 8
    _write_feed(run.feed, FILES[4:], start=4, columns=columns)
    got = S.read_order_files(spark, run).withColumn("arrived_at", F.unix_micros("arrived_at"))
    expected = []
    for i, rows in enumerate(FILES):
        for r in rows:
            whole = {c: r[c] if c in columns(i) else None for c in FEED_COLUMNS}
            expected.append(tuple(round(v.timestamp() * 1e6) if isinstance(v, datetime) else v for v in whole.values()))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_stale_arrivals(spark, run):
    _write_feed(run.feed, FILES)
    got = [(r["order_id"], r["emit_seq"], r["delay_seconds"]) for r in S.stale_arrivals(spark, run).collect()]
    assert got == [("B", 4, 120 * 60 + 4e-6)]


def test_window_counts_and_late_side_table(spark, run):
    _write_feed(run.feed, FILES[:2])
    assert sum(r["n_files"] for r in S.orders_per_window(spark, run).collect()) == 4
    _write_feed(run.feed, FILES[2:], start=2)
    got = {r["window_start"].replace(tzinfo=None): (r["n_files"], r["n_late"]) for r in S.orders_per_window(spark, run).collect()}
    base = T0.replace(tzinfo=None)
    assert got == {
        base: (4, 1),
        base + timedelta(minutes=30): (2, 0),
        base + timedelta(minutes=45): (1, 0),
    }
    late = spark.read.parquet(f"{run.output}/late_files").collect()
    assert [(r["order_id"], r["emit_seq"]) for r in late] == [("B", 4)]


def test_stamp_uses_clock_to_the_second(spark, run):
    _write_feed(run.feed, FILES[:1])
    clock = F.lit("2026-01-12 08:30:15.678901").cast("timestamp")
    got = S.stamped_order_files(spark, run, clock=clock).collect()
    assert {r["order_time"].replace(tzinfo=None) for r in got} == {datetime(2026, 1, 12, 8, 30, 15)}


def test_enriched_events_use_master_attributes(spark, run):
    _write_feed(run.feed, FILES[:4])
    master = spark.createDataFrame(
        [("100042", "Master Name", "Master City", "Thali", 4.5)],
        "restaurant_id string, restaurant_name string, city string, cuisine string, rating double",
    )
    assert S.enriched_events(spark, run, master).count() == 7
    _write_feed(run.feed, FILES[4:], start=4)
    got = S.enriched_events(spark, run, master).collect()
    assert len(got) == len(_all_rows()) - 1
    by_seq = {r["emit_seq"]: r for r in got}
    assert by_seq[0]["city"] == "Master City" and by_seq[3]["city"] is None


def test_stale_rows_split_a_hot_order(spark):
    # made-up batch: one order holds most rows, emitted out of order; brute force decides staleness
    import random

    rng = random.Random(5)
    rows = []
    for i in range(3000):
        rows.append(("f", rng.randrange(10_000), "HOT", 1_000_000 + rng.randrange(50_000)))
    for i in range(500):
        rows.append(("f", rng.randrange(100), f"o{i % 50}", 1_000_000 + rng.randrange(50_000)))
    df = spark.createDataFrame(rows, "source_file string, emit_seq long, order_id string, _arr long")
    df = df.withColumns({"arrived_at": F.timestamp_micros("_arr"), "delay_seconds": F.lit(None).cast("double")})
    ranged = df.repartitionByRange(16, "order_id", "_arr").withColumn("_p", F.spark_partition_id())
    ranged = spark.createDataFrame(ranged.collect(), ranged.schema)
    assert ranged.where("order_id = 'HOT'").select("_p").distinct().count() > 4
    stale = S.stale_rows(ranged)
    got = sorted((r["order_id"], r["emit_seq"], r["arrived_at"]) for r in stale.collect())
    pdf = pd.DataFrame(rows, columns=["source_file", "emit_seq", "order_id", "arr"])
    expected = []
    for r in pdf.itertuples():
        same = pdf[(pdf.order_id == r.order_id) & (pdf.arr < r.arr)]
        best = max([-1] + same.emit_seq.tolist())
        if best > r.emit_seq:
            expected.append((r.order_id, r.emit_seq, datetime.fromtimestamp(r.arr / 1e6, timezone.utc).replace(tzinfo=None)))
    assert [(o, s, a.replace(tzinfo=None)) for o, s, a in got] == sorted(expected)


def test_files_read_late_are_kept_in_any_order(spark):
    # made-up feed events, one micro-batch each, the middle one hours behind the newest
    from tiffin.session import fresh_dir

    feed = fresh_dir(spark, "test", "feed")
    schema = "emit_seq long, arrived_at timestamp"
    for seq, hour in [(0, 12), (2, 18), (1, 9), (2, 18)]:
        rows = [(seq, datetime(2026, 1, 5, hour))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(feed)
    run = S.StreamRun(feed, fresh_dir(spark, "test", "out"), fresh_dir(spark, "test", "check"))
    found = S.append_to_files(spark, S.dedup_deliveries(stream), run)
    assert sorted(r["emit_seq"] for r in found.collect()) == [0, 1, 2]
