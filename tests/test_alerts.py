"""Alerts for stuck orders, compared with a plain replay of the same feed.

All feed updates are made up for the test.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tiffin.session import fresh_dir
from tiffin.streaming.alerts import stuck_orders_stream
from tiffin.streaming.feed import StreamRun, append_to_files

START = datetime(2026, 1, 5)
SCHEMA = "emit_seq long, arrived_at timestamp, order_id string, order_status string, restaurant_id string, driver_id string"


def updates(count: int) -> list[tuple]:
    """Updates of 12 orders over about two days: late, repeated, of the same time, without an order or a status."""
    rng, minute, rows = random.Random(11), 0, []
    for seq in rng.sample(range(count), count):
        minute += rng.choice([0, 0, 5, 20])
        order = rng.choice([None, *(f"order {n}" for n in range(12))])
        status = rng.choice([None, "Preparing", "Preparing", "On Delivery", "on delivery", "Completed", "Cancelled"])
        rows.append((seq, START + timedelta(minutes=minute), order, status, f"r{seq}", None if seq % 5 == 0 else f"d{seq}"))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return sorted(rows, key=lambda row: (row[1], row[0]))


def replayed(rows: list[tuple]) -> list[tuple]:
    """Walk through the feed, order by order."""
    end = max(row[1] for row in rows if row[2])
    found = []
    for order in sorted({row[2] for row in rows if row[2]}):
        newest, stays = -1, []
        for seq, at, _, status, restaurant, driver in (row for row in rows if row[2] == order):
            if seq > newest:
                newest = seq
                if not stays or stays[-1][2] != status:
                    stays.append((order, at, status, restaurant, driver))
        for stay, until in zip(stays, [stay[1] for stay in stays[1:]] + [end]):
            if stay[2] not in ("Completed", "Cancelled") and until - stay[1] >= timedelta(hours=1):
                found.append(stay)
    return found


@pytest.mark.parametrize("cuts", [[], [37, 120, 121], [150]])
def test_alerts_equal_a_replay_for_any_split_and_restart(spark, cuts):
    rows = updates(240)
    run = StreamRun(fresh_dir(spark, "test", "feed"), fresh_dir(spark, "test", "out"), fresh_dir(spark, "test", "progress"), state_partitions=2)
    stream = spark.readStream.schema(SCHEMA).parquet
    counts = []
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(run.feed)
        found = append_to_files(spark, stuck_orders_stream(stream(run.feed)), run)
        got = [tuple(row) for row in found.collect()]
        # Every alert is out as soon as the arrivals so far show it.
        assert sorted(got, key=str) == sorted(replayed(rows[:end]), key=str)
        counts.append(len(got))
    assert counts == sorted(counts) and counts[-1] > 20


def test_closed_and_reported_orders_leave_the_state(spark):
    run = StreamRun(fresh_dir(spark, "test", "feed"), fresh_dir(spark, "test", "out"), fresh_dir(spark, "test", "progress"), state_partitions=1)
    stream = spark.readStream.schema(SCHEMA).parquet
    for day, order, status in [(0, "a", "Completed"), (0, "b", "Preparing"), (3, "c", "Preparing"), (9, "d", "Completed")]:
        spark.createDataFrame([(day, START + timedelta(days=day), order, status, "r", "d")], SCHEMA).write.mode("append").parquet(run.feed)
        found = stuck_orders_stream(stream(run.feed), forget_after=timedelta(days=2))
        query = found.writeStream.format("parquet").option("path", run.output).option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2
    assert sorted(row["order_id"] for row in spark.read.parquet(run.output).collect()) == ["b", "c"]


def test_state_grows_with_groups_not_with_calls(spark):
    run = StreamRun(fresh_dir(spark, "test", "feed"), fresh_dir(spark, "test", "out"), fresh_dir(spark, "test", "progress"))
    rows = [(n, START + timedelta(hours=2 * (n // 50)), f"order {n % 50}", "Preparing", "r", "d") for n in range(100)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(run.feed)
    found = stuck_orders_stream(spark.readStream.schema(SCHEMA).parquet(run.feed), groups=3)
    query = found.writeStream.format("parquet").option("path", run.output).option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    assert spark.read.parquet(run.output).select("order_id").distinct().count() == 50
