"""Feed status transitions with an order spread over many slices, against brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tiffin.plans.activity import status_transitions


def test_transitions_across_slices(spark):
    # made-up feed records: one order with many updates, many small orders
    rng = random.Random(11)
    statuses = ["Preparing", "On Delivery", "Completed", "Cancelled"]
    rows, seq = [], 0
    for _ in range(2000):
        rows.append(("HOT", seq, rng.choice(statuses)))
        seq += 1
    for i in range(300):
        for _ in range(rng.randint(1, 4)):
            rows.append((f"o{i}", seq, rng.choice(statuses)))
            seq += 1
    rng.shuffle(rows)
    records = spark.createDataFrame(rows, "order_id string, emit_seq long, order_status string")
    sliced = records.repartitionByRange(16, "order_id", "emit_seq").withColumn("_p", F.spark_partition_id())
    sliced = spark.createDataFrame(sliced.collect(), sliced.schema)
    assert sliced.where("order_id = 'HOT'").select("_p").distinct().count() > 4
    got = {(r["from_status"], r["to_status"]): r["transitions"] for r in status_transitions(records, sliced).collect()}
    expected: Counter = Counter()
    by_order: dict = {}
    for order, s, status in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(by_order.get(order), status)] += 1
        by_order[order] = status
    assert got == dict(expected)
    unsliced = {(r["from_status"], r["to_status"]): r["transitions"] for r in status_transitions(records).collect()}
    assert unsliced == dict(expected)
