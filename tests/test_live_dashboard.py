"""The live dashboard against panels computed in one go, across files in any order, a stop and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_helpers import tables_dir
from tiffin.__main__ import run as command
from tiffin.operators.enrich import add_time_parts
from tiffin.operators.reports import batch_report
from tiffin.plans.dashboard import report_panels
from tiffin.plans.incremental import latest_feed_records, merge_updates
from tiffin.plans.inputs import cleaned_inputs
from tiffin.session import fresh_dir
from tiffin.sources.csv import WRITE_OPTIONS
from tiffin.sources.tables import load_table
from tiffin.streaming.feed import StreamRun
from tiffin.streaming.live_dashboard import live_dashboard, read_dashboard


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def in_one_go(inputs, events):
    """The panels from the reports over the merged orders."""
    merged = add_time_parts(merge_updates(inputs.orders.drop("order_year", "order_month", "order_hour"), latest_feed_records(events)))
    names = ("orders_by_city", "orders_by_cuisine", "top_restaurants", "orders_by_hour")
    return report_panels(*(batch_report(name, merged, inputs.restaurants)[0] for name in names))


def test_a_batch_that_died_is_published_once(spark, tmp_path, monkeypatch):
    from tiffin.streaming import live_dashboard as module

    folder = tables_dir("odd")
    inputs, events = cleaned_inputs(spark, folder), load_table(spark, folder, "order_events").limit(200)
    events = spark.createDataFrame(events.collect(), events.schema)
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    run = StreamRun(feed, fresh_dir(spark, "test", "out"), fresh_dir(spark, "test", "ckpt"))
    first = rounded(live_dashboard(spark, run, inputs.orders, inputs.restaurants))
    events.coalesce(1).write.mode("append").options(**WRITE_OPTIONS).csv(feed)

    def dies(*_):
        raise RuntimeError("stopped before the panels were written")

    with monkeypatch.context() as broken:
        broken.setattr(module, "write_version", dies)
        with pytest.raises(Exception, match="stopped before"):
            live_dashboard(spark, run, inputs.orders, inputs.restaurants)
    assert rounded(read_dashboard(spark, run.output)) == first
    events = events.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in events.dtypes])
    assert rounded(live_dashboard(spark, run, inputs.orders, inputs.restaurants)) == rounded(in_one_go(inputs, events))
