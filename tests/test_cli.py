"""The command-line runner: job discovery, one job, and the batch job on CSV exports."""

from __future__ import annotations

import os

from table_helpers import tables_dir
from tiffin.__main__ import find_job, job_names, run
from tiffin.plans import reports
from tiffin.session import fresh_dir
from tiffin.sources.csv import write_csv_folder
from tiffin.sources.tables import load_table


def test_job_names_cover_the_jobs():
    names = job_names()
    for name in ["orders_by_city", "kpi_summary", "process_food_orders", "merge_order_updates", "dashboard_refresh"]:
        assert name in names
    assert "rollup" not in names and "run_batch" not in names
    assert find_job("orders_by_city") is reports.orders_by_city


def test_job_writes_its_result(spark):
    out = fresh_dir(spark, "test", "cli_job")
    assert run(["job", "kpi_summary", "--tables", tables_dir("sf0.001"), "--output", out], spark=spark) == 0
    row = spark.read.parquet(out).first()
    assert row["total_orders"] > 0


def test_batch_from_csv_exports(spark, tmp_path):
    folder = tables_dir("sf0.001")
    exports = {}
    for name in ["restaurant_master", "food_orders"]:
        path = str(tmp_path / name)
        write_csv_folder(load_table(spark, folder, name), path)
        exports[name] = path
    out = fresh_dir(spark, "test", "cli_batch")
    assert run(["batch", "--restaurants", exports["restaurant_master"], "--orders", exports["food_orders"], "--output", out], spark=spark) == 0
    local = out[len("file:"):] if out.startswith("file:") else out
    assert {"orders_by_city", "top_restaurants", "joined_food_orders"} <= set(os.listdir(local))
