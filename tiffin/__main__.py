"""Command-line runner.

    python -m tiffin batch --restaurants EXPORT_DIR --orders EXPORT_DIR --output OUT_DIR
        Run the batch job on the raw CSV exports: detail table and eight reports under OUT_DIR.

    python -m tiffin job NAME --tables TABLES_DIR --output OUT_DIR
        Run one job (for example orders_by_city, kpi_summary, hourly_trend_by_city) over a
        folder of landed Parquet tables and write its result to OUT_DIR as Parquet.

    python -m tiffin feed --input FEED_DIR --output OUT_DIR --checkpoint CHECKPOINT_DIR [--every "1 minute"]
        Keep the latest record of every order of the live feed under OUT_DIR. With --every the job
        runs until it is stopped; without, it takes in the waiting files and ends.

    python -m tiffin dashboard --tables TABLES_DIR --input FEED_DIR --output OUT_DIR --checkpoint CHECKPOINT_DIR [--every "1 minute"]
        Keep every dashboard panel under OUT_DIR current over the landed orders and the live feed, in the same two ways.

    python -m tiffin list
        Print the job names.

Pass Spark settings with --conf key=value (repeatable) and the master with --master;
under spark-submit the cluster's own settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import activity, dashboard, incremental, insights, master, prediction, quality, reports, settlement, staffing
from tiffin.plans import batch as batch_plans
from tiffin.plans.inputs import cleaned_inputs
from tiffin.session import build_session
from tiffin.streaming.feed import StreamRun
from tiffin.streaming.latest import keep_latest
from tiffin.streaming.live_dashboard import live_dashboard

JOB_MODULES = [reports, insights, quality, activity, batch_plans, dashboard, incremental, master, prediction, settlement, staffing]


def _is_job(name: str, fn) -> bool:
    if name.startswith("_") or not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "tables_dir"] and all(
        p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
        if p.name not in ("spark", "tables_dir")
    )


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job called ``name`` in the job modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__ and _is_job(name, fn):
            return fn
    raise SystemExit(f"no job named {name!r}; see 'python -m tiffin list'")


def job_names() -> list[str]:
    names = set()
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if getattr(fn, "__module__", None) == module.__name__ and _is_job(name, fn):
                names.add(name)
    return sorted(names)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tiffin", description="Food-delivery order analytics on Spark.")
    p.add_argument("--master", default=None)
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch", help="run the batch job on CSV exports")
    b.add_argument("--restaurants", required=True)
    b.add_argument("--orders", required=True)
    b.add_argument("--output", required=True)
    j = sub.add_parser("job", help="run one job over landed Parquet tables")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--output", required=True)
    f = sub.add_parser("feed", help="keep the latest record of every order of the live feed")
    f.add_argument("--input", required=True)
    f.add_argument("--output", required=True)
    f.add_argument("--checkpoint", required=True)
    f.add_argument("--every", default=None, metavar="INTERVAL")
    d = sub.add_parser("dashboard", help="keep every dashboard panel current over the landed orders and the live feed")
    d.add_argument("--tables", required=True)
    d.add_argument("--input", required=True)
    d.add_argument("--output", required=True)
    d.add_argument("--checkpoint", required=True)
    d.add_argument("--every", default=None, metavar="INTERVAL")
    sub.add_parser("list", help="print the job names")
    return p


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    if spark is None:
        conf = dict(item.split("=", 1) for item in args.conf)
        spark = build_session("tiffin", master=args.master, conf=conf)
    if args.command == "batch":
        detail = batch_plans.run_batch_from_csv(spark, args.restaurants, args.orders, args.output)
        print(f"detail rows: {detail.count()}")
        return 0
    if args.command == "feed":
        latest = keep_latest(spark, StreamRun(args.input, args.output, args.checkpoint, every=args.every))
        print(f"orders: {latest.count()}")
        return 0
    if args.command == "dashboard":
        inputs = cleaned_inputs(spark, args.tables)
        run_to = StreamRun(args.input, args.output, args.checkpoint, every=args.every)
        print(f"panel rows: {live_dashboard(spark, run_to, inputs.orders, inputs.restaurants).count()}")
        return 0
    result = find_job(args.name)(spark, args.tables)
    result.write.mode("overwrite").parquet(args.output)
    print(f"{args.name}: wrote {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
