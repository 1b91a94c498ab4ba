"""Command line for scheduled runs, for example with spark-submit:

    spark-submit --py-files feedwatch.zip -m feedwatch run \\
        --tables s3://bucket/control --outbox s3://bucket/outbox --spool /mnt/shared/feedwatch-spool

``run`` performs one monitor run (snapshot, both checks, outbox, delivery) and exits
with status 1 when any message could not be delivered. ``report`` writes one of the
jobs of :mod:`feedwatch.plans.jobs` to a Parquet folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from feedwatch.plans import jobs
from feedwatch.plans.monitor import run_monitor
from feedwatch.session import apply_recommended, resolve_as_of
from feedwatch.sinks.delivery import DeliveryFailed, spool_factory
from feedwatch.sources.tables import load_tables


def named_function(name: str):
    """The function that ``module:function`` names."""
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="feedwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="one monitor run")
    run.add_argument("--tables", required=True, help="folder holding the control tables")
    run.add_argument("--outbox", required=True, help="outbox table folder")
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--sender", help="where to find the function that makes the queue's sender, as module:function; the executors need the module too")
    target.add_argument("--spool", help="folder the spool sender writes messages to; on a cluster, a mount shared "
                     "by every executor")
    run.add_argument("--as-of", default=None, help="run time, YYYY-MM-DD HH:MM:SS (default: now)")
    run.add_argument("--grace-days", type=int, default=65)
    report = sub.add_parser("report", help="write one job's result")
    report.add_argument("name", help="job name, such as feed_status_report")
    report.add_argument("--tables", required=True)
    report.add_argument("--output", required=True, help="Parquet folder to write")
    args = parser.parse_args(argv)

    spark = apply_recommended(SparkSession.builder.appName(f"feedwatch-{args.command}").getOrCreate())
    if args.command == "run":
        as_of = resolve_as_of(spark, None, args.as_of)
        sender = named_function(args.sender) if args.sender else spool_factory(args.spool)
        try:
            result = run_monitor(spark, load_tables(spark, args.tables), args.outbox, sender,
                                 as_of, grace_days=args.grace_days, run_rows_only=True)
        except DeliveryFailed as exc:
            print(f"feedwatch: {exc}", file=sys.stderr)
            return 1
        print(f"feedwatch: run at {as_of} stored and sent {result.alert_count} alerts")
        return 0
    job = getattr(jobs, args.name, None)
    if job is None or args.name.startswith("_"):
        parser.error(f"unknown job {args.name}")
    job(spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
