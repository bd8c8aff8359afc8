"""Command line for scheduled runs, e.g. with ``spark-submit``::

    spark-submit ridelens/__main__.py daily-dataset --root s3a://bucket/bikeshare --output s3a://bucket/out/daily
    spark-submit ridelens/__main__.py query top_start_stations --root s3a://bucket/bikeshare --output s3a://bucket/out/top

``daily-dataset`` runs the daily rides-with-weather job.  ``query NAME`` runs any
``run_NAME`` job of the plans and publishes its rows as a new version of the Parquet
output at ``--output`` (readers follow the newest commit).  ``--root catalog:DATABASE`` reads
catalog tables instead of Parquet folders.  The session is the one
``spark-submit`` configures; nothing here changes its settings.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def available_jobs() -> dict[str, Callable]:
    """Every ``run_<name>`` job of the plan and streaming modules, by name."""
    from ridelens.plans import columns, dataset, enriched, fleet, quality, ridership, stations, trips, weather
    from ridelens.streaming import daily, dedup

    jobs = {}
    for module in (trips, weather, dataset, enriched, stations, fleet, quality, ridership, columns, daily, dedup):
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                jobs[attr[len("run_"):]] = getattr(module, attr)
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("daily-dataset", help="build and publish the daily rides-with-weather data set")
    job.add_argument("--root", required=True, help="folder, or catalog:DATABASE, holding the trips, stations and gsod20* tables")
    job.add_argument("--output", required=True, help="versioned output folder")
    job.add_argument("--station", default="725030")
    job.add_argument("--low", default="13")
    job.add_argument("--high", default="18")
    query = sub.add_parser("query", help="run one query and publish its rows")
    query.add_argument("name", help="query name, e.g. daily_ride_stats")
    query.add_argument("--root", required=True)
    query.add_argument("--output", required=True)
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_jobs())))
        return 0

    from pyspark.sql import SparkSession

    from ridelens.plans.dataset import daily_dataset_job, daily_dataset_report
    from ridelens.sinks.versioned import publish

    spark = SparkSession.builder.appName(f"ridelens-{args.command}").getOrCreate()
    if args.command == "daily-dataset":
        daily_dataset_job(spark, args.root, args.output, args.station, args.low, args.high)
        print(json.dumps(daily_dataset_report(spark, args.output)))
        return 0
    jobs = available_jobs()
    if args.name not in jobs:
        parser.error(f"unknown query {args.name!r}; see 'list'")
    version = publish(jobs[args.name](spark, args.root), args.output)
    print(json.dumps({"query": args.name, "output": args.output, "version": version}))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
