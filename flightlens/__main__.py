"""Run one report or job and write its result as Parquet.

    python -m flightlens rolling_max_error /data/landed /data/out/rolling_max_error

Reports are the functions of ``flightlens.plans`` (see ``--list``).  The output folder must not
exist yet.  Session settings come from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from flightlens.plans import (
    features,
    flights,
    handlers,
    ingest,
    merge,
    navigation,
    proximity,
    streams,
    windows,
)

MODULES = (navigation, windows, ingest, merge, proximity, features, handlers, streams, flights)


def reports() -> dict[str, object]:
    """Public ``(spark, folder)`` functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flightlens", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report or job name")
    parser.add_argument("folder", nargs="?", help="folder holding the landed <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new folder for the Parquet result")
    parser.add_argument("--list", action="store_true", help="list the reports and jobs")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        for name in sorted(available):
            print(name)
        return
    if args.report not in available or not args.folder or not args.output:
        parser.error("give a known report, the input folder and a new output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"flightlens {args.report}").getOrCreate()
    available[args.report](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
