"""Run a packaged job over a folder of tables and write its result.

    python -m tidemark daily_report /data/warehouse /data/out/daily_report
    python -m tidemark --list

The job name is a ``run_<name>`` function of :mod:`tidemark.plans.catalog`;
the result is written to a new location (Parquet by default, or JSON lines
with exact decimal strings).
"""

from __future__ import annotations

import argparse
import sys


def _jobs() -> dict:
    from tidemark.plans import catalog

    return {name[4:]: getattr(catalog, name) for name in sorted(dir(catalog))
            if name.startswith("run_") and callable(getattr(catalog, name))}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. daily_report")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new location for the result")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if not (args.job and args.root and args.output):
        parser.error("job, root and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    from tidemark.session import apply_recommended_conf
    from tidemark.sources.writers import export_json, write_new

    spark = apply_recommended_conf(SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate())
    result = jobs[args.job](spark, args.root)
    if args.format == "json":
        export_json(result, args.output, drop=())
    else:
        write_new(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
