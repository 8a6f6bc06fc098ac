"""Run one named job and write its result.

    python -m tidings <job> <data_root> <output_path> [--format parquet|csv|json] [--day yyyyMMdd]
    python -m tidings daily_digest_run <data_root> <output_path> --out-root <folder> [--rerun]
    python -m tidings --list

``--day`` sets the business day of jobs that take one (their ``run_date``,
``dt`` or ``day`` parameter).  ``--out-root`` keeps a job's own outputs in a folder: started again
with the same one, a stopped run does only its missing steps, and with
``--rerun`` all of them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidings.catalog import QUERIES


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidings", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--day", help="business day for jobs that take one")
    parser.add_argument("--out-root", help="folder for the outputs of a job that keeps some")
    parser.add_argument("--rerun", action="store_true", help="do finished steps again")
    parser.add_argument("--list", action="store_true", help="list the job names")
    ns = parser.parse_args(argv)
    if ns.list or not ns.job:
        print("\n".join(sorted(QUERIES)))
        return
    if not (ns.data_root and ns.output):
        parser.error("job, data_root and output are required")
    spark = SparkSession.builder.appName(f"tidings-{ns.job}").getOrCreate()
    job = QUERIES[ns.job]
    kwargs = {}
    if ns.day:
        params = inspect.signature(job).parameters
        name = next((p for p in ("run_date", "dt", "day") if p in params), None)
        if name is None:
            parser.error(f"{ns.job} takes no business day")
        kwargs[name] = ns.day
    for option, value in (("out_root", ns.out_root), ("rerun", ns.rerun)):
        if value:
            if option not in inspect.signature(job).parameters:
                parser.error(f"{ns.job} takes no --{option.replace('_', '-')}")
            kwargs[option] = value
    df = job(spark, ns.data_root, **kwargs)
    writer = df.write.mode("errorifexists")
    if ns.format == "csv":
        writer = writer.option("header", "true")
    writer.format(ns.format).save(ns.output)


if __name__ == "__main__":
    main()
