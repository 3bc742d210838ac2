"""Run one job, or write one log report, from the command line.

    python -m crawlscope <module>.<job> <folder> [--out PATH] [--show N]
    python -m crawlscope report <folder> --view daily --days 7 --limit 50 --format text --out PATH

`<module>` is one of crawlscope.jobs' modules (traffic, ingest, maintenance,
reporting, content, social, behaviour); `<folder>` holds the tables as
`<name>.parquet`. With --out a job's result is written as Parquet, otherwise
the first rows are shown. A report is one file in the new folder --out; its
window ends now unless --as-of names another UTC time.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from crawlscope.plans.admin import VIEWS, publish_report
from crawlscope.session import use_utc
from crawlscope.sources.logs import read_access_logs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m crawlscope")
    parser.add_argument("job", help="module.job, e.g. traffic.bot_summary_7d, or report")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here, a folder that doesn't exist yet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--view", choices=VIEWS, default="bot", help="which log report")
    parser.add_argument("--days", help="days the report looks back, 1 to 365; default: all time")
    parser.add_argument("--limit", help="most rows of the report; default 50, at most 1000")
    parser.add_argument("--format", choices=["json", "text"], default="json", help="form of the report")
    parser.add_argument("--as-of", help="UTC time at which the report's window ends; default: now")
    args = parser.parse_args(argv)
    if args.job == "report" and not args.out:
        parser.error("a report needs --out")
    spark = SparkSession.builder.appName(f"crawlscope {args.job}").getOrCreate()
    if args.job == "report":
        use_utc(spark)
        logs = read_access_logs(spark, f"{args.folder}/access_logs.parquet")
        publish_report(logs, args.out, args.view, args.days, args.limit, args.format, args.as_of)
        return
    module_name, _, job_name = args.job.rpartition(".")
    result = getattr(importlib.import_module(f"crawlscope.jobs.{module_name}"), job_name)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
