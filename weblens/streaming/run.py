"""Command line for the streaming jobs.

    spark-submit --py-files weblens.zip weblens/streaming/run.py --job hourly_requests \\
        --landing hdfs:///logs/landing --out hdfs:///kpi/hourly --checkpoint hdfs:///ck/hourly

Jobs: ``hourly_requests``, ``page_views`` and ``unique_ips_per_page`` (with
``--pages``), ``referer_domains``, ``user_agents``, ``error_alerts`` (reports read with
``reports.current``), ``quarantine`` and ``ingest`` (tables read with
``sinks.standing_rows``) and ``visits`` (read with the functions of ``visits``).
``--once`` processes what has landed and stops; otherwise the query runs
until stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from weblens.streaming import reports as sreports
from weblens.streaming.ingest import start_incremental_ingest
from weblens.streaming.sources import read_log_stream
from weblens.streaming.visits import start_visits

REPORTS = {
    "hourly_requests": sreports.hourly_requests,
    "referer_domains": sreports.referer_domains,
    "user_agents": sreports.user_agents,
    "error_alerts": sreports.error_alerts,
}
PAGE_REPORTS = {"page_views": sreports.page_views, "unique_ips_per_page": sreports.unique_ips_per_page}
TABLES = {"quarantine": sreports.start_quarantine, "ingest": start_incremental_ingest, "visits": start_visits}


def start(spark: SparkSession, args: argparse.Namespace):
    stream = read_log_stream(spark, args.landing, args.max_files)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    if args.job in TABLES:
        return TABLES[args.job](stream, args.out, args.checkpoint, trigger)
    if args.job in PAGE_REPORTS:
        if not args.pages:
            raise SystemExit("--pages is required for " + args.job)
        report = PAGE_REPORTS[args.job](spark.read.parquet(args.pages))
    else:
        report = REPORTS[args.job]()
    return sreports.start_report(stream, report, args.out, args.checkpoint, trigger)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a weblens streaming job over a landing folder.")
    parser.add_argument("--job", required=True, choices=sorted([*REPORTS, *PAGE_REPORTS, *TABLES]))
    parser.add_argument("--landing", required=True, help="folder where log rows land as parquet files")
    parser.add_argument("--out", required=True, help="result folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--pages", help="parquet table of tracked pages")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--every", default="1 minute", help="trigger interval")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"weblens-stream-{args.job}").getOrCreate()
    try:
        start(spark, args).awaitTermination()
        return 0
    except Exception as exc:
        print(f"streaming job failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
