"""Load the raw log into a typed record table and a quarantine table.

The record table holds one row per accepted distinct line with the parsed
fields and the derived ``event_time``, ``hour_key`` and ``referer_domain``;
the quarantine table holds every rejected distinct line with its text and the
reason (``too_few_tokens``, ``empty_time``, ``bad_status``). Together they
cover each distinct line exactly once. Both are rewritten whole, so running
the load again on the same input leaves them unchanged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.functions.addresses import network
from weblens.operators import records as rec

INGEST_COLUMNS = [
    "source_file",
    "line_no",
    "remote_addr",
    "time_local",
    "event_time",
    "hour_key",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "referer_domain",
    "http_user_agent",
    "is_valid",
]
QUARANTINE_COLUMNS = ["source_file", "line_no", "value", "reason"]


# Kept in the stored table beyond the returned columns, so that every operator
# (including the UTC-hour view, which needs the offset token) can run on it.
STORED_EXTRA_COLUMNS = ["remote_user", "offset_token"]


def typed_records(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows of ``records.parse_lines`` output, with the derived columns."""
    ok = parsed.where(F.col("reject_reason").isNull())
    ts = lf.event_time(F.col("time_local"))
    return ok.select(
        "source_file",
        "line_no",
        "remote_addr",
        "time_local",
        ts.alias("event_time"),
        lf.hour_key(ts).alias("hour_key"),
        "request",
        "status",
        "body_bytes_sent",
        "http_referer",
        lf.referer_domain(F.col("http_referer")).alias("referer_domain"),
        "http_user_agent",
        "is_valid",
        *extra,
    )


def quarantined(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected rows of ``records.parse_lines(..., keep=('value',))`` output with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "value", F.col("reject_reason").alias("reason"), *extra
    )


def anonymized(recs: DataFrame) -> DataFrame:
    """Accepted records without user names, query strings and the last part of the client's address."""
    return rec.with_referer_domain(rec.with_event_time(recs)).select(
        "source_file",
        "line_no",
        network(F.col("remote_addr")).alias("network"),
        "event_time",
        F.substring_index("request", "?", 1).alias("path"),
        "status",
        "body_bytes_sent",
        F.substring_index("referer_domain", "?", 1).alias("referer_domain"),
        "http_user_agent",
    )


def ingest_access_log(
    log: DataFrame, records_path: str, quarantine_path: str, partition_by_day: bool = False
) -> None:
    """Write the record and quarantine tables for a raw log, replacing earlier versions.

    The distinct lines are parsed once and kept (memory, spilling to disk)
    for the two writes, so repeated deliveries are resolved by a single
    shuffle. The record table also stores ``remote_user`` and
    ``offset_token``; with ``partition_by_day`` it is partitioned by the
    written date (``day``), so time-bounded reads prune whole folders.
    Reading it back with ``records.from_record_table`` gives every operator its
    input without parsing or deduplicating the log again.
    """
    parsed = rec.parse_lines(rec.distinct_lines(log), keep=("value",))
    # Only rejected lines need their text; dropping it from the others keeps
    # the kept table a fraction of the log's size.
    parsed = parsed.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = typed_records(parsed, tuple(STORED_EXTRA_COLUMNS))
        if partition_by_day:
            by_day = typed.withColumn("day", F.col("event_time").cast("date"))
            by_day.write.mode("overwrite").partitionBy("day").parquet(records_path)
        else:
            typed.write.mode("overwrite").parquet(records_path)
        quarantined(parsed).write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()


# Reference SQL (DuckDB dialect): the record table the load returns.
ACCESS_LOG_INGEST_SQL = "WITH " + rec.RECORDS_CTE + """
SELECT source_file, line_no, remote_addr, time_local, event_time, strftime(event_time, '%Y%m%d%H') AS hour_key,
       request, status, body_bytes_sent, http_referer, referer_domain, http_user_agent, is_valid
FROM rec"""

INCREMENTAL_INGEST_SQL = "WITH " + rec.RECORDS_CTE + """
SELECT source_file, line_no, remote_addr, event_time, strftime(event_time, '%Y%m%d%H') AS hour_key,
       request, status, is_valid
FROM rec"""


def main(argv: list[str] | None = None) -> int:
    """Command line: load a raw log into the record and quarantine tables (exit 0 or 1)."""
    import argparse
    import sys

    from pyspark.sql import SparkSession

    from weblens.sources.tables import read_text_log

    parser = argparse.ArgumentParser(description="Load an access log into typed record and quarantine tables.")
    parser.add_argument("--log", required=True, help="parquet table of log rows, or a text folder with --text")
    parser.add_argument("--text", action="store_true", help="read --log as a folder of plain text log files")
    parser.add_argument("--records", required=True, help="output folder of the record table")
    parser.add_argument("--quarantine", required=True, help="output folder of the quarantine table")
    parser.add_argument("--by-day", action="store_true", help="partition the record table by written date")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("weblens-ingest").getOrCreate()
    try:
        log = read_text_log(spark, args.log) if args.text else spark.read.parquet(args.log)
        ingest_access_log(log, args.records, args.quarantine, partition_by_day=args.by_day)
        return 0
    except Exception as exc:
        print(f"ingest failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    raise SystemExit(main())
