"""Visits of the arriving log, each closed once the stream has moved past it.

The stream's clock is the latest written time so far, less the lateness that lines may
have. A visit is closed, and stored for good, when the clock is more than the gap beyond its
last record, since nothing that can still arrive in time would continue it. Records
written before the clock's last stand are late: they might belong to a closed visit, so they go
to a table of their own. Every dated record is in a closed visit, in an open one or late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import records as rec
from weblens.operators import sessions
from weblens.streaming import sinks
from weblens.streaming.lines import ChosenLines, earlier_batches

VISIT_COLUMNS = ["remote_addr", "session_start", "session_end", "requests", "pages", "duration_seconds"]
SECONDS = "remote_addr string, event_time timestamp_ntz, requests bigint, pages bigint, batch bigint"


def _visits(seconds: DataFrame, gap_seconds: int) -> DataFrame:
    """Each (remote_addr, event_time) row with the start and end of its visit."""
    return sessions.with_session_end(sessions.with_session_start(seconds, gap_seconds))


def _summary(seconds: DataFrame) -> DataFrame:
    totals = seconds.groupBy("remote_addr", "session_start", "session_end").agg(
        F.sum("requests").alias("requests"), F.sum("pages").alias("pages")
    )
    length = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    return totals.withColumn("duration_seconds", length).select(*VISIT_COLUMNS)


def start_visits(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    gap_seconds: int = sessions.GAP_SECONDS,
    lateness: dt.timedelta = dt.timedelta(days=2),
):
    """Start closing visits under ``path``; read them with ``closed_visits``, ``open_visits`` and ``late_records``."""
    lines = ChosenLines(f"{path}/lines")

    def advance(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        parsed = rec.parse_lines(lines.changes(rows, batch_id), keep=("sign",))
        dated = sessions.page_records(parsed.where(F.col("reject_reason").isNull()), keep=("sign",))
        before, clock = None, dated.agg(F.max("event_time")).first()[0]
        if batch_id:
            clocks = earlier_batches(spark, f"{path}/clock", "clock timestamp_ntz, batch bigint", batch_id)
            before = clocks.agg(F.max("clock")).first()[0]
        clock = max((t for t in (before, clock and clock - lateness) if t), default=None)

        is_late = F.lit(False) if before is None else F.col("event_time") < F.lit(before).cast("timestamp_ntz")
        late = dated.where(is_late).select("source_file", "line_no", "remote_addr", "event_time", "sign")
        sinks.write_batch(late, f"{path}/late", batch_id)

        seconds = dated.where(~is_late).groupBy("remote_addr", "event_time").agg(
            F.sum("sign").alias("requests"), F.sum(F.when(F.col("_page"), F.col("sign")).otherwise(0)).alias("pages")
        )
        if batch_id:
            still_open = earlier_batches(spark, f"{path}/open", SECONDS, batch_id).where(F.col("batch") == batch_id - 1)
            seconds = seconds.unionByName(still_open.drop("batch")).groupBy("remote_addr", "event_time").agg(
                F.sum("requests").alias("requests"), F.sum("pages").alias("pages")
            )
        placed = _visits(seconds.where("requests > 0"), gap_seconds)
        sinks.write_batch(placed, f"{path}/seconds", batch_id)
        placed = spark.read.parquet(f"{path}/seconds/batch={batch_id}")
        is_closed = _is_closed(clock, gap_seconds)
        sinks.write_batch(_summary(placed.where(is_closed)), f"{path}/closed", batch_id)
        sinks.write_batch(
            placed.where(~is_closed).select("remote_addr", "event_time", "requests", "pages"), f"{path}/open", batch_id
        )
        stand = spark.range(1).select(F.lit(clock).cast("timestamp_ntz").alias("clock"))
        sinks.write_batch(stand, f"{path}/clock", batch_id)

    return sinks.start_batches(stream, advance, checkpoint, trigger)


def _is_closed(clock: dt.datetime | None, gap_seconds: int) -> Column:
    if clock is None:
        return F.lit(False)
    return F.col("session_end") < F.lit(clock - dt.timedelta(seconds=gap_seconds)).cast("timestamp_ntz")


def closed_visits(spark: SparkSession, path: str) -> DataFrame:
    """Every closed visit, once."""
    return sinks.read_batches(spark, f"{path}/closed").drop("batch")


def open_visits(spark: SparkSession, path: str, gap_seconds: int = sessions.GAP_SECONDS) -> DataFrame:
    """Visits that later lines may still continue, as of the last micro-batch."""
    seconds = sinks.read_batches(spark, f"{path}/open")
    last = sinks.read_batches(spark, f"{path}/clock").agg(F.max("batch")).first()[0]
    return _summary(_visits(seconds.where(F.col("batch") == last).drop("batch"), gap_seconds))


def late_records(spark: SparkSession, path: str) -> DataFrame:
    """Dated records that arrived too late for their visit; ``sign`` -1 marks a counted copy that was replaced."""
    return sinks.read_batches(spark, f"{path}/late").drop("batch")
