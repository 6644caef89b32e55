"""Continuously maintained KPI reports and quarantine of the arriving log.

Each report adds up, for every micro-batch, what the batch changes: its new lines count
1, copies that gave way to an earlier one count -1. The sum over all batches is the report,
and once every row has arrived it equals the batch job. Late lines count like all
others, however late: the reports are keyed by what is written in the line.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators import records as rec
from weblens.plans.ingest import quarantined
from weblens.streaming import sinks
from weblens.streaming.lines import ChosenLines

ERROR_RATE = 0.05
LEAST_REQUESTS = 100


def _same(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamReport:
    """A report as signed counts: what a record counts for, and what follows from the sums."""

    #: From accepted records with their ``sign`` to the rows that are added up.
    counted: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    #: Names of the sums and what each row adds; a key is listed while the first one is positive.
    sums: dict[str, Column]
    result: Callable[[DataFrame], DataFrame] = _same


def _with_hours(recs: DataFrame) -> DataFrame:
    return rec.with_hour_key(recs).where(F.col("hour_key").isNotNull())


def hourly_requests() -> StreamReport:
    """Requests per calendar hour."""
    return StreamReport(_with_hours, ("hour_key",), {"requests": F.col("sign")})


def page_views(pages: DataFrame) -> StreamReport:
    """Successful views per tracked page."""
    return StreamReport(
        lambda recs: rec.on_tracked_pages(rec.successful(recs), pages), ("request",), {"views": F.col("sign")}
    )


def unique_ips_per_page(pages: DataFrame) -> StreamReport:
    """Distinct addresses per tracked page.

    The sums are views per page and address. So an address leaves a page's number
    when its last view there is taken back.
    """
    return StreamReport(
        lambda recs: rec.on_tracked_pages(rec.successful(recs), pages),
        ("request", "remote_addr"),
        {"views": F.col("sign")},
        lambda pairs: pairs.groupBy("request").agg(F.count("*").alias("unique_ips")),
    )


def referer_domains() -> StreamReport:
    """Requests per referrer domain."""
    return StreamReport(rec.with_referer_domain, ("referer_domain",), {"requests": F.col("sign")})


def user_agents() -> StreamReport:
    """Requests per first user-agent token."""
    return StreamReport(_same, ("http_user_agent",), {"requests": F.col("sign")})


def error_alerts(rate: float = ERROR_RATE, minimum: int = LEAST_REQUESTS) -> StreamReport:
    """Hours of at least ``minimum`` requests of which more than ``rate`` fail.

    The limits are applied to the sums of the moment, so an alert that was raised early
    goes when later lines bring its hour under them.
    """
    error_rate = F.col("errors") / F.col("requests")
    return StreamReport(
        _with_hours,
        ("hour_key",),
        {"requests": F.col("sign"), "errors": F.when(F.col("status").between(400, 599), F.col("sign")).otherwise(0)},
        lambda hours: hours.where((F.col("requests") >= minimum) & (error_rate > rate)).select(
            "hour_key", "requests", error_rate.alias("error_rate")
        ),
    )


def start_report(stream: DataFrame, report: StreamReport, path: str, checkpoint: str, trigger: dict | None = None):
    """Start keeping ``report`` up to date under ``path``; read it with ``current``."""
    lines = ChosenLines(f"{path}/lines")

    def count(rows: DataFrame, batch_id: int) -> None:
        parsed = rec.parse_lines(lines.changes(rows, batch_id), keep=("sign",))
        counted = report.counted(parsed.where(F.col("reject_reason").isNull()))
        sums = counted.groupBy(*report.keys).agg(*[F.sum(column).alias(name) for name, column in report.sums.items()])
        sinks.write_batch(sums, f"{path}/sums", batch_id)

    return sinks.start_batches(stream, count, checkpoint, trigger)


def current(spark: SparkSession, report: StreamReport, path: str) -> DataFrame:
    """The report as of the last micro-batch."""
    sums = sinks.read_batches(spark, f"{path}/sums").groupBy(*report.keys)
    total = sums.agg(*[F.sum(name).alias(name) for name in report.sums])
    return report.result(total.where(F.col(next(iter(report.sums))) > 0))


def start_quarantine(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start adding rejected lines with their reason to the table ``path``/quarantine."""
    lines = ChosenLines(f"{path}/lines")

    def reject(rows: DataFrame, batch_id: int) -> None:
        parsed = rec.parse_lines(lines.changes(rows, batch_id), keep=("value", "sign"))
        sinks.write_batch(quarantined(parsed, ("sign",)), f"{path}/quarantine", batch_id)

    return sinks.start_batches(stream, reject, checkpoint, trigger)
