"""Data-quality checks on the delivered log: rejected lines, repeats, completeness, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators import records as rec
from weblens.operators.common import count_rows


# The hour a rotated file starts, written in its name after ``access.log-``.
FILE_HOUR_RE = r"access\.log-([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})"


def line_reasons(log: DataFrame) -> DataFrame:
    """Distinct lines with ``reason``: why a line is rejected or dubious, NULL when it is fine.

    Reasons, the first that applies: ``too_few_tokens``, ``empty_time``,
    ``bad_status`` (rejected lines) and ``bad_time`` (accepted, but the written
    time is not a real time).
    """
    parsed = rec.parse_lines(rec.distinct_lines(log), keep=("value",))
    bad_time = F.when(lf.event_time(F.col("time_local")).isNull(), F.lit(rec.BAD_TIME))
    return parsed.withColumn("reason", F.coalesce(F.col("reject_reason"), bad_time))


def bad_line_summary(log: DataFrame) -> DataFrame:
    """Rejected and dubious lines per file and reason: ``source_file, reason, lines, first_line_no``."""
    return (
        line_reasons(log)
        .where(F.col("reason").isNotNull())
        .groupBy("source_file", "reason")
        .agg(count_rows().alias("lines"), F.min("line_no").alias("first_line_no"))
    )


def quarantine(log: DataFrame) -> DataFrame:
    """Distinct lines that cannot be parsed: ``source_file, line_no, value, reason``."""
    parsed = rec.parse_lines(rec.distinct_lines(log), keep=("value",))
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "value", F.col("reject_reason").alias("reason")
    )


#: Lines of a file whose numbers are ordered in one task.
RUN_BLOCK = 1_000_000


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Per file, the lines delivered more than once.

    ``repeated_lines``: (source_file, line_no) groups of two or more rows;
    ``extra_rows``: rows beyond the first in those groups; ``exact_copies``:
    extra rows equal to another row of their group in all four columns (NULL
    arrival equals NULL); ``conflicting_lines``: groups holding more than one
    distinct text. Rows collapse to distinct full rows first, so re-delivered
    chunks shrink map-side before any shuffle.
    """
    variants = log.groupBy("source_file", "line_no", "value", "received_at").agg(count_rows().alias("_rows"))
    per_line = variants.groupBy("source_file", "line_no").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_variants"),
        F.count_distinct("value").alias("_texts"),
    )
    return (
        per_line.where(F.col("_rows") > 1)
        .groupBy("source_file")
        .agg(
            count_rows().alias("repeated_lines"),
            F.sum(F.col("_rows") - 1).cast("bigint").alias("extra_rows"),
            F.sum(F.col("_rows") - F.col("_variants")).cast("bigint").alias("exact_copies"),
            F.count(F.when(F.col("_texts") > 1, 1)).alias("conflicting_lines"),
        )
    )


def latest_announcements(manifest: DataFrame) -> DataFrame:
    """``source_file, declared_lines, announcements`` of each announced file, by its latest announcement."""
    latest = Window.partitionBy("source_file").orderBy(
        F.col("rotated_at").desc_nulls_last(), F.col("file_id").desc()
    )
    return (
        manifest.select(
            "source_file",
            "declared_lines",
            F.row_number().over(latest).alias("_pick"),
            F.count(F.lit(1)).over(Window.partitionBy("source_file")).alias("announcements"),
        )
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def redelivery_requests(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Line ranges that never arrived: ``source_file, from_line, to_line, lines``.

    A file should have the lines from 1 to its highest received number or, if that is
    more, to the number its server declared. Received numbers are first joined to runs
    within blocks of ``RUN_BLOCK`` lines, so a very long file is not ordered in one task.
    """
    number = F.col("line_no")
    received = log.select("source_file", "line_no", F.floor(number / RUN_BLOCK).alias("_block")).distinct()
    in_block = Window.partitionBy("source_file", "_block").orderBy("line_no")
    runs = (
        received.withColumn("_run", number - F.row_number().over(in_block))
        .groupBy("source_file", "_block", "_run")
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .select("source_file", "first", "last", F.lit(False).alias("declared"))
    )
    # The end of a declared file is the run after its last line; it holds no line itself.
    ends = latest_announcements(manifest).where(F.col("declared_lines").isNotNull()).select(
        "source_file", (F.col("declared_lines") + 1).alias("first"), F.lit(0).alias("last"), F.lit(True).alias("declared")
    )
    file = Window.partitionBy("source_file")
    before = file.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.unionByName(ends)
        .withColumn("_highest", F.max("last").over(file))
        .where(~F.col("declared") | (F.col("first") > F.col("_highest")))
        .select(
            "source_file",
            (F.greatest(F.coalesce(F.max("last").over(before), F.lit(0)), F.lit(0)) + 1).alias("from_line"),
            (F.col("first") - 1).alias("to_line"),
        )
        .where(F.col("from_line") <= F.col("to_line"))
        .withColumn("lines", F.col("to_line") - F.col("from_line") + 1)
    )


def file_completeness_check(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Delivered lines per file against the manifest of announced files.

    ``status``: ``missing`` (announced, nothing arrived), ``unannounced`` (lines
    but no announcement), ``short`` (fewer distinct lines than declared),
    ``unknown`` (no declared count), else ``complete``. A file announced more
    than once uses its latest announcement (NULL ``rotated_at`` oldest, then the
    highest ``file_id``); ``announcements`` counts them all.
    """
    delivered = log.groupBy("source_file").agg(
        F.count_distinct("line_no").alias("received"), F.max("line_no").alias("max_line_no")
    )
    both = delivered.join(latest_announcements(manifest), "source_file", "full_outer")
    status = (
        F.when(F.col("received").isNull(), "missing")
        .when(F.col("announcements").isNull(), "unannounced")
        .when(F.col("declared_lines").isNull(), "unknown")
        .when(F.col("received") < F.col("declared_lines"), "short")
        .otherwise("complete")
    )
    return both.select(
        "source_file",
        "declared_lines",
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        "max_line_no",
        F.coalesce("announcements", F.lit(0)).cast("bigint").alias("announcements"),
        status.alias("status"),
    )


def file_start(source_file: Column) -> Column:
    """Local start hour encoded in a rotated file's name (``access.log-yyyyMMddHH``), as TIMESTAMP_NTZ."""
    def part(i):
        return F.regexp_extract(source_file, FILE_HOUR_RE, i).cast("int")

    return F.when(
        source_file.rlike(FILE_HOUR_RE),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), F.lit(0), F.lit(0)),
    )


def late_lines(recs: DataFrame) -> DataFrame:
    """Lines whose written time is before the start of the file they were filed in.

    ``source_file, line_no, event_time, lateness_seconds`` (seconds from the
    line's time to the file's start hour).
    """
    timed = rec.with_event_time(recs).withColumn("_start", file_start(F.col("source_file")))
    return timed.where(F.col("event_time") < F.col("_start")).select(
        "source_file",
        "line_no",
        "event_time",
        F.timestamp_diff("SECOND", F.col("event_time"), F.col("_start")).alias("lateness_seconds"),
    )


# Reference SQL (DuckDB dialect) over the log tables, stated independently of
# the DataFrame code above.
_WITH = "WITH " + rec.RECORDS_CTE

BAD_LINE_SUMMARY_SQL = _WITH + """,
reasons AS (
  SELECT p.source_file, p.line_no,
    CASE WHEN p.n_tokens < 12 THEN 'too_few_tokens' WHEN p.t[4] = '' THEN 'empty_time'
         WHEN p.st IS NULL THEN 'bad_status' WHEN r.event_time IS NULL THEN 'bad_time' END AS reason
  FROM parsed p LEFT JOIN rec r USING (source_file, line_no))
SELECT source_file, reason, count(*) AS lines, min(line_no) AS first_line_no
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""

QUARANTINE_SQL = _WITH + """
SELECT source_file, line_no, value,
  CASE WHEN n_tokens < 12 THEN 'too_few_tokens' WHEN t[4] = '' THEN 'empty_time' ELSE 'bad_status' END AS reason
FROM parsed WHERE n_tokens < 12 OR t[4] = '' OR st IS NULL"""

DUPLICATE_DELIVERIES_SQL = """
WITH g AS (
  SELECT source_file, line_no, count(*) AS n,
         count(DISTINCT (value, coalesce(CAST(received_at AS VARCHAR), '<null>'))) AS variants,
         count(DISTINCT value) AS texts
  FROM access_log GROUP BY ALL)
SELECT source_file, count(*) AS repeated_lines, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       CAST(sum(n - variants) AS BIGINT) AS exact_copies, count(*) FILTER (WHERE texts > 1) AS conflicting_lines
FROM g WHERE n > 1 GROUP BY source_file"""

FILE_COMPLETENESS_CHECK_SQL = """
WITH d AS (SELECT source_file, count(DISTINCT line_no) AS received, max(line_no) AS max_line_no
           FROM access_log GROUP BY ALL),
m AS (SELECT source_file, declared_lines, announcements FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file
                                     ORDER BY rotated_at DESC NULLS LAST, file_id DESC) AS pick,
               count(*) OVER (PARTITION BY source_file) AS announcements
        FROM log_files) WHERE pick = 1)
SELECT coalesce(d.source_file, m.source_file) AS source_file, m.declared_lines,
       coalesce(d.received, 0) AS received, d.max_line_no, coalesce(m.announcements, 0) AS announcements,
       CASE WHEN d.source_file IS NULL THEN 'missing' WHEN m.source_file IS NULL THEN 'unannounced'
            WHEN m.declared_lines IS NULL THEN 'unknown' WHEN d.received < m.declared_lines THEN 'short'
            ELSE 'complete' END AS status
FROM d FULL OUTER JOIN m ON d.source_file = m.source_file"""

LATE_LINES_SQL = _WITH + """,
f AS (SELECT *, try_strptime(regexp_extract(source_file, 'access[.]log-([0-9]{10})', 1), '%Y%m%d%H') AS file_start
      FROM rec WHERE event_time IS NOT NULL)
SELECT source_file, line_no, event_time, date_diff('second', event_time, file_start) AS lateness_seconds
FROM f WHERE event_time < file_start"""

REDELIVERY_REQUESTS_SQL = """
WITH g AS (SELECT DISTINCT source_file, line_no FROM access_log),
m AS (SELECT source_file, declared_lines FROM log_files
      QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY rotated_at DESC NULLS LAST, file_id DESC) = 1),
n AS (SELECT source_file, max(n) AS n FROM (SELECT source_file, max(line_no) AS n FROM g GROUP BY 1
                                            UNION ALL SELECT source_file, declared_lines FROM m) GROUP BY 1),
missing AS (SELECT source_file, unnest(range(1, n + 1)) AS line_no FROM n WHERE n > 0 EXCEPT SELECT * FROM g),
r AS (SELECT *, line_no - row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS run FROM missing)
SELECT source_file, min(line_no) AS from_line, max(line_no) AS to_line, count(*) AS lines
FROM r GROUP BY source_file, run"""
