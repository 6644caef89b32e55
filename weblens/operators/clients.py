"""Per-client-address views: activity profiles, the busiest addresses, rate limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators import records as rec
from weblens.operators.pages import ranked
from weblens.operators.common import count_rows, reused
from weblens.operators.traffic import dated


def ip_activity_profile(recs: DataFrame) -> DataFrame:
    """One row per address: requests, errors, distinct paths, bytes, first/last time, distinct agents."""
    return (
        rec.with_event_time(recs)
        .groupBy("remote_addr")
        .agg(
            count_rows().alias("requests"),
            F.count(F.when(F.col("status") >= 400, 1)).alias("errors"),
            F.count_distinct("request").alias("distinct_paths"),
            F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count_distinct("http_user_agent").alias("agents"),
        )
    )


def top_ips(recs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` busiest addresses over the whole log, with their share of accepted records."""
    counts = reused(recs.groupBy("remote_addr").agg(count_rows().alias("requests")))
    total = counts.agg(F.sum("requests")).scalar()
    return ranked(counts, [], "remote_addr", "requests", top).select(
        "rank", "remote_addr", "requests", (F.col("requests") / total).alias("share")
    )


def high_rate_ips(recs: DataFrame, limit: int = 30) -> DataFrame:
    """(address, minute) pairs with more than ``limit`` requests: candidates for rate limiting."""
    return (
        dated(recs)
        .groupBy("remote_addr", lf.minute_of(F.col("event_time")).alias("minute"))
        .agg(count_rows().alias("requests"))
        .where(F.col("requests") > limit)
    )


def visitor_retention_daily(recs: DataFrame) -> DataFrame:
    """Of the addresses first seen on a day, how many have a record so many days later.

    Columns: ``first_day, days_later, cohort_ips, active_ips, retention``. The log is
    reduced to one row per address and day before addresses are followed over time.
    """
    days = dated(recs).select("remote_addr", "day").distinct()
    first_day = F.min("day").over(Window.partitionBy("remote_addr"))
    active = days.select(first_day.alias("first_day"), "day").groupBy("first_day", "day").agg(count_rows().alias("active_ips"))
    # On its first day every address of the cohort is active.
    cohort = F.max(F.when(F.col("day") == F.col("first_day"), F.col("active_ips"))).over(Window.partitionBy("first_day"))
    return active.withColumn("cohort_ips", cohort).select(
        "first_day",
        F.date_diff("day", "first_day").alias("days_later"),
        "cohort_ips",
        "active_ips",
        (F.col("active_ips") / F.col("cohort_ips")).alias("retention"),
    )


# Reference SQL (DuckDB dialect) over the log tables, stated independently of
# the DataFrame code above.
_WITH = "WITH " + rec.RECORDS_CTE

IP_ACTIVITY_PROFILE_SQL = _WITH + """
SELECT remote_addr, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       count(DISTINCT request) AS distinct_paths, CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes,
       min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT http_user_agent) AS agents
FROM rec GROUP BY 1"""

TOP_IPS_SQL = _WITH + """,
c AS (SELECT remote_addr, count(*) AS requests FROM rec GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY requests DESC, remote_addr) AS INTEGER) AS rank FROM c)
SELECT rank, remote_addr, requests, requests / (SELECT count(*) FROM rec) AS share FROM r WHERE rank <= 20"""

HIGH_RATE_IPS_SQL = _WITH + """
SELECT remote_addr, date_trunc('minute', event_time) AS minute, count(*) AS requests
FROM rec WHERE event_time IS NOT NULL GROUP BY ALL HAVING count(*) > 30"""

VISITOR_RETENTION_DAILY_SQL = "WITH " + rec.RECORDS_CTE + """,
d AS (SELECT DISTINCT remote_addr, CAST(event_time AS DATE) AS day FROM rec WHERE event_time IS NOT NULL),
f AS (SELECT remote_addr, min(day) AS first_day FROM d GROUP BY 1),
c AS (SELECT first_day, count(*) AS cohort_ips FROM f GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, cohort_ips, count(*) AS active_ips,
       count(*) / cohort_ips AS retention
FROM d JOIN f USING (remote_addr) JOIN c USING (first_day) GROUP BY first_day, day, cohort_ips"""
