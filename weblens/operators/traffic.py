"""Traffic over time: per minute, hour and day, by status, bytes and address.

All inputs are accepted records (``records.records``); times are the local
times written in the lines (TIMESTAMP_NTZ), so no result depends on the session
or machine time zone. Rows whose time does not parse are left out of every
time-keyed view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators import records as rec
from weblens.operators.common import count_rows, reused



def dated(recs: DataFrame) -> DataFrame:
    """Records with a parsed ``event_time`` plus ``hour_key`` and ``day``."""
    out = rec.with_event_time(recs).where(F.col("event_time").isNotNull())
    return out.withColumn("hour_key", lf.hour_key(F.col("event_time"))).withColumn(
        "day", F.col("event_time").cast("date")
    )


def minute_requests(recs: DataFrame) -> DataFrame:
    """Requests and server errors (status >= 500) per minute: ``minute, requests, errors``."""
    return (
        dated(recs)
        .groupBy(lf.minute_of(F.col("event_time")).alias("minute"))
        .agg(count_rows().alias("requests"), F.count(F.when(F.col("status") >= 500, 1)).alias("errors"))
    )


def sliding_hour_requests(recs: DataFrame) -> DataFrame:
    """Requests in one-hour windows starting every five minutes: ``window_start, window_end, requests``.

    Each record falls in twelve windows; Spark's sliding ``window`` expands it
    and the aggregation combines map-side.
    """
    w = F.window("event_time", "60 minutes", "5 minutes")
    return (
        dated(recs)
        .groupBy(w.alias("w"))
        .agg(count_rows().alias("requests"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests")
    )


def hourly_counts(recs: DataFrame) -> DataFrame:
    """``hour_key, requests`` over dated records (the hourly report without the file)."""
    return dated(recs).groupBy("hour_key").agg(count_rows().alias("requests"))


def daily_addresses(recs: DataFrame) -> DataFrame:
    """Distinct (day, remote_addr) pairs with their request counts: ``day, remote_addr, n``.

    Several daily views derive from this one aggregate; its size is bounded by
    distinct visitors per day, not by the number of records.
    """
    return reused(dated(recs).groupBy("day", "remote_addr").agg(count_rows().alias("n")))


def peak_hour_per_day(recs: DataFrame) -> DataFrame:
    """Busiest hour of each day: ``day, peak_hour_key, peak_requests, day_requests``; ties go to the earliest hour."""
    hours = hourly_counts(recs).withColumn("day", F.to_date(F.substring("hour_key", 1, 8), "yyyyMMdd"))
    best = F.min(F.struct((-F.col("requests")).alias("neg"), F.col("hour_key").alias("hour_key")))
    return hours.groupBy("day").agg(best.alias("b"), F.sum("requests").alias("day_requests")).select(
        "day",
        F.col("b.hour_key").alias("peak_hour_key"),
        (-F.col("b.neg")).alias("peak_requests"),
        "day_requests",
    )


def status_class_hourly(recs: DataFrame) -> DataFrame:
    """Requests per hour and status class (``2xx`` ... ``5xx``, else ``other``)."""
    return (
        dated(recs)
        .groupBy("hour_key", lf.status_class(F.col("status")).alias("status_class"))
        .agg(count_rows().alias("requests"))
    )


def error_rate_hourly(recs: DataFrame) -> DataFrame:
    """Per hour: requests, 4xx and 5xx counts and their combined share."""
    out = dated(recs).groupBy("hour_key").agg(
        count_rows().alias("requests"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"),
    )
    return out.withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def bytes_served_hourly(recs: DataFrame) -> DataFrame:
    """Per hour: bytes sent (NULL sizes ignored), responses of unknown size, requests."""
    return dated(recs).groupBy("hour_key").agg(
        F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("body_bytes_sent").isNull(), 1)).alias("unknown_size"),
        count_rows().alias("requests"),
    )


def traffic_cube(recs: DataFrame) -> DataFrame:
    """Requests, distinct addresses and bytes by day, server and status class, with all subtotals.

    A column that a row sums over holds ``all``. Records are folded to one row per
    address and finest cell first, so only those are copied for the eight levels.
    """
    keys = ["day", "server", "status_class"]
    cells = dated(recs).groupBy(
        F.col("day").cast("string").alias("day"),
        F.substring_index("source_file", "/", 1).alias("server"),
        lf.status_class(F.col("status")).alias("status_class"),
        "remote_addr",
    ).agg(count_rows().alias("n"), F.sum("body_bytes_sent").alias("size"))
    totals = cells.cube(*keys).agg(
        *[F.grouping(key).alias(f"_{key}") for key in keys],
        F.sum("n").alias("requests"),
        F.count_distinct("remote_addr").alias("unique_ips"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    names = [F.when(F.col(f"_{key}") == 1, "all").otherwise(F.col(key)).alias(key) for key in keys]
    return totals.select(*names, "requests", "unique_ips", "bytes")


def unique_ips_daily(recs: DataFrame) -> DataFrame:
    """Requests and distinct client addresses per calendar day."""
    return dated(recs).groupBy("day").agg(
        count_rows().alias("requests"), F.count_distinct("remote_addr").alias("unique_ips")
    )


def unique_ips_hourly(recs: DataFrame) -> DataFrame:
    """Requests and distinct client addresses per calendar hour."""
    return dated(recs).groupBy("hour_key").agg(
        count_rows().alias("requests"), F.count_distinct("remote_addr").alias("unique_ips")
    )


def _first_days(pairs: DataFrame) -> DataFrame:
    """``remote_addr, first_day`` from ``daily_addresses``: the earliest day each address has a record."""
    return pairs.groupBy("remote_addr").agg(F.min("day").alias("first_day"))


def new_vs_returning_ips_daily(recs: DataFrame) -> DataFrame:
    """Per day: distinct addresses, those seen for the first time, and returning ones."""
    pairs = daily_addresses(recs)
    per_day = pairs.groupBy("day").agg(count_rows().alias("unique_ips"))
    new = _first_days(pairs).groupBy(F.col("first_day").alias("day")).agg(count_rows().alias("new_ips"))
    return (
        per_day.join(new, "day", "left")
        .select("day", "unique_ips", F.coalesce("new_ips", F.lit(0)).alias("new_ips"))
        .withColumn("returning_ips", F.col("unique_ips") - F.col("new_ips"))
    )


def cumulative_unique_ips_daily(recs: DataFrame) -> DataFrame:
    """Distinct addresses seen on or before each day with records: ``day, cumulative_ips``.

    Each address counts once, on its first day; a running sum over the days
    (one row per day) then gives the cumulative distinct count.
    """
    pairs = daily_addresses(recs)
    days = pairs.select("day").distinct()
    new = _first_days(pairs).groupBy(F.col("first_day").alias("day")).agg(count_rows().alias("_new"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(new, "day", "left").select(
        "day", F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("cumulative_ips")
    )


def hour_of_day_profile(recs: DataFrame) -> DataFrame:
    """Traffic by weekday (1 = Monday) and hour of day, averaged over the dates of that weekday."""
    per_hour = reused(
        dated(recs)
        .groupBy("day", F.hour("event_time").alias("hour"))
        .agg(count_rows().alias("n"))
        .withColumn("weekday", F.weekday("day") + 1)
    )
    cells = per_hour.groupBy("weekday", "hour").agg(F.sum("n").cast("bigint").alias("requests"))
    days = per_hour.groupBy("weekday").agg(F.count_distinct("day").alias("_days"))
    return cells.join(days, "weekday").select(
        "weekday", "hour", "requests", (F.col("requests") / F.col("_days")).alias("avg_requests")
    )


def utc_time() -> Column:
    """The time of a record in UTC; NULL if its offset token has another form or its time does not parse."""
    return F.timestamp_add("MINUTE", -lf.offset_minutes(F.col("offset_token")), lf.event_time(F.col("time_local")))


def utc_hourly_requests(recs: DataFrame) -> DataFrame:
    """Requests per UTC hour, applying each line's own offset token (``+0800]``).

    Lines whose offset token has another form, or whose time does not parse,
    are left out.
    """
    if "offset_token" not in recs.columns:
        raise ValueError("utc_hourly_requests needs the offset_token column of records.parse_lines")
    return (
        recs.select(utc_time().alias("utc_time"))
        .where(F.col("utc_time").isNotNull())
        .groupBy(lf.hour_key(F.col("utc_time")).alias("hour_key"))
        .agg(count_rows().alias("requests"))
    )


def crawler_share_daily(recs: DataFrame) -> DataFrame:
    """Per day, the busiest address (ties to the smallest text), its count and share of the day's requests."""
    per_addr = dated(recs).groupBy("day", "remote_addr").agg(count_rows().alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("remote_addr").alias("addr")))
    return (
        per_addr.groupBy("day")
        .agg(top.alias("t"), F.sum("n").alias("requests"))
        .select(
            "day",
            F.col("t.addr").alias("top_addr"),
            (-F.col("t.neg")).alias("top_requests"),
            F.col("requests").cast("bigint").alias("requests"),
        )
        .withColumn("share", F.col("top_requests") / F.col("requests"))
    )


def traffic_anomaly_hours(recs: DataFrame, z_limit: float = 3.0, min_baseline: int = 3) -> DataFrame:
    """Hours whose request count is more than ``z_limit`` standard deviations from its baseline.

    The baseline of an hour is every other observed hour with the same hour of
    day (missing hours are not zeros). Mean and population deviation are
    computed leave-one-out from per-hour-of-day sums in exact decimal
    arithmetic, so a flat baseline has a deviation of exactly zero.
    """
    hours = reused(hourly_counts(recs).withColumn("_hod", F.substring("hour_key", 9, 2)))
    x = F.col("requests").cast("decimal(38,0)")
    sums = hours.groupBy("_hod").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_s1"), F.sum(x * x).alias("_s2")
    )
    j = hours.join(sums, "_hod")
    n = F.col("_n") - 1
    s1 = F.col("_s1") - x
    s2 = F.col("_s2") - x * x
    # n squared times the population variance, exact in decimal arithmetic.
    var_num = n * s2 - s1 * s1
    mean = s1.cast("double") / n
    sd = F.sqrt(var_num.cast("double")) / n
    return (
        j.where((n >= min_baseline) & (var_num > 0))
        .select("hour_key", "requests", mean.alias("baseline_mean"), sd.alias("baseline_sd"))
        .withColumn("z", (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_sd"))
        .where(F.abs("z") > z_limit)
    )


# Reference SQL (DuckDB dialect) over the log tables, stated independently of
# the DataFrame code above. ``dated`` holds accepted records with a parsed time.
_DATED = "WITH " + rec.RECORDS_CTE + """,
dated AS (SELECT *, strftime(event_time, '%Y%m%d%H') AS hour_key, CAST(event_time AS DATE) AS day
          FROM rec WHERE event_time IS NOT NULL)"""

MINUTE_REQUESTS_SQL = _DATED + """
SELECT date_trunc('minute', event_time) AS minute, count(*) AS requests,
       count(*) FILTER (WHERE status >= 500) AS errors
FROM dated GROUP BY 1"""

SLIDING_HOUR_REQUESTS_SQL = _DATED + """,
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - k * INTERVAL 5 MINUTE AS window_start
      FROM dated, range(0, 12) AS r(k))
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS requests
FROM w GROUP BY 1"""

PEAK_HOUR_PER_DAY_SQL = _DATED + """,
h AS (SELECT hour_key, count(*) AS requests FROM dated GROUP BY 1),
r AS (SELECT CAST(strptime(substr(hour_key, 1, 8), '%Y%m%d') AS DATE) AS day, hour_key, requests,
             row_number() OVER (PARTITION BY substr(hour_key, 1, 8) ORDER BY requests DESC, hour_key) AS rk,
             sum(requests) OVER (PARTITION BY substr(hour_key, 1, 8)) AS day_requests FROM h)
SELECT day, hour_key AS peak_hour_key, requests AS peak_requests, CAST(day_requests AS BIGINT) AS day_requests
FROM r WHERE rk = 1"""

STATUS_CLASS_HOURLY_SQL = _DATED + """
SELECT hour_key, CASE WHEN status BETWEEN 100 AND 599 THEN substr(CAST(status AS VARCHAR), 1, 1) || 'xx'
                      ELSE 'other' END AS status_class, count(*) AS requests
FROM dated GROUP BY ALL"""

ERROR_RATE_HOURLY_SQL = _DATED + """
SELECT hour_key, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM dated GROUP BY 1"""

BYTES_SERVED_HOURLY_SQL = _DATED + """
SELECT hour_key, CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE body_bytes_sent IS NULL) AS unknown_size, count(*) AS requests
FROM dated GROUP BY 1"""

UNIQUE_IPS_DAILY_SQL = _DATED + """
SELECT day, count(*) AS requests, count(DISTINCT remote_addr) AS unique_ips FROM dated GROUP BY 1"""

UNIQUE_IPS_HOURLY_SQL = _DATED + """
SELECT hour_key, count(*) AS requests, count(DISTINCT remote_addr) AS unique_ips FROM dated GROUP BY 1"""

NEW_VS_RETURNING_IPS_DAILY_SQL = _DATED + """,
first_day AS (SELECT remote_addr, min(day) AS fd FROM dated GROUP BY 1),
per_day AS (SELECT DISTINCT day, remote_addr FROM dated)
SELECT p.day, count(*) AS unique_ips, count(*) FILTER (WHERE f.fd = p.day) AS new_ips,
       count(*) FILTER (WHERE f.fd < p.day) AS returning_ips
FROM per_day p JOIN first_day f USING (remote_addr) GROUP BY 1"""

CUMULATIVE_UNIQUE_IPS_DAILY_SQL = _DATED + """,
days AS (SELECT DISTINCT day FROM dated)
SELECT d.day, count(DISTINCT x.remote_addr) AS cumulative_ips FROM days d JOIN dated x ON x.day <= d.day
GROUP BY 1"""

HOUR_OF_DAY_PROFILE_SQL = _DATED + """,
c AS (SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
             count(*) AS requests FROM dated GROUP BY 1, 2),
n AS (SELECT CAST(isodow(day) AS INTEGER) AS weekday, count(DISTINCT day) AS days FROM dated GROUP BY 1)
SELECT weekday, hour, requests, requests / days AS avg_requests FROM c JOIN n USING (weekday)"""

UTC_CTE = """
u AS (SELECT source_file, line_no, event_time - (CASE WHEN substr(t[5], 1, 1) = '-' THEN -1 ELSE 1 END)
                          * (CAST(substr(t[5], 2, 2) AS INTEGER) * 60 + CAST(substr(t[5], 4, 2) AS INTEGER))
                          * INTERVAL 1 MINUTE AS utc_time
      FROM rec WHERE event_time IS NOT NULL AND regexp_full_match(t[5], '[+-][0-9]{4}[]]'))"""

UTC_HOURLY_REQUESTS_SQL = "WITH " + rec.RECORDS_CTE + "," + UTC_CTE + """
SELECT strftime(utc_time, '%Y%m%d%H') AS hour_key, count(*) AS requests FROM u GROUP BY 1"""

CRAWLER_SHARE_DAILY_SQL = _DATED + """,
c AS (SELECT day, remote_addr, count(*) AS n FROM dated GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, remote_addr) AS rk,
             sum(n) OVER (PARTITION BY day) AS requests FROM c)
SELECT day, remote_addr AS top_addr, n AS top_requests, CAST(requests AS BIGINT) AS requests,
       n / requests AS share FROM r WHERE rk = 1"""

TRAFFIC_ANOMALY_HOURS_SQL = _DATED + """,
h AS (SELECT hour_key, count(*) AS requests FROM dated GROUP BY 1),
pairs AS (SELECT a.hour_key, a.requests, b.requests AS other FROM h a JOIN h b
          ON substr(a.hour_key, 9, 2) = substr(b.hour_key, 9, 2) AND a.hour_key <> b.hour_key),
s AS (SELECT hour_key, any_value(requests) AS requests, count(*) AS n, avg(other) AS baseline_mean,
             stddev_pop(other) AS baseline_sd FROM pairs GROUP BY 1)
SELECT hour_key, requests, baseline_mean, baseline_sd, (requests - baseline_mean) / baseline_sd AS z
FROM s WHERE n >= 3 AND baseline_sd > 1e-9 AND abs((requests - baseline_mean) / baseline_sd) > 3"""

STREAM_ERROR_ALERTS_SQL = _DATED + """
SELECT hour_key, count(*) AS requests, (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM dated GROUP BY 1 HAVING count(*) >= 100 AND (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) > 0.05"""

TRAFFIC_CUBE_SQL = _DATED + """,
c AS (SELECT strftime(event_time, '%Y-%m-%d') AS d, split_part(source_file, '/', 1) AS s, remote_addr, body_bytes_sent,
             CASE WHEN status BETWEEN 100 AND 599 THEN substr(CAST(status AS VARCHAR), 1, 1) || 'xx'
                  ELSE 'other' END AS k FROM dated)
SELECT CASE WHEN grouping(d) = 1 THEN 'all' ELSE d END AS day, CASE WHEN grouping(s) = 1 THEN 'all' ELSE s END AS server,
       CASE WHEN grouping(k) = 1 THEN 'all' ELSE k END AS status_class, count(*) AS requests,
       count(DISTINCT remote_addr) AS unique_ips, CAST(coalesce(sum(body_bytes_sent), 0) AS BIGINT) AS bytes
FROM c GROUP BY CUBE (d, s, k) HAVING count(*) > 0"""
