"""Visits (sessions): each address's activity split at gaps of more than thirty minutes.

Records of an address are ordered by ``event_time``, then ``source_file``, then
``line_no``; a session starts at the address's first record and after every
silence longer than the gap (a gap of exactly the limit continues it). A
*page request* is a successful record whose path, query cut off, is not a
static asset.

Scale: one address (a crawler) may hold a large share of the log, so no step
orders an address's raw records in one task. Records first collapse to one
row per (address, second) with counts and the second's first and last page
request (fixed-size aggregates combined map-side); session starts are found
on that timeline, whose length per address is bounded by the seconds the log
spans, not by the number of records. Moves between pages inside one second
are ordered within (address, second) groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators import records as rec
from weblens.operators.common import reused

GAP_SECONDS = 1800
EXIT = "(exit)"
#: A subscription is a request for this path that is answered with status 201.
SUBSCRIBE_PATH = "/api/subscribe"


def page_records(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dated records narrowed to what visits need and ``keep``, with ``_page``: a successful non-asset request."""
    out = rec.with_event_time(recs).where(F.col("event_time").isNotNull())
    return out.select(
        "remote_addr",
        "event_time",
        "source_file",
        "line_no",
        "request",
        lf.is_page_request(F.col("is_valid"), F.col("request")).alias("_page"),
        *keep,
    )


def with_session_start(seconds: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Add ``session_start`` to rows of one address and second each."""
    order = Window.partitionBy("remote_addr").orderBy("event_time")
    gap = F.timestamp_diff("SECOND", F.lag("event_time").over(order), F.col("event_time"))
    starts = seconds.withColumn("_start", F.when(gap.isNull() | (gap > gap_seconds), F.col("event_time")))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("session_start", F.max("_start").over(running)).drop("_start")


def with_session_end(seconds: DataFrame) -> DataFrame:
    """Add ``session_end``, the last second of each row's visit."""
    visit = Window.partitionBy("remote_addr", "session_start")
    return seconds.withColumn("session_end", F.max("event_time").over(visit))


def timeline(recs: DataFrame, gap_seconds: int = GAP_SECONDS, pages: DataFrame | None = None) -> DataFrame:
    """One row per (remote_addr, event_time second) with its session; read by every visit view.

    Columns: ``remote_addr, event_time, requests, pages, first_page,
    last_page, session_start``; ``first_page``/``last_page`` are structs
    (``source_file, line_no, request``) of the second's first and last page
    request, NULL when it has none. Every column is a fixed-size aggregate
    combined map-side, so a crawler's busy second costs one row, and the
    session window runs over seconds, so no task holds an address's raw
    records. ``pages`` may pass ``page_records`` already computed. The result
    is kept for the branches that read it.
    """
    page_rows = page_records(recs) if pages is None else pages
    page_key = F.when(F.col("_page"), F.struct("source_file", "line_no", "request"))
    seconds = page_rows.groupBy("remote_addr", "event_time").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_page"), 1)).alias("pages"),
        F.min(page_key).alias("first_page"),
        F.max(page_key).alias("last_page"),
    )
    return reused(with_session_start(seconds, gap_seconds))


def session_table(tl: DataFrame) -> DataFrame:
    """Sessions of a ``timeline`` with their entry and exit page requests (NULL if none)."""
    # Within a second the page structs already order by (source_file, line_no).
    first = F.when(F.col("pages") > 0, F.struct("event_time", "first_page"))
    last = F.when(F.col("pages") > 0, F.struct("event_time", "last_page"))
    return tl.groupBy("remote_addr", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("pages").cast("bigint").alias("pages"),
        F.min(first).alias("_entry"),
        F.max(last).alias("_exit"),
    ).select(
        "remote_addr",
        "session_start",
        "session_end",
        "requests",
        "pages",
        F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")).alias("duration_seconds"),
        F.col("_entry.first_page.request").alias("entry_page"),
        F.col("_exit.last_page.request").alias("exit_page"),
    )


def sessions(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per visit: ``remote_addr, session_start, session_end, requests, pages, duration_seconds``."""
    return session_table(timeline(recs, gap_seconds)).drop("entry_page", "exit_page")


def session_daily_summary(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per day of session start: sessions, mean duration and requests, single-page visits and their share."""
    s = session_table(timeline(recs, gap_seconds))
    return (
        s.groupBy(F.col("session_start").cast("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("duration_seconds").alias("avg_duration_seconds"),
            F.avg("requests").alias("avg_requests"),
            F.count(F.when(F.col("pages") <= 1, 1)).alias("bounces"),
        )
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def entry_pages(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """How many sessions enter at each page: ``request, entries``."""
    s = session_table(timeline(recs, gap_seconds)).where(F.col("entry_page").isNotNull())
    return s.groupBy(F.col("entry_page").alias("request")).agg(F.count(F.lit(1)).alias("entries"))


def exit_pages(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """How many sessions leave from each page: ``request, exits``."""
    s = session_table(timeline(recs, gap_seconds)).where(F.col("exit_page").isNotNull())
    return s.groupBy(F.col("exit_page").alias("request")).agg(F.count(F.lit(1)).alias("exits"))


def bounce_rate_by_entry_page(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per entry page: sessions, those with exactly one page request, and their share."""
    s = session_table(timeline(recs, gap_seconds)).where(F.col("entry_page").isNotNull())
    return (
        s.groupBy(F.col("entry_page").alias("request"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("pages") == 1, 1)).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def visit_sources(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per referrer domain of a visit's first record: visits, distinct addresses, mean pages, bounces and their share."""
    dated = rec.with_referer_domain(rec.with_event_time(recs)).where(F.col("event_time").isNotNull())
    page = lf.is_page_request(F.col("is_valid"), F.col("request"))
    seconds = dated.groupBy("remote_addr", "event_time").agg(
        F.count(F.when(page, 1)).alias("pages"), F.min(F.struct("source_file", "line_no", "referer_domain")).alias("first")
    )
    visits = with_session_start(seconds, gap_seconds).groupBy("remote_addr", "session_start").agg(
        F.sum("pages").alias("pages"), F.min_by("first", "event_time")["referer_domain"].alias("source")
    )
    # Summed per address first, so that each address of a source is one row.
    by_address = visits.groupBy("source", "remote_addr").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("pages").alias("pages"), F.count_if(F.col("pages") <= 1).alias("bounces")
    )
    return by_address.groupBy("source").agg(
        F.sum("sessions").alias("sessions"),
        F.count(F.lit(1)).alias("unique_ips"),
        (F.sum("pages") / F.sum("sessions")).alias("avg_pages"),
        F.sum("bounces").alias("bounces"),
        (F.sum("bounces") / F.sum("sessions")).alias("bounce_rate"),
    )


def subscriptions_by_page(recs: DataFrame, pages: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits that read each tracked page and how many subscribe afterwards.

    Columns: ``request, visits, subscribed, subscription_rate``. An address's records
    fold to one row per second and tracked page, with its first read and last
    subscription, before visits are told apart.
    """
    dated = rec.with_tracked_page(rec.with_event_time(recs).where(F.col("event_time").isNotNull()), pages)
    page = lf.is_page_request(F.col("is_valid"), F.col("request"))
    subscribes = (F.substring_index("request", "?", 1) == SUBSCRIBE_PATH) & (F.col("status") == 201)
    place = F.struct("event_time", "source_file", "line_no")
    seconds = dated.groupBy("remote_addr", "event_time", F.when(page, F.col("tracked_page")).alias("page")).agg(
        F.min(place).alias("read"), F.max(F.when(subscribes, place)).alias("subscription")
    )
    reads = with_session_start(seconds, gap_seconds).groupBy("remote_addr", "session_start", "page").agg(
        F.min("read").alias("read"), F.max("subscription").alias("subscription")
    )
    last = F.max("subscription").over(Window.partitionBy("remote_addr", "session_start"))
    return (
        reads.withColumn("later", F.coalesce(last > F.col("read"), F.lit(False)))
        .where(F.col("page").isNotNull())
        .groupBy(F.col("page").alias("request"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("later").alias("subscribed"))
        .withColumn("subscription_rate", F.col("subscribed") / F.col("visits"))
    )


def concurrent_visits_hourly(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Most visits open in one second of each hour: ``hour_key, visits, peak_visits, peak_time``.

    A visit is cut at full hours, and each part adds one where it begins and takes one
    away after its last second. These changes add up per second first, so an hour
    has at most 3,600 rows however many visits it sees.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = rec.with_event_time(recs).where(F.col("event_time").isNotNull()).select("remote_addr", "event_time").distinct()
    visits = with_session_start(seconds, gap_seconds).groupBy("remote_addr", "session_start").agg(
        F.timestamp_diff("SECOND", epoch, F.first("session_start")).alias("start"),
        F.timestamp_diff("SECOND", epoch, F.max("event_time")).alias("end"),
    )
    hours = F.sequence(F.floor(F.col("start") / 3600), F.floor(F.col("end") / 3600))
    parts = visits.select("start", "end", F.explode(hours).alias("hour"))
    opened = F.greatest(F.col("start") - F.col("hour") * 3600, F.lit(0))
    closed = F.col("end") - F.col("hour") * 3600 + 1
    changes = parts.select("hour", F.inline(F.array(
        F.struct(opened.alias("second"), F.lit(1).alias("change")), F.struct(closed.alias("second"), F.lit(-1).alias("change"))
    ))).where(F.col("second") < 3600)
    by_second = changes.groupBy("hour", "second").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("opened")
    )
    so_far = Window.partitionBy("hour").orderBy("second")
    peak = F.max(F.struct("open", (-F.col("second")).alias("earlier")))
    hour = F.timestamp_add("HOUR", F.col("hour").cast("int"), epoch)
    return (
        by_second.withColumn("open", F.sum("change").over(so_far))
        .groupBy("hour")
        .agg(F.sum("opened").alias("visits"), peak.alias("peak"))
        .select(
            lf.hour_key(hour).alias("hour_key"),
            "visits",
            F.col("peak.open").alias("peak_visits"),
            F.timestamp_add("SECOND", (-F.col("peak.earlier")).cast("int"), hour).alias("peak_time"),
        )
    )


def transition_pairs(page_rows: DataFrame, tl: DataFrame) -> DataFrame:
    """One row per move between consecutive page requests of a session: ``from_path, to_path``.

    Moves inside one second come from a window over the page requests of
    each (address, second), ordered by file and line; a move into a new
    second links the previous page-bearing second of the same session (its
    last page) to this second's first page.
    """
    within = Window.partitionBy("remote_addr", "event_time").orderBy("source_file", "line_no")
    same_second = (
        page_rows.where(F.col("_page"))
        .select(F.lag("request").over(within).alias("from_path"), F.col("request").alias("to_path"))
        .where(F.col("from_path").isNotNull())
    )
    across = Window.partitionBy("remote_addr", "session_start").orderBy("event_time")
    next_second = (
        tl.where(F.col("pages") > 0)
        .select(
            F.lag(F.col("last_page.request")).over(across).alias("from_path"),
            F.col("first_page.request").alias("to_path"),
        )
        .where(F.col("from_path").isNotNull())
    )
    return same_second.unionByName(next_second)


def _flows(recs: DataFrame, gap_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Page records (checkpointed narrow, so the log is parsed once) and their timeline."""
    page_rows = reused(page_records(recs))
    return page_rows, timeline(recs, gap_seconds, pages=page_rows)


def page_transitions(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Counts of moves from one page to the next within visits: ``from_path, to_path, transitions``."""
    page_rows, tl = _flows(recs, gap_seconds)
    return transition_pairs(page_rows, tl).groupBy("from_path", "to_path").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def next_page_probabilities(recs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """P(next page | current page), leaving the site counted as the next page ``(exit)``."""
    page_rows, tl = _flows(recs, gap_seconds)
    exits = (
        session_table(tl)
        .where(F.col("exit_page").isNotNull())
        .select(F.col("exit_page").alias("from_path"), F.lit(EXIT).alias("to_path"))
    )
    counts = (
        transition_pairs(page_rows, tl)
        .unionByName(exits)
        .groupBy("from_path", "to_path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_from = Window.partitionBy("from_path")
    return counts.select("from_path", "to_path", (F.col("n") / F.sum("n").over(per_from)).alias("probability"))


# Reference SQL (DuckDB dialect): sessions numbered with a record-level window
# per address, a formulation independent of the per-second timeline above.
SESSIONS_CTE = "WITH " + rec.RECORDS_CTE + r""",
d AS (SELECT *, is_valid AND NOT regexp_matches(split_part(request, '?', 1),
                '\.(css|js|ico|png|jpg|gif|svg|webp|woff2)$') AS is_page
      FROM rec WHERE event_time IS NOT NULL),
o AS (SELECT *, lag(event_time) OVER (PARTITION BY remote_addr ORDER BY event_time, source_file, line_no) AS prev
      FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, event_time) > 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY remote_addr ORDER BY event_time, source_file, line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o),
sess AS (SELECT remote_addr, sid, min(event_time) AS session_start, max(event_time) AS session_end,
                count(*) AS requests, count(*) FILTER (WHERE is_page) AS pages,
                first(request ORDER BY event_time, source_file, line_no) FILTER (WHERE is_page) AS entry_page,
                last(request ORDER BY event_time, source_file, line_no) FILTER (WHERE is_page) AS exit_page
         FROM s GROUP BY ALL),
moves AS (SELECT lag(request) OVER (PARTITION BY remote_addr, sid ORDER BY event_time, source_file, line_no)
                   AS from_path, request AS to_path
          FROM s WHERE is_page)"""

SESSIONS_SQL = SESSIONS_CTE + """
SELECT remote_addr, session_start, session_end, requests, pages,
       date_diff('second', session_start, session_end) AS duration_seconds FROM sess"""

SESSION_DAILY_SUMMARY_SQL = SESSIONS_CTE + """
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
       avg(date_diff('second', session_start, session_end)) AS avg_duration_seconds, avg(requests) AS avg_requests,
       count(*) FILTER (WHERE pages <= 1) AS bounces, count(*) FILTER (WHERE pages <= 1) / count(*) AS bounce_rate
FROM sess GROUP BY 1"""

ENTRY_PAGES_SQL = SESSIONS_CTE + """
SELECT entry_page AS request, count(*) AS entries FROM sess WHERE entry_page IS NOT NULL GROUP BY 1"""

EXIT_PAGES_SQL = SESSIONS_CTE + """
SELECT exit_page AS request, count(*) AS exits FROM sess WHERE exit_page IS NOT NULL GROUP BY 1"""

BOUNCE_RATE_BY_ENTRY_PAGE_SQL = SESSIONS_CTE + """
SELECT entry_page AS request, count(*) AS sessions, count(*) FILTER (WHERE pages = 1) AS bounces,
       count(*) FILTER (WHERE pages = 1) / count(*) AS bounce_rate
FROM sess WHERE entry_page IS NOT NULL GROUP BY 1"""

PAGE_TRANSITIONS_SQL = SESSIONS_CTE + """
SELECT from_path, to_path, count(*) AS transitions FROM moves WHERE from_path IS NOT NULL GROUP BY ALL"""

NEXT_PAGE_PROBABILITIES_SQL = SESSIONS_CTE + """,
allm AS (SELECT from_path, to_path FROM moves WHERE from_path IS NOT NULL
         UNION ALL SELECT exit_page, '(exit)' FROM sess WHERE exit_page IS NOT NULL),
c AS (SELECT from_path, to_path, count(*) AS n FROM allm GROUP BY ALL)
SELECT from_path, to_path, n / sum(n) OVER (PARTITION BY from_path) AS probability FROM c"""

VISIT_SOURCES_SQL = SESSIONS_CTE + """,
v AS (SELECT remote_addr, sid, first(referer_domain ORDER BY event_time, source_file, line_no) AS source,
             count(*) FILTER (WHERE is_page) AS pages FROM s GROUP BY ALL)
SELECT source, count(*) AS sessions, count(DISTINCT remote_addr) AS unique_ips, avg(pages) AS avg_pages,
       count(*) FILTER (WHERE pages <= 1) AS bounces, count(*) FILTER (WHERE pages <= 1) / count(*) AS bounce_rate
FROM v GROUP BY source"""

SUBSCRIPTIONS_BY_PAGE_SQL = SESSIONS_CTE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY remote_addr, sid ORDER BY event_time, source_file, line_no) AS place FROM s),
b AS (SELECT remote_addr, sid, max(place) AS place FROM n
      WHERE split_part(request, '?', 1) = '/api/subscribe' AND status = 201 GROUP BY ALL),
p AS (SELECT remote_addr, sid, request, min(place) AS place FROM n
      WHERE is_page AND request IN (SELECT path FROM tracked_pages) GROUP BY ALL)
SELECT request, count(*) AS visits, count(*) FILTER (WHERE b.place > p.place) AS subscribed,
       count(*) FILTER (WHERE b.place > p.place) / count(*) AS subscription_rate
FROM p LEFT JOIN b USING (remote_addr, sid) GROUP BY 1"""

# Every second of every visit, counted one by one.
CONCURRENT_VISITS_HOURLY_SQL = SESSIONS_CTE + """,
o1 AS (SELECT remote_addr, sid, unnest(generate_series(session_start, session_end, INTERVAL 1 SECOND)) AS moment FROM sess),
o2 AS (SELECT moment, count(*) AS n FROM o1 GROUP BY 1),
v AS (SELECT strftime(moment, '%Y%m%d%H') AS hour_key, count(DISTINCT (remote_addr, sid)) AS visits FROM o1 GROUP BY 1),
k AS (SELECT strftime(moment, '%Y%m%d%H') AS hour_key, n AS peak_visits, moment AS peak_time FROM o2
      QUALIFY row_number() OVER (PARTITION BY strftime(moment, '%Y%m%d%H') ORDER BY n DESC, moment) = 1)
SELECT hour_key, visits, peak_visits, peak_time FROM v JOIN k USING (hour_key)"""
