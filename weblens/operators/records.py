"""From raw log rows to typed access records.

Steps, each a DataFrame function:

* ``distinct_lines``: one row per (source_file, line_no); a line delivered
  more than once keeps the copy received first (NULL arrival last), then the
  smallest text.
* ``parse_log``: one record per distinct line. A line is *accepted* when it has
  at least 12 tokens, a non-empty time token and an integer status; rejected
  lines keep NULL fields and ``is_valid = false``.
* filters and projections used by the reports (``well_formed``, ``successful``,
  ``on_tracked_pages``, ``with_fields``, ``page_visits``) and the derived
  columns (``with_event_time``, ``with_hour_key``, ``with_referer_domain``).

Everything is built from Spark SQL built-ins; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators.common import computed_once

RECORD_COLUMNS = [
    "source_file",
    "line_no",
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "is_valid",
]

# Why a distinct line is rejected, checked in this order.
TOO_FEW_TOKENS = "too_few_tokens"
EMPTY_TIME = "empty_time"
BAD_STATUS = "bad_status"
# Accepted, but the written time is not a real time; only the hourly views drop it.
BAD_TIME = "bad_time"

# Above this many tracked paths the page filter becomes a semi-join instead of
# an IN-list held by every task.
MAX_INLINE_PAGES = 10_000


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per (source_file, line_no), choosing among repeated deliveries.

    The copy received first wins (NULL ``received_at`` counts as latest), then
    the smallest ``value``: the minimum of (no arrival time, arrival time,
    text) per line. The plan is one shuffle on the line key, and the minimum
    is combined map-side first, so re-delivered chunks do not travel twice.
    """
    first = F.min(
        F.struct(
            F.col("received_at").isNull().alias("late"),
            F.col("received_at").alias("received_at"),
            F.col("value").alias("value"),
        )
    )
    return log.groupBy("source_file", "line_no").agg(first.alias("_copy")).select(
        "source_file", "line_no", "_copy.value", "_copy.received_at"
    )


def with_tokens(lines: DataFrame) -> DataFrame:
    """Add ``_t``, the tokens of ``value``, and ``_status``, token 8 as an integer, each computed once per row.

    Both come out of one-element generators (``common.computed_once``), so the
    split and the integer check run once per line instead of once per
    predicate that uses a token.
    """
    tokens = computed_once(lines, lf.line_tokens(F.col("value")), "_t")
    return computed_once(tokens, lf.integer_text(F.get(F.col("_t"), 8)), "_status")


def _parsed_columns(agent_tokens: int = 1) -> dict:
    t = F.col("_t")
    n = F.size(t)
    status = F.col("_status")
    accepted = (n >= lf.MIN_TOKENS) & (F.get(t, 3) != "") & status.isNotNull()
    agent = F.get(t, 11) if agent_tokens == 1 else lf.agent_two_tokens(t)
    reason = (
        F.when(n < lf.MIN_TOKENS, F.lit(TOO_FEW_TOKENS))
        .when(F.get(t, 3) == "", F.lit(EMPTY_TIME))
        .when(status.isNull(), F.lit(BAD_STATUS))
    )
    return {
        "remote_addr": F.when(accepted, F.get(t, 0)),
        "remote_user": F.when(accepted, F.get(t, 1)),
        "time_local": F.when(accepted, F.substring(F.get(t, 3), 2, 1 << 30)),
        "request": F.when(accepted, F.get(t, 6)),
        "status": F.when(accepted, status),
        "body_bytes_sent": F.when(accepted, lf.integer_text(F.get(t, 9), "bigint")),
        "http_referer": F.when(accepted, F.get(t, 10)),
        "http_user_agent": F.when(accepted, agent),
        "is_valid": F.coalesce(accepted & (status < 400), F.lit(False)),
        "n_tokens": n,
        "reject_reason": reason,
        "offset_token": F.when(accepted, F.get(t, 4)),
    }


def parse_lines(lines: DataFrame, agent_tokens: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse distinct lines into records with all helper columns.

    Returns ``source_file, line_no``, the columns in ``keep`` from the input,
    the record fields, ``is_valid``, ``n_tokens``, ``reject_reason`` (NULL when
    accepted) and ``offset_token`` (the ``+zzzz]`` token).
    ``agent_tokens=2`` keys the agent by its first two tokens.
    """
    cols = _parsed_columns(agent_tokens)
    tok = with_tokens(lines)
    return tok.select(
        "source_file", "line_no", *keep, *[expr.alias(name) for name, expr in cols.items()]
    )


def parse_log(lines: DataFrame, on_error: str = "skip", agent_tokens: int = 1) -> DataFrame:
    """Typed access record for every distinct line, rejected ones included.

    ``on_error='fail'`` stops the job on the first line of 12 or more tokens
    whose time token is empty or whose status is not an integer, naming the
    line; shorter lines never fail.
    """
    parsed = parse_lines(lines, agent_tokens)
    if on_error == "fail":
        parsed = fail_on(
            parsed,
            (F.col("n_tokens") >= lf.MIN_TOKENS) & F.col("reject_reason").isNotNull(),
            "unparseable log line",
        )
    elif on_error != "skip":
        raise ValueError("on_error must be 'skip' or 'fail'")
    return parsed.select(*RECORD_COLUMNS)


def fail_on(df: DataFrame, condition, what: str) -> DataFrame:
    """Raise, naming the line, as soon as a row meets ``condition``.

    The check is a filter, so it survives column pruning: an error expression
    in an unused column would be optimized away and never fire.
    """
    message = F.concat(F.lit(what + " "), F.col("source_file"), F.lit(":"), F.col("line_no").cast("string"))
    return df.where(F.when(condition, F.raise_error(message)).isNull())


def records(log: DataFrame, agent_tokens: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records of a raw log: distinct lines that parse, at any status."""
    return parse_lines(distinct_lines(log), agent_tokens, keep).where(F.col("reject_reason").isNull())


def from_record_table(table: DataFrame) -> DataFrame:
    """Accepted records from a stored record table (see ``plans.ingest``), ready for every operator.

    The table is already deduplicated and parsed, so reading it replaces the
    shuffle and the parse of ``records``; columns the operators do not need
    are pruned by the scan.
    """
    cols = set(table.columns)

    def col(name):
        return F.col(name) if name in cols else F.lit(None).cast("string").alias(name)

    return table.select(*[col(c) for c in RECORD_COLUMNS], col("offset_token")).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )


def well_formed(lines: DataFrame) -> DataFrame:
    """Distinct lines with at least 12 tokens, with their token count ``n_tokens``."""
    n = F.size(lf.line_tokens(F.col("value")))
    return lines.select("source_file", "line_no", "value", n.alias("n_tokens")).where(
        F.col("n_tokens") >= lf.MIN_TOKENS
    )


def successful(recs: DataFrame) -> DataFrame:
    """Records with ``is_valid``: accepted with a status below 400 (redirects and 304 stay)."""
    return recs.where(F.col("is_valid"))


def tracked_paths(pages: DataFrame, limit: int = MAX_INLINE_PAGES) -> list[str] | None:
    """The tracked paths in UTF-8 byte order, or None when there are more than ``limit``.

    At most ``limit + 1`` short strings reach the driver, so the check itself is
    bounded whatever the size of ``pages``.
    """
    rows = pages.select("path").where(F.col("path").isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r["path"] for r in rows)


def on_tracked_pages(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """Records whose request equals a tracked path exactly (case, slash and query matter).

    A bounded page list becomes an IN-list evaluated inside the scan stage; a
    larger one is a left-semi join, which Spark may still broadcast when its
    measured size allows.
    """
    paths = tracked_paths(pages)
    if paths is not None:
        return recs.where(F.col("request").isin(paths))
    return recs.join(pages.select(F.col("path").alias("request")).distinct(), "request", "left_semi")


def with_tracked_page(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``tracked_page``: the request of a successful record if it is a tracked path, else NULL."""
    seen = F.when(F.col("is_valid"), F.col("request"))
    paths = tracked_paths(pages)
    if paths is not None:
        return recs.withColumn("tracked_page", F.when(seen.isin(paths), seen))
    tracked = pages.select(F.col("path").alias("tracked_page")).distinct()
    return recs.join(tracked, seen == F.col("tracked_page"), "left")


def with_fields(recs: DataFrame) -> DataFrame:
    """Accepted records whose time, referrer and agent are all present (any status)."""
    return recs.where(
        F.col("time_local").isNotNull() & F.col("http_referer").isNotNull() & F.col("http_user_agent").isNotNull()
    )


def page_visits(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """(request, remote_addr) of successful tracked-page records, one per record."""
    return on_tracked_pages(successful(recs), pages).select("source_file", "line_no", "request", "remote_addr")


def with_event_time(recs: DataFrame) -> DataFrame:
    """Add ``event_time``: the wall-clock time written in the line (TIMESTAMP_NTZ), offset ignored.

    The parse runs once per row even when later filters test the time.
    """
    return computed_once(recs, lf.event_time(F.col("time_local")), "event_time")


def with_hour_key(recs: DataFrame) -> DataFrame:
    """Add ``hour_key`` (``yyyyMMddHH`` of ``event_time``; NULL when the time does not parse)."""
    if "event_time" not in recs.columns:
        recs = with_event_time(recs)
    return recs.withColumn("hour_key", lf.hour_key(F.col("event_time")))


def with_day(recs: DataFrame) -> DataFrame:
    """Add ``day``, the calendar date of ``event_time`` as written in the line."""
    if "event_time" not in recs.columns:
        recs = with_event_time(recs)
    return recs.withColumn("day", F.col("event_time").cast("date"))


def with_referer_domain(recs: DataFrame) -> DataFrame:
    """Add ``referer_domain`` from ``http_referer`` by the report rule."""
    return recs.withColumn("referer_domain", lf.referer_domain(F.col("http_referer")))


# Reference SQL (DuckDB dialect) for the records, used by the tests to check the
# DataFrame code by a second, independent formulation. ``RECORDS_CTE`` defines
# ``lines`` (distinct lines), ``parsed`` (every distinct line with its tokens
# ``t``, 1-based) and ``rec`` (accepted records, with ``event_time``).
RECORDS_CTE = r"""
lines AS (
  SELECT source_file, line_no, value, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no
                                 ORDER BY received_at ASC NULLS LAST, value ASC) AS copy_rank
    FROM access_log) WHERE copy_rank = 1),
parsed AS (
  SELECT *, len(t) AS n_tokens,
         CASE WHEN regexp_full_match(t[9], '[+-]?[0-9]+') THEN TRY_CAST(t[9] AS INTEGER) END AS st
  FROM (SELECT *, string_split(rtrim(value, ' '), ' ') AS t FROM lines)),
rec0 AS (
  SELECT source_file, line_no, t[1] AS remote_addr, t[2] AS remote_user, substr(t[4], 2) AS time_local,
         t[7] AS request, st AS status,
         CASE WHEN regexp_full_match(t[10], '[+-]?[0-9]+') THEN TRY_CAST(t[10] AS BIGINT) END AS body_bytes_sent,
         t[11] AS http_referer, t[12] AS http_user_agent, st < 400 AS is_valid, t, n_tokens
  FROM parsed WHERE n_tokens >= 12 AND t[4] <> '' AND st IS NOT NULL),
rec AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_local,
      '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN CAST(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) END AS event_time,
    CASE WHEN length(http_referer) < 8 THEN http_referer
         WHEN strpos(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', ''), '/') > 1
         THEN split_part(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', ''), '/', 1)
         ELSE replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '') END AS referer_domain
  FROM rec0)
"""

_WITH = "WITH " + RECORDS_CTE

LOG_SCAN_SQL = "SELECT source_file, line_no, value, received_at FROM access_log"

LOG_PARSE_SQL = _WITH + """
SELECT p.source_file, p.line_no, r.remote_addr, r.remote_user, r.time_local, r.request, r.status,
       r.body_bytes_sent, r.http_referer, r.http_user_agent, coalesce(r.is_valid, false) AS is_valid
FROM parsed p LEFT JOIN rec r USING (source_file, line_no)"""

# The same records of the origin server's log, which has no line that a strict reader fails on.
STRICT_PARSE_SQL = (_WITH + """
SELECT p.source_file, p.line_no, r.remote_addr, r.request, r.status, coalesce(r.is_valid, false) AS is_valid
FROM parsed p LEFT JOIN rec r USING (source_file, line_no)""").replace("FROM access_log", "FROM origin_log")

WELL_FORMED_LINES_SQL = _WITH + """
SELECT source_file, line_no, value, CAST(n_tokens AS INTEGER) AS n_tokens FROM parsed WHERE n_tokens >= 12"""

SUCCESSFUL_RECORDS_SQL = _WITH + """
SELECT source_file, line_no, remote_addr, request, status, http_referer, http_user_agent, time_local
FROM rec WHERE is_valid"""

TRACKED_PAGE_RECORDS_SQL = _WITH + """
SELECT source_file, line_no, request, remote_addr, status FROM rec
WHERE is_valid AND request IN (SELECT path FROM tracked_pages)"""

RECORDS_WITH_FIELD_SQL = _WITH + """
SELECT source_file, line_no, status, time_local, http_referer, http_user_agent FROM rec"""

PAGE_VISIT_PAIRS_SQL = _WITH + """
SELECT source_file, line_no, request, remote_addr FROM rec
WHERE is_valid AND request IN (SELECT path FROM tracked_pages)"""

EVENT_TIME_ENRICH_SQL = _WITH + "\nSELECT source_file, line_no, time_local, event_time FROM rec"

HOUR_KEY_ENRICH_SQL = _WITH + "\nSELECT source_file, line_no, strftime(event_time, '%Y%m%d%H') AS hour_key FROM rec"

REFERER_DOMAIN_ENRICH_SQL = _WITH + "\nSELECT source_file, line_no, http_referer, referer_domain FROM rec"

ENRICH_USER_AGENT_SQL = _WITH + "\nSELECT source_file, line_no, http_user_agent FROM rec"
