"""Column expressions that read one access-log line in combined log format.

A well-formed line looks like

    addr ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD path PROTO" status bytes "referrer" "agent ..."

The line is cut at every single space, after trailing spaces are dropped, and
fields are taken by position, so quotes and brackets stay inside the tokens and
a doubled space adds an empty token. Every function here returns a
``Column`` built only from Spark SQL built-ins, so it runs inside whole-stage
codegen and never raises on dirty input (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line needs at least this many tokens to carry referrer and agent.
MIN_TOKENS = 12

# Optional sign and decimal digits, as an integer field is written.
INTEGER_RE = r"^[+-]?[0-9]+$"

# English month abbreviations, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# dd/Mon/yyyy:HH:mm:ss with a two-digit day, a three-letter English month
# (case as written) and whole seconds; nothing else is a log time.
TIME_LOCAL_RE = (
    r"^([0-9]{2})/(" + "|".join(MONTHS) + r")/([0-9]{4}):([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
)

# The UTC offset token: sign, hhmm and the closing bracket, e.g. +0800].
OFFSET_RE = r"^([+-])([0-9]{2})([0-9]{2})\]$"

# Request paths (query string cut off) with these endings are static assets,
# not page views.
ASSET_SUFFIXES = [".css", ".js", ".ico", ".png", ".jpg", ".gif", ".svg", ".webp", ".woff2"]


def line_tokens(value: Column) -> Column:
    """Tokens of a line: trailing spaces removed, then split at every single space.

    Spark keeps trailing empty strings in a split, so the ``rtrim`` is what makes
    a line ending in spaces tokenize like the log writer meant it; inner empty
    tokens (a doubled space) are kept and shift the later fields.
    """
    return F.split(F.rtrim(value), " ")


def integer_text(text: Column, type_: str = "int") -> Column:
    """``text`` as an integer of ``type_`` when it is written as one, else NULL."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast(type_))


def event_time(time_local: Column) -> Column:
    """Wall-clock time written in the line, as TIMESTAMP_NTZ; NULL unless it is a real time.

    The UTC offset is a separate token and is ignored here. Impossible dates
    (31/Apr), ISO forms and any other text give NULL. The value does not depend
    on the session or machine time zone.
    """
    # Once the pattern matches, every field sits at a fixed position.
    def number(pos: int, length: int) -> Column:
        return F.substring(time_local, pos, length).cast("int")

    month = ((F.instr(F.lit("".join(MONTHS)), F.substring(time_local, 4, 3)) - 1) / 3 + 1).cast("int")
    return F.when(
        time_local.rlike(TIME_LOCAL_RE),
        F.try_make_timestamp_ntz(number(8, 4), month, number(1, 2), number(13, 2), number(16, 2), number(19, 2)),
    )


def hour_key(ts: Column) -> Column:
    """Calendar-hour key ``yyyyMMddHH`` of a TIMESTAMP_NTZ (date and hour, not hour of day); NULL for NULL.

    Cut from the time's text form, which for TIMESTAMP_NTZ involves no time
    zone. No conditional wraps ``ts``, so Spark evaluates it once per row
    however many slices are taken.
    """
    text = ts.cast("string")
    return F.concat(
        F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2), F.substring(text, 12, 2)
    )


def referer_domain(referer: Column) -> Column:
    """Referrer domain by the report rule.

    A referrer under 8 characters (quotes included, so ``"-"``) is kept as is.
    Otherwise every ``"``, then every ``http://``, then every ``https://`` is
    removed (lower case only), and the text is cut before its first ``/``
    unless that ``/`` is the first character. Ports, case, a query right after
    the host, other schemes and relative paths therefore survive as text.
    """
    bare = F.replace(F.replace(F.replace(referer, F.lit('"'), F.lit("")), F.lit("http://"), F.lit("")),
                     F.lit("https://"), F.lit(""))
    return (
        F.when(F.length(referer) < 8, referer)
        .when(F.instr(bare, "/") > 1, F.substring_index(bare, "/", 1))
        .otherwise(bare)
    )


def agent_two_tokens(tokens: Column) -> Column:
    """The agent key made of tokens 11 and 12 joined by a space, or token 11 alone on a 12-token line."""
    return F.when(F.size(tokens) > MIN_TOKENS, F.concat_ws(" ", F.get(tokens, 11), F.get(tokens, 12))).otherwise(
        F.get(tokens, 11)
    )


def whole_agent(value: Column) -> Column:
    """The complete agent of a line, its twelfth token and all after it, without any quote."""
    line = F.rtrim(value)
    start = F.length(F.substring_index(line, " ", MIN_TOKENS - 1)) + 2
    return F.replace(F.substr(line, start), F.lit('"'), F.lit(""))


def offset_minutes(offset_token: Column) -> Column:
    """Signed UTC offset in minutes from a token like ``+0800]``; NULL when it has another form."""
    sign = F.when(F.regexp_extract(offset_token, OFFSET_RE, 1) == "-", -1).otherwise(1)
    hours = F.regexp_extract(offset_token, OFFSET_RE, 2).cast("int")
    minutes = F.regexp_extract(offset_token, OFFSET_RE, 3).cast("int")
    return F.when(offset_token.rlike(OFFSET_RE), sign * (hours * 60 + minutes))


def status_class(status: Column) -> Column:
    """``2xx``-style class of an HTTP status; ``other`` outside 100-599."""
    return F.when(status.between(100, 599), F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def is_asset(request: Column) -> Column:
    """A request for a static asset such as a style sheet or picture (query string ignored)."""
    path = F.substring_index(request, "?", 1)
    asset = F.lit(False)
    for suffix in ASSET_SUFFIXES:
        asset = asset | path.endswith(F.lit(suffix))
    return asset


def is_page_request(is_valid: Column, request: Column) -> Column:
    """A successful request for a page rather than a static asset."""
    return is_valid & ~is_asset(request)


def minute_of(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its minute, without passing through any time zone."""
    return F.timestamp_add("SECOND", -F.second(ts), ts)


def iso_weekday(ts: Column) -> Column:
    """Day of the week, 1 for Monday to 7 for Sunday."""
    return F.weekday(ts) + 1


def as_utc_instant(ts: Column) -> Column:
    """A TIMESTAMP_NTZ read as a UTC wall clock, as TIMESTAMP (an instant).

    Needed where Spark requires TIMESTAMP, such as event-time watermarks; the
    conversion goes through microseconds since the epoch, so no session or
    machine time zone can shift it.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))
