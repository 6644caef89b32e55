"""Column expressions for the combined log format (no DataFrame wiring)."""

from weblens.functions.logformat import (
    MIN_TOKENS,
    agent_two_tokens,
    as_utc_instant,
    event_time,
    hour_key,
    integer_text,
    is_page_request,
    iso_weekday,
    line_tokens,
    minute_of,
    offset_minutes,
    referer_domain,
    status_class,
)

__all__ = [
    "MIN_TOKENS",
    "agent_two_tokens",
    "as_utc_instant",
    "event_time",
    "hour_key",
    "integer_text",
    "is_page_request",
    "iso_weekday",
    "line_tokens",
    "minute_of",
    "offset_minutes",
    "referer_domain",
    "status_class",
]
