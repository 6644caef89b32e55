"""Browsers and robots, told from the complete user agent.

The agent is everything from the twelfth token of a line on, so these views need
records that keep ``value``: ``records.records(log, keep=("value",))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators import records as rec
from weblens.operators.common import computed_once, count_rows

BOT = "bot"
#: Browsers and the parts of a lower-case agent that tell them, in the order in which they are tried.
#: Many agents name several browsers, such as Edge, which also names Chrome and Safari.
BROWSERS = {
    BOT: ["bot", "crawl", "spider"],
    "Edge": ["edg/", "edge/", "edga/", "edgios/"],
    "Opera": ["opr/", "opera"],
    "Firefox": ["firefox/", "fxios/"],
    "Chrome": ["chrome/", "crios/"],
    "Safari": ["safari/"],
    "Internet Explorer": ["msie", "trident/"],
}
#: An address with so many page requests and no request for a style sheet, script or picture is a robot.
ROBOT_PAGES = 10


def browser(agent: Column) -> Column:
    """Name of the browser of a complete agent; ``none`` for an empty one or ``-``, ``other`` if nothing tells it."""
    text = F.lower(agent)
    found = F.when(agent.isin("", "-"), "none")
    for name, parts in BROWSERS.items():
        found = found.when(text.rlike("|".join(parts)), name)
    return found.otherwise("other")


def with_browser(recs: DataFrame) -> DataFrame:
    """Add ``browser`` to records that keep ``value``."""
    return computed_once(recs, browser(lf.whole_agent(F.col("value"))), "browser")


def browser_families(recs: DataFrame) -> DataFrame:
    """Requests per browser at any status: ``browser, requests``."""
    return with_browser(recs).groupBy("browser").agg(count_rows().alias("requests"))


def reader_page_views(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """Views per tracked page from readers and from robots: ``request, reader_views, readers, robot_views``.

    A robot is an address that names itself one in some record, or that asks for
    ``ROBOT_PAGES`` pages or more and never for an asset. The log is folded to one row
    per address and tracked page before addresses are judged, so a crawler's records
    do not meet in one task.
    """
    page = lf.is_page_request(F.col("is_valid"), F.col("request")) & F.col("event_time").isNotNull()
    marked = rec.with_tracked_page(rec.with_event_time(with_browser(recs)), pages)
    visits = marked.groupBy("remote_addr", "tracked_page").agg(
        count_rows().alias("views"),
        F.max(F.col("browser") == BOT).alias("named"),
        F.count_if(page).alias("pages"),
        F.count_if(lf.is_asset(F.col("request"))).alias("assets"),
    )
    own = Window.partitionBy("remote_addr")
    silent = (F.sum("pages").over(own) >= ROBOT_PAGES) & (F.sum("assets").over(own) == 0)
    judged = visits.withColumn("robot", F.max("named").over(own) | silent).where(F.col("tracked_page").isNotNull())
    return judged.groupBy(F.col("tracked_page").alias("request")).agg(
        F.coalesce(F.sum(F.when(~F.col("robot"), F.col("views"))), F.lit(0)).alias("reader_views"),
        F.count_if(~F.col("robot")).alias("readers"),
        F.coalesce(F.sum(F.when(F.col("robot"), F.col("views"))), F.lit(0)).alias("robot_views"),
    )


# Reference SQL (DuckDB dialect).
_BROWSERS_CTE = "WITH " + rec.RECORDS_CTE + r""",
a AS (SELECT *, lower(replace(array_to_string(t[12:], ' '), '"', '')) AS agent FROM rec),
b AS (SELECT *, CASE WHEN regexp_matches(agent, 'bot|crawl|spider') THEN 'bot'
                     WHEN regexp_matches(agent, 'edg/|edge/|edga/|edgios/') THEN 'Edge'
                     WHEN regexp_matches(agent, 'opr/|opera') THEN 'Opera'
                     WHEN regexp_matches(agent, 'firefox/|fxios/') THEN 'Firefox'
                     WHEN regexp_matches(agent, 'chrome/|crios/') THEN 'Chrome'
                     WHEN contains(agent, 'safari/') THEN 'Safari'
                     WHEN regexp_matches(agent, 'msie|trident/') THEN 'Internet Explorer'
                     WHEN agent IN ('', '-') THEN 'none' ELSE 'other' END AS browser,
             regexp_matches(split_part(request, '?', 1), '\.(css|js|ico|png|jpg|gif|svg|webp|woff2)$') AS is_asset
      FROM a)"""

BROWSER_FAMILIES_SQL = _BROWSERS_CTE + """
SELECT browser, count(*) AS requests FROM b GROUP BY 1"""

READER_PAGE_VIEWS_SQL = _BROWSERS_CTE + """,
robots AS (SELECT remote_addr FROM b GROUP BY 1
           HAVING bool_or(browser = 'bot') OR (count(*) FILTER (WHERE is_asset) = 0
             AND count(*) FILTER (WHERE is_valid AND NOT is_asset AND event_time IS NOT NULL) >= 10)),
v AS (SELECT request, remote_addr, remote_addr IN (SELECT remote_addr FROM robots) AS robot FROM b
      WHERE is_valid AND request IN (SELECT path FROM tracked_pages))
SELECT request, count(*) FILTER (WHERE NOT robot) AS reader_views,
       count(DISTINCT remote_addr) FILTER (WHERE NOT robot) AS readers, count(*) FILTER (WHERE robot) AS robot_views
FROM v GROUP BY 1"""
