"""The six KPI reports, alone or all from one pass over the records.

Each report is a (key, count) table; only keys that occur get a row.

=============  ========================  =====================================
folder         columns                   counts
=============  ========================  =====================================
pv             request, views            successful records per tracked page
ip             request,                  distinct addresses on the tracked
               cumulative_unique_ips     pages sorting at or before the page
ip_per_page    request, unique_ips       distinct addresses per tracked page
time           hour_key, requests        accepted records per calendar hour
source         referer_domain, requests  accepted records per referrer domain
browser        http_user_agent,          accepted records per first agent
               requests                  token
=============  ========================  =====================================

The page reports drop HTTP errors (status 400 and above); the hour, referrer
and agent reports count every accepted record, and the hour report leaves out
records whose time does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators import records as rec
from weblens.session import ensure_checkpoint_dir

# Report folder names with their key and count columns, in output order.
REPORTS = {
    "pv": ("request", "views"),
    "ip": ("request", "cumulative_unique_ips"),
    "ip_per_page": ("request", "unique_ips"),
    "time": ("hour_key", "requests"),
    "source": ("referer_domain", "requests"),
    "browser": ("http_user_agent", "requests"),
}


def page_views(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """Successful views per tracked page: ``request, views``."""
    visits = rec.page_visits(recs, pages)
    return visits.groupBy("request").agg(F.count(F.lit(1)).alias("views"))


def unique_ips(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct client addresses per tracked page: ``request, unique_ips``.

    Exact text comparison of addresses. Spark de-duplicates (page, address)
    pairs map-side first, so a crawler's millions of hits on a page shuffle as
    one row per task.
    """
    visits = rec.page_visits(recs, pages)
    return visits.groupBy("request").agg(F.count_distinct("remote_addr").alias("unique_ips"))


def cumulative_from_pairs(pairs: DataFrame) -> DataFrame:
    """Running distinct addresses over pages in byte order, from distinct (request, remote_addr) pairs.

    An address is counted at the first page (in key order) it visited; the
    running sum of those first-visit counts over the visited pages is the
    number of distinct addresses on all pages up to each one. The window sees
    one row per visited page, never the addresses themselves.
    """
    first_page = pairs.groupBy("remote_addr").agg(F.min("request").alias("request"))
    newcomers = first_page.groupBy("request").agg(F.count(F.lit(1)).alias("_new"))
    visited = pairs.select("request").distinct()
    running = Window.orderBy("request").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        visited.join(newcomers, "request", "left")
        .select("request", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running).alias("cumulative_unique_ips"))
    )


def cumulative_unique_ips(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct addresses seen on each tracked page or any tracked page sorting before it.

    ``request, cumulative_unique_ips``; never falls along the key order, and the
    last value is the number of distinct addresses over all tracked pages.
    """
    pairs = rec.page_visits(recs, pages).select("request", "remote_addr").distinct()
    return cumulative_from_pairs(pairs)


def hourly_requests(recs: DataFrame) -> DataFrame:
    """Accepted records per calendar hour ``yyyyMMddHH`` at any status: ``hour_key, requests``."""
    # Filter on the time, not on the key built from it: Catalyst inlines the
    # filtered expression below the projection, and the key would copy the
    # time parse into the filter several times.
    timed = rec.with_event_time(rec.with_fields(recs)).where(F.col("event_time").isNotNull())
    return rec.with_hour_key(timed).groupBy("hour_key").agg(F.count(F.lit(1)).alias("requests"))


def referer_domains(recs: DataFrame) -> DataFrame:
    """Accepted records per referrer domain at any status: ``referer_domain, requests``."""
    domains = rec.with_referer_domain(rec.with_fields(recs))
    return domains.groupBy("referer_domain").agg(F.count(F.lit(1)).alias("requests"))


def user_agents(recs: DataFrame) -> DataFrame:
    """Accepted records per first user-agent token (quotes kept): ``http_user_agent, requests``."""
    return rec.with_fields(recs).groupBy("http_user_agent").agg(F.count(F.lit(1)).alias("requests"))


def user_agents_two_token(log: DataFrame) -> DataFrame:
    """Accepted records per two-token agent key such as ``"Mozilla/5.0 (Windows``: ``agent2, requests``."""
    recs = rec.records(log, agent_tokens=2)
    return recs.groupBy(F.col("http_user_agent").alias("agent2")).agg(F.count(F.lit(1)).alias("requests"))


def all_reports(recs: DataFrame, pages: DataFrame) -> DataFrame:
    """All six reports in one pass: ``report, report_key, value``.

    Each accepted record emits up to four (report, key, address) entries: its
    hour, referrer domain and agent, and, when it is a successful tracked-page
    view, (page, address). One aggregation with map-side combining counts them
    all, so the log is scanned and shuffled once; the per-page and running
    distinct counts then work on the (page, address) rows, whose number is
    bounded by distinct visitors, not by log volume.
    """
    paths = rec.tracked_paths(pages)
    if paths is not None:
        tracked = F.col("request").isin(paths)
    else:
        marked = pages.select(F.col("path").alias("request"), F.lit(True).alias("_tracked")).distinct()
        recs = recs.join(marked, "request", "left")
        tracked = F.col("_tracked").isNotNull()
    # Keys are computed once per record, in a projection ahead of the generator.
    keyed = rec.with_fields(recs).select(
        lf.hour_key(lf.event_time(F.col("time_local"))).alias("_hour"),
        lf.referer_domain(F.col("http_referer")).alias("_domain"),
        F.col("http_user_agent").alias("_agent"),
        F.when(F.col("is_valid") & tracked, F.col("request")).alias("_page"),
        F.col("remote_addr").alias("_addr"),
    )
    null_addr = F.lit(None).cast("string")

    def entry(name, key, addr):
        return F.struct(F.lit(name).alias("report"), key.alias("report_key"), addr.alias("addr"))

    entries = F.array(
        F.when(F.col("_hour").isNotNull(), entry("time", F.col("_hour"), null_addr)),
        entry("source", F.col("_domain"), null_addr),
        entry("browser", F.col("_agent"), null_addr),
        F.when(F.col("_page").isNotNull(), entry("visit", F.col("_page"), F.col("_addr"))),
    )
    counted = (
        keyed.select(F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.*")
        .groupBy("report", "report_key", "addr")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The aggregate is small (one row per key, or per page and visitor) and
    # feeds every report; checkpointing it keeps the log to one scan and one
    # shuffle, and cuts the lineage under the shared checkpoint folder.
    ensure_checkpoint_dir(counted.sparkSession)
    counted = counted.checkpoint()
    per_key = counted.groupBy("report", "report_key").agg(
        F.sum("n").alias("value"), F.count("addr").alias("addrs")
    )
    plain = per_key.where(F.col("report") != "visit").select("report", "report_key", "value")
    pages_out = per_key.where(F.col("report") == "visit").select(
        F.explode(
            F.array(
                F.struct(F.lit("pv").alias("report"), F.col("report_key"), F.col("value")),
                F.struct(F.lit("ip_per_page").alias("report"), F.col("report_key"), F.col("addrs").alias("value")),
            )
        ).alias("r")
    ).select("r.*")
    pairs = counted.where(F.col("report") == "visit").select(
        F.col("report_key").alias("request"), F.col("addr").alias("remote_addr")
    )
    running = cumulative_from_pairs(pairs).select(
        F.lit("ip").alias("report"), F.col("request").alias("report_key"),
        F.col("cumulative_unique_ips").alias("value"),
    )
    return plain.unionByName(pages_out).unionByName(running)

# Reference SQL (DuckDB dialect) for each report, over views ``access_log`` and
# ``tracked_pages``. The running distinct count is stated differently from the
# DataFrame code: a join of each visited page with the visits at or before it.
PAGE_VIEWS_SQL = "WITH " + rec.RECORDS_CTE + """
SELECT request, count(*) AS views FROM rec
WHERE is_valid AND request IN (SELECT path FROM tracked_pages) GROUP BY request"""

UNIQUE_IPS_SQL = "WITH " + rec.RECORDS_CTE + """
SELECT request, count(DISTINCT remote_addr) AS unique_ips FROM rec
WHERE is_valid AND request IN (SELECT path FROM tracked_pages) GROUP BY request"""

CUMULATIVE_UNIQUE_IPS_SQL = "WITH " + rec.RECORDS_CTE + """,
v AS (SELECT request, remote_addr FROM rec WHERE is_valid AND request IN (SELECT path FROM tracked_pages)),
p AS (SELECT DISTINCT request FROM v)
SELECT p.request, count(DISTINCT v.remote_addr) AS cumulative_unique_ips
FROM p JOIN v ON v.request <= p.request GROUP BY p.request"""

HOURLY_REQUESTS_SQL = "WITH " + rec.RECORDS_CTE + """
SELECT strftime(event_time, '%Y%m%d%H') AS hour_key, count(*) AS requests FROM rec
WHERE event_time IS NOT NULL GROUP BY 1"""

REFERER_DOMAINS_SQL = "WITH " + rec.RECORDS_CTE + """
SELECT referer_domain, count(*) AS requests FROM rec GROUP BY 1"""

USER_AGENTS_SQL = "WITH " + rec.RECORDS_CTE + """
SELECT http_user_agent, count(*) AS requests FROM rec GROUP BY 1"""

USER_AGENTS_TWO_TOKEN_SQL = "WITH " + rec.RECORDS_CTE + """
SELECT CASE WHEN n_tokens >= 13 THEN t[12] || ' ' || t[13] ELSE t[12] END AS agent2, count(*) AS requests
FROM rec GROUP BY 1"""

ALL_REPORTS_SQL = (
    "SELECT 'pv' AS report, request AS report_key, views AS value FROM (" + PAGE_VIEWS_SQL + ")"
    " UNION ALL SELECT 'ip', request, cumulative_unique_ips FROM (" + CUMULATIVE_UNIQUE_IPS_SQL + ")"
    " UNION ALL SELECT 'ip_per_page', request, unique_ips FROM (" + UNIQUE_IPS_SQL + ")"
    " UNION ALL SELECT 'time', hour_key, requests FROM (" + HOURLY_REQUESTS_SQL + ")"
    " UNION ALL SELECT 'source', referer_domain, requests FROM (" + REFERER_DOMAINS_SQL + ")"
    " UNION ALL SELECT 'browser', http_user_agent, requests FROM (" + USER_AGENTS_SQL + ")"
)
