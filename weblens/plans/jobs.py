"""Ready-to-run jobs over a folder of log tables.

Every function takes a ``SparkSession`` and ``tables_dir``, the folder holding
``access_log.parquet``, ``tracked_pages.parquet``, ``log_files.parquet`` and
``report_store.parquet``, and returns the job's result as a DataFrame. Jobs
that write files (reports, record tables, the report store) write under the
session's output folder (``weblens.output.dir``, else below
``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import approx, browsers, clients, graph, models, pages, quality, related, traffic
from weblens.operators import sessions as visits
from weblens.operators import records as rec
from weblens.operators import reports as rep
from weblens.plans import ingest, site_log, store
from weblens.plans.report_job import read_reports, run_reports, run_text_reports
from weblens.session import ensure_checkpoint_dir, fresh_folder, output_root
from weblens.sources import tables
from weblens.sources.report_files import read_report, write_report

SITE_HOST = "www.quillsite.example"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_access_log(spark, tables_dir)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_tracked_pages(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return rec.records(_log(spark, tables_dir), keep=keep)


# Reading and parsing -------------------------------------------------------


def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log, one row per received line, repeats included.

    Reads ``access_log.parquet`` or, where the folder holds the log as plain
    text files under ``access_log/``, those (line numbers from the position in
    each file, no arrival time). All other jobs read the log in the same way.
    """
    return _log(spark, tables_dir)


def log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access record per distinct line; rejected lines keep NULL fields and is_valid false."""
    return rec.parse_log(rec.distinct_lines(_log(spark, tables_dir)))


def strict_parse(spark: SparkSession, tables_dir: str, table: str = "origin_log") -> DataFrame:
    """Like ``log_parse``, but the job fails on the first line of 12+ tokens it cannot read.

    Meant for the origin server's log, which checks its records before it writes them.
    """
    log = tables.read_table(spark, tables_dir, table)
    parsed = rec.parse_log(rec.distinct_lines(log), on_error="fail")
    return parsed.select("source_file", "line_no", "remote_addr", "request", "status", "is_valid")


def strict_hourly_parse(spark: SparkSession, tables_dir: str, table: str = "origin_log") -> DataFrame:
    """Strict hourly mode: also fails when an accepted record's time does not parse."""
    log = tables.read_table(spark, tables_dir, table)
    parsed = rec.parse_log(rec.distinct_lines(log), on_error="fail")
    timed = rec.with_event_time(parsed)
    checked = rec.fail_on(
        timed, F.col("status").isNotNull() & F.col("event_time").isNull(), "unparseable time in log line"
    )
    return checked.select("source_file", "line_no", "remote_addr", "request", "status", "is_valid")


def well_formed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines with at least twelve tokens, with their token count."""
    return rec.well_formed(rec.distinct_lines(_log(spark, tables_dir)))


def successful_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with status below 400."""
    return rec.successful(_records(spark, tables_dir)).select(
        "source_file", "line_no", "remote_addr", "request", "status", "http_referer", "http_user_agent", "time_local"
    )


def tracked_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful records of tracked pages."""
    recs = rec.on_tracked_pages(rec.successful(_records(spark, tables_dir)), _pages(spark, tables_dir))
    return recs.select("source_file", "line_no", "request", "remote_addr", "status")


def records_with_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records at any status with time, referrer and agent present."""
    return rec.with_fields(_records(spark, tables_dir)).select(
        "source_file", "line_no", "status", "time_local", "http_referer", "http_user_agent"
    )


def page_visit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page, client address) of each successful tracked-page record."""
    return rec.page_visits(_records(spark, tables_dir), _pages(spark, tables_dir))


def event_time_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with the wall-clock time written in the line."""
    return rec.with_event_time(_records(spark, tables_dir)).select("source_file", "line_no", "time_local", "event_time")


def hour_key_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with their calendar-hour key."""
    return rec.with_hour_key(_records(spark, tables_dir)).select("source_file", "line_no", "hour_key")


def referer_domain_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with their referrer domain."""
    return rec.with_referer_domain(_records(spark, tables_dir)).select(
        "source_file", "line_no", "http_referer", "referer_domain"
    )


# The six KPI reports ----------------------------------------------------------


def _report_job(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    key, count = rep.REPORTS[name]
    path = f"{output_root(spark)}/reports/{name}"
    write_report(report, key, count, path)
    return read_report(spark, path, key, count).drop("position")


def page_views_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful views per tracked page, written to folder ``pv``."""
    return _report_job(spark, "pv", rep.page_views(_records(spark, tables_dir), _pages(spark, tables_dir)))


def cumulative_unique_ips_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct addresses over tracked pages in key order, written to folder ``ip``."""
    recs = _records(spark, tables_dir)
    return _report_job(spark, "ip", rep.cumulative_unique_ips(recs, _pages(spark, tables_dir)))


def unique_ips_per_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses per tracked page, written to folder ``ip_per_page``."""
    recs = _records(spark, tables_dir)
    return _report_job(spark, "ip_per_page", rep.unique_ips(recs, _pages(spark, tables_dir)))


def hourly_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per calendar hour, written to folder ``time``."""
    return _report_job(spark, "time", rep.hourly_requests(_records(spark, tables_dir)))


def referer_domains_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per referrer domain, written to folder ``source``."""
    return _report_job(spark, "source", rep.referer_domains(_records(spark, tables_dir)))


def user_agents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per first user-agent token, written to folder ``browser``."""
    return _report_job(spark, "browser", rep.user_agents(_records(spark, tables_dir)))


def user_agents_two_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per two-token user-agent key."""
    return rep.user_agents_two_token(_log(spark, tables_dir))


def all_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six reports from one parse, written under ``<output>/all_reports``; returns the files' rows."""
    root = f"{output_root(spark)}/all_reports"
    run_reports(_log(spark, tables_dir), _pages(spark, tables_dir), root)
    return read_reports(spark, root)


def text_log_reports_run(spark: SparkSession, log_folder: str, pages: DataFrame) -> DataFrame:
    """All six reports of a folder of text log files, written under ``<output>/text_log_reports``."""
    root = f"{output_root(spark)}/text_log_reports"
    run_text_reports(spark, log_folder, pages, root)
    return read_reports(spark, root)


def _storable_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fresh values of the reports that the report store keeps."""
    values = rep.all_reports(_records(spark, tables_dir), _pages(spark, tables_dir))
    return values.where(F.col("report") != "ip_per_page").select("report", "report_key", "value")


def stored_reports_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored report values against those the log gives now."""
    return store.audit(tables.read_report_store(spark, tables_dir), _storable_reports(spark, tables_dir))


def report_store_versions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the fresh reports as a new version of the report store; returns the values of all versions.

    Versions after those of the stored table are kept in folder ``path``, by default a new one.
    """
    path = path or fresh_folder(spark, "report-versions")
    versioned = store.VersionedStore(tables.read_report_store(spark, tables_dir), path)
    versioned.publish(_storable_reports(spark, tables_dir))
    return versioned.versions()


# Loading and data quality -------------------------------------------------------


def access_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed record table (returned) and quarantine table, under ``<output>/ingest``."""
    root = f"{output_root(spark)}/ingest"
    ingest.ingest_access_log(_log(spark, tables_dir), f"{root}/records", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/records").select(*ingest.INGEST_COLUMNS)


def anonymized_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the log to keep or share, under ``<output>/anonymized_access_log``: no users, whole addresses or queries."""
    path = f"{output_root(spark)}/anonymized_access_log"
    ingest.anonymized(_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected distinct lines with the reason they were rejected."""
    return quality.quarantine(_log(spark, tables_dir))


def bad_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and dubious lines per file and reason."""
    return quality.bad_line_summary(_log(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once, per file."""
    return quality.duplicate_deliveries(_log(spark, tables_dir))


def file_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines per file against the manifest of announced files."""
    return quality.file_completeness_check(_log(spark, tables_dir), tables.read_log_files(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines written before the start hour of the file they were filed in."""
    return quality.late_lines(_records(spark, tables_dir))


def redelivery_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ranges that each server must send again."""
    return quality.redelivery_requests(_log(spark, tables_dir), tables.read_log_files(spark, tables_dir))


def merged_site_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All servers' accepted lines in true time order, also written as text files to folder ``site_log/lines``."""
    path = f"{output_root(spark)}/site_log"
    return site_log.merge_site_log(_log(spark, tables_dir), path, fresh_folder(spark, "site-log"))


def report_store_upsert(
    spark: SparkSession,
    tables_dir: str,
    run_id: int | None = None,
    written_at: dt.datetime | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Merge a new hourly report run into the report store; current value per key.

    ``run_id`` defaults to one above the store's highest run id and
    ``written_at`` to now. The merged store is written to
    ``<output>/report_store``. With ``store_path``, the run is added to the
    store at that path instead, so that each run builds on the one before.
    """
    ensure_checkpoint_dir(spark)
    stored = spark.read.parquet(store_path) if store_path else tables.read_report_store(spark, tables_dir)
    if run_id is None:
        run_id = (stored.agg(F.max("run_id")).first()[0] or 0) + 1
    if written_at is None:
        written_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    hourly = rep.hourly_requests(_records(spark, tables_dir)).select(
        F.lit("time").alias("report"), F.col("hour_key").alias("report_key"), F.col("requests").alias("value")
    )
    # Stored before writing, as the path may be the one that is read.
    merged = store.upsert_run(stored, hourly, run_id, written_at).checkpoint()
    path = store_path or f"{output_root(spark)}/report_store"
    merged.write.mode("overwrite").parquet(path)
    return store.current_values(spark.read.parquet(path))


# Traffic over time ----------------------------------------------------------------


def utc_hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour, applying each line's own offset."""
    return traffic.utc_hourly_requests(_records(spark, tables_dir))


def crawler_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's requests from its busiest address."""
    return traffic.crawler_share_daily(_records(spark, tables_dir))


def minute_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and server errors per minute."""
    return traffic.minute_requests(_records(spark, tables_dir))


def sliding_hour_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests in one-hour windows sliding every five minutes."""
    return traffic.sliding_hour_requests(_records(spark, tables_dir))


def peak_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hour of each day."""
    return traffic.peak_hour_per_day(_records(spark, tables_dir))


def status_class_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour and status class."""
    return traffic.status_class_hourly(_records(spark, tables_dir))


def error_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failing requests per hour."""
    return traffic.error_rate_hourly(_records(spark, tables_dir))


def bytes_served_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent per hour."""
    return traffic.bytes_served_hourly(_records(spark, tables_dir))


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, addresses and bytes by day, server and status class, with every subtotal."""
    return traffic.traffic_cube(_records(spark, tables_dir))


def unique_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct addresses per day."""
    return traffic.unique_ips_daily(_records(spark, tables_dir))


def unique_ips_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct addresses per hour."""
    return traffic.unique_ips_hourly(_records(spark, tables_dir))


def new_vs_returning_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning addresses per day."""
    return traffic.new_vs_returning_ips_daily(_records(spark, tables_dir))


def cumulative_unique_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses seen up to each day."""
    return traffic.cumulative_unique_ips_daily(_records(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average traffic by weekday and hour of day."""
    return traffic.hour_of_day_profile(_records(spark, tables_dir))


def traffic_anomaly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours far from the usual level for their hour of day."""
    return traffic.traffic_anomaly_hours(_records(spark, tables_dir))


def hourly_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast requests per hour for the day after the log ends."""
    return models.hourly_traffic_forecast(_records(spark, tables_dir))


# Pages, referrers, agents ---------------------------------------------------------


def daily_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct addresses per tracked page per day."""
    return pages.daily_page_views(_records(spark, tables_dir), _pages(spark, tables_dir))


def path_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct addresses and bytes for every requested path."""
    return pages.path_views(_records(spark, tables_dir))


def top_paths_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed paths of each day."""
    return pages.top_paths_daily(_records(spark, tables_dir))


def top_referer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty referrer domains sending most requests, direct visits excluded."""
    return pages.top_referer_domains(_records(spark, tables_dir))


def bytes_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact response-size statistics per tracked page."""
    return pages.bytes_per_page(_records(spark, tables_dir), _pages(spark, tables_dir))


def not_found_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths answered with 404."""
    return pages.not_found_paths(_records(spark, tables_dir))


def status_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status code counts per tracked page."""
    return pages.status_by_page(_records(spark, tables_dir), _pages(spark, tables_dir))


def referer_domain_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per referrer domain per day."""
    return pages.referer_domain_daily(_records(spark, tables_dir))


def user_agents_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct addresses per agent token per day."""
    return pages.user_agents_daily(_records(spark, tables_dir))


def referrer_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search terms that brought visitors, per day."""
    return pages.referrer_search_terms(_records(spark, tables_dir), SITE_HOST)


def status_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status classes per agent token."""
    return pages.status_by_agent(_records(spark, tables_dir))


def browser_families_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per browser, told from the complete agent, written to folder ``browser_family``."""
    path = f"{output_root(spark)}/reports/browser_family"
    write_report(browsers.browser_families(_records(spark, tables_dir, ("value",))), "browser", "requests", path)
    return read_report(spark, path, "browser", "requests").drop("position")


def reader_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per tracked page from human readers, apart from those of robots."""
    return browsers.reader_page_views(_records(spark, tables_dir, ("value",)), _pages(spark, tables_dir))


# Client addresses ---------------------------------------------------------------------


def ip_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity profile per client address."""
    return clients.ip_activity_profile(_records(spark, tables_dir))


def top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest client addresses."""
    return clients.top_ips(_records(spark, tables_dir))


def high_rate_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses above 30 requests in some minute."""
    return clients.high_rate_ips(_records(spark, tables_dir))


def ip_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses clustered by behaviour."""
    return models.ip_behavior_clusters(_records(spark, tables_dir))


def visitor_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the addresses first seen on a day come back so many days later."""
    return clients.visitor_retention_daily(_records(spark, tables_dir))


# Visits -------------------------------------------------------------------------------


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits separated by more than thirty minutes of silence."""
    return visits.sessions(_records(spark, tables_dir))


def session_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visit statistics."""
    return visits.session_daily_summary(_records(spark, tables_dir))


def entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each page starts a visit."""
    return visits.entry_pages(_records(spark, tables_dir))


def exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each page ends a visit."""
    return visits.exit_pages(_records(spark, tables_dir))


def bounce_rate_by_entry_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of single-page visits per entry page."""
    return visits.bounce_rate_by_entry_page(_records(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves from page to page within visits."""
    return visits.page_transitions(_records(spark, tables_dir))


def next_page_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each next page, or of leaving, given the current page."""
    return visits.next_page_probabilities(_records(spark, tables_dir))


def visit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, visitors and bounces per referrer domain that a visit came from."""
    return visits.visit_sources(_records(spark, tables_dir))


def subscriptions_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the visits reading each tracked page that subscribe afterwards."""
    return visits.subscriptions_by_page(_records(spark, tables_dir), _pages(spark, tables_dir))


def concurrent_visits_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most visits open at the same moment in each hour."""
    return visits.concurrent_visits_hourly(_records(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page the five pages most often read in the same visit."""
    return related.related_pages(_records(spark, tables_dir))


# Approximate summaries, sampling, graph ------------------------------------------------


def approx_unique_ips_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses per tracked page."""
    return approx.approx_unique_ips_per_page(_records(spark, tables_dir), _pages(spark, tables_dir))


def approx_unique_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses per day and overall."""
    return approx.approx_unique_ips_daily(_records(spark, tables_dir))


def approx_bytes_quantiles_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate response-size percentiles per tracked page."""
    return approx.approx_bytes_quantiles_per_page(_records(spark, tables_dir), _pages(spark, tables_dir))


def approx_top_referer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter referrer domains."""
    return approx.approx_top_referer_domains(_records(spark, tables_dir))


def sampled_lines_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 100 uniformly sampled records per hour."""
    return approx.sampled_lines_per_hour(_records(spark, tables_dir))


def page_rank_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of site paths over internal referrals."""
    edges = graph.referral_edges(_records(spark, tables_dir), SITE_HOST)
    return graph.page_rank(edges)


# Report files and DataFrame-only KPIs -------------------------------------------------


def report_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the agent report, whose keys carry quotes, and read the file back with line positions."""
    path = f"{output_root(spark)}/report_files/browser"
    write_report(rep.user_agents(_records(spark, tables_dir)), "http_user_agent", "requests", path)
    return read_report(spark, path)


def report_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the page-view report and then the agent report to one folder; only the second remains."""
    path = f"{output_root(spark)}/report_files/replaced"
    recs = _records(spark, tables_dir)
    write_report(rep.page_views(recs, _pages(spark, tables_dir)), "request", "views", path)
    write_report(rep.user_agents(recs), "http_user_agent", "requests", path)
    return read_report(spark, path)


def report_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report file read back with each line's position, showing the key order of the file."""
    path = f"{output_root(spark)}/report_files/time"
    write_report(rep.hourly_requests(_records(spark, tables_dir)), "hour_key", "requests", path)
    return read_report(spark, path)


def enrich_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with their browser key, the first user-agent token (quotes kept)."""
    return _records(spark, tables_dir).select("source_file", "line_no", "http_user_agent")


def kpi_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful views per tracked page, as a DataFrame."""
    return rep.page_views(_records(spark, tables_dir), _pages(spark, tables_dir))


def kpi_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses per tracked page, as a DataFrame."""
    return rep.unique_ips(_records(spark, tables_dir), _pages(spark, tables_dir))


def kpi_cumulative_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct addresses over tracked pages in key order, as a DataFrame."""
    return rep.cumulative_unique_ips(_records(spark, tables_dir), _pages(spark, tables_dir))


def kpi_hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per calendar hour, as a DataFrame."""
    return rep.hourly_requests(_records(spark, tables_dir))


def kpi_referer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per referrer domain, as a DataFrame."""
    return rep.referer_domains(_records(spark, tables_dir))


def kpi_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per first user-agent token, as a DataFrame."""
    return rep.user_agents(_records(spark, tables_dir))
