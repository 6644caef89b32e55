"""Plan shape: one split per line, no Python in the hot path, one scan for all six reports."""

from __future__ import annotations

import pytest

from weblens.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # Data cached by other tests would replace parts of these plans.
    spark.catalog.clearCache()


BATCH_JOBS = [
    "log_parse",
    "page_views_report",
    "hourly_requests_report",
    "user_agents_two_token",
    "bad_line_summary",
    "sessions",
    "page_transitions",
    "sampled_lines_per_hour",
    "utc_hourly_requests",
    "approx_unique_ips_daily",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_and_one_split(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name in ("log_parse", "user_agents_two_token", "utc_hourly_requests"):
        assert plan.count("split(rtrim(") == 1, plan


def test_all_reports_scan_the_log_once(spark, sf001):
    from weblens.operators import records as rec
    from weblens.operators import reports as rep
    from weblens.sources import tables

    log = tables.read_access_log(spark, sf001)
    df = rep.all_reports(rec.records(log), tables.read_tracked_pages(spark, sf001))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The combined aggregate is checkpointed once; every report reads it.
    assert plan.count("split(rtrim(") <= 1
    physical = plan_text(df)
    assert physical.count("split(rtrim(") <= 1


def test_dedup_combines_copies_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.log_parse(spark, sf001))
    assert "partial_min" in plan
