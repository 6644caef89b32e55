"""Laws that tie the reports together, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weblens.operators import records as rec
from weblens.operators import reports as rep
from weblens.operators import traffic
from weblens.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return tables.read_access_log(spark, sf001), tables.read_tracked_pages(spark, sf001)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_page_report_laws(inputs):
    log, pages = inputs
    recs = rec.records(log)
    views = as_dict(rep.page_views(recs, pages))
    unique = as_dict(rep.unique_ips(recs, pages))
    running = as_dict(rep.cumulative_unique_ips(recs, pages))
    assert set(views) == set(unique) == set(running)
    for page in views:
        assert unique[page] <= views[page] and unique[page] <= running[page]
    ordered = [running[p] for p in sorted(running, key=lambda s: s.encode("utf-8"))]
    assert ordered == sorted(ordered)
    everyone = rec.page_visits(recs, pages).select("remote_addr").distinct().count()
    assert ordered[-1] == everyone


def test_count_report_totals_agree(inputs):
    log, _ = inputs
    recs = rec.records(log)
    accepted = recs.count()
    assert sum(as_dict(rep.referer_domains(recs)).values()) == accepted
    assert sum(as_dict(rep.user_agents(recs)).values()) == accepted
    dated = traffic.dated(recs).count()
    assert sum(as_dict(rep.hourly_requests(recs)).values()) == dated <= accepted
    daily = traffic.unique_ips_daily(recs).agg(F.sum("requests")).first()[0]
    assert daily == dated


def test_repartitioning_the_input_changes_nothing(inputs):
    log, pages = inputs
    base = sorted(tuple(r) for r in rep.all_reports(rec.records(log), pages).collect())
    for shuffled in (log.repartition(7), log.repartition(3, "value"), log.orderBy(F.rand(5))):
        again = sorted(tuple(r) for r in rep.all_reports(rec.records(shuffled), pages).collect())
        assert again == base
