"""Ingest once, query many: the stored record table feeds the operators like the raw log."""

from __future__ import annotations

from weblens.operators import records as rec
from weblens.operators import reports as rep
from weblens.operators import sessions, traffic
from weblens.plans import ingest
from weblens.sources import tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_record_table_gives_the_same_results(spark, sf001, tmp_path):
    log = tables.read_access_log(spark, sf001)
    pages = tables.read_tracked_pages(spark, sf001)
    path = str(tmp_path / "records")
    ingest.ingest_access_log(log, path, str(tmp_path / "quarantine"), partition_by_day=True)
    stored = rec.from_record_table(spark.read.parquet(path))
    raw = rec.records(log)
    assert rows(rep.all_reports(stored, pages)) == rows(rep.all_reports(raw, pages))
    assert rows(traffic.utc_hourly_requests(stored)) == rows(traffic.utc_hourly_requests(raw))
    assert rows(sessions.page_transitions(stored)) == rows(sessions.page_transitions(raw))


def test_day_partitions_prune_the_scan(spark, sf001, tmp_path):
    log = tables.read_access_log(spark, sf001)
    path = str(tmp_path / "records")
    ingest.ingest_access_log(log, path, str(tmp_path / "quarantine"), partition_by_day=True)
    one_day = spark.read.parquet(path).where("day = date'2024-05-03'")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert one_day.count() == traffic.dated(rec.records(log)).where("day = date'2024-05-03'").count()
