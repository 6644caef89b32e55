"""Parsing, derived columns and the six reports on hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import log_frame, pages_frame
from tests.fixtures import BAD, EDGE, SAMPLE
from weblens.operators import records as rec
from weblens.operators import reports as rep


def as_dict(df, key):
    return {r[0]: r[1] for r in df.select(key, df.columns[1]).collect()}


def test_sample_line_fields(spark):
    recs = rec.with_referer_domain(rec.with_hour_key(rec.records(log_frame(spark, [SAMPLE]))))
    r = recs.collect()[0]
    assert r.remote_addr == "198.51.100.23"
    assert r.remote_user == "-"
    assert r.time_local == "07/Apr/2021:15:22:08"
    assert r.request == "/menu/spring.html"
    assert r.status == 200
    assert r.body_bytes_sent == 4821
    assert r.http_referer == '"https://shop.example/offers?week=14"'
    assert r.http_user_agent == '"Mozilla/5.0'
    assert r.is_valid is True
    assert r.event_time == dt.datetime(2021, 4, 7, 15, 22, 8)
    assert r.hour_key == "2021040715"
    assert r.referer_domain == "shop.example"


def test_sample_line_two_token_agent(spark):
    two = rep.user_agents_two_token(log_frame(spark, [SAMPLE])).collect()
    assert [(r.agent2, r.requests) for r in two] == [('"Mozilla/5.0 (X11;', 1)]


def test_edge_case_reports(spark):
    recs = rec.records(log_frame(spark, EDGE))
    pages = pages_frame(spark)
    assert as_dict(rep.page_views(recs, pages), "request") == {"/brewing": 3, "/green-tea/": 1, "/teapots/care/": 1}
    assert as_dict(rep.unique_ips(recs, pages), "request") == {"/brewing": 2, "/green-tea/": 1, "/teapots/care/": 1}
    assert as_dict(rep.cumulative_unique_ips(recs, pages), "request") == {
        "/brewing": 2,
        "/green-tea/": 2,
        "/teapots/care/": 3,
    }
    assert as_dict(rep.hourly_requests(recs), "hour_key") == {"2021040706": 2, "2021040707": 3, "2021040806": 3}
    assert as_dict(rep.referer_domains(recs), "referer_domain") == {
        '"-"': 1,
        "/local/page": 1,
        "HTTP:": 1,
        "a.example": 2,
        "a.example:8443": 1,
        "android-app:": 1,
        "b.example?q=1": 1,
    }
    assert as_dict(rep.user_agents(recs), "http_user_agent") == {
        '"-"': 1,
        '"Mozilla/4.0': 1,
        '"Mozilla/5.0': 2,
        '"curl/7.29.0"': 4,
    }


def test_all_reports_in_one_pass_match_the_single_reports(spark):
    recs = rec.records(log_frame(spark, EDGE + [SAMPLE]))
    pages = pages_frame(spark)
    combined = {(r.report, r.report_key): r.value for r in rep.all_reports(recs, pages).collect()}
    singles = {
        "pv": rep.page_views(recs, pages),
        "ip_per_page": rep.unique_ips(recs, pages),
        "ip": rep.cumulative_unique_ips(recs, pages),
        "time": rep.hourly_requests(recs),
        "source": rep.referer_domains(recs),
        "browser": rep.user_agents(recs),
    }
    expected = {(name, r[0]): r[1] for name, df in singles.items() for r in df.collect()}
    assert combined == expected


def test_rejected_lines_keep_null_fields(spark):
    parsed = rec.parse_log(rec.distinct_lines(log_frame(spark, EDGE))).orderBy("line_no").collect()
    assert len(parsed) == 12
    for r in parsed[8:]:  # E09 (11 tokens after trailing spaces go), E10, E11, E12
        assert r.remote_addr is None and r.status is None and r.is_valid is False
    assert parsed[2].remote_user == "id7"
    assert parsed[1].body_bytes_sent is None and parsed[1].is_valid is True
    assert parsed[3].is_valid is False and parsed[3].status == 400


def test_bad_lines_skip_mode(spark):
    parsed = rec.parse_lines(rec.distinct_lines(log_frame(spark, BAD))).orderBy("line_no").collect()
    assert [r.reject_reason for r in parsed] == ["bad_status", "empty_time", None, None]
    timed = rec.with_hour_key(rec.records(log_frame(spark, BAD))).orderBy("line_no").collect()
    assert [r.hour_key for r in timed] == [None, None]
    assert rep.hourly_requests(rec.records(log_frame(spark, BAD))).count() == 0
    assert rep.user_agents(rec.records(log_frame(spark, BAD))).collect()[0].requests == 2


def test_bad_lines_fail_mode_names_the_line(spark):
    lines = rec.distinct_lines(log_frame(spark, BAD))
    with pytest.raises(PySparkException, match="unparseable log line edge-t1/access.log-2021040706:1"):
        rec.parse_log(lines, on_error="fail").where(F.col("line_no") == 1).collect()
    # Short lines never fail.
    assert rec.parse_log(rec.distinct_lines(log_frame(spark, EDGE)), on_error="fail").count() == 12


def test_event_time_is_strict(spark):
    times = [
        "07/Apr/2021:06:49:57",
        "31/Apr/2024:10:00:00",
        "2024-05-03T10:00:00+00:00",
        "3/May/2024:10:00:00",
        "03/may/2024:10:00:00",
        "03/May/2024:24:00:00",
        "03/May/2024:10:00:60",
        "29/Feb/2024:23:59:59",
        "29/Feb/2023:23:59:59",
    ]
    df = spark.createDataFrame([(t,) for t in times], "time_local string")
    got = [r.event_time for r in rec.with_event_time(df).collect()]
    assert got == [
        dt.datetime(2021, 4, 7, 6, 49, 57),
        None,
        None,
        None,
        None,
        None,
        None,
        dt.datetime(2024, 2, 29, 23, 59, 59),
        None,
    ]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "UTC"])
def test_hour_key_ignores_session_time_zone(spark, zone):
    # 02:30 on 10 March 2013 does not exist in New York; the written hour must survive.
    line = '10.0.0.1 - - [10/Mar/2013:02:30:00 -0500] "GET / HTTP/1.1" 200 1 "-" "x"'
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rep.hourly_requests(rec.records(log_frame(spark, [line]))).collect()[0].hour_key == "2013031002"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_repeated_deliveries_keep_the_first_copy(spark):
    rows = [
        ("f", 1, "b line", dt.datetime(2024, 5, 1, 10)),
        ("f", 1, "a line", dt.datetime(2024, 5, 1, 10)),
        ("f", 1, "0 line", dt.datetime(2024, 5, 1, 11)),
        ("f", 1, "z line", None),
        ("f", 2, "late", None),
        ("f", 2, "early", None),
    ]
    log = spark.createDataFrame(rows, "source_file string, line_no bigint, value string, received_at timestamp")
    got = {r.line_no: r.value for r in rec.distinct_lines(log).collect()}
    assert got == {1: "a line", 2: "early"}


def test_large_page_lists_use_a_join(spark, monkeypatch):
    recs = rec.records(log_frame(spark, EDGE))
    pages = pages_frame(spark)
    expected = as_dict(rep.page_views(recs, pages), "request")
    monkeypatch.setattr(rec, "MAX_INLINE_PAGES", 3)
    monkeypatch.setattr(rec.tracked_paths, "__defaults__", (3,))
    assert rec.tracked_paths(pages) is None
    assert as_dict(rep.page_views(recs, pages), "request") == expected
    combined = {(r.report, r.report_key): r.value for r in rep.all_reports(recs, pages).collect()}
    assert combined[("ip", "/teapots/care/")] == 3
