"""Merged site log, missing lines, browsers and visit peaks on small logs made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import log_frame, pages_frame
from weblens.functions import logformat as lf
from weblens.operators import browsers, quality, sessions, traffic
from weblens.operators import records as rec
from weblens.plans.site_log import merge_site_log


def line(addr="192.0.2.1", time="07/Apr/2021:06:00:00", offset="+0000", path="/brewing", status=200, agent="Mozilla/5.0 (X11)"):
    return f'{addr} - - [{time} {offset}] "GET {path} HTTP/1.1" {status} 10 "-" "{agent}"'


@pytest.mark.parametrize(
    ("agent", "name"),
    [
        ("Mozilla/5.0 Chrome/99.0 Safari/537.36 Edg/99.0", "Edge"),
        ("Mozilla/5.0 Chrome/99.0 Safari/537.36 OPR/80", "Opera"),
        ("Mozilla/5.0 Chrome/99.0 Safari/537.36", "Chrome"),
        ("Mozilla/5.0 (compatible; SomeBOT/2.1) Chrome/99", "bot"),
        ("Mozilla/4.0 (compatible; MSIE 8.0)", "Internet Explorer"),
        ("-", "none"),
        ("", "none"),
        ("curl/8", "other"),
    ],
)
def test_browser_is_told_from_the_whole_agent(spark, agent, name):
    frame = spark.createDataFrame([(line(agent=agent) + "  ",)], "value string")
    assert frame.select(browsers.browser(lf.whole_agent(F.col("value")))).first()[0] == name


def test_silent_addresses_are_robots(spark):
    lines = [line("192.0.2.1", path="/brewing")] * 10 + [line("192.0.2.2", path="/brewing")] * 10
    lines += [line("192.0.2.2", path="/style.css?v=1", status=404), line("192.0.2.3", path="/brewing")]
    recs = rec.records(log_frame(spark, lines), keep=("value",))
    assert [tuple(r) for r in browsers.reader_page_views(recs, pages_frame(spark)).collect()] == [("/brewing", 11, 2, 10)]


def test_missing_lines_equal_a_count_of_every_number(spark, monkeypatch):
    # Small blocks, so that runs cross them.
    monkeypatch.setattr(quality, "RUN_BLOCK", 7)
    pick = random.Random(5)
    received = {f"f{i}": {pick.randint(1, 40) for _ in range(pick.randint(1, 60))} for i in range(12)}
    declared = {f"f{i}": pick.choice([None, 0, 3, 20, 45]) for i in range(2, 15)}
    log = spark.createDataFrame([(f, n) for f, ns in received.items() for n in [*ns, *ns]], "source_file string, line_no bigint")
    manifest = spark.createDataFrame(
        [(i, f, None, n) for i, (f, n) in enumerate(declared.items())],
        "file_id bigint, source_file string, rotated_at timestamp, declared_lines bigint",
    )
    missing = {
        (f, n)
        for f in received.keys() | declared.keys()
        for n in range(1, max([*received.get(f, ()), declared.get(f) or 0]) + 1)
        if n not in received.get(f, ())
    }
    runs = [tuple(r) for r in quality.redelivery_requests(log, manifest).collect()]
    assert sorted((f, n) for f, a, b, _ in runs for n in range(a, b + 1)) == sorted(missing)
    assert all(size == b - a + 1 for _, a, b, size in runs)
    assert not {(f, b + 1) for f, _, b, _ in runs} & {(f, a) for f, a, _, _ in runs}


def test_merged_log_files_hold_the_lines_in_time_order(spark, tmp_path):
    texts = [
        line(time="07/Apr/2021:08:00:05", offset="+0800"),
        line(time="07/Apr/2021:00:00:04"),
        "cut off",
        line(time="31/Apr/2021:00:00:04"),
        line(time="06/Apr/2021:23:59:59", path="/é"),
    ]
    log = log_frame(spark, texts)
    for run in ("first", "second"):
        index = merge_site_log(log.union(log), str(tmp_path / "out"), str(tmp_path / run))
        assert [r.value for r in index.orderBy("position").collect()] == [texts[4], texts[1], texts[0]]
        files = sorted(Path(tmp_path / "out" / "lines").glob("part-*"))
        assert b"".join(f.read_bytes() for f in files).decode() == "".join(texts[i] + "\n" for i in (4, 1, 0))
        assert {r.line_no for r in spark.read.parquet(str(tmp_path / "out" / "left_out")).collect()} == {3, 4}


def test_visits_are_counted_in_every_hour_they_touch(spark):
    times = ["07/Apr/2021:06:50:00", "07/Apr/2021:07:10:00", "07/Apr/2021:07:59:59"]
    lines = [line("192.0.2.1", t) for t in times[:2]] + [line("192.0.2.2", times[1]), line("192.0.2.3", times[2])]
    rows = sessions.concurrent_visits_hourly(rec.records(log_frame(spark, lines))).orderBy("hour_key").collect()
    assert [(r.hour_key, r.visits, r.peak_visits, str(r.peak_time)) for r in rows] == [
        ("2021040706", 1, 1, "2021-04-07 06:50:00"),
        ("2021040707", 3, 2, "2021-04-07 07:10:00"),
    ]


def test_empty_log_gives_empty_views(spark, tmp_path):
    log = log_frame(spark, [])
    recs = rec.records(log, keep=("value",))
    pages = pages_frame(spark)
    views = [
        traffic.traffic_cube(recs),
        browsers.browser_families(recs),
        browsers.reader_page_views(recs, pages),
        sessions.subscriptions_by_page(recs, pages),
        sessions.concurrent_visits_hourly(recs),
        merge_site_log(log, str(tmp_path / "out"), str(tmp_path / "scratch")),
    ]
    assert [view.count() for view in views] == [0] * len(views)
