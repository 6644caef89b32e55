"""Visits and data-quality checks on small hand-built logs (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from weblens.operators import quality, sessions
from weblens.operators import records as rec


def line(addr, when, path, status=200, agent="x"):
    return f'{addr} - - [{when} +0000] "GET {path} HTTP/1.1" {status} 10 "-" "{agent}"'


def log_rows(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string, received_at timestamp")


def test_session_gaps_and_page_moves(spark):
    lines = [
        line("1.1.1.1", "01/May/2024:10:00:00", "/a"),
        line("1.1.1.1", "01/May/2024:10:00:00", "/style.css"),
        line("1.1.1.1", "01/May/2024:10:00:00", "/b"),
        line("1.1.1.1", "01/May/2024:10:30:00", "/c?x=1"),  # exactly 1800 s later: same visit
        line("1.1.1.1", "01/May/2024:11:00:01", "/a"),  # 1801 s later: new visit
        line("1.1.1.1", "01/May/2024:11:00:05", "/gone", status=404),
        line("2.2.2.2", "01/May/2024:10:00:00", "/img/x.png"),
    ]
    log = log_rows(spark, [("s/access.log-2024050110", i + 1, v, None) for i, v in enumerate(lines)])
    recs = rec.records(log)
    got = sorted(
        (r.remote_addr, r.session_start, r.requests, r.pages, r.duration_seconds)
        for r in sessions.sessions(recs).collect()
    )
    t = dt.datetime
    assert got == [
        ("1.1.1.1", t(2024, 5, 1, 10, 0, 0), 4, 3, 1800),
        ("1.1.1.1", t(2024, 5, 1, 11, 0, 1), 2, 1, 4),
        ("2.2.2.2", t(2024, 5, 1, 10, 0, 0), 1, 0, 0),
    ]
    moves = {(r.from_path, r.to_path): r.transitions for r in sessions.page_transitions(recs).collect()}
    assert moves == {("/a", "/b"): 1, ("/b", "/c?x=1"): 1}
    entries = {r.request: r.entries for r in sessions.entry_pages(recs).collect()}
    assert entries == {"/a": 2}
    exits = {r.request: r.exits for r in sessions.exit_pages(recs).collect()}
    assert exits == {"/c?x=1": 1, "/a": 1}
    probs = {(r.from_path, r.to_path): r.probability for r in sessions.next_page_probabilities(recs).collect()}
    assert probs[("/a", "/b")] == 0.5 and probs[("/a", "(exit)")] == 0.5 and probs[("/c?x=1", "(exit)")] == 1.0
    bounce = {r.request: (r.sessions, r.bounces) for r in sessions.bounce_rate_by_entry_page(recs).collect()}
    assert bounce == {"/a": (2, 1)}


def test_duplicate_deliveries_counts(spark):
    t1, t2 = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1, 12)
    rows = [
        ("f", 1, "x", t1), ("f", 1, "x", t1), ("f", 1, "x", t2),  # two extra rows, one exact copy
        ("f", 2, "y", None), ("f", 2, "y", None),  # NULL arrival equals NULL
        ("f", 3, "z", t1), ("f", 3, "z2", t1),  # conflicting texts
        ("f", 4, "w", t1),
        ("g", 1, "v", t1),
    ]
    got = [tuple(r) for r in quality.duplicate_deliveries(log_rows(spark, rows)).collect()]
    assert got == [("f", 3, 4, 2, 1)]


def test_file_completeness_statuses(spark):
    t = dt.datetime
    log = log_rows(spark, [("a", 1, "x", None), ("a", 2, "x", None), ("a", 2, "x", None), ("b", 1, "x", None),
                           ("c", 1, "x", None), ("d", 5, "x", None)])
    manifest = spark.createDataFrame(
        [
            (1, "a", "s", "+0000", t(2024, 5, 1), 2, 10),
            (2, "b", "s", "+0000", t(2024, 5, 1), 3, 10),
            (3, "b", "s", "+0000", None, 1, 10),
            (4, "c", "s", "+0000", t(2024, 5, 1), None, 10),
            (5, "e", "s", "+0000", t(2024, 5, 1), 4, 10),
        ],
        "file_id bigint, source_file string, server string, utc_offset string, rotated_at timestamp, "
        "declared_lines bigint, declared_bytes bigint",
    )
    got = {r.source_file: (r.declared_lines, r.received, r.max_line_no, r.announcements, r.status)
           for r in quality.file_completeness_check(log, manifest).collect()}
    assert got == {
        "a": (2, 2, 2, 1, "complete"),
        "b": (3, 1, 1, 2, "short"),
        "c": (None, 1, 1, 1, "unknown"),
        "d": (None, 1, 5, 0, "unannounced"),
        "e": (4, 0, None, 1, "missing"),
    }


def test_late_lines_and_bad_line_reasons(spark):
    lines = [
        line("1.1.1.1", "01/May/2024:09:59:00", "/a"),  # one minute before the file's hour
        line("1.1.1.1", "01/May/2024:10:00:00", "/a"),
        line("1.1.1.1", "31/Apr/2024:10:00:00", "/a"),  # impossible date
        "short line",
    ]
    log = log_rows(spark, [("s/access.log-2024050110", i + 1, v, None) for i, v in enumerate(lines)])
    late = [(r.line_no, r.lateness_seconds) for r in quality.late_lines(rec.records(log)).collect()]
    assert late == [(1, 60)]
    reasons = {(r.reason, r.lines, r.first_line_no) for r in quality.bad_line_summary(log).collect()}
    assert reasons == {("bad_time", 1, 3), ("too_few_tokens", 1, 4)}
