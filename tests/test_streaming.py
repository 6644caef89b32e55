"""Streaming jobs: deliveries with repeats across batches, a stop and a restart, then the final state."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import pages_frame
from tests.fixtures import BAD, EDGE, SAMPLE
from weblens.operators import quality, sessions
from weblens.operators import records as rec
from weblens.operators import reports as rep
from weblens.plans import ingest, store
from weblens.streaming import ingest as singest
from weblens.streaming import reports as sreports
from weblens.streaming import sinks, visits
from weblens.streaming.lines import ChosenLines
from weblens.streaming.sources import LOG_SCHEMA, read_log_stream

LINES = EDGE + [SAMPLE] + BAD
AVAILABLE_NOW = {"availableNow": True}


def deliveries(spark):
    """Rows in four deliveries, made up so that every way of replacing a copy occurs.

    Lines 1-4 arrive again later, and one line twice in the first delivery. In the third,
    copies with other texts have the same arrival time as those counted before and win or
    lose by their text; the fourth brings copies with an earlier arrival time.
    """
    t0 = dt.datetime(2024, 5, 1, 10)
    rows = [("t/access.log-2021040706", i + 1, v, t0 + dt.timedelta(minutes=i)) for i, v in enumerate(LINES)]
    unstamped = [("t/access.log", 1, EDGE[1], None), ("t/access.log", 2, "cut off", None)]
    first, second = rows[:8], rows[8:]
    third = [(f, n, v, t + dt.timedelta(hours=1)) for f, n, v, t in rows[:4]]
    third += [(f, n, "!" + v.replace("/brewing", "/green-tea/"), t) for f, n, v, t in rows[4:9]]
    third += [(f, n, "~" + v, t) for f, n, v, t in rows[9:11]]
    early = dt.timedelta(minutes=30)
    fourth = [(*rows[0][:2], "too short", t0 - early), (*rows[10][:2], EDGE[0], t0 - early)]
    fourth += [("t/access.log", 1, EDGE[4], t0), ("t/access.log", 2, EDGE[3], t0)]
    return [first + [first[0]] + unstamped, second, third, fourth]


def run_stream(spark, tmp_path, start):
    """Two micro-batches in one run of the query, then one in each of two more."""
    landing, batches = str(tmp_path / "landing"), deliveries(spark)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for part in ([0, 1], [2], [3]):
        for b in part:
            spark.createDataFrame(batches[b], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = start(read_log_stream(spark, landing, max_files_per_trigger=1), out, checkpoint, AVAILABLE_NOW)
        query.awaitTermination()
        query.stop()
    return out


def batch_log(spark):
    return spark.createDataFrame([r for b in deliveries(spark) for r in b], LOG_SCHEMA)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_streaming_reports_equal_batch_reports(spark, tmp_path):
    recs, pages = rec.records(batch_log(spark)), pages_frame(spark)
    cases = [
        (sreports.hourly_requests(), rep.hourly_requests(recs)),
        (sreports.page_views(pages), rep.page_views(recs, pages)),
        (sreports.unique_ips_per_page(pages), rep.unique_ips(recs, pages)),
        (sreports.referer_domains(), rep.referer_domains(recs)),
        (sreports.user_agents(), rep.user_agents(recs)),
    ]
    for i, (report, expected) in enumerate(cases):
        out = run_stream(spark, tmp_path / f"s{i}", lambda s, *to, report=report: sreports.start_report(s, report, *to))
        assert rows_of(sreports.current(spark, report, out)) == rows_of(expected)


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    lines = ChosenLines(str(tmp_path / "lines"))
    parts = [spark.createDataFrame(rows, LOG_SCHEMA) for rows in deliveries(spark)]
    before = [rows_of(lines.changes(part, i)) for i, part in enumerate(parts)]
    assert [rows_of(lines.changes(part, i)) for i, part in enumerate(parts)] == before
    net = Counter()
    for rows in before:
        for *line, sign in rows:
            net[tuple(line)] += sign
    assert sorted((line for line, n in net.items() if n), key=repr) == rows_of(rec.distinct_lines(batch_log(spark)))
    assert set(net.values()) == {0, 1}


def test_error_alerts_are_withdrawn(spark, tmp_path):
    # One hour starts with errors only, then successes bring its rate down.
    rows = []
    for i in range(4):
        rows.append(("t/f", i + 1, f'1.1.1.{i} - - [07/Apr/2021:06:00:0{i} +0000] "GET / HTTP/1.1" 500 1 "-" "x"',
                     dt.datetime(2024, 5, 1, 10, 0, i)))
    later = [("t/f", 10 + i, f'2.2.2.{i} - - [07/Apr/2021:06:10:00 +0000] "GET / HTTP/1.1" 200 1 "-" "x"',
              dt.datetime(2024, 5, 1, 11)) for i in range(100)]
    landing, out, ck = str(tmp_path / "l"), str(tmp_path / "o"), str(tmp_path / "c")
    report = sreports.error_alerts(rate=0.05, minimum=3)
    for chunk in (rows, later):
        spark.createDataFrame(chunk, LOG_SCHEMA).write.mode("append").parquet(landing)
        sreports.start_report(read_log_stream(spark, landing), report, out, ck, AVAILABLE_NOW).awaitTermination()
        alerts = rows_of(sreports.current(spark, report, out))
        assert alerts == ([("2021040706", 4, 1.0)] if chunk is rows else [])


def test_quarantine_stream_equals_batch_quarantine(spark, tmp_path):
    out = run_stream(spark, tmp_path, sreports.start_quarantine)
    got = rows_of(sinks.standing_rows(spark, out + "/quarantine"))
    assert got == rows_of(quality.quarantine(batch_log(spark))) and len(got) > 4


def test_incremental_ingest_equals_full_load(spark, tmp_path):
    out = run_stream(spark, tmp_path, singest.start_incremental_ingest)
    full_r, full_q = str(tmp_path / "fr"), str(tmp_path / "fq")
    ingest.ingest_access_log(batch_log(spark), full_r, full_q)
    for name, full in (("records", full_r), ("quarantine", full_q)):
        assert rows_of(sinks.standing_rows(spark, f"{out}/{name}")) == rows_of(spark.read.parquet(full))
    # Loading again leaves the tables unchanged.
    before = rows_of(spark.read.parquet(full_r))
    ingest.ingest_access_log(batch_log(spark), full_r, full_q)
    assert rows_of(spark.read.parquet(full_r)) == before


def test_every_dated_record_is_in_a_visit_or_late(spark, tmp_path):
    out = run_stream(
        spark, tmp_path, lambda s, *to: visits.start_visits(s, *to, lateness=dt.timedelta(hours=1))
    )
    closed, still_open = rows_of(visits.closed_visits(spark, out)), rows_of(visits.open_visits(spark, out))
    late = visits.late_records(spark, out)
    assert closed and still_open and late.count()
    keys = [r[:2] for r in closed + still_open]
    assert len(keys) == len(set(keys))
    dated = sessions.page_records(rec.records(batch_log(spark))).count()
    # A copy that was counted in a closed visit and replaced later is in the late table with sign -1.
    assert sum(r[3] for r in closed + still_open) + late.agg(F.sum("sign")).first()[0] == dated


def test_visits_without_late_lines_equal_the_batch_job(spark, tmp_path):
    out = run_stream(
        spark, tmp_path, lambda s, *to: visits.start_visits(s, *to, lateness=dt.timedelta(days=30))
    )
    assert visits.late_records(spark, out).isEmpty() and visits.closed_visits(spark, out).isEmpty()
    assert rows_of(visits.open_visits(spark, out)) == rows_of(sessions.sessions(rec.records(batch_log(spark))))


def test_reports_of_one_run_do_not_replace_each_other(spark):
    empty = spark.createDataFrame([], "report string, report_key string, value bigint, run_id bigint, written_at timestamp")
    written = dt.datetime(2024, 5, 2)
    merged = empty
    for report in ("pv", "time"):
        new = spark.createDataFrame([(report, "k", 1)], "report string, report_key string, value bigint")
        merged = store.upsert_run(merged, new, 7, written)
    assert sorted((r.report, r.run_id) for r in merged.collect()) == [("pv", 7), ("time", 7)]


def test_report_store_upsert_is_idempotent(spark):
    t = dt.datetime
    stored = spark.createDataFrame(
        [("time", "2024050100", 5, 1, t(2024, 5, 1)), ("time", "2024050101", 6, 1, t(2024, 5, 1)),
         ("pv", "/brewing", 9, 1, t(2024, 5, 1))],
        "report string, report_key string, value bigint, run_id bigint, written_at timestamp",
    )
    new = spark.createDataFrame([("time", "2024050101", 7), ("time", "2024050102", 8)],
                                "report string, report_key string, value bigint")
    once = store.upsert_run(stored, new, 2, t(2024, 5, 2))
    twice = store.upsert_run(once, new, 2, t(2024, 5, 2))
    cur = sorted(tuple(r) for r in store.current_values(twice).collect())
    assert cur == sorted(tuple(r) for r in store.current_values(once).collect())
    assert cur == [("pv", "/brewing", 9, 1), ("time", "2024050100", 5, 1), ("time", "2024050101", 7, 2),
                   ("time", "2024050102", 8, 2)]
    assert twice.count() == once.count() == 5


def test_bounded_dedup_state_still_drops_close_copies(spark, tmp_path):
    from weblens.streaming.sources import first_deliveries

    t0 = dt.datetime(2024, 5, 1, 10)
    rows = [("f", 1, "a", t0), ("f", 2, "b", t0), ("f", 1, "a", t0 + dt.timedelta(minutes=30))]
    landing, out, ck = str(tmp_path / "l"), str(tmp_path / "o"), str(tmp_path / "c")
    for chunk in (rows[:2], rows[2:]):
        spark.createDataFrame(chunk, LOG_SCHEMA).write.mode("append").parquet(landing)
        q = (first_deliveries(read_log_stream(spark, landing), redelivery_horizon="2 hours")
             .writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = sorted((r.source_file, r.line_no) for r in spark.read.parquet(out).collect())
    assert got == [("f", 1), ("f", 2)]


def test_streaming_command_line_once(spark, tmp_path):
    import os
    import subprocess
    import sys

    landing, out, ck = str(tmp_path / "l"), str(tmp_path / "o"), str(tmp_path / "c")
    spark.createDataFrame([r for b in deliveries(spark) for r in b], LOG_SCHEMA).write.parquet(landing)
    # The command line stops its own session, so it runs in a child process.
    code = subprocess.call(
        [sys.executable, "-m", "weblens.streaming.run", "--job", "hourly_requests", "--landing", landing,
         "--out", out, "--checkpoint", ck, "--once"],
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        stdout=subprocess.DEVNULL,
        stderr=subprocess.DEVNULL,
    )
    assert code == 0
    got = rows_of(sreports.current(spark, sreports.hourly_requests(), out))
    assert got == rows_of(rep.hourly_requests(rec.records(batch_log(spark))))
