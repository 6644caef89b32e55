"""Text log reports, the anonymized log, search terms, related pages and the versioned report store on made-up rows."""

from __future__ import annotations

import datetime as dt
import ipaddress
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import log_frame
from tests.fixtures import BAD, EDGE, SAMPLE
from weblens.functions.addresses import network
from weblens.operators import clients, related, sessions
from weblens.operators import records as rec
from weblens.plans import ingest, jobs, store
from weblens.sources.tables import read_text_log

LINES = EDGE + [SAMPLE] + BAD


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_a_relative_folder_names_files_like_an_absolute_one(spark, tmp_path):
    (tmp_path / "edge-a").mkdir()
    (tmp_path / "edge-a" / "x.log").write_text("one\ntwo\n")
    absolute = rows_of(read_text_log(spark, str(tmp_path)))
    assert rows_of(read_text_log(spark, os.path.relpath(tmp_path))) == absolute
    assert [r[0] for r in absolute] == ["edge-a/x.log"] * 2


def test_networks_equal_those_of_parsed_addresses(spark):
    addresses = ["10.0.3.7", "255.255.255.255", "256.1.1.1", "1.2.3", "1.2.3.4.5", "", "-", "host.example", None]
    addresses += ["2001:db8::5", "2001:0DB8:0:0::5", "::", "::1", "1::", "fe80:0:0:1::", "::ffff:1.2.3.4", "::1.2.3.400"]
    addresses += ["1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "1::2::3", "12345::", "g::"]
    addresses += ["1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", ":1::", "1:2:3:4:5:6:7", "00ab:000:0::"]

    def expected(text):
        try:
            address = ipaddress.ip_address(text or "")
        except ValueError:
            return None
        if address.version == 4:
            return text.rsplit(".", 1)[0] + ".0"
        return ":".join(f"{int(group, 16):x}" for group in address.exploded.split(":")[:3]) + "::"

    frame = spark.createDataFrame([(a,) for a in addresses], "a string").select("a", network(F.col("a")))
    assert {a: n for a, n in frame.collect()} == {a: expected(a) for a in addresses}


def test_anonymized_log_has_no_users_or_queries(spark):
    table = ingest.anonymized(rec.records(log_frame(spark, LINES)))
    assert table.count() == rec.records(log_frame(spark, LINES)).count()
    text = " ".join(str(tuple(r)) for r in table.collect())
    assert "alice" not in text and "?" not in text and "10.0.0.0" in text and "10.0.0.1" not in text


def visit_lines(visits):
    """Lines of one visit for each list of paths, each by an address of its own."""
    for n, paths in enumerate(visits):
        for i, path in enumerate(paths):
            at = dt.datetime(2021, 4, 7, 6) + dt.timedelta(seconds=i // 50)
            yield f'10.1.{n // 200}.{n % 200} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" 200 5 "-" "made-up agent"'


def plain_related(visits, most):
    pairs, n = Counter(), Counter()
    for paths in visits:
        pages = {p.split("?")[0] for p in paths if not p.endswith(".css")}
        n.update(pages)
        pairs.update((a, b) for a in pages for b in pages if a != b)
    for path in n:
        best = sorted((-c, b) for (a, b), c in pairs.items() if a == path)[:most]
        for place, (c, other) in enumerate(best, 1):
            yield path, place, other, -c, -c / n[path]


@pytest.mark.parametrize("broad_visit", [0, 3, 200])
def test_related_pages_equal_all_pairs(spark, broad_visit):
    visits = [[f"/p{(v * k) % 11}{'?x=1' * (k % 2)}" for k in range(v % 9 + 1)] + ["/style.css"] for v in range(40)]
    recs = rec.records(log_frame(spark, list(visit_lines(visits))))
    got = related.related_pages(recs, most=3, broad_visit=broad_visit)
    assert rows_of(got) == sorted(plain_related(visits, 3), key=repr)


def test_a_crawler_visit_does_not_make_all_pairs(spark):
    visits = [[f"/c{i:05}" for i in range(20_000)], ["/c00007", "/c00009"], ["/c00009", "/c00007"]]
    recs = rec.records(log_frame(spark, list(visit_lines(visits))))
    got = related.related_pages(recs)
    assert got.count() == 5 * 20_000
    assert rows_of(got.where("path = '/c00009'").select("position", "related_path", "visits_together")) == [
        (1, "/c00007", 3), (2, "/c00000", 1), (3, "/c00001", 1), (4, "/c00002", 1), (5, "/c00003", 1),
    ]


def test_strict_jobs_fail_on_the_edge_log_and_name_the_line(spark, data_root):
    for job in (jobs.strict_parse, jobs.strict_hourly_parse):
        with pytest.raises(Exception, match=r"unparseable (time in )?log line \S+:\d+"):
            job(spark, str(data_root / "sf0.001"), "access_log").collect()


def test_retention_starts_at_one_and_counts_new_addresses(spark, data_root):
    log = spark.read.parquet(str(data_root / "sf0.001" / "access_log.parquet"))
    rows = clients.visitor_retention_daily(rec.records(log))
    assert {r.retention for r in rows.where("days_later = 0").collect()} == {1.0}
    from weblens.operators.traffic import new_vs_returning_ips_daily

    new = {r.day: r.new_ips for r in new_vs_returning_ips_daily(rec.records(log)).collect() if r.new_ips}
    assert {r.first_day: r.cohort_ips for r in rows.where("days_later = 0").collect()} == new


def test_visit_sources_sum_to_the_visits(spark):
    recs = rec.records(log_frame(spark, LINES))
    assert sessions.visit_sources(recs).agg(F.sum("sessions")).first()[0] == sessions.sessions(recs).count()


STORE = "report string, report_key string, value bigint, run_id bigint, written_at timestamp"
VALUES = "report string, report_key string, value bigint"


def test_audit_has_all_four_states(spark):
    day = dt.datetime(2024, 5, 1)
    stored = spark.createDataFrame(
        [("pv", "/a", 1, 1, day), ("pv", "/a", 2, 2, day), ("pv", "/b", 3, 1, day), ("old", "k", 4, 1, day)], STORE
    )
    fresh = spark.createDataFrame([("pv", "/a", 2), ("pv", "/b", 5), ("pv", "/A", 6)], VALUES)
    assert rows_of(store.audit(stored, fresh)) == [
        ("old", "k", 4, None, None, "only_stored"),
        ("pv", "/A", None, 6, None, "only_fresh"),
        ("pv", "/a", 2, 2, 0, "equal"),
        ("pv", "/b", 3, 5, 2, "different"),
    ]


def test_a_stopped_run_leaves_all_versions_readable(spark, tmp_path):
    day = dt.datetime(2024, 5, 1)
    first = spark.createDataFrame([("pv", "/a", 1, 4, day), ("pv", "/b", 2, 9, day)], STORE)
    versioned = store.VersionedStore(first, str(tmp_path))
    run = versioned.publish(spark.createDataFrame([("pv", "/a", 7)], VALUES))
    done = rows_of(versioned.versions())
    assert done == [
        (1, "pv", "/a", 1, 1), (2, "pv", "/a", 1, 1), (2, "pv", "/b", 2, 2), (3, "pv", "/a", 7, 3), (3, "pv", "/b", 2, 2),
    ]
    # The same run again, and one that fails while it writes, change nothing.
    versioned.publish(spark.createDataFrame([("pv", "/a", 8)], VALUES), run)
    failing = spark.createDataFrame([("pv", "/a", 9), ("pv", "/b", 9)], VALUES).repartition(2).withColumn(
        "value", F.when(F.col("report_key") == "/b", F.raise_error(F.lit("stopped"))).otherwise(F.col("value"))
    )
    with pytest.raises(Exception, match="stopped"):
        versioned.publish(failing)
    assert rows_of(versioned.versions()) == done
    assert versioned.publish(spark.createDataFrame([("time", "h", 1)], VALUES)) == run + 1
    assert rows_of(versioned.versions().where("version < 4")) == done
