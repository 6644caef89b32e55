"""Report files, the six-report job and its rerun, and text logs."""

from __future__ import annotations

import glob
import os

from tests.conftest import log_frame, pages_frame
from tests.fixtures import EDGE, SAMPLE
from weblens.sources.tables import read_text_log


def folder_text(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts), len(parts)


def test_report_job_command_line(spark, tmp_path):
    log_dir = str(tmp_path / "log.parquet")
    pages_dir = str(tmp_path / "pages.parquet")
    log_frame(spark, EDGE).write.parquet(log_dir)
    pages_frame(spark).write.parquet(pages_dir)
    out = str(tmp_path / "out")
    # main() stops the session it gets, so run it in a child process.
    import subprocess
    import sys

    code = subprocess.call(
        [sys.executable, "-m", "weblens.plans.report_job", "--log", log_dir, "--pages", pages_dir, "--out", out],
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        stdout=subprocess.DEVNULL,
        stderr=subprocess.DEVNULL,
    )
    assert code == 0
    assert folder_text(out + "/pv")[0] == "/brewing\t3\n/green-tea/\t1\n/teapots/care/\t1\n"
    bad = subprocess.call(
        [sys.executable, "-m", "weblens.plans.report_job", "--log", str(tmp_path / "nope"), "--pages", pages_dir,
         "--out", out],
        stdout=subprocess.DEVNULL,
        stderr=subprocess.DEVNULL,
    )
    assert bad == 1


def test_text_log_matches_the_table_form(spark, tmp_path):
    root = tmp_path / "logs"
    files = {
        "edge-a/access.log-2021040706": EDGE[:7],
        "edge-a/access.log-2021040807": EDGE[7:] + [SAMPLE] * 3,
        "edge-b/access.log-2021040706": [SAMPLE, ""],
        "edge c/access.log-2021040706+x%y": EDGE[:2],
    }
    for name, lines in files.items():
        p = root / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = sorted((r.source_file, r.line_no, r.value) for r in read_text_log(spark, str(root)).collect())
    expected = sorted((n, i + 1, v) for n, lines in files.items() for i, v in enumerate(lines))
    assert got == expected


def test_text_log_line_numbers_across_splits(spark, tmp_path):
    # One file cut into many scan splits must still number its lines 1..n.
    lines = [f"line {i:05d} " + "x" * 40 for i in range(3000)]
    path = tmp_path / "big" / "srv" / "access.log-2024050100"
    path.parent.mkdir(parents=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.option("recursiveFileLookup", "true").text(str(tmp_path / "big")).rdd.getNumPartitions() > 1
        df = read_text_log(spark, str(tmp_path / "big"))
        # Other splits for later scans must not lose or renumber lines.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, v) for i, v in enumerate(lines)]


def test_log_scan_reads_a_text_folder_in_place_of_the_table(spark, tmp_path):
    from weblens.plans import jobs

    folder = tmp_path / "tables" / "access_log" / "edge-a"
    folder.mkdir(parents=True)
    (folder / "access.log-2021040706").write_text("\n".join(EDGE[:3]) + "\n", encoding="utf-8")
    got = sorted((r.source_file, r.line_no, r.value, r.received_at) for r in
                 jobs.log_scan(spark, str(tmp_path / "tables")).collect())
    assert got == [("edge-a/access.log-2021040706", i + 1, v, None) for i, v in enumerate(EDGE[:3])]


def test_jobs_read_text_files_without_subfolders(spark, tmp_path):
    from weblens.plans import jobs

    (tmp_path / "access_log").mkdir()
    (tmp_path / "access_log" / "access.log").write_text("\n".join(EDGE[:3]) + "\n", encoding="utf-8")
    parsed = jobs.log_parse(spark, str(tmp_path)).collect()
    assert sorted((r.source_file, r.line_no) for r in parsed) == [("access.log", i) for i in (1, 2, 3)]
