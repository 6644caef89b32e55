"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

# Tracked pages of an imagined tea shop.
DEFAULT_PAGES = [
    "/brewing",
    "/brewing/iced",
    "/green-tea/",
    "/orders/returns",
    "/recipes/chai/",
    "/teapots/care/",
]


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and optionally the odd copy beside them)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("weblens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("weblens.output.dir", str(scratch / "output"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def log_frame(spark, lines, source_file="edge-t1/access.log-2021040706", received_at=None):
    """Log rows for ``lines``, numbered from 1 in one file."""
    rows = [(source_file, i + 1, line, received_at) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, value string, received_at timestamp")


def pages_frame(spark, paths=DEFAULT_PAGES):
    rows = [(i + 1, p, p.strip("/") or "home", None) for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, "page_id bigint, path string, title string, added_at timestamp")
