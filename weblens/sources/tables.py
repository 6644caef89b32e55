"""Readers for the access log and the small tables the KPI jobs need.

The log arrives either as a table (one row per received line, with the file it
came from, its line number and the arrival time) or as a folder of plain text
rotated log files. Both read into the same columns:

    source_file string, line_no bigint, value string, received_at timestamp
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.session import ensure_checkpoint_dir

LOG_COLUMNS = ["source_file", "line_no", "value", "received_at"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table of the log folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log: one row per received line, repeats included.

    Reads the table ``access_log.parquet``. Where there is none, the log is the
    folder of plain-text files ``access_log``.
    """
    table = table_path(tables_dir, "access_log")
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.parquet(table).select(*LOG_COLUMNS)
    return read_text_log(spark, f"{tables_dir.rstrip('/')}/access_log")


def read_tracked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose KPIs are reported (``page_id, path, title, added_at``)."""
    return read_table(spark, tables_dir, "tracked_pages")


def read_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of rotated log files announced by the servers."""
    return read_table(spark, tables_dir, "log_files")


def read_report_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI values written by earlier report runs."""
    return read_table(spark, tables_dir, "report_store")


def _path_part(uri: str) -> str:
    """The path of a URI or plain path, without scheme and authority, without trailing slash."""
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", uri)
    return re.sub(r"/+", "/", path).rstrip("/")


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files below ``folder``: ``source_file`` (as listed), ``line_no`` (NULL) and ``value``.

    Only a line feed ends a line.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"), "value"
    )


def read_text_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain-text log files as log rows.

    Each line becomes one row; ``source_file`` is the file's path below
    ``folder`` (e.g. ``edge-p03b/access.log-2024050614``), ``line_no`` its
    1-based position in that file, and ``received_at`` is NULL since files carry
    no arrival stamp.

    Line numbers are computed without pulling a file into one task: every scan
    split numbers its own lines, and a split's offset is the number of lines in
    the earlier splits of the same file. Only one small row per split is
    aggregated and joined back. The scan is stored first: where Spark splits a
    file depends on settings and on the cores at hand, so a second scan could
    be split differently.
    """
    # Files are listed by their whole path, so a relative folder has to be resolved.
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = _path_part(path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString())
    ensure_checkpoint_dir(spark)
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
        .checkpoint()
    )
    # Rows of one (file, split) are contiguous inside their scan partition, so the
    # smallest row id of the split gives each line's position within it.
    splits = raw.groupBy("_path", "_block", "_part").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    splits = splits.select("_path", "_block", "_part", "_first_row", "_before")
    # The listed path is a URI: drop scheme and authority, then undo the
    # percent-encoding (a literal "+" is kept, not read as a space).
    uri_path = F.regexp_replace(F.col("_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path_only = F.try_url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
    return (
        raw.join(splits, ["_path", "_block", "_part"])
        .select(
            F.substring(F.regexp_replace(path_only, "/+", "/"), len(root) + 2, 1 << 30).alias("source_file"),
            (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
            F.col("value"),
            F.lit(None).cast("timestamp").alias("received_at"),
        )
    )
