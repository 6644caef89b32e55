"""One log of the whole site, merged from the logs of its servers in true time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import logformat as lf
from weblens.operators import records as rec
from weblens.operators import traffic
from weblens.operators.common import numbered


def merge_site_log(log: DataFrame, path: str, scratch: str) -> DataFrame:
    """Merge the accepted lines of ``log`` by UTC time: ``position, utc_time, source_file, line_no, value``.

    Lines of one second are ordered by file name and line number. Three folders under
    ``path`` are replaced: ``lines``, text files that hold the merged lines in the order
    of their names; ``left_out``, a table of all other distinct lines; and ``index``,
    the table that is returned. ``scratch`` is a new folder for intermediate rows.

    The lines are parsed once and sorted in ranges of time, so no task sees the whole log.
    """
    spark = log.sparkSession
    parsed = rec.parse_lines(rec.distinct_lines(log), keep=("value",))
    timed = parsed.select(traffic.utc_time().alias("utc_time"), "source_file", "line_no", "value")
    timed.withColumn("merged", F.col("utc_time").isNotNull()).write.partitionBy("merged").parquet(f"{scratch}/lines")
    lines = spark.read.schema(timed.schema.add("merged", "boolean")).parquet(f"{scratch}/lines")
    left_out = lines.where(~F.col("merged")).select("source_file", "line_no", "value")
    left_out.write.mode("overwrite").parquet(f"{path}/left_out")

    order = [F.col("utc_time"), F.col("source_file"), F.col("line_no")]
    merged = numbered(lines.where("merged").drop("merged"), order, "position", f"{scratch}/sorted")
    merged.select("position", "utc_time", "source_file", "line_no", "value").write.mode("overwrite").parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    index.orderBy("position").select("value").write.mode("overwrite").option("lineSep", "\n").text(f"{path}/lines")
    return index


# Reference SQL (DuckDB dialect).
MERGED_SITE_LOG_SQL = "WITH " + rec.RECORDS_CTE + "," + traffic.UTC_CTE + """
SELECT row_number() OVER (ORDER BY utc_time, source_file, line_no) AS position, utc_time, source_file, line_no, value
FROM u JOIN lines USING (source_file, line_no)"""
