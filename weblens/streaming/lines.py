"""Which copy of each arriving line counts, by the same choice as the batch jobs.

A line can be delivered again in any later micro-batch, with another text or another
arrival time. Of all copies the one received first counts (no arrival time is latest),
then the smallest text. So a copy that has been counted may have to give way. Spark's
stateful de-duplication can only keep what came first; here the choice is a table,
and each micro-batch gives its changes with a sign: 1 for a copy that counts from now on,
-1 for the one it replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import records as rec
from weblens.streaming.sources import LOG_SCHEMA

CHANGE_SCHEMA = LOG_SCHEMA + ", sign int, file_day string, batch bigint"


def _file_day(source_file: Column) -> Column:
    """The day in a rotated file's name (``access.log-2024050614``), or ``none``."""
    day = F.regexp_extract(source_file, r"-(\d{8})\d*$", 1)
    return F.when(day == "", "none").otherwise(day)


def _order(copy: str) -> Column:
    return F.struct(F.col(f"{copy}.received_at").isNull(), F.col(f"{copy}.received_at"), F.col(f"{copy}.value"))


def earlier_batches(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """Rows that the batches before ``before`` have stored under ``path``, with their ``batch``."""
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch=*").where(F.col("batch") < before)


class ChosenLines:
    """The chosen copy of every line so far, stored under ``path``.

    Copies are kept by the day of their file. A micro-batch brings the lines of a few
    days, so only their part of the table is read again, however long the stream runs.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def changes(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Lines that micro-batch ``batch_id`` adds or takes back: the columns of the log and ``sign``."""
        spark, folder = rows.sparkSession, f"{self.path}/batch={batch_id}"
        new = rec.distinct_lines(rows)
        if batch_id:
            days = [r[0] for r in rows.select(_file_day(F.col("source_file"))).distinct().collect()]
            earlier = earlier_batches(spark, self.path, CHANGE_SCHEMA, batch_id)
            known = rec.distinct_lines(earlier.where(F.col("file_day").isin(days) & (F.col("sign") > 0)))
            both = new.alias("new").join(
                known.withColumn("known", F.lit(True)).alias("old"), ["source_file", "line_no"], "left"
            )
            both = both.where(F.col("known").isNull() | (_order("new") < _order("old")))
            added = F.struct("new.value", "new.received_at", F.lit(1).alias("sign"))
            taken_back = F.when(F.col("known"), F.struct("old.value", "old.received_at", F.lit(-1).alias("sign")))
            changed = F.explode(F.array_compact(F.array(added, taken_back))).alias("change")
            new = both.select("source_file", "line_no", changed).select("source_file", "line_no", "change.*")
        else:
            new = new.withColumn("sign", F.lit(1))
        by_day = new.withColumn("file_day", _file_day(F.col("source_file")))
        by_day.write.mode("overwrite").partitionBy("file_day").parquet(folder)
        return spark.read.schema(CHANGE_SCHEMA).parquet(folder).drop("file_day", "batch")
