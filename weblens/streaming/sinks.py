"""Tables that micro-batches add to and take back from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store what a micro-batch adds to the table at ``path``, replacing an earlier try of the same batch."""
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table of micro-batches, with their ``batch``."""
    return spark.read.option("basePath", path).parquet(path.rstrip("/") + "/batch=*")


def standing_rows(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a signed table that no later micro-batch has taken back.

    The table has the columns ``source_file``, ``line_no`` and ``sign``. Lines taken
    back are few, so Spark can compare each row with all of them.
    """
    rows = read_batches(spark, path)
    gone = rows.where("sign < 0").select("source_file", "line_no", F.col("batch").alias("gone_in")).alias("gone")
    kept = rows.where("sign > 0").alias("kept")
    same = F.expr("kept.source_file = gone.source_file and kept.line_no = gone.line_no and gone_in > kept.batch")
    return kept.join(gone, same, "left_anti").drop("sign", "batch")


def start_batches(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
):
    """Start a query that calls ``apply(rows, batch_id)`` for each micro-batch; returns the ``StreamingQuery``."""
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )
