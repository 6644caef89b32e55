"""The arriving log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "source_file string, line_no bigint, value string, received_at timestamp"


def read_log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files landing in ``landing`` as log rows.

    Files are picked up in modification order; ``max_files_per_trigger``
    bounds a micro-batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def first_deliveries(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Each (source_file, line_no) once: the first delivery to arrive.

    Spark keeps the keys seen so far in the query's state store; a copy
    arriving in a later micro-batch, or replayed after a restart, is dropped.
    By default every key is kept for the life of the query, which makes the
    result exact whatever the delay between copies. With
    ``redelivery_horizon`` (e.g. ``"2 days"``) keys are kept only that long
    past the arrival watermark, which bounds the state; a copy arriving later
    than the horizon would then count again. Large state belongs in the
    RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    keys = ["source_file", "line_no"]
    if redelivery_horizon is None:
        return stream.dropDuplicates(keys)
    return stream.withWatermark("received_at", redelivery_horizon).dropDuplicatesWithinWatermark(keys)
