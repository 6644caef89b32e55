"""Turn raw documents into sharded training data, one stored stage after the other.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``, where
``docs`` are the rows that the stage before has kept, and returns a DataFrame that is
written as Parquet and read again for the next stage. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import decontaminate, mixing, near_duplicates, quality, sharding
from weblens.session import fresh_folder
from weblens.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no passage of the benchmark occurs."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in an order that holds each source at its target weight."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(mixing.source_bytes(docs)))


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their virtual slot, shard and ``mixed_order``, each shard saved in the mixed order.

    A shard can fill several files; their names follow the order too. A column ``mixed_order`` of the
    documents is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "mixed_order"]
    placed = sharding.shard_documents(docs.select(*kept, mixing.stored_order().alias("mixed_order")))
    return placed.repartitionByRange("shard", "mixed_order").sortWithinPartitions("shard", "mixed_order")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's rows stay in a folder of the run."""
    folder = fresh_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
