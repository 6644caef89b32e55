"""Connected components of a graph of links, as union-find over tables."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.session import fresh_folder

#: Links that one task takes. A step touches each link a few times, so few of them are not worth many tasks and files.
LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``links`` (a, b) reach from it.

    Every node points to a smaller node or itself. A step unites it with the
    smallest pointer among its neighbours and then shortens the path by
    following the pointer once more, so that long chains close in a number of
    steps that grows with the logarithm of their length. Nodes without links are
    not in the result.

    Each step is stored as a table of its own. A checkpoint would keep Spark's size
    estimate, which a join multiplies: its digits double with each step, until they
    fill the memory of the driver.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "components")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    edges = stored("edges", links.select("a", "b").union(links.select("b", "a")).distinct())
    tasks = 1 + edges.count() // LINKS_PER_TASK
    edges = edges.coalesce(tasks)
    pointers = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    pointers = stored("pointers", pointers.coalesce(tasks)).coalesce(tasks)
    for step in itertools.count(1):
        near = (
            edges.join(pointers.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        united = pointers.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        onward = pointers.select(F.col("node").alias("component"), F.col("component").alias("onward"))
        moved = united.join(onward, "component").select(
            "node", "before", F.least("component", "onward").alias("component")
        )
        moved = stored(f"step-{step}", moved.coalesce(tasks)).coalesce(tasks)
        pointers = moved.select("node", "component")
        if moved.where("before <> component").isEmpty():
            return pointers
