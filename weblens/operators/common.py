"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.session import ensure_checkpoint_dir


def count_rows() -> Column:
    """Number of rows in a group."""
    return F.count(F.lit(1))


def reused(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result that several branches of one job read.

    Used for aggregates whose size is bounded by keys (hours, days,
    addresses, seconds), never for the raw log, so the log is scanned and
    shuffled once per job. The result is checkpointed under the shared
    checkpoint folder: it survives the loss of executors, cuts the lineage,
    and, unlike a cached plan, is never served to a later query after the
    input tables have changed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated once per row.

    Catalyst pushes filters below the projection that defines a column and
    copies the column's expression into each such filter, where no common
    subexpression elimination applies. The column comes out of a one-element
    generator instead, whose output a filter cannot be pushed below, so an
    expensive expression (a split, a regex, a date parse) runs exactly once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def numbered(df: DataFrame, order: list[Column], name: str, folder: str) -> DataFrame:
    """Add ``name``: the place of each row in ``order`` over the whole table, 1, 2, 3 and so on without gaps.

    Spark deals the rows out in ranges of the order and sorts each range in a task
    of its own; a row's place is that in its range plus the rows of the ranges
    before, of which only the counts are added up. The sorted rows are stored in
    ``folder``, since cutting the ranges a second time could cut them elsewhere.
    """
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_range"), in_range.alias("_place")
    ).write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.col("_before") + F.col("_place") + 1
    return rows.join(F.broadcast(before), "_range").withColumn(name, place).drop("_range", "_place", "_before")
