"""PageRank of site paths over the graph of internal referrals.

An internal referral is a successful request whose referrer is
``http://<site>/...`` or ``https://<site>/...`` for exactly the site host; it
is an edge from the referrer's path to the requested path, weighted by the
number of such requests. Both endpoints are exact text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.operators import records as rec
from weblens.session import ensure_checkpoint_dir

DAMPING = 0.85

# Up to this many nodes (counted before iterating) the rank table is broadcast
# to the join with the edges; beyond it both sides are shuffled.
MAX_BROADCAST_NODES = 500_000


def referral_edges(recs: DataFrame, site_host: str) -> DataFrame:
    """Weighted internal-referral edges: ``src, dst, weight``."""
    pattern = r"^https?://" + re.escape(site_host) + r"(/.*)$"
    bare = F.replace(F.col("http_referer"), F.lit('"'), F.lit(""))
    return (
        rec.successful(recs)
        .select(F.regexp_extract(bare, pattern, 1).alias("src"), F.col("request").alias("dst"), bare.alias("_b"))
        .where(F.col("_b").rlike(pattern))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def page_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-12,
    max_iterations: int = 200,
) -> DataFrame:
    """PageRank over weighted edges ``src, dst, weight``: ``path, rank, in_referrals``.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u,v)/out(u)
    + dangling mass / N), iterated until the ranks move by less than
    ``tolerance`` in total. Each step joins the rank table with the edge
    table and aggregates per target; the new ranks carry their change from
    the old ones, so one pass yields both, and only that one number reaches
    the driver. Every step's ranks are checkpointed under the shared
    checkpoint folder: the next step starts from stored ranks with a short
    plan, and a lost executor costs one step, not the whole iteration.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("path")).union(edges.select(F.col("dst").alias("path"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "path string, rank double, in_referrals bigint")
    out_w = edges.groupBy(F.col("src").alias("path")).agg(F.sum("weight").alias("_out"))
    links = edges.join(out_w.withColumnRenamed("path", "src"), "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("_share")
    ).checkpoint()
    dangling_nodes = nodes.join(out_w, "path", "left_anti").checkpoint()

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n <= MAX_BROADCAST_NODES else df

    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for _ in range(max_iterations):
        dangling = dangling_nodes.join(small(ranks), "path").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (
            links.join(small(ranks.withColumnRenamed("path", "src")), "src")
            .groupBy(F.col("dst").alias("path"))
            .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in"))
        )
        new_rank = F.lit((1 - damping) / n) + damping * (F.coalesce("_in", F.lit(0.0)) + dangling / n)
        stepped = (
            ranks.withColumnRenamed("rank", "_old")
            .join(small(flow), "path", "left")
            .select("path", new_rank.alias("rank"), "_old")
            .select("path", "rank", F.abs(F.col("rank") - F.col("_old")).alias("_moved"))
        )
        stepped = stepped.checkpoint()
        change = stepped.agg(F.sum("_moved")).first()[0]
        ranks = stepped.select("path", "rank")
        if change < tolerance:
            break
    incoming = edges.groupBy(F.col("dst").alias("path")).agg(F.sum("weight").cast("bigint").alias("in_referrals"))
    return ranks.join(incoming, "path", "left").select(
        "path", "rank", F.coalesce("in_referrals", F.lit(0)).cast("bigint").alias("in_referrals")
    )
