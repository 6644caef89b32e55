"""Pages that are read in the same visits, for "read also" links.

Counting how often two pages meet takes all pairs of a visit's pages. For a crawler that
fetches the whole site in one visit these pairs would outgrow the log. So only visits of
up to ``BROAD_VISIT`` pages are spelled out. Pages that occur in the same broad visits
meet any other page equally often there, so they are compared as one, and only the
first few of them in the order of ties can be among the best of a page. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.operators import sessions
from weblens.operators.common import count_rows, reused

RELATED = 5
BROAD_VISIT = 200


def visit_pages(recs: DataFrame, gap_seconds: int = sessions.GAP_SECONDS) -> DataFrame:
    """Each page once for each visit that requests it: ``remote_addr, session_start, path``; queries are cut off."""
    path = F.when(F.col("_page"), F.substring_index("request", "?", 1))
    seconds = sessions.page_records(recs).groupBy("remote_addr", "event_time").agg(F.collect_set(path).alias("paths"))
    visits = sessions.with_session_start(seconds, gap_seconds)
    return visits.select("remote_addr", "session_start", F.explode("paths").alias("path")).distinct()


def _first(rows: DataFrame, of: list[str], order: list[Column], most: int, name: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*of).orderBy(*order))
    return rows.withColumn(name, place).where(F.col(name) <= most)


def _met_in_broad_visits(pages: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The broad visits of each path, and for each path candidates that meet it there: path, related_path, together."""
    visits = pages.groupBy("path").agg(F.sort_array(F.collect_set("visit")).alias("visits"))
    # Paths of the same visits are a kind, named by its first path.
    kinds = visits.groupBy("visits").agg(F.min("path").alias("kind"))
    of_kind = reused(visits.join(kinds, "visits"))
    in_visit = kinds.select("kind", F.explode("visits").alias("visit"))
    other = in_visit.select(F.col("kind").alias("other"), "visit")
    meetings = in_visit.join(other, "visit").groupBy("kind", "other").agg(count_rows().alias("together"))
    # One more than wanted, as a path can be its own best match.
    firsts = _first(of_kind.select(F.col("kind").alias("other"), F.col("path").alias("related_path")), ["other"],
                    [F.col("related_path")], most + 1, "_place")
    best = _first(meetings.join(firsts, "other"), ["kind"], [F.desc("together"), F.col("related_path")], most + 1, "_place")
    found = of_kind.select("kind", "path").join(best.select("kind", "related_path", "together"), "kind")
    return of_kind.select("path", "visits"), found.where("path <> related_path").drop("kind")


def related_pages(
    recs: DataFrame, most: int = RELATED, gap_seconds: int = sessions.GAP_SECONDS, broad_visit: int = BROAD_VISIT
) -> DataFrame:
    """For each path the ``most`` other paths with which it shares most visits, ties to the smaller path.

    Columns: ``path, position, related_path, visits_together, share``, the last one
    being the part of the path's visits that request the related path too.
    """
    visit = F.struct("remote_addr", "session_start").alias("visit")
    pages = reused(visit_pages(recs, gap_seconds).select(visit, "path"))
    breadth = pages.groupBy("visit").agg(count_rows().alias("breadth"))
    pages = pages.join(breadth, "visit")
    narrow = pages.where(F.col("breadth") <= broad_visit).select("visit", "path")
    pairs = narrow.join(narrow.withColumnRenamed("path", "related_path"), "visit").where("path <> related_path")
    pairs = pairs.groupBy("path", "related_path").agg(count_rows().alias("together"))

    broad, candidates = _met_in_broad_visits(pages.where(F.col("breadth") > broad_visit).select("visit", "path"), most)
    related = broad.select(F.col("path").alias("related_path"), F.col("visits").alias("related_visits"))
    shared = F.coalesce(F.size(F.array_intersect("visits", "related_visits")), F.lit(0))
    pairs = pairs.join(broad, "path", "left").join(related, "related_path", "left").select(
        "path", "related_path", (F.col("together") + shared).alias("together")
    )
    # A candidate that narrow visits have too is there with its full count, which is higher.
    all_pairs = pairs.unionByName(candidates).groupBy("path", "related_path").agg(
        F.max("together").cast("bigint").alias("visits_together")
    )
    best = _first(all_pairs, ["path"], [F.desc("visits_together"), F.col("related_path")], most, "position")
    visits = pages.groupBy("path").agg(count_rows().alias("_visits"))
    return best.join(visits, "path").select(
        "path", "position", "related_path", "visits_together", (F.col("visits_together") / F.col("_visits")).alias("share")
    )


# Reference SQL (DuckDB dialect): all pairs of all visits.
RELATED_PAGES_SQL = sessions.SESSIONS_CTE + """,
p AS (SELECT DISTINCT remote_addr, sid, split_part(request, '?', 1) AS path FROM s WHERE is_page),
n AS (SELECT path, count(*) AS visits FROM p GROUP BY path),
c AS (SELECT a.path, b.path AS related_path, count(*) AS visits_together
      FROM p a JOIN p b ON a.remote_addr = b.remote_addr AND a.sid = b.sid AND a.path <> b.path GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY visits_together DESC, related_path) AS position FROM c)
SELECT path, position, related_path, visits_together, visits_together / visits AS share
FROM r JOIN n USING (path) WHERE position <= 5"""
