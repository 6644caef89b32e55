"""Merge a new report run into the store of report values written by earlier runs.

The store holds one row per (report, report_key, run_id) with the value and
the time the run wrote it; the current value of a key is the one with the
latest ``written_at``, ties to the higher ``run_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STORE_COLUMNS = ["report", "report_key", "value", "run_id", "written_at"]


def upsert_run(store: DataFrame, new_rows: DataFrame, run_id: int, written_at: dt.datetime) -> DataFrame:
    """The store with ``new_rows`` (``report, report_key, value``) added as run ``run_id``.

    Rows of the same reports that the store already holds for ``run_id`` are
    replaced, so applying a run twice gives the same store. Other reports of the
    run stay.
    """
    new = new_rows.select(
        "report",
        "report_key",
        F.col("value").cast("bigint").alias("value"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(written_at).cast("timestamp").alias("written_at"),
    )
    replaced = new.select("report", "run_id").distinct()
    kept = store.select(*STORE_COLUMNS).join(replaced, ["report", "run_id"], "left_anti")
    return kept.unionByName(new).dropDuplicates(["report", "report_key", "run_id"])


def current_values(store: DataFrame) -> DataFrame:
    """One row per (report, report_key): the current ``value`` and the ``run_id`` that wrote it."""
    latest = Window.partitionBy("report", "report_key").orderBy(
        F.col("written_at").desc_nulls_last(), F.col("run_id").desc()
    )
    return (
        store.withColumn("_pick", F.row_number().over(latest))
        .where(F.col("_pick") == 1)
        .select("report", "report_key", "value", "run_id")
    )


def audit(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored against fresh values (``report, report_key, value``), one row per key found on either side.

    ``status`` is ``equal``, ``different``, ``only_stored`` or ``only_fresh``.
    """
    stored = current_values(store).select("report", "report_key", F.col("value").alias("stored_value"))
    both = stored.join(fresh.withColumnRenamed("value", "fresh_value"), ["report", "report_key"], "full")
    difference = F.col("fresh_value") - F.col("stored_value")
    status = (
        F.when(F.col("fresh_value").isNull(), "only_stored")
        .when(F.col("stored_value").isNull(), "only_fresh")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return both.withColumn("difference", difference).withColumn("status", status)


class VersionedStore:
    """Report values in versions: each run adds one, and none is ever changed.

    The first versions are the runs of an existing store table. Each further run is a folder
    under ``path``. Spark marks a folder as complete in one step, after all of its files,
    and only complete ones are read. So a run that stops leaves the last version as it was.
    """

    def __init__(self, first_runs: DataFrame, path: str):
        self.first_runs = first_runs.select(*STORE_COLUMNS)
        self.spark, self.path = first_runs.sparkSession, path.rstrip("/")

    def _complete(self) -> list[str]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/run=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return [str(status.getPath().getParent()) for status in found or ()]

    def rows(self) -> DataFrame:
        """The rows of all complete runs."""
        folders = self._complete()
        return self.first_runs.unionByName(self.spark.read.parquet(*folders)) if folders else self.first_runs

    def publish(self, values: DataFrame, run_id: int | None = None) -> int:
        """Add ``values`` (``report, report_key, value``) as the latest run; return its id.

        A run that is complete already stays as it is.
        """
        last_id, last_time = self.rows().agg(F.max("run_id"), F.max("written_at")).first()
        run_id = (last_id or 0) + 1 if run_id is None else run_id
        folder = f"{self.path}/run={run_id}"
        if any(done.endswith(f"/run={run_id}") for done in self._complete()):
            return run_id
        later = F.greatest(F.current_timestamp(), F.lit(last_time).cast("timestamp") + F.expr("interval 1 second"))
        values.select(
            "report",
            "report_key",
            F.col("value").cast("bigint").alias("value"),
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.coalesce(later, F.current_timestamp()).alias("written_at"),
        ).write.mode("overwrite").parquet(folder)
        return run_id

    def versions(self) -> DataFrame:
        """Every version's values: ``version, report, report_key, value, from_version``.

        A key's value in a version is the one written last by its run or those before.
        """
        rows = self.rows()
        number = F.row_number().over(Window.orderBy("run_id")).cast("bigint").alias("of_run")
        numbers = rows.select("run_id").distinct().select("run_id", number)
        last = numbers.agg(F.max("of_run").alias("last"))
        seen = rows.join(F.broadcast(numbers), "run_id").join(F.broadcast(last))
        seen = seen.withColumn("version", F.explode(F.sequence("of_run", "last")))
        latest = F.max_by(F.struct("value", "of_run"), F.struct("written_at", "run_id")).alias("latest")
        return seen.groupBy("version", "report", "report_key").agg(latest).select(
            "version", "report", "report_key", "latest.value", F.col("latest.of_run").alias("from_version")
        )


def stored_reports_audit_sql(all_reports: str) -> str:
    """Reference SQL (DuckDB dialect) for ``audit``; ``all_reports`` selects the fresh values."""
    return f"""
WITH fresh AS (SELECT report, report_key, value AS fresh_value FROM ({all_reports}) WHERE report <> 'ip_per_page'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY report, report_key ORDER BY written_at DESC, run_id DESC) AS pick
           FROM report_store),
stored AS (SELECT report, report_key, value AS stored_value FROM ranked WHERE pick = 1)
SELECT report, report_key, stored_value, fresh_value, fresh_value - stored_value AS difference,
       CASE WHEN fresh_value IS NULL THEN 'only_stored' WHEN stored_value IS NULL THEN 'only_fresh'
            WHEN fresh_value = stored_value THEN 'equal' ELSE 'different' END AS status
FROM stored FULL JOIN fresh USING (report, report_key)"""


def report_store_versions_sql(all_reports: str) -> str:
    """Reference SQL (DuckDB dialect) for all versions after a new run of the reports that ``all_reports`` selects."""
    return f"""
WITH rows_ AS (
  SELECT report, report_key, value, run_id, written_at FROM report_store
  UNION ALL
  SELECT report, report_key, value, (SELECT max(run_id) + 1 FROM report_store), TIMESTAMPTZ '9999-01-01 00:00:00+00'
  FROM ({all_reports}) WHERE report <> 'ip_per_page'),
v AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS version FROM (SELECT DISTINCT run_id FROM rows_)),
r AS (SELECT v.version, report, report_key, value, o.version AS from_version,
             row_number() OVER (PARTITION BY v.version, report, report_key
                                ORDER BY written_at DESC, rows_.run_id DESC) AS pick
      FROM v JOIN (rows_ JOIN v o USING (run_id)) ON o.version <= v.version)
SELECT version, report, report_key, value, from_version FROM r WHERE pick = 1"""


def report_store_upsert_sql(records_cte: str) -> str:
    """Reference SQL (DuckDB dialect) for adding the hourly report as a new run.

    The run id is one above the highest stored one and the run is written now;
    the result is the current value and run per key. Stated over views
    ``access_log`` and ``report_store``; ``records_cte`` defines ``rec``.
    """
    return "WITH " + records_cte + """,
new_run AS (SELECT max(run_id) + 1 AS run_id FROM report_store),
merged AS (
  SELECT report, report_key, value, run_id, written_at FROM report_store
  UNION ALL
  SELECT 'time', strftime(event_time, '%Y%m%d%H'), count(*), (SELECT run_id FROM new_run), now()
  FROM rec WHERE event_time IS NOT NULL GROUP BY 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY report, report_key
                                        ORDER BY written_at DESC NULLS LAST, run_id DESC) AS pick FROM merged)
SELECT report, report_key, value, run_id FROM ranked WHERE pick = 1"""
