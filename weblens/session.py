"""Session settings the jobs read, and where they keep intermediate files.

Jobs never invent storage locations: lineage cuts and job outputs go under the
shared folder the cluster names in ``spark.checkpoint.dir``, or under the
folder a caller passes explicitly.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "weblens.output.dir"
LOCAL_SCRATCH_KEY = "weblens.local.scratch.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Raises when a cluster session has none, because a machine-local folder
    would break as soon as the job runs on more than one host.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.conf.get(LOCAL_SCRATCH_KEY, None)
    if not value and re.match(r"local(\[|$)", spark.sparkContext.master):
        # A local-mode session runs on one machine, whose temp folder every task
        # can see; remember the folder so later jobs of the session share it.
        value = tempfile.mkdtemp(prefix="weblens-")
        spark.conf.set(LOCAL_SCRATCH_KEY, value)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder on shared storage (HDFS, object store) for the job"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder that report and table outputs go to when the caller names none.

    ``weblens.output.dir`` if the session sets it, else ``output`` under the
    shared checkpoint folder.
    """
    value = spark.conf.get(OUTPUT_KEY, None)
    if value:
        return value.rstrip("/")
    return checkpoint_root(spark) + "/weblens-output"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the output root for one run of a job."""
    return f"{output_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
