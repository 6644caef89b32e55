"""Where the jobs keep checkpoints and outputs."""

from __future__ import annotations

from weblens.session import checkpoint_root, ensure_checkpoint_dir, fresh_folder, output_root


def test_named_folders_are_used(spark):
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == named.rstrip("/")
    assert output_root(spark) == spark.conf.get("weblens.output.dir").rstrip("/")
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_fresh_folders_do_not_repeat(spark):
    a, b = fresh_folder(spark, "run"), fresh_folder(spark, "run")
    assert a != b and a.startswith(output_root(spark) + "/run-")
