"""Session helpers: the shared checkpoint folder and scratch folders under it."""

from __future__ import annotations

from tidemark.session import RECOMMENDED_CONF, apply_recommended_conf, checkpoint_dir, scratch_path


def test_checkpoint_dir_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    found = checkpoint_dir(spark)
    assert configured.rstrip("/").split("/")[-1] in found


def test_scratch_paths_are_new_and_under_the_checkpoint_dir(spark):
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    base = checkpoint_dir(spark).rstrip("/")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_recommended_conf(spark):
    apply_recommended_conf(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value
