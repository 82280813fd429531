"""Session helpers: the checkpoint folder and fresh scratch locations."""

from __future__ import annotations

from blotter.session import RECOMMENDED_CONF, build_session, checkpoint_dir, scratch_path


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second
    assert first.startswith(base) and second.startswith(base)


def test_build_session_reuses_the_running_session(spark):
    assert build_session("again") is spark
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
