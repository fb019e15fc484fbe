"""Where jobs write: the session's checkpoint folder, fresh paths and commit markers."""

import os

from market_breadth.session import fresh_path, is_committed, path_exists, work_root


def test_fresh_paths_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root + "/x-")
    assert not path_exists(spark, a)


def test_commit_marker(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "out")
    assert not is_committed(spark, folder)
    spark.range(3).write.parquet(folder)
    assert path_exists(spark, folder) and is_committed(spark, folder)
