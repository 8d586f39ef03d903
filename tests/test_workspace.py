"""Work-folder helpers: fresh run folders and probing for stored tables."""

import os

from linkcomp.workspace import checkpoint_root, fresh_work_dir, table_exists


def test_table_exists_only_for_readable_tables(spark, scratch):
    missing = os.path.join(scratch, "missing")
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    written = os.path.join(scratch, "written")
    spark.range(3).write.parquet(written)
    assert table_exists(spark, missing) is False
    assert table_exists(spark, empty) is False
    assert table_exists(spark, written) is True


def test_fresh_work_dirs_are_distinct_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")
