"""Totals and previous rows across ranges, where one group holds most rows."""

import random

import pytest

from linkcomp import jobs


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    return [(draw.choice([None, None, None, "a", "b"]), draw.choice([None, *range(50)]), k, draw.randrange(9)) for k in range(3000)]


def test_export_goes_on_after_a_stop(spark, data_root, scratch):
    import os

    run = lambda: jobs.edge_file_components(spark, f"{data_root}/sf0.001", out_dir=f"{scratch}/out", work_dir=f"{scratch}/rounds")
    os.makedirs(f"{scratch}/out/_temporary/0")  # what a stopped export leaves
    want = run().count()
    assert spark.read.option("header", True).csv(f"{scratch}/out").count() == want
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        run()
