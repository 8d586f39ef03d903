"""The whole pipeline over a small table of planted cases."""

import pytest

import corpus_pipeline
from tests.llm.conftest import prose, table


@pytest.fixture()
def folder(spark, scratch):
    passage = "\n".join(prose(60 + k, 15) for k in range(4))
    body = lambda k: "\n".join(prose(200 + 9 * k + j, 30) for j in range(8))
    texts = [(1, f"{body(1)}\n{passage}"), (2, f"{body(2)}\n{passage}"), (3, body(3)), (4, body(3)), (5, body(3).upper()),
             (6, f"{body(4)} {prose(90, 12)}"), (7, f"{body(5)} you idiot, you moron"), (8, body(6)), (9, None)]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", prose(90, 12))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(3, 0), (7, 1)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, body


def test_stages(spark, folder):
    path, body = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).cache()
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 4, 6, 8], [1, 2, 3, 4, 6, 8], [1, 2, 3, 6, 8], [1, 2, 3, 8]]
    assert {r.text for r in docs.collect() if r.doc_id == 2} == {body(2)}
    assert {r.doc_id for r in corpus_pipeline.run(spark, path).collect()} == {1, 2, 3, 8}
