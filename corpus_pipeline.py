"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, stored as Parquet, and its decisions
take effect there: poor documents go, repeated passages leave the texts, one of each
group of near-duplicates stays, and documents with benchmark passages go. The last
stage says where each remaining document stands in sequences of one length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkcomp.llm import decontamination, line_dedup, packing, quality_rules, simhash_dedup
from linkcomp.llm.queries import SEQUENCE_CHARS, learned_terms
from linkcomp.sources.tables import read_table
from linkcomp.workspace import fresh_work_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing_documents(docs, terms=learned_terms(spark, docs, sf_dir))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a passage stays in one of those that hold it. Near-duplicates are
    left as close to each other as they are, for the next stage to find."""
    return line_dedup.without_repeated_passages(docs, copies_follow=True)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.without_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bin and offset of every document."""
    return packing.packed(docs, SEQUENCE_CHARS)


STAGES = [
    ("quality rules", filter_by_quality),
    ("line dedup", remove_repeated_passages),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next begins."""
    path = fresh_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
