"""Reading the stored tables the jobs run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir`` (a file ``name.parquet`` or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
