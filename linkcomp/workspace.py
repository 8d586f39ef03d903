"""Where iterative and incremental jobs keep their intermediate tables.

Jobs that loop (the component rounds) or keep state between runs (stored
mappings, streaming checkpoints) write Parquet tables into a work folder. On a
cluster that folder must be on shared storage that survives the loss of an
executor, so it is taken from the session's ``spark.checkpoint.dir`` unless the
caller names one. Each run gets its own fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder or pass work_dir"
            )
        # A single-machine session has no shared storage to name; its own
        # temporary folder serves, one per Spark context.
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="linkcomp-")
        root = _LOCAL_ROOTS[key]
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new, unique folder for one run of ``job`` below ``base`` or the checkpoint root."""
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def _path_exists(spark: SparkSession, path: str) -> bool | None:
    """Ask the path's Hadoop file system whether ``path`` exists; None if the
    session gives no access to it (a remote Spark Connect client)."""
    try:
        jvm, jsc = spark.sparkContext._jvm, spark.sparkContext._jsc
    except Exception:
        return None
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(jsc.hadoopConfiguration()).exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if a Parquet table can be read at ``path``.

    A missing path is ruled out with a file-system check first, so probing for
    a table that is not there yet does not run (and log) a failed read.
    """
    if _path_exists(spark, path) is False:
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` is known to have ended with all its files in place."""
    return bool(_path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"))


def was_stopped(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was started there and ended before any of its files were in place."""
    if not _path_exists(spark, path) or _path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        return False
    return not spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
