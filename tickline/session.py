"""Session-level helpers: where jobs keep their written tables and stream
checkpoints.

Jobs write intermediate and output tables under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  A
local session without that setting gets a fresh private folder; a cluster
session without it is refused, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickline.sources.files import remove

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tickline-")
        spark.sparkContext.setCheckpointDir(root)
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` as Parquet under the checkpoint folder and returns the
    written table: later plans start from the files (with their statistics
    for adaptive planning) instead of the upstream plan, and a lost executor
    recomputes nothing before this point.  The plan runs once."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_copy(df: DataFrame, name: str = "scratch") -> Iterator[DataFrame]:
    """A written copy of ``df`` that is deleted at the end of the block, for
    rows that a repeated job reads more than once."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove(spark, path)
