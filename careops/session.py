"""Session-level helpers: where to materialise stage outputs, and how.

Long pipelines (the warehouse build feeds almost every report) are cut into
stages whose outputs are written as Parquet under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). That keeps query plans shallow,
lets many reports reuse one build, and survives executor loss: a lost task
re-reads a finished stage instead of recomputing the whole lineage.
"""

from __future__ import annotations

import getpass
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Stages and published tables are written once and read often; this codec makes them smaller than Spark's default does.
COMPRESSION = "zstd"

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, object storage, a
    shared mount), so on a cluster it is configured by whoever starts the
    session. Only a single-machine session (``local[...]`` master) without one
    falls back to a folder of the current user under the system temp folder,
    shared by that user's local sessions so a warehouse built once is reused.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root and id(sc) in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[id(sc)]
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; start the session with a shared checkpoint folder"
            )
        root = os.path.join(tempfile.gettempdir(), f"careops-{getpass.getuser()}")
        os.makedirs(root, exist_ok=True)
        sc.setCheckpointDir(root)
        _LOCAL_ROOTS[id(sc)] = root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the checkpoint folder."""
    return "/".join([checkpoint_root(spark), "careops", *parts, uuid.uuid4().hex])


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Only a missing path, or a folder in which no file was ever finished, counts
    as that. Any other failure, such as a damaged file, stops the caller.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Used to cut lineage at stage boundaries whose output is read several times.
    ``path`` (default: a fresh folder under the checkpoint folder) must not
    exist yet; nothing is ever overwritten.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, "stage", name)
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
    return spark.read.parquet(target)
