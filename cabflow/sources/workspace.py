"""Where jobs put their outputs when the caller names no location.

A cluster names one shared folder in ``spark.checkpoint.dir``; job outputs
and streaming checkpoints default to a sub-folder of it, keyed by library
version, job and input, so runs over different inputs never share files and
a new version never resumes from state an older one wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cabflow import __version__


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext
            root = None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output location")
    return root.rstrip("/")


def job_location(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over the input at ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/cabflow/{__version__}/{job}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate result to the shared checkpoint folder.

    This cuts its lineage, so later passes and lost executors never recompute
    it from the raw input. Raises ``ValueError`` if the session has no such folder.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
