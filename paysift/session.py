"""Where jobs write: a folder under the session's shared checkpoint directory.

Jobs that stage, publish or stream write below `spark.checkpoint.dir`, the
shared folder the cluster names for durable intermediate data. Each raw
folder gets its own subfolder, so runs over different inputs never share
tables and a rerun over the same input replaces its own tables.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; an error when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return root.rstrip("/")


def work_dir(spark: SparkSession, raw_root: str, *parts: str) -> str:
    """A stable folder for outputs derived from `raw_root`."""
    tag = hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "paysift", tag, *parts])


def kept(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the session's checkpoint directory, so that a lost executor costs no rerun."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like `kept`, but as a Parquet table: much smaller, read by column, and in no fixed order."""
    path = f"{checkpoint_root(df.sparkSession)}/paysift/stored/{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
