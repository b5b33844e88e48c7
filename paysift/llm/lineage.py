"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysift.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Computes `df` once and keeps it in `spark.checkpoint.dir`, which survives lost executors."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
