"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellpulse.storage import new_run_folder


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder every executor can read, and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a re-run.
    The folder lies under ``spark.checkpoint.dir``; results read from it, so
    it may be deleted only once they are stored.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
