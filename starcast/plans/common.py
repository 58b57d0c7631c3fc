"""Helpers shared by the jobs: job folders and materialized results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starcast.session import job_folder


# Whether a query's shuffle files go as soon as it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Used where a job both writes a result and hands it back: the work runs once,
    and the lineage of what is returned starts at the written files. Nothing can
    read the shuffles behind it again, so their files go right away; a job of many
    steps holds the disk of one step at a time.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` when given, else a fresh folder for this run under the checkpoint root."""
    return out if out is not None else job_folder(spark, job)


def sub(folder: str, name: str) -> str:
    return os.path.join(folder, name)
